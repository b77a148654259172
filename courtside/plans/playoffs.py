"""Playoff jobs: rounds, the ``playoff_upsets`` table and the views read from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.operators import playoffs as ops
from courtside.operators import quality as q
from courtside.operators.ingest import resolve_opponents as resolve
from courtside.functions.sqltext import div_even as div_even_sql
from courtside.plans.common import RUN_TIME
from courtside.sources.store import job_store
from courtside.sources.tables import Tables

UPSET_COLUMNS = [
    "season", "higher_seed_team_id", "league_id", "round", "higher_seed_rank", "lower_seed_team_id",
    "lower_seed_rank", "series_result", "upset_margin", "reached_cf",
]
LISTING_COLUMNS = [
    "season", "higher_seed_team_id", "conference", "seed1_team", "lower_seed_team_id", "opponent", "round",
    "series_result", "upset_margin", "upset", "went_the_distance", "result",
]


def upsets_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The #1-seed outcomes computed from the stored standings and playoff games (not written)."""
    t = Tables(spark, data_dir)
    return ops.playoff_upsets(t.raw_season_standings, ops.playoff_rounds(t.raw_playoff_games))


def build_playoff_upsets(spark: SparkSession, data_dir: str, store=None, run_time=RUN_TIME) -> DataFrame:
    """Replace ``playoff_upsets`` whole (emptied when no seed played) and log its three checks.

    The standings are checked before the build, the built table after it.
    """
    store = store or job_store(spark, "playoff_upsets", data_dir)
    standings = Tables(spark, data_dir).raw_season_standings
    store.append("data_quality_checks", q.top_seed_check(standings, run_time))
    table = store.write("playoff_upsets", upsets_of(spark, data_dir).select(*UPSET_COLUMNS))
    store.append("data_quality_checks", q.upset_checks(table, standings, run_time))
    return table


def playoff_upsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write playoff_upsets and log its checks."""
    return build_playoff_upsets(spark, data_dir)


def playoff_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post-season rounds per team with wins and losses."""
    return ops.playoff_rounds(Tables(spark, data_dir).raw_playoff_games)


def resolve_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opponent codes parsed from stored matchups and mapped to team ids."""
    t = Tables(spark, data_dir)
    return resolve(t.raw_playoff_games, t.teams)


def labelled_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed outcomes with upset labels and internal columns."""
    return ops.label_upsets(upsets_of(spark, data_dir))


def label_upsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed outcomes with the upset flag, seven-game flag and result line."""
    return labelled_of(spark, data_dir).select(
        "season", "higher_seed_team_id", "round", "series_result", "upset_margin", "upset", "went_the_distance", "result"
    )


def listing_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The upset listing with the seed's league, for the rates below."""
    return ops.upset_listing(labelled_of(spark, data_dir), Tables(spark, data_dir).teams)


def upset_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed outcomes with both teams' codes and the seed's conference, newest first."""
    return listing_of(spark, data_dir).select(*LISTING_COLUMNS)


def upset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeds tracked, upsets and the upset percentage."""
    return ops.upset_summary(listing_of(spark, data_dir))


def upsetting_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams that knocked out #1 seeds, most upsets first."""
    return ops.upsetting_teams(listing_of(spark, data_dir))


def upset_rate_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upset percentage per league and season."""
    return ops.upset_rate_by_season(listing_of(spark, data_dir))


def upset_rate_by_conference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upset percentage per league and conference."""
    return ops.upset_rate_by_conference(listing_of(spark, data_dir))


# -- reference SQL (DuckDB, tables registered as views by name) --------------------
PLAYOFF_ROUNDS_SQL = """
    WITH o AS (
        SELECT season, team_id, opponent_team_id, game_date, win_loss, game_id,
               LAG(opponent_team_id) OVER w AS prev, ROW_NUMBER() OVER w AS rn
        FROM raw_playoff_games
        WINDOW w AS (PARTITION BY season, team_id ORDER BY game_date, game_id)
    ), n AS (
        SELECT *, SUM(CASE WHEN rn = 1 OR prev IS DISTINCT FROM opponent_team_id THEN 1 ELSE 0 END)
                  OVER (PARTITION BY season, team_id ORDER BY game_date, game_id ROWS UNBOUNDED PRECEDING) AS round_no
        FROM o
    )
    SELECT season, team_id, CAST(round_no AS INTEGER) AS round_no, MAX(opponent_team_id) AS opponent_team_id,
           CAST(SUM(CASE WHEN win_loss = 'W' THEN 1 ELSE 0 END) AS BIGINT) AS wins,
           CAST(COUNT(*) - SUM(CASE WHEN win_loss = 'W' THEN 1 ELSE 0 END) AS BIGINT) AS losses,
           CAST(COUNT(*) AS BIGINT) AS games, MIN(game_date) AS first_date, MAX(game_date) AS last_date
    FROM n GROUP BY season, team_id, round_no
"""
PLAYOFF_UPSETS_SQL = f"""
    WITH rounds AS ({PLAYOFF_ROUNDS_SQL}),
    seeds AS (SELECT season, team_id, league_id FROM raw_season_standings WHERE conference_rank = 1),
    j AS (
        SELECT s.season, s.team_id AS higher_seed_team_id, s.league_id,
               r1.opponent_team_id AS o1, r1.wins AS w1, r1.losses AS l1,
               r2.opponent_team_id AS o2, r2.wins AS w2, r2.losses AS l2, r2.team_id IS NOT NULL AS has2
        FROM seeds s
        JOIN rounds r1 ON r1.season = s.season AND r1.team_id = s.team_id AND r1.round_no = 1
        LEFT JOIN rounds r2 ON r2.season = s.season AND r2.team_id = s.team_id AND r2.round_no = 2
    ),
    k AS (SELECT *, w1 <= l1 AS lost1, CASE WHEN w1 <= l1 THEN o1 ELSE o2 END AS opp FROM j WHERE w1 <= l1 OR has2),
    ranks AS (SELECT season, team_id, MIN(conference_rank) AS rk FROM raw_season_standings GROUP BY season, team_id)
    SELECT k.season, k.higher_seed_team_id, k.league_id,
           CASE WHEN lost1 THEN 'Round 1' WHEN w2 > l2 THEN 'Conference Finals' ELSE 'Round 2' END AS round,
           1 AS higher_seed_rank, opp AS lower_seed_team_id,
           CAST(CASE WHEN lost1 THEN 8 ELSE ranks.rk END AS INTEGER) AS lower_seed_rank,
           CASE WHEN lost1 THEN w1 || '-' || l1 ELSE w2 || '-' || l2 END AS series_result,
           CAST(CASE WHEN lost1 THEN 7 WHEN w2 > l2 THEN 0 ELSE COALESCE(ranks.rk - 1, 0) END AS INTEGER) AS upset_margin,
           (NOT lost1 AND w2 > l2) AS reached_cf
    FROM k LEFT JOIN ranks ON ranks.season = k.season AND ranks.team_id = k.opp
"""
LABEL_UPSETS_SQL = f"""
    SELECT season, higher_seed_team_id, round, series_result, upset_margin, upset_margin > 0 AS upset,
           CAST(split_part(series_result, '-', 1) AS INTEGER) + CAST(split_part(series_result, '-', 2) AS INTEGER) = 7
               AS went_the_distance,
           CASE WHEN upset_margin > 0
                THEN 'Eliminated in ' || round || ', ' || split_part(series_result, '-', 2) || '-'
                     || split_part(series_result, '-', 1)
                ELSE 'Reached Conference Finals (' || series_result || ')' END AS result
    FROM ({PLAYOFF_UPSETS_SQL})
"""
_LABELLED = f"""
    SELECT u.*, upset_margin > 0 AS upset,
           CAST(split_part(series_result, '-', 1) AS INTEGER) + CAST(split_part(series_result, '-', 2) AS INTEGER) = 7
               AS went_the_distance,
           CASE WHEN upset_margin > 0
                THEN 'Eliminated in ' || round || ', ' || split_part(series_result, '-', 2) || '-'
                     || split_part(series_result, '-', 1)
                ELSE 'Reached Conference Finals (' || series_result || ')' END AS result
    FROM ({PLAYOFF_UPSETS_SQL}) u
"""
_LISTING = f"""
    SELECT l.season, l.higher_seed_team_id, s.conference, s.team_abbr AS seed1_team, l.lower_seed_team_id,
           o.team_abbr AS opponent, l.round, l.series_result, l.upset_margin, l.upset, l.went_the_distance, l.result,
           s.league_id AS seed_league_id
    FROM ({_LABELLED}) l JOIN teams s ON s.team_id = l.higher_seed_team_id JOIN teams o ON o.team_id = l.lower_seed_team_id
"""
UPSET_LISTING_SQL = f"SELECT * EXCLUDE (seed_league_id) FROM ({_LISTING})"
UPSET_SUMMARY_SQL = f"""
    SELECT COUNT(*) AS total, CAST(COALESCE(SUM(CASE WHEN upset THEN 1 ELSE 0 END), 0) AS BIGINT) AS upsets,
           COALESCE(CAST({div_even_sql('100 * SUM(CASE WHEN upset THEN 1 ELSE 0 END)', 'COUNT(*)', 1, 10)} AS DOUBLE), 0.0)
               AS rate
    FROM ({_LISTING})
"""
UPSETTING_TEAMS_SQL = f"""
    SELECT lower_seed_team_id, MIN(opponent) AS opponent, COUNT(*) AS upsets FROM ({_LISTING}) WHERE upset
    GROUP BY lower_seed_team_id
"""
UPSET_RATE_BY_SEASON_SQL = f"""
    SELECT seed_league_id AS league_id, season, COUNT(*) AS seeds,
           CAST({div_even_sql('100 * SUM(CASE WHEN upset THEN 1 ELSE 0 END)', 'COUNT(*)', 1, 10)} AS DOUBLE) AS rate
    FROM ({_LISTING}) GROUP BY seed_league_id, season
"""
UPSET_RATE_BY_CONFERENCE_SQL = f"""
    SELECT seed_league_id AS league_id, conference, COUNT(*) AS seeds,
           CAST({div_even_sql('100 * SUM(CASE WHEN upset THEN 1 ELSE 0 END)', 'COUNT(*)', 1, 10)} AS DOUBLE) AS rate
    FROM ({_LISTING}) GROUP BY seed_league_id, conference
"""
RESOLVE_OPPONENTS_SQL = r"""
    WITH p AS (
        SELECT game_id, team_id, league_id, matchup, opponent_team_id,
               CASE WHEN regexp_matches(matchup, ' vs\. | @ ')
                    THEN regexp_replace(regexp_extract(matchup, '^.*?(?: vs\. | @ )(.*)$', 1), '^\s+|\s+$', '', 'g')
               END AS opponent_abbr
        FROM raw_playoff_games
    ), c AS (SELECT league_id, team_abbr, MIN(team_id) AS id FROM teams GROUP BY league_id, team_abbr HAVING COUNT(*) = 1)
    SELECT p.game_id, p.team_id, p.matchup, p.opponent_abbr, c.id AS resolved_opponent_id,
           p.opponent_team_id AS stored_opponent_id
    FROM p LEFT JOIN c ON c.league_id = p.league_id AND c.team_abbr = p.opponent_abbr
"""
