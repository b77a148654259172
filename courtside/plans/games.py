"""Game jobs: clean games, team form, summaries and the bad-id purge."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import games as ops
from courtside.operators import ingest, previews, screening
from courtside.operators.merge import upsert
from courtside.plans.common import AS_OF
from courtside.plans.playoffs import PLAYOFF_UPSETS_SQL, upsets_of
from courtside.functions.sqltext import div_away
from courtside.functions.sqltext import div_even as div_even_sql
from courtside.sources.store import TableStore, job_store
from courtside.sources.tables import Tables


def clean_games_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean games of the stored raw games (not written)."""
    return ops.clean_games(Tables(spark, data_dir).raw_games)


def results_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team-game rows of the clean games."""
    return ops.team_game_results(clean_games_of(spark, data_dir))


def upsert_games(store: TableStore, raw_games: DataFrame) -> DataFrame:
    """Clean ``raw_games`` and upsert the result into the store's ``games`` table by game id."""
    batch = ops.clean_games(raw_games).select(*ops.GAME_COLUMNS)
    if not store.exists("games"):
        return store.write("games", batch)
    merged = upsert(store.read("games"), batch, ["game_id"], ops.GAMES_KEEP_ON_MATCH, columns=ops.GAME_COLUMNS)
    return store.write("games", merged)


def process_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the clean games into ``games`` (a new table version) and return the table.

    The per-season summary of the same table is :func:`games_by_season`.
    """
    store = job_store(spark, "process_games", data_dir)
    return upsert_games(store, Tables(spark, data_dir).raw_games)


def team_game_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per team per clean game with points, result and venue."""
    return results_of(spark, data_dir)


def running_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative season record for every team game."""
    return ops.running_record(results_of(spark, data_dir))


def daily_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who led each conference on each day of a season, and by how much."""
    return ops.daily_standings(results_of(spark, data_dir), Tables(spark, data_dir).teams)


def rolling_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-ten-games scoring for every team game."""
    return ops.rolling_scoring(results_of(spark, data_dir))


def home_away_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative home and away records for every team game."""
    return ops.home_away_splits(results_of(spark, data_dir))


def recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-five-games record for every team game."""
    return ops.recent_form(results_of(spark, data_dir))


def build_team_stats(store: TableStore, raw_games: DataFrame) -> DataFrame:
    """Clean games first, then replace ``team_stats`` whole; returns it with the league of its games."""
    games = upsert_games(store, raw_games)
    stats = ops.team_stats(games)
    return store.write("team_stats", stats)


def team_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The team form table (rebuilt whole); see :func:`team_stats_by_season` for its summary."""
    store = job_store(spark, "team_stats", data_dir)
    return build_team_stats(store, Tables(spark, data_dir).raw_games).select(*ops.TEAM_STATS_COLUMNS)


def team_stats_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team form rows (with the league of their games) computed without writing."""
    return ops.team_stats(clean_games_of(spark, data_dir))


def games_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean-game summary per league and season."""
    return ops.games_by_season(clean_games_of(spark, data_dir))


def games_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row overview of all clean games."""
    return ops.games_summary(clean_games_of(spark, data_dir))


def team_stats_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team form table summary per league and season."""
    return ops.team_stats_by_season(team_stats_of(spark, data_dir), Tables(spark, data_dir).teams)


def latest_team_stats(spark: SparkSession, data_dir: str, team_id: int | None = None, n: int = 10) -> DataFrame:
    """The newest ``n`` team form rows with team names (a top-k report)."""
    return ops.latest_team_stats(team_stats_of(spark, data_dir), Tables(spark, data_dir).teams, team_id, n)


def purge_invalid_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite raw_games, games, team_stats and teams without rows of bad team ids.

    Returns the purged ``raw_games``. Every run starts from the tables in the data
    folder, so new games appear, and purging twice equals purging once.
    """
    t = Tables(spark, data_dir)
    store = job_store(spark, "purge_invalid_teams", data_dir)
    games = ops.clean_games(t.raw_games).select(*ops.GAME_COLUMNS)
    purged = store.write("raw_games", ops.purge_games(t.raw_games))
    store.write("games", ops.purge_games(games))
    store.write("team_stats", ops.purge_team_rows(ops.team_stats(games)))
    store.write("teams", ops.purge_team_rows(t.teams))
    return purged.select(
        "game_id", "league_id", "game_date", "season", "home_team_id", "away_team_id",
        "home_team_score", "away_team_score", "game_status",
    )


def unknown_team_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team ids in stored games that are not active teams, with game counts."""
    t = Tables(spark, data_dir)
    return ops.unknown_team_ids(t.raw_games, t.teams)


def cleaning_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-cleaning figures of the game store before and after the bad-id purge."""
    t = Tables(spark, data_dir)
    return ops.cleaning_metrics(t.raw_games, t.teams)


def select_game_window(spark: SparkSession, data_dir: str, **window) -> DataFrame:
    """Stored games in the history, recent and upcoming date windows."""
    window.setdefault("as_of", AS_OF)
    return ops.select_game_window(Tables(spark, data_dir).raw_games, **window)


def top_seed_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each #1 seed's last regular-season form row beside its post-season outcome."""
    up = upsets_of(spark, data_dir)
    stats = team_stats_of(spark, data_dir)
    last = stats.groupBy("team_id", "season").agg(
        F.max_by(F.struct("win_pct", "point_diff", "last_5_record"), "stat_date").alias("_l")
    )
    j = up.join(
        last.withColumnRenamed("team_id", "higher_seed_team_id"), ["season", "higher_seed_team_id"], "left"
    )
    return j.select(
        "season", "higher_seed_team_id", "round",
        (F.col("upset_margin") > 0).alias("upset"), "series_result",
        F.col("_l")["win_pct"].alias("win_pct"),
        F.col("_l")["point_diff"].alias("point_diff"),
        F.col("_l")["last_5_record"].alias("last_5_record"),
    )


def game_previews(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Both sides of every game scheduled from ``as_of`` on: form, rest and latest meetings."""
    return previews.game_previews(Tables(spark, data_dir).raw_games, as_of)


def game_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole game-side run: screen landed game logs, load the good rows, purge, clean and rebuild team form.

    Rejected rows go to ``rejected_log_rows`` with their reasons. Every run starts from the tables and
    landings in the data folder and writes each table as a new version, so a run that was stopped
    is simply run again, and new landings always count.
    """
    t = Tables(spark, data_dir)
    store = job_store(spark, "game_refresh", data_dir)
    checked = store.write("checked_log_rows", screening.checked_log_rows(t.payloads, t.teams))
    store.write("rejected_log_rows", checked.where(F.size("reasons") > 0))
    good = checked.where((F.size("reasons") == 0) & F.col("game_id").isNotNull()).drop("reasons")
    store.write("teams", ops.purge_team_rows(t.teams))
    raw = store.merge_seasons("raw_games", ingest.game_log_batches(ingest.landed_games(good)), ["game_id"], ingest.RAW_GAMES_KEEP_ON_MATCH,
                      seed=ops.purge_games(t.raw_games))
    games = store.write("games", ops.clean_games(raw).select(*ops.GAME_COLUMNS))
    return store.write("team_stats", ops.team_stats(games)).select(*ops.TEAM_STATS_COLUMNS)


def home_court_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much playing at home is worth per league and season."""
    return ops.home_court_advantage(clean_games_of(spark, data_dir)).select(
        "league_id", "season", "games", "home_wins", "home_win_pct", "avg_home_margin"
    )


def reconcile_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each standings row's wins and losses checked against the stored game results."""
    return ops.reconcile_standings(Tables(spark, data_dir).raw_season_standings, results_of(spark, data_dir))


# -- reference SQL (DuckDB, tables registered as views by name) --------------------

_CLEAN = """
    SELECT game_id, league_id, game_date, season, home_team_id, away_team_id,
           home_team_score AS home_score, away_team_score AS away_score,
           CASE WHEN home_team_score > away_team_score THEN home_team_id
                WHEN home_team_score < away_team_score THEN away_team_id END AS winner_id,
           CAST(abs(home_team_score - away_team_score) AS INTEGER) AS point_differential,
           CAST(home_team_score + away_team_score AS INTEGER) AS total_score,
           false AS is_playoff, 'final' AS game_status
    FROM raw_games
    WHERE game_status = 'final' AND home_team_score IS NOT NULL AND away_team_score IS NOT NULL
"""
PROCESS_GAMES_SQL = _CLEAN
TEAM_GAME_RESULTS_SQL = f"""
    WITH g AS ({_CLEAN}),
    r AS (
        SELECT game_id, home_team_id AS team_id, away_team_id AS opponent_id, league_id, season, game_date,
               home_score AS points, away_score AS opp_points, true AS is_home FROM g
        UNION ALL
        SELECT game_id, away_team_id, home_team_id, league_id, season, game_date,
               away_score, home_score, false FROM g
    )
    SELECT game_id, team_id, opponent_id, league_id, season, game_date, points, opp_points,
           points > opp_points AS won, is_home
    FROM r
"""
_FORM = f"""
    SELECT team_id, game_id, league_id, season, game_date,
           COUNT(*) OVER d AS gp,
           SUM(CASE WHEN won THEN 1 ELSE 0 END) OVER d AS w,
           SUM(CASE WHEN is_home AND won THEN 1 ELSE 0 END) OVER d AS hw,
           SUM(CASE WHEN is_home AND NOT won THEN 1 ELSE 0 END) OVER d AS hl,
           SUM(CASE WHEN NOT is_home AND won THEN 1 ELSE 0 END) OVER d AS aw,
           SUM(CASE WHEN NOT is_home AND NOT won THEN 1 ELSE 0 END) OVER d AS al,
           COUNT(*) OVER r10 AS n10,
           SUM(points) OVER r10 AS p10,
           SUM(opp_points) OVER r10 AS o10,
           SUM(points - opp_points) OVER r10 AS d10,
           COUNT(*) OVER r5 AS n5,
           SUM(CASE WHEN won THEN 1 ELSE 0 END) OVER r5 AS w5,
           ROW_NUMBER() OVER (PARTITION BY team_id, season, game_date ORDER BY game_id DESC) AS last_of_day
    FROM ({TEAM_GAME_RESULTS_SQL})
    WINDOW d AS (PARTITION BY team_id, season ORDER BY game_date
                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           r10 AS (PARTITION BY team_id, season ORDER BY game_date, game_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
           r5 AS (PARTITION BY team_id, season ORDER BY game_date, game_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""
RUNNING_RECORD_SQL = f"""
    SELECT team_id, game_id, season, game_date, CAST(gp AS BIGINT) AS games_played, CAST(w AS BIGINT) AS wins,
           CAST(gp - w AS BIGINT) AS losses, {div_away('w', 'gp')} AS win_pct
    FROM ({_FORM})
"""
DAILY_STANDINGS_SQL = f"""
    WITH t AS (SELECT team_id, MIN(conference) AS conference FROM teams WHERE conference IS NOT NULL GROUP BY team_id),
    r AS (SELECT * FROM ({TEAM_GAME_RESULTS_SQL}) JOIN t USING (team_id)),
    s AS (
        SELECT league_id, season, d.day, r.team_id, r.conference,
               COUNT(*) FILTER (WHERE r.won) AS w, COUNT(*) AS gp
        FROM r JOIN (SELECT DISTINCT league_id, season, game_date AS day FROM r) d USING (league_id, season)
        WHERE r.game_date <= d.day
        GROUP BY ALL
    )
    SELECT league_id, season, day, a.team_id, conference, CAST(a.w AS BIGINT) AS wins, CAST(a.gp - a.w AS BIGINT) AS losses,
           {div_away('a.w', 'a.gp')} AS win_pct,
           CAST(1 + COUNT(*) FILTER (WHERE b.w * a.gp > a.w * b.gp) AS INTEGER) AS place,
           CAST((MAX(2 * b.w - b.gp) - (2 * a.w - a.gp)) / 2 AS DECIMAL(5,1)) AS games_back
    FROM s a JOIN s b USING (league_id, season, conference, day)
    GROUP BY league_id, season, day, a.team_id, conference, a.w, a.gp
"""
ROLLING_SCORING_SQL = f"""
    SELECT team_id, game_id, season, game_date,
           {div_away('p10', 'n10', 1)} AS avg_points, {div_away('o10', 'n10', 1)} AS avg_opp_points,
           {div_away('d10', 'n10', 1)} AS point_diff
    FROM ({_FORM})
"""
HOME_AWAY_SPLITS_SQL = f"""
    SELECT team_id, game_id, season, game_date, hw || '-' || hl AS home_record, aw || '-' || al AS away_record
    FROM ({_FORM})
"""
RECENT_FORM_SQL = f"""
    SELECT team_id, game_id, season, game_date, w5 || '-' || (n5 - w5) AS last_5_record FROM ({_FORM})
"""
_DAILY = f"""
    SELECT league_id, team_id, game_date AS stat_date, season, CAST(gp AS INTEGER) AS games_played, CAST(w AS INTEGER) AS wins,
           CAST(gp - w AS INTEGER) AS losses, {div_away('w', 'gp')} AS win_pct,
           {div_away('p10', 'n10', 1)} AS avg_points, {div_away('o10', 'n10', 1)} AS avg_opp_points,
           {div_away('d10', 'n10', 1)} AS point_diff,
           hw || '-' || hl AS home_record, aw || '-' || al AS away_record, w5 || '-' || (n5 - w5) AS last_5_record,
           CAST(NULL AS DECIMAL(5,3)) AS fg_pct, CAST(NULL AS DECIMAL(5,3)) AS three_pt_pct,
           CAST(NULL AS DECIMAL(5,3)) AS ft_pct, CAST(NULL AS DECIMAL(5,1)) AS rebounds_per_game,
           CAST(NULL AS DECIMAL(5,1)) AS assists_per_game, CAST(NULL AS DECIMAL(5,1)) AS turnovers_per_game
    FROM ({_FORM}) WHERE last_of_day = 1
"""
TEAM_STATS_SQL = f"SELECT * EXCLUDE (league_id) FROM ({_DAILY})"
TEAM_STATS_BY_SEASON_SQL = f"""
    SELECT COALESCE(t.league_id, s.league_id) AS league_id, s.season, COUNT(DISTINCT s.team_id) AS teams,
           COUNT(*) AS records, AVG(s.games_played)::DOUBLE AS avg_games_per_team,
           AVG(s.avg_points)::DOUBLE AS league_avg_points
    FROM ({_DAILY}) s LEFT JOIN teams t ON t.team_id = s.team_id
    GROUP BY COALESCE(t.league_id, s.league_id), s.season
"""
LATEST_TEAM_STATS_SQL = f"""
    SELECT s.stat_date, s.team_id, t.team_name, s.games_played, s.wins, s.losses, s.win_pct, s.avg_points,
           s.avg_opp_points, s.point_diff, s.last_5_record
    FROM ({_DAILY}) s JOIN teams t ON t.team_id = s.team_id
    ORDER BY s.stat_date DESC, s.team_id LIMIT 10
"""
SELECT_GAME_WINDOW_SQL = """
    SELECT w.name AS window, g.game_id, g.league_id, g.game_date, g.season, g.home_team_id, g.away_team_id,
           g.game_status
    FROM raw_games g JOIN (VALUES ('history', DATE '2025-03-02', DATE '2025-04-01'),
                                  ('recent', DATE '2025-03-25', DATE '2025-04-01'),
                                  ('upcoming', DATE '2025-04-01', DATE '2025-05-01')) w(name, lo, hi)
      ON g.game_date BETWEEN w.lo AND w.hi
"""
GAMES_BY_SEASON_SQL = f"""
    SELECT league_id, season, COUNT(*) AS games, AVG(total_score)::DOUBLE AS avg_total_score,
           AVG(point_differential)::DOUBLE AS avg_margin
    FROM ({_CLEAN}) GROUP BY league_id, season
"""
GAMES_SUMMARY_SQL = f"""
    SELECT COUNT(*) AS total_games, COUNT(DISTINCT season) AS seasons, MIN(game_date) AS first_game,
           MAX(game_date) AS last_game, COALESCE(AVG(total_score), 0)::DOUBLE AS avg_total_score,
           COALESCE(AVG(point_differential), 0)::DOUBLE AS avg_margin
    FROM ({_CLEAN})
"""
_OUTSIDE = "({c} IS NULL OR {c} NOT BETWEEN 1610616833 AND 1610616850)"
PURGE_INVALID_TEAMS_SQL = f"""
    SELECT game_id, league_id, game_date, season, home_team_id, away_team_id, home_team_score, away_team_score,
           game_status
    FROM raw_games WHERE {_OUTSIDE.format(c='home_team_id')} AND {_OUTSIDE.format(c='away_team_id')}
"""
UNKNOWN_TEAM_IDS_SQL = """
    SELECT team_id, COUNT(*) AS games
    FROM (SELECT DISTINCT game_id, team_id
          FROM (SELECT game_id, unnest([home_team_id, away_team_id]) AS team_id FROM raw_games))
    WHERE team_id IS NOT NULL AND team_id NOT IN (SELECT team_id FROM teams WHERE is_active)
    GROUP BY team_id
"""
RECONCILE_STANDINGS_SQL = f"""
    WITH r AS ({TEAM_GAME_RESULTS_SQL}),
    t AS (SELECT team_id, season, SUM(CASE WHEN won THEN 1 ELSE 0 END) AS gw,
                 SUM(CASE WHEN won THEN 0 ELSE 1 END) AS gl FROM r GROUP BY team_id, season)
    SELECT s.season, s.team_id, s.league_id, s.wins, s.losses,
           CAST(COALESCE(gw, 0) AS BIGINT) AS game_wins, CAST(COALESCE(gl, 0) AS BIGINT) AS game_losses,
           CAST(s.wins - COALESCE(gw, 0) AS BIGINT) AS wins_gap, CAST(s.losses - COALESCE(gl, 0) AS BIGINT) AS losses_gap,
           CASE WHEN s.wins IS NULL OR s.losses IS NULL THEN NULL
                ELSE s.wins = COALESCE(gw, 0) AND s.losses = COALESCE(gl, 0) END AS matches
    FROM raw_season_standings s LEFT JOIN t ON t.team_id = s.team_id AND t.season = s.season
"""
CLEANING_METRICS_SQL = f"""
    WITH g AS (
        SELECT COUNT(*) AS games_before,
               SUM(CASE WHEN {_OUTSIDE.format(c='home_team_id')} AND {_OUTSIDE.format(c='away_team_id')} THEN 1 ELSE 0 END)
                   AS games_after,
               MIN(game_date) AS first_date, MAX(game_date) AS last_date,
               SUM(CASE WHEN home_team_score IS NULL OR away_team_score IS NULL THEN 1 ELSE 0 END) AS missing_scores
        FROM raw_games
    ), t AS (
        SELECT COUNT(*) AS teams_before, SUM(CASE WHEN {_OUTSIDE.format(c='team_id')} THEN 1 ELSE 0 END) AS teams_after
        FROM teams
    ), r AS (
        SELECT COUNT(*) AS same_day_repeats
        FROM (SELECT team_id, game_date FROM ({TEAM_GAME_RESULTS_SQL}) GROUP BY team_id, game_date HAVING COUNT(*) > 1)
    )
    SELECT CAST(games_before AS BIGINT) AS games_before, CAST(COALESCE(games_after, 0) AS BIGINT) AS games_after,
           CAST(teams_before AS BIGINT) AS teams_before, CAST(COALESCE(teams_after, 0) AS BIGINT) AS teams_after,
           first_date, last_date, CAST(COALESCE(missing_scores, 0) AS BIGINT) AS missing_scores,
           CAST(games_before - COALESCE(games_after, 0) AS BIGINT) AS invalid_id_games,
           CAST(same_day_repeats AS BIGINT) AS same_day_repeats,
           CAST({div_even_sql('100 * COALESCE(games_after, 0)', 'games_before', 1, 10)} AS DOUBLE) AS pct_kept
    FROM g, t, r
"""
HOME_COURT_ADVANTAGE_SQL = f"""
    SELECT league_id, season, COUNT(*) AS games,
           CAST(SUM(CASE WHEN home_score > away_score THEN 1 ELSE 0 END) AS BIGINT) AS home_wins,
           {div_even_sql('SUM(CASE WHEN home_score > away_score THEN 1 ELSE 0 END)', 'COUNT(*)')} AS home_win_pct,
           AVG(home_score - away_score)::DOUBLE AS avg_home_margin
    FROM ({_CLEAN}) GROUP BY league_id, season
"""
TOP_SEED_FORM_SQL = f"""
    WITH last AS (
        SELECT team_id, season, win_pct, point_diff, last_5_record,
               ROW_NUMBER() OVER (PARTITION BY team_id, season ORDER BY stat_date DESC) AS rn
        FROM ({_DAILY})
    )
    SELECT u.season, u.higher_seed_team_id, u.round, u.upset_margin > 0 AS upset, u.series_result,
           l.win_pct, l.point_diff, l.last_5_record
    FROM ({PLAYOFF_UPSETS_SQL}) u LEFT JOIN last l ON l.team_id = u.higher_seed_team_id AND l.season = u.season AND l.rn = 1
"""
