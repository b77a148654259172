"""Shooting-zone jobs: build ``player_shooting_zones`` and the views read from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.operators import quality as q
from courtside.operators import shooting as ops
from courtside.operators import similarity
from courtside.plans.common import RUN_TIME
from courtside.functions.sqltext import div_even
from courtside.sources.store import job_store
from courtside.sources.tables import Tables

ZONE_TABLE_COLUMNS = [
    "player_id", "season", "zone", "league_id", "player_name", "team_id", "fga", "fgm", "fg_pct",
    "zone_frequency", "league_fg_pct", "league_attempt_share",
]
PROFILE_COLUMNS = [
    "player_id", "season", "zone", "fga", "fgm", "attempt_pct", "fg_pct", "league_fg_pct",
    "league_attempt_pct", "fg_pct_delta", "percentile",
]


def zones_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shooting-zones rows computed from the stored splits (not written)."""
    return ops.shooting_zones(Tables(spark, data_dir).raw_shot_zone_splits)


def build_shooting_zones(spark: SparkSession, data_dir: str, store=None, run_time=RUN_TIME) -> tuple[DataFrame, bool]:
    """Replace ``player_shooting_zones`` whole and log its checks.

    An empty input leaves the previous table in place and runs no checks.
    Returns the current table and whether a build happened.
    """
    store = store or job_store(spark, "shooting_zones", data_dir)
    splits = Tables(spark, data_dir).raw_shot_zone_splits
    if splits.isEmpty():
        current = store.read("player_shooting_zones") if store.exists("player_shooting_zones") else \
            ops.shooting_zones(splits).select(*ZONE_TABLE_COLUMNS)
        return current, False
    table = store.write("player_shooting_zones", ops.shooting_zones(splits).select(*ZONE_TABLE_COLUMNS))
    store.append("data_quality_checks", q.zone_checks(table, run_time))
    return table, True


def shooting_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each qualifying player-season's zone rows beside league accuracy and share (written)."""
    return build_shooting_zones(spark, data_dir)[0]


def league_zone_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """League accuracy and attempt share per league, season and zone."""
    return ops.league_zone_stats(Tables(spark, data_dir).raw_shot_zone_splits)


def qualified_zone_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone shares of player-seasons with at least 200 attempts."""
    return ops.qualified_zone_shares(Tables(spark, data_dir).raw_shot_zone_splits).select(
        "player_id", "season", "zone", "fga", "total_fga", "zone_frequency"
    )


def zone_profile(spark: SparkSession, data_dir: str, player_id: int | None = None, season: str | None = None) -> DataFrame:
    """Zone shares and accuracy in percent with league gap and zone percentile, of all players and seasons or one."""
    return ops.zone_profile(zones_of(spark, data_dir), player_id, season).select(*PROFILE_COLUMNS)


def shot_selection_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Efficiency and volume flags per qualifying zone row."""
    return ops.shot_selection_quality(ops.zone_profile(zones_of(spark, data_dir)))


def zone_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact zone accuracy percentiles within league, season and zone."""
    return ops.zone_percentiles(zones_of(spark, data_dir))


def zone_fg_pct_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 5th and 95th percentile of zone accuracy in percent."""
    return ops.zone_fg_pct_range(zones_of(spark, data_dir))


def three_point_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of attempts from 3-point zones per season for multi-season qualifiers."""
    return ops.three_point_trend(zones_of(spark, data_dir))


def signature_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most used and most accurate zone per qualifying player-season."""
    return ops.signature_zones(zones_of(spark, data_dir))


def player_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualifying player-seasons with team code and display label."""
    return ops.player_directory(zones_of(spark, data_dir), Tables(spark, data_dir).teams)


def compare_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each qualifying season beside the player's previous one, zone by zone."""
    z = zones_of(spark, data_dir)
    return ops.compare_players(z, ops.zone_profile(z))


def compare_player_seasons(spark: SparkSession, data_dir: str, pairs: list[tuple[int, str, int, str]] | None = None) -> DataFrame:
    """Any two qualifying player-seasons zone by zone; by default every one beside its most similar one of the season.

    ``pairs`` lists (player_a, season_a, player_b, season_b).
    """
    if pairs is None:
        wanted = similar_shooters(spark, data_dir).where("place = 1").selectExpr(
            "player_id AS player_a", "season AS season_a", "similar_player_id AS player_b", "season AS season_b")
    else:
        wanted = spark.createDataFrame(pairs, "player_a bigint, season_a string, player_b bigint, season_b string")
    return ops.compare_player_seasons(ops.zone_profile(zones_of(spark, data_dir)), wanted)


def zone_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How players move their shots between court zones from one qualifying season to the next."""
    return ops.zone_shift(zones_of(spark, data_dir))


def similar_shooters(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every qualifying player the five of the league-season with the most similar mix of court zones."""
    shares = ops.qualified_zone_shares(Tables(spark, data_dir).raw_shot_zone_splits.drop("raw_data"))
    store = job_store(spark, "similar_shooters", data_dir)
    mixes = store.write("shot_mixes", similarity.shot_mixes(shares))
    return similarity.similar_shooters(store.write("mixes_in_lanes", similarity.with_lanes(mixes)))


def approx_zone_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone percentiles within one point, from quantile summaries."""
    from courtside.operators.approx import approx_zone_percentiles as run
    return run(zones_of(spark, data_dir))


def approx_zone_fg_pct_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """5th and 95th percentile within 1% rank error, from a quantile summary."""
    from courtside.operators.approx import approx_zone_fg_pct_range as run
    return run(zones_of(spark, data_dir))


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct players per league-season in stats landings and shot data, from HLL sketches."""
    from courtside.operators.approx import approx_distinct_players as run
    t = Tables(spark, data_dir)
    return run(t.payloads, t.raw_shot_zone_splits)


# -- reference SQL (DuckDB, tables registered as views by name) --------------------

_SPLIT_TOTALS = """
    SELECT *, CAST(SUM(COALESCE(fga, 0)) OVER (PARTITION BY player_id, season) AS BIGINT) AS total_fga
    FROM raw_shot_zone_splits
"""
_LEAGUE_ZONES = f"""
    SELECT league_id, season, zone, fga, fgm,
           {div_even('fgm', 'fga')} AS league_fg_pct,
           {div_even('fga', 'season_fga')} AS league_attempt_share
    FROM (
        SELECT *, SUM(fga) OVER (PARTITION BY league_id, season) AS season_fga
        FROM (
            SELECT league_id, season, zone,
                   CAST(SUM(COALESCE(fga, 0)) AS BIGINT) AS fga, CAST(SUM(COALESCE(fgm, 0)) AS BIGINT) AS fgm
            FROM raw_shot_zone_splits GROUP BY league_id, season, zone
        )
    )
"""
LEAGUE_ZONE_STATS_SQL = _LEAGUE_ZONES
QUALIFIED_ZONE_SHARES_SQL = f"""
    SELECT player_id, season, zone, fga, total_fga, {div_even('fga', 'total_fga')} AS zone_frequency
    FROM ({_SPLIT_TOTALS}) WHERE total_fga >= 200
"""
SHOOTING_ZONES_SQL = f"""
    SELECT t.player_id, t.season, t.zone, t.league_id, t.player_name,
           CAST(TRY_CAST(json_extract_string(t.raw_data, '$.row[2]') AS DOUBLE) AS BIGINT) AS team_id,
           t.fga, t.fgm, t.fg_pct, {div_even('t.fga', 't.total_fga')} AS zone_frequency,
           lz.league_fg_pct, lz.league_attempt_share
    FROM ({_SPLIT_TOTALS}) t LEFT JOIN ({_LEAGUE_ZONES}) lz USING (league_id, season, zone)
    WHERE t.total_fga >= 200
"""
ZONE_PERCENTILES_SQL = f"""
    WITH z AS ({SHOOTING_ZONES_SQL}),
    ranked AS (
        SELECT player_id, season, zone,
               RANK() OVER (PARTITION BY league_id, season, zone ORDER BY fg_pct) - 1 AS r,
               COUNT(*) OVER (PARTITION BY league_id, season, zone) AS n
        FROM z WHERE fg_pct IS NOT NULL
    )
    SELECT z.player_id, z.season, z.zone, z.league_id, z.fg_pct,
           CAST(CASE WHEN z.fg_pct IS NULL THEN NULL WHEN n = 1 THEN 0
                     ELSE {div_even('100 * r', 'n - 1', 0, 10)} END AS INTEGER) AS percentile
    FROM z LEFT JOIN ranked USING (player_id, season, zone)
"""
ZONE_PROFILE_SQL = f"""
    WITH z AS ({SHOOTING_ZONES_SQL}), p AS ({ZONE_PERCENTILES_SQL})
    SELECT z.player_id, z.season, z.zone, z.fga, z.fgm,
           CAST(z.zone_frequency * 100 AS DOUBLE) AS attempt_pct,
           CAST(z.fg_pct * 100 AS DOUBLE) AS fg_pct,
           CAST(z.league_fg_pct * 100 AS DOUBLE) AS league_fg_pct,
           CAST(z.league_attempt_share * 100 AS DOUBLE) AS league_attempt_pct,
           CAST(z.fg_pct * 100 - z.league_fg_pct * 100 AS DOUBLE) AS fg_pct_delta,
           p.percentile
    FROM z LEFT JOIN p USING (player_id, season, zone)
"""
SHOT_SELECTION_QUALITY_SQL = f"""
    WITH f AS (
        SELECT player_id, season, zone, attempt_pct, fg_pct, league_fg_pct,
               CASE WHEN fg_pct IS NULL OR league_fg_pct IS NULL THEN NULL ELSE fg_pct >= league_fg_pct END AS efficient,
               CASE WHEN attempt_pct IS NULL THEN NULL ELSE attempt_pct >= 100.0 / 6 END AS high_volume
        FROM ({ZONE_PROFILE_SQL})
    )
    SELECT *, CASE WHEN efficient IS NULL OR high_volume IS NULL THEN NULL
                   ELSE (CASE WHEN efficient THEN 'efficient' ELSE 'inefficient' END) || ' '
                        || (CASE WHEN high_volume THEN 'high volume' ELSE 'low volume' END) END AS quadrant
    FROM f
"""
THREE_POINT_TREND_SQL = f"""
    WITH s AS (
        SELECT player_id, season,
               SUM(CASE WHEN zone IN ('Left Corner 3', 'Right Corner 3', 'Above the Break 3') THEN zone_frequency END) AS s
        FROM ({SHOOTING_ZONES_SQL}) GROUP BY player_id, season
    ), c AS (SELECT *, COUNT(*) OVER (PARTITION BY player_id) AS seasons FROM s)
    SELECT player_id, season, CAST(s * 100 AS DOUBLE) AS three_pt_rate, CAST(seasons AS BIGINT) AS seasons
    FROM c WHERE seasons >= 2
"""
SIGNATURE_ZONES_SQL = f"""
    WITH z AS ({SHOOTING_ZONES_SQL}),
    v AS (SELECT player_id, season, zone, zone_frequency,
                 ROW_NUMBER() OVER (PARTITION BY player_id, season ORDER BY zone_frequency DESC NULLS LAST, zone) AS rn
          FROM z),
    a AS (SELECT player_id, season, zone, fg_pct,
                 ROW_NUMBER() OVER (PARTITION BY player_id, season ORDER BY fg_pct DESC NULLS LAST, zone) AS rn
          FROM z)
    SELECT v.player_id, v.season,
           CASE WHEN v.zone_frequency IS NULL THEN NULL ELSE v.zone END AS top_volume_zone,
           v.zone_frequency AS top_volume_frequency,
           CASE WHEN a.fg_pct IS NULL THEN NULL ELSE a.zone END AS top_accuracy_zone,
           a.fg_pct AS top_accuracy_fg_pct
    FROM v JOIN a ON a.player_id = v.player_id AND a.season = v.season AND a.rn = 1
    WHERE v.rn = 1
"""
PLAYER_DIRECTORY_SQL = f"""
    SELECT DISTINCT z.player_id, z.season, z.player_name, z.team_id, t.team_abbr,
           z.player_name || ' (' || z.season || ')' AS label
    FROM ({SHOOTING_ZONES_SQL}) z JOIN teams t ON t.team_id = z.team_id
"""
COMPARE_PLAYERS_SQL = f"""
    WITH zp AS ({ZONE_PROFILE_SQL}),
    s AS (SELECT DISTINCT player_id, season FROM ({SHOOTING_ZONES_SQL})),
    pp AS (SELECT * FROM (SELECT player_id, season, LAG(season) OVER (PARTITION BY player_id ORDER BY season) AS prev_season
                          FROM s) WHERE prev_season IS NOT NULL),
    a AS (SELECT pp.player_id, pp.season, pp.prev_season, zp.zone, zp.attempt_pct AS a_attempt_pct, zp.fg_pct AS a_fg_pct
          FROM pp JOIN zp ON zp.player_id = pp.player_id AND zp.season = pp.prev_season),
    b AS (SELECT pp.player_id, pp.season, pp.prev_season, zp.zone, zp.attempt_pct AS b_attempt_pct, zp.fg_pct AS b_fg_pct
          FROM pp JOIN zp ON zp.player_id = pp.player_id AND zp.season = pp.season)
    SELECT COALESCE(a.player_id, b.player_id) AS player_id, COALESCE(a.season, b.season) AS season,
           COALESCE(a.zone, b.zone) AS zone, COALESCE(a.prev_season, b.prev_season) AS prev_season,
           a_attempt_pct, b_attempt_pct, a_fg_pct, b_fg_pct,
           CAST(CAST(b_attempt_pct AS DECIMAL(10,1)) - CAST(a_attempt_pct AS DECIMAL(10,1)) AS DOUBLE) AS attempt_change,
           CAST(CAST(b_fg_pct AS DECIMAL(10,1)) - CAST(a_fg_pct AS DECIMAL(10,1)) AS DOUBLE) AS fg_change
    FROM a FULL OUTER JOIN b ON a.player_id = b.player_id AND a.season = b.season AND a.zone = b.zone
"""
