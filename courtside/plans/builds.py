"""The analytics build, its checks and gate, the snapshot export and the weekly run."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import quality as q
from courtside.operators.drift import drift
from courtside.plans import awards, ingest, playoffs, shooting
from courtside.plans.common import RUN_TIME
from courtside.sources.store import TableStore, job_store
from courtside.sources.tables import Tables, layer

ANALYTICS_TABLES = ["player_shooting_zones", "playoff_upsets", "mvp_season_profiles"]


def build_analytics(spark: SparkSession, data_dir: str, store: TableStore, run_time: dt.datetime = RUN_TIME) -> DataFrame:
    """Build, write and check the three analytics tables in order; rows built per table.

    Tables are written before their checks run, so failing checks report bad
    data without holding it back. A table whose input is empty counts 0 rows.
    """
    zones, zones_built = shooting.build_shooting_zones(spark, data_dir, store, run_time)
    upsets = playoffs.build_playoff_upsets(spark, data_dir, store, run_time)
    profiles, profiles_built = awards.build_mvp_profiles(spark, data_dir, store, run_time)

    def rows(name: str, df: DataFrame, built: bool) -> DataFrame:
        n = df.agg(F.count("*").alias("rows_built")) if built else df.limit(0).agg(F.lit(0).cast("bigint").alias("rows_built"))
        return n.select(F.lit(name).alias("table_name"), F.col("rows_built").cast("bigint"))

    return (
        rows("player_shooting_zones", zones, zones_built)
        .unionByName(rows("playoff_upsets", upsets, True))
        .unionByName(rows("mvp_season_profiles", profiles, profiles_built))
    )


def build_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, write and check the three analytics tables; rows built per table."""
    return build_analytics(spark, data_dir, job_store(spark, "build_all", data_dir))


def report_rows(spark: SparkSession, data_dir: str, run_time: dt.datetime = RUN_TIME) -> DataFrame:
    """The eight check rows of one build, computed from the built tables."""
    t = Tables(spark, data_dir)
    parts = []
    if not t.raw_shot_zone_splits.isEmpty():
        parts.append(q.zone_checks(shooting.zones_of(spark, data_dir), run_time))
    parts.append(q.top_seed_check(t.raw_season_standings, run_time))
    parts.append(q.upset_checks(playoffs.upsets_of(spark, data_dir), t.raw_season_standings, run_time))
    profiles = awards.profiles_of(spark, data_dir)
    if not profiles.isEmpty():
        parts.append(q.profile_checks(profiles, t.mvp_winners, run_time))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_report(spark: SparkSession, data_dir: str, run_time: dt.datetime = RUN_TIME) -> DataFrame:
    """Check rows of one build, appended to the check log and returned."""
    store = job_store(spark, "quality_report", data_dir)
    rows = store.write("quality_report", report_rows(spark, data_dir, run_time))
    store.append("data_quality_checks", rows)
    return rows


def quality_gate(spark: SparkSession, data_dir: str, run_time: dt.datetime = RUN_TIME, enforce: bool = False) -> DataFrame:
    """Failed checks logged since the run started by a fresh build.

    With ``enforce`` the run fails with one message listing every failure;
    otherwise the failures are returned as rows (none when the gate passes).
    """
    store = job_store(spark, f"quality_gate/{uuid.uuid4().hex}", data_dir)
    build_analytics(spark, data_dir, store, run_time).collect()
    failures = q.gate_failures(store.read_log("data_quality_checks"), since=run_time)
    if enforce:
        q.enforce_gate(failures)
    return failures


def check_range(spark: SparkSession, data_dir: str, lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    """Ratio values outside [lo, hi] in the built zone and profile tables."""
    return q.check_range(
        [
            ("player_shooting_zones", shooting.zones_of(spark, data_dir), "fg_pct"),
            ("mvp_season_profiles", awards.profiles_of(spark, data_dir), "ts_pct"),
        ],
        lo, hi,
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with NULL key or required columns in the built analytics tables."""
    return q.check_not_null([
        ("player_shooting_zones", "key_columns_not_null", shooting.zones_of(spark, data_dir), ["player_id", "season", "zone"]),
        ("playoff_upsets", "opponent_resolved", playoffs.upsets_of(spark, data_dir), ["lower_seed_team_id"]),
        ("mvp_season_profiles", "key_columns_not_null", awards.profiles_of(spark, data_dir), ["season", "player_id", "points_per_game"]),
    ])


def check_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Built against expected row counts for the upset and profile tables."""
    t = Tables(spark, data_dir)
    return q.check_row_count([
        ("playoff_upsets", t.raw_season_standings.filter(F.col("conference_rank") == 1), playoffs.upsets_of(spark, data_dir)),
        ("mvp_season_profiles", t.mvp_winners, awards.profiles_of(spark, data_dir)),
    ])


def check_one_per_group(spark: SparkSession, data_dir: str, expected_groups: DataFrame | None = None) -> DataFrame:
    """Standings groups and their number of #1 seeds."""
    return q.check_one_per_group(Tables(spark, data_dir).raw_season_standings, expected_groups)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the store's declared keys, references, required fields and lengths."""
    t = Tables(spark, data_dir)
    names = ["teams", "raw_games", "raw_season_standings", "raw_playoff_games", "raw_shot_zone_splits", "mvp_winners"]
    return q.check_constraints({n: t.get(n) for n in names})


SERVING_KEYS = {
    "player_shooting_zones": ["player_id", "season", "zone"],
    "playoff_upsets": ["season", "higher_seed_team_id"],
    "mvp_season_profiles": ["league_id", "season"],
    "mvp_winners": ["league_id", "season"],
    "teams": ["team_id"],
}


def serving_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The five tables that readers are served, computed from a data folder."""
    t = Tables(spark, data_dir)
    return {
        "player_shooting_zones": shooting.zones_of(spark, data_dir).select(*shooting.ZONE_TABLE_COLUMNS),
        "playoff_upsets": playoffs.upsets_of(spark, data_dir).select(*playoffs.UPSET_COLUMNS),
        "mvp_season_profiles": awards.profiles_of(spark, data_dir).select(*awards.ops.PROFILE_COLUMNS),
        "mvp_winners": t.mvp_winners,
        "teams": t.teams,
    }


def layer_loaded(spark: SparkSession, view_dir: str, data_dir: str, store: TableStore, names: list[str]) -> None:
    """Let ``view_dir`` read a data folder with the seasons that loads have merged into ``store``."""
    layer(view_dir, data_dir, {
        n: (store.version_path(n, store.current_version(n)), lambda n=n: store.read_seasons(n, Tables(spark, data_dir).get(n))) for n in names
    })


def snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far a snapshot of the stored tables lags behind the same tables after the weekly loads.

    The snapshot is written, then read back from its folder alone and compared by key with the
    tables built after standings, playoff games and shot zones were loaded.
    """
    store = job_store(spark, "snapshot_drift", data_dir)
    folder = store.write_snapshot(serving_tables(spark, data_dir))
    loads = {"raw_season_standings": ingest.ingest_standings, "raw_playoff_games": ingest.ingest_playoff_games,
             "raw_shot_zone_splits": ingest.ingest_shot_zones}
    for load in loads.values():
        load(spark, data_dir, store=store)
    loaded = f"{store.root}/loaded"
    layer_loaded(spark, loaded, data_dir, store, list(loads))
    parts = []
    for name, live in serving_tables(spark, loaded).items():
        counts = drift(spark.read.parquet(f"{folder}/{name}.parquet"), live, SERVING_KEYS[name])
        parts.append(counts.select(F.lit(name).alias("table_name"), *counts.columns))
    return reduce(DataFrame.unionByName, parts)


def export_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the five serving tables into a new snapshot folder, which replaces the last as the current one."""
    tables = serving_tables(spark, data_dir)
    folder = job_store(spark, "export_snapshot", data_dir).write_snapshot(tables)
    parts = []
    for name in tables:
        copied = spark.read.parquet(f"{folder}/{name}.parquet")
        parts.append(copied.agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


WEEKLY_STEPS = ["ingest_standings", "ingest_playoff_games", "ingest_player_season_stats", "ingest_shot_zones"]


def weekly_refresh(spark: SparkSession, data_dir: str, run_time: dt.datetime = RUN_TIME, enforce: bool = False) -> DataFrame:
    """The weekly run: four loads, the analytics build over the merged tables, then the gate.

    Each finished step leaves a marker in the run's store, so a restart of a
    stopped run (same ``run_time``) resumes at the first unfinished step. After a
    finished run the next one starts anew, from the tables as they are then. The
    build reads the merged raw tables where the loads wrote them. With
    ``enforce`` a failed gate fails the run after the tables were written.
    """
    run = run_time.strftime("%Y%m%dT%H%M%S")
    store, attempt = job_store(spark, f"weekly_refresh/{run}", data_dir), 0
    while store.is_done("finished"):
        attempt += 1
        store = job_store(spark, f"weekly_refresh/{run}-{attempt}", data_dir)
    loads = {
        "ingest_standings": ("raw_season_standings", ingest.ingest_standings),
        "ingest_playoff_games": ("raw_playoff_games", ingest.ingest_playoff_games),
        "ingest_player_season_stats": (None, ingest.ingest_player_season_stats),
        "ingest_shot_zones": ("raw_shot_zone_splits", ingest.ingest_shot_zones),
    }
    for step in WEEKLY_STEPS:
        if not store.is_done(step):
            loads[step][1](spark, data_dir, store=store)
            store.mark_done(step)
    # The build reads the merged raw tables in place (their current versions in the run's store)
    # and every other table from the data folder.
    merged = ["raw_season_standings", "raw_playoff_games", "raw_shot_zone_splits"]
    staged = f"{store.root}/merged"
    layer_loaded(spark, staged, data_dir, store, merged)
    if not store.is_done("build"):
        built = build_analytics(spark, staged, store, run_time)
        store.write("build_counts", built)
        store.mark_done("build")
    counts = store.read("build_counts")
    # A build that stopped after logging its checks logs them again.
    failures = q.gate_failures(store.read_log("data_quality_checks"), since=run_time).dropDuplicates(["table_name", "check_name"])
    store.mark_done("finished")
    per_table = failures.groupBy("table_name").agg(F.count("*").alias("checks_failed"))
    out = counts.join(per_table, "table_name", "left").select(
        "table_name", "rows_built", F.coalesce("checks_failed", F.lit(0)).cast("bigint").alias("checks_failed")
    )
    if enforce:
        q.enforce_gate(failures)
    return out


# -- reference SQL (DuckDB, tables registered as views by name) --------------------
def _unique_sql(table: str, keys: list[str]) -> str:
    k = ", ".join(keys)
    return (
        f"SELECT '{table}' AS table_name, 'unique:{','.join(keys)}' AS constraint_name, "
        f"CAST(COALESCE(SUM(n), 0) AS BIGINT) AS rows_checked, "
        f"CAST(COALESCE(SUM(CASE WHEN n > 1 THEN n ELSE 0 END), 0) AS BIGINT) AS violations "
        f"FROM (SELECT {k}, COUNT(*) AS n FROM {table} GROUP BY {k})"
    )


def _simple_sql(table: str, name: str, bad: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{name}' AS constraint_name, CAST(COUNT(*) AS BIGINT) AS rows_checked, "
        f"CAST(COALESCE(SUM(CASE WHEN {bad} THEN 1 ELSE 0 END), 0) AS BIGINT) AS violations FROM {table}"
    )


def _missing_team(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} NOT IN (SELECT team_id FROM teams))"


CHECK_CONSTRAINTS_SQL = "\nUNION ALL\n".join(
    [_unique_sql(t, k) for t, k in q.UNIQUE_KEYS]
    + [
        _simple_sql("raw_games", "team_ref:home_team_id,away_team_id",
                    f"{_missing_team('home_team_id')} OR {_missing_team('away_team_id')}"),
        _simple_sql("mvp_winners", "team_ref:team_id", _missing_team("team_id")),
    ]
    + [_simple_sql(t, f"not_null:{c}", f"{c} IS NULL") for t, c in q.REQUIRED]
    + [_simple_sql(t, f"length:{c}", f"length({c}) > {n}") for t, c, n in q.LENGTH_LIMITS]
)
CHECK_ONE_PER_GROUP_SQL = """
    SELECT league_id, season, conference, COUNT(*) AS seeds, COUNT(*) = 1 AS ok
    FROM raw_season_standings WHERE conference_rank = 1 GROUP BY league_id, season, conference
"""
