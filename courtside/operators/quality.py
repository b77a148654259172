"""Data-quality checks, the check log and the gate.

Each check is a count over a built table: all row-level checks of one table
are evaluated in a single aggregate, so a table is scanned once however many
checks run on it. Only the handful of check rows ever reach the driver, and
only when the gate decides whether the run fails.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHECK_LOG_SCHEMA = (
    "table_name string, check_name string, check_date timestamp_ntz, passed boolean, "
    "records_checked bigint, records_failed bigint, failure_rate double, check_details string, "
    "error_message string"
)


class QualityGateError(RuntimeError):
    """Raised when checks logged since a run started have failed."""


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def out_of_range(c: Column, lo: float = 0.0, hi: float = 1.0) -> Column:
    """True for a non-NULL value below ``lo`` or above ``hi``."""
    return c.isNotNull() & ((c < F.lit(lo)) | (c > F.lit(hi)))


def any_null(cols: Sequence[str]) -> Column:
    """True when any of ``cols`` is NULL."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def check_range(tables: Sequence[tuple[str, DataFrame, str]], lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    """Non-NULL values outside [lo, hi] per (table, column); NULLs never fail."""
    parts = [
        df.agg(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
            F.count("*").alias("records_checked"), F.coalesce(_count_if(out_of_range(F.col(c), lo, hi)), F.lit(0)).alias("records_failed"),
        )
        for t, df, c in tables
    ]
    return _union(parts)


def check_not_null(tables: Sequence[tuple[str, str, DataFrame, Sequence[str]]]) -> DataFrame:
    """Rows with at least one listed column NULL, per (table, check)."""
    parts = [
        df.agg(
            F.lit(t).alias("table_name"), F.lit(name).alias("check_name"),
            F.count("*").alias("records_checked"), F.coalesce(_count_if(any_null(cols)), F.lit(0)).alias("records_failed"),
        )
        for t, name, df, cols in tables
    ]
    return _union(parts)


def check_row_count(counts: Sequence[tuple[str, DataFrame, DataFrame]]) -> DataFrame:
    """Expected against built row counts; failure rate relative to the built rows (may exceed 1)."""
    parts = []
    for t, expected_rows, built in counts:
        e = expected_rows.agg(F.count("*").alias("expected"))
        a = built.agg(F.count("*").alias("actual"))
        parts.append(e.crossJoin(a).select(F.lit(t).alias("table_name"), "expected", "actual"))
    df = _union(parts)
    failed = F.abs(F.col("expected") - F.col("actual"))
    return df.select(
        "table_name", "expected", "actual", failed.alias("records_failed"),
        (failed == 0).alias("passed"), failure_rate(failed, F.col("actual")).alias("failure_rate"),
    )


def check_one_per_group(standings: DataFrame, expected_groups: DataFrame | None = None) -> DataFrame:
    """(league, season, conference) groups and their count of #1 seeds; ok when exactly one."""
    keys = ["league_id", "season", "conference"]
    seeds = standings.filter(F.col("conference_rank") == 1).groupBy(*keys).agg(F.count("*").alias("seeds"))
    if expected_groups is not None:
        g = expected_groups.select(*keys).distinct()
        seeds = g.join(seeds, [g[k].eqNullSafe(seeds[k]) for k in keys], "left").select(
            *[g[k] for k in keys], F.coalesce(seeds["seeds"], F.lit(0)).alias("seeds")
        )
    return seeds.withColumn("ok", F.col("seeds") == 1)


def failure_rate(failed: Column, checked: Column) -> Column:
    """failed / checked rounded half to even at 3 places; 0.0 when nothing was checked."""
    q = F.try_divide(failed.cast("decimal(20,1)"), checked.cast("decimal(20,1)"))
    return F.coalesce(F.bround(q, 3).cast("double"), F.lit(0.0))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- the report of one analytics build -------------------------------------------
def _check_rows(table: str, agg_df: DataFrame, checks: Sequence[tuple[str, str, str]], run_time: dt.datetime) -> DataFrame:
    """Turn one aggregate row into check rows; ``checks`` = (check_name, checked col, failed col)."""
    entries = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.col(checked).cast("bigint").alias("records_checked"),
            F.col(failed).cast("bigint").alias("records_failed"),
        )
        for name, checked, failed in checks
    ]
    rows = agg_df.select(F.inline(F.array(*entries)))
    return rows.select(
        F.lit(table).alias("table_name"),
        "check_name",
        F.lit(run_time).cast("timestamp_ntz").alias("check_date"),
        (F.col("records_failed") == 0).alias("passed"),
        "records_checked",
        "records_failed",
        failure_rate(F.col("records_failed"), F.col("records_checked")).alias("failure_rate"),
        F.to_json(F.struct("records_checked", "records_failed")).alias("check_details"),
        F.when(
            F.col("records_failed") != 0,
            F.format_string("%d of %d records failed", F.col("records_failed"), F.col("records_checked")),
        ).alias("error_message"),
    )


def zone_checks(zones: DataFrame, run_time: dt.datetime) -> DataFrame:
    """fg_pct_in_range and key_columns_not_null rows for player_shooting_zones."""
    a = zones.agg(
        F.count("*").alias("n"),
        F.coalesce(_count_if(out_of_range(F.col("fg_pct"))), F.lit(0)).alias("bad_range"),
        F.coalesce(_count_if(any_null(["player_id", "season", "zone"])), F.lit(0)).alias("bad_keys"),
    )
    return _check_rows("player_shooting_zones", a, [
        ("fg_pct_in_range", "n", "bad_range"), ("key_columns_not_null", "n", "bad_keys"),
    ], run_time)


def top_seed_check(standings: DataFrame, run_time: dt.datetime) -> DataFrame:
    """The one_top_seed_per_conference row, which needs only the standings."""
    groups = check_one_per_group(standings).agg(
        F.count("*").alias("groups"), F.coalesce(_count_if(F.col("seeds") > 1), F.lit(0)).alias("multi")
    )
    return _check_rows("playoff_upsets", groups, [("one_top_seed_per_conference", "groups", "multi")], run_time)


def upset_checks(upsets: DataFrame, standings: DataFrame, run_time: dt.datetime) -> DataFrame:
    """row_count_matches_expected and opponent_resolved rows of the built table."""
    expected = standings.filter(F.col("conference_rank") == 1).agg(F.count("*").alias("expected"))
    built = upsets.agg(
        F.count("*").alias("n"),
        F.coalesce(_count_if(F.col("lower_seed_team_id").isNull()), F.lit(0)).alias("unresolved"),
    )
    a = expected.crossJoin(built).withColumn(
        "count_gap", F.abs(F.col("expected") - F.col("n"))
    )
    return _check_rows("playoff_upsets", a, [
        ("row_count_matches_expected", "n", "count_gap"),
        ("opponent_resolved", "n", "unresolved"),
    ], run_time)


def profile_checks(profiles: DataFrame, mvp_winners: DataFrame, run_time: dt.datetime) -> DataFrame:
    """row_count_matches_expected, ts_pct_in_range and key_columns_not_null rows."""
    expected = mvp_winners.agg(F.count("*").alias("expected"))
    built = profiles.agg(
        F.count("*").alias("n"),
        F.coalesce(_count_if(out_of_range(F.col("ts_pct"))), F.lit(0)).alias("bad_range"),
        F.coalesce(_count_if(any_null(["season", "player_id", "points_per_game"])), F.lit(0)).alias("bad_keys"),
    )
    a = expected.crossJoin(built).withColumn("count_gap", F.abs(F.col("expected") - F.col("n")))
    return _check_rows("mvp_season_profiles", a, [
        ("row_count_matches_expected", "n", "count_gap"),
        ("ts_pct_in_range", "n", "bad_range"),
        ("key_columns_not_null", "n", "bad_keys"),
    ], run_time)


def gate_failures(check_log: DataFrame, since: dt.datetime) -> DataFrame:
    """Failed checks logged at or after ``since``, with their report line."""
    failed = check_log.filter((F.col("check_date") >= F.lit(since).cast("timestamp_ntz")) & ~F.col("passed"))
    return failed.select(
        "table_name", "check_name", "records_failed", "records_checked",
        F.format_string("%s.%s: %d failed of %d", "table_name", "check_name", "records_failed", "records_checked").alias("line"),
    )


def enforce_gate(failures: DataFrame) -> None:
    """Raise :class:`QualityGateError` listing every failure; return quietly when there is none.

    The failure set is at most one row per check, so it is collected to the driver.
    """
    lines = [r["line"] for r in failures.orderBy("table_name", "check_name").select("line").collect()]
    if lines:
        raise QualityGateError("Data quality checks failed: " + "; ".join(lines))


# -- declared constraints of the store --------------------------------------------
UNIQUE_KEYS = [
    ("raw_games", ["game_id"]),
    ("raw_season_standings", ["season", "team_id"]),
    ("raw_playoff_games", ["game_id", "team_id"]),
    ("raw_shot_zone_splits", ["player_id", "season", "zone"]),
    ("mvp_winners", ["league_id", "season"]),
    ("teams", ["team_id"]),
]
TEAM_REFERENCES = [("raw_games", ["home_team_id", "away_team_id"]), ("mvp_winners", ["team_id"])]
REQUIRED = [("teams", "team_name"), ("teams", "team_abbr")]
LENGTH_LIMITS = [
    ("teams", "conference", 10),
    ("raw_season_standings", "conference", 10),
    ("raw_playoff_games", "matchup", 20),
    ("raw_playoff_games", "win_loss", 1),
    ("raw_games", "game_status", 20),
]


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations per declared constraint: unique keys, team references, required fields, lengths."""
    teams = tables["teams"]
    team_ids = teams.select(F.col("team_id").alias("_ref")).distinct()
    parts: list[DataFrame] = []

    def summary(t: str, name: str, df: DataFrame, bad: Column) -> DataFrame:
        return df.agg(
            F.lit(t).alias("table_name"), F.lit(name).alias("constraint_name"),
            F.count("*").alias("rows_checked"), F.coalesce(_count_if(bad), F.lit(0)).alias("violations"),
        )

    for t, keys in UNIQUE_KEYS:
        df = tables[t]
        counted = df.groupBy(*keys).agg(F.count("*").alias("_k"))
        parts.append(counted.agg(
            F.lit(t).alias("table_name"), F.lit("unique:" + ",".join(keys)).alias("constraint_name"),
            F.coalesce(F.sum("_k"), F.lit(0)).cast("bigint").alias("rows_checked"),
            F.coalesce(F.sum(F.when(F.col("_k") > 1, F.col("_k"))), F.lit(0)).cast("bigint").alias("violations"),
        ))
    for t, cols in TEAM_REFERENCES:
        df = tables[t]
        bad = F.lit(False)
        for i, c in enumerate(cols):
            ref = team_ids.select(F.col("_ref").alias(f"_ref{i}"))
            df = df.join(ref, df[c] == ref[f"_ref{i}"], "left")
            bad = bad | (F.col(c).isNotNull() & F.col(f"_ref{i}").isNull())
        parts.append(summary(t, "team_ref:" + ",".join(cols), df, bad))
    for t, c in REQUIRED:
        parts.append(summary(t, f"not_null:{c}", tables[t], F.col(c).isNull()))
    for t, c, n in LENGTH_LIMITS:
        parts.append(summary(t, f"length:{c}", tables[t], F.length(c) > n))
    return _union(parts)
