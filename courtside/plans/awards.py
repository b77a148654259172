"""Award-winner jobs: league averages, ``mvp_season_profiles`` and the views read from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.operators import awards as ops
from courtside.operators import ingest
from courtside.operators import quality as q
from courtside.operators import shooting
from courtside.plans.common import RUN_TIME, derived, player_averages, player_lines
from courtside.plans.ingest import merge_averages
from courtside.sources.store import job_store
from courtside.sources.tables import Tables

LISTING_COLUMNS = [
    "season", "player_id", "league_id", "name", "team_id", "team", "pts", "reb", "ast", "ts_pct", "win_pct",
    "league_avg_pts", "league_avg_reb", "league_avg_ast", "league_avg_ts_pct",
]


def league_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rotation-player averages per league and season, upserted into raw_league_season_averages."""
    averages = player_averages(spark, data_dir)
    store = job_store(spark, "league_averages", data_dir)
    return merge_averages(store, averages, Tables(spark, data_dir).payloads).select(*averages.columns)


def lines_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each seeded winner's current per-game line from the landings (not written)."""
    t = Tables(spark, data_dir)
    return ingest.winner_lines(t.payloads, t.mvp_winners, player_lines(spark, data_dir))


def profiles_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current MVP profiles, built anew only when landings, winners or standings have changed."""
    t = Tables(spark, data_dir)
    return derived(spark, data_dir, "mvp_season_profiles", ["payloads", "mvp_winners", "raw_season_standings"], lambda: ops.mvp_profiles(
        lines_of(spark, data_dir), t.mvp_winners, t.raw_season_standings, player_averages(spark, data_dir)))


def build_mvp_profiles(spark: SparkSession, data_dir: str, store=None, run_time=RUN_TIME) -> tuple[DataFrame, bool]:
    """Replace ``mvp_season_profiles`` whole and log its checks; empty input keeps the old table.

    A winner has a profile exactly when a line is found, so no profiles mean no input.
    """
    store = store or job_store(spark, "mvp_profiles", data_dir)
    built = profiles_of(spark, data_dir).select(*ops.PROFILE_COLUMNS)
    if built.isEmpty():
        return store.read_or("mvp_season_profiles", built), False
    table = store.write("mvp_season_profiles", built)
    store.append("data_quality_checks", q.profile_checks(table, Tables(spark, data_dir).mvp_winners, run_time))
    return table, True


def mvp_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write mvp_season_profiles and log its checks."""
    return build_mvp_profiles(spark, data_dir)[0]


def listing_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winner listing with internal columns, for the views below."""
    t = Tables(spark, data_dir)
    return ops.mvp_listing(profiles_of(spark, data_dir), t.mvp_winners, t.teams)


def mvp_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winner profiles with team code and ratios in percent, newest season first."""
    return listing_of(spark, data_dir).select(*LISTING_COLUMNS)


def mvp_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each winning season ranks among the league's winning seasons."""
    return ops.mvp_percentiles(listing_of(spark, data_dir))


def mvp_era_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winner scoring and true shooting against the league's earliest winning season."""
    return ops.mvp_era_index(listing_of(spark, data_dir))


def mvp_radar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winner metrics scaled to fixed bounds for a radar view."""
    return ops.mvp_radar(listing_of(spark, data_dir))


def mvp_radar_versus(spark: SparkSession, data_dir: str, season: str | None = None, other_season: str | None = None) -> DataFrame:
    """Each winning season beside every other one of its league on the radar's metrics."""
    return ops.mvp_radar_versus(listing_of(spark, data_dir), season, other_season)


def reconcile_seed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand-entered winner ids checked against the stats by accent-free name."""
    t = Tables(spark, data_dir)
    return ops.reconcile_seed_ids(t.mvp_winners, player_lines(spark, data_dir))


def mvp_shooting_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winners' court-zone profiles against the league."""
    t = Tables(spark, data_dir)
    profile = shooting.zone_profile(shooting.shooting_zones(t.raw_shot_zone_splits))
    return ops.mvp_shooting_zones(t.mvp_winners, profile)


def player_stat_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season-over-season change of every player's current per-game line."""
    lines = ingest.typed_player_lines(player_lines(spark, data_dir))
    return ops.player_stat_trends(lines)


def suggest_seed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three players of the season whose names are closest to a hand-entered winner's."""
    t = Tables(spark, data_dir)
    return ops.suggest_seed_ids(t.mvp_winners, player_lines(spark, data_dir))
