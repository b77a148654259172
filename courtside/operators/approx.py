"""Approximate rank, quantile and distinct-count operators with stated error bounds.

These trade exactness for bounded state on very large leagues:

* zone percentiles come from a Greenwald-Khanna quantile summary per
  (league, season, zone) (``percentile_approx``), read back as an empirical
  CDF, whatever the size of the group;
* the 5th/95th accuracy percentiles use one quantile summary over the table;
* distinct players use HLL sketches (``hll_sketch_agg``), which are exact for
  small sets and mergeable across partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.ingest import player_stat_rows

# Quantile grid and summary accuracy: rank error <= n / GRID + n / ACCURACY.
GRID = 2000
ACCURACY = 20000
HLL_LG_K = 14


def approx_zone_percentiles(zones: DataFrame) -> DataFrame:
    """Percentiles within one point of the exact ``100 * r / (n - 1)``; ties equal, order kept."""
    group = ["league_id", "season", "zone"]
    vals = zones.filter(F.col("fg_pct").isNotNull())
    probs = [i / GRID for i in range(GRID + 1)]
    summary = vals.groupBy(*group).agg(
        F.count("*").alias("_n"),
        F.percentile_approx(F.col("fg_pct").cast("double"), probs, ACCURACY).alias("_q"),
    )
    distinct_vals = vals.select(*group, "fg_pct").distinct()
    j = distinct_vals.join(summary, group)
    v = F.col("fg_pct").cast("double")
    # Estimated rows strictly below v: share of grid quantiles below v, times n.
    below_share = F.size(F.filter(F.col("_q"), lambda x: x < v)).cast("double") / F.lit(GRID + 1)
    est_r = below_share * F.col("_n")
    approx_pct = F.when(F.col("_n") <= 1, F.lit(0.0)).otherwise(F.lit(100.0) * est_r / (F.col("_n") - 1))
    ranked = j.select(*group, "fg_pct", F.bround(approx_pct, 0).cast("int").alias("percentile"))
    return zones.join(ranked, group + ["fg_pct"], "left").select(
        "player_id", "season", "zone", "league_id", "fg_pct",
        F.when(F.col("fg_pct").isNotNull(), F.col("percentile")).cast("int").alias("percentile"),
    )


def approx_zone_fg_pct_range(zones: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """Input values whose ranks lie within ``rank_error * n`` of the 5th and 95th percentile positions."""
    accuracy = max(int(2 / rank_error), 100)
    v = (F.col("fg_pct") * 100).cast("double")
    q = zones.filter(F.col("fg_pct").isNotNull()).agg(
        F.percentile_approx(v, [0.05, 0.95], accuracy).alias("q"), F.count("*").alias("n")
    )
    return q.select(
        F.when(F.col("n") > 0, F.get("q", 0)).alias("p05"),
        F.when(F.col("n") > 0, F.get("q", 1)).alias("p95"),
    )


def approx_distinct_players(payloads: DataFrame, splits: DataFrame) -> DataFrame:
    """Estimated distinct players per (league, season) in player-stat landings and in shot data."""
    stats = player_stat_rows(payloads).filter(F.col("player_id").isNotNull()).groupBy("league_id", "season").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("player_id", HLL_LG_K)).alias("stats_players")
    )
    shots = splits.groupBy("league_id", "season").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("player_id", HLL_LG_K)).alias("shot_players")
    )
    j = stats.join(shots, ["league_id", "season"], "full_outer")
    return j.select(
        "league_id", "season",
        F.coalesce("stats_players", F.lit(0)).cast("bigint").alias("stats_players"),
        F.coalesce("shot_players", F.lit(0)).cast("bigint").alias("shot_players"),
    )
