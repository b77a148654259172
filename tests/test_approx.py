"""Approximate operators stay within their stated bounds of the exact answers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from courtside.operators import approx
from courtside.operators import shooting as ops
from courtside.sources.tables import Tables
from tests.conftest import data_root


def _zones(spark, folder="sf0.01"):
    return ops.shooting_zones(Tables(spark, os.path.join(data_root(), folder)).raw_shot_zone_splits)


def test_approx_percentiles_within_one_point(spark):
    z = _zones(spark)
    exact = ops._value_ranks(z, ["league_id", "season", "zone"], "fg_pct")
    got = approx.approx_zone_percentiles(z).join(exact, ["league_id", "season", "zone", "fg_pct"], "left")
    p = F.when(F.col("_n") == 1, F.lit(0.0)).otherwise(100.0 * F.col("_r") / (F.col("_n") - 1))
    worst = got.filter(F.col("fg_pct").isNotNull()).agg(F.max(F.abs(F.col("percentile") - p))).first()[0]
    assert worst <= 1.0
    assert got.filter(F.col("fg_pct").isNull() & F.col("percentile").isNotNull()).count() == 0
    # Equal values share a percentile; higher values never rank lower.
    per_value = got.groupBy("league_id", "season", "zone", "fg_pct").agg(F.countDistinct("percentile").alias("k"))
    assert per_value.filter("k > 1").count() == 0


def test_approx_percentiles_take_one_path_for_all_group_sizes(spark):
    sizes = (1, 2, 3, 50, 399, 400, 1000)
    z = spark.createDataFrame([(k, str(n), "z", "l", k / 1000) for n in sizes for k in range(n)], "player_id bigint, season string, zone string, league_id string, fg_pct double")
    got = approx.approx_zone_percentiles(z.withColumn("fg_pct", F.col("fg_pct").cast("decimal(5,3)")))
    assert "Window" not in got._jdf.queryExecution().optimizedPlan().toString()
    rows = got.collect()
    assert len(rows) == sum(sizes)
    assert all(abs(r.percentile - 100 * r.player_id / max(int(r.season) - 1, 1)) <= 1 for r in rows)


def test_approx_range_ranks_within_bound(spark):
    z = _zones(spark)
    vals = sorted(float(r[0]) * 100 for r in z.filter("fg_pct IS NOT NULL").select("fg_pct").collect())
    n = len(vals)
    r = approx.approx_zone_fg_pct_range(z).first()
    for q, v in ((0.05, r["p05"]), (0.95, r["p95"])):
        ranks = [i for i, x in enumerate(vals) if abs(x - v) < 1e-9]
        assert ranks and min(abs(i - q * (n - 1)) for i in ranks) <= 0.01 * n


def test_approx_distinct_players_within_five_percent(spark):
    t = Tables(spark, os.path.join(data_root(), "sf0.01"))
    got = {(r["league_id"], r["season"]): r for r in approx.approx_distinct_players(t.payloads, t.raw_shot_zone_splits).collect()}
    exact = {(r["league_id"], r["season"]): r["n"] for r in
             t.raw_shot_zone_splits.groupBy("league_id", "season").agg(F.countDistinct("player_id").alias("n")).collect()}
    for k, n in exact.items():
        est = got[k]["shot_players"]
        assert (est == n) if n < 100 else abs(est - n) <= 0.05 * n
