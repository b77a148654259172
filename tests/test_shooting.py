"""Shooting-zone operators on small hand-built inputs, including odd rows."""

from __future__ import annotations

import json

from courtside.operators import shooting as ops
from courtside.sources.tables import Tables

SPLITS = (
    "player_id bigint, player_name string, season string, zone string, fga int, fgm int, "
    "fg_pct decimal(5,3), raw_data string, league_id string"
)


def splits(spark, rows):
    out = []
    for pid, zone, fga, fgm, pct in rows:
        raw = json.dumps({"row": [pid, f"P{pid}", 1610612737 + pid, "AAA"]})
        out.append((pid, f"P{pid}", "2023-24", zone, fga, fgm, pct, raw, "00"))
    from decimal import Decimal
    out = [r[:6] + (None if r[6] is None else Decimal(r[6]),) + r[7:] for r in out]
    return spark.createDataFrame(out, SPLITS)


def test_worked_example(spark):
    df = splits(spark, [
        (1, "Restricted Area", 150, 90, "0.600"), (1, "Mid-Range", 50, 20, "0.400"),
        (2, "Restricted Area", 100, 50, "0.500"), (2, "Mid-Range", 99, 33, "0.333"),
        (3, "Restricted Area", 250, 175, "0.700"), (3, "Mid-Range", 0, 0, None),
    ])
    league = {r["zone"]: r for r in ops.league_zone_stats(df).collect()}
    assert float(league["Restricted Area"]["league_fg_pct"]) == 0.630
    assert float(league["Restricted Area"]["league_attempt_share"]) == 0.770
    assert float(league["Mid-Range"]["league_fg_pct"]) == 0.356
    assert float(league["Mid-Range"]["league_attempt_share"]) == 0.230
    zones = ops.shooting_zones(df)
    got = {(r["player_id"], r["zone"]): r for r in zones.collect()}
    assert set(p for p, _ in got) == {1, 3}
    assert float(got[(1, "Restricted Area")]["zone_frequency"]) == 0.750
    assert float(got[(3, "Mid-Range")]["zone_frequency"]) == 0.0
    assert got[(1, "Mid-Range")]["team_id"] == 1610612738
    pct = {(r["player_id"], r["zone"]): r["percentile"] for r in ops.zone_percentiles(zones).collect()}
    assert pct[(1, "Restricted Area")] == 0 and pct[(3, "Restricted Area")] == 100
    assert pct[(1, "Mid-Range")] == 0 and pct[(3, "Mid-Range")] is None


def test_null_fga_counts_as_zero_and_gives_null_share(spark):
    df = splits(spark, [(7, "Restricted Area", 200, 100, "0.500"), (7, "Mid-Range", None, None, None)])
    got = {r["zone"]: r for r in ops.shooting_zones(df).collect()}
    assert got["Mid-Range"]["zone_frequency"] is None
    assert float(got["Restricted Area"]["zone_frequency"]) == 1.0


def test_half_even_tie(spark):
    # 1 / 80 = 0.0125 exactly: half to even gives 0.012.
    df = splits(spark, [(5, "Restricted Area", 1, 0, "0.000"), (5, "Mid-Range", 79, 1, "0.013"),
                        (6, "Restricted Area", 200, 1, "0.005")])
    share = {r["zone"]: r for r in ops.qualified_zone_shares(df, min_fga=80).collect() if r["player_id"] == 5}
    assert float(share["Restricted Area"]["zone_frequency"]) == 0.012


def test_fg_pct_range_example(spark):
    from decimal import Decimal
    df = spark.createDataFrame([(Decimal(v),) for v in ["0.010", "0.020", "0.020", "0.040"]], "fg_pct decimal(5,3)")
    r = ops.zone_fg_pct_range(df).first()
    assert abs(r["p05"] - 1.15) < 1e-9 and abs(r["p95"] - 3.7) < 1e-9
    empty = ops.zone_fg_pct_range(df.limit(0)).first()
    assert empty["p05"] is None and empty["p95"] is None


def test_signature_zones_ties_and_nulls(spark):
    from decimal import Decimal
    rows = [(1, "2023-24", "Mid-Range", Decimal("0.300"), Decimal("0.400")),
            (1, "2023-24", "In The Paint (Non-RA)", Decimal("0.300"), None),
            (2, "2023-24", "Mid-Range", None, None)]
    df = spark.createDataFrame(rows, "player_id bigint, season string, zone string, zone_frequency decimal(5,3), fg_pct decimal(5,3)")
    got = {r["player_id"]: r for r in ops.signature_zones(df).collect()}
    assert got[1]["top_volume_zone"] == "In The Paint (Non-RA)"
    assert got[1]["top_accuracy_zone"] == "Mid-Range"
    assert got[2]["top_volume_zone"] is None and got[2]["top_accuracy_fg_pct"] is None


def test_zone_rows_are_never_dealt_by_league_and_zone(spark, sf001):
    """Even without automatic broadcasts a league's zone figures reach the zone rows, not the other way round."""
    from courtside.plans import shooting

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = ops.shooting_zones(Tables(spark, sf001).raw_shot_zone_splits)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "hashpartitioning(league_id" not in plan and shooting.zone_profile(spark, sf001).count() > 0
