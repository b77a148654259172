"""Award-winner views, quality checks and the gate on small hand-built inputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from courtside.operators import awards as ops
from courtside.operators import quality as q


def test_true_shooting_examples(spark):
    df = spark.createDataFrame(
        [(Decimal("30.1"), Decimal("20.2"), Decimal("5.1")), (Decimal("14.0"), Decimal("11.0"), Decimal("3.0")),
         (Decimal("10.0"), Decimal("0"), Decimal("0"))],
        "p decimal(5,1), a decimal(5,1), t decimal(5,1)",
    )
    got = [r[0] for r in df.select(ops.true_shooting(df.p, df.a, df.t)).collect()]
    assert got == [Decimal("0.671"), Decimal("0.568"), None]


def test_average_rank_percentiles(spark):
    df = spark.createDataFrame([("L", float(v)) for v in [1, 2, 2, 4]] + [("L", None)], "league_id string, pts double")
    got = sorted((r[0] is None, r[0]) for r in df.select(ops.average_rank_percentile("pts", ["league_id"])).collect())
    assert [v for _, v in got] == [25, 62, 62, 100, None]


def test_radar_is_not_clamped(spark):
    listing = spark.createDataFrame(
        [("2023-24", 1, 36.1, 10.0, 8.0, 60.0, 70.0, 14.0, 4.0, 3.0, 55.0)],
        "season string, player_id bigint, pts double, reb double, ast double, ts_pct double, win_pct double, "
        "league_avg_pts double, league_avg_reb double, league_avg_ast double, league_avg_ts_pct double",
    )
    got = {r["metric"]: r for r in ops.mvp_radar(listing).collect()}
    assert got["PTS"]["player_scaled"] == 106 and got["PTS"]["league_scaled"] == -5
    assert got["Win%"]["league_value"] == 50.0 and got["Win%"]["league_scaled"] == 20


def test_reconcile_seed_ids(spark):
    # Invented names and ids for the test.
    winners = spark.createDataFrame(
        [("2023-24", "00", 1, "Ana Petrovic", None, None), ("2023-24", "L1", 5, "Bo Lin", None, None),
         ("2023-24", "L2", 7, "Cy Doe", None, None)],
        "season string, league_id string, player_id bigint, player_name string, team_id bigint, team_abbr string",
    )
    lines = spark.createDataFrame(
        [("00", "2023-24", 2, "Ana Petrović"), ("00", "2023-24", 3, "Ana Petrovic"), ("L1", "2023-24", 5, "Bo Lin"),
         ("L2", "2023-24", 8, "Cy  Doe")],
        "league_id string, season string, player_id bigint, PLAYER_NAME string",
    )
    got = {r["league_id"]: (r["status"], r["matches"], r["corrected_id"]) for r in ops.reconcile_seed_ids(winners, lines).collect()}
    assert got == {"00": ("ambiguous", 2, None), "L1": ("ok", 1, 5), "L2": ("unmatched", 0, None)}
    one = lines.filter("player_id != 3")
    got = {r["league_id"]: (r["status"], r["corrected_id"]) for r in ops.reconcile_seed_ids(winners, one).collect()}
    assert got["00"] == ("corrected", 2)


def test_row_count_check_rate_can_exceed_one(spark):
    expected = spark.range(10)
    built = spark.range(4)
    r = q.check_row_count([("mvp_season_profiles", expected, built)]).first()
    assert (r["records_failed"], r["passed"], r["failure_rate"]) == (6, False, 1.5)


def test_one_seed_check_sees_only_seeded_groups(spark):
    s = spark.createDataFrame(
        [("00", "s", "East", 1), ("00", "s", "East", 1), ("00", "s", "West", 2)],
        "league_id string, season string, conference string, conference_rank int",
    )
    got = q.check_one_per_group(s).collect()
    assert [(r["conference"], r["seeds"], r["ok"]) for r in got] == [("East", 2, False)]
    groups = spark.createDataFrame([("00", "s", "East"), ("00", "s", "West")], "league_id string, season string, conference string")
    got = {r["conference"]: (r["seeds"], r["ok"]) for r in q.check_one_per_group(s, groups).collect()}
    assert got == {"East": (2, False), "West": (0, False)}


def test_gate_counts_checks_since_run_start(spark):
    t = dt.datetime(2025, 4, 1)
    log = spark.createDataFrame(
        [("a", "x", t - dt.timedelta(seconds=1), False, 10, 2, 0.2, None, None),
         ("b", "y", t, False, 5, 1, 0.2, None, None), ("c", "z", t, True, 5, 0, 0.0, None, None)],
        q.CHECK_LOG_SCHEMA,
    )
    failures = q.gate_failures(log, since=t)
    assert [r["line"] for r in failures.collect()] == ["b.y: 1 failed of 5"]
    with pytest.raises(q.QualityGateError, match="Data quality checks failed: b.y: 1 failed of 5"):
        q.enforce_gate(failures)
    q.enforce_gate(q.gate_failures(log, since=t + dt.timedelta(days=1)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reconcile_seed_ids_matches_model(spark, folder):
    import os

    from courtside.functions.text import fold_text
    from courtside.plans import awards
    from tests import brute
    from tests.conftest import data_root

    d = os.path.join(data_root(), folder)
    lines = brute.current_lines(d)
    want = {}
    for w in brute.table(d, "mvp_winners"):
        key = (w["league_id"], w["season"])
        if key in want:
            continue
        hits = [pid for (lg, s, pid), r in lines.items()
                if (lg, s) == key and fold_text(r.get("PLAYER_NAME")) == fold_text(w["player_name"])]
        if w["player_id"] in hits:
            status, cid = "ok", w["player_id"]
        elif len(hits) == 1:
            status, cid = "corrected", hits[0]
        else:
            status, cid = ("ambiguous" if hits else "unmatched"), None
        want[key] = (len(hits), status, cid)
    got = {(r["league_id"], r["season"]): (r["matches"], r["status"], r["corrected_id"])
           for r in awards.reconcile_seed_ids(spark, d).collect()}
    assert got == want


def made_up_profiles(spark):
    """Two winners of one league with round figures, one without accuracy."""
    D = Decimal
    rows = [("2021-22", 1, "L", "Al One", D("20.0"), D("5.0"), D("4.0"), D("0.500"), D("0.400"), D("0.600"), None, None, 50, 1, D("0.610"), D("10.0"), D("4.0"), D("2.0"), D("0.550")),
            ("2022-23", 2, "L", "Bo Two", D("25.0"), D("6.0"), D("8.0"), D("0.450"), None, D("0.570"), None, None, 60, 2, D("0.732"), D("12.5"), D("4.4"), D("2.5"), None)]
    types = ("season string, player_id bigint, league_id string, player_name string, points_per_game decimal(5,1), rebounds_per_game decimal(5,1), "
             "assists_per_game decimal(5,1), fg_pct decimal(5,3), three_pt_pct decimal(5,3), ts_pct decimal(5,3), player_efficiency_rating decimal(5,2), "
             "win_shares decimal(6,2), team_wins int, team_seed int, team_win_pct decimal(5,3), league_avg_pts decimal(5,1), league_avg_reb decimal(5,1), "
             "league_avg_ast decimal(5,1), league_avg_ts_pct decimal(5,3)")
    return spark.createDataFrame(rows, types)


def test_listing_and_era_index_values(spark):
    winners = spark.createDataFrame([("2021-22", "L", 1, "Al One", 7, "AAA"), ("2022-23", "L", 2, "Bo Two", 8, "BBB")],
                                    "season string, league_id string, player_id bigint, player_name string, team_id bigint, team_abbr string")
    teams = spark.createDataFrame([(7, "AAA"), (8, "BBB")], "team_id bigint, team_abbr string")
    listing = ops.mvp_listing(made_up_profiles(spark), winners, teams)
    assert [tuple(r) for r in listing.collect()] == [
        ("2022-23", 2, "L", "Bo Two", 8, "BBB", 25.0, 6.0, 8.0, 57.0, 73.2, 12.5, 4.4, 2.5, None),
        ("2021-22", 1, "L", "Al One", 7, "AAA", 20.0, 5.0, 4.0, 60.0, 61.0, 10.0, 4.0, 2.0, 55.0)]
    index = {r["season"]: (r["pts_index"], r["ts_index"]) for r in ops.mvp_era_index(listing).collect()}
    assert index == {"2021-22": (100.0, 100.0), "2022-23": (125.0, 95.0)}


def test_range_and_null_checks_count_bad_rows(spark):
    table = spark.createDataFrame([(1, 0.5), (2, 1.5), (3, -0.1), (None, None), (5, 1.0)], "k int, v double")
    assert [tuple(r) for r in q.check_range([("t", table, "v"), ("none", table.limit(0), "v")]).collect()] == [("t", "v", 5, 2), ("none", "v", 0, 0)]
    assert [tuple(r) for r in q.check_not_null([("t", "keys", table, ["k"]), ("t", "both", table, ["k", "v"])]).collect()] == [("t", "keys", 5, 1), ("t", "both", 5, 1)]


def test_quality_report_counts_what_is_wrong(spark):
    """Figures of the profile checks from made-up profiles: one true-shooting ratio out of range, one winner without a profile."""
    profiles = made_up_profiles(spark).withColumn("ts_pct", (F.col("ts_pct") * 2).cast("decimal(5,3)")).where("player_id = 1")
    winners = spark.createDataFrame([("2021-22", "L"), ("2022-23", "L")], "season string, league_id string")
    rows = q.profile_checks(profiles, winners, dt.datetime(2025, 4, 1)).collect()
    assert {(r["records_checked"], r["records_failed"], r["passed"]) for r in rows} == {(1, 0, True), (1, 1, False)}


def test_figures_are_rounded_once(spark):
    from courtside.functions.cells import to_round
    from courtside.functions.numeric import half_away, half_even

    cells = spark.createDataFrame([("0.6134999999",), ("0.6135",), ("0.6125",)], "v string")
    assert [tuple(map(str, r)) for r in cells.select(half_away(to_round(F.col("v")), 3), half_even(to_round(F.col("v")), 3)).collect()] == [
        ("0.613", "0.613"), ("0.614", "0.614"), ("0.613", "0.612")]
