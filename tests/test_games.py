"""Team form and game operators on small hand-built inputs."""

from __future__ import annotations

import datetime as dt

from courtside.operators import games as ops

RAW = (
    "game_id string, league_id string, game_date date, season string, home_team_id bigint, away_team_id bigint, "
    "home_team_score int, away_team_score int, game_status string"
)
T1, T2 = 1610612737, 1610612738


def raw(spark, rows):
    return spark.createDataFrame(rows, RAW)


def test_worked_team_form(spark):
    d = dt.date(2024, 1, 1)
    games = raw(spark, [
        ("g1", "00", d, "2023-24", T1, T2, 100, 90, "final"),
        ("g2", "00", d + dt.timedelta(1), "2023-24", T2, T1, 101, 99, "final"),
        ("g3", "00", d + dt.timedelta(2), "2023-24", T1, T2, 95, 95, "final"),
        ("g4", "00", d + dt.timedelta(3), "2023-24", T2, T1, 88, 111, "final"),
        ("g5", "00", d + dt.timedelta(4), "2023-24", T1, T2, None, None, "scheduled"),
    ])
    stats = ops.team_stats(ops.clean_games(games)).filter(f"team_id = {T1}").orderBy("stat_date").collect()
    got = [(r["wins"], r["losses"], float(r["win_pct"]), float(r["avg_points"]), float(r["avg_opp_points"]),
            float(r["point_diff"]), r["home_record"], r["away_record"], r["last_5_record"]) for r in stats]
    assert got == [
        (1, 0, 1.0, 100.0, 90.0, 10.0, "1-0", "0-0", "1-0"),
        (1, 1, 0.5, 99.5, 95.5, 4.0, "1-0", "0-1", "1-1"),
        (1, 2, 0.333, 98.0, 95.3, 2.7, "1-1", "0-1", "1-2"),
        (2, 2, 0.5, 101.3, 93.5, 7.8, "1-1", "1-1", "2-2"),
    ]


def test_daily_standings_keep_idle_teams_and_ignore_later_games(spark):
    d = [dt.date(2024, 1, k) for k in (1, 2, 5)]
    games = [
        ("g1", "00", d[0], "2023-24", 1, 2, 100, 90, "final"),
        ("g2", "00", d[1], "2023-24", 3, 2, 80, 80, "final"),
        ("g3", "00", d[2], "2023-24", 2, 9, 101, 99, "final"),
    ]
    teams = spark.createDataFrame([(1, "East"), (2, "East"), (3, "East"), (9, None)], "team_id bigint, conference string")

    def table(rows):
        found = ops.daily_standings(ops.team_game_results(ops.clean_games(raw(spark, rows))), teams).collect()
        return {(r["day"].day, r["team_id"]): (r["wins"], r["losses"], r["place"], float(r["games_back"])) for r in found}

    whole = table(games)
    assert whole == {
        (1, 1): (1, 0, 1, 0.0), (1, 2): (0, 1, 2, 1.0),
        (2, 1): (1, 0, 1, 0.0), (2, 2): (0, 2, 2, 1.5), (2, 3): (0, 1, 2, 1.0),
        (5, 1): (1, 0, 1, 0.0), (5, 2): (1, 2, 2, 1.0), (5, 3): (0, 1, 3, 1.0),
    }
    assert table(games[:2]) == {k: v for k, v in whole.items() if k[0] < 5}


def test_same_day_games_share_cumulative_values_and_keep_last(spark):
    d = dt.date(2024, 1, 1)
    games = raw(spark, [
        ("a1", "00", d, "2023-24", T1, T2, 100, 90, "final"),
        ("a2", "00", d, "2023-24", T1, T2, 80, 90, "final"),
    ])
    rec = ops.running_record(ops.team_game_results(ops.clean_games(games))).filter(f"team_id = {T1}").collect()
    assert {(r["games_played"], r["wins"]) for r in rec} == {(2, 1)}
    stats = ops.team_stats(ops.clean_games(games)).filter(f"team_id = {T1}").collect()
    assert len(stats) == 1 and stats[0]["last_5_record"] == "1-1"


def test_season_resets(spark):
    games = raw(spark, [
        ("b1", "00", dt.date(2023, 3, 1), "2022-23", T1, T2, 100, 90, "final"),
        ("b2", "00", dt.date(2023, 11, 1), "2023-24", T1, T2, 80, 90, "final"),
    ])
    rec = {r["season"]: r for r in ops.running_record(ops.team_game_results(ops.clean_games(games))).filter(f"team_id = {T1}").collect()}
    assert rec["2023-24"]["games_played"] == 1 and rec["2023-24"]["wins"] == 0


def test_tie_loses_for_both_and_winner_null(spark):
    games = raw(spark, [("c1", "00", dt.date(2024, 1, 1), "2023-24", T1, T2, 95, 95, "final")])
    clean = ops.clean_games(games).first()
    assert clean["winner_id"] is None and clean["point_differential"] == 0
    res = ops.team_game_results(ops.clean_games(games)).collect()
    assert all(not r["won"] for r in res)


def test_purge_keeps_null_ids_and_is_idempotent(spark):
    bad = 1610616833
    games = raw(spark, [
        ("p1", "00", dt.date(2024, 1, 1), "2023-24", T1, bad, 90, 80, "final"),
        ("p2", "00", dt.date(2024, 1, 1), "2023-24", T1, T2, 90, 80, "final"),
        ("p3", "00", dt.date(2024, 1, 1), "2023-24", None, T2, 90, 80, "final"),
    ])
    once = ops.purge_games(games)
    assert sorted(r["game_id"] for r in once.collect()) == ["p2", "p3"]
    assert ops.purge_games(once).count() == 2


def test_unknown_ids_count_a_game_once(spark):
    teams = spark.createDataFrame([(T1, True), (T2, None)], "team_id bigint, is_active boolean")
    games = raw(spark, [
        ("u1", "00", dt.date(2024, 1, 1), "2023-24", T2, T2, 1, 2, "final"),
        ("u2", "00", dt.date(2024, 1, 1), "2023-24", T1, 99, 1, 2, "final"),
    ])
    got = {r["team_id"]: r["games"] for r in ops.unknown_team_ids(games, teams).collect()}
    assert got == {T2: 1, 99: 1}


def test_select_game_window(spark):
    games = raw(spark, [
        ("w1", "00", dt.date(2025, 3, 30), "2024-25", T1, T2, 1, 2, "final"),
        ("w2", "00", dt.date(2025, 4, 10), "2024-25", T1, T2, None, None, "scheduled"),
        ("w3", "00", dt.date(2024, 4, 1), "2023-24", T1, T2, 1, 2, "final"),
    ])
    got = {(r["window"], r["game_id"]) for r in ops.select_game_window(games).collect()}
    assert got == {("history", "w1"), ("recent", "w1"), ("upcoming", "w2")}
    season = {(r["window"], r["game_id"]) for r in ops.select_game_window(games, season="2023-24", days=None).collect()}
    assert ("history", "w3") in season
