"""Playoff rounds and #1-seed outcomes: every case of the outcome rules."""

from __future__ import annotations

import datetime as dt

from courtside.operators import playoffs as ops

GAMES = "game_id string, season string, game_date date, team_id bigint, opponent_team_id bigint, win_loss string"
STAND = "season string, team_id bigint, league_id string, conference string, conference_rank int"


def series(team, season, plan):
    """plan: list of (opponent, results string like 'LWLLL')."""
    rows, day = [], 0
    for opp, res in plan:
        for ch in res:
            day += 1
            rows.append((f"{team}-{day}", season, dt.date(2024, 4, 1) + dt.timedelta(day), team, opp, ch))
    return rows


def run(spark, games, standings):
    g = spark.createDataFrame(games, GAMES)
    s = spark.createDataFrame(standings, STAND)
    out = ops.playoff_upsets(s, ops.playoff_rounds(g))
    return {r["higher_seed_team_id"]: r for r in ops.label_upsets(out).collect()}, {
        r["higher_seed_team_id"]: r for r in out.collect()}


def test_outcome_cases(spark):
    games = (
        series(1, "s", [(17, "WLLLL")])               # lost round 1
        + series(2, "s", [(18, "WWLL")])              # unfinished tie: a loss
        + series(3, "s", [(19, "WWWW"), (14, "WWWLLLL")])  # lost round 2 to rank 4
        + series(4, "s", [(20, "WWWWL"), (15, "WWWWLL"), (21, "LLLL")])  # reached the finals
        + series(5, "s", [(22, "WWWW"), (99, "WWLLLL")])   # lost round 2 to an unranked team
        + series(6, "s", [(23, "WWWWLL")])            # won round 1, no round 2
    )
    standings = [("s", t, "00", "East", 1) for t in range(1, 8)] + [
        ("s", 14, "00", "East", 4), ("s", 15, "00", "East", 5), ("s", 17, "00", "East", 7)]
    labelled, raw = run(spark, games, standings)
    assert set(labelled) == {1, 2, 3, 4, 5}
    assert (raw[1]["round"], raw[1]["lower_seed_rank"], raw[1]["upset_margin"], raw[1]["series_result"]) == ("Round 1", 8, 7, "1-4")
    assert labelled[1]["result"] == "Eliminated in Round 1, 4-1"
    assert labelled[2]["result"] == "Eliminated in Round 1, 2-2"
    assert (raw[3]["round"], raw[3]["lower_seed_rank"], raw[3]["upset_margin"]) == ("Round 2", 4, 3)
    assert labelled[3]["went_the_distance"] and labelled[3]["result"] == "Eliminated in Round 2, 4-3"
    assert (raw[4]["round"], raw[4]["lower_seed_rank"], raw[4]["upset_margin"], raw[4]["series_result"]) == (
        "Conference Finals", 5, 0, "4-2")
    assert raw[4]["reached_cf"] and labelled[4]["result"] == "Reached Conference Finals (4-2)"
    assert (raw[5]["round"], raw[5]["lower_seed_rank"], raw[5]["upset_margin"], raw[5]["reached_cf"]) == (
        "Round 2", None, 0, False)
    assert labelled[5]["result"] == "Reached Conference Finals (2-4)"


def test_null_opponent_starts_a_round(spark):
    g = spark.createDataFrame(series(8, "s", [(None, "WW"), (30, "L")]), GAMES)
    rounds = sorted((r["round_no"], r["opponent_team_id"], r["wins"], r["losses"]) for r in ops.playoff_rounds(g).collect())
    assert rounds == [(1, None, 2, 0), (2, 30, 0, 1)]
