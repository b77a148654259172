"""Laws of the team form and zone operators on generated game and split tables."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from courtside.operators import games as g
from courtside.operators import shooting as sh

RAW = (
    "game_id string, league_id string, game_date date, season string, home_team_id bigint, away_team_id bigint, "
    "home_team_score int, away_team_score int, game_status string"
)
TEAMS = [1610612737 + i for i in range(4)]

game = st.tuples(
    st.integers(0, 20),                       # day offset (same-day games are likely)
    st.sampled_from(TEAMS), st.sampled_from(TEAMS),
    st.integers(70, 80), st.integers(70, 80),  # narrow score range so ties happen
    st.booleans(),                            # final or scheduled
)
SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _raw(spark, rows):
    data = [
        (f"g{i:03d}", "00", dt.date(2024, 1, 1) + dt.timedelta(d), "2023-24", h, a, hs if fin else None,
         as_ if fin else None, "final" if fin else "scheduled")
        for i, (d, h, a, hs, as_, fin) in enumerate(rows) if h != a
    ]
    return spark.createDataFrame(data, RAW)


@SLOW
@given(st.lists(game, min_size=1, max_size=40))
def test_record_laws_and_partitioning(spark, rows):
    raw = _raw(spark, rows)
    results = g.team_game_results(g.clean_games(raw))
    rec = g.running_record(results).collect()
    assert all(r["wins"] + r["losses"] == r["games_played"] for r in rec)
    by_team: dict = {}
    for r in sorted(rec, key=lambda r: (r["team_id"], r["game_date"])):
        prev = by_team.get(r["team_id"])
        if prev is not None:
            assert r["games_played"] >= prev["games_played"] and r["wins"] >= prev["wins"]
        by_team[r["team_id"]] = r
    for r in g.recent_form(results).collect():
        w, l = map(int, r["last_5_record"].split("-"))
        assert w + l <= 5
    # The result does not depend on how the input is partitioned.
    base = sorted(tuple(r) for r in g.team_stats(g.clean_games(raw)).collect())
    shuffled = sorted(tuple(r) for r in g.team_stats(g.clean_games(raw.repartition(7))).collect())
    assert base == shuffled


split = st.tuples(st.integers(0, 5), st.sampled_from(sh.ZONES), st.integers(0, 120), st.integers(0, 60))


@SLOW
@given(st.lists(split, min_size=1, max_size=30, unique_by=lambda x: (x[0], x[1])))
def test_league_shares_sum_to_one(spark, rows):
    data = [(p, f"P{p}", "2023-24", z, fga, min(fgm, fga), None, None, "00") for p, z, fga, fgm in rows]
    df = spark.createDataFrame(
        data, "player_id bigint, player_name string, season string, zone string, fga int, fgm int, "
              "fg_pct decimal(5,3), raw_data string, league_id string")
    stats = sh.league_zone_stats(df).collect()
    shares = [float(r["league_attempt_share"]) for r in stats if r["league_attempt_share"] is not None]
    if shares:
        assert abs(sum(shares) - 1.0) <= 0.003 * len(shares) + 1e-9
