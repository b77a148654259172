"""Player-seasons, zone shifts and winners' radars side by side, against plain Python versions."""

from __future__ import annotations

import os
from collections import defaultdict
from decimal import ROUND_HALF_EVEN, Decimal

import pytest

from courtside.plans import awards, shooting
from tests.conftest import data_root


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request) -> str:
    return os.path.join(data_root(), request.param)


def test_any_two_player_seasons(spark, folder):
    profile = defaultdict(dict)
    for r in shooting.zone_profile(spark, folder).collect():
        profile[r.player_id, r.season][r.zone] = r
    sides = sorted(profile)[::97]
    pairs = [(*a, *b) for a in sides for b in sides] + [(*sides[0], *sides[1]), (*sides[0], -1, "2021-22"), (-1, "x", -2, "y")]
    expected = set()
    for a, s, b, t in pairs:
        one, two = profile.get((a, s)), profile.get((b, t))
        if one and two:
            for zone in {*one, *two}:
                x, y = one.get(zone), two.get(zone)
                cells = [r and r[c] for c in ("attempt_pct", "fg_pct", "percentile") for r in (x, y)]
                gap = None if None in cells[2:4] else round(cells[2] - cells[3], 1)
                expected.add((a, s, b, t, zone, *cells, gap))
    found = shooting.compare_player_seasons(spark, folder, pairs).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_every_season_beside_its_most_similar(spark, folder):
    found = shooting.compare_player_seasons(spark, folder)
    near = shooting.similar_shooters(spark, folder).where("place = 1")
    assert found.select("player_a", "season_a").distinct().count() == near.count()
    assert found.where("season_a != season_b or player_a = player_b").count() == 0


def test_zone_shift_matches_plain_python(spark, folder):
    shares = defaultdict(lambda: defaultdict(dict))
    league = {}
    for r in shooting.zones_of(spark, folder).collect():
        shares[r.player_id][r.season][r.zone] = r.zone_frequency
        league[r.player_id, r.season] = r.league_id
    changes = defaultdict(list)
    for player, seasons in shares.items():
        order = sorted(seasons)
        for before, season in zip(order, order[1:]):
            for zone, share in seasons[season].items():
                if share is not None and seasons[before].get(zone) is not None:
                    changes[league[player, season], season, zone].append(100 * (share - seasons[before][zone]))

    def mean(values: list[Decimal]) -> float:
        return float((sum(values) / len(values)).quantize(Decimal("0.001"), rounding=ROUND_HALF_EVEN))

    expected = {(*key, len(v), mean(v), mean([abs(c) for c in v]), sum(c > 0 for c in v)) for key, v in changes.items()}
    assert {tuple(r) for r in shooting.zone_shift(spark, folder).collect()} == expected and expected


def test_radar_of_every_pair_of_winning_seasons(spark, folder):
    leagues = {r.player_id: r.league_id for r in awards.mvp_listing(spark, folder).collect()}
    radar = defaultdict(dict)
    for r in awards.mvp_radar(spark, folder).collect():
        radar[leagues[r.player_id], r.metric][r.season] = (r.player_id, r.player_value, r.player_scaled)
    expected = {(lg, s, t, m, a[0], b[0], a[1], a[2], b[1], b[2]) for (lg, m), seasons in radar.items()
                for s, a in seasons.items() for t, b in seasons.items() if s != t}
    found = awards.mvp_radar_versus(spark, folder).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 0
    one = found[0]
    assert {(r.season, r.other_season) for r in awards.mvp_radar_versus(spark, folder, one.season, one.other_season).collect()} == {(one.season, one.other_season)}
