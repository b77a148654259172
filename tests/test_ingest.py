"""Set-based loads against landing-by-landing Python models, on sf0.01 and the odd tables."""

from __future__ import annotations

import os

import pytest

from courtside.operators import ingest as ops
from courtside.sources.tables import Tables
from tests import brute
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_game_log_matches_sequential_model(spark, folder):
    d = os.path.join(data_root(), folder)
    t = Tables(spark, d)
    got = {r["game_id"]: r.asDict() for r in ops.ingest_game_log(t.raw_games, t.payloads).select(*ops.RAW_GAME_COLUMNS).collect()}
    want = brute.game_log(d)
    assert got.keys() == want.keys()
    bad = [g for g in want if got[g] != want[g]]
    assert not bad, [(got[g], want[g]) for g in bad[:3]]


@pytest.mark.parametrize("folder", FOLDERS)
def test_standings_match_sequential_model(spark, folder):
    d = os.path.join(data_root(), folder)
    t = Tables(spark, d)
    got = {(r["season"], r["team_id"]): r.asDict()
           for r in ops.ingest_standings(t.raw_season_standings, t.payloads).select(*ops.STANDINGS_COLUMNS).collect()}
    want = brute.standings(d)
    assert got.keys() == want.keys()
    bad = [k for k in want if got[k] != want[k]]
    assert not bad, [(got[k], want[k]) for k in bad[:3]]


@pytest.mark.parametrize("folder", FOLDERS)
def test_league_averages_match_model(spark, folder):
    d = os.path.join(data_root(), folder)
    got = {(r["league_id"], r["season"]): {k: r[k] for k in r.asDict() if k not in ("league_id", "season")}
           for r in ops.league_averages(Tables(spark, d).payloads).collect()}
    want = brute.league_averages(d)
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_current_lines_match_model(spark, folder):
    d = os.path.join(data_root(), folder)
    got = {(r["league_id"], r["season"], r["player_id"]): (r["PTS"], r["GP"])
           for r in ops.current_player_lines(Tables(spark, d).payloads).collect()}
    want = brute.current_lines(d)
    assert got.keys() == want.keys()
    for k, r in want.items():
        pts = None if r.get("PTS") is None else float(r["PTS"])
        assert (None if got[k][0] is None else float(got[k][0])) == pts


@pytest.mark.parametrize("folder", FOLDERS)
def test_playoff_games_match_sequential_model(spark, folder):
    d = os.path.join(data_root(), folder)
    t = Tables(spark, d)
    got = {(r["game_id"], r["team_id"]): r.asDict()
           for r in ops.ingest_playoff_games(t.raw_playoff_games, t.payloads, t.teams).select(*ops.PLAYOFF_COLUMNS).collect()}
    want = brute.playoff_games(d)
    assert got.keys() == want.keys()
    bad = [k for k in want if got[k] != want[k]]
    assert not bad, [(got[k], want[k]) for k in bad[:3]]


@pytest.mark.parametrize("folder", FOLDERS)
def test_shot_zones_match_sequential_model(spark, folder):
    d = os.path.join(data_root(), folder)
    t = Tables(spark, d)
    cols = [c for c in ops.SHOT_COLUMNS if c != "raw_data"]
    got = {(r["player_id"], r["season"], r["zone"]): r.asDict()
           for r in ops.ingest_shot_zones(t.raw_shot_zone_splits, t.payloads).select(*cols).collect()}
    want = brute.shot_zones(d)
    assert got.keys() == want.keys()
    bad = [k for k in want if got[k] != want[k]]
    assert not bad, [(got[k], want[k]) for k in bad[:3]]


@pytest.mark.parametrize("folder", FOLDERS)
def test_pair_games_match_model(spark, folder):
    d = os.path.join(data_root(), folder)
    got = {r["game_id"]: r.asDict() for r in ops.pair_games(Tables(spark, d).payloads).collect()}
    want = brute.pair_games(d)
    assert got.keys() == want.keys()
    bad = [k for k in want if got[k] != want[k]]
    assert not bad, [(got[k], want[k]) for k in bad[:3]]


@pytest.mark.parametrize("folder", FOLDERS)
def test_winner_lines_match_model(spark, folder):
    d = os.path.join(data_root(), folder)
    t = Tables(spark, d)
    want = brute.winner_lines(d)
    cols = list(next(iter(want.values())).keys()) if want else []
    got = {(r["player_id"], r["season"]): {c: r[c] for c in cols}
           for r in ops.ingest_player_season_stats(None, t.payloads, t.mvp_winners).collect()}
    assert got == want
