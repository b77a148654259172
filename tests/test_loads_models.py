"""Profiles and the smaller loads against plain-Python models of the same rules."""

from __future__ import annotations

import json
import os
from decimal import ROUND_HALF_EVEN, Decimal

import pytest

from courtside.operators import ingest as ops
from courtside.plans import awards, ingest
from courtside.sources.tables import Tables
from tests import brute
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


def _ts(pts, fga, fta):
    if pts is None or fga is None or fta is None:
        return None
    den = 2 * (Decimal(str(fga)) + Decimal("0.44") * Decimal(str(fta)))
    if den == 0:
        return None
    return (Decimal(str(pts)) / den).quantize(Decimal("0.001"), rounding=ROUND_HALF_EVEN)


@pytest.mark.parametrize("folder", FOLDERS)
def test_mvp_profiles_match_model(spark, folder):
    d = os.path.join(data_root(), folder)
    lines = brute.current_lines(d)
    avgs = brute.league_averages(d)
    stand = {(s["season"], s["team_id"]): s for s in brute.table(d, "raw_season_standings")}
    want = {}
    for w in brute.table(d, "mvp_winners"):
        r = lines.get((w["league_id"], w["season"], w["player_id"]))
        if r is None or (w["season"], w["player_id"]) in want:
            continue
        s = stand.get((w["season"], w["team_id"]))
        a = avgs.get((w["league_id"], w["season"]))
        want[(w["season"], w["player_id"])] = {
            "player_name": w["player_name"],
            "ts_pct": _ts(r.get("PTS"), r.get("FGA"), r.get("FTA")),
            "team_wins": s["wins"] if s else None, "team_seed": s["conference_rank"] if s else None,
            "team_win_pct": s["win_pct"] if s else None,
            "league_avg_pts": a["avg_pts"] if a else None,
            "league_avg_ts_pct": _ts(a["avg_pts"], a["avg_fga"], a["avg_fta"]) if a else None,
        }
    cols = ["player_name", "ts_pct", "team_wins", "team_seed", "team_win_pct", "league_avg_pts", "league_avg_ts_pct"]
    got = {(r["season"], r["player_id"]): {c: r[c] for c in cols} for r in awards.profiles_of(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_backfill_report_and_schema_evolution(spark, folder):
    d = os.path.join(data_root(), folder)
    pays = brute.table(d, "payloads")
    seasons = [f"{y}-{str(y + 1)[-2:]}" for y in range(2015, 2025)]
    want = {}
    for e in {p["endpoint"] for p in pays}:
        for s in seasons:
            mine = [p for p in pays if p["endpoint"] == e and p["season"] == s]
            rows = 0
            for p in mine:
                if p["payload"] is None:
                    continue
                rs = json.loads(p["payload"]).get("resultSets")
                if isinstance(rs, list):
                    rows += len(rs[0].get("rowSet") or []) if rs else 0
                elif isinstance(rs, dict):
                    rows += len(rs.get("rowSet") or [])
            status = "loaded" if rows > 0 else ("empty" if mine else "missing")
            want[(e, s)] = (len(mine), rows, status)
    got = {(r["endpoint"], r["season"]): (r["landings"], r["data_rows"], r["status"])
           for r in ingest.backfill_report(spark, d).collect()}
    assert got == want
    stats_rows = sum(len(brute.flat_rows(p)) for p in pays if p["endpoint"] == "leaguedashplayerstats")
    assert ingest.evolve_schema(spark, d).count() == stats_rows


@pytest.mark.parametrize("folder", FOLDERS)
def test_seed_dimensions_and_team_snapshot(spark, folder):
    d = os.path.join(data_root(), folder)
    teams = brute.table(d, "teams")
    winners = brute.table(d, "mvp_winners")
    got = {r["dimension"]: (r["rows_first"], r["rows_second"], r["rows_total"])
           for r in ingest.seed_dimensions(spark, d).collect()}
    nt = len({t["team_id"] for t in teams})
    nw = len({(w["league_id"], w["season"]) for w in winners})
    assert got == {"teams": (nt, 0, nt), "mvp_winners": (nw, 0, nw)}
    active = {t["team_id"] for t in teams if t["is_active"] is True}
    want = sum(
        1 for p in brute.landings(d, "leaguedashteamstats") if p["season"] == "2024-25"
        for r in brute.flat_rows(p) if r.get("TEAM_ID") is not None and int(r["TEAM_ID"]) in active
    )
    t = Tables(spark, d)
    assert ops.team_snapshot(t.payloads, t.teams).count() == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_player_stat_trends_match_model(spark, folder):
    from decimal import ROUND_HALF_UP
    d = os.path.join(data_root(), folder)
    lines = brute.current_lines(d)

    def pts(r):
        v = r.get("PTS")
        return None if v is None else Decimal(str(v)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)

    by_player: dict = {}
    for (lg, s, pid), r in lines.items():
        by_player.setdefault((lg, pid), []).append((s, pts(r)))
    want = {}
    for (lg, pid), seasons in by_player.items():
        prev = None
        for s, v in sorted(seasons):
            change = None if prev is None or prev[1] is None or v is None else v - prev[1]
            want[(lg, pid, s)] = (None if prev is None else prev[0], v, change)
            prev = (s, v)
    got = {(r["league_id"], r["player_id"], r["season"]): (r["prev_season"], r["pts"], r["pts_change"])
           for r in awards.player_stat_trends(spark, d).collect()}
    assert got == want
