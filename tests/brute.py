"""Plain-Python models of the loads, applying landings one at a time in fetch order.

They read the Parquet tables with pyarrow and follow the load rules
literally; tests compare them with the set-based Spark jobs.
"""

from __future__ import annotations

import json
import math
import os
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def clean(v):
    if isinstance(v, float) and (math.isnan(v) or math.isinf(v)):
        return None
    return v


def landings(data_dir: str, endpoint: str, season_type: str | None = None) -> list[dict]:
    out = []
    for p in table(data_dir, "payloads"):
        if p["endpoint"] != endpoint:
            continue
        if season_type is not None and json.loads(p["params"]).get("SeasonType") != season_type:
            continue
        out.append(p)
    return sorted(out, key=lambda p: p["fetched_at"])


def flat_rows(p: dict) -> list[dict]:
    if p["payload"] is None:
        return []
    j = json.loads(p["payload"])
    rs = j.get("resultSets")
    if not isinstance(rs, list) or not rs:
        return []
    headers = rs[0].get("headers") or []
    return [{h: clean(row[i]) if i < len(row) else None for i, h in enumerate(headers)} for row in rs[0].get("rowSet") or []]


def dec(v, places: int, mode=ROUND_HALF_UP):
    if v is None:
        return None
    return Decimal(str(v)).quantize(Decimal(1).scaleb(-places), rounding=mode)


def game_log(data_dir: str) -> dict[str, dict]:
    """raw_games after applying every regular-season game-log landing in order."""
    stored = {g["game_id"]: {k: g[k] for k in ("game_id", "league_id", "game_date", "season", "home_team_id",
                                                "away_team_id", "home_team_score", "away_team_score", "game_status")}
              for g in table(data_dir, "raw_games")}
    import datetime as dt
    for p in landings(data_dir, "leaguegamelog", "Regular Season"):
        games: dict[str, dict] = {}
        for r in flat_rows(p):
            gid = r.get("GAME_ID")
            if gid is None:
                continue
            g = games.setdefault(gid, {"first": r})
            if r.get("MATCHUP") is None:
                continue
            side = "away" if "@" in r["MATCHUP"] else "home"
            g[side] = r
        for gid, g in games.items():
            if "home" not in g or "away" not in g:
                continue
            pts = g["first"].get("PTS")
            status = "final" if pts is not None and pts != 0 else "scheduled"
            new = {
                "game_id": gid, "league_id": p["league_id"], "season": p["season"],
                "game_date": dt.date.fromisoformat(str(g["first"]["GAME_DATE"])[:10]),
                "home_team_id": int(g["home"]["TEAM_ID"]), "away_team_id": int(g["away"]["TEAM_ID"]),
                "home_team_score": None if g["home"].get("PTS") is None else int(g["home"]["PTS"]),
                "away_team_score": None if g["away"].get("PTS") is None else int(g["away"]["PTS"]),
                "game_status": status,
            }
            if gid in stored:
                for k in ("home_team_score", "away_team_score", "game_status"):
                    stored[gid][k] = new[k]
            else:
                stored[gid] = new
    return stored


def standings(data_dir: str) -> dict[tuple, dict]:
    stored = {(s["season"], s["team_id"]): {k: s[k] for k in ("season", "team_id", "league_id", "conference",
                                                               "conference_rank", "wins", "losses", "win_pct",
                                                               "games_back")}
              for s in table(data_dir, "raw_season_standings")}
    for p in landings(data_dir, "leaguestandingsv3"):
        batch = {}
        for r in flat_rows(p):
            if r.get("TeamID") is None:
                continue
            batch[int(r["TeamID"])] = r
        for tid, r in batch.items():
            stored[(p["season"], tid)] = {
                "season": p["season"], "team_id": tid, "league_id": p["league_id"],
                "conference": r.get("Conference"),
                "conference_rank": None if r.get("PlayoffRank") is None else int(r["PlayoffRank"]),
                "wins": None if r.get("WINS") is None else int(r["WINS"]),
                "losses": None if r.get("LOSSES") is None else int(r["LOSSES"]),
                "win_pct": dec(r.get("WinPCT"), 3, ROUND_HALF_EVEN),
                "games_back": dec(r.get("ConferenceGamesBack"), 1, ROUND_HALF_EVEN),
            }
    return stored


def current_lines(data_dir: str) -> dict[tuple, dict]:
    cur: dict[tuple, dict] = {}
    for p in landings(data_dir, "leaguedashplayerstats"):
        for r in flat_rows(p):
            if r.get("PLAYER_ID") is None:
                continue
            cur[(p["league_id"], p["season"], int(r["PLAYER_ID"]))] = r
    return cur


def league_averages(data_dir: str, min_minutes: float = 20.0) -> dict[tuple, dict]:
    latest: dict[tuple, tuple] = {}
    rows_by_landing: dict[tuple, list] = {}
    seen = set()
    for i, p in enumerate(landings(data_dir, "leaguedashplayerstats")):
        ident = (p["league_id"], p["season"], p["fetched_at"], p["params"], p["payload"])
        if ident in seen:
            continue
        seen.add(ident)
        for r in flat_rows(p):
            if r.get("PLAYER_ID") is None:
                continue
            k = (p["league_id"], p["season"], int(r["PLAYER_ID"]))
            rows_by_landing.setdefault((k, i), []).append(r)
            latest[k] = i
    out: dict[tuple, list] = {}
    for k, i in latest.items():
        for r in rows_by_landing[(k, i)]:
            if r.get("MIN") is not None and r["MIN"] >= min_minutes:
                out.setdefault(k[:2], []).append(r)

    def mean(rows, f, places):
        vals = [Decimal(str(r[f])) for r in rows if r.get(f) is not None]
        if not vals:
            return None
        return (sum(vals) / len(vals)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_EVEN)

    return {k: {"qualified_players": len(rows), "avg_pts": mean(rows, "PTS", 1), "avg_reb": mean(rows, "REB", 1),
                "avg_ast": mean(rows, "AST", 1), "avg_fga": mean(rows, "FGA", 1), "avg_fta": mean(rows, "FTA", 1),
                "avg_fg_pct": mean(rows, "FG_PCT", 3)} for k, rows in out.items()}


def _opponent(matchup):
    if matchup is None:
        return None
    cands = [(matchup.find(sep), sep) for sep in (" vs. ", " @ ") if sep in matchup]
    if not cands:
        return None
    pos, sep = min(cands)
    return matchup[pos + len(sep):].strip()


def playoff_games(data_dir: str) -> dict[tuple, dict]:
    import datetime as dt
    codes: dict[tuple, list] = {}
    for t in table(data_dir, "teams"):
        codes.setdefault((t["league_id"], t["team_abbr"]), []).append(t["team_id"])
    cols = ("game_id", "team_id", "season", "league_id", "game_date", "opponent_team_id", "matchup", "win_loss", "pts")
    stored = {(r["game_id"], r["team_id"]): {k: r[k] for k in cols} for r in table(data_dir, "raw_playoff_games")}
    for p in landings(data_dir, "leaguegamelog", "Playoffs"):
        batch = {}
        for r in flat_rows(p):
            if r.get("GAME_ID") is None or r.get("TEAM_ID") is None:
                continue
            batch[(r["GAME_ID"], int(r["TEAM_ID"]))] = r
        for k, r in batch.items():
            ids = codes.get((p["league_id"], _opponent(r.get("MATCHUP"))), [])
            new = {
                "game_id": k[0], "team_id": k[1], "season": p["season"], "league_id": p["league_id"],
                "game_date": dt.date.fromisoformat(str(r["GAME_DATE"])[:10]),
                "opponent_team_id": ids[0] if len(ids) == 1 else None, "matchup": r.get("MATCHUP"),
                "win_loss": r.get("WL"), "pts": None if r.get("PTS") is None else int(r["PTS"]),
            }
            if k in stored:
                new["season"], new["game_date"] = stored[k]["season"], stored[k]["game_date"]
            stored[k] = new
    return stored


SHOT_ZONES = ["Restricted Area", "In The Paint (Non-RA)", "Mid-Range", "Left Corner 3", "Right Corner 3",
              "Above the Break 3"]


def shot_zones(data_dir: str) -> dict[tuple, dict]:
    cols = ("player_id", "season", "zone", "player_name", "league_id", "fga", "fgm", "fg_pct")
    stored = {(r["player_id"], r["season"], r["zone"]): {k: r[k] for k in cols}
              for r in table(data_dir, "raw_shot_zone_splits")}
    for p in landings(data_dir, "leaguedashplayershotlocations"):
        if p["payload"] is None:
            continue
        rs = json.loads(p["payload"]).get("resultSets")
        if not isinstance(rs, dict):
            continue
        for row in rs.get("rowSet") or []:
            row = [clean(c) for c in row]
            if row[0] is None:
                continue
            for i, z in enumerate(SHOT_ZONES):
                def at(j):
                    return row[j] if j < len(row) else None
                fgm, fga, pct = at(6 + 3 * i), at(7 + 3 * i), at(8 + 3 * i)
                stored[(int(row[0]), p["season"], z)] = {
                    "player_id": int(row[0]), "season": p["season"], "zone": z, "player_name": row[1],
                    "league_id": p["league_id"], "fga": None if fga is None else int(fga),
                    "fgm": None if fgm is None else int(fgm), "fg_pct": dec(pct, 3, ROUND_HALF_EVEN),
                }
    return stored


def pair_games(data_dir: str) -> dict[str, dict]:
    """Games folded from all regular-season game-log rows in fetch order, then row order."""
    import datetime as dt
    games: dict[str, dict] = {}
    for p in landings(data_dir, "leaguegamelog", "Regular Season"):
        for r in flat_rows(p):
            gid = r.get("GAME_ID")
            if gid is None:
                continue
            g = games.setdefault(gid, {"first": r, "payload": p})
            if r.get("MATCHUP") is None:
                continue
            g["away" if "@" in r["MATCHUP"] else "home"] = r
    out = {}
    for gid, g in games.items():
        if "home" not in g or "away" not in g:
            continue
        pts = g["first"].get("PTS")
        out[gid] = {
            "game_id": gid, "league_id": g["payload"]["league_id"], "season": g["payload"]["season"],
            "game_date": dt.date.fromisoformat(str(g["first"]["GAME_DATE"])[:10]),
            "home_team_id": int(g["home"]["TEAM_ID"]), "away_team_id": int(g["away"]["TEAM_ID"]),
            "home_team_score": None if g["home"].get("PTS") is None else int(g["home"]["PTS"]),
            "away_team_score": None if g["away"].get("PTS") is None else int(g["away"]["PTS"]),
            "game_status": "final" if pts is not None and pts != 0 else "scheduled",
        }
    return out


def winner_lines(data_dir: str) -> dict[tuple, dict]:
    lines = current_lines(data_dir)
    out = {}
    for w in table(data_dir, "mvp_winners"):
        r = lines.get((w["league_id"], w["season"], w["player_id"]))
        if r is None:
            continue
        team = None if r.get("TEAM_ID") is None else int(r["TEAM_ID"])
        out[(w["player_id"], w["season"])] = {
            "player_name": r.get("PLAYER_NAME"), "team_id": None if team == 0 else team,
            "games_played": None if r.get("GP") is None else int(r["GP"]),
            "minutes_per_game": dec(r.get("MIN"), 1), "points_per_game": dec(r.get("PTS"), 1),
            "rebounds_per_game": dec(r.get("REB"), 1), "assists_per_game": dec(r.get("AST"), 1),
            "steals_per_game": dec(r.get("STL"), 2), "blocks_per_game": dec(r.get("BLK"), 2),
            "fg_pct": dec(r.get("FG_PCT"), 3), "three_pt_pct": dec(r.get("FG3_PCT"), 3),
            "ft_pct": dec(r.get("FT_PCT"), 3),
        }
    return out
