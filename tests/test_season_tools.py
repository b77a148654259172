"""Odds, award race, similar shooters, screening, previews, drift and name suggestions against plain Python versions."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import os
import unicodedata
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from courtside.operators import award_race, games, ingest, outlook, screening, similarity
from courtside.operators.drift import drift
from courtside.plans import awards, builds, models, shooting
from courtside.plans import games as game_jobs
from courtside.plans import ingest as load_jobs
from courtside.sources.store import job_store
from courtside.sources.tables import SCHEMAS, read_table
from tests import brute
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(params=FOLDERS)
def folder(request) -> str:
    return os.path.join(data_root(), request.param)


# -- similar shooters ---------------------------------------------------------------
@pytest.mark.parametrize("lane", [5, 64])
def test_similar_shooters_match_all_pairs(spark, folder, lane):
    mixes = defaultdict(dict)
    for r in shooting.zones_of(spark, folder).select("league_id", "season", "player_id", "zone", "zone_frequency").collect():
        mixes[r.league_id, r.season].setdefault(r.player_id, {})[r.zone] = r.zone_frequency or Decimal(0)
    expected = set()
    for group, players in mixes.items():
        for player, mix in players.items():
            gaps = sorted((sum(abs(mix.get(z, 0) - other.get(z, 0)) for z in {*mix, *other}), i) for i, other in players.items() if i != player)
            expected |= {(*group, player, n, i, Decimal(gap)) for n, (gap, i) in enumerate(gaps[:5], 1)}
    rows = similarity.shot_mixes(shooting.zones_of(spark, folder))
    found = similarity.similar_shooters(similarity.with_lanes(rows, lane).cache()).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_similar_shooters_job_and_lonely_players(spark, folder):
    assert shooting.similar_shooters(spark, folder).where("place = 1 and mix_gap < 0").count() == 0
    one = spark.createDataFrame([("L", "s", 1, "Mid-Range", Decimal("1.000"))], "league_id string, season string, player_id bigint, zone string, zone_frequency decimal(5,3)")
    assert similarity.similar_shooters(similarity.with_lanes(similarity.shot_mixes(one))).count() == 0


def test_similar_shooters_are_searched_in_small_lanes(spark):
    # All players take half their shots from three, so only the split of the other half tells them apart.
    near = {player: player * 7 % 200 for player in range(2000)}
    rows = [("L", "s", player, zone, Decimal(share) / 1000) for player, share in near.items()
            for zone, share in (("Above the Break 3", 500), ("Restricted Area", share), ("Mid-Range", 500 - share))]
    zones = spark.createDataFrame(rows, "league_id string, season string, player_id bigint, zone string, zone_frequency decimal(5,3)")
    lanes = similarity.with_lanes(similarity.shot_mixes(zones), 50).cache()
    assert lanes.groupBy("lane").count().agg(F.max("count")).first()[0] <= 200
    found = {(r.player_id, r.place): (r.similar_player_id, r.mix_gap) for r in similarity.similar_shooters(lanes).collect()}
    assert len(found) == 5 * len(near)
    for player in range(0, 2000, 97):
        gaps = sorted((2 * abs(near[player] - share), other) for other, share in near.items() if other != player)
        assert [found[player, place] for place in range(1, 6)] == [(other, Decimal(gap) / 1000) for gap, other in gaps[:5]]


# -- odds of the first place -----------------------------------------------------------
def season_of(spark, results: list[tuple], left: list[tuple]):
    """Made-up games of one season: (home, away, home score, away score) played, (home, away) to play."""
    rows = [(f"p{i}", h, a, x, y, "final") for i, (h, a, x, y) in enumerate(results)] + [(f"s{i}", h, a, None, None, "scheduled") for i, (h, a) in enumerate(left)]
    day = dt.date(2025, 1, 1)
    return spark.createDataFrame([(i, "L", day, "2024-25", h, a, x, y, s, None, None) for i, h, a, x, y, s in rows], SCHEMAS["raw_games"])


def test_odds_match_every_outcome(spark):
    results = [(1, 2, 90, 80), (2, 3, 85, 80), (3, 1, 70, 75), (1, 3, 60, 66), (4, 1, 80, 70), (2, 4, 81, 80), (5, 4, 90, 99)]
    left = [(1, 2), (2, 3), (3, 1), (4, 2), (1, 4), (3, 4), (2, 1), (5, 1)]
    teams = spark.createDataFrame([(i, "L", f"T{i}", f"T{i}", None, "East" if i < 4 else "West" if i == 4 else None, None, True) for i in range(1, 8)], SCHEMAS["teams"])
    wins, played = defaultdict(int), defaultdict(int)
    for h, a, x, y in results:
        wins[h if x > y else a] += 1
        played[h] += 1
        played[a] += 1
    share = {t: wins[t] / played[t] for t in played}
    chances = []
    for h, a in left:
        up, down = share[h] * (1 - share[a]), share[a] * (1 - share[h])
        chances.append(up / (up + down) if up + down else 0.5)
    top, more = defaultdict(float), defaultdict(float)
    for outcome in itertools.product([True, False], repeat=len(left)):
        weight, final = 1.0, dict(wins)
        for (h, a), chance, home in zip(left, chances, outcome):
            weight *= chance if home else 1 - chance
            final[h if home else a] = final.get(h if home else a, 0) + 1
        for t in (1, 2, 3):
            more[t] += weight * (final.get(t, 0) - wins[t])
        shares = {t: final.get(t, 0) / (played[t] + sum(t in g for g in left)) for t in (1, 2, 3)}
        first = [t for t in shares if shares[t] == max(shares.values())]
        for t in first:
            top[t] += weight / len(first)
    found = {r.team_id: r for r in outlook.top_seed_odds(season_of(spark, results, left), teams, "2024-25").collect()}
    assert set(found) == {1, 2, 3, 4} and found[4].top_chance == 1
    for t in (1, 2, 3):
        assert abs(found[t].top_chance - top[t]) < 0.01 and found[t].expected_wins == pytest.approx(wins[t] + more[t])
        assert (found[t].wins, found[t].losses, found[t].remaining) == (wins[t], played[t] - wins[t], sum(t in g for g in left))


def test_a_finished_season_is_decided(spark):
    teams = spark.createDataFrame([(i, "L", "T", f"T{i}", None, "East", None, True) for i in (1, 2, 3)], SCHEMAS["teams"])
    done = season_of(spark, [(1, 2, 9, 8), (2, 1, 9, 8), (3, 1, 1, 2), (3, 2, 1, 2)], [])
    assert {r.team_id: r.top_chance for r in outlook.top_seed_odds(done, teams, "2024-25").collect()} == {1: 0.5, 2: 0.5, 3: 0.0}
    assert outlook.top_seed_odds(done, teams, "1999-00").count() == 0


def test_odds_sum_to_one(spark, folder):
    sums = models.top_seed_odds(spark, folder).groupBy("league_id", "conference").agg(F.sum("top_chance").alias("s")).collect()
    assert sums and all(abs(r.s - 1) < 1e-6 for r in sums)


# -- award race ------------------------------------------------------------------------
def made_up_race(spark, seasons: int):
    """Players with random figures; the winner has the best mix of points and assists."""
    rng = np.random.default_rng(1)
    players, named = [], []
    for s in range(seasons):
        x = rng.normal(size=(30, len(award_race.FIGURES)))
        players += [("L", f"s{s:03}", s * 100 + i, v.tolist()) for i, v in enumerate(x)]
        named.append((f"s{s:03}", "L", int(s * 100 + np.argmax(2 * x[:, 0] + x[:, 2])), "N", None, None))
    figures = spark.createDataFrame(players, "league_id string, season string, player_id bigint, x array<double>")
    return figures.cache(), named


def race_of(spark, figures, named):
    winners = spark.createDataFrame(named, SCHEMAS["mvp_winners"])
    choices, salt = award_race.with_folds(award_race.choices_of(figures, winners))
    return award_race.mvp_race(figures, winners, award_race.fit(choices), salt).toPandas()


def test_the_race_learns_what_wins(spark):
    figures, named = made_up_race(spark, 60)
    race = race_of(spark, figures, named)
    assert np.allclose(race.groupby("season").chance.sum(), 1) and race[race.won.eq(True)].place.le(3).mean() > 0.9
    # Another winner of one season changes others' chances, never the season's own.
    other = [(s, l, 25 if s == "s000" else p, *rest) for s, l, p, *rest in named]
    again = race_of(spark, figures, other)
    both = race.merge(again, on=["season", "player_id"])
    own = both.season == "s000"
    assert np.array_equal(both[own].chance_x, both[own].chance_y) and not np.allclose(both[~own].chance_x, both[~own].chance_y)


def test_a_single_winner_teaches_nobody_but_others(spark):
    figures, named = made_up_race(spark, 3)
    race = race_of(spark, figures, named[:1])
    assert np.allclose(race[race.season == "s000"].chance, 1 / 30)
    assert race[race.season == "s001"].won.isna().all() and race[race.season == "s000"].won.sum() == 1
    assert race[race.season == "s000"].sort_values("player_id").place.tolist() == list(range(1, 31))
    two = race_of(spark, figures, named[:2])
    assert not np.allclose(two[two.season == "s000"].chance, 1 / 30)


def test_race_job_covers_every_line(spark, folder):
    race = models.mvp_race(spark, folder).toPandas()
    lines = brute.current_lines(folder)
    assert set(zip(race.league_id, race.season, race.player_id)) == set(lines) and len(race) == len(lines)


# -- screening and the game run -----------------------------------------------------------
BAD_IDS = range(1610616833, 1610616851)


def reasons_by_hand(data_dir: str) -> list[tuple[dict, dict, list[str]]]:
    """(landing, row, reasons) of every landed regular-season row."""
    known = {(t["league_id"], t["team_id"]) for t in brute.table(data_dir, "teams")}
    out = []
    for p in brute.landings(data_dir, "leaguegamelog", "Regular Season"):
        found = json.loads(p["payload"] or "{}").get("resultSets") or []
        rows = [dict(zip(found[0]["headers"], r)) for r in found[0]["rowSet"]] if found else []
        venues = {(r["GAME_ID"], "@" in (r["MATCHUP"] or "")) for r in rows}
        for r in rows:
            team, points, reasons = r["TEAM_ID"], r["PTS"], []
            if team is None or team in BAD_IDS or (p["league_id"], team) not in known:
                reasons.append("team")
            try:
                year = dt.date.fromisoformat(r["GAME_DATE"][:10]).year
            except (TypeError, ValueError):
                year = None
            first = int(p["season"][:4])
            if year not in (first, first + 1):
                reasons.append("date")
            if points is not None and not (points == points and points >= 0 and points % 1 == 0):
                reasons.append("score")
            if (r["GAME_ID"], "@" not in (r["MATCHUP"] or "")) not in venues:
                reasons.append("unpaired")
            out.append((p, r, reasons))
    return out


def faulty_folder(tmp_path) -> str:
    """The small tables with one more landing of made-up rows, each with a fault of its own."""
    source = os.path.join(data_root(), "sf0.01")
    for name in SCHEMAS:
        data = pq.read_table(os.path.join(source, f"{name}.parquet"))
        if name == "payloads":
            logs = [r for r in data.to_pylist() if r["endpoint"] == "leaguegamelog" and r["season"] == "2024-25" and r["payload"]]
            teams = [t["team_id"] for t in brute.table(source, "teams") if t["league_id"] == logs[0]["league_id"]][:2]
            rows = []
            for n, change in enumerate([{}, {"TEAM_ID": None}, {"TEAM_ID": BAD_IDS[0]}, {"TEAM_ID": 5}, {"GAME_DATE": None}, {"GAME_DATE": "2023-12-31"},
                                        {"GAME_DATE": "soon"}, {"PTS": -1}, {"PTS": 90.5}, {"PTS": float("nan")}, {"PTS": None}, {"MATCHUP": "AAA @ BBB"}]):
                for team, matchup in zip(teams, ("AAA vs. BBB", "BBB @ AAA")):
                    row = {"SEASON_ID": "2", "TEAM_ID": team, "TEAM_ABBREVIATION": "AAA", "GAME_ID": f"299{n:010}", "GAME_DATE": "2025-01-02", "MATCHUP": matchup, "WL": "W", "PTS": 90 + n}
                    rows.append(list((row | (change if team == teams[0] else {})).values()))
            payload = json.dumps({"resultSets": [{"name": "LeagueGameLog", "headers": ingest.GAME_LOG_FIELDS, "rowSet": rows}]})
            landing = logs[0] | {"payload": payload, "fetched_at": dt.datetime(2025, 3, 31)}
            data = pa.concat_tables([data, pa.Table.from_pylist([landing, landing], data.schema)])
        pq.write_table(data, tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_screening_names_every_fault(spark, tmp_path, folder):
    for data_dir in (folder, faulty_folder(tmp_path)):
        expected = {(p["league_id"], p["fetched_at"], r["GAME_ID"], r["TEAM_ID"], reason) for p, r, reasons in reasons_by_hand(data_dir) for reason in reasons}
        found = load_jobs.screen_game_log(spark, data_dir).collect()
        assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert {r.reason for r in found} == {"team", "date", "score", "unpaired"}


def test_game_refresh_loads_only_good_rows(spark, tmp_path):
    data_dir = faulty_folder(tmp_path)
    first = game_jobs.game_refresh(spark, data_dir)
    rows = {tuple(r) for r in first.collect()}
    # What the rules leave: purged games, and landings without the rejected rows.
    clean_dir = tmp_path / "clean"
    clean_dir.mkdir()
    good = defaultdict(list)
    for p, r, reasons in reasons_by_hand(data_dir):
        if not reasons:
            good[p["fetched_at"], p["league_id"], p["payload"]].append([r.get(h) for h in ingest.GAME_LOG_FIELDS])
    payloads = brute.table(data_dir, "payloads")
    for p in payloads:
        if p["endpoint"] == "leaguegamelog":
            kept = good.get((p["fetched_at"], p["league_id"], p["payload"]), [])
            p["payload"] = json.dumps({"resultSets": [{"headers": ingest.GAME_LOG_FIELDS, "rowSet": kept}]})
    raw = [g for g in brute.table(data_dir, "raw_games") if g["home_team_id"] not in BAD_IDS and g["away_team_id"] not in BAD_IDS]
    for name, data in (("payloads", payloads), ("raw_games", raw)):
        pq.write_table(pa.Table.from_pylist(data, pq.read_schema(os.path.join(data_dir, f"{name}.parquet"))), clean_dir / f"{name}.parquet")
    merged = brute.game_log(str(clean_dir))
    store = job_store(spark, "game_refresh", data_dir)
    stored = store.read_seasons("raw_games", games.purge_games(read_table(spark, data_dir, "raw_games"))).select(*ingest.RAW_GAME_COLUMNS)
    assert {r.game_id: r.asDict() for r in stored.collect()} == merged
    games_left = spark.createDataFrame([tuple(g[c] for c in ingest.RAW_GAME_COLUMNS) for g in merged.values()], stored.schema)
    assert rows == {tuple(r) for r in games.team_stats(games.clean_games(games_left)).select(*games.TEAM_STATS_COLUMNS).collect()}
    assert store.read("rejected_log_rows").count() > 0 and not {t.team_id for t in store.read("teams").collect()} & set(BAD_IDS)
    assert {tuple(r) for r in game_jobs.game_refresh(spark, data_dir).collect()} == rows


# -- previews ------------------------------------------------------------------------------
def test_previews_match_plain_python(spark, folder):
    as_of = dt.date(2025, 4, 1)
    raw = brute.table(folder, "raw_games")
    form = defaultdict(list)
    for r in game_jobs.team_stats_of(spark, folder).collect():
        form[r.team_id, r.season].append(r)
    days, met = defaultdict(set), defaultdict(list)
    for g in raw:
        for side in ("home", "away"):
            days[g[f"{side}_team_id"], g["season"]].add(g["game_date"])
        if g["game_status"] == "final" and None not in (g["home_team_score"], g["away_team_score"]):
            met[frozenset((g["home_team_id"], g["away_team_id"]))].append(g)
    expected = {}
    for g in raw:
        if g["game_status"] != "scheduled" or g["game_date"] < as_of:
            continue
        day, want = g["game_date"], {}
        for side in ("home", "away"):
            key = g[f"{side}_team_id"], g["season"]
            last = max((r for r in form[key] if r.stat_date < day), key=lambda r: r.stat_date, default=None)
            want |= {f"{side}_win_pct": last and last.win_pct, f"{side}_point_diff": last and last.point_diff, f"{side}_last_5": last and last.last_5_record}
            before = [d for d in days[key] if d < day]
            want[f"{side}_rest_days"] = (day - max(before)).days if before else None
        latest = sorted((m for m in met[frozenset((g["home_team_id"], g["away_team_id"]))] if m["game_date"] < day), key=lambda m: (m["game_date"], m["game_id"]))[-10:]
        winners = [m["home_team_id"] if m["home_team_score"] > m["away_team_score"] else m["away_team_id"] for m in latest if m["home_team_score"] != m["away_team_score"]]
        want |= {"meetings": len(latest)} | {f"{side}_team_wins": winners.count(g[f"{side}_team_id"]) for side in ("home", "away")}
        expected[g["game_id"]] = want
    found = {r.game_id: {c: r[c] for c in next(iter(expected.values()))} for r in game_jobs.game_previews(spark, folder).collect()}
    assert found == expected


# -- snapshots, names, corrections -------------------------------------------------------------
def test_drift_counts_keys_once(spark):
    schema = "k int, a string, b string"
    old = spark.createDataFrame([(1, "x", None), (2, "x", "y"), (3, None, "y"), (None, "n", "n"), (4, "x", "y"), (4, "x", "y")], schema)
    new = spark.createDataFrame([(1, None, "x"), (2, "x", "y"), (3, None, "y"), (None, "n", "n"), (4, "x", "y"), (5, "", "")], schema)
    assert drift(old, new, ["k"]).first().asDict() == {"added": 1, "removed": 0, "changed": 1, "unchanged": 4, "stale": True}
    assert drift(old, old, ["k"]).first().stale is False
    assert drift(old.limit(0), new.limit(0), ["k"]).first().asDict() == {"added": 0, "removed": 0, "changed": 0, "unchanged": 0, "stale": False}


def test_snapshot_drift_accounts_for_every_row(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    found = {r.table_name: r for r in builds.snapshot_drift(spark, data_dir).collect()}
    for name, table in builds.serving_tables(spark, data_dir).items():
        assert found[name].removed + found[name].changed + found[name].unchanged == table.count()
    assert found["player_shooting_zones"].stale and not found["teams"].stale


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_suggested_ids_match_plain_python(spark, folder):
    def plain(name: str) -> str:
        return " ".join("".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c)).lower().split())

    lines, expected = defaultdict(list), set()
    for (league, season, player), line in brute.current_lines(folder).items():
        if line["PLAYER_NAME"] is not None:
            lines[league, season].append((player, line["PLAYER_NAME"]))
    for w in {(w["league_id"], w["season"]): w for w in brute.table(folder, "mvp_winners")}.values():
        wanted = plain(w["player_name"])
        near = sorted((edits(wanted, plain(name)), player, name) for player, name in lines[w["league_id"], w["season"]])
        near = [n for n in near if 3 * n[0] <= len(wanted)][:3]
        expected |= {(w["league_id"], w["season"], i, w["player_id"], w["player_name"], p, name, d) for i, (d, p, name) in enumerate(near, 1)}
    assert {tuple(r) for r in awards.suggest_seed_ids(spark, folder).collect()} == expected


def test_a_corrected_winner_replaces_the_old_line(spark, tmp_path):
    source = os.path.join(data_root(), "sf0.01")
    for name in SCHEMAS:
        pq.write_table(pq.read_table(os.path.join(source, f"{name}.parquet")), tmp_path / f"{name}.parquet")
    before = {(r.league_id, r.season): r.player_id for r in load_jobs.ingest_player_season_stats(spark, str(tmp_path)).collect()}
    league, season = next(iter(before))
    other = next(p for lg, s, p in brute.current_lines(source) if (lg, s) == (league, season) and p != before[league, season])
    winners = pq.read_table(tmp_path / "mvp_winners.parquet")
    rows = [w | ({"player_id": other} if (w["league_id"], w["season"]) == (league, season) else {}) for w in winners.to_pylist()]
    pq.write_table(pa.Table.from_pylist(rows, winners.schema), tmp_path / "mvp_winners.parquet")
    spark.catalog.clearCache()
    after = load_jobs.ingest_player_season_stats(spark, str(tmp_path)).collect()
    assert {(r.league_id, r.season): r.player_id for r in after} == before | {(league, season): other} and len(after) == len(before)
