"""Ratings satisfy their defining equations; the winner model beats a coin on held-out games."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from courtside.operators import games as g
from courtside.operators import ratings as ops
from courtside.sources.tables import Tables
from tests.conftest import data_root


def test_ratings_meet_equations(spark):
    d = os.path.join(data_root(), "sf0.01")
    results = g.team_game_results(g.clean_games(Tables(spark, d).raw_games))
    rated = ops.team_ratings(results)
    r = {(x["league_id"], x["season"], x["team_id"]): x for x in rated.collect()}
    rows = results.select("league_id", "season", "team_id", "opponent_id", "points", "opp_points").collect()
    sums: dict = {}
    for x in rows:
        k = (x["league_id"], x["season"], x["team_id"])
        o = r[(x["league_id"], x["season"], x["opponent_id"])]["rating"]
        s = sums.setdefault(k, [0, 0.0, 0.0])
        s[0] += 1
        s[1] += x["points"] - x["opp_points"]
        s[2] += o if o is not None else 0.0
    rated_any = 0
    for k, (n, margin, opp) in sums.items():
        row = r[k]
        assert row["games"] == n
        assert abs(row["mov"] - margin / n) < 1e-9
        if row["rating"] is not None:
            rated_any += 1
            assert abs(row["rating"] - (margin / n + opp / n)) < 1e-6
    assert rated_any > 0
    means = rated.groupBy("league_id", "season").agg(F.avg("rating").alias("m")).collect()
    assert all(m["m"] is None or abs(m["m"]) < 1e-6 for m in means)


def test_winner_model_held_out_accuracy(spark):
    d = os.path.join(data_root(), "sf0.01")
    raw = Tables(spark, d).raw_games
    played = g.clean_games(raw).filter("home_score != away_score")
    feats = ops.game_features(played, played.select(
        "game_id", "league_id", "season", "game_date", "home_team_id", "away_team_id", "home_score", "away_score"))
    train = feats.filter(F.col("game_date") < "2023-07-01")
    test = feats.filter(F.col("game_date") >= "2023-07-01")
    model = ops.train_winner_model(train)
    scored = ops.score_games(model, test).join(test.select("game_id", "home_score", "away_score"), "game_id")
    acc = scored.select(
        F.avg(((F.col("home_win_prob") >= 0.5) == (F.col("home_score") > F.col("away_score"))).cast("double"))
    ).first()[0]
    assert acc > 0.55


def test_rating_history_ends_at_season_ratings(spark):
    d = os.path.join(data_root(), "sf0.01")
    results = g.team_game_results(g.clean_games(Tables(spark, d).raw_games))
    hist = ops.rating_history(results)
    last_week = hist.groupBy("league_id", "season").agg(F.max("week_end").alias("week_end"))
    final = {(r["league_id"], r["season"], r["team_id"]): r for r in hist.join(last_week, ["league_id", "season", "week_end"]).collect()}
    season = {(r["league_id"], r["season"], r["team_id"]): r for r in ops.team_ratings(results).collect()}
    assert final.keys() == season.keys()
    for k, r in season.items():
        assert final[k]["games"] == r["games"]
        if r["rating"] is None:
            assert final[k]["rating"] is None
        else:
            assert abs(final[k]["rating"] - r["rating"]) < 1e-6
    # Game counts never fall from one week to the next.
    rows = sorted(hist.select("league_id", "season", "team_id", "week_end", "games").collect())
    for a, b in zip(rows, rows[1:]):
        if a[:3] == b[:3]:
            assert b["games"] >= a["games"]


def test_rating_history_of_a_large_league_needs_no_matrix_of_all_teams():
    rng, teams = np.random.default_rng(1), 2000
    games = pd.DataFrame({"team_id": np.tile(np.arange(teams), 12), "opponent_id": np.concatenate([rng.permutation(teams) for _ in range(12)])})
    games = games.assign(week_end=np.repeat(pd.date_range("2024-01-07", periods=3, freq="7D"), 4 * teams), games=1, margin=rng.integers(-30, 31, len(games)).astype(float))
    games = games[games["team_id"] != games["opponent_id"]]
    back = games.rename(columns={"team_id": "opponent_id", "opponent_id": "team_id"}).assign(margin=-games["margin"])
    pairs = pd.concat([games, back]).assign(league_id="L", season="s")
    tracemalloc.start()
    rated = ops._solve_history(pairs)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 * teams**2 / 2
    for week, found in rated.groupby("week_end"):
        rating = found.set_index("team_id")["rating"]
        played = pairs[pairs["week_end"] <= week]
        expected = (played["margin"] + played["opponent_id"].map(rating)).groupby(played["team_id"]).mean()
        assert np.abs(rating - expected).max() < 1e-6 and abs(rating.mean()) < 1e-6
