"""Ratings, odds and models as jobs over the stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import award_race, outlook
from courtside.operators import games as g
from courtside.operators import ratings as ops
from courtside.plans.common import AS_OF, player_lines
from courtside.sources.store import job_store
from courtside.sources.tables import Tables


def team_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opponent-adjusted margin ratings per league, season and team."""
    return ops.team_ratings(g.team_game_results(g.clean_games(Tables(spark, data_dir).raw_games)))


def winner_model_inputs(spark: SparkSession, data_dir: str, run_date: dt.date = AS_OF) -> tuple[DataFrame, DataFrame]:
    """(features of played games without ties, features of games scheduled from ``run_date`` on)."""
    raw = Tables(spark, data_dir).raw_games
    played = g.clean_games(raw)
    upcoming = raw.filter((F.col("game_status") == "scheduled") & (F.col("game_date") >= F.lit(run_date))).select("game_id", "league_id", "season", "game_date", "home_team_id", "away_team_id")
    train = ops.game_features(played, played.filter("home_score != away_score").select(
        "game_id", "league_id", "season", "game_date", "home_team_id", "away_team_id", "home_score", "away_score"
    ))
    score = ops.game_features(played, upcoming)
    return train, score


def game_winner_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on played games, then give each scheduled game a home-win probability and a pick."""
    train, score = winner_model_inputs(spark, data_dir)
    # Fitting passes over the training features several times (scaler statistics, then the
    # optimizer's iterations); they are computed once and kept for the duration of the fit.
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = ops.train_winner_model(train)
    finally:
        train.unpersist()
    return ops.score_games(model, score)


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team ratings as of the end of each week of each league-season, to show how estimates settle."""
    return ops.rating_history(g.team_game_results(g.clean_games(Tables(spark, data_dir).raw_games)))


def top_seed_odds(spark: SparkSession, data_dir: str, season: str = "2024-25") -> DataFrame:
    """Each team's chance of finishing the unfinished season first in its conference."""
    t = Tables(spark, data_dir)
    return outlook.top_seed_odds(t.raw_games, t.teams, season)


def mvp_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every player's chance of the league-season's award, learnt from the winners of other league-seasons.

    The players' figures are decoded and written once; the fit and the scores read them back.
    """
    t = Tables(spark, data_dir)
    store = job_store(spark, "mvp_race", data_dir)
    figures = store.write("figures", award_race.standard_figures(player_lines(spark, data_dir)))
    choices, salt = award_race.with_folds(award_race.choices_of(figures, t.mvp_winners))
    weights = award_race.fit(store.write("choices", choices))
    return award_race.mvp_race(figures, t.mvp_winners, weights, salt)
