"""Who wins the award: a choice model over the players of each league-season.

A league-season is one choice among its players. The chance of a player is
proportional to exp(w . x), x being the player's per-game figures in standard
deviations from the league-season's mean, and w is fitted to the known winners
(conditional logit, ridge penalty, Newton's method).

League-seasons are dealt to ``FOLDS`` folds by hash and each fold has a model of
its own, fitted to the winners of all other folds. So no winner influences the
chances of the own league-season, at the cost of a fixed number of models. The
players of a league-season with a winner lie together in one row, bounded by
the size of a league; every step of the fit is one pass over these rows that
returns the summed derivatives, a few hundred numbers for each model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.cells import as_double
from courtside.operators.ingest import winners

FIGURES = ["PTS", "REB", "AST", "STL", "BLK", "MIN", "GP", "FG_PCT", "FT_PCT"]
FOLDS = 16
STEPS = 12
RIDGE = 1.0
LEAGUE_SEASON = ["league_id", "season"]


def standard_figures(lines: DataFrame) -> DataFrame:
    """``x``: each player's figures in standard deviations from the league-season's mean; a missing one counts as the mean."""
    group = Window.partitionBy(*LEAGUE_SEASON)
    typed = lines.select(*LEAGUE_SEASON, "player_id", *(as_double(F.col(c)).alias(c) for c in FIGURES))
    z = [F.coalesce(F.try_divide(F.col(c) - F.avg(c).over(group), F.stddev_pop(c).over(group)), F.lit(0.0)) for c in FIGURES]
    return typed.select(*LEAGUE_SEASON, "player_id", F.array(*z).alias("x"))


def _fold(salt: int) -> Column:
    return F.pmod(F.xxhash64(*LEAGUE_SEASON, F.lit(salt)), F.lit(FOLDS)).cast("int")


def _derivatives(weights: np.ndarray):
    """A function that sums slope and curvature of every model's likelihood over the choices it may learn from."""
    models, width = weights.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slope, curvature = np.zeros((models, width)), np.zeros((models, width, width))
        for batch in batches:
            for choice in batch.to_pylist():
                x = np.array([p["x"] for p in choice["players"]])
                won = np.array([p["won"] for p in choice["players"]])
                scores = x @ weights.T
                chance = np.exp(scores - scores.max(axis=0))
                chance /= chance.sum(axis=0)
                chance[:, choice["fold"]] = 0
                mean = chance.T @ x
                learns = np.arange(models) != choice["fold"]
                slope += learns[:, None] * (x[won].mean(axis=0) - mean)
                curvature += x.T @ (chance.T[:, :, None] * x) - mean[:, :, None] * mean[:, None, :]
        sums = np.concatenate([slope, curvature.reshape(models, -1)], axis=1).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], ["place", "part"])

    return add_up


def fit(choices: DataFrame) -> np.ndarray:
    """The weights of every fold's model. ``choices`` has ``fold`` and ``players`` (x, won), one row per league-season."""
    width = len(FIGURES)
    weights = np.zeros((FOLDS, width))
    for _ in range(STEPS):
        parts = choices.mapInArrow(_derivatives(weights), "place bigint, part double")
        sums = np.zeros(FOLDS * width * (width + 1))
        for place, total in parts.groupBy("place").agg(F.sum("part")).collect():
            sums[place] = total
        slope, curvature = np.split(sums.reshape(FOLDS, -1), [width], axis=1)
        step = np.linalg.solve(curvature.reshape(FOLDS, width, width) + RIDGE * np.eye(width), (slope - RIDGE * weights)[..., None])[..., 0]
        # A step of more than two units could overshoot where few winners bend the likelihood.
        step *= np.minimum(1, 2 / np.maximum(np.abs(step).max(axis=1, keepdims=True), 1e-9))
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def choices_of(figures: DataFrame, mvp_winners: DataFrame) -> DataFrame:
    """One row per league-season whose winner has a line: its players with their figures and who won."""
    named = winners(mvp_winners).select(*LEAGUE_SEASON, F.col("player_id").alias("winner_id"))
    players = figures.join(named, LEAGUE_SEASON).select(
        *LEAGUE_SEASON, F.struct("x", (F.col("player_id") == F.col("winner_id")).alias("won")).alias("player"))
    packed = players.groupBy(*LEAGUE_SEASON).agg(F.collect_list("player").alias("players"))
    return packed.where(F.exists("players", lambda p: p["won"]))


def with_folds(choices: DataFrame) -> tuple[DataFrame, int]:
    """Deal the choices to folds. Where all of several winners would share one fold, the hash takes another salt, also returned."""
    for salt in range(8):
        dealt = choices.withColumn("fold", _fold(salt))
        counts = dealt.groupBy("fold").count().collect()
        if len(counts) != 1 or counts[0]["count"] == 1:
            break
    return dealt, salt


def mvp_race(figures: DataFrame, mvp_winners: DataFrame, weights: np.ndarray, salt: int = 0) -> DataFrame:
    """Every player's chance of the award in the league-season, and the place by it."""
    own = F.get(F.lit(weights.tolist()), _fold(salt))
    score = sum((F.col("x")[i] * F.col("w")[i] for i in range(len(FIGURES))), F.lit(0.0))
    group = Window.partitionBy(*LEAGUE_SEASON)
    scored = figures.withColumn("w", own).withColumn("score", score)
    risen = scored.withColumn("risen", F.exp(F.col("score") - F.max("score").over(group)))
    chances = risen.withColumn("chance", F.col("risen") / F.sum("risen").over(group))
    named = winners(mvp_winners).select(*LEAGUE_SEASON, F.col("player_id").alias("winner_id"))
    won = F.col("player_id") == F.col("winner_id")
    return chances.join(named, LEAGUE_SEASON, "left").select(
        *LEAGUE_SEASON, "player_id", "chance",
        F.row_number().over(group.orderBy(F.desc("chance"), "player_id")).alias("place"),
        F.when(F.max(won).over(group), won).alias("won"))
