"""Team strength ratings and a game-winner model.

Ratings: a simple rating system per (league, season). For every team t with
games, r_t = mov_t + mean of r_o over t's games (o its opponent in each game,
repeats counting), with the ratings' plain mean fixed at 0. Multiplying by the
game count gives the linear system g_t r_t - sum_o c_to r_o = sum of t's
margins, a graph Laplacian; it has a unique solution under the mean constraint
exactly when the teams that met form one connected group.

Games are first reduced to one row per (league, season, team, opponent) with a
game count and a margin sum; then ``applyInPandas`` solves each league-season
from the pairs that met, without a matrix of all teams.

Model: logistic regression (Spark ML) on both teams' form before the game -
record and rolling margin from earlier dates only - trained on final games and
applied to scheduled ones.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RATING_SCHEMA = "league_id string, season string, team_id bigint, games bigint, mov double, sos double, rating double"
TOLERANCE = 1e-11  # points by which a team may miss its equation


def _join_groups(groups: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Join the groups of teams that met; a group goes by the smallest index in it."""
    while (groups[i] != groups[j]).any():
        a, b = groups[i], groups[j]
        groups = groups.copy()
        np.minimum.at(groups, np.maximum(a, b), np.minimum(a, b))
        while (groups[groups] != groups).any():
            groups = groups[groups]
    return groups


def _balance(i: np.ndarray, j: np.ndarray, c: np.ndarray, b: np.ndarray, g: np.ndarray, r: np.ndarray) -> np.ndarray:
    """Solve g_t r_t - sum_o c_to r_o = b_t from the first guess ``r`` by conjugate gradients.

    A step costs one pass over the pairs that met, so work and memory follow
    the games and not the square of the teams.
    """
    n = len(g)
    share = np.divide(1, g, out=np.zeros(n), where=g > 0)
    left = b - g * r + np.bincount(i, c * r[j], n)
    way, size = np.zeros(n), 1.0
    for _ in range(10 * n):  # n steps are enough but for rounding
        if np.abs(left * share).max() <= TOLERANCE:
            break
        last, size = size, left @ (left * share)
        way = left * share + way * (size / last)
        change = g * way - np.bincount(i, c * way[j], n)
        length = size / (way @ change)
        r, left = r + length * way, left - length * change
    return r


def _ratings(pairs: tuple[np.ndarray, ...], groups: np.ndarray, guess: np.ndarray) -> tuple[np.ndarray, ...]:
    """(games, mov, sos, rating) of all teams; NaN ratings when the teams with games split into groups.

    ``pairs`` are team and opponent indexes, games and margin sums.
    """
    i, j, c, m = pairs
    n = len(groups)
    g, b = np.bincount(i, c, n), np.bincount(i, m, n)
    active = g > 0
    mov = np.divide(b, g, out=np.zeros(n), where=active)
    r = np.full(n, np.nan)
    if active.any() and np.ptp(groups[active]) == 0:
        r[active] = _balance(i, j, c, b, g, guess)[active]
        r -= r[active].mean()
    return g, mov, r - mov, r


def _pairs(pdf: pd.DataFrame) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """The teams of a pair table, and the table with their indexes instead of ids."""
    teams, index = np.unique(np.concatenate([pdf["team_id"], pdf["opponent_id"]]), return_inverse=True)
    return teams, (*np.split(index, 2), pdf["games"].to_numpy(float), pdf["margin"].to_numpy(float))


def _solve(pdf: pd.DataFrame) -> pd.DataFrame:
    teams, pairs = _pairs(pdf)
    g, mov, sos, r = _ratings(pairs, _join_groups(np.arange(len(teams)), *pairs[:2]), np.zeros(len(teams)))
    key = pdf.iloc[0]
    out = pd.DataFrame({
        "league_id": key["league_id"], "season": key["season"], "team_id": teams.astype("int64"),
        "games": g.astype("int64"), "mov": mov, "sos": sos, "rating": r,
    })
    return out[out["games"] > 0]


def team_ratings(results: DataFrame) -> DataFrame:
    """Opponent-adjusted margin ratings per (league, season, team) from team-game rows."""
    pairs = results.groupBy("league_id", "season", "team_id", "opponent_id").agg(
        F.count("*").cast("bigint").alias("games"),
        F.sum(F.col("points") - F.col("opp_points")).cast("double").alias("margin"),
    ).filter(F.col("team_id").isNotNull() & F.col("opponent_id").isNotNull())
    rated = pairs.groupBy("league_id", "season").applyInPandas(_solve, RATING_SCHEMA)
    return rated.select(
        "league_id", "season", "team_id", "games", "mov",
        F.when(~F.isnan("sos"), F.col("sos")).alias("sos"),
        F.when(~F.isnan("rating"), F.col("rating")).alias("rating"),
    )


# -- game-winner model ------------------------------------------------------------
FORM_FEATURES = ["win_pct_before", "margin_before", "games_before"]


def _form_before(games: DataFrame, schedule: DataFrame) -> DataFrame:
    """Each team's form from final games on earlier dates, for every (game, team) of ``schedule``.

    Team-dates of final games and the scheduled team-games are put in one
    ordered stream per (team, season); the last earlier form row is carried
    forward with ``last(..., ignorenulls)`` - an as-of join without a range join.
    """
    from courtside.operators.games import team_game_results

    res = team_game_results(games)
    daily = res.groupBy("team_id", "season", "game_date").agg(
        F.count("*").alias("_g"), F.sum(F.col("won").cast("int")).alias("_w"),
        F.sum(F.col("points") - F.col("opp_points")).alias("_m"),
    )
    w_cum = Window.partitionBy("team_id", "season").orderBy("game_date").rowsBetween(Window.unboundedPreceding, 0)
    daily = daily.select(
        "team_id", "season", "game_date",
        F.sum("_g").over(w_cum).alias("_gp"), F.sum("_w").over(w_cum).alias("_wins"),
        F.sum("_m").over(w_cum).alias("_msum"),
    )
    sides = schedule.select(
        "game_id", "season", "game_date",
        F.inline(F.array(
            F.struct(F.col("home_team_id").alias("team_id"), F.lit(True).alias("is_home")),
            F.struct(F.col("away_team_id").alias("team_id"), F.lit(False).alias("is_home")),
        )),
    )
    stream = daily.select(
        "team_id", "season", "game_date", F.lit(None).cast("string").alias("game_id"),
        F.lit(None).cast("boolean").alias("is_home"), "_gp", "_wins", "_msum", F.lit(1).alias("_kind"),
    ).unionByName(sides.select(
        "team_id", "season", "game_date", "game_id", "is_home",
        F.lit(None).cast("long").alias("_gp"), F.lit(None).cast("long").alias("_wins"),
        F.lit(None).cast("long").alias("_msum"), F.lit(0).alias("_kind"),
    ))
    # Games sort before form rows of the same date, so only strictly earlier dates are carried.
    w = Window.partitionBy("team_id", "season").orderBy("game_date", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    carried = stream.select(
        "team_id", "season", "game_date", "game_id", "is_home", "_kind",
        F.last("_gp", ignorenulls=True).over(w).alias("gp"),
        F.last("_wins", ignorenulls=True).over(w).alias("wins"),
        F.last("_msum", ignorenulls=True).over(w).alias("msum"),
    ).filter(F.col("_kind") == 0)
    return carried.select(
        "game_id", "team_id", "is_home",
        F.coalesce(F.col("wins") / F.col("gp"), F.lit(0.5)).alias("win_pct_before"),
        F.coalesce(F.col("msum") / F.col("gp"), F.lit(0.0)).alias("margin_before"),
        F.coalesce(F.col("gp"), F.lit(0)).cast("double").alias("games_before"),
    )


def game_features(games: DataFrame, schedule: DataFrame) -> DataFrame:
    """One row per scheduled or played game with home and away pre-game form and their differences."""
    form = _form_before(games, schedule)
    home = form.filter("is_home").select("game_id", *[F.col(c).alias(f"home_{c}") for c in FORM_FEATURES])
    away = form.filter("NOT is_home").select("game_id", *[F.col(c).alias(f"away_{c}") for c in FORM_FEATURES])
    f = schedule.join(home, "game_id").join(away, "game_id")
    for c in FORM_FEATURES:
        f = f.withColumn(f"diff_{c}", F.col(f"home_{c}") - F.col(f"away_{c}"))
    return f


MODEL_INPUTS = [f"{side}_{c}" for side in ("home", "away", "diff") for c in FORM_FEATURES]


def train_winner_model(features: DataFrame, max_iter: int = 50):
    """Fit scaled logistic regression on played games' pre-game form (label: home win)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    labelled = features.withColumn("label", (F.col("home_score") > F.col("away_score")).cast("double"))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=MODEL_INPUTS, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(maxIter=max_iter, regParam=0.01),
    ])
    return pipe.fit(labelled)


def score_games(model, features: DataFrame) -> DataFrame:
    """Home-win probability and predicted winner for each game of ``features``."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(features)
    p = vector_to_array("probability")[1]
    return scored.select(
        "game_id", "league_id", "season", "game_date", "home_team_id", "away_team_id",
        p.alias("home_win_prob"),
        F.when(p >= 0.5, F.col("home_team_id")).otherwise(F.col("away_team_id")).alias("predicted_winner_id"),
    )


# -- ratings as the season goes on --------------------------------------------------
HISTORY_SCHEMA = (
    "league_id string, season string, week_end date, team_id bigint, games bigint, mov double, sos double, "
    "rating double"
)


def _solve_history(pdf: pd.DataFrame) -> pd.DataFrame:
    """Ratings from all games up to each week end of one league-season (systems accumulate week by week)."""
    pdf = pdf.sort_values("week_end", kind="stable")
    teams, pairs = _pairs(pdf)
    weeks, starts = np.unique(pdf["week_end"].to_numpy(), return_index=True)
    groups, r = np.arange(len(teams)), np.zeros(len(teams))
    cols: dict[str, list] = {"week_end": [], "team_id": [], "games": [], "mov": [], "sos": [], "rating": []}
    for week, first, end in zip(weeks, starts, [*starts[1:], len(pdf)]):
        groups = _join_groups(groups, pairs[0][first:end], pairs[1][first:end])
        g, mov, sos, r = _ratings(tuple(p[:end] for p in pairs), groups, np.nan_to_num(r))
        active = g > 0
        cols["week_end"].append(np.repeat(week, active.sum()))
        cols["team_id"].append(teams[active])
        cols["games"].append(g[active])
        cols["mov"].append(mov[active])
        cols["sos"].append(sos[active])
        cols["rating"].append(r[active])
    key = pdf.iloc[0]
    out = pd.DataFrame({name: np.concatenate(parts) for name, parts in cols.items()})
    out["team_id"] = out["team_id"].astype("int64")
    out["games"] = out["games"].astype("int64")
    out.insert(0, "season", key["season"])
    out.insert(0, "league_id", key["league_id"])
    return out


def rating_history(results: DataFrame) -> DataFrame:
    """Team ratings recomputed from all games up to the end of each week (Sunday) of the season.

    Games are first reduced to one row per (league, season, week, team,
    opponent). Each week's solve starts from the ratings of the week before.
    """
    week_end = F.next_day(F.date_sub("game_date", 1), "Sun")
    pairs = (
        results.filter(F.col("team_id").isNotNull() & F.col("opponent_id").isNotNull())
        .groupBy("league_id", "season", week_end.alias("week_end"), "team_id", "opponent_id")
        .agg(
            F.count("*").cast("bigint").alias("games"),
            F.sum(F.col("points") - F.col("opp_points")).cast("double").alias("margin"),
        )
    )
    rated = pairs.groupBy("league_id", "season").applyInPandas(_solve_history, HISTORY_SCHEMA)
    return rated.select(
        "league_id", "season", "week_end", "team_id", "games", "mov",
        F.when(~F.isnan("sos"), F.col("sos")).alias("sos"),
        F.when(~F.isnan("rating"), F.col("rating")).alias("rating"),
    )
