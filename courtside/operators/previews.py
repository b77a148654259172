"""Both sides of every upcoming game: form, rest and latest meetings, as known before the game.

Each lookup meets only what the two teams played: a season's schedule for form
and rest, the games between both for their meetings. All of it is dated before
the game itself, so later results never change a preview.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.operators.games import clean_games, team_stats

MEETINGS = 10
FORM = {"win_pct": "win_pct", "point_diff": "point_diff", "last_5": "last_5_record"}


def _sides(games: DataFrame, *columns: str) -> DataFrame:
    """One row per team of each game."""
    return games.select(*columns, F.inline(F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.lit("home").alias("side")),
        F.struct(F.col("away_team_id").alias("team_id"), F.lit("away").alias("side")))))


def side_facts(upcoming: DataFrame, raw_games: DataFrame) -> DataFrame:
    """Each upcoming team's latest form row and days of rest, both from earlier dates of the season."""
    sides = _sides(upcoming, "game_id", "season", "game_date")
    this_season = raw_games.join(upcoming.select("season").distinct(), "season", "left_semi")
    form = team_stats(clean_games(this_season)).select("team_id", "season", F.col("stat_date").alias("day"), F.struct(*FORM.values()).alias("form"))
    played = _sides(this_season, "season", F.col("game_date").alias("day")).select("team_id", "season", "day").distinct()
    days = played.join(form, ["team_id", "season", "day"], "left")
    earlier = sides.join(days, ["team_id", "season"])
    before = F.col("day") < F.col("game_date")
    return earlier.groupBy("game_id", "side").agg(
        F.max_by("form", F.when(before & F.col("form").isNotNull(), F.col("day"))).alias("form"),
        F.date_diff(F.first("game_date"), F.max(F.when(before, F.col("day")))).alias("rest_days"))


def latest_meetings(upcoming: DataFrame, raw_games: DataFrame, count: int = MEETINGS) -> DataFrame:
    """How many of the last ``count`` clean games between both teams each of them won, in any season and at either venue."""
    pair = [F.least("home_team_id", "away_team_id").alias("low_id"), F.greatest("home_team_id", "away_team_id").alias("high_id")]
    met = clean_games(raw_games).select(*pair, "winner_id", F.col("game_date").alias("met_on"), F.col("game_id").alias("met_id"))
    both = upcoming.select("game_id", "game_date", "home_team_id", "away_team_id", *pair).join(met, ["low_id", "high_id"]).where("met_on < game_date")
    latest = Window.partitionBy("game_id").orderBy(F.desc("met_on"), F.desc("met_id"))
    last = both.withColumn("n", F.row_number().over(latest)).where(F.col("n") <= count)
    return last.groupBy("game_id").agg(
        F.count("*").alias("meetings"), *(F.count_if(F.col("winner_id") == F.col(f"{s}_team_id")).alias(f"{s}_team_wins") for s in ("home", "away")))


def game_previews(raw_games: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per game scheduled from ``as_of`` on."""
    upcoming = raw_games.where((F.col("game_status") == "scheduled") & (F.col("game_date") >= F.lit(as_of))).select(
        "game_id", "league_id", "season", "game_date", "home_team_id", "away_team_id")
    facts = side_facts(upcoming, raw_games)
    out = upcoming
    for side in ("home", "away"):
        own = facts.where(F.col("side") == side).select(
            "game_id", *(F.col("form")[column].alias(f"{side}_{name}") for name, column in FORM.items()), F.col("rest_days").alias(f"{side}_rest_days"))
        out = out.join(own, "game_id", "left")
    both = [f"{side}_{name}" for name in (*FORM, "rest_days") for side in ("home", "away")]
    counts = ["meetings", "home_team_wins", "away_team_wins"]
    return out.join(latest_meetings(upcoming, raw_games), "game_id", "left").fillna(0, counts).select(*upcoming.columns, *both, *counts)
