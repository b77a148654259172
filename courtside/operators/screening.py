"""Checks on landed game-log rows before they are loaded, with every reason to reject a row.

The pairing check looks at all rows of one response, rejected ones included, so
its groups hold the few rows of one game.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.cells import as_long
from courtside.operators.games import purge_team_rows
from courtside.operators.ingest import GAME_LOG, GAME_LOG_FIELDS, REGULAR_SEASON, game_day, typed_log_rows
from courtside.sources.payloads import decode_flat, landings


def _other_season(day: Column, season: Column) -> Column:
    """Whether a date lies in neither year of a season such as 2024-25."""
    first = F.substring(season, 1, 4).try_cast("int")
    return ~F.coalesce(F.year(day).between(first, first + 1), F.lit(False))


def checked_log_rows(payloads: DataFrame, teams: DataFrame) -> DataFrame:
    """Typed regular-season game-log rows with ``reasons``, the names of the checks that each row fails.

    * ``team``: no id, an id of the known bad range, or no team of the response's league;
    * ``date``: no valid date, or one outside the season's two years;
    * ``score``: a score that is no whole number from 0 on (none yet is fine);
    * ``unpaired``: the same response has no row of the game for the other venue.
    """
    rows = decode_flat(landings(payloads, GAME_LOG, REGULAR_SEASON), GAME_LOG_FIELDS, as_landed=["PTS"])
    known = purge_team_rows(teams).select("league_id", F.col("team_id").alias("known_id")).distinct()
    team = as_long(F.col("TEAM_ID"))
    rows = rows.withColumn("row_team", team).join(
        known.withColumnRenamed("league_id", "known_league"),
        (F.col("row_team") == F.col("known_id")) & (F.col("league_id") == F.col("known_league")), "left")
    away = F.coalesce(F.contains("MATCHUP", F.lit("@")), F.lit(False))
    game = Window.partitionBy("landing_hash", "fetched_at", "GAME_ID")
    paired = F.max(away).over(game) & F.max(~away).over(game) & F.col("GAME_ID").isNotNull()
    points = F.col("PTS").try_cast("double")
    whole = F.coalesce((points >= 0) & (points == F.floor(points)) & (points < float("inf")), F.lit(False))
    failed = {
        "team": F.col("known_id").isNull(),
        "date": _other_season(game_day(), F.col("season")),
        "score": F.col("PTS").isNotNull() & ~whole,
        "unpaired": ~paired,
    }
    reasons = F.array_compact(F.array(*(F.when(test, F.lit(name)) for name, test in failed.items())))
    return typed_log_rows(rows.withColumn("reasons", reasons), "reasons")


def rejected(checked: DataFrame) -> DataFrame:
    """One row per rejected row of a response and reason; repeated rows and landings count once."""
    return checked.select("league_id", "fetched_at", "game_id", "team_id", F.explode("reasons").alias("reason")).distinct()
