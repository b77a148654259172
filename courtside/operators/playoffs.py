"""Post-season outcomes of #1 seeds.

A team's post-season is a run of games in date order; a round is a maximal run
against one opponent (gaps-and-islands: a ``lag`` comparison marks each change
of opponent and a running sum numbers the rounds). Each #1 seed's first two
rounds then decide how far it got before the conference finals.

Scale notes: rounds are computed in one pass partitioned by (season, team_id),
a group bounded by one team's post-season; the seed lookup joins the
standings, which hold one row per team and season.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.numeric import exact_div

FIRST_ROUND_OPPONENT_RANK = 8  # ranks ignore the play-in, so a round-1 opponent is reported as the 8th seed
FIRST_ROUND_MARGIN = 7


def playoff_rounds(playoff_games: DataFrame) -> DataFrame:
    """Rounds per (season, team): a new round starts at every change of opponent (NULL == NULL)."""
    w = Window.partitionBy("season", "team_id").orderBy("game_date", "game_id")
    prev = F.lag("opponent_team_id").over(w)
    first = F.row_number().over(w) == 1
    new_round = F.when(first | ~prev.eqNullSafe(F.col("opponent_team_id")), 1).otherwise(0)
    numbered = playoff_games.select(
        "season", "team_id", "opponent_team_id", "game_date", "win_loss",
        F.sum(new_round).over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int").alias("round_no"),
    )
    wins = F.sum(F.when(F.col("win_loss") == "W", 1).otherwise(0))
    return numbered.groupBy("season", "team_id", "round_no").agg(
        F.first("opponent_team_id", ignorenulls=True).alias("opponent_team_id"),
        wins.cast("bigint").alias("wins"),
        (F.count("*") - wins).cast("bigint").alias("losses"),
        F.count("*").cast("bigint").alias("games"),
        F.min("game_date").alias("first_date"),
        F.max("game_date").alias("last_date"),
    )


def top_seeds(standings: DataFrame) -> DataFrame:
    """Standings rows ranked first in their conference."""
    return standings.filter(F.col("conference_rank") == 1)


def playoff_upsets(standings: DataFrame, rounds: DataFrame) -> DataFrame:
    """One row per #1 seed that played: stage reached, opponent, series score and upset margin."""
    seeds = top_seeds(standings).select(
        "season", F.col("team_id").alias("higher_seed_team_id"), "league_id"
    )
    early = rounds.filter(F.col("round_no") <= 2)
    tally = F.struct("opponent_team_id", "wins", "losses")
    by_team = early.groupBy("season", "team_id").agg(
        F.max(F.when(F.col("round_no") == 1, tally)).alias("r1"),
        F.max(F.when(F.col("round_no") == 2, tally)).alias("r2"),
    ).withColumnRenamed("team_id", "higher_seed_team_id")
    j = seeds.join(by_team, ["season", "higher_seed_team_id"], "inner")
    r1, r2 = F.col("r1"), F.col("r2")
    lost1 = r1["wins"] <= r1["losses"]
    won2 = r2["wins"] > r2["losses"]
    j = j.filter(r1.isNotNull() & (lost1 | r2.isNotNull()))
    chosen = F.when(lost1, r1).otherwise(r2)
    ranks = standings.select(
        "season", F.col("team_id").alias("lower_seed_team_id"), F.col("conference_rank").alias("_opp_rank")
    ).dropDuplicates(["season", "lower_seed_team_id"])
    out = j.select(
        "season", "higher_seed_team_id", "league_id",
        F.when(lost1, "Round 1").when(won2, "Conference Finals").otherwise("Round 2").alias("round"),
        chosen["opponent_team_id"].alias("lower_seed_team_id"),
        F.concat(chosen["wins"].cast("string"), F.lit("-"), chosen["losses"].cast("string")).alias("series_result"),
        lost1.alias("_lost1"),
        F.when(lost1, F.lit(False)).otherwise(won2).alias("reached_cf"),
    ).join(ranks, ["season", "lower_seed_team_id"], "left")
    rank = F.when(F.col("_lost1"), F.lit(FIRST_ROUND_OPPONENT_RANK)).otherwise(F.col("_opp_rank"))
    margin = (
        F.when(F.col("_lost1"), F.lit(FIRST_ROUND_MARGIN))
        .when(F.col("reached_cf"), F.lit(0))
        .otherwise(F.coalesce(F.col("_opp_rank") - 1, F.lit(0)))
    )
    return out.select(
        "season", "higher_seed_team_id", "league_id", "round",
        F.lit(1).alias("higher_seed_rank"),
        "lower_seed_team_id",
        rank.cast("int").alias("lower_seed_rank"),
        "series_result",
        margin.cast("int").alias("upset_margin"),
        "reached_cf",
    )


def label_upsets(upsets: DataFrame) -> DataFrame:
    """Upset flag, seven-game flag and the reader's result line for each seed outcome."""
    parts = F.split("series_result", "-")
    w, l = F.get(parts, 0), F.get(parts, 1)
    upset = F.col("upset_margin") > 0
    return upsets.select(
        "season", "higher_seed_team_id", "round", "series_result", "upset_margin",
        upset.alias("upset"),
        ((w.try_cast("int") + l.try_cast("int")) == 7).alias("went_the_distance"),
        F.when(upset, F.concat(F.lit("Eliminated in "), F.col("round"), F.lit(", "), l, F.lit("-"), w))
        .otherwise(F.concat(F.lit("Reached Conference Finals ("), w, F.lit("-"), l, F.lit(")")))
        .alias("result"),
        "league_id",
        "lower_seed_team_id",
    )


def upset_listing(labelled: DataFrame, teams: DataFrame) -> DataFrame:
    """Seed outcomes with both teams' codes and the seed's conference, newest season first."""
    seed = teams.select(
        F.col("team_id").alias("higher_seed_team_id"),
        F.col("team_abbr").alias("seed1_team"),
        "conference",
        F.col("league_id").alias("seed_league_id"),
    )
    opp = teams.select(F.col("team_id").alias("lower_seed_team_id"), F.col("team_abbr").alias("opponent"))
    return (
        labelled.join(seed, "higher_seed_team_id", "inner")
        .join(opp, "lower_seed_team_id", "inner")
        .select(
            "season", "higher_seed_team_id", "conference", "seed1_team", "lower_seed_team_id", "opponent",
            "round", "series_result", "upset_margin", "upset", "went_the_distance", "result", "seed_league_id",
        )
        .orderBy(F.col("season").desc(), F.col("higher_seed_team_id"))
    )


def _rate(upset: Column) -> Column:
    return F.bround(exact_div(F.sum(F.when(upset, 1).otherwise(0)) * 100, F.count("*")), 1).cast("double")


def upset_summary(listing: DataFrame) -> DataFrame:
    """Seeds tracked, upsets and the upset percentage (0.0 with no seeds)."""
    ups = F.sum(F.when(F.col("upset"), 1).otherwise(0))
    return listing.agg(
        F.count("*").alias("total"),
        F.coalesce(ups, F.lit(0)).cast("bigint").alias("upsets"),
        F.coalesce(F.bround(exact_div(ups * 100, F.count("*")), 1).cast("double"), F.lit(0.0)).alias("rate"),
    )


def upsetting_teams(listing: DataFrame) -> DataFrame:
    """Teams that knocked out a #1 seed before the conference finals, most upsets first."""
    return (
        listing.filter(F.col("upset"))
        .groupBy("lower_seed_team_id")
        .agg(F.first("opponent").alias("opponent"), F.count("*").alias("upsets"))
        .orderBy(F.col("upsets").desc(), F.col("lower_seed_team_id"))
    )


def upset_rate_by_season(listing: DataFrame) -> DataFrame:
    """Upset percentage per league and season over all conferences."""
    return (
        listing.groupBy(F.col("seed_league_id").alias("league_id"), "season")
        .agg(F.count("*").alias("seeds"), _rate(F.col("upset")).alias("rate"))
        .orderBy("season", "league_id")
    )


def upset_rate_by_conference(listing: DataFrame) -> DataFrame:
    """Upset percentage per league and conference of the seed over all seasons."""
    return listing.groupBy(F.col("seed_league_id").alias("league_id"), "conference").agg(
        F.count("*").alias("seeds"), _rate(F.col("upset")).alias("rate")
    )
