"""What the rest of an unfinished season can still change.

Each game to play is won by the home side with a chance that both teams'
present win shares give. A conference's remaining games are then played out
many times at once, since its teams meet each other and their final records
depend on one another. A conference has a bounded schedule, so each is one
task's work; nothing but one row per team leaves it.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.operators.games import clean_games, team_game_results

TRIALS = 40_000
CONFERENCE = ["league_id", "conference"]


def home_chance(home_share: Column, away_share: Column) -> Column:
    """The chance that the home side wins, from both win shares; even where these don't decide."""
    h, a = home_share * (1 - away_share), away_share * (1 - home_share)
    return F.coalesce(F.try_divide(h, h + a), F.lit(0.5))


def records(raw_games: DataFrame, season: str) -> DataFrame:
    """Wins and losses of every team in the clean games of one season; a tie is a loss for both."""
    results = team_game_results(clean_games(raw_games.where(F.col("season") == season)))
    won = F.col("won").cast("int")
    return results.groupBy("team_id").agg(F.sum(won).alias("wins"), F.sum(1 - won).alias("losses"))


def open_games(raw_games: DataFrame, season: str, record: DataFrame) -> DataFrame:
    """The season's games still to play, with the home side's chance."""
    share = record.select("team_id", (F.col("wins") / (F.col("wins") + F.col("losses"))).alias("share"))
    sides = {side: share.select(F.col("team_id").alias(f"{side}_team_id"), F.col("share").alias(f"{side}_share")) for side in ("home", "away")}
    games = raw_games.where((F.col("season") == season) & (F.col("game_status") == "scheduled")).select("game_id", "home_team_id", "away_team_id")
    for side in sides:
        games = games.join(sides[side], f"{side}_team_id", "left")
    return games.select("game_id", "home_team_id", "away_team_id", home_chance(F.col("home_share"), F.col("away_share")).alias("home_chance"))


def play_out(key: tuple, teams: pd.DataFrame, games: pd.DataFrame) -> pd.DataFrame:
    """Each team's share of the trials in which it ends first; teams that tie for first share a trial."""
    row = {team: i for i, team in enumerate(teams["team_id"])}
    random = np.random.default_rng(zlib.crc32("|".join(key).encode()))
    wins = np.repeat(teams["wins"].to_numpy(np.int32)[:, None], TRIALS, axis=1)
    for home, away, chance in games.sort_values("game_id")[["home_team_id", "away_team_id", "home_chance"]].itertuples(index=False):
        home_wins = random.random(TRIALS) < chance
        if home in row:
            wins[row[home]] += home_wins
        if away in row:
            wins[row[away]] += ~home_wins
    shares = wins / teams[["wins", "losses", "remaining"]].sum(axis=1).to_numpy()[:, None]
    first = shares == shares.max(axis=0)
    return pd.DataFrame({"team_id": teams["team_id"], "top_chance": (first / first.sum(axis=0)).mean(axis=1)})


def top_seed_odds(raw_games: DataFrame, teams: DataFrame, season: str) -> DataFrame:
    """Each team's record, games to play, expected wins and chance of ending first in its conference."""
    record = records(raw_games, season)
    games = open_games(raw_games, season, record)
    chance = F.col("home_chance")
    sides = games.select(F.inline(F.array(F.struct(F.col("home_team_id").alias("team_id"), chance.alias("chance")),
                                          F.struct(F.col("away_team_id").alias("team_id"), (1 - chance).alias("chance")))))
    ahead = sides.groupBy("team_id").agg(F.count("*").alias("remaining"), F.sum("chance").alias("more_wins"))
    placed = teams.where("conference is not null").select(*CONFERENCE, "team_id")
    table = placed.join(record.join(ahead, "team_id", "full"), "team_id").fillna(0, ["wins", "losses", "remaining", "more_wins"])

    # A game counts in the conference of either side, once where both share it.
    place = [F.col(c).alias(f"game_{c}") for c in CONFERENCE]
    seen = [games.join(placed.select(*place, F.col("team_id").alias(side)), side) for side in ("home_team_id", "away_team_id")]
    per_conference = seen[0].unionByName(seen[1]).dropDuplicates(["game_league_id", "game_conference", "game_id"])
    odds = table.groupBy(*CONFERENCE).cogroup(per_conference.groupBy("game_league_id", "game_conference")).applyInPandas(
        play_out, "team_id bigint, top_chance double")
    return table.join(odds, "team_id").select(
        *CONFERENCE, "team_id", "wins", "losses", "remaining", (F.col("wins") + F.col("more_wins")).alias("expected_wins"), "top_chance")
