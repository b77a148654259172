"""From landed stats payloads to typed raw tables.

Every weekly load is a set of landings applied in fetch order onto a stored
raw table. Applying them one after another is equivalent to one set-based
rule per key - the identity columns of a new key come from the first landing
that has it, the replaced columns from the last one - so each load is a
``groupBy`` with ``min_by``/``max_by`` over the landing order, then one keyed
upsert. Non-finite number tokens become NULL at decoding.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.cells import as_decimal, as_double, as_int, as_long, cell, clean, to_round
from courtside.functions.numeric import half_away, half_even
from courtside.operators.merge import last_per_key, upsert
from courtside.operators.shooting import ZONES
from courtside.sources.payloads import decode_flat, decode_grouped, landings, row_count

GAME_LOG = "leaguegamelog"
STANDINGS = "leaguestandingsv3"
PLAYER_STATS = "leaguedashplayerstats"
TEAM_STATS = "leaguedashteamstats"
SHOT_LOCATIONS = "leaguedashplayershotlocations"
REGULAR_SEASON = "Regular Season"
PLAYOFFS = "Playoffs"

# The ten seasons a full backfill requests.
DEFAULT_SEASONS = [f"{y}-{str(y + 1)[-2:]}" for y in range(2015, 2025)]


def _row_order() -> Column:
    return F.struct(F.col("fetched_at"), F.col("landing_hash"), F.col("pos"))


# -- regular-season game log ---------------------------------------------------
GAME_LOG_FIELDS = ["SEASON_ID", "TEAM_ID", "TEAM_ABBREVIATION", "GAME_ID", "GAME_DATE", "MATCHUP", "WL", "PTS"]
RAW_GAME_COLUMNS = [
    "game_id", "league_id", "game_date", "season", "home_team_id", "away_team_id",
    "home_team_score", "away_team_score", "game_status",
]


def game_log_rows(payloads: DataFrame, season_type: str = REGULAR_SEASON) -> DataFrame:
    """Team game-log rows of every landing that name a game, typed, with their landing order."""
    rows = typed_log_rows(decode_flat(landings(payloads, GAME_LOG, season_type), GAME_LOG_FIELDS))
    return rows.filter(F.col("game_id").isNotNull())


def game_day() -> Column:
    """The date of a decoded game-log row; NULL when it is none."""
    return F.try_to_date(F.substring(F.col("GAME_DATE"), 1, 10))


def typed_log_rows(rows: DataFrame, *more: str) -> DataFrame:
    """Decoded game-log cells under their table names and types, beside the columns ``more``."""
    return rows.select(
        "league_id", "season", "fetched_at", "landing_hash", "pos",
        F.col("GAME_ID").alias("game_id"),
        as_long(F.col("TEAM_ID")).alias("team_id"),
        F.col("TEAM_ABBREVIATION").alias("team_abbr"),
        game_day().alias("game_date"),
        F.col("MATCHUP").alias("matchup"),
        F.col("WL").alias("win_loss"),
        as_int(F.col("PTS")).alias("pts"),
        *more,
    )


def _pair(rows: DataFrame, group: list[str]) -> DataFrame:
    """Fold team rows into games within ``group``: first row gives date, status, season, league;
    the last home row (MATCHUP without '@') and the last away row give the sides."""
    order = _row_order()
    is_away = F.col("matchup").contains("@")
    side = F.struct(F.col("team_id"), F.col("pts"), F.col("team_abbr"), F.col("matchup"))
    g = rows.groupBy(*group).agg(
        F.min_by(F.struct("game_date", "pts", "season", "league_id", "fetched_at"), order).alias("_first"),
        F.max_by(side, F.when(~is_away, order)).alias("_home"),
        F.max_by(side, F.when(is_away, order)).alias("_away"),
        F.max(order).alias("_last_order"),
    )
    g = g.filter(F.col("_home").isNotNull() & F.col("_away").isNotNull())
    first_pts = F.col("_first")["pts"]
    status = F.when(first_pts.isNotNull() & (first_pts != 0), "final").otherwise("scheduled")
    return g.select(
        *group,
        F.col("_first")["league_id"].alias("league_id"),
        F.col("_first")["game_date"].alias("game_date"),
        F.col("_first")["season"].alias("season"),
        F.col("_home")["team_id"].alias("home_team_id"),
        F.col("_away")["team_id"].alias("away_team_id"),
        F.col("_home")["pts"].alias("home_team_score"),
        F.col("_away")["pts"].alias("away_team_score"),
        status.alias("game_status"),
        F.to_json(
            F.map_from_arrays(
                F.array(
                    F.concat(F.lit("team_"), F.col("_home")["team_id"].cast("string")),
                    F.concat(F.lit("team_"), F.col("_away")["team_id"].cast("string")),
                ),
                F.array(F.col("_home"), F.col("_away")),
            )
        ).alias("raw_data"),
        F.col("_last_order")["fetched_at"].alias("ingested_at"),
        F.col("_last_order").alias("_order"),
    )


def pair_games(payloads: DataFrame) -> DataFrame:
    """One game per GAME_ID over all regular-season game-log rows, in fetch then row order."""
    return _pair(game_log_rows(payloads), ["game_id"]).select(
        "game_id", "league_id", "season", "game_date", "home_team_id", "away_team_id",
        "home_team_score", "away_team_score", "game_status",
    )


GAME_IDENTITY = ["league_id", "game_date", "season", "home_team_id", "away_team_id"]
GAME_RESULT = ["home_team_score", "away_team_score", "game_status", "raw_data", "ingested_at"]


def landed_games(rows: DataFrame) -> DataFrame:
    """Per game of typed log rows: identity from the first landing that pairs it, result from the last, and both orders."""
    per_landing = _pair(rows, ["landing_hash", "fetched_at", "game_id"])
    return combine_landed(per_landing.select(
        "game_id", F.struct(*GAME_IDENTITY).alias("identity"), F.col("_order").alias("first_order"),
        F.struct(*GAME_RESULT).alias("result"), F.col("_order").alias("last_order")))


def combine_landed(games: DataFrame) -> DataFrame:
    """Fold landed games of several loads, whatever the order in which they arrived."""
    return games.groupBy("game_id").agg(
        F.min_by("identity", "first_order").alias("identity"), F.min("first_order").alias("first_order"),
        F.max_by("result", "last_order").alias("result"), F.max("last_order").alias("last_order"))


def game_log_batches(games: DataFrame) -> DataFrame:
    """Landed games as a batch for ``raw_games``."""
    return games.select("game_id", "identity.*", "result.*")


RAW_GAMES_KEEP_ON_MATCH = ["game_date", "season", "league_id", "home_team_id", "away_team_id"]


def ingest_game_log(stored_raw_games: DataFrame, payloads: DataFrame) -> DataFrame:
    """Merged raw_games after applying every regular-season game-log landing in fetch order."""
    return upsert(stored_raw_games, game_log_batches(landed_games(game_log_rows(payloads))), ["game_id"], RAW_GAMES_KEEP_ON_MATCH)


# -- standings -----------------------------------------------------------------
STANDINGS_FIELDS = [
    "TeamID", "TeamCity", "TeamName", "Conference", "PlayoffRank", "WINS", "LOSSES", "WinPCT",
    "ConferenceGamesBack",
]
STANDINGS_COLUMNS = [
    "season", "team_id", "league_id", "conference", "conference_rank", "wins", "losses", "win_pct", "games_back",
]


def standings_rows(payloads: DataFrame) -> DataFrame:
    """The latest standings row per (season, team), typed."""
    rows = decode_flat(landings(payloads, STANDINGS), STANDINGS_FIELDS)
    typed = rows.select(
        "season",
        as_long(F.col("TeamID")).alias("team_id"),
        "league_id",
        F.col("Conference").alias("conference"),
        as_int(F.col("PlayoffRank")).alias("conference_rank"),
        as_int(F.col("WINS")).alias("wins"),
        as_int(F.col("LOSSES")).alias("losses"),
        half_even(to_round(F.col("WinPCT")), 3).alias("win_pct"),
        half_even(to_round(F.col("ConferenceGamesBack")), 1).alias("games_back"),
        F.to_json(F.struct(*[F.col(f) for f in STANDINGS_FIELDS])).alias("raw_data"),
        F.col("fetched_at").alias("ingested_at"),
        _row_order().alias("_order"),
    ).filter(F.col("team_id").isNotNull())
    return last_per_key(typed, ["season", "team_id"], F.col("_order")).drop("_order")


def ingest_standings(stored: DataFrame, payloads: DataFrame) -> DataFrame:
    """Merged standings after all standings landings: the latest row per (season, team) replaces the stored one."""
    return upsert(stored, standings_rows(payloads), ["season", "team_id"])


# -- post-season game log -------------------------------------------------------
_SEPARATOR = r"^.*?(?: vs\. | @ )(.*)$"


def opponent_code(matchup: Column) -> Column:
    """Text after the first ' vs. ' or ' @ ' of a matchup, trimmed; NULL without a separator."""
    tail = F.regexp_extract(matchup, _SEPARATOR, 1)
    has_sep = matchup.rlike(r"(?: vs\. | @ )")
    return F.when(has_sep, F.regexp_replace(tail, r"^\s+|\s+$", ""))


def unique_codes(teams: DataFrame) -> DataFrame:
    """(league_id, team_abbr) -> team_id for codes held by exactly one team of the league."""
    return (
        teams.groupBy("league_id", "team_abbr")
        .agg(F.count("*").alias("_n"), F.first("team_id").alias("resolved_id"))
        .filter(F.col("_n") == 1)
        .select("league_id", F.col("team_abbr").alias("opponent_abbr"), "resolved_id")
    )


def resolve_opponents(playoff_games: DataFrame, teams: DataFrame) -> DataFrame:
    """Opponent code parsed from each stored matchup and mapped to a team of the same league."""
    parsed = playoff_games.withColumn("opponent_abbr", opponent_code(F.col("matchup")))
    return parsed.join(unique_codes(teams), ["league_id", "opponent_abbr"], "left").select(
        "game_id", "team_id", "matchup", "opponent_abbr",
        F.col("resolved_id").alias("resolved_opponent_id"),
        F.col("opponent_team_id").alias("stored_opponent_id"),
    )


PLAYOFF_COLUMNS = [
    "game_id", "team_id", "season", "league_id", "game_date", "opponent_team_id", "matchup", "win_loss", "pts",
]


def playoff_rows(payloads: DataFrame, teams: DataFrame) -> DataFrame:
    """One row per (game_id, team_id) after all post-season landings, opponents resolved.

    Within a landing the last row per key wins; across landings a key keeps
    the season and game date of the first landing that had it (as a stored row
    would) and takes every other column from the last one.
    """
    rows = game_log_rows(payloads, PLAYOFFS).withColumn("_order", _row_order()).filter(F.col("team_id").isNotNull())
    key = ["game_id", "team_id"]
    per_landing = last_per_key(
        rows.select(*key, "landing_hash", "season", "league_id", "game_date", "matchup", "win_loss", "pts",
                    "team_abbr", "fetched_at", "_order"),
        key + ["landing_hash"], F.col("_order"),
    )
    merged = per_landing.groupBy(*key).agg(
        F.min_by(F.struct("season", "game_date"), "_order").alias("_f"),
        F.max_by(F.struct("league_id", "matchup", "win_loss", "pts", "team_abbr", "fetched_at"), "_order").alias("_l"),
    ).select(
        *key,
        F.col("_f")["season"].alias("season"),
        F.col("_f")["game_date"].alias("game_date"),
        *[F.col("_l")[c].alias(c) for c in ["league_id", "matchup", "win_loss", "pts", "team_abbr", "fetched_at"]],
    )
    parsed = merged.withColumn("opponent_abbr", opponent_code(F.col("matchup")))
    return parsed.join(unique_codes(teams), ["league_id", "opponent_abbr"], "left").select(
        "game_id", "team_id", "season", "league_id", "game_date",
        F.col("resolved_id").alias("opponent_team_id"),
        "matchup", "win_loss", "pts",
        F.to_json(F.struct("game_id", "team_id", "team_abbr", "game_date", "matchup", "win_loss", "pts")).alias("raw_data"),
        F.col("fetched_at").alias("ingested_at"),
    )


def ingest_playoff_games(stored: DataFrame, payloads: DataFrame, teams: DataFrame) -> DataFrame:
    """Merged post-season log: stored rows keep season and date and take every other column."""
    return upsert(stored, playoff_rows(payloads, teams), ["game_id", "team_id"], ["season", "game_date"])


# -- shot locations -------------------------------------------------------------
# Cells 1, 3 and 5 of a shot-location row are text (name, team code, nickname); the rest are numbers.
SHOT_TEXT_CELLS = [1, 3, 5]
SHOT_BASE_CELLS = 6


def _row_json(row: Column, text_cells: list[int]) -> Column:
    """``{"row": [...]}`` for a positional row, non-finite tokens as null."""
    def render(c: Column, i: Column) -> Column:
        v = clean(c)
        quoted = F.regexp_extract(F.to_json(F.array(v)), r"^\[(.*)\]$", 1)
        return (
            F.when(v.isNull(), F.lit("null"))
            .when(i.isin(text_cells), quoted)
            .otherwise(v)
        )
    return F.concat(F.lit('{"row": ['), F.array_join(F.transform(row, render), ", "), F.lit("]}"))


SHOT_COLUMNS = ["player_id", "season", "zone", "player_name", "league_id", "fga", "fgm", "fg_pct", "raw_data"]


def shot_zone_rows(payloads: DataFrame) -> DataFrame:
    """Six zone rows per player row of each shot-location landing; latest per key."""
    rows = decode_grouped(landings(payloads, SHOT_LOCATIONS))
    r = F.col("row")
    zones = F.array(*[
        F.struct(
            F.lit(z).alias("zone"),
            cell(r, SHOT_BASE_CELLS + 3 * i).alias("_fgm"),
            cell(r, SHOT_BASE_CELLS + 3 * i + 1).alias("_fga"),
            cell(r, SHOT_BASE_CELLS + 3 * i + 2).alias("_pct"),
        )
        for i, z in enumerate(ZONES)
    ])
    typed = rows.select(
        "league_id", "season", "fetched_at", "landing_hash", "pos",
        as_long(cell(r, 0)).alias("player_id"),
        clean(cell(r, 1)).alias("player_name"),
        _row_json(r, SHOT_TEXT_CELLS).alias("raw_data"),
        F.inline(zones),
    ).select(
        "player_id", "season", "zone", "player_name", "league_id",
        as_int(F.col("_fga")).alias("fga"),
        as_int(F.col("_fgm")).alias("fgm"),
        half_even(to_round(F.col("_pct")), 3).alias("fg_pct"),
        "raw_data",
        F.col("fetched_at").alias("ingested_at"),
        _row_order().alias("_order"),
    ).filter(F.col("player_id").isNotNull())
    return last_per_key(typed, ["player_id", "season", "zone"], F.col("_order")).drop("_order")


def ingest_shot_zones(stored: DataFrame, payloads: DataFrame) -> DataFrame:
    """Merged zone splits: the latest landing's six zone rows per player replace the stored ones."""
    return upsert(stored, shot_zone_rows(payloads), ["player_id", "season", "zone"])


# -- league-wide player stats ---------------------------------------------------
PLAYER_FIELDS = [
    "PLAYER_ID", "PLAYER_NAME", "NICKNAME", "TEAM_ID", "TEAM_ABBREVIATION", "AGE", "GP", "MIN", "FGA", "FG_PCT",
    "FG3A", "FG3_PCT", "FTA", "FT_PCT", "REB", "AST", "STL", "BLK", "PTS",
]


def player_stat_rows(payloads: DataFrame) -> DataFrame:
    """Every player row of every player-stats landing, cells as text, with landing order."""
    rows = decode_flat(landings(payloads, PLAYER_STATS), PLAYER_FIELDS)
    # Column names resolve case-insensitively, so the typed id replaces its header column.
    typed = rows.withColumn("_id", as_long(F.col("PLAYER_ID"))).drop("PLAYER_ID").withColumnRenamed("_id", "player_id")
    return typed.withColumn("_order", _row_order())


def current_player_lines(payloads: DataFrame) -> DataFrame:
    """Per (league, season, player): the last row of the latest landing that lists the player."""
    rows = player_stat_rows(payloads).filter(F.col("player_id").isNotNull())
    keep = ["league_id", "season", "player_id", "fetched_at"] + [f for f in PLAYER_FIELDS if f != "PLAYER_ID"]
    return last_per_key(rows.select(*keep, "_order"), ["league_id", "season", "player_id"], F.col("_order")).drop("_order")


PLAYER_SEASON_COLUMNS = [
    "player_id", "season", "league_id", "player_name", "team_id", "games_played", "minutes_per_game",
    "points_per_game", "rebounds_per_game", "assists_per_game", "steals_per_game", "blocks_per_game",
    "fg_pct", "three_pt_pct", "ft_pct", "player_efficiency_rating", "win_shares",
]


def player_stat_seasons(payloads: DataFrame) -> DataFrame:
    """League-seasons that any player-stats landing covers."""
    return payloads.filter(F.col("endpoint") == PLAYER_STATS).select("league_id", "season").distinct()


def typed_player_lines(lines: DataFrame) -> DataFrame:
    """Per-game figures typed and rounded half away from zero; team id 0 becomes NULL."""
    def dec(name: str, places: int, precision: int = 5) -> Column:
        return half_away(to_round(F.col(name)), places, precision)

    team = as_long(F.col("TEAM_ID"))
    return lines.select(
        "player_id", "season", "league_id",
        F.col("PLAYER_NAME").alias("player_name"),
        F.when(team != 0, team).alias("team_id"),
        as_int(F.col("GP")).alias("games_played"),
        dec("MIN", 1).alias("minutes_per_game"),
        dec("PTS", 1).alias("points_per_game"),
        dec("REB", 1).alias("rebounds_per_game"),
        dec("AST", 1).alias("assists_per_game"),
        dec("STL", 2, 4).alias("steals_per_game"),
        dec("BLK", 2, 4).alias("blocks_per_game"),
        dec("FG_PCT", 3).alias("fg_pct"),
        dec("FG3_PCT", 3).alias("three_pt_pct"),
        dec("FT_PCT", 3).alias("ft_pct"),
        F.lit(None).cast("decimal(5,2)").alias("player_efficiency_rating"),
        F.lit(None).cast("decimal(6,2)").alias("win_shares"),
        as_decimal(F.col("PTS")).alias("_pts"),
        as_decimal(F.col("FGA")).alias("_fga"),
        as_decimal(F.col("FTA")).alias("_fta"),
        "fetched_at",
    )


def winners(mvp_winners: DataFrame) -> DataFrame:
    """Award winners, one per (league, season) (repeated keys are copies)."""
    return mvp_winners.dropDuplicates(["league_id", "season"])


TEAM_STAT_FIELDS = ["TEAM_ID", "TEAM_NAME", "GP", "W", "L", "W_PCT", "PTS", "OPP_PTS", "FG_PCT", "FG3_PCT", "FT_PCT", "REB", "AST"]


def team_stat_rows(payloads: DataFrame) -> DataFrame:
    """Every team row of every team-stats landing, cells as text, with landing order."""
    rows = decode_flat(landings(payloads, TEAM_STATS), TEAM_STAT_FIELDS)
    typed = rows.withColumn("_id", as_long(F.col("TEAM_ID"))).drop("TEAM_ID").withColumnRenamed("_id", "team_id")
    return typed.withColumn("_order", _row_order())


def winner_lines(payloads: DataFrame, mvp_winners: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """Each seeded winner's current per-game line, with the team's wins attached to raw_data.

    ``lines`` are the current player lines of the same payloads, where they are at hand already.
    """
    lines = current_player_lines(payloads) if lines is None else lines
    w = winners(mvp_winners).select("league_id", "season", "player_id")
    kept = typed_player_lines(lines.join(w, ["league_id", "season", "player_id"], "left_semi"))
    team_wins = last_per_key(
        team_stat_rows(payloads).filter(F.col("team_id").isNotNull())
        .select("league_id", "season", "team_id", as_int(F.col("W")).alias("team_wins"), "_order"),
        ["league_id", "season", "team_id"], F.col("_order"),
    ).drop("_order")
    out = kept.join(team_wins, ["league_id", "season", "team_id"], "left")
    raw = F.to_json(F.struct(
        F.col("player_id").alias("PLAYER_ID"), F.col("player_name").alias("PLAYER_NAME"),
        F.col("_pts").alias("PTS"), F.col("_fga").alias("FGA"), F.col("_fta").alias("FTA"),
        F.col("team_wins"),
    ))
    return out.withColumn("raw_data", raw).withColumnRenamed("fetched_at", "ingested_at")


def ingest_player_season_stats(stored: DataFrame | None, payloads: DataFrame, mvp_winners: DataFrame) -> DataFrame:
    """Winners' current lines, upserted by (player_id, season) when a stored table is given."""
    batch = winner_lines(payloads, mvp_winners)
    cols = PLAYER_SEASON_COLUMNS + ["raw_data", "ingested_at"]
    if stored is None:
        return batch.select(*cols)
    return upsert(stored, batch, ["player_id", "season"], columns=cols)


def league_averages(payloads: DataFrame, min_minutes: float = 20.0) -> DataFrame:
    """Rotation-player averages per (league, season).

    A player's rows come from the latest landing that lists the player (a
    traded player listed twice in it counts twice); identical repeated
    landings count once; MIN >= ``min_minutes`` qualifies and NULL never does.
    """
    figures = ["MIN", "PTS", "REB", "AST", "FGA", "FTA", "FG_PCT"]
    player, row = ["league_id", "season", "player_id"], ["fetched_at", "landing_hash", "pos"]
    rows = player_stat_rows(payloads).filter(F.col("player_id").isNotNull()).select(*player, *row, *figures)
    # Only these few cells are dealt by player. Copies of a landing and its place in time are then
    # settled among the player's own rows, which number at most the landings that list the player.
    mine = rows.repartition(*player).dropDuplicates(player + row)
    landing = F.struct("fetched_at", "landing_hash")
    latest = F.max(landing).over(Window.partitionBy(*player))
    mine = mine.withColumn("_latest", latest).filter(landing == F.col("_latest"))
    q = mine.filter(as_decimal(F.col("MIN")) >= F.lit(min_minutes))

    def avg(name: str, places: int) -> Column:
        v = as_decimal(F.col(name))
        return F.bround(F.try_divide(F.sum(v), F.count(v).cast("decimal(20,0)")), places).cast(f"decimal(5,{places})")

    return q.groupBy("league_id", "season").agg(
        F.count("*").alias("qualified_players"),
        avg("PTS", 1).alias("avg_pts"),
        avg("REB", 1).alias("avg_reb"),
        avg("AST", 1).alias("avg_ast"),
        avg("FGA", 1).alias("avg_fga"),
        avg("FTA", 1).alias("avg_fta"),
        avg("FG_PCT", 3).alias("avg_fg_pct"),
    )


# -- team stats snapshot ----------------------------------------------------------
SNAPSHOT_COLUMNS = [
    "team_id", "stat_date", "game_id", "wins", "losses", "win_pct", "points_per_game", "opp_points_per_game",
    "field_goal_pct", "three_point_pct", "free_throw_pct", "rebounds_per_game", "assists_per_game",
]


def team_snapshot(payloads: DataFrame, teams: DataFrame, season: str = "2024-25",
                  run_date: dt.date = dt.date(2025, 4, 1)) -> DataFrame:
    """Season-to-date team rows of active teams, stamped with the run date; no de-duplication."""
    rows = team_stat_rows(payloads).filter(F.col("season") == season)
    active = teams.filter(F.col("is_active") == F.lit(True)).select("team_id")
    kept = rows.join(active, "team_id", "left_semi")

    def dec(name: str, places: int) -> Column:
        return half_away(to_round(F.col(name)), places)

    return kept.select(
        "team_id",
        F.lit(run_date).cast("date").alias("stat_date"),
        F.lit(None).cast("string").alias("game_id"),
        as_int(F.col("W")).alias("wins"),
        as_int(F.col("L")).alias("losses"),
        dec("W_PCT", 3).alias("win_pct"),
        dec("PTS", 1).alias("points_per_game"),
        dec("OPP_PTS", 1).alias("opp_points_per_game"),
        dec("FG_PCT", 3).alias("field_goal_pct"),
        dec("FG3_PCT", 3).alias("three_point_pct"),
        dec("FT_PCT", 3).alias("free_throw_pct"),
        dec("REB", 1).alias("rebounds_per_game"),
        dec("AST", 1).alias("assists_per_game"),
    )


# -- backfill report and schema evolution ----------------------------------------
def backfill_report(payloads: DataFrame, seasons: list[str] | None = None) -> DataFrame:
    """Landings and data rows per (endpoint, requested season), with a load status."""
    spark = payloads.sparkSession
    req = spark.createDataFrame([(s,) for s in (seasons or DEFAULT_SEASONS)], "season string").distinct()
    endpoints = payloads.select("endpoint").distinct()
    per = payloads.groupBy("endpoint", "season").agg(
        F.count("*").alias("landings"),
        F.sum(row_count(F.col("payload"), F.col("endpoint") == SHOT_LOCATIONS)).cast("bigint").alias("data_rows"),
    )
    # Every endpoint against every requested season: both sides are small distinct lists.
    grid = endpoints.join(req, how="cross")
    out = grid.join(per, ["endpoint", "season"], "left").select(
        "endpoint", "season",
        F.coalesce("landings", F.lit(0)).cast("bigint").alias("landings"),
        F.coalesce("data_rows", F.lit(0)).cast("bigint").alias("data_rows"),
    )
    status = (
        F.when(F.col("data_rows") > 0, "loaded").when(F.col("landings") > 0, "empty").otherwise("missing")
    )
    return out.withColumn("status", status)


def evolve_schema(payloads: DataFrame) -> DataFrame:
    """Player-stat rows of every landing as one table; a header a landing lacks reads as NULL."""
    rows = decode_flat(landings(payloads, PLAYER_STATS), ["PLAYER_ID", "PLAYER_NAME", "NICKNAME", "TEAM_ID", "GP", "PTS"])
    return rows.select(
        "league_id", "season", "fetched_at",
        as_long(F.col("PLAYER_ID")).alias("player_id"),
        F.col("PLAYER_NAME").alias("player_name"),
        F.col("NICKNAME").alias("nickname"),
        as_long(F.col("TEAM_ID")).alias("team_id"),
        as_int(F.col("GP")).alias("gp"),
        as_double(F.col("PTS")).alias("pts"),
    )
