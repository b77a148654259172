"""Clean games and running team form.

``raw_games`` holds one row per game as stored by the weekly loads. Cleaning
keeps final games with both scores; each clean game then becomes one row per
participating team, and window functions over a team's season give its
cumulative record, rolling scoring, home/away splits and recent form.

Scale notes: every window here is partitioned by (team_id, season), a group
bounded by a season's schedule, and all of them share one shuffle and one sort
on (team_id, season, game_date, game_id). The end-of-day reduction uses
``lead`` over the same window instead of a second partitioning by date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.numeric import exact_div, half_away, mean_double, ratio_away

GAME_COLUMNS = [
    "game_id", "league_id", "game_date", "season", "home_team_id", "away_team_id",
    "home_score", "away_score", "winner_id", "point_differential", "total_score",
    "is_playoff", "game_status",
]
# Columns of a stored game that an upsert never changes.
GAMES_KEEP_ON_MATCH = ["game_date", "season", "home_team_id", "away_team_id", "game_status", "is_playoff"]

TEAM_FORM_KEY = ["team_id", "season"]
ROLLING_WINDOW = 10
FORM_WINDOW = 5

# Team form box-score columns the source never fills; kept as typed NULLs.
EMPTY_FORM_COLUMNS = [
    ("fg_pct", "decimal(5,3)"),
    ("three_pt_pct", "decimal(5,3)"),
    ("ft_pct", "decimal(5,3)"),
    ("rebounds_per_game", "decimal(5,1)"),
    ("assists_per_game", "decimal(5,1)"),
    ("turnovers_per_game", "decimal(5,1)"),
]


def clean_games(raw_games: DataFrame) -> DataFrame:
    """Final games with both scores, with winner, absolute margin and total score."""
    h, a = F.col("home_team_score"), F.col("away_team_score")
    kept = raw_games.filter(
        (F.col("game_status") == "final") & h.isNotNull() & a.isNotNull()
    )
    return kept.select(
        "game_id",
        "league_id",
        "game_date",
        "season",
        "home_team_id",
        "away_team_id",
        h.alias("home_score"),
        a.alias("away_score"),
        F.when(h > a, F.col("home_team_id")).when(h < a, F.col("away_team_id")).cast("bigint").alias("winner_id"),
        F.abs(h - a).cast("int").alias("point_differential"),
        (h + a).cast("int").alias("total_score"),
        F.lit(False).alias("is_playoff"),
        F.lit("final").alias("game_status"),
    )


def team_game_results(games: DataFrame) -> DataFrame:
    """One row per team per clean game, from a single scan (``inline`` of home and away)."""
    home = F.struct(
        F.col("home_team_id").alias("team_id"),
        F.col("away_team_id").alias("opponent_id"),
        F.col("home_score").alias("points"),
        F.col("away_score").alias("opp_points"),
        F.lit(True).alias("is_home"),
    )
    away = F.struct(
        F.col("away_team_id").alias("team_id"),
        F.col("home_team_id").alias("opponent_id"),
        F.col("away_score").alias("points"),
        F.col("home_score").alias("opp_points"),
        F.lit(False).alias("is_home"),
    )
    sides = games.select(
        "game_id", "league_id", "season", "game_date", F.inline(F.array(home, away))
    )
    return sides.select(
        "game_id", "team_id", "opponent_id", "league_id", "season", "game_date",
        "points", "opp_points", (F.col("points") > F.col("opp_points")).alias("won"), "is_home",
    )


def _season_windows() -> tuple[Window, Window]:
    by_day = Window.partitionBy(*TEAM_FORM_KEY).orderBy("game_date").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ordered = Window.partitionBy(*TEAM_FORM_KEY).orderBy("game_date", "game_id")
    return by_day, ordered


def _wl(wins: Column, losses: Column) -> Column:
    return F.concat(wins.cast("bigint").cast("string"), F.lit("-"), losses.cast("bigint").cast("string"))


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0))


def team_form(results: DataFrame, window: int = ROLLING_WINDOW, form: int = FORM_WINDOW) -> DataFrame:
    """All per-game form columns for every team-game row.

    Cumulative figures include every game up to and including the row's date
    (same-day games share them); rolling figures use the last ``window`` /
    ``form`` games in (game_date, game_id) order.
    """
    by_day, ordered = _season_windows()
    roll = ordered.rowsBetween(-(window - 1), 0)
    recent = ordered.rowsBetween(-(form - 1), 0)
    won = F.col("won")
    home = F.col("is_home")
    gp = F.count("*").over(by_day)
    wins = _count_if(won).over(by_day)
    n_roll = F.count("*").over(roll)
    n_recent = F.count("*").over(recent)
    wins_recent = _count_if(won).over(recent)
    # The (game_date, game_id) window comes first: its sort also serves the date-only frame.
    return results.select(
        F.lead("game_date").over(ordered).alias("_next_date"),
        "team_id", "game_id", "league_id", "season", "game_date",
        gp.cast("bigint").alias("games_played"),
        wins.cast("bigint").alias("wins"),
        (gp - wins).cast("bigint").alias("losses"),
        ratio_away(wins, gp, 3).alias("win_pct"),
        half_away(exact_div(F.sum("points").over(roll), n_roll), 1).alias("avg_points"),
        half_away(exact_div(F.sum("opp_points").over(roll), n_roll), 1).alias("avg_opp_points"),
        half_away(exact_div(F.sum(F.col("points") - F.col("opp_points")).over(roll), n_roll), 1).alias("point_diff"),
        _wl(_count_if(home & won).over(by_day), _count_if(home & ~won).over(by_day)).alias("home_record"),
        _wl(_count_if(~home & won).over(by_day), _count_if(~home & ~won).over(by_day)).alias("away_record"),
        _wl(wins_recent, n_recent - wins_recent).alias("last_5_record"),
    )


def running_record(results: DataFrame) -> DataFrame:
    """Cumulative season record per team game (same-day games share values)."""
    return team_form(results).select(
        "team_id", "game_id", "season", "game_date", "games_played", "wins", "losses", "win_pct"
    )


def daily_standings(results: DataFrame, teams: DataFrame) -> DataFrame:
    """Every conference's table on every day of a season on which one of its league's teams played.

    ``results`` holds one row per team and game. Teams without a conference take no
    part; a team enters with its first game and keeps its record on days off. A
    tie is a loss. Games without league, season or date count for no day.

    Each team gets one row per day before its record is summed up, so a window
    never holds more than one team's season or one conference's day.
    """
    season = ["league_id", "season"]
    conferences = teams.groupBy("team_id").agg(F.min("conference").alias("conference")).where("conference is not null")
    daily = (
        results.where("league_id is not null and season is not null and game_date is not null")
        .groupBy(*season, "team_id", F.col("game_date").alias("day"))
        .agg(_count_if(F.col("won")).alias("day_wins"), F.count("*").alias("day_games"))
        .join(conferences, "team_id")
    )
    grid = daily.select(*season, "team_id", "conference").distinct().join(daily.select(*season, "day").distinct(), season)
    so_far = Window.partitionBy(*season, "team_id").orderBy("day")
    records = (
        grid.join(daily.drop("conference"), [*season, "team_id", "day"], "left")
        .withColumn("wins", F.coalesce(F.sum("day_wins").over(so_far), F.lit(0)))
        .withColumn("games", F.coalesce(F.sum("day_games").over(so_far), F.lit(0)))
        .where("games > 0").withColumn("lead", 2 * F.col("wins") - F.col("games"))
    )
    table = Window.partitionBy(*season, "conference", "day")
    return records.select(
        *season, "day", "team_id", "conference", F.col("wins").cast("bigint").alias("wins"),
        (F.col("games") - F.col("wins")).cast("bigint").alias("losses"), ratio_away("wins", "games").alias("win_pct"),
        F.rank().over(table.orderBy(F.desc(F.col("wins") / F.col("games")))).alias("place"),
        ((F.max("lead").over(table) - F.col("lead")) / 2).cast("decimal(5,1)").alias("games_back"),
    )


def rolling_scoring(results: DataFrame, window: int = ROLLING_WINDOW) -> DataFrame:
    """Mean points for, against and their difference over the last ``window`` games."""
    return team_form(results, window=window).select(
        "team_id", "game_id", "season", "game_date", "avg_points", "avg_opp_points", "point_diff"
    )


def home_away_splits(results: DataFrame) -> DataFrame:
    """Cumulative home and away records per team game as W-L text."""
    return team_form(results).select(
        "team_id", "game_id", "season", "game_date", "home_record", "away_record"
    )


def recent_form(results: DataFrame, form: int = FORM_WINDOW) -> DataFrame:
    """Record over the last ``form`` games per team game as W-L text."""
    return team_form(results, form=form).select("team_id", "game_id", "season", "game_date", "last_5_record")


def end_of_day(form_rows: DataFrame) -> DataFrame:
    """Keep each team-date's last game in (game_date, game_id) order, as the team_stats table."""
    last = F.col("_next_date").isNull() | (F.col("_next_date") != F.col("game_date"))
    return form_rows.filter(last).select(
        "team_id",
        F.col("game_date").alias("stat_date"),
        "season",
        F.col("games_played").cast("int").alias("games_played"),
        F.col("wins").cast("int").alias("wins"),
        F.col("losses").cast("int").alias("losses"),
        "win_pct",
        "avg_points",
        "avg_opp_points",
        "point_diff",
        "home_record",
        "away_record",
        "last_5_record",
        *[F.lit(None).cast(t).alias(c) for c, t in EMPTY_FORM_COLUMNS],
        "league_id",
    )


TEAM_STATS_COLUMNS = [
    "team_id", "stat_date", "season", "games_played", "wins", "losses", "win_pct", "avg_points",
    "avg_opp_points", "point_diff", "home_record", "away_record", "last_5_record",
] + [c for c, _ in EMPTY_FORM_COLUMNS]


def team_stats(games: DataFrame, window: int = ROLLING_WINDOW, form: int = FORM_WINDOW) -> DataFrame:
    """The team form table (plus an internal ``league_id``): one end-of-day row per team and date.

    One hash repartition on (team_id, season) serves every window and the
    end-of-day filter, so the plan has a single exchange.
    """
    results = team_game_results(games).repartition(*TEAM_FORM_KEY)
    return end_of_day(team_form(results, window, form))


def games_by_season(games: DataFrame) -> DataFrame:
    """Game count, mean total score and mean margin per league and season."""
    return games.groupBy("league_id", "season").agg(
        F.count("*").alias("games"),
        mean_double("total_score").alias("avg_total_score"),
        mean_double("point_differential").alias("avg_margin"),
    )


def games_summary(games: DataFrame) -> DataFrame:
    """One row over all clean games; means are 0 when there is none."""
    return games.agg(
        F.count("*").alias("total_games"),
        F.countDistinct("season").alias("seasons"),
        F.min("game_date").alias("first_game"),
        F.max("game_date").alias("last_game"),
        F.coalesce(mean_double("total_score"), F.lit(0.0)).alias("avg_total_score"),
        F.coalesce(mean_double("point_differential"), F.lit(0.0)).alias("avg_margin"),
    )


def team_stats_by_season(stats: DataFrame, teams: DataFrame) -> DataFrame:
    """Per league and season: distinct teams, rows, and means over all daily rows.

    ``stats`` carries the league of the team's games; the team's league in
    ``teams`` takes precedence.
    """
    t = teams.select("team_id", F.col("league_id").alias("_team_league"))
    s = stats.join(t, "team_id", "left").withColumn(
        "league_id", F.coalesce("_team_league", "league_id")
    )
    return s.groupBy("league_id", "season").agg(
        F.countDistinct("team_id").alias("teams"),
        F.count("*").alias("records"),
        mean_double("games_played").alias("avg_games_per_team"),
        (F.sum(F.col("avg_points").cast("decimal(20,1)")) / F.count("avg_points")).cast("double").alias("league_avg_points"),
    )


def latest_team_stats(stats: DataFrame, teams: DataFrame, team_id: int | None = None, n: int = 10) -> DataFrame:
    """The newest ``n`` team form rows with team names (one team or all); a top-k report."""
    s = stats if team_id is None else stats.filter(F.col("team_id") == team_id)
    j = s.join(teams.select("team_id", "team_name"), "team_id", "inner")
    return j.orderBy(F.col("stat_date").desc(), F.col("team_id").asc()).limit(n).select(
        "stat_date", "team_id", "team_name", "games_played", "wins", "losses", "win_pct",
        "avg_points", "avg_opp_points", "point_diff", "last_5_record",
    )


# -- invalid team ids ---------------------------------------------------------
BAD_TEAM_LO = 1610616833
BAD_TEAM_HI = 1610616850


def _outside(c: Column, lo: int, hi: int) -> Column:
    return c.isNull() | ~c.between(lo, hi)


def purge_games(raw_games: DataFrame, lo: int = BAD_TEAM_LO, hi: int = BAD_TEAM_HI) -> DataFrame:
    """Games with neither side in the bad id range (a NULL id is never in it)."""
    return raw_games.filter(_outside(F.col("home_team_id"), lo, hi) & _outside(F.col("away_team_id"), lo, hi))


def purge_team_rows(df: DataFrame, column: str = "team_id", lo: int = BAD_TEAM_LO, hi: int = BAD_TEAM_HI) -> DataFrame:
    """Rows whose team id lies outside the bad id range (a NULL id is kept)."""
    return df.filter(_outside(F.col(column), lo, hi))


def unknown_team_ids(raw_games: DataFrame, teams: DataFrame) -> DataFrame:
    """Ids seen on either side of stored games that are not active teams, with game counts."""
    ids = raw_games.select(
        "game_id", F.explode(F.array_distinct(F.array("home_team_id", "away_team_id"))).alias("team_id")
    ).filter(F.col("team_id").isNotNull())
    counts = ids.groupBy("team_id").agg(F.count("*").alias("games"))
    active = teams.filter(F.col("is_active") == F.lit(True)).select("team_id")
    return counts.join(active, "team_id", "left_anti")


def cleaning_metrics(raw_games: DataFrame, teams: DataFrame, lo: int = BAD_TEAM_LO, hi: int = BAD_TEAM_HI) -> DataFrame:
    """One row of cleaning figures: purge effect, missing scores, same-day repeats, share kept."""
    g = raw_games.agg(
        F.count("*").alias("games_before"),
        _count_if(_outside(F.col("home_team_id"), lo, hi) & _outside(F.col("away_team_id"), lo, hi)).cast("bigint").alias("games_after"),
        F.min("game_date").alias("first_date"),
        F.max("game_date").alias("last_date"),
        _count_if(F.col("home_team_score").isNull() | F.col("away_team_score").isNull()).cast("bigint").alias("missing_scores"),
    )
    t = teams.agg(
        F.count("*").alias("teams_before"),
        _count_if(_outside(F.col("team_id"), lo, hi)).cast("bigint").alias("teams_after"),
    )
    rep = (
        team_game_results(clean_games(raw_games))
        .groupBy("team_id", "game_date").count()
        .agg(_count_if(F.col("count") > 1).cast("bigint").alias("same_day_repeats"))
    )
    # Three one-row aggregates side by side.
    return g.crossJoin(t).crossJoin(rep).select(
        "games_before", "games_after", "teams_before", "teams_after", "first_date", "last_date",
        "missing_scores",
        (F.col("games_before") - F.col("games_after")).alias("invalid_id_games"),
        "same_day_repeats",
        F.bround(exact_div(F.col("games_after") * 100, F.col("games_before")), 1).cast("double").alias("pct_kept"),
    ).fillna(0, ["games_after", "teams_after", "missing_scores", "invalid_id_games", "same_day_repeats"])


# -- date windows ---------------------------------------------------------------
def select_game_window(
    raw_games: DataFrame,
    as_of: dt.date = dt.date(2025, 4, 1),
    start: dt.date | None = None,
    end: dt.date | None = None,
    season: str | None = None,
    days: int | None = 30,
    back: int = 7,
    ahead: int = 30,
) -> DataFrame:
    """Games in the history, recent and upcoming windows around ``as_of`` (inclusive bounds)."""
    d = F.col("game_date")
    cols = ["game_id", "league_id", "game_date", "season", "home_team_id", "away_team_id", "game_status"]
    asof = F.lit(as_of).cast("date")
    if start is not None and end is not None:
        hist = raw_games.filter(d.between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    elif season is not None and days is not None:
        in_season = raw_games.filter(F.col("season") == season)
        last = in_season.groupBy("season").agg(F.max("game_date").alias("_e"))
        hist = in_season.join(last, "season").filter(d.between(F.date_sub("_e", days), F.col("_e")))
    elif season is not None:
        hist = raw_games.filter(F.col("season") == season)
    else:
        hist = raw_games.filter(d.between(F.date_sub(asof, 30 if days is None else days), asof))
    recent = raw_games.filter(d.between(F.date_sub(asof, back), asof))
    upcoming = raw_games.filter(d.between(asof, F.date_add(asof, ahead)))
    return (
        hist.select(F.lit("history").alias("window"), *cols)
        .unionByName(recent.select(F.lit("recent").alias("window"), *cols))
        .unionByName(upcoming.select(F.lit("upcoming").alias("window"), *cols))
    )


def reconcile_standings(standings: DataFrame, results: DataFrame) -> DataFrame:
    """Standings wins and losses against the clean game results of the same team and season."""
    tally = results.groupBy("team_id", "season").agg(
        _count_if(F.col("won")).cast("bigint").alias("game_wins"),
        _count_if(~F.col("won")).cast("bigint").alias("game_losses"),
    )
    j = standings.select("season", "team_id", "league_id", "wins", "losses").join(tally, ["team_id", "season"], "left")
    j = j.select(
        "season", "team_id", "league_id", "wins", "losses",
        F.coalesce("game_wins", F.lit(0)).cast("bigint").alias("game_wins"),
        F.coalesce("game_losses", F.lit(0)).cast("bigint").alias("game_losses"),
    )
    wg = (F.col("wins") - F.col("game_wins")).cast("bigint")
    lg = (F.col("losses") - F.col("game_losses")).cast("bigint")
    return j.select(
        "*", wg.alias("wins_gap"), lg.alias("losses_gap"),
        F.when(wg.isNull() | lg.isNull(), F.lit(None).cast("boolean")).otherwise((wg == 0) & (lg == 0)).alias("matches"),
    )


def home_court_advantage(games: DataFrame) -> DataFrame:
    """Per league and season: home win rate and mean home margin over clean games (ties are not home wins)."""
    margin = F.col("home_score") - F.col("away_score")
    return games.groupBy("league_id", "season").agg(
        F.count("*").alias("games"),
        _count_if(margin > 0).cast("bigint").alias("home_wins"),
        (F.sum(margin.cast("long")).cast("double") / F.count("*")).alias("avg_home_margin"),
    ).withColumn("home_win_pct", F.bround(exact_div(F.col("home_wins"), F.col("games")), 3).cast("decimal(5,3)"))
