"""Statistical profiles of award winners (MVPs).

A profile joins each seeded winner's current per-game line to the team's
standings row and the league's rotation-player averages, and adds true
shooting, PTS / (2 * (FGA + 0.44 * FTA)). The read-side views (listing,
percentiles, era index, radar) work on one row per league-season, so their
unpartitioned-by-season windows are over a table that grows with seasons and
leagues, not with games or players; they are partitioned by league.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.numeric import exact_div
from courtside.functions.text import fold_accents
from courtside.operators.ingest import winners

PROFILE_COLUMNS = [
    "season", "player_id", "league_id", "player_name", "points_per_game", "rebounds_per_game",
    "assists_per_game", "fg_pct", "three_pt_pct", "ts_pct", "player_efficiency_rating", "win_shares",
    "team_wins", "team_seed", "team_win_pct", "league_avg_pts", "league_avg_reb", "league_avg_ast",
    "league_avg_ts_pct",
]


def true_shooting(pts: Column, fga: Column, fta: Column) -> Column:
    """PTS / (2 * (FGA + 0.44 * FTA)) on exact decimals, rounded half to even at 3 places."""
    den = (fga.cast("decimal(20,6)") + F.lit(0.44).cast("decimal(3,2)") * fta.cast("decimal(20,6)")) * 2
    q = F.try_divide(pts.cast("decimal(20,6)"), den)
    return F.bround(q, 3).cast("decimal(5,3)")


def mvp_profiles(lines: DataFrame, mvp_winners: DataFrame, standings: DataFrame, averages: DataFrame) -> DataFrame:
    """The ``mvp_season_profiles`` table from winner lines (``ingest.winner_lines``)."""
    w = winners(mvp_winners).select(
        "league_id", "season", "player_id",
        F.col("player_name").alias("_seed_name"), F.col("team_id").alias("_seed_team"),
    )
    s = standings.select(
        "season", F.col("team_id").alias("_seed_team"),
        F.col("wins").alias("team_wins"), F.col("conference_rank").alias("team_seed"),
        F.col("win_pct").alias("team_win_pct"),
    ).dropDuplicates(["season", "_seed_team"])
    a = averages.select(
        "league_id", "season",
        F.col("avg_pts").alias("league_avg_pts"), F.col("avg_reb").alias("league_avg_reb"),
        F.col("avg_ast").alias("league_avg_ast"),
        true_shooting(F.col("avg_pts"), F.col("avg_fga"), F.col("avg_fta")).alias("league_avg_ts_pct"),
    )
    j = (
        lines.drop("team_wins").join(w, ["league_id", "season", "player_id"], "inner")
        .join(s, ["season", "_seed_team"], "left")
        .join(a, ["league_id", "season"], "left")
    )
    return j.select(
        "season", "player_id", "league_id",
        F.col("_seed_name").alias("player_name"),
        "points_per_game", "rebounds_per_game", "assists_per_game", "fg_pct", "three_pt_pct",
        true_shooting(F.col("_pts"), F.col("_fga"), F.col("_fta")).alias("ts_pct"),
        "player_efficiency_rating", "win_shares",
        "team_wins", "team_seed", "team_win_pct",
        "league_avg_pts", "league_avg_reb", "league_avg_ast", "league_avg_ts_pct",
    )


def _pct1(c: str) -> Column:
    return F.bround(F.col(c) * 100, 1).cast("double")


def mvp_listing(profiles: DataFrame, mvp_winners: DataFrame, teams: DataFrame) -> DataFrame:
    """Profiles with the winner's team code and ratios in percent (half to even, 1 place), newest first."""
    w = winners(mvp_winners).select("league_id", "season", "player_id", "team_id")
    t = teams.select("team_id", F.col("team_abbr").alias("team"))
    return (
        profiles.join(w, ["league_id", "season", "player_id"], "inner")
        .join(t, "team_id", "inner")
        .select(
            "season", "player_id", "league_id",
            F.col("player_name").alias("name"), "team_id", "team",
            F.col("points_per_game").cast("double").alias("pts"),
            F.col("rebounds_per_game").cast("double").alias("reb"),
            F.col("assists_per_game").cast("double").alias("ast"),
            _pct1("ts_pct").alias("ts_pct"),
            _pct1("team_win_pct").alias("win_pct"),
            F.col("league_avg_pts").cast("double").alias("league_avg_pts"),
            F.col("league_avg_reb").cast("double").alias("league_avg_reb"),
            F.col("league_avg_ast").cast("double").alias("league_avg_ast"),
            _pct1("league_avg_ts_pct").alias("league_avg_ts_pct"),
        )
        .orderBy(F.col("season").desc(), F.col("league_id"))
    )


PERCENTILE_METRICS = ["pts", "reb", "ast", "ts_pct", "win_pct"]


def average_rank_percentile(metric: str, group: list[str]) -> Column:
    """100 * average rank / n among the group's non-NULL values, rounded half to even.

    Average rank = 1 + smaller values + (equal values - 1) / 2, i.e. ties
    share the mean of the ranks they span.
    """
    w_all = Window.partitionBy(*group)
    w_eq = Window.partitionBy(*group, metric)
    w_lt = Window.partitionBy(*group).orderBy(metric).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    v = F.col(metric)
    n = F.count(v).over(w_all)
    eq = F.count(v).over(w_eq)
    le = F.count(v).over(w_lt)
    smaller = le - eq
    # 100 * (1 + smaller + (eq - 1) / 2) / n == 100 * (2 * smaller + eq + 1) / (2 * n)
    num = (smaller * 2 + eq + 1) * 100
    pct = F.bround(exact_div(num, n * 2), 0).cast("int")
    return F.when(v.isNotNull(), pct)


def mvp_percentiles(listing: DataFrame) -> DataFrame:
    """Average-rank percentiles of five metrics among the league's winning seasons."""
    return listing.select(
        "season", "player_id", "league_id",
        *[average_rank_percentile(m, ["league_id"]).alias(f"{m}_percentile") for m in PERCENTILE_METRICS],
    )


def mvp_era_index(listing: DataFrame) -> DataFrame:
    """Points and true shooting indexed to the league's earliest winning season (= 100)."""
    w = Window.partitionBy("league_id").orderBy("season").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    base_pts = F.first("pts").over(w)
    base_ts = F.first("ts_pct").over(w)

    def index(v: str, base: Column) -> Column:
        q = F.try_divide(F.col(v).cast("decimal(20,6)") * 100, base.cast("decimal(20,6)"))
        return F.bround(q, 1).cast("double")

    return listing.select(
        "season", "player_id", "league_id", "pts", "ts_pct",
        index("pts", base_pts).alias("pts_index"), index("ts_pct", base_ts).alias("ts_index"),
    )


# Radar bounds per metric: (player column, league column or fixed value, low, high).
RADAR_METRICS = [
    ("PTS", "pts", "league_avg_pts", 15, 35),
    ("REB", "reb", "league_avg_reb", 3, 15),
    ("AST", "ast", "league_avg_ast", 3, 12),
    ("TS%", "ts_pct", "league_avg_ts_pct", 50, 70),
    ("Win%", "win_pct", None, 40, 90),
]
LEAGUE_WIN_PCT = 50.0


def _scale(v: Column, lo: int, hi: int) -> Column:
    q = (v.cast("decimal(20,6)") - F.lit(lo)) * 100 / F.lit(hi - lo)
    return F.bround(q, 0).cast("int")


def _radar_entries() -> Column:
    """The winner's value of every metric and the league's, plain and scaled."""
    return F.array(*[
        F.struct(
            F.lit(name).alias("metric"),
            F.col(pc).cast("double").alias("player_value"),
            _scale(F.col(pc), lo, hi).alias("player_scaled"),
            (F.col(lc) if lc else F.lit(LEAGUE_WIN_PCT)).cast("double").alias("league_value"),
            _scale(F.col(lc) if lc else F.lit(LEAGUE_WIN_PCT), lo, hi).alias("league_scaled"),
        )
        for name, pc, lc, lo, hi in RADAR_METRICS
    ])


def mvp_radar(listing: DataFrame) -> DataFrame:
    """Five metrics scaled to fixed bounds, not clamped, beside the league figure scaled the same way."""
    return listing.select("season", "player_id", F.inline(_radar_entries()))


def mvp_radar_versus(listing: DataFrame, season: str | None = None, other_season: str | None = None) -> DataFrame:
    """Each winning season's five scaled metrics beside those of every other winning season of the league, or of the given ones."""
    shown = listing.select("league_id", "season", "player_id", F.inline(_radar_entries())).drop("league_value", "league_scaled")
    other = shown.select("league_id", "metric", *(F.col(c).alias(f"other_{c.removeprefix('player_') if c != 'player_id' else c}")
                                                  for c in ("season", "player_id", "player_value", "player_scaled")))
    if season is not None:
        shown = shown.where(F.col("season") == season)
    if other_season is not None:
        other = other.where(F.col("other_season") == other_season)
    return shown.join(other, ["league_id", "metric"]).where("season != other_season").select(
        "league_id", "season", "other_season", "metric", "player_id", "other_player_id", "player_value", "player_scaled", "other_value", "other_scaled")


def reconcile_seed_ids(mvp_winners: DataFrame, lines: DataFrame) -> DataFrame:
    """Seeded winner ids checked against the league-season's current lines by accent-free name."""
    w = winners(mvp_winners).select(
        "league_id", "season", F.col("player_id").alias("seeded_id"), "player_name",
        fold_accents(F.col("player_name")).alias("_folded"),
    )
    c = lines.select(
        "league_id", "season", F.col("player_id").alias("_cand"),
        fold_accents(F.col("PLAYER_NAME")).alias("_folded"),
    )
    j = w.join(c, ["league_id", "season", "_folded"], "left")
    g = j.groupBy("league_id", "season", "seeded_id", "player_name").agg(
        F.count("_cand").alias("matches"),
        F.max(F.col("_cand") == F.col("seeded_id")).alias("_seed_ok"),
        F.min("_cand").alias("_one"),
    )
    status = (
        F.when(F.coalesce(F.col("_seed_ok"), F.lit(False)), "ok")
        .when(F.col("matches") == 1, "corrected")
        .when(F.col("matches") > 1, "ambiguous")
        .otherwise("unmatched")
    )
    return g.select(
        "league_id", "season", "seeded_id", "player_name", "matches",
        status.alias("status"),
        F.when(status == "ok", F.col("seeded_id")).when(status == "corrected", F.col("_one")).alias("corrected_id"),
    )


def plain_name(name: Column) -> Column:
    """A name without accents, case and spare white space, for comparing how it is spelt."""
    return F.trim(F.regexp_replace(F.lower(fold_accents(name)), r"(?U)\s+", " "))


def suggest_seed_ids(mvp_winners: DataFrame, lines: DataFrame, count: int = 3) -> DataFrame:
    """The ``count`` players of each winner's league-season whose names take the fewest edits to become the winner's.

    An edit inserts, deletes or replaces one character; names that need more than one for every
    three characters of the winner's name are no candidates. A league-season has one winner, so
    every player's name is compared once.
    """
    w = winners(mvp_winners).select("league_id", "season", F.col("player_id").alias("seeded_id"), F.col("player_name").alias("seeded_name"),
                                    plain_name(F.col("player_name")).alias("wanted"))
    c = lines.where("PLAYER_NAME is not null").select("league_id", "season", F.col("player_id").alias("suggested_id"),
                                                      F.col("PLAYER_NAME").alias("suggested_name"))
    near = w.join(c, ["league_id", "season"]).withColumn("distance", F.levenshtein("wanted", plain_name(F.col("suggested_name"))))
    order = Window.partitionBy("league_id", "season").orderBy("distance", "suggested_id")
    placed = near.where(F.col("distance") * 3 <= F.char_length("wanted")).withColumn("place", F.row_number().over(order))
    return placed.where(F.col("place") <= count).select(
        "league_id", "season", "place", "seeded_id", "seeded_name", "suggested_id", "suggested_name", "distance")


def mvp_shooting_zones(mvp_winners: DataFrame, profile: DataFrame) -> DataFrame:
    """Each winner's zone profile rows for the seasons that have qualifying shot data."""
    w = winners(mvp_winners).select("season", "player_id", "league_id", "player_name")
    p = profile.select("season", "player_id", "zone", "attempt_pct", "fg_pct", "league_fg_pct", "fg_pct_delta", "percentile")
    return w.join(p, ["season", "player_id"], "inner").select(
        "season", "player_id", "zone", "league_id", "player_name",
        "attempt_pct", "fg_pct", "league_fg_pct", "fg_pct_delta", "percentile",
    )


TREND_STATS = [("points_per_game", "pts"), ("rebounds_per_game", "reb"), ("assists_per_game", "ast"),
               ("minutes_per_game", "min")]


def player_stat_trends(typed_lines: DataFrame) -> DataFrame:
    """Each player's current per-game line beside the previous season's line of the same league.

    ``typed_lines`` are current lines typed by ``ingest.typed_player_lines``;
    the window is partitioned by (league, player), a group bounded by the
    player's seasons. A player's first season has NULL previous values.
    """
    w = Window.partitionBy("league_id", "player_id").orderBy("season")
    cols = ["league_id", "player_id", "season", F.lag("season").over(w).alias("prev_season")]
    for full, short in TREND_STATS:
        prev = F.lag(full).over(w)
        cols += [
            F.col(full).alias(short),
            prev.alias(f"prev_{short}"),
            (F.col(full) - prev).cast("decimal(6,1)").alias(f"{short}_change"),
        ]
    return typed_lines.select(*cols)
