"""Court-zone shooting profiles against league baselines.

Input is ``raw_shot_zone_splits``: one row per player, season and zone with
season totals of attempts (``fga``) and makes (``fgm``) and the source's
accuracy (``fg_pct``). League figures use every player; the per-player table
keeps only player-seasons with enough attempts to be meaningful.

Scale notes: league figures are a ``groupBy`` on (league, season, zone), i.e.
a partial hash aggregate whose output is tiny and joins back without moving
the fact rows. Percentiles never rank raw rows inside one (season, zone)
window - such a window would put a whole league-season-zone in one task.
Instead rows are counted per distinct ``fg_pct`` (a decimal(5,3), so at most a
few thousand distinct values per group), ranks are computed on that small
table and joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.joins import lookup
from courtside.functions.numeric import exact_div, int_even, pct_even, ratio_even

# Court zones in payload order; the last three are beyond the 3-point line.
ZONES = [
    "Restricted Area",
    "In The Paint (Non-RA)",
    "Mid-Range",
    "Left Corner 3",
    "Right Corner 3",
    "Above the Break 3",
]
THREE_POINT_ZONES = ["Left Corner 3", "Right Corner 3", "Above the Break 3"]

MIN_FGA = 200
PLAYER_SEASON = ["player_id", "season"]
ZONE_KEY = ["player_id", "season", "zone"]


def league_zone_stats(splits: DataFrame) -> DataFrame:
    """League accuracy and attempt share per (league, season, zone), over every player."""
    z = splits.groupBy("league_id", "season", "zone").agg(
        F.sum(F.coalesce("fga", F.lit(0))).cast("bigint").alias("fga"),
        F.sum(F.coalesce("fgm", F.lit(0))).cast("bigint").alias("fgm"),
    )
    season_fga = F.sum("fga").over(Window.partitionBy("league_id", "season"))
    return z.select(
        "league_id",
        "season",
        "zone",
        "fga",
        "fgm",
        ratio_even("fgm", "fga", 3).alias("league_fg_pct"),
        ratio_even(F.col("fga"), season_fga, 3).alias("league_attempt_share"),
    )


def qualified_zone_shares(splits: DataFrame, min_fga: int = MIN_FGA) -> DataFrame:
    """Zone rows of player-seasons with at least ``min_fga`` attempts, with each zone's share.

    The player-season total is a window over (player_id, season): at most six
    rows per group, evaluated on the single shuffle by player.
    """
    total = F.sum(F.coalesce("fga", F.lit(0))).over(Window.partitionBy(*PLAYER_SEASON)).cast("bigint")
    return (
        splits.withColumn("total_fga", total)
        .filter(F.col("total_fga") >= min_fga)
        .withColumn("zone_frequency", ratio_even("fga", "total_fga", 3))
    )


def shooting_zones(splits: DataFrame, min_fga: int = MIN_FGA) -> DataFrame:
    """The ``player_shooting_zones`` table: qualifying zone rows beside league figures.

    The team id is cell 2 of the stored source row (``raw_data.row``); 0 is kept.
    """
    # Six rows per league-season: broadcast, so zone rows are dealt by player only, never by league and zone.
    league = lookup(league_zone_stats(splits).select(
        "league_id", "season", "zone", "league_fg_pct", "league_attempt_share"
    ))
    # The team id is read from the stored source row before the shuffle, so the JSON text never moves.
    team_id = F.get_json_object("raw_data", "$.row[2]").try_cast("double").try_cast("bigint")
    facts = splits.select(
        "player_id", "season", "zone", "league_id", "player_name", team_id.alias("team_id"), "fga", "fgm", "fg_pct"
    )
    q = qualified_zone_shares(facts, min_fga)
    return q.join(league, ["league_id", "season", "zone"], "left").select(
        "player_id",
        "season",
        "zone",
        "league_id",
        "player_name",
        "team_id",
        "fga",
        "fgm",
        "fg_pct",
        "zone_frequency",
        "league_fg_pct",
        "league_attempt_share",
    )


def _value_ranks(zones: DataFrame, group: list[str], value: str) -> DataFrame:
    """Per group and distinct non-NULL value: rows strictly below it (r) and group size (n)."""
    counts = zones.filter(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count("*").alias("_k"))
    w = Window.partitionBy(*group).orderBy(value)
    below = F.coalesce(F.sum("_k").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return counts.select(
        *group,
        value,
        below.cast("bigint").alias("_r"),
        F.sum("_k").over(Window.partitionBy(*group)).cast("bigint").alias("_n"),
    )


def with_percentile(zones: DataFrame) -> DataFrame:
    """Zone rows with the percent rank of their ``fg_pct`` within (league, season, zone).

    percentile = 100 * r / (n - 1), r the rows strictly below, n the non-NULL
    rows of the group (0 when n = 1), rounded half to even; NULL fg_pct gives NULL.
    """
    group = ["league_id", "season", "zone"]
    ranks = _value_ranks(zones, group, "fg_pct")
    pct = F.when(F.col("_n") == 1, F.lit(0)).otherwise(
        int_even(F.try_divide((F.col("_r") * 100).cast("decimal(20,1)"), (F.col("_n") - 1).cast("decimal(20,1)")))
    )
    return zones.join(ranks, group + ["fg_pct"], "left").select(
        *zones.columns, F.when(F.col("fg_pct").isNotNull(), pct).cast("int").alias("percentile")
    )


def zone_percentiles(zones: DataFrame) -> DataFrame:
    """The zone accuracy percentiles alone."""
    return with_percentile(zones).select("player_id", "season", "zone", "league_id", "fg_pct", "percentile")


def zone_profile(zones: DataFrame, player_id: int | None = None, season: str | None = None) -> DataFrame:
    """Zone shares and accuracy in percent with the gap to the league and the zone percentile.

    Ranking happens over all qualifying rows first; the optional player and
    season filter is applied afterwards, so a single player's card still ranks
    against the whole league.
    """
    fg = pct_even("fg_pct")
    lg = pct_even("league_fg_pct")
    out = with_percentile(zones).select(
        "player_id",
        "season",
        "zone",
        "fga",
        "fgm",
        pct_even("zone_frequency").alias("attempt_pct"),
        fg.alias("fg_pct"),
        lg.alias("league_fg_pct"),
        pct_even("league_attempt_share").alias("league_attempt_pct"),
        F.bround(
            F.bround(F.col("fg_pct") * 100, 1) - F.bround(F.col("league_fg_pct") * 100, 1), 1
        ).cast("double").alias("fg_pct_delta"),
        "percentile",
        "league_id",
        "player_name",
    )
    if player_id is not None:
        out = out.filter(F.col("player_id") == player_id)
    if season is not None:
        out = out.filter(F.col("season") == season)
    return out


def shot_selection_quality(profile: DataFrame, zone_count: int = len(ZONES)) -> DataFrame:
    """Efficient (at or above league accuracy) and high-volume (at or above an even split) flags."""
    even_split = F.lit(100.0) / F.lit(zone_count)
    efficient = F.when(
        F.col("fg_pct").isNotNull() & F.col("league_fg_pct").isNotNull(),
        F.col("fg_pct") >= F.col("league_fg_pct"),
    )
    high = F.when(F.col("attempt_pct").isNotNull(), F.col("attempt_pct") >= even_split)
    out = profile.select(
        "player_id", "season", "zone", "attempt_pct", "fg_pct", "league_fg_pct",
        efficient.alias("efficient"), high.alias("high_volume"),
    )
    quadrant = F.when(
        F.col("efficient").isNotNull() & F.col("high_volume").isNotNull(),
        F.concat(
            F.when(F.col("efficient"), F.lit("efficient")).otherwise(F.lit("inefficient")),
            F.lit(" "),
            F.when(F.col("high_volume"), F.lit("high volume")).otherwise(F.lit("low volume")),
        ),
    )
    return out.withColumn("quadrant", quadrant)


def zone_fg_pct_range(zones: DataFrame, quantiles: tuple[float, float] = (0.05, 0.95)) -> DataFrame:
    """Exact linear-interpolation quantiles of ``fg_pct * 100`` over the whole table.

    Values are first counted per distinct value (bounded by the decimal's
    domain), so only that small histogram reaches the single ordered window;
    the fact rows are aggregated map-side and never sorted as a whole.
    """
    vals = zones.filter(F.col("fg_pct").isNotNull()).select((F.col("fg_pct") * 100).alias("v"))
    hist = vals.groupBy("v").agg(F.count("*").alias("k"))
    w = Window.orderBy("v")
    hist = hist.select(
        "v",
        (F.sum("k").over(w.rowsBetween(Window.unboundedPreceding, 0)) - F.col("k")).alias("lo"),
        F.sum("k").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("hi"),
        F.sum("k").over(Window.partitionBy()).alias("n"),
    )

    def pick(q: float) -> DataFrame:
        h = F.lit(q) * (F.col("n") - 1)
        fl = F.floor(h)
        idx0 = fl
        idx1 = F.least(fl + 1, F.col("n") - 1)
        at0 = F.max(F.when((F.col("lo") <= idx0) & (idx0 < F.col("hi")), F.col("v")))
        at1 = F.max(F.when((F.col("lo") <= idx1) & (idx1 < F.col("hi")), F.col("v")))
        frac = F.max(h - fl)
        return at0.cast("double") + frac * (at1.cast("double") - at0.cast("double"))

    lo_q, hi_q = quantiles
    return hist.agg(pick(lo_q).alias("p05"), pick(hi_q).alias("p95"))


def three_point_trend(zones: DataFrame, min_seasons: int = 2) -> DataFrame:
    """Share of attempts from 3-point zones per player-season, for multi-season qualifiers."""
    per_season = zones.groupBy(*PLAYER_SEASON).agg(
        F.sum(F.when(F.col("zone").isin(THREE_POINT_ZONES), F.col("zone_frequency"))).alias("_s")
    )
    seasons = F.count("*").over(Window.partitionBy("player_id")).cast("bigint")
    return (
        per_season.select(
            "player_id", "season",
            F.bround(F.col("_s") * 100, 1).cast("double").alias("three_pt_rate"),
            seasons.alias("seasons"),
        )
        .filter(F.col("seasons") >= min_seasons)
    )


def _rank_key(value: str) -> F.Column:
    return F.struct(
        F.col(value).isNull().alias("missing"), (-F.col(value)).alias("neg"), F.col("zone").alias("zone")
    )


def signature_zones(zones: DataFrame) -> DataFrame:
    """Each player-season's most used and most accurate zone (NULLs last, ties by zone name)."""
    g = zones.groupBy(*PLAYER_SEASON).agg(
        # min over (is NULL, -value, zone): NULLs lose, the greatest value wins, ties go to the first name.
        F.min(_rank_key("zone_frequency")).alias("_v"),
        F.min(_rank_key("fg_pct")).alias("_a"),
        F.count(F.col("zone_frequency")).alias("_nv"),
        F.count(F.col("fg_pct")).alias("_na"),
    )
    return g.select(
        "player_id",
        "season",
        F.when(F.col("_nv") > 0, F.col("_v")["zone"]).alias("top_volume_zone"),
        F.when(F.col("_nv") > 0, -F.col("_v")["neg"]).cast("decimal(5,3)").alias("top_volume_frequency"),
        F.when(F.col("_na") > 0, F.col("_a")["zone"]).alias("top_accuracy_zone"),
        F.when(F.col("_na") > 0, -F.col("_a")["neg"]).cast("decimal(5,3)").alias("top_accuracy_fg_pct"),
    )


def player_directory(zones: DataFrame, teams: DataFrame) -> DataFrame:
    """Distinct qualifying player-seasons with team code and a ``name (season)`` label."""
    d = zones.select("player_id", "season", "player_name", "team_id").distinct()
    t = teams.select("team_id", "team_abbr")
    return (
        d.join(t, "team_id", "inner")
        .select(
            "player_id", "season", "player_name", "team_id", "team_abbr",
            F.concat(F.col("player_name"), F.lit(" ("), F.col("season"), F.lit(")")).alias("label"),
        )
        .orderBy(F.col("season").desc(), F.col("player_name").asc())
    )


def compare_players(zones: DataFrame, profile: DataFrame) -> DataFrame:
    """Each qualifying player-season beside the player's latest earlier qualifying season."""
    seasons = zones.select(*PLAYER_SEASON).distinct()
    prev = F.lag("season").over(Window.partitionBy("player_id").orderBy("season"))
    pairs = seasons.select("player_id", "season", prev.alias("prev_season")).filter(
        F.col("prev_season").isNotNull()
    )
    p = profile.select("player_id", "season", "zone", "attempt_pct", "fg_pct")
    a = p.select(
        "player_id", F.col("season").alias("prev_season"), "zone",
        F.col("attempt_pct").alias("a_attempt_pct"), F.col("fg_pct").alias("a_fg_pct"),
    )
    b = p.select(
        "player_id", "season", "zone",
        F.col("attempt_pct").alias("b_attempt_pct"), F.col("fg_pct").alias("b_fg_pct"),
    )
    a_side = pairs.join(a, ["player_id", "prev_season"], "inner")
    b_side = pairs.join(b, ["player_id", "season"], "inner")
    both = a_side.join(b_side, ["player_id", "season", "prev_season", "zone"], "full_outer")

    def change(x: str, y: str) -> F.Column:
        return F.bround(
            F.col(y).cast("decimal(10,1)") - F.col(x).cast("decimal(10,1)"), 1
        ).cast("double")

    return both.select(
        "player_id", "season", "zone", "prev_season",
        "a_attempt_pct", "b_attempt_pct", "a_fg_pct", "b_fg_pct",
        change("a_attempt_pct", "b_attempt_pct").alias("attempt_change"),
        change("a_fg_pct", "b_fg_pct").alias("fg_change"),
    )


PAIR = ["player_a", "season_a", "player_b", "season_b"]


def compare_player_seasons(profile: DataFrame, pairs: DataFrame) -> DataFrame:
    """Any two player-seasons zone by zone.

    ``pairs`` has player_a, season_a, player_b and season_b; repeated pairs count once, and a pair
    with a side that ``profile`` lacks gives no rows. All rows of one pair, at most two for each
    zone, meet in one shuffle.
    """
    wanted = pairs.select(*PAIR).distinct().select(*PAIR, F.inline(F.array(*(
        F.struct(F.lit(s).alias("side"), F.col(f"player_{s}").alias("player_id"), F.col(f"season_{s}").alias("season")) for s in "ab"))))
    figures = ["attempt_pct", "fg_pct", "percentile"]
    rows = wanted.join(profile.select(*PLAYER_SEASON, "zone", F.struct(*figures).alias("shown")), PLAYER_SEASON)
    found = F.collect_set("side").over(Window.partitionBy(*PAIR))
    both = rows.repartition(*PAIR).withColumn("found", F.size(found)).where("found = 2")
    zones = both.groupBy(*PAIR, "zone").agg(*(F.max(F.when(F.col("side") == s, F.col("shown"))).alias(s) for s in "ab"))
    gap = F.col("a.fg_pct").cast("decimal(10,1)") - F.col("b.fg_pct").cast("decimal(10,1)")
    return zones.select(*PAIR, "zone", *(F.col(s)[c].alias(f"{s}_{c}") for c in figures for s in "ab"), gap.cast("double").alias("fg_gap"))


def zone_shift(zones: DataFrame) -> DataFrame:
    """How players' shares of attempts change from one qualifying season to the next, per league, season and zone.

    A player's seasons meet in one small group; a zone without a share in either season has no change.
    """
    share = F.struct("zone", "zone_frequency")
    seasons = zones.groupBy(*PLAYER_SEASON).agg(
        F.max("league_id").alias("league_id"),
        F.map_from_entries(F.collect_set(F.when(F.col("zone_frequency").isNotNull(), share))).alias("shares"))
    before = F.lag("shares").over(Window.partitionBy("player_id").orderBy("season"))
    moved = seasons.withColumn("before", before).select("league_id", "season", "before", F.explode("shares").alias("zone", "share"))
    changes = moved.withColumn("change", (F.col("share") - F.try_element_at("before", F.col("zone"))) * 100).where("change is not null")

    def mean(change: F.Column) -> F.Column:
        return F.bround(exact_div(F.sum(change), F.count(change)), 3).cast("double")

    return changes.groupBy("league_id", "season", "zone").agg(
        F.count("*").alias("players"), mean(F.col("change")).alias("mean_change"), mean(F.abs("change")).alias("mean_abs_change"),
        F.count_if(F.col("change") > 0).alias("increased"))


__all__ = [
    "ZONES",
    "THREE_POINT_ZONES",
    "league_zone_stats",
    "qualified_zone_shares",
    "shooting_zones",
    "zone_percentiles",
    "zone_profile",
    "shot_selection_quality",
    "zone_fg_pct_range",
    "three_point_trend",
    "signature_zones",
    "player_directory",
    "compare_players",
    "compare_player_seasons",
    "zone_shift",
]
