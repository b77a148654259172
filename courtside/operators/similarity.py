"""Players whose shots come from the most similar mix of court zones.

The gap of two players is the summed difference of their zone shares. Finding
the nearest few exactly does not take all pairs. Players of a league-season are
sorted into lanes of about equal size by the shares of three zones, one after
the other. A player's nearest within the own lane bound how far the true
nearest can lie; only lanes that reach into that distance are searched besides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.operators.shooting import ZONES

LANE_PLAYERS = 1024
CUTS = ["Above the Break 3", "Restricted Area", "Mid-Range"]
GROUP = ["league_id", "season"]
SHARES = [f"share_{i}" for i in range(len(ZONES))]
PAIRS_AT_ONCE = 1 << 18


def shot_mixes(zones: DataFrame) -> DataFrame:
    """One row per player-season: zone shares in thousandths (0 where null or missing)."""
    shares = [F.coalesce(F.max(F.when(F.col("zone") == z, F.col("zone_frequency"))) * 1000, F.lit(0)).cast("int") for z in ZONES]
    return zones.groupBy(*GROUP, "player_id").agg(*(s.alias(c) for s, c in zip(shares, SHARES)))


def with_lanes(mixes: DataFrame, size: int = LANE_PLAYERS) -> DataFrame:
    """Number the lanes of each league-season and the players of equal mix (``copy``, from 1 by id).

    The first cut is made from the counts of equal shares, not from the rows themselves.
    """
    first, *further = (SHARES[ZONES.index(z)] for z in CUTS)
    counts = mixes.groupBy(*GROUP, first).count()
    players = F.sum("count").over(Window.partitionBy(*GROUP))
    before = F.sum("count").over(Window.partitionBy(*GROUP).orderBy(first)) - F.col("count")
    parts = F.ceil(F.cbrt(players / size))
    lanes = mixes.join(counts.select(*GROUP, first, parts.alias("parts"), F.floor(before * parts / players).alias("lane")), [*GROUP, first])
    for share in further:
        lane = Window.partitionBy(*GROUP, "lane")
        place = F.row_number().over(lane.orderBy(share, "player_id")) - 1
        lanes = lanes.withColumn("lane", F.col("lane") * F.col("parts") + F.floor(place * F.col("parts") / F.count("*").over(lane)))
    copy = F.row_number().over(Window.partitionBy(*GROUP, *SHARES).orderBy("player_id"))
    return lanes.drop("parts").withColumn("copy", copy)


def _nearest(searches: DataFrame, mixes: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest players of each search within the searched lane, none further than ``reach``."""
    def find(searches: pa.Table, others: pa.Table) -> pa.Table:
        others = others.sort_by("other_player_id")
        ids, other_ids = searches["player_id"].to_numpy(), others["other_player_id"].to_numpy()
        reach = searches["reach"].to_numpy()
        n, rows, places, gaps = len(other_ids), [], [], []
        step = max(1, PAIRS_AT_ONCE // max(n, 1))
        for start in range(0, len(ids) if n else 0, step):
            part = slice(start, start + step)
            gap = sum(np.abs(searches[c].to_numpy()[part, None] - others[f"other_{c}"].to_numpy()) for c in SHARES).astype(np.int64)
            out = (gap > reach[part, None]) | (ids[part, None] == other_ids)
            order = np.where(out, np.iinfo(np.int64).max, gap * n + np.arange(n))
            best = np.partition(order, k - 1)[:, :k] if k < n else order
            row, column = np.nonzero(best < np.iinfo(np.int64).max)
            rows.append(row + start)
            places.append(best[row, column] % n)
            gaps.append(best[row, column] // n)
        row, place, gap = (np.concatenate([np.zeros(0, np.int64), *a]) for a in (rows, places, gaps))
        return searches.select([*GROUP, "player_id"]).take(row).append_column("similar_player_id", pa.array(other_ids[place])).append_column("gap", pa.array(gap))

    # Of players with equal mixes only the first few by id can be among anyone's nearest.
    lane = [*GROUP, "lane"]
    others = mixes.where(F.col("copy") <= k + 1).select(*(F.col(c).alias(f"other_{c}") for c in [*lane, "player_id", *SHARES]))
    return searches.select(*lane, "player_id", "reach", *SHARES).groupBy(*lane).cogroup(others.groupBy(*(f"other_{c}" for c in lane))).applyInArrow(
        find, "league_id string, season string, player_id bigint, similar_player_id bigint, gap bigint")


def best_of(pairs: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy(*GROUP, "player_id").orderBy("gap", "similar_player_id")
    return pairs.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def gap_to_lane() -> Column:
    """The least gap that a player may have to one in a lane whose shares lie from ``least_...`` to ``most_...``."""
    return sum((F.greatest(F.col(f"least_{c}") - F.col(c), F.col(c) - F.col(f"most_{c}"), F.lit(0)) for c in SHARES), F.lit(0))


def similar_shooters(mixes: DataFrame, k: int = 5) -> DataFrame:
    """For every player-season the ``k`` others of the league-season with the smallest gap, ties by id.

    ``mixes`` are shot mixes with lanes, read several times, so best written first.
    """
    anywhere = F.lit(np.iinfo(np.int32).max)
    near = _nearest(mixes.withColumn("reach", anywhere), mixes, k)
    reach = near.groupBy(*GROUP, "player_id").agg(F.when(F.count("*") == k, F.max("gap")).alias("reach"))
    bounds = [f(c).alias(f"{name}_{c}") for c in SHARES for name, f in (("least", F.min), ("most", F.max))]
    lanes = mixes.groupBy(*GROUP, F.col("lane").alias("other_lane")).agg(*bounds)
    further = mixes.join(reach, [*GROUP, "player_id"], "left").withColumn("reach", F.coalesce("reach", anywhere)).join(F.broadcast(lanes), GROUP).where(
        (F.col("lane") != F.col("other_lane")) & (gap_to_lane() <= F.col("reach")))
    far = _nearest(further.drop("lane").withColumnRenamed("other_lane", "lane"), mixes, k)
    return best_of(near.union(far), k).select(
        *GROUP, "player_id", "place", "similar_player_id", (F.col("gap") / 1000).cast("decimal(5,3)").alias("mix_gap"))
