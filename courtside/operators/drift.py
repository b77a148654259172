"""How far one version of a table lags behind another, row by row under a key.

Only keys and a hash of each row are shuffled, in one grouping of both versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_hash(columns: list[str]) -> Column:
    """A 64-bit hash of all columns. The null flags keep a null apart from a missing neighbour."""
    return F.xxhash64(*(F.col(c).isNull() for c in columns), *columns)


def drift(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """One row: keys only in ``new`` (added), only in ``old`` (removed), in both with other values (changed) or with the same."""
    columns = sorted(old.columns)
    sides = [df.select(*keys, F.lit(side).alias("side"), row_hash(columns).alias("row")) for side, df in (("old", old), ("new", new))]
    rows = {side: F.sort_array(F.collect_set(F.when(F.col("side") == side, F.col("row")))) for side in ("old", "new")}
    matched = sides[0].union(sides[1]).groupBy(*keys).agg(*(c.alias(side) for side, c in rows.items()))
    in_old, in_new = F.size("old") > 0, F.size("new") > 0
    same = F.col("old") == F.col("new")
    counts = matched.agg(
        F.count_if(~in_old).alias("added"), F.count_if(~in_new).alias("removed"),
        F.count_if(in_old & in_new & ~same).alias("changed"), F.count_if(same).alias("unchanged"))
    return counts.withColumn("stale", F.col("added") + F.col("removed") + F.col("changed") > 0)
