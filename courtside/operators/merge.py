"""Keyed upserts and keyed seeding, as set operations.

``upsert`` merges a batch into a stored table by key: an unseen key is
inserted, a matched key takes the batch's values except for the columns listed
in ``keep_on_match`` (which keep the stored value; a NULL in the batch does
overwrite every other column), and stored keys absent from the batch stay.

Both sides meet in one full outer join, so the stored rows are read once. They
are all written again, which costs as much as the join moves; a caller with a
large table passes only the part of it that the batch can touch, as
``TableStore.merge_seasons`` does.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def last_per_key(df: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (a partial ``max_by`` aggregate)."""
    cols = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), order).alias("_last"))
    return picked.select(*keys, *[F.col("_last")[c].alias(c) for c in cols])


def upsert(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    keep_on_match: Iterable[str] = (),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Merge ``batch`` (unique per key) into ``stored`` by ``keys``.

    ``columns`` fixes the output columns (default: the stored table's); batch
    columns missing from it are dropped and stored columns missing from the
    batch become NULL for inserted rows and keep their value for matched rows.
    """
    keys = list(keys)
    cols = list(columns or stored.columns)
    keep = set(keep_on_match)
    batch_cols = set(batch.columns)
    value_cols = [c for c in cols if c not in keys]

    old = stored.select(*keys, F.struct(*value_cols).alias("_old"))
    new = batch.select(*keys, F.struct(*[
        (F.col(c) if c in batch_cols else F.lit(None).cast(stored.schema[c].dataType)).alias(c) for c in value_cols
    ]).alias("_new"))

    def value(c: str) -> Column:
        first, second = ("_old", "_new") if c in keep or c not in batch_cols else ("_new", "_old")
        return F.when(F.col(first).isNotNull(), F.col(first)[c]).otherwise(F.col(second)[c]).alias(c)

    return old.join(new, keys, "full_outer").select(*keys, *map(value, value_cols)).select(*cols)


def insert_missing(stored: DataFrame, seed: DataFrame, keys: Sequence[str], order: Column | None = None) -> DataFrame:
    """Rows of ``seed`` whose key is absent from ``stored``, first row per key only.

    ``order`` picks the "first" row of a repeated key in the seed; without it
    the lowest row by all columns is taken, which is deterministic.
    """
    keys = list(keys)
    cols = stored.columns
    fresh = seed.select(*cols).join(stored.select(*keys), keys, "left_anti")
    if order is None:
        order = F.struct(*[F.col(c) for c in cols if c not in keys])
    w = Window.partitionBy(*keys).orderBy(order)
    return fresh.withColumn("_n", F.row_number().over(w)).filter("_n = 1").drop("_n")
