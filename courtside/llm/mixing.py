"""Mix sources to target weights: capped water-filling and seeded repetition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.columns import set_aside
from courtside.llm.scratch import landed

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
SLOTS = 1024


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, max_epochs: int) -> DataFrame:
    """Words to take from each source, from one row of ``source`` and ``source_size`` per source.

    Sources in code point order (null last) weigh ``weights``, repeating, and
    divide ``share`` times all words. A source stops at ``max_epochs`` times its
    size and the rest is divided again. Filled in order of size per weight, the
    stopped sources come first, so the common level of the others follows from
    running sums instead of repeated clamping.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1)
    filled = Window.orderBy("_ratio", F.col("source").asc_nulls_last())
    before, onward = filled.rowsBetween(Window.unboundedPreceding, -1), filled.rowsBetween(0, Window.unboundedFollowing)
    cap = F.col("source_size") * F.lit(float(max_epochs))
    everything = Window.partitionBy()
    return (
        sizes.withColumn("_weight", weight)
        .withColumn("_ratio", cap / F.col("_weight"))
        .withColumn("_level", (F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("_weight").over(onward))
        .withColumn("_level", F.min(F.when(F.col("_level") <= F.col("_ratio"), F.struct("_ratio", "source", "_level"))).over(everything)["_level"])
        .select("source", "source_size", F.coalesce(F.least(cap, F.col("_level") * F.col("_weight")), cap).alias("target"))
    )


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, max_epochs: int = 2, seed: int = 0
) -> DataFrame:
    """Add ``mix``: how often each document goes into a mix of its ``source`` with the others.

    ``mix`` holds ``size`` (words of ``text``; 0 for null), ``source_size``,
    ``target`` (words wanted from the source, see ``source_targets``), ``copies``
    and ``taken`` (``size`` times ``copies``). Every document is taken as often as
    the target holds its source whole; one more copy goes to documents in a
    seeded order until the rest of the target is met, to within half a document.
    A null source is a source of its own, and repeated rows are separate
    documents. A column already called ``mix`` is replaced.

    The seeded order runs through ``SLOTS`` slots per source: slot totals give
    each slot's place in the running sum, so no source is ever sorted as a whole.
    """
    docs, own = set_aside(docs.drop("mix"), ("doc_id", "text", "source"))
    order = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    marked = docs.withColumns({
        "_size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint"),
        "_order": order, "_slot": F.pmod(order, F.lit(SLOTS)), "_source": F.col("source"),
    })
    slots = landed(marked.groupBy("_source", "_slot").agg(F.sum("_size").alias("_slot_size")), "slots")
    targets = source_targets(slots.groupBy(F.col("_source").alias("source")).agg(F.sum("_slot_size").alias("source_size")), weights, share, max_epochs)
    earlier = Window.partitionBy("_source").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        slots.withColumn("_before", F.coalesce(F.sum("_slot_size").over(earlier), F.lit(0)))
        .join(targets, F.col("_source").eqNullSafe(F.col("source")))
        .select(F.struct("_source", "_slot").alias("_place"), "_before", F.col("source_size").alias("_source_size"), F.col("target").alias("_target"))
    )
    within = Window.partitionBy("_source", "_slot").orderBy("_order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    whole = F.when(F.col("_source_size") > 0, F.floor(F.col("_target") / F.col("_source_size"))).otherwise(0)
    middle = F.col("_before") + F.coalesce(F.sum("_size").over(within), F.lit(0)) + F.col("_size") / 2
    return (
        marked.join(placed, F.struct("_source", "_slot").eqNullSafe(F.col("_place")))
        .withColumn("_copies", whole + (middle < F.col("_target") - whole * F.col("_source_size")).cast("bigint"))
        .select(*own, F.struct(
            F.col("_size").alias("size"), F.col("_source_size").alias("source_size"), F.col("_target").alias("target"),
            F.col("_copies").alias("copies"), (F.col("_size") * F.col("_copies")).alias("taken"),
        ).alias("mix"))
    )
