"""Hard negatives for contrastive training: other-label rows that score just below an anchor's positives.

Scores are integer inner products of vectors rounded to a grid, so results are
the same on every machine. All rows are scored against the anchors in blocks: a
block of anchors meets a block of rows, one matrix product gives their scores,
and only the best few leave the task.

Positives of one anchor ask for overlapping score windows. Their upper limits
cut the scores into slots that don't overlap. Every task keeps the best ``k``
rows of each slot, and so does the merge of all tasks; the answer for one
positive is then the best ``k`` of its own slot and all lower ones, from the top
down, as far as its lower limit allows.

Rows with a null label, a null vector, or a null or non-finite component take no
part. A shorter vector counts as padded with zeros. Rows that repeat an id count
as often as they stand, but never as a match of their own id; repeated anchors
are one anchor. Scores are exact as far as 64 bits hold them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.scratch import landed

BLOCK_ANCHORS = 1024
_BLOCK = "ids binary, labels binary, limits binary, grid binary, width int"


def _matrix(vectors: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors on the grid, shorter ones padded with zeros, and which of them are whole."""
    sizes = np.asarray(vectors.value_lengths().fill_null(0))
    values = vectors.flatten().cast(pa.float64())
    finite = np.asarray(values.is_valid()) & np.isfinite(np.asarray(values.fill_null(0)))
    row = np.repeat(np.arange(len(sizes)), sizes)
    whole = np.asarray(vectors.is_valid()).copy()
    whole[row[~finite]] = False
    grid = np.zeros((len(sizes), sizes.max(initial=0)))
    column = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    grid[row[finite], column[finite]] = np.floor(scale * np.asarray(values)[finite])
    limit = float(2**62)
    return np.clip(grid, -limit, limit).astype(np.int64), whole


def _packed(scale: int):
    """A function that turns Arrow batches of (id, label, limits, vector) into one row of arrays each, by id."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grid, whole = _matrix(batch["vector"], scale)
            ids = np.asarray(batch["id"].fill_null(0))
            order = np.argsort(ids, kind="stable")
            order = order[whole[order] & np.asarray(batch["label"].is_valid())[order] & np.asarray(batch["id"].is_valid())[order]]
            if not len(order):
                continue
            grid = grid[order]
            small = np.abs(grid).max(initial=0) < 2**15
            limits = np.full((len(order), max(map(len, batch["limits"]), default=0)), -1, np.int64)
            for row, given in enumerate(batch["limits"].take(pa.array(order)).to_pylist()):
                limits[row, : len(given)] = given
            parts = ids[order].astype(np.int64), np.asarray(batch["label"].fill_null(0))[order].astype(np.int64), limits
            parts = [p.tobytes() for p in (*parts, grid.astype(np.int16) if small else grid)]
            yield pa.RecordBatch.from_pylist([dict(zip(("ids", "labels", "limits", "grid"), parts), width=grid.shape[1])],
                                             pa.schema([*((n, pa.binary()) for n in ("ids", "labels", "limits", "grid")), ("width", pa.int32())]))

    return pack


def _unpacked(row: dict, side: str) -> tuple[np.ndarray, ...]:
    ids, labels, limits = (np.frombuffer(row[f"{side}_{name}"], np.int64) for name in ("ids", "labels", "limits"))
    grid, width = row[f"{side}_grid"], row[f"{side}_width"]
    kind = np.int16 if len(grid) == 2 * len(ids) * width else np.int64
    return ids, labels, limits.reshape(len(ids), -1), np.frombuffer(grid, kind).reshape(len(ids), width)


def scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of two integer matrices, in floats where these hold every sum."""
    width = min(left.shape[1], right.shape[1])
    left, right = left[:, :width], right[:, :width]
    bound = width * float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0))
    kind = np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64
    return (left.astype(kind) @ right.astype(kind).T).astype(np.int64)


def _leaders(slots: np.ndarray, values: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` greatest values of each slot, earlier places first among equals."""
    order = np.lexsort((-values, slots))
    slots = slots[order]
    return order[np.arange(len(slots)) - np.searchsorted(slots, slots) < k]


def _meet(pick, k: int):
    """A function that scores blocks of anchors against blocks of rows and returns what ``pick`` chooses, best first."""

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(len(batch)):
                row = batch.slice(n, 1).to_pylist()[0]
                ids, labels, _, grid = _unpacked(row, "row")
                anchors, anchor_labels, limits, anchor_grid = _unpacked(row, "anchor")
                out = []
                for anchor, label, limit, found in zip(anchors, anchor_labels, limits, scores(anchor_grid, grid)):
                    places, slots = pick(found, labels == label, ids != anchor, limit)
                    best = _leaders(slots, found[places], k)
                    places = places[best]
                    out.append((np.full(len(best), anchor), slots[best], found[places], ids[places]))
                columns = [np.concatenate(c).astype(np.int64) for c in zip(*out)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "slot", "score", "id"])

    return meet


def _same_label(found, same, other, limits):
    places = np.flatnonzero(same & other)
    return places, np.zeros(len(places), np.int64)


def _in_slots(low_percent: int):
    def choose(found, same, other, limits):
        """Rows of other labels between the least lower and the greatest upper limit; slots are numbered from the top."""
        limits = limits[limits >= 0]
        if not len(limits):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        places = np.flatnonzero(~same & other & (found <= limits[0]) & (100 * found >= low_percent * limits[-1]))
        return places, np.searchsorted(-limits, -found[places], "right") - 1

    return choose


def _best(rows: DataFrame, anchors: DataFrame, pick, k: int) -> DataFrame:
    """The ``k`` best rows of every anchor and slot, over all blocks. Each task keeps its own best before the shuffle."""
    left = rows.select(*(F.col(c).alias(f"row_{c}") for c in rows.columns))
    right = anchors.select(*(F.col(c).alias(f"anchor_{c}") for c in anchors.columns))
    met = left.crossJoin(right).mapInArrow(_meet(pick, k), "anchor_id bigint, slot bigint, score bigint, id bigint")
    place = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id"))
    return met.withColumn("place", place).where(F.col("place") <= k)


def _anchor_blocks(anchors: DataFrame, blocks: int, scale: int) -> DataFrame:
    """Anchors in blocks of about ``BLOCK_ANCHORS``."""
    pack = _packed(scale)

    def one(table: pa.Table) -> pa.Table:
        batches = list(pack(iter(table.combine_chunks().to_batches())))
        return pa.Table.from_batches(batches) if batches else pa.table({n: pa.array([], t) for n, t in (
            *((n, pa.binary()) for n in ("ids", "labels", "limits", "grid")), ("width", pa.int32()))})

    dealt = anchors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    return dealt.groupBy("block").applyInArrow(one, _BLOCK)


def hard_negatives(rows: DataFrame, anchor: Column, id_column: str, label_column: str, vector_column: str, positives: int = 5,
                   k: int = 5, low_percent: int = 80, scale: int = 256) -> DataFrame:
    """For every anchor and each of its best same-label rows, the best other-label rows that score nearly as high.

    ``anchor`` marks the rows that are anchors. An anchor's positives are the
    ``positives`` best other rows of its label. Negatives of one positive are the
    ``k`` best rows of other labels whose score is at most the positive's and at
    least ``low_percent`` percent of it. Higher scores come first, equal ones by
    id. Components are scaled by ``scale`` and rounded down.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.
    """
    named = rows.select(F.col(id_column).cast("bigint").alias("id"), F.col(label_column).cast("bigint").alias("label"),
                        F.array().cast("array<bigint>").alias("limits"), F.col(vector_column).alias("vector"), anchor.alias("anchor"))
    anchors = landed(named.where("anchor and id is not null and label is not null and vector is not null").dropDuplicates(["id"]), "anchors")
    blocks = anchors.count() // BLOCK_ANCHORS + 1
    packed = landed(named.drop("anchor").mapInArrow(_packed(scale), _BLOCK), "vectors")

    same = _best(packed, landed(_anchor_blocks(anchors.drop("anchor"), blocks, scale), "anchor-blocks"), _same_label, positives)
    positive = landed(same.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    limits = positive.groupBy("anchor_id").agg(F.sort_array(F.collect_set("positive_score"), asc=False).alias("limits"))
    limited = anchors.drop("limits", "anchor").join(limits, F.col("id") == F.col("anchor_id")).select("id", "label", "limits", "vector")
    other = _best(packed, landed(_anchor_blocks(limited, blocks, scale), "limited-blocks"), _in_slots(low_percent), k)

    # From the top slot down, so the first entries at or below a positive's score are its best.
    entry = F.struct((-F.col("score")).alias("below"), F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    merged = other.groupBy("anchor_id").agg(F.sort_array(F.collect_list(entry)).alias("candidates"))
    score = F.col("positive_score")
    under = F.slice(F.filter("candidates", lambda c: c["negative_score"] <= score), 1, k)
    near = F.filter(under, lambda c: c["negative_score"] * 100 >= score * low_percent)
    return positive.join(merged, "anchor_id").select("anchor_id", "positive_id", "positive_score", F.posexplode(near).alias("pos", "n")).select(
        "anchor_id", "positive_id", (F.col("pos") + 1).cast("int").alias("rank"), F.col("n.negative_id").alias("negative_id"),
        "positive_score", F.col("n.negative_score").alias("negative_score"))
