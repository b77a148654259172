"""Near-duplicate documents: a multi-index Hamming join of MinHash signatures."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from courtside.llm.components import components
from courtside.llm.scratch import landed
from courtside.llm.words import mix, shingles, slices, word_hashes, word_starts

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
SYMBOLS, CHUNKS = 64, 10
PARITY_WORDS = 16
BLOCK_PAIRS, PARTNERS = 1024, 256

_SIGNED = pa.struct([("n_shingles", pa.int64()), ("digest", pa.binary()), ("symbols", pa.binary())])


def _sets(texts: pa.Array):
    """The shingle set of every text, a slice of texts at a time."""
    for _, offsets, data in slices(texts):
        starts, first = word_starts(data, offsets)
        hashes = word_hashes(data, starts)
        yield [shingles(hashes[a:b], SHINGLE_WORDS) for a, b in zip(first[:-1], first[1:])]


@F.arrow_udf(StructType().add("n_shingles", "long").add("digest", "binary").add("symbols", "binary"))
def signature(texts: pa.Array) -> pa.Array:
    """Each text's number of distinct shingles, a digest of their set and its MinHash symbols of 16 bits."""
    factors = mix(np.arange(1, SYMBOLS + 1, dtype=np.uint64)) | np.uint64(1)
    out = []
    for sets in _sets(texts):
        sizes = np.array([len(s) for s in sets])
        full = sizes > 0
        if full.any():
            joined = np.concatenate(sets)
            edges = (np.cumsum(sizes) - sizes)[full]
            digests = np.stack([np.add.reduceat(joined, edges), np.add.reduceat(mix(joined ^ factors[0]), edges)], axis=1)
            symbols = np.empty((len(edges), len(factors)), np.uint16)
            for k, factor in enumerate(factors):
                symbols[:, k] = mix(np.minimum.reduceat(mix_lightly(joined, factor), edges)) & np.uint64(65535)
        row = 0
        for n in sizes:
            if n:
                out.append({"n_shingles": n, "digest": digests[row].tobytes(), "symbols": symbols[row].tobytes()})
                row += 1
            else:
                out.append({"n_shingles": 0, "digest": None, "symbols": None})
    return pa.array(out, _SIGNED)


def mix_lightly(x: np.ndarray, factor: np.uint64) -> np.ndarray:
    """One of many cheap orders of already well mixed values."""
    x = x * factor
    return x ^ (x >> np.uint64(32))


@F.arrow_udf(StructType().add("shingles", ArrayType(LongType())).add("parities", ArrayType(LongType())))
def shingle_set(texts: pa.Array) -> pa.Array:
    """Each text's distinct shingles as hashes, and 1,024 bits that tell how many of them fall in each slot, odd or even."""
    sets = [s for some in _sets(texts) for s in some]
    bits = 64 * PARITY_WORDS
    parities = [np.packbits(np.bincount((s % np.uint64(bits)).astype(np.int64), minlength=bits) & 1).view(np.int64) for s in sets]
    whole = pa.array([np.sort(s.view(np.int64)) for s in sets], pa.list_(pa.int64()))
    return pa.StructArray.from_arrays([whole, pa.array(parities, pa.list_(pa.int64()))], ["shingles", "parities"])


def chunk_keys(symbols: Column) -> Column:
    """Keys that two signatures share if one of their chunks differs in at most one symbol.

    Each chunk gives one key per symbol left out, which enumerates the allowed
    errors. Two signatures with fewer than two errors for every chunk have such
    a chunk, so all pairs up to that distance meet in some key.
    """
    edges = [SYMBOLS * i // CHUNKS for i in range(CHUNKS + 1)]

    def without(place: int, begin: int, end: int) -> Column:
        before = F.substring(symbols, 2 * begin + 1, 2 * (place - begin))
        return F.xxhash64(F.lit(place), F.concat(before, F.substring(symbols, 2 * place + 3, 2 * (end - place - 1))))

    return F.array(*(without(place, begin, end) for begin, end in zip(edges, edges[1:]) for place in range(begin, end)))


def _alike(pairs: pa.Table, sets: pa.Table) -> pa.Table:
    """The pairs of one block whose full sets are alike enough."""
    place = {node: k for k, node in enumerate(sets["node"].to_pylist())}
    flat = sets["shingles"].combine_chunks()
    values, edges = flat.values.to_numpy(), flat.offsets.to_numpy()
    a, b = ([place[x] for x in pairs[c].to_pylist()] for c in "ab")
    order = np.lexsort((b, a))
    a, b = np.array(a)[order], np.array(b)[order]
    good = np.zeros(len(a), bool)
    firsts = np.flatnonzero(np.diff(a, prepend=-1))
    for first, last in zip(firsts, [*firsts[1:], len(a)]):
        mine = values[edges[a[first]] : edges[a[first] + 1]]
        for k in range(first, last, PARTNERS):
            others = b[k : min(k + PARTNERS, last)]
            theirs = np.concatenate([values[edges[o] : edges[o + 1]] for o in others])
            sizes = edges[others + 1] - edges[others]
            met = mine[np.minimum(np.searchsorted(mine, theirs), len(mine) - 1)] == theirs
            common = np.add.reduceat(met, np.cumsum(sizes) - sizes, dtype=np.int64)
            good[k : k + len(others)] = 100 * common >= SIMILARITY_PERCENT * (len(mine) + sizes - common)
    return pairs.take(order[good]).select(["a", "b"])


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are alike enough.

    All pairs of one pivot ``a`` are tested together, with those of other pivots
    in blocks of about ``BLOCK_PAIRS``, so sets travel about once for each pivot
    they meet. The pairs of a pivot with more than that are dealt over several blocks.
    """
    pairs = landed(pairs, "pairs")
    blocks = pairs.count() // BLOCK_PAIRS + 1
    large = pairs.groupBy("a").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK_PAIRS)
    part = F.coalesce(F.pmod(F.xxhash64("b"), F.ceil(F.col("n") / BLOCK_PAIRS)), F.lit(0))
    pairs = pairs.join(large, "a", "left").select("a", "b", F.pmod(F.xxhash64("a"), F.lit(blocks)).alias("block"), part.alias("part"))
    needed = pairs.select(F.col("block").alias("to_block"), F.col("part").alias("to_part"), F.explode(F.array("a", "b")).alias("node")).distinct()
    needed = needed.join(sets.select("node", "shingles"), "node")
    return pairs.groupBy("block", "part").cogroup(needed.groupBy("to_block", "to_part")).applyInArrow(_alike, "a bigint, b bigint")


def _may_be_alike() -> Column:
    """Whether two sets can be alike enough, by their sizes and parities.

    Sets differ in at least as many shingles as their parities in bits, so no link is lost.
    """
    a, b = F.col("n_shingles_a"), F.col("n_shingles_b")
    apart = sum(F.bit_count(F.col(f"parity_{i}_a").bitwiseXOR(F.col(f"parity_{i}_b"))) for i in range(PARITY_WORDS))
    sizes = F.least(a, b) * 100 >= F.greatest(a, b) * SIMILARITY_PERCENT
    return sizes & (apart * (100 + SIMILARITY_PERCENT) <= (a + b) * (100 - SIMILARITY_PERCENT))


def _linked(members: DataFrame, sets: DataFrame) -> DataFrame | None:
    """Components of all nodes that share keys, from confirmed links alone.

    Each pass picks pivots by hash, the same ones in all keys, and pairs them
    with every member of their keys. Pairs within a component need no test, so a
    key whose largest component leaves out ``rest`` members affords a share of
    ``effort / rest`` of pivots, and a pass makes a bounded number of pairs for
    each member. Pivots have met their whole key and leave it. ``effort`` grows
    until each key has one component or all its pairs are tried.
    """
    labels, effort = None, 1
    about = ("n_shingles", *(f"parity_{i}" for i in range(PARITY_WORDS)))
    while True:
        order = F.pmod(F.xxhash64("node", F.lit(effort)), F.lit(1 << 40)) / (1 << 40)
        members = members.withColumn("order", order)
        own = members.groupBy("key", "component").agg(F.count("*").alias("n"), F.min("order").alias("least"))
        groups = own.groupBy("key").agg((F.sum("n") - F.max("n")).alias("rest"), F.min("least").alias("least")).where("rest > 0")
        groups = landed(groups.select("key", F.greatest("least", effort / F.col("rest")).alias("share")), "groups")
        if groups.isEmpty():
            return labels
        everyone = members.join(groups, "key").withColumn("pivot", F.col("order") <= F.col("share"))
        a, b = (x.select("key", *(F.col(c).alias(f"{c}_{s}") for c in ("node", "component", "order", *about))) for x, s in ((everyone.where("pivot"), "a"), (everyone, "b")))
        once = F.struct("order_a", "node_a") < F.struct("order_b", "node_b")
        pairs = a.join(b, (a["key"] == b["key"]) & (F.col("component_a") != F.col("component_b")) & _may_be_alike() & once)
        pairs = pairs.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()
        found = _confirmed(pairs, sets)
        labels = components(found if labels is None else found.union(labels))
        members = landed(
            everyone.where("not pivot").select("key", "node", *about).join(labels, "node", "left")
            .withColumn("component", F.coalesce("component", "node")), "members")
        effort *= 16


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose sets of five-word shingles are at least 75% alike.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable
    over links, itself included) and ``kept`` (whether that is the document
    itself) for every row of ``docs``. Shingles are lower-cased (A-Z); a text of
    fewer words is one shingle; a null or wordless text has none and is linked
    with nothing. Rows with equal sets are linked whatever their ids. A row
    without id takes part but cannot be named, so only rows with ids stand for a
    component.

    Documents with equal sets stand as one. Their signatures of 64 MinHash
    symbols meet in a multi-index Hamming join (``chunk_keys``), which finds all
    pairs up to 19 differing symbols and, by chance, 99.9% of those at the very
    threshold; every link is then confirmed on the full sets.
    """
    signed = landed(docs.select("doc_id", signature("text").alias("s")).select("doc_id", "s.*"), "signatures")
    classes = landed(
        signed.where("n_shingles > 0").groupBy("digest")
        .agg(F.min("doc_id").alias("node"), F.min("n_shingles").alias("n_shingles"), F.min("symbols").alias("symbols"))
        .where("node is not null"), "classes")
    keyed = classes.select("node", "n_shingles", F.explode(chunk_keys(F.col("symbols"))).alias("key"))
    # Signatures that agree in a whole chunk share all its keys; keys with the same nodes count once.
    same = keyed.groupBy("key").agg(F.count("*").alias("n"), F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("nodes")).where("n > 1")
    shared = same.groupBy("n", "nodes").agg(F.min("key").alias("key")).select("key")
    members = landed(keyed.join(shared, "key").withColumn("component", F.col("node")), "members")
    texts = docs.select(F.col("doc_id").alias("node"), "text").join(members.select("node").distinct(), "node", "left_semi")
    sets = landed(texts.select("node", shingle_set("text").alias("s")).select("node", "s.*"), "sets")
    parities = sets.select("node", *(F.col("parities")[i].alias(f"parity_{i}") for i in range(PARITY_WORDS)))
    found = _linked(landed(members.join(parities, "node"), "members"), sets)
    named = classes.select("digest", "node")
    named = named.join(found, "node", "left") if found is not None else named.withColumn("component", F.col("node"))
    return (
        signed.select("doc_id", "n_shingles", "digest")
        .join(named.select("digest", F.coalesce("component", "node").alias("component_id")), "digest", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
