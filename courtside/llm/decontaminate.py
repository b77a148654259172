"""Find passages of benchmark items in documents with one Aho-Corasick automaton."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 10
BLOCK_BYTES = 16 << 20

# Letters, digits and all non-ASCII characters make words; everything else parts them.
_WORDS = bytes(
    (b + 32 if 65 <= b <= 90 else b) if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)
FOUND = "n_words bigint, n_hit bigint, item_ids array<bigint>, spans array<struct<start: bigint, end: bigint>>, hits array<bigint>"
_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_FOUND = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("item_ids", pa.list_(pa.int64())),
    ("spans", pa.list_(_SPAN)), ("hits", pa.list_(pa.int64())),
])


def normalised(text: str | None) -> tuple[bytes, list[bytes]]:
    """The text's UTF-8 bytes with everything but words blanked, and its words."""
    flat = (text or "").encode().translate(_WORDS)
    return flat, flat.split()


def automaton(items: list[tuple[int | None, str | None]], window: int) -> tuple[ahocorasick.Automaton, int]:
    """An automaton over all windows of the items; each entry holds its word count and item ids."""
    entries: dict[str, tuple[int, set]] = {}
    for item_id, text in items:
        words = normalised(text)[1]
        size = min(window, len(words))
        for k in range(len(words) - size + 1 if words else 0):
            key = f" {b' '.join(words[k : k + size]).decode('latin-1')} "
            entries.setdefault(key, (size, set()))[1].add(item_id)
    found = ahocorasick.Automaton()
    for key, entry in entries.items():
        found.add_word(key, (len(key), *entry))
    found.make_automaton()
    return found, len(entries)


def _scan(text: str | None, known: ahocorasick.Automaton, size: int, earlier: dict | None) -> dict:
    flat, words = normalised(text)
    hit, ids = set((earlier or {}).get("hits") or ()), set((earlier or {}).get("item_ids") or ())
    if words and size:
        line, gaps = f" {b' '.join(words).decode('latin-1')} ", None
        for end, (length, count, items) in known.iter(line):
            if gaps is None:
                gaps = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
            first = int(np.searchsorted(gaps, end - length + 1))
            hit.update(range(first, first + count))
            ids |= items
    return {
        "n_words": len(words), "n_hit": len(hit), "item_ids": sorted(ids, key=lambda x: (x is None, x)),
        "spans": _spans(flat, words, sorted(hit)), "hits": sorted(hit),
    }


def _scanner(block: list[tuple[int | None, str | None]], window: int):
    """A column function that adds one block's findings; each task builds the automaton once."""

    @F.arrow_udf(f"struct<{FOUND}>")
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        known, size = automaton(block, window)
        for texts, earlier in batches:
            yield pa.array((_scan(t.as_py(), known, size, e.as_py()) for t, e in zip(texts, earlier)), _FOUND)

    return scan


def _spans(flat: bytes, words: list[bytes], hit: list[int]) -> list[dict]:
    """Runs of hit words as character positions in the original text."""
    if not hit:
        return []
    data = np.frombuffer(flat, np.uint8)
    inside = np.concatenate([[False], data != 32, [False]])
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    char = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    hits = np.array(hit)
    first = np.flatnonzero(np.diff(hits, prepend=-2) > 1)
    last = np.append(first[1:] - 1, len(hits) - 1)
    return [{"start": int(char[starts[a]]), "end": int(char[ends[b]])} for a, b in zip(hits[first], hits[last])]


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``passages``: what of each document's ``text`` occurs in ``benchmark`` items.

    A passage is ``window`` consecutive words of an item's ``text``, or all words
    of a shorter one. Each text is normalised and scanned once by an automaton
    over all passages. ``passages`` holds ``n_words``, ``n_hit`` (words inside any
    passage), ``item_ids`` (of the items met, sorted), ``spans`` (character
    positions of the hit runs in the original text, end exclusive) and ``hits``
    (the hit words' positions). Null or wordless texts and items match nothing;
    a column already called ``passages`` is replaced.

    Items travel to the workers in blocks of about ``block_bytes``. A benchmark
    of one block, the usual case, takes one scan; a larger one takes a scan per
    block, each adding to the findings of the one before.
    """
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    out = docs.withColumn("passages", F.lit(None).cast(f"struct<{FOUND}>"))
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k) if blocks > 1 else items
        block = [(r.item_id, r.text) for r in part.collect()]
        out = out.withColumn("passages", _scanner(block, window)("text", "passages"))
    return out
