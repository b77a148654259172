"""Score texts by a model learnt from a whole corpus.

Each word is spelt by logistic mixing of hashed-context bit predictors. What
followed the one and two words before it in the corpus is then mixed in.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtside.llm.scratch import landed
from courtside.llm.words import _BASE, _BASE_INVERSE, _power, LOWER, mix, slices, word_hashes, word_starts

SLOT_BITS, BLOCKS = (17, 18, 20, 22), 16
CONTEXTS = len(SLOT_BITS)
PART_BYTES = 1 << 16
BLOCK_BYTES = 4 << 20
FIRST_SHARE = 16
CACHED_WORDS = 1 << 18
REPEATS = 0.8
DIALECTS, GATES, STEPS = 16, 18, 33
FIRST_WEIGHT, HOLD = 0.3, 50
ORDERS, SIZES = 2, 20
END = 0xFF  # no UTF-8 text has this byte
_U = np.uint64
_END_OF_TEXT = np.int64(0)


def _dialects(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A class from 0 to 15 for each text: its most frequent continuation byte, which tells languages and scripts apart."""
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    later = (data & 0xC0) == 0x80
    counts = np.bincount(doc[later] * DIALECTS + data[later] % DIALECTS, minlength=(len(offsets) - 1) * DIALECTS)
    return counts.reshape(-1, DIALECTS).argmax(1)


def _types(texts: pa.Array) -> Iterator[tuple]:
    """Per slice of texts: distinct words by dialect, and for every word its document and type."""
    for _, offsets, data in slices(texts):
        starts, first = word_starts(data, offsets)
        doc = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        dialect = _dialects(data, offsets)
        hashes = word_hashes(data, starts)
        _, index, types, times = np.unique(hashes * _U(DIALECTS) + dialect[doc].astype(_U), return_index=True, return_inverse=True, return_counts=True)
        raw, ends = LOWER[data].tobytes(), np.append(starts, len(data))
        stops = offsets[1:][doc[index]] if len(index) else index
        words = [raw[starts[i] : min(ends[i + 1], s)].rstrip(b" \t\n\v\f\r") for i, s in zip(index, stops)]
        yield words, dialect[doc[index]], times, hashes, doc, types, dialect


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word stands in the texts, by dialect; each text ends with one empty word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, dialect, times, *_, every in _types(batch.column(0)):
                ends = np.bincount(every, minlength=DIALECTS)
                yield pa.RecordBatch.from_arrays([
                    pa.array([*words, *[b""] * DIALECTS], pa.binary()), pa.array(np.append(dialect, np.arange(DIALECTS)).astype(np.int64)),
                    pa.array(np.append(times, ends).astype(np.int64))], ["word", "dialect", "n"])

    found = docs.select("text").mapInArrow(count, "word binary, dialect bigint, n bigint")
    return landed(found.where("n > 0").groupBy("word", "dialect").agg(F.sum("n").alias("n")), "words")


@dataclass(frozen=True)
class Packed:
    """Rows with texts in compressed blocks of ``BLOCK_BYTES``, written once and read by each step.

    The last column of a block tells which texts the model learns from.
    """

    blocks: DataFrame
    schema: StructType

    @property
    def text(self) -> int:
        return self.schema.names.index("text")

    def learnt(self) -> DataFrame:
        """The texts to learn from."""
        def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in map(_unpacked, batch["rows"]):
                    yield pa.RecordBatch.from_arrays([rows.column(place).filter(rows.column(rows.num_columns - 1))], ["text"])

        place = self.text
        return self.blocks.mapInArrow(texts, "text string")


def pack(docs: DataFrame, learnt: Column | None = None) -> Packed:
    """Pack ``docs``, which has ``text``; ``learnt`` tells which rows to learn from (all, unless given)."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, offsets, _ in slices(batch.column(place), BLOCK_BYTES):
                rows, sink = batch.slice(first, len(offsets) - 1), pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_batch(rows)
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([sink.getvalue().to_pybytes()])], ["block", "rows"])
                block += 1

    place = docs.columns.index("text")
    marked = docs.select("*", F.coalesce(F.lit(True) if learnt is None else learnt, F.lit(False)))
    marked = marked.toDF(*(f"_{k}" for k in range(len(marked.columns))))
    return Packed(landed(marked.mapInArrow(deal, "block bigint, rows binary"), "blocks"), docs.schema)


def _unpacked(rows: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(rows.as_buffer()).read_next_batch()


def _in_place(hashes: np.ndarray, doc: np.ndarray, docs: int) -> tuple[np.ndarray, np.ndarray]:
    """Each word and end of text in its place: its text, and the keys of the word before it, of
    that word with this one, and of the two words before with this one."""
    owner = np.repeat(np.arange(docs), np.bincount(doc, minlength=docs) + 1)
    word = np.zeros(len(owner) + 2, _U)
    word[np.arange(len(doc)) + doc + 2] = hashes
    last, word = word[1:-1], word[2:]
    earlier = np.where(last == 0, _U(0), np.concatenate([np.zeros(2, _U), word])[: len(word)])
    one = mix(last + _U(1))
    return owner, np.stack([one, mix(one * _BASE + word + _U(2)), mix(mix(one * _BASE + earlier) * _BASE + word + _U(2))])


def _before(counts: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """How often the one and two words before each place were followed by anything, from the counts of its keys.

    Two words were followed as often as the second came after the first.
    """
    first = np.diff(owner, prepend=-1) != 0
    return np.stack([counts[0], np.where(first, counts[0], np.roll(counts[1], 1))])


def _distinct(keys: np.ndarray, parts: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """A block's distinct keys in order with their parts, and which of them stands in each place.

    Single words keep all 64 bits of their hash, sequences 32 bits within their part.
    """
    words, places = np.unique(keys[0], return_inverse=True)
    scaled = ((keys[1:].ravel() >> _U(20)) * _U(parts)) >> _U(12)
    pairs, pair_places = np.unique(scaled, return_inverse=True)
    return [(words, ((words >> _U(32)) * _U(parts)) >> _U(32), places), (pairs, pairs >> _U(32), pair_places.reshape(2, -1))]


def _planes(values: np.ndarray) -> bytes:
    """Numbers byte by byte, all lowest bytes first, so that the empty high bytes compress to nothing."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(data: pa.Scalar) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data.as_buffer(), np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _trust_terms(counts: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """By order and size of the context: places, and those where what followed had followed there at another time too."""
    out = []
    for total, n in zip(_before(counts, owner), counts[1:]):
        many = total > 1
        size = np.minimum(np.log2(total[many] - 1).astype(int), SIZES - 1)
        out += [np.bincount(size, minlength=SIZES), np.bincount(size[n[many] > 1], minlength=SIZES)]
    return np.concatenate(out)


def _trust(terms: np.ndarray) -> np.ndarray:
    """The share of each order and size from the sums of ``_trust_terms``.

    Contexts larger than any within one block are trusted like the largest there.
    """
    places, again = terms.reshape(ORDERS, 2, SIZES).swapaxes(0, 1)
    seen = np.maximum.accumulate(np.where(places > 0, np.arange(SIZES), 0), axis=1)
    return np.take_along_axis(again / (places + 1), seen, axis=1)


def count_followers(texts: Packed, parts: int, asks: bool = True, counts: bool = True) -> DataFrame:
    """The keys of ``_in_place`` in each block and how often they stand in its texts to learn from.

    ``asks`` says whether the block wants the totals, ``counts`` whether it adds to them.
    Blocks also count how far to trust a context (``_trust_terms``), each from all its
    own texts; these sums travel as keys of a kind of their own.
    """
    place = texts.text

    def of(rows: pa.RecordBatch) -> list[tuple[int, int, bytes, bytes]]:
        owner, keys = _block(_hashed(rows.column(place)))
        learnt = rows.column(rows.num_columns - 1).to_numpy(zero_copy_only=False)[owner] & counts
        found, times, out = _distinct(keys, parts), [], []
        for kind, (distinct, part, places) in enumerate(found):
            n = np.bincount(places.ravel(), np.tile(learnt, places.size // len(owner)), len(distinct)).astype(np.int64)
            times.append(n[places].reshape(-1, len(owner)))
            edges = np.append(np.flatnonzero(np.diff(part.astype(np.int64), prepend=-1)), len(part))
            out += [(kind, int(part[a]), _planes(np.diff(distinct[a:b], prepend=_U(0))), _planes(n[a:b])) for a, b in zip(edges[:-1], edges[1:])]
        terms = _trust_terms(np.concatenate(times)[:, learnt], owner[learnt])
        return [*out, (len(found), 0, _planes(np.diff(np.arange(len(terms)), prepend=0)), _planes(terms))]

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, rows in zip(batch["block"].to_pylist(), batch["rows"]):
                kinds, which, asked, n = zip(*of(_unpacked(rows)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block] * len(kinds)), pa.array([asks] * len(kinds)), *map(pa.array, (kinds, which, asked, n))],
                    ["block", "asks", "kind", "part", "keys", "n"])

    return texts.blocks.mapInArrow(ask, "block bigint, asks boolean, kind bigint, part bigint, keys binary, n binary")


def _totals(asked: pa.Table) -> pa.Table:
    """Add up one part's counts over all blocks, and tell each block that asks those of its keys."""
    keys = [np.cumsum(_from_planes(k), dtype=_U) for k in asked["keys"]]
    _, places = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(places, np.concatenate([_from_planes(n) for n in asked["n"]]))
    edges = np.cumsum([0, *map(len, keys)])
    told = [_planes(total[places[a:b]]) if asks else None for a, b, asks in zip(edges[:-1], edges[1:], asked["asks"].to_pylist())]
    return pa.table([asked["block"], asked["kind"], asked["part"], pa.array(told, pa.binary())], ["block", "kind", "part", "n"]).filter(asked["asks"])


def _hashed(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Per slice of texts: the hash and text of every word, and the number of texts."""
    for _, offsets, data in slices(texts):
        starts, first = word_starts(data, offsets)
        yield word_hashes(data, starts), np.repeat(np.arange(len(offsets) - 1), np.diff(first)), len(offsets) - 1


def _block(hashed: Iterable[tuple[np.ndarray, np.ndarray, int]]) -> tuple[np.ndarray, np.ndarray]:
    """``_in_place`` for all slices of a block."""
    owners, keys, docs = [], [], 0
    for hashes, doc, n in hashed:
        owner, key = _in_place(hashes, doc, n)
        owners.append(owner + docs)
        keys.append(key)
        docs += n
    return np.concatenate(owners), np.concatenate(keys, axis=1)


def _of_others(counts: np.ndarray, keys: np.ndarray, owner: np.ndarray, learnt: np.ndarray) -> np.ndarray:
    """The counts without what each text to learn from has added itself."""
    counts = counts.copy()
    for n, key in zip(counts, keys):
        mine = np.flatnonzero(learnt & (n > 0))
        _, kind, own = np.unique(mix(key[mine] + owner[mine].astype(_U) * _BASE), return_inverse=True, return_counts=True)
        n[mine] = np.maximum(n[mine] - own[kind], 0)
    return counts


def _followed(spelt: np.ndarray, trust: np.ndarray, counts: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The log10 probability of each word in its place, from that of its spelling and the counts of its keys."""
    mixed = spelt * np.log(10)
    for order, (total, n) in enumerate(zip(_before(counts, owner), counts[1:])):
        known = np.flatnonzero(total > 0)
        total, n = total[known], n[known]
        share = trust[order, np.minimum(np.log2(total).astype(int), SIZES - 1)]
        with np.errstate(divide="ignore"):
            mixed[known] = np.logaddexp(np.log(share * n / total), np.log1p(-share) + mixed[known])
    return mixed / np.log(10)


def _parts(words: list[bytes]) -> Iterator[slice]:
    """Runs of words of about ``PART_BYTES`` bytes, which bound the memory for their bits."""
    ends = np.cumsum([len(w) + 1 for w in words])
    first = 0
    while first < len(words):
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + PART_BYTES, "right")))
        yield slice(first, last)
        first = last


def _bits(words: list[bytes], dialects: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Context slots (one row per context), the bits and each bit's word, for all bits of some words.

    A bit is predicted from its byte's earlier bits together with one, two or
    three bytes before, or the whole word so far.
    """
    data = np.frombuffer(b"".join(w + bytes([END]) for w in words), np.uint8)
    lengths = np.array([len(w) + 1 for w in words])
    starts = np.cumsum(lengths) - lengths
    word = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(data)) - starts[word]
    coded = mix(data + _U(1)) * _power(_BASE, len(data))
    sums = np.concatenate([[_U(0)], np.cumsum(coded)])[:-1]
    whole = (sums - sums[starts[word]]) * _power(_BASE_INVERSE, len(data))[starts[word]]
    before, recent = [], np.zeros(len(data), _U)
    for k in (1, 2, 3):
        shifted = np.zeros(len(data), _U)
        shifted[k:] = data[:-k]
        recent = recent * _U(257) + np.where(place >= k, shifted + _U(1), _U(0))
        before.append(recent)
    contexts = [mix(c * _U(8 * DIALECTS) + (dialects[word] * 8 + k).astype(_U)) for k, c in enumerate([*before, whole])]
    depth = np.arange(8)
    value = data[:, None].astype(np.int64)
    nodes = ((1 << depth) | (value >> (8 - depth))).astype(_U)
    bits = (value >> (7 - depth)) & 1
    edges = np.cumsum([0, *(1 << b for b in SLOT_BITS)])
    slots = np.stack([(mix(c[:, None] + nodes) >> _U(64 - b)).ravel() + _U(e) for c, b, e in zip(contexts, SLOT_BITS, edges)])
    return slots.astype(np.int64), bits.ravel(), np.repeat(word, 8)


def gather_bits(words: DataFrame) -> np.ndarray:
    """How often each context slot saw a 0 and a 1: a table of fixed size, summed over all words on the executors."""
    length = 2 * sum(1 << b for b in SLOT_BITS)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(length)
        for batch in batches:
            words, dialects, times = batch["word"].to_pylist(), batch["dialect"].to_numpy(), batch["n"].to_numpy()
            for part in _parts(words):
                slots, bits, word = _bits(words[part], dialects[part])
                np.add.at(table, (slots * 2 + bits).ravel(), np.tile(times[part][word].astype(float), CONTEXTS))
        for k, block in enumerate(table.reshape(BLOCKS, -1)):
            yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([block.astype(np.float32).tobytes()])], ["block", "counts"])

    def add(blocks: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(b.as_buffer(), np.float32).astype(float) for b in blocks["counts"])
        return pa.table({"block": blocks["block"][:1], "counts": [total.astype(np.float32).tobytes()]})

    schema = "block bigint, counts binary"
    rows = words.mapInArrow(tally, schema).groupBy("block").applyInArrow(add, schema).collect()
    return np.concatenate([np.frombuffer(r.counts, np.float32) for r in sorted(rows)] or [np.zeros(length, np.float32)]).reshape(-1, 2)


def _inputs(table: np.ndarray, slots: np.ndarray, seen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each predictor's opinion as log odds, and the gate: how well the whole word so far is known.

    ``seen`` are bits that are part of the table themselves and are taken out.
    """
    counts = table.view(np.complex64).ravel().take(slots)  # both counts of a slot in one read
    zeros, ones = counts.real, counts.imag
    if seen is not None:
        one = seen.astype(np.float32)
        zeros, ones = np.maximum(zeros - (1 - one), 0), np.maximum(ones - one, 0)
    odds = np.log((ones + np.float32(0.05)) / (zeros + np.float32(0.05)))
    return odds.T, np.minimum(GATES - 1, np.log2(zeros[-1] + ones[-1] + 1)).astype(int)


def _share(table: np.ndarray, words: DataFrame) -> Broadcast:
    """Send the table to all executors once, compressed."""
    return words.sparkSession.sparkContext.broadcast({"packed": pa.compress(table.tobytes(), codec="zstd", asbytes=True), "bytes": table.nbytes})


def _table(shared: Broadcast) -> np.ndarray:
    sent = shared.value
    if "table" not in sent:
        sent["table"] = np.frombuffer(pa.decompress(sent["packed"], sent["bytes"], codec="zstd"), np.float32).reshape(-1, 2)
    return sent["table"]


def tune(shared: Broadcast, words: DataFrame) -> dict:
    """Fit the gated weights by Newton steps until they settle, then the final refinement.

    Each step sums over words on the executors; only the sums are collected. The
    first steps come close on a share of the words, the last settle on all.
    """
    def over_words(words: DataFrame, terms: Callable[..., np.ndarray], length: int) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, table = np.zeros(length), _table(shared)
            for batch in batches:
                spelt, dialects, times = batch["word"].to_pylist(), batch["dialect"].to_numpy(), batch["n"].to_numpy()
                for part in _parts(spelt):
                    slots, bits, word = _bits(spelt[part], dialects[part])
                    for k in range(0, len(bits), 1 << 14):
                        s = slice(k, k + (1 << 14))
                        total += terms(bits[s], times[part][word[s]].astype(float), *_inputs(table, slots[:, s], bits[s]))
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])

        return sum((np.frombuffer(r.sums) for r in words.mapInArrow(add, "sums binary").collect()), np.zeros(length))

    weights = np.full((GATES, CONTEXTS), FIRST_WEIGHT)

    def slopes(bits: np.ndarray, n: np.ndarray, x: np.ndarray, g: np.ndarray) -> np.ndarray:
        order = np.argsort(g.astype(np.uint8), kind="stable")
        bits, n, x = bits[order], n[order], x[order]
        edges = np.searchsorted(g[order], np.arange(GATES + 1))
        push, bend = np.zeros((GATES, CONTEXTS)), np.zeros((GATES, CONTEXTS, CONTEXTS))
        for gate, part in enumerate(map(slice, edges[:-1], edges[1:])):
            p = _chance(x[part] @ weights[gate])
            push[gate] = ((bits[part] - p) * n[part]) @ x[part]
            bend[gate] = x[part].T @ (x[part] * (n[part] * p * (1 - p))[:, None])
        return np.concatenate([push.ravel(), bend.ravel()])

    # What is left after a step is about the square of its change.
    for some, enough in ((words.where(F.pmod(F.xxhash64("word"), F.lit(FIRST_SHARE)) == 0), 0.01), (words, 0.03)):
        change, reach = np.ones(1), 1.0
        while np.abs(change).max() > enough:
            push, bend = np.split(over_words(some, slopes, GATES * CONTEXTS * (1 + CONTEXTS)), [GATES * CONTEXTS])
            push = push.reshape(weights.shape) - HOLD * (weights - FIRST_WEIGHT)
            change = np.linalg.solve(bend.reshape(GATES, CONTEXTS, CONTEXTS) + HOLD * np.eye(CONTEXTS), push[:, :, None])[:, :, 0]
            change *= reach / max(reach, np.abs(change).max())
            weights = weights + change
            reach *= 0.8  # steps that swing back and forth end too

    def cells(bits: np.ndarray, n: np.ndarray, x: np.ndarray, g: np.ndarray) -> np.ndarray:
        cell = g * STEPS + _step_of((x * weights[g]).sum(1))
        return np.concatenate([np.bincount(cell, n * bits, GATES * STEPS), np.bincount(cell, n, GATES * STEPS)])

    ones, seen = np.split(over_words(words, cells, 2 * GATES * STEPS), 2)
    middle = 1 / (1 + np.exp(-np.tile(np.arange(STEPS) - STEPS // 2, GATES) / 2))
    return {"weights": weights, "refined": (ones + 20 * middle) / (seen + 20)}


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -40, 40)))


def _step_of(odds: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(odds * 2) + STEPS // 2, 0, STEPS - 1).astype(int)


def _word_scores(model: dict, words: list[bytes], dialects: np.ndarray) -> np.ndarray:
    """The log10 probability of each word."""
    out = []
    for part in _parts(words):
        slots, bits, word = _bits(words[part], dialects[part])
        odds, gate = _inputs(model["table"], slots)
        mixed = (odds * model["weights"][gate]).sum(1)
        p = (_chance(mixed) + model["refined"][gate * STEPS + _step_of(mixed)]) / 2
        out.append(np.bincount(word, np.log10(np.clip(np.where(bits, p, 1 - p), 1e-7, 1))))
    return np.concatenate(out) if out else np.zeros(0)


def _with_own_words(scores: np.ndarray, ends: np.ndarray, doc: np.ndarray, types: np.ndarray) -> np.ndarray:
    """Each text's log10 probability when its own earlier words may come again.

    A word is drawn from the text so far or from the model. The odds of the first
    follow how often words of this text have come again up to then.
    """
    order = np.lexsort((types, doc))
    fresh = np.flatnonzero((np.diff(doc[order], prepend=-1) != 0) | (np.diff(types[order], prepend=-1) != 0))
    earlier = np.empty(len(doc), np.int64)
    earlier[order] = np.arange(len(doc)) - np.repeat(fresh, np.diff(fresh, append=len(doc)))
    lengths = np.bincount(doc, minlength=len(ends))
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(doc)) - first[doc]
    again = np.concatenate([[0], np.cumsum(earlier > 0)])
    share = np.where(place > 0, REPEATS * (again[:-1] - again[first[doc]] + 0.5) / (place + 2), 0)
    with np.errstate(divide="ignore"):
        own = np.log(share * earlier / np.maximum(place, 1))
    mixed = np.logaddexp(own, np.log1p(-share) + scores * np.log(10)) / np.log(10)
    last = np.where(lengths > 0, REPEATS * (again[first + lengths] - again[first] + 0.5) / (lengths + 2), 0)
    return np.bincount(doc, mixed, len(ends)) + ends + np.log10(1 - last)


def train(docs: DataFrame | Packed) -> tuple[dict, DataFrame]:
    """Fit the model to all ``docs``, or to the marked texts of packed ones; also returns their word counts (see ``count_words``).

    The bit predictors and their mixing weights learn from every word.
    """
    texts = docs if isinstance(docs, Packed) else pack(docs.select("text"))
    words = count_words(texts.learnt())
    table = gather_bits(words)
    shared = _share(table, words)
    return tune(shared, words) | {"table": table, "shared": shared, "texts": texts}, words


def score_texts(docs: DataFrame | Packed, model: dict, learnt: Column | None = None) -> DataFrame:
    """Add ``lm``: each text's ``tokens`` (words and one end), ``bytes``, ``score`` and ``bits_per_byte``.

    ``score`` is the log10 probability of the lower-cased words in their order and
    the end of the text. ``learnt`` tells which texts the model was fitted to: what
    followed what in these is judged by the other texts. Null and empty texts hold
    just the end. ``lm`` replaces a like column. Its ``known`` and ``logs`` serve
    ``unigram_scores``.

    Texts stay together in blocks. Each block asks once for every distinct key, so
    only keys and counts are dealt, not words in their places. Packed texts that the
    model was fitted to count and ask in one pass.
    """
    texts = docs if isinstance(docs, Packed) else pack(docs.drop("lm"), F.lit(False) if learnt is None else learnt)
    same = texts is model["texts"]
    parts = max(1, model["texts"].blocks.count())
    asked = count_followers(texts, parts, counts=same)
    if not same:
        asked = asked.union(count_followers(model["texts"], parts, asks=False))
    answers = asked.groupBy("kind", "part").applyInArrow(_totals, "block bigint, kind bigint, part bigint, n binary")
    shared, place = model["shared"], texts.text
    tuned = {k: model[k] for k in ("weights", "refined")}

    def score(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        known = tuned | {"table": _table(shared)}
        cache = shared.value.setdefault("scored", {})
        ends = _word_scores(known, [b""] * DIALECTS, np.arange(DIALECTS))
        rows = _unpacked(blocks["rows"][0])
        texts, types = rows.column(place), list(_types(rows.column(place)))
        owner, keys = _block((hashes, doc, len(every)) for *_, hashes, doc, _, every in types)
        told = [[], [], []]
        for row in answers.sort_by([("kind", "ascending"), ("part", "ascending")]).select(["kind", "n"]).to_batches():
            for kind, n in zip(row["kind"].to_pylist(), row["n"]):
                told[kind].append(_from_planes(n).astype(np.int64))
        counts = np.concatenate([np.concatenate(n)[places].reshape(-1, len(owner)) for n, (*_, places) in zip(told, _distinct(keys, parts))])
        trust = _trust(told[2][0])
        docs = len(rows)
        seen, logs = np.bincount(owner, counts[0] > 0, docs), np.bincount(owner, np.log10(counts[0] + 1), docs)
        counts = _of_others(counts, keys, owner, rows.column(rows.num_columns - 1).to_numpy(zero_copy_only=False)[owner])
        total, tokens, at = [], np.bincount(owner, minlength=docs), 0
        for words, dialect, _, _, doc, kind, every in types:
            kinds = list(zip(words, dialect.tolist()))
            if len(cache) > CACHED_WORDS:
                cache.clear()
            new = [k for k in kinds if k not in cache]
            cache.update(zip(new, _word_scores(known, [w for w, _ in new], np.array([d for _, d in new], np.int64))))
            part = slice(at, at + len(doc) + len(every))
            word = np.arange(len(doc)) + doc
            spelt = ends[every][owner[part] - owner[at]]
            spelt[word] = np.array([cache[k] for k in kinds])[kind] if kinds else 0
            scores = _followed(spelt, trust, counts[:, part], owner[part])
            lengths = np.bincount(doc, minlength=len(every)) + 1
            total.append(_with_own_words(scores[word], scores[np.cumsum(lengths) - 1] - np.log10(DIALECTS), doc, kind))
            at = part.stop
        total = np.concatenate(total)
        sizes = pc.binary_length(texts.fill_null("")).to_numpy().astype(np.int64)
        lm = pa.StructArray.from_arrays(
            [pa.array(x) for x in (tokens, sizes, total, -total / np.log10(2) / np.maximum(sizes, 1), seen.astype(np.int64), logs)], ["tokens", "bytes", "score", "bits_per_byte", "known", "logs"])
        return pa.table([*rows.columns[:-1], lm], [*names, "lm"])

    names = texts.schema.names
    lm = StructType()
    for name, kind in zip(("tokens", "bytes", "score", "bits_per_byte", "known", "logs"), ("long", "long", "double", "double", "long", "double")):
        lm.add(name, kind)
    schema = StructType([*texts.schema]).add("lm", lm)
    return texts.blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)


def unigram_scores(docs: DataFrame, words: DataFrame) -> DataFrame:
    """Each document's score under plain word counts with one added to each: ``key``, ``n_known``, ``logs``, ``total``, ``distinct``.

    ``docs`` has ``key`` and ``text``; rows with equal keys count once. Rows that
    ``score_texts`` has judged by the same words bring their counts along in ``lm``.
    """
    if "lm" in docs.columns:
        counted = words.groupBy("word").agg(F.sum("n").alias("c")).agg(F.coalesce(F.sum("c"), F.lit(0)).alias("total"), F.count("*").alias("distinct")).first()
        return docs.dropDuplicates(["key"]).select(
            "key", F.col("lm.known").alias("n_known"), F.col("lm.logs").alias("logs"),
            F.lit(counted["total"]).cast("bigint").alias("total"), F.lit(counted["distinct"]).alias("distinct"))

    @F.arrow_udf("array<struct<word: bigint, n: bigint>>")
    def bag(batch: pa.Array) -> pa.Array:
        out = []
        for *_, hashes, doc, _, every in _types(batch):
            edges = np.searchsorted(doc, np.arange(len(every) + 1))
            for a, b in zip(edges[:-1], edges[1:]):
                kinds, times = np.unique(hashes[a:b], return_counts=True)
                out.append([{"word": w, "n": n} for w, n in zip([_END_OF_TEXT, *kinds.view(np.int64)], [1, *times])])
        return pa.array(out, pa.list_(pa.struct([("word", pa.int64()), ("n", pa.int64())])))

    @F.arrow_udf("bigint")
    def hashed(batch: pa.Array) -> pa.Array:
        out = [word_hashes(d, np.zeros(1, np.int64)).view(np.int64)[0] if len(d) else _END_OF_TEXT for d in (np.frombuffer(w or b"", np.uint8) for w in batch.to_pylist())]
        return pa.array(out, pa.int64())

    counts = landed(words.groupBy("word").agg(F.sum("n").alias("c")).select(hashed("word").alias("word"), "c"), "counts")
    total = counts.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("total"), F.count("*").alias("distinct")).first()
    bags = docs.select("key", F.inline(bag("text")))
    sums = bags.join(counts, "word", "left").groupBy("key").agg(
        F.sum(F.when(F.col("word") == 0, F.col("n"))).alias("rows"),
        F.sum(F.when(F.col("c").isNotNull(), F.col("n"))).alias("known"), F.sum(F.col("n") * F.log10(F.coalesce("c", F.lit(0)) + 1)).alias("logs"))
    return sums.select("key", F.coalesce(F.col("known") / F.col("rows"), F.lit(0)).cast("bigint").alias("n_known"), (F.col("logs") / F.col("rows")).alias("logs"),
                       F.lit(total["total"]).cast("bigint").alias("total"), F.lit(total["distinct"]).alias("distinct"))
