"""Stretches of a text in which the same words return at a fixed distance three times or more.

Repeats are caught the way an online reader catches squares. Whenever a block
of a power of two of words is complete, a catcher holds its hash; with every
word appended after it, the hash of the text's last words of that number is
compared with the catchers whose distance fits. A hit is a new square; it is
followed word by word in both directions and merges with its neighbours into
one run. A run of period q holds a complete block of the greatest power of two
up to q together with its next copy, so none escapes. The comparisons of one
block size don't depend on each other and are made for all words of many texts
at once; each takes a few nanoseconds, and memory grows with the words, not with
their pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from courtside.llm.words import SPACE, mix, slices, word_starts

MIN_WORDS = 24
MIN_COPIES = 3
SMALLEST_BLOCK = 8

_RUN = StructType().add("start", LongType()).add("length", LongType()).add("period", LongType())
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _equal_words(left: np.ndarray, right: np.ndarray) -> int:
    """How many words two stretches share from their starts on."""
    done, step = 0, 64
    shorter = min(len(left), len(right))
    while done < shorter:
        end = min(done + step, shorter)
        differ = left[done:end] != right[done:end]
        if differ.any():
            return done + int(differ.argmax())
        done, step = end, 2 * step
    return done


def _follow(words: np.ndarray, place: int, period: int) -> tuple[int, int]:
    """Start and end of the stretch around ``place`` in which words ``period`` apart are equal."""
    after = _equal_words(words[place:], words[place + period :])
    before = _equal_words(words[:place][::-1], words[: place + period][::-1])
    return place - before, place + period + after


def _new_squares(last: np.ndarray, size: int, first: int, distances: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods at which a complete block of ``size`` words returns, the first of each series.

    ``last`` holds the hash of ``size`` words from every place on. Periods run from ``first``,
    ``distances`` of them, at most ``size``.
    """
    blocks = last[::size]
    later = np.zeros((len(blocks) + 3) * size, np.uint64)
    later[: len(last)] = last
    later = later[first : first + len(blocks) * size].reshape(len(blocks), size)[:, :distances]
    hits = later == blocks[:, None]
    block, distance = np.nonzero(hits & ~np.vstack([np.zeros_like(hits[:1]), hits[:-1]]))
    return block * size, distance + first


def runs_of(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in ``words``, by start, then period.

    ``longest`` bounds the length of a run. Words are numbers; equal numbers are equal words.
    """
    runs = []
    reach = np.zeros(len(words), np.int64)

    def follow(places: np.ndarray, periods: np.ndarray, size: int) -> None:
        """Turn hits into runs, without those inside a run of a smaller period, which they repeat."""
        nonlocal reach
        found = set()
        ends = places + periods + size
        new = (ends > reach[places]) & (ends <= len(words))
        for place, period in zip(places[new].tolist(), periods[new].tolist()):
            start, end = _follow(words, place, period)
            if end - start >= max(MIN_WORDS, MIN_COPIES * period):
                found.add((start, end - start, period))
        if found:
            runs.extend(found)
            for start, length, _ in found:
                reach[start] = max(reach[start], start + length)
            reach = np.maximum.accumulate(reach)

    last, size = mix(words.astype(np.uint64) + np.uint64(1)), 1
    while size <= longest // MIN_COPIES:
        if size == SMALLEST_BLOCK:
            for period in range(1, size):
                follow(*_new_squares(last, size, period, 1), size)
        if size >= SMALLEST_BLOCK:
            follow(*_new_squares(last, size, size, size), size)
        last = mix(last[:-size] * _FACTOR + last[size:])
        size *= 2
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _numbered(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All letters without the space between words, and for each word a number that equal words share."""
    letters = data[~SPACE[data]]
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters)])
    return letters, words.dictionary_encode().indices.to_numpy()


def _joined(letters: np.ndarray, sizes: np.ndarray, first: np.ndarray, keep: np.ndarray) -> pa.Array:
    """For each text its kept words, joined by one space."""
    kept = sizes[keep]
    ends = np.cumsum(keep)
    ends = np.concatenate([[0], ends])[first]  # kept words before each text
    gap = np.ones(len(kept), np.int64)
    gap[ends[1:][ends[1:] > ends[:-1]] - 1] = 0  # none after a text's last word
    places = np.cumsum(kept + gap)
    out = np.full(places[-1] if len(places) else 0, 32, np.uint8)
    letter = np.ones(len(out), bool)
    letter[places[gap == 1] - 1] = False
    out[letter] = letters[np.repeat(keep, sizes)]
    offsets = np.concatenate([[0], places])[ends]
    return pa.Array.from_buffers(pa.large_string(), len(first) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out)])


@F.arrow_udf(StructType().add("runs", ArrayType(_RUN)).add("collapsed", "string"))
def _read(texts: pa.Array) -> pa.Array:
    runs, collapsed = [], []
    for _, offsets, data in slices(texts):
        starts, first = word_starts(data, offsets)
        sizes = np.add.reduceat((~SPACE[data]).astype(np.int64), starts) if len(starts) else starts
        letters, numbers = _numbered(data, starts, sizes)
        # One word that stands nowhere else closes each text, so no run leaves it.
        counts = np.diff(first)
        text = np.repeat(np.arange(len(counts)), counts)
        words = np.empty(len(numbers) + len(counts), np.int64)
        words[np.arange(len(numbers)) + text] = numbers
        words[first[1:] + np.arange(len(counts))] = len(numbers) + np.arange(len(counts))
        keep = np.ones(len(numbers), bool)
        found = [[] for _ in counts]
        begins = first[:-1] + np.arange(len(counts))
        for start, length, period in runs_of(words, int(counts.max(initial=0))):
            row = int(np.searchsorted(begins, start, "right")) - 1
            found[row].append({"start": start - int(begins[row]), "length": length, "period": period})
            keep[start - row + period : start - row + length] = False
        runs += found
        collapsed.append(_joined(letters, sizes, first, keep))
    joined = pa.concat_arrays(collapsed) if collapsed else pa.array([], pa.large_string())
    return pa.StructArray.from_arrays([pa.array(runs, _RUNS), joined.cast(pa.string())], ["runs", "collapsed"])


def periodic_runs(text: Column | str) -> Column:
    """Each text's runs and the text without their repeats.

    ``runs`` lists start (number of the first word, from 0), length and period
    in words, by start, then period: all stretches of at least ``MIN_WORDS``
    words and ``MIN_COPIES`` periods that no neighbouring word extends, under
    their smallest period. ``collapsed`` has the words outside all runs and the
    first period of each run, joined by one space. A null or wordless text has no
    runs and an empty ``collapsed``.
    """
    return _read(text)
