"""Words of many texts at once: positions and 64-bit hashes from Arrow string buffers.

Words are runs of characters other than space and the ASCII control
characters from tab to carriage return; A-Z count as a-z. All work is on whole
numpy arrays over the UTF-8 bytes, so the cost per character is a few
nanoseconds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_U = np.uint64
SLICE_BYTES = 2 << 20

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = _U(0x9E3779B97F4A7C15)
_BASE_INVERSE = _U(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_LETTERS = mix(np.arange(1, 257, dtype=_U))[LOWER]
_LETTERS[SPACE] = 0
_powers = {}


def _power(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, kept for the next call."""
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, SLICE_BYTES), base, _U)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut an Arrow string array into runs of whole texts of about ``size`` bytes.

    Yields the first row, the byte offsets of the run's texts (one more than
    texts, from 0) and their bytes. Nulls are empty texts.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + n + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        last = min(last, n)
        yield first, offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]]
        first = last


def word_starts(data: np.ndarray, offsets: np.ndarray, space: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions of all words, and each text's first word among them (one more than texts)."""
    inside = ~space[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    return starts, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word, equal for equal lower-cased words."""
    if not len(starts):
        return np.zeros(0, _U)
    sums = np.add.reduceat(_LETTERS[data] * _power(_BASE, len(data)), starts)
    return mix(sums * _power(_BASE_INVERSE, len(data))[starts])


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of all runs of ``size`` words of one text; a shorter text is one run."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    runs = np.zeros(len(hashes) - size + 1, _U)
    for k in range(size):
        runs = runs * _BASE + hashes[k : k + len(runs)]
    return np.unique(mix(runs + _U(size)))
