"""Document fingerprints by content-defined chunking."""

from __future__ import annotations

import base64
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from courtside.llm.words import mix, slices

SHORTEST, NORMAL, LONGEST = 16, 64, 512
_U = np.uint64
_GEAR = (mix(np.arange(1, 257, dtype=_U)) >> _U(32)).astype(np.uint32)
_LENGTH_BITS = _U(10)


def _gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash at every byte: it depends on the last 32 bytes alone."""
    h, step = _GEAR[data], 1
    while step < 32:
        shifted = h.copy()
        shifted[step:] += h[:-step] << np.uint32(step)
        h, step = shifted, step * 2
    return h


def _cuts(strict: list[int], loose: list[int], start: int, end: int) -> list[int]:
    """Chunk ends of one text: a strict boundary up to the normal size, then any, then the longest size."""
    out = []
    while end - start > SHORTEST:
        k = bisect_left(strict, start + SHORTEST)
        if k < len(strict) and strict[k] < start + NORMAL:
            cut = strict[k]
        else:
            k = bisect_left(loose, start + NORMAL)
            cut = loose[k] if k < len(loose) and loose[k] < start + LONGEST else start + LONGEST
        if cut >= end:
            break
        out.append(cut)
        start = cut
    out.append(end)
    return out


def _chunks(data: bytes) -> np.ndarray:
    """Sorted digests of all chunks of one text, each with its length in the low bits."""
    if not data:
        return np.zeros(0, _U)
    raw = np.frombuffer(data, np.uint8)
    top = _gear_hashes(raw) >> np.uint32(25)
    loose = np.flatnonzero(top < 4) + 1
    strict = (loose[top[loose - 1] == 0]).tolist()
    ends = np.array(_cuts(strict, loose.tolist(), 0, len(raw)))
    starts = np.concatenate([[0], ends[:-1]])
    place = (np.arange(len(raw)) - np.repeat(starts, ends - starts)).astype(_U)
    digest = mix(np.add.reduceat(mix(raw + (place << _U(8))), starts))
    return np.sort(digest << _LENGTH_BITS | (ends - starts).astype(_U))


@F.arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The set of a text's chunks as text; null and empty texts give an empty one.

    Boundaries follow the content, so an insertion changes the chunks near it and
    leaves the others as they are.
    """
    out = []
    for _, offsets, data in slices(texts):
        raw = data.tobytes()
        out += [base64.b64encode(_chunks(raw[a:b]).tobytes()).decode() for a, b in zip(offsets[:-1], offsets[1:])]
    return pa.array(out, pa.string())


def _weights(codes: np.ndarray, times: np.ndarray) -> np.ndarray:
    return (codes & _U((1 << 10) - 1)).astype(np.int64) * times


def _likeness(a: str | None, b: str | None) -> float:
    if a == b:
        return 1.0
    (x, m), (y, n) = (np.unique(np.frombuffer(base64.b64decode(s or ""), _U), return_counts=True) for s in (a, b))
    total = min(_weights(x, m).sum(), _weights(y, n).sum())
    common, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    return float(_weights(common, np.minimum(m[i], n[j])).sum() / total) if total else 0.0


@F.arrow_udf(DoubleType())
def containment(a: pa.Array, b: pa.Array) -> pa.Array:
    """The share of the shorter text, by length, whose chunks the other also has: 0 to 1.

    Equal fingerprints give 1, also those of two empty texts.
    """
    return pa.array([_likeness(x, y) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())
