"""Score document quality: attention-based multiple-instance learning over passages."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.words import slices, word_hashes, word_starts

PASSAGE_WORDS = 64
TRAINING_DOCS = 6000
HIDDEN, GATE = 16, 8

# Byte classes: each ASCII mark its own, then lower case, capitals, digits, white space, all else.
_MARKS = [b for b in range(33, 127) if not chr(b).isalnum()]
_CLASS = np.full(256, len(_MARKS) + 4, np.int64)
_CLASS[_MARKS] = np.arange(len(_MARKS))
for _k, _letters in enumerate((range(97, 123), range(65, 91), range(48, 58), (9, 10, 11, 12, 13, 32))):
    _CLASS[list(_letters)] = len(_MARKS) + _k
_CLASSES = len(_MARKS) + 5
FEATURES = _CLASSES + 3


def passages(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Features of all passages of some texts, and each text's number of passages.

    A passage is 64 words. Its features are the shares of the byte classes, the
    share of words that are new in the document, the mean word length and the
    number of words. A text without words is one passage of zeros.
    """
    for _, offsets, data in slices(texts):
        starts, first = word_starts(data, offsets)
        words = np.diff(first)
        bags = np.maximum(1, -(-words // PASSAGE_WORDS))
        out = np.zeros((bags.sum(), FEATURES), np.float32)
        if len(starts):
            doc = np.repeat(np.arange(len(words)), words)
            bag = (np.cumsum(bags) - bags)[doc] + (np.arange(len(starts)) - first[doc]) // PASSAGE_WORDS
            ends = np.append(starts[1:], len(data))
            ends[first[1:][words > 0] - 1] = offsets[1:][words > 0]
            spread = np.repeat(bag, ends - starts)
            counts = np.bincount(spread * _CLASSES + _CLASS[data[starts[0] :][_covered(starts, ends)]], minlength=len(out) * _CLASSES)
            n = np.bincount(bag, minlength=len(out))
            new = np.zeros(len(starts), bool)
            new[np.unique(word_hashes(data, starts) + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), return_index=True)[1]] = True
            size = np.bincount(bag, ends - starts, len(out))
            out[:, :_CLASSES] = np.sqrt(counts.reshape(len(out), -1) / np.maximum(size, 1)[:, None])
            out[:, -3] = np.bincount(bag, new, len(out)) / np.maximum(n, 1)
            out[:, -2] = size / np.maximum(n, 1) / 10
            out[:, -1] = n / PASSAGE_WORDS
        yield out, bags


def _covered(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Offsets, from the first word on, of all bytes between each word's start and end."""
    lengths = ends - starts
    return np.arange(lengths.sum()) + np.repeat(starts - starts[0] - (np.cumsum(lengths) - lengths), lengths)


def _forward(m: dict, x: np.ndarray, bags: np.ndarray) -> dict:
    """Encode passages, weigh them by gated attention within each document, and score the sum."""
    edges = np.cumsum(bags) - bags
    x = (x - m["mean"]) / m["scale"]
    h = np.tanh(x @ m["encode"] + m["encode_bias"])
    t, g = np.tanh(h @ m["content"]), 1 / (1 + np.exp(-(h @ m["gate"])))
    e = (t * g) @ m["attend"]
    e = np.exp(e - np.repeat(np.maximum.reduceat(e, edges), bags))
    a = e / np.repeat(np.add.reduceat(e, edges), bags)
    z = np.add.reduceat(a[:, None] * h, edges)
    return {"x": x, "h": h, "t": t, "g": g, "a": a, "z": z, "edges": edges, "p": 1 / (1 + np.exp(-(z @ m["out"] + m["out_bias"])))}


def _gradient(m: dict, f: dict, bags: np.ndarray, y: np.ndarray) -> dict:
    d = (f["p"] - y) / len(y)
    dz = np.repeat(d[:, None] * m["out"], bags, axis=0)
    da = (dz * f["h"]).sum(1)
    de = f["a"] * (da - np.repeat(np.add.reduceat(f["a"] * da, f["edges"]), bags))
    dt = de[:, None] * m["attend"] * f["g"] * (1 - f["t"] ** 2)
    dg = de[:, None] * m["attend"] * f["t"] * f["g"] * (1 - f["g"])
    dh = (f["a"][:, None] * dz + dt @ m["content"].T + dg @ m["gate"].T) * (1 - f["h"] ** 2)
    return {
        "encode": f["x"].T @ dh, "encode_bias": dh.sum(0), "content": f["h"].T @ dt, "gate": f["h"].T @ dg,
        "attend": (f["t"] * f["g"]).T @ de, "out": f["z"].T @ d, "out_bias": d.sum(),
    }


def fit(bags: list[np.ndarray], labels: np.ndarray, epochs: int = 40, batch: int = 128, seed: int = 0) -> dict:
    """Train on one array of passages per document with Adam; returns the weights by name."""
    rng, everything = np.random.default_rng(seed), np.concatenate(bags)

    def small(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape)

    m = {
        "mean": everything.mean(0), "scale": everything.std(0) + 1e-2, "encode": small(FEATURES, HIDDEN), "encode_bias": np.zeros(HIDDEN),
        "content": small(HIDDEN, GATE), "gate": small(HIDDEN, GATE), "attend": small(GATE), "out": small(HIDDEN), "out_bias": 0.0,
    }
    first, second, step = {}, {}, 0
    for _ in range(epochs):
        order = rng.permutation(len(bags))
        for k in range(0, len(order), batch):
            picked, step = order[k : k + batch], step + 1
            sizes = np.array([len(bags[i]) for i in picked])
            f = _forward(m, np.concatenate([bags[i] for i in picked]), sizes)
            for name, g in _gradient(m, f, sizes, labels[picked]).items():
                g = g + 1e-4 * m[name]
                first[name] = 0.9 * first.get(name, 0) + 0.1 * g
                second[name] = 0.999 * second.get(name, 0) + 0.001 * g**2
                m[name] = m[name] - 0.01 * first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.999**step)) + 1e-8)
    return m


def train(docs: DataFrame, labels: DataFrame, max_docs: int = TRAINING_DOCS) -> dict | None:
    """Fit a model to ``labels.quality`` (0 or 1) of the documents of those ids.

    At most ``max_docs`` labelled documents are used, chosen by a hash of their
    id, and only their passage features come to the driver. Rows with a null id
    or label are ignored. Without labelled documents there is no model.
    """
    chosen = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("quality", _features()("text").alias("bag")).collect()
    if not rows:
        return None
    bags = [np.frombuffer(r.bag, np.float32).reshape(-1, FEATURES) for r in rows]
    return fit(bags, np.array([float(r.quality) for r in rows]))


def _features():
    @F.arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        out = []
        for x, bags in passages(texts):
            edges = np.cumsum(bags)
            out += [x[a:b].tobytes() for a, b in zip(edges - bags, edges)]
        return pa.array(out, pa.binary())

    return features


def quality_score(text: Column | str, model: dict | None) -> Column:
    """How likely each text is of good quality, from 0 to 1; without a model, 0.5 for all."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = [_forward(model, x, bags)["p"] for x, bags in passages(texts)]
        return pa.array(np.concatenate(found) if found else np.zeros(0), pa.float64())

    return score(text) if model else F.lit(0.5)
