"""Find personal data: fixed rules, and a character tagger trained on what they find."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm import tagger

KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE = 64, 32
TRAINING_TEXTS = 4000
TRAINING_WINDOWS = 2000

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SIGN = re.compile(r"[0-9@]")
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("ruled", pa.bool_())]))


def _luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others: every second is doubled, and all digits add up to tens."""
    doubled = "".join(str(2 * int(d)) if k % 2 else d for k, d in enumerate(reversed(digits)))
    return sum(map(int, doubled)) % 10 == 0


def ruled_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans that follow the fixed form of a kind: addresses, card numbers with a valid check digit, phones."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            end = m.end()
            yield "email", start, end
        at = text.find("@", max(at + 1, end))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            yield "ip", m.start(), m.end()
    for m in _CARD.finditer(text):
        digits = re.sub(r"[^0-9]", "", m[0])
        if 14 <= len(digits) <= 19 and _luhn(digits):
            yield "card", m.start(), m.end()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
                yield "phone", m.start(), m.end()


def _windows(text: str) -> list[int]:
    """Starts of the overlapping windows whose reach holds a digit or an at sign.

    Every kind has such a character, so other stretches can hold no span.
    """
    hits = {m.start() // STRIDE for m in _SIGN.finditer(text)}
    return sorted({max(0, (k + d) * STRIDE) for k in hits for d in (-1, 0)})


def _coded(text: str, starts: list[int]) -> np.ndarray:
    out = np.full((len(starts), WINDOW), 32)
    for row, a in zip(out, starts):
        codes = tagger.encode(text[a : a + WINDOW])
        row[: len(codes)] = codes
    return out


def _examples(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Windows of one text with a tag for every character: 0, or a kind's first or later character."""
    starts, tags = _windows(text), np.zeros(len(text) + WINDOW, np.int64)
    for kind, a, b in ruled_spans(text):
        tags[a:b] = 2 * KINDS.index(kind) + 2
        tags[a] -= 1
    return _coded(text, starts), np.array([tags[a : a + WINDOW] for a in starts]).reshape(-1, WINDOW)


def train(docs: DataFrame, max_texts: int = TRAINING_TEXTS, max_windows: int = TRAINING_WINDOWS) -> dict | None:
    """Fit the tagger to ruled spans of at most ``max_texts`` texts, chosen by hash; None if none has a digit."""
    texts = docs.select("text").where(F.col("text").rlike("[0-9@]")).orderBy(F.xxhash64("text")).limit(max_texts)

    @F.arrow_udf("binary")
    def examples(batch: pa.Array) -> pa.Array:
        return pa.array([np.concatenate(_examples(t), axis=1).astype(np.uint8).tobytes() for t in batch.to_pylist()], pa.binary())

    rows = texts.select(examples("text").alias("x")).collect()
    if not rows:
        return None
    data = np.concatenate([np.frombuffer(r.x, np.uint8).reshape(-1, 2 * WINDOW) for r in rows]).astype(np.int64)
    data = data[np.random.default_rng(0).permutation(len(data))[:max_windows]]
    return tagger.fit(data[:, :WINDOW], data[:, WINDOW:], 2 * len(KINDS) + 1)


def _tagged_spans(text: str, starts: list[int], scores: np.ndarray, steps: np.ndarray) -> Iterator[tuple[str, int, int]]:
    """Decode a text's windows together: scores are averaged where windows overlap, then each stretch has one best path."""
    k = 0
    while k < len(starts):
        last = k
        while last + 1 < len(starts) and starts[last + 1] < starts[last] + WINDOW:
            last += 1
        low, high = starts[k], min(starts[last] + WINDOW, len(text))
        total, times = np.zeros((high - low + WINDOW, scores.shape[2])), np.zeros((high - low + WINDOW, 1))
        for j in range(k, last + 1):
            total[starts[j] - low : starts[j] - low + WINDOW] += scores[j]
            times[starts[j] - low : starts[j] - low + WINDOW] += 1
        tags = tagger.best_tags((total / np.maximum(times, 1))[: high - low], steps)
        kind = (tags + 1) // 2
        edges = np.flatnonzero(np.diff(kind, prepend=0, append=0) | np.append(tags % 2, 0))
        for a, b in zip(edges[:-1], edges[1:]):
            if kind[a]:
                yield KINDS[kind[a] - 1], int(low + a), int(low + b)
        k = last + 1


def _plausible(kind: str, part: str) -> bool:
    return "@" in part[1:-1] if kind == "email" else sum(c in "0123456789" for c in part) >= 7


def find_personal_data(docs: DataFrame, model: dict | None) -> DataFrame:
    """Add ``personal``: personal data in ``text`` as an array of kind, start, end and ruled.

    Positions count characters, end exclusive. Ruled spans follow ``ruled_spans``.
    The tagger adds others of like form in like surroundings where no ruled span
    stands; an email needs an at sign inside, the other kinds seven digits. Null
    and empty texts give an empty array; a column already called ``personal`` is
    replaced; without a model only the rules apply.
    """
    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint, ruled: boolean>>")
    def scan(batch: pa.Array) -> pa.Array:
        out = []
        for text in batch.to_pylist():
            text = text or ""
            starts = _windows(text)
            if not starts:
                out.append([])
                continue
            spans = {(k, a, b): True for k, a, b in ruled_spans(text)}
            if model:
                taken = np.zeros(len(text) + 1, bool)
                for _, a, b in spans:
                    taken[a:b] = True
                scores = np.concatenate([tagger.tag_scores(model, _coded(text, starts[k : k + 512])) for k in range(0, len(starts), 512)])
                for kind, a, b in _tagged_spans(text, starts, scores, model["steps"]):
                    if not taken[a:b].any() and _plausible(kind, text[a:b]):
                        spans[kind, a, b] = False
            order = sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))
            out.append([{"kind": k, "start": a, "end": b, "ruled": spans[k, a, b]} for k, a, b in order])
        return pa.array(out, _SPANS)

    return docs.withColumn("personal", scan("text"))
