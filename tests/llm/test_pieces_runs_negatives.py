"""Piece ids, runs of repeated words and hard negatives against plain Python versions. All rows are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.llm import hard_negatives, periodic_runs, pieces


@pytest.fixture(scope="module")
def model_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


ODD_TEXTS = [
    None, "", " ", "   ", "a", " a", "a ", "a  b   c", "\n\ttabs\x0b\r\n", "marks ▁ and▁▁more", "nul \x00 byte", " no-break",
    "日本語のテキスト", "emoji 👩‍👩‍👧 joined", "é accents é", "<s> </s> <unk> <0x0A>", "x" * 50_000, "word " * 30_000, "word " * 30_000,
]


def test_pieces_equal_the_library_and_come_back(spark, model_path):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=model_path)
    rng = random.Random(5)
    texts = ODD_TEXTS + ["".join(rng.choices("ab é▁\n.1", k=rng.randrange(40))) for _ in range(300)]
    model = pieces.read_model(model_path)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "n int, text string, ids string")
    rows = docs.select("n", pieces.encode("text", model).alias("found")).select("n", "found", pieces.decode("found", model).alias("back")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.n] or "", add_eos=True)
        assert row.found == ids
        assert row.back == library.decode(ids) == (texts[row.n] or "").replace("▁", " ")
    assert docs.limit(0).select(pieces.encode("text", model)).count() == 0


def test_the_table_forgets_without_a_trace(model_path, monkeypatch):
    table = pieces.WordTable(pieces.read_model(model_path))
    texts = ["one two", "three", "", "one four two"]
    ids, sizes = table.encode(texts)
    monkeypatch.setattr(pieces, "TABLE_CHARS", 0)
    again, sizes_again = table.encode(texts)
    assert ids.tolist() == again.tolist() and sizes.tolist() == sizes_again.tolist()


def test_lists_that_no_text_encodes_to_decode_like_the_library(spark, model_path):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=model_path)
    lists = [[200, 201], [0], [1, 5000, 2], [3 + 0xC3], [], [28705, 28705, 5000]]
    frame = spark.createDataFrame([(i, v) for i, v in enumerate([*lists, None])], "n int, ids array<int>")
    found = dict(frame.select("n", pieces.decode("ids", pieces.read_model(model_path))).collect())
    assert [found[i] for i in range(len(lists))] == [library.decode(v) for v in lists] and found[len(lists)] is None


def runs_by_hand(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(1, len(words) // 3 + 1):
        same = [a == b for a, b in zip(words, words[q:])] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            if not equal and start is not None:
                if i - start + q >= max(24, 3 * q):
                    found.setdefault((start, i - start + q), q)
                start = None
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def repetitive_texts(count: int) -> list[str]:
    """Made-up word sequences with repeats inside repeats, cut off and broken at random places."""
    rng = random.Random(11)
    texts = []
    for _ in range(count):
        words = []
        for _ in range(rng.randrange(1, 5)):
            unit = rng.choices("abcd", k=rng.choice([1, 2, 3, 5, 7, 8, 9, 13, 15, 16, 17, 31, 40]))
            if rng.random() < 0.3:
                unit = unit * 4 + ["z"]
            words += (unit * 9)[: rng.randrange(1, 9 * len(unit) + 1)] + rng.choices("abxy", k=rng.randrange(3))
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    return texts


def test_runs_match_brute_force(spark):
    texts = [None, "", " \n", "one", "a " * 24, "a " * 23, "A a " * 12, "é ß " * 20_000, "x" * 100_000, "a " * 24, *repetitive_texts(400)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "n int, text string, runs string").repartition(3)
    rows = docs.select("n", periodic_runs.periodic_runs("text").alias("read")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = (texts[row.n] or "").split()
        if len(words) > 10_000:
            assert [tuple(r) for r in row.read.runs] == [(0, len(words), 2)] and row.read.collapsed == "é ß"
            continue
        runs = runs_by_hand(words)
        assert [tuple(r) for r in row.read.runs] == runs
        repeats = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert row.read.collapsed == " ".join(w for i, w in enumerate(words) if i not in repeats)
    assert docs.limit(0).select(periodic_runs.periodic_runs("text")).count() == 0


SCHEMA = "id bigint, label int, vector array<float>, anchor string, score string"


def made_up_vectors() -> list[tuple]:
    """Close vectors of few labels with many ties, some rows incomplete."""
    rng = np.random.default_rng(3)
    rows = []
    for i in range(600):
        vector = [float(x) for x in np.round(np.abs(rng.normal(0.3, 0.1, 6)), 1)]
        rows.append([i, int(i % 7 % 3), vector])
    rows[3][1], rows[4][2], rows[5][2][2], rows[6][2][0], rows[10][2][1] = None, None, None, float("nan"), float("inf")
    rows[20][2], rows[30][2] = rows[20][2][:3], []
    rows.append([None, 1, [0.5] * 6])
    return [(*r, "clash", "clash") for r in rows]


@pytest.mark.parametrize("blocks", [1024, 7])
def test_hard_negatives_match_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", blocks)
    rows = made_up_vectors()
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = hard_negatives.hard_negatives(frame, F.col("id") % 20 == 0, "id", "label", "vector", positives=3, k=4)
    kept = {r[0]: (r[1], [int(np.floor(256 * np.float32(x).astype(float))) for x in r[2]]) for r in rows
            if None not in r[:3] and None not in r[2] and np.isfinite(r[2]).all()}
    expected = set()
    for anchor, (label, a) in kept.items():
        if anchor % 20 == 0:
            scored = sorted((-sum(x * y for x, y in zip(a, v)), i, other) for i, (other, v) in kept.items() if i != anchor)
            for score, positive, _ in [s for s in scored if s[2] == label][:3]:
                near = [(i, -s) for s, i, other in scored if other != label and 80 * -score <= 100 * -s <= 100 * -score][:4]
                expected |= {(anchor, positive, rank, i, -score, s) for rank, (i, s) in enumerate(near, 1)}
    result = [tuple(r) for r in found.collect()]
    assert set(result) == expected and len(result) == len(expected) > 100


def test_hard_negatives_of_nothing_and_of_repeated_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.hard_negatives(empty, F.lit(True), "id", "label", "vector").count() == 0
    twice = spark.createDataFrame([(i, i % 2, [1.0, i / 10], "", "") for i in (1, 2, 3, 4, 1, 2)], SCHEMA)
    found = hard_negatives.hard_negatives(twice, F.col("id") == 1, "id", "label", "vector", low_percent=1).collect()
    assert {(r.positive_id, r.negative_id) for r in found} == {(3, 2)} and len(found) == 2


def test_scores_are_exact_at_every_size():
    for top in (100, 2**20, 2**29):
        a = np.full((2, 8), top, np.int64)
        a[1, 0] -= 1
        assert hard_negatives.scores(a, a).tolist() == [[sum(int(x) * int(y) for x, y in zip(p, q)) for q in a] for p in a]
