"""Corpus operators against plain Python versions, on small rows made up here, odd ones included."""

from __future__ import annotations

import base64
import gzip
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.llm import decontaminate, fingerprints, language_model, line_duplicates, mixing, near_duplicates, personal_data, quality, secrets, url_lists

SCHEMA = "doc_id bigint, text string, source string, mix string, key string, word string"
STORY = " ".join(f"word{i}" for i in range(60))


def texts() -> list[tuple]:
    """Made-up documents: copies, near copies, a repeated row, nulls, empty and very long texts."""
    return [
        (1, STORY, "a"), (2, STORY.upper(), "a"), (3, STORY.replace("word30", "other"), "b"), (4, None, None), (5, "", "b"),
        (6, " \n\t", "a"), (7, "two words", "b"), (7, "two words", "b"), (8, "x" * 300_000, "c"), (9, "é ß ñ " * 20_000, None),
        (None, STORY, "a"), (10, "first line\n" + STORY + "\nlast", "c"),
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(*r, "clash", "clash", "clash") for r in texts()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def shingle_set(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    size = min(5, len(words))
    return frozenset(tuple(words[k : k + size]) for k in range(len(words) - size + 1)) if words else frozenset()


def test_near_duplicates_match_brute_force(docs, none):
    found = near_duplicates.near_duplicates(docs).collect()
    sets = {(r[0], shingle_set(r[1])) for r in texts()}
    for row in found:
        assert any(row.doc_id == i and row.n_shingles == len(s) for i, s in sets)
    groups = {r.doc_id: r.component_id for r in found if r.doc_id}
    assert groups == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 9, 10: 1}
    assert near_duplicates.near_duplicates(none).count() == 0


def test_repeated_lines_match_brute_force(docs, none):
    found = {(r.doc_id, r.line_no, r.first_doc_id) for r in line_duplicates.repeated_lines(docs).collect()}
    assert found == {(2, 0, 1), (3, 0, 1), (10, 1, 1), (None, 0, 1)}
    left = {r.doc_id: r.text for r in line_duplicates.without_repeated_lines(docs).collect()}
    assert left[10] == "first line\nlast" and left[1] == STORY and 2 not in left and 4 in left and 5 in left
    assert line_duplicates.repeated_lines(none).count() == 0


def test_short_lines_repeat_too(spark):
    rows = [(1, "Licensed under the MIT license.\n\n同じ文がここにもう一度あります。"), (2, "own words\n\nlicensed under the mit license."), (3, "同じ文がここにもう一度あります。\nthe MIT license. licensed under"), (4, "under the license")]
    found = {(r.doc_id, r.line_no, r.first_doc_id) for r in line_duplicates.repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found == {(2, 2, 1), (3, 0, 1), (3, 1, 1)}


def pair_counts(monkeypatch, module) -> list[int]:
    """Collects how many pairs a module tests on whole sets, step by step."""
    counts, write = [], module.landed

    def landed(df, name):
        out = write(df, name)
        if name == "pairs":
            counts.append(out.count())
        return out

    monkeypatch.setattr(module, "landed", landed)
    return counts


def test_texts_too_different_are_not_paired(spark, monkeypatch):
    counts = pair_counts(monkeypatch, near_duplicates)
    made = [(i, " ".join(f"other{i}" if k % 50 == 5 * i else f"word{k}" for k in range(400))) for i in range(10)]  # each two about 66% alike
    found = near_duplicates.near_duplicates(spark.createDataFrame(made, "doc_id bigint, text string")).collect()
    assert all(r.kept for r in found) and sum(counts) <= len(made)


def test_near_copies_of_a_line_meet_one_of_them(spark, monkeypatch):
    counts = pair_counts(monkeypatch, line_duplicates)
    words, frequent = [f"word{k}" for k in range(45)], [f"frequent{k}" for k in range(30)]
    first = [(i, " ".join(words[15 * i : 15 * i + 15] + frequent)) for i in range(3)]  # hold each word before its copies do
    copies = [(10 + i, " ".join([*words, f"own{i}"])) for i in range(12)]
    fillers = [(100 + i, " ".join(frequent)) for i in range(30)]
    found = line_duplicates.repeated_lines(spark.createDataFrame(first + copies + fillers, "doc_id bigint, text string")).collect()
    assert {r.doc_id for r in found} == {*range(11, 22), *range(101, 130)} and sum(counts) <= 2 * len(copies)


def test_mix_meets_targets(spark, none):
    rows = [(i, "w " * (1 + i % 40), s) for s, n in (("a", 900), ("b", 500), (None, 300)) for i in range(n)]
    made = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = mixing.mix_sources(made).select("source", "mix.*").toPandas()
    size = mixed["size"].sum()
    by = mixed.groupby("source", dropna=False).agg({"taken": "sum", "target": "first", "source_size": "first"})
    assert abs(by.target.sum() - 1.5 * size) < 1e-6 * size and (by.target <= 2 * by.source_size).all()
    assert (abs(by.taken - by.target) <= 40).all() and (mixed.taken <= 2 * mixed["size"]).all()
    assert mixing.mix_sources(none).count() == 0


def test_mix_keeps_odd_rows(docs):
    assert mixing.mix_sources(docs).count() == len(texts())


def test_secrets_in_nested_layers(spark):
    # All credentials here are made up for this test.
    plain = "see password = 'abcdefgh12345678' here"
    packed = base64.b64encode(gzip.compress(b"api_key=ZZZZYYYYXXXXWWWW")).decode()
    twice = base64.b64encode(packed.encode()).decode()
    rows = [(1, plain), (2, f"data {twice} end"), (3, None), (4, "token=short"), (5, "q=%70assword%3Dabcdefghijklmnop")]
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found[1] == [("assign", 4, 32, 0)]
    assert found[2] == [("assign", 5, 5 + len(twice), 3)] or found[2][0][:2] == ("assign", 5)
    assert found[3] == [] and found[4] == [] and found[5][-1][3] == 1


def test_secrets_in_layers_that_are_not_clean_text():
    # The credential is made up for this test.
    plain = "password=abcdefgh12345678"
    marked = base64.b64encode(f"\ufeff{plain}\u00a0\f".encode()).decode()
    packed = base64.b64encode(gzip.compress(f"\ufeff{plain}".encode())).decode()
    for text in (marked, packed, "name=Ren%E9&%70assword%3Dabcdefgh12345678"):
        assert [(s["kind"], s["start"], s["end"]) for s in secrets.find_in(text)] == [("assign", 0, len(text))]


def test_secrets_in_wrapped_and_prefixed_base64():
    # The credential is made up for this test.
    plain = b"password=abcdefgh12345678"
    noise = np.random.default_rng(3).bytes(150).hex().upper().encode()
    for data in (gzip.compress(noise + b" " + plain), zlib.compress(noise + b" " + plain), b"." * 40 + plain + b"." * 40):
        for width in (64, 76):
            code = base64.b64encode(data).decode()
            text = "\n".join(code[k : k + width] for k in range(0, len(code), width))
            assert ("assign", 0, len(text)) in [(s["kind"], s["start"], s["end"]) for s in secrets.find_in(text)]
    for before in ("example/cb/", "a/", "ab-", "abc_", "abcd/"):
        for data in (plain, gzip.compress(plain)):
            assert [s["kind"] for s in secrets.find_in(before + base64.b64encode(data).decode())] == ["assign"]
    lines = "\n".join(base64.b64encode(b"%d " % k + plain + b" ok").decode() for k in range(2))
    assert [(s["start"], s["end"]) for s in secrets.find_in(lines)] == [(0, 40), (41, 81)]


def test_secrets_in_large_packed_layers(monkeypatch):
    # The credentials are made up for this test.
    monkeypatch.setattr(secrets, "LAYER_BYTES", 1000)
    for place in (0, 990, 1490, 4000):
        data = b"." * place + b" password=abcdefgh12345678 " + b"." * (5000 - place)
        found = secrets.find_in(base64.b64encode(gzip.compress(data)).decode())
        assert [s["kind"] for s in found] == ["assign", "oversize"]


def test_personal_data_rules_and_tagger(docs, spark):
    # All addresses and numbers here are made up for this test.
    text = "mail a.b@mail.example.com or +1 (555) 010-0199 from 10.20.30.40, card 4111 1111 1111 1111, version 2.0"
    assert [k for k, *_ in personal_data.ruled_spans(text)] == ["email", "ip", "card", "phone"]
    rng = np.random.default_rng(2)
    names = ["".join(chr(97 + c) for c in rng.integers(0, 26, rng.integers(3, 10))) for _ in range(600)]
    many = [(i, f"{'pad ' * (i % 9)}write to {name}{i % 100}@mail{i % 7}.example.com today") for i, name in enumerate(names)]
    made = spark.createDataFrame(many, "doc_id bigint, text string")
    model = personal_data.train(made)
    held = "pad write to someone77@mail3.example.com today"
    starts = personal_data._windows(held)
    scores = personal_data.tagger.tag_scores(model, personal_data._coded(held, starts))
    assert ("email", held.index("someone"), held.index(" today")) in list(personal_data._tagged_spans(held, starts, scores, model["steps"]))
    assert personal_data.find_personal_data(docs, model).count() == len(texts())


def test_passages_match_brute_force(docs, spark):
    items = spark.createDataFrame([(1, " ".join(STORY.split()[5:17])), (2, None), (3, "Two, WORDS"), (4, "!!")], "item_id bigint, text string")
    for block in (1 << 20, 20):
        found = {r.doc_id: r.passages for r in decontaminate.find_passages(docs, items, block_bytes=block).collect()}
        assert (found[1].n_words, found[1].n_hit, found[1].item_ids) == (60, 12, [1])
        span = found[1].spans[0]
        assert STORY[span.start : span.end] == " ".join(STORY.split()[5:17])
        assert found[7].item_ids == [3] and found[4].n_words == 0 and found[9].n_hit == 0


def test_fingerprints_survive_shifts(docs, spark):
    rng = np.random.default_rng(1)
    text = " ".join(map(str, rng.integers(0, 1 << 30, 800)))
    rows = [(text, text), (text, "new start " + text), (text, text[::-1]), ("", None)]
    made = spark.createDataFrame(rows, "a string, b string").select(fingerprints.containment(fingerprints.fingerprint("a"), fingerprints.fingerprint("b")).alias("c"))
    same, shifted, other, empty = (r.c for r in made.collect())
    assert same == 1 and shifted > 0.9 and other < 0.1 and empty == 1
    assert docs.select(fingerprints.fingerprint("text")).count() == len(texts())


def test_quality_on_held_out_documents(docs, spark):
    made = [(i, (STORY if i % 2 else "%$ !! " * 60) + f" {i}") for i in range(400)]
    frame = spark.createDataFrame(made, "doc_id bigint, text string")
    model = quality.train(frame.where("doc_id < 300"), frame.selectExpr("doc_id", "int(doc_id % 2) quality"))
    scores = frame.where("doc_id >= 300").select("doc_id", quality.quality_score("text", model).alias("s")).collect()
    assert all((r.s > 0.5) == bool(r.doc_id % 2) for r in scores)
    assert docs.select(quality.quality_score("text", model).alias("s")).where("s between 0 and 1").count() == len(texts())


def test_language_model_prefers_the_corpus(docs, none):
    model, words = language_model.train(docs.select("doc_id", "text"))
    scored = {r.doc_id: r.lm for r in language_model.score_texts(docs, model).collect()}
    assert scored[4].tokens == 1 and scored[1].tokens == 61 and scored[1].bits_per_byte < 8
    keyed = docs.select("doc_id", F.col("doc_id").alias("key"), "text").where("key is not null")
    assert {r.key: r.n_known for r in language_model.unigram_scores(keyed, words).collect()}[7] == 3
    assert language_model.score_texts(none, model).count() == 0


def test_language_model_is_tuned_to_all_words(spark):
    rng = np.random.default_rng(4)
    rows = [(" ".join("".join(chr(97 + c) for c in rng.integers(0, 26, 4) ** 2 // 26) for _ in range(400)),) for _ in range(100)]
    model, words = language_model.train(spark.createDataFrame(rows, "text string"))
    found = words.toPandas()
    slots, bits, word = language_model._bits([bytes(w) for w in found.word], found.dialect.to_numpy())
    x, gate = language_model._inputs(model["table"], slots, bits)
    off = (bits - language_model._chance((x * model["weights"][gate]).sum(1))) * found.n.to_numpy()[word]
    slope = np.stack([np.bincount(gate, off * c, language_model.GATES) for c in x.T], axis=1)
    held = language_model.HOLD * (model["weights"] - language_model.FIRST_WEIGHT)
    assert np.abs(slope - held).max() < 1e-3 * np.abs(x * found.n.to_numpy()[word][:, None]).sum()


def test_language_model_knows_the_order_of_words(spark):
    # The sentences are made up: each word is followed by the same one in all of them.
    words = STORY.split()
    rows = [(k, " ".join(words[k : k + 20])) for k in range(40)]
    model, _ = language_model.train(spark.createDataFrame(rows, "doc_id bigint, text string"))
    held = [(1, " ".join(words[5:35])), (2, " ".join(words[34:4:-1])), (3, rows[0][1])]
    frame = spark.createDataFrame(held, "doc_id bigint, text string")
    scores = {r.doc_id: r.lm.score for r in language_model.score_texts(frame, model).collect()}
    assert scores[1] > scores[2] + 15
    assert {r.doc_id: r.lm.score for r in language_model.score_texts(frame, model, F.col("doc_id") == 3).collect()}[3] < scores[3]


def test_language_model_deals_keys_by_block(spark):
    # The texts are made up: many hold the same words, so a block has far fewer keys than words.
    words = STORY.split()
    frame = spark.createDataFrame([(k, " ".join(words[k % 30 : k % 30 + 20] * 3)) for k in range(300)], "key bigint, text string")
    learnt = F.col("key") % 7 != 2
    texts = language_model.pack(frame, learnt)
    asked = language_model.count_followers(texts, 1)
    assert asked.count() == 3 * texts.blocks.count()  # single words, sequences and sums, one row each
    model, counts = language_model.train(texts)
    together = language_model.score_texts(texts, model)
    alone = {r.key: r.lm for r in language_model.score_texts(frame, model, learnt).collect()}
    assert all(np.allclose(r.lm, alone[r.key]) for r in together.collect())
    plain = {r.key: r for r in language_model.unigram_scores(frame, counts).collect()}
    for row in language_model.unigram_scores(together, counts).collect():
        assert np.allclose(row, plain[row.key])


def test_contexts_larger_than_a_block_are_trusted():
    terms = np.zeros((language_model.ORDERS, 2, language_model.SIZES))
    terms[:, 0, :4], terms[:, 1, :4] = 99, [10, 20, 30, 40]
    trust = language_model._trust(terms.ravel())
    assert np.allclose(trust[:, :4], [0.1, 0.2, 0.3, 0.4]) and np.allclose(trust[:, 4:], 0.4)


def test_url_lists_as_of_fetch_time(spark):
    entries = [("bad.example", "2024-01-10", "block"), ("bad.example", "2024-03-01", "remove"), ("ok.bad.example", "2024-01-01", "allow"), (None, "2024-01-01", "block")]
    listed = spark.createDataFrame(entries, "domain string, listed_at string, action string").withColumn("listed_at", F.to_timestamp("listed_at"))
    pages = [(1, "http://www.BAD.example:80/x", "2024-01-09"), (2, "http://www.bad.example/x", "2024-01-10"), (3, "//bad.example", "2024-03-01"), (4, "http://ok.bad.example", "2024-02-01"), (5, None, "2024-02-01"), (6, "http://bad.example", None)]
    captures = spark.createDataFrame(pages, "page_id bigint, url string, fetched_at string").withColumn("fetched_at", F.to_timestamp("fetched_at"))
    found = {r.page_id: r.blocked for r in url_lists.judge_captures(captures, listed).collect()}
    assert found == {1: False, 2: True, 3: False, 4: False, 5: False, 6: False}


def test_own_words_may_come_again():
    scores, ends = np.log10([0.01, 0.02, 0.01, 0.02, 0.01]), np.log10([0.1, 0.1, 0.1])
    doc, types = np.array([0, 0, 0, 0, 2]), np.array([3, 5, 3, 5, 3])
    expected = []
    for text in range(3):
        seen, again, p = [], 0, 1.0
        for kind, score in zip(types[doc == text], scores[doc == text]):
            share = language_model.REPEATS * (again + 0.5) / (len(seen) + 2) if seen else 0
            p *= (share * seen.count(kind) / len(seen) if seen else 0) + (1 - share) * 10**score
            again += kind in seen
            seen.append(kind)
        p *= 0.1 * (1 - (language_model.REPEATS * (again + 0.5) / (len(seen) + 2) if seen else 0))
        expected.append(np.log10(p))
    assert np.allclose(language_model._with_own_words(scores, ends, doc, types), expected)


def test_callers_columns_keep_names_and_values(docs):
    own = {"_size": 7, "_source": "x", "_gone": 8, "_key": 9, "_1": 10}
    wide = docs.drop("mix").withColumns({c: F.lit(v) for c, v in own.items()})
    for found in (mixing.mix_sources(wide), line_duplicates.without_repeated_lines(wide)):
        assert found.columns[: len(wide.columns)] == wide.columns
        rows = found.collect()
        assert rows and all(r[c] == v for r in rows for c, v in own.items())
