"""Runnable jobs over a folder of corpus tables: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import decontaminate, language_model, line_duplicates, mixing, near_duplicates, personal_data, pieces, quality, secrets
from courtside.llm.digests import count_of, span_text
from courtside.llm.scratch import landed
from courtside.sources.tables import read_table


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    docs = read_table(spark, data_dir, "documents")
    mixed = mixing.mix_sources(docs)
    return mixed.select("doc_id", *(F.col("mix")[c].alias(c) for c in ("size", "source_size", "target", "taken")))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts of the openly written ones and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs).select("doc_id", "secrets")
    plain = F.filter("secrets", lambda s: s["depth"] == 0)
    return found.select(
        "doc_id", *(count_of(plain, k).alias(f"n_{k}") for k in secrets.KINDS),
        F.sha2(span_text(plain), 256).alias("base_sha256"), span_text(F.col("secrets")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how many of their words."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_passages(docs, read_table(spark, data_dir, "benchmark"))
    ids = F.array_sort(F.transform(F.col("passages")["item_ids"], lambda i: i.cast("string")))
    return found.select(
        "doc_id", F.col("passages")["n_words"].alias("n_words"), F.col("passages")["n_hit"].alias("n_hit"),
        F.size(ids).cast("bigint").alias("n_items"), F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (F.col("passages")["n_hit"] > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near-duplicates and whether it stands for the group."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learnt from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels")
    model = quality.train(docs, labels.where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0))
    return (
        docs.select("doc_id", (F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0).alias("held_out"),
                    quality.quality_score("text", model).alias("score"))
        .withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
    )


def line_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All lines that match a line of an earlier document or place, with that document."""
    found = line_duplicates.repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "line_no", "first_doc_id")


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of the spans found by rule and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.train(docs)).select("doc_id", "personal")
    ruled = F.filter("personal", lambda s: s["ruled"])
    return found.select(
        "doc_id", *(count_of(ruled, k).alias(f"n_{k}") for k in personal_data.KINDS),
        F.sha2(span_text(ruled), 256).alias("base_sha256"), span_text(F.col("personal")).alias("spans"),
    )


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability under a model of six sevenths of the corpus, beside plain word counts."""
    remainder = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", (remainder == 2).alias("held_out"), F.struct("doc_id", F.xxhash64(F.coalesce("text", F.lit("")))).alias("key"))
    texts = language_model.pack(docs, ~F.col("held_out"))
    model, words = language_model.train(texts)
    scored = landed(language_model.score_texts(texts, model).select("doc_id", "held_out", "key", "lm"), "scored")
    base = language_model.unigram_scores(scored, words).withColumnRenamed("key", "base_key")
    return scored.join(base, F.col("key").eqNullSafe(F.col("base_key"))).select(
        "doc_id", "held_out", F.col("lm.tokens").alias("n_tokens"), "n_known", F.col("total").alias("train_tokens"),
        (F.col("logs") - F.col("lm.tokens") * F.log10(F.col("total") + F.col("distinct") + 1)).alias("base_score"),
        F.col("lm.score").alias("score"), F.col("lm.bits_per_byte").alias("bits_per_byte"))


def piece_ids(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Every document as ids of a sentence-piece model and back: counts and digests of the ids and the decoded text.

    The model file is ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names, unless given.
    """
    model = pieces.read_model(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = read_table(spark, data_dir, "documents").select("doc_id", pieces.encode("text", model).alias("ids"))
    return ids.select("doc_id", "ids", pieces.decode("ids", model).alias("decoded")).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
