"""Turn raw documents into a training mix: five stages, each over all that the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.decontaminate import find_passages
from courtside.llm.line_duplicates import without_repeated_lines
from courtside.llm.mixing import mix_sources
from courtside.llm.near_duplicates import near_duplicates
from courtside.llm.quality import quality_score, train
from courtside.llm.scratch import landed
from courtside.sources.tables import read_table

REJECT_BELOW = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier fitted to ``labels`` scores below ``REJECT_BELOW``."""
    model = train(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality_score("text", model) >= REJECT_BELOW)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that match a line of an earlier document; documents left without words go."""
    return without_repeated_lines(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, and all without id."""
    copies = near_duplicates(docs.select("doc_id", "text")).where("not kept").select("doc_id").distinct()
    named = docs.where("doc_id is not null").join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])
    return named.select(*docs.columns).union(docs.where("doc_id is null"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = find_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(F.col("passages.n_hit") == 0).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its target; ``copy`` counts repeats from 1."""
    mixed = mix_sources(docs).where("mix.copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("mix.copies")))).drop("mix")


STAGES = [
    ("quality", keep_good),
    ("lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_passages),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = landed(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
