"""Judge page captures against dated filter lists: a temporal as-of join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column | str) -> Column:
    """The lower-cased host of a URL, without user, port and trailing dot; null if it has none."""
    host = F.regexp_extract(F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit("")), r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    return F.nullif(F.regexp_replace(F.lower(host), r"\.$", ""), F.lit(""))


def validity(entries: DataFrame) -> DataFrame:
    """Turn dated list entries into intervals: ``domain``, ``action``, ``valid_from``, ``valid_to``.

    ``entries`` has ``domain``, ``listed_at`` and ``action`` (``block``, ``allow``, or
    ``remove``, which ends an earlier entry). An entry holds until the next one of
    its domain; the last stays open (null ``valid_to``). Of several entries at one
    moment the greatest action by name wins, and repeated rows count once. Rows
    without domain, time or action are ignored.
    """
    known = (
        entries.select(F.lower("domain").alias("domain"), F.col("listed_at").alias("valid_from"), "action")
        .dropna().groupBy("domain", "valid_from").agg(F.max("action").alias("action"))
    )
    following = F.lead("valid_from").over(Window.partitionBy("domain").orderBy("valid_from"))
    return known.withColumn("valid_to", following).where("action != 'remove'")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Each capture's verdict under the entries in force when it was fetched.

    ``captures`` has ``page_id``, ``url`` and ``fetched_at``. An entry covers its
    domain and all subdomains; the most specific one in force decides. Returns
    ``page_id``, ``host``, ``fetched_at``, ``matched_domain``, ``listed_at`` and
    ``blocked``; without an entry in force, a host or a fetch time, a capture is
    not blocked. Repeated rows stay repeated.

    Captures are first reduced to distinct host and day groups, so a host that
    holds much of the crawl is looked up once a fetch time, not once a page; the
    verdict then returns to the pages through a join that Spark may split.
    """
    pages = captures.select("page_id", host_of("url").alias("host"), "fetched_at")
    asked = pages.dropna(subset=["host", "fetched_at"]).select("host", "fetched_at").distinct()
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.struct(
        (F.size(labels) - k + 1).alias("labels"), F.array_join(F.slice(labels, k, F.size(labels) - k + 1), ".").alias("domain")))
    spans = validity(entries).withColumnRenamed("domain", "matched_domain")
    found = (
        asked.select("host", "fetched_at", F.inline(suffixes))
        .join(spans, (F.col("domain") == F.col("matched_domain")) & (F.col("valid_from") <= F.col("fetched_at"))
              & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))))
        .groupBy("host", "fetched_at").agg(F.max_by(F.struct("matched_domain", "valid_from", "action"), "labels").alias("entry"))
    )
    return pages.join(found, ["host", "fetched_at"], "left").select(
        "page_id", "host", "fetched_at", F.col("entry.matched_domain").alias("matched_domain"), F.col("entry.valid_from").alias("listed_at"),
        F.coalesce(F.col("entry.action") == "block", F.lit(False)).alias("blocked"))
