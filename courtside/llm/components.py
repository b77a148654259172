"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.scratch import landed


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: ``node``, ``component``.

    ``links`` has the columns ``a`` and ``b``. Each pass hooks every node's
    larger neighbours, then its smaller ones, onto the smallest it knows, until
    all links point at a component's smallest node. The number of passes grows
    with the logarithm of the longest chain, and no component is ever gathered
    in one place.
    """
    links = landed(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lower = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lower, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        hooked = landed(lower.select("a", F.col("m").alias("b")).union(small).distinct(), "links")
        known, state = state, hooked.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == known:
            return hooked.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
        links = hooked
