"""Joins whose plan depends on a measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOOKUP_ROWS = 100_000


def lookup(df: DataFrame, rows: int = LOOKUP_ROWS) -> DataFrame:
    """``df`` for the small side of a join: computed now and broadcast where it has at most ``rows`` rows, else as it is.

    It never brings more than ``rows`` + 1 rows to the driver. For aggregates whose size
    follows leagues and seasons while the other side follows players or games.
    """
    head = df.limit(rows + 1).toArrow()
    return F.broadcast(df.sparkSession.createDataFrame(head, df.schema)) if head.num_rows <= rows else df
