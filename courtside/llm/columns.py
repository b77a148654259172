"""Keep a caller's own columns apart from those that an operator adds while it works."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def set_aside(df: DataFrame, used: tuple[str, ...]) -> tuple[DataFrame, list[Column]]:
    """``df`` with numbered names for all columns but ``used``, and the columns that restore the names.

    Operators name their own columns in words, so none can meet a caller's.
    """
    names = [c if c in used else f"_{i}" for i, c in enumerate(df.columns)]
    return df.toDF(*names), [F.col(name).alias(c) for name, c in zip(names, df.columns)]
