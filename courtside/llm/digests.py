"""Compact text forms of span lists, for comparing results across runs and systems."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined in the array's order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    """How many spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")
