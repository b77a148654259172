"""Column helpers for cells of landed stats payloads.

Payload rows are read as ``array<string>``: numbers keep their source text and
the bare ``NaN`` / ``Infinity`` tokens of the stats service arrive as quoted
text, so they are recognised exactly and turned into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# The non-finite number tokens as Spark's JSON reader returns them for a string field.
NON_FINITE_TOKENS = ['"NaN"', '"Infinity"', '"-Infinity"', '"+Infinity"', '"+INF"', '"-INF"', '"INF"']


def clean(c: Column) -> Column:
    """A payload cell with non-finite number tokens replaced by NULL."""
    return F.when(c.isin(NON_FINITE_TOKENS), F.lit(None).cast("string")).otherwise(c)


def as_double(c: Column) -> Column:
    """A numeric cell as a double; missing or non-finite values are NULL."""
    d = clean(c).try_cast("double")
    return F.when(F.isnan(d) | (F.abs(d) == F.lit(float("inf"))), None).otherwise(d)


def as_decimal(c: Column, scale: int = 6) -> Column:
    """Exact decimal of a numeric cell (its source text), NULL for missing or non-finite."""
    return clean(c).try_cast(DecimalType(18 + scale, scale))


def to_round(c: Column) -> Column:
    """A numeric cell with all its digits, so that rounding it later rounds once."""
    return as_decimal(c, 18)


def as_long(c: Column) -> Column:
    """A numeric cell as a long (integral text directly, decimal text truncated)."""
    return F.coalesce(clean(c).try_cast("bigint"), as_decimal(c).cast("bigint"))


def as_int(c: Column) -> Column:
    """A numeric cell as an int (integral text directly, decimal text truncated)."""
    return F.coalesce(clean(c).try_cast("int"), as_decimal(c).cast("int"))


def header_index(headers: Column, name: str) -> Column:
    """0-based position of ``name`` in a header list, NULL when absent."""
    p = F.array_position(headers, F.lit(name))
    return F.when(p > 0, (p - 1).cast("int"))


def cell(row: Column, index: Column | int) -> Column:
    """Cell at a 0-based position; NULL when the position is NULL or out of range."""
    idx = F.lit(index) if isinstance(index, int) else index
    return F.when(idx.isNotNull() & (idx < F.size(row)), F.get(row, idx))


def _finite(c: Column, dtype) -> Column:
    """``c`` with NaN and infinities replaced by NULL, recursing into arrays, maps and structs."""
    from pyspark.sql.types import ArrayType, DoubleType, FloatType, MapType, StructType

    if isinstance(dtype, (DoubleType, FloatType)):
        return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None).cast(dtype)).otherwise(c)
    if isinstance(dtype, ArrayType):
        return F.transform(c, lambda x: _finite(x, dtype.elementType))
    if isinstance(dtype, MapType):
        return F.transform_values(c, lambda _, v: _finite(v, dtype.valueType))
    if isinstance(dtype, StructType):
        return F.when(c.isNull(), F.lit(None).cast(dtype)).otherwise(
            F.struct(*[_finite(c[f.name], f.dataType).alias(f.name) for f in dtype.fields])
        )
    return c


def sanitize_nonfinite(df):
    """Every floating-point value of ``df``, nested ones included, with NaN and +-Inf as NULL."""
    return df.select(*[_finite(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in df.schema.fields])
