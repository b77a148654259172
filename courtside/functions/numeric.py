"""Exact ratios and the two rounding rules used across the library.

Every ratio is computed as one exact decimal division of integer or decimal
sums, so the rounded result cannot depend on partition order or on binary
floating-point ties. Two rounding rules exist:

* ``half_even``: ties go to the even digit (used for ratios and percentages);
* ``half_away``: ties go away from zero (used for per-game figures and
  cumulative win rates).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, IntegerType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_div(num: Column | str, den: Column | str, num_scale: int = 1, den_scale: int = 1) -> Column:
    """num / den as an exact decimal; NULL on a zero or NULL divisor.

    Inputs are held as decimal(20, scale); the quotient keeps 18 - den_scale +
    num_scale fractional digits, far more than any tie test at 3 places needs.
    """
    n = _col(num).cast(DecimalType(20, num_scale))
    d = _col(den).cast(DecimalType(20, den_scale))
    return F.try_divide(n, d)


def half_even(c: Column | str, places: int, precision: int = 5) -> Column:
    """Round a decimal column half to even and type it as decimal(precision, places)."""
    return F.bround(_col(c), places).cast(DecimalType(precision, places))


def half_away(c: Column | str, places: int, precision: int = 5) -> Column:
    """Round a decimal column half away from zero and type it as decimal(precision, places)."""
    return F.round(_col(c), places).cast(DecimalType(precision, places))


def ratio_even(num: Column | str, den: Column | str, places: int = 3, precision: int = 5) -> Column:
    """num / den rounded half to even; NULL when the divisor is zero or NULL."""
    return half_even(exact_div(num, den), places, precision)


def ratio_away(num: Column | str, den: Column | str, places: int = 3, precision: int = 5) -> Column:
    """num / den rounded half away from zero; NULL when the divisor is zero or NULL."""
    return half_away(exact_div(num, den), places, precision)


def pct_even(c: Column | str, places: int = 1) -> Column:
    """A decimal ratio times 100, rounded half to even, as a double."""
    return F.bround(_col(c) * F.lit(100), places).cast(DoubleType())


def int_even(c: Column | str) -> Column:
    """Round an exact decimal half to even to an integer."""
    return F.bround(_col(c), 0).cast(IntegerType())


def mean_double(c: Column | str) -> Column:
    """Aggregate: mean of an integer column as an exactly summed double."""
    col = _col(c)
    return (F.sum(col.cast("long")).cast(DoubleType()) / F.count(col)).cast(DoubleType())
