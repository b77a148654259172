"""Exact rounding written as portable SQL expressions, for reference queries.

Reference queries run in another engine (DuckDB) whose decimal division goes
through binary floating point. These helpers spell out a / b rounded to
``places`` with 128-bit integer arithmetic instead, so a tie such as 1/80 at 3
places rounds the same way in both engines.
"""

from __future__ import annotations


def _parts(a: str, b: str, places: int) -> tuple[str, str, str, str]:
    m = 10 ** places
    num = f"(abs(({a})::HUGEINT) * {m})"
    den = f"(abs(({b})::HUGEINT))"
    q = f"({num} // {den})"
    r = f"({num} % {den})"
    return num, den, q, r


def _finish(a: str, b: str, body: str, places: int, precision: int) -> str:
    m = 10 ** places
    sign = f"(CASE WHEN sign(({a})::HUGEINT) * sign(({b})::HUGEINT) < 0 THEN -1 ELSE 1 END)"
    return (
        f"(CASE WHEN ({b}) IS NULL OR ({a}) IS NULL OR ({b}) = 0 THEN NULL "
        f"ELSE CAST(CAST({sign} * {body} AS DECIMAL(38,0)) / {m} AS DECIMAL({precision},{places})) END)"
    )


def div_even(a: str, b: str, places: int = 3, precision: int = 5) -> str:
    """SQL for integer a / b rounded half to even."""
    _, den, q, r = _parts(a, b, places)
    body = f"({q} + CASE WHEN 2 * {r} > {den} OR (2 * {r} = {den} AND {q} % 2 = 1) THEN 1 ELSE 0 END)"
    return _finish(a, b, body, places, precision)


def div_away(a: str, b: str, places: int = 3, precision: int = 5) -> str:
    """SQL for integer a / b rounded half away from zero."""
    _, den, q, r = _parts(a, b, places)
    body = f"({q} + CASE WHEN 2 * {r} >= {den} THEN 1 ELSE 0 END)"
    return _finish(a, b, body, places, precision)
