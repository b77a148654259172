"""Cell helpers: non-finite values become NULL everywhere, including nested values."""

from __future__ import annotations

import math

from courtside.functions.cells import sanitize_nonfinite


def test_sanitize_nonfinite_nested(spark):
    nan, inf = float("nan"), float("inf")
    df = spark.createDataFrame(
        [(1, nan, [1.0, inf, None], {"a": -inf, "b": 2.0}, (nan, "x")), (2, 3.5, None, None, None)],
        "id int, d double, arr array<double>, m map<string,double>, s struct<v: double, t: string>",
    )
    rows = {r["id"]: r for r in sanitize_nonfinite(df).collect()}
    r = rows[1]
    assert r["d"] is None and r["arr"] == [1.0, None, None] and r["m"] == {"a": None, "b": 2.0}
    assert r["s"]["v"] is None and r["s"]["t"] == "x"
    assert rows[2]["d"] == 3.5 and rows[2]["arr"] is None and rows[2]["s"] is None
    assert not any(isinstance(v, float) and math.isnan(v) for v in r["arr"] if v is not None)
