"""Result comparison helpers: DataFrames against DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["teams", "raw_games", "raw_season_standings", "raw_playoff_games", "raw_shot_zone_splits",
          "mvp_winners", "payloads"]


def duck(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df, columns: list[str]) -> list[tuple]:
    return [tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def canonical(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def diff(spark_rows: list[tuple], ref_rows: list[tuple], limit: int = 5) -> str:
    a, b = canonical(spark_rows), canonical([tuple(norm(x) for x in r) for r in ref_rows])
    if a == b:
        return ""
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"{len(a)} vs {len(b)} rows; spark only: {only_a}; reference only: {only_b}"
