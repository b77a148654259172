"""Decoding of landed stats-service responses.

A landing is one row of the ``payloads`` table: the endpoint, league, season,
fetch time, request parameters and the JSON text of the response (NULL when
the request failed). Two response shapes exist:

* flat: ``{"resultSets": [{"name", "headers": [...], "rowSet": [[...], ...]}]}``,
  where cells are named by ``headers``;
* grouped (shot locations): ``{"resultSets": {"name", "headers": [...], "rowSet": [...]}}``,
  where rows are positional.

Decoding stays inside Spark: ``from_json`` with a fixed schema, header
positions resolved once per landing, then ``posexplode`` of the rows. Every
decoded row carries its landing order ``(fetched_at, landing_hash)`` and its
position in the row set, so "latest landing" and "last row wins" rules become
ordinary ``max_by`` aggregates instead of sequential loops.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.cells import cell, clean, header_index

FLAT_SCHEMA = (
    "struct<resultSets: array<struct<name: string, headers: array<string>, rowSet: array<array<string>>>>>"
)
GROUPED_SCHEMA = "struct<resultSets: struct<name: string, rowSet: array<array<string>>>>"


def landings(payloads: DataFrame, endpoint: str, season_type: str | None = None) -> DataFrame:
    """Landings of one endpoint (optionally one SeasonType), with a stable landing hash.

    Identical repeated landings share their hash, so they tie in landing order
    and can be collapsed with ``dropDuplicates`` where a rule counts them once.
    """
    df = payloads.filter(F.col("endpoint") == endpoint)
    if season_type is not None:
        df = df.filter(F.get_json_object("params", "$.SeasonType") == season_type)
    return df.withColumn(
        "landing_hash", F.xxhash64("endpoint", "league_id", "season", "params", "payload")
    )


def decode_flat(
    landed: DataFrame,
    fields: Iterable[str],
    result_set: int = 0,
    keep: Iterable[str] = ("endpoint", "league_id", "season", "fetched_at", "params", "landing_hash"),
    as_landed: Iterable[str] = (),
) -> DataFrame:
    """Rows of result set ``result_set`` of flat landings, one column per requested header.

    A missing payload, result set or row set yields no rows; a header absent
    from a landing yields NULL cells; non-finite number tokens become NULL,
    except in the fields named by ``as_landed``.
    Output columns: ``keep`` columns, ``pos`` (0-based row position) and one
    string column per field.
    """
    fields = list(fields)
    keep, raw = list(keep), set(as_landed)
    # Parse once into a column; the header positions and rows are then read from it.
    parsed = landed.select(*keep, F.get(F.from_json("payload", FLAT_SCHEMA)["resultSets"], result_set).alias("_rs"))
    rs = F.col("_rs")
    indexed = parsed.select(
        *keep,
        rs["rowSet"].alias("_rows"),
        *[header_index(rs["headers"], f).alias(f"_i_{i}") for i, f in enumerate(fields)],
    )
    # posexplode_outer keeps Spark from inferring a "rows not empty" filter that would parse the
    # payload a second time; landings without rows come out with a NULL position and are dropped.
    exploded = indexed.select(
        *keep, *[f"_i_{i}" for i in range(len(fields))], F.posexplode_outer("_rows").alias("pos", "_row")
    ).filter(F.col("pos").isNotNull())
    values = {f: cell(F.col("_row"), F.col(f"_i_{i}")) for i, f in enumerate(fields)}
    return exploded.select(
        *keep,
        "pos",
        *[(value if f in raw else clean(value)).alias(f) for f, value in values.items()],
    )


def decode_grouped(
    landed: DataFrame,
    keep: Iterable[str] = ("endpoint", "league_id", "season", "fetched_at", "params", "landing_hash"),
) -> DataFrame:
    """Positional rows of grouped landings: ``keep`` columns, ``pos`` and ``row`` (array<string>)."""
    keep = list(keep)
    rows = F.from_json("payload", GROUPED_SCHEMA)["resultSets"]["rowSet"]
    out = landed.select(*keep, F.posexplode_outer(rows).alias("pos", "row"))
    return out.filter(F.col("pos").isNotNull())


def row_count(payload: Column, grouped: Column) -> Column:
    """Number of data rows in a response (0 for a NULL or empty response).

    ``grouped`` tells which shape the landing has, so each payload is parsed once.
    """
    flat = F.size(F.get(F.from_json(payload, FLAT_SCHEMA)["resultSets"], 0)["rowSet"])
    group = F.size(F.from_json(payload, GROUPED_SCHEMA)["resultSets"]["rowSet"])
    n = F.when(grouped, group).otherwise(flat)
    return F.when(payload.isNull(), F.lit(0)).otherwise(F.greatest(F.coalesce(n, F.lit(0)), F.lit(0)))
