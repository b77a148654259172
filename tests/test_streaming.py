"""Streams over landings split into files: per-batch results, restarts and repeats."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from courtside.operators import games as g
from courtside.operators import ingest
from courtside.sources.store import TableStore
from courtside.sources.tables import Tables
from courtside.streaming import loads
from tests.conftest import data_root


def _split(df, order_col, key, out_dir, start=0):
    """Write each distinct value of ``key`` (in ``order_col`` order) as its own Parquet file."""
    keys = [r[0] for r in df.select(key, order_col).distinct().orderBy(order_col, key).collect()]
    for i, k in enumerate(keys):
        df.filter(F.col(key) == k).coalesce(1).write.parquet(os.path.join(out_dir, f"part-{start + i:05d}"))
    return len(keys)


def test_game_ingest_per_landing_restart_and_repeat(spark):
    d = os.path.join(data_root(), "sf0.01")
    t = Tables(spark, d)
    work = tempfile.mkdtemp(prefix="stream-test-")
    src = os.path.join(work, "landings")
    logs = t.payloads.filter(F.col("endpoint") == "leaguegamelog").withColumn("_k", F.xxhash64("payload", "fetched_at"))
    first_half = logs.filter(F.col("fetched_at") < "2025-03-25")
    n = _split(first_half, "fetched_at", "_k", src)
    store = TableStore(spark, os.path.join(work, "store"))
    ck = os.path.join(work, "ck")

    def run():
        return loads.game_ingest(spark, os.path.join(src, "*"), store, t.raw_games, ck, files_per_batch=1)

    run()
    assert store.current_version("raw_games") is not None
    # A restart with more landings resumes where it stopped; a repeated landing changes nothing.
    rest = logs.filter(F.col("fetched_at") >= "2025-03-25")
    _split(rest, "fetched_at", "_k", src, start=n)
    _split(rest.limit(1), "fetched_at", "_k", src, start=900)
    out = run().select(*ingest.RAW_GAME_COLUMNS)
    want = ingest.ingest_game_log(t.raw_games, t.payloads).select(*ingest.RAW_GAME_COLUMNS)
    assert out.exceptAll(want).count() == 0 and want.exceptAll(out).count() == 0


def test_team_form_with_late_games(spark):
    d = os.path.join(data_root(), "sf0.01")
    raw = Tables(spark, d).raw_games
    work = tempfile.mkdtemp(prefix="stream-test-")
    src = os.path.join(work, "games")
    # Three arrivals by load time; games loaded long after they were played arrive last.
    bucket = F.when(F.datediff(F.to_date("ingested_at"), F.col("game_date")) > 20, 2).otherwise(
        F.when(F.col("game_date") < "2023-01-01", 0).otherwise(1))
    staged = raw.withColumn("_b", bucket)
    for b in range(3):
        staged.filter(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(os.path.join(src, f"part-{b}"))
    staged.filter(F.col("_b") == 1).limit(50).drop("_b").coalesce(1).write.parquet(os.path.join(src, "part-3"))
    store = TableStore(spark, os.path.join(work, "store"))
    out = loads.team_form(spark, os.path.join(src, "*"), store, os.path.join(work, "ck"), files_per_batch=1)
    cols = g.TEAM_STATS_COLUMNS[:13]
    want = g.team_stats(g.clean_games(raw)).select(*cols)
    got = out.select(*cols)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_an_older_landing_that_arrives_late_changes_no_result(spark):
    t = Tables(spark, os.path.join(data_root(), "sf0.01"))
    work = tempfile.mkdtemp(prefix="stream-test-")
    src = os.path.join(work, "landings")
    logs = t.payloads.filter(F.col("endpoint") == "leaguegamelog").withColumn("_k", F.xxhash64("payload", "fetched_at"))
    store = TableStore(spark, os.path.join(work, "store"))
    for n, part in enumerate(["fetched_at >= '2025-02-01'", "fetched_at < '2025-02-01'"]):
        logs.filter(part).drop("_k").coalesce(1).write.parquet(os.path.join(src, f"part-{n}"))
        out = loads.game_ingest(spark, os.path.join(src, "*"), store, t.raw_games, os.path.join(work, "ck"), files_per_batch=1)
    out = out.select(*ingest.RAW_GAME_COLUMNS)
    want = ingest.ingest_game_log(t.raw_games, t.payloads).select(*ingest.RAW_GAME_COLUMNS)
    assert out.exceptAll(want).count() == 0 and want.exceptAll(out).count() == 0
