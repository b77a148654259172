"""Keyed upsert and seeding rules."""

from __future__ import annotations

from courtside.operators.merge import insert_missing, upsert
from courtside.sources.store import TableStore

SCHEMA = "k int, a string, b string, c int"


def test_upsert_keeps_listed_columns_and_lets_nulls_overwrite(spark):
    stored = spark.createDataFrame([(1, "old-a", "old-b", 1), (2, "x", "y", 2)], SCHEMA)
    batch = spark.createDataFrame([(1, "new-a", None, 10), (3, "n", "m", 3)], SCHEMA)
    got = {r["k"]: (r["a"], r["b"], r["c"]) for r in upsert(stored, batch, ["k"], keep_on_match=["a"]).collect()}
    assert got == {1: ("old-a", None, 10), 2: ("x", "y", 2), 3: ("n", "m", 3)}


def test_upsert_twice_equals_once(spark):
    stored = spark.createDataFrame([(1, "a", "b", 1)], SCHEMA)
    batch = spark.createDataFrame([(1, "z", "z", 9), (2, "q", "q", 2)], SCHEMA)
    once = upsert(stored, batch, ["k"], keep_on_match=["a"])
    twice = upsert(once, batch, ["k"], keep_on_match=["a"])
    assert sorted(once.collect()) == sorted(twice.collect())


def test_batch_columns_missing_from_the_batch_keep_stored_values(spark):
    stored = spark.createDataFrame([(1, "a", "b", 1)], SCHEMA)
    batch = spark.createDataFrame([(1, "z"), (2, "w")], "k int, a string")
    got = {r["k"]: (r["a"], r["b"], r["c"]) for r in upsert(stored, batch, ["k"]).collect()}
    assert got == {1: ("z", "b", 1), 2: ("w", None, None)}


def test_insert_missing_takes_first_row_of_a_key_and_skips_present_keys(spark):
    stored = spark.createDataFrame([(1, "kept", "s", 1)], SCHEMA)
    seed = spark.createDataFrame([(1, "other", "s", 1), (2, "b", "s", 2), (2, "a", "s", 2)], SCHEMA)
    fresh = insert_missing(stored, seed, ["k"])
    assert [(r["k"], r["a"]) for r in fresh.collect()] == [(2, "a")]
    again = insert_missing(stored.unionByName(fresh), seed, ["k"])
    assert again.count() == 0


def test_a_merge_writes_only_the_seasons_it_touches(spark, tmp_path):
    schema = "id int, season string, v string"
    seed = spark.createDataFrame([(1, "2011-12", "a"), (2, "2012-13", "b"), (3, "2013-14", "c")], schema)
    store = TableStore(spark, str(tmp_path))
    # Row 3 keeps its season although the batch names another; row 4 opens a new one.
    batch = spark.createDataFrame([(3, "2014-15", "z"), (4, "2015-16", "n")], schema)
    table = store.merge_seasons("t", batch, ["id"], ["season"], seed=seed)
    assert sorted(map(tuple, table.collect())) == [(1, "2011-12", "a"), (2, "2012-13", "b"), (3, "2013-14", "z"), (4, "2015-16", "n")]
    written = {p.name for p in (tmp_path / "t").glob("v=*/season=*")}
    assert written == {"season=2013-14", "season=2015-16"}
    assert store.merge_seasons("t", batch.limit(0), ["id"], seed=seed).count() == 3


def test_an_upsert_reads_the_stored_rows_once(spark, tmp_path):
    spark.createDataFrame([(1, "a", "b", 1)], SCHEMA).write.parquet(str(tmp_path / "stored"))
    merged = upsert(spark.read.parquet(str(tmp_path / "stored")), spark.createDataFrame([(2, "q", "q", 2)], SCHEMA), ["k"])
    assert merged._jdf.queryExecution().optimizedPlan().collectLeaves().mkString().count("Relation") == 1
