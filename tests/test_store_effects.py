"""Jobs that change the store: the bad-id purge and the append-only team snapshot."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from courtside.plans import games, ingest
from courtside.sources.store import job_store
from tests.conftest import data_root

LO, HI = 1610616833, 1610616850


def _bad(col):
    return F.col(col).between(LO, HI)


def test_purge_rewrites_all_four_tables_and_is_idempotent(spark):
    d = os.path.join(data_root(), "sf0.01")
    first = games.purge_invalid_teams(spark, d)
    second = games.purge_invalid_teams(spark, d)
    assert sorted(first.collect()) == sorted(second.collect())
    store = job_store(spark, "purge_invalid_teams", d)
    assert store.read("raw_games").filter(_bad("home_team_id") | _bad("away_team_id")).count() == 0
    assert store.read("games").filter(_bad("home_team_id") | _bad("away_team_id")).count() == 0
    assert store.read("team_stats").filter(_bad("team_id")).count() == 0
    assert store.read("teams").filter(_bad("team_id")).count() == 0


def test_team_snapshot_appends_without_deduplication(spark):
    d = os.path.join(data_root(), "sf0.01")
    store = job_store(spark, f"snapshot-test/{uuid.uuid4().hex}", d)
    rows = ingest.ingest_team_snapshot(spark, d, store=store).count()
    ingest.ingest_team_snapshot(spark, d, store=store)
    assert store.read_log("raw_team_stats").count() == 2 * rows
