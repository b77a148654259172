"""Analytics build, weekly run restarts and the quality gate on the smallest tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from courtside.operators import quality as q
from courtside.plans import builds, ingest
from courtside.sources.store import job_store
from tests.conftest import data_root


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_build_all_rerun_gives_same_tables(spark):
    d = os.path.join(data_root(), "sf0.001")
    store = job_store(spark, "test_build_rerun", d)
    first = _rows(builds.build_analytics(spark, d, store))
    tables = {n: _rows(store.read(n)) for n in builds.ANALYTICS_TABLES}
    second = _rows(builds.build_analytics(spark, d, store))
    assert first == second
    assert all(_rows(store.read(n)) == tables[n] for n in builds.ANALYTICS_TABLES)


def test_weekly_refresh_resumes_after_a_stop(spark):
    d = os.path.join(data_root(), "sf0.001")
    whole = _rows(builds.weekly_refresh(spark, d, run_time=dt.datetime(2025, 4, 2)))
    # A run stopped after its first two loads: their tables and markers exist, nothing else.
    t = dt.datetime(2025, 4, 3)
    store = job_store(spark, f"weekly_refresh/{t.strftime('%Y%m%dT%H%M%S')}", d)
    for step in ["ingest_standings", "ingest_playoff_games"]:
        getattr(ingest, step)(spark, d, store=store)
        store.mark_done(step)
    resumed = _rows(builds.weekly_refresh(spark, d, run_time=t))
    assert resumed == whole


def test_enforced_gate_fails_exactly_when_checks_fail(spark):
    d = os.path.join(data_root(), "sf0.001")
    t = dt.datetime(2025, 4, 4)
    report = builds.weekly_refresh(spark, d, run_time=t)
    failed = sum(r["checks_failed"] for r in report.collect())
    if failed:
        with pytest.raises(q.QualityGateError):
            builds.weekly_refresh(spark, d, run_time=t, enforce=True)
    else:
        builds.weekly_refresh(spark, d, run_time=t, enforce=True)
