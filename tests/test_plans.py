"""Physical plans: built-in expressions only, no pair-producing joins on fact tables, pruned scans."""

from __future__ import annotations

import os

import pytest

from courtside.operators import games as g
from courtside.plans import awards, games, ingest, playoffs, shooting
from courtside.sources.tables import Tables
from tests.conftest import data_root

FACT_QUERIES = [
    (shooting, "shooting_zones"), (shooting, "zone_profile"), (shooting, "zone_percentiles"),
    (shooting, "compare_players"), (shooting, "signature_zones"), (games, "team_game_results"),
    (games, "running_record"), (games, "rolling_scoring"), (games, "top_seed_form"),
    (playoffs, "playoff_upsets"), (playoffs, "upset_listing"), (ingest, "pair_games"),
    (ingest, "evolve_schema"), (awards, "league_averages"), (awards, "reconcile_seed_ids"),
]
PY_EVAL = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
PAIRS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", FACT_QUERIES, ids=[n for _, n in FACT_QUERIES])
def test_no_python_evaluation_or_pair_joins(spark, module, name):
    d = os.path.join(data_root(), "sf0.001")
    plan = plan_of(getattr(module, name)(spark, d))
    assert not any(p in plan for p in PY_EVAL), plan
    assert not any(p in plan for p in PAIRS), plan


def test_team_form_has_one_shuffle_and_one_sort(spark):
    d = os.path.join(data_root(), "sf0.001")
    plan = plan_of(g.team_stats(g.clean_games(Tables(spark, d).raw_games)))
    assert plan.count("Exchange hashpartitioning") == 1, plan
    assert plan.count("Sort [") == 1, plan


def test_filters_and_columns_reach_the_scan(spark):
    d = os.path.join(data_root(), "sf0.001")
    plan = plan_of(games.select_game_window(spark, d, season="2023-24", days=None))
    assert "EqualTo(season,2023-24)" in plan
    zones = plan_of(shooting.zones_of(spark, d))
    assert "ReadSchema" in zones and "ingested_at" not in zones
    form = plan_of(games.team_stats_of(spark, d))
    assert "EqualTo(game_status,final)" in form and "raw_data" not in form
