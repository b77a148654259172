"""Every query with reference SQL returns exactly the rows the SQL returns (sf0.01 and the odd tables)."""

from __future__ import annotations

import importlib
import os

import pytest

from courtside.plans.reference import reference_sql
from tests.compare import diff, duck, rows_of
from tests.conftest import data_root

MODULES = ["shooting", "games", "playoffs", "awards", "ingest", "builds", "models"]


def job(name: str):
    for m in MODULES:
        mod = importlib.import_module(f"courtside.plans.{m}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_matches_reference_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    cols, ref = duck(data_dir, reference_sql()[name])
    df = job(name)(spark, data_dir)
    assert df.columns == cols, (df.columns, cols)
    problem = diff(rows_of(df, cols), ref)
    assert not problem, problem
