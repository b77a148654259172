"""Shared pieces of the runnable jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from courtside.operators import ingest
from courtside.sources.store import job_store
from courtside.sources.tables import read_table, table_paths

# Data stands as of this date; jobs that need a run date or run time default to it so reruns repeat.
AS_OF = dt.date(2025, 4, 1)
RUN_TIME = dt.datetime(2025, 4, 1, 0, 0, 0)


def derived(spark: SparkSession, data_dir: str, name: str, sources: list[str], build: Callable[[], DataFrame]) -> DataFrame:
    """A table that several jobs compute from the same stored tables, written once and built anew when one of these changes."""
    paths = [p for s in sources for p in table_paths(data_dir, s)]
    return job_store(spark, "derived", " ".join(paths)).up_to_date(name, paths, build)


def player_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every player's current line of each league-season, decoded from the landings once."""
    payloads = read_table(spark, data_dir, "payloads")
    return derived(spark, data_dir, "player_lines", ["payloads"], lambda: ingest.current_player_lines(payloads))


def player_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rotation-player averages of each league-season, decoded from the landings once."""
    payloads = read_table(spark, data_dir, "payloads")
    return derived(spark, data_dir, "player_averages", ["payloads"], lambda: ingest.league_averages(payloads))
