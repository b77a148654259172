"""Streaming jobs over the stored tables (landed files read as a stream)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.operators import games as g
from courtside.operators import ingest
from courtside.sources.store import job_store
from courtside.sources.tables import Tables, table_paths
from courtside.streaming import loads


def _stream_path(data_dir: str, name: str) -> str:
    """A pattern matching the table's file or folder, as the file stream source needs a pattern or folder."""
    (p,) = table_paths(data_dir, name)
    return p[:-1] + "[" + p[-1] + "]"


def stream_game_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """raw_games kept upserted from game-log landings read as a stream; resumes from its checkpoint."""
    t = Tables(spark, data_dir)
    store = job_store(spark, "stream_game_ingest", data_dir)
    out = loads.game_ingest(spark, _stream_path(data_dir, "payloads"), store, t.raw_games, f"{store.root}/_checkpoint")
    return out.select(*ingest.RAW_GAME_COLUMNS)


def stream_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team form rows kept current from stored games read as a stream; resumes from its checkpoint."""
    store = job_store(spark, "stream_team_form", data_dir)
    out = loads.team_form(spark, _stream_path(data_dir, "raw_games"), store, f"{store.root}/_checkpoint")
    return out.select(*g.TEAM_STATS_COLUMNS[:13])
