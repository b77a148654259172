"""Typed scans of the stored tables.

Each table lives as Parquet at ``<data_dir>/<name>.parquet``. Reads pass the
declared schema, so a scan needs no schema inference and column pruning and
filter pushdown reach the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "teams": (
        "team_id bigint, league_id string, team_name string, team_abbr string, city string, "
        "conference string, division string, is_active boolean"
    ),
    "raw_games": (
        "game_id string, league_id string, game_date date, season string, home_team_id bigint, "
        "away_team_id bigint, home_team_score int, away_team_score int, game_status string, "
        "raw_data string, ingested_at timestamp_ntz"
    ),
    "raw_season_standings": (
        "season string, team_id bigint, league_id string, conference string, conference_rank int, "
        "wins int, losses int, win_pct decimal(5,3), games_back decimal(5,1), raw_data string, "
        "ingested_at timestamp_ntz"
    ),
    "raw_playoff_games": (
        "game_id string, season string, game_date date, team_id bigint, league_id string, "
        "opponent_team_id bigint, matchup string, win_loss string, pts int, raw_data string, "
        "ingested_at timestamp_ntz"
    ),
    "raw_shot_zone_splits": (
        "player_id bigint, player_name string, season string, zone string, fga int, fgm int, "
        "fg_pct decimal(5,3), raw_data string, league_id string, ingested_at timestamp_ntz"
    ),
    "mvp_winners": (
        "season string, league_id string, player_id bigint, player_name string, team_id bigint, "
        "team_abbr string"
    ),
    "payloads": (
        "endpoint string, league_id string, season string, fetched_at timestamp_ntz, params string, "
        "payload string"
    ),
}


# Layered data folders: a view name has its own reading of some tables (for example with the
# seasons that a load has merged) and reads every other table from a base folder.
_LAYERS: dict[str, tuple[str, dict[str, tuple[str, Callable[[], DataFrame]]]]] = {}


def layer(view_dir: str, base_dir: str, tables: dict[str, tuple[str, Callable[[], DataFrame]]]) -> None:
    """Make ``view_dir`` read ``tables`` (name -> path of what differs, reader) by their readers and all others from ``base_dir``."""
    _LAYERS[view_dir.rstrip("/")] = (base_dir, dict(tables))


def table_paths(data_dir: str, name: str) -> list[str]:
    """All paths that a table of a data folder (or of a layered view of one) is read from."""
    d = data_dir.rstrip("/")
    if d in _LAYERS:
        base, tables = _LAYERS[d]
        return [*([tables[name][0]] if name in tables else []), *table_paths(base, name)]
    return [f"{d}/{name}.parquet"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one stored table with its declared schema (schema inference for unknown names)."""
    base, layered = _LAYERS.get(data_dir.rstrip("/"), (data_dir, {}))
    if name in layered:
        return layered[name][1]()
    if base != data_dir:
        return read_table(spark, base, name)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(*table_paths(data_dir, name))


class Tables:
    """Lazy accessor for the tables of one data folder: ``Tables(spark, d).raw_games``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int = 1) -> DataFrame:
    """Scan a table of a relational store over JDBC (the user supplies the driver on the classpath).

    With ``partition_column`` and bounds the scan is split into ``partitions``
    parallel range queries instead of one.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column).option("lowerBound", lower)
            .option("upperBound", upper).option("numPartitions", partitions)
        )
    return reader.load()
