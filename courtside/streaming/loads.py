"""Incremental loads on Structured Streaming.

Both jobs read landed files with the file stream source and apply each
micro-batch in ``foreachBatch`` to tables of a :class:`TableStore`:

* ``game_ingest``: game-log landings upserted into ``raw_games`` by the same
  pairing and upsert rules as the weekly batch load;
* ``team_form``: stored games upserted into ``games``, and the team form rows
  of every team-season touched by the batch recomputed from all its games, so
  a late game rewrites the later rows of its team-season.

Progress lives in the streaming checkpoint (which files were read, which
batches were committed). A batch that ran but whose commit was lost is
replayed by Spark after a restart; a per-batch marker in the store makes that
replay a no-op, and both merges are idempotent besides, so no landing is
skipped or applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import games as g
from courtside.operators import ingest
from courtside.operators.merge import last_per_key, upsert
from courtside.sources.store import TableStore
from courtside.sources.tables import SCHEMAS


def _run(stream: DataFrame, apply, checkpoint: str, files_per_batch: int | None) -> None:
    q = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def _source(spark: SparkSession, path: str, table: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def game_ingest(
    spark: SparkSession,
    source: str,
    store: TableStore,
    seed_raw_games: DataFrame,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Apply game-log landings arriving under ``source`` to the store's ``raw_games``.

    ``landed_games`` remembers each game's first and newest landing, so an older landing that
    arrives late never replaces a newer result, and a repeated one changes nothing.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        marker = f"game_ingest-batch-{batch_id}"
        if store.is_done(marker):
            return
        landed = ingest.landed_games(ingest.game_log_rows(batch))
        if store.exists("landed_games"):
            landed = ingest.combine_landed(store.read("landed_games").unionByName(landed))
        landed = store.write("landed_games", landed)
        store.merge_seasons("raw_games", ingest.game_log_batches(landed), ["game_id"], ingest.RAW_GAMES_KEEP_ON_MATCH, seed=seed_raw_games)
        store.mark_done(marker)

    _run(_source(spark, source, "payloads", files_per_batch), apply, checkpoint, files_per_batch)
    return store.read_seasons("raw_games", seed_raw_games) if store.exists("raw_games") else seed_raw_games


def team_form(
    spark: SparkSession,
    source: str,
    store: TableStore,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep the store's ``team_stats`` current as stored games arrive under ``source``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        marker = f"team_form-batch-{batch_id}"
        if store.is_done(marker):
            return
        latest = last_per_key(batch, ["game_id"], F.struct("ingested_at", "game_status")).select(*batch.columns)
        incoming = g.clean_games(latest).select(*g.GAME_COLUMNS)
        if store.exists("games"):
            games = store.write("games", upsert(store.read("games"), incoming, ["game_id"], g.GAMES_KEEP_ON_MATCH))
        else:
            games = store.write("games", incoming)
        touched = g.team_game_results(incoming).select("team_id", "season").distinct()
        results = g.team_game_results(games).join(touched, ["team_id", "season"], "left_semi")
        fresh = g.end_of_day(g.team_form(results.repartition("team_id", "season")))
        if store.exists("team_stats"):
            kept = store.read("team_stats").join(touched, ["team_id", "season"], "left_anti")
            fresh = kept.unionByName(fresh)
        store.write("team_stats", fresh)
        store.mark_done(marker)

    _run(_source(spark, source, "raw_games", files_per_batch), apply, checkpoint, files_per_batch)
    if not store.exists("team_stats"):
        return g.end_of_day(g.team_form(g.team_game_results(g.clean_games(spark.createDataFrame([], SCHEMAS["raw_games"])))))
    return store.read("team_stats")
