"""Load jobs: landed payloads upserted into the stored raw tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import ingest as ops
from courtside.operators import screening
from courtside.operators.merge import insert_missing
from courtside.plans.common import AS_OF, player_averages, player_lines
from courtside.sources.store import TableStore, job_store
from courtside.sources.tables import Tables


def ingest_game_log(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Weekly game load: pair game-log rows per landing and upsert them into raw_games."""
    t = Tables(spark, data_dir)
    store = store or job_store(spark, "ingest_game_log", data_dir)
    merged = store.merge_seasons("raw_games", ops.game_log_batches(ops.landed_games(ops.game_log_rows(t.payloads))), ["game_id"],
                         ops.RAW_GAMES_KEEP_ON_MATCH, seed=t.raw_games)
    return merged.select(*ops.RAW_GAME_COLUMNS)


def pair_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games folded from all landed regular-season game-log rows."""
    return ops.pair_games(Tables(spark, data_dir).payloads)


def ingest_standings(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Standings landings upserted into raw_season_standings (a new version)."""
    t = Tables(spark, data_dir)
    store = store or job_store(spark, "ingest_standings", data_dir)
    merged = store.merge_seasons("raw_season_standings", ops.standings_rows(t.payloads), ["season", "team_id"],
                         seed=t.raw_season_standings)
    return merged.select(*ops.STANDINGS_COLUMNS)


def ingest_playoff_games(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Post-season landings upserted into raw_playoff_games with opponents resolved."""
    t = Tables(spark, data_dir)
    store = store or job_store(spark, "ingest_playoff_games", data_dir)
    merged = store.merge_seasons("raw_playoff_games", ops.playoff_rows(t.payloads, t.teams), ["game_id", "team_id"],
                         ["season", "game_date"], seed=t.raw_playoff_games)
    return merged.select(*ops.PLAYOFF_COLUMNS)


def ingest_shot_zones(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Shot-location landings unpivoted and upserted into raw_shot_zone_splits."""
    t = Tables(spark, data_dir)
    store = store or job_store(spark, "ingest_shot_zones", data_dir)
    merged = store.merge_seasons("raw_shot_zone_splits", ops.shot_zone_rows(t.payloads), ["player_id", "season", "zone"],
                         seed=t.raw_shot_zone_splits)
    return merged.select(*ops.SHOT_COLUMNS)


def ingest_player_season_stats(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Winners' current lines upserted into raw_player_season_stats; league averages upserted too.

    Stored lines of players who are no longer a winner of the season, after a correction, go.
    """
    t = Tables(spark, data_dir)
    store = store or job_store(spark, "ingest_player_season_stats", data_dir)
    cols = ops.PLAYER_SEASON_COLUMNS + ["raw_data", "ingested_at"]
    seeded = ops.winners(t.mvp_winners).select("league_id", "season", "player_id")
    stored = store.read("raw_player_season_stats") if store.exists("raw_player_season_stats") else None
    merged = store.merge("raw_player_season_stats", ops.winner_lines(t.payloads, t.mvp_winners, player_lines(spark, data_dir)).select(*cols), ["player_id", "season"],
                         seed=stored and stored.join(seeded, seeded.columns, "left_semi").select(*cols), columns=cols)
    # League averages are stored for league-seasons that have a seeded winner.
    averages = player_averages(spark, data_dir).join(seeded, ["league_id", "season"], "left_semi")
    merge_averages(store, averages, t.payloads)
    return merged.select(*ops.PLAYER_SEASON_COLUMNS)


def merge_averages(store: TableStore, averages: DataFrame, payloads: DataFrame) -> DataFrame:
    """Replace the stored averages of all league-seasons that the landings cover, also of those that no longer have any."""
    name, key = "raw_league_season_averages", ["league_id", "season"]
    stored = store.read(name) if store.exists(name) else None
    kept = stored and stored.join(ops.player_stat_seasons(payloads), key, "left_anti")
    return store.merge(name, averages, key, seed=kept, columns=averages.columns)


def screen_game_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed game-log rows that must not be loaded, one row per reason."""
    t = Tables(spark, data_dir)
    return screening.rejected(screening.checked_log_rows(t.payloads, t.teams))


def ingest_team_snapshot(spark: SparkSession, data_dir: str, season: str = "2024-25",
                         run_date: dt.date = AS_OF, store: TableStore | None = None) -> DataFrame:
    """Append this run's team snapshot rows to raw_team_stats and return the rows appended."""
    t = Tables(spark, data_dir)
    store = store or job_store(spark, "ingest_team_snapshot", data_dir)
    rows = store.write("team_snapshot", ops.team_snapshot(t.payloads, t.teams, season, run_date))
    store.append("raw_team_stats", rows)
    return rows


def seed_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the team and winner dimensions twice into a fresh store; the second load inserts nothing.

    A seed row is inserted only when its key is absent and it is the first row
    of its key in the batch, so a repeated load is a no-op.
    """
    t = Tables(spark, data_dir)
    run = dt.datetime.now().strftime("%Y%m%dT%H%M%S%f")
    store = job_store(spark, f"seed_dimensions/{run}", data_dir)
    dims = [("teams", t.teams, ["team_id"]), ("mvp_winners", t.mvp_winners, ["league_id", "season"])]
    parts = []
    for name, seed, keys in dims:
        first = store.write(name, insert_missing(seed.limit(0), seed, keys))
        second_rows = insert_missing(first, seed, keys)
        second = store.write(name, first.unionByName(second_rows))
        added = second.join(first.select(*keys), keys, "left_anti")
        parts.append(
            first.agg(F.count("*").alias("rows_first"))
            .crossJoin(added.agg(F.count("*").alias("rows_second")))
            .crossJoin(second.agg(F.count("*").alias("rows_total")))
            .select(F.lit(name).alias("dimension"), "rows_first", "rows_second", "rows_total")
        )
    return parts[0].unionByName(parts[1])


def backfill_report(spark: SparkSession, data_dir: str, seasons: list[str] | None = None) -> DataFrame:
    """Landings and data rows per endpoint and requested season, with a load status."""
    return ops.backfill_report(Tables(spark, data_dir).payloads, seasons)


def evolve_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player-stat rows of all landings as one table across header changes."""
    return ops.evolve_schema(Tables(spark, data_dir).payloads)
