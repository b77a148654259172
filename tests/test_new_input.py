"""Jobs run again after their tables changed must show the change."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from courtside.functions.text import fold_accents
from courtside.plans import awards, builds, games, ingest, models
from courtside.sources.store import job_store
from courtside.sources.tables import read_table


@pytest.fixture
def folder(sf0001, tmp_path):
    """The smallest tables, linked so that a test can exchange single ones."""
    for table in Path(sf0001).glob("*.parquet"):
        (tmp_path / table.name).symlink_to(table)
    return tmp_path


def _exchange(folder: Path, name: str, df) -> None:
    new = folder / f"{name}.new"
    df.write.parquet(str(new))
    (folder / f"{name}.parquet").unlink()
    (folder / f"{name}.parquet").symlink_to(new)


def test_new_games_survive_a_second_purge(spark, folder, sf0001):
    before = games.purge_invalid_teams(spark, str(folder)).count()
    raw = read_table(spark, sf0001, "raw_games")
    added = raw.where("home_team_id not between 1610616833 and 1610616850 and away_team_id not between 1610616833 and 1610616850").limit(5).withColumn("game_id", F.concat(F.lit("new"), "game_id"))
    n = added.count()
    _exchange(folder, "raw_games", raw.union(added))
    assert n and games.purge_invalid_teams(spark, str(folder)).count() == before + n


def test_loads_and_the_weekly_run_see_changed_standings(spark, folder, sf0001):
    before = ingest.ingest_standings(spark, str(folder)).count()
    builds.weekly_refresh(spark, str(folder)).collect()
    raw = read_table(spark, sf0001, "raw_season_standings")
    _exchange(folder, "raw_season_standings", raw.union(raw.limit(1).withColumn("season", F.lit("1999-00")).withColumn("conference_rank", F.lit(1))))
    assert ingest.ingest_standings(spark, str(folder)).count() == before + 1
    builds.weekly_refresh(spark, str(folder)).collect()
    second = job_store(spark, "weekly_refresh/20250401T000000-1", str(folder))
    first = job_store(spark, "weekly_refresh/20250401T000000", str(folder))
    seeds = [run.read_log("data_quality_checks").where("check_name like '%seed%'").agg(F.sum("records_checked")).first()[0] for run in (first, second)]
    assert seeds[1] > seeds[0]


def test_each_snapshot_reads_like_a_data_folder(spark, folder):
    store = job_store(spark, "export_snapshot", str(folder))
    for version in (0, 1):
        counts = {r["table_name"]: r["rows"] for r in builds.export_snapshot(spark, str(folder)).collect()}
        assert store.current_version("snapshot") == version
        teams = read_table(spark, store.version_path("snapshot", version), "teams")
        assert sorted(teams.collect()) == sorted(read_table(spark, str(folder), "teams").collect())
        assert len(counts) == 5 and counts["teams"] == teams.count()


def test_league_averages_are_stored(spark, folder):
    shown = awards.league_averages(spark, str(folder)).collect()
    stored = job_store(spark, "league_averages", str(folder)).read("raw_league_season_averages")
    assert shown and sorted(shown) == sorted(stored.select(*shown[0].__fields__).collect())


def test_winner_model_scores_only_games_to_come(spark, folder):
    train, score = models.winner_model_inputs(spark, str(folder), dt.date(2025, 4, 1))
    to_come = read_table(spark, str(folder), "raw_games").where("game_status = 'scheduled' and game_date >= '2025-04-01'")
    assert {r.game_id for r in score.select("game_id").collect()} == {r.game_id for r in to_come.select("game_id").collect()}
    ties = read_table(spark, str(folder), "raw_games").where("home_team_score = away_team_score").select("game_id")
    assert train.join(ties, "game_id").count() == 0


def test_accents_fold_in_every_script(spark):
    row = spark.createDataFrame([("ガ Dončić Ệ",)], "name string").select(fold_accents(F.col("name")).alias("f")).first()
    assert row.f == "カ Doncic E"
