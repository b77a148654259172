"""Writes after a stopped one, and figures on empty or zero-length input."""

from __future__ import annotations

import datetime as dt

from courtside.operators.games import cleaning_metrics, select_game_window
from courtside.sources.store import TableStore
from courtside.sources.tables import SCHEMAS


def test_half_written_version_does_not_block_the_next(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write("t", spark.range(3))
    (tmp_path / "t" / "v=000001").mkdir()
    assert store.read("t").count() == 3
    assert store.write("t", spark.range(5)).count() == 5
    assert store.read("t").count() == 5


def test_cleaning_metrics_count_nothing_on_empty_tables(spark):
    games, teams = (spark.createDataFrame([], SCHEMAS[t]) for t in ("raw_games", "teams"))
    row = cleaning_metrics(games, teams).first()
    assert [row[c] for c in ("games_before", "games_after", "teams_after", "missing_scores", "same_day_repeats")] == [0] * 5


def test_zero_days_of_history_is_the_day_itself(spark):
    day = dt.date(2025, 4, 1)
    rows = [(str(k), day - dt.timedelta(days=k)) for k in range(3)]
    games = spark.createDataFrame(rows, "game_id string, game_date date").selectExpr(
        "game_id", "'00' league_id", "game_date", "'2024-25' season", "1L home_team_id", "2L away_team_id", "'final' game_status")
    found = select_game_window(games, as_of=day, days=0).where("window = 'history'").collect()
    assert [r.game_id for r in found] == ["0"]
