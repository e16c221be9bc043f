"""Plans broadcast no table that grows with the snapshots, however small its files are."""

from __future__ import annotations

import re

import pytest
from landed import write_landed

from pitchside.plans import alternatives, fixtures, players, squads


@pytest.fixture(autouse=True)
def whole_paths(spark):
    """Plans name the tables by their paths, which are cut short by default."""
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def broadcast_tables(df) -> set[str]:
    """The landed tables that the plan reads below a broadcast."""
    names, depth = set(), None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        start = re.search("[A-Za-z*]", line)
        if start is None:
            continue
        if depth is not None and start.start() <= depth:
            depth = None
        if depth is None and line[start.start():].startswith("BroadcastExchange"):
            depth = start.start()
        if depth is not None:
            names.update(re.findall(r"/(\w+)\.parquet", line))
    return names


@pytest.mark.parametrize("query", [
    squads.squad_next_fixtures,
    fixtures.gameweek_fixture_counts,
    alternatives.plan_club_rotation,
    fixtures.player_next_fixtures_nulls_first,
])
def test_growing_tables_are_not_broadcast(spark, tmp_path, query):
    assert broadcast_tables(query(spark, str(write_landed(spark, tmp_path / "l")))) <= {"element_types"}


def test_percentiles_move_players_once(spark, tmp_path):
    # Players, clubs and nothing else are dealt out; positions are broadcast.
    plan = players.position_percentiles_long(spark, str(write_landed(spark, tmp_path / "l")))._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"(?<!Broadcast)Exchange hashpartitioning", plan)) <= 2


@pytest.mark.parametrize("query", [
    fixtures.next_fixtures_by_team,
    fixtures.fixture_difficulty_ticker,
    fixtures.player_schedule_difficulty,
    fixtures.player_next_fixtures_nulls_first,
])
def test_finished_matches_are_left_out_as_they_are_read(spark, tmp_path, query):
    plan = query(spark, str(write_landed(spark, tmp_path / "l")))._jdf.queryExecution().executedPlan().toString()
    before_moving = [part for part in plan.split("Exchange hashpartitioning") if "/fixtures.parquet" in part]
    assert before_moving and all(re.search("Filter .*finished", part.split("/fixtures.parquet")[0]) for part in before_moving)
