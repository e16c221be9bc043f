"""Snapshots with very many players give the same rows, and no task gets all their players."""

from __future__ import annotations

import re

import pytest
from landed import write_landed

from pitchside.plans import players, squads
from pitchside.sources import landed


@pytest.mark.parametrize("query", [
    players.read_snapshots,
    players.differential_players,
    players.position_percentiles_long,
    players.top_players_per_position,
    squads.optimal_squads_by_metric,
    squads.optimal_squad_global,
    squads.publish_optimal_squads,
    squads.scheduled_squads_all_players,
])
def test_large_snapshots_give_the_same_rows(spark, tmp_path, publish_root, monkeypatch, query):
    folder = str(write_landed(spark, tmp_path / "l"))
    expected = sorted(map(repr, query(spark, folder).collect()))
    monkeypatch.setattr(landed.LandedTables, "large_snapshots", [2])
    assert sorted(map(repr, query(spark, folder).collect())) == expected


def test_players_of_a_large_snapshot_are_spread(spark, tmp_path, monkeypatch):
    folder = str(write_landed(spark, tmp_path / "l", snapshot_ids=(1,)))
    monkeypatch.setattr(landed, "LARGE_SNAPSHOT", 20)
    rows = players.differential_players(spark, folder)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(snapshot_id#\d+L, id#\d+L, \d+\)", plan)
    tasks = players.read_snapshots(spark, folder).rdd.glom().map(len).collect()
    assert max(tasks) < sum(tasks) / 2
