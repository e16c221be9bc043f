"""Approximate rankings and counts, within their stated error of the exact answers."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from pitchside.plans import approximate as A
from pitchside.plans import players as P
from pitchside.sources.landed import LandedTables


@pytest.fixture(scope="module")
def sf(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def groups(spark, sf):
    """Sorted total points by (snapshot, position)."""
    players = P.players_frame(LandedTables(spark, sf), percentiles=False).where("position IS NOT NULL")
    values = {}
    for r in players.select("snapshot_id", "position", "total_points").collect():
        values.setdefault((r.snapshot_id, r.position), []).append(r.total_points)
    return {k: sorted(v) for k, v in values.items()}


def shares(group, value):
    """The shares of a sorted group below a value, and at or below it."""
    return bisect_left(group, value) / len(group), bisect_right(group, value) / len(group)


def test_percentiles_close_to_exact(spark, sf, groups):
    rows = A.approx_position_percentiles(spark, sf).collect()
    assert rows
    for r in rows:
        if r.position is None:
            assert r.approx_percentile is None
        else:
            below, upto = shares(groups[r.snapshot_id, r.position], r.total_points)
            assert below - 0.01 <= r.approx_percentile <= upto + 0.01


def test_deciles_are_values_of_the_group(spark, sf, groups):
    for r in A.approx_metric_quantiles(spark, sf).collect():
        group = groups[r.snapshot_id, r.position]
        assert r.value in group
        below, upto = shares(group, r.value)
        assert below <= r.quantile + 0.01 and upto >= r.quantile - 0.01


def test_distinct_counts_close_to_exact(spark, sf):
    tables = LandedTables(spark, sf)
    exact = {
        r.league_code: r.n
        for r in tables.elements.join(tables.snapshots.select("snapshot_id", "league_code").distinct(), "snapshot_id")
        .groupBy("league_code").agg(P.F.countDistinct("id").alias("n")).collect()
    }
    got = {r.league_code: r.distinct_players for r in A.approx_league_player_counts(spark, sf).collect()}
    assert set(got) == set(exact)
    for league, n in exact.items():
        assert abs(got[league] - n) <= 0.02 * n
