"""Incremental refresh jobs: stops, restarts, re-delivered and late snapshots."""

from __future__ import annotations

from datetime import datetime

import pytest
from landed import write_landed
from pitchside.plans import history as H
from pitchside.plans import squads as S
from pitchside.schemas import SNAPSHOTS
from pitchside.sources.landed import LandedTables


@pytest.fixture(scope="module")
def landed(spark, scratch):
    return str(write_landed(spark, scratch / "refresh-landed", snapshot_ids=(1, 2, 3)))


def deliver(spark, manifest_dir, snapshot_ids, taken_hour):
    """Land one manifest file naming ``snapshot_ids``."""
    rows = [(sid, "L1", "2024-25", datetime(2024, 8, 1, taken_hour), datetime(2024, 9, 1, len(snapshot_ids)),
             f"snap-{sid}.json", 1) for sid in snapshot_ids]
    spark.createDataFrame(rows, SNAPSHOTS).coalesce(1).write.mode("append").parquet(manifest_dir)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def expected_squads(spark, landed, ids):
    return rows_of(S.optimal_squads_by_metric(spark, landed).where(S.F.col("snapshot_id").isin(list(ids))))


def test_current_tables_merge_in_any_order(spark, landed, scratch, publish_root):
    """Snapshots merged one by one, the newest first, give what one merge of all gives."""
    folder = scratch / "current-landed"
    manifest = spark.read.parquet(f"{landed}/snapshots.parquet").collect()
    for name in ("elements", "teams", "fixtures", "element_types"):
        spark.read.parquet(f"{landed}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    for ids in ({3}, {3, 1}, {3, 1}, {1, 2, 3}):
        rows = [r for r in manifest if r.snapshot_id in ids]
        spark.createDataFrame(rows, SNAPSHOTS).write.mode("overwrite").parquet(f"{folder}/snapshots.parquet")
        players = H.current_players_by_league(spark, str(folder))
        fixtures = H.fixture_upsert_latest(spark, str(folder))
        assert {r.snapshot_id for r in players.collect()} == {r.snapshot_id for r in fixtures.collect()} == {3}
    assert rows_of(players) == rows_of(H.current_players_by_league(spark, landed))
    assert rows_of(fixtures) == rows_of(H.fixture_upsert_latest(spark, landed))
