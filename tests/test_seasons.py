"""Dated versions and gameweek totals against SQL, and versions after snapshots land in several orders."""

from __future__ import annotations

import random

import pytest
from landed import write_landed
from oracle import assert_same_rows, duckdb_frame
from pyspark.sql import functions as F

from pitchside.plans import seasons


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_gameweek_history_equals_sql(spark, data_dir, folder):
    found = seasons.build_gameweek_history(spark, str(data_dir / folder))
    assert_same_rows(found, duckdb_frame(data_dir / folder, seasons.GAMEWEEK_HISTORY_SQL), ["league_code", "id", "gameweek"])
    sums = found.groupBy("league_code", "id").agg(F.sum("points").alias("p"), F.max_by("season_points", "gameweek").alias("s"))
    assert sums.where("p <> s").count() == 0


def test_player_history_equals_sql(spark, data_dir, publish_root):
    found = seasons.build_player_history(spark, str(data_dir / "odd"))
    assert_same_rows(found, duckdb_frame(data_dir / "odd", seasons.PLAYER_HISTORY_SQL), ["league_code", "id", "first_snapshot_id"])


@pytest.mark.parametrize("seed", [1, 2])
def test_versions_do_not_depend_on_landing_order(spark, scratch, publish_root, seed):
    """Six snapshots of one league, made up for the test, in which players come, go, return and change."""
    rng = random.Random(seed)
    ids = (1, 2, 3, 4, 5, 6)
    folder = write_landed(spark, scratch / f"history-{seed}", snapshot_ids=ids)
    path = f"{folder}/elements.parquet"
    rows = spark.read.parquet(path).where("form <> 'n/a'")
    # Prices change now and then, some news are NULL for a while, and some players are missing from some snapshots.
    mark = F.pmod(F.xxhash64("id", F.col("snapshot_id"), F.lit(seed)), F.lit(5))
    slow = F.pmod(F.xxhash64("id", F.floor(F.col("snapshot_id") / 3), F.lit(seed)), F.lit(3))
    rows = rows.where(mark != 0).withColumns({"now_cost": 50 + slow, "news": F.when(slow == 1, F.lit(None)).otherwise("")})
    spark.createDataFrame(rows.collect(), rows.schema).write.mode("overwrite").parquet(path)
    manifest = spark.read.parquet(f"{folder}/snapshots.parquet").collect()
    schema = spark.read.parquet(f"{folder}/snapshots.parquet").schema
    order = rng.sample(manifest, len(manifest))
    landed = []
    for batch in (order[:2], order[2:3], order[3:], order[:1]):  # the last one is delivered again
        landed += batch
        spark.createDataFrame(landed, schema).write.mode("overwrite").parquet(f"{folder}/snapshots.parquet")
        found = seasons.build_player_history(spark, str(folder))
        want = duckdb_frame(folder, seasons.PLAYER_HISTORY_SQL.replace("FROM snapshots", f"FROM '{folder}/snapshots.parquet/*.parquet'"))
        assert_same_rows(found, want, ["league_code", "id", "first_snapshot_id"])
    assert found.where("first_snapshot_id <> last_snapshot_id").count() > 0
