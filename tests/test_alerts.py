"""Alerts against SQL, after snapshots land at once, one by one, late and repeatedly."""

from __future__ import annotations

import random

from oracle import assert_same_rows, duckdb_frame

from pitchside.schemas import SNAPSHOTS
from pitchside.streaming import alerts

KEY = ["snapshot_id", "kind", "item_id"]


def test_alerts_equal_sql(spark, data_dir, publish_root):
    found = alerts.alert_league_changes(spark, str(data_dir / "odd"))
    want = duckdb_frame(data_dir / "odd", alerts.LEAGUE_CHANGES_SQL)
    assert {r.kind for r in found.select("kind").distinct().collect()} == {"price", "news", "kickoff"}
    assert_same_rows(found, want, KEY)


def test_alerts_do_not_depend_on_landing_order(spark, data_dir, scratch, publish_root):
    folder = data_dir / "odd"
    rows = spark.read.schema(SNAPSHOTS).parquet(f"{folder}/snapshots.parquet").collect()
    order = random.Random(5).sample(rows, len(rows))
    manifest = str(scratch / "manifest-alerts")
    third = len(order) // 3 + 1
    for part in (order[:third], order[third:2 * third], order[2 * third:] + order[:2]):  # two are delivered again
        spark.createDataFrame(part, SNAPSHOTS).coalesce(1).write.mode("append").parquet(manifest)
        found = alerts.refresh_alerts(spark, str(folder), manifest)
        landed = alerts.LEAGUE_CHANGES_SQL.replace("FROM snapshots", f"FROM '{manifest}/*.parquet'")
        assert_same_rows(found, duckdb_frame(folder, landed), KEY)
    assert_same_rows(alerts.refresh_alerts(spark, str(folder), manifest), duckdb_frame(folder, landed), KEY)
