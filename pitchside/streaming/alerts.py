"""Alerts about new prices, news and kickoff times, found as snapshots land.

A table of each league's latest values is kept beside the alerts, so a snapshot
that lands in order is compared with that small table alone. Only when one lands
late are all processed snapshots of its league compared again, which corrects the
alerts that it splits or moves. A snapshot counts as processed once its values are
kept, and its alerts are published before that: a run that was cut off in between
publishes the same alerts again in place of the first ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.operators.history import merge_latest, with_previous
from pitchside.plans.fixtures import FIXTURES_NAMED_SQL, fixture_lists
from pitchside.plans.manifest import SNAPSHOT_MANIFEST_SQL, snapshot_manifest
from pitchside.plans.players import PLAYERS_TABLE_SQL, landed_players
from pitchside.schemas import SNAPSHOTS
from pitchside.sources.landed import LandedTables, table_path
from pitchside.sources.sinks import is_published, publish_snapshots, published_path, read_published, unpublished, upsert_snapshots
from pitchside.streaming.refresh import run_refresh

POOL = "snapshot_id"
ITEM = ["league_code", "kind", "item_id"]
ALERT_COLUMNS = (*ITEM, POOL, "previous_snapshot_id", "taken_at", "old_value", "new_value")


def watched_values(tables: LandedTables, manifest: DataFrame) -> DataFrame:
    """Price and news of every valid player and kickoff of every match, as text, one row for each snapshot."""
    players = landed_players(tables).select(
        POOL,
        F.col("id").alias("item_id"),
        F.inline(
            F.array(
                F.struct(F.lit("price").alias("kind"), F.col("now_cost").cast("string").alias("value")),
                F.struct(F.lit("news").alias("kind"), F.col("news").alias("value")),
            )
        ),
    )
    in_utc = F.to_utc_timestamp("kickoff_time", F.current_timezone())
    matches = fixture_lists(tables.fixtures).select(
        POOL,
        F.col("id").alias("item_id"),
        F.lit("kickoff").alias("kind"),
        F.date_format(in_utc, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("value"),
    )
    taken = manifest.select(POOL, "league_code", "taken_at")
    return players.unionByName(matches).join(taken, POOL).select(*ITEM, POOL, "taken_at", "value")


def value_changes(values: DataFrame) -> DataFrame:
    """One alert for each value that differs from the item's previous one; an unknown price is no change."""
    rows = with_previous(values, ITEM, ["value"])
    old, new = F.col("previous_value"), F.col("value")
    told = (F.col("kind") != "price") | (old.isNotNull() & new.isNotNull())
    changed = rows.where(F.col("previous_snapshot_id").isNotNull() & ~old.eqNullSafe(new) & told)
    return changed.withColumns({"old_value": old, "new_value": new}).select(*ALERT_COLUMNS)


def alerts_batch(spark: SparkSession, data_dir: str, manifest_path: str) -> Callable[[DataFrame, int], None]:
    """Per micro-batch: publish the alerts of its new snapshots and of later ones that these change."""
    tables = LandedTables(spark, data_dir)
    kept_name = "latest_values"

    def process(batch: DataFrame, epoch_id: int) -> None:
        manifest = snapshot_manifest(spark.read.schema(SNAPSHOTS).parquet(manifest_path))

        def merge(kept: DataFrame | None, new: DataFrame) -> DataFrame:
            compared, before = new, None
            if kept is not None:
                done = manifest.join(unpublished(spark, kept_name, data_dir, manifest), POOL, "left_anti")
                last = done.groupBy("league_code").agg(F.max(F.struct("taken_at", POOL)).alias("last"))
                is_late = F.struct("taken_at", POOL) < F.col("last")
                late = new.join(last, "league_code").where(is_late).select("league_code").distinct()
                compared = new.unionByName(done.join(late, "league_code", "left_semi"))
                before = kept.join(late, "league_code", "left_anti")
            values = watched_values(tables.restricted_to(compared), compared).checkpoint()
            alerts = value_changes(values if before is None else values.unionByName(before))
            publish_snapshots(alerts, compared, published_path(spark, "alerts", data_dir))
            return merge_latest(kept, values, ITEM)

        new = manifest.join(batch.select(POOL).distinct(), POOL, "left_semi")
        upsert_snapshots(spark, new, published_path(spark, kept_name, data_dir), merge, "league_code")

    return process


def refresh_alerts(spark: SparkSession, data_dir: str, manifest_path: str,
                   max_files_per_batch: int | None = None) -> DataFrame:
    """Bring the alerts up to date with the manifest; returns all of them."""
    run_refresh(spark, manifest_path, alerts_batch(spark, data_dir, manifest_path), "alerts", data_dir, max_files_per_batch)
    if not is_published(spark, "alerts", data_dir):
        # Nothing has landed yet: an empty result with the alerts' columns.
        tables = LandedTables(spark, data_dir)
        return value_changes(watched_values(tables, snapshot_manifest(tables.snapshots))).where(F.lit(False))
    return read_published(spark, "alerts", data_dir).select(*ALERT_COLUMNS)


def alert_league_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each new price, news text and kickoff time in the snapshots landed in ``data_dir``, told once."""
    return refresh_alerts(spark, data_dir, table_path(data_dir, "snapshots"))


# DuckDB, over the landed tables as views.
LEAGUE_CHANGES_SQL = f"""
WITH watched AS (
  SELECT 'price' AS kind, id AS item_id, snapshot_id, now_cost::VARCHAR AS value FROM ({PLAYERS_TABLE_SQL})
  UNION ALL SELECT 'news', id, snapshot_id, news FROM ({PLAYERS_TABLE_SQL})
  UNION ALL SELECT 'kickoff', match_id, snapshot_id, strftime(kickoff_time::TIMESTAMP, '%Y-%m-%dT%H:%M:%SZ')
  FROM ({FIXTURES_NAMED_SQL})
)
SELECT league_code, kind, item_id, snapshot_id, previous_snapshot_id, taken_at, old_value, new_value FROM (
  SELECT league_code, kind, item_id, snapshot_id, taken_at, value AS new_value,
    lag(snapshot_id) OVER item AS previous_snapshot_id, lag(value) OVER item AS old_value
  FROM watched JOIN ({SNAPSHOT_MANIFEST_SQL}) USING (snapshot_id)
  WINDOW item AS (PARTITION BY league_code, kind, item_id ORDER BY taken_at, snapshot_id)
)
WHERE previous_snapshot_id IS NOT NULL AND old_value IS DISTINCT FROM new_value
  AND (kind <> 'price' OR (old_value IS NOT NULL AND new_value IS NOT NULL))
"""
