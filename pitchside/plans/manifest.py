"""The landing manifest: one clean row per snapshot, and the newest snapshot per league."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.operators.history import snapshot_order
from pitchside.sources.landed import LandedTables

POOL = "snapshot_id"

MANIFEST_COLUMNS = (
    "snapshot_id", "league_code", "season", "taken_at", "first_landed_at", "last_landed_at", "source_file",
    "current_gameweek", "deliveries", "delay_seconds",
)


def snapshot_manifest(snapshots: DataFrame) -> DataFrame:
    """One row per snapshot: its league and time taken, first and last landing, and delivery count.

    Deliveries of one snapshot agree on league, season, time taken, file and
    gameweek, so ``min`` picks that common value deterministically.
    """
    first = F.min("landed_at")
    return (
        snapshots.groupBy(POOL)
        .agg(
            F.min("league_code").alias("league_code"),
            F.min("season").alias("season"),
            F.min("taken_at").alias("taken_at"),
            first.alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
            F.min("source_file").alias("source_file"),
            F.min("current_gameweek").alias("current_gameweek"),
            F.count(F.lit(1)).alias("deliveries"),
        )
        .withColumn(
            "delay_seconds",
            F.floor(
                (F.unix_micros("first_landed_at") - F.unix_micros("taken_at")) / F.lit(1_000_000)
            ).cast("long"),
        )
        .select(*MANIFEST_COLUMNS)
    )


def latest_snapshots(manifest: DataFrame) -> DataFrame:
    """Per league, the snapshot taken last (ties to the larger id) and the league's snapshot count."""
    newest = F.max(F.struct("taken_at", POOL))
    return manifest.groupBy("league_code").agg(newest.alias("_newest"), F.count(F.lit(1)).alias("n_snapshots")).select(
        "league_code",
        F.col("_newest")[POOL].alias(POOL),
        F.col("_newest")["taken_at"].alias("taken_at"),
        "n_snapshots",
    )


def snapshot_pairs(manifest: DataFrame) -> DataFrame:
    """The manifest rows of snapshots that follow another one of their league, with ``previous_snapshot_id``."""
    before = F.lag(POOL).over(Window.partitionBy("league_code").orderBy(*snapshot_order()))
    return manifest.withColumn("previous_snapshot_id", before).where(F.col("previous_snapshot_id").isNotNull())


def landed_snapshot_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean manifest row per snapshot."""
    return snapshot_manifest(LandedTables(spark, data_dir).snapshots)


def latest_snapshot_per_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest snapshot of each league by time taken, not time landed."""
    return latest_snapshots(snapshot_manifest(LandedTables(spark, data_dir).snapshots))


def missed_scheduled_fetches(spark: SparkSession, data_dir: str, hours: int = 3) -> DataFrame:
    """Per league, each stretch of scheduled fetches in a row that delivered nothing.

    Fetches are due every ``hours`` hours from midnight UTC; a snapshot belongs to
    the last one due when it was taken, whenever it landed.
    """
    every = hours * 3600
    due = F.floor(F.unix_seconds("taken_at") / every)
    met = snapshot_manifest(LandedTables(spark, data_dir).snapshots).select("league_code", due.alias("due")).distinct()
    before = F.lag("due").over(Window.partitionBy("league_code").orderBy("due"))
    return met.withColumn("before", before).where(F.col("due") - F.col("before") > 1).select(
        "league_code",
        F.timestamp_seconds((F.col("before") + 1) * every).alias("first_missed"),
        F.timestamp_seconds((F.col("due") - 1) * every).alias("last_missed"),
        (F.col("due") - F.col("before") - 1).alias("missed_runs"),
    )


# Reference SQL (DuckDB, over the landed tables as views), used by the tests.

SNAPSHOT_MANIFEST_SQL = """
SELECT snapshot_id, min(league_code) AS league_code, min(season) AS season, min(taken_at) AS taken_at,
  min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at, min(source_file) AS source_file,
  min(current_gameweek) AS current_gameweek, count(*) AS deliveries,
  floor(date_diff('microsecond', min(taken_at), min(landed_at)) / 1e6)::BIGINT AS delay_seconds
FROM snapshots GROUP BY snapshot_id
"""

LATEST_SNAPSHOT_SQL = f"""
SELECT league_code, arg_max(snapshot_id, (taken_at, snapshot_id)) AS snapshot_id, max(taken_at) AS taken_at,
  count(*) AS n_snapshots
FROM ({SNAPSHOT_MANIFEST_SQL}) GROUP BY league_code
"""

MISSED_FETCHES_SQL = f"""
WITH span AS (
  SELECT league_code, time_bucket(INTERVAL 3 HOUR, min(taken_at)) AS a, time_bucket(INTERVAL 3 HOUR, max(taken_at)) AS b
  FROM ({SNAPSHOT_MANIFEST_SQL}) GROUP BY league_code
), due AS (
  SELECT league_code, unnest(generate_series(a, b, INTERVAL 3 HOUR)) AS t FROM span
), missed AS (
  SELECT league_code, t, t - row_number() OVER (PARTITION BY league_code ORDER BY t) * INTERVAL 3 HOUR AS stretch
  FROM due ANTI JOIN (
    SELECT league_code, time_bucket(INTERVAL 3 HOUR, taken_at) AS t FROM ({SNAPSHOT_MANIFEST_SQL})
  ) USING (league_code, t)
)
SELECT league_code, min(t) AS first_missed, max(t) AS last_missed, count(*) AS missed_runs
FROM missed GROUP BY league_code, stretch
"""
