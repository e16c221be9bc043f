"""Published tables: where they live and how they are replaced.

Published tables are Parquet directories under one publish root, one
sub-folder per landing folder. The root is the session setting
``pitchside.publish.dir`` when present, otherwise a ``published`` folder in
the cluster's shared checkpoint folder (``spark.checkpoint.dir``). Jobs never
fall back to a machine-local folder.
"""

from __future__ import annotations

import hashlib
import re
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PUBLISH_DIR_KEY = "pitchside.publish.dir"
LEDGER_SCHEMA = "snapshot_id long, batch string"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session; an error when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir (or pitchside.publish.dir) on the session"
        )
    return root.rstrip("/")


def publish_dir(spark: SparkSession) -> str:
    """Root folder of the published tables."""
    explicit = spark.conf.get(PUBLISH_DIR_KEY, None)
    if explicit:
        return explicit.rstrip("/")
    return f"{checkpoint_root(spark)}/published"


def landing_tag(data_dir: str) -> str:
    """Folder name for the published tables of one landing folder: its name and a short hash of its path."""
    clean = data_dir.rstrip("/")
    base = re.sub(r"[^A-Za-z0-9_.-]", "_", clean.rsplit("/", 1)[-1]) or "landing"
    return f"{base}-{hashlib.sha1(clean.encode('utf-8')).hexdigest()[:10]}"


def published_path(spark: SparkSession, name: str, data_dir: str) -> str:
    """Where table ``name`` built from the landing folder ``data_dir`` is published.

    Each landing folder publishes under its own sub-folder of the root, so two
    landing folders whose snapshot ids coincide never overwrite each other.
    """
    return f"{publish_dir(spark)}/{landing_tag(data_dir)}/{name}"


def publish_snapshots(df: DataFrame, snapshots: DataFrame, path: str, sort_by: str = "snapshot_id") -> DataFrame:
    """Make ``df`` the current rows of the snapshots listed in ``snapshots``; returns the rows as stored.

    The rows become one batch of large files under ``<path>/rows``, sorted so that
    a reader of few snapshots (or values of ``sort_by``) skips most of them. The ledger under
    ``<path>/ledger`` then names the batch as the newest of each listed snapshot,
    also of those without a row in ``df``. Until the ledger is written, readers see
    the rows from before; other snapshots stay as they are. Replaced batches are
    left in place, since a query may still be reading them.
    """
    spark = df.sparkSession
    batch = f"b{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    folder = f"{path}/rows/batch={batch}"
    df.hint("rebalance", sort_by).sortWithinPartitions(sort_by).write.parquet(folder)
    covered = snapshots.select("snapshot_id").distinct()
    covered.withColumn("batch", F.lit(batch)).write.mode("append").parquet(f"{path}/ledger")
    return spark.read.schema(df.schema).parquet(folder)


def read_published(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """The current rows of a table published snapshot by snapshot from the landing folder ``data_dir``.

    Only the batches that are the newest of some snapshot are opened.
    """
    path = published_path(spark, name, data_dir)
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(f"{path}/ledger")
    current = ledger.groupBy("snapshot_id").agg(F.max("batch").alias("batch"))
    # One name for each publishing run that still counts.
    batches = [f"{path}/rows/batch={r.batch}" for r in current.select("batch").distinct().collect()]
    rows = spark.read.option("basePath", f"{path}/rows").parquet(*sorted(batches))
    return rows.join(current, ["snapshot_id", "batch"], "left_semi").drop("batch")


def upsert_snapshots(
    spark: SparkSession,
    snapshots: DataFrame,
    path: str,
    merge: Callable[[DataFrame | None, DataFrame], DataFrame],
    sort_by: str = "snapshot_id",
) -> DataFrame:
    """Bring a kept table up to date with the snapshots not merged into it yet; returns the table as stored.

    ``merge`` takes the table so far (None at first) and the new rows of
    ``snapshots``, and gives the whole new table, which becomes one batch. The
    ledger lists the snapshots merged; its newest batch is the table.
    """
    kept, new = None, snapshots
    if path_exists(spark, f"{path}/ledger"):
        ledger = spark.read.schema(LEDGER_SCHEMA).parquet(f"{path}/ledger")
        new = snapshots.join(ledger, "snapshot_id", "left_anti").select(*snapshots.columns)
        kept = spark.read.parquet(f"{path}/rows/batch={ledger.agg(F.max('batch')).first()[0]}")
        if new.isEmpty():
            return kept
    return publish_snapshots(merge(kept, new), new, path, sort_by)


def is_published(spark: SparkSession, name: str, data_dir: str) -> bool:
    """Whether any snapshot of the table was ever published."""
    return path_exists(spark, f"{published_path(spark, name, data_dir)}/ledger")


def unpublished(spark: SparkSession, name: str, data_dir: str, snapshots: DataFrame) -> DataFrame:
    """The ids of those ``snapshots`` that the table was never published for."""
    ids = snapshots.select("snapshot_id").distinct()
    if not is_published(spark, name, data_dir):
        return ids
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(f"{published_path(spark, name, data_dir)}/ledger")
    return ids.join(ledger, "snapshot_id", "left_anti")


def path_exists(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def write_jdbc_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Replace a table in a relational database through Spark's JDBC source.

    Spark's JDBC overwrite drops and recreates the table, so callers materialise
    the result first and replace tables only once everything is computed.
    """
    df.write.mode("overwrite").jdbc(url, table, properties=dict(properties or {}))
