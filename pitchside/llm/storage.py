"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A local session without one gets a scratch folder; on a cluster the setting
    is required, since a machine's own folder is not visible to the others.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that driver and executors share")
        folder = tempfile.mkdtemp(prefix="pitchside-shared-")
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder.rstrip("/")


def stored(df: DataFrame, name: str, *partition_cols: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and return the table.

    Cuts the lineage: whatever is lost later is read again, not computed again.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/tables/{name}-{uuid.uuid4().hex}"
    writer = df.write.partitionBy(*partition_cols) if partition_cols else df.write
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
