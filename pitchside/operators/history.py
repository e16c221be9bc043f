"""Operators over a league's sequence of snapshots.

A league is fetched many times a season. Snapshots are ordered by the time
they were taken (ties by id), never by landing time, because files can land
late. Each operator here is a window over one entity's own history, so its
partitions are bounded by the number of snapshots of one league.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POOL = "snapshot_id"


def snapshot_order() -> list[Column]:
    return [F.asc("taken_at"), F.asc(POOL)]


def with_previous(df: DataFrame, entity_cols: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """Add ``previous_snapshot_id`` and ``previous_<c>`` from the entity's previous snapshot.

    ``df`` needs ``taken_at`` and ``snapshot_id``. The previous row is the
    entity's latest row taken before this one, whatever its landing order.
    """
    w = Window.partitionBy(*entity_cols).orderBy(*snapshot_order())
    out = df.withColumn("previous_snapshot_id", F.lag(POOL).over(w))
    for c in value_cols:
        out = out.withColumn(f"previous_{c}", F.lag(c).over(w))
    return out


def latest_per_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """The newest row per key: latest ``taken_at``, ties to the larger ``snapshot_id``.

    Expressed as an aggregation of ``max(struct(taken_at, snapshot_id, row))``,
    which combines map-side, so a key with many versions never gathers them in
    one task.
    """
    payload = [c for c in df.columns if c not in key_cols]
    newest = F.max(F.struct(F.col("taken_at").alias("__t"), F.col(POOL).alias("__s"), *[F.col(c) for c in payload]))
    return df.groupBy(*key_cols).agg(newest.alias("__newest")).select(
        *key_cols, *[F.col("__newest")[c].alias(c) for c in payload]
    )


def merge_latest(current: DataFrame | None, incoming: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Upsert ``incoming`` into ``current`` by key, the newest version winning.

    Newest is decided by ``taken_at`` then ``snapshot_id``, so a snapshot that
    lands late never overwrites newer rows, and merging the same rows again
    changes nothing.
    """
    merged = incoming if current is None else current.unionByName(incoming)
    return latest_per_key(merged, key_cols).select(*incoming.columns)
