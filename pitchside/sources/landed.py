"""Landed feed tables, read with explicit schemas.

The feed lands as flat Parquet tables, one per array of the game's feed
(players, clubs, positions, matches) plus a manifest of deliveries. Each file
is read with the schema in :mod:`pitchside.schemas`, so unknown fields are
ignored and the types never depend on what one file happens to contain.

Nearly all jobs work within snapshots, each one league's list of players, clubs
or matches. So the rows are dealt out by snapshot once, as they are read, and
joins, groups and windows within a snapshot then move them no further. Only
snapshots with more players than a task should hold are dealt out by player.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.schemas import TABLE_SCHEMAS
from pitchside.sources.sinks import path_exists

#: Tables with many rows for each snapshot.
BY_SNAPSHOT = ("elements", "fixtures", "teams")
#: Rows of the largest table in a partition, so that a task's memory doesn't grow with the tables.
PARTITION_ROWS = 50_000
#: A snapshot with more player rows is large: its players are spread over many tasks.
LARGE_SNAPSHOT = 100_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_landed_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table of ``data_dir`` with its explicit schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


@dataclass
class LandedTables:
    """The landed tables of one directory, read lazily and at most once per object."""

    spark: SparkSession
    data_dir: str
    #: The only snapshots to read, if given.
    within: DataFrame | None = None
    #: Whether these are the players of large snapshots, those of others, or all.
    large: bool | None = None
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    @cached_property
    def partitions(self) -> int:
        """How many partitions the snapshots are dealt out to; Parquet knows its number of rows without a scan."""
        landed = [name for name in ("elements", "fixtures") if path_exists(self.spark, table_path(self.data_dir, name))]
        rows = [read_landed_table(self.spark, self.data_dir, name).count() // PARTITION_ROWS for name in landed]
        return max([2 * self.spark.sparkContext.defaultParallelism, *rows])

    @cached_property
    def large_snapshots(self) -> list[int]:
        """The ids of large snapshots: at most one for each ``LARGE_SNAPSHOT`` rows."""
        rows = read_landed_table(self.spark, self.data_dir, "elements").groupBy("snapshot_id").count()
        return [r.snapshot_id for r in rows.where(F.col("count") > LARGE_SNAPSHOT).collect()]

    def by_size(self) -> list[LandedTables]:
        """These tables once for the players of ordinary snapshots and, if there are any, once for those of large ones."""
        if self.large is not None or not self.large_snapshots:
            return [self]
        parts = [LandedTables(self.spark, self.data_dir, self.within, large) for large in (False, True)]
        for part in parts:
            part.partitions, part.large_snapshots = self.partitions, self.large_snapshots
        return parts

    def for_each_size(self, rows: Callable[[LandedTables], DataFrame]) -> DataFrame:
        """What ``rows`` gives for ordinary and for large snapshots, together."""
        return reduce(DataFrame.unionByName, [rows(part) for part in self.by_size()])

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self._read(name)
        return self._cache[name]

    def _read(self, name: str) -> DataFrame:
        rows = read_landed_table(self.spark, self.data_dir, name)
        if name == "element_types":
            return rows
        ids = self.within
        if self.large is not None and name in ("elements", "teams"):
            is_large = F.coalesce(F.col("snapshot_id").isin(self.large_snapshots), F.lit(False))
            rows = rows.where(is_large if self.large else ~is_large)
            # There are few large snapshots, and so few clubs and ids of theirs.
            ids = F.broadcast(ids.where(is_large)) if ids is not None and self.large else ids
        if name in BY_SNAPSHOT:
            by_player = ["id"] if self.large and name == "elements" else []
            rows = rows.repartition(self.partitions, "snapshot_id", *by_player)
        return rows if ids is None else rows.join(ids, "snapshot_id", "left_semi")

    @property
    def elements(self) -> DataFrame:
        return self.for_each_size(lambda part: part.table("elements"))

    @property
    def teams(self) -> DataFrame:
        return self.table("teams")

    @property
    def element_types(self) -> DataFrame:
        return self.table("element_types")

    @property
    def fixtures(self) -> DataFrame:
        return self.table("fixtures")

    @property
    def snapshots(self) -> DataFrame:
        return self.table("snapshots")

    def restricted_to(self, snapshot_ids: DataFrame) -> LandedTables:
        """The same tables, keeping only the snapshots listed in ``snapshot_ids``."""
        ids = snapshot_ids.select("snapshot_id").distinct()
        if self.within is not None:
            ids = ids.join(self.within, "snapshot_id", "left_semi")
        return LandedTables(self.spark, self.data_dir, ids)
