"""Readers for feed documents landed as JSON files.

A snapshot document is one JSON object per file with the arrays ``elements``
(players), ``element_types`` (positions) and ``teams`` (clubs). A fixture list
is one top-level JSON array per file. Both are read with explicit schemas and
split into the flat tables the rest of the library works on. Multi-line JSON
files cannot be split, so parallelism comes from the number of files; very
large pools should land as Parquet instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from pitchside.schemas import ELEMENT_TYPES, ELEMENTS, FIXTURES, TEAMS

_POOL_FIELDS = ("snapshot_id", "src_pos")


def _without(schema: StructType, names: tuple[str, ...]) -> StructType:
    return StructType([f for f in schema.fields if f.name not in names])


SNAPSHOT_DOCUMENT = StructType(
    [
        StructField("snapshot_id", LongType(), True),
        StructField("elements", ArrayType(_without(ELEMENTS, _POOL_FIELDS)), True),
        StructField("element_types", ArrayType(ELEMENT_TYPES), True),
        StructField("teams", ArrayType(_without(TEAMS, _POOL_FIELDS)), True),
    ]
)


def _pool_id(explicit: str, pattern: str | None) -> F.Column:
    path = F.col("_metadata.file_path")
    from_path = (
        F.regexp_extract(path, pattern, 1).cast("long") if pattern else F.xxhash64(path)
    )
    return F.coalesce(F.col(explicit), from_path) if explicit else from_path


def read_snapshot_documents(
    spark: SparkSession, path: str, snapshot_id_pattern: str | None = None
) -> dict[str, DataFrame]:
    """Split snapshot documents into ``elements``, ``teams`` and ``element_types``.

    The pool id is the document's ``snapshot_id``; when absent it is taken from
    the file path with ``snapshot_id_pattern`` (first group), or hashed from the
    path. ``src_pos`` is the player's position in the document's array.
    """
    docs = (
        spark.read.schema(SNAPSHOT_DOCUMENT)
        .option("multiLine", True)
        .json(path)
        .select(_pool_id("snapshot_id", snapshot_id_pattern).alias("snapshot_id"), "elements", "element_types", "teams")
    )
    elements = docs.select("snapshot_id", F.posexplode("elements").alias("src_pos", "e")).select(
        *(F.col(n) if n in _POOL_FIELDS else F.col(f"e.{n}") for n in ELEMENTS.fieldNames())
    )
    teams = docs.select("snapshot_id", F.explode("teams").alias("t")).select(
        *(F.col(n) if n == "snapshot_id" else F.col(f"t.{n}") for n in TEAMS.fieldNames())
    )
    element_types = docs.select(F.explode("element_types").alias("p")).select("p.*").dropDuplicates(["id"])
    return {"elements": elements, "teams": teams, "element_types": element_types}


def read_fixture_documents(spark: SparkSession, path: str, snapshot_id_pattern: str) -> DataFrame:
    """Fixture lists landed as top-level JSON arrays, one row per match.

    The pool id comes from the file path: the first group of ``snapshot_id_pattern``.
    """
    return (
        spark.read.schema(_without(FIXTURES, ("snapshot_id",)))
        .option("multiLine", True)
        .json(path)
        .withColumn("snapshot_id", _pool_id("", snapshot_id_pattern))
        .select(*FIXTURES.fieldNames())
    )
