"""Shuffled training shards by a two-pass external shuffle.

Pass one scatters records over buckets that fit in memory, by a seeded hash.
Pass two shuffles each bucket in memory (``shuffle`` draws a Fisher-Yates
permutation) and writes it. The buckets laid end to end are one uniform
permutation of all records, so equal stretches of it are the shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.llm.storage import stored


def shuffled_shards(
    docs: DataFrame,
    shards: int,
    seed: int = 17,
    text_col: str = "text",
    bucket_bytes: int = 32 << 20,
) -> DataFrame:
    """``docs`` in random order over shards 0 to ``shards - 1``: all columns, then ``shard`` and ``slot``.

    Row counts of shards differ by one at most and slots run from 0 without gaps.
    Nulls in any column are kept. Repeated rows are shuffled like others. An
    empty table gives no rows. Columns of ``docs`` named ``shard`` or ``slot``
    give way to the new ones. A text longer than ``bucket_bytes`` makes its
    bucket larger by as much.

    The shuffled buckets are written before they are counted, so a task that runs
    again after a lost executor cannot deal any row twice.
    """
    columns = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    docs = docs.select(*columns)
    total = docs.agg(F.sum(F.coalesce(F.octet_length(text_col), F.lit(0)) + 8)).first()[0] or 0
    buckets = int(total // bucket_bytes) + 1
    scattered = docs.select(
        F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(buckets)).cast("int").alias("bucket"),
        F.struct(*columns).alias("record"),
    ).repartition(buckets, "bucket")
    shuffled = (
        scattered.groupBy("bucket")
        .agg(F.shuffle(F.collect_list("record"), F.lit(seed)).alias("records"))
        .select("bucket", F.posexplode("records").alias("place", "record"))
    )
    written = stored(shuffled, "shuffled-buckets")
    ends = written.groupBy("bucket").agg(F.count("*").alias("n"))
    # One row of three numbers per bucket of data.
    starts = ends.select(
        "bucket",
        (F.sum("n").over(Window.orderBy("bucket")) - F.col("n")).alias("start"),
        F.sum("n").over(Window.partitionBy(F.lit(0))).alias("total"),
    )
    position = F.col("start") + F.col("place")
    return (
        written.join(F.broadcast(starts), "bucket")
        .withColumn("position", position)
        .withColumn("shard", F.expr(f"(position * {shards}) div total").cast("int"))
        .withColumn("slot", F.expr(f"position - (shard * total + {shards - 1}) div {shards}"))
        .select(*[F.col("record")[c].alias(c) for c in columns], "shard", "slot")
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Every document's shard and slot, with the size and checksum of the text found there."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return shuffled_shards(docs, shards).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
