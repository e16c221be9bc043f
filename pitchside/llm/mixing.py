"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a budget of words. Complete epochs come first: every document
of the source, as often as the budget allows. The rest is a sample: documents
draw an exponential key whose rate is their quality weight (Efraimidis and
Spirakis), and those with the smallest keys are taken until the budget is spent.

A source may hold a third of all documents, so running totals are not taken over
a whole source at once. Keys are cut into cells of some thousand documents; what
lies in earlier cells is added up first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.llm.storage import stored

#: Documents of a source that are sorted together, on average.
CELL_ROWS = 5_000


def word_count(text: Column) -> Column:
    """How many runs of characters other than space and 0x09 to 0x0D the text has; null has none."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Adds ``target`` to ``(source, source_size)``, one row for each source.

    Together the targets are ``share`` times all sizes. Sources in order of their
    names, null last, have the ``weights``, repeating. No target exceeds ``most``
    times its source's size; the excess goes to the others by weight. That is one
    level for all: a source gets its weight times the level, or its limit. With
    sources in the order in which they reach their limits, the level is the
    highest that any point of this order gives.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    listed = F.array(*[F.lit(float(w)) for w in weights])
    weight = listed[(F.row_number().over(by_name) - 1) % len(weights)]
    before = Window.orderBy(F.col("source_size") / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy(F.lit(0))
    full = F.coalesce(F.sum("source_size").over(before), F.lit(0)) * most
    other_weights = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = (F.sum("source_size").over(every) * share - full) / other_weights
    return (
        sizes.withColumn("weight", weight)
        .withColumn("level", level)
        .withColumn("target", F.least(F.col("source_size") * F.lit(float(most)), F.max("level").over(every) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def mixed_sources(
    docs: DataFrame,
    size: Column,
    quality: Column,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    id_col: str = "doc_id",
    source_col: str = "source",
    seed: int = 23,
) -> DataFrame:
    """One row per document: ``(id, size, source_size, target, taken)``; ``taken`` repeats ``size`` for each time it is taken.

    ``size`` and ``quality`` are expressions over ``docs``; a document of twice the
    quality is twice as likely to be drawn first. A null or negative size is 0,
    and a quality that is null or not above 0 is 1. Documents are taken whole, so
    a source misses its target by at most half of the one at its end. A null
    source is a source of its own. Keys depend on seed and id alone, so reruns
    agree; repeated rows are dealt with one by one. An empty table gives no rows.
    Other columns are ignored.
    """
    rate = F.when(quality > 0, quality.cast("double")).otherwise(1.0)
    # A hash as a number strictly between 0 and 1.
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 11) + F.lit(0.5)) / float(1 << 53)
    drawn = docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        F.greatest(F.coalesce(size.cast("long"), F.lit(0)), F.lit(0)).alias("size"),
        rate.alias("rate"),
        (-F.log(chance) / rate).alias("key"),
    )
    drawn = stored(drawn, "drawn-documents")
    targets = source_targets(drawn.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    rows, slowest = drawn.agg(F.count("*"), F.min("rate")).first()
    # Keys of the lowest rate are spread evenly by this, and no cell gets more than its share times the ratio of rates.
    celled = drawn.withColumn("cell", F.floor((1 - F.exp(-F.col("key") * (slowest or 1.0))) * (rows // CELL_ROWS + 1)))
    totals = celled.groupBy("source", "cell").agg(F.sum("size").alias("in_cell"))
    up_to = Window.partitionBy("source").orderBy("cell")
    starts = totals.select(
        F.col("source").alias("of_source"), F.col("cell").alias("of_cell"), (F.sum("in_cell").over(up_to) - F.col("in_cell")).alias("start")
    )
    starts = starts.join(targets, F.col("of_source").eqNullSafe(F.col("source"))).drop("source")
    in_order = Window.partitionBy("source", "cell").orderBy("key", "size", "id")
    before = F.col("start") + F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    left = F.col("target") - F.col("epochs") * F.col("source_size")
    # The document at the end is taken if most of it fits.
    drawn_too = F.when(F.col("before") + F.col("size") / 2 <= left, 1).otherwise(0)
    return (
        celled.join(starts, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("cell") == F.col("of_cell")))
        .withColumn("before", before)
        .withColumn("epochs", epochs)
        .select(
            F.col("id").alias(id_col), "size", "source_size", "target", ((F.col("epochs") + drawn_too) * F.col("size")).cast("long").alias("taken")
        )
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's share in a mix of all sources; those labelled as good are drawn first more often."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", word_count(F.col("text")).alias("words"))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    quality = F.when(F.col("quality") == 1, 2.0).when(F.col("quality") == 0, 0.5).otherwise(1.0)
    return mixed_sources(docs.join(labels, "doc_id", "left"), F.col("words"), quality)
