"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

Most texts differ from all others in length or in their first characters. Each
step groups only what the step before left in groups of two or more, on rows of
a few numbers. Only documents still sharing length and prefix with another one
have their whole text moved and hashed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Runs that normalisation changes; a lone space stays as it is.
WHITESPACE_RUN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

#: The rows that `document_duplicates` returns, but for `text_sha256`.
EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id,
       min(doc_id) OVER (PARTITION BY text) AS keep_id,
       count(*) OVER (PARTITION BY text) AS group_size,
       doc_id = min(doc_id) OVER (PARTITION BY text) AS kept,
       sha256(text) AS text_sha256
FROM texts
"""


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITESPACE_RUN, " ")


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", prefix_chars: int = 256, digest_col: str | None = None
) -> DataFrame:
    """One row per input row: ``(id, keep_id, group_size, kept)``.

    ``digest_col`` names an optional last column for the SHA-256 of the
    normalised text; without it, only texts that may have a copy are hashed whole.

    Texts are equal when their normalised forms are. ``keep_id`` is the smallest
    id of the group; a null id is kept only where its group has no other. Null
    texts equal empty ones. Repeated rows get a row each, with the same decision.
    An empty table gives no rows. Other columns of ``docs`` are ignored, whatever
    their names.
    """
    texts = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("text")).withColumns(
        {"length": F.octet_length("text"), "prefix": F.xxhash64(F.left("text", F.lit(prefix_chars)))}
    )
    marks = texts.drop("text")
    shared_length = marks.groupBy("length").agg(F.count("*").alias("n")).filter("n > 1").select("length")
    shared = (
        marks.join(shared_length, "length", "left_semi")
        .groupBy("length", "prefix")
        .agg(F.count("*").alias("n"))
        .filter("n > 1")
        .select("length", "prefix")
    )
    digest = F.sha2("text", 256).alias("digest")
    hashed = texts.join(shared, ["length", "prefix"], "left_semi").select("id", "length", digest)
    groups = hashed.groupBy("length", "digest").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    survivors = hashed.join(groups, ["length", "digest"]).select("id", "keep_id", "group_size", "digest")
    alone = texts.select("id", "length", "prefix", digest)
    singles = alone.join(shared, ["length", "prefix"], "left_anti").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest"
    )
    return survivors.unionByName(singles).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        *([F.col("digest").alias(digest_col)] if digest_col else []),
    )


def without_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the first document of each group of equal texts; a repeated row stays once."""
    kept = exact_duplicates(docs, id_col, text_col).filter("kept").select(F.col(id_col).alias("kept_id")).distinct()
    return docs.join(kept, docs[id_col].eqNullSafe(kept["kept_id"]), "left_semi").dropDuplicates([id_col, text_col])


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays and the digest of its normalised text."""
    return exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), digest_col="text_sha256")
