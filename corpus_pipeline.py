"""From raw documents to packed training sequences.

Each stage takes what the one before it kept. Toxic documents go first, so that
no copy of one is kept as a group's representative; personal data is replaced
once only documents that stay are left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.exact_dedup import without_exact_duplicates
from pitchside.llm.jaccard_join import first_of_similar
from pitchside.llm.packing import training_sequences
from pitchside.llm.pseudonyms import pseudonymised, session_key
from pitchside.llm.storage import stored
from pitchside.llm.toxicity import learned_labels, toxicity_scores

TOXIC_FROM = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the threshold."""
    scored = toxicity_scores(docs, learned_labels(spark, data_dir), score_col="toxicity_score")
    return scored.filter(F.col("toxicity_score") < TOXIC_FROM).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of equal texts."""
    return without_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group whose sets of five-word n-grams are at least 0.8 alike."""
    return first_of_similar(docs, words=5, percent=80)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal data and lengths to match."""
    found = pseudonymised(docs, session_key(spark), kinds_col="replaced_kinds")
    changed = F.size("replaced_kinds") > 0
    length = F.when(changed, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return found.withColumn("n_chars", length).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of token ids that hold every kept document."""
    return training_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("pseudonyms", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"stage-{name}")
    return docs
