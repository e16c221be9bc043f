"""Personal data is replaced on a cluster whose session names no key."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

import corpus_pipeline
from pitchside.llm import pseudonyms


class ClusterSession:
    """The test session under a cluster's master, with settings of its own."""

    def __init__(self, spark):
        kept = {}
        self.sparkContext = SimpleNamespace(master="spark://cluster:7077")
        self.conf = SimpleNamespace(get=lambda key, default=None: kept.get(key, default), set=kept.__setitem__)
        self.read = spark.read


@pytest.fixture()
def cluster(spark):
    return ClusterSession(spark)


# The card number is a public test number; the texts are made up for the test.
TEXTS = [(1, "card 4539148803436467", 21), (2, "again 4539148803436467", 22), (3, "none", 4)]
SCHEMA = "doc_id long, text string, n_chars long"


def test_pipeline_stage_replaces_with_a_key_of_the_session(spark, cluster):
    docs = spark.createDataFrame(TEXTS, SCHEMA)
    first, again = (
        [r.text for r in corpus_pipeline.replace_personal_data(cluster, docs, "").orderBy("doc_id").collect()] for _ in range(2)
    )
    assert first == again and first[2] == "none"
    card = first[0].removeprefix("card ")
    assert card != "4539148803436467" and first[1] == f"again {card}"
    # Whoever reads this library must not be able to undo them, nor must another session's key.
    keys = {pseudonyms.session_key(cluster), pseudonyms.session_key(ClusterSession(spark)), pseudonyms.TRIAL_KEY}
    assert len(keys) == 3


def test_documents_are_replaced_with_the_key_that_the_session_keeps(spark, cluster, tmp_path):
    spark.createDataFrame(TEXTS, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    rows = pseudonyms.document_pseudonyms(cluster, str(tmp_path)).orderBy("doc_id").collect()
    assert [r.n_replaced for r in rows] == [1, 1, 0]
    # The kept setting is enough to get the same pseudonyms later.
    key = cluster.conf.get(pseudonyms.KEY_SETTING)
    same = pseudonyms.pseudonymised(spark.createDataFrame(TEXTS, SCHEMA), key).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [r.text for r in same]
