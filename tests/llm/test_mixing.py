"""Mixing of sources made up for these tests, against targets found by resharing step by step."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pitchside.llm import mixing

WEIGHTS = (5, 2, 1)


def reshared_targets(sizes: dict) -> dict:
    """Share out by weight, cut what is above twice a source's size, and share that out again until nothing is above."""
    weight = {s: WEIGHTS[k % 3] for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    target, excess, open_ = dict.fromkeys(sizes, 0.0), 1.5 * sum(sizes.values()), set(sizes)
    while excess > 1e-9 and open_:
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += excess * weight[s] / total
        excess = sum(max(0.0, target[s] - 2 * sizes[s]) for s in open_)
        for s in list(open_):
            if target[s] >= 2 * sizes[s]:
                target[s] = 2.0 * sizes[s]
                open_.discard(s)
    return target


def test_word_counts(spark):
    texts = [None, "", " \t\n", "a", " a  b\x0b\x0cc\r\n", "x y z", "one two " * 500]
    df = spark.createDataFrame([(t,) for t in texts], "text string").select("text", mixing.word_count(F.col("text")).alias("n"))
    assert all(r.n == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in df.collect())


@pytest.mark.parametrize("seed", [1, 2])
def test_mix_meets_targets(spark, monkeypatch, seed):
    monkeypatch.setattr(mixing, "CELL_ROWS", 50)
    rng = random.Random(seed)
    names = ["b", "a", None, "", "é", "Z", "tiny"]
    rows = [(i, rng.choices(names, [30, 4, 3, 3, 3, 3, 0.1])[0], rng.choice([None, 0, 3, 40, 90, 700]), rng.choice([None, 0.5, 2.0]), i) for i in range(3000)]
    docs = spark.createDataFrame(rows + rows[:20], "doc_id long, source string, words int, good double, size int").repartition(4)
    found = mixing.mixed_sources(docs, F.col("words"), F.col("good"), WEIGHTS).collect()
    every = rows + rows[:20]
    assert Counter(r.doc_id for r in found) == Counter(r[0] for r in every)
    source, sizes, taken = {r[0]: r[1] for r in rows}, defaultdict(int), defaultdict(int)
    for r in every:
        sizes[r[1]] += r[2] or 0
    targets = reshared_targets(dict(sizes))
    for r in found:
        assert r.source_size == sizes[source[r.doc_id]] and r.target == pytest.approx(targets[source[r.doc_id]])
        assert r.taken in (0, r.size, 2 * r.size)
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 350 for s in sizes)
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    again = mixing.mixed_sources(docs.repartition(2), F.col("words"), F.col("good"), WEIGHTS).collect()
    assert Counter(found) == Counter(again)


def test_better_documents_are_drawn_more_often(spark):
    rows = [(i, "ab"[i % 7 == 0], 10, 4.0 if i % 2 else 1.0) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, words int, good double")
    # The larger source is to give less than its size, so a part of it is drawn.
    found = mixing.mixed_sources(docs, F.col("words"), F.col("good"), (1, 9), share=0.5)
    drawn = Counter(r.doc_id % 2 for r in found.filter("taken > 0").collect() if r.doc_id % 7)
    assert drawn[1] > 2 * drawn[0] > 0
    assert mixing.mixed_sources(docs.limit(0), F.col("words"), F.col("good")).count() == 0
    empty = mixing.mixed_sources(docs, F.lit(None).cast("int"), F.col("good")).collect()
    assert len(empty) == 6000 and all((r.target, r.taken) == (0, 0) for r in empty)
