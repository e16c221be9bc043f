"""Embedding links against brute force, and URL verdicts, on small rows made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchside.llm import embedding_dedup, url_filter


def test_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", 40)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 32))
    x = (centres[rng.integers(0, 12, 150)] + rng.normal(size=(150, 32)) * rng.choice([0.1, 0.33], (150, 1))).astype(np.float32)
    x[20:30] = x[20]
    odd = [None, [0.0] * 32, [float("nan")] * 32, [None] + [1.0] * 31, [1.0, 2.0], []]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)] + [(1000 + i, v, None) for i, v in enumerate(odd)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, id int")
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    first = np.arange(150)
    for _ in range(150):
        first = np.array([first[row].min() for row in linked])
    want = {i: (int(linked[i].sum()) - 1, int(first[i])) for i in range(150)} | {1000 + i: (0, 1000 + i) for i in range(len(odd))}
    found = embedding_dedup.near_duplicates(vectors).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == want and len(found) == len(want)
    assert embedding_dedup.near_duplicates(vectors.limit(0)).count() == 0


@pytest.mark.parametrize("labelled", [True, False])
def test_url_verdicts(spark, labelled):
    known = [(f"http://site{i % 9}.example.com/{'win?bonus=%d&x=1' % i if i % 3 == 0 else 'page/%d' % i}", int(i % 3 == 0)) for i in range(1200)]
    pages = [
        (1, "https://A.Example.NET/en/1"), (2, "http://b.net/de?x"), (3, "http://b.net"), (4, "http://net/x"), (5, None),
        (6, "no scheme"), (7, "http://example.com/de/1#a"), (8, "http://notexample.com/de/1"), (9, "http://x.org/fr/"),
        (10, "http://site1.example.com/win?bonus=77&x=1"), (11, "http://site3.example.com/page/4242"),
    ]
    found = url_filter.judged_urls(
        spark.createDataFrame(pages, "page_id long, url string"),
        spark.createDataFrame(known if labelled else [("http://a.b/", None)], "url string, blocked int"),
    )
    rows = {r.page_id: r for r in found.collect()}
    assert (rows[1].host, rows[1].path, rows[1].rule, rows[1].verdict) == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert (rows[2].host, rows[2].path, rows[2].rule, rows[2].verdict) == ("b.net", "/de", "net/", "block")
    assert [rows[i].rule for i in (3, 4, 5, 6, 7, 8, 9)] == [None, "net/", None, None, "example.com/de/", None, "org/fr/"]
    assert (rows[5].host, rows[5].path, rows[6].host) == ("", "", "")
    assert (rows[10].verdict, rows[11].verdict) == (("block" if labelled else "allow"), "allow")


@pytest.mark.parametrize("left_out", ["casino-win", "cheap-pills", "free-bets"])
def test_unwanted_hosts_are_blocked_without_their_own_labels(spark, data_dir, left_out):
    """Over the pages that no rule decides, fewer are judged wrongly than if all were allowed."""
    pages = spark.read.parquet(str(data_dir / "sf0.1" / "pages.parquet")).select("page_id", "url")
    is_left_out = F.coalesce(F.contains(F.col("url"), F.lit(left_out)), F.lit(False))
    known = url_filter.labelled_by_words(pages.where(~is_left_out))
    truth = url_filter.labelled_by_words(pages).distinct()
    judged = url_filter.judged_urls(pages, known).where("rule IS NULL").join(pages, "page_id").join(truth, "url")
    count = {(r.left_out, r.blocked, r.verdict): r.n for r in judged.groupBy(is_left_out.alias("left_out"), "blocked", "verdict").agg(F.count("*").alias("n")).collect()}
    missed, caught = count.get((True, 1, "allow"), 0), count.get((True, 1, "block"), 0)
    wrong = sum(n for (_, blocked, verdict), n in count.items() if blocked == 0 and verdict == "block")
    assert caught > missed + wrong, count
