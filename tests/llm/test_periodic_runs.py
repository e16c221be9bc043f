"""Periodic runs of texts made up for these tests, against a comparison of all words at all distances."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from pitchside.llm.periodic_runs import periodic_runs, run_digests


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and period of every run."""
    numbers = {w: i for i, w in enumerate(dict.fromkeys(words))}
    x, found = np.array([numbers[w] for w in words]), {}
    for period in range(1, len(words) // 4 + 1):
        same = np.concatenate([[0], x[:-period] == x[period:], [0]])
        edges = np.flatnonzero(np.diff(same)).tolist()
        for start, end in zip(edges[::2], edges[1::2], strict=True):
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period - start), period)
    return sorted((*k, p) for k, p in found.items())


def repeating(rng: random.Random) -> str:
    """Few different words, of which many stretches repeat."""
    size, kinds, words = rng.choice([3, 30, 200, 900]), rng.choice([1, 2, 4]), []
    while len(words) < size:
        period = [str(rng.randrange(kinds)) for _ in range(rng.choice([1, 2, 3, 7, 8, 15, 16, 17, 33, 64]))]
        words += (period * 7)[: len(period) * rng.choice([1, 3, 4, 6]) + rng.randrange(len(period))]
    return rng.choice([" ", "\t\n", "  "]).join(words)


def test_runs_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", " \n ", "a", "a a a a a", "a a a a a a", "x " + "ab cd " * 4, "no word here repeats", " été" * 9]
    texts += [repeating(rng) for _ in range(250)]
    # A long text with a long period, and copies side by side, which must not run into one another.
    long = [str(rng.randrange(5000)) for _ in range(3000)]
    texts += [" ".join(long * 5 + long[:100]), "q r s", "q r s", "q r s", "q r s"]
    rows = [(i, t, "a", 0) for i, t in enumerate(texts)] + [(7, texts[7], None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, runs int").coalesce(1)
    found = periodic_runs(docs)
    got = found.collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    digests = {r.doc_id: r for r in run_digests(found).collect()}
    for r in got:
        words = words_of(texts[r.doc_id])
        want = all_runs(words)
        assert [(x.start, x.length, x.period) for x in r.runs] == want
        repeated = {k for start, length, period in want for k in range(start + period, start + length)}
        kept = " ".join(w for k, w in enumerate(words) if k not in repeated)
        assert r.collapsed == kept
        d = digests[r.doc_id]
        listed = "".join(f"{a},{b},{c}\n" for a, b, c in want)
        assert (d.n_runs, d.runs_sha256) == (len(want), hashlib.sha256(listed.encode()).hexdigest())
        assert d.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()
        first = min(want, key=lambda x: (-x[1], x[0], x[2]), default=(None,) * 3)
        assert (d.start, d.length, d.period) == first
        assert d.exponent_milli == (1000 * first[1] // first[2] if want else None)
    assert periodic_runs(docs.limit(0)).count() == 0
