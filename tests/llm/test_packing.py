"""Packing of made-up lengths and texts: nothing overfull, short pieces tight, and every text read back from its tokens."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from pitchside.llm import packing

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def loads(histogram: np.ndarray) -> dict[int, list[int]]:
    """The lengths in each sequence, read off the plan."""
    plan = packing.packing_plan(histogram)
    rows, found = sorted(plan.rows), defaultdict(list)
    for k, (length, first, sequence) in enumerate(rows):
        end = rows[k + 1][1] if k + 1 < len(rows) and rows[k + 1][0] == length else int(histogram[length])
        for n in range(first, end):
            found[sequence + n - first].append(length)
    assert sorted(found) == list(range(plan.sequences))
    return found


@pytest.mark.parametrize("max_length", [1, 2, 7, 64, 255, 301, 512, 2048])
def test_no_sequence_is_overfull(max_length):
    rng = np.random.default_rng(max_length)
    for spread in (0.05, 0.4, 2.0):
        lengths = np.clip(rng.exponential(spread * max_length, 3000).astype(int), 1, max_length)
        histogram = np.bincount(lengths, minlength=max_length + 1)
        found = loads(histogram)
        assert sorted(x for pieces in found.values() for x in pieces) == sorted(lengths.tolist())
        assert max(map(sum, found.values())) <= max_length


@pytest.mark.parametrize(("length", "count", "sequences"), [(1, 4096, 2), (9, 22_700, 100), (2048, 50, 50), (1024, 51, 26), (1025, 51, 51), (683, 9, 5)])
def test_equal_lengths_fill_as_few_sequences_as_possible(length, count, sequences):
    histogram = np.zeros(2049, np.int64)
    histogram[length] = count
    assert len(loads(histogram)) == sequences


def test_mixed_lengths_come_near_the_least_number():
    rng = np.random.default_rng(5)
    for scale in (12, 150, 600):
        lengths = np.clip(rng.exponential(scale, 40_000).astype(int), 1, 2048)
        assert len(loads(np.bincount(lengths, minlength=2049))) <= 1.003 * lengths.sum() / 2048 + 2


def test_sequences_hold_every_text(spark, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "GROUP_ROWS", 3)
    rng = random.Random(2)
    texts = [None, "", "a", "a", *(" ".join(rng.choices(["stone", "river", " ember,", "déjà"], k=rng.choice([2, 30, 400]))) for _ in range(40))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    pieces = defaultdict(dict)
    for r in packing.training_sequences(docs, 128, VOCABULARY).collect():
        assert 0 < len(r.ids) <= 128 and r.offsets[0] == 0
        for doc, piece, begin, end in zip(r.doc_ids, r.pieces, r.offsets, [*r.offsets[1:], len(r.ids)], strict=True):
            pieces[doc][piece] = r.ids[begin:end]
    decode = Tokenizer.from_file(VOCABULARY).decode
    for i, text in enumerate(texts):
        ids = [x for k in range(len(pieces[i])) for x in pieces[i][k]]
        assert ids[-1] == 0 and decode(ids[:-1], skip_special_tokens=False) == (text or "")
    assert packing.training_sequences(docs.limit(0), 128, VOCABULARY).count() == 0
