"""Whitening of vectors made up for these tests, against sums of Python integers."""

from __future__ import annotations

import numpy as np
import pytest

from pitchside.llm import whitening


@pytest.fixture(scope="module")
def vectors(spark):
    """Usable vectors of which some repeat, odd ones, and extra columns whose names the job uses itself."""
    rng = np.random.default_rng(8)
    x = (rng.normal(size=(300, 12)) * np.linspace(0.1, 2, 12) + rng.normal(size=12)).astype(np.float32)
    x[5], x[40] = x[4], -200.0
    odd = [None, [], [1.0, 2.0], [float("nan")] * 12, [float("inf")] * 12, [None] + [1.0] * 11]
    rows = [(i, v.tolist(), "a", 7) for i, v in enumerate(x)] + [(1000 + i, v, None, None) for i, v in enumerate(odd)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, id string, n int").repartition(3), x


def test_sums_of_products_are_exact():
    rng = np.random.default_rng(1)
    for largest in (1, 5, 1 << 12, 1 << 40):
        x = rng.integers(-largest, largest, (130, 5))
        full = np.hstack([x, np.ones((130, 1), np.int64)]).astype(object)
        assert (whitening.product_sums(x) == full.T @ full).all()


def test_whitened_values(vectors, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 64)
    df, x = vectors
    whole = [[int(np.floor(float(c) * 1024)) + 100_000 for c in v] for v in x]
    n, sums = len(whole), [sum(c) for c in zip(*whole, strict=True)]
    away = np.array([[n * c - s for c, s in zip(v, sums, strict=True)] for v in whole], object)
    covariance = (away.T @ away / n**3).astype(float)
    variances = np.sort(np.linalg.eigvalsh(covariance))[::-1]
    rows = whitening.whitened_vectors(df, components=5).collect()
    assert sorted((r.vec_id, r.component) for r in rows) == [(i, k) for i in range(n) for k in range(1, 6)]
    found = np.zeros((n, 5))
    for r in rows:
        found[r.vec_id, r.component - 1] = r.whitened
        assert (r.n, int(r.deviation)) == (n, sum(d * d for d in away[r.vec_id]))
        assert r.explained == pytest.approx(variances[r.component - 1] / variances.sum(), rel=1e-9)
        assert r.identity_error < 1e-9
    assert np.allclose(found.T @ found / n, np.eye(5), atol=1e-9)
    # Directions are eigenvectors: covariances with the entries are parallel to them.
    directions = (away / n).astype(float).T @ found / n / np.sqrt(variances[:5])
    assert np.allclose(covariance @ directions, directions * variances[:5], atol=1e-6 * variances[0])


def test_vectors_without_variance(spark, vectors):
    rows = whitening.whitened_vectors(spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0])], "vec_id long, embedding array<double>")).collect()
    assert [(r.whitened, r.explained, int(r.deviation), r.identity_error) for r in rows] == [(None, 0.0, 0, 0.0)] * 4
    for none in (vectors[0].filter("vec_id < 0"), vectors[0].filter("vec_id = 1000")):
        assert whitening.whitened_vectors(none).count() == 0
