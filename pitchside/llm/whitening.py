"""Whitening of embeddings with exact sums from bit planes.

Entries become whole numbers. In a block of rows, each dimension is shifted to
start at 0 and cut into bit planes, with one bit of every row packed into
machine words. Two planes share as many rows as the ones in their AND; weighted
by both places and added up, these counts are the exact sum of products of two
dimensions. A constant 1 takes part as one more dimension, so the same counts
also give the number of rows and each dimension's sum.

Blocks are added up as whole numbers, and so is the mean taken out. Only the
finished covariance becomes floating-point, for its eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Steps of a whole number in an entry of 1, and where 0 lies.
STEPS, ZERO = 1024, 100_000
#: Larger entries count as this many steps, so that sums of products stay within 38 digits.
LARGEST = 1 << 40
#: Rows whose bit planes are compared at once.
BLOCK_ROWS = 1 << 16


def whole_numbers(entries: np.ndarray) -> np.ndarray:
    """``floor(1024 * c) + 100000`` for each entry, as a double."""
    steps = np.floor(entries.astype(np.float64) * STEPS)
    return np.clip(steps, -LARGEST, LARGEST).astype(np.int64) + ZERO


def product_sums(x: np.ndarray) -> np.ndarray:
    """Sums of products of all pairs of columns of ``x`` and of a column of ones after them, as Python integers."""
    x = np.hstack([x, np.ones((len(x), 1), np.int64)])
    low = x.min(0)
    low[-1] = 0
    shifted = (x - low).T
    bits = np.maximum([int(m).bit_length() for m in shifted.max(1)], 1)
    column = np.repeat(np.arange(len(bits)), bits)
    place = np.arange(len(column)) - np.repeat(np.cumsum(bits) - bits, bits)
    rows = -(-len(x) // 64) * 64
    planes = np.zeros((len(column), rows // 64), np.uint64)
    for k, (d, b) in enumerate(zip(column.tolist(), place.tolist(), strict=True)):
        packed = np.packbits((shifted[d] >> b & 1).astype(np.uint8))
        planes[k].view(np.uint8)[: len(packed)] = packed
    starts = np.cumsum(bits) - bits
    # Counts times weights fit 64 bits unless entries are very large.
    kind = np.int64 if 2 * int(bits.max()) + len(x).bit_length() < 63 else object
    weights = np.array([1 << b for b in place.tolist()], kind)
    sums = np.zeros((len(bits), len(bits)), object)
    for k, plane in enumerate(planes):
        d = column[k]
        first = starts[d]
        together = np.bitwise_count(planes[first:] & plane).sum(1, dtype=np.int64)
        sums[d, d:] += np.add.reduceat(together.astype(kind) * weights[first:], starts[d:] - first) * weights[k]
    sums = np.triu(sums) + np.triu(sums, 1).T
    # Back from shifted columns: x = shifted + low * 1.
    low = low.astype(object)
    return sums + np.outer(low, sums[-1]) + np.outer(sums[-1], low) + np.outer(low, low) * len(x)


def _matrix(column: pa.ListArray) -> np.ndarray:
    """Vectors of one length, without nulls, as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Whole numbers of the vectors in blocks of about ``BLOCK_ROWS`` rows."""
    held, rows = [], 0
    for batch in batches:
        if len(batch):
            held.append(whole_numbers(_matrix(batch.column(0))))
            rows += len(batch)
        if rows >= BLOCK_ROWS:
            yield np.vstack(held)
            held, rows = [], 0
    if held:
        yield np.vstack(held)


def scatter(vectors: DataFrame) -> np.ndarray:
    """:func:`product_sums` over all rows of ``vectors``, one column of vectors of equal length."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for x in _blocks(batches):
            total = total + product_sums(x)
        if isinstance(total, np.ndarray):
            i, j = np.triu_indices(len(total))
            values = pa.array([str(v) for v in total[i, j]])
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), values], names=["i", "j", "v"])

    parts = vectors.mapInArrow(add_up, "i int, j int, v string")
    # One row for each pair of dimensions, however many vectors there are.
    rows = parts.groupBy("i", "j").agg(F.sum(F.col("v").cast("decimal(38,0)")).alias("v")).collect()
    sums = np.zeros([1 + max((r.i for r in rows), default=0)] * 2, object)
    for r in rows:
        sums[r.i, r.j] = sums[r.j, r.i] = int(r.v)
    return sums


@dataclass
class Whitening:
    """What turns whole-numbered vectors into whitened ones: count, sums, and one column for each component."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    @classmethod
    def of(cls, sums: np.ndarray, components: int) -> Whitening:
        n, s = int(sums[-1, -1]), sums[:-1, -1]
        centred = n * sums[:-1, :-1] - np.outer(s, s)
        # A quotient of two Python integers is rounded once.
        covariance = np.array([[v / (n * n) for v in row] for row in centred], np.float64)
        variances, directions = np.linalg.eigh(covariance)
        variances, directions = variances[::-1][:components], directions[:, ::-1][:, :components]
        # Either sign is right; the largest entry of a direction is made positive, so that reruns agree.
        largest = np.abs(directions).argmax(0)
        directions = directions * np.sign(directions[largest, np.arange(directions.shape[1])])
        trace = float(np.trace(covariance))
        # Components without variance beyond rounding can't be scaled to 1.
        flat = variances <= len(covariance) * np.finfo(float).eps * trace
        variances = np.where(flat, np.nan, variances)
        return cls(n, s, directions, variances, np.where(flat, 0.0, variances / trace if trace else 0.0))

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """``n * x - S``: each entry's distance from the mean, n times; exact."""
        mean = np.array([int(v) // self.n for v in self.sums], np.int64)
        rest = np.array([int(v) % self.n for v in self.sums], np.int64)
        from_mean = x - mean
        if int(np.abs(from_mean).max(initial=0) + 1) * self.n >= 1 << 63:
            from_mean = from_mean.astype(object)
        return from_mean * self.n - rest

    def whitened(self, deviations: np.ndarray) -> np.ndarray:
        return (deviations.astype(np.float64) / self.n) @ self.directions / np.sqrt(self.variances)


def _squares(deviations: np.ndarray) -> list[int]:
    """The sum of squares of each row, exact."""
    largest = int(np.abs(deviations).max(initial=0))
    if largest * largest * max(1, deviations.shape[1]) >= 1 << 63:
        deviations = deviations.astype(object)
    return [int(v) for v in (deviations * deviations).sum(1)]


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, vector)`` of the rows that can be whitened together."""
    finite = F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).filter(finite & (F.size("vector") > 0))
    length = F.size("vector")
    usual = rows.groupBy(length.alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.filter(length == (usual["length"] if usual else 0))


def whitened_vectors(vectors: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row for each vector and component: ``(id, component, n, deviation, whitened, explained, identity_error)``.

    Rows are left out whose vector is null or empty, holds null or non-finite
    entries, or has another length than most. All others are fitted and whitened,
    repeated ones each time. ``component`` counts from 1 by falling variance.
    ``deviation`` is the sum of squares of n times the distance from the mean; it
    is null where it has over 38 digits. ``identity_error`` is the largest entry
    by which the whitened values' measured covariance differs from the identity.
    A component without variance, as where all vectors are equal, has null as its
    whitened value and no part in that error. An empty table gives no rows. Other
    columns are ignored.
    """
    spark = vectors.sparkSession
    rows = usable_vectors(vectors, id_col, vector_col)
    kind = rows.schema["id"].dataType.simpleString()
    schema = (
        f"id {kind}, component int, n long, deviation string, whitened double, explained double"
    )
    sums = scatter(rows.select("vector"))
    if not sums[-1, -1]:
        empty = spark.createDataFrame([], schema)
        return _named(empty, id_col, 0.0)
    fit = Whitening.of(sums, components)
    known = np.flatnonzero(~np.isnan(fit.variances))

    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(known) + 1, len(known) + 1))
        for x in _blocks(batches):
            w = np.hstack([fit.whitened(fit.deviations(x))[:, known], np.ones((len(x), 1))])
            total += w.T @ w
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()])], names=["sums"])

    # Sums of products of eight numbers a row, added up by entry.
    entries = rows.select("vector").mapInArrow(squares, "sums array<double>").select(F.posexplode("sums").alias("k", "v"))
    found = {r.k: r.v for r in entries.groupBy("k").agg(F.sum("v").alias("v")).collect()}
    measured = np.array([found[k] for k in range(len(found))]).reshape(len(known) + 1, -1) / fit.n
    covariance = measured[:-1, :-1] - np.outer(measured[-1, :-1], measured[-1, :-1])
    error = float(np.abs(covariance - np.eye(len(known))).max(initial=0))

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shown = fit.directions.shape[1]
        for batch in batches:
            if not len(batch):
                continue
            away = fit.deviations(whole_numbers(_matrix(batch.column(1))))
            of = np.repeat(np.arange(len(batch)), shown)
            values = fit.whitened(away).ravel()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(of)),
                    pa.array(np.tile(np.arange(1, shown + 1, dtype=np.int32), len(batch))),
                    pa.array(np.full(len(of), fit.n)),
                    pa.array([str(v) for v in _squares(away)]).take(pa.array(of)),
                    pa.array(values, mask=np.isnan(values)),
                    pa.array(np.tile(fit.explained, len(batch))),
                ],
                names=["id", "component", "n", "deviation", "whitened", "explained"],
            )

    return _named(rows.mapInArrow(whiten, schema), id_col, error)


def _named(rows: DataFrame, id_col: str, error: float) -> DataFrame:
    exact = F.col("deviation").try_cast("decimal(38,0)")
    return rows.select(
        F.col("id").alias(id_col), "component", "n", exact.alias("deviation"), "whitened", "explained", F.lit(error).alias("identity_error")
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding; a deviation too large for a long is null."""
    found = whitened_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
