"""Near-duplicate embeddings by tiled comparison in the order of principal components.

Vectors are turned so that their leading numbers hold most of what tells them
apart. Two tiles of vectors are compared on these first; by Cauchy-Schwarz, the
rest adds at most the product of the two rests' lengths. Pairs that cannot reach
the threshold are dropped there, and only the few others are summed up in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.components import connected_components, local_components
from pitchside.llm.storage import stored

#: Vectors in a tile.
TILE_ROWS = 4096
#: What single precision may err by, at most, in a first bound.
SLACK = 1e-4


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """The axes of the unit vectors' largest moments first, from sums as large as one vector squared."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            x = _units(batch.column(0))
            total = total + x.T @ x
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(list(total))], names=["i", "row"])

    rows = vectors.select("embedding").mapInArrow(moments, "i long, row array<double>").groupBy("i").agg(
        *[F.sum(F.col("row")[j]).alias(str(j)) for j in range(_width(vectors))]
    )
    table = rows.toPandas().sort_values("i").drop(columns="i").to_numpy()
    return np.linalg.eigh(table)[1][:, ::-1]


def _width(vectors: DataFrame) -> int:
    row = vectors.select(F.size("embedding")).first()
    return row[0] if row else 0


def _units(column: pa.Array) -> np.ndarray:
    x = np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _rest(turned: np.ndarray, k: int) -> np.ndarray:
    """Lengths of what follows the first ``k`` numbers of each vector."""
    return np.sqrt((turned[:, k:] ** 2).sum(1))


def near_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float, lead: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of unit vectors whose cosine is at least ``threshold``, some rows of ``a`` at a time."""
    ta, tb = a @ axes, b @ axes
    bounds = [*range(lead, a.shape[1], 16), a.shape[1]]
    first = np.column_stack([ta[:, :lead], _rest(ta, lead)]).astype(np.float32)
    second = np.column_stack([tb[:, :lead], _rest(tb, lead)]).astype(np.float32).T
    for row in range(0, len(a), 512):
        i, j = np.nonzero(first[row : row + 512] @ second >= threshold - SLACK)
        i += row
        reached = np.einsum("ij,ij->i", ta[i, :lead], tb[j, :lead])
        for k, upto in zip(bounds[:-1], bounds[1:], strict=True):
            reached += np.einsum("ij,ij->i", ta[i, k:upto], tb[j, k:upto])
            may = reached + _rest(ta, upto)[i] * _rest(tb, upto)[j] >= threshold - 1e-9
            i, j, reached = i[may], j[may], reached[may]
        exact = np.einsum("ij,ij->i", a[i], b[j]) >= threshold
        yield i[exact], j[exact]


def _is_number(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))


def near_duplicates(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.9, lead: int = 24
) -> DataFrame:
    """One row per input row: ``(id, n_links, component_id, kept)``.

    ``n_links`` counts the other vectors with a cosine of at least ``threshold``;
    ``component_id`` is the smallest id reachable over such links. Vectors that
    are null, all zeros or hold a null or non-finite number link with nothing, as
    do those of another length than most. Equal vectors are compared once, for
    all their copies. Rows must have distinct integer ids.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("embedding"))
    sound = F.coalesce(F.forall("embedding", _is_number) & F.exists("embedding", lambda x: x != 0), F.lit(False))
    length = rows.filter(sound).groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.withColumn("sound", sound & (F.size("embedding") == (length["n"] if length else 0)))
    good = rows.filter("sound").select("id", "embedding")
    classes = stored(
        good.groupBy("embedding").agg(F.min("id").alias("class"), F.count("*").alias("copies")), "vector-classes"
    )
    members = good.join(classes, "embedding").select("id", "class", "copies")
    total = classes.count()
    if not total:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    axes = principal_axes(classes)
    tiles = -(-total // TILE_ROWS)

    def tiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send each vector to the meetings of its tile with every tile."""
        for batch in batches:
            ids = batch.column(0).to_numpy()
            own = pd.util.hash_array(ids.astype(np.int64)) % tiles
            place = np.repeat(np.arange(len(ids)), tiles)
            other = np.tile(np.arange(tiles), len(ids))
            mine = own[place].astype(np.int64)
            take = pa.array(place)
            columns = [pa.array(np.minimum(mine, other)), pa.array(np.maximum(mine, other)), pa.array(mine)]
            yield pa.RecordBatch.from_arrays(
                columns + [batch.column(c).take(take) for c in range(3)], names=["i", "j", "own", "class", "copies", "embedding"]
            )

    def compared(key: tuple, table: pa.Table) -> pa.Table:
        i, j = (k.as_py() for k in key)
        own = table["own"].to_numpy()
        table = table.take(pa.array(np.argsort(own != i, kind="stable")))
        x = _units(table["embedding"].combine_chunks())
        ids, copies = table["class"].to_numpy(), table["copies"].to_numpy()
        split = int((own == i).sum()) if i != j else 0
        links, ends = np.zeros(len(x), np.int64), [[np.empty(0, np.int64)] * 2]
        for a, b in near_pairs(x[:split] if split else x, x[split:], axes, threshold, lead):
            b = b + split
            a, b = a[a != b], b[a != b]
            links += np.bincount(a, copies[b], len(x)).astype(np.int64)
            if split:
                links += np.bincount(b, copies[a], len(x)).astype(np.int64)
            # Keep one edge for each vector, to what it is connected with.
            root = local_components(len(x), a, b)
            moved = np.flatnonzero(root != np.arange(len(x)))
            ends.append([moved, root[moved]])
        root = local_components(len(x), *(np.concatenate(side) for side in zip(*ends, strict=True)))
        some = links > 0
        return pa.table({"class": ids[some], "links": links[some], "near": ids[root[some]]})

    found = stored(
        classes.select("class", "copies", "embedding")
        .mapInArrow(tiled, f"i long, j long, own long, class long, copies long, embedding {classes.schema['embedding'].dataType.simpleString()}")
        .groupBy("i", "j")
        .applyInArrow(compared, "class long, links long, near long"),
        "vector-links",
    )
    links = found.groupBy("class").agg(F.sum("links").alias("links"))
    component = connected_components(found.select(F.col("class").alias("a"), F.col("near").alias("b")))
    known = (
        members.join(links, "class", "left")
        .join(component, F.col("class") == F.col("node"), "left")
        .select(
            "id",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "class").alias("component_id"),
        )
    )
    others = rows.filter("NOT sound").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return known.unionByName(others).select(
        F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.9 or more."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
