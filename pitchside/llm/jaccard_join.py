"""Texts that share most of their word n-grams, joined over prefix trees.

All n-grams get one global order, rare ones first. Two sets as similar as asked
for must share one of their first few n-grams, so those alone say which texts can
be linked at all. Texts that share one by chance are told apart by counting each
set's n-grams in a few cells: two sets differ in no fewer n-grams than their counts
do, added up over the cells. What remains are mostly true copies. Their whole sets are then stored in a trie, common n-grams first, where near
copies share long paths. A search carries its overlap down the shared path once
for all sets below, and leaves a subtree as soon as the lengths that remain
cannot make up for what it has missed.

Only components are asked for, so a search also skips subtrees whose texts are
all connected with its own text already. Equal sets are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.components import connected_components, local_components
from pitchside.llm.storage import stored
from pitchside.llm.textbytes import Words, lowered, mixed, text_slices

#: N-grams are counted in so many buckets; the order needs no exact counts.
COUNTERS = 1 << 20
#: Cells in which each set's n-grams are counted, up to 255.
CELLS = 256
#: About so many first n-grams meet in one group.
GROUP_GRAMS = 2_000_000
#: If more texts than this share one of their first n-grams, all are candidates without a look at their cells.
HOT_TEXTS = 1024
#: A trie holds no more texts than two tiles.
TILE_TEXTS = 1024

#: What a group gets of each batch: first n-grams with their texts, the texts, edges known already, and the n-grams that
#: travel for several texts.
PARTS = ("grams", "docs", "ids", "sizes", "a", "b", "common", "cells")


def ngram_hashes(data: np.ndarray, starts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every n-gram of a slice; a text of fewer words has all its words as one."""
    words = Words(lowered(data), starts)
    hashes = words.hashes()
    counts = np.diff(words.first)
    grams = np.zeros(len(hashes), np.uint64)
    for k in range(n):
        # Words past the end count as nothing, which only texts shorter than n see.
        part = np.zeros(len(hashes), np.uint64)
        inside = np.arange(len(hashes)) + k < words.first[1:][words.text]
        part[inside] = hashes[np.flatnonzero(inside) + k]
        grams = mixed(grams * np.uint64(3) + part + np.uint64(k))
    last = words.first[1:] - np.minimum(n - 1, np.maximum(counts - 1, 0))
    whole = np.arange(len(hashes)) < last[words.text]
    return words.text[whole], grams[whole]


def gram_counts(rows: DataFrame, n: int) -> np.ndarray:
    """How many n-grams fall in each counter, over all texts."""
    width = COUNTERS // 64

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, data, starts in text_slices(batch, "text"):
                total += np.bincount((ngram_hashes(data, starts, n)[1] % COUNTERS).astype(np.int64), minlength=COUNTERS)
        blobs = [x.astype(np.int32).tobytes() for x in np.minimum(total, 2**31 - 1).reshape(64, width)]
        yield pa.RecordBatch.from_arrays([pa.array(range(64)), pa.array(blobs)], names=["part", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(width, np.int64)
        for blob in table["counts"]:
            total += np.frombuffer(blob.as_buffer(), np.int32)
        return pa.table({"part": table["part"].slice(0, 1), "counts": [np.minimum(total, 2**40).tobytes()]})

    parts = (
        rows.select("text")
        .mapInArrow(count, "part long, counts binary")
        .groupBy("part")
        .applyInArrow(add, "part long, counts binary")
        .toPandas()
    )
    total = np.zeros((64, width), np.int64)
    for part, blob in zip(parts["part"], parts["counts"], strict=True):
        total[part] = np.frombuffer(blob, np.int64)
    return total.ravel()


class GramOrder:
    """Gives each n-gram a number that puts rare ones first: 20 bits of rank by count, then 44 of hash."""

    def __init__(self, counts: np.ndarray):
        self.rank = np.unique(counts, return_inverse=True)[1].astype(np.uint32)

    def sets(self, data: np.ndarray, starts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The distinct numbers of each text in order, and where each text's begin."""
        text, grams = ngram_hashes(data, starts, n)
        numbers = (self.rank[(grams % COUNTERS).astype(np.int64)].astype(np.uint64) << np.uint64(44)) | (grams >> np.uint64(20))
        order = np.argsort(numbers)
        order = order[np.argsort(text[order], kind="stable")]
        text, numbers = text[order], numbers[order]
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (numbers[1:] != numbers[:-1])
        return numbers[new], np.searchsorted(text[new], np.arange(len(starts)))


def gram_sets(rows: DataFrame, order, n: int, percent: int) -> DataFrame:
    """``(id, n, s1, s2, first, cells)``: of each set, the size, a 128-bit signature, the n-grams one of which a
    similar set shares, and the counts by cell."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, starts in text_slices(batch, "text"):
                numbers, at = order.value.sets(data, starts, n)
                sizes = np.diff(at)
                full = np.append(np.uint64(0), np.cumsum(mixed(numbers), dtype=np.uint64))
                other = np.append(np.uint64(0), np.cumsum(mixed(~numbers), dtype=np.uint64))
                needed = -(-sizes * percent // 100)
                lengths = np.where(sizes > 0, sizes - needed + 1, 0)
                ends = np.cumsum(lengths)
                take = np.repeat(at[:-1] - ends + lengths, lengths) + np.arange(ends[-1])
                cell = np.repeat(np.arange(len(sizes)), sizes) * CELLS + (numbers % CELLS).astype(np.int64)
                cells = np.minimum(np.bincount(cell, minlength=len(sizes) * CELLS), 255).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(sizes, pa.int64()),
                        pa.array((full[at[1:]] - full[at[:-1]]).view(np.int64)),
                        pa.array((other[at[1:]] - other[at[:-1]]).view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(numbers[take].view(np.int64))),
                        pa.array([x.tobytes() for x in cells.reshape(-1, CELLS)], pa.binary()),
                    ],
                    names=["id", "n", "s1", "s2", "first", "cells"],
                )

    return rows.select("id", "text").mapInArrow(build, "id long, n long, s1 long, s2 long, first array<long>, cells binary")


def candidate_edges(sets: DataFrame, groups: int, percent: int) -> DataFrame:
    """``(a, b)``: edges that connect at least all pairs of sets that can be similar enough."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, first, cells = (batch.column(c) for c in range(4))
            ids, sizes = ids.to_numpy(), sizes.to_numpy()
            doc = np.repeat(np.arange(len(ids)), first.value_lengths().to_numpy())
            grams = first.flatten().to_numpy()
            order = np.argsort(grams, kind="stable")
            grams, doc = grams[order], doc[order]
            begin = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])) if len(grams) else order
            counts = np.diff(np.append(begin, len(grams)))
            # A very frequent n-gram connects its texts here and travels once for all of them.
            hot = np.repeat(counts > 64, counts)
            lead = np.zeros(len(grams), bool)
            lead[begin] = True
            owner = np.repeat(doc[begin], counts)
            pairs = np.unique(np.stack([owner, doc], 1)[hot & ~lead], axis=0)
            common = grams[hot & lead]
            common_part = mixed(common.view(np.uint64)) % np.uint64(groups)
            grams, doc = grams[~hot | lead], doc[~hot | lead]
            part = (mixed(grams.view(np.uint64)) % np.uint64(groups)).astype(np.int64)
            for g in range(groups):
                mine = part == g
                a, b = pairs[pairs[:, 1] % groups == g].T
                used = np.unique(np.concatenate([doc[mine], a, b]))
                if len(used):
                    blobs = [
                        grams[mine],
                        np.searchsorted(used, doc[mine]),
                        ids[used],
                        sizes[used],
                        np.searchsorted(used, a),
                        np.searchsorted(used, b),
                        common[common_part == g],
                    ]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([g]),
                            *[pa.array([x.astype(np.int64).tobytes()]) for x in blobs],
                            pa.array([b"".join(cells.take(pa.array(used)).to_pylist())]),
                        ],
                        names=["part", *PARTS],
                    )

    def meet(table: pa.Table) -> pa.Table:
        def read(name: str) -> np.ndarray:
            return np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in table[name]])

        def moved_by(shift: np.ndarray, name: str) -> np.ndarray:
            places = read(name)
            places += np.repeat(shift, [len(x.as_buffer()) // 8 for x in table[name]])
            return places

        counts = np.array([len(x.as_buffer()) // 8 for x in table["ids"]])
        shift = np.cumsum(counts) - counts
        ids, sizes = read("ids"), read("sizes")
        ends = [(moved_by(shift, "a"), moved_by(shift, "b"))]
        grams, doc = read("grams"), moved_by(shift, "docs")
        order = np.argsort(grams, kind="stable")
        grams, doc = grams[order], doc[order]
        begin = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])) if len(grams) else order
        counts = np.diff(np.append(begin, len(grams)))
        rank = np.arange(len(grams)) - np.repeat(begin, counts)
        # A text that travels for others does not show their sizes and cells, so all are candidates.
        hot = np.repeat((counts > HOT_TEXTS) | np.isin(grams[begin], read("common")), counts)
        ends.append((np.repeat(doc[begin], counts)[hot], doc[hot]))
        # Only texts that share an n-gram need their cells; most share none.
        del grams, order
        sharing = np.zeros(len(ids), bool)
        sharing[doc[np.repeat(counts > 1, counts) & ~hot]] = True
        row = np.cumsum(sharing) - 1
        blobs = [np.frombuffer(x.as_buffer(), np.uint8).reshape(-1, CELLS) for x in table["cells"]]
        cells = np.concatenate([x[mine] for x, mine in zip(blobs, np.split(sharing, shift[1:]), strict=True)])
        # Each row meets those before it that have the same n-gram, so many pairs at a time that arrays stay small.
        rows = np.flatnonzero((rank > 0) & ~hot)
        upto = np.cumsum(rank[rows])
        for chunk in np.split(rows, np.searchsorted(upto, np.arange(1 << 16, upto[-1], 1 << 16))) if len(rows) else []:
            times = rank[chunk]
            back = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + 1
            a = np.repeat(doc[chunk], times)
            b = doc[np.repeat(chunk, times) - back]
            small, large = np.minimum(sizes[a], sizes[b]), np.maximum(sizes[a], sizes[b])
            near = 100 * small >= percent * large
            a, b = a[near], b[near]
            # Jaccard >= p leaves at most (1 - p) / (1 + p) of both sizes to differ in.
            x, y = cells[row[a]], cells[row[b]]
            differ = (np.maximum(x, y) - np.minimum(x, y)).sum(1, dtype=np.int64)
            near = differ * (100 + percent) <= (100 - percent) * (sizes[a] + sizes[b])
            ends.append((a[near], b[near]))
        root = local_components(len(ids), *(np.concatenate(side) for side in zip(*ends, strict=True)))
        moved = root != np.arange(len(ids))
        return pa.table({"a": ids[moved], "b": ids[root[moved]]})

    return (
        sets.select("id", "n", "first", "cells")
        .mapInArrow(deal, "part long, " + ", ".join(f"{c} binary" for c in PARTS))
        .groupBy("part")
        .applyInArrow(meet, "a long, b long")
    )


class Trie:
    """Sorted sets as a tree of shared beginnings; each node covers a range of the sets in lexical order.

    Long stretches are cut into several nodes, so that a search can leave them early.
    """

    longest = 256

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        shared = [0]
        for x, y in zip(sets[:-1], sets[1:], strict=True):
            m = min(len(x), len(y))
            differ = np.flatnonzero(x[:m] != y[:m])
            shared.append(int(differ[0]) if len(differ) else m)
        self.shared = np.array(shared)
        self.sizes = np.array([len(x) for x in sets])
        self.root = self._node(0, len(sets), 0)

    def _node(self, low: int, high: int, depth: int) -> tuple[int, int, int, np.ndarray]:
        """(low, high, depth at its end, its n-grams)"""
        end = int(self.shared[low + 1 : high].min()) if high - low > 1 else len(self.sets[low])
        end = min(end, depth + self.longest)
        return low, high, end, self.sets[low][depth:end]

    def children(self, node: tuple[int, int, int, np.ndarray]) -> list[tuple[int, int, int, np.ndarray]]:
        low, high, end, _ = node
        cuts = (np.flatnonzero(self.shared[low + 1 : high] == end) + low + 1).tolist()
        return [self._node(a, b, end) for a, b in zip([low, *cuts], [*cuts, high], strict=True)]


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For distinct sets in lexical order: a component number for each, by links of Jaccard similarity >= percent / 100."""
    trie = Trie(sets)
    component = np.arange(len(sets))
    for query in range(1, len(sets)):
        own = sets[query]
        size = len(own)
        stack = [(trie.root, 0)]
        while stack:
            node, overlap = stack.pop()
            low, high, end, grams = node
            high = min(high, query)
            if low >= high or (component[low:high] == component[query]).all():
                continue
            left = size
            if len(grams):
                place = np.searchsorted(own, grams)
                overlap += int((own[np.minimum(place, size - 1)] == grams).sum())
                left = size - int(place[-1])
            largest = int(trie.sizes[low:high].max())
            # Jaccard >= p means overlap * (100 + p) >= p * (size + other size).
            most = overlap + min(left, largest - end)
            least_other = int(trie.sizes[low:high].min())
            if most * (100 + percent) < percent * (size + max(least_other, most)):
                continue
            if high - low == 1 and end == len(sets[low]):
                if overlap * (100 + percent) >= percent * (size + end):
                    component[component == component[query]] = component[low]
                continue
            stack += [(child, overlap) for child in trie.children(node)]
    return component


def similar_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """One row per input row: ``(id, n_shingles, component_id)``.

    Two texts are linked when their sets of word n-grams have a Jaccard
    similarity of at least ``percent / 100``; ``component_id`` is the smallest id
    reachable over links. Texts without words have an empty set and link with
    nothing, as do rows with a null id. Ids are distinct integers; rows repeating
    one text and id are linked with each other. Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    order = spark.sparkContext.broadcast(GramOrder(gram_counts(rows, words)))
    sets = stored(gram_sets(rows, order, words, percent), "gram-sets")
    full = sets.filter("n > 0 AND id IS NOT NULL")
    classes = full.groupBy("n", "s1", "s2").agg(F.min("id").alias("class"))
    members = full.join(classes, ["n", "s1", "s2"]).select("id", "class")
    members = stored(members.distinct(), "gram-classes")
    leaders = full.join(members.filter("id = class").select("id"), "id", "left_semi")
    # As many as all sets have; those of equal sets travel once.
    grams = sets.agg(F.sum(F.col("n") * (100 - percent) / 100 + 1)).first()[0] or 0
    groups = int(grams) // GROUP_GRAMS + 1
    clusters = connected_components(candidate_edges(leaders, groups, percent))
    joined = connected_components(stored(_joined(rows, clusters, order, words, percent), "similar"))
    component = members.join(joined, F.col("class") == F.col("node"), "left").select(
        F.col("id").alias("member"), F.coalesce("component", "class").alias("component_id")
    )
    return sets.join(component, F.col("id") == F.col("member"), "left").select(
        F.col("id").cast(docs.schema[id_col].dataType).alias(id_col),
        F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"),
    )


def _joined(rows: DataFrame, clusters: DataFrame, order, n: int, percent: int) -> DataFrame:
    """``(a, b)``: edges that connect the texts of each cluster that are linked."""
    clusters = stored(clusters.withColumnRenamed("component", "cluster"), "clusters")
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / TILE_TEXTS).alias("tiles"))
    placed = clusters.join(sizes, "cluster")
    parts = clusters.count() // TILE_TEXTS + 16
    # Clusters of one tile share groups; in larger ones each tile meets each.
    tile = F.pmod(F.xxhash64("node"), F.col("tiles"))
    meetings = F.when(
        F.col("tiles") > 1,
        F.transform(
            F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1),
            lambda other: F.struct(
                F.col("cluster").alias("part"), F.least(tile, other).alias("i"), F.greatest(tile, other).alias("j")
            ),
        ),
    ).otherwise(
        F.array(
            F.struct(
                F.pmod(F.xxhash64("cluster"), F.lit(parts)).alias("part"),
                F.lit(-1).cast("long").alias("i"),
                F.lit(-1).cast("long").alias("j"),
            )
        )
    )
    # Clusters grow with the corpus, so they are merged with the texts at every size, not broadcast at small ones.
    texts = rows.join(placed.withColumn("meetings", meetings).hint("merge"), F.col("id") == F.col("node"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, starts in text_slices(batch, "text"):
                numbers, at = order.value.sets(data, starts, n)
                blobs = [numbers[a:b].tobytes() for a, b in zip(at[:-1], at[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), part.column(2), pa.array(blobs, pa.binary())], names=["id", "cluster", "meetings", "grams"])

    def search(table: pa.Table) -> pa.Table:
        found: list[tuple[int, int]] = []
        ids, clusters = table["id"].to_numpy(), table["cluster"].to_numpy()
        order_ = np.argsort(clusters, kind="stable")
        cuts = np.flatnonzero(np.diff(clusters[order_])) + 1
        blobs = table["grams"]
        for mine in np.split(order_, cuts):
            # Common n-grams first: the order of numbers turned round.
            sets = [~np.frombuffer(blobs[int(k)].as_buffer(), np.uint64)[::-1] for k in mine]
            place = sorted(range(len(sets)), key=lambda k: sets[k].astype(">u8").tobytes())
            component = linked([sets[k] for k in place], percent)
            of = ids[mine[place]]
            found += [(int(a), int(b)) for a, b in zip(of, of[component], strict=True) if a != b]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    meeting = "struct<part:bigint,i:bigint,j:bigint>"
    return (
        texts.select("id", "cluster", "meetings", "text")
        .mapInArrow(build, f"id long, cluster long, meetings array<{meeting}>, grams binary")
        .select("id", "cluster", F.explode("meetings").alias("m"), "grams")
        .select("id", "cluster", F.col("m.part").alias("part"), F.col("m.i").alias("i"), F.col("m.j").alias("j"), "grams")
        .groupBy("part", "i", "j")
        .applyInArrow(search, "a long, b long")
    )


def first_of_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of similar texts: that with the smallest id."""
    found = similar_texts(docs, id_col, text_col, words, percent)
    other = found.filter(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("dropped"))
    return docs.join(other, docs[id_col] == other["dropped"], "left_anti")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of every document, by sets of three-word n-grams that are nine tenths alike."""
    return similar_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), words=3, percent=90)
