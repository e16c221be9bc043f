"""Packing token pieces into fixed-length sequences by length patterns.

What decides a packing is only how many pieces there are of each length. Lengths
are rounded up to bins, and every way to fill a sequence with a few bins is a
pattern. Non-negative least squares finds how often to use each pattern so that
together they use up the histogram of lengths; the counts are rounded down. Short
pieces and what the patterns leave over go by their exact lengths, longest first,
into the fullest sequence with room.

The plan is made from the histogram alone, whose size does not depend on the
data. Pieces are numbered within their bin by a distributed count, and their
number says which sequence they belong to.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.llm.storage import stored
from pitchside.llm.textbytes import text_slices
from pitchside.llm.tokens import ChunkedEncoder, load_encoder

#: Lengths are rounded up to this share of a sequence.
BINS = 256
#: Pieces of equal length are numbered in groups of about so many.
GROUP_ROWS = 20_000


def token_pieces(
    docs: DataFrame,
    encoder: ChunkedEncoder,
    max_length: int,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep_ids: bool = False,
) -> DataFrame:
    """The token pieces of each document: ``(id, piece, start, length, ids_crc32[, ids])``.

    A document is its text's ids and then ``end_id``, so a null or empty text has
    one token. Longer documents than ``max_length`` are cut so that only the
    first piece is shorter. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(encoder)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, starts in text_slices(batch, "text"):
                ids, at = shared.value.encoded_by_word(data, starts)
                # Make room for one end id after each text.
                ids = np.insert(ids, at[1:], end_id).astype("<u4")
                at = at + np.arange(len(at))
                counts = np.diff(at)
                pieces = -(-counts // max_length)
                row = np.repeat(np.arange(len(counts)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                end = counts[row] - (pieces[row] - 1 - piece) * max_length
                start = np.maximum(end - max_length, 0)
                begin, stop = (at[row] + start).tolist(), (at[row] + end).tolist()
                raw = memoryview(ids).cast("B")
                columns = [
                    rows.column(0).take(pa.array(row)),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(end - start, pa.int64()),
                    pa.array([zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(begin, stop, strict=True)], pa.int64()),
                ]
                if keep_ids:
                    columns.append(pa.array([ids[a:b].astype(np.int32) for a, b in zip(begin, stop, strict=True)], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(
                    columns, names=["id", "piece", "start", "length", "ids_crc32", "ids"][: len(columns)]
                )

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    return rows.mapInArrow(cut, schema + ", ids array<int>" * keep_ids).withColumnRenamed("id", id_col)


def fill_patterns(bins: int) -> np.ndarray:
    """All ways to fill a sequence with one to three bins, as rows of three; 0 is no piece."""
    a, b = np.meshgrid(np.arange(1, bins + 1), np.arange(bins + 1), indexing="ij")
    c = bins - a - b
    fits = (a >= b) & (b >= c) & (c >= 0)
    return np.stack([a[fits], b[fits], c[fits]], 1)


def nonnegative_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """How often to use each pattern: the active-set solution of non-negative least squares.

    Few patterns get a count, at most one for each bin, so rounding loses little.
    Short pieces weigh less, since they fit into most gaps later.
    """
    weights = np.minimum(1, 0.05 + np.arange(len(histogram)) / 32)
    weights[0] = 0
    matrix = np.zeros((len(histogram), len(patterns)), np.float64)
    np.add.at(matrix, (patterns.T, np.arange(len(patterns))), 1)
    matrix *= weights[:, None]
    target = histogram * weights
    counts = np.zeros(len(patterns))
    active = np.zeros(len(patterns), bool)
    tolerance = 1e-9 * max(1.0, float(np.abs(target).max(initial=0)))
    for _ in range(6 * len(histogram)):
        gain = np.where(active, -np.inf, matrix.T @ (target - matrix @ counts))
        if gain.max() <= tolerance:
            break
        active[gain.argmax()] = True
        while True:
            chosen = np.flatnonzero(active)
            best = np.linalg.lstsq(matrix[:, chosen], target, rcond=None)[0]
            if (best > 0).all():
                counts[:] = 0
                counts[chosen] = best
                break
            now, down = counts[chosen], best <= 0
            step = (now[down] / np.maximum(now[down] - best[down], 1e-300)).min()
            counts[chosen] = np.maximum(now + step * (best - now), 0)
            active[chosen[down & (counts[chosen] <= tolerance)]] = False
            active &= counts > 0
            if not active.any():
                return counts
    return counts


class Packing:
    """Sequences of ``max_length`` tokens and what goes into them: runs of pieces of one length into sequences in a row."""

    def __init__(self, histogram: np.ndarray):
        self.left, self.used = histogram.astype(np.int64).copy(), np.zeros(len(histogram), np.int64)
        self.max_length, self.sequences = len(histogram) - 1, 0
        #: Length, number of the first piece among those of the length, sequence of the first piece; the others follow.
        self.rows: list[tuple[int, int, int]] = []
        #: Runs of open sequences, as the first one and how many, by how many tokens they still take.
        self.room: list[list[tuple[int, int]]] = [[] for _ in range(self.max_length + 1)]
        self.has_room = np.zeros(self.max_length + 1, bool)

    def place(self, length: int, count: int, sequence: int) -> None:
        self.rows.append((length, int(self.used[length]), sequence))
        self.used[length] += count
        self.left[length] -= count

    def leave_open(self, room: int, first: int, count: int) -> None:
        if room and count:
            self.room[room].append((first, count))
            self.has_room[room] = True

    def fill_pattern(self, bins: list[int], width: int, repeats: int) -> None:
        """Up to ``repeats`` sequences with a piece from each of the ``bins``, the longest first."""
        while repeats:
            chosen: list[int] = []
            for b in bins:
                lengths = np.arange(b * width, (b - 1) * width, -1)
                free = self.left[lengths] - np.array([chosen.count(x) for x in lengths.tolist()])
                if not (free > 0).any():
                    return
                chosen.append(int(lengths[(free > 0).argmax()]))
            count = min(repeats, *(int(self.left[x]) // chosen.count(x) for x in chosen))
            for length in chosen:
                self.place(length, count, self.sequences)
            self.leave_open(self.max_length - sum(chosen), self.sequences, count)
            self.sequences += count
            repeats -= count

    def fill_rest(self) -> None:
        """What is left goes, longest first, to the open sequences with the least room that suffices."""
        for length in range(self.max_length, 0, -1):
            while self.left[length]:
                fit = length + int(self.has_room[length:].argmax())
                if not self.has_room[fit]:
                    fit, count = self.max_length, -(-int(self.left[length]) // (self.max_length // length))
                    self.leave_open(fit, self.sequences, count)
                    self.sequences += count
                first, count = self.room[fit].pop()
                self.has_room[fit] = bool(self.room[fit])
                taken = min(count, int(self.left[length]))
                self.place(length, taken, first)
                self.leave_open(fit - length, first, taken)
                self.leave_open(fit, first + taken, count - taken)


def packing_plan(histogram: np.ndarray) -> Packing:
    """Assign ``histogram[n]`` pieces of ``n`` tokens to sequences of ``len(histogram) - 1`` tokens.

    Patterns are fitted to the longer pieces only, whose lengths are rounded up to
    bins. Short ones and those left over fill what room there is, to the token.
    """
    plan = Packing(histogram)
    width = -(-plan.max_length // BINS)
    size = plan.max_length // width
    binned = np.bincount(np.minimum(-(-np.arange(len(histogram)) // width), size + 1), histogram, size + 2)[: size + 1]
    binned[: size // 16 + 1] = 0
    patterns = fill_patterns(size)
    repeats = nonnegative_counts(patterns, binned)
    for i in np.argsort(-repeats, kind="stable"):
        if repeats[i] < 1 - 1e-6:
            break
        plan.fill_pattern([b for b in patterns[i].tolist() if b], width, int(repeats[i] + 1e-6))
    plan.fill_rest()
    return plan


def packed(pieces: DataFrame, max_length: int, keys: list[str], length_col: str = "length") -> DataFrame:
    """``pieces`` with the sequence of each and its offset there: ``sequence_id``, ``offset``.

    ``keys`` name the columns that tell pieces apart. Lengths are 1 to
    ``max_length``. ``pieces`` is read several times, so it should be a stored
    table. Columns of these names, ``piece_group`` and ``piece_number`` give way. An
    empty table gives no rows.
    """
    spark = pieces.sparkSession
    names = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset", "piece_group", "piece_number")]
    pieces = pieces.select(*names)
    # One row for each length.
    counted = pieces.groupBy(F.col(length_col).cast("long").alias("of_length")).count().toPandas()
    plan = packing_plan(np.bincount(counted["of_length"], counted["count"], minlength=max_length + 1))
    # Pieces of one length are numbered in groups, so that none of them grows with the data.
    counted["groups"] = counted["count"] // GROUP_ROWS + 1
    groups = spark.createDataFrame(counted[["of_length", "groups"]], "of_length long, groups long")
    marked = pieces.join(F.broadcast(groups), F.col(length_col) == F.col("of_length")).withColumn(
        "piece_group", F.pmod(F.xxhash64(*keys), F.col("groups"))
    )
    sizes = marked.groupBy("of_length", "piece_group").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("of_length").orderBy("piece_group")) - F.col("n")
    starts = sizes.select("of_length", "piece_group", before.alias("before"))
    within = Window.partitionBy("of_length", "piece_group").orderBy(*keys)
    numbered = (
        marked.withColumn("piece_number", F.row_number().over(within) - 1)
        .join(starts, ["of_length", "piece_group"])
        .select(*names, (F.col("piece_number") + F.col("before")).alias("piece_number"))
    )
    # Lengths and numbers as one sorted key; numbers stay below 2^48.
    table = np.array(sorted(plan.rows), np.int64).reshape(-1, 3)
    edges, shift = (table[:, 0] << 48) + table[:, 1], table[:, 2] - table[:, 1]

    def sequence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch.column("piece_number").to_numpy()
            found = np.searchsorted(edges, (batch.column(length_col).to_numpy().astype(np.int64) << 48) + number, "right") - 1
            columns = [batch.column(c) for c in names] + [pa.array(number + shift[found], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "sequence_id"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long"
    placed = numbered.mapInArrow(sequence, schema)
    within = Window.partitionBy("sequence_id").orderBy(F.desc(length_col), *keys)
    return placed.withColumn("offset", F.sum(length_col).over(within.rowsBetween(Window.unboundedPreceding, -1))).fillna(
        0, ["offset"]
    )


def training_sequences(docs: DataFrame, max_length: int = 2048, vocabulary_file: str | None = None) -> DataFrame:
    """Whole sequences of token ids to train on: ``(sequence_id, ids, doc_ids, pieces, offsets)``.

    The last three list, in order, which pieces of which documents lie in ``ids`` and
    where each begins. A document is its text's ids and then 0; only longer ones than
    ``max_length`` are cut, into pieces numbered from 0.
    """
    vocabulary_file = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = stored(token_pieces(docs, load_encoder(vocabulary_file), max_length, keep_ids=True), "token-pieces")
    # A sequence holds at most `max_length` tokens, so its group is small.
    part = F.struct("offset", "doc_id", "piece", "ids")
    listed = packed(pieces, max_length, ["doc_id", "piece"]).groupBy("sequence_id").agg(F.array_sort(F.collect_list(part)).alias("parts"))
    return listed.select(
        "sequence_id",
        F.flatten(F.transform("parts", lambda p: p["ids"])).alias("ids"),
        *[F.col("parts")[c].alias(f"{c}s") for c in ("doc_id", "piece", "offset")],
    )


def packed_documents(docs: DataFrame, max_length: int = 2048, vocabulary_file: str | None = None) -> DataFrame:
    """Where each token piece of ``docs`` (``doc_id``, ``text``) lies in the packed sequences."""
    vocabulary_file = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = stored(token_pieces(docs, load_encoder(vocabulary_file), max_length), "token-pieces")
    return packed(pieces, max_length, ["doc_id", "piece"])


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces, packed into sequences of at most 2048 tokens."""
    return packed_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
