"""Runs: stretches of text in which a sequence of words repeats at least four times in a row.

A run's words equal those one period later. Comparing all words at all distances
would take too long, so distances are proposed by string synchronising sets: at
each scale, a power of two, positions are selected by hashes of what stands
there. Where the same words stand, the same positions are selected, so a run is
selected one period after another, and two selected positions in a row with equal
words around them give away the period. In a stretch with a much smaller period
every hash is alike, and none of its positions are selected; the runs with small
periods, found before, say where those stretches are. The smallest periods of all
are found by comparing words directly.

Each proposed pair is extended both ways as far as words stay equal, by hashes of
stretches of one, two, four and more words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.llm.textbytes import Words, mixed, text_slices

#: A run repeats so often at least, and has so many words.
TIMES, LEAST_WORDS = 4, 6
#: Periods below this are found by direct comparison; synchronising sets start here.
FIRST_SCALE = 8

_ODD = np.uint64(0xD6E8FEB86659FD93)
_NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)


def stretch_hashes(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """Hashes of all stretches of 1, 2, 4, ... words; the last length is over half of ``longest``."""
    levels = [words]
    while 1 << len(levels) <= longest:
        last, half = levels[-1], 1 << (len(levels) - 1)
        levels.append(mixed(last[:-half] * _ODD + last[half:]) if len(last) > half else last[:0])
    return levels


def equal_words(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
    """How many words from ``a`` and ``b`` on are equal, or before them; ``a`` lies before ``b``."""
    found = np.zeros(len(a), np.int64)
    for k in reversed(range(len(levels))):
        step = -found - (1 << k) if back else found
        x, y = a + step, b + step
        inside = np.flatnonzero((x >= 0) & (y < len(levels[k])))
        found[inside] += (levels[k][x[inside]] == levels[k][y[inside]]).astype(np.int64) << k
    return found


def small_periods(words: np.ndarray) -> np.ndarray:
    """Runs with periods below ``FIRST_SCALE`` as rows of start, end and period."""
    found = [np.empty((0, 3), np.int64)]
    for period in range(1, FIRST_SCALE):
        same = np.zeros(len(words) + 1, np.int8)
        same[1 : max(1, len(words) - period + 1)] = words[:-period] == words[period:]
        edges = np.flatnonzero(same[1:] != same[:-1])
        edges = np.append(edges, len(words)) if len(edges) % 2 else edges
        start, end = edges[::2], edges[1::2] + period
        runs = np.stack([start, end, np.full(len(start), period)], 1)
        found.append(runs[end - start >= max(LEAST_WORDS, TIMES * period)])
    return np.concatenate(found)


def least_around(ids: np.ndarray, size: int) -> np.ndarray:
    """The least of each ``size`` values in a row."""
    rows = -(-len(ids) // size)
    padded = np.full(rows * size, _NEVER)
    padded[: len(ids)] = ids
    blocks = padded.reshape(rows, size)
    upto = np.minimum.accumulate(blocks, 1).ravel()
    onward = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    count = len(ids) - size + 1
    return np.minimum(onward[:count], upto[size - 1 : size - 1 + count])


def synchronising_set(levels: list[np.ndarray], scale: int, runs: np.ndarray) -> np.ndarray:
    """Positions selected by the stretches of ``scale`` words there.

    A position is selected if, among those up to ``scale`` words on, its own or the
    last one has the least hash. Stretches inside ``runs`` of at most a quarter of
    the scale don't take part.
    """
    ids = levels[scale.bit_length() - 1].copy()
    within = runs[(runs[:, 2] <= scale // 4) & (runs[:, 1] - runs[:, 0] >= scale)]
    if len(within):
        depth = np.zeros(len(ids) + 1, np.int32)
        np.add.at(depth, within[:, 0], 1)
        np.add.at(depth, within[:, 1] - scale + 1, -1)
        ids[np.cumsum(depth[:-1]) > 0] = _NEVER
    if len(ids) <= scale:
        return np.empty(0, np.int64)
    least = least_around(ids, scale + 1)
    return np.flatnonzero(((least == ids[:-scale]) | (least == ids[scale:])) & (least != _NEVER))


def all_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """All runs of ``words`` as rows of start, end and smallest period.

    ``words`` holds the hashes of several texts of up to ``longest`` words, each
    followed by a hash that occurs nowhere else, so that no run crosses it.
    """
    runs = small_periods(words)
    levels = stretch_hashes(words, longest) if longest >= TIMES * FIRST_SCALE else []
    scale = FIRST_SCALE
    # A run with a period from the scale to twice as much has room for two selected positions one period apart.
    while TIMES * scale <= longest:
        at = synchronising_set(levels, scale, runs)
        context = levels[scale.bit_length()][at]
        order = np.argsort(context, kind="stable")
        at, context = at[order], context[order]
        gap = np.diff(at)
        pairs = np.flatnonzero((context[1:] == context[:-1]) & (gap >= scale) & (gap < 2 * scale))
        first, second = at[pairs], at[pairs + 1]
        start = first - equal_words(levels, first, second, back=True)
        end = second + equal_words(levels, first, second)
        period = second - first
        proposed = np.stack([start, end, period], 1)[end - start >= TIMES * period]
        runs = np.concatenate([runs, np.unique(proposed, axis=0)])
        scale *= 2
    # A multiple of a run's period gives the same stretch once more.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    return runs[new]


def runs_of_texts(words: Words) -> np.ndarray:
    """Runs of a slice of texts as rows of text, start, length and period, in this order."""
    counts, hashes = np.diff(words.first), words.hashes()
    found = [np.empty((0, 4), np.int64)]
    # Texts of similar length go together, so that short ones don't pass through the scales of long ones.
    kind = np.array([int(n).bit_length() // 2 if n >= LEAST_WORDS else -1 for n in counts.tolist()], np.int64)
    for k in np.unique(kind[kind >= 0]).tolist():
        texts = np.flatnonzero(kind == k)
        ends = np.cumsum(counts[texts] + 1)
        starts = ends - counts[texts] - 1
        joined = mixed(np.arange(ends[-1], dtype=np.uint64) ^ _ODD)
        mine = kind[words.text] == k
        joined[np.arange(np.count_nonzero(mine)) + np.repeat(np.arange(len(texts)), counts[texts])] = hashes[mine]
        runs = all_runs(joined, int(counts[texts].max()))
        text = np.searchsorted(ends, runs[:, 0], "right")
        found.append(np.stack([texts[text], runs[:, 0] - starts[text], runs[:, 1] - runs[:, 0], runs[:, 2]], 1))
    rows = np.concatenate(found)
    return rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]


def collapsed(words: Words, runs: np.ndarray) -> pa.Array:
    """The texts with only the first period of each run, words joined by one space."""
    change = np.zeros(len(words) + 1, np.int64)
    start = words.first[runs[:, 0]] + runs[:, 1]
    np.add.at(change, start + runs[:, 3], 1)
    np.add.at(change, start + runs[:, 2], -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    begin, text = words.begin[kept], words.text[kept]
    last = np.append(text[1:] != text[:-1], True)[: len(kept)]
    # Each word but a text's last takes a space with it.
    size = words.end[kept] - begin + ~last
    ends = np.cumsum(size)
    source = np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - ends + size, size)
    data = words.data[np.minimum(source, len(words.data) - 1)]
    data[ends[~last] - 1] = 32
    offsets = np.concatenate([[0], np.cumsum(np.bincount(text, size, len(words.first) - 1))]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``(id, runs, collapsed)``.

    ``runs`` lists every run by start, then period, as structs of ``start`` (word
    number from 0), ``length`` and smallest ``period``: words that repeat at least
    four times in a row, six words at least, and can't be extended. ``collapsed``
    is the text's words joined by one space without what runs repeat. Words are
    runs of characters other than space and 0x09 to 0x0D. A null text is empty; an
    empty one has no runs. Repeated rows get a row each. An empty table gives no
    rows. Other columns are ignored.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, starts in text_slices(batch, "text"):
                words = Words(data, starts)
                runs = runs_of_texts(words)
                offsets = np.searchsorted(runs[:, 0], np.arange(len(starts))).astype(np.int32)
                fields = pa.StructArray.from_arrays([pa.array(runs[:, k].copy()) for k in (1, 2, 3)], names=["start", "length", "period"])
                lists = pa.ListArray.from_arrays(pa.array(offsets), fields)
                yield pa.RecordBatch.from_arrays([rows.column(0), lists, collapsed(words, runs)], names=["id", "runs", "collapsed"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return rows.mapInArrow(find, schema).withColumnRenamed("id", id_col)


def run_digests(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row for each of :func:`periodic_runs`: number of runs, the longest one, and digests of runs and collapsed text.

    Of runs of equal length, the longest is the one that starts first, then the
    one of the smallest period. Without runs its four columns are null.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("s"), (-r["period"]).alias("p"))))

    def line(run: Column) -> Column:
        return F.concat_ws(",", *[run[c].cast("string") for c in ("start", "length", "period")])

    listed = F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), "")
    return found.withColumn("longest", longest).select(
        id_col,
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.s")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.p")).alias("period"),
        F.expr("1000 * longest.length div -longest.p").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
