"""Texts of Arrow batches as NumPy byte arrays, and their words as 64-bit hashes.

Work on whole batches of bytes costs a few array operations for millions of
characters, where a loop over words would cost one step for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are worked on in slices of about this many bytes, so arrays stay small; a longer text is a slice of its own.
SLICE_BYTES = 2 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)


def text_slices(batch: pa.RecordBatch, text_col: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of a batch with their texts: one byte array, and where each text starts in it.

    The starts have one more entry, the end of the last text. A null text is empty.
    """
    column = batch.column(batch.schema.get_field_index(text_col)).cast(pa.large_string())
    if not len(column):
        return
    _, starts, data = column.buffers()
    starts = np.frombuffer(starts, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(starts, starts[row] + SLICE_BYTES, "right")) - 1)
        end = min(end, len(column))
        yield batch.slice(row, end - row), data[starts[row] : starts[end]], starts[row : end + 1] - starts[row]
        row = end


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with A to Z in lower case; others stay."""
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit values scattered evenly; different ones stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64.

    They are made anew for each array: a cached function can't travel with a job.
    """
    inverse = np.uint64(pow(int(_ODD), -1, 1 << 64))
    return tuple(
        np.concatenate([[np.uint64(1)], np.cumprod(np.full(size, x, np.uint64), dtype=np.uint64)])
        for x in (_ODD, inverse)
    )


class RangeHashes:
    """64-bit hashes of byte ranges of one array: equal bytes give equal hashes, in any array."""

    def __init__(self, data: np.ndarray):
        powers, self._inverse = _powers(len(data))
        terms = (data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)]
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])

    def of(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self._sums[end] - self._sums[begin]) * self._inverse[begin])


class Words:
    """The words of a slice of texts: maximal runs of bytes other than space and 0x09 to 0x0D."""

    def __init__(self, data: np.ndarray, starts: np.ndarray):
        inside = np.concatenate([[False], (data != 32) & ((data < 9) | (data > 13)), [False]])
        breaks = np.zeros(len(data) + 1, bool)
        breaks[starts] = True
        self.data = data
        self.begin = np.flatnonzero(inside[1:-1] & (~inside[:-2] | breaks[:-1]))
        self.end = np.flatnonzero(inside[1:-1] & (~inside[2:] | breaks[1:])) + 1
        #: The first word of each text, with the total at the end, and the text of each word.
        self.first = np.searchsorted(self.begin, starts)
        self.text = np.repeat(np.arange(len(starts) - 1), np.diff(self.first))
        self.ranges = RangeHashes(data)

    def __len__(self) -> int:
        return len(self.begin)

    def hashes(self) -> np.ndarray:
        return self.ranges.of(self.begin, self.end)
