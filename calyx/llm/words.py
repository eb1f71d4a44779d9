"""Vectorised access to the words of Arrow text columns.

A word is a run of characters other than space and the five ASCII control
characters tab to carriage return. Everything here works on the UTF-8 bytes
of a whole Arrow batch at once, so a task spends no Python time per word.
Hashes are 64 bits wide and depend on the bytes alone, never on the process.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text bytes handled at once; a longer document forms a slice of its own.
SLICE_BYTES = 1 << 18

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTE_CODES = np.random.default_rng(20230301).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_tables = np.ones((2, 1), np.uint64)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    global _tables
    if _tables.shape[1] < n:
        steps = np.empty((2, max(n, 2 * SLICE_BYTES)), np.uint64)
        steps[0], steps[1] = _BASE, pow(_BASE, -1, 1 << 64)
        steps[:, 0] = 1
        _tables = np.multiply.accumulate(steps, axis=1)
    return _tables[0, :n], _tables[1, :n]


def _span_sums(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of ``codes[start:end]`` for each span, from one running sum; the same wherever a span lies."""
    powers, inverse = _powers(codes.size + 1)
    total = np.zeros(codes.size + 1, np.uint64)
    np.cumsum(codes * powers[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offset of each row; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("") if column.null_count else column
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``limit`` text bytes (one row at least)."""
    _, offsets = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end


class Words:
    """Byte spans and hashes of all words in a text column.

    ``first[i]:first[i + 1]`` are the words of row ``i``.
    """

    def __init__(self, column: pa.Array, lower: bool = False) -> None:
        data, self.offsets = text_bytes(column)
        self.data = LOWER[data] if lower else data
        solid = ~SPACE[self.data]
        edge = np.zeros(data.size + 1, bool)
        edge[self.offsets] = True
        begins, ends = solid.copy(), solid.copy()
        begins[1:] &= ~solid[:-1] | edge[1:-1]
        ends[:-1] &= ~solid[1:] | edge[1:-1]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)

    def rows(self) -> np.ndarray:
        """Row number of each word."""
        return np.repeat(np.arange(self.counts.size), self.counts)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span."""
    return _span_sums(_BYTE_CODES[data], starts, ends)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each position on (``len(words) - width + 1`` values)."""
    starts = np.arange(max(words.size - width + 1, 0))
    return _span_sums(words, starts, starts + width)


def whole_windows(first: np.ndarray, width: int) -> np.ndarray:
    """Positions from which ``width`` words follow within the same row."""
    usable = np.maximum(np.diff(first) - width + 1, 0)
    begin = np.cumsum(usable) - usable
    return np.arange(int(usable.sum())) + np.repeat(first[:-1] - begin, usable)


def per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` between consecutive offsets."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def map_texts(df: DataFrame, make: Callable[[pa.RecordBatch], dict[str, object] | None], schema: str,
              text_col: str = "text", keep: tuple[str, ...] = ("doc_id",), limit: int = SLICE_BYTES) -> DataFrame:
    """Apply ``make`` to slices of the whole texts and return its columns.

    ``make`` gets a batch of the ``keep`` columns and ``text`` and returns
    arrays by output column. Only these columns are read, so others may have
    any name.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", limit):
                made = make(part)
                if made is not None:
                    yield pa.RecordBatch.from_arrays(
                        [x if isinstance(x, pa.Array) else pa.array(x) for x in made.values()], names=list(made))

    return df.select(*keep, F.col(text_col).alias("text")).mapInArrow(run, schema)
