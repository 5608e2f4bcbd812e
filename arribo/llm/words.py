"""Words of Arrow string columns as 64-bit hashes, computed in numpy.

A text is cut into runs of *word bytes* of its UTF-8 form.  Every word gets a
polynomial hash modulo 2**64 of its bytes, taken from one running sum over the
whole column, so the cost per word doesn't depend on Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def byte_table(excluded: bytes) -> np.ndarray:
    """The word bytes: all but ``excluded``."""
    table = np.ones(256, bool)
    table[list(excluded)] = False
    return table


#: Words between white space (space, tab, line feed, vertical tab, form feed, return).
SPACED = byte_table(b" \t\n\v\f\r")


def scramble(x: np.ndarray) -> np.ndarray:
    """Spreads the entropy of 64-bit integers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's bounds in them; a null is empty."""
    wide = column.type in (pa.large_string(), pa.large_binary())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)
    ends = ends[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), ends - ends[0]
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The column in order, in runs of rows of about ``most`` bytes; a longer row stands alone."""
    _, bounds = text_bytes(column)
    start = 0
    while start < len(column):
        end = int(np.searchsorted(bounds, bounds[start] + most, "right")) - 1
        end = min(max(end, start + 1), len(column))
        yield column.slice(start, end - start)
        start = end


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, both modulo 2**64."""
    if len(_powers[0]) < n:
        for k, factor in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            row = np.full(max(n, SLICE_BYTES), factor, np.uint64)
            row[0] = 1
            _powers[k] = np.cumprod(row)
    return _powers[0], _powers[1]


def word_hashes(column: pa.Array, word_bytes: np.ndarray = SPACED,
                fold_ascii: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and for each row where its words begin and end among them.

    ``fold_ascii`` lower-cases A-Z first.  Call it on ``slices`` of a column:
    it takes some 40 bytes of memory for each byte of text.
    """
    data, bounds = text_bytes(column)
    if fold_ascii:
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    inside = np.concatenate(([False], word_bytes[data], [False]))
    # A word also ends where its row does: a cut between two rows counts as a gap.
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] |= inside[1:-1][cuts]
    ends[cuts - 1] |= inside[1:-1][cuts - 1]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=sums[1:])
    hashes = scramble((sums[last] - sums[first]) * inverse[first])
    return hashes, np.searchsorted(first, bounds)


def shingles(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words, and each row's bounds among them.

    A row of fewer words, but not none, has one shingle of all its words.
    """
    n = np.diff(rows)
    count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    bounds = np.concatenate(([0], np.cumsum(count)))
    row = np.repeat(np.arange(len(n)), count)
    start = rows[:-1][row] + np.arange(bounds[-1]) - bounds[:-1][row]
    length = np.minimum(n, size)[row]
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    total = length.astype(np.uint64)
    for k in range(size):
        total = np.where(k < length, (total + padded[start + k]) * np.uint64(_BASE), total)
    return scramble(total), bounds
