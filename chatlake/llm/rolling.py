"""Word splitting and Rabin-Karp hashing of whole Arrow text columns with numpy.

Texts are handled as one run of UTF-8 bytes with row offsets. A polynomial
hash of any run of values is the difference of two prefix sums, scaled back
by the inverse power of its start, all modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
CHUNK = 1 << 20
"""Bytes hashed at once, which bounds the memory of a very long text."""

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range; different values stay different."""
    x = values + np.uint64(BASE)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int, which: str = "up") -> np.ndarray:
    """The first n powers of BASE, or of its inverse, modulo 2**64."""
    if len(_powers[which]) < n:
        factor = BASE if which == "up" else pow(BASE, -1, 1 << 64)
        known = np.full(max(n, CHUNK), factor, np.uint64)
        known[0] = 1
        _powers[which] = np.multiply.accumulate(known)
    return _powers[which][:n]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for each pair, the same wherever the run stands."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values)), out=total[1:])
    return mix((total[ends] - total[starts]) * powers(len(values) + 1, "down")[starts])


BYTE_VALUES = mix(np.arange(256, dtype=np.uint64))


class Texts:
    """The rows of an Arrow string array as bytes and offsets; null counts as empty."""

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        column = column.cast(pa.large_string())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if column.null_count:
            column = column.fill_null("")
        _, offsets, data = column.buffers()
        at = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
        self.offsets = at - at[0]
        size = int(self.offsets[-1])
        self.data = np.frombuffer(data, np.uint8, size, int(at[0])) if size else np.zeros(0, np.uint8)

    def words(self, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and row of every maximal run of bytes for which is_word holds."""
        inside = is_word[self.data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        heads = self.offsets[:-1][self.offsets[:-1] < len(inside)]
        tails = self.offsets[1:][self.offsets[1:] > 0] - 1
        first[heads], last[tails] = inside[heads], inside[tails]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        return starts, ends, np.searchsorted(self.offsets, starts, "right") - 1

    def hash_words(self, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
        """Hash of each word; values gives what each byte counts as."""
        out, lo = np.empty(len(starts), np.uint64), 0
        while lo < len(starts):
            hi = max(lo + 1, int(np.searchsorted(ends, starts[lo] + CHUNK, "right")))
            base = starts[lo]
            out[lo:hi] = run_hashes(values[self.data[base : ends[hi - 1]]], starts[lo:hi] - base, ends[lo:hi] - base)
            lo = hi
        return out

    def joined(self, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> pa.Array:
        """The rows made up of these words alone, joined by one space; words are apart in each row."""
        follows = np.zeros(len(rows), np.int64)
        follows[:-1] = rows[1:] == rows[:-1]
        data = self.data.copy()
        data[ends[follows > 0]] = 0x20
        sizes = ends - starts + follows
        data = data[covered(len(data), starts, sizes)]
        offsets = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(rows, np.arange(len(self.offsets)))]
        return strings(offsets, data)


def strings(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """An Arrow string array over UTF-8 bytes."""
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def runs(marked: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every maximal run of marked places within one row."""
    first, last = marked.copy(), marked.copy()
    on = marked[1:] & marked[:-1] & (rows[1:] == rows[:-1])
    first[1:] &= ~on
    last[:-1] &= ~on
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def windows(hashes: np.ndarray, rows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every window of so many consecutive words of one row."""
    if len(hashes) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.flatnonzero(rows[length - 1 :] == rows[: len(rows) - length + 1])
    return at, run_hashes(hashes, at, at + length)


def covered(n: int, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    """Which of n places lie in a window that begins at one of the starts, each given once."""
    change = np.zeros(n + 1, np.int64)
    change[starts] += 1
    np.subtract.at(change, starts + length, 1)
    return np.cumsum(change[:-1]) > 0


def by_size(batch: pa.RecordBatch | pa.Table, column: str, limit: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of at most 2**16 rows and so many bytes of text, one row at least."""
    for part in batch.to_batches() if isinstance(batch, pa.Table) else [batch]:
        offsets, lo = Texts(part.column(column)).offsets, 0
        while lo < part.num_rows:
            hi = min(max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, "right")) - 1), lo + (1 << 16))
            yield part.slice(lo, hi - lo)
            lo = hi
