"""Word shingles of whole texts as sorted arrays of 64-bit hashes, computed with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# A-Z become a-z, the white space bytes 09-0D become a space; other bytes stay.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[9:14] = 32

_BASE = 0x9E3779B97F4A7C15 | 1
_CHUNK_BYTES = 1 << 18
# Powers of the odd base and of its inverse modulo 2**64, long enough for one chunk.
_MASK = (1 << 64) - 1


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHasher:
    """Hashes every white-space separated word of a byte buffer at once.

    A word's hash is the polynomial of its bytes, read off one running sum, so
    equal words have equal hashes wherever they stand.
    """

    def __init__(self, fold: np.ndarray = _FOLD) -> None:
        """`fold` gives each byte the one it counts as; those that count as a space part words."""
        self.fold, self.size = fold, 0

    def _grow(self, n: int) -> None:
        if n > self.size:
            self.size = max(n, 2 * _CHUNK_BYTES)
            self.up = _powers(_BASE, self.size)
            self.down = _powers(pow(_BASE, -1, 1 << 64) & _MASK, self.size)

    def words(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(start of each word, hash of each word)."""
        self._grow(len(data) + 1)
        folded = self.fold[data]
        inside = np.empty(len(data) + 2, dtype=np.int8)
        inside[0] = inside[-1] = 0
        np.not_equal(folded, 32, out=inside[1:-1].view(bool))
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((folded.astype(np.uint64) + np.uint64(1)) * self.up[: len(data)], out=sums[1:])
        return starts, mix((sums[ends] - sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))


def text_chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a string column into runs of rows of about a quarter of a megabyte of UTF-8.

    Yields (first row, bytes, offsets of the rows in these bytes); a null text
    has no bytes.  A longer text is a run of its own, never cut.
    """
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + _CHUNK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def row_words(hasher: WordHasher, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash of each word, first word of each row, number of its words)."""
    rows = len(offsets) - 1
    # A separator before each row keeps the last word of one row from joining the next row's first.
    spaced = np.full(len(data) + rows, 32, dtype=np.uint8)
    spaced[np.arange(len(data)) + np.repeat(np.arange(1, rows + 1), np.diff(offsets))] = data
    starts, words = hasher.words(spaced)
    first = np.searchsorted(starts, offsets[:-1] + np.arange(rows))
    return words, first, np.diff(np.append(first, len(starts)))


def shingle_sets(hasher: WordHasher, data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct `width`-word shingles of each row: (hashes sorted within rows, offsets of the rows).

    A row of fewer words has one shingle, its whole word sequence; a row
    without words has none.
    """
    rows = len(offsets) - 1
    words, first, counts = row_words(hasher, data, offsets)
    shingles = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    row = np.repeat(np.arange(rows), shingles)
    at = np.arange(len(row)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + first[row]
    used = np.minimum(counts[row], width)
    value = used.astype(np.uint64)
    padded = np.append(words, np.zeros(width, dtype=np.uint64))
    for k in range(width):
        value = np.where(k < used, mix(value * np.uint64(_BASE) + padded[at + k]), value)
    bounds = np.append(0, np.cumsum(shingles))
    for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
        value[begin:end].sort()
    fresh = np.ones(len(value), dtype=bool)
    fresh[1:] = (value[1:] != value[:-1]) | (row[1:] != row[:-1])
    return value[fresh], np.append(0, np.cumsum(np.bincount(row[fresh], minlength=rows)))
