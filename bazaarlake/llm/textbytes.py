"""Whole texts as NumPy byte arrays: slices of Arrow columns, words and hashes.

The operators of this package read text straight from Arrow's buffers and work
on many documents at once, so a task never builds a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32

# Letters a-z, digits and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

# Everything but the space and the control characters tab to carriage return.
NON_SPACE = np.ones(256, dtype=bool)
NON_SPACE[[32, 9, 10, 11, 12, 13]] = False

# As above, with letters and digits apart from punctuation.
WORD_OR_PUNCTUATION = NON_SPACE + ALPHANUMERIC.astype(np.uint8)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its rows; NULL is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole rows of about ``size`` bytes: first row, bytes, offsets.

    A row longer than ``size`` comes alone, so memory follows the longest text.
    """
    data, offsets = text_buffer(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


class RangeHasher:
    """64-bit polynomial hashes of any byte range, from one prefix sum per buffer.

    Equal ranges hash alike wherever they stand; the seed picks the byte values
    and the base, so two seeds give independent hashes.
    """

    def __init__(self, seed: int):
        rng = np.random.default_rng(seed)
        self.values = rng.integers(0, 1 << 64, 256, dtype=np.uint64)
        self.base = int(rng.integers(0, 1 << 61)) * 8 + 3
        self.up = self.down = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        def powers(base: int) -> np.ndarray:
            steps = np.full(size, base & (2**64 - 1), np.uint64)
            steps[0] = 1
            return np.multiply.accumulate(steps)

        self.up, self.down = powers(self.base), powers(pow(self.base, -1, 1 << 64))

    def prefix(self, data: np.ndarray) -> np.ndarray:
        if len(self.up) <= len(data):
            self._grow(max(SLICE_BYTES + 1, 2 * len(data)))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.up[: len(data)], out=sums[1:])
        return sums

    def ranges(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((sums[ends] - sums[starts]) * self.down[starts])


def words(data: np.ndarray, offsets: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of bytes of one kind within each row: starts, ends, first word of each row.

    ``kept`` gives the kind of each byte; 0 or false stands between words. The
    third array has one entry more than there are rows, so row ``r`` owns words
    ``first[r]`` to ``first[r + 1]``.
    """
    kinds = np.zeros(len(data) + 2, kept.dtype)
    kinds[1:-1] = kept[data]
    own, differs = kinds[1:-1] != 0, kinds[1:] != kinds[:-1]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    differs[borders] = True
    opens, closes = own & differs[:-1], own & differs[1:]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words of each row, and the first shingle of each row.

    A row with fewer words, but at least one, has its whole sequence as its one shingle.
    """
    counts = np.diff(first)
    weights = mix(np.arange(1, size + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    total = np.zeros(len(hashes), np.uint64)
    for k in range(size):
        total[: len(hashes) - k] += hashes[k:] * weights[k]
    own = np.maximum(counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(own)])
    at = np.repeat(first[:-1] - bounds[:-1], own) + np.arange(bounds[-1])
    out = total[at]
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        n = counts[row]
        out[bounds[row]] = (hashes[first[row] : first[row + 1]] * weights[:n]).sum() + np.uint64(n)
    return mix(out), bounds
