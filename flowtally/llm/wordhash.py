"""Words and their 64-bit hashes for whole columns of text at a time, in numpy.

Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. Texts are taken in blocks of a megabyte (a longer text makes a block of its own). Hashing takes
some 40 bytes for each byte of a block, so a task needs little memory whatever the length of its column.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that close values land far apart."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(base: np.uint64, count: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64."""
    out = np.full(max(count, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@dataclass
class WordBlock:
    """The words of some consecutive texts."""

    first: int  # row of the first text in its column
    data: np.ndarray  # bytes of the texts, end to end
    bounds: np.ndarray  # where each text begins in data; one more entry than texts
    starts: np.ndarray  # where each word begins in data
    ends: np.ndarray
    word_bounds: np.ndarray  # number of the first word of each text; one more entry than texts

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_words(self.data, self.starts, self.ends)

    @property
    def texts(self) -> int:
        return len(self.bounds) - 1

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.texts), np.diff(self.word_bounds))

    def grams(self, size: int) -> np.ndarray:
        """Hash of the `size` words from each word on; those that run past the block are cut off."""
        return grams(self.hashes, size)

    def whole_grams(self, size: int) -> np.ndarray:
        """For each entry of `grams(size)`, whether all its words lie in one text."""
        left = np.repeat(self.word_bounds[1:], np.diff(self.word_bounds)) - np.arange(len(self.starts))
        return left[: max(len(self.starts) - size + 1, 0)] >= size


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of `size` consecutive values."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for offset in range(size):
        total *= _STEP
        total += hashes[offset : offset + count]
    return mix(total)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of data[start:end] for words that are in order and don't overlap."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    lengths = ends - starts
    heads = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(heads, lengths)
    letters = data[place + np.repeat(starts, lengths)].astype(np.uint64) + np.uint64(1)
    letters *= powers(_BASE, int(lengths.max()))[place]
    return mix(np.add.reduceat(letters, heads) + lengths.astype(np.uint64))


def text_blocks(column: pa.Array | pa.ChunkedArray, lower: bool = False) -> Iterator[WordBlock]:
    """The words of every text in turn; a null counts as an empty text. `lower` folds A-Z."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield _block(row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row], lower)
        row = stop


def _block(first: int, data: np.ndarray, bounds: np.ndarray, lower: bool) -> WordBlock:
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 1, dtype=bool)
    np.logical_not(_SPACE[data], out=inside[:-1])
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = bounds[:-1]
    begins[cuts] = inside[cuts]  # a text's first byte begins a word even right after another text
    starts = np.flatnonzero(begins)
    stops = np.zeros(len(data) + 1, dtype=bool)
    stops[1:] = inside[:-1] & ~inside[1:]
    inner = bounds[(bounds > 0)]
    stops[inner] = inside[inner - 1]
    ends = np.flatnonzero(stops)
    return WordBlock(first, data, bounds, starts, ends, np.searchsorted(starts, bounds))
