"""Texts of Arrow batches as flat NumPy arrays: bytes, words and hashes.

Work on a block of texts is done for all of its words at once. A block holds
about ``BLOCK_BYTES`` of text (one longer text makes a block of its own), so
memory stays bounded whatever the number or length of the documents.

A word is a run of bytes other than the ASCII white space characters; it
never crosses two texts. Word hashes are 64-bit and depend on the word only.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPAN = 4096


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of the SplitMix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
_PLACES = mix(np.arange(1000, 1000 + _SPAN, dtype=np.uint64)) | np.uint64(1)


def text_blocks(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``size`` bytes of text; nulls in it become empty texts."""
    for batch in batches:
        at = batch.schema.get_field_index(text)
        column = pc.fill_null(batch.column(at).cast(pa.large_string()), "")
        batch = batch.set_column(at, text, column)
        ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False))
        first = 0
        while first < len(batch):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(first, last - first)
            first = last


class Words(NamedTuple):
    """Words of a block: ``data[start[i]:end[i]]`` is word i; text j has words ``first[j]`` to ``first[j + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """Index of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        if not len(self.start):
            return np.zeros(0, np.uint64)
        size = self.end - self.start
        begin = np.cumsum(size) - size
        place = np.arange(size.sum()) - np.repeat(begin, size)
        value = _CODES[self.data[~_BLANK[self.data]]] * _PLACES[place % _SPAN]
        if size.max() > _SPAN:
            value = mix(value + (place // _SPAN).astype(np.uint64))
        return mix(np.add.reduceat(value, begin) + size.astype(np.uint64))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a large_string column without nulls, and each text's offset in them."""
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def words(column: pa.Array, lower: bool = True) -> Words:
    """Find the words of a block's texts, with A-Z in lower case if ``lower``."""
    data, offsets = text_bytes(column)
    data = _LOWER[data] if lower else data
    ink = ~_BLANK[data]
    fresh = np.ones(len(data) + 1, bool)
    fresh[1:-1] = ~ink[:-1]
    fresh[offsets] = True
    start = np.flatnonzero(ink & fresh[:-1])
    stop = np.ones(len(data) + 1, bool)
    stop[:-1] = ~ink
    stop[offsets] = True
    end = np.flatnonzero(ink & stop[1:]) + 1
    return Words(data, start, end, np.searchsorted(start, offsets))


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside one text, and the index of each run's first word."""
    count = np.maximum(np.diff(first) - size + 1, 0)
    begin = np.arange(count.sum()) + np.repeat(first[:-1] - np.cumsum(count) + count, count)
    total = np.zeros(len(begin), np.uint64)
    for j in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[begin + j]
    return mix(total), begin
