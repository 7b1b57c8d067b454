"""Whole columns of text as byte arrays, with their words and word hashes, for work in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is handled alone.
CHUNK_BYTES = 4 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: An odd multiplier for word hashes and one random value for each byte.
BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def chunks(batches: Iterator[pa.RecordBatch], text: str, size: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with about ``size`` bytes of ``text``.

    Yields the slice, the UTF-8 bytes of its texts end to end, and their n + 1 offsets. A null
    text has no bytes.
    """
    for batch in batches:
        column = pc.fill_null(batch[text], "").cast(pa.large_binary())
        if not len(column):
            continue
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
        start = 0
        while start < len(column):
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
            yield batch.slice(start, end - start), data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start]
            start = end


def words(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of bytes that are no ``gaps`` (space), and n + 1 bounds: the words of each text."""
    inner = ~gaps[data]
    first, last = inner.copy(), inner.copy()
    first[1:] &= ~inner[:-1]
    last[:-1] &= ~inner[1:]
    filled = offsets[:-1] < offsets[1:]
    edge = offsets[:-1][filled]
    first[edge] = inner[edge]
    edge = offsets[1:][filled] - 1
    last[edge] = inner[edge]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of ``BASE`` and of its inverse, modulo 2^64."""
    series = []
    for factor in (BASE, pow(BASE, -1, 1 << 64)):
        values = np.full(size, factor, np.uint64)
        values[:1] = 1
        series.append(np.cumprod(values, dtype=np.uint64))
    return series[0], series[1]


_text_powers = lru_cache(1)(powers)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that any of them can serve as a table index."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, the same wherever the word stands."""
    size = max(CHUNK_BYTES * 2, 1 << int(len(data)).bit_length())
    rising, falling = _text_powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * rising[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * falling[starts])
