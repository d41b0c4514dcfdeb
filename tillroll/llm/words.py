"""Hashes of all words in a column of texts, computed on whole buffers at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

# Texts are hashed in stretches of about this size, which stay in a core's cache.
STRETCH = 1 << 17
_BASE = 0x9E3779B97F4A7C15
_ALL = (1 << 64) - 1

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_VALUE = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]


@lru_cache(maxsize=2)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    up = np.full(n, _BASE, dtype=np.uint64)
    down = np.full(n, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def text_buffer(column) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow string column without nulls, and where each text starts."""
    import pyarrow as pa

    column = column.cast(pa.large_string())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_batches(column, limit: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Parts of a column with about ``limit`` bytes: first text, one past the last, bytes and starts."""
    data, offsets = text_buffer(column)
    start = 0
    while start < len(column):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield start, stop, data[offsets[start]:offsets[stop]], offsets[start:stop + 1] - offsets[start]
        start = stop


def _stretches(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Parts of the data that end after white space or at its end."""
    start = 0
    while start < len(data):
        stop = start + STRETCH
        while stop < len(data):
            space = np.flatnonzero(_SPACE[data[stop:stop + 4096]])
            if len(space):
                stop += int(space[0]) + 1
                break
            stop += 4096
        stop = min(stop, len(data))
        yield start, stop
        start = stop


def words(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For each stretch of the texts: its words' hashes, texts, first four and last two bytes.

    Words are separated by ASCII white space; A-Z counts as a-z. Words keep
    their order, and a hash depends on the word alone.
    """
    for start, stop in _stretches(data):
        part = data[start:stop]
        space = _SPACE[part]
        first, last = np.ones(len(part), dtype=bool), np.ones(len(part), dtype=bool)
        first[1:] = space[:-1]
        last[:-1] = space[1:]
        bounds = offsets[np.searchsorted(offsets, start, "right"):np.searchsorted(offsets, stop, "left")] - start
        first[bounds] = True
        last[bounds - 1] = True
        begins, ends = np.flatnonzero(first & ~space), np.flatnonzero(last & ~space) + 1
        size = max(2 * STRETCH, 1 << int(len(part)).bit_length())
        up, down = powers(size)
        total = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_VALUE[part] * up[:len(part)], out=total[1:])
        hashes = (total[ends] - total[begins]) * down[begins]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        hashes ^= hashes >> np.uint64(32)
        head, tail = np.zeros(len(begins), dtype=np.uint64), part[ends - 1].astype(np.uint64) << np.uint64(8)
        for i in range(4):
            head = head << np.uint64(8) | _LOWER[part[np.minimum(begins + i, ends - 1)]].astype(np.uint64)
        yield hashes, np.searchsorted(offsets, begins + start, "right") - 1, head, tail | part[np.maximum(ends - 2, begins)]
