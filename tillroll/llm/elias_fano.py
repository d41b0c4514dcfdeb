"""Elias-Fano sequences: rising whole numbers in little more than two bits each.

Each number's low bits are packed as they are. Its high bits are written in
unary: a one for each number, after as many zeros as the high part has grown.
The place of every 256th one is kept, so any number is found without decoding
those before it, and no table of 64-bit offsets is needed.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 256


def _packed(numbers: np.ndarray, bits: int) -> np.ndarray:
    out = []
    for i in range(0, len(numbers) if bits else 0, 8 << 16):
        part = numbers[i:i + (8 << 16), None]
        out.append(np.packbits((part >> np.arange(bits, dtype=np.uint64) & np.uint64(1)).astype(np.uint8), bitorder="little"))
    return np.concatenate(out) if out else np.zeros(0, np.uint8)


class EliasFano:
    """``size`` numbers that never fall, from 0 up."""

    def __init__(self, size: int, bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.size, self.bits, self.low, self.high, self.samples = size, bits, low, high, samples

    @classmethod
    def of(cls, numbers: np.ndarray) -> EliasFano:
        numbers = np.asarray(numbers).astype(np.uint64)
        size = len(numbers)
        most = int(numbers[-1]) if size else 0
        bits = max(0, (most // max(1, size)).bit_length() - 1)
        ones = (numbers >> np.uint64(bits)).astype(np.int64) + np.arange(size)
        high = np.zeros((int(ones[-1]) if size else 0) // 8 + 1, np.uint8)
        np.bitwise_or.at(high, ones >> 3, (1 << (ones & 7)).astype(np.uint8))
        return cls(size, bits, _packed(numbers, bits), high, ones[::SAMPLE].astype("<u4"))

    def __getitem__(self, i: int) -> int:
        return int(self.between(i, i + 1)[0])

    def between(self, first: int, last: int) -> np.ndarray:
        """The numbers from place ``first`` up to, but without, ``last``."""
        if first >= last:
            return np.zeros(0, np.int64)
        start = int(self.samples[first // SAMPLE])
        after = -(-last // SAMPLE)
        stop = int(self.samples[after]) if after < len(self.samples) else 8 * len(self.high)
        found = np.flatnonzero(np.unpackbits(self.high[start >> 3:(stop >> 3) + 1], bitorder="little")) + (start & ~7)
        known = first // SAMPLE * SAMPLE
        found = found[np.searchsorted(found, start):][first - known:last - known]
        high = found - np.arange(first, last)
        if not self.bits:
            return high
        begin, end = first * self.bits, last * self.bits
        low = np.unpackbits(self.low[begin >> 3:(end + 7) >> 3], bitorder="little")[begin & 7:][:end - begin]
        return high << self.bits | low.reshape(-1, self.bits).astype(np.int64) @ (1 << np.arange(self.bits, dtype=np.int64))

    def parts(self) -> list[np.ndarray]:
        return [self.low, self.high, self.samples]

    def shape(self) -> list[int]:
        """What ``load`` needs besides the parts' bytes."""
        return [self.size, self.bits, *(p.nbytes for p in self.parts())]

    @classmethod
    def load(cls, shape: list[int], data: bytes) -> EliasFano:
        size, bits, low, high, samples = shape
        part = lambda start, n, kind: np.frombuffer(data, kind, n // np.dtype(kind).itemsize, start)
        return cls(size, bits, part(0, low, np.uint8), part(low, high, np.uint8), part(low + high, samples, "<u4"))
