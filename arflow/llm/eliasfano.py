"""Elias-Fano coding of a rising sequence, with a select structure for single values.

n values below u take about n * (2 + log2(u / n)) bits instead of 64 n. The low bits of each value are packed
one after the other; the high parts are a bit vector in which the i-th set bit stands at position high + i.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Every so many set bits, the position of one is kept; a select scans the bits from there.
STEP = 256


@dataclass(frozen=True)
class EliasFano:
    count: int
    low_bits: int
    low: bytes
    high: bytes
    marks: bytes

    @classmethod
    def encode(cls, values: np.ndarray, universe: int) -> EliasFano:
        """Code non-decreasing ``values``, none above ``universe``."""
        values = np.asarray(values, dtype=np.int64)
        n = len(values)
        width = max(0, (max(universe, 1) // max(n, 1)).bit_length() - 1)
        lows = (values[:, None] >> np.arange(width)) & 1
        places = (values >> width) + np.arange(n)
        bits = np.zeros(int(places[-1]) + 1 if n else 0, dtype=np.uint8)
        bits[places] = 1
        return cls(n, width, np.packbits(lows.astype(np.uint8).ravel(), bitorder="little").tobytes(),
                   np.packbits(bits, bitorder="little").tobytes(), places[::STEP].astype("<u4").tobytes())

    def values(self) -> np.ndarray:
        """The whole sequence."""
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8), bitorder="little")[: self.count * self.low_bits]
        lows = bits.reshape(self.count, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
        return ((ones[: self.count] - np.arange(self.count)) << self.low_bits) + lows

    def select(self, i: int) -> int:
        """The i-th value, from 0, by a scan of at most ``STEP`` set bits."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        mark = int(np.frombuffer(self.marks, "<u4", 1, 4 * (i // STEP))[0])
        left, at, chunk = i % STEP, mark // 8, 64
        skip = mark % 8
        while True:
            bits = np.unpackbits(np.frombuffer(self.high[at: at + chunk], np.uint8), bitorder="little")
            bits[:skip] = 0
            ones = np.flatnonzero(bits)
            if left < len(ones):
                place = at * 8 + int(ones[left])
                break
            left, at, skip = left - len(ones), at + chunk, 0
        start = i * self.low_bits
        low = int.from_bytes(self.low[start // 8: (start + self.low_bits + 7) // 8], "little") >> (start % 8)
        return ((place - i) << self.low_bits) | (low & ((1 << self.low_bits) - 1))
