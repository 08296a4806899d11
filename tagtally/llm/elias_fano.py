"""Elias-Fano coding of non-decreasing integers, with constant-time selection.

Each of ``n`` values below a universe ``u`` keeps its low ``log2(u / n)`` bits
as they are; the rest is a unary bit vector in which value ``i`` sets bit
``high + i``. That takes about ``2 + log2(u / n)`` bits a value. The position
of every 256th set bit is stored, so reading value ``i`` counts the bits of a
short stretch only.
"""

from __future__ import annotations

import struct

import numpy as np

SAMPLE = 256
_HEADER = "<QBQ"


def encode(values: np.ndarray) -> bytes:
    values = np.asarray(values, np.uint64)
    n = len(values)
    if not n:
        return struct.pack(_HEADER, 0, 0, 0)
    low_bits = max(0, int(values[-1] // n).bit_length() - 1)
    low = ((values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & 1).astype(np.uint8)
    ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
    high = np.zeros(int(ones[-1]) + 1, np.uint8)
    high[ones] = 1
    low_packed, high_packed = (np.packbits(x, bitorder="little").tobytes() for x in (low.reshape(-1), high))
    samples = ones[::SAMPLE].astype("<u4").tobytes()
    return struct.pack(_HEADER, n, low_bits, len(low_packed)) + samples + low_packed + high_packed


class EliasFano:
    """Read access to the values in ``data`` without decoding them all."""

    def __init__(self, data: bytes) -> None:
        self.n, self.low_bits, low_size = struct.unpack_from(_HEADER, data)
        samples = -(-self.n // SAMPLE)
        self._samples = np.frombuffer(data, "<u4", samples, struct.calcsize(_HEADER))
        start = struct.calcsize(_HEADER) + 4 * samples
        self._low = np.frombuffer(data, np.uint8, low_size, start)
        self._high = np.frombuffer(data, np.uint8, offset=start + low_size)

    def __len__(self) -> int:
        return self.n

    def select(self, i: int) -> int:
        """Value number ``i``, counted from 0."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        sample = i // SAMPLE
        start = int(self._samples[sample])
        end = int(self._samples[sample + 1]) if sample + 1 < len(self._samples) else 8 * len(self._high)
        bits = np.unpackbits(self._high[start // 8 : end // 8 + 1], bitorder="little")[start % 8 :]
        high = start + int(np.flatnonzero(bits)[i % SAMPLE]) - i
        first = i * self.low_bits
        window = int.from_bytes(self._low[first // 8 : (first + self.low_bits) // 8 + 1].tobytes(), "little")
        return high << self.low_bits | window >> first % 8 & (1 << self.low_bits) - 1

    def all(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self._high, bitorder="little"))
        high = ones - np.arange(self.n)
        low = np.unpackbits(self._low, bitorder="little")[: self.n * self.low_bits].reshape(self.n, self.low_bits)
        return (high << self.low_bits) + low @ (1 << np.arange(self.low_bits, dtype=np.int64))
