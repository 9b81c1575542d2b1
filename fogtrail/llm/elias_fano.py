"""Elias-Fano encoding of sorted integers: about ``2 + log2(max_value / count)`` bits each, with O(1) access."""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

HEADER_FORMAT = "<III"
SAMPLE_INTERVAL = 256


@dataclass(frozen=True)
class EliasFano:
    """An Elias-Fano encoded sequence of non-decreasing integers.

    Value ``i`` stores its lowest ``low_bits`` bits in ``lows`` and sets bit ``i + (value >> low_bits)`` of ``highs``.
    ``samples`` holds the position of every 256th set bit, which :meth:`select` uses as the start of its scan.

    The serialized format is ``count``, ``low_bits`` and the number of words in ``highs`` as 32-bit integers, then
    ``highs`` as 64-bit words, ``samples`` as 32-bit words and the bit-packed ``lows``, all little-endian.
    """

    count: int
    low_bits: int
    highs: np.ndarray
    samples: np.ndarray
    lows: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.uint64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("values must not decrease")
        low_bits = max(
            (int(values.max(initial=0)) // max(len(values), 1)).bit_length() - 1, 0
        )
        set_bit_positions = (values >> low_bits).astype(np.int64) + np.arange(
            len(values)
        )
        highs = np.zeros((set_bit_positions.max(initial=0) // 64 + 1) * 64, np.uint8)
        highs[set_bit_positions] = 1
        lows = np.packbits(_unpack_bits(values)[:, :low_bits], bitorder="little")
        samples = set_bit_positions[::SAMPLE_INTERVAL].astype("<u4")
        return cls(
            len(values),
            low_bits,
            np.packbits(highs, bitorder="little").view("<u8"),
            samples,
            lows,
        )

    @classmethod
    def read(cls, buffer: bytes, offset: int = 0) -> tuple[EliasFano, int]:
        """Deserialize the sequence starting at ``offset`` and return it with its end offset."""
        count, low_bits, n_words = struct.unpack_from(HEADER_FORMAT, buffer, offset)
        offset = offset + struct.calcsize(HEADER_FORMAT)
        arrays = []
        for dtype, length in (
            ("<u8", n_words),
            ("<u4", -(-count // SAMPLE_INTERVAL)),
            ("u1", -(-count * low_bits // 8)),
        ):
            arrays.append(np.frombuffer(buffer, dtype, length, offset))
            offset += arrays[-1].nbytes
        return cls(count, low_bits, *arrays), offset

    def to_bytes(self) -> bytes:
        header = struct.pack(HEADER_FORMAT, self.count, self.low_bits, len(self.highs))
        return (
            header + self.highs.tobytes() + self.samples.tobytes() + self.lows.tobytes()
        )

    def take(self, ranks: np.ndarray) -> np.ndarray:
        """Return the values at ``ranks`` without decoding the rest of the sequence."""
        values = (self.select(ranks) - ranks).astype(np.uint64) << self.low_bits
        for bit in range(self.low_bits):
            bit_offsets = ranks * self.low_bits + bit
            values |= (self.lows[bit_offsets >> 3] >> (bit_offsets & 7) & 1).astype(
                np.uint64
            ) << bit
        return values

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the set bits in ``highs`` with the given zero-based ranks."""
        if ((ranks < 0) | (ranks >= self.count)).any():
            raise IndexError(f"ranks must lie in 0..{self.count - 1}")
        sample_indices, n_to_skip = np.divmod(ranks, SAMPLE_INTERVAL)
        word_indices, bit_offsets = np.divmod(
            self.samples[sample_indices].astype(np.int64), 64
        )
        bits = (
            self.highs[word_indices]
            >> bit_offsets.astype(np.uint64)
            << bit_offsets.astype(np.uint64)
        )
        while len(pending := np.flatnonzero(np.bitwise_count(bits) <= n_to_skip)):
            n_to_skip[pending] -= np.bitwise_count(bits[pending])
            word_indices[pending] += 1
            bits[pending] = self.highs[word_indices[pending]]
        return 64 * word_indices + (
            _unpack_bits(bits).cumsum(axis=1, dtype=np.uint8) > n_to_skip[:, None]
        ).argmax(axis=1)


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )
