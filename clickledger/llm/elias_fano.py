"""Elias-Fano encoding of a non-decreasing sequence, with random access to encoded values.

Each value is split into high and low bits. The low bits are packed contiguously; the high part
``h`` of element ``i`` sets bit ``h + i`` of a bit vector, so it can be recovered from the position
of the ``i``-th set bit. This takes at most ``3 + log2(largest / count)`` bits per value, and the
rank directory used to locate set bits adds 1/16 of the bit vector's size.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

BLOCK_BYTES = 64
# The number of values, the low bits per value and the number of blocks in the bit vector.
HEADER = "<III"


@dataclass(frozen=True)
class EliasFano:
    """An Elias-Fano encoded sequence.

    Attributes:
        count: The number of values.
        low_width: The number of low bits per value.
        directory: The number of set bits before each block of the bit vector, as 32-bit integers.
        high: The bit vector, as a byte matrix with one block per row.
        low: The packed low bits.
    """

    count: int
    low_width: int
    directory: np.ndarray
    high: np.ndarray
    low: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-empty, non-decreasing sequence of unsigned 64-bit integers."""
        values = np.asarray(values, np.uint64)
        if len(values) == 0 or (values[1:] < values[:-1]).any():
            raise ValueError("values must be non-decreasing, and there must be some")
        width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        low_bits = np.zeros((len(values), width), np.uint8)
        for bit in range(width):
            low_bits[:, bit] = (values >> bit) & 1

        set_bit_positions = (values >> width).astype(np.int64) + np.arange(len(values))
        block_starts = np.arange(0, set_bit_positions[-1] + 1, 8 * BLOCK_BYTES)
        high_bits = np.zeros((len(block_starts), 8 * BLOCK_BYTES), np.uint8)
        high_bits.flat[set_bit_positions] = 1
        return cls(
            len(values),
            width,
            np.searchsorted(set_bit_positions, block_starts).astype("<u4"),
            np.packbits(high_bits, axis=1, bitorder="little"),
            np.packbits(low_bits, bitorder="little"),
        )

    @classmethod
    def from_buffer(cls, buffer: bytes | memoryview) -> EliasFano:
        """Deserialize ``to_bytes`` output from the start of a buffer without copying."""
        count, width, blocks = struct.unpack_from(HEADER, buffer)
        sizes = [
            struct.calcsize(HEADER),
            4 * blocks,
            BLOCK_BYTES * blocks,
            -(-count * width // 8),
        ]
        _, directory, high, low, _ = np.split(
            np.frombuffer(buffer, np.uint8), np.cumsum(sizes)
        )
        return cls(
            count, width, directory.view("<u4"), high.reshape(blocks, BLOCK_BYTES), low
        )

    def to_bytes(self) -> bytes:
        """Serialize the header, directory, bit vector and low bits, in that order."""
        header = struct.pack(HEADER, self.count, self.low_width, len(self.directory))
        return (
            header + self.directory.tobytes() + self.high.tobytes() + self.low.tobytes()
        )

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, index: int) -> int:
        return int(self.select(np.array([index]))[0])

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at ``indices``, reading one block of the bit vector per value."""
        if ((indices < 0) | (indices >= self.count)).any():
            raise IndexError(f"the sequence has {self.count} values")
        values = (self._set_bit_positions(indices) - indices).astype(
            np.uint64
        ) << self.low_width
        for bit in range(self.low_width):
            offsets = indices * self.low_width + bit
            values |= ((self.low[offsets >> 3] >> (offsets & 7)) & 1).astype(
                np.uint64
            ) << bit
        return values

    def _set_bit_positions(self, ranks: np.ndarray) -> np.ndarray:
        """Locate the set bit of each rank by finding its block, byte and bit offset."""
        blocks = np.searchsorted(self.directory, ranks.astype("<u4"), "right") - 1
        remaining = (ranks - self.directory[blocks])[:, None]
        popcounts = np.bitwise_count(self.high[blocks])
        skip_mask = popcounts.cumsum(axis=1, dtype=np.int16) <= remaining
        byte_offsets = skip_mask.sum(axis=1)
        remaining = remaining - (popcounts * skip_mask).sum(
            axis=1, dtype=np.int64, keepdims=True
        )
        bits = np.unpackbits(
            self.high[blocks, byte_offsets][:, None], axis=1, bitorder="little"
        )
        bit_offsets = (bits.cumsum(axis=1, dtype=np.int16) <= remaining).sum(axis=1)
        return 8 * (BLOCK_BYTES * blocks + byte_offsets) + bit_offsets
