"""Wavelet matrix: an integer sequence stored as one bit plane per bit position.

Plane 0 holds the most significant bit of every value. Each later plane holds the next bit, after a stable
sort of the values by the previous bit. Rank maps a position to the next plane, and select maps it back.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from spendspark.llm.corpus import lengths_to_offsets

# Each plane caches one cumulative popcount per block, which adds an eighth to its memory footprint.
BLOCK_BITS = 512
_BLOCK_BYTES = BLOCK_BITS // 8


def bitplane_size_bytes(length: int) -> int:
    """Return the byte size of a plane of ``length`` bits, padded to whole blocks that include the end position."""
    return (length // BLOCK_BITS + 1) * _BLOCK_BYTES


@dataclass(frozen=True)
class BitPlane:
    """A packed bit vector of ``length`` bits with vectorized rank and select queries."""

    packed: np.ndarray
    length: int

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        """Build a plane from a boolean array."""
        packed = np.packbits(bits, bitorder="little")
        return cls(
            np.pad(packed, (0, bitplane_size_bytes(len(bits)) - len(packed))), len(bits)
        )

    @cached_property
    def _blocks(self) -> np.ndarray:
        return self.packed.reshape(-1, _BLOCK_BYTES)

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self._blocks).sum(axis=1))

    @property
    def zeros(self) -> int:
        """The number of zero bits."""
        return self.length - int(self._ones_before[-1])

    def unpack(self) -> np.ndarray:
        """Return all bits as a boolean array."""
        return np.unpackbits(self.packed, count=self.length, bitorder="little").view(
            bool
        )

    def bits(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return self.packed[positions >> 3] >> (positions & 7) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of ones before each position."""
        block_ids, bit_offsets = np.divmod(positions, BLOCK_BITS)
        mask_widths = np.clip(
            bit_offsets[:, None].astype(np.int16)
            - np.arange(0, BLOCK_BITS, 8, dtype=np.int16),
            0,
            8,
        )
        ones_in_block = np.bitwise_count(
            self._blocks[block_ids] & ((1 << mask_widths) - 1)
        ).sum(axis=1, dtype=np.int64)
        return self._ones_before[block_ids] + ones_in_block

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the given zero-based ``ranks``."""
        block_ranks = (
            self._ones_before
            if bit
            else np.arange(len(self._ones_before)) * BLOCK_BITS - self._ones_before
        )
        block_ids, inverse = np.unique(
            np.searchsorted(block_ranks, ranks, side="right") - 1, return_inverse=True
        )
        _, bit_offsets = np.nonzero(
            np.unpackbits(self._blocks[block_ids], axis=1, bitorder="little") == bit
        )
        starts = lengths_to_offsets(block_ranks[block_ids + 1] - block_ranks[block_ids])
        return (
            block_ids[inverse] * BLOCK_BITS
            + bit_offsets[starts[inverse] + ranks - block_ranks[block_ids][inverse]]
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
        """Map positions with the given bits to their positions in the next plane."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


@dataclass(frozen=True)
class WaveletMatrix:
    """A sequence of unsigned integers that supports access, count and search queries without decoding."""

    planes: tuple[BitPlane, ...]

    @classmethod
    def of(cls, values: np.ndarray) -> "WaveletMatrix":
        """Build a matrix from ``values``, with one plane per bit of the maximum value."""
        max_value = int(values.max(initial=1))
        values = values.astype(np.min_scalar_type(max_value))
        planes = []
        for shift in reversed(range(max_value.bit_length())):
            bits = values & (1 << shift) != 0
            planes.append(BitPlane.of(bits))
            values = np.concatenate([values.compress(~bits), values.compress(bits)])
        return cls(tuple(planes))

    def values(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's sort, from the last plane to the first."""
        values = np.zeros(
            self.planes[0].length, np.min_scalar_type((1 << len(self.planes)) - 1)
        )
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.unpack()
            lower_bits = values
            values = np.empty_like(values)
            values[np.flatnonzero(~bits)] = lower_bits[: plane.zeros]
            values[np.flatnonzero(bits)] = lower_bits[plane.zeros :] | (1 << shift)
        return values

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the value at each position."""
        values = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.bits(positions)
            values = values << 1 | bits
            positions = plane.descend(positions, bits)
        return values

    def count(self, value: int, end: int | None = None) -> int:
        """Count the occurrences of ``value``, optionally only those before position ``end``."""
        start, stop = self._run(value, self.planes[0].length if end is None else end)
        return int(stop - start)

    def occurrences(self, value: int) -> np.ndarray:
        """Return the positions of ``value`` in ascending order."""
        positions = np.arange(*self._run(value, self.planes[0].length))
        for shift, plane in enumerate(reversed(self.planes)):
            bit = value >> shift & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _run(self, value: int, end: int) -> np.ndarray:
        """Return the contiguous range of the occurrences of ``value`` before ``end``, after the last plane's sort."""
        bounds = np.array([0, end if 0 <= value < 1 << len(self.planes) else 0])
        for shift, plane in zip(
            reversed(range(len(self.planes))), self.planes, strict=True
        ):
            bounds = plane.descend(bounds, value >> shift & 1)
        return bounds
