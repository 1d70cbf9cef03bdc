"""A wavelet matrix: an integer sequence stored as one bit plane per bit and queried without unpacking.

Plane 0 holds every value's most significant bit. The values are then stably sorted by that bit, zeros first, and
the next plane holds their next bit in the new order. Rank and select map positions between adjacent planes.
"""

from collections.abc import Sequence

import numpy as np

from ledgerlens.llm.arrays import lengths_to_offsets

_WORD_BITS = 64
_BLOCK_WORDS = 8
_BLOCK_BITS = _WORD_BITS * _BLOCK_WORDS
_ONE = np.uint64(1)


class BitPlane:
    """A bit vector with a precomputed rank at the start of every 512-bit block. Queries are vectorised."""

    def __init__(self, packed: bytes, length: int):
        self.packed = packed
        self.length = length
        padding = bytes(_BLOCK_BITS // 8 - len(packed) % (_BLOCK_BITS // 8))
        self._blocks = np.frombuffer(packed + padding, "<u8").reshape(-1, _BLOCK_WORDS)
        self._ones_before = lengths_to_offsets(
            np.bitwise_count(self._blocks).sum(axis=1)
        )
        self.zeros = length - int(self._ones_before[-1])

    def bits(self) -> np.ndarray:
        return np.unpackbits(
            np.frombuffer(self.packed, np.uint8), count=self.length, bitorder="little"
        ).view(bool)

    def get(self, positions: np.ndarray) -> np.ndarray:
        word, bit = np.divmod(positions, _WORD_BITS)
        return (self._blocks.ravel()[word] >> bit.astype(np.uint64) & _ONE).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of ones before each position."""
        block, (word, bit) = positions // _BLOCK_BITS, np.divmod(
            positions % _BLOCK_BITS, _WORD_BITS
        )
        full_word_ones = np.bitwise_count(self._blocks[block]) * (
            np.arange(_BLOCK_WORDS) < word[:, None]
        )
        partial_word_ones = np.bitwise_count(
            self._blocks[block, word] & (_ONE << bit.astype(np.uint64)) - _ONE
        )
        return (
            self._ones_before[block]
            + full_word_ones.sum(axis=1, dtype=np.int64)
            + partial_word_ones
        )

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th occurrence of ``bit`` for each zero-based n in ``ranks``."""
        block_ranks = (
            self._ones_before
            if bit
            else np.arange(len(self._ones_before)) * _BLOCK_BITS - self._ones_before
        )
        block = np.searchsorted(block_ranks, ranks, "right") - 1
        words = self._blocks[block] if bit else ~self._blocks[block]
        popcounts = np.bitwise_count(words).astype(np.int64)
        remaining = ranks - block_ranks[block]
        is_skipped = popcounts.cumsum(axis=1) <= remaining[:, None]
        word_index = is_skipped.sum(axis=1)
        remaining = remaining - (popcounts * is_skipped).sum(axis=1)
        word = words[np.arange(len(words)), word_index]
        offset = np.zeros(len(words), np.uint64)
        for step in np.array([32, 16, 8, 4, 2, 1], np.uint64):
            offset += step * (
                np.bitwise_count(word & (_ONE << offset + step) - _ONE) <= remaining
            )
        return block * _BLOCK_BITS + word_index * _WORD_BITS + offset.astype(np.int64)

    def descend(self, positions: np.ndarray, bits: np.ndarray | bool) -> np.ndarray:
        """Map positions with the given bits to their positions in the next plane."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class WaveletMatrix:
    """An integer sequence supporting access, count and occurrence queries in one step per plane."""

    def __init__(self, planes: Sequence[BitPlane]):
        self.planes = planes

    @classmethod
    def of(cls, values: np.ndarray) -> "WaveletMatrix":
        max_value = int(values.max(initial=1))
        values = values.astype(np.min_scalar_type(max_value))
        planes = []
        for shift in reversed(range(max_value.bit_length())):
            bits = (values & 1 << shift) > 0
            planes.append(
                BitPlane(np.packbits(bits, bitorder="little").tobytes(), len(values))
            )
            if shift:
                values = np.concatenate((values.compress(~bits), values.compress(bits)))
        return cls(planes)

    def __len__(self) -> int:
        return self.planes[0].length

    def values(self) -> np.ndarray:
        """Decode the full sequence by inverting the sorts from the last plane to the first."""
        values = (
            self.planes[-1]
            .bits()
            .astype(np.min_scalar_type((1 << len(self.planes)) - 1))
        )
        for shift, plane in enumerate(reversed(self.planes[:-1]), 1):
            bits = plane.bits()
            unsorted = np.empty_like(values)
            unsorted[np.flatnonzero(~bits)] = values[: plane.zeros]
            unsorted[np.flatnonzero(bits)] = values[plane.zeros :] | 1 << shift
            values = unsorted
        return values

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        values = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.get(positions)
            values = 2 * values + bits
            positions = plane.descend(positions, bits)
        return values

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of ``value`` in ``[start, end)``."""
        return len(self._sorted_range(value, start, len(self) if end is None else end))

    def occurrences(self, value: int) -> np.ndarray:
        """Return the positions of ``value`` in ascending order."""
        sorted_range = self._sorted_range(value, 0, len(self))
        positions = np.arange(sorted_range.start, sorted_range.stop)
        for shift, plane in enumerate(reversed(self.planes)):
            bit = bool(value >> shift & 1)
            positions = plane.select(bit, positions - plane.zeros * bit)
        return positions

    def _sorted_range(self, value: int, start: int, end: int) -> range:
        if value >> len(self.planes):
            return range(0)
        bounds = np.array([start, end])
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            bounds = plane.descend(bounds, bool(value >> shift & 1))
        return range(*bounds)
