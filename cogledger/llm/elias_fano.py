"""Elias-Fano encoding of non-decreasing integer sequences, with batch search on encoded data."""

from typing import NamedTuple

import numpy as np

from cogledger.llm import arrays

# Low bits are read with an 8-byte load that may start up to 7 bits before the value.
_MAX_LOW_BITS = 56

# Lookup table of the set-bit positions in each byte value, least significant first.
_SELECT_IN_BYTE = np.array(
    [sorted(range(8), key=lambda bit: not byte >> bit & 1) for byte in range(256)],
    np.uint8,
).ravel()


class EliasFano(NamedTuple):
    """An encoded sequence: bit-packed low bits in ``low``, unary-coded high-bit gaps in ``high``.

    ``ones`` and ``zeros`` hold the cumulative bit counts before each word of ``high``. ``shape``
    holds the low-bit width and the bucket count. All fields are flat arrays, so they can be
    memory-mapped.
    """

    shape: np.ndarray
    low: np.ndarray
    high: np.ndarray
    ones: np.ndarray
    zeros: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-decreasing sequence of non-negative integers."""
        max_value = int(values.max(initial=0))
        indices = np.arange(len(values))
        width = min((max_value // max(len(values), 1) >> 1).bit_length(), _MAX_LOW_BITS)
        n_buckets = (max_value >> width) + 1

        low = np.zeros(len(values) * width // 64 + 2, np.uint64)
        low_bits = (values & (1 << width) - 1).view(np.uint64)
        bit_offsets = indices * width
        shifts = (bit_offsets & 63).view(np.uint64)
        np.add.at(low, bit_offsets >> 6, low_bits << shifts)
        np.add.at(low, (bit_offsets >> 6) + 1, low_bits >> 1 >> 63 - shifts)

        # Each bucket starts with a zero bit, and an empty sentinel bucket follows the last one.
        unary = np.zeros(((len(values) + n_buckets + 2) // 64 + 1) * 64, bool)
        unary[(values >> width) + indices + 1] = True
        high = np.packbits(unary, bitorder="little").view("<u8")
        ones = arrays.lengths_to_offsets(np.bitwise_count(high))[:-1].astype(np.int32)
        zeros = 64 * np.arange(len(high), dtype=np.int32) - ones
        return cls(np.array([width, n_buckets]), low, high, ones, zeros)

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        word_idx = np.searchsorted(self.ones, indices.astype(np.int32), "right") - 1
        bit_pos = 64 * word_idx + _select_in_word(
            self.high[word_idx], indices - self.ones[word_idx]
        )
        return ((bit_pos - indices - 1) << int(self.shape[0])) | self._low_bits(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and a mask of exact matches."""
        width, n_buckets = map(int, self.shape)
        buckets = np.minimum(targets >> width, n_buckets)
        target_low = targets & (1 << width) - 1
        indices = self._bucket_start(buckets)
        ends = self._bucket_start(buckets + 1)

        # Put the largest buckets first so that each binary search step operates on a prefix slice.
        depths = np.frexp(ends - indices)[1].astype(np.int8)
        order = np.argsort(-depths, kind="stable")
        lower = indices[order]
        upper = ends[order]
        keys = target_low[order]
        for depth in range(depths.max(initial=0), 0, -1):
            active = slice(np.count_nonzero(depths >= depth))
            probe = np.minimum(lower[active] + (1 << depth - 1), upper[active])
            lower[active] += (probe - lower[active]) * (
                self._low_bits(probe - 1) < keys[active]
            )
        indices[order] = lower
        return indices, (indices < ends) & (self._low_bits(indices) == target_low)

    def _bucket_start(self, buckets: np.ndarray) -> np.ndarray:
        word_idx = np.searchsorted(self.zeros, buckets.astype(np.int32), "right") - 1
        return (
            64 * word_idx
            + _select_in_word(~self.high[word_idx], buckets - self.zeros[word_idx])
            - buckets
        )

    def _low_bits(self, indices: np.ndarray) -> np.ndarray:
        width = int(self.shape[0])
        bit_offsets = indices * width
        unaligned_words = np.ndarray(self.low.nbytes - 7, "<i8", self.low, strides=(1,))
        return (unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7)) & (
            1 << width
        ) - 1


def _select_in_word(words: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the position of the set bit of the given rank in each word, bisecting to a byte."""
    ranks = ranks.astype(np.uint8)
    positions = np.zeros(len(words), np.uint8)
    for half_dtype, width in ((np.uint32, 32), (np.uint16, 16), (np.uint8, 8)):
        lower_popcount = np.bitwise_count(words.astype(half_dtype))
        in_upper_half = (ranks >= lower_popcount).view(np.uint8)
        ranks -= lower_popcount * in_upper_half
        positions += in_upper_half * width
        words = (words >> in_upper_half * width).astype(half_dtype)
    return positions + _SELECT_IN_BYTE[(words.astype(np.intp) << 3) | ranks]
