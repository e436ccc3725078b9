"""Elias-Fano encoding of sorted integers: about ``2 + log2(mean gap)`` bits each, searchable without decoding.

The low bits of each value are stored verbatim. The high bits identify a bucket and are encoded in
unary: a zero starts each bucket, followed by a one for each value in it (Elias 1974, Fano 1971).
"""

import numpy as np

# Lookup table for the position of the n-th set bit in each byte value.
_BIT_SELECT_TABLE = np.argsort(
    1 - np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], 1, bitorder="little"),
    kind="stable",
)


def encode(values: np.ndarray) -> bytes:
    """Encode a non-empty, non-decreasing array of non-negative integers."""
    values = values.astype("<i8")
    low_bits = max(int(values[-1] // len(values)).bit_length() - 1, 0)
    last_bucket = int(values[-1]) >> low_bits
    unary = np.zeros((len(values) + last_bucket + 3 + 63) // 64 * 64, np.uint8)
    unary[(values >> low_bits) + np.arange(1, len(values) + 1)] = 1
    highs = np.packbits(unary, bitorder="little")
    unpacked_lows = np.unpackbits(
        values.view(np.uint8).reshape(-1, 8), axis=1, count=low_bits, bitorder="little"
    )
    lows = np.packbits(unpacked_lows, bitorder="little")
    header = np.array([low_bits, last_bucket, len(highs) // 8], "<i8")
    return b"".join((header, highs, lows, bytes(16 - len(lows) % 8)))


class EliasFano:
    """A view over the output of :func:`encode`. All methods are vectorized."""

    def __init__(self, encoded: memoryview | bytes) -> None:
        self._low_bits, self._last_bucket, num_words = np.frombuffer(
            encoded, "<i8", 3
        ).tolist()
        self._highs = np.frombuffer(encoded, "<u8", num_words, 24)
        lows = np.frombuffer(encoded, np.uint8, offset=24 + 8 * num_words)
        self._word_at_byte = np.ndarray(len(lows) - 7, "<i8", lows, strides=(1,))
        popcounts = np.bitwise_count(self._highs).astype(np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts
        self._zeros_before = 64 * np.arange(num_words) - self._ones_before

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (self._select(indices, 1) - indices - 1) << self._low_bits | self._lows(
            indices
        )

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each value, return the index of the first element ``>=`` it, and whether that is an exact match."""
        bucket = np.minimum(values >> self._low_bits, self._last_bucket + 1)
        query_lows = values & ((1 << self._low_bits) - 1)
        first = self._select(bucket, 0) - bucket
        end = self._select(bucket + 1, 0) - bucket - 1
        # Put the largest buckets first so that each binary search step operates on one contiguous slice.
        steps = np.frexp(end - first)[1].astype(np.int8)
        order = np.argsort(-steps, kind="stable")
        lower_bound = first[order]
        last = end[order] - 1
        target_lows = query_lows[order]
        for step in reversed(range(steps.max(initial=0))):
            active = slice(np.count_nonzero(steps > step))
            probe = np.minimum(lower_bound[active] + ((1 << step) - 1), last[active])
            lower_bound[active] += (self._lows(probe) < target_lows[active]) * (
                1 << step
            )
        first[order] = np.minimum(lower_bound, last + 1)
        return first, (first < end) & (self._lows(first) == query_lows)

    def _lows(self, indices: np.ndarray) -> np.ndarray:
        bit_offset = indices * self._low_bits
        return self._word_at_byte[bit_offset >> 3] >> (bit_offset & 7) & (
            (1 << self._low_bits) - 1
        )

    def _select(self, ranks: np.ndarray, bit: int) -> np.ndarray:
        """For each rank n, return the position of the n-th ``bit`` (one or zero) in the high bits."""
        prefix_counts = self._ones_before if bit else self._zeros_before
        word_index = np.searchsorted(prefix_counts, ranks, "right") - 1
        word = self._highs[word_index] if bit else ~self._highs[word_index]
        rank = (ranks - prefix_counts[word_index]).astype(np.uint8)
        bit_offset = np.zeros(len(ranks), np.uint8)
        for half_width in (32, 16, 8):
            lower_popcount = np.bitwise_count(word & ((1 << half_width) - 1))
            in_upper_half = (rank >= lower_popcount).view(np.uint8)
            rank -= lower_popcount * in_upper_half
            bit_offset += in_upper_half * half_width
            word >>= in_upper_half * half_width
        return (
            64 * word_index
            + bit_offset
            + _BIT_SELECT_TABLE.take((word.view(np.int64) & 255) * 8 + rank)
        )
