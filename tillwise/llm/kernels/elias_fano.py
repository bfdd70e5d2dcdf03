"""Elias-Fano encoding of non-decreasing integer sequences, with vectorized queries on the compressed data.

For n values below u, the low log2(u / n) bits are bit-packed. The high bits are unary-coded, with a one for each
value and a zero for each increment, which takes about two bits per value in total.
"""

import numpy as np

_BYTE_LOW_BITS = np.uint64(0x0101010101010101)
_BYTE_HIGH_BITS = np.uint64(0x8080808080808080)
# Lookup table: entry 8 * byte + k is the position of the k-th set bit in the byte.
_SELECT_IN_BYTE = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), kind="stable"
).ravel()
_HEADER_WORDS = 3


def encode(values: np.ndarray) -> np.ndarray:
    """Encode non-negative, non-decreasing values as 64-bit words: a header, the high bits and the low bits."""
    size = len(values)
    max_value = int(values.max(initial=0))
    low_bits = max(0, (max_value // max(size, 1)).bit_length() - 1)
    max_high = max_value >> low_bits
    # Pad with one leading and two trailing zeros, so every bucket up to max_high + 1 is delimited by two zeros.
    unary = np.zeros(((max_high + size + 2) // 64 + 1) * 64, dtype=bool)
    unary[(values >> low_bits) + np.arange(1, size + 1)] = True

    low_words = np.zeros(size * low_bits // 64 + 2, np.uint64)
    low = (values & ((1 << low_bits) - 1)).astype(np.uint64)
    word_index, shift = _bit_positions(np.arange(size), low_bits)
    np.add.at(low_words, word_index, low << shift)
    np.add.at(low_words, word_index + 1, low >> (64 - shift))
    header = np.array([size, low_bits, max_high], np.uint64)
    return np.concatenate(
        [header, np.packbits(unary, bitorder="little").view("<u8"), low_words]
    )


class EliasFano:
    """A view over the output of `encode`. Precomputes two rank counters per word of high bits and decodes on demand."""

    def __init__(self, words: np.ndarray):
        self.size, self._low_bits, self._top = map(int, words[:_HEADER_WORDS])
        self._highs, self._lows = np.split(
            words[_HEADER_WORDS:], [(self._top + self.size + 2) // 64 + 1]
        )
        popcounts = np.bitwise_count(self._highs)
        self._ones_before = np.cumsum(popcounts, dtype=np.int64) - popcounts
        self._zeros_before = 64 * np.arange(len(popcounts)) - self._ones_before

    def at(self, indexes: np.ndarray) -> np.ndarray:
        """Return the values at the given indexes."""
        return (
            self._select(indexes, ones=True) - indexes - 1
        ) << self._low_bits | self._low(indexes)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target (`size` if none), and whether it is an exact match."""
        high = np.minimum(targets >> self._low_bits, self._top + 1)
        low = targets & ((1 << self._low_bits) - 1)
        lower_bound = self._select(high, ones=False) - high
        bucket_end = self._select(high + 1, ones=False) - high - 1

        active = np.flatnonzero(lower_bound < bucket_end)
        left, right, target_low = lower_bound[active], bucket_end[active], low[active]
        while len(active):
            mid = (left + right) >> 1
            is_below = self._low(mid) < target_low
            left, right = np.where(is_below, mid + 1, left), np.where(
                is_below, right, mid
            )
            lower_bound[active] = left
            unresolved = np.flatnonzero(left < right)
            active, left, right, target_low = (
                values[unresolved] for values in (active, left, right, target_low)
            )
        return lower_bound, (lower_bound < bucket_end) & (self._low(lower_bound) == low)

    def _low(self, indexes: np.ndarray) -> np.ndarray:
        word_index, shift = _bit_positions(indexes, self._low_bits)
        bits = self._lows[word_index] >> shift | self._lows[word_index + 1] << (
            64 - shift
        )
        return bits.view(np.int64) & ((1 << self._low_bits) - 1)

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the positions of the ones (select1) or zeros (select0) with the given ranks in the high bits."""
        word_ranks = self._ones_before if ones else self._zeros_before
        word_index = np.searchsorted(word_ranks, ranks, side="right") - 1
        bits = self._highs[word_index] if ones else ~self._highs[word_index]
        rank = (ranks - word_ranks[word_index]).view(np.uint64)
        # Each byte of `prefix_sums` is the popcount through that byte; all eight are compared with the rank at once.
        prefix_sums = (
            np.bitwise_count(bits.view(np.uint8)).view(np.uint64) * _BYTE_LOW_BITS
        )
        bit_offset = (
            np.bitwise_count(
                ((rank * _BYTE_LOW_BITS | _BYTE_HIGH_BITS) - prefix_sums)
                & _BYTE_HIGH_BITS
            )
            << 3
        ).astype(np.uint64)
        lookup_index = (
            ((bits >> bit_offset & 255) << 3)
            + rank
            - (prefix_sums << 8 >> bit_offset & 255)
        )
        return (
            (word_index << 6)
            + bit_offset.view(np.int64)
            + _SELECT_IN_BYTE[lookup_index.view(np.int64)]
        )


def _bit_positions(indexes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    offsets = indexes * width
    return offsets >> 6, (offsets & 63).view(np.uint64)
