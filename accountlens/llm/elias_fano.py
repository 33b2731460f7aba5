"""Compressed integer sequences that can be queried without decoding (Elias, 1974; Vigna, 2013).

Each sequence is encoded as one array of 64-bit words, which may be a view of a memory-mapped file.
All queries are vectorized over an input array.
"""

import numpy as np

# Lookup table of the set-bit positions in each byte value, least significant first.
_SET_BIT_POSITIONS = np.argsort(
    np.arange(256)[:, None] >> np.arange(8) & 1 == 0, axis=1, kind="stable"
)

MAX_WIDTH = 62


class PackedInts:
    """Bit-packed nonnegative integers of a fixed width, up to ``MAX_WIDTH`` bits."""

    def __init__(self, encoded: np.ndarray):
        self.width = int(encoded[0])
        self._words = encoded[1:]

    @staticmethod
    def encode(values: np.ndarray, width: int) -> np.ndarray:
        """Bit-pack the values, each of which must fit in ``width`` bits."""
        values, bit_offsets = values.astype(np.uint64), np.arange(len(values)) * width
        words = np.zeros(len(values) * width // 64 + 2, np.uint64)
        word_idx = bit_offsets >> 6
        shift = (bit_offsets & 63).view(np.uint64)
        np.add.at(words, word_idx, values << shift)
        np.add.at(words[1:], word_idx, values >> 64 - shift)
        return np.append(np.uint64(width), words)

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return _read_bits(self._words, indices * self.width, self.width)


class EliasFano:
    """A non-decreasing sequence stored in about 2 + log2(max_value / length) bits per value.

    The low bits of each value are bit-packed. The high bits are unary-coded: a 0 starts the bucket
    for each possible high part, followed by a 1 for each value in that bucket.
    """

    def __init__(self, encoded: np.ndarray):
        self._buckets, n_upper_words = encoded[:2].tolist()
        self._upper = encoded[2 : 2 + n_upper_words]
        self._lower = PackedInts(encoded[2 + n_upper_words :])
        popcounts = np.bitwise_count(self._upper).astype(np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts
        self._zeros_before = 64 * np.arange(n_upper_words) - self._ones_before

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        """Encode sorted nonnegative integers. Duplicates are allowed."""
        max_value = int(values.max(initial=0))
        width = max((max_value // max(len(values), 1)).bit_length() - 1, 0)
        n_buckets = (max_value >> width) + 1
        bits = np.zeros(64 * ((len(values) + n_buckets + 1) // 64 + 2), bool)
        bits[(values >> width) + np.arange(1, len(values) + 1)] = True
        upper = np.packbits(bits, bitorder="little").view(np.uint64)
        lower = PackedInts.encode(values & (1 << width) - 1, width)
        return np.concatenate(
            [np.array([n_buckets, len(upper)], np.uint64), upper, lower]
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        high_bits = self._select(indices, ones=True) - indices - 1
        return high_bits << self._lower.width | self._lower[indices]

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        low, end = self._bucket_bounds(
            np.minimum(targets >> self._lower.width, self._buckets)
        )
        target_low_bits = targets & (1 << self._lower.width) - 1
        # Binary search within each bucket. Smaller buckets become active once the step size fits.
        sizes = end - low
        for power in reversed(range(int(sizes.max(initial=0)).bit_length())):
            active = np.flatnonzero(sizes >= 1 << power)
            next_low = np.minimum(low[active] + (1 << power), end[active])
            is_below = self._lower[next_low - 1] < target_low_bits[active]
            low[active[is_below]] = next_low[is_below]
        return low, (low < end) & (self._lower[low] == target_low_bits)

    def _bucket_bounds(self, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each bucket's start and end index. Most runs of ones fit in a single read."""
        start_bit = self._select(buckets, ones=False)
        next_bits = _read_bits(self._upper, start_bit + 1, MAX_WIDTH)
        end_bit = start_bit + 1 + np.bitwise_count(next_bits & ~(next_bits + 1))
        long_runs = np.flatnonzero(end_bit - start_bit > MAX_WIDTH)
        end_bit[long_runs] = self._select(buckets[long_runs] + 1, ones=False)
        return start_bit - buckets, end_bit - buckets - 1

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the position of the n-th 1 in the upper bits, or the n-th 0 if ``ones`` is false."""
        prefix_counts = self._ones_before if ones else self._zeros_before
        word_idx = prefix_counts.searchsorted(ranks, "right") - 1
        bits = self._upper[word_idx] if ones else ~self._upper[word_idx]
        remaining = (ranks - prefix_counts[word_idx]).astype(np.uint8)
        bit_offset = np.zeros(len(ranks), np.uint8)
        for half_width in (32, 16, 8):
            lower_count = np.bitwise_count(bits & (1 << half_width) - 1)
            in_upper_half = lower_count <= remaining
            step = in_upper_half * np.uint8(half_width)
            remaining -= lower_count * in_upper_half
            bits >>= step
            bit_offset += step
        return (
            64 * word_idx
            + bit_offset
            + _SET_BIT_POSITIONS[bits.astype(np.uint8), remaining]
        )


def _read_bits(words: np.ndarray, bit_offsets: np.ndarray, width: int) -> np.ndarray:
    word_idx = bit_offsets >> 6
    shift = bit_offsets.astype(np.uint8) & 63
    bits = words.take(word_idx)
    overflow_bits = words[1:].take(word_idx)
    bits >>= shift
    overflow_bits <<= 64 - shift
    bits |= overflow_bits
    bits &= (1 << width) - 1
    return bits.view(np.int64)
