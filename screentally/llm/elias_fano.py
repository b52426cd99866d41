"""Elias-Fano encoding of non-decreasing integers, with vectorised queries on the compressed data.

Each value is split into low bits, which are bit-packed, and high bits, which are stored as unary-coded gaps. This takes
about 2 + log2(max_value / count) bits per value (S. Vigna, "Quasi-succinct indices", 2013), plus two for the rank
directories.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Lookup table for the position of the n-th set bit in each byte value.
SELECT_IN_BYTE = np.argsort(
    1
    - np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"),
    axis=1,
    kind="stable",
)
BYTE_BROADCAST_MULTIPLIER = np.uint64(0x0101010101010101)
# Encode in batches because each low bit takes a full byte until packed. This size keeps batches byte-aligned.
ENCODE_BATCH_SIZE = 1 << 16
# At this many queries per word or more, unpacking the whole word range is cheaper than searching for each query.
DENSE_QUERY_FACTOR = 2


@dataclass(frozen=True)
class EliasFano:
    """An Elias-Fano encoded sequence.

    ``ones_before`` and ``zeros_before`` are rank directories: the bit counts before each 64-bit word of ``highs``,
    followed by the total.
    """

    low_bits: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    ones_before: np.ndarray
    zeros_before: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        max_value = int(values.max(initial=0))
        width = max((max_value // max(len(values), 1)).bit_length() - 1, 0)
        lows = np.zeros(len(values) * width // 64 + 2, "<u8")
        for start in range(0, len(values), ENCODE_BATCH_SIZE):
            batch_bytes = (
                values[start : start + ENCODE_BATCH_SIZE]
                .astype("<u8")
                .view(np.uint8)
                .reshape(-1, 8)
            )
            packed = np.packbits(
                np.unpackbits(batch_bytes, 1, width, bitorder="little"),
                bitorder="little",
            )
            lows.view(np.uint8)[start * width // 8 :][: len(packed)] = packed
        # A zero terminates each bucket of equal high bits, including an empty sentinel bucket after the maximum value.
        unary = np.zeros((len(values) + (max_value >> width) + 2 + 63) // 64 * 64, bool)
        for start in range(0, len(values), ENCODE_BATCH_SIZE):
            buckets = values[start : start + ENCODE_BATCH_SIZE] >> width
            unary[buckets + np.arange(start, start + len(buckets))] = True
        highs = np.packbits(unary, bitorder="little").view("<u8")
        ones_before = np.concatenate(
            [[0], np.cumsum(np.bitwise_count(highs), dtype=np.int64)]
        )
        zeros_before = 64 * np.arange(len(ones_before)) - ones_before
        return cls(
            np.array([width]),
            lows,
            highs,
            ones_before.astype(np.uint32),
            zeros_before.astype(np.uint32),
        )

    def __len__(self) -> int:
        return int(self.ones_before[-1])

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        return (self._select(places, True) - places) << self.low_bits[0] | self._low(
            places
        )

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target (``len(self)`` if none) and an exact-match mask."""
        width = int(self.low_bits[0])
        bucket = np.minimum(targets >> width, int(self.zeros_before[-1]) - 1)
        low = targets & ((1 << width) - 1)
        prev_terminator, terminator = np.split(
            self._select(np.concatenate([np.maximum(bucket - 1, 0), bucket]), False), 2
        )
        lower = np.where(bucket > 0, prev_terminator - (bucket - 1), 0)
        upper = terminator - bucket
        # Binary search all buckets in lockstep, dropping each query once its search range is empty.
        active = np.flatnonzero(lower < upper)
        start = lower[active]
        size = (upper - lower)[active]
        target_low = low[active]
        while len(active):
            half = size >> 1
            go_right = self._low(start + half) < target_low
            start = start + go_right * (half + 1)
            size = (size - go_right) >> 1
            lower[active] = start
            remaining = np.flatnonzero(size)
            active = active[remaining]
            start = start[remaining]
            size = size[remaining]
            target_low = target_low[remaining]
        return lower, (lower < upper) & (self._low(lower) == low)

    def _low(self, places: np.ndarray) -> np.ndarray:
        width = int(self.low_bits[0])
        bit_offset = places * width
        word_index = bit_offset >> 6
        shift = (bit_offset & 63).view(np.uint64)
        bits = (
            self.lows.take(word_index) >> shift
            | self.lows[1:].take(word_index) << 1 << 63 - shift
        )
        return bits.view(np.int64) & ((1 << width) - 1)

    def _select(self, ranks: np.ndarray, select_ones: bool) -> np.ndarray:
        """Return the position in ``highs`` of the 1 bit (select1) or 0 bit (select0) with each zero-based rank."""
        directory = self.ones_before if select_ones else self.zeros_before
        if len(ranks):
            first_word, last_word = (
                np.searchsorted(
                    directory,
                    np.array([ranks.min(), ranks.max()], directory.dtype),
                    "right",
                )
                - 1
            )
            if (last_word - first_word + 1) * DENSE_QUERY_FACTOR <= len(ranks):
                words = self.highs[first_word : last_word + 1]
                is_set = np.unpackbits(
                    (words if select_ones else ~words).view(np.uint8), bitorder="little"
                ).view(bool)
                return (
                    np.flatnonzero(is_set).take(ranks - int(directory[first_word]))
                    + 64 * first_word
                )
        word_index = (
            np.searchsorted(directory, ranks.astype(directory.dtype), "right") - 1
        )
        bits = self.highs[word_index] if select_ones else ~self.highs[word_index]
        ranks = (ranks - directory[word_index]).astype(np.uint64)
        # Broadword select: multiplying gives prefix sums of the byte popcounts, and subtracting compares all eight at once.
        prefix_sums = (
            np.bitwise_count(bits.view(np.uint8)).view("<u8")
            * BYTE_BROADCAST_MULTIPLIER
        )
        skipped_bytes_mask = (
            (ranks * BYTE_BROADCAST_MULTIPLIER | BYTE_BROADCAST_MULTIPLIER << 7)
            - prefix_sums
        ) & BYTE_BROADCAST_MULTIPLIER << 7
        shift = np.bitwise_count(skipped_bytes_mask) << 3
        lookup_index = (bits >> shift & 0xFF) << 3 | ranks - (
            prefix_sums << 8 >> shift & 0xFF
        )
        return (
            64 * word_index + shift + SELECT_IN_BYTE.take(lookup_index.view(np.int64))
        )
