"""A fast approximate membership test for prefiltering hashes."""

import numpy as np

_BITS_PER_MEMBER = 64


class HashFilter:
    """A single-hash Bloom filter: no false negatives, and a false positive rate of at most 1/64."""

    def __init__(self, members: np.ndarray):
        index_bits = (_BITS_PER_MEMBER * max(len(members), 1)).bit_length()
        self._shift = 64 - index_bits
        self._bitmap = np.zeros(1 << (index_bits - 3), np.uint8)
        np.bitwise_or.at(self._bitmap, *self._places(members))

    def admits(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that may be members."""
        byte_idx, bit_mask = self._places(hashes)
        return self._bitmap[byte_idx] & bit_mask != 0

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bit_idx = (hashes >> self._shift).view(np.int64)
        return bit_idx >> 3, np.uint8(1) << (bit_idx.astype(np.uint8) & 7)
