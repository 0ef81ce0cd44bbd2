"""Blocked Bloom filters in NumPy. A key's bits share one 64-bit word, so a lookup is one read."""

from __future__ import annotations

import numpy as np

from walkshed.llm.arrays import hash_to_bucket

BITS_PER_KEY = 5


def bit_masks(hashes: np.ndarray) -> np.ndarray:
    """Build each key's bit mask from the low bits of its hash. The high bits select the word."""
    masks = np.zeros(len(hashes), np.uint64)
    for shift in range(0, 6 * BITS_PER_KEY, 6):
        masks |= np.uint64(1) << (hashes >> shift & 63)
    return masks


def insert(bitset: np.ndarray, hashes: np.ndarray) -> None:
    """Add hashed keys to a filter in place."""
    np.bitwise_or.at(bitset, hash_to_bucket(hashes, len(bitset)), bit_masks(hashes))


def might_contain(
    bitset: np.ndarray, hashes: np.ndarray, offset=0, count=None
) -> np.ndarray:
    """Return whether each key may be in the filter spanning ``count`` words from ``offset``."""
    masks = bit_masks(hashes)
    word_indices = offset + hash_to_bucket(
        hashes, len(bitset) if count is None else count
    )
    return bitset[word_indices] & masks == masks
