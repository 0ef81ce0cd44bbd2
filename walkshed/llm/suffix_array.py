"""Suffix array construction, LCP array construction and sorted-run merging in NumPy."""

from __future__ import annotations

import numpy as np

from walkshed.llm.arrays import sliding_uint64, repeated_run_mask, run_start_mask

# Two ranks and a position have to fit into one 63-bit sort key.
MAX_BYTES = 2**21 - 1


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix start positions, sorted by at least the first ``depth`` bytes of each suffix.

    Uses prefix doubling (Larsson and Sadakane, "Faster suffix sorting", 2007). The first pass sorts
    by as many symbols of the compacted alphabet as fit into a key. Each later pass doubles the
    sorted depth and re-sorts only the groups that are still tied.
    """
    size = len(text)
    if size > MAX_BYTES:
        raise ValueError(f"A suffix array covers at most {MAX_BYTES} bytes.")
    position_bits = size.bit_length()
    codes = np.cumsum(np.bincount(text, minlength=256) > 0)
    symbol_bits = max(int(codes[-1]).bit_length(), 1)
    sorted_depth = (63 - position_bits) // symbol_bits
    symbols = np.zeros(size + sorted_depth, np.int64)
    symbols[:size] = codes.take(text)
    keys = symbols[:size].copy()
    for step in range(1, sorted_depth):
        keys <<= symbol_bits
        keys |= symbols[step : step + size]

    order = np.empty(size, np.int64)
    rank = np.zeros(size + depth, np.int32)
    slots = positions = np.arange(size)
    while True:
        keys <<= position_bits
        keys |= positions
        keys.sort()
        order[slots] = positions = keys & (2**position_bits - 1)
        is_group_start = run_start_mask(keys >> position_bits)
        tied = np.flatnonzero(repeated_run_mask(is_group_start))
        if sorted_depth >= depth or not len(tied):
            return order
        rank[positions] = group_ranks = (
            np.maximum.accumulate(slots * is_group_start) + 1
        )
        slots, positions = slots[tied], positions[tied]
        keys = group_ranks[tied] << position_bits | rank[positions + sorted_depth]
        sorted_depth *= 2


def build_lcp_array(text: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each suffix in ``order`` with its predecessor, capped at ``limit``.

    As in Kasai et al. ("Linear-time longest-common-prefix computation", 2001), suffixes are
    processed in text order, and a match length is reused for the adjacent position instead of
    being recomputed. Full comparisons are only needed where it cannot be reused.
    """
    size = len(text)
    predecessors = np.full(size, size)
    predecessors[order[1:]] = order[:-1]
    consecutive = np.flatnonzero(predecessors[:-1] + 1 == predecessors[1:])
    is_boundary = np.ones(size, bool)
    is_boundary[consecutive] = text[consecutive] != text[predecessors[consecutive]]
    boundaries = np.flatnonzero(is_boundary)
    match_ends = boundaries + match_lengths(
        text, boundaries, predecessors[boundaries], limit
    )
    lengths = np.repeat(match_ends, np.diff(boundaries, prepend=-1)) - np.arange(size)
    return np.minimum(lengths, limit).astype(np.int32)[order]


def match_lengths(
    data: bytes | np.ndarray, a: np.ndarray, b: np.ndarray, limit: int
) -> np.ndarray:
    """Return the common prefix length in bytes for each pair of positions, capped at ``limit``."""
    windows = sliding_uint64(data)

    def count_matching_bytes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        difference = windows[left] ^ windows[right]
        return np.bitwise_count(~difference & (difference - 1)) >> 3

    lengths = count_matching_bytes(a, b).astype(np.int64)
    max_lengths = np.minimum(len(data) - np.maximum(a, b), limit)
    pending = np.flatnonzero(lengths == 8)
    for offset in range(8, limit, 8):
        pending = pending[
            (lengths[pending] == offset) & (max_lengths[pending] > offset)
        ]
        lengths[pending] += count_matching_bytes(
            a[pending] + offset, b[pending] + offset
        )
    return np.minimum(lengths, max_lengths)


def argsort_runs(suffixes: np.ndarray) -> np.ndarray:
    """Return the indices that sort a concatenation of sorted runs of byte strings.

    Runs are merged pairwise, using binary search to find insertion points in the other run.
    """
    runs = np.split(
        np.arange(len(suffixes)), np.flatnonzero(suffixes[1:] < suffixes[:-1]) + 1
    )
    while len(runs) > 1:
        merged = [
            np.insert(
                first,
                np.searchsorted(suffixes[first], suffixes[second], "right"),
                second,
            )
            for first, second in zip(runs[::2], runs[1::2])
        ]
        runs = merged + runs[2 * len(merged) :]
    return runs[0]
