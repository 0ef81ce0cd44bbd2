"""NumPy helpers for ragged arrays: many short segments concatenated into one flat array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Odd 64-bit constants: the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash uint64 values with SplitMix64. Each seed gives a different pseudo-random bijection."""
    mixed = values + np.uint64(int(GOLDEN_GAMMA) * (seed + 1) % 2**64)
    mixed ^= mixed >> 30
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def hash_to_bucket(hashes: np.ndarray, count: int | np.ndarray) -> np.ndarray:
    """Map uint64 hashes uniformly to ``range(count)``, preserving their order."""
    return ((hashes >> 33).view(np.int64) * count) >> 31


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = offsets_of(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    totals = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(
        values[: offsets[-1]], offsets[non_empty], dtype=totals.dtype
    )
    return totals


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def repeated_run_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Given a run-start mask, return a mask of the elements in runs of length two or more."""
    is_repeated = ~is_run_start
    is_repeated[:-1] |= ~is_run_start[1:]
    return is_repeated


def duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of all elements whose value occurs more than once."""
    order = np.argsort(values)
    is_duplicate = np.empty(len(values), bool)
    is_duplicate[order] = repeated_run_mask(run_start_mask(values[order]))
    return is_duplicate


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def value_counts(
    values: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts, or their total weights if given."""
    order = None if weights is None else np.argsort(values)
    sorted_values = np.sort(values) if order is None else values[order]
    offsets = np.append(np.flatnonzero(run_start_mask(sorted_values)), len(values))
    totals = np.diff(offsets) if order is None else sums(weights[order], offsets)
    return sorted_values[offsets[:-1]], totals


def looked_up(
    keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing=0
) -> np.ndarray:
    """Look up each ``wanted`` key by binary search in sorted ``keys``; ``missing`` if absent."""
    if not len(keys):
        return np.full(len(wanted), missing, values.dtype)
    indices = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[indices] == wanted, values[indices], missing)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2].copy(), edges[1::2].copy()


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices with total weight at most ``limit``. An oversized element gets its own slice."""
    offsets, start = offsets_of(weights), 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def sliding_uint64(data: bytes | np.ndarray) -> np.ndarray:
    """Read a zero-padded little-endian uint64 at every byte offset, including ``len(data)``."""
    return np.ndarray(len(data) + 1, "<u8", bytes(data) + bytes(8), strides=(1,))


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert natural log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
