"""Word shingle sets and the compact signatures used to prune most candidate pairs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from walkshed.llm import arrays
from walkshed.llm.corpus import Columns, to_list_array
from walkshed.llm.words import Words

SIGNATURE_SCHEMA = "size long, set_key binary, prefix array<long>, other_prefixes binary, parities binary"
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class Resemblance:
    """Match texts whose ``width``-word shingle sets have at least ``percent`` Jaccard similarity.

    ``orders`` is the number of global shingle orderings used for prefix filtering.
    """

    width: int = 5
    percent: int = 80
    orders: int = 3

    def __post_init__(self) -> None:
        if self.width < 1 or self.orders < 2 or not 0 < self.percent <= 100:
            raise ValueError(
                "Need a width of 1 or more, 2 orders or more and 1 to 100 percent."
            )

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes. A text under ``width`` words is one shingle."""
        words = Words(texts)
        shingles = words.shingles(self.width)
        counts = np.maximum(words.counts - self.width + 1, words.counts > 0)
        return [
            arrays.distinct(shingles[start : start + n])
            for start, n in zip(words.offsets, counts)
        ]

    def signatures(self, texts: pa.Array, frequency_ranks: np.ndarray) -> Columns:
        """Compute the ``SIGNATURE_SCHEMA`` columns for each text.

        ``frequency_ranks`` ranks hashed shingles from rare to common. Under any global ordering,
        two matching sets share a shingle in their prefixes. The first ordering is by rarity; the
        others are pseudo-random.
        """
        sets = self.sets(texts)
        sizes = np.array([len(shingles) for shingles in sets])
        prefix_lengths = np.minimum(sizes, sizes * (100 - self.percent) // 100 + 1)
        multipliers = (
            arrays.mix64(np.arange(1, self.orders, dtype=np.uint64))[:, None] | 1
        )
        prefixes, other_prefixes = [], []
        for shingles, length in zip(sets, prefix_lengths):
            ranks = frequency_ranks[
                arrays.hash_to_bucket(shingles, len(frequency_ranks))
            ].astype(np.uint64)
            prefixes.append(np.sort(ranks << 56 | shingles & (2**56 - 1))[:length])
            # 32 bits of the hash are enough, since a collision only adds a false-positive candidate.
            other_prefixes.append(
                np.sort(shingles * multipliers)[:, :length].astype("<u4").tobytes()
            )
        keys = [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets]
        parities = [_build_parity_bitmap(shingles) for shingles in sets]
        return (
            sizes,
            keys,
            to_list_array(np.concatenate(prefixes), prefix_lengths),
            other_prefixes,
            parities,
        )

    def candidates(self, a: list[dict], b: list[dict]) -> np.ndarray:
        """Return a mask of signature pairs passing the size, parity and secondary prefix filters."""
        sizes_a, sizes_b = (
            np.array([signature["size"] for signature in side]) for side in (a, b)
        )
        min_diff = np.maximum(
            _difference_lower_bounds(a, b), np.abs(sizes_a[:, None] - sizes_b)
        )
        is_candidate = self._allows(min_diff, sizes_a[:, None] + sizes_b)
        prefixes = (
            np.frombuffer(signature["other_prefixes"], "<u4") for signature in a + b
        )
        for order_prefixes in zip(
            *(prefix.reshape(self.orders - 1, -1) for prefix in prefixes)
        ):
            if is_candidate.any():
                is_candidate &= (
                    _intersection_sizes(order_prefixes)[: len(a), len(a) :] > 0
                )
        return is_candidate

    def links(self, texts: pa.Array) -> np.ndarray:
        """Return the adjacency matrix of matching texts, comparing their full shingle sets."""
        overlaps = _intersection_sizes(sets := self.sets(texts))
        sizes = np.array([len(shingles) for shingles in sets])
        return self._allows(
            sizes[:, None] + sizes - 2 * overlaps, sizes[:, None] + sizes
        )

    def _allows(self, diff_size: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        """Check ``100 * intersection >= percent * union`` using the symmetric difference size."""
        return diff_size * (100 + self.percent) <= size_sum * (100 - self.percent)


def _intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Count the values shared by each pair of different sets, using incidence matrix products."""
    values = np.concatenate(sets)
    order = np.argsort(values)
    is_run_start = arrays.run_start_mask(values[order])
    is_shared = arrays.repeated_run_mask(is_run_start)
    rows = arrays.segment_ids(np.array([len(shingles) for shingles in sets]))[
        order[is_shared]
    ]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    width = _MATRIX_CELLS // len(sets)
    counts = np.zeros((len(sets), len(sets)))
    for chunk in np.split(
        np.arange(len(rows)), np.flatnonzero(arrays.run_start_mask(columns // width))
    )[1:]:
        incidence = np.zeros((len(sets), columns[chunk[-1]] % width + 1), np.float32)
        incidence[rows[chunk], columns[chunk] % width] = 1
        counts += incidence @ incidence.T
    return counts


def _build_parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap of hash buckets with an odd shingle count, using 1-2 bits per shingle."""
    n_buckets = 1 << max(len(shingles).bit_length(), 6)
    counts = np.bincount(
        (shingles & (n_buckets - 1)).view(np.int64), minlength=n_buckets
    )
    return np.packbits(counts & 1).tobytes()


def _difference_lower_bounds(a: list[dict], b: list[dict]) -> np.ndarray:
    """Lower-bound each pair's symmetric difference by the Hamming distance of its parity bitmaps.

    Each differing bit implies a shingle that belongs to only one of the two sets.
    """
    bitmaps = [np.frombuffer(signature["parities"], np.uint64) for signature in a + b]
    width = min(map(len, bitmaps))
    folded = np.array(
        [np.bitwise_xor.reduce(bitmap.reshape(-1, width)) for bitmap in bitmaps]
    )
    return np.array(
        [
            np.bitwise_count(bitmap ^ folded[len(a) :]).sum(1, int)
            for bitmap in folded[: len(a)]
        ]
    )
