"""Vectorised byte-pair merging over a batch of sequences, for when only token counts are needed.

The sequences are concatenated into one array, with a parallel array of adjacent pair ranks. At each
step, every sequence merges all occurrences of its lowest-ranked pair. A sequence with no mergeable
pair is removed from the batch, and its remaining symbols are its tokens.

A very long sequence would need a step for each of thousands of ranks. However, a merge cannot
affect symbols farther away than the longest token, so chunks of that length are processed in
parallel: each merges its own lowest-ranked pair, unless an adjacent chunk has a lower rank.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from walkshed.llm import arrays
from walkshed.llm.bpe import NO_VALUE, PairHashTable


class RankedMerges:
    """BPE merges in ascending rank order, each given as (left, right, merged) token ids."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]) -> None:
        self._ranks = PairHashTable(
            {(left, right): rank for rank, (left, right, _) in enumerate(merges)}
        )
        self._made = np.array([merged for *_, merged in merges], np.int32)
        token_lengths = {}
        for left, right, merged in merges:
            length = token_lengths.setdefault(left, 1) + token_lengths.setdefault(
                right, 1
            )
            if merged in token_lengths:
                raise ValueError(
                    "Each merge must make a new token out of earlier ones."
                )
            token_lengths[merged] = length
        self._reach = max(token_lengths.values(), default=1)

    def count(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each sequence's token count after merging. Sequences must be non-empty."""
        counts = lengths.astype(np.int64)
        active = np.arange(len(lengths))
        symbols = symbols.astype(np.int32)
        ranks = self._ranks.get(symbols, np.roll(symbols, -1))
        while len(active):
            lengths = counts[active]
            offsets = arrays.offsets_of(lengths)
            ranks[offsets[1:] - 1] = NO_VALUE
            positions = self._due(ranks, offsets)
            symbols[positions] = self._made[ranks[positions]]
            n_merges = np.diff(np.searchsorted(positions, offsets))
            counts[active] -= n_merges

            keep_mask = np.repeat(n_merges > 0, lengths)
            keep_mask[positions + 1], ranks[positions] = False, -1
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            active = active[n_merges > 0]
            positions = np.flatnonzero(ranks < 0)
            ranks[positions - 1] = self._ranks.get(
                symbols[positions - 1], symbols[positions]
            )
            ranks[positions] = self._ranks.get(
                symbols[positions], symbols.take(positions + 1, mode="clip")
            )
        return counts

    def _due(self, ranks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the positions of the pairs to merge in this step."""
        n_chunks = -(-np.diff(offsets) // self._reach)
        chunk_starts = np.repeat(
            offsets[:-1], n_chunks
        ) + self._reach * arrays.concat_ranges(0, n_chunks)
        min_ranks = np.minimum.reduceat(ranks, chunk_starts)
        deferred = min_ranks == NO_VALUE
        same_sequence = ~arrays.run_start_mask(arrays.segment_ids(n_chunks))[1:]
        deferred[1:] |= same_sequence & (min_ranks[:-1] < min_ranks[1:])
        deferred[:-1] |= same_sequence & (min_ranks[1:] < min_ranks[:-1])
        target_ranks = np.repeat(
            np.where(deferred, -1, min_ranks), np.diff(chunk_starts, append=len(ranks))
        )
        positions = np.flatnonzero(ranks == target_ranks)

        # Pairs overlap in a run of identical symbols, so merge every other pair from the start of
        # the run. If the first pair is deferred, the whole run must be too.
        is_run_start = arrays.run_start_mask(positions - np.arange(len(positions)))
        run_starts = np.maximum.accumulate(positions * is_run_start)
        return positions[
            ((positions - run_starts) % 2 == 0)
            & (ranks[run_starts - 1] != ranks[run_starts])
        ]
