"""Exact top-k search by dot product in a block-max inverted index.

Based on Ding and Suel ("Faster top-k document retrieval using block-max indexes", 2011), with the
posting lists split into fixed ranges of examples so that queries can be processed in batches.

Short posting lists (rare terms) are scanned in full. Long lists hold most of the postings, so a
query reads one of their blocks only if its upper bound could put an example in the top k. Within
a block the long lists are stored as a dense matrix, so scoring them is one matrix multiplication.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from walkshed.llm import arrays

# A posting list is long if it contains more than this fraction of the examples.
LONG_POSTING_LIST_FRACTION = 1 / 32
_CELLS_PER_STEP = 1 << 20
_POSTINGS_PER_STEP = 1 << 16


@dataclass(frozen=True)
class SparseVectors:
    """Sparse vectors with positive weights, in compressed sparse row (CSR) layout."""

    terms: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The number of terms in each vector."""
        return np.diff(self.offsets)

    def take(self, rows: np.ndarray) -> SparseVectors:
        """Return the vectors at the given row indices."""
        lengths = self.lengths[rows]
        indices = arrays.concat_ranges(self.offsets[rows], lengths)
        return SparseVectors(
            self.terms[indices], self.weights[indices], arrays.offsets_of(lengths)
        )


class BlockMaxIndex:
    """Inverted index over ``n_terms`` terms, with per-block maximum weights for long posting lists.

    The bounds are tighter when similar examples are adjacent.
    """

    def __init__(
        self, examples: SparseVectors, n_terms: int, block_size: int = 128
    ) -> None:
        self.block_size = block_size
        self.n_blocks = len(examples) // block_size + 1
        rows = arrays.segment_ids(examples.lengths).astype(np.int32)
        terms = examples.terms
        lengths = np.bincount(terms, minlength=n_terms)
        is_long = lengths > max(LONG_POSTING_LIST_FRACTION * len(examples), 2)

        short_indices = np.flatnonzero(~is_long[terms])
        short_indices = short_indices[np.argsort(terms[short_indices])]
        self.offsets = arrays.offsets_of(lengths * ~is_long)
        self.rows = rows[short_indices]
        self.weights = examples.weights[short_indices]

        self.long_lists = np.where(is_long, np.cumsum(is_long) - 1, -1).astype(np.int32)
        self.maxima = np.zeros((is_long.sum(), self.n_blocks))
        self.blocks: list[tuple[np.ndarray, np.ndarray]] = []
        long_indices = np.flatnonzero(is_long[terms])
        block_ends = np.searchsorted(
            rows[long_indices], block_size * np.arange(1, self.n_blocks)
        )
        for block, indices in enumerate(np.split(long_indices, block_ends)):
            list_ids, inverse = np.unique(
                self.long_lists[terms[indices]], return_inverse=True
            )
            postings = np.zeros((len(list_ids), block_size), self.weights.dtype)
            postings[inverse, rows[indices] % block_size] = examples.weights[indices]
            self.maxima[list_ids, block] = postings.max(axis=1)
            self.blocks.append((list_ids, postings))

    def search(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` examples and their dot products for each query, highest first.

        Ties are broken by lowest example index. If fewer than ``k`` examples share a term with the
        query, the result is padded with index -1 and score 0.
        """
        top_rows = np.full((len(queries), k), -1)
        top_scores = np.zeros((len(queries), k))
        batch_size = (
            _CELLS_PER_STEP // (self.n_blocks * self.block_size + len(self.maxima)) + 1
        )
        for start in range(0, len(queries), batch_size):
            batch = np.arange(start, min(start + batch_size, len(queries)))
            query_ids, rows, scores = self._contenders(queries.take(batch), k)
            ranks = arrays.concat_ranges(0, arrays.value_counts(query_ids)[1])
            top_indices = np.lexsort((rows, -scores, query_ids))[ranks < k]
            ranks = ranks[ranks < k]
            top_rows[start + query_ids[top_indices], ranks] = rows[top_indices]
            top_scores[start + query_ids[top_indices], ranks] = scores[top_indices]
        return top_rows, top_scores

    def _contenders(
        self, queries: SparseVectors, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query, example, score) arrays for matches that reach the query's k-th score."""
        scores = self._from_short_lists(queries).reshape(
            len(queries), self.n_blocks, -1
        )
        weights = np.zeros((len(queries), len(self.maxima) + 1))
        weights[arrays.segment_ids(queries.lengths), self.long_lists[queries.terms]] = (
            queries.weights
        )
        upper_bounds = scores.max(axis=2) + weights[:, :-1] @ self.maxima

        top_scores = np.zeros((len(queries), k))
        is_scored = np.zeros(upper_bounds.shape, bool)
        is_best_block = upper_bounds.argmax(axis=1)[:, None] == np.arange(self.n_blocks)
        for block_mask in is_best_block, ~is_best_block:
            for block, bound in enumerate(upper_bounds.T):
                active = np.flatnonzero(
                    block_mask[:, block] & (bound > 0) & (bound >= top_scores[:, 0])
                )
                if len(active):
                    full_scores = scores[active, block] + self._from_long_lists(
                        weights, active, block
                    )
                    top_scores[active] = np.partition(
                        np.c_[top_scores[active], full_scores], -k, axis=1
                    )[:, -k:]
                    scores[active, block], is_scored[active, block] = full_scores, True

        thresholds = np.where(
            is_scored, np.maximum(top_scores[:, :1], np.finfo(float).tiny), np.inf
        )
        flat_indices = np.flatnonzero(scores >= thresholds[:, :, None])
        return (
            *np.divmod(flat_indices, self.n_blocks * self.block_size),
            scores.ravel()[flat_indices],
        )

    def _from_short_lists(self, queries: SparseVectors) -> np.ndarray:
        """Compute partial dot products over the rare terms for every query and example."""
        scores = np.zeros((len(queries), self.n_blocks * self.block_size))
        starts = self.offsets[queries.terms]
        counts = self.offsets[queries.terms + 1] - starts
        query_offsets = arrays.segment_ids(queries.lengths) * scores.shape[1]
        for batch in arrays.split_by_weight(counts, _POSTINGS_PER_STEP):
            postings = arrays.concat_ranges(starts[batch], counts[batch])
            flat_indices = (
                np.repeat(query_offsets[batch], counts[batch]) + self.rows[postings]
            )
            query_weights = np.repeat(
                queries.weights[batch].astype(float), counts[batch]
            )
            np.add.at(
                scores.ravel(), flat_indices, query_weights * self.weights[postings]
            )
        return scores

    def _from_long_lists(
        self, weights: np.ndarray, active: np.ndarray, block: int
    ) -> np.ndarray:
        """Compute partial dot products over the frequent terms for active queries in one block."""
        list_ids, postings = self.blocks[block]
        return weights[active].take(list_ids, axis=1) @ postings.astype(float)
