"""Vectorized byte-pair encoding (BPE) using speculative tokenization and verification.

A token sequence is the BPE encoding of a word if and only if every adjacent pair re-encodes to the
same pair (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). Candidate tokens are
therefore generated by greedy longest match, all pairs are verified in one batch, and only words
with an invalid pair fall back to iterative merging.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np

from walkshed.llm import arrays

# Maximum word length for the vectorized path. Longer words would stall the whole batch and almost
# always fail verification, so they are merged individually with a heap.
LOCKSTEP_SYMBOLS = 128
NO_VALUE = np.iinfo(np.int32).max


class PairHashTable:
    """Hash table mapping pairs of small integers to integers, with vectorized lookups."""

    def __init__(self, entries: dict[tuple[int, int], int]) -> None:
        self.size = 4 * len(entries) + 1
        pairs = np.array(list(entries), np.int64).reshape(-1, 2)
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        order = np.argsort(self._home(keys))
        # Linear probing places each key in its home slot or immediately after the previous key.
        indices = np.arange(len(keys))
        slots = np.maximum.accumulate(self._home(keys)[order] - indices) + indices
        self.keys = np.full(self.size + len(keys) + 1, -1)
        self.values = np.full(len(self.keys), NO_VALUE, np.int32)
        self.keys[slots], self.values[slots] = (
            keys[order],
            np.array(list(entries.values()))[order],
        )

    def get(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the value for each pair, or ``NO_VALUE`` if the pair is missing."""
        keys = first.astype(np.int64) << 32 | second
        slots = self._home(keys)
        pending = np.arange(len(keys))
        while len(pending):
            stored_keys = self.keys[slots[pending]]
            pending = pending[(stored_keys != keys[pending]) & (stored_keys >= 0)]
            slots[pending] += 1
        return self.values[slots]

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return arrays.hash_to_bucket(
            keys.view(np.uint64) * arrays.GOLDEN_GAMMA, self.size
        )


class Merges:
    """Ranked BPE merge rules, each a ``(left, right, merged)`` triple of token ids.

    Words are passed and returned as a flat array of token ids plus the length of each word.
    """

    def __init__(self, merges: Sequence[tuple[int, int, int]], n_tokens: int) -> None:
        self.left, self.right, self.made = (
            np.array(merges, np.int32).reshape(-1, 3).T.copy()
        )
        ranks = np.arange(len(merges))
        self.born = np.full(n_tokens, -1, np.int32)
        self.born[self.made] = ranks
        max_input_ranks = np.maximum(self.born[self.left], self.born[self.right])
        if (self.born[self.made] != ranks).any() or (max_input_ranks >= ranks).any():
            raise ValueError("Each merge must make a new token out of earlier ones.")
        self.ranks = PairHashTable(
            {(left, right): rank for rank, (left, right, _) in enumerate(merges)}
        )
        self.trie, self.token_at = self._build_trie(merges)

    def encode(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words from their base symbols into token ids and per-word counts."""
        offsets = arrays.offsets_of(lengths)
        # Each token is stored at the position of its first symbol; other positions hold -1.
        tokens = np.full(len(symbols), -1, np.int32)
        is_short = lengths <= LOCKSTEP_SYMBOLS
        self._propose(symbols, offsets[:-1][is_short], offsets[1:][is_short], tokens)

        positions = np.flatnonzero(tokens >= 0)
        word_ids = arrays.segment_ids(lengths)[positions]
        pairs = np.flatnonzero(word_ids[:-1] == word_ids[1:])
        is_valid = self.compatible(
            tokens[positions[pairs]], tokens[positions[pairs + 1]]
        )
        failed_words = arrays.distinct(word_ids[pairs[~is_valid]])
        positions = arrays.concat_ranges(offsets[failed_words], lengths[failed_words])
        tokens[positions] = self._merge_together(
            symbols[positions], lengths[failed_words]
        )
        for start, end in zip(offsets[:-1][~is_short], offsets[1:][~is_short]):
            tokens[start:end] = self._merge_one(symbols[start:end])
        return tokens[tokens >= 0], arrays.sums(tokens >= 0, offsets)

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each token pair's concatenated symbols encode back to the same pair.

        The merges that built the tokens are undone in reverse rank order. A pair is incompatible if
        the subtokens on either side of the boundary would have merged before the undone merge.
        """
        is_compatible, pending = np.ones(len(left), bool), np.arange(len(left))
        rank_limit = np.full(len(left), NO_VALUE)
        while len(pending):
            crosses_boundary = self.ranks.get(left, right) < rank_limit
            is_compatible[pending[crosses_boundary]] = False
            max_rank = np.maximum(self.born[left], self.born[right])
            active = np.flatnonzero(~crosses_boundary & (max_rank >= 0))
            pending, left, right, max_rank = (
                v[active] for v in (pending, left, right, max_rank)
            )
            split_right = self.born[right] == max_rank
            left = np.where(split_right, left, self.right[max_rank])
            right = np.where(split_right, self.left[max_rank], right)
            # Rank ties are broken in favor of the leftmost merge.
            rank_limit = max_rank + split_right
        return is_compatible

    def _propose(
        self, symbols, starts: np.ndarray, ends: np.ndarray, tokens: np.ndarray
    ) -> None:
        """Tokenize the given words by greedy longest match, writing into ``tokens`` in place."""
        while len(starts):
            # The trie node for a single symbol has the same id as the symbol.
            tokens[starts] = nodes = symbols[starts]
            active = np.arange(len(starts))
            match_ends = starts + 1
            positions = starts + 1
            while len(active):
                nodes = self.trie.get(nodes, symbols.take(positions, mode="clip"))
                matched = np.flatnonzero(
                    (nodes != NO_VALUE) & (positions < ends[active])
                )
                active = active[matched]
                nodes = nodes[matched]
                positions = positions[matched] + 1
                terminal = np.flatnonzero(self.token_at[nodes] >= 0)
                tokens[starts[active[terminal]]] = self.token_at[nodes[terminal]]
                match_ends[active[terminal]] = positions[terminal]
            starts = match_ends[match_ends < ends]
            ends = ends[match_ends < ends]

    def _merge_together(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Run exact BPE on a batch, applying each word's leftmost lowest-rank merge per step."""
        result = np.full(len(symbols), -1, np.int32)
        tokens = symbols.copy()
        positions = np.arange(len(symbols), dtype=np.int32)
        ranks = self.ranks.get(tokens, np.roll(tokens, -1))
        while len(lengths):
            offsets = arrays.offsets_of(lengths)
            ranks[offsets[1:] - 1] = NO_VALUE
            best_merges = np.minimum.reduceat(
                ranks.astype(int) << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            has_merge = best_merges >> 32 != NO_VALUE
            idx = best_merges[has_merge] & 0xFFFFFFFF
            tokens[idx] = self.made[ranks[idx]]
            ranks[idx - 1] = self.ranks.get(tokens[idx - 1], tokens[idx])
            ranks[idx] = self.ranks.get(tokens[idx], tokens.take(idx + 2, mode="clip"))
            active = np.repeat(has_merge, lengths)
            result[positions[~active]] = tokens[~active]
            active[idx + 1] = False
            active = np.flatnonzero(active)
            tokens = tokens[active]
            positions = positions[active]
            ranks = ranks[active]
            lengths = lengths[has_merge] - 1
        return result

    def _merge_one(self, symbols: np.ndarray) -> np.ndarray:
        """Run exact BPE on one long word, using a min-heap of ranks and a linked list of tokens."""
        size = len(symbols)
        tokens = np.append(symbols, -1)
        prev_pos = np.arange(-1, size)
        next_pos = np.arange(1, size + 2)
        positions_by_rank: dict[int, list[int]] = {}
        rank_heap: list[int] = []

        def enqueue(positions: np.ndarray) -> None:
            positions = positions[(positions >= 0) & (next_pos[positions] < size)]
            ranks = self.ranks.get(tokens[positions], tokens[next_pos[positions]])
            has_merge = ranks != NO_VALUE
            for rank, pos in zip(
                ranks[has_merge].tolist(), positions[has_merge].tolist()
            ):
                if rank not in positions_by_rank:
                    heapq.heappush(rank_heap, rank)
                positions_by_rank.setdefault(rank, []).append(pos)

        enqueue(np.arange(size))
        while rank_heap:
            rank, affected_positions = heapq.heappop(rank_heap), []
            for pos in sorted(positions_by_rank.pop(rank)):
                if (
                    tokens[pos] == self.left[rank]
                    and tokens[right_pos := next_pos[pos]] == self.right[rank]
                ):
                    tokens[pos], tokens[right_pos] = self.made[rank], -1
                    next_pos[pos], prev_pos[next_pos[right_pos]] = (
                        next_pos[right_pos],
                        pos,
                    )
                    affected_positions += [prev_pos[pos], pos]
            if affected_positions:
                enqueue(np.array(affected_positions))
        return tokens[:-1]

    def _build_trie(
        self, merges: Sequence[tuple[int, int, int]]
    ) -> tuple[PairHashTable, np.ndarray]:
        """Build a trie of the tokens that re-encode to themselves; all others are unreachable."""
        token_symbols: dict[int, list[int]] = {}
        for left, right, merged in merges:
            token_symbols[merged] = token_symbols.get(left, [left]) + token_symbols.get(
                right, [right]
            )
        lengths = np.array([len(symbols) for symbols in token_symbols.values()], int)
        flat_symbols = np.array(
            [symbol for symbols in token_symbols.values() for symbol in symbols],
            np.int32,
        )
        encoded = self._merge_together(flat_symbols, lengths)
        is_reachable = encoded[arrays.offsets_of(lengths)[:-1]] == self.made

        edges: dict[tuple[int, int], int] = {}
        node_tokens = np.full(len(self.born) + len(flat_symbols), -1, np.int32)
        for token in self.made[is_reachable].tolist():
            node, *suffix = token_symbols[token]
            for symbol in suffix:
                node = edges.setdefault((node, symbol), len(self.born) + len(edges))
            node_tokens[node] = token
        return PairHashTable(edges), node_tokens[: len(self.born) + len(edges)]
