"""N-gram counts stored in a log-frequency Bloom filter, and probabilities estimated from them.

As in Talbot and Osborne ("Smoothed Bloom filter language models", 2007), an n-gram that occurs
``c`` times is inserted at levels 0 to ``floor(log2 c)``. Its count is read by probing successive
levels until the first miss.

Each probe has a 2% false positive rate. With a vocabulary of millions, that would give every
context thousands of spurious continuations. Counts are therefore capped according to the token's
lower-order probability, so that a run of false positives remains the less likely explanation.
Distinguishing a count of one from two then matters most, so the second level is inserted and
probed twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from walkshed.llm import arrays, bloom
from walkshed.llm.corpus import Columns
from walkshed.llm.words import Words

BITS_PER_ENTRY = 10
FALSE_POSITIVE_RATE = 0.02
# Upper bound on the expected probability mass that false positives add for one context.
FALSE_MASS = 0.1
# Indexed by the number of levels found: the midpoint of the count range, and the cap as a multiple
# of the lower-order expected count. Each level gets half of the remaining false positive mass.
_LEVELS = np.arange(65)
_LEVEL_MIDPOINTS = np.where(_LEVELS > 0, 0.75 * 2.0**_LEVELS - 0.5, 0)
_LEVEL_COUNT_LIMITS = (
    FALSE_MASS
    / (2 * FALSE_POSITIVE_RATE) ** _LEVELS
    / FALSE_POSITIVE_RATE ** (_LEVELS > 1)
)
# Added to the count of every word, including the single out-of-vocabulary token.
SMOOTHING_PSEUDOCOUNT = 0.1
# Weights of the lower-order estimate, in pseudo-observations.
PRIOR_STRENGTHS = (4.0, 256.0, 65536.0)
SCORE_SCHEMA = "n_tokens long, n_known long, base_score double, score double"
_END_TOKEN = arrays.GOLDEN_GAMMA

Lookup = Callable[[np.ndarray], np.ndarray]


class NGrams:
    """The tokens of a batch of texts, and the hash of each n-gram that ends at a token.

    Every text ends with the end token, which also serves as the context of a text's first word.
    """

    def __init__(self, texts: pa.Array, order: int) -> None:
        words = Words(texts)
        self.tokens = np.insert(words.hashes, words.offsets[1:], _END_TOKEN)
        self.offsets = arrays.offsets_of(words.counts + 1)
        positions = arrays.concat_ranges(0, words.counts + 1)
        keys = self.tokens
        # Per order, from bigrams up: the hashes, and a mask of tokens with enough context.
        self.longer: list[tuple[np.ndarray, np.ndarray]] = []
        for length in range(2, order + 1):
            keys = arrays.mix64(np.roll(keys, 1), length) + self.tokens
            self.longer.append((keys, positions >= length - 2))

    def all_longer(self) -> np.ndarray:
        """Return the hashes of all n-grams of two or more tokens."""
        return np.concatenate([keys[has_context] for keys, has_context in self.longer])

    def scores(
        self,
        lookup_counts: Lookup,
        lookup_levels: Lookup,
        total_tokens: int,
        vocab_size: int,
    ) -> Columns:
        """Compute the ``SCORE_SCHEMA`` columns for each text.

        ``total_tokens`` and ``vocab_size`` describe the training corpus. Its coverage varies from
        text to text, so each text's probability is averaged over ``PRIOR_STRENGTHS``.
        """
        encoded = pa.array(self.tokens).dictionary_encode()
        counts = lookup_counts(encoded.dictionary.to_numpy())[
            encoded.indices.to_numpy()
        ].astype(float)
        unigram_probs = (counts + SMOOTHING_PSEUDOCOUNT) / (
            total_tokens + SMOOTHING_PSEUDOCOUNT * (vocab_size + 1)
        )
        probs_by_strength = self.chances(counts, unigram_probs, lookup_levels)
        log_probs = [
            arrays.sums(np.log(probs), self.offsets) for probs in probs_by_strength
        ]
        mixture_score = (
            np.logaddexp.reduce(log_probs) - np.log(len(log_probs))
        ) / np.log(10)
        base_score = arrays.sums(np.log10(unigram_probs), self.offsets)
        return (
            np.diff(self.offsets),
            arrays.sums(counts > 0, self.offsets),
            base_score,
            mixture_score,
        )

    def chances(
        self, counts: np.ndarray, unigram_probs: np.ndarray, lookup_levels: Lookup
    ) -> list:
        """Return the smoothed probability of each token, for each prior strength ``s``.

        Starting from the unigram counts and probabilities, each order computes
        ``(c(context, token) + s * p) / (c(context) + s)``, where ``p`` is the token's probability
        at the next lower order.
        """
        probs_by_strength = [unigram_probs] * len(PRIOR_STRENGTHS)
        for keys, has_context in self.longer:
            context_counts = np.roll(counts, 1) * has_context
            # No n-gram is more frequent than its prefix or suffix, ruling out many false positives.
            counts = np.minimum(context_counts, counts)
            candidates = np.flatnonzero(counts)
            levels = np.zeros(len(keys), np.uint8)
            levels[candidates] = lookup_levels(keys[candidates])
            counts, cap_factors = (
                np.minimum(counts, _LEVEL_MIDPOINTS[levels]),
                _LEVEL_COUNT_LIMITS[levels] * context_counts,
            )
            probs_by_strength = [
                (np.minimum(counts, cap_factors * p) + s * p) / (context_counts + s)
                for s, p in zip(PRIOR_STRENGTHS, probs_by_strength)
            ]
        return probs_by_strength


def build_log_frequency_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a Bloom filter sized for the given distinct n-grams and return its cells."""
    levels = np.frexp(counts.astype(float))[1] + (counts > 1)
    cells = np.zeros(int(levels.sum()) * BITS_PER_ENTRY // 64 + 1, np.uint64)
    for level in range(levels.max(initial=0)):
        keys = keys[levels > level]
        levels = levels[levels > level]
        bloom.insert(cells, arrays.mix64(keys, level))
    return cells


@dataclass(frozen=True)
class NGramCounts:
    """Exact word counts and n-gram Bloom filters for one hash bucket, or all buckets in order."""

    words: np.ndarray
    counts: np.ndarray
    cells: np.ndarray
    cell_offsets: np.ndarray

    def of_words(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the count of each word by its hash."""
        order = np.argsort(hashes)
        counts = np.empty(len(hashes), np.int64)
        counts[order] = arrays.looked_up(self.words, self.counts, hashes[order])
        return counts

    def of_ngrams(self, keys: np.ndarray) -> np.ndarray:
        """Return the number of filter levels that contain each n-gram, or 0 if it is absent."""
        buckets = arrays.hash_to_bucket(keys, len(self.cell_offsets) - 1)
        sizes = np.diff(self.cell_offsets)
        hits = np.zeros(len(keys), np.uint8)
        pending = np.arange(len(keys))
        level = 0
        while len(pending):
            hashes = arrays.mix64(keys[pending], level)
            pending_buckets = buckets[pending]
            pending = pending[
                bloom.might_contain(
                    self.cells,
                    hashes,
                    self.cell_offsets[pending_buckets],
                    sizes[pending_buckets],
                )
            ]
            hits[pending] = level = level + 1
        return hits - (hits > 1)
