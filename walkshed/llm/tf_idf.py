"""TF-IDF vectors over all the words of a text and their stems."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from walkshed.llm import arrays, corpus
from walkshed.llm.block_max import SparseVectors
from walkshed.llm.words import ALPHANUMERIC, Words

# Words longer than this many bytes also contribute their prefix of this length as a stem.
STEM_BYTES = 4
# Weights are rounded up to multiples of this step so that dot products have no rounding error.
# Cosine similarity is then independent of summation order and batching, and ties are exact.
_QUANTIZATION_STEP = 2.0**-24


@dataclass(frozen=True)
class TermCounts:
    """Term frequencies for each text in a batch. Term ids are indices into ``hashes``."""

    hashes: np.ndarray
    counts: SparseVectors

    @classmethod
    def of(cls, texts: pa.Array) -> TermCounts:
        """Count all words and stems in each text. Null texts have no terms."""
        words = Words(texts, ALPHANUMERIC)
        long_words = np.flatnonzero(words.ends - words.starts > STEM_BYTES)
        stem_hashes = ~words.hash_spans(
            words.starts[long_words], words.starts[long_words] + STEM_BYTES
        )
        hashes, term_ids = np.unique(
            np.r_[words.hashes, stem_hashes], return_inverse=True
        )
        text_ids = words.texts()
        pair_keys, counts = arrays.value_counts(
            np.r_[text_ids, text_ids[long_words]] << 32 | term_ids
        )
        offsets = np.searchsorted(pair_keys, np.arange(len(texts) + 1) << 32)
        return cls(hashes, SparseVectors(pair_keys & 0xFFFFFFFF, counts, offsets))

    @classmethod
    def of_table(cls, docs: pa.Table) -> TermCounts:
        """Count the words and stems in a table's ``text`` column, one batch at a time."""
        parts = [
            cls.of(batch["text"]) for batch in corpus.split_batches(docs.to_batches())
        ]
        if not parts:
            return cls.of(docs["text"])
        hashes = arrays.distinct(np.concatenate([part.hashes for part in parts]))
        reindexed = [part.numbered_by(hashes) for part in parts]
        term_ids, counts, lengths = (
            np.concatenate([getattr(part, name) for part in reindexed])
            for name in ("terms", "weights", "lengths")
        )
        return cls(
            hashes,
            SparseVectors(
                term_ids, counts.astype(np.int32), arrays.offsets_of(lengths)
            ),
        )

    def numbered_by(self, vocabulary: np.ndarray) -> SparseVectors:
        """Reindex the counts by a sorted vocabulary. Unknown terms map to ``len(vocabulary)``."""
        term_ids = np.arange(len(vocabulary), dtype=np.int32)
        term_ids = arrays.looked_up(vocabulary, term_ids, self.hashes, len(vocabulary))
        return SparseVectors(
            term_ids[self.counts.terms], self.counts.weights, self.counts.offsets
        )


def compute_idf(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Compute the smoothed IDF of each vocabulary term over all documents.

    An extra final entry covers out-of-vocabulary terms, assuming a document frequency of 1.
    """

    def accumulate(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        np.add.at(
            totals, TermCounts.of(batch["text"]).numbered_by(vocabulary).terms, 1.0
        )
        totals[-1] += batch.num_rows

    totals = corpus.sum_across_partitions(
        corpus.ensure_min_partitions(docs.select("text")),
        accumulate,
        len(vocabulary) + 2,
    )
    return 1 + np.log((2 + totals[-1]) / (1 + np.append(totals[:-2], 1)))


def compute_tf_idf_vectors(
    counts: SparseVectors, term_weights: np.ndarray
) -> SparseVectors:
    """Multiply sublinear term frequencies by ``term_weights`` and L2-normalize each vector."""
    weights = (1 + np.log(counts.weights)) * term_weights[counts.terms]
    weights /= np.repeat(
        np.sqrt(arrays.sums(weights**2, counts.offsets)), counts.lengths
    )
    quantized = (np.ceil(weights / _QUANTIZATION_STEP) * _QUANTIZATION_STEP).astype(
        np.float32
    )
    return SparseVectors(counts.terms, quantized, counts.offsets)
