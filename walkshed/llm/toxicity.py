"""k-nearest-neighbour toxicity scoring using exact TF-IDF cosine similarity.

A bounded sample of labelled documents is stored, with all its terms, in a block-max index. Document
frequencies are computed over the whole corpus. Each text is queried against the index within its
own partition, and its score depends only on the calibrated vote of its nearest neighbours.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, octet_length, struct, xxhash64

from walkshed.llm import arrays, corpus
from walkshed.llm.corpus import Columns, annotate, to_list_array
from walkshed.llm.neighbour_vote import ExampleIndex, fit_platt_scaling
from walkshed.llm.tf_idf import TermCounts, compute_idf
from walkshed.llm.words import ALPHANUMERIC, Words
from walkshed.operators.frames import get_top_n_per_key, union_all
from walkshed.sources.scratch import materialize, scratch_scope

_COPY_SKETCHES, _COPY_WORDS = 3, 4
# A text with no neighbours must not be classified as toxic, however high the class prior is.
_MAX_SCORE_WITHOUT_EVIDENCE = 0.49


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted k-NN model: example vocabulary, ids and index, plus Platt scaling coefficients."""

    vocabulary: np.ndarray
    doc_ids: pa.Array
    id_type: str
    voters: ExampleIndex
    neighbours: int
    intercept: float
    slope: float
    toxic_share: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (the toxicity probability) and ``evidence`` (the nearest examples).

        Only the ``text`` column is used. A text that shares no terms with any example, such as a
        null or empty one, has no evidence and gets the toxic class prior, capped below 0.5.
        Duplicate rows get the same score. Similarity ties are broken by index order, with clean
        examples first. Texts are never truncated, and empty input gives empty output. Existing
        ``score`` and ``evidence`` columns are overwritten.
        """
        evidence_type = f"struct<doc_id:{self.id_type},toxic:boolean,cosine:double>"
        output_schema = f"score double, evidence array<{evidence_type}>"
        return annotate(corpus.ensure_min_partitions(docs), self._judge, output_schema)

    def without_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, with their columns unchanged."""
        scored = self.score(docs.select(struct("*").alias("row"), "text"))
        return scored.filter(col("score") < threshold).select("row.*")

    def _judge(self, texts: pa.Array) -> Columns:
        counts = TermCounts.of(texts).numbered_by(self.vocabulary)
        indices, cosines = self.voters.nearest(counts, self.neighbours)
        scores = arrays.logistic(
            self.intercept + self.slope * self.voters.vote(indices, cosines)
        )
        is_match = indices >= 0
        scores[~is_match[:, 0]] = min(self.toxic_share, _MAX_SCORE_WITHOUT_EVIDENCE)
        matched_indices = indices[is_match]
        evidence = pa.StructArray.from_arrays(
            [
                self.doc_ids.take(matched_indices),
                self.voters.toxic[matched_indices],
                cosines[is_match],
            ],
            ["doc_id", "toxic", "cosine"],
        )
        return scores, to_list_array(evidence, is_match.sum(axis=1))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 3000,
    max_example_bytes: int = 16 << 20,
    neighbours: int = 15,
) -> ToxicityModel:
    """Fit a model from ``labels`` (``doc_id``, ``toxic`` as 0 or 1) for a subset of the documents.

    Examples are full labelled documents, sampled by a hash of their id. Model size is bounded by
    ``max_examples`` documents and ``max_example_bytes`` of total text. When downsampling, both
    classes get an equal quota and the scores are corrected for the sampling bias. Near-duplicates
    are removed, since all their terms would otherwise appear discriminative.

    Label rows containing a null are ignored, and conflicting labels resolve to toxic. For duplicate
    document ids, the text that sorts first is used. With no examples, every text scores below 0.5.
    """
    if neighbours < 1:
        raise ValueError("At least one neighbour must vote.")
    with corpus.freeing_shuffles(docs.sparkSession), scratch_scope():
        labels = materialize(
            labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
            .groupBy("doc_id")
            .agg(expr("max(int(toxic)) = 1 AS toxic"))
        )
        n_toxic, n_clean = labels.selectExpr(
            "count_if(toxic)", "count_if(NOT toxic)"
        ).first()
        toxic_quota = min(n_toxic, max(max_examples // 2, max_examples - n_clean))
        quotas = {True: toxic_quota, False: max_examples - toxic_quota}
        sampled = _sample_examples(docs, labels, quotas, max_example_bytes)
        examples = _drop_near_duplicates(sampled.toArrow().sort_by("doc_id"))
        terms = TermCounts.of_table(examples)
        toxic = examples["toxic"].to_numpy()
        idf = compute_idf(docs, terms.hashes)

    intercept, slope = fit_platt_scaling(terms.counts, toxic, idf, neighbours)
    prior_odds = (n_toxic + 1) / (n_clean + 1)
    sample_odds = (toxic.sum() + 1) / ((~toxic).sum() + 1)
    return ToxicityModel(
        terms.hashes,
        examples["doc_id"].combine_chunks(),
        sampled.schema["doc_id"].dataType.simpleString(),
        ExampleIndex.of(terms.counts, toxic, idf),
        neighbours,
        intercept + math.log(prior_odds / sample_odds),
        slope,
        prior_odds / (1 + prior_odds),
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, quotas: dict[bool, int], byte_budget: int
) -> DataFrame:
    """Sample documents up to each label's quota, skipping any that would exceed the byte budget."""
    sampled_labels = union_all(
        labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(quota)
        for label, quota in quotas.items()
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    texts = materialize(
        get_top_n_per_key(texts, ["doc_id"], ["text"], 1, "place").drop("place")
    )
    sizes = texts.select(xxhash64("doc_id"), "doc_id", octet_length("text")).collect()
    excluded_ids = []
    for _, doc_id, size in sorted(sizes):
        if (size or 0) > byte_budget:
            excluded_ids.append(doc_id)
        else:
            byte_budget -= size or 0
    return texts.filter(~col("doc_id").isin(excluded_ids))


def _drop_near_duplicates(examples: pa.Table) -> pa.Table:
    """Deduplicate examples that share a label and any MinHash value, keeping the first."""
    keep_indices = np.arange(len(examples))
    signatures = [
        _compute_min_hashes(batch["text"])
        for batch in corpus.split_batches(examples.to_batches())
    ]
    for batch_hashes in zip(*signatures):
        dedup_keys = np.concatenate(batch_hashes) ^ examples["toxic"].to_numpy()
        keep_indices = np.intersect1d(
            keep_indices, np.unique(dedup_keys, return_index=True)[1]
        )
    return examples.take(keep_indices)


def _compute_min_hashes(texts: pa.Array) -> np.ndarray:
    """Compute a short MinHash signature per text. Near-duplicates are likely to share a value."""
    words = Words(texts, ALPHANUMERIC)
    # Skip trailing partial shingles, unless the partial shingle covers the entire text.
    is_valid = words.remaining() >= np.repeat(
        np.minimum(words.counts, _COPY_WORDS), words.counts
    )
    shingles = words.shingles(_COPY_WORDS)[is_valid]
    text_ids = words.texts()[is_valid]
    signatures = np.full(
        (_COPY_SKETCHES, len(texts)), np.iinfo(np.uint64).max, np.uint64
    )
    for seed, min_hashes in enumerate(signatures):
        np.minimum.at(min_hashes, text_ids, arrays.mix64(shingles, seed))
    return signatures
