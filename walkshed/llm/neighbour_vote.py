"""Weighted k-nearest-neighbour voting over labelled examples, with probability calibration.

Abuse is often just a few words in a long text, so plain TF-IDF would find neighbours that share
only its topic and language. All terms stay in the vectors, but those that predict the toxic label
get a higher weight.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from walkshed.llm import arrays
from walkshed.llm.block_max import BlockMaxIndex, SparseVectors
from walkshed.llm.tf_idf import compute_tf_idf_vectors

# The prior probability that a term predicts toxicity, the factor by which such a term multiplies
# the odds of a text being toxic, and the maximum boost to its weight.
TELLING_SHARE = 1e-3
TELLING_ODDS = 100.0
EMPHASIS = 30.0
# Smoothing weight added to both classes, so that a few distant neighbours have little effect.
_NEUTRAL_VOTE_WEIGHT = 0.1
_FOLDS = 5


@dataclass(frozen=True)
class ExampleIndex:
    """A search index of labelled examples. ``order`` maps index rows to example indices."""

    term_weights: np.ndarray
    index: BlockMaxIndex
    order: np.ndarray
    toxic: np.ndarray

    @classmethod
    def of(
        cls, term_counts: SparseVectors, is_toxic: np.ndarray, idf: np.ndarray
    ) -> ExampleIndex:
        """Index all terms of the examples, weighted by IDF and term boost."""
        term_weights = idf * compute_term_boosts(term_counts, is_toxic, len(idf))
        vectors = compute_tf_idf_vectors(term_counts, term_weights)
        order = np.lexsort((_most_central_terms(vectors), is_toxic))
        return cls(
            term_weights, BlockMaxIndex(vectors.take(order), len(idf)), order, is_toxic
        )

    def nearest(
        self, term_counts: SparseVectors, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's top ``k`` examples and cosine similarities, padded with -1 and 0."""
        rows, similarities = self.index.search(
            compute_tf_idf_vectors(term_counts, self.term_weights), k
        )
        return np.append(self.order, -1)[rows], similarities

    def vote(self, neighbours: np.ndarray, similarities: np.ndarray) -> np.ndarray:
        """Return the log-odds of toxicity, giving more weight to more similar neighbours."""
        weights = similarities / (1.5 - similarities)
        toxic_weight = (weights * np.append(self.toxic, False)[neighbours]).sum(axis=1)
        return np.log(
            (toxic_weight + _NEUTRAL_VOTE_WEIGHT)
            / (weights.sum(axis=1) - toxic_weight + _NEUTRAL_VOTE_WEIGHT)
        )


def compute_term_boosts(
    term_counts: SparseVectors, is_toxic: np.ndarray, n_terms: int
) -> np.ndarray:
    """Return a per-term boost of at least 1, higher for terms more likely to predict toxicity."""
    in_toxic_text = np.repeat(is_toxic, term_counts.lengths)
    base_rate = (in_toxic_text.sum() + 1) / (len(in_toxic_text) + 2)
    log_odds = (
        np.log(TELLING_SHARE)
        + np.bincount(term_counts.terms[in_toxic_text], minlength=n_terms)
        * np.log(TELLING_ODDS)
        - np.bincount(term_counts.terms, minlength=n_terms)
        * np.log1p(base_rate * (TELLING_ODDS - 1))
    )
    return EMPHASIS ** arrays.logistic(log_odds)


def fit_platt_scaling(
    term_counts: SparseVectors, is_toxic: np.ndarray, idf: np.ndarray, k: int
) -> np.ndarray:
    """Fit the intercept and slope that map a vote to calibrated log-odds (Platt, 1999).

    Votes are computed out of fold, term boosts included, so each example is scored as unseen text.
    """
    votes = np.zeros(len(is_toxic))
    folds = np.argsort(np.argsort(is_toxic, kind="stable")) % _FOLDS
    for fold in range(_FOLDS):
        holdout_idx = np.flatnonzero(folds == fold)
        train_idx = np.flatnonzero(folds != fold)
        fold_model = ExampleIndex.of(
            term_counts.take(train_idx), is_toxic[train_idx], idf
        )
        votes[holdout_idx] = fold_model.vote(
            *fold_model.nearest(term_counts.take(holdout_idx), k)
        )
    return _fit_logistic_regression(np.c_[np.ones(len(votes)), votes], is_toxic)


def _most_central_terms(vectors: SparseVectors) -> np.ndarray:
    """Return the term that contributes most to each vector's total similarity to all vectors.

    Sorting by this term groups similar vectors together.
    """
    centrality = (
        vectors.weights * np.bincount(vectors.terms, vectors.weights)[vectors.terms]
    )
    non_empty = np.flatnonzero(vectors.lengths)
    central_terms = np.zeros(len(vectors), np.int64)
    packed_keys = (centrality * 1024).astype(np.int64) << 32 | vectors.terms
    central_terms[non_empty] = (
        np.maximum.reduceat(packed_keys, vectors.offsets[non_empty]) & 0xFFFFFFFF
    )
    return central_terms


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit logistic regression by damped Newton steps, regularised towards the uncalibrated vote."""
    prior = np.array([0.0, 1.0])

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        penalty = ((weights - prior) ** 2).sum() / 2
        return np.logaddexp(0, log_odds).sum() - log_odds @ labels + penalty

    weights = prior
    while True:
        probs = arrays.logistic(features @ weights)
        gradient = features.T @ (probs - labels) + weights - prior
        hessian = (features.T * probs * (1 - probs)) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        prev_loss = loss(weights)
        while loss(weights - step) > prev_loss:
            step /= 2
        weights = weights - step
        if prev_loss - loss(weights) < 1e-9:
            return weights
