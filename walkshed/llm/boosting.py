"""Histogram-based gradient-boosted decision trees for binary classification, in NumPy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from walkshed.llm.arrays import logistic

_BINS = 32
_L2_PENALTY = 8.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row. Node 1 is the root; node n has children 2n, 2n + 1."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Predict each sample's log-odds. ``feature_matrix`` has shape (n_features, n_samples)."""
        flat_values = np.ascontiguousarray(feature_matrix.T).ravel()
        sample_offsets = np.arange(0, len(flat_values), len(feature_matrix))
        total = np.zeros(len(sample_offsets))
        n_leaves = self.leaves.shape[1]
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            nodes = np.ones(len(sample_offsets), int)
            for _ in range(n_leaves.bit_length() - 1):
                nodes += nodes + (
                    flat_values[sample_offsets + features[nodes]] > thresholds[nodes]
                )
            total += leaves[nodes - n_leaves]
        return total


def fit_boosted_trees(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    trees: int = 140,
    depth: int = 6,
    learning_rate: float = 0.25,
    samples_per_tree: int = 10_000,
) -> BoostedTrees:
    """Fit trees by minimising the logistic loss with Newton steps. Training is deterministic.

    Each tree uses a random third of the features and about ``samples_per_tree`` samples, drawn in
    proportion to their absolute gradient and weighted by inverse probability to correct the bias.
    """
    bin_edges = np.quantile(
        feature_matrix, np.linspace(0, 1, _BINS)[:-1], axis=1, method="lower"
    ).T
    bins = np.array(
        [np.searchsorted(*pair) for pair in zip(bin_edges, feature_matrix)], np.uint8
    )
    rng = np.random.default_rng(0)
    log_odds = np.zeros(len(labels))
    fitted_trees = []
    for _ in range(trees):
        probs = logistic(log_odds)
        gradients = probs - labels
        hessians = probs * (1 - probs)
        sampling_probs = np.minimum(
            samples_per_tree * np.abs(gradients) / (np.abs(gradients).sum() + 1e-12), 1
        )
        sampled = np.flatnonzero(rng.random(len(labels)) < sampling_probs)
        feature_subset = rng.permutation(len(bins))[: max(len(bins) // 3, depth + 1)]
        split_features, split_bins, leaves = _grow_tree(
            bins[feature_subset][:, sampled],
            gradients[sampled] / sampling_probs[sampled],
            hessians[sampled] / sampling_probs[sampled],
            depth,
        )
        features = feature_subset[split_features]
        fitted_trees.append(
            (features, bin_edges[features, split_bins], learning_rate * leaves)
        )
        nodes = np.ones(len(labels), int)
        sample_indices = np.arange(len(labels))
        for _ in range(depth):
            nodes += nodes + (bins[features[nodes], sample_indices] > split_bins[nodes])
        log_odds += learning_rate * leaves[nodes - 2**depth]
    return BoostedTrees(*map(np.array, zip(*fitted_trees)))


def _grow_tree(
    bins: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
):
    """Grow one tree level by level and return its split features, split bins and leaf values.

    A node's split bin is the highest bin that goes to its left child.
    """
    features = np.zeros(2**depth, int)
    split_bins = np.zeros(2**depth, int)
    nodes, sample_indices = np.ones(len(gradients), int), np.arange(len(gradients))
    flat_bins = bins + np.arange(len(bins))[:, None] * _BINS
    for width in 2 ** np.arange(depth):
        hist_indices, shape = (
            flat_bins + (nodes - width) * len(bins) * _BINS
        ).ravel(), (width, len(bins), _BINS)
        grad_sums, hess_sums = (
            np.bincount(hist_indices, np.tile(weights, len(bins)), np.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
            for weights in (gradients, hessians)
        )
        gains = grad_sums**2 / (hess_sums + _L2_PENALTY)
        gains += (grad_sums[..., -1:] - grad_sums) ** 2 / (
            hess_sums[..., -1:] - hess_sums + _L2_PENALTY
        )
        best_splits = gains[..., :-1].reshape(width, -1).argmax(axis=1)
        features[width : 2 * width], split_bins[width : 2 * width] = np.divmod(
            best_splits, _BINS - 1
        )
        nodes += nodes + (bins[features[nodes], sample_indices] > split_bins[nodes])
    grad_sums, hess_sums = (
        np.bincount(nodes - 2**depth, w, 2**depth) for w in (gradients, hessians)
    )
    return features, split_bins, -grad_sums / (hess_sums + _L2_PENALTY)
