"""Deterministic k-means for a small number of standardised features.

Sampling-based initialisation depends on how the rows are partitioned. The initial centres are
instead computed from a bounded-size histogram, then refined by Lloyd iterations over all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr

_HISTOGRAM_CELLS = 30_000
_HISTOGRAM_RANGE = 4.0
_RESTARTS = 8
_MAX_PASSES = 100
# Convergence threshold: stop when at most this fraction of rows would change cluster.
_SETTLED_SHARE = 0.005


def nearest_centre(features: Sequence[str], centres: np.ndarray) -> Column:
    """Return the 1-based index of the centre closest to each row."""
    candidates = (
        f"struct({_squared_distance(features, centre)} AS distance, {cluster_id}L AS number)"
        for cluster_id, centre in enumerate(centres, start=1)
    )
    return expr(f"array_min(array({', '.join(candidates)})).number")


def distance_to_centre(
    features: Sequence[str], centres: np.ndarray, cluster_col: str
) -> Column:
    """Return the distance from each row to the centre indexed by ``cluster_col``."""
    squared_distances = ", ".join(
        _squared_distance(features, centre) for centre in centres
    )
    return expr(f"sqrt(element_at(array({squared_distances}), int({cluster_col})))")


def kmeans(
    rows: DataFrame, features: Sequence[str], count: int
) -> tuple[Column, np.ndarray]:
    """Fit up to ``count`` clusters and return the assignment column and the cluster means.

    ``rows`` must be non-empty and is re-read on every iteration. Raises ``ArithmeticError`` if the
    clusters do not converge.
    """
    centres = _init_centres(rows, features, count)
    for _ in range(_MAX_PASSES):
        cluster = nearest_centre(features, centres)
        means, _ = _compute_group_means(rows, features, cluster)
        if (
            len(means) < count
            and (farthest_point := _find_farthest_row(rows, features, means))
            is not None
        ):
            centres = np.vstack([means, farthest_point])
            continue
        reassigned_fraction = avg(
            (cluster != nearest_centre(features, means)).cast("int")
        )
        if (
            len(means) == len(centres)
            and rows.agg(reassigned_fraction).first()[0] <= _SETTLED_SHARE
        ):
            return cluster, means
        centres = means
    raise ArithmeticError(f"the clusters did not settle in {_MAX_PASSES} passes")


def _squared_distance(features: Sequence[str], centre: np.ndarray) -> str:
    return " + ".join(
        f"pow({name} - ({coord!r}D), 2)"
        for name, coord in zip(features, centre.tolist())
    )


def _compute_group_means(
    rows: DataFrame, features: Sequence[str], group: Column
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the mean and size of each group. The number of groups must be bounded.

    Exact decimal sums make the result independent of row order.
    """
    sums = (expr(f"double(sum(cast({name} AS decimal(24, 12))))") for name in features)
    group_rows = rows.groupBy(group).agg(F.count("*"), *sums).collect()
    stats = np.array([row[1:] for row in sorted(group_rows)], dtype=float)
    return stats[:, 1:] / stats[:, :1], stats[:, 0]


def _find_farthest_row(
    rows: DataFrame, features: Sequence[str], centres: np.ndarray
) -> tuple | None:
    """Return the features of the row farthest from its nearest centre; None if all lie on one."""
    squared_distances = ", ".join(
        _squared_distance(features, centre) for centre in centres
    )
    farthest_expr = (
        f"max(struct(array_min(array({squared_distances})), {', '.join(features)}))"
    )
    max_squared_distance, *values = rows.selectExpr(farthest_expr).first()[0]
    return tuple(values) if max_squared_distance > 1e-20 else None


def _init_centres(rows: DataFrame, features: Sequence[str], count: int) -> np.ndarray:
    """Return the centres from the best of several k-means++ runs on the feature histogram."""
    num_bins = max(int(_HISTOGRAM_CELLS ** (1 / len(features))) - 2, 1)
    bucket_exprs = (
        f"width_bucket({f}, {-_HISTOGRAM_RANGE}, {_HISTOGRAM_RANGE}, {num_bins})"
        for f in features
    )
    cell_means, cell_counts = _compute_group_means(
        rows, features, expr(f"array({', '.join(bucket_exprs)})")
    )
    rng = np.random.default_rng(0)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((cell_means[:, None] - centres) ** 2).sum(axis=2)

    def fit_once() -> np.ndarray:
        centres, weights = cell_means[:0], cell_counts
        while len(centres) < count and weights.any():
            centres = np.vstack(
                [centres, rng.choice(cell_means, p=weights / weights.sum())]
            )
            weights = cell_counts * squared_distances(centres).min(axis=1)
        labels = None
        while not np.array_equal(
            labels, labels := squared_distances(centres).argmin(axis=1)
        ):
            member_weights = (labels == np.unique(labels)[:, None]) * cell_counts
            centres = (
                member_weights @ cell_means / member_weights.sum(axis=1, keepdims=True)
            )
        return centres

    candidates = (fit_once() for _ in range(_RESTARTS))
    return min(
        candidates,
        key=lambda centres: cell_counts @ squared_distances(centres).min(axis=1),
    )
