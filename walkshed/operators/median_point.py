"""Weighted geometric median on the sphere: the point that minimizes mean distance to a group.

Spark first aggregates each group onto a grid whose cell size grows with the distance from the
group's centroid. This bounds the number of cells regardless of the number of points, and displaces
each point by at most about 1% of that distance. The median of the cells is then computed with
Weiszfeld's algorithm, and its mean distance is measured against the original points.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, count, expr

from walkshed.functions import sphere
from walkshed.functions.sphere import AXES
from walkshed.operators.frames import (
    join_lookup,
    register_module_by_value,
    with_group_totals,
)

_CELLS_PER_DISTANCE = 128
_MIN_CELL_SIZE = sphere.chord_length(0.25)
_CONVERGENCE_TOLERANCE = sphere.chord_length(0.001)
_MAX_ITERATIONS = 100_000
# The global search stops when no candidate can improve the result by more than this fraction.
_GLOBAL_SEARCH_TOLERANCE = 0.002
_DISTANCE_BATCH_SIZE = 1 << 22

register_module_by_value(__name__)


def compute_geometric_medians(
    points: DataFrame, by: Sequence[str], weight: str
) -> DataFrame:
    """Return each group's point count, total ``weight``, median coordinates and mean distance.

    Weights must be positive. ``points`` is scanned several times.
    """
    means = {
        f"mean{axis}": expr(f"sum({axis} * {weight}) / sum({weight})") for axis in AXES
    }
    centroid_distance = sphere.vector_norm("{axis} - mean{axis}")
    cell_size = (
        f"greatest({centroid_distance} / {_CELLS_PER_DISTANCE}, {_MIN_CELL_SIZE!r}D)"
    )
    cells = (
        with_group_totals(points.selectExpr("*", *sphere.UNIT_VECTOR), by, **means)
        .withColumn("cell", expr(f"pow(2, floor(log2({cell_size})))"))
        .groupBy(*by, "cell", *(expr(f"floor({axis} / cell)") for axis in AXES))
        .agg(array(*means.values(), F.sum(weight).cast("double")).alias("mass"))
    )

    @arrow_udf("array<double>")
    def median_udf(groups: pa.Array) -> pa.Array:
        cell_arrays = (
            group.values.flatten().to_numpy().reshape(-1, 4) for group in groups
        )
        return pa.array(
            [_geometric_median(arr[:, :3], arr[:, 3]) for arr in cell_arrays]
        )

    medians = (
        cells.groupBy(*by)
        .agg(expr("sort_array(collect_list(mass)) AS masses"))
        .select(*by, median_udf("masses").alias("v"))
        .selectExpr(
            *by,
            "round(degrees(atan2(v[1], v[0])), 7) AS median_lon",
            "round(degrees(atan2(v[2], hypot(v[0], v[1]))), 7) AS median_lat",
        )
    )
    meters = sphere.haversine_distance(
        "longitude", "latitude", "median_lon", "median_lat"
    )
    return (
        join_lookup(points, medians, by)
        .groupBy(*by)
        .agg(
            count("*").alias("points"),
            F.sum(weight).alias(weight),
            F.min("median_lon").alias("longitude"),
            F.min("median_lat").alias("latitude"),
            expr(f"sum({meters} * {weight}) / sum({weight}) AS mean_distance_meters"),
        )
    )


def _geometric_median(points: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the geometric median of weighted points as a unit vector."""
    points = points / np.linalg.norm(points, axis=1, keepdims=True)
    weights = weights / weights.sum()
    start = points[weights.argmax()]
    # Points within 45 degrees have a single minimum. A wider spread can have several local minima.
    if _angular_distances(points, start).max() > np.pi / 4:
        start = _branch_and_bound(
            points, weights, _weiszfeld_descent(points, weights, start)
        )
    return _weiszfeld_descent(points, weights, start)


def _branch_and_bound(
    points: np.ndarray, weights: np.ndarray, best: np.ndarray
) -> np.ndarray:
    """Search for the global minimum by branch and bound over an octree, seeded with ``best``.

    The mean distance is 1-Lipschitz, which gives a lower bound on its value within each cube.
    """
    corners = np.array(list(itertools.product((-1, 1), repeat=3)))
    best_cost = weights @ _angular_distances(points, best)
    cubes = np.zeros((1, 3))
    half_edge = 1.0
    while len(cubes):
        half_edge /= 2
        cubes = (cubes[:, None] + corners * half_edge).reshape(-1, 3)
        radius = half_edge * 3**0.5
        norms = np.linalg.norm(cubes, axis=1, keepdims=True)
        on_sphere = np.abs(norms[:, 0] - 1) <= radius
        cubes, candidates = cubes[on_sphere], (cubes / norms)[on_sphere]
        chunks = np.array_split(
            candidates, len(candidates) * len(points) // _DISTANCE_BATCH_SIZE + 1
        )
        costs = np.concatenate(
            [np.arccos(np.clip(c @ points.T, -1, 1)) @ weights for c in chunks]
        )
        if costs.min(initial=best_cost) < best_cost:
            best_cost = costs.min()
            best = candidates[costs.argmin()]
        max_angle = np.arcsin(radius) / np.sqrt(1 - radius)
        cubes = cubes[
            costs - max_angle
            < best_cost * (1 - _GLOBAL_SEARCH_TOLERANCE) - _MIN_CELL_SIZE
        ]
    return best


def _weiszfeld_descent(
    points: np.ndarray, weights: np.ndarray, estimate: np.ndarray
) -> np.ndarray:
    """Run Weiszfeld's algorithm, doubling each step while the mean distance decreases.

    Uses the Vardi-Zhang modification to handle an estimate that coincides with an input point.
    """
    angles = _angular_distances(points, estimate)
    for _ in range(_MAX_ITERATIONS):
        nonzero = angles > _CONVERGENCE_TOLERANCE
        tangents = points[nonzero] - np.outer(np.cos(angles[nonzero]), estimate)
        direction = (
            weights[nonzero]
            / np.maximum(np.sin(angles[nonzero]), _CONVERGENCE_TOLERANCE)
        ) @ tangents
        residual = np.linalg.norm(direction) - weights[~nonzero].sum()
        if residual <= 1e-5:
            return estimate
        step = (
            direction
            / np.linalg.norm(direction)
            * residual
            / (weights[nonzero] / angles[nonzero]).sum()
        )
        start = estimate
        while np.linalg.norm(step) < 8:
            trial = (start + step) / np.linalg.norm(start + step)
            trial_angles = _angular_distances(points, trial)
            if weights @ trial_angles >= weights @ angles:
                break
            estimate = trial
            angles = trial_angles
            step = 2 * step
        if estimate is start:
            return estimate
    raise ArithmeticError(f"the median did not settle in {_MAX_ITERATIONS} steps")


def _angular_distances(points: np.ndarray, origin: np.ndarray) -> np.ndarray:
    return 2 * np.arcsin(np.minimum(np.linalg.norm(points - origin, axis=1) / 2, 1))
