"""Simplify lines and rings to the fewest vertices that stay within a tolerance.

A shortcut is valid if every vertex it skips is within the tolerance of it. The minimal vertex set
is the shortest path through the shortcut graph (Imai and Iri, 1988). The breadth-first search is
vectorized across all lines in an Arrow batch and advances one shortcut per iteration.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from walkshed.operators.frames import register_module_by_value

# A closed ring needs three edges, an open line only one.
_MIN_RING_EDGES = 3

register_module_by_value(__name__)


def with_simplified_line(
    df: DataFrame, line_col: str, tolerance: float, output_col: str
) -> DataFrame:
    """Add a simplified line column, keeping both endpoints and at least four vertices per ring."""

    @arrow_udf("array<int>")
    def select_vertex_indices(rings: pa.Array) -> pa.Array:
        ring_sizes = rings.value_lengths().to_numpy()
        ring_offsets = np.concatenate([[0], np.cumsum(ring_sizes)])
        coordinates = rings.flatten().flatten().to_numpy()
        retained_indices = _simplify_rings(
            coordinates[::2] + 1j * coordinates[1::2], ring_offsets, tolerance
        )
        output_offsets = np.searchsorted(retained_indices, ring_offsets)
        local_indices = retained_indices - np.repeat(
            ring_offsets[:-1], np.diff(output_offsets)
        )
        return pa.ListArray.from_arrays(
            output_offsets.astype(np.int32), local_indices.astype(np.int32)
        )

    return df.withColumn(output_col, select_vertex_indices(line_col)).withColumn(
        output_col, expr(f"transform({output_col}, i -> {line_col}[i])")
    )


def _simplify_rings(
    points: np.ndarray, ring_offsets: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return the sorted vertex indices to keep, given concatenated rings as complex numbers."""
    first = ring_offsets[:-1]
    last = ring_offsets[1:] - 1
    ring_end = np.repeat(last, np.diff(ring_offsets))
    is_closed = points[first] == points[last]
    min_edges = np.repeat(
        np.where(is_closed, _MIN_RING_EDGES, 1), np.diff(ring_offsets)
    )
    path_lengths = np.zeros(len(points), dtype=int)
    predecessors = np.zeros(len(points), dtype=int)

    frontier, depth = first, 0
    while len(frontier):
        depth += 1
        limit = ring_end[frontier] - np.maximum(min_edges[frontier] - depth, 0)
        sources = _find_shortcuts(points, frontier, limit, tolerance, path_lengths == 0)
        frontier = np.flatnonzero(sources >= 0)
        # Leave ring vertices at depth 1 unvisited so that a tiny ring can still get three edges.
        visited = frontier if depth > 1 else frontier[min_edges[frontier] == 1]
        path_lengths[visited], predecessors[visited] = depth, sources[visited]
        frontier = frontier[path_lengths[ring_end[frontier]] == 0]

    retained_indices, current = [first, last], last
    while len(current):
        retained_indices.append(predecessors[current])
        current = predecessors[current[path_lengths[current] > 2]]
    return np.unique(np.concatenate(retained_indices))


def _find_shortcuts(
    points: np.ndarray,
    source: np.ndarray,
    limit: np.ndarray,
    tolerance: float,
    unvisited: np.ndarray,
) -> np.ndarray:
    """For each unvisited vertex, return a source with a shortcut to it within ``limit``, or -1.

    Each skipped vertex narrows the cone of valid shortcut directions. A source is dropped once
    its cone is empty or no unvisited vertex remains within its limit.
    """
    tolerance *= 1 - 1e-9
    rotation = np.ones(len(source), dtype=complex)
    min_angle, max_angle = np.full(len(source), -np.inf), np.full(len(source), np.inf)
    max_length = np.zeros(len(source))
    predecessors, step = np.full(len(points), -1), 0
    while len(source):
        step += 1
        offset = points[source + step] - points[source]
        length = np.abs(offset)
        exceeds_tolerance = length > tolerance
        rotation = np.where(
            exceeds_tolerance & (max_length == 0), offset.conj(), rotation
        )
        angle = np.angle(offset * rotation)
        in_cone = (
            (min_angle <= angle)
            & (angle <= max_angle)
            & (length + tolerance >= max_length)
        )
        is_valid = in_cone & unvisited[source + step]
        # The cone test does not cover skipped vertices beyond the shortcut's endpoint.
        if len(recheck_indices := np.flatnonzero(is_valid & (length < max_length))):
            is_valid[recheck_indices] = (
                _max_deviations(points, source[recheck_indices], step) <= tolerance
            )
        predecessors[source[is_valid] + step], unvisited[source[is_valid] + step] = (
            source[is_valid],
            False,
        )

        half_angle = np.full(len(source), np.inf)
        half_angle[exceeds_tolerance] = np.arcsin(tolerance / length[exceeds_tolerance])
        min_angle, max_angle = np.maximum(min_angle, angle - half_angle), np.minimum(
            max_angle, angle + half_angle
        )
        max_length = np.maximum(max_length, length * exceeds_tolerance)
        is_active = (min_angle <= max_angle) & (source + step < limit)
        if step.bit_count() == 1 and step * len(source) > len(points):
            cumulative_unvisited = np.cumsum(unvisited)
            is_active &= (
                cumulative_unvisited[limit] > cumulative_unvisited[source + step]
            )
        if not is_active.all():
            source, limit, rotation, min_angle, max_angle, max_length = (
                values[is_active]
                for values in (
                    source,
                    limit,
                    rotation,
                    min_angle,
                    max_angle,
                    max_length,
                )
            )
    return predecessors


def _max_deviations(points: np.ndarray, source: np.ndarray, step: int) -> np.ndarray:
    """Return the maximum distance from each ``step``-edge shortcut to the vertices it skips."""
    offsets = points[source[:, None] + np.arange(1, step + 1)] - points[source, None]
    segment = offsets[:, -1:]
    projection = (offsets * segment.conj()).real / np.maximum(
        np.abs(segment) ** 2, np.finfo(float).tiny
    )
    return np.abs(offsets - np.clip(projection, 0, 1) * segment).max(axis=1)
