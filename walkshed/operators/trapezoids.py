"""Exact decomposition of shapes into non-overlapping trapezoids with horizontal bases.

A shape is split into slabs at the latitude of every vertex and every edge crossing. Within a slab
the edges keep their west-to-east order, so a single sweep finds the interior intervals between
them: those inside a part's outer ring and outside all of its holes, by the even-odd rule.
Each edge is assigned only to the slabs it spans.

Slabs take many times the memory of their shape, so they are never shuffled: each row is swept
within its own task, in bounded chunks. ``subdivide`` distributes large shapes across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from walkshed.operators.frames import register_module_by_value

# A trapezoid's area in square degrees, from its latitudes and the longitudes of its four corners.
AREA_EXPR = "(north - south) * (south_east - south_west + north_east - north_west) / 2"
CORNER_COLUMNS = (
    "south",
    "north",
    "south_west",
    "south_east",
    "north_west",
    "north_east",
)
# Rows decomposed per batch, and the approximate number of edge-slab hits held in memory per chunk.
_ROWS_PER_BATCH = 512
PORTION = 1 << 16

register_module_by_value(__name__)


def decompose_into_trapezoids(shapes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per trapezoid of each ``geography``, with its key and ``CORNER_COLUMNS``."""

    def decompose_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_indices, corners in sweep_trapezoids(batch["coordinates"]):
                key_arrays = (batch[name].take(row_indices) for name in key)
                yield pa.record_batch([*key_arrays, *corners], [*key, *CORNER_COLUMNS])

    schema = shapes.selectExpr(
        *key, *(f"double(NULL) AS {name}" for name in CORNER_COLUMNS)
    ).schema
    return shapes.select(*key, "geography.coordinates").mapInArrow(
        decompose_batches, schema
    )


def intersection_area(layers: Sequence[str] = ("geography",)) -> Column:
    """Return the area of the intersection of the given geography columns, in square degrees."""

    @arrow_udf("double")
    def compute_area(*shapes: pa.Array) -> pa.Array:
        totals = np.zeros(len(shapes[0]))
        for row_indices, corners in sweep_trapezoids(*shapes):
            np.add.at(totals, row_indices, trapezoid_areas(corners))
        return pa.array(totals)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter on the area.
    return compute_area.asNondeterministic()(
        *(f"{layer}.coordinates" for layer in layers)
    )


def side_longitude_at(side: str, height_fraction: str) -> str:
    """Return SQL for the longitude of a trapezoid's ``west`` or ``east`` side at a height fraction."""
    return f"(south_{side} + (north_{side} - south_{side}) * ({height_fraction}))"


def trapezoid_areas(corners: np.ndarray) -> np.ndarray:
    """Compute the areas of the trapezoids from ``sweep_trapezoids``, as in ``AREA_EXPR``."""
    south, north, south_west, south_east, north_west, north_east = corners
    return (north - south) * ((south_east - south_west) + (north_east - north_west)) / 2


def sweep_trapezoids(*layers: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of row indices and ``CORNER_COLUMNS`` values for the intersection of all layers."""
    for start in range(0, len(layers[0]), _ROWS_PER_BATCH):
        shapes = pa.concat_arrays(
            [layer.slice(start, _ROWS_PER_BATCH) for layer in layers]
        )
        nested = shapes, shapes.flatten(), shapes.flatten().flatten()
        part_to_shape, ring_to_part, vertex_to_ring = (
            lists.value_parent_indices().to_numpy() for lists in nested
        )
        if not len(vertex_to_ring):
            continue
        x, y = nested[2].flatten().flatten().to_numpy().reshape(-1, 2).T
        ring_to_layer, ring_to_row = np.divmod(
            part_to_shape[ring_to_part], len(shapes) // len(layers)
        )
        for chunk in _iter_slab_hits(
            x,
            y,
            vertex_to_ring,
            ring_to_layer[vertex_to_ring],
            ring_to_row[vertex_to_ring],
        ):
            for ring, hits in _split_slabs_at_crossings(*chunk):
                intervals = _find_interior_intervals(
                    ring, ring_to_part, ring_to_layer, len(layers)
                )
                intervals = intervals[
                    (hits[2:, intervals] < hits[2:, intervals + 1]).any(axis=0)
                ]
                west = hits[:, intervals]
                east = hits[:, intervals + 1]
                yield start + ring_to_row[ring[intervals]], np.array(
                    [*west[:3], east[2], west[3], east[3]]
                )


def spans(
    starts: np.ndarray, stops: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand half-open ranges into (range index, step) pairs, in chunks that never split a step."""
    non_empty = np.flatnonzero(starts < stops)
    if not len(non_empty):
        return
    starts = starts[non_empty]
    stops = stops[non_empty]
    num_steps = stops.max()
    ranges_per_step = np.cumsum(
        np.bincount(starts, minlength=num_steps) - np.bincount(stops)[:num_steps]
    )
    chunk_bounds = np.flatnonzero(np.diff(np.cumsum(ranges_per_step) // PORTION)) + 1
    for chunk_start, chunk_stop in pairwise([0, *chunk_bounds, num_steps]):
        overlapping = np.flatnonzero((starts < chunk_stop) & (stops > chunk_start))
        clipped_starts = np.maximum(starts[overlapping], chunk_start)
        counts = np.minimum(stops[overlapping], chunk_stop) - clipped_starts
        offsets = np.repeat(clipped_starts + counts - np.cumsum(counts), counts)
        yield np.repeat(non_empty[overlapping], counts), np.arange(
            len(offsets)
        ) + offsets


def _iter_slab_hits(
    x: np.ndarray, y: np.ndarray, ring: np.ndarray, layer: np.ndarray, row: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the slab, ring and hit of every edge-slab intersection, given per-vertex arrays.

    A hit holds the slab's southern and northern latitudes and the edge's longitude at each.
    """
    # Complex numbers sort by real part first, which keeps each row's latitude levels contiguous.
    levels, vertex_level = np.unique(row + 1j * y, return_inverse=True)
    min_level, max_level = (
        np.full((layer.max() + 1, row.max() + 1), initial)
        for initial in (len(levels), 0)
    )
    np.minimum.at(min_level, (layer, row), vertex_level)
    np.maximum.at(max_level, (layer, row), vertex_level)
    # Orient every edge south to north so that neighbours get identical values for a shared edge.
    edges = np.flatnonzero(np.diff(ring) == 0)
    is_descending = vertex_level[edges] > vertex_level[edges + 1]
    south_vertex = edges + is_descending
    north_vertex = edges + ~is_descending
    start_slab = np.maximum(
        vertex_level[south_vertex], min_level.max(axis=0)[row[edges]]
    )
    stop_slab = np.minimum(
        vertex_level[north_vertex], max_level.min(axis=0)[row[edges]]
    )
    for edge, slab in spans(start_slab, stop_slab):
        (x1, y1), (x2, y2) = (
            (x[vertex], y[vertex])
            for vertex in (south_vertex[edge], north_vertex[edge])
        )
        latitudes = levels.imag[np.array([slab, slab + 1])]
        longitudes = np.where(
            latitudes == y2, x2, x1 + (x2 - x1) * (latitudes - y1) / (y2 - y1)
        )
        yield _sort_west_to_east(
            slab, ring[south_vertex[edge]], np.concatenate([latitudes, longitudes])
        )


def _sort_west_to_east(
    slab: np.ndarray, ring: np.ndarray, hits: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sort each slab's hits by midpoint longitude, which also orders edges sharing an endpoint."""
    order = np.argsort(slab + 1j * (hits[2] + hits[3]), kind="stable")
    return slab[order], ring[order], hits.take(order, axis=1)


def _split_slabs_at_crossings(
    slab: np.ndarray, ring: np.ndarray, hits: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Split slabs wherever two of their edges cross, and yield the resulting rings and hits."""
    is_inverted = (np.diff(slab) == 0) & (np.diff(hits[2:]) < 0).any(axis=0)
    has_crossing = np.isin(slab, slab[1:][is_inverted])
    yield ring[~has_crossing], hits.compress(~has_crossing, axis=1)

    slab = slab[has_crossing]
    ring = ring[has_crossing]
    hits = hits[:, has_crossing]
    splits = [slab + 0j, slab + 1j]
    for a, b in spans(np.arange(len(slab)) + 1, slab.searchsorted(slab, "right")):
        south_dx, north_dx = hits[2:, b] - hits[2:, a]
        crosses = np.sign(south_dx) * np.sign(north_dx) < 0
        splits.append(
            slab[a[crosses]] + 1j * (south_dx[crosses] / (south_dx - north_dx)[crosses])
        )
    splits = np.unique(np.concatenate(splits))
    for hit, sub_slab in spans(
        splits.searchsorted(slab + 0j), splits.searchsorted(slab + 1j)
    ):
        south, north = hits[0::2, hit], hits[1::2, hit]
        low, high = (
            south + (north - south) * splits.imag[sub_slab + offset]
            for offset in (0, 1)
        )
        yield _sort_west_to_east(
            sub_slab, ring[hit], np.array([low[0], high[0], low[1], high[1]])
        )[1:]


def _find_interior_intervals(
    ring: np.ndarray,
    ring_to_part: np.ndarray,
    ring_to_layer: np.ndarray,
    num_layers: int,
) -> np.ndarray:
    """Return the indices of hits that start an interior interval. Each hit enters or exits its ring.

    Entries and exits balance within each slab, so a single cumulative sum covers all slabs.
    """
    # Outer rings have weight 1 and holes weight 2, so a part's interior is where its sum equals 1.
    deltas = np.where(np.diff(ring_to_part, prepend=-1), 1, 2)[ring]
    deltas[np.argsort(ring, kind="stable")[1::2]] *= -1
    part_order = np.argsort(ring_to_part[ring], kind="stable")
    deltas[part_order] = np.diff(
        (np.cumsum(deltas[part_order]) == 1).astype(int), prepend=0
    )
    inside_layer = [
        np.cumsum(deltas * (ring_to_layer[ring] == layer)) > 0
        for layer in range(num_layers)
    ]
    return np.flatnonzero(np.all(inside_layer, axis=0))
