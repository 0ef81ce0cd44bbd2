"""Compute the fraction of a shape's area covered by each circle in the same row.

Partially covered trapezoids are sampled along scanlines of constant latitude, each of which
intersects the circle in one interval. Most trapezoids are fully inside or outside the circle and
need no sampling.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from walkshed.functions.sphere import EARTH_RADIUS_M, POINT
from walkshed.operators.frames import register_module_by_value
from walkshed.operators.trapezoids import trapezoid_areas, spans, sweep_trapezoids

register_module_by_value(__name__)


def circle_coverage_fractions(circles_column: str, lines: int) -> Column:
    """Return the fraction of ``geography`` in each circle (a point with a ``radius`` in metres)."""

    @arrow_udf("array<double>")
    def coverage_udf(shapes: pa.Array, circle_lists: pa.Array) -> pa.Array:
        return _compute_coverage_fractions(shapes, circle_lists, lines)

    return coverage_udf.asNondeterministic()("geography.coordinates", circles_column)


def _compute_coverage_fractions(
    shapes: pa.Array, circle_lists: pa.Array, lines: int
) -> pa.Array:
    circles = np.array(
        [circle_lists.flatten().field(name).to_numpy() for name in (*POINT, "radius")]
    )
    counts = circle_lists.value_lengths().to_numpy()
    offsets = np.append(0, np.cumsum(counts))
    covered_areas = np.zeros(offsets[-1])
    shape_areas = np.zeros(len(shapes))
    for row_idx, corners in sweep_trapezoids(shapes):
        np.add.at(shape_areas, row_idx, trapezoid_areas(corners))
        for trapezoid_idx, circle_idx in spans(offsets[row_idx], offsets[row_idx + 1]):
            pairs = corners.take(trapezoid_idx, axis=1), circles.take(
                circle_idx, axis=1
            )
            np.add.at(covered_areas, circle_idx, _covered_area(*pairs, lines))
    shape_areas = np.repeat(np.where(shape_areas > 0, shape_areas, np.inf), counts)
    return pa.ListArray.from_arrays(offsets, covered_areas / shape_areas)


def _covered_area(corners: np.ndarray, circles: np.ndarray, lines: int) -> np.ndarray:
    """Return the intersection area of each circle-trapezoid pair, in square degrees."""
    (south, north), (longitude, latitude, radius) = corners[:2], circles
    radius_rad = radius / EARTH_RADIUS_M
    min_lat = np.maximum(south, latitude - np.degrees(radius_rad))
    max_lat = np.minimum(north, latitude + np.degrees(radius_rad))
    candidates = np.flatnonzero(min_lat < max_lat)
    south, north, latitude, radius_rad = (
        south[candidates],
        north[candidates],
        latitude[candidates],
        radius_rad[candidates],
    )
    lat_bounds = np.array([min_lat[candidates], max_lat[candidates]])
    # Clip each trapezoid to its circle's latitude range, with longitudes relative to the centre.
    corner_lons = corners[2:].take(candidates, axis=1) - longitude[candidates]
    height_fractions = (lat_bounds - south) / (north - south)
    west, east = (
        corner_lons[i] + (corner_lons[i + 2] - corner_lons[i]) * height_fractions
        for i in (0, 1)
    )

    # A circle's width peaks at a single latitude, which gives its min and max over the range.
    widest_lat = np.degrees(
        np.arcsin(np.clip(np.sin(np.radians(latitude)) / np.cos(radius_rad), -1, 1))
    )
    min_half_chord = _half_chord(lat_bounds, latitude, radius_rad).min(axis=0)
    max_half_chord = _half_chord(np.clip(widest_lat, *lat_bounds), latitude, radius_rad)
    min_lon = west.min(axis=0)
    max_lon = east.max(axis=0)
    is_inside = (min_lon >= -min_half_chord) & (max_lon <= min_half_chord)
    width = np.where(is_inside, (east - west).mean(axis=0), 0)
    partial_idx = np.flatnonzero(
        ~is_inside & (min_lon < max_half_chord) & (max_lon > -max_half_chord)
    )
    partial_overlaps = (
        values.take(partial_idx, axis=-1)
        for values in (lat_bounds, west, east, latitude, radius_rad)
    )
    width[partial_idx] = _mean_width(*partial_overlaps, lines)
    return np.bincount(candidates, width * (lat_bounds[1] - lat_bounds[0]), len(radius))


def _mean_width(
    ends: np.ndarray,
    west: np.ndarray,
    east: np.ndarray,
    latitude: np.ndarray,
    reach: np.ndarray,
    lines: int,
) -> np.ndarray:
    """Return the mean width of each circle-trapezoid intersection over evenly spaced scanlines."""
    height_fractions = (np.arange(lines)[:, None] + 0.5) / lines
    scanline_lats, west, east = (
        low + (high - low) * height_fractions for low, high in (ends, west, east)
    )
    half_chord = _half_chord(scanline_lats, latitude, reach)
    return np.maximum(
        np.minimum(east, half_chord) - np.maximum(west, -half_chord), 0
    ).mean(axis=0)


def _half_chord(at: np.ndarray, latitude: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """Return a circle's half-width at latitude ``at``, in degrees of longitude.

    The circle is centred at ``latitude`` and has an angular radius of ``reach`` radians.
    """
    haversine_diff = (
        np.sin(reach / 2) ** 2 - np.sin((latitude - at) * (np.pi / 360)) ** 2
    )
    cos_product = np.cos(np.radians(latitude)) * np.cos(at * (np.pi / 180))
    return np.arcsin(np.sqrt(np.clip(haversine_diff / cos_product, 0, 1))) * (
        360 / np.pi
    )
