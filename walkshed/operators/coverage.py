"""Compute the fraction of each shape's area that lies within a given distance of a set of points.

Each shape is decomposed exactly into trapezoids, which are sampled along scanlines of constant
latitude, where a circle covers a single interval. Scanlines are generated only near points, so a
very large shape costs no more than a small one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
)

from walkshed.config import Box
from walkshed.functions import sphere
from walkshed.functions.sphere import EARTH_RADIUS_M, POINT
from walkshed.operators.circle_shares import circle_coverage_fractions
from walkshed.operators.concurrency import run_concurrently
from walkshed.operators.containment import join_points_to_boxes
from walkshed.operators.frames import (
    join_lookup,
    with_columns_computed_once,
    repartition_for_compute,
    with_group_totals,
)
from walkshed.operators.nearest import with_nearest
from walkshed.operators.point_index import PointIndex
from walkshed.operators.radius import RadiusTotal, find_pairs_in_range, with_totals
from walkshed.operators.rings import with_bounding_box
from walkshed.operators.trapezoids import (
    CORNER_COLUMNS,
    AREA_EXPR,
    side_longitude_at,
    decompose_into_trapezoids,
)
from walkshed.sources.scratch import materialize

# A scanline represents at most 1 / _STEPS of the radius, in any direction, and of the shape.
_STEPS = 32
# Scanlines are split into segments of this many steps, each stored as one bit of a bitmask.
_BITS = 62
# Points near one latitude band of a shape are salted into batches of about this size.
POINTS_PER_BATCH = 128
# Circles that may intersect a shape are collected into arrays of about this size.
CIRCLES_PER_LOT = 1024


def compute_covered_fraction(
    shapes: DataFrame, shape_id: str, point_index: PointIndex
) -> DataFrame:
    """Return the fraction (``share``) of each shape that is within range of any point.

    Uncovered shapes get 0 or no row. The steps a circle covers are encoded as a bitmask, so
    overlapping circles are merged with a bitwise OR, which supports partial aggregation.
    ``shapes`` needs a ``geography`` column and is read several times. The index must include the
    point IDs.
    """
    fully_covered = materialize(
        _find_shapes_covered_by_one_point(shapes, shape_id, point_index)
    )
    remaining = shapes.join(fully_covered, shape_id, "left_anti")
    nearby_points = _join_nearby_points(
        with_bounding_box(remaining),
        shape_id,
        point_index.targets.select(*POINT),
        point_index.reach_m,
    )
    candidates = _trapezoids_near(
        remaining, shape_id, materialize(nearby_points), point_index.reach_m
    )

    lat_radius = _meters_to_degrees(point_index.reach_m)
    step = f"({lat_radius} / {_STEPS})"
    extent = "greatest(north - south, abs(north_west - south_west), abs(north_east - south_east))"

    def bucket_index(value: str, low: str, high: str, num_buckets: str) -> str:
        return f"least(floor({_share(value, low, high)} * {num_buckets}), {num_buckets} - 1)"

    def boundary_bit(lon: str) -> str:
        fraction = _share(
            f"{_share(lon, 'west', 'east')} * stretches", "stretch", "stretch + 1"
        )
        return f"shiftleft(1L, int({fraction} * {_BITS} + 0.5D))"

    scanline_bounds = (
        bucket_index(f"latitude {sign} {lat_radius}", "south", "north", "lines")
        for sign in "-+"
    )
    segment_bounds = (
        bucket_index(f"longitude {sign} half", "west", "east", "stretches")
        for sign in "-+"
    )
    scanlines = with_columns_computed_once(
        candidates, lines=f"ceil(greatest({extent} / {step}, weight * {_STEPS}))"
    )
    scanlines = scanlines.withColumn(
        "line", expr(f"explode(sequence({', '.join(scanline_bounds)}))")
    )
    coverage_mask = (
        f"{boundary_bit('longitude + half')} - {boundary_bit('longitude - half')}"
    )
    sampled_coverage = (
        _with_chord(scanlines, "(line + 0.5D) / lines", point_index.reach_m)
        .filter(
            "half > 0 AND west < east AND longitude - half < east AND longitude + half > west"
        )
        .withColumn("stretches", expr(f"ceil((east - west) / {step} / {_BITS})"))
        .withColumn("stretch", expr(f"explode(sequence({', '.join(segment_bounds)}))"))
        .groupBy(shape_id, "trapezoid", "line", "stretch")
        .agg(
            expr(
                "min((north - south) / lines * (east - west) / stretches / whole) AS weight"
            ),
            expr(f"bit_count(bit_or({coverage_mask})) / {_BITS} AS share"),
        )
        .groupBy(shape_id)
        .agg(expr("least(round(sum(share * weight), 6), 1D) AS share"))
    )
    return sampled_coverage.union(fully_covered.withColumn("share", lit(1.0)))


def totals_in_circles(
    shapes: DataFrame,
    shape_id: str,
    points: DataFrame,
    radii: list[int],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return area-weighted sums of ``value_cols`` for each distinct point and ``radius``.

    Small shapes can be numerous, so they are first aggregated in bulk, counting in full wherever
    their centre is inside the circle. Only those on a circle's boundary are then paired with it
    and corrected to their covered fraction.
    """
    centre_exprs = (
        "(min_lon + max_lon) / 2 AS longitude",
        "(min_lat + max_lat) / 2 AS latitude",
    )
    boxes = with_bounding_box(shapes).selectExpr(
        shape_id, *value_cols, *Box._fields, *centre_exprs
    )
    boxes = materialize(
        boxes.withColumn("extent", expr(f"{_farthest_corner_distance()} + 0.01D"))
    )
    is_small = col("extent") <= min(radii) / 2
    radius = explode(lit(radii))
    shape_index, circle_index = run_concurrently(
        shapes.sparkSession,
        lambda: PointIndex.of_spots(
            boxes.filter(is_small), max(radii), (), {c: c for c in value_cols}
        ),
        lambda: PointIndex.of_rows(
            points.selectExpr(*POINT, "longitude AS spot", "latitude AS spot_lat"),
            max(radii) + min(radii) / 2,
            ["spot", "spot_lat"],
        ),
    )

    totals = {
        f"{name}_{radius_m}": RadiusTotal(radius_m, name)
        for radius_m in radii
        for name in value_cols
    }
    stack_args = (
        ", ".join([str(r), *(f"double({name}_{r})" for name in value_cols)])
        for r in radii
    )
    base_totals = with_totals(points, shape_index, totals).selectExpr(
        *POINT,
        f"stack({len(radii)}, {', '.join(stack_args)}) AS (radius, {', '.join(value_cols)})",
    )
    search_ranges = boxes.filter(is_small).withColumn("radius", radius)
    search_ranges = search_ranges.selectExpr(
        "*", "radius - extent AS nearest", "radius + extent AS farthest"
    )
    boundary_pairs = find_pairs_in_range(
        search_ranges, circle_index, ("nearest", "farthest")
    ).selectExpr(
        shape_id,
        "spot",
        "spot - 360 * rint((spot - longitude) / 360) AS longitude",
        "spot_lat AS latitude",
        "radius",
        "int(distance_meters <= radius) AS counted",
    )
    large_shape_pairs = _join_nearby_points(
        boxes.filter(~is_small), shape_id, points, max(radii)
    )
    large_shape_pairs = large_shape_pairs.drop(*Box._fields)
    candidates = boundary_pairs.union(
        large_shape_pairs.withColumn("radius", radius).withColumn("counted", lit(0))
    )
    corrections = _shares_left(shapes, shape_id, candidates, value_cols)
    weighted_values = (f"share * {name}" for name in value_cols)
    return (
        base_totals.union(
            corrections.selectExpr("spot", "latitude", "radius", *weighted_values)
        )
        .groupBy(*POINT, "radius")
        .agg(*(expr(f"greatest(sum({name}), 0) AS {name}") for name in value_cols))
    )


def _farthest_corner_distance() -> str:
    """Return SQL for the maximum point-to-box distance, or infinity if it may not be at a corner."""
    corner_distances = (
        sphere.haversine_distance(*POINT, lon, lat)
        for lon in ("min_lon", "max_lon")
        for lat in ("min_lat", "max_lat")
    )
    is_narrow = "greatest(longitude - min_lon, max_lon - longitude) < 90"
    return f"IF({is_narrow}, greatest({', '.join(corner_distances)}), double('inf'))"


def _shares_left(
    shapes: DataFrame, shape_id: str, candidates: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Return each circle with a nearby shape's ``value_cols`` and a nonzero coverage correction.

    The correction, ``share``, is the covered fraction minus ``counted``. Each shape is evaluated
    against an array of circles in a single row, so its trapezoids are never exploded into rows.
    """
    circle_cols = [*POINT, "spot", "radius", "counted"]
    candidates = materialize(candidates.select(shape_id, *circle_cols))
    batch_counts = candidates.groupBy(shape_id).agg(
        expr(f"ceil(count(*) / {CIRCLES_PER_LOT}) AS lots")
    )
    circle_batches = (
        join_lookup(
            candidates, materialize(batch_counts.filter("lots > 1")), [shape_id]
        )
        .groupBy(
            shape_id, expr("pmod(xxhash64(spot, latitude), coalesce(lots, 1)) AS lot")
        )
        .agg(collect_list(struct(*circle_cols)).alias("circles"))
    )
    joined = circle_batches.join(
        shapes.select(shape_id, "geography", *value_cols).hint("merge"), shape_id
    )
    # Zip before exploding to avoid copying the full arrays into every output row.
    return (
        repartition_for_compute(joined, shape_id, "lot")
        .select(
            *value_cols,
            "circles",
            circle_coverage_fractions("circles", _STEPS).alias("shares"),
        )
        .selectExpr(
            *value_cols, "inline(arrays_zip(circles, shares)) AS (circle, share)"
        )
        .selectExpr(*value_cols, "circle.*", "share - circle.counted AS share")
        .filter("share != 0")
    )


def _meters_to_degrees(meters: float) -> str:
    return f"{math.degrees(meters / EARTH_RADIUS_M)!r}D"


def _share(value: str, low: str, high: str) -> str:
    """Return SQL that min-max scales ``value`` between ``low`` and ``high``, clamped to [0, 1]."""
    return (
        f"least(1D, greatest(0D, try_divide(({value}) - ({low}), ({high}) - ({low}))))"
    )


def _half_width(latitude: str, radius_m: float) -> str:
    """Return SQL for the maximum longitude half-width, in degrees, of a circle at ``latitude``."""
    return f"""IF(abs({latitude}) + {_meters_to_degrees(radius_m)} >= 90, 180D,
        degrees(asin({math.sin(radius_m / EARTH_RADIUS_M)!r}D / cos(radians({latitude})))))"""


def _with_chord(lines: DataFrame, height_fraction: str, radius_m: float) -> DataFrame:
    """Add each scanline's ``west`` and ``east`` bounds and the circle's half-chord, ``half``."""
    scanline_lat = f"(south + (north - south) * ({height_fraction}))"
    haversine_remainder = f"""pow(sin({radius_m} / {2 * EARTH_RADIUS_M}D), 2)
        - pow(sin(radians(latitude - {scanline_lat}) / 2), 2)"""
    half_chord = f"""degrees(2 * asin(sqrt(
        least(1D, greatest(0D, {haversine_remainder}) / (cos(radians(latitude)) * cos(radians({scanline_lat})))))))"""
    return with_columns_computed_once(
        lines,
        west=side_longitude_at("west", height_fraction),
        east=side_longitude_at("east", height_fraction),
        half=half_chord,
    )


def _find_shapes_covered_by_one_point(
    shapes: DataFrame, shape_id: str, point_index: PointIndex
) -> DataFrame:
    """Find shapes whose bounding box is entirely within range of the point nearest its centre.

    In dense areas, a small shape would otherwise join to thousands of points when one covers it.
    """
    corner_distances = (
        sphere.haversine_distance(*POINT, "max_lon", lat)
        for lat in ("min_lat", "max_lat")
    )
    boxes = materialize(
        with_bounding_box(shapes)
        .selectExpr(
            "*",
            "(min_lon + max_lon) / 2 AS longitude",
            "(min_lat + max_lat) / 2 AS latitude",
        )
        .selectExpr(
            shape_id,
            *POINT,
            f"{point_index.reach_m} - greatest({', '.join(corner_distances)}) AS room",
        )
    )
    small_shapes = with_nearest(boxes.filter("room > 0"), point_index)
    return small_shapes.filter("distance_meters <= room").select(shape_id)


def _join_nearby_points(
    boxes: DataFrame, shape_id: str, points: DataFrame, radius_m: float
) -> DataFrame:
    """Join each shape to the points inside its bounding box buffered by ``radius_m``.

    ``spot`` is the point's original longitude, and ``longitude`` is shifted to the shape's side of
    the antimeridian.
    """
    bounds = "min_lon, max_lon, min_lat, max_lat"
    lon_radius = _half_width("greatest(-min_lat, max_lat)", radius_m)
    buffered_boxes = (
        materialize(
            boxes.selectExpr(
                shape_id, f"struct({bounds}) AS box", f"{lon_radius} AS run"
            )
        )
        .selectExpr("*", "explode(array(-360D, 0D, 360D)) AS turn")
        .selectExpr(
            shape_id,
            "box",
            "turn",
            "box.min_lon - run + turn AS min_lon",
            "box.max_lon + run + turn AS max_lon",
            f"box.min_lat - {_meters_to_degrees(radius_m)} AS min_lat",
            f"box.max_lat + {_meters_to_degrees(radius_m)} AS max_lat",
        )
    )
    return join_points_to_boxes(
        points, buffered_boxes, f"40 + octet_length(string({shape_id}))"
    ).selectExpr(
        shape_id,
        "box.*",
        "longitude AS spot",
        "longitude - turn AS longitude",
        "latitude",
    )


def _trapezoids_near(
    shapes: DataFrame, shape_id: str, nearby_points: DataFrame, radius_m: float
) -> DataFrame:
    """Join each point near a shape to the trapezoids that may be in range, by latitude band.

    Each trapezoid has an ID, its fraction of the shape's area (``weight``) and the shape's total
    area (``whole``). Edges that cross within rounding error of a vertex can produce zero-area
    trapezoids, which have no scanlines and are dropped.
    """
    candidate_shapes = shapes.join(
        nearby_points.select(shape_id).distinct(), shape_id, "left_semi"
    )
    trapezoids = materialize(
        decompose_into_trapezoids(candidate_shapes, [shape_id]).withColumn(
            "trapezoid", monotonically_increasing_id()
        )
    )
    lat_radius = _meters_to_degrees(radius_m)
    lon_radius = _half_width("latitude", radius_m)
    banded_trapezoids = (
        with_group_totals(trapezoids, [shape_id], whole=expr(f"sum({AREA_EXPR})"))
        .filter(f"whole > 0 AND {AREA_EXPR} > 0")
        .selectExpr(
            shape_id,
            "trapezoid",
            *CORNER_COLUMNS,
            "whole",
            f"{AREA_EXPR} / whole AS weight",
            f"explode(sequence(floor(south / {lat_radius}) - 1, floor(north / {lat_radius}) + 1)) AS band",
        )
    )
    points = with_columns_computed_once(
        nearby_points, band=f"floor(latitude / {lat_radius})", run=lon_radius
    )
    join_keys = [shape_id, "band"]
    batch_counts = points.groupBy(*join_keys).agg(
        expr(f"ceil(count(*) / {POINTS_PER_BATCH}) AS lots")
    )
    batch_counts = materialize(batch_counts)
    points, banded_trapezoids = (
        join_lookup(df, batch_counts, join_keys, "inner")
        .withColumn("lot", expr(salt_expr))
        .drop("lots")
        for df, salt_expr in [
            (points, "pmod(xxhash64(longitude, latitude), lots)"),
            (banded_trapezoids, "explode(sequence(0, lots - 1))"),
        ]
    )
    join_keys.append("lot")
    return (
        repartition_for_compute(points, *join_keys)
        .join(
            repartition_for_compute(banded_trapezoids, *join_keys).hint("merge"),
            join_keys,
        )
        .filter(f"latitude BETWEEN south - {lat_radius} AND north + {lat_radius}")
        .filter("longitude + run >= least(south_west, north_west)")
        .filter("longitude - run <= greatest(south_east, north_east)")
    )
