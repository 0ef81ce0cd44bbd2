"""Explode geometries into rows. Row expressions support codegen, whereas array lambdas do not."""

from __future__ import annotations

from pyspark.sql import DataFrame


def explode_rings(shapes: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode each ``geography`` into one row per ring, with longitudes ``xs`` and latitudes ``ys``.

    ``part_no`` and ``ring_no`` are zero-based, so ring 0 is the part's exterior ring.
    """
    return (
        shapes.selectExpr(
            *keep_columns, "posexplode(geography.coordinates) AS (part_no, part)"
        )
        .selectExpr(*keep_columns, "part_no", "posexplode(part) AS (ring_no, ring)")
        .selectExpr(
            "* EXCEPT (ring)",
            "transform(ring, p -> p[0]) AS xs",
            "transform(ring, p -> p[1]) AS ys",
        )
    )


def edges(lines: DataFrame) -> DataFrame:
    """Explode ``xs`` and ``ys`` into one row per edge: ``edge_no``, ``x1, y1`` and ``x2, y2``.

    The arrays are dropped, since copying them to every edge would take quadratic memory.
    """
    endpoints = (
        f"slice({column}, {start}, size(xs) - 1)"
        for start in (1, 2)
        for column in ("xs", "ys")
    )
    zipped = f"arrays_zip(sequence(0, size(xs) - 2), {', '.join(endpoints)})"
    return lines.selectExpr(
        "* EXCEPT (xs, ys)", f"inline({zipped}) AS (edge_no, x1, y1, x2, y2)"
    )


def with_bounding_box(shapes: DataFrame) -> DataFrame:
    """Add ``min_lon``, ``max_lon``, ``min_lat`` and ``max_lat`` of each ``geography``."""
    positions = "flatten(flatten(geography.coordinates))"
    bounds = (
        f"array_{agg}(transform({positions}, p -> p[{i}])) AS {agg}_{axis}"
        for i, axis in enumerate(("lon", "lat"))
        for agg in ("min", "max")
    )
    return shapes.selectExpr("*", *bounds)
