"""Subdivide shapes with many vertices into smaller pieces that tasks can process independently.

The pieces cover their shape exactly and do not overlap, so areas and fractions are additive. A
query near one end of a long coastline only has to process the local piece, not the whole shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, expr, lit

from walkshed.functions import geojson
from walkshed.operators.frames import (
    with_columns_computed_once,
    repartition_for_compute,
    union_all,
    with_group_totals,
)
from walkshed.operators.rings import with_bounding_box
from walkshed.operators.trapezoids import intersection_area
from walkshed.sources.scratch import materialize

PIECE = "piece"
PIECE_VERTICES = 512
# No split can separate coincident edges, so the split depth is capped. Pieces that are still too
# large at that depth are processed as they are.
_MAX_SPLIT_DEPTH = 3
_GRID_SIZE = 4


def subdivide_shapes(shapes: DataFrame, id_col: str) -> DataFrame:
    """Split materialized shapes into one row per ``piece``, each with its own ``geography``.

    ``portion`` is the piece's fraction of its shape's area. Most shapes are not split.
    """
    is_large = geojson.vertex_count() > PIECE_VERTICES
    shapes = shapes.withColumn(PIECE, concat(lit(":"), col(id_col)))
    unsplit = shapes.filter(~is_large).withColumn("portion", lit(1.0))
    oversized = shapes.filter(is_large)
    pieces_by_depth = []
    while len(pieces_by_depth) < _MAX_SPLIT_DEPTH and not oversized.isEmpty():
        clipped = materialize(_clip_to_grid(oversized))
        oversized = clipped.filter(is_large)
        pieces_by_depth = [*pieces_by_depth, clipped.filter(~is_large)]
    if not pieces_by_depth:
        return unsplit

    pieces = union_all([*pieces_by_depth, oversized])
    piece_areas = materialize(
        pieces.select(id_col, PIECE, intersection_area().alias("size")).filter(
            "size > 0"
        )
    )
    areas_with_totals = with_group_totals(piece_areas, [id_col], total=F.sum("size"))
    pieces = pieces.join(
        areas_with_totals.selectExpr(PIECE, "size / total AS portion"), PIECE
    )
    return unsplit.unionByName(materialize(pieces))


def _clip_to_grid(pieces: DataFrame) -> DataFrame:
    """Clip each piece to every cell of a grid over its bounding box."""

    def grid_line_expr(axis: str, index: str) -> str:
        return f"(min_{axis} * ({_GRID_SIZE} - ({index})) + max_{axis} * ({index})) / {_GRID_SIZE}"

    cells = with_bounding_box(pieces).withColumn(
        "cell", expr(f"explode(sequence(0, {_GRID_SIZE**2 - 1}))")
    )
    column = f"cell % {_GRID_SIZE}"
    row = f"cell DIV {_GRID_SIZE}"
    cells_with_bounds = with_columns_computed_once(
        repartition_for_compute(cells, PIECE, "cell"),
        west=grid_line_expr("lon", column),
        east=grid_line_expr("lon", f"{column} + 1"),
        south=grid_line_expr("lat", row),
        north=grid_line_expr("lat", f"{row} + 1"),
    )
    parts = geojson.clip_to_box(
        "geography.coordinates", "west", "east", "south", "north"
    )
    updated_columns = {
        PIECE: concat_ws(".", "cell", PIECE),
        "geography": expr("named_struct('type', 'MultiPolygon', 'coordinates', parts)"),
    }
    clipped = with_columns_computed_once(cells_with_bounds, parts=parts).filter(
        "size(parts) > 0"
    )
    return clipped.withColumns(updated_columns).select(*pieces.columns)
