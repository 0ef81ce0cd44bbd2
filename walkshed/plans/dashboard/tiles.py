"""Clip the filtered areas to web map tiles, so that a map loads only the current viewport."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from walkshed.config import AREA_ID, DEFAULT_FILTERS, Filters
from walkshed.functions import geojson
from walkshed.functions.scoring import WALKABLE_GYMS_COLUMN
from walkshed.operators.concurrency import run_concurrently
from walkshed.operators.frames import (
    with_columns_computed_once,
    repartition_for_compute,
    result,
    union_all,
)
from walkshed.operators.rings import with_bounding_box
from walkshed.operators.subdivide import subdivide_shapes
from walkshed.operators.trapezoids import intersection_area
from walkshed.plans.dashboard.selection import shown_areas
from walkshed.plans.models.mart import MILES
from walkshed.plans.models.staging import Models
from walkshed.sources.scratch import materialize, resolve_output_folder
from walkshed.sources.table import Table

TILE_KEY = ("zoom", "tile_x", "tile_y")
MIN_AREA_FRACTION = 1e-6
# Full shapes are clipped at this zoom or coarser. Pieces are then re-clipped every two zoom levels.
_FIRST_CUT, _ZOOM_STEP = 8, 2
_EXCEEDS_TILE_BOUNDS = (
    "min_lon < west OR max_lon > east OR min_lat < south OR max_lat > north"
)


def map_tile_export(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    zooms: Sequence[int] = (8, 10, 12),
    filters: Filters = DEFAULT_FILTERS,
    mart_table: str | None = None,
) -> DataFrame:
    """Write ``map_tiles``: each filtered area clipped to every Web Mercator tile it intersects.

    Each row has the clipped GeoJSON, its fraction of the total surface area and the map metrics.
    The table is partitioned by zoom level and sorted by tile; use ``read_tile`` to read one tile.
    """
    models = Models(spark, source_dir, mart_table=mart_table)
    metrics = ["opportunity_score", "opportunity_tier", WALKABLE_GYMS_COLUMN, MILES]
    filtered, (shapes, sizes) = run_concurrently(
        spark,
        lambda: materialize(
            shown_areas(models, filters, distances=True).select(AREA_ID, *metrics)
        ),
        lambda: _measure_shapes(models.shapes.select(AREA_ID, "geography")),
    )
    pieces = _clip_to_tiles(
        shapes.join(filtered.join(sizes, AREA_ID).hint("merge"), AREA_ID),
        zooms,
        metrics,
    )
    sorted_pieces = pieces.repartitionByRange(*TILE_KEY, AREA_ID).sortWithinPartitions(
        *TILE_KEY
    )
    table = Table(spark, resolve_output_folder(spark, output_dir), "map_tiles")
    stored = table.replace(sorted_pieces, partition_by=["zoom"]).read()
    return result(stored, *TILE_KEY, AREA_ID, "surface_share", *metrics[:2], "geometry")


def read_tile(table: Table, zoom: int, x: int, y: int) -> DataFrame:
    """Read one tile's pieces, pruning other zoom partitions and skipping most other tiles."""
    return table.read().filter(
        (col("zoom") == zoom) & (col("tile_x") == x) & (col("tile_y") == y)
    )


def _measure_shapes(shapes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the materialized shapes and, where positive, each one's surface area as ``whole``."""
    shapes = materialize(shapes)
    sizes = subdivide_shapes(shapes, AREA_ID).select(
        AREA_ID, intersection_area().alias("size")
    )
    return shapes, sizes.groupBy(AREA_ID).agg(F.sum("size").alias("whole")).filter(
        "whole > 0"
    )


def _clip_to_tiles(
    shapes: DataFrame, zooms: Sequence[int], kept: Sequence[str]
) -> DataFrame:
    """Clip each zoom level from a coarser one, to avoid copying full shapes to all their tiles.

    Most shapes fit in one tile at the highest zoom, and thus at every zoom, so they are
    materialized only once. The ``kept`` columns and the total surface area ``whole`` are passed
    through to avoid a later join.
    """
    max_zoom = int(max(zooms))
    corner_exprs = {"tile_x": _mercator_x("min_lon"), "tile_y": _mercator_y("max_lat")}
    indexed = with_columns_computed_once(
        with_bounding_box(shapes),
        zoom=f"{max_zoom}L",
        **{
            name: _tile_index(coord, max_zoom, "0L", f"{2**max_zoom - 1}L")
            for name, coord in corner_exprs.items()
        },
    )
    passthrough_cols = [AREA_ID, *kept, "whole"]
    indexed = materialize(
        _with_tile_bounds(indexed).selectExpr(
            *passthrough_cols,
            *corner_exprs,
            _multipolygon_expr("geography.coordinates"),
            f"{_EXCEEDS_TILE_BOUNDS} AS juts_out",
        )
    )
    geometry = geojson.to_geojson().alias("geometry")
    levels = [
        indexed.filter("NOT juts_out")
        .select(
            *passthrough_cols, *corner_exprs, geometry, lit(1.0).alias("surface_share")
        )
        .withColumn("zoom", explode(lit(sorted({*zooms})).cast("array<bigint>")))
        .withColumns(
            {c: expr(f"shiftright({c}, int({max_zoom} - zoom))") for c in corner_exprs}
        )
    ]
    clipped = indexed.filter("juts_out").selectExpr(
        *passthrough_cols,
        "geography",
        "false AS is_cut",
        *(f"0L AS {c}" for c in TILE_KEY),
    )
    surface_share = expr("IF(is_cut, size / whole, 1D) AS surface_share")
    for zoom in sorted({*zooms, *range(_FIRST_CUT, max_zoom, _ZOOM_STEP)}):
        clipped = _in_tiles(
            repartition_for_compute(clipped.drop("size"), *TILE_KEY, AREA_ID), zoom
        )
        clipped = materialize(
            clipped.withColumn("size", intersection_area())
            if zoom in zooms
            else clipped
        )
        if zoom in zooms:
            levels.append(clipped.select("*", geometry, surface_share))
    columns = [*TILE_KEY, AREA_ID, "surface_share", "geometry", *kept]
    pieces = union_all(level.select(*columns) for level in levels)
    return pieces.filter(col("surface_share") > MIN_AREA_FRACTION)


def _in_tiles(pieces: DataFrame, zoom: int) -> DataFrame:
    """Clip each piece to the child tiles it intersects at the higher ``zoom``."""
    child_tiles = with_columns_computed_once(
        with_bounding_box(pieces), tiles=_covering_tiles_expr(zoom)
    ).selectExpr(
        f"* EXCEPT (tiles, {', '.join(TILE_KEY)})",
        f"{int(zoom)}L AS zoom",
        "inline(tiles)",
    )
    clipped_parts = geojson.clip_to_box(
        "geography.coordinates", "west", "east", "south", "north"
    )
    overrides = {
        "is_cut": f"is_cut OR {_EXCEEDS_TILE_BOUNDS} AS is_cut",
        "geography": _multipolygon_expr("parts"),
    }
    return (
        with_columns_computed_once(
            _with_tile_bounds(child_tiles),
            parts=f"IF({_EXCEEDS_TILE_BOUNDS}, {clipped_parts}, geography.coordinates)",
        )
        .filter("size(parts) > 0")
        .selectExpr(*(overrides.get(name, name) for name in pieces.columns))
    )


def _with_tile_bounds(tiles: DataFrame) -> DataFrame:
    return with_columns_computed_once(
        tiles,
        west=_tile_x_to_longitude("tile_x"),
        east=_tile_x_to_longitude("tile_x + 1"),
        south=_tile_y_to_latitude("tile_y + 1"),
        north=_tile_y_to_latitude("tile_y"),
    )


def _multipolygon_expr(parts: str) -> str:
    return f"named_struct('type', 'MultiPolygon', 'coordinates', {parts}) AS geography"


def _covering_tiles_expr(zoom: int) -> str:
    """Return SQL for a piece's child tiles at ``zoom`` that intersect any part's bounding box."""
    scale = f"shiftleft(1L, int({int(zoom)} - zoom))"

    def bound_expr(agg: str, axis: int) -> str:
        return f"array_{agg}(transform(part[0], p -> p[{axis}]))"

    def tile_range_expr(parent_col: str, *coords: str) -> str:
        min_index = f"{parent_col} * {scale}"
        max_index = f"({parent_col} + 1) * {scale} - 1"
        return f"sequence({', '.join(_tile_index(coord, zoom, min_index, max_index) for coord in coords)})"

    x_range = tile_range_expr(
        "tile_x", *(_mercator_x(bound_expr(agg, 0)) for agg in ("min", "max"))
    )
    y_bounds = (_mercator_y(bound_expr(agg, 1)) for agg in ("max", "min"))
    tiles_at_x = f"transform({tile_range_expr('tile_y', *y_bounds)}, y -> struct(x AS tile_x, y AS tile_y))"
    tiles = f"transform(geography.coordinates, part -> flatten(transform({x_range}, x -> {tiles_at_x})))"
    return f"IF(size(geography.coordinates) = 1, {tiles}[0], array_distinct(flatten({tiles})))"


def _mercator_x(longitude: str) -> str:
    return f"({longitude} + 180) / 360"


def _mercator_y(latitude: str) -> str:
    return f"(1 - asinh(tan(radians({latitude}))) / pi()) / 2"


def _tile_index(share: str, zoom: int, min_index: str, max_index: str) -> str:
    """Return SQL for the clamped tile index of the normalised Mercator coordinate ``share``."""
    return f"bigint(least(greatest({share} * {2**zoom}, {min_index}), {max_index}))"


def _tile_x_to_longitude(column: str) -> str:
    return f"({column}) / pow(2, zoom) * 360 - 180"


def _tile_y_to_latitude(row: str) -> str:
    return f"degrees(atan(sinh(pi() * (1 - 2 * ({row}) / pow(2, zoom)))))"
