"""Point-in-box and point-in-polygon spatial joins, implemented as equi-joins on grid cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, expr, lit

from walkshed.functions.places import is_located
from walkshed.functions.sphere import POINT
from walkshed.operators import frames
from walkshed.operators.frames import (
    join_lookup,
    with_columns_computed_once,
    repartition_for_compute,
)
from walkshed.operators.rings import explode_rings
from walkshed.sources.scratch import materialize

# Finest cell size in degrees. Each grid level is 8x coarser, so ten levels cover the globe.
_MIN_CELL_SIZE = 2.0**-19
# Split long rings into runs of this many edges, so a point joins only the runs at its latitude.
EDGES_PER_RUN = 64


def join_points_to_boxes(
    points: DataFrame, boxes: DataFrame, payload_bytes: str = "0"
) -> DataFrame:
    """Join each point to every bounding box that contains it, including on the boundary.

    Points have ``longitude`` and ``latitude``; boxes have ``min_lon``, ``max_lon``, ``min_lat`` and
    ``max_lat``, and are scanned more than once. Each box is indexed at the grid level where it
    spans at most five cells per side, and each point probes its cell at every level in use.
    ``payload_bytes`` is a SQL expression for the size of a box's string and array columns.
    """
    indexed_boxes = _with_grid_cells(boxes)
    row_bytes = f"{8 * (len(boxes.columns) + 8)}L + {payload_bytes}"
    # Collects one row per grid level in use, so ten at most.
    bytes_by_grid = dict(
        indexed_boxes.groupBy("_cell")
        .agg(expr(f"sum(size(_columns) * size(_rows) * ({row_bytes}))"))
        .collect()
    )

    def join_on_grids(cell_sizes: list[float]) -> DataFrame:
        box_cells = (
            indexed_boxes.filter(col("_cell").isin(cell_sizes))
            .selectExpr("*", "explode(_columns) AS _column")
            .selectExpr(*boxes.columns, "_cell", "_column", "explode(_rows) AS _row")
        )
        point_cells = (
            points.filter(is_located())
            .withColumn("_cell", explode(lit(cell_sizes).cast("array<double>")))
            .withColumn("_column", expr("floor(longitude / _cell)"))
            .withColumn("_row", expr("floor(latitude / _cell)"))
        )
        join_keys = ["_column", "_row", "_cell"]
        return (
            point_cells.join(
                frames.broadcast_if_small(
                    box_cells, sum(map(bytes_by_grid.get, cell_sizes))
                ),
                join_keys,
            )
            .filter(
                "longitude BETWEEN min_lon AND max_lon AND latitude BETWEEN min_lat AND max_lat"
            )
            .drop(*join_keys)
        )

    # Most levels hold only a few unusually sized boxes. Broadcast those to avoid shuffling points.
    small_grids = sorted(bytes_by_grid, key=bytes_by_grid.get)
    large_grids = []
    while sum(map(bytes_by_grid.get, small_grids)) > frames.BROADCAST_BYTES:
        large_grids.append(small_grids.pop())
    return (
        join_on_grids(small_grids).union(join_on_grids(large_grids))
        if small_grids and large_grids
        else join_on_grids(small_grids + large_grids)
    )


def find_overlapping_boxes(boxes: DataFrame, box_id: str) -> DataFrame:
    """Return the id pairs ``a`` < ``b`` of all boxes whose interiors overlap.

    Each box is indexed at the grid level that fits its size, and also probes the coarser levels in
    use. To avoid duplicates, a pair is emitted only by the cell that contains the south-west corner
    of its intersection. ``boxes`` is scanned three times.
    """
    indexed_boxes = _with_grid_cells(boxes)
    cell_sizes = indexed_boxes.agg(collect_set("_cell")).first()[0]

    def explode_cells(alias: str, grid_filter: str) -> DataFrame:
        box_sql = f"struct({box_id} AS id, _cell AS home, min_lon, max_lon, min_lat, max_lat) AS {alias}"
        exploded = indexed_boxes.withColumn(
            "grid", explode(lit(cell_sizes).cast("array<double>"))
        )
        for axis in ("lon", "lat"):
            cells_sql = f"sequence(floor(min_{axis} / grid), floor(max_{axis} / grid))"
            exploded = exploded.filter(grid_filter).withColumn(
                axis, expr(f"explode({cells_sql})")
            )
        return exploded.selectExpr("grid", "lon", "lat", box_sql)

    index_cells = explode_cells("b", "grid = _cell").hint("merge")
    pairs = explode_cells("a", "grid >= _cell").join(
        index_cells, ["grid", "lon", "lat"]
    )
    for axis in ("lon", "lat"):
        overlap_start = f"greatest(a.min_{axis}, b.min_{axis})"
        pairs = pairs.filter(f"{overlap_start} < least(a.max_{axis}, b.max_{axis})")
        pairs = pairs.filter(f"floor({overlap_start} / grid) = {axis}")
    unique_pairs = pairs.filter("a.home < b.home OR a.id < b.id")
    return unique_pairs.selectExpr(
        "least(a.id, b.id) AS a", "greatest(a.id, b.id) AS b"
    )


def _with_grid_cells(boxes: DataFrame) -> DataFrame:
    """Drop empty boxes and add each box's grid ``_cell`` size and the cells it covers."""
    clipped_bounds = {
        "_west": "greatest(min_lon, -180D)",
        "_east": "least(max_lon, 180D)",
        "_south": "greatest(min_lat, -90D)",
        "_north": "least(max_lat, 90D)",
    }
    extent_ratio = f"greatest(_east - _west, _north - _south) / {4 * _MIN_CELL_SIZE!r}D"
    cell_size = f"{_MIN_CELL_SIZE!r}D * shiftleft(1L, 3 * int(ceil(log(8, greatest({extent_ratio}, 1)))))"
    clipped = with_columns_computed_once(boxes, **clipped_bounds).filter(
        "_west <= _east AND _south <= _north"
    )
    return with_columns_computed_once(clipped, _cell=cell_size).selectExpr(
        *boxes.columns,
        "_cell",
        "sequence(floor(_west / _cell), floor(_east / _cell)) AS _columns",
        "sequence(floor(_south / _cell), floor(_north / _cell)) AS _rows",
    )


def with_containing_shape(
    points: DataFrame, shapes: DataFrame, shape_id: str
) -> DataFrame:
    """Add the number of shapes that contain each point, as ``matches``, and their minimum id.

    ``points`` is scanned twice.
    """
    matches_by_point = (
        find_containing_shapes(points, shapes, shape_id)
        .groupBy(*POINT)
        .agg(F.min(shape_id).alias(shape_id), count("*").alias("matches"))
    )
    return join_lookup(points, matches_by_point, POINT).fillna(0, "matches")


def find_containing_shapes(
    points: DataFrame, shapes: DataFrame, shape_id: str
) -> DataFrame:
    """Return one row per distinct point and shape that contains it.

    Uses ray casting: a point is inside a ring if an eastward ray crosses an odd number of edges. A
    polygon part contains the point if it is inside the outer ring and outside all holes.
    """
    distinct_points = repartition_for_compute(points.select(*POINT).distinct(), *POINT)
    run_bytes = f"octet_length(string({shape_id})) + 16 * size(xs)"
    crosses_ray = """(ys[i] > latitude) != (ys[i + 1] > latitude) AND
        longitude < xs[i] + try_divide(latitude - ys[i], ys[i + 1] - ys[i]) * (xs[i + 1] - xs[i])"""
    return (
        join_points_to_boxes(
            distinct_points, materialize(_build_edge_runs(shapes, shape_id)), run_bytes
        )
        .withColumn("i", expr("explode(sequence(0, size(xs) - 2))"))
        .filter(crosses_ray)
        .select(*POINT, shape_id, "part_no", "ring_no")
        .repartition(*POINT)
        .groupBy(*POINT, shape_id, "part_no", "ring_no")
        .count()
        .filter("count & 1 = 1")
        .groupBy(*POINT, shape_id, "part_no")
        .agg(F.max("ring_no").alias("last_ring"))
        .filter("last_ring = 0")
        .select(*POINT, shape_id)
        .distinct()
    )


def _build_edge_runs(shapes: DataFrame, shape_id: str) -> DataFrame:
    """Split rings into runs of consecutive edges.

    Each run's box is the part of its ring's bounding box from which an eastward ray can hit it.
    """
    return (
        explode_rings(shapes, shape_id)
        .selectExpr("*", "array_min(xs) AS min_lon")
        .selectExpr(
            "*", f"explode(sequence(1, size(xs) - 1, {EDGES_PER_RUN})) AS start"
        )
        .withColumns(
            {c: expr(f"slice({c}, start, {EDGES_PER_RUN + 1})") for c in ("xs", "ys")}
        )
        .selectExpr(
            "* EXCEPT (start)",
            "array_max(xs) AS max_lon",
            "array_min(ys) AS min_lat",
            "array_max(ys) AS max_lat",
        )
    )
