"""Detect ring self-intersections using exact arithmetic on integer microdegrees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from walkshed.operators.frames import with_columns_computed_once
from walkshed.operators.rings import edges
from walkshed.sources.scratch import materialize

# Rings with up to this many vertices have all their edge pairs compared, which avoids a shuffle.
SHORT_RING = 128


def find_self_intersections(shapes: DataFrame, shape_id: str) -> DataFrame:
    """Return the ``ring_no`` in ``geography`` and ``crossings`` count per self-intersecting ring."""
    rings = materialize(
        shapes.selectExpr(
            shape_id, "posexplode(flatten(geography.coordinates)) AS (ring_no, ring)"
        ).selectExpr(
            shape_id,
            "ring_no",
            "transform(ring, p -> bigint(rint(p[0] * 1e6))) AS xs",
            "transform(ring, p -> bigint(rint(p[1] * 1e6))) AS ys",
        )
    )
    key = [shape_id, "ring_no"]
    short_ring_crossings, long_ring_crossings = (
        pairs.filter(
            f"{_straddles_line('a', 'b')} AND {_straddles_line('b', 'a')}"
        ).select(*key)
        for pairs in (
            _all_edge_pairs(rings.filter(f"size(xs) <= {SHORT_RING}")),
            _edge_pairs_by_grid_cell(rings.filter(f"size(xs) > {SHORT_RING}"), key),
        )
    )
    return (
        short_ring_crossings.union(long_ring_crossings)
        .groupBy(*key)
        .agg(count("*").alias("crossings"))
    )


def _straddles_line(line: str, edge: str) -> str:
    """Return SQL testing if the endpoints of ``edge`` are strictly on opposite sides of ``line``."""
    orientations = (
        f"""sign(({line}_x2 - {line}_x1) * ({edge}_y{endpoint} - {line}_y1)
               - ({line}_y2 - {line}_y1) * ({edge}_x{endpoint} - {line}_x1))"""
        for endpoint in (1, 2)
    )
    return " * ".join(orientations) + " < 0"


def _endpoint_exprs(edge_col: str) -> list[str]:
    """Return SQL expressions for the endpoint coordinates of the edge indexed by ``edge_col``."""
    return [
        f"{axis}s[{edge_col} + {endpoint - 1}] AS {edge_col}_{axis}{endpoint}"
        for endpoint in (1, 2)
        for axis in "xy"
    ]


def _all_edge_pairs(rings: DataFrame) -> DataFrame:
    return (
        rings.selectExpr("*", "explode(sequence(2, size(xs) - 2)) AS a")
        .selectExpr("*", *_endpoint_exprs("a"))
        .selectExpr("*", "explode(sequence(0, a - 2)) AS b")
        .selectExpr("*", *_endpoint_exprs("b"))
    )


def _edge_pairs_by_grid_cell(rings: DataFrame, key: list[str]) -> DataFrame:
    """Return the unique pairs of edges that share a cell in a hierarchical grid.

    An edge's base level is the finest grid whose cells are larger than the edge. It is also
    replicated to the coarser levels its ring uses, so both short and long edges get a suitable
    cell size. A level is identified by the number of bits shifted off each coordinate.
    """

    def grid_level(dx: str, dy: str) -> str:
        return f"2 * int(ceil(log(4, greatest(abs({dx}), abs({dy})) + 1)))"

    level = grid_level("xs[i + 1] - xs[i]", "ys[i + 1] - ys[i]")
    used_levels = f"array_distinct(transform(sequence(0, size(xs) - 2), i -> {level}))"
    edges_with_level = with_columns_computed_once(
        edges(with_columns_computed_once(rings, used=used_levels)),
        home=grid_level("x2 - x1", "y2 - y1"),
    )

    def explode_to_cells(prefix: str, level_filter: str) -> DataFrame:
        aliases = {coord: f"{prefix}_{coord}" for coord in ("x1", "y1", "x2", "y2")}
        edge_cells = (
            edges_with_level.selectExpr("* EXCEPT (used)", "explode(used) AS grid")
            .filter(level_filter)
            .withColumnsRenamed(
                {"edge_no": prefix, "home": f"{prefix}_grid", **aliases}
            )
        )
        for axis in "xy":
            first, last = (
                f"shiftright({prefix}_{axis}{endpoint}, grid)" for endpoint in (1, 2)
            )
            edge_cells = edge_cells.selectExpr(
                "*", f"explode(sequence({first}, {last})) AS cell_{axis}"
            )
        return edge_cells

    replicated_edges = explode_to_cells("a", "grid >= home")
    base_edges = explode_to_cells("b", "grid = home")
    is_first_shared_cell = " AND ".join(
        f"""cell_{axis} = shiftright(
            greatest(least(a_{axis}1, a_{axis}2), least(b_{axis}1, b_{axis}2)), grid)"""
        for axis in "xy"
    )
    return replicated_edges.join(
        base_edges.hint("merge"), [*key, "grid", "cell_x", "cell_y"]
    ).filter(f"(a_grid < b_grid OR a < b) AND {is_first_shared_cell}")
