"""Dissolve shapes with shared vertices into a single geometry.

With every ring oriented so its interior is on the left, a shared border is traversed once in each
direction and cancels out when the edges are summed. Incoming and outgoing edges are then paired at
each vertex. The connected components of these pairs form the new rings, each of which is ordered
separately. Finally, a spatial join assigns each hole to its outer ring.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    count,
    explode,
    expr,
    min_by,
    monotonically_increasing_id,
)

from walkshed.functions import geojson
from walkshed.functions.sphere import POINT
from walkshed.operators.components import connected_components
from walkshed.operators.containment import find_containing_shapes
from walkshed.operators.frames import register_module_by_value
from walkshed.operators.rings import edges, explode_rings
from walkshed.sources.scratch import materialize

register_module_by_value(__name__)


def dissolve(shapes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge each group's ``geography`` into a GeoJSON ``geometry``.

    The result also has ``parts`` and ``vertices`` counts. Only the final GeoJSON text of a group is
    ever gathered in one task. Shapes that overlap instead of sharing a border stay separate parts.
    """
    rings = materialize(_build_rings(materialize(_find_boundary_edges(shapes, by)), by))
    polygon_rings = rings.join(
        _match_holes_to_outer_rings(rings, by), "ring_id", "left"
    ).selectExpr(
        *by,
        "coalesce(outer_id, ring_id) AS part_id",
        "outer_id IS NOT NULL AS is_hole",
        "size(ring) AS vertices",
        "to_json(IF(size < 0 AND outer_id IS NULL, reverse(ring), ring)) AS text",
    )

    def collect_json_array(sort_cols: str) -> str:
        return f"concat('[', concat_ws(',', sort_array(collect_list(struct({sort_cols}))).text), ']')"

    vertex_count = F.sum("vertices").alias("vertices")
    geojson_prefix = '{"type":"MultiPolygon","coordinates":'
    return (
        polygon_rings.groupBy(*by, "part_id")
        .agg(vertex_count, expr(f"{collect_json_array('is_hole, text')} AS text"))
        .groupBy(*by)
        .agg(
            count("*").alias("parts"),
            vertex_count,
            expr(
                f"concat('{geojson_prefix}', {collect_json_array('text')}, '}}') AS geometry"
            ),
        )
    )


def _find_boundary_edges(shapes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the directed edges not cancelled by a neighbour, each with a unique ``edge`` ID."""
    signed_area = """aggregate(
        transform(slice(xs, 2, size(xs) - 1),
                  (x, i) -> (xs[i] - x) * (ys[i] + ys[i + 1] - 2 * ys[0])),
        0D, (total, term) -> total + term)"""
    orientation = expr(f"IF(({signed_area} > 0) = (ring_no = 0), 1, -1)")
    # Give both directions of an edge the same key: western endpoint first, southern on a tie.
    is_forward = "x1 < x2 OR (x1 = x2 AND y1 < y2)"
    opposite_coords = {"x1": "x2", "y1": "y2", "x2": "x1", "y2": "y1"}
    return (
        edges(explode_rings(shapes, *by).withColumn("turn", orientation))
        .filter("x1 != x2 OR y1 != y2")
        .groupBy(
            *by,
            *(
                expr(f"IF({is_forward}, {a}, {b}) AS key_{a}")
                for a, b in opposite_coords.items()
            ),
        )
        .agg(expr(f"sum(IF({is_forward}, turn, -turn)) AS walks"))
        .filter("walks != 0")
        .selectExpr("*", "explode(sequence(1, abs(walks)))")
        .selectExpr(
            *by,
            *(
                f"IF(walks > 0, key_{a}, key_{b}) AS {a}"
                for a, b in opposite_coords.items()
            ),
            # A shared ID prefix co-locates a group's edges when computing connected components.
            f"concat(hex(hash({', '.join(by)})), ':', hex(monotonically_increasing_id())) AS edge",
        )
    )


def _find_successor_edges(boundary_edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Pair each edge ``a`` with its successor ``b``.

    Taking the sharpest left turn separates polygons that touch only at a vertex.
    """
    endpoints = boundary_edges.selectExpr(
        *by,
        "edge",
        """stack(2, true, x2, y2, atan2(y1 - y2, x1 - x2),
                    false, x1, y1, atan2(y2 - y1, x2 - x1)) AS (arrives, x, y, angle)""",
    )
    clockwise_template = (
        "sort_array(collect_list(struct(angle, edge)) FILTER (WHERE {}), false)"
    )
    incoming, outgoing = (
        expr(clockwise_template.format(condition))
        for condition in ("arrives", "NOT arrives")
    )
    return (
        endpoints.groupBy(*by, "x", "y")
        .agg(incoming.alias("ins"), outgoing.alias("outs"))
        .withColumn("shift", expr("int(outs[0].angle > ins[0].angle)"))
        .selectExpr("*", "posexplode(ins.edge) AS (i, a)")
        .selectExpr("a", "outs[(i + shift) % size(outs)].edge AS b")
    )


def _build_rings(boundary_edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Assemble edges into closed ``ring``s, each with a ``ring_id`` and signed ``size``."""
    successors = materialize(_find_successor_edges(boundary_edges, by))
    walk_edges = boundary_edges.join(successors.toDF("edge", "next"), "edge").join(
        connected_components(successors).toDF("edge", "walk"), "edge"
    )

    @arrow_udf("array<array<array<double>>>")
    def walks_to_rings_udf(walks: pa.Array) -> pa.Array:
        return _walks_to_rings(walks)

    return (
        walk_edges.groupBy(*by, "walk")
        .agg(expr("sort_array(collect_list(struct(x1, y1, edge, next))) AS steps"))
        .select(*by, explode(walks_to_rings_udf("steps")).alias("ring"))
        .selectExpr("*", f"{geojson.ring_moments('ring')}.size AS size")
        .withColumn("ring_id", monotonically_increasing_id())
        .filter("size != 0")
    )


def _walks_to_rings(walks: pa.Array) -> pa.Array:
    """Return each walk's rings as nested Arrow arrays. Python lists would use 8x the memory."""
    rings_per_walk = [
        _split_into_simple_rings(*walk.values.flatten()) for walk in walks
    ]
    rings = [ring for walk_rings in rings_per_walk for ring in walk_rings]
    coords = np.concatenate([np.zeros(0, complex), *rings]).view(float)
    nested = pa.ListArray.from_arrays(
        np.arange(0, len(coords) + 1, 2, np.int32), coords
    )
    for level in rings, rings_per_walk:
        nested = pa.ListArray.from_arrays(np.cumsum([0, *map(len, level)]), nested)
    return nested


def _split_into_simple_rings(
    xs: pa.Array, ys: pa.Array, edge_ids: pa.Array, next_edge_ids: pa.Array
) -> list:
    """Order a closed walk and split it at repeated vertices into rings of ``x + iy`` points."""
    edge_indices = (
        pa.concat_arrays([edge_ids, next_edge_ids])
        .dictionary_encode()
        .indices.to_numpy()
    )
    order = np.zeros(1, int)
    jump_pointers = edge_indices[len(edge_ids) :]
    while len(order) < len(edge_ids):
        order = np.append(order, jump_pointers[order])
        jump_pointers = jump_pointers[jump_pointers]
    points = (xs.to_numpy() + 1j * ys.to_numpy())[order[: len(edge_ids)]]

    _, vertex_ids, visit_counts = np.unique(
        points, return_inverse=True, return_counts=True
    )
    on_path = np.ones(len(points), bool)
    last_seen = {}
    rings = []
    for i in np.flatnonzero(visit_counts[vertex_ids] > 1):
        if on_path[start := last_seen.get(vertex_ids[i], i)] and start < i:
            rings.append(points[start:i][on_path[start:i]])
            on_path[start:i] = False
        last_seen[vertex_ids[i]] = i
    rotated_rings = (
        np.roll(ring, -ring.argmin()) for ring in [*rings, points[on_path]]
    )
    return [np.append(ring, ring[0]) for ring in rotated_rings]


def _match_holes_to_outer_rings(rings: DataFrame, by: Sequence[str]) -> DataFrame:
    """Match each clockwise ring to the smallest enclosing counterclockwise ring in its group."""
    hole_points = rings.filter("size < 0").selectExpr(
        *by,
        "ring_id",
        *(f"(ring[0][{i}] + ring[1][{i}]) / 2 AS {c}" for i, c in enumerate(POINT)),
    )
    outer_rings = rings.filter("size > 0").selectExpr(
        *by,
        "ring_id AS outer_id",
        "size",
        "struct(array(array(ring)) AS coordinates) AS geography",
    )
    return (
        hole_points.join(
            find_containing_shapes(hole_points, outer_rings, "outer_id"), list(POINT)
        )
        .join(outer_rings.drop("geography"), [*by, "outer_id"])
        .groupBy("ring_id")
        .agg(min_by("outer_id", "size").alias("outer_id"))
    )
