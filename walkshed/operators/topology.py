"""Represent shapes as shared arcs, so that each boundary is stored and modified only once.

An edge is undirected and connects two distinct vertices of a ring. A vertex is a junction if a ring
reverses direction there, or if two of its occurrences have different neighbours. At any other
vertex, all rings follow the same path. Splitting each ring at its junctions therefore yields
complete arcs, with no need to traverse edge chains across rows.

Each arc is oriented so that its vertex list is lexicographically smallest, and a ring without
junctions starts at its smallest vertex. Arcs never share an edge, so the first edge identifies one.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    collect_list,
    collect_set,
    expr,
    row_number,
    sort_array,
    struct,
)

from walkshed.operators.frames import join_lookup, with_columns_computed_once
from walkshed.sources.scratch import materialize

_RING_KEY = ("part_no", "ring_no")


class Topology(NamedTuple):
    """Shared ``arcs`` and the ``shapes`` that reference them.

    An arc has an ``arc_id``, the sorted ids of its ``owners``, its ``arc_no`` among arcs with the
    same owners, and its ``positions``. A shape has its id, its ``type`` and its ``parts``: lists of
    rings, where each ring is an ordered list of (``arc_id``, ``is_reversed``) structs.
    """

    arcs: DataFrame
    shapes: DataFrame


def build_topology(shapes: DataFrame, id_col: str) -> Topology:
    """Build a topology from rows that each have a unique id and a valid ``geography``."""
    rings = materialize(_build_ring_cycles(shapes, id_col))
    ring_arcs = materialize(
        _split_rings_into_arcs(rings, _find_junctions(rings, id_col), id_col)
    )
    by_first_edge = Window.partitionBy("owners").orderBy(F.slice("positions", 1, 2))
    arcs = (
        ring_arcs.groupBy("arc_id")
        .agg(
            sort_array(collect_set(id_col)).alias("owners"),
            any_value("positions").alias("positions"),
        )
        .withColumn("arc_no", row_number().over(by_first_edge).cast("long"))
    )
    arc_refs = ring_arcs.withColumn("entry", struct("arc_id", "is_reversed"))
    return Topology(arcs, _nest_into_parts(arc_refs, id_col, "entries"))


def assemble_shapes(
    shapes: DataFrame, arcs: DataFrame, id_col: str, line_col: str
) -> DataFrame:
    """Return each shape's id and its ``geography``, rebuilt from the arcs' ``line_col`` column.

    A ring collapsed by simplification repeats its last position, because GeoJSON requires four.
    """
    arc_refs = (
        shapes.selectExpr(id_col, "type", "posexplode(parts) AS (part_no, part)")
        .selectExpr("* EXCEPT (part)", "posexplode(part) AS (ring_no, ring)")
        .selectExpr("* EXCEPT (ring)", "posexplode(ring) AS (step, use)")
        .select("*", "use.*")
    )
    oriented_line = f"IF(is_reversed, reverse({line_col}), {line_col})"
    # Every arc after a ring's first drops its start vertex, which duplicates the previous arc's end.
    entries = join_lookup(
        arc_refs, arcs.select("arc_id", line_col), ["arc_id"], "inner"
    ).withColumn(
        "entry", expr(f"slice({oriented_line}, IF(step = 0, 1, 2), size({line_col}))")
    )
    ring_expr = """transform(array(flatten(entries)),
        ring -> IF(size(ring) < 4, array_append(ring, ring[0]), ring))[0]"""
    return _nest_into_parts(entries, id_col, ring_expr).selectExpr(
        id_col, "struct(type, parts AS coordinates) AS geography"
    )


def _build_ring_cycles(shapes: DataFrame, id_col: str) -> DataFrame:
    """Return one row per ring, with a ``cycle`` that omits consecutive duplicates and the closing vertex."""
    # Adding zero normalizes -0.0 to 0.0, so that equal values serialize identically.
    cycle_expr = """transform(
        filter(ring, (p, i) -> p != get(ring, i + 1)), p -> array(p[0] + 0D, p[1] + 0D))"""
    non_empty_cycles = f"filter(array({cycle_expr}), cycle -> size(cycle) > 0)"
    return (
        shapes.selectExpr(
            id_col,
            "geography.type",
            "posexplode(geography.coordinates) AS (part_no, part)",
        )
        .selectExpr("* EXCEPT (part)", "posexplode(part) AS (ring_no, ring)")
        .selectExpr("* EXCEPT (ring)", f"explode({non_empty_cycles}) AS cycle")
    )


def _find_junctions(rings: DataFrame, id_col: str) -> DataFrame:
    """Return the sorted cycle indices of the junctions, for each ring that has any."""
    prev_vertex = "cycle[pmod(i - 1, size(cycle))]"
    next_vertex = "cycle[pmod(i + 1, size(cycle))]"
    low = f"least({prev_vertex}, {next_vertex})"
    high = f"greatest({prev_vertex}, {next_vertex})"
    neighbours = {
        "a": f"{low}[0]",
        "b": f"{low}[1]",
        "c": f"{high}[0]",
        "d": f"{high}[1]",
    }
    fields = ", ".join(f"{value} AS {name}" for name, value in neighbours.items())
    vertex_struct = f"struct(i AS at, p[0] AS x, p[1] AS y, {fields})"
    vertices = rings.selectExpr(
        id_col, *_RING_KEY, f"inline(transform(cycle, (p, i) -> {vertex_struct}))"
    )
    # Min and max use constant aggregation state, however many rings share a vertex.
    neighbours_differ = " OR ".join(f"min({name}) < max({name})" for name in neighbours)
    junctions = (
        vertices.groupBy("x", "y")
        .agg(expr(f"bool_or(a = c AND b = d) OR {neighbours_differ} AS is_junction"))
        .filter("is_junction")
    )
    return (
        join_lookup(vertices, junctions, ["x", "y"], "left_semi")
        .groupBy(id_col, *_RING_KEY)
        .agg(sort_array(collect_list("at")).alias("cuts"))
    )


def _split_rings_into_arcs(
    rings: DataFrame, junctions: DataFrame, id_col: str
) -> DataFrame:
    """Split each ring at its junctions into one row per arc, numbered by ``step``."""
    # A ring without junctions may loop more than once, so split it at the start of every loop.
    loop_starts = """transform(array(array_min(cycle)),
        start -> filter(sequence(0, size(cycle) - 1), i -> cycle[i] = start))[0]"""
    vertex_count = "coalesce(get(cuts, n + 1), cuts[0] + size(cycle)) - at + 1"
    arcs_expr = f"""transform(array(concat(cycle, cycle)),
        twice -> transform(cuts, (at, n) -> slice(twice, at + 1, {vertex_count})))[0]"""
    ring_arcs = (
        rings.join(junctions, [id_col, *_RING_KEY], "left")
        .withColumn("cuts", expr(f"coalesce(cuts, {loop_starts})"))
        .selectExpr(
            id_col, "type", *_RING_KEY, f"posexplode({arcs_expr}) AS (step, piece)"
        )
    )
    return with_columns_computed_once(
        ring_arcs, positions="least(piece, reverse(piece))"
    ).selectExpr(
        "* EXCEPT (piece)",
        "positions != piece AS is_reversed",
        "left(sha2(to_json(slice(positions, 1, 2)), 256), 32) AS arc_id",
    )


def _nest_into_parts(entries: DataFrame, id_col: str, ring_expr: str) -> DataFrame:
    """Aggregate each step's ``entry`` into ``parts``. ``ring_expr`` builds a ring from ``entries``."""

    def collect_sorted(order_col: str, value_expr: str, alias: str):
        sorted_structs = (
            f"sort_array(collect_list(struct({order_col}, {value_expr} AS value)))"
        )
        return expr(f"{sorted_structs}.value AS {alias}")

    shape_key = [id_col, "type"]
    return (
        entries.select(*shape_key, *_RING_KEY, "step", "entry")
        .repartition(id_col)
        .groupBy(*shape_key, *_RING_KEY)
        .agg(collect_sorted("step", "entry", "entries"))
        .groupBy(*shape_key, "part_no")
        .agg(collect_sorted("ring_no", ring_expr, "rings"))
        .groupBy(*shape_key)
        .agg(collect_sorted("part_no", "rings", "parts"))
    )
