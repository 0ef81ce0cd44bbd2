"""Tests for shared arcs against an edge-traversal reference, and for rebuilding shapes from arcs."""

import json
import math
import random
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest

from tests.builders import area, multipolygon, polygon, square_ring
from tests.support import contains_points, index_by_key
from walkshed.config import AREA_ID
from walkshed.operators.topology import assemble_shapes
from walkshed.plans.geometry.borders import shared_border_topology
from walkshed.plans.models.staging import Models
from walkshed.sources.table import Table


def cycles(parts):
    for ring in (ring for part in parts for ring in part):
        yield [tuple(position) for position, _ in groupby(ring)][:-1]


def directed_edges(parts):
    return [
        Counter(zip(cycle, cycle[1:] + cycle[:1])) for cycle in cycles(parts) if cycle
    ]


def expected_arcs(shapes):
    """Compute each arc's positions by edge traversal, keyed by owning areas and arc number."""
    edge_owners = defaultdict(set)
    neighbours = defaultdict(set)
    junctions = set()
    for name, parts in shapes.items():
        for cycle in cycles(parts):
            for prev_vertex, vertex, next_vertex in zip(
                cycle[-1:] + cycle, cycle, cycle[1:] + cycle[:1]
            ):
                edge_owners[frozenset((vertex, next_vertex))].add(name)
                neighbours[vertex] |= {prev_vertex, next_vertex}
                junctions |= {vertex} if prev_vertex == next_vertex else set()
    for vertex, adjacent in neighbours.items():
        if (
            len(adjacent) != 2
            or len({frozenset(edge_owners[frozenset((vertex, v))]) for v in adjacent})
            > 1
        ):
            junctions.add(vertex)

    arcs = defaultdict(list)
    unvisited_edges = set(edge_owners)
    for start in [*sorted(junctions), *sorted(neighbours)]:
        for neighbour in sorted(neighbours[start]):
            if frozenset(chain := [start, neighbour]) in unvisited_edges:
                while chain[-1] not in junctions and chain[-1] != start:
                    chain += neighbours[chain[-1]] - {chain[-2]}
                unvisited_edges -= set(map(frozenset, zip(chain, chain[1:])))
                arcs[",".join(sorted(edge_owners[frozenset(chain[:2])]))].append(
                    min(chain, chain[::-1])
                )
    return {(key, n): arc for key in arcs for n, arc in enumerate(sorted(arcs[key]), 1)}


def max_deviation(line):
    points = np.array([complex(*position) for position in line]) - complex(*line[0])
    projections = (points * points[-1].conjugate()).real / max(
        abs(points[-1]) ** 2, 1e-300
    )
    return np.abs(points - np.clip(projections, 0, 1) * points[-1]).max()


def min_vertex_count(arc, tolerance):
    frontier, count = {0}, 1
    while len(arc) - 1 not in frontier or count < (4 if arc[0] == arc[-1] else 2):
        pairs = ((i, j) for i in frontier for j in range(i + 1, len(arc)))
        frontier, count = {
            j for i, j in pairs if max_deviation(arc[i : j + 1]) <= tolerance
        }, count + 1
    return count


def assert_topology(spark, source, out, tolerance):
    rows = shared_border_topology(spark, source, out, tolerance).collect()
    input_shapes = {
        row[0]: row.geography for row in Models(spark, source).shapes.collect()
    }
    expected = expected_arcs(
        {name: shape.coordinates for name, shape in input_shapes.items()}
    )

    assert sorted(row[:3] for row in rows) == sorted(
        (*k, len(a)) for k, a in expected.items()
    )
    for row in rows:
        arc, line = expected[row[:2]], [
            tuple(position) for position in json.loads(row.line)
        ]
        kept_indices = [0, *map(arc.index, line[1:-1]), len(arc) - 1]
        assert (
            line == [arc[idx] for idx in sorted(set(kept_indices))]
            and len(line) == row.kept_vertices
        )
        assert all(
            max_deviation(arc[i : j + 1]) <= tolerance
            for i, j in zip(kept_indices, kept_indices[1:])
        )
        assert len(arc) > 12 or len(line) == min_vertex_count(arc, tolerance)

    areas_df, arcs_df = (
        Table(spark, out, name).read() for name in ("area_arcs", "border_arcs")
    )
    rebuilt_shapes = dict(
        assemble_shapes(areas_df, arcs_df, AREA_ID, "positions").collect()
    )
    assert {
        n: (s.type, directed_edges(s.coordinates)) for n, s in rebuilt_shapes.items()
    } == {n: (s.type, directed_edges(s.coordinates)) for n, s in input_shapes.items()}


def test_sample_topology_matches_reference(spark, sample_dir, out):
    assert_topology(spark, sample_dir, out, 0.0002)


def test_handles_enclaves_spikes_retraced_rings_and_duplicate_shapes(
    spark, land, out, as_if_large
):
    angles = [2 * math.pi * n / 3000 for n in range(3000)]
    circle = [[40 + math.cos(angle), math.sin(angle)] for angle in [*angles, 0]]
    shapes = {
        "host": polygon(
            square_ring((0, 0), 2), square_ring((0.0, 0.0), 1), [[1.5, 1.5]] * 4
        ),
        "enclave": polygon([[1, 1], [1, -1], [-1, -1], [-1, -1], [-1, 1], [1, 1]]),
        "east": polygon([[2, -2], [3, -0.0], [2, 2], [2, -2]]),
        "touching": polygon([[3, 0], [4, 1], [4, -1], [3, 0]]),
        "spike": polygon(
            [[9, 0], [10, 0], [11, 0], [12, 0], [11, 0], [10, 0], [10, 1], [9, 0]]
        ),
        "two laps": polygon(square_ring((20, 0), 1)[:-1] + square_ring((20, 0), 1)),
        "own neighbour": multipolygon(
            [square_ring((30, 0), 1)], [square_ring((32, 0), 1)]
        ),
        "circle": polygon(circle),
        "broken": "{",
        **{
            f"copy {n}": polygon(square_ring((50, 0), 1e-5)[:: 1 - n % 2 * 2])
            for n in range(200)
        },
    }
    rows = [area(name, geojson) for name, geojson in shapes.items()]
    assert_topology(spark, land(area_boundaries=rows + rows[:3]), out, 0.01)


def test_simplified_neighbours_have_no_gaps_or_overlaps(spark, land, out):
    rng = random.Random(0)
    borders = [
        [[x + rng.uniform(-0.3, 0.3) * (0 < x < 5), y / 8] for y in range(41)]
        for x in range(6)
    ]
    strips = [west + east[::-1] + west[:1] for west, east in zip(borders, borders[1:])]
    slivers = [[[9, 0], [10, side / 100], [11, 0], [9, 0]] for side in (-1, 1)]
    rows = [area(str(n), polygon(ring)) for n, ring in enumerate(strips + slivers)]
    shared_border_topology(spark, land(area_boundaries=rows), out, tolerance=0.25)

    rows_by_area = index_by_key(Table(spark, out, "thinned_boundaries").read(), AREA_ID)
    simplified = [
        json.loads(rows_by_area[str(n)]["geometry"])["coordinates"] for n in range(7)
    ]
    # Sample away from the outer boundary, which has no neighbour and may shift by the tolerance.
    lon, lat = np.random.default_rng(0).uniform(0.25, 4.75, (2, 50_000))
    assert (sum(contains_points([rings], lon, lat) for rings in simplified) == 1).all()
    assert sum(len(rings[0]) for rings in simplified) < 0.5 * sum(map(len, strips))
    assert all(len(ring) >= 4 and ring[0] == ring[-1] for (ring,) in simplified)


def test_rejects_negative_tolerance(spark, empty_dir):
    with pytest.raises(ValueError, match="tolerance"):
        shared_border_topology(spark, empty_dir, tolerance=-1)
