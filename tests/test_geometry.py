"""Tests for geometry parsing, measurement, point-in-polygon joins, simplification and dissolve."""

import json
import math
from collections import Counter

import numpy as np
import pytest

from tests.builders import area, area_tables, multipolygon, place, polygon, square_ring
from tests.support import (
    assert_same_rows,
    distances,
    create_df,
    contains_points,
    index_by_key,
    collect_dicts,
    run_sql,
)
from walkshed.functions import geojson
from walkshed.operators import containment, crossings
from walkshed.plain_sql import load_statement
from walkshed.plans.access.supply import walkable_area_share
from walkshed.plans.geometry import outlines
from walkshed.plans.geometry.assignment import place_area_assignment
from walkshed.plans.geometry.boundaries import (
    boundary_self_crossings,
    boundary_validation,
)
from walkshed.sources.table import Table

UNIT_SQUARE = [[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]

# GeoJSON boundary strings by expected status. Most are deliberately malformed.
STATUSES = {
    "missing": [None, ""],
    "unreadable": [
        " ",
        "null",
        f"[{polygon(UNIT_SQUARE)}]",
        polygon(UNIT_SQUARE)[:-1],
        polygon(UNIT_SQUARE) + ',"properties":{}',
        '{}],"items":[' + polygon(UNIT_SQUARE),
        polygon(UNIT_SQUARE) + " x",
        polygon(UNIT_SQUARE) + "}",
        polygon(UNIT_SQUARE) * 2,
        polygon(UNIT_SQUARE).replace('"', "'"),
        polygon(UNIT_SQUARE).lower(),
        polygon([UNIT_SQUARE]),
        polygon(None),
        polygon([[0, 0, 0], *UNIT_SQUARE]),
        polygon([["0", 0], *UNIT_SQUARE]),
        polygon([[None, 0], *UNIT_SQUARE]),
        polygon([[math.nan, 0], *UNIT_SQUARE]),
        polygon([["NaN", 0], *UNIT_SQUARE]),
        polygon([[True, 0], *UNIT_SQUARE]),
        polygon([None, *UNIT_SQUARE]),
        polygon([[]]),
        multipolygon(UNIT_SQUARE),
        multipolygon([UNIT_SQUARE], None),
        '{"type": "Polygon"}',
        '{"type": "Point", "coordinates": [0, 0]}',
        json.dumps({"type": "Polygon", "coordinates": json.dumps([UNIT_SQUARE])}),
        json.dumps({"Type": "Polygon", "coordinates": [UNIT_SQUARE]}),
    ],
    "bad_ring": [
        polygon(),
        polygon([]),
        polygon(UNIT_SQUARE[:-1]),
        polygon(UNIT_SQUARE, [[0, 0], [1, 1], [0, 0]]),
        polygon([[999, 0], *UNIT_SQUARE]),
        multipolygon(),
        multipolygon([UNIT_SQUARE], []),
    ],
    "out_of_range": [
        polygon(square_ring((180, 0))),
        multipolygon([UNIT_SQUARE], [square_ring((0, -90))]),
    ],
    "no_area": [
        polygon([[0, 0], [1, 1], [2, 2], [0, 0]]),
        polygon(UNIT_SQUARE, UNIT_SQUARE[::-1]),
    ],
    "valid": [
        f"\n {polygon(UNIT_SQUARE)}\t",
        json.dumps(
            {
                "coordinates": [UNIT_SQUARE],
                "name": "MultiPolygon",
                "fault": 1,
                "type": "Polygon",
            }
        ),
        polygon([[-180, -90], [180, -90], [180, 90], [-180, -90]]),
        polygon([[-0.0, 0], *UNIT_SQUARE[1:]]),
        multipolygon([UNIT_SQUARE]),
    ],
}


def parse(spark, texts):
    df = create_df(spark, [(text,) for text in texts], "text string")
    parsed_df = df.selectExpr(
        "text", f"inline(array({geojson.parse_boundary('text')}))"
    )
    return index_by_key(parsed_df.withColumn("written", geojson.to_geojson()), "text")


def random_ring(rng, centre, radius, num_vertices, noise_std):
    """Generate a closed ring with a sinusoidal radius and Gaussian noise."""
    angles = np.linspace(0, 2 * np.pi, num_vertices, endpoint=False)
    radii = radius * (1 + 0.3 * np.sin(3 * angles + rng.uniform(0, 6)))
    ring = np.column_stack([radii * np.cos(angles), radii * np.sin(angles)]) + centre
    ring = (ring + rng.normal(0, noise_std, ring.shape)).round(6).tolist()
    return [*ring, ring[0]]


def numbered_areas(boundaries):
    return area_tables(
        *(area(f"06075{n:07d}", boundary) for n, boundary in enumerate(boundaries))
    )


def test_parse_boundary_assigns_expected_status(spark):
    expected = {text: status for status, texts in STATUSES.items() for text in texts}
    actual = parse(spark, expected)

    assert {text: row["status"] for text, row in actual.items()} == expected
    for text, row in actual.items():
        if row["status"] == "valid":
            source = json.loads(text)
            assert json.loads(row["written"]) == {
                k: source[k] for k in ("type", "coordinates")
            }
        else:
            assert row["geography"] is row["longitude"] is row["written"] is None


@pytest.mark.parametrize(
    "x, y, unit", [(0, 0, 1), (-122.42, 37.77, 1e-3), (179.9, -63.2, 1e-6)]
)
def test_centroids_are_independent_of_winding_start_vertex_and_origin(
    spark, x, y, unit
):
    def make_ring(west, south, east, north, winding=1, start=0):
        corners = [(west, south), (east, south), (east, north), (west, north)][
            ::winding
        ]
        return [
            [x + a * unit, y + b * unit] for a, b in (corners * 2)[start : start + 5]
        ]

    degenerate_ring = [make_ring(9, 9, 12, 12)[n] for n in (0, 2, 2, 0)]
    expected = {
        polygon(make_ring(0, 0, 6, 8), make_ring(1, 1, 3, 5)): (3.2, 4.2),
        polygon(
            make_ring(0, 0, 6, 8, -1, 2), make_ring(1, 1, 3, 5, 1, 3), degenerate_ring
        ): (3.2, 4.2),
        multipolygon([make_ring(4, 0, 6, 2, -1)], [make_ring(0, 0, 2, 8)]): (1.8, 3.4),
    }
    for text, row in parse(spark, expected).items():
        actual = ((row["longitude"] - x) / unit, (row["latitude"] - y) / unit)
        assert actual == pytest.approx(expected[text], abs=1e-6)


def test_validation_stores_valid_boundaries_and_quarantines_invalid(spark, land, out):
    boundary_validation(
        spark, land(**numbered_areas([polygon(UNIT_SQUARE), "cut {"])), out
    )

    assert Table(
        spark, out, "valid_boundaries"
    ).read().first().geography.coordinates == [[UNIT_SQUARE]]
    assert collect_dicts(Table(spark, out, "boundary_quarantine").read()) == [
        {
            "census_block_group": "060750000001",
            "status": "unreadable",
            "geometry_json": "cut {",
        }
    ]


@pytest.mark.parametrize("short_ring", [crossings.SHORT_RING, 3])
def test_self_intersections_of_noisy_rings_match_sql(
    spark, land, monkeypatch, short_ring
):
    monkeypatch.setattr(crossings, "SHORT_RING", short_ring)
    rng = np.random.default_rng(1)
    rings = [
        random_ring(rng, (-n, n), 0.01, size, 0.001)
        for n, size in enumerate([5, 9, 40, 300, 700])
    ]
    rings[3].insert(100, [-4.5, 1.5])
    grid_points = (rng.integers(0, 5, (60, 2)) * 1e-3).tolist()
    self_touching_ring = [[0, 0], [2, 0], [2, 2], [1, 0], [0, 2], [0, 0]]
    source = land(
        **numbered_areas(
            map(polygon, [*rings, [*grid_points, grid_points[0]], self_touching_ring])
        )
    )

    expected = run_sql(load_statement("boundary_self_crossings"), source)
    assert len(expected) >= 3
    assert_same_rows(boundary_self_crossings(spark, source), expected)


def test_self_intersection_check_scales_to_very_long_rings(spark, land):
    ring = random_ring(np.random.default_rng(5), (0, 0), 1, 100_000, 0)
    self_intersecting_ring = [[0, 5], [2, 7], [2, 5], [0, 6], [0, 5]]
    source = land(**numbered_areas([multipolygon([ring], [self_intersecting_ring])]))

    assert tuple(boundary_self_crossings(spark, source).first())[1:] == (1, 1)


def test_point_in_polygon_join_with_overlapping_polygons_of_varied_size(
    spark, land, monkeypatch, as_if_large
):
    monkeypatch.setattr(containment.frames, "BROADCAST_BYTES", 40_000)
    rng = np.random.default_rng(2)
    radii = (0.0001, 0.01, 0.3, 40)
    boundaries = [
        multipolygon(
            [
                random_ring(rng, (0, 0), r, 200, r / 9),
                random_ring(rng, (r / 2, 0), r / 2, 7, 0),
            ],
            [random_ring(rng, (r, 0), r / 2, 64, 0)],
        )
        for r in radii
    ]
    points = np.vstack(
        [rng.uniform(-1.6 * r, 1.6 * r, (300, 2)) for r in radii]
    ).tolist()
    source = land(
        **numbered_areas(boundaries),
        places=[place(str(n), p) for n, p in enumerate(points)],
    )

    expected = run_sql(load_statement("place_area_assignment"), source)
    assert_same_rows(place_area_assignment(spark, source), expected)


def max_deviation(points: np.ndarray, start: int, end: int) -> float:
    """Return the maximum distance of the intermediate vertices from the start-to-end segment."""
    segment = points[end] - points[start]
    offsets = points[start:end] - points[start]
    projections = np.clip(offsets @ segment / (segment @ segment or 1), 0, 1)
    return np.linalg.norm(offsets - np.outer(projections, segment), axis=1).max()


def min_vertex_count(points: np.ndarray, tolerance: float) -> int:
    """Return a lower bound on the number of vertices needed to stay within the tolerance.

    The only relaxation is that the four-vertex minimum is applied without choosing those vertices.
    """
    counts = [1]
    for end in range(1, len(points)):
        starts_by_count = sorted(range(end), key=counts.__getitem__)
        counts.append(
            next(
                counts[s] + 1
                for s in starts_by_count
                if max_deviation(points, s, end) <= tolerance
            )
        )
    return max(counts[-1], 4)


def test_simplified_outlines_meet_tolerance_with_near_minimal_vertices(spark, land):
    rng = np.random.default_rng(3)
    rings = [
        random_ring(rng, (10, 50), radius, num_vertices, noise_std)
        for radius in (0.00005, 0.001, 0.01)
        for num_vertices in (3, 4, 25, 150)
        for noise_std in (0, 0.00003, 0.0002)
    ]
    for radius, noise in (0.001, 0.0001), (0.0004, 0.00015):
        angles = np.linspace(0, 2 * np.pi, 300, endpoint=False)
        noisy_circle = (
            radius * np.c_[np.cos(angles), np.sin(angles)]
            + rng.normal(0, noise, (300, 2))
        ).tolist()
        rings.append([*noisy_circle, noisy_circle[0]])
    rings.append(
        [[0, 0], [0, 0], [0.02, 0], [0.01, 0], [0.015, 0], [0.01, 0.01], [0, 0], [0, 0]]
    )
    source = land(**numbered_areas(map(polygon, rings)))
    actual = index_by_key(
        outlines.simplified_outlines(spark, source), "census_block_group"
    )

    min_total_vertices = 0
    for ring, (_, row) in zip(rings, sorted(actual.items()), strict=True):
        original, simplified = [p[::-1] for p in ring], json.loads(row["outline"])
        indices = [0]
        for vertex in simplified[1:-1]:
            indices.append(original.index(vertex, indices[-1] + 1, -1))
        indices.append(len(original) - 1)
        assert simplified == [original[n] for n in indices]
        assert (row["vertices"], row["kept_vertices"]) == (
            len(ring),
            len(indices),
        ) and len(indices) >= 4
        assert all(
            max_deviation(np.array(original), *endpoints) <= 0.0002
            for endpoints in zip(indices, indices[1:])
        )
        min_total_vertices += min_vertex_count(np.array(original), 0.0002)
    assert (
        sum(row["kept_vertices"] for row in actual.values())
        <= 1.005 * min_total_vertices
    )


def signed_size(ring) -> float:
    x, y = (np.array(ring) - ring[0]).T
    return (x[:-1] @ y[1:] - x[1:] @ y[:-1]) / 2


def test_dissolve_creates_holes_and_does_not_merge_diagonal_neighbours(spark, land):
    grid = ["#####.", "#...#.", "#.#.#.", "#...#.", "#####.", ".....#"]
    areas = [
        area(
            f"06075{y:06d}{x}",
            polygon(square_ring((x, y), 0.5)[:: (-1) ** x]),
            employed=900 * (c == "#"),
        )
        for y, line in enumerate(grid)
        for x, c in enumerate(line)
    ]
    source = land(**area_tables(*areas), places=[place("far")])
    dissolved = index_by_key(
        outlines.county_outlines_dissolve(spark, source), "opportunity_tier"
    )

    def get_ring_areas(tier):
        parts = json.loads(dissolved[tier]["geometry"])["coordinates"]
        return sorted([signed_size(ring) for ring in part] for part in parts)

    assert get_ring_areas("High Opportunity") == [[1], [1], [25, -9]]
    assert get_ring_areas("Low Priority") == [[5], [5], [9, -1]]
    assert dissolved["High Opportunity"]["areas"] == 18


def test_dissolve_returns_one_geometry_per_group_and_preserves_area(spark, sample_dir):
    dissolved = collect_dicts(outlines.county_outlines_dissolve(spark, sample_dir))
    expected = run_sql(
        f"""SELECT census_block_group[:5] AS county_code, opportunity_tier, sum(size) AS size
            FROM ({load_statement("rated_areas")}) JOIN ({load_statement("valid_boundaries")})
            USING (census_block_group) GROUP BY ALL""",
        sample_dir,
    )

    area_by_group = Counter()
    for row in dissolved:
        rings = [
            ring for part in json.loads(row["geometry"])["coordinates"] for ring in part
        ]
        assert all(ring[0] == ring[-1] for ring in rings)
        assert row["vertices"] == sum(map(len, rings))
        area_by_group[row["county_code"], row["opportunity_tier"]] += sum(
            map(signed_size, rings)
        )
    assert len(dissolved) == len(expected)
    # A self-intersecting ring has a small lobe that the shoelace formula counts as negative.
    assert area_by_group == {
        (row["county_code"], row["opportunity_tier"]): pytest.approx(
            row["size"], rel=0.01
        )
        for row in expected
    }


@pytest.mark.parametrize(
    "folder, crowded",
    [("sample_dir", False), ("awkward_dir", False), ("awkward_dir", True)],
)
def test_walkable_share_matches_monte_carlo_estimate(
    spark, request, monkeypatch, folder, crowded
):
    if crowded:
        monkeypatch.setattr("walkshed.operators.point_index.CROWDED_BASE_CUBE", 4)
    source = request.getfixturevalue(folder)
    actual = index_by_key(walkable_area_share(spark, source), "census_block_group")
    gyms = np.array(
        [
            (g["longitude"], g["latitude"])
            for g in run_sql(load_statement("gym_directory"), source)
        ]
    )
    boundaries = run_sql(
        f"""FROM ({load_statement("valid_boundaries")})
            SEMI JOIN ({load_statement("scored_areas")}) USING (census_block_group)""",
        source,
    )

    rng, errors = np.random.default_rng(4), []
    for boundary in boundaries:
        vertices = np.array(boundary["positions"])
        samples = rng.uniform(vertices.min(axis=0), vertices.max(axis=0), (12_000, 2))
        samples = samples[contains_points(boundary["parts"], *samples.T)]
        extent = distances(vertices[:1], vertices).max()
        nearby_gyms = gyms[distances(vertices[:1], gyms)[0] < extent + 900]
        nearest_distances = distances(samples, nearby_gyms).min(axis=1, initial=np.inf)
        share = actual.pop(boundary["census_block_group"])["walkable_share"]
        errors.append(abs(share - (nearest_distances <= 804).mean()))
        assert 0 <= share <= 1 and (len(nearby_gyms) or share == 0)
    assert not actual
    assert np.quantile(errors, 0.95) < 0.02 and max(errors) < 0.1


def test_walkable_share_with_thousands_of_intersections_per_scanline(spark, land):
    zigzag_vertices = [
        [round(n * 5e-6, 6), 0.0001 + 0.001 * (n & 1)] for n in range(4001)
    ]
    boundary = polygon([[0, 0], *zigzag_vertices, [0.02, 0], [0, 0]])
    source = land(
        **numbered_areas([boundary]), places=[place("west end", (0.0, 0.0005))]
    )

    share = walkable_area_share(spark, source).first().walkable_share
    assert share == pytest.approx(
        804 / distances([(0, 0)], [(0.02, 0)])[0, 0], abs=0.005
    )


def test_walkable_share_includes_narrow_protrusion_among_dense_vertices(spark, land):
    latitudes = np.linspace(0, 0.16, 801).round(6).tolist()
    protrusion = [[0.0002, 0.0805], [0.012, 0.0805], [0.012, 0.0845], [0.0002, 0.0845]]
    below, above = (
        [[0.0002, y] for y in latitudes if low < y < high]
        for low, high in [(-1, 0.0805), (0.0845, 1)]
    )
    ring = [
        *below,
        *protrusion,
        *above,
        *([0, y] for y in reversed(latitudes)),
        below[0],
    ]
    source = land(
        **numbered_areas([polygon(ring)]), places=[place("on the arm", (0.006, 0.0825))]
    )

    share = walkable_area_share(spark, source).first().walkable_share
    assert share == pytest.approx(0.617, abs=0.01)


def test_walkable_share_when_edges_intersect_within_rounding_error_of_vertex(
    spark, land
):
    square = [[0, 40], [0.02, 40], [0.02, 40.02], [0, 40.02], [0, 40]]
    near_horizontal_edge = [[0.01, 40.01], [0.03, math.nextafter(40.01, 90)]]
    overlapping_ring = [
        *near_horizontal_edge,
        [0.03, 40.02],
        [0.01, 40.02],
        near_horizontal_edge[0],
    ]
    source = land(
        **numbered_areas([multipolygon([square], [overlapping_ring])]),
        places=[place("middle", (0.01, 40.01))],
    )

    circle_area = math.pi * (804 / 111_195) ** 2 / math.cos(math.radians(40.01))
    share = walkable_area_share(spark, source).first().walkable_share
    assert share == pytest.approx(circle_area / 0.0005, abs=0.005)
