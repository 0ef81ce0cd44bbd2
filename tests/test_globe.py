"""Test spherical areas and centroids against closed-form results and numerical integration."""

import math

import numpy as np
import pytest

from tests.builders import area, area_tables, multipolygon, place, polygon, square_ring
from tests.support import EARTH_RADIUS_M, distances, index_by_key
from walkshed.config import Rules
from walkshed.plans.geometry.boundaries import spherical_surface_measures
from walkshed.plans.marts.national import national_mart

KM2 = (EARTH_RADIUS_M / 1000) ** 2


def closed_ring(*vertices):
    return [list(vertex) for vertex in (*vertices, vertices[0])]


# Each shape is a list of parts, each a list of rings.
SHAPES = {
    "block": [
        [closed_ring((-122.4194, 37.7749), (-122.4181, 37.7751), (-122.4187, 37.776))]
    ],
    "doormat": [
        [closed_ring((151.200001, -33.9), (151.200012, -33.9), (151.2, -33.899993))]
    ],
    "concave": [
        [closed_ring((10, 60), (14, 60), (14, 63), (12, 60.5), (12, 60.5), (10, 62))]
    ],
    "date line": [
        [closed_ring((179.99, -17), (-179.97, -17.01), (-179.98, -16.9), (180, -16.9))]
    ],
    "north pole": [[closed_ring((0, 89), (100, 88), (-170, 89.5), (-80, 87))]],
    "at the pole": [[closed_ring((30, -90), (60, -89.99), (10, -89.98))]],
    "continent": [[closed_ring((-20, -30), (50, -35), (60, 40), (-10, 45))]],
    "hole and exclave": [
        [square_ring((5, 5), 1), square_ring((5.3, 5.2), 0.4)],
        [square_ring((9, 5), 0.1)],
    ],
    "crossing itself": [[closed_ring((0, 0), (3, 3), (3, 0), (0, 1))]],
}


def sampled(parts):
    """Integrate area and first moment by Gaussian quadrature over a radially projected triangle fan."""
    nodes, weights = np.polynomial.legendre.leggauss(40)
    u, v = np.meshgrid((nodes + 1) / 2, (nodes + 1) / 2)
    weights = np.outer(weights, weights) / 4 * u
    total = np.zeros(4)
    for part in parts:
        for ring_index, ring in enumerate(part):
            lon, lat = np.radians(np.array(ring, np.longdouble)).T
            a, *other_vertices = np.c_[
                np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)
            ]
            sums = np.zeros(4)
            for b, c in zip(other_vertices, other_vertices[1:]):
                points = a + u[..., None] * (b - a) + (u * v)[..., None] * (c - b)
                norms = np.sqrt((points**2).sum(axis=2))
                area_elements = weights * (np.cross(b - a, c - a) @ a) / norms**3
                sums += [
                    area_elements.sum(),
                    *((area_elements / norms)[..., None] * points).sum(axis=(0, 1)),
                ]
            total += sums * np.sign(sums[0]) * (-1 if ring_index else 1)
    return total


def assert_area_and_centroid(row, solid_angle, x, y, z):
    centroid = math.degrees(math.atan2(y, x)), math.degrees(
        math.atan2(z, math.hypot(x, y))
    )
    assert row["area_km2"] == pytest.approx(solid_angle * KM2, rel=1e-8, abs=0), row
    assert (
        distances([centroid], [(row["longitude"], row["latitude"])]).item() < 1e-4
    ), row


def test_area_and_county_measures_are_independent_of_winding_order(spark, land):
    def reverse_rings(parts):
        return [
            [closed_ring(*ring[1:][::-1][1:], ring[0]) for ring in part]
            for part in parts
        ]

    areas = [
        area(f"11111{name}", multipolygon(*parts)) for name, parts in SHAPES.items()
    ]
    areas += [
        area(f"22222{name}", multipolygon(*reverse_rings(parts)))
        for name, parts in SHAPES.items()
    ]
    source = land(area_boundaries=[*areas, areas[0], area("11111broken", "{")])
    actual = index_by_key(spherical_surface_measures(spark, source), "code")

    assert len(actual) == 2 * len(SHAPES) + 2
    for county in "11111", "22222":
        for name, parts in SHAPES.items():
            assert_area_and_centroid(actual[county + name], *sampled(parts))
        assert_area_and_centroid(actual[county], *sum(map(sampled, SHAPES.values())))
    assert {row["level"] for code, row in actual.items() if len(code) == 5} == {
        "county"
    }


def test_closed_form_and_degenerate_polygons(spark, land):
    band = closed_ring((-179, 0), (179, 0), (179, 1), (-179, 1))
    shapes = {
        "octant": [closed_ring((0, 0), (90, 0), (0, 90))],
        "pole to pole": [closed_ring((0, -90), (40, 0), (0, 90), (-20, 0))],
        "nearly half": [closed_ring((0, 0), (90, 0), (179, 0), (179, 89), (-90, 45))],
        "one meridian": [closed_ring((0, 80), (90, 90), (0, 85))],
        "hole too large": [band, square_ring((0, 0), 4)],
    }
    source = land(
        area_boundaries=[area(name, polygon(*rings)) for name, rings in shapes.items()]
    )
    actual = index_by_key(
        spherical_surface_measures(spark, source).filter("level = 'area'"), "code"
    )

    assert_area_and_centroid(actual["octant"], math.pi / 2, 1, 1, 1)
    mid_lon = math.radians(10)
    assert_area_and_centroid(
        actual["pole to pole"], 4 * math.pi / 6, math.cos(mid_lon), math.sin(mid_lon), 0
    )
    rotated_ring = closed_ring(
        *shapes["nearly half"][0][3:-1], *shapes["nearly half"][0][:3]
    )
    assert_area_and_centroid(actual["nearly half"], *sampled([[rotated_ring]]))
    assert actual["one meridian"]["area_km2"] < 1e-6
    assert (
        actual["hole too large"]["area_km2"] < 0
        and actual["hole too large"]["latitude"] is None
    )


def test_mart_supports_spherical_centroids(spark, land):
    antimeridian_polygon = polygon(
        closed_ring((179.999, 0), (-179.999, 0), (-179.999, 0.002), (179.999, 0.002))
    )
    source = land(
        **area_tables(area("1", antimeridian_polygon), area("2", None)),
        places=[place("a", (180, 0))],
    )

    def count_nearby_gyms(rules):
        mart_df = national_mart(spark, source, rules=rules)
        return [row.gyms_within_half_mile for row in sorted(mart_df.collect())]

    assert count_nearby_gyms(Rules()) == [0, 0]
    assert count_nearby_gyms(
        Rules.from_json(Rules(spherical_centroids=True).to_json())
    ) == [1, 0]
