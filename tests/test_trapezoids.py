"""Tests for the sweep-line decomposition of shapes into trapezoids."""

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import area, area_tables, polygon, square_ring
from tests.support import final_plan, contains_points, recorded_plans
from walkshed.operators import trapezoids
from walkshed.plans.geometry.overlaps import boundary_overlaps


def test_overlaps_are_computed_without_posexplode_or_window(spark, land):
    areas = [
        area(f"{n:04d}", polygon(square_ring((n / 100, 0), 0.006))) for n in range(1200)
    ]
    source = land(**area_tables(*areas))
    with recorded_plans() as plans:
        overlaps_df = boundary_overlaps(spark, source)

    assert {row[:2]: row[2:] for row in overlaps_df.collect()} == {
        (f"{n:04d}", f"{n + 1:04d}"): pytest.approx((0.002 * 0.012, 1 / 6, 1 / 6))
        for n in range(1199)
    }
    assert not any(
        "posexplode" in plan or "Window" in plan
        for plan in [*plans, final_plan(overlaps_df)]
    )


def test_self_intersecting_shapes_are_swept_in_bounded_batches(monkeypatch):
    monkeypatch.setattr(trapezoids, "PORTION", 100)
    rng = np.random.default_rng(1)

    def make_random_ring():
        vertices = rng.random((12, 2)).round(2).tolist()
        return [*vertices, vertices[0]]

    layers = [
        [
            [[make_random_ring(), make_random_ring()], [make_random_ring()]]
            for _ in range(3)
        ]
        for _ in range(2)
    ]
    actual = np.zeros(3)
    for row_indices, vertices in trapezoids.sweep_trapezoids(*map(pa.array, layers)):
        assert len(row_indices) < 200
        np.add.at(actual, row_indices, trapezoids.trapezoid_areas(vertices))

    points = rng.random((2, 200_000))
    expected = [
        (contains_points(a, *points) & contains_points(b, *points)).mean()
        for a, b in zip(*layers)
    ]
    assert actual == pytest.approx(expected, abs=0.003)
