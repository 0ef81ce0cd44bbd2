"""Tests of circle-polygon coverage fractions against grid-sampled estimates."""

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import area, area_tables, place, polygon, square_ring
from tests.support import distances, final_plan, recorded_plans
from walkshed.operators import circle_shares, coverage
from walkshed.plans.access.supply import gym_trade_areas


def sampled_shares(centre, half_width, points, radius):
    offsets = ((np.arange(300) + 0.5) / 150 - 1) * half_width
    samples = np.stack(np.meshgrid(offsets, offsets), axis=-1).reshape(-1, 2) + centre
    return (distances(points, samples) <= radius).mean(axis=1)


@pytest.mark.parametrize("latitude", [0, 64, -89.98])
def test_scans_only_trapezoids_crossing_circle_boundary(monkeypatch, latitude):
    mean_width = circle_shares._mean_width
    scanned = []
    monkeypatch.setattr(
        circle_shares,
        "_mean_width",
        lambda *args: scanned.extend(args[3]) or mean_width(*args),
    )
    points = [
        (n / 2000 / np.cos(np.radians(latitude)), latitude + 0.003) for n in range(50)
    ]
    circles = [{"longitude": x, "latitude": y, "radius": 1609} for x, y in points]
    geometry = [[square_ring((0.0, latitude), 0.001)]]

    actual = circle_shares._compute_coverage_fractions(
        pa.array([geometry]), pa.array([circles]), 32
    )[0].as_py()

    assert actual == pytest.approx(
        sampled_shares((0, latitude), 0.001, points, 1609), abs=0.02
    )
    assert len(scanned) < 10


def test_trade_areas_do_not_explode_trapezoids_or_scanlines(spark, land, monkeypatch):
    monkeypatch.setattr(coverage, "CIRCLES_PER_LOT", 4)
    points = [(n / 1000, n / 3000) for n in range(20)]
    source = land(
        **area_tables(
            area("plot", polygon(square_ring((0, 0), 0.002)), residents=1000)
        ),
        places=[place(str(n), point) for n, point in enumerate(points)],
    )
    with recorded_plans() as plans:
        result_df = gym_trade_areas(spark, source)

    actual = {row[:2]: row.residents for row in result_df.collect()}
    for radius in (804, 1609):
        expected = 1000 * sampled_shares((0, 0), 0.002, points, radius)
        assert [actual[str(n), radius] for n in range(20)] == pytest.approx(
            expected, abs=1
        )
    assert not any("south_west" in plan for plan in [*plans, final_plan(result_df)])
