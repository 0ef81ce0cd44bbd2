"""Tests for jobs that compute surface areas: overlaps, trade areas and map tiles."""

import json
import math
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.builders import area, area_tables, multipolygon, place, polygon, square_ring
from tests.support import (
    distances,
    contains_points,
    index_by_key,
    collect_dicts,
    run_sql,
)
from walkshed.functions.geojson import vertex_count
from walkshed.operators import coverage, point_index
from walkshed.operators.subdivide import PIECE_VERTICES, subdivide_shapes
from walkshed.plain_sql import load_statement
from walkshed.plans.access.supply import gym_trade_areas, walkable_area_share
from walkshed.plans.dashboard.tiles import map_tile_export, read_tile
from walkshed.plans.geometry.overlaps import boundary_overlaps
from walkshed.plans.models.staging import Models
from walkshed.sources.table import Table

AREA_ID = "census_block_group"


def grid_points(min_corner, max_corner, count):
    """Return the longitudes and latitudes of evenly distributed points in a bounding box."""
    indices = np.arange(count) + 0.5
    return (
        np.c_[indices / count, indices * 0.6180339887 % 1]
        * np.subtract(max_corner, min_corner)
        + min_corner
    ).T


def load_shapes(job, source):
    sql = f"FROM ({load_statement('valid_boundaries')}) JOIN ({load_statement(job)}) USING ({AREA_ID})"
    return run_sql(sql, source)


def surface_points(shape, count=4000):
    vertices = np.array(shape["positions"])
    points = grid_points(
        vertices.min(axis=0), vertices.max(axis=0), count * len(shape["parts"]) ** 4
    )
    return points[:, contains_points(shape["parts"], *points)]


def test_overlaps_match_hand_computed_values(spark, land):
    shapes = {
        "frame": polygon(square_ring((0, 0), 2), square_ring((0, 0), 1)),
        "filling": polygon(square_ring((0, 0), 1)[::-1]),
        "neighbour": polygon(square_ring((4, 0), 2)),
        "island": polygon(square_ring((4, 0), 0.001)),
        "twisted": polygon([[5, 0], [8, 3], [8, -1], [5, 2], [5, 0]]),
        "speck": polygon(square_ring((3, 1), 0.00001)),
    }
    source = land(
        **area_tables(*(area(name, geojson) for name, geojson in shapes.items()))
    )
    actual = {row[:2]: row[2:] for row in boundary_overlaps(spark, source).collect()}

    assert actual == {
        ("island", "neighbour"): pytest.approx((4e-6, 1, 4e-6 / 16)),
        ("neighbour", "twisted"): pytest.approx((1, 1 / 16, 1 / 5)),
    }


def test_overlaps_of_self_intersecting_shapes_match_point_sampling(spark, land):
    rng = np.random.default_rng(0)

    def make_random_ring(size):
        vertices = (
            (rng.random((7, 2)) * size + rng.random(2) * (1 - size)).round(2).tolist()
        )
        return [*vertices, vertices[0]]

    shapes = {
        str(n): [
            [square_ring((0.5, 0.5), 0.3), make_random_ring(0.6)],
            [make_random_ring(1)],
        ]
        for n in range(4)
    }
    source = land(
        **area_tables(
            *(area(name, multipolygon(*parts)) for name, parts in shapes.items())
        )
    )
    actual = {row[:2]: row[2:] for row in boundary_overlaps(spark, source).collect()}

    masks = {
        name: contains_points(parts, *grid_points((0, 0), (1, 1), 400_000))
        for name, parts in shapes.items()
    }
    for a, b in combinations(shapes, 2):
        overlap = (masks[a] & masks[b]).mean()
        assert actual[a, b] == pytest.approx(
            (overlap, overlap / masks[a].mean(), overlap / masks[b].mean()), abs=5e-4
        )


def test_trade_areas_match_point_sampling(spark, sample_dir):
    gyms = run_sql(load_statement("gym_directory"), sample_dir)[::4]
    points = np.array([(gym["longitude"], gym["latitude"]) for gym in gyms])
    expected = {radius: np.zeros((len(gyms), 3)) for radius in (804, 1609)}
    for shape in load_shapes("demand_metrics", sample_dir):
        vertices = shape["positions"]
        is_near = (
            distances(vertices[:1], points)[0]
            < distances(vertices[:1], vertices).max() + 1700
        )
        dist_matrix = (
            distances(points[is_near], surface_points(shape).T)
            if is_near.any()
            else np.zeros((0, 1))
        )
        metrics = (
            shape["total_population"],
            shape["pop_age_18_54"],
            shape["demand_score"],
        )
        for radius, totals in expected.items():
            totals[is_near] += np.outer((dist_matrix <= radius).mean(axis=1), metrics)
    actual = {row[:2]: row[2:] for row in gym_trade_areas(spark, sample_dir).collect()}

    for radius, totals in expected.items():
        estimates = np.array([actual[gym["place_id"], radius] for gym in gyms])
        assert (np.abs(estimates - totals) <= 0.01 * totals + 8).all()


def test_trade_area_crossing_antimeridian_within_large_areas(spark, land):
    areas = [
        area("east", polygon(square_ring((179.5, 0), 0.5))),
        area("west", polygon(square_ring((-179.5, 0), 0.5))),
    ]
    source = land(
        **area_tables(*areas),
        places=[place("g", (179.999, 0.0)), place("lonely", (0.0, 0.0))],
    )
    actual = {
        row[:2]: row.residents for row in gym_trade_areas(spark, source).collect()
    }

    for radius in (804, 1609):
        assert actual["g", radius] == pytest.approx(
            2000 * math.pi * (radius / 111_195) ** 2, rel=0.005
        )
        assert actual["lonely", radius] == 0


def test_tiles_cover_each_area_point_exactly_once(spark, sample_dir, out):
    pieces = defaultdict(dict)
    for row in collect_dicts(map_tile_export(spark, sample_dir, out, zooms=[0, 14])):
        pieces[row[AREA_ID], row["zoom"]][row["tile_x"], row["tile_y"]] = row
    shapes = load_shapes("opportunity_csv_export", sample_dir)

    assert len(pieces) == 2 * len(shapes)
    for shape in shapes:
        (lon, lat), tiles = surface_points(shape, 1500), pieces[shape[AREA_ID], 14]
        xs = np.floor(2**14 * (lon + 180) / 360)
        ys = np.floor(2**13 * (1 - np.arcsinh(np.tan(np.radians(lat))) / np.pi))
        for (x, y), piece in tiles.items():
            in_tile = (xs == x) & (ys == y)
            assert (
                contains_points(json.loads(piece["geometry"])["coordinates"], lon, lat)
                == in_tile
            ).all()
            assert piece["surface_share"] == pytest.approx(in_tile.mean(), abs=0.03)
            assert piece["opportunity_score"] == shape["opportunity_score"]
        assert sum(piece["surface_share"] for piece in tiles.values()) == pytest.approx(
            1, abs=1e-4
        )
    assert read_tile(Table(spark, out, "map_tiles"), 0, 0, 0).count() == len(shapes)


def spy_on(monkeypatch, name, capture):
    """Patch ``coverage.<name>`` and return a list that records ``capture(args, result)`` per call."""
    original, captured = getattr(coverage, name), []

    def wrapper(*args):
        result = original(*args)
        captured.append(capture(args, result))
        return result

    monkeypatch.setattr(coverage, name, wrapper)
    return captured


def test_polygon_with_5000_vertices_is_subdivided_for_processing(
    spark, land, out, monkeypatch
):
    angles = np.linspace(0, 2 * np.pi, 5001) % (2 * np.pi)
    coast = ((0.1 + 0.002 * np.sin(90 * angles)) * [np.cos(angles), np.sin(angles)]).T
    coast_area = np.sum(coast[:-1, 0] * coast[1:, 1] - coast[1:, 0] * coast[:-1, 1]) / 2
    centres = [
        (x / 100 + 0.005, y / 100 + 0.005)
        for x in range(-11, 11)
        for y in range(-11, 11)
    ]
    grid_areas = [
        area(f"plot {c}", polygon(square_ring(c, 0.005)), residents=0) for c in centres
    ]
    gyms = [place(str(n), (0.02 + n * 1e-8, 0.02)) for n in range(2000)]
    source = land(
        **area_tables(area("coast", polygon(coast.tolist())), *grid_areas), places=gyms
    )

    pieces_df = subdivide_shapes(
        Models(spark, source).shapes.filter(f"{AREA_ID} = 'coast'"), AREA_ID
    )
    max_vertices, total_portion = pieces_df.agg(
        F.max(vertex_count()), F.sum("portion")
    ).first()
    assert max_vertices <= PIECE_VERTICES and total_portion == pytest.approx(1)

    overlaps = boundary_overlaps(spark, source).groupBy("first_area").sum().collect()
    assert [row[:3] for row in overlaps] == [
        ("coast", pytest.approx(coast_area), pytest.approx(1))
    ]

    partition_sizes = spy_on(
        monkeypatch,
        "_trapezoids_near",
        lambda _, df: [
            row[1] for row in df.groupBy(spark_partition_id()).count().collect()
        ],
    )
    walkable_share = index_by_key(walkable_area_share(spark, source), AREA_ID)["coast"][
        "walkable_share"
    ]
    assert walkable_share == pytest.approx(
        math.pi * (804 / 111_195) ** 2 / coast_area, rel=0.02
    )
    assert max(partition_sizes[0]) < 0.6 * sum(partition_sizes[0])

    tiles_df = map_tile_export(spark, source, out, zooms=[15])
    assert tiles_df.agg(F.sum("surface_share")).first()[0] == pytest.approx(1, abs=1e-4)
    assert (
        tiles_df.count() == tiles_df.select("tile_x", "tile_y").distinct().count() > 250
    )


def test_trade_areas_enumerate_only_small_areas_on_their_boundary(
    spark, land, monkeypatch
):
    monkeypatch.setattr(point_index, "CROWDED_BASE_CUBE", 10)
    centres = [(x / 1000, y / 1000) for x in range(-18, 19) for y in range(-18, 19)]
    grid_areas = [
        area(str(centre), polygon(square_ring(centre, 0.0005)), residents=1)
        for centre in centres
    ]
    source = land(
        **area_tables(*grid_areas),
        places=[place(str(n), (n / 9000, 0)) for n in range(20)],
    )
    pair_counts = spy_on(monkeypatch, "_shares_left", lambda args, _: args[2].count())

    rows = gym_trade_areas(spark, source).collect()

    for row in rows:
        expected_residents = math.pi * (row.radius_meters / 111.195) ** 2
        assert row.residents == pytest.approx(expected_residents, rel=1e-3)
    assert len(rows) == 40 and pair_counts[0] < 0.3 * sum(row.residents for row in rows)
