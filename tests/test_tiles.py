"""Tests for how much geometry the map tile export clips and stores."""

import json

import pytest

from tests.builders import area, area_tables, place, polygon, square_ring
from walkshed.plans.dashboard import tiles


def test_only_areas_crossing_tile_boundaries_are_clipped_per_zoom(
    spark, land, monkeypatch
):
    single_tile_rings = {
        str(n): square_ring((0.01 + n / 1000, 0.01), 0.0005) for n in range(30)
    }
    shapes = {**single_tile_rings, "astride": square_ring((0.001, 0.02), 0.002)}
    source = land(
        **area_tables(*(area(name, polygon(ring)) for name, ring in shapes.items())),
        places=[place("gym", (0.0, 0.01))],
    )
    clip, clip_input_counts = tiles._in_tiles, []
    monkeypatch.setattr(
        tiles,
        "_in_tiles",
        lambda rows, zoom: clip_input_counts.append(rows.count()) or clip(rows, zoom),
    )

    rows = tiles.map_tile_export(spark, source).collect()

    assert clip_input_counts == [1, 2, 2]
    expected_shares = [
        ("astride", -1, 0.25),
        ("astride", 0, 0.75),
        *((name, 0, 1) for name in single_tile_rings),
    ]
    assert len(rows) == 3 * len(expected_shares)
    assert {row[:4]: row.surface_share for row in rows} == {
        (zoom, 2 ** (zoom - 1) + x_offset, 2 ** (zoom - 1) - 1, name): pytest.approx(
            share
        )
        for zoom in (8, 10, 12)
        for name, x_offset, share in expected_shares
    }
    for row in rows:
        if ring := single_tile_rings.get(row.census_block_group):
            assert json.loads(row.geometry) == {
                "type": "MultiPolygon",
                "coordinates": [[ring]],
            }
