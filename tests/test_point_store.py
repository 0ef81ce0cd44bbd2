"""Tests for the Hilbert key and for data skipping in point store bounding box queries."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import final_plan, create_df
from walkshed.cli import main
from walkshed.config import Box
from walkshed.functions.places import WORLD
from walkshed.operators.hilbert import with_hilbert_key
from walkshed.sources import point_store
from walkshed.sources.point_store import PointStore
from walkshed.sources.table import Table

POINTS_SCHEMA = "id long, longitude double, latitude double"
BOXES = {
    "block downtown": Box(-122.41, -122.40, 37.77, 37.78),
    "country": Box(10, 30, -10, 10),
    "narrow in longitude": Box(-122.431, -122.430, -90, 90),
    "narrow in latitude": Box(-180, 180, 37.760, 37.761),
    "corner": Box(180, 180, 90, 90),
    "inverted": Box(10, -10, -90, 90),
    "off the map": Box(200, 210, 0, 1),
}


@pytest.fixture(scope="module")
def points():
    """Generate points split evenly between a city, one location and a global uniform sample."""
    rng = np.random.default_rng(0)
    city_points = rng.normal((-122.42, 37.77), 0.03, (10_000, 2))
    uniform_points = rng.uniform((-180, -90), (180, 90), (10_000, 2))
    return np.r_[
        city_points,
        np.full((10_000, 2), 50.0),
        uniform_points,
        [(180, 90), (-180, -90)],
    ]


@pytest.fixture(scope="module")
def store(spark, points, tmp_path_factory):
    rows = [(n, *point) for n, point in enumerate(points.tolist())]
    invalid_rows = [(-1, None, 0.0), (-2, 181.0, 0.0), (-3, 0.0, float("nan"))]
    store = PointStore(Table(spark, str(tmp_path_factory.mktemp("points"))))
    store.replace(create_df(spark, [(-4, 20.0, 0.0)], POINTS_SCHEMA), "id")
    return store.replace(
        create_df(spark, rows + rows[::100] + invalid_rows, POINTS_SCHEMA), "id"
    )


def row_groups(df):
    """Yield the row count and bounding box of each row group in the DataFrame's input files."""
    for file in df.inputFiles():
        footer = pq.read_metadata(urlparse(file).path)
        for group in map(footer.row_group, range(footer.num_row_groups)):
            lon = group.column(1).statistics
            lat = group.column(2).statistics
            yield group.num_rows, Box(lon.min, lon.max, lat.min, lat.max)


def test_hilbert_curve_is_continuous_and_visits_each_cell_once(spark):
    cells_df = spark.range(64 * 64).selectExpr("id % 64 AS x", "id DIV 64 AS y")
    centres_df = cells_df.selectExpr(
        "*",
        "(x + 0.5D) * 360 / 64 - 180 AS longitude",
        "(y + 0.5D) * 180 / 64 - 90 AS latitude",
    )
    keyed_df = with_hilbert_key(with_hilbert_key(centres_df, "coarse", bits=6), "fine")
    path = np.array(keyed_df.orderBy("fine").select("coarse", "x", "y").collect())

    assert path[:, 0].tolist() == list(range(64 * 64))
    assert (np.abs(np.diff(path[:, 1:], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("name", BOXES)
def test_bbox_query_returns_matching_rows_and_skips_most_row_groups(
    store, points, name, configure
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    bbox, (lon, lat) = BOXES[name], points.T
    result_df = store.read(bbox)

    in_bbox = (bbox.min_lon <= lon) & (lon <= bbox.max_lon)
    in_bbox &= (bbox.min_lat <= lat) & (lat <= bbox.max_lat)
    assert (
        sorted(row.id for row in result_df.collect())
        == np.flatnonzero(in_bbox).tolist()
    )
    assert not in_bbox.any() or "GreaterThanOrEqual(latitude" in final_plan(result_df)
    rows_scanned = sum(
        count
        for count, group_bbox in row_groups(result_df)
        if group_bbox.min_lon <= bbox.max_lon and bbox.min_lon <= group_bbox.max_lon
        if group_bbox.min_lat <= bbox.max_lat and bbox.min_lat <= group_bbox.max_lat
    )
    assert rows_scanned < (0.15 if "narrow" in name else 0.04) * len(points)


def test_files_outside_bbox_are_pruned_and_colocated_points_span_files(
    store, points, monkeypatch
):
    world_df = store.read(WORLD)
    corner_df = store.read(BOXES["corner"])
    assert sum(count for count, _ in row_groups(world_df)) == len(points)
    assert (
        len(corner_df.inputFiles())
        == 1
        < len(store.read(Box(50, 50, 50, 50)).inputFiles())
    )

    monkeypatch.setattr(point_store, "MAX_NAMED_FILES", 0)
    assert store.read(BOXES["corner"]).collect() == corner_df.collect()


def test_cli_reads_points_in_bbox(spark, store, out):
    bbox_args = ["--box", "-180", "-180", "-90", "-90"]
    assert main(["box", store.table.path, *bbox_args, "--output", out], spark) == 0
    assert pq.read_table(Path(out))["id"].to_pylist() == [30_001]
