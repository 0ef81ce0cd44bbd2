"""Tests for atomic publishing: readers see the old or the new data after a failure at any step."""

import shutil
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager, suppress
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest

from tests.builders import area, area_tables, change_event, place, demographic_update
from tests.support import (
    Stopped,
    assert_same_rows,
    create_df,
    recorded_plans,
    run_sql,
    count_column_scans,
)
from walkshed.cli import main
from walkshed.plain_sql import load_statement
from walkshed.plans.marts.releases import mart_release_restore, get_mart_releases
from walkshed.sources.csv_export import CsvExport
from walkshed.sources.files import Folder
from walkshed.sources.published import CatalogEntry, PublishedFolder
from walkshed.sources.releases import ReleaseRefused
from walkshed.sources.table import Table

STEPS = [(Folder, "rename"), (Folder, "link"), (CatalogEntry, "point_at")]
MONDAY = datetime(2025, 3, 31, 6)
DAY = timedelta(days=1)
SECOND = timedelta(seconds=1)


@contextmanager
def failing_from(step, for_good=True):
    """Fail the given switch step and, if `for_good`, all later steps to simulate a crash."""
    step_counter = count(1)

    def inject_failure(method):
        def wrapper(*args):
            if (current_step := next(step_counter)) == step or (
                for_good and current_step > step
            ):
                raise Stopped
            return method(*args)

        return wrapper

    with ExitStack() as patches:
        for cls, method_name in STEPS:
            patches.enter_context(
                patch.object(
                    cls, method_name, inject_failure(getattr(cls, method_name))
                )
            )
        yield


@pytest.fixture
def without_links(monkeypatch):
    monkeypatch.setattr(Folder, "link", lambda *_: False)


@pytest.fixture
def database(spark, tmp_path):
    name = f"db_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/catalog'")
    return name


def stage_values(published, *values):
    df = create_df(published.spark, zip(values), "id long")
    return published.stage(df.schema, df.write.parquet)


def ids(df):
    return sorted(row[0] for row in df.collect())


def read_folder_values(path):
    return sorted(row[0] for row in duckdb.sql(f"FROM '{path}/*.parquet'").fetchall())


def test_path_switch_is_atomic_on_failure_at_any_step(spark, out):
    published = PublishedFolder(spark, out, "mart")
    old_version = stage_values(published, 1, 2)
    new_version = stage_values(published, 3, 4)
    actual = []
    for step in range(1, 4):
        published.switch_to(old_version)
        with failing_from(step), suppress(Stopped):
            published.switch_to(new_version)
        actual.append(read_folder_values(published.path))
    assert actual == [[1, 2], [1, 2], [3, 4]]


def test_path_always_resolves_during_switch(spark, out):
    published = PublishedFolder(spark, out, "mart")
    versions = [stage_values(published, 1), stage_values(published, 2)]
    published.switch_to(versions[0])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(lambda: [published.switch_to(v) for v in versions * 10])
        seen = set()
        while not future.done():
            seen.add(Path(published.path).resolve(strict=True).name)
    assert future.result() and seen == set(versions)


@pytest.mark.parametrize("table_format", [None, "parquet"])
def test_catalog_switch_is_atomic_without_symlinks_and_preserves_in_flight_reads(
    spark, tmp_path, database, without_links, table_format
):
    entry = CatalogEntry(database, "mart", table_format)
    published = PublishedFolder(spark, f"{tmp_path}/it's here", "mart", entry)
    old_version = stage_values(published, 1, 2)
    new_version = stage_values(published, 3, 4)
    actual = []
    for step in range(1, 5):
        published.switch_to(old_version)
        in_flight_df = spark.table(str(entry))
        with failing_from(step), suppress(Stopped):
            published.switch_to(new_version)
        actual.append(ids(spark.table(str(entry))))
        assert ids(in_flight_df) == [1, 2]
    assert actual == [[1, 2], [1, 2], [3, 4], [3, 4]]


def test_switch_without_symlinks_rolls_back_on_error_and_rolls_forward_after_crash(
    spark, out, without_links
):
    published = PublishedFolder(spark, out, "mart")
    old_version = stage_values(published, 1)
    new_version = stage_values(published, 2)
    for step in range(1, 5):
        published.switch_to(old_version)
        with failing_from(step, for_good=False), pytest.raises(Stopped):
            published.switch_to(new_version)
        assert read_folder_values(published.path) == [1]

    with failing_from(4), pytest.raises(Stopped):
        published.switch_to(new_version)
    assert not Path(published.path).exists() and read_folder_values(
        published.folder().path
    ) == [2]
    assert main(["recover", published.path], spark) == 0 and read_folder_values(
        published.path
    ) == [2]


def test_folder_published_by_rename_is_replaced_with_symlink(spark, out):
    published = PublishedFolder(spark, out, "mart")
    with patch.object(Folder, "link", return_value=False):
        published.switch_to(old_version := stage_values(published, 1))
    published.switch_to(stage_values(published, 2))
    assert (
        read_folder_values(published.path),
        read_folder_values(published.folder(old_version).path),
    ) == ([2], [1])


def test_csv_export_registers_table_and_does_not_overwrite_unrelated_view(
    spark, out, database
):
    export = CsvExport(spark, out, "export", database)
    for text in "first", ' 007, "quoted"':
        export.replace(create_df(spark, [(text,)], "id string"), {"id": "Id"})
    with pytest.raises(ValueError, match="other columns"):
        export.replace(spark.range(1), {"id": "Id"})
    assert ids(spark.table(f"{database}.export")) == ids(export.read()) == [text]

    spark.sql(f"CREATE VIEW {database}.theirs AS SELECT 1")
    with pytest.raises(FileExistsError):
        CsvExport(spark, out, "theirs", database).replace(spark.range(1), {"id": "Id"})


def test_point_in_time_restore_respects_seven_day_retention(spark, out):
    releases = get_mart_releases(spark, out)
    first_release = releases.publish(lambda: spark.range(2), MONDAY)
    releases.publish(lambda: spark.range(0), MONDAY + DAY)
    assert read_folder_values(releases.published.path) == []

    for as_of, restored_at in [
        (MONDAY - SECOND, MONDAY + 2 * DAY),
        (MONDAY, MONDAY + 8 * DAY + SECOND),
        (MONDAY + 3 * DAY, MONDAY + 2 * DAY),
        (MONDAY, MONDAY + DAY - SECOND),
        (MONDAY, MONDAY + DAY),
    ]:
        with pytest.raises(ReleaseRefused):
            releases.restore(as_of, restored_at)
    assert (
        read_folder_values(releases.published.path) == [] and len(list(releases)) == 2
    )
    assert releases.expired_folders(MONDAY + 8 * DAY) == []
    assert [Path(f).name for f in releases.expired_folders(MONDAY + 9 * DAY)] == [
        first_release.edition
    ]

    monday_jst = (MONDAY + timedelta(hours=9)).replace(
        tzinfo=timezone(timedelta(hours=9))
    )
    releases.restore(monday_jst + DAY - SECOND, MONDAY + 8 * DAY)
    assert read_folder_values(releases.published.path) == [0, 1]
    releases.restore(MONDAY + DAY, MONDAY + 9 * DAY)
    assert read_folder_values(releases.published.path) == []


def test_restore_fails_when_release_files_are_missing(spark, out):
    releases = get_mart_releases(spark, out)
    first_release = releases.publish(lambda: spark.range(1), MONDAY)
    releases.publish(lambda: spark.range(2), MONDAY + DAY)
    shutil.rmtree(releases.published.folder(first_release.edition).path)

    with pytest.raises(FileNotFoundError):
        releases.restore(MONDAY, MONDAY + 2 * DAY)
    assert read_folder_values(releases.published.path) == [0, 1]


def test_retrying_interrupted_release_is_idempotent(spark, out, database):
    releases = get_mart_releases(spark, out, database)
    for step in range(1, 6):
        df = spark.range(step).selectExpr("id", f"0 AS column_{step}")
        with failing_from(step), suppress(Stopped):
            releases.publish(lambda: df, MONDAY + step * DAY)
        releases.publish(lambda: df, MONDAY + step * DAY)

        assert spark.table(f"{database}.released_mart").columns == df.columns
        assert (
            len(read_folder_values(releases.published.path))
            == len(list(releases))
            == step
        )


def test_release_restore_job_resumes_without_source_tables(spark, land, out):
    source = land(
        **area_tables(area("leaves"), area("comes", residents=0)),
        places=[place("a")],
        place_feed=[change_event(1, 1, place("b"))],
        demographic_updates=[
            demographic_update(1, "leaves", "2024-01-01", residents=0),
            demographic_update(2, "comes", "2024-01-01"),
        ],
    )
    with patch("walkshed.sources.releases.Releases.restore", side_effect=Stopped):
        with pytest.raises(Stopped):
            mart_release_restore(spark, source, out)

    result_df = mart_release_restore(spark, f"{out}/no sources", out)
    actual = result_df.select(
        "release_no", "census_block_group", "gyms_within_1_mile"
    ).collect()
    assert sorted(actual) == [(1, "leaves", 1), (2, "comes", 2), (3, "leaves", 1)]
    assert "geometry_json" in spark.read.parquet(f"{out}/released_mart").columns


@pytest.mark.parametrize("named_by", ["link", "catalog", "rename"])
def test_release_restore_job_scans_places_once_and_copies_only_in_rename_mode(
    spark, land, out, request, named_by
):
    database = request.getfixturevalue("database") if named_by == "catalog" else None
    if named_by != "link":
        request.getfixturevalue("without_links")
    source = land(
        **area_tables(
            *[area("leaves"), area("comes", residents=0), area("shapeless", None)] * 2
        ),
        places=[place("a", name=None)] * 2,
        place_feed=[change_event(1, 1, place("b"))] * 2,
        demographic_updates=[
            demographic_update(1, "leaves", "2024-01-01", residents=None),
            demographic_update(2, "comes", "2024-01-01"),
            demographic_update(3, None, "2024-01-01"),
        ],
    )
    with recorded_plans() as plans:
        result_df = mart_release_restore(spark, source, out, database)
    get_mart_releases(spark, out, database).publish(
        lambda: spark.range(1), MONDAY + 2 * DAY
    )

    assert_same_rows(result_df, run_sql(load_statement("mart_release_restore"), source))
    assert count_column_scans("basic_category", plans) == 1
    assert sum("release_no" in plan for plan in plans) == (
        3 if named_by == "rename" else 0
    )


def test_cli_publishes_restores_and_rejects_invalid_restore(spark, out):
    def run_cli(*command, at):
        return main([*command, "--output", out, "--at", at], spark)

    for day in 1, 2:
        mart = Table(spark, out, "built").replace(spark.range(day))
        assert run_cli("release", "--mart-table", mart.path, at=f"2025-04-0{day}") == 0
    assert run_cli("restore", "--as-of", "2025-03-01", at="2025-04-03") == 2
    assert read_folder_values(f"{out}/released_mart") == [0, 1]
    assert run_cli("restore", "--as-of", "2025-04-01T12:00", at="2025-04-03") == 0
    assert read_folder_values(f"{out}/released_mart") == [0]
