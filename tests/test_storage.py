"""Tests for versioned tables, scratch space and source readers."""

import json
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, parse_json, raise_error, to_json

from tests.builders import place
from tests.support import assert_same_rows, create_df
from walkshed.operators.concurrency import materialize_while
from walkshed.plans.models.views import gym_directory
from walkshed.sources.csv_export import CsvExport
from walkshed.sources.files import Folder
from walkshed.sources.reader import Sources
from walkshed.sources.scratch import materialize, scratch_scope, get_shared_folder
from walkshed.sources.table import MAX_PATCHES, Table


@pytest.fixture
def table(spark, out):
    return Table(spark, out, "things")


@pytest.fixture
def things(spark):
    return lambda *rows: create_df(spark, rows, "key long, value string")


def read_sorted_rows(table, version=None):
    return sorted(map(tuple, table.read(version).collect()))


def test_earlier_versions_stay_readable_and_can_be_restored(table, things):
    assert not table.exists() and table.version == 0
    v1_df = table.replace(things((1, "old"))).read()
    table.replace(things((2, "new")))

    assert v1_df.first().value == "old"
    assert (read_sorted_rows(table), read_sorted_rows(table, 1)) == (
        [(2, "new")],
        [(1, "old")],
    )
    assert read_sorted_rows(table.restore(1)) == [(1, "old")] and table.version == 3


def test_upserted_returns_only_written_rows_across_patch_compaction(table, things):
    table.replace(things((0, "first")))
    for key in range(MAX_PATCHES):
        written_df = table.upserted(things((key, "new")), ["key"])
        assert written_df.inputFiles() and written_df.collect() == [(key, "new")]

    assert len(table.manifest().patches) < MAX_PATCHES
    assert table.upserted(things(), ["key"]).isEmpty()
    assert read_sorted_rows(table) == [(key, "new") for key in range(MAX_PATCHES)]


def test_unused_folders_excludes_last_two_versions(table, things):
    table.replace(things()).replace(things())
    assert table.unused_folders() == []
    assert (
        table.upsert(things((1, "a")), ["key"]).unused_folders()
        == table.manifest(1).folders
    )


def test_failed_write_leaves_table_unchanged(table, things):
    table.replace(things((1, "old")))
    failing_df = (
        things((1, "new"))
        .repartition(2)
        .withColumn("value", raise_error("value").cast("string"))
    )

    for write in (table.replace, table.append, lambda df: table.upsert(df, ["key"])):
        with pytest.raises(PySparkException):
            write(failing_df)
    assert read_sorted_rows(table) == [(1, "old")] and table.version == 1


def test_upsert_replaces_and_deletes_by_key_across_compaction(
    table, things, monkeypatch
):
    monkeypatch.setattr("walkshed.sources.table.MAX_PATCHES", 3)
    table.upsert(
        things((1, "a"), (1, "b"), (2, "c"), (3, "d")), ["key"], source="first"
    )
    table.upsert(things((1, "e"), (4, "f")), ["key"], clear=things((1, ""), (2, "")))
    table.upsert(
        things((2, "g"), (2, "h")).select("value", "key"),
        ["key"],
        clear=things((4, "")),
    )
    assert read_sorted_rows(table) == [(1, "e"), (2, "g"), (2, "h"), (3, "d")]

    table.upsert(things(), ["key"], clear=things((3, "")))
    assert read_sorted_rows(table) == [(1, "e"), (2, "g"), (2, "h")]
    assert table.manifest().patches == [] and table.manifest().notes == {
        "source": "first"
    }


def test_empty_upsert_is_noop_and_small_upserts_do_not_rewrite_large_table(
    spark, table, things
):
    table.replace(spark.range(5000).selectExpr("id AS key", "md5(string(id)) AS value"))
    assert (
        table.upsert(things(), ["key"]).version
        == len(list(Path(table.path, "data").iterdir()))
        == 1
    )

    for key in range(9):
        table.upsert(things((key, "new")), ["key"], clear=things((key + 100, "")))
    assert table.manifest().folders == table.manifest(1).folders
    assert len(table.manifest().patches) == 2
    assert tuple(
        table.read().selectExpr("count(*)", "count_if(value = 'new')").first()
    ) == (4991, 9)


def test_append_new_skips_existing_keys(table, things, monkeypatch):
    monkeypatch.setattr("walkshed.sources.table.MAX_APPENDS", 2)
    for batch_df in (
        things((1, "a"), (5, "b")),
        things((5, "again"), (3, "c")),
        things((7, "d")),
        things(),
    ):
        table.append_new(batch_df, ["key"])
    assert read_sorted_rows(table) == [(1, "a"), (3, "c"), (5, "b"), (7, "d")]
    assert len(table.manifest().folders) == 2


def test_rejects_schema_mismatch_key_mismatch_and_missing_version(table, things):
    table.replace(things()).upsert(things((1, "a")), ["key"])
    with pytest.raises(ValueError, match="has columns"):
        table.upsert(things().drop("value"), ["key"])
    with pytest.raises(ValueError, match="keyed by"):
        table.upsert(things(), ["value"])
    with pytest.raises(FileNotFoundError):
        table.read(9)


def test_existing_version_is_never_overwritten(spark, out):
    folder = Folder(spark, out)
    folder.create_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_csv_export_round_trip(spark, out, things):
    df = things((1, '007, "quoted"'), (2, None), (3, " é "))
    export = CsvExport(spark, out, "export")
    export.replace(things((9, "earlier")), {"key": "Key", "value": "Value"})
    assert_same_rows(
        export.replace(df, {"key": "Key (0.5)", "value": "Value"}).read(), df
    )
    assert (
        spark.read.csv(f"{out}/export", header=True, recursiveFileLookup=True).count()
        == 3
    )


def test_scratch_scope_deletes_only_files_created_in_scope(spark, things):
    def get_file_path(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_path = get_file_path(materialize(things((1, "a"))))
    with scratch_scope():
        scoped_paths = list(
            map(
                get_file_path,
                materialize_while(things(), lambda: materialize(things())),
            )
        )
        assert all(
            path.is_relative_to(urlparse(get_shared_folder(spark)).path)
            for path in scoped_paths
        )
    assert unscoped_path.exists() and not any(path.exists() for path in scoped_paths)


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    "encode", [col, to_json, lambda name: parse_json(to_json(name))]
)
def test_catalog_places_support_struct_json_and_variant_columns(
    spark, awkward_dir, encode
):
    nested_cols = ("geometry", "names", "categories", "addresses", "phones", "websites")
    places_df = (
        Sources(spark, awkward_dir)
        .read("places")
        .withColumns({c: encode(c) for c in nested_cols})
    )
    places_df.toDF(
        *(name.upper() for name in places_df.columns)
    ).createOrReplaceGlobalTempView("places")

    assert_same_rows(
        gym_directory(spark, "catalog:global_temp"), gym_directory(spark, awkward_dir)
    )


def test_nested_field_type_mismatch_does_not_affect_sibling_fields(spark, land):
    names_json = json.dumps({"primary": "Long Name", "common": {"en": "Short"}})
    places_df = Sources(spark, land(places=[place("a")])).read("places")
    places_df.withColumn("names", lit(names_json)).createOrReplaceGlobalTempView(
        "places"
    )

    assert (
        gym_directory(spark, "catalog:global_temp").first().display_name == "Long Name"
    )
