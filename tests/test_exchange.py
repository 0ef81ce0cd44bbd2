"""Tests for ingesting exports from external systems and publishing data they can consume."""

import json
import struct
from pathlib import Path

import duckdb
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import expr, to_json
from pyspark.sql.types import StructType

from tests.builders import area, area_tables, place
from tests.support import (
    assert_same_rows,
    create_df,
    index_by_key,
    recorded_plans,
    run_sql,
    count_column_scans,
)
from walkshed.functions.points import detect_encoding, parse_point
from walkshed.plain_sql import load_statement
from walkshed.plans.loads.warehouse import NESTED_COLUMNS, load_warehouse_export
from walkshed.plans.models.catalog import model_catalog_publish
from walkshed.plans.models.views import demand_metrics, gym_directory
from walkshed.sources.csv_export import CsvExport
from walkshed.sources.reader import Sources
from walkshed.sources.schemas import SCHEMAS
from walkshed.sources.table import Table

GEOJSON = "struct('Point' AS type, array(geometry.lon, geometry.lat) AS coordinates)"


def test_parse_point_is_lossless_for_all_encodings(spark):
    cases = {
        "POINT(1)": None,
        "POINT EMPTY": None,
        "0101": None,
        '{"type":"Line","coordinates":[1,2]}': None,
    }
    for point in [
        (-122.41941234567891, 0.1),
        (0.0, -90.0),
        (5e-324, -1.7976931348623157e308),
        (1e-5, 181.0),
    ]:
        cases[json.dumps({"coordinates": point, "type": "Point"})] = ("geojson", *point)
        cases[" point ( {!r} {!r} )".format(*point)] = ("wkt", *point)
        cases[struct.pack("<BIdd", 1, 1, *point).hex()] = ("wkb", *point)
        cases[struct.pack(">BIIdd", 0, 0x20000001, 4326, *point).hex().upper()] = (
            "wkb",
            *point,
        )
    df = create_df(spark, zip(cases), "text string").selectExpr(
        "text", detect_encoding("text"), parse_point("text")
    )

    assert {
        text: point and (encoding, *point) for text, encoding, point in df.collect()
    } == cases


@pytest.mark.parametrize("point", ["to_json(geometry)", f"to_json({GEOJSON})", GEOJSON])
def test_reads_parquet_places_with_json_columns_from_custom_path(
    spark, awkward_dir, out, point
):
    json_cols = {
        "geometry": expr(point),
        **{name: to_json(name) for name in NESTED_COLUMNS},
    }
    Sources(spark, awkward_dir).read("places").withColumns(json_cols).write.parquet(out)

    assert_same_rows(
        gym_directory(spark, {"places": out}), gym_directory(spark, awkward_dir)
    )


def test_unknown_point_format_raises_error(spark, out):
    spark.sql("SELECT 'a' AS id, struct(1D AS x, 2D AS y) AS geometry").write.parquet(
        out
    )
    with pytest.raises(ValueError, match="no known form"):
        gym_directory(spark, {"places": out})


def test_loaded_export_is_usable_as_source_and_reports_malformed_values(
    spark, land, out
):
    # The second row is intentionally malformed.
    rows = [
        ("a", "POINT(1 2)", '{"primary":" É"}', "gym"),
        ("b", "POINT(", '{"primary":', "gym"),
    ] * 2
    export_df = create_df(
        spark, rows, "ID string, GEOMETRY string, NAMES string, BASIC_CATEGORY string"
    )
    export_df.write.parquet(f"{out}/x")
    places = index_by_key(
        load_warehouse_export(
            spark, {"*": land(**area_tables(area("1"))), "places": f"{out}/x"}, out
        ),
        "place_id",
    )

    expected_fields = {"place_name": " É", "latitude": 2, "point_encoding": "wkt"}
    assert expected_fields.items() <= places["a"].items()
    parse_errors = sorted(
        map(tuple, Table(spark, out, "unreadable_values").read().collect())
    )
    assert parse_errors == [("b", "geometry", "POINT("), ("b", "names", '{"primary":')]
    assert [
        job(spark, f"{out}/sources").count() for job in (gym_directory, demand_metrics)
    ] == [1, 1]


@pytest.mark.parametrize("repeated_keys_allowed", ["true", "false"])
def test_loader_and_report_agree_across_configs(
    spark, land, out, configure, repeated_keys_allowed
):
    configure({"spark.sql.variant.allowDuplicateKeys": repeated_keys_allowed})
    # Most of these JSON strings are intentionally malformed.
    parseable = {
        '{"primary":"D","x":1,"x":2}': "D",
        ' {"primary":"first","primary":"last"}\n': "last",
        '{"common":{"en":[1]},"primary":"E"}': "E",
        '{"common":[7,{"primary":[]}],"primary":"F"}': "F",
        "{}": None,
        "null": None,
    }
    unparseable = [
        *[
            '"C"',
            "",
            " ",
            "7",
            '[{"primary":"G"}]',
            "{'primary':'H'}",
            '{"primary":"I",}',
        ],
        *[
            '{"primary":"B"} junk',
            '{"primary":"B"}]',
            '{"primary":"B"},0]',
            '{"primary":"B"}{}',
        ],
        *[
            '{"primary":"B"},"is_whole":true}',
            '{"primary":"B"},"x":1',
            '{"primary":"J","x":tru}',
        ],
    ]
    point = '{"type":"Point","type":"Point","coordinates":[1,2]}'
    rows = [(text, point, text, '["1"]') for text in [*parseable, *unparseable]]
    rows.append(("others", f"{point} junk", None, '{"p":"3"}'))
    create_df(
        spark, rows, "ID string, GEOMETRY string, NAMES string, PHONES string"
    ).write.parquet(out)

    sources = {"*": land(), "places": out}
    places = index_by_key(
        load_warehouse_export(spark, sources, f"{out}-loaded"), "place_id"
    )

    assert [places["others"][name] for name in ("phone", "latitude")] == [None, None]
    assert {text: places[text]["place_name"] for text in parseable} == parseable
    assert {(places[t]["place_name"], places[t]["latitude"]) for t in unparseable} == {
        (None, 2)
    }
    report = (
        Table(spark, f"{out}-loaded", "unreadable_values").read().drop("text").collect()
    )
    expected = [(text, "names") for text in unparseable]
    assert sorted(report) == sorted(
        [*expected, ("others", "geometry"), ("others", "phones")]
    )


@pytest.mark.parametrize("names", ['{"primary":"A"}', '{"primary":'])
def test_reparses_only_columns_with_malformed_values(spark, land, out, names):
    # Synthetic test rows; the second `names` value is intentionally malformed.
    rows = [
        ("a", "POINT(1 2)", names, "x"),
        (None, None, names, "y"),
        ("b", " null", None, None),
    ]
    create_df(
        spark, rows * 2, "ID string, GEOMETRY string, NAMES string, X string"
    ).write.parquet(out)

    with recorded_plans() as plans:
        loaded_df = load_warehouse_export(
            spark, {"*": land(), "places": out}, f"{out}-loaded"
        )

    expected_errors = (
        [] if names.endswith("}") else [("a", "names", names), (None, "names", names)]
    )
    assert count_column_scans("GEOMETRY", plans) == 1
    assert count_column_scans("NAMES", plans) == (2 if expected_errors else 1)
    report_df = Table(spark, f"{out}-loaded", "unreadable_values").read()
    assert report_df.columns == ["place_id", "column_name", "text"]
    assert sorted(map(tuple, report_df.collect()), key=repr) == expected_errors
    assert set(index_by_key(loaded_df, "place_id")) == {"a", "b", None}
    stored_df = spark.read.parquet(f"{out}-loaded/sources/places.parquet")
    assert stored_df.count() == 6
    schema_columns = StructType.fromDDL(SCHEMAS["places"]).names
    assert set(stored_df.columns) == {*schema_columns, "x", "point_encoding"}


@pytest.mark.parametrize("columns", ["ID string, NAMES string", "ID string"])
def test_empty_export_loads_with_empty_report(spark, land, out, columns):
    create_df(spark, [], columns).write.parquet(out)

    assert load_warehouse_export(
        spark, {"*": land(), "places": out}, f"{out}-loaded"
    ).isEmpty()
    assert Table(spark, f"{out}-loaded", "unreadable_values").read().isEmpty()


def test_models_are_published_as_plain_parquet_and_overwritten_on_rerun(
    spark, land, awkward_dir, out
):
    def read_published(path):
        result = duckdb.sql(
            f"SELECT COLUMNS(lambda c: c != 'geometry_json') FROM '{out}/{path}/*.parquet'"
        )
        return [dict(zip(result.columns, row)) for row in result.fetchall()]

    small_source = land(**area_tables(area("1")), places=[place("a")])
    model_catalog_publish(spark, small_source, out, database="default")
    catalog = model_catalog_publish(
        spark, awkward_dir, out, database="default"
    ).collect()
    with pytest.raises(AnalysisException):
        model_catalog_publish(
            spark, {"*": small_source, "places": f"{out}/absent"}, out
        )

    mart = run_sql(load_statement("national_mart"), awkward_dir)
    assert_same_rows(read_published("marts/mart"), mart)
    assert_same_rows(
        spark.table("default.intermediate_gyms"), read_published("intermediate/gyms")
    )
    assert spark.table("default.marts_mart").count() == len(mart)
    null_count = sum(row["state"] is None for row in mart)
    assert ("marts", "mart", "state", "string", len(mart), null_count) in catalog


def test_csv_export_does_not_overwrite_unmanaged_directory(spark, out):
    Path(out, "export").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        CsvExport(spark, out, "export").replace(spark.range(1), {"id": "Id"})
