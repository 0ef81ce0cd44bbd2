"""Tests that boundaries are parsed once and neither they nor stored census tables are shuffled."""

import re

import pytest

from tests.builders import area, area_tables, place, write_source_tables
from tests.support import (
    assert_same_rows,
    final_plan,
    recorded_plans,
    run_sql,
    shuffled_columns,
)
from tests.worlds import build_edge_case_dataset
from walkshed.jobs import JOBS
from walkshed.plain_sql import load_statement
from walkshed.plans.models.area_store import store_areas
from walkshed.plans.models.staging import Models
from walkshed.sources.reader import Sources
from walkshed.sources.table import Table

BOUNDARY_COLUMNS = {"geometry", "geometry_json", "geography", "parsed", "outline"}


@pytest.fixture(scope="module")
def in_many_files(spark, tmp_path_factory):
    """Source tables with one boundary file per core and duplicate rows across those files."""
    dataset = build_edge_case_dataset()
    source_dir = tmp_path_factory.mktemp("many_files")
    boundaries = dataset.pop("area_boundaries")
    write_source_tables(source_dir, **dataset, area_boundaries=boundaries[:9])
    for part in range(5):
        write_source_tables(source_dir, area_boundaries=boundaries[part::5])
    return str(source_dir)


@pytest.fixture(scope="module")
def store(spark, in_many_files, tmp_path_factory):
    return store_areas(
        Sources(spark, in_many_files), str(tmp_path_factory.mktemp("store")), 5
    )


@pytest.mark.parametrize("name", ["national_mart", "choropleth_layer"])
def test_raw_boundaries_are_parsed_once_and_not_shuffled(
    spark, in_many_files, as_if_large, name
):
    with recorded_plans() as plans, shuffled_columns() as shuffled:
        result_df = JOBS[name](spark, in_many_files)

    assert sum("from_json" in plan for plan in plans) == 1
    assert "opportunity_score" in shuffled and not shuffled & BOUNDARY_COLUMNS
    assert not any("Broadcast" in plan for plan in plans)
    assert result_df.count() == result_df.distinct().count() > 0
    assert spark.conf.get("spark.sql.requireAllClusterKeysForCoPartition") == "true"
    assert not [
        table for table in spark.catalog.listTables() if "walkshed" in table.name
    ]


def test_mart_builds_when_catalog_rejects_bucketed_tables(
    spark, in_many_files, configure
):
    configure({"spark.sql.sources.bucketing.maxBuckets": "1"})
    expected = run_sql(load_statement("national_mart"), in_many_files)
    assert_same_rows(JOBS["national_mart"](spark, in_many_files), expected)


def test_all_four_bucketed_tables_join_without_exchange(
    spark, store, in_many_files, as_if_large
):
    plan = final_plan(Models(spark, store).demand)

    assert plan.count("Bucketed: true") == 4 and not re.search(
        "Exchange|from_json", plan
    )
    expected = run_sql(load_statement("demand_metrics"), in_many_files)
    assert_same_rows(JOBS["demand_metrics"](spark, store), expected)


def test_mart_from_store_skips_parsing_and_shuffles_only_scores(
    spark, store, in_many_files, out, as_if_large
):
    with recorded_plans() as plans, shuffled_columns() as shuffled:
        result_df = JOBS["national_mart"](spark, store, out)

    assert not any("from_json" in plan for plan in plans)
    assert not shuffled & BOUNDARY_COLUMNS and not any(
        re.match(r"b\d", c) for c in shuffled
    )
    assert_same_rows(result_df, run_sql(load_statement("national_mart"), in_many_files))
    query = f"""SELECT DISTINCT census_block_group, geometry AS geometry_json FROM area_boundaries
        SEMI JOIN ({load_statement("demand_metrics")}) USING (census_block_group)"""
    mart = Table(spark, out, "national_mart")
    stored_df = mart.read().select("census_block_group", "geometry_json")
    assert_same_rows(stored_df, run_sql(query, in_many_files))
    layer_df = JOBS["choropleth_layer"](
        spark, f"{out}/no sources", mart_table=mart.path
    )
    assert_same_rows(layer_df, JOBS["choropleth_layer"](spark, store))


@pytest.mark.parametrize(
    "name", ["area_outlines", "city_boundaries_staging", "orphan_keys"]
)
def test_other_jobs_accept_store_as_source(spark, store, in_many_files, name):
    assert_same_rows(
        JOBS[name](spark, store), run_sql(load_statement(name), in_many_files)
    )


def test_store_areas_overwrites_existing_store(spark, land, out):
    store_areas(
        Sources(spark, land(**area_tables(area("1")), places=[place("a")])), out
    )
    store_areas(Sources(spark, land(**area_tables(area("2")))), out, buckets=2)
    assert JOBS["demand_metrics"](spark.newSession(), out).count() == 2
