"""Tests for mart build outputs, failed check handling and recovery from interrupted runs."""

import json
from decimal import Decimal

import pytest

from tests.builders import (
    DOWNTOWN,
    area,
    area_tables,
    change_event,
    feed_line,
    market,
    north_of,
    place,
    demographic_update,
    write_source_tables,
)
from tests.support import (
    Stopped,
    assert_same_rows,
    index_by_key,
    recorded_plans,
    rows_in_file_order,
    run_sql,
    count_column_scans,
    stop_at,
)
from walkshed.config import Box, Region, Rules
from walkshed.operators.checks import ChecksFailed
from walkshed.plain_sql import load_statement
from walkshed.plans.marts import markets
from walkshed.plans.marts.city import city_mart_build
from walkshed.plans.marts.gated import gated_market_build
from walkshed.plans.marts.national import (
    mart_clustered_write,
    mart_geojson_extract,
    national_mart,
    read_region,
)
from walkshed.plans.marts.refresh import mart_incremental_refresh
from walkshed.plans.models.expectations import MODELS
from walkshed.sources.table import Table

AREA_ID = "census_block_group"
OTHER_REGION = Region("NV", "Other County", Box(9, 11, 9, 11))


@pytest.fixture
def two_cities(land):
    return land(
        **area_tables(
            area("060750000001"),
            area("320030000001", (10, 10), state="NV", county="Other County"),
        ),
        places=[place("here", north_of(DOWNTOWN, 900)), place("there", (10, 10))],
        markets=[
            market(1, (-123, -122, 37, 38)),
            market(2, OTHER_REGION.box, "Other County", "NV"),
        ],
    )


def gym_counts(marts_df):
    return {
        key: row["gyms_within_1_mile"]
        for key, row in index_by_key(marts_df, "market_id").items()
    }


def test_city_build_publishes_views_mart_and_report(spark, two_cities, out):
    mart_df = city_mart_build(spark, two_cities, out, region=OTHER_REGION, strict=True)

    assert list(index_by_key(mart_df, AREA_ID)) == ["320030000001"]
    assert [spark.table(model.view).count() for model in MODELS.values()] == [1] * 6
    stored_row = Table(spark, out, "city_mart").read().first()
    assert stored_row.geography.coordinates == [
        json.loads(stored_row.geometry_json)["coordinates"]
    ]
    assert Table(spark, out, "city_check_report").read().filter("passed").count() == 38


def test_strict_build_failure_skips_downstream_models_and_keeps_previous_mart(
    spark, two_cities, land, out
):
    city_mart_build(spark, two_cities, out)
    land(places=[place("nameless", name=None)])
    with pytest.raises(ChecksFailed, match=r"failed: \['gyms'\]; skipped: \['mart'\]"):
        city_mart_build(spark, two_cities, out, strict=True)

    assert Table(spark, out, "city_mart").read().first().gyms_within_1_mile == 1
    report_df = Table(spark, out, "city_check_report").read()
    assert (
        report_df.count() == 23
        and report_df.filter("NOT passed").first().column_name == "display_name"
    )


def test_city_checks_flag_duplicates_while_mart_deduplicates(
    spark, two_cities, land, out
):
    land(
        area_boundaries=[area("060750000001")],
        places=[place("here", north_of(DOWNTOWN, 900))],
    )

    assert [
        row.gyms_within_1_mile
        for row in city_mart_build(spark, two_cities, out).collect()
    ] == [1]
    failures = (
        Table(spark, out, "city_check_report").read().filter("NOT passed").collect()
    )
    assert sorted(row.model for row in failures) == [
        "boundaries",
        "demand",
        "gyms",
        "mart",
        "places",
    ]
    with pytest.raises(ChecksFailed):
        city_mart_build(spark, two_cities, out, strict=True)
    assert Table(spark, out, "city_mart").version == 1


def test_market_build_resumes_despite_intervening_build(spark, two_cities, land, out):
    with stop_at("market_marts", write=2), pytest.raises(Stopped):
        markets.market_marts_build(spark, two_cities, out, batches=2)
    markets.market_marts_build(spark, two_cities, out, market_ids=[2])
    land(places=[place("new here"), place("new there", (10, 10))])

    assert gym_counts(markets.market_marts_build(spark, two_cities, out)) == {
        1: 1,
        2: 2,
    }
    assert Table(spark, out, "market_marts").manifest().notes == {"done_up_to": {}}


def test_market_build_batches_by_area_count_and_restarts_on_rule_change(
    spark, two_cities, out, monkeypatch
):
    monkeypatch.setattr(
        markets, "AREAS_PER_CORE", 1 / spark.sparkContext.defaultParallelism
    )
    with stop_at("market_marts", write=2), pytest.raises(Stopped):
        markets.market_marts_build(spark, two_cities, out)

    new_rules = Rules(gym_types=(("gym", "Club"),))
    markets.market_marts_build(spark, two_cities, out, rules=new_rules)
    stored_df = (
        Table(spark, out, "market_marts").read().select("market_id", "nearest_gym_type")
    )
    assert sorted(stored_df.collect()) == [(1, "Club"), (2, "Club")]


def test_market_rebuild_overwrites_only_that_market_even_when_empty(
    spark, two_cities, empty_dir, tmp_path, out
):
    markets.market_marts_build(spark, two_cities, out)
    markets_only_dir = write_source_tables(
        tmp_path / "deserted", markets=[market(n, OTHER_REGION.box) for n in (1, 2)]
    )

    assert gym_counts(
        markets.market_marts_build(spark, markets_only_dir, out, market_ids=[2])
    ) == {1: 1}
    assert gym_counts(markets.market_marts_build(spark, empty_dir, out)) == {}


def test_gated_build_keeps_previous_mart_for_failing_market(
    spark, two_cities, land, out
):
    markets.market_marts_build(spark, two_cities, out)
    land(places=[place("nameless", name=None), place("new there", (10, 10))])
    gated_market_build(spark, two_cities, out)

    assert gym_counts(Table(spark, out, "market_marts").read()) == {1: 1, 2: 2}
    failures = Table(spark, out, "market_failed_checks").read().collect()
    assert [(f.market_id, f.model, f.column_name) for f in failures] == [
        (1, "gyms", "display_name")
    ]


def test_clustered_mart_reads_prune_partitions_by_state(spark, awkward_dir, out):
    mart_clustered_write(spark, awkward_dir, out)
    table = Table(spark, out, "clustered_mart")
    folder = f"{table.path}/{table.manifest().folders[0]}"

    alaska_rows = [
        (r["county"], r["opportunity_tier"])
        for r in rows_in_file_order(f"{folder}/state_folder=AK")
    ]
    assert alaska_rows == sorted(alaska_rows)
    # Add a corrupt file to another state's partition so the read fails unless it is pruned.
    with open(f"{folder}/state_folder=CA/unreadable.parquet", "w") as corrupt_file:
        corrupt_file.write("not Parquet")
    county_df = read_region(table, "AK", "Polar County")
    assert (
        county_df.count()
        == sum(county == "Polar County" for county, _ in alaska_rows)
        > 0
    )
    assert {row.state for row in read_region(table, "").collect()} == {""}
    assert read_region(table, None).count() == 1


def test_geojson_extract_preserves_geometries_and_sorts_by_score_descending(
    spark, awkward_dir, out
):
    extract_by_area = index_by_key(
        mart_geojson_extract(spark, awkward_dir, out), AREA_ID
    )
    expected = run_sql(
        f"""FROM ({load_statement("national_mart")}) LEFT JOIN ({load_statement("valid_boundaries")})
            USING ({AREA_ID}) ORDER BY opportunity_score DESC, {AREA_ID}""",
        awkward_dir,
    )

    for expected_row in expected:
        row = extract_by_area[expected_row[AREA_ID]]
        assert json.loads(row["geometry"] or "null") == json.loads(
            expected_row["geometry"] or "null"
        )
        assert row["vertices"] == (
            expected_row["positions"] and len(expected_row["positions"])
        )
        assert all(
            row[c] == expected_row[c]
            for c in ("geometry_type", "opportunity_score", "opportunity_tier")
        )
    table = Table(spark, out, "mart_extract")
    stored_rows = rows_in_file_order(f"{table.path}/{table.manifest().folders[0]}")
    assert [row[AREA_ID] for row in stored_rows] == [row[AREA_ID] for row in expected]


def test_refresh_recovers_from_interruption_and_writes_only_changed_rows(
    spark, two_cities, land, out
):
    land(
        **area_tables(area("990010000001", (60, 60)), area("990010000002", residents=0))
    )
    mart_incremental_refresh(spark, two_cities, out)
    land(
        place_feed=[change_event(1, 1, place("remote", (50, 50), name="Outpost"))],
        demographic_updates=[
            demographic_update(1, "990010000002", "2024-05-01"),
            demographic_update(2, "320030000001", "2024-05-01", residents=None),
        ],
    )
    with stop_at("national_mart"), pytest.raises(Stopped):
        mart_incremental_refresh(spark, two_cities, out)
    refreshed_df = mart_incremental_refresh(spark, two_cities, out)

    assert_same_rows(
        refreshed_df, run_sql(load_statement("mart_incremental_refresh"), two_cities)
    )
    table = Table(spark, out, "national_mart")
    (changed_rows,) = (
        rows_in_file_order(f"{table.path}/{p}") for p in table.manifest().patches
    )
    assert sorted(row[AREA_ID] for row in changed_rows) == [
        "320030000001",
        "990010000001",
        "990010000002",
    ]


def test_refresh_preserves_mart_rules_and_is_noop_without_new_data(
    spark, two_cities, land, out
):
    national_mart(
        spark, two_cities, out, Rules(cohort_weight=Decimal("1.00"), walk_m=950.5)
    )
    for update_id, updated_at, cohort in (7, "2024-05-01", 800), (
        3,
        "2024-06-01",
        1000,
    ):
        land(
            demographic_updates=[
                demographic_update(update_id, "060750000001", updated_at, cohort=cohort)
            ]
        )
        mart_incremental_refresh(spark, two_cities, out)

    extract_row = index_by_key(mart_geojson_extract(spark, two_cities, out), AREA_ID)[
        "060750000001"
    ]
    assert (extract_row["opportunity_score"], extract_row["vertices"]) == (
        1.5 * (1000 + 27 + 270),
        5,
    )
    with recorded_plans() as plans:
        mart_incremental_refresh(spark, two_cities, out)
    assert plans == []


def test_initial_refresh_scans_places_once(spark, two_cities, land, out):
    land(place_feed=[change_event(1, 1, "here")])
    with recorded_plans() as plans:
        refreshed_df = mart_incremental_refresh(spark, two_cities, out)

    assert count_column_scans("basic_category", plans) == 1
    assert_same_rows(
        refreshed_df, run_sql(load_statement("mart_incremental_refresh"), two_cities)
    )


def test_refresh_requires_boundaries_only_for_new_areas(spark, land, tmp_path, out):
    existing_area = area("stays")
    new_area = area("enters", (10, 10), residents=0)
    source = land(
        **area_tables(existing_area, new_area),
        places=[place("old")],
        place_feed=[change_event(1, 1, place("new"))],
        demographic_updates=[demographic_update(1, "enters", "2024-05-01")],
    )
    national_mart(spark, source, out)
    new_boundaries_dir = write_source_tables(
        tmp_path / "new", area_boundaries=[new_area]
    )
    sources = {
        "*": source,
        "area_boundaries": f"{new_boundaries_dir}/area_boundaries.parquet",
    }
    refreshed_df = mart_incremental_refresh(spark, sources, out)

    assert_same_rows(
        refreshed_df, run_sql(load_statement("mart_incremental_refresh"), source)
    )
    stored_by_area = index_by_key(Table(spark, out, "national_mart").read(), AREA_ID)
    for source_area in existing_area, new_area:
        row = stored_by_area[source_area[AREA_ID]]
        assert row["geometry_json"] == source_area["geometry"]
        assert row["geography"]["coordinates"] == [
            json.loads(source_area["geometry"])["coordinates"]
        ]


def test_refresh_preserves_nulls_and_deduplicates_rows(spark, land, out, as_if_large):
    # The boundary of "broken" is intentionally malformed GeoJSON.
    areas = [
        area("served", state=None, county=None),
        area("remote", (10, 10), income=None),
        area("broken", '{"type":'),
        area("shapeless", None, residents=None),
        area("leaves"),
    ]
    source = land(
        **area_tables(*areas * 2), places=[place("a", name=None), place("b", None)] * 2
    )
    first_batch = [
        demographic_update(1, None, "2024-05-01"),
        demographic_update(2, "no such area", "2024-05-01"),
        demographic_update(3, "shapeless", "2024-05-01", income=None),
        demographic_update(4, "broken", "2024-05-01", cohort=None),
        demographic_update(5, "leaves", "2024-05-01", residents=None),
    ]
    second_batch = [
        demographic_update(6, "leaves", "2024-06-01"),
        demographic_update(7, "shapeless", "2024-06-01", residents=0),
        demographic_update(8, "broken", "2024-04-01", residents=0),
    ]
    for updates, feed_lines in [
        (
            first_batch,
            [change_event(1, 1, place("c", (11, 11), name=None)), feed_line(2, None)],
        ),
        (second_batch, [change_event(3, 2, "a")]),
    ]:
        land(demographic_updates=updates * 2, place_feed=feed_lines * 2)
        refreshed_df = mart_incremental_refresh(spark, source, out)

        assert_same_rows(
            refreshed_df, run_sql(load_statement("mart_incremental_refresh"), source)
        )


def test_refreshed_mart_is_empty_only_while_no_gyms_exist(spark, land, out):
    land(**area_tables(area("060750000001")), places=[place("only")])
    for event, expected_count in [
        (change_event(1, 1, "only"), 0),
        (change_event(2, 2, place("next")), 1),
    ]:
        assert (
            mart_incremental_refresh(spark, land(place_feed=[event]), out).count()
            == expected_count
        )
