"""Tests for the physical plan properties needed to scale to large inputs."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from tests.builders import DOWNTOWN, area, area_tables, change_event, north_of, place
from tests.support import assert_same_rows, final_plan, recorded_plans, run_sql
from walkshed.config import CITY
from walkshed.jobs import JOBS
from walkshed.operators import point_index
from walkshed.operators.frames import repartition_for_compute
from walkshed.plain_sql import load_statement
from walkshed.plans.models.staging import Models
from walkshed.sources.table import Table


@pytest.mark.parametrize(
    "name",
    [
        "radius_pairs",
        "area_labels",
        "city_distance_matrix",
        "place_area_assignment",
        "market_top_opportunities",
        "gym_competition",
        "duplicate_places",
        "county_distance_bands",
        "scenario_sweep",
    ],
)
def test_large_inputs_avoid_broadcast_cartesian_python_and_single_partition(
    spark, awkward_dir, as_if_large, name
):
    with recorded_plans() as plans:
        result_df = JOBS[name](spark, awkward_dir)

    for plan in [*plans, final_plan(result_df)]:
        assert not re.search("Broadcast|Cartesian|Python|SinglePartition", plan)
    assert_same_rows(result_df, run_sql(load_statement(name), awkward_dir))


def test_region_scans_use_predicate_pushdown_and_column_pruning(
    spark, awkward_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    models = Models(spark, awkward_dir, CITY)

    gyms_plan = final_plan(models.gyms.select("place_id", "longitude"))
    areas_plan = final_plan(models.areas)
    assert (
        "GreaterThanOrEqual(geometry.lon,-122.52)" in gyms_plan
        and "phones" not in gyms_plan
    )
    assert (
        "EqualTo(county,San Francisco County)" in areas_plan
        and "b01001e25" not in areas_plan
    )
    assert areas_plan.count("from_json") == 2


def test_partition_count_scales_with_input_size(spark, configure):
    configure({"spark.sql.shuffle.partitions": "200"})

    def count_partitions(num_rows):
        plan = (
            repartition_for_compute(spark.range(num_rows), "id")
            ._jdf.queryExecution()
            .executedPlan()
        )
        return int(re.search(r"hashpartitioning\(\S+ (\d+)", plan.toString())[1])

    assert count_partitions(10) == spark.sparkContext.defaultParallelism
    assert count_partitions(10**12) > 900 * count_partitions(10**9) > 90_000


def test_check_suite_joins_census_tables_once(spark, awkward_dir):
    with recorded_plans() as plans:
        JOBS["model_test_suite"](spark, awkward_dir)
    assert sum("b19013e1" in plan for plan in plans) == 1


def test_changes_skewed_to_one_location_are_joined_across_multiple_tasks(
    spark, land, out, as_if_large, monkeypatch
):
    monkeypatch.setattr(point_index, "CROWDED_BASE_CUBE", 5)
    points = [DOWNTOWN if n % 3 == 0 else (n / 10, 0.0) for n in range(600)]
    source = land(
        **area_tables(*(area(str(n), north_of(DOWNTOWN, 30 * n)) for n in range(20))),
        place_feed=[
            change_event(n, 1, place(str(n), point)) for n, point in enumerate(points)
        ],
    )
    job_name = "stream_gym_change_impact"

    assert_same_rows(
        JOBS[job_name](spark, source, out), run_sql(load_statement(job_name), source)
    )
    rows_per_file_df = (
        Table(spark, out, "gym_change_impact").read().groupBy(input_file_name()).count()
    )
    assert rows_per_file_df.agg(F.max("count")).first()[0] < 0.6 * 200 * 20


def test_approx_reachable_gyms_does_not_materialize_pairs(spark, land):
    # Materializing every area-gym pair would produce 600 million rows.
    source = land(
        **area_tables(
            *(area(f"06075{n:07d}", north_of(DOWNTOWN, n / 8)) for n in range(6000))
        ),
        places=[place(str(n)) for n in range(100_000)],
    )
    row = JOBS["approx_reachable_gyms"](spark, source).first()
    assert (row.pair_count, row.reachable_gyms) == (
        600_000_000,
        pytest.approx(100_000, rel=0.03),
    )
