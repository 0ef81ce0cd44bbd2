"""Tests for data quality checks and the reports that store their results."""

from datetime import date, datetime, timedelta, timezone

import pytest

from tests.builders import feed_line, place, demographic_update
from tests.support import create_df, index_by_key
from walkshed.operators.checks import (
    ChecksFailed,
    accepted_values,
    find_failing_records,
    not_null,
    run_checks,
    unique,
)
from walkshed.plans.quality.feeds import (
    daily_test_results,
    feed_freshness,
    feed_schema_drift,
)
from walkshed.plans.quality.suite import model_test_suite
from walkshed.sources.table import Table


def test_each_check_type_reports_failure_counts_and_records(spark):
    values = [
        ("a", "x"),
        ("a", "x"),
        ("a", "y"),
        ("b", None),
        (None, "ok"),
        (None, None),
    ]
    df = create_df(spark, values, "id string, label string")
    checks = [unique("id"), *not_null("label"), accepted_values("label", ["ok"])]

    failures = {
        row.check_name: row.failures for row in run_checks(df, checks).collect()
    }
    assert failures == {"unique": 1, "not_null": 2, "accepted_values": 2}
    assert {row[1:] for row in find_failing_records(df, checks, "id").collect()} == {
        ("unique", "a", 3),
        ("not_null", "b", 1),
        ("not_null", None, 1),
        ("accepted_values", "a", 3),
    }


def test_selected_checks_write_report_before_raising(spark, land, out):
    source = land(places=[place("twice"), place("twice")])

    assert (
        model_test_suite(spark, source, out, ["gyms.*.not_null"], strict=True).count()
        == 4
    )
    with pytest.raises(ChecksFailed, match="places"):
        model_test_suite(spark, source, out, ["places.*"], strict=True)
    assert Table(spark, out, "check_report").read().filter("NOT passed").count() == 1
    with pytest.raises(ValueError, match="no check matches"):
        model_test_suite(spark, source, out, ["gym"])


def test_daily_checks_rerun_overwrites_only_selected_day(spark, land, out):
    source = land(
        demographic_updates=[
            demographic_update(n, "a", f"2024-01-0{n}") for n in (1, 2)
        ]
    )
    daily_test_results(spark, source, out)
    land(
        demographic_updates=[
            demographic_update(n, "a", f"2024-01-0{n}") for n in (1, 2)
        ]
    )
    results_df = daily_test_results(spark, source, out, days=[date(2024, 1, 2)])

    actual = results_df.filter("check_name = 'unique'").orderBy("load_date").collect()
    assert [(row.failures, row.pass_rate_7_days) for row in actual] == [
        (0, 1.0),
        (1, 0.5),
    ]


def test_freshness_ignores_future_loads_and_allows_exactly_24_hours(spark, land):
    source = land(
        demographic_updates=[
            demographic_update(n, "a", f"2024-03-1{n}") for n in (0, 2)
        ]
    )
    as_of = datetime(2024, 3, 11, 2, tzinfo=timezone(timedelta(hours=2)))

    row = index_by_key(feed_freshness(spark, source, as_of), "feed")[
        "demographic_updates"
    ]
    assert (row["row_count"], row["hours_since_load"], row["is_stale"]) == (
        1,
        24,
        False,
    )


def test_schema_drift_counts_each_path_once_per_line_up_to_depth_two(spark, land):
    line = feed_line(
        1, '{"a.b": 1, "a": {"b": 2.5, "c": {"d": 1}, "e": null}, "A": [{"f": true}]}'
    )
    actual = feed_schema_drift(spark, land(place_feed=[line])).collect()

    assert sorted(row[:3] for row in actual) == [
        ("A", "array", 1),
        ("a", "object", 1),
        ("a.b", "number", 1),
        ("a.c", "object", 1),
    ]
