"""Tests that data quality checks observed during a write match checks run as a table scan."""

import pytest

from tests.builders import area, area_tables, place
from tests.support import create_df, recorded_plans
from walkshed.operators.checks import (
    ChecksFailed,
    accepted_values,
    not_null,
    run_checks,
    unique,
)
from walkshed.operators.observed import ObservedChecks, deduplicate_with_count
from walkshed.plans.quality.audited import audited_model_build
from walkshed.sources.table import Table

CHECKS = [unique("id"), *not_null("id", "kind"), accepted_values("kind", ["a", "b"])]


@pytest.mark.parametrize(
    "rows, reads_back",
    [
        ([], False),
        ([(1, "a"), (2, "b")], False),
        ([(1, None)] * 3 + [(None, "a")] * 2 + [(2, "x")] * 2 + [(3, "x")], False),
        ([(1, "x"), (2, "y"), (3, "z"), (4, "z")], True),
    ],
)
def test_observed_failure_counts_match_table_scan(spark, out, rows, reads_back):
    rows = create_df(spark, rows, "id long, kind string")
    observed = ObservedChecks(deduplicate_with_count(rows, "id"), "id", CHECKS)
    observed.rows.write.parquet(out)

    failures = observed.failures(spark.read.parquet(out) if reads_back else None)
    assert list(failures.values()) == [
        row.failures for row in run_checks(rows, CHECKS).collect()
    ]


def test_observed_unique_check_rejects_non_key_column(spark):
    with pytest.raises(ValueError, match="only id"):
        ObservedChecks(spark.range(1), "id", [unique("kind")])


def test_sources_are_scanned_once_and_strict_failure_blocks_publish(
    spark, land, out, configure
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    source = land(**area_tables(area("1")), places=[place("a")])
    with recorded_plans() as plans:
        assert (
            audited_model_build(spark, source, out, strict=True)
            .filter("passed")
            .count()
            == 38
        )
    for table in "area_boundaries", "census_age", "census_income", "places":
        assert "".join(plans).count(f"{table}.parquet") == 1

    land(**area_tables(area("2")), places=[place("nameless", name=None)] * 2)
    with pytest.raises(ChecksFailed, match=r"\['gyms', 'places'\]"):
        audited_model_build(spark, source, out, strict=True)

    mart, report = (Table(spark, out, "models", name) for name in ("mart", "report"))
    assert mart.read().count() == 1 and mart.unused_folders() == []
    assert sorted(report.read().filter("NOT passed").drop("passed").collect()) == [
        ("gyms", "display_name", "not_null", 2),
        ("gyms", "place_id", "unique", 1),
        ("places", "place_id", "unique", 1),
    ]
