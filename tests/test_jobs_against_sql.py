"""Test every job against its reference SQL on sample and edge-case data, and on empty input."""

import pytest

from tests.support import assert_same_rows, collect_dicts, run_sql
from walkshed.jobs import JOBS
from walkshed.operators.concurrency import run_concurrently
from walkshed.plain_sql import has_statement, load_statement

# These jobs report on a fixed set of items, so they return rows even when the sources are empty.
EMPTY_INPUT_ROW_COUNTS = {
    "model_test_suite": 38,
    "audited_model_build": 38,
    "city_dashboard_refresh": 1,
    "colour_domains": 4,
    "feed_freshness": 3,
    "census_column_profile": 57,
    "model_catalog_publish": 71,
}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, name, empty_dir, sample_dir, awkward_dir):
    source_dirs = [sample_dir, awkward_dir] if has_statement(name) else []

    def make_task(source_dir):
        return lambda: collect_dicts(JOBS[name](spark, source_dir))

    empty_input_result, *results = run_concurrently(
        spark, *map(make_task, [empty_dir, *source_dirs])
    )

    assert len(empty_input_result) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    for source_dir, rows in zip(source_dirs, results):
        assert rows
        assert_same_rows(rows, run_sql(load_statement(name), source_dir))
