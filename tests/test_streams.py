"""Streaming results are independent of batching, input order, duplicates and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import demographic_update
from tests.support import assert_same_rows, run_sql, stop_at
from tests.worlds import build_edge_case_dataset
from walkshed.jobs import JOBS
from walkshed.plain_sql import load_statement
from walkshed.sources.table import Table
from walkshed.streaming.runner import StreamTrigger


@pytest.mark.parametrize(
    "name, feed, last_table_written",
    [
        ("stream_feed_landing", "place_feed", "place_feed_quarantine"),
        ("stream_gym_change_impact", "place_feed", "gym_change_impact"),
        ("stream_radius_counts", "place_feed", "live_gym_counts"),
        ("stream_gym_transitions", "place_feed", "gym_transitions"),
        ("stream_demand_scores", "demographic_updates", "live_demand"),
        ("stream_update_windows", "demographic_updates", "weekly_revisions"),
    ],
)
def test_recovers_from_mid_batch_crash_with_out_of_order_input(
    spark, land, out, name, feed, last_table_written
):
    dataset = build_edge_case_dataset()
    rows = dataset.pop(feed)
    random.Random(1).shuffle(rows)
    land(**dataset, **{feed: rows[:50]})
    source = land(**{feed: rows[40:100]})
    trigger = StreamTrigger(files_per_batch=1)

    with stop_at(last_table_written, write=2), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        JOBS[name](spark, source, out, trigger)
    land(**{feed: rows[100:] + rows[:10]})

    assert_same_rows(
        JOBS[name](spark, source, out, trigger), run_sql(load_statement(name), source)
    )


def test_only_updates_over_a_week_late_are_routed_to_late_revisions(spark, land, out):
    rows = [
        demographic_update(
            1, "06", "2024-01-07T23:59:59", loaded="2024-01-14T23:59:59"
        ),
        demographic_update(2, "06", "2024-01-08", loaded="2024-01-15T00:00:01"),
    ]
    for _ in range(2):
        weekly_df = JOBS["stream_update_windows"](
            spark, land(demographic_updates=rows), out
        )

    assert [(str(row.week_start), row.updates) for row in weekly_df.collect()] == [
        ("2024-01-01", 1)
    ]
    assert [
        row.update_id for row in Table(spark, out, "late_revisions").read().collect()
    ] == [2]


def test_empty_landing_folder_returns_empty_result(spark, tmp_path, out):
    (tmp_path / "place_feed.parquet").mkdir()
    assert JOBS["stream_feed_landing"](spark, str(tmp_path), out).isEmpty()


def test_running_stream_processes_new_files(spark, land, out):
    scores_table = Table(spark, out, "live_demand")

    def wait_for_row_count(expected_count):
        deadline = time.monotonic() + 120
        while not (
            scores_table.exists() and scores_table.read().count() == expected_count
        ):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    source = land(demographic_updates=[demographic_update(1, "a", "2024-01-01")])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            JOBS["stream_demand_scores"],
            spark,
            source,
            out,
            StreamTrigger(every="1 second"),
        )
        try:
            wait_for_row_count(1)
            land(demographic_updates=[demographic_update(2, "b", "2024-01-02")])
            wait_for_row_count(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert future.result().count() == 2
