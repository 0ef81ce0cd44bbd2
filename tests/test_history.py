"""Test the daily mart history against a full rebuild as of each run date."""

from datetime import date, datetime, time

import pytest

from tests.builders import (
    DOWNTOWN,
    area,
    area_tables,
    change_event,
    north_of,
    place,
    demographic_update,
    write_source_tables,
)
from tests.support import Stopped, assert_same_rows, collect_dicts, run_sql, stop_at
from walkshed.plain_sql import load_statement
from walkshed.plans.marts.history import mart_history_backfill


def day(number):
    return date(2025, 1, number)


def with_loaded_at(record, day_and_time):
    return {**record, "loaded_at": datetime.fromisoformat(f"2025-01-{day_and_time}")}


SNAPSHOT = {
    **area_tables(
        area("a"), area("b", north_of(DOWNTOWN, 1200), residents=0), area("c", "broken")
    ),
    "places": [place("first")],
}
FEEDS = {
    "demographic_updates": [
        demographic_update(1, "b", "2024-06-01"),
        demographic_update(2, "a", "2024-06-01", "2025-01-02T06:00:00", residents=7),
        demographic_update(3, "a", "2024-05-01", "2025-01-03", residents=8),
        demographic_update(
            4, "b", "2024-07-01", "2025-01-02T06:00:00.000001", residents=None
        ),
        demographic_update(5, "b", "2024-08-01", "2025-01-04"),
        demographic_update(6, "nowhere", "2024-08-01", "2025-01-04"),
    ],
    "place_feed": [
        with_loaded_at(change_event(1, 2, place("brief")), "02T07:00"),
        with_loaded_at(change_event(2, 3, "brief"), "03T05:00"),
        with_loaded_at(
            change_event(3, 4, place("first", north_of(DOWNTOWN, 1000))), "04T01:00"
        ),
        with_loaded_at(change_event(4, 5, "first"), "05T01:00"),
        with_loaded_at(change_event(5, 1, place("first")), "05T02:00"),
        *[
            with_loaded_at(
                change_event(6, 6, place("second", north_of(DOWNTOWN, 1000))),
                "06T01:00",
            )
        ]
        * 2,
    ],
}


def test_full_and_resumed_backfills_match_daily_rebuilds(spark, land, out, tmp_path):
    source = land(**SNAPSHOT, **FEEDS)
    history = collect_dicts(
        mart_history_backfill(spark, source, first_day=day(1), last_day=day(7))
    )

    columns = [name for name in history[0] if not name.endswith("_run")]
    for run_date in map(day, range(1, 8)):
        cutoff = datetime.combine(run_date, time(6))
        loaded_feeds = {
            feed: [r for r in rows if r["loaded_at"] <= cutoff]
            for feed, rows in FEEDS.items()
        }
        expected = run_sql(
            load_statement("mart_incremental_refresh"),
            write_source_tables(tmp_path / str(run_date), **SNAPSHOT, **loaded_feeds),
        )
        actual = [
            row for row in history if row["first_run"] <= run_date <= row["last_run"]
        ]
        assert_same_rows(
            *(
                [{name: row[name] for name in columns} for row in rows]
                for rows in (actual, expected)
            )
        )
    validity_intervals = sorted(
        (r["first_run"].day, r["last_run"].day)
        for r in history
        if r["census_block_group"] == "a"
    )
    assert validity_intervals == [(1, 1), (2, 3), (4, 4), (6, 7)]

    mart_history_backfill(spark, source, out, day(1), day(2))
    with stop_at("mart_history"), pytest.raises(Stopped):
        mart_history_backfill(spark, source, out, day(3), day(7))
    assert_same_rows(mart_history_backfill(spark, source, out, day(3), day(7)), history)
