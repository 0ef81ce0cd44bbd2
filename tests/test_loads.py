"""Tests for raw line parsing and for rerun, interrupted and batched loads."""

import json
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import change_event, feed_line, place, demographic_update, upload
from tests.support import (
    Stopped,
    assert_same_rows,
    index_by_key,
    collect_dicts,
    stop_at,
)
from walkshed.plans.loads import demographics
from walkshed.plans.loads.places import place_feed_ingest, places_merge
from walkshed.plans.loads.retention import retention_purge
from walkshed.plans.loads.uploads import manual_upload_load
from walkshed.sources.table import Table

AREA_ID = "census_block_group"


def payload(**fields) -> str:
    return json.dumps(
        {"id": "a", "op": "upsert", "updated_at": "2025-03-09T02:30:00Z", **fields}
    )


def test_feed_lines_get_first_matching_status(spark, land, out):
    invalid_timestamps = [
        "2025-02-30T00:00:00Z",
        "2025-01-01T24:00:00Z",
        "2025-01-01T00:00:60Z",
        1735689600,
    ]
    invalid_timestamps += [
        "2025-01-01T00:00:00",
        "2025-01-01T00:00:00Z\n",
        "2025-1-1T00:00:00Z",
        None,
    ]
    # Synthetic payloads, most of them deliberately malformed.
    payloads_by_status = {
        "unreadable": [
            None,
            "",
            "null",
            '"{}"',
            f"[{payload()}]",
            payload()[:-1],
            "{'id': 'a'}",
        ]
        + [payload() + suffix for suffix in (" x", "}", "]", "{}", ",{}")],
        "no_id": [
            "{}",
            '{"ID": "a"}',
            *(payload(id=value, op="x") for value in ("", 7, None, ["a"])),
        ],
        "bad_op": [
            payload(op=value, updated_at="x")
            for value in ("UPSERT", " delete", None, True)
        ],
        "bad_time": [payload(updated_at=value) for value in invalid_timestamps],
        "ok": [f" \n{payload()}\t", payload(op="delete", id=" ")],
    }
    cases = [
        (status, text) for status, texts in payloads_by_status.items() for text in texts
    ]
    source = land(place_feed=[feed_line(n, text) for n, (_, text) in enumerate(cases)])
    actual = index_by_key(place_feed_ingest(spark, source, out), "line_id")

    assert [(actual[n]["status"], text) for n, (_, text) in enumerate(cases)] == cases
    quarantine = (
        Table(spark, out, "place_feed_quarantine").read().orderBy("line_id").collect()
    )
    assert [(row.status, row.payload) for row in quarantine] == cases[:-2]


def test_type_mismatch_nulls_only_the_affected_field(spark, land):
    drifted_payload = payload(
        names={"primary": ' é"\n\U0001f3cb ', "common": {"primary": "an object"}},
        categories=["gym"],
        basic_category=7,
        addresses=["text"],
        phones=[None, "555-0100"],
        websites=[""],
        Operating_Status="open",
        confidence="0.5",
        geometry={"lon": -122, "lat": True},
    )
    row = (
        place_feed_ingest(spark, land(place_feed=[feed_line(1, drifted_payload)]))
        .first()
        .asDict()
    )

    assert {name: value for name, value in row.items() if value is not None} == {
        "line_id": 1,
        "status": "ok",
        "op": "upsert",
        "updated_at": datetime(2025, 3, 9, 2, 30),
        "place_id": "a",
        "place_name": ' é"\n\U0001f3cb ',
        "website": "",
        "longitude": -122.0,
    }


def test_deleted_place_is_restored_by_newer_upsert_but_not_stale_upsert(
    spark, land, out
):
    def merge(*events):
        merged_df = places_merge(spark, land(place_feed=list(events)), out)
        return {
            key: row["place_name"]
            for key, row in index_by_key(merged_df, "place_id").items()
        }

    land(places=[place("a", name="first"), place("b", name="first")])
    assert merge(change_event(1, 5, "a"), change_event(2, 5, "unknown")) == {
        "b": "first"
    }
    assert merge(
        change_event(3, 4, place("a")), change_event(4, 4, place("unknown"))
    ) == {"b": "first"}
    with stop_at("current_places"), pytest.raises(Stopped):
        merge(
            change_event(5, 5, place("a", name="back")),
            change_event(6, 1, place("b", name=None)),
        )
    assert merge() == {"a": "back", "b": None}


def test_manual_upload_parses_lines_and_quarantines_invalid(spark, land, out):
    valid_id = "060750000001"
    # Synthetic CSV lines, most of them deliberately malformed.
    cases = {
        f'"{valid_id}",007,"",3," a, ""b"" "': ("ok", valid_id, 7, None, 3, ' a, "b" '),
        f'{valid_id},{"9" * 18},,,6" pipe': (
            "ok",
            valid_id,
            10**18 - 1,
            None,
            None,
            '6" pipe',
        ),
        f'{valid_id},,,,"{'x""' * 30_000}"': (
            "ok",
            valid_id,
            None,
            None,
            None,
            'x"' * 30_000,
        ),
        "": ("blank",),
        " ": ("bad_shape",),
        f"{valid_id},1,2,3": ("bad_shape",),
        f"{valid_id},1,2,3,,": ("bad_shape",),
        f'{valid_id},1,2,3,"open""': ("bad_shape",),
        f'{valid_id},1,2,3,"shut"late': ("bad_shape",),
        ",,,,": ("bad_id",),
        f" {valid_id},x,2,3,": ("bad_id",),
        f"{'٠' * 12},1,2,3,": ("bad_id",),
        f"{valid_id},-1,2,3,": ("bad_number",),
        f'{valid_id},1,"$61,000",3,': ("bad_number",),
        f"{valid_id},1,2,{'9' * 19},": ("bad_number",),
    }
    source = land(manual_uploads=upload("a.csv", list(cases)))
    actual = manual_upload_load(spark, source, out).orderBy("upload_line_id").collect()
    assert [row[1:] for row in actual] == [
        (*case, *[None] * (6 - len(case))) for case in cases.values()
    ]

    land(manual_uploads=upload("a.csv", list(cases), 100) + upload("b.csv", [""], 200))
    assert manual_upload_load(spark, source, out).count() == len(cases) + 1
    quarantine = index_by_key(
        Table(spark, out, "upload_quarantine").read(), "upload_line_id"
    )
    assert [quarantine[5][name] for name in ("file_name", "line_no", "raw_line")] == [
        "a.csv",
        6,
        " ",
    ]


def test_incremental_loads_skip_late_rows_until_a_full_refresh(spark, land, out):
    def get_update_ids(df):
        return {key: row["update_id"] for key, row in index_by_key(df, AREA_ID).items()}

    source = land(
        demographic_updates=[
            demographic_update(1, "a", "2024-03-01"),
            demographic_update(2, "b", "2024-03-01", loaded="2024-04-01"),
            demographic_update(3, "c", "2024-04-02"),
            demographic_update(4, "c", "2024-04-02"),
            demographic_update(5, "a", "2024-03-02", loaded="2024-07-01"),
        ]
    )
    with stop_at("current_demographics", write=2), pytest.raises(Stopped):
        demographics.demographics_incremental_upsert(spark, source, out)
    assert get_update_ids(Table(spark, out, "current_demographics").read()) == {"a": 1}

    for _ in range(2):
        assert get_update_ids(
            demographics.demographics_incremental_upsert(spark, source, out)
        ) == {"a": 1, "c": 4}
    audit = index_by_key(
        demographics.skipped_updates_audit(spark, source, out), AREA_ID
    )
    assert {key: row["problem"] for key, row in audit.items()} == {
        "a": "stale",
        "b": "missing",
    }
    assert get_update_ids(
        demographics.demographics_full_refresh(spark, source, out)
    ) == {"a": 5, "b": 2, "c": 4}
    assert demographics.skipped_updates_audit(spark, source, out).isEmpty()


def test_schema_change_is_applied_and_recorded_in_manifest(spark, land, out):
    source = land(
        demographic_updates=[
            demographic_update(1, "a", "2024-09-30"),
            demographic_update(2, "b", "2024-10-01"),
        ]
    )
    synced_rows = collect_dicts(
        demographics.demographics_schema_sync(spark, source, out)
    )
    table = Table(spark, out, "synced_demographics")

    assert {row[AREA_ID]: row["households"] for row in synced_rows} == {
        "a": None,
        "b": 22,
    }
    assert table.read(1).first().income_margin == 11
    assert table.manifest().notes == {
        "added": ["households"],
        "removed": ["income_margin"],
    }
    assert_same_rows(
        demographics.demographics_schema_sync(spark, source, out), synced_rows
    )


def test_retention_purge_deletes_expired_rows_once_and_logs_counts(spark, land, out):
    def purge(**options):
        counts = retention_purge(spark, source, out, **options).collect()
        return {
            row.load_month.month: (row.rows_purged, row.rows_kept) for row in counts
        }

    def read_ids_on_disk():
        files = Path(out, "revision_archive").rglob("*.parquet")
        return {
            n
            for file in files
            for n in pq.ParquetFile(file).read()["update_id"].to_pylist()
        }

    load_times = [
        "2024-03-31",
        "2024-04-15T04:59:59.999999",
        "2024-04-15T05:00:00",
        "2024-05-01",
    ]
    source = land(
        demographic_updates=[
            demographic_update(n, None, None, t) for n, t in enumerate(load_times)
        ]
    )

    assert purge() == {3: (1, 0), 4: (1, 1), 5: (0, 1)}
    assert read_ids_on_disk() == {2, 3}
    assert purge() == {4: (0, 1), 5: (0, 1)}
    Table(spark, out, "revision_archive").compact()
    assert purge(as_of=datetime(2030, 1, 1)) == {4: (1, 0), 5: (1, 0)}

    archive = Table(spark, out, "revision_archive")
    log = collect_dicts(Table(spark, out, "purge_log").read())
    assert archive.read().isEmpty() and archive.manifest().notes["expired_folders"]
    assert sum(entry["rows_purged"] for entry in log) == 4
    assert sum(entry["rows_awaiting_deletion"] for entry in log) == 2
    for version in range(1, archive.version):
        for time_travel_fn in (archive.read, archive.restore):
            with pytest.raises(FileNotFoundError, match="purged"):
                time_travel_fn(version)
    assert min(entry["cutoff"] for entry in log).date() == date(2024, 4, 15)
