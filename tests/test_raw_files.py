"""Raw files are numbered, parsed and stored exactly once across splits, batches and restarts."""

import gzip
import os
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import change_event, place, upload
from tests.support import assert_same_rows, recorded_plans, run_sql, stop_at
from tests.worlds import build_edge_case_dataset
from walkshed.cli import main
from walkshed.jobs import JOBS
from walkshed.plain_sql import load_statement
from walkshed.streaming.raw_files import RawLineTables, follow_raw_files
from walkshed.streaming.runner import StreamTrigger


def line(number):
    return change_event(number, 1, place(f"p{number}", name="Café ☕"))["payload"]


# Synthetic input files; some lines are deliberately malformed.
FILES = {
    "b 1+1%.jsonl": [line(1), "", line(2), line(1), '{"id":', line(2) + " "],
    "a-late.jsonl": [line(2), "", '{"id":"x"}', '{"id":"x"}', line(3)],
    "empty.jsonl": [],
    "large.jsonl": [line(7 if n % 3 == 0 else n) for n in range(1500)],
    "packed.jsonl.gz": [line(3), line(9999), change_event(0, 2, "p1")["payload"]],
}


@pytest.fixture
def deliver(tmp_path):
    """Provide a function that writes the named files, with mtimes 1s apart, and returns their folder."""
    landing_dir = tmp_path / "landing"
    base_mtime = time.time() - 100
    landing_dir.mkdir()

    def write_files(*names):
        for name in names:
            data = "".join(f"{text}\n" for text in FILES[name]).encode()
            if name == "a-late.jsonl":
                data = data.replace(b"\n", b"\r\n").rstrip()
            (landing_dir / name).write_bytes(
                gzip.compress(data) if name.endswith(".gz") else data
            )
            os.utime(landing_dir / name, (base_mtime + list(FILES).index(name),) * 2)
        return str(landing_dir)

    return write_files


def assert_all_stored_once(spark, out):
    expected, seen = [], set()
    for name, lines in FILES.items():
        for line_no, text in enumerate(lines, 1):
            status = "repeat" if text in seen else "ok"
            status = (
                status if '"op"' in text else "bad_op" if "x" in text else "unreadable"
            )
            expected.append((name, line_no, status, None if status == "ok" else text))
            seen.add(text)
    stored_df = (
        RawLineTables(spark, out)
        .read()
        .select("file_name", "line_no", "status", "text")
    )
    assert sorted(stored_df.collect()) == sorted(expected)


def test_single_batch_with_many_file_splits_stores_each_line_once(
    spark, deliver, out, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "20k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    assert main(["follow", deliver(*FILES), "--output", out], spark) == 0

    assert_all_stored_once(spark, out)
    first = (
        RawLineTables(spark, out).changes.read().orderBy("landed_at", "line_no").first()
    )
    assert (first.place_id, first.place_name, first.latitude) == (
        "p1",
        "Café ☕",
        37.77,
    )


def test_restarts_and_crash_recovery_do_not_scan_stored_lines(
    spark, deliver, out, configure, as_if_large
):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    names = list(FILES)
    trigger = StreamTrigger(files_per_batch=1)
    assert follow_raw_files(spark, deliver(), out) is None
    assert RawLineTables(spark, out).read().isEmpty()

    with recorded_plans() as plans:
        assert follow_raw_files(spark, deliver(names[0]), out, trigger).keys == 5
        with stop_at("raw_lines_aside"), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            follow_raw_files(spark, deliver(*names[1:3]), out, trigger)
        state = follow_raw_files(spark, deliver(*names[3:]), out, trigger)

    assert_all_stored_once(spark, out)
    assert (
        state.keys == len(set().union(*FILES.values()))
        and state.bytes > 16 * state.keys
    )
    assert not any(
        "raw_changes/data" in plan or "raw_lines_aside" in plan for plan in plans
    )
    assert any(Path(out, "raw_changes/progress/state").rglob("*.changelog"))
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_streaming_and_batch_jobs_accept_raw_files_as_source(
    spark, land, tmp_path, out
):
    dataset = build_edge_case_dataset()
    feed_dir = tmp_path / "feed"
    lines = [
        " ".join((row["payload"] or "").splitlines()) for row in dataset["place_feed"]
    ]
    dataset["place_feed"] = [
        {"line_id": n, "payload": text} for n, text in enumerate(lines, 1)
    ]
    source = land(**dataset)
    stream_job = "stream_gym_change_impact"
    sources = {"*": source, "place_feed": f"lines:{feed_dir}"}
    feed_dir.mkdir()
    for i, file_name in enumerate("cab"):
        chunk = lines[len(lines) * i // 3 : len(lines) * (i + 1) // 3]
        (feed_dir / file_name).write_text(
            "".join(f"{text}\n" for text in chunk), encoding="utf-8"
        )
        os.utime(feed_dir / file_name, (time.time() - 9 + i,) * 2)

    with stop_at("gym_change_impact", write=2), pytest.raises(StreamingQueryException):
        JOBS[stream_job](spark, sources, out, StreamTrigger(files_per_batch=1))

    for job in stream_job, "places_merge":
        assert_same_rows(
            JOBS[job](spark, sources, out), run_sql(load_statement(job), source)
        )


def test_manual_uploads_load_from_raw_files(spark, land, tmp_path):
    rows = upload(
        "fixes.csv", ['060750101001,10,,7,"one, ""two"""', "", "n/a"], first_id=1
    )
    (tmp_path / "fixes.csv").write_text("\n".join(row["raw_line"] for row in rows))

    loaded_df = JOBS["manual_upload_load"](
        spark, {"manual_uploads": f"lines:{tmp_path}/*.csv"}
    )
    assert_same_rows(
        loaded_df,
        run_sql(load_statement("manual_upload_load"), land(manual_uploads=rows)),
    )
