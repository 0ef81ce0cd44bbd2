"""Ingest the place feed from the producer's raw JSON Lines files, which have no line IDs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from walkshed.operators.concurrency import run_concurrently
from walkshed.plans.loads.places import CHANGE_COLUMNS, parse_lines
from walkshed.sources.scratch import materialize
from walkshed.sources.table import Table
from walkshed.sources.text_lines import (
    LINE_KEY,
    with_read_order,
    read_lines,
    with_line_numbers,
)
from walkshed.streaming import repeats
from walkshed.streaming.runner import (
    AVAILABLE_NOW,
    StreamTrigger,
    StateSize,
    run_batches,
)

_ARRIVAL_ORDER = ("landed_at", *LINE_KEY)
_EMPTY_LINES_SQL = """
    SELECT CAST(NULL AS timestamp_ntz) landed_at, '' file_name, 0L line_no, '' text, false is_repeat
    WHERE false"""

log = logging.getLogger(__name__)


class RawLineTables:
    """Landing tables: ``raw_changes`` for new, valid lines and ``raw_lines_aside`` for the rest."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.changes = Table(spark, str(output_dir), "raw_changes")
        self.aside = Table(spark, str(output_dir), "raw_lines_aside")

    def land(self, lines: DataFrame, batch: int) -> None:
        """Parse and write one batch. On replay, skip any table that has already committed it."""
        passthrough_columns = [*_ARRIVAL_ORDER, "text", "is_repeat"]
        parsed_df = parse_lines(
            lines.selectExpr(*passthrough_columns, "text AS payload"),
            passthrough_columns,
        ).withColumn(
            "status", expr("IF(status = 'ok' AND is_repeat, 'repeat', status)")
        )
        parsed_df = materialize(parsed_df.drop("payload"))
        valid_df = parsed_df.filter("status = 'ok'").select(
            *_ARRIVAL_ORDER, "status", *CHANGE_COLUMNS
        )
        rejected_df = parsed_df.filter("status != 'ok'").select(
            *_ARRIVAL_ORDER, "status", "text"
        )
        run_concurrently(
            lines.sparkSession,
            lambda: _append_once(self.changes, valid_df, batch),
            lambda: _append_once(self.aside, rejected_df, batch),
        )

    def read(self) -> DataFrame:
        """Read all ingested lines, regardless of status."""
        return self.changes.read().unionByName(
            self.aside.read(), allowMissingColumns=True
        )


def _append_once(table: Table, df: DataFrame, batch: int) -> None:
    last_batch_id = table.manifest().notes["batch"] if table.exists() else None
    if last_batch_id is not None and last_batch_id > batch:
        raise RuntimeError(
            f"{table.path} is ahead of its stream, whose progress was lost"
        )
    if last_batch_id != batch:
        table.append(df, batch=batch)


def follow_raw_files(
    spark: SparkSession,
    folder: str,
    output_dir: str,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> StateSize | None:
    """Ingest each line of the files arriving in ``folder`` exactly once and return the state size.

    Lines are keyed by ``file_name`` and ``line_no`` and get the same status as in ``parse_feed``.
    ``ok`` becomes ``repeat`` if the same text appeared earlier in the file or in any earlier file,
    with no time limit. The state store holds 128 bits of the SHA-256 of each distinct text, so
    ingested lines are never rescanned. Files are processed in modification time order, with ties
    within a batch broken by file name.
    """
    tables = RawLineTables(spark, output_dir)
    lines_df = read_lines(
        spark.readStream.options(**pace.batch_limit), str(folder)
    ).withColumn("digest", expr("substring(unhex(sha2(text, 256)), 1, 16)"))

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        rows_df, counts_df = repeats.split_rows_and_counts(
            materialize(with_read_order(batch)), "digest"
        )
        numbered_df = with_line_numbers(rows_df)
        tables.land(
            repeats.with_duplicate_flag(
                numbered_df, counts_df, "digest", _ARRIVAL_ORDER
            ),
            batch_id,
        )

    lines_with_counts_df = repeats.with_running_counts(lines_df, "digest")
    state_size = run_batches(
        lines_with_counts_df,
        tables.changes,
        ingest_batch,
        pace,
        repeats.ROCKSDB_STATE_SETTINGS,
    )
    if not tables.changes.exists():
        # No files have arrived yet, so create empty tables for downstream readers.
        tables.land(spark.sql(_EMPTY_LINES_SQL), -1)
    if state_size:
        log.info("The state holds %d distinct lines in %d bytes.", *state_size)
    return state_size
