"""Run a handler on each micro-batch of a source table."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from walkshed.session import configured
from walkshed.sources.files import Folder
from walkshed.sources.reader import Sources, to_line_table
from walkshed.sources.scratch import scratch_scope
from walkshed.sources.table import Table


@dataclass(frozen=True)
class StreamTrigger:
    """Trigger interval and batch size limits for a stream.

    If ``every`` is set, e.g. to ``"1 minute"``, the job runs until it is stopped. Otherwise, it
    processes the files that have arrived since its last run and exits.
    """

    every: str | None = None
    files_per_batch: int | None = None
    bytes_per_batch: int = 16 << 30

    @property
    def batch_limit(self) -> dict[str, int]:
        """The file source option that limits the size of each micro-batch."""
        if self.files_per_batch:
            return {"maxFilesPerTrigger": self.files_per_batch}
        return {"maxBytesPerTrigger": self.bytes_per_batch}


AVAILABLE_NOW = StreamTrigger()


class StateSize(NamedTuple):
    """Size of a stream's state store: key count and total bytes in memory and on disk."""

    keys: int
    bytes: int


def consume_source(
    sources: Sources,
    table_name: str,
    target: Table,
    batch_handler: Callable[[DataFrame], object],
    pace: StreamTrigger = AVAILABLE_NOW,
) -> None:
    """Call ``batch_handler`` on each micro-batch of new files to update ``target``.

    The checkpoint is stored in the target's folder, and the next run resumes from it.
    """
    last_ids_folder = Folder(sources.spark, f"{target.path}/progress/last_line_ids")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if sources.is_raw_lines(table_name):
            # Persist each batch's last line ID so that a replayed batch assigns the same IDs.
            last_line_id = (
                int(last_ids_folder.read_text(str(batch_id - 1))) if batch_id else 0
            )
            batch_df = to_line_table(batch_df, table_name, last_line_id)
            if not last_ids_folder.exists(str(batch_id)):
                last_ids_folder.create_text(
                    str(batch_id), str(last_line_id + batch_df.count())
                )
        batch_handler(batch_df)

    run_batches(
        sources.stream(table_name, **pace.batch_limit), target, process_batch, pace
    )
    if not target.exists():
        # No files have arrived yet, so create empty tables for downstream readers.
        with scratch_scope():
            batch_handler(sources.read(table_name).filter("false"))


def run_batches(
    stream_df: DataFrame,
    target: Table,
    batch_handler: Callable[[DataFrame, int], object],
    pace: StreamTrigger,
    spark_conf: Mapping[str, str] | None = None,
) -> StateSize | None:
    """Call ``batch_handler`` with each batch and its ID. ``spark_conf`` affects this stream only.

    Return the state size after the last batch, or None if no batch ran or the stream is stateless.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_handler(batch_df, batch_id)

    trigger_options = (
        {"processingTime": pace.every} if pace.every else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .trigger(**trigger_options)
    )
    with configured(stream_df.sparkSession, spark_conf or {}):
        query = writer.start(checkpointLocation=f"{target.path}/progress")
    try:
        query.awaitTermination()
    finally:
        query.stop()
    state_metrics = [
        op for progress in query.recentProgress for op in progress.stateOperators
    ]
    if not state_metrics:
        return None
    sst_bytes = state_metrics[-1].customMetrics.get("rocksdbSstFileSize", 0)
    return StateSize(
        state_metrics[-1].numRowsTotal, state_metrics[-1].memoryUsedBytes + sst_bytes
    )
