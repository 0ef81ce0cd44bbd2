"""Read raw text files as lines keyed by file name and line number.

Spark splits a large file into blocks across tasks and exposes only each block's byte offset.
Lines are therefore counted per block and offset by the line counts of the preceding blocks.
Line numbers depend only on the file, not on how it was split or which batch it arrived in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id
from pyspark.sql.streaming import DataStreamReader

from walkshed.operators.frames import join_lookup
from walkshed.operators.ordered import with_running_total

LINE_KEY = ("file_name", "line_no")
_BLOCK_KEY = ["file_name", "_block"]


def read_lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read each line's ``text``, ``file_name`` and ``landed_at`` (file modification time in UTC).

    Files may be compressed and must appear atomically. Names starting with ``.`` or ``_`` are
    skipped, so a producer can write under such a name and then rename the file.
    """
    epoch_offset_sql = (
        "unix_micros(_metadata.file_modification_time) * INTERVAL 1 MICROSECOND"
    )
    return reader.text(folder).selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        f"TIMESTAMP_NTZ '1970-01-01' + {epoch_offset_sql} AS landed_at",
        "_metadata.file_block_start AS _block",
        "value AS text",
    )


def with_read_order(lines_df: DataFrame) -> DataFrame:
    """Add a column recording read order. Materialize the result before assigning line numbers."""
    return lines_df.withColumn("_read", monotonically_increasing_id())


def with_line_numbers(
    lines_df: DataFrame, last_line_id: int | None = None
) -> DataFrame:
    """Add a 1-based ``line_no`` per file. The input must be materialized and hold complete files.

    If ``last_line_id`` is given, also add a sequential ``line_id`` that starts after it and runs
    across all files in arrival order.
    """
    blocks_df = lines_df.groupBy("landed_at", *_BLOCK_KEY).agg(
        count("*").alias("_lines"), F.max("_read").alias("_last")
    )
    block_end_exprs = {
        "line_no": "sum(_lines) OVER (PARTITION BY file_name ORDER BY _block)"
    }
    if last_line_id is not None:
        blocks_df = with_running_total(
            blocks_df, [], ["landed_at", *_BLOCK_KEY], "_lines"
        )
        block_end_exprs["line_id"] = f"running_total + {int(last_line_id)}"
    offsets_df = blocks_df.selectExpr(
        *_BLOCK_KEY,
        *(f"{expr} - _last AS {name}" for name, expr in block_end_exprs.items()),
    )
    number_columns = {name: col(name) + col("_read") for name in block_end_exprs}
    return (
        join_lookup(lines_df, offsets_df, _BLOCK_KEY)
        .withColumns(number_columns)
        .drop("_block", "_read")
    )
