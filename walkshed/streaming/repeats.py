"""Detect duplicate keys across micro-batches using Spark's state store.

``dropDuplicates`` would keep an arbitrary row per key, discard the rest, and send all rows for a
hot key to one task. Instead, the state holds only a count per key. Updated counts are emitted with
each batch's rows, and a key is new if the batch contains all of its occurrences.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from walkshed.operators.frames import join_lookup

# Keep state on executor disk rather than the heap, and checkpoint only each batch's changes.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def with_running_counts(stream_df: DataFrame, key: str) -> DataFrame:
    """Union the stream with one row per key in each batch, with its running count in ``_ever``."""
    counts_df = stream_df.groupBy(key).agg(count("*").alias("_ever"))
    return stream_df.unionByName(counts_df, allowMissingColumns=True)


def split_rows_and_counts(batch_df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split a materialized batch from ``with_running_counts`` into data rows and counts."""
    counts_df = batch_df.filter("_ever IS NOT NULL").select(key, "_ever")
    return batch_df.filter("_ever IS NULL").drop("_ever"), counts_df


def with_duplicate_flag(
    df: DataFrame, counts_df: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Add ``is_repeat``, true if the key appeared in a previous batch or earlier by ``order``."""
    first_seen_df = (
        df.groupBy(key)
        .agg(count("*").alias("_ever"), F.min(struct(*order)).alias("_first"))
        .join(counts_df, [key, "_ever"])
        .drop("_ever")
    )
    is_first = col("_first").eqNullSafe(struct(*order))
    return (
        join_lookup(df, first_seen_df, [key])
        .withColumn("is_repeat", ~is_first)
        .drop("_first")
    )
