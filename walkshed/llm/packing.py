"""Pack rows into shards: a few megabytes of consecutive rows, compressed into one binary value.

Operators use shards to store documents they need again after a shuffle. A row is identified by its
shard and its position within it, so ids may be null or duplicated. Compression reduces the shuffled
data to about a third of its size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType

from walkshed.llm.corpus import (
    Columns,
    map_batches,
    map_groups,
    ensure_min_partitions,
    split_batches,
)
from walkshed.sources.scratch import materialize

SHARD_BYTES = 4 << 20


def pack_shards(
    docs: DataFrame,
    compute_columns: Callable[[pa.Array], Columns],
    columns_ddl: str,
    shard_bytes: int,
) -> DataFrame:
    """Materialize one row per ``shard``: its packed ``rows`` and columns derived from its texts."""

    def serialize_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in split_batches(batches, shard_bytes):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
                stream.write_batch(batch)
            yield [sink.getvalue().to_pybytes()], *compute_columns(batch["text"])

    # Use positional names, because Spark parses a dot in a column name as nested field access.
    safe_names = (
        "text" if name.lower() == "text" else f"c{i}"
        for i, name in enumerate(docs.columns)
    )
    packed_df = map_batches(
        ensure_min_partitions(docs.toDF(*safe_names)),
        serialize_shards,
        f"rows binary, {columns_ddl}",
    )
    return materialize(packed_df.withColumn("shard", monotonically_increasing_id()))


def unpack_shard(shard: pa.Table) -> pa.RecordBatch:
    """Deserialize the documents stored in one row of a packed table."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(
        shard["rows"][0].as_py(), options=options
    ).read_next_batch()


def unpack_with_columns(
    shards_df: DataFrame,
    results_df: DataFrame,
    compute_columns: Callable[[pa.Array, pa.Table], Columns],
    columns_ddl: str,
    packed_schema: StructType,
) -> DataFrame:
    """Unpack the documents and add columns computed from each shard's texts and results."""
    added_schema = StructType.fromDDL(columns_ddl)
    passthrough_idx = [
        i
        for i, field in enumerate(packed_schema)
        if field.name.lower() not in added_schema.names
    ]

    def unpack_and_annotate(shard: pa.Table, shard_results: pa.Table) -> Columns:
        batch = unpack_shard(shard)
        return *batch.select(passthrough_idx).columns, *compute_columns(
            batch["text"], shard_results
        )

    schema = StructType([*(packed_schema[i] for i in passthrough_idx), *added_schema])
    return map_groups(
        "shard",
        unpack_and_annotate,
        schema,
        shards_df.select("shard", "rows"),
        results_df,
    )
