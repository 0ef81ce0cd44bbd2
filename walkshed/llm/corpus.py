"""Helpers for transferring text between Spark and NumPy in size-bounded Arrow batches."""

from __future__ import annotations

import ctypes
import gc
import mmap
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from walkshed.llm.arrays import offsets_of, split_by_weight

BATCH_BYTES = 1 << 20
_BYTES_PER_ROW = 64
_STRIP = 1 << 15
_ARROW_BATCH_BYTES = 8 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Columns = Sequence[pa.Array | pa.ChunkedArray | np.ndarray | list]


class SharedArray:
    """A broadcast NumPy array shared by all Python workers on an executor.

    The broadcast file is memory-mapped because unpickling would create a copy per worker. With
    Spark I/O encryption enabled, the file is unavailable and each worker keeps its own copy.
    """

    # Marks the start of the array data, and also aligns it after the 7-byte pickle header.
    _MARK = b"values =>"

    def __init__(self, spark: SparkSession, values: np.ndarray) -> None:
        self._type = values.dtype
        self._count = len(values)
        self._broadcast = spark.sparkContext.broadcast(
            b"".join([self._MARK, values.data])
        )

    def in_task(self) -> np.ndarray:
        """Return a read-only view of the array. Must be called from within a Spark task."""
        if path := getattr(self._broadcast, "_path", None):
            with open(path, "rb") as file:
                data = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        else:
            data = self._broadcast.value
        offset = data[:64].index(self._MARK) + len(self._MARK)
        return np.frombuffer(data, self._type, self._count, offset)


def text_digest(column: str = "text") -> Column:
    """Return the first 128 bits of the text's SHA-256 for use as a key, treating null as empty."""
    return expr(f"substring(unhex(sha2(coalesce({column}, ''), 256)), 1, 16)")


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the input has fewer partitions than that."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() < parallelism
        else rows
    )


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to delete shuffle files as soon as each action completes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def annotate(
    rows: DataFrame,
    func: Callable[..., Columns],
    columns: str,
    input_cols: Sequence[str | Column] = ("text",),
) -> DataFrame:
    """Add ``columns`` (a DDL schema string) by applying ``func`` to batches of ``input_cols``."""
    schema = StructType.fromDDL(columns)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches(
            map(pa.RecordBatch.from_struct_array, _with_memory_cleanup(batches))
        ):
            yield to_record_batch(func(*batch.columns), arrow_schema).to_struct_array()

    _limit_arrow_batch_size(rows.sparkSession)
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its output.
    udf = arrow_udf(process_batches, schema).asNondeterministic()
    result_col = unique_column_name(rows, "_found")
    return _flatten_struct(
        rows.withColumn(result_col, udf(struct(*input_cols))), result_col
    )


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    columns: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. ``columns`` is the output schema as DDL."""
    schema = StructType.fromDDL(columns)
    arrow_schema = to_arrow_schema(schema)
    _limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(
        lambda batches: (
            to_record_batch(result, arrow_schema)
            for result in func(_with_memory_cleanup(batches))
        ),
        schema,
    )


def sum_across_partitions(
    rows: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], object],
    *shape: int,
) -> np.ndarray:
    """Sum per-partition float64 arrays, which ``accumulate`` updates in place for each batch.

    Partial sums are reduced in chunks on the executors, so the driver receives only one copy of the
    array regardless of the number of partitions.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = np.zeros(shape)
        for batch in split_batches(batches):
            accumulate(total, batch)
        yield from serialize_chunks(
            (i, total.flat[i : i + _STRIP]) for i in range(0, total.size, _STRIP)
        )

    def merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = defaultdict(float)
        for batch in batches:
            for start, values in zip(*batch.to_pydict().values()):
                totals[start] += np.frombuffer(values)
        yield from serialize_chunks(totals.items())

    def serialize_chunks(chunks: Iterable[tuple[int, np.ndarray]]) -> Iterator[Columns]:
        return (([start], [values.tobytes()]) for start, values in chunks)

    schema = "start long, values binary"
    total = np.zeros(shape)
    partial_sums = map_batches(rows, sum_partition, schema).repartition("start")
    for start, values in map_batches(
        partial_sums, merge_partial_sums, schema
    ).collect():
        total.flat[start : start + _STRIP] = np.frombuffer(values)
    return total


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size limit from 64 MB to 8 MB, unless the session already sets it."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, _ARROW_BATCH_BYTES)


def _with_memory_cleanup(batches: Iterable) -> Iterator:
    """Yield a task's batches, then release unused memory to the OS if the input was large.

    Python workers are reused and would otherwise retain the peak memory of every operator they run.
    """
    total_bytes = 0
    for batch in batches:
        total_bytes += batch.nbytes
        yield batch
    if total_bytes > BATCH_BYTES:
        gc.collect()
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and hasattr(
            libc := ctypes.CDLL(None), "malloc_trim"
        ):
            libc.malloc_trim(0)


def map_groups(
    key: str, func: Callable[..., Columns], columns: str | StructType, *dfs: DataFrame
) -> DataFrame:
    """Group one DataFrame, or cogroup two, by ``key`` and apply ``func`` to each group."""
    schema = StructType.fromDDL(columns) if isinstance(columns, str) else columns
    arrow_schema = to_arrow_schema(schema)

    def process_group(*tables: pa.Table) -> pa.Table:
        return pa.Table.from_batches([to_record_batch(func(*tables), arrow_schema)])

    # toDF assigns new attribute ids, so DataFrames with shared lineage can be cogrouped.
    groups = [df.toDF(*df.columns).groupBy(key) for df in dfs]
    if len(groups) == 1:
        return groups[0].applyInArrow(lambda table: process_group(table), schema)
    return (
        groups[0]
        .cogroup(groups[1])
        .applyInArrow(lambda left, right: process_group(left, right), schema)
    )


def join_on_text_digest(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results`` onto ``docs``, matching ``digest`` to each document's text digest."""
    join_key = unique_column_name(docs, "_digest")
    result_col = unique_column_name(docs, "_found")
    values = struct(*(name for name in results.columns if name != "digest"))
    lookup = results.select(col("digest").alias(join_key), values.alias(result_col))
    return _flatten_struct(
        docs.withColumn(join_key, text_digest())
        .join(lookup, join_key, "left")
        .drop(join_key),
        result_col,
    )


def _flatten_struct(rows: DataFrame, struct_col: str) -> DataFrame:
    field_names = rows.schema[struct_col].dataType.names
    return rows.withColumns({name: col(struct_col)[name] for name in field_names}).drop(
        struct_col
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most ``limit`` text bytes or list elements, isolating oversized rows."""
    for batch in batches:
        row_sizes = np.full(batch.num_rows, _BYTES_PER_ROW)
        for column in batch.columns:
            if pa.types.is_list(column.type):
                row_sizes += pc.list_value_length(column).fill_null(0).to_numpy()
            elif column.type in (
                pa.string(),
                pa.binary(),
                pa.large_string(),
                pa.large_binary(),
            ):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        for row_slice in split_by_weight(row_sizes, limit):
            yield batch[row_slice]


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Convert Arrow, NumPy or list columns to a record batch with the schema Spark expects."""
    arrays = []
    for values, field in zip(columns, schema, strict=True):
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        is_arrow = isinstance(values, pa.Array)
        arrays.append(
            values.cast(field.type)
            if is_arrow
            else pa.array(_to_signed(values), field.type)
        )
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flattened values and per-row lengths."""
    return pa.ListArray.from_arrays(
        pa.array(offsets_of(lengths), pa.int32()), _to_signed(values)
    )


def to_unsigned_hashes(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Reinterpret an int64 column as uint64 hashes."""
    return column.to_numpy().view(np.uint64)


def _to_signed(values):
    is_unsigned = isinstance(values, np.ndarray) and values.dtype == np.uint64
    return values.view(np.int64) if is_unsigned else values
