"""DataFrame helpers for skew-tolerant joins and aggregations."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr
from pyspark.sql.types import DecimalType

BROADCAST_BYTES = 64 << 20
INPUT_BYTES_PER_TASK = 64 << 20
# Maximum number of shuffle partitions that Spark supports.
_MAX_TASKS = 1 << 24
# Spark's default number of shuffle partitions. A higher setting implies tuning for large data.
_DEFAULT_SHUFFLE_PARTITIONS = 200


def union_all(dfs: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null if ``allow_missing``."""
    return reduce(lambda rows, df: rows.unionByName(df, allow_missing), dfs)


def result(rows: DataFrame, *columns: str) -> DataFrame:
    """Select a job's output columns (all by default), casting decimals to doubles."""
    decimal_cols = {
        field.name for field in rows.schema if isinstance(field.dataType, DecimalType)
    }
    return rows.selectExpr(
        *(
            f"double({c}) AS {c}" if c in decimal_cols else c
            for c in columns or rows.columns
        )
    )


def with_columns_computed_once(rows: DataFrame, **columns: str) -> DataFrame:
    """Add expensive SQL expressions without letting Spark inline them into filters or joins.

    Inlining them into every condition can make the generated code too large for the JVM to compile.
    The single-row generator used here acts as a pushdown barrier.
    """
    stack_expr = f"stack(1, {', '.join(columns.values())}) AS ({', '.join(columns)})"
    return rows.selectExpr("*", stack_expr)


def core_count(rows: DataFrame) -> int:
    """Return the number of tasks the cluster runs concurrently (its default parallelism)."""
    return rows.sparkSession.sparkContext.defaultParallelism


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the size of the source tables from known plan statistics, without running a job."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    )
    return sum(size for size in sizes if size < sys.maxsize)


def task_count(rows: DataFrame) -> int:
    """Return the task count for a compute-heavy stage: one per core, or more for large inputs."""
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(
        core_count(rows),
        min(estimate_input_bytes(rows) // INPUT_BYTES_PER_TASK, _MAX_TASKS),
        shuffle_partitions if shuffle_partitions > _DEFAULT_SHUFFLE_PARTITIONS else 0,
    )


def repartition_for_compute(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition into ``task_count`` partitions before a compute-heavy stage.

    Spark would otherwise size partitions by input bytes, which understates the work per row.
    """
    # Reverse the key columns: Spark drops a repartition that matches a preceding groupBy.
    return rows.repartition(task_count(rows), *reversed(key))


def ensure_min_partitions(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan only if it has fewer partitions than the cluster has cores."""
    return (
        repartition_for_compute(df, key)
        if df.rdd.getNumPartitions() < core_count(df)
        else df
    )


def register_module_by_value(module_name: str) -> None:
    """Pickle a module by value so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def broadcast_if_small(df: DataFrame, measured_bytes: int) -> DataFrame:
    """Hint a broadcast join if the measured size is small enough, otherwise a sort-merge join.

    Spark's own estimate ignores ``explode``, so it could broadcast the much larger side.
    """
    return df.hint("broadcast" if measured_bytes <= BROADCAST_BYTES else "merge")


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a per-key lookup table to ``rows`` using null-safe equality.

    Spark's skew join optimisation applies only if both sides come directly from a shuffle. After a
    ``groupBy``, a plain join would reuse that shuffle and lose the optimisation; the null-safe
    comparison has its own shuffle key and preserves it.
    """
    aliases = {name: f"_key_{i}" for i, name in enumerate(key)}
    join_condition = expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in aliases.items())
    )
    return rows.join(lookup.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def with_group_totals(
    rows: DataFrame, key: Sequence[str], **totals: Column
) -> DataFrame:
    """Add group aggregates to each row. Unlike a window, no task has to hold a whole group."""
    group_totals = rows.groupBy(*key).agg(
        *(total.alias(name) for name, total in totals.items())
    )
    return join_lookup(rows, group_totals, key)


def get_latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` per key. Each task shuffles one row per key."""
    return get_top_n_per_key(
        rows, key, [desc(name) for name in order], 1, "_latest"
    ).drop("_latest")


def get_top_n_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``count`` rows per key, numbered from 1 in ``rank_col``.

    Spark also applies the rank limit before the shuffle, which reduces skew from hot keys.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    top_rows = rows.withColumn(rank_col, row_number).filter(
        f"{rank_col} <= {int(count)}"
    )
    return top_rows.withColumn(rank_col, expr(f"bigint({rank_col})"))
