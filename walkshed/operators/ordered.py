"""Ranks, running totals, lag/lead and quantiles over groups of any size.

A window function sends a whole group to one task. These operators first range-partition the rows
into evenly sized slices. Windows run within each slice, and one summary row per slice carries
state across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from walkshed.operators.frames import join_lookup
from walkshed.sources.scratch import materialize

Order = Sequence[Column | str]


def _with_range_slices(
    rows: DataFrame, by: Sequence[str], order: Order
) -> tuple[DataFrame, list[str]]:
    """Add the range partition id as ``_slice``, materialized so task retries cannot change it."""
    rows = rows.repartitionByRange(*by, *order).withColumn(
        "_slice", spark_partition_id()
    )
    if not by:
        return materialize(rows.withColumn("_whole", lit(0))), ["_whole"]
    return materialize(rows), list(by)


def with_running_total(
    rows: DataFrame, by: Sequence[str], order: Order, weight: str
) -> DataFrame:
    """Add ``running_total``, the inclusive cumulative sum of ``weight``, and ``group_total``."""
    rows, group_key = _with_range_slices(rows, by, order)
    key = [*group_key, "_slice"]
    group_window = Window.partitionBy(*group_key)
    offsets = (
        rows.groupBy(*key)
        .agg(expr(f"sum({weight}) AS _sum"))
        .select(
            *key,
            (F.sum("_sum").over(group_window.orderBy("_slice")) - col("_sum")).alias(
                "_before"
            ),
            F.sum("_sum").over(group_window).alias("group_total"),
        )
    )
    running_window = (
        Window.partitionBy(*key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rows = rows.withColumn("_inside", F.sum(expr(weight)).over(running_window))
    return (
        join_lookup(rows, offsets, key)
        .withColumn("running_total", expr("_before + _inside"))
        .drop("_slice", "_whole", "_before", "_inside")
    )


def with_rank(rows: DataFrame, by: Sequence[str], order: Order, name: str) -> DataFrame:
    """Add a 1-based row number within each group."""
    numbered = with_running_total(rows, by, order, "1L")
    return numbered.withColumnRenamed("running_total", name).drop("group_total")


def with_previous(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], column: str, name: str
) -> DataFrame:
    """Add the previous row's ``column``; null on a group's first row. ``order`` must have no ties."""
    return _with_adjacent_value(rows, by, order, column, name, step=-1)


def with_next(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], column: str, name: str
) -> DataFrame:
    """Add the next row's ``column``; null on a group's last row. ``order`` must have no ties."""
    return _with_adjacent_value(rows, by, order, column, name, step=1)


def _with_adjacent_value(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    column: str,
    name: str,
    step: int,
) -> DataFrame:
    rows, group_key = _with_range_slices(rows, by, order)
    key = [*group_key, "_slice"]
    # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
    value = struct(col(column).alias("value"))
    boundary_agg = min_by if step > 0 else max_by
    group_window = Window.partitionBy(*group_key).orderBy("_slice")
    boundary_values = (
        rows.groupBy(*key)
        .agg(boundary_agg(value, struct(*order)).alias("_end"))
        .select(*key, lead("_end", step).over(group_window).alias("_beyond"))
        .filter("_beyond IS NOT NULL")
    )
    adjacent_in_slice = lead(value, step).over(Window.partitionBy(*key).orderBy(*order))
    return (
        join_lookup(rows.withColumn("_inside", adjacent_in_slice), boundary_values, key)
        .withColumn(name, expr("coalesce(_inside, _beyond).value"))
        .drop("_slice", "_whole", "_inside", "_beyond")
    )


def exact_quantiles(
    rows: DataFrame, by: Sequence[str], column: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles of each group's non-null values, using linear interpolation."""
    counts = rows.filter(f"{column} IS NOT NULL").groupBy(*by, column).count()
    ranked = with_running_total(counts, by, [column], "count")

    def build_quantile(name: str, fraction: float) -> Column:
        position = f"((group_total - 1) * {float(fraction)!r}D)"
        lower, upper = (
            f"min(IF(running_total > {rounding}({position}), double({column}), NULL))"
            for rounding in ("floor", "ceil")
        )
        weight = f"min({position} - floor({position}))"
        return expr(f"{lower} + {weight} * ({upper} - {lower}) AS {name}")

    return ranked.groupBy(*by).agg(
        *(build_quantile(*item) for item in fractions.items())
    )
