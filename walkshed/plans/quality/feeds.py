"""Feed monitoring: freshness, volume anomalies, schema drift and daily data quality checks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from walkshed.config import AREA_ID
from walkshed.functions.json_fields import json_type, object_entries
from walkshed.functions.times import timestamp_literal, seconds_between
from walkshed.operators.checks import not_null, run_checks, unique
from walkshed.operators.frames import ensure_min_partitions, union_all
from walkshed.plans.loads.places import parse_json_lines
from walkshed.sources.reader import Sources
from walkshed.sources.scratch import resolve_output_folder
from walkshed.sources.table import Table

DAILY_FEEDS = ("demographic_updates", "place_feed")
FEEDS = (*DAILY_FEEDS, "manual_uploads")
CHECK_TIMESTAMP = datetime(2025, 4, 1, 8)
STALE_AFTER_HOURS = 24
BASELINE_DAYS = 7
ANOMALY_FACTOR = 2
DAILY_CHECKS = [unique("update_id"), *not_null(AREA_ID, "updated_at", "b01001e1")]


def feed_freshness(
    spark: SparkSession, source_dir: str, as_of: datetime = CHECK_TIMESTAMP
) -> DataFrame:
    """Report the hours between each feed's last load and ``as_of``, and whether it is stale."""
    sources = Sources(spark, source_dir)
    last_loads = union_all(
        sources.read(feed)
        .filter(col("loaded_at") <= timestamp_literal(as_of))
        .selectExpr(
            f"'{feed}' AS feed",
            "count(*) AS row_count",
            "max(loaded_at) AS last_loaded_at",
        )
        for feed in FEEDS
    )
    hours_since_load = f"double({seconds_between('last_loaded_at', 'as_of')}) / 3600"
    return last_loads.withColumn("as_of", timestamp_literal(as_of)).selectExpr(
        *last_loads.columns,
        f"{hours_since_load} AS hours_since_load",
        f"coalesce({hours_since_load} > {STALE_AFTER_HOURS}, true) AS is_stale",
    )


def volume_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag days when a feed's row count is over twice, or under half, the previous week's mean."""
    sources = Sources(spark, source_dir)
    loads = union_all(
        sources.read(feed).selectExpr(f"'{feed}' AS feed", "date(loaded_at) AS day")
        for feed in DAILY_FEEDS
    )
    # The windows run over one row per day. Gaps after each load date are filled with zero counts.
    gap_end = "coalesce(lead(day) OVER (PARTITION BY feed ORDER BY day) - 1, day)"
    window = f"""OVER (PARTITION BY feed ORDER BY load_date
                     ROWS BETWEEN {BASELINE_DAYS} PRECEDING AND 1 PRECEDING)"""
    status = f"""CASE
        WHEN week_total IS NULL THEN 'no_baseline'
        WHEN {BASELINE_DAYS} * row_count > {ANOMALY_FACTOR} * week_total THEN 'spike'
        WHEN {BASELINE_DAYS} * row_count * {ANOMALY_FACTOR} < week_total THEN 'drop'
        ELSE 'normal' END"""
    return (
        loads.groupBy("feed", "day")
        .count()
        .withColumn("until", expr(gap_end))
        .withColumn("load_date", expr("explode(sequence(day, until))"))
        .withColumn("row_count", expr("IF(load_date = day, count, 0)"))
        .withColumn(
            "week_total",
            expr(
                f"IF(count(*) {window} = {BASELINE_DAYS}, sum(row_count) {window}, NULL)"
            ),
        )
        .selectExpr(
            "feed",
            "load_date",
            "row_count",
            f"week_total / {BASELINE_DAYS} AS baseline",
            f"{status} AS status",
        )
    )


def feed_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report when each place feed field, up to two levels deep, was seen with each JSON type."""

    def build_field(path: str, value: str) -> str:
        return f"named_struct('path', {path}, 'schema', schema_of_variant({value}))"

    nested_fields = f"transform({object_entries('top.value')}, sub -> {{}})".format(
        build_field("concat(top.key, '.', sub.key)", "sub.value")
    )
    fields = f"""flatten(transform({object_entries("doc")},
        top -> concat(array({build_field("top.key", "top.value")}), coalesce({nested_fields}, array()))))"""
    typed_field = f"named_struct('path', f.path, 'json_type', {json_type('f.schema')})"
    return (
        parse_json_lines(
            ensure_min_partitions(
                Sources(spark, source_dir).read("place_feed"), "line_id"
            )
        )
        .selectExpr(
            "loaded_at",
            f"inline(array_distinct(transform({fields}, f -> {typed_field})))",
        )
        .filter("json_type IS NOT NULL")
        .groupBy("path", "json_type")
        .agg(
            count("*").alias("line_count"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def daily_test_results(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Check each daily load of demographic updates and track each check's rolling 7-day pass rate.

    Results are upserted into ``daily_check_results``, so rerunning a day replaces its rows.
    """
    updates = Sources(spark, source_dir).read("demographic_updates")
    loads = updates.withColumn("load_date", expr("date(loaded_at)"))
    if days is not None:
        loads = loads.filter(col("load_date").isin(*days))
    table = Table(
        spark, resolve_output_folder(spark, output_dir), "daily_check_results"
    )
    table.upsert(run_checks(loads, DAILY_CHECKS, by=["load_date"]), ["load_date"])
    pass_rate = """avg(int(passed)) OVER (
        PARTITION BY column_name, check_name ORDER BY unix_date(load_date)
        RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)"""
    return (
        table.read().drop("row_count").withColumn("pass_rate_7_days", expr(pass_rate))
    )
