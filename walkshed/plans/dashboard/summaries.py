"""KPIs and summary aggregates for the areas that match the dashboard filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, percentile_approx

from walkshed.config import DEFAULT_FILTERS, Filters
from walkshed.functions.areas import level_code, enclosing_levels, state_rollup_codes
from walkshed.functions.scoring import WALKABLE_GYMS_COLUMN
from walkshed.plans.dashboard.selection import (
    matches_filters,
    get_mart_for_filters,
    shown_areas,
)
from walkshed.plans.models.staging import Models


def compute_kpis(mart: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the dashboard KPIs from an unfiltered mart with a ``shown`` flag."""
    return mart.groupBy(*group_cols).agg(
        expr("count_if(shown) AS shown_areas"),
        expr("-count_if(NOT shown) AS filtered_delta"),
        expr(
            "coalesce(sum(total_population) FILTER (WHERE shown), 0) AS total_population"
        ),
        expr(f"avg({WALKABLE_GYMS_COLUMN}) FILTER (WHERE shown) AS avg_gyms_half_mile"),
        expr("count_if(shown AND is_underserved) AS underserved_areas"),
    )


def headline_labels(kpis: DataFrame) -> DataFrame:
    """Format the KPIs as display strings for the dashboard."""
    return kpis.selectExpr(
        "format_number(shown_areas, 0) AS shown_areas",
        "concat(format_number(filtered_delta, 0), ' filtered') AS filtered_delta",
        "format_number(total_population, 0) AS total_population",
        "format_number(avg_gyms_half_mile, '0.0') AS avg_gyms_half_mile",
        "format_number(underserved_areas, 0) AS underserved_areas",
    )


def summarise_tiers(areas: DataFrame) -> DataFrame:
    """Aggregate area count, population and mean score (rounded half to even) by tier."""
    # Use integer division: decimal division would round first and cause double rounding.
    remainder = "pmod(score, areas)"
    quotient = f"((score - {remainder}) div areas)"
    rounds_up = (
        f"2 * {remainder} > areas OR (2 * {remainder} = areas AND {quotient} & 1 = 1)"
    )
    return (
        areas.groupBy("opportunity_tier")
        .agg(
            count("*").alias("areas"),
            F.sum("total_population").alias("total_population"),
            F.sum("opportunity_score").alias("score"),
        )
        .withColumn("avg_opportunity_score", expr(f"{quotient} + int({rounds_up})"))
        .drop("score")
    )


def summarise_ratings(areas: DataFrame) -> DataFrame:
    """Aggregate area count and population by accessibility rating."""
    return areas.groupBy("accessibility_rating").agg(
        count("*").alias("areas"), F.sum("total_population").alias("total_population")
    )


def kpi_rollup(
    spark: SparkSession,
    source_dir: str,
    filters: Filters = DEFAULT_FILTERS,
    mart_table: str | None = None,
) -> DataFrame:
    """Precompute the KPIs at tract, county, state and overall level."""
    mart = get_mart_for_filters(
        Models(spark, source_dir, mart_table=mart_table), filters
    )
    flagged = mart.select(
        "*", matches_filters(filters).alias("shown"), level_code("tract")
    )
    return compute_kpis(
        flagged.select("*", enclosing_levels("tract")), ["level", "code"]
    )


def tier_summary(
    spark: SparkSession,
    source_dir: str,
    filters: Filters = DEFAULT_FILTERS,
    mart_table: str | None = None,
) -> DataFrame:
    """Summarise the filtered areas by opportunity tier."""
    return summarise_tiers(
        shown_areas(Models(spark, source_dir, mart_table=mart_table), filters)
    )


def rating_summary(
    spark: SparkSession,
    source_dir: str,
    filters: Filters = DEFAULT_FILTERS,
    mart_table: str | None = None,
) -> DataFrame:
    """Summarise the filtered areas by accessibility rating."""
    return summarise_ratings(
        shown_areas(Models(spark, source_dir, mart_table=mart_table), filters)
    )


def approx_score_percentiles(
    spark: SparkSession,
    source_dir: str,
    filters: Filters = DEFAULT_FILTERS,
    mart_table: str | None = None,
) -> DataFrame:
    """Estimate the 5th, 50th and 95th score percentiles per state and overall, without sorting.

    The quantile sketch has bounded size and a relative rank error of about 1/10,000.
    """
    return (
        shown_areas(Models(spark, source_dir, mart_table=mart_table), filters)
        .select(
            state_rollup_codes(), col("opportunity_score").cast("double").alias("score")
        )
        .groupBy("state_code")
        .agg(
            count("*").alias("areas"),
            percentile_approx("score", [0.05, 0.5, 0.95], 10_000).alias("p"),
        )
        .selectExpr("state_code", "areas", "p[0] AS p05", "p[1] AS p50", "p[2] AS p95")
    )
