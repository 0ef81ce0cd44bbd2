"""Hot spot analysis of opportunity scores using the Gi* statistic of Getis and Ord (1995)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, sqrt, try_divide

from walkshed.config import AREA_ID, DEFAULT_FILTERS, MILE_M, Filters
from walkshed.functions.sphere import POINT
from walkshed.operators.concurrency import run_concurrently
from walkshed.operators.point_index import PointIndex
from walkshed.operators.radius import RadiusTotal, with_totals
from walkshed.plans.dashboard.selection import shown_areas
from walkshed.plans.models.staging import Models
from walkshed.sources.reader import Location
from walkshed.sources.scratch import materialize

# Two-tailed critical value at the 5% significance level.
Z_SCORE_THRESHOLD = 1.96


def opportunity_hot_spots(
    spark: SparkSession,
    source_dir: Location,
    filters: Filters = DEFAULT_FILTERS,
    mart_table: str | None = None,
) -> DataFrame:
    """Classify each filtered area as a hot spot, cold spot or neither from scores within a mile.

    The neighbourhood includes the area itself and crosses county lines. ``z_score`` is null if all
    scores are equal or the neighbourhood contains every area. No multiple-testing correction is
    applied.
    """
    filtered_areas = shown_areas(
        Models(spark, source_dir, mart_table=mart_table), filters
    )
    scores = materialize(filtered_areas.select(AREA_ID, *POINT, "opportunity_score"))
    return with_local_z_scores(scores, "opportunity_score", MILE_M).selectExpr(
        AREA_ID,
        "neighbourhood_areas",
        "neighbourhood_mean",
        "z_score",
        f"""CASE WHEN z_score >= {Z_SCORE_THRESHOLD}D THEN 'hot'
                 WHEN z_score <= -{Z_SCORE_THRESHOLD}D THEN 'cold' ELSE 'neither' END AS spot""",
    )


def with_local_z_scores(areas: DataFrame, value_col: str, radius_m: float) -> DataFrame:
    """Add each area's neighbourhood size, mean and Gi* z-score. ``areas`` should be materialized.

    Neighbours are pre-aggregated in groups, so pairs are never enumerated, even in dense districts.
    """
    global_stats = areas.selectExpr(
        "count(*)",
        f"avg(double({value_col}))",
        f"IF(min({value_col}) < max({value_col}), stddev_pop({value_col}), NULL)",
    )
    index, (count, mean, stddev) = run_concurrently(
        areas.sparkSession,
        lambda: PointIndex.of_spots(areas, radius_m, weights={"value": value_col}),
        global_stats.first,
    )
    totals = {
        "neighbourhood_areas": RadiusTotal(radius_m),
        "neighbourhood_sum": RadiusTotal(radius_m, "value"),
    }
    local_count = col("neighbourhood_areas")
    local_mean = col("neighbourhood_sum").cast("double") / local_count
    # Standard error of the local mean when sampling without replacement.
    standard_error = lit(stddev) * sqrt(
        (count - local_count) / local_count / max(count - 1, 1)
    )
    z_score = try_divide(local_mean - lit(mean), standard_error)
    return (
        with_totals(areas, index, totals)
        .withColumns({"neighbourhood_mean": local_mean, "z_score": z_score})
        .drop("neighbourhood_sum")
    )
