"""Source table audits: referential integrity, column profiles and completeness by county."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, expr, lit, posexplode

from walkshed.config import AREA_ID
from walkshed.functions.areas import level_code
from walkshed.operators.frames import union_all
from walkshed.plans.models.staging import Models
from walkshed.sources.reader import Sources

# (child, parent) pairs: every area id in the child table should exist in the parent.
RELATIONSHIPS = (
    ("census_age", "area_boundaries"),
    ("area_boundaries", "census_age"),
    ("census_income", "census_age"),
    ("census_employment", "census_age"),
    ("demographic_updates", "area_boundaries"),
)
CENSUS_TABLES = ("census_age", "census_income", "census_employment")


def find_orphan_keys(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return non-null child keys missing from the parent, with row counts in ``child_rows``."""
    counts = (
        child.filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(count("*").alias("child_rows"))
    )
    return counts.join(parent.select(key).distinct(), key, "left_anti")


def orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the area ids that violate referential integrity in the five source relationships."""
    sources = Sources(spark, source_dir)
    return union_all(
        find_orphan_keys(sources.read(child), sources.read(parent), AREA_ID).select(
            lit(child).alias("child_table"), lit(parent).alias("parent_table"), "*"
        )
        for child, parent in RELATIONSHIPS
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, null and distinct counts, min, max and mean for each integer column.

    The table is unpivoted and counted by column and value, so one scan covers all columns.
    """
    values = array(*(df[f"`{name}`"] for name in df.columns)).cast("array<bigint>")
    non_null_count = "sum(IF(value IS NULL, 0, count))"
    statistics = (
        df.select(posexplode(values).alias("position", "value"))
        .groupBy("position", "value")
        .count()
        .groupBy("position")
        .agg(
            expr("sum(count) AS row_count"),
            expr(f"sum(count) - {non_null_count} AS null_count"),
            expr("count(value) AS distinct_values"),
            expr("min(value) AS min_value"),
            expr("max(value) AS max_value"),
            expr(
                f"try_divide(sum(double(value) * count), {non_null_count}) AS mean_value"
            ),
        )
    )
    column_names = posexplode(lit(df.columns).cast("array<string>"))
    return (
        df.sparkSession.range(1, numPartitions=1)
        .select(column_names.alias("position", "column_name"))
        .join(statistics, "position", "left")
        .fillna(0, ["row_count", "null_count", "distinct_values"])
        .drop("position")
    )


def census_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the columns of the census tables to show which are complete enough to use."""
    sources = Sources(spark, source_dir)
    return union_all(
        profile_columns(sources.read_all_columns(table).drop(AREA_ID)).select(
            lit(table).alias("table_name"), "*"
        )
        for table in CENSUS_TABLES
    )


def county_quality_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each county's data quality as the fraction of its areas with complete inputs."""
    models = Models(spark, source_dir)
    failure_conditions = {
        "bad_boundaries": "longitude IS NULL",
        "missing_population": "total_population IS NULL",
        "missing_income": "total_population > 0 AND median_household_income IS NULL",
        "missing_employment": "total_population > 0 AND employed_population IS NULL",
    }
    return (
        models.centroids.join(models.demographics, AREA_ID, "left")
        .groupBy(level_code("county"))
        .agg(
            count("*").alias("areas"),
            *(
                expr(f"count_if({cond}) AS {name}")
                for name, cond in failure_conditions.items()
            ),
            expr(
                f"avg(IF({' OR '.join(failure_conditions.values())}, 0, 1)) AS quality_score"
            ),
        )
    )
