"""Distances from each populated area's centroid to gyms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from walkshed.config import AREA_ID, CITY, HALF_MILE_M, MILE_M, PLACE_ID, Region
from walkshed.functions.areas import level_code
from walkshed.functions.scoring import REACHABLE_GYMS_COLUMN, WALKABLE_GYMS_COLUMN
from walkshed.functions.sphere import POINT
from walkshed.operators.concurrency import materialize_while
from walkshed.operators.distance_matrix import distance_matrix
from walkshed.operators.nearest import with_k_nearest, with_nearest
from walkshed.operators.ordered import with_running_total
from walkshed.operators.point_index import PointIndex
from walkshed.operators.radius import find_pairs_in_range
from walkshed.plans.models.mart import (
    DISTANCE_METERS,
    MILES,
    NEAREST_GYM_COLUMNS,
    index_gyms,
    with_gym_access,
    with_nearest_gym,
)
from walkshed.plans.models.staging import Models
from walkshed.sources.scratch import materialize, resolve_output_folder
from walkshed.sources.table import Table


def find_nearby_gyms(areas: DataFrame, gyms: DataFrame) -> DataFrame:
    """Return one row per area-gym pair within a mile, with ``place_id`` and ``distance_meters``."""
    areas, gym_index = materialize_while(
        areas, lambda: PointIndex.of_rows(gyms, MILE_M, [PLACE_ID])
    )
    return find_pairs_in_range(areas, gym_index).drop(*POINT)


def with_nearest_gym_id(areas: DataFrame, gyms: DataFrame) -> DataFrame:
    """Add the ``place_id`` and ``distance_meters`` of the nearest gym."""
    areas, gym_index = materialize_while(
        areas, lambda: PointIndex.of_spots(gyms, MILE_M, details=[PLACE_ID])
    )
    return with_nearest(areas, gym_index)


def radius_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """List every gym within a mile of every populated area."""
    models = Models(spark, source_dir)
    pairs = find_nearby_gyms(models.residents.select(AREA_ID, *POINT), models.gyms)
    return pairs.withColumn(
        "within_half_mile", expr(f"distance_meters <= {HALF_MILE_M}")
    )


def radius_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the gyms within half a mile and within a mile of every populated area."""
    models = Models(spark, source_dir)
    areas, gym_index = materialize_while(
        models.residents, lambda: index_gyms(models.gyms, nearest=False)
    )
    return with_gym_access(areas, gym_index).select(
        AREA_ID,
        "state",
        "county",
        "total_population",
        WALKABLE_GYMS_COLUMN,
        REACHABLE_GYMS_COLUMN,
    )


def nearest_gym(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find each populated area's nearest gym at any distance, breaking ties by lowest id."""
    models = Models(spark, source_dir)
    areas, gym_index = materialize_while(
        models.residents.select(AREA_ID, *POINT), lambda: index_gyms(models.gyms)
    )
    return with_nearest_gym(areas, gym_index).select(
        AREA_ID, *NEAREST_GYM_COLUMNS.values(), DISTANCE_METERS, MILES
    )


def nearest_gyms_list(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, count: int = 5
) -> DataFrame:
    """Write each area's nearest gyms to ``nearest_gyms`` and return one row per area-gym pair."""
    models = Models(spark, source_dir)
    # Most areas have enough gyms within two miles; the rest fall back to an unbounded search.
    areas, gym_index = materialize_while(
        models.residents.select(AREA_ID, *POINT),
        lambda: PointIndex.of_rows(
            models.gyms, 2 * MILE_M, list(NEAREST_GYM_COLUMNS), nearest=count
        ),
    )
    nearest_gyms = (
        with_k_nearest(areas, gym_index, count, "gyms")
        .filter("gyms IS NOT NULL")
        .drop(*POINT)
    )
    return (
        Table(spark, resolve_output_folder(spark, output_dir), "nearest_gyms")
        .replace(nearest_gyms)
        .read()
        .selectExpr(AREA_ID, "posexplode(gyms) AS (i, gym)")
        .selectExpr(AREA_ID, "i + 1L AS gym_rank", "gym.*")
        .select(AREA_ID, "gym_rank", *NEAREST_GYM_COLUMNS, "distance_meters")
    )


def city_distance_matrix(
    spark: SparkSession, source_dir: str, region: Region = CITY
) -> DataFrame:
    """Compute distances from a city's areas to all gyms in its bounding box, ranked per area."""
    models = Models(spark, source_dir, region)
    return distance_matrix(models.residents, AREA_ID, models.gyms, PLACE_ID, "gym_rank")


def county_distance_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each county's population by gym distance band and its population-weighted median distance."""
    models = Models(spark, source_dir)
    areas = materialize(
        with_nearest_gym_id(models.residents, models.gyms).select(
            AREA_ID,
            level_code("county"),
            "total_population",
            col("distance_meters").alias("meters"),
        )
    )
    bands = {
        "pop_within_half_mile": f"meters <= {HALF_MILE_M}",
        "pop_half_to_1_mile": f"meters > {HALF_MILE_M} AND meters <= {MILE_M}",
        "pop_beyond_1_mile": f"meters > {MILE_M}",
        "pop_unknown": "meters IS NULL",
    }
    population_weight = "IF(meters IS NULL, 0, total_population)"
    return (
        with_running_total(
            areas, ["county_code"], ["meters", AREA_ID], population_weight
        )
        .groupBy("county_code")
        .agg(
            *(
                expr(f"sum(IF({condition}, total_population, 0)) AS {name}")
                for name, condition in bands.items()
            ),
            expr("min(IF(2 * running_total >= group_total, meters, NULL))").alias(
                "median_distance_meters"
            ),
        )
    )
