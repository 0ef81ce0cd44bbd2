"""Spatial joins of places to the areas that contain them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from walkshed.config import AREA_ID, PLACE_ID
from walkshed.functions.areas import level_code
from walkshed.functions.places import is_closed
from walkshed.functions.sphere import POINT
from walkshed.operators.containment import with_containing_shape
from walkshed.operators.frames import join_lookup
from walkshed.plans.models.staging import Models, select_populated_areas


def place_area_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each place to its containing area, so that places can be joined with demographics.

    Where areas overlap, ``matches`` counts them and the lowest area id is assigned.
    """
    models = Models(spark, source_dir)
    points = models.place_rows.select(PLACE_ID, *POINT).distinct()
    return with_containing_shape(points, models.shapes, AREA_ID).drop(*POINT)


def category_supply(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute open places per 10,000 residents by county and category."""
    models = Models(spark, source_dir)
    points = models.place_rows.filter(~is_closed()).selectExpr(
        PLACE_ID, *POINT, "coalesce(lower(basic_category), 'unknown') AS category"
    )
    place_counts = (
        with_containing_shape(points.distinct(), models.shapes, AREA_ID)
        .filter(f"{AREA_ID} IS NOT NULL")
        .groupBy(level_code("county"), "category")
        .agg(count("*").alias("place_count"))
    )
    area_ids = models.sources.read("area_boundaries").select(AREA_ID).distinct()
    county_populations = (
        select_populated_areas(area_ids, models.head_counts)
        .groupBy(level_code("county"))
        .agg(F.sum("total_population").alias("residents"))
    )
    return join_lookup(place_counts, county_populations, ["county_code"]).selectExpr(
        "county_code",
        "category",
        "place_count",
        "coalesce(residents, 0) AS county_population",
        "10000D * place_count / residents AS per_10000_residents",
    )
