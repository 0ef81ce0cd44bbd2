"""Jobs that publish one staging or intermediate model as a temporary view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from walkshed.config import CITY, RULES, Region, Rules
from walkshed.functions.places import PLACE_FIELDS
from walkshed.operators.frames import result
from walkshed.plans.models.expectations import MODELS
from walkshed.plans.models.staging import (
    BOUNDARY_COLUMNS,
    DEMAND_COLUMNS,
    GYM_COLUMNS,
    Models,
)


def publish(model: str, df: DataFrame) -> DataFrame:
    """Register ``df`` as the model's temporary view and return it."""
    df.createOrReplaceTempView(MODELS[model].view)
    return df


def city_boundaries_staging(
    spark: SparkSession, source_dir: str, region: Region = CITY
) -> DataFrame:
    """Stage one county's boundaries as the view ``staging_boundaries``.

    Areas with a missing or invalid geometry are kept, with a null geography.
    """
    staged = publish("boundaries", Models(spark, source_dir, region).boundaries)
    return staged.selectExpr(*BOUNDARY_COLUMNS)


def city_places_staging(
    spark: SparkSession, source_dir: str, region: Region = CITY
) -> DataFrame:
    """Stage the flattened places in the region's bounding box as the view ``staging_places``."""
    return publish("places", Models(spark, source_dir, region).places).select(
        *PLACE_FIELDS
    )


def demographics_staging(
    spark: SparkSession, source_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Stage population, age cohort, income and employment per area as ``staging_demographics``."""
    return publish("demographics", Models(spark, source_dir, rules=rules).demographics)


def gym_directory(
    spark: SparkSession, source_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Publish all gyms that have coordinates and are not closed as ``intermediate_gyms``."""
    gyms = Models(spark, source_dir, rules=rules).gyms
    return publish("gyms", gyms.select(*GYM_COLUMNS, "geography")).drop("geography")


def demand_metrics(
    spark: SparkSession, source_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Publish the demand score of every populated area as ``intermediate_demand``."""
    return result(
        publish("demand", Models(spark, source_dir, rules=rules).demand),
        *DEMAND_COLUMNS,
    )
