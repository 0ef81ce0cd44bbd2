"""Map geometries: area outlines, simplified outlines, and outlines dissolved by county."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from walkshed.config import AREA_ID
from walkshed.functions import geojson
from walkshed.functions.areas import level_code
from walkshed.operators.concurrency import materialize_while
from walkshed.operators.dissolve import dissolve
from walkshed.operators.simplify import with_simplified_line
from walkshed.plans.models.mart import build_mart, index_gyms
from walkshed.plans.models.staging import Models
from walkshed.sources.scratch import materialize, resolve_output_folder
from walkshed.sources.table import Table

TOLERANCE_DEGREES = 0.0002


def build_outlines(models: Models) -> DataFrame:
    """Return the ``outline`` of each valid area."""
    return models.shapes.select(AREA_ID, geojson.outline().alias("outline"))


def area_outlines(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``area_outlines`` as (lat, lon) rings for rendering, and return one row per vertex."""
    table = Table(spark, resolve_output_folder(spark, output_dir), "area_outlines")
    return (
        table.replace(build_outlines(Models(spark, source_dir)))
        .read()
        .selectExpr(AREA_ID, "posexplode(outline) AS (i, p)")
        .selectExpr(
            AREA_ID, "i + 1L AS vertex_no", "p[0] AS latitude", "p[1] AS longitude"
        )
    )


def simplified_outlines(
    spark: SparkSession, source_dir: str, tolerance: float = TOLERANCE_DEGREES
) -> DataFrame:
    """Simplify each outline, dropping only vertices within ``tolerance`` degrees of the result."""
    rings = build_outlines(Models(spark, source_dir))
    return with_simplified_line(rings, "outline", tolerance, "thinned").selectExpr(
        AREA_ID,
        "bigint(size(outline)) AS vertices",
        "bigint(size(thinned)) AS kept_vertices",
        "to_json(thinned) AS outline",
    )


def county_outlines_dissolve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dissolve each county's areas into one GeoJSON shape per tier, for the zoomed-out map.

    Areas without a valid boundary cannot be rendered, and are also excluded from the counts.
    """
    models = Models(spark, source_dir)
    areas, gym_index = materialize_while(
        models.demand.drop("geometry_json"),
        lambda: index_gyms(models.gyms, nearest=False),
    )
    group_cols = ["county_code", "opportunity_tier"]
    valid_areas = materialize(
        build_mart(areas.filter("longitude IS NOT NULL"), gym_index).select(
            level_code("county"), "opportunity_tier", "total_population", "geography"
        )
    )
    totals = valid_areas.groupBy(*group_cols).agg(
        count("*").alias("areas"), F.sum("total_population").alias("total_population")
    )
    return totals.join(dissolve(valid_areas, group_cols), group_cols)
