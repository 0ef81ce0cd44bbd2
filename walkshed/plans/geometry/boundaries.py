"""Jobs that validate and measure every area's boundary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from walkshed.config import AREA_ID
from walkshed.functions import geojson, surface
from walkshed.functions.areas import level_code
from walkshed.operators.crossings import find_self_intersections
from walkshed.operators.frames import join_lookup, union_all
from walkshed.operators.ordered import exact_quantiles
from walkshed.plans.models.staging import Models
from walkshed.sources.scratch import materialize, resolve_output_folder
from walkshed.sources.table import Table

KM_PER_DEGREE = 111.19508
OVERSIZE_FACTOR = 10
EXCLUDED_AREAS = "excluded_areas"


def boundary_validation(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each boundary and return its status: valid, or the reason it was rejected.

    Overwrites ``valid_boundaries`` with the parsed shapes, and ``boundary_quarantine`` with the
    raw text and status of the invalid ones.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    raw = Models(spark, source_dir).raw_boundaries.dropDuplicates([AREA_ID])
    validated = materialize(
        raw.selectExpr(
            AREA_ID, "geometry", f"inline(array({geojson.parse_boundary('geometry')}))"
        )
        .withColumn("vertices", geojson.vertex_count())
        .selectExpr(
            AREA_ID,
            "status",
            "geography.type AS geometry_type",
            "bigint(array_size(geography.coordinates)) AS parts",
            "aggregate(geography.coordinates, 0L, (n, part) -> n + size(part) - 1) AS holes",
            "vertices",
            "geography",
            "IF(status = 'valid', NULL, geometry) AS geometry_json",
        )
    )
    Table(spark, output_dir, "valid_boundaries").replace(
        validated.filter("status = 'valid'").drop("status", "geometry_json")
    )
    Table(spark, output_dir, "boundary_quarantine").replace(
        validated.filter("status != 'valid'").select(AREA_ID, "status", "geometry_json")
    )
    return validated.drop("geography", "geometry_json")


def area_centroids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each area's centroid, from which all distances are measured; null if invalid."""
    return Models(spark, source_dir).centroids.select(AREA_ID, "longitude", "latitude")


def spherical_surface_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the spherical surface area and centroid of every valid area and every county.

    Edges are great-circle arcs, so a shape may cross the antimeridian or enclose a pole. County
    totals sum their areas, so overlaps are double-counted. The centroid is undefined unless the
    surface area is positive.
    """
    measures = Models(spark, source_dir).shapes.selectExpr(
        AREA_ID, f"{surface.measure('geography.coordinates')} AS measured"
    )
    areas = materialize(measures)
    totals = struct(
        *(F.sum(f"measured.{name}").alias(name) for name in surface.MEASURES)
    )
    counties = areas.groupBy(level_code("county")).agg(totals.alias("measured"))
    return union_all(
        df.toDF("code", "measured").selectExpr(
            f"'{level}' AS level",
            "code",
            f"measured.size * {surface.KM2_PER_STERADIAN!r}D AS area_km2",
            *surface.centre("measured"),
        )
        for level, df in (("area", areas), ("county", counties))
    )


def oversized_areas(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag areas over ten times their county's median size. These usually extend into water.

    Overwrites ``excluded_areas`` with the flagged ids, which the dashboard can optionally exclude.
    """
    km2_expr = f"size_deg2 * {KM_PER_DEGREE**2!r}D * cos(radians(latitude)) AS area_km2"
    sizes = materialize(
        Models(spark, source_dir).shapes.select(
            AREA_ID, level_code("county"), expr(km2_expr)
        )
    )
    medians = exact_quantiles(
        sizes, ["county_code"], "area_km2", {"county_median_km2": 0.5}
    )
    flagged = join_lookup(sizes, materialize(medians), ["county_code"]).selectExpr(
        AREA_ID,
        "area_km2",
        "county_median_km2",
        f"area_km2 > {OVERSIZE_FACTOR} * county_median_km2 AS is_oversized",
    )
    exclusions = Table(spark, resolve_output_folder(spark, output_dir), EXCLUDED_AREAS)
    exclusions.replace(flagged.filter("is_oversized").select(AREA_ID))
    return flagged


def boundary_self_crossings(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the boundaries that parse but self-intersect, which stricter tools would reject."""
    return (
        find_self_intersections(Models(spark, source_dir).shapes, AREA_ID)
        .groupBy(AREA_ID)
        .agg(F.sum("crossings").alias("crossings"), count("*").alias("crossing_rings"))
    )
