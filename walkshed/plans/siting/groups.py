"""Spatial clustering jobs: opportunity zones, gym clusters and duplicate listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from walkshed.config import AREA_ID, HALF_MILE_M, HIGH_OPPORTUNITY, MILE_M, PLACE_ID
from walkshed.functions import scoring
from walkshed.functions.places import is_located
from walkshed.functions.sphere import HAS_POINT, POINT
from walkshed.operators.components import connected_components
from walkshed.operators.concurrency import materialize_while
from walkshed.operators.frames import result, with_group_totals
from walkshed.operators.linkage import cluster_single_linkage
from walkshed.operators.point_index import PointIndex
from walkshed.operators.radius import RadiusTotal, with_totals
from walkshed.plans.models.mart import build_mart, gym_count_specs, index_gyms
from walkshed.plans.models.staging import Models
from walkshed.sources.scratch import materialize

DUPLICATE_RADIUS_M = 50


def opportunity_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group high-opportunity areas that share a boundary vertex into zones, with zone totals."""
    models = Models(spark, source_dir)
    areas, gym_index = materialize_while(
        models.demand.drop("geometry_json"),
        lambda: index_gyms(models.gyms, nearest=False),
    )
    members = materialize(
        build_mart(areas.filter(HAS_POINT), gym_index)
        .filter(col("opportunity_tier") == HIGH_OPPORTUNITY)
        .select(AREA_ID, "total_population", "opportunity_score")
    )
    vertices = (
        areas.join(members, AREA_ID, "left_semi")
        .selectExpr(AREA_ID, "explode(flatten(flatten(geography.coordinates))) AS p")
        .selectExpr(f"{AREA_ID} AS a", "p[0] AS lon", "p[1] AS lat")
    )
    # Link each area to the minimum area id at a vertex to avoid generating all pairs.
    zones = connected_components(
        with_group_totals(vertices, ["lon", "lat"], b=F.min("a"))
    )
    zoned = members.join(
        zones.withColumnRenamed("node", AREA_ID), AREA_ID, "left"
    ).withColumn("component", coalesce("component", AREA_ID))
    aggs = {
        "zone_id": F.min(AREA_ID),
        "zone_areas": count("*"),
        "zone_population": F.sum("total_population"),
        "zone_score": F.sum("opportunity_score"),
    }
    return result(
        with_group_totals(materialize(zoned), ["component"], **aggs), AREA_ID, *aggs
    )


def gym_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster gyms by single linkage with a half-mile distance threshold."""
    gyms = materialize(Models(spark, source_dir).gyms.select(PLACE_ID, *POINT))
    clustered = materialize(cluster_single_linkage(gyms, HALF_MILE_M))
    aggs = {"cluster_id": F.min(PLACE_ID), "cluster_size": count("*")}
    linked = with_group_totals(clustered.filter("chain IS NOT NULL"), ["chain"], **aggs)
    singletons = clustered.filter("chain IS NULL").selectExpr(
        PLACE_ID, f"{PLACE_ID} AS cluster_id", "1L AS cluster_size"
    )
    return linked.select(PLACE_ID, *aggs).unionByName(singletons)


def duplicate_places(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find places listed under multiple ids (same name within 50 metres) and pick a survivor.

    The survivor is the listing with the highest confidence, with ties broken by the lowest id.
    """
    return find_duplicate_listings(Models(spark, source_dir).place_rows)


def duplicate_gym_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """List areas where duplicates inflate gym counts, with tiers before and after deduplication."""
    models = Models(spark, source_dir)
    areas, gyms = materialize_while(
        models.areas,
        lambda: materialize(
            models.gyms.select(PLACE_ID, *POINT, "confidence_score", "place_name")
        ),
    )
    gym_index = PointIndex.of_spots(
        gyms.join(find_duplicate_listings(gyms), PLACE_ID, "left"),
        MILE_M,
        weights={"kept": f"IF(survivor_id != {PLACE_ID}, 0, 1)"},
    )
    walkable_column = "distinct_within_half_mile"
    reachable_column = "distinct_within_1_mile"
    count_specs = {
        **gym_count_specs(),
        walkable_column: RadiusTotal(HALF_MILE_M, "kept"),
        reachable_column: RadiusTotal(MILE_M, "kept"),
    }
    return (
        with_totals(areas, gym_index, count_specs)
        .filter(f"{reachable_column} < {scoring.REACHABLE_GYMS_COLUMN}")
        .select(
            AREA_ID,
            *count_specs,
            scoring.opportunity_tier().alias("listed_tier"),
            scoring.opportunity_tier(walkable=walkable_column).alias("distinct_tier"),
        )
    )


def find_duplicate_listings(flat_places: DataFrame) -> DataFrame:
    """Return every listing in a duplicate group, with its ``survivor_id`` and ``group_size``."""
    listings = (
        flat_places.filter(is_located())
        .selectExpr(
            PLACE_ID, *POINT, "confidence_score", "lower(trim(place_name)) AS name"
        )
        .filter("name != ''")
    )
    # Duplicate rows don't affect clustering, so deduplicate afterwards, when few places remain.
    clustered = cluster_single_linkage(
        listings, DUPLICATE_RADIUS_M, by=["name"], keep_lone=False
    )
    grouped = with_group_totals(
        materialize(clustered.select(PLACE_ID, "confidence_score", "chain").distinct()),
        ["chain"],
        survivor_id=expr(
            f"min(struct(isnull(confidence_score), -confidence_score, {PLACE_ID})).{PLACE_ID}"
        ),
        group_size=count("*"),
    )
    return grouped.filter("group_size > 1").select(
        PLACE_ID, "survivor_id", "group_size"
    )
