"""Build the national mart, its clustered layout and its GeoJSON extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, url_encode

from walkshed.config import AREA_ID, PLACE_ID, RULES, Rules
from walkshed.functions import geojson
from walkshed.functions.sphere import POINT
from walkshed.operators.frames import result
from walkshed.plans.loads.places import BASELINE_ORDER_EXPRS
from walkshed.plans.models.mart import (
    MART_COLUMNS,
    NEAREST_GYM_COLUMNS,
    ranking_order,
    mart_beside_boundaries,
    get_mart,
)
from walkshed.plans.models.staging import Models, with_geography
from walkshed.sources.scratch import resolve_output_folder
from walkshed.sources.table import Table

NATIONAL_MART = "national_mart"
MART_GYMS = "mart_gyms"
GYM_VALUE_COLUMNS = tuple(
    name for name in (*NEAREST_GYM_COLUMNS, *POINT) if name != PLACE_ID
)
GEOMETRY_COLUMNS = ("geometry_json", "geography")
CLUSTER_KEY = ("state", "county", "opportunity_tier")


def national_mart(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    rules: Rules = RULES,
    keep_gyms: bool = False,
) -> DataFrame:
    """Rate gym access and score the opportunity in every populated area.

    Overwrites ``national_mart`` and records the rules in its metadata for later refreshes. Gyms are
    counted across county lines and the antimeridian. With ``keep_gyms``, they are also stored as
    ``mart_gyms``, so the first refresh does not need to reread the places.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    table = Table(spark, output_dir, NATIONAL_MART)
    models = Models(spark, source_dir, rules=rules)
    metadata, gyms = {"rules": rules.to_json()}, None
    if keep_gyms:
        gyms_table = Table(spark, output_dir, MART_GYMS).replace(
            build_gym_snapshot(models)
        )
        metadata["gyms_version"], gyms = gyms_table.version, gyms_table.read()
    with mart_beside_boundaries(models, *GEOMETRY_COLUMNS, gyms=gyms) as (mart, parsed):
        table.replace(parsed.with_boundaries(mart), **metadata)
    return result(table.read(), *MART_COLUMNS)


def build_gym_snapshot(models: Models) -> DataFrame:
    """Return the initial ``mart_gyms`` snapshot, before any place feed changes are applied."""
    return models.gyms.selectExpr(PLACE_ID, *BASELINE_ORDER_EXPRS, *GYM_VALUE_COLUMNS)


def cluster_mart(mart: DataFrame) -> DataFrame:
    """Prepare a mart for a write partitioned by ``state_folder`` and sorted by county and tier.

    The area id is last in the sort key so that a very large county can span several files. The state
    is also kept as a column, because a partition path cannot distinguish an empty string from null.
    """
    return (
        mart.repartitionByRange(*CLUSTER_KEY, AREA_ID)
        .withColumn("state_folder", url_encode("state"))
        .sortWithinPartitions("state_folder", *CLUSTER_KEY, AREA_ID)
    )


def read_region(
    table: Table, state: str | None, county: str | None = None
) -> DataFrame:
    """Read one state or county from a clustered mart, pruning the other states' partitions."""
    partition_value = url_encode(lit(state or None))
    df = table.read().filter(
        col("state_folder").eqNullSafe(partition_value) & col("state").eqNullSafe(state)
    )
    if county is not None:
        df = df.filter(col("county") == county)
    return df.drop("state_folder")


def mart_clustered_write(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    rules: Rules = RULES,
) -> DataFrame:
    """Write the mart to ``clustered_mart``, clustered by region, and return a summary per cluster."""
    table = Table(spark, resolve_output_folder(spark, output_dir), "clustered_mart")
    models = Models(spark, source_dir, rules=rules)
    clustered_mart = cluster_mart(models.with_boundary_text(get_mart(models)))
    table.replace(with_geography(clustered_mart), partition_by=["state_folder"])
    return (
        table.read()
        .groupBy(*CLUSTER_KEY)
        .agg(
            count("*").alias("areas"),
            F.sum("total_population").alias("total_population"),
            F.min(AREA_ID).alias("first_area"),
            F.max(AREA_ID).alias("last_area"),
        )
    )


def mart_geojson_extract(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``mart_extract`` for map clients: top-ranked areas first, with boundaries as GeoJSON.

    Reads the stored ``national_mart``, building it first if it does not exist.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    mart_table = Table(spark, output_dir, NATIONAL_MART)
    if not mart_table.exists():
        national_mart(spark, source_dir, output_dir)
    extract = (
        mart_table.read()
        .orderBy(*ranking_order())
        .select(
            *(
                name
                for name in MART_COLUMNS
                if name not in NEAREST_GYM_COLUMNS.values()
            ),
            "geometry_json",
            col("geography.type").alias("geometry_type"),
            geojson.vertex_count().alias("vertices"),
            geojson.to_geojson().alias("geometry"),
        )
    )
    return result(
        Table(spark, output_dir, "mart_extract").replace(extract).read(),
        AREA_ID,
        "opportunity_score",
        "opportunity_tier",
        "geometry_type",
        "vertices",
        "geometry",
    )
