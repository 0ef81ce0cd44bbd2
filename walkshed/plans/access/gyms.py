"""Per-gym market metrics: catchments and competition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, lit

from walkshed.config import HALF_MILE_M, MILE_M, PLACE_ID, RULES
from walkshed.functions.sphere import POINT
from walkshed.operators.concurrency import run_concurrently
from walkshed.operators.nearest import with_k_nearest
from walkshed.operators.point_index import PointIndex
from walkshed.operators.radius import RadiusTotal, with_totals
from walkshed.plans.access.distances import with_nearest_gym_id
from walkshed.plans.models.staging import Models
from walkshed.sources.scratch import materialize


def gym_catchments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each area to its nearest gym and aggregate area count, population and demand per gym."""
    models = Models(spark, source_dir)
    catchments = (
        with_nearest_gym_id(models.areas, models.gyms)
        .groupBy(PLACE_ID)
        .agg(
            count("*").alias("areas"),
            F.sum("total_population").alias("total_population"),
            F.sum("demand_score").cast("double").alias("total_demand"),
            F.max("distance_meters").alias("farthest_meters"),
        )
    )
    return (
        models.gyms.select(PLACE_ID, "gym_type")
        .join(catchments, PLACE_ID, "left")
        .fillna(0, ["areas", "total_population", "total_demand"])
    )


def gym_competition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each gym's competitors within half a mile and a mile, and find its nearest competitor."""
    type_no = array_position(lit(list(RULES.gym_type_labels)), col("gym_type")) - 1
    gyms = materialize(
        Models(spark, source_dir).gyms.select(
            PLACE_ID, *POINT, type_no.alias("type_no")
        )
    )
    type_weights = {
        f"type_{n}": f"int(type_no = {n})" for n in range(len(RULES.gym_type_labels))
    }
    totals = {
        "walkable": RadiusTotal(HALF_MILE_M),
        **{name: RadiusTotal(MILE_M, name) for name in type_weights},
    }
    count_index, nearest_index = run_concurrently(
        spark,
        lambda: PointIndex.of_spots(gyms, MILE_M, weights=type_weights),
        lambda: PointIndex.of_rows(gyms, HALF_MILE_M, [PLACE_ID], nearest=2),
    )
    # Exclude the gym itself, which is counted in the totals and may be one of its two nearest.
    return (
        with_k_nearest(gyms, nearest_index, 2, "closest")
        .selectExpr(
            PLACE_ID,
            f"get(filter(closest, g -> g.{PLACE_ID} != {PLACE_ID}), 0) AS rival",
        )
        .join(with_totals(gyms, count_index, totals), PLACE_ID)
        .selectExpr(
            PLACE_ID,
            "walkable - 1 AS rivals_within_half_mile",
            f"{' + '.join(type_weights)} - 1 AS rivals_within_1_mile",
            f"array({', '.join(type_weights)})[type_no] - 1 AS same_type_within_1_mile",
            f"rival.{PLACE_ID} AS nearest_rival_id",
            "rival.distance_meters AS nearest_rival_meters",
        )
    )
