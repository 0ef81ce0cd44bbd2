"""What-if analysis for alternative scoring rules and new gym sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, inline

from walkshed.config import AREA_ID, HALF_MILE_M, MILE_M, RULES
from walkshed.functions import scoring
from walkshed.functions.scoring import REACHABLE_GYMS_COLUMN, WALKABLE_GYMS_COLUMN
from walkshed.functions.sphere import HAS_POINT
from walkshed.operators.frames import union_all
from walkshed.operators.point_index import PointIndex
from walkshed.operators.radius import RadiusTotal, with_totals
from walkshed.operators.settings import to_array_literal, iter_batches
from walkshed.plans.models.mart import get_mart
from walkshed.plans.models.staging import Models
from walkshed.sources.scratch import materialize


def scenario_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize how areas move between tiers for each scenario in ``score_scenarios``."""
    models = Models(spark, source_dir)
    scenarios = models.sources.read("score_scenarios")
    areas = materialize(models.areas)

    def compute_tiers(batch: list[Row]) -> DataFrame:
        """Compute tiers for a batch of scenarios, counting gyms in one join at the widest radius."""
        radii = sorted({HALF_MILE_M, *(scenario.walk_radius_m for scenario in batch)})
        gym_counts = {
            f"gyms_{i}": RadiusTotal(radius_m) for i, radius_m in enumerate(radii)
        }
        gyms_by_radius = (
            "map("
            + ", ".join(
                f"{total.meters}L, {name}" for name, total in gym_counts.items()
            )
            + ")"
        )
        gym_index = PointIndex.of_spots(models.gyms, radii[-1])
        demand = scoring.demand_score(
            "cohort_weight", "income_weight", "employed_weight"
        )
        base_tier = scoring.opportunity_tier(
            walkable=f"{gyms_by_radius}[{HALF_MILE_M}]"
        )
        return (
            with_totals(gym_index.origins_with_targets(areas), gym_index, gym_counts)
            .withColumn("base_tier", base_tier)
            .select("*", inline(to_array_literal(batch, scenarios.schema)))
            .withColumns(
                {"demand": demand, "gyms": expr(f"{gyms_by_radius}[walk_radius_m]")}
            )
            .select(
                "scenario_id",
                "base_tier",
                scoring.opportunity_tier(demand="demand", walkable="gyms").alias(
                    "scenario_tier"
                ),
                "total_population",
            )
        )

    return (
        union_all(map(compute_tiers, iter_batches(scenarios)))
        .groupBy("scenario_id", "base_tier", "scenario_tier")
        .agg(
            count("*").alias("areas"),
            F.sum("total_population").alias("total_population"),
        )
    )


def new_site_impact(
    spark: SparkSession, source_dir: str, mart_table: str | None = None
) -> DataFrame:
    """Compute the impact of a new gym at each area's centroid, evaluating sites independently."""
    models = Models(spark, source_dir, mart_table=mart_table)
    sites = materialize(get_mart(models, nearest=False).filter(HAS_POINT))
    # An area is no longer underserved once it gains a walkable gym, or any reachable gym that
    # takes it above the low-supply threshold.
    at_supply_threshold = f"{REACHABLE_GYMS_COLUMN} = {RULES.thin_supply_gyms}"
    weights = {
        "residents": "total_population",
        "unserved_residents": f"IF({WALKABLE_GYMS_COLUMN} = 0, total_population, 0)",
        "unserved_demand": f"IF({WALKABLE_GYMS_COLUMN} = 0, demand_score, 0)",
        "lifted_by_walk": f"int(is_underserved AND NOT {at_supply_threshold})",
        "lifted_by_reach": f"int(is_underserved AND {at_supply_threshold})",
    }
    totals = {
        "population_within_1_mile": RadiusTotal(MILE_M, "residents"),
        "newly_walkable_population": RadiusTotal(HALF_MILE_M, "unserved_residents"),
        "demand": RadiusTotal(HALF_MILE_M, "unserved_demand"),
        "by_walk": RadiusTotal(HALF_MILE_M, "lifted_by_walk"),
        "by_reach": RadiusTotal(MILE_M, "lifted_by_reach"),
    }
    area_index = PointIndex.of_spots(sites, MILE_M, weights=weights)
    return with_totals(sites, area_index, totals).selectExpr(
        AREA_ID,
        "population_within_1_mile",
        "newly_walkable_population",
        "double(demand) AS newly_walkable_demand",
        "by_walk + by_reach AS underserved_resolved",
    )
