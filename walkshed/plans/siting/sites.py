"""Site selection for new gyms in each county."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, lit

from walkshed.config import AREA_ID, HALF_MILE_M
from walkshed.functions import sphere
from walkshed.functions.areas import level_code
from walkshed.functions.sphere import HAS_POINT, POINT
from walkshed.operators.concurrency import materialize_while
from walkshed.operators.frames import get_top_n_per_key, union_all
from walkshed.operators.median_point import compute_geometric_medians
from walkshed.operators.point_index import PointIndex
from walkshed.operators.radius import RadiusTotal, with_totals
from walkshed.plans.models.mart import get_mart
from walkshed.plans.models.staging import Models
from walkshed.sources.scratch import materialize

_COUNTY_KEY = ["county_code"]


def greedy_site_selection(
    spark: SparkSession, source_dir: str, count: int = 5
) -> DataFrame:
    """Greedily select sites per county that put the most unserved residents in walking distance.

    Sites are area centroids, and ties are broken by lowest id. Each iteration selects the next site
    for all counties at once, so the number of iterations does not grow with the data.
    """
    if count < 1:
        raise ValueError("count must be at least 1")
    models = Models(spark, source_dir)
    sites, gym_index = materialize_while(
        models.residents.select(
            AREA_ID, level_code("county"), *POINT, "total_population"
        ),
        lambda: PointIndex.of_spots(models.gyms, HALF_MILE_M),
    )
    initial_index = unserved_index = PointIndex.of_spots(
        with_totals(sites, gym_index, {"gyms": RadiusTotal(HALF_MILE_M)}).filter(
            "gyms = 0"
        ),
        HALF_MILE_M,
        by=_COUNTY_KEY,
        weights={"residents": "total_population"},
    )
    gains = {
        "population_gained": RadiusTotal(HALF_MILE_M, "residents"),
        "areas_gained": RadiusTotal(HALF_MILE_M),
    }
    distance_to_pick = sphere.haversine_distance(*POINT, "pick_lon", "pick_lat")
    is_served = expr(
        f"county_code = pick_county AND {distance_to_pick} <= {HALF_MILE_M}"
    )
    picks = []
    for pick_no in range(1, count + 1):
        candidates = with_totals(sites, unserved_index, gains).filter(
            "population_gained > 0"
        )
        best_sites = get_top_n_per_key(
            candidates, _COUNTY_KEY, [desc("population_gained"), AREA_ID], 1, "pick_no"
        )
        picks.append(
            materialize(best_sites.withColumn("pick_no", lit(pick_no).cast("bigint")))
        )
        selected_sites = union_all(picks).selectExpr(
            "county_code AS pick_county",
            "longitude AS pick_lon",
            "latitude AS pick_lat",
        )
        unserved_index = initial_index.restricted_to(
            initial_index.targets.join(selected_sites, is_served, "left_anti")
        )
    return union_all(picks).select(*_COUNTY_KEY, "pick_no", AREA_ID, *gains)


def county_best_site(
    spark: SparkSession, source_dir: str, mart_table: str | None = None
) -> DataFrame:
    """Find the point per county that minimizes the mean distance to its underserved residents."""
    mart = get_mart(Models(spark, source_dir, mart_table=mart_table), nearest=False)
    underserved = mart.filter(f"is_underserved AND {HAS_POINT}")
    points = materialize(
        underserved.select(level_code("county"), *POINT, "total_population")
    )
    return compute_geometric_medians(
        points, _COUNTY_KEY, "total_population"
    ).withColumnRenamed("points", "areas")
