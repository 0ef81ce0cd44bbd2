"""Supply metrics beyond simple counts: by gym type, by facility kind and relative to demand."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    lower,
    posexplode,
    xxhash64,
)

from walkshed.config import AREA_ID, HALF_MILE_M, MILE_M, PLACE_ID, RULES
from walkshed.functions import places, scoring
from walkshed.functions.areas import level_code, enclosing_levels
from walkshed.functions.scoring import REACHABLE_GYMS_COLUMN, WALKABLE_GYMS_COLUMN
from walkshed.functions.sphere import POINT
from walkshed.operators.concurrency import materialize_while
from walkshed.operators.coverage import compute_covered_fraction, totals_in_circles
from walkshed.operators.frames import join_lookup, union_all
from walkshed.operators.nearest import with_nearest
from walkshed.operators.point_index import PointIndex
from walkshed.operators.radius import RadiusTotal, totals_by_group, with_totals
from walkshed.operators.settings import iter_batches
from walkshed.operators.subdivide import PIECE, subdivide_shapes
from walkshed.plans.models.mart import gym_count_specs
from walkshed.plans.models.staging import Models, select_populated_areas, score_demand
from walkshed.sources.scratch import materialize, resolve_output_folder
from walkshed.sources.table import Table

# A HyperLogLog sketch with 2^14 buckets uses at most 16 kB and has a relative error of about 0.8%.
HLL_LG_CONFIG_K = 14


def access_by_gym_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each area and gym type, count nearby gyms and compute the distance to the nearest."""
    models = Models(spark, source_dir)
    areas, gym_index = materialize_while(
        models.residents.select(AREA_ID, *POINT),
        lambda: PointIndex.of_spots(
            models.gyms, MILE_M, by=["gym_type"], details=[PLACE_ID]
        ),
    )
    gym_types = explode(lit(list(RULES.gym_type_labels))).alias("gym_type")
    return with_nearest(
        areas.select("*", gym_types), gym_index, gym_count_specs()
    ).select(
        AREA_ID,
        "gym_type",
        WALKABLE_GYMS_COLUMN,
        REACHABLE_GYMS_COLUMN,
        col("distance_meters").alias("nearest_meters"),
    )


def facility_access(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rate each area's access to every facility kind defined in ``facility_rules``."""
    models = Models(spark, source_dir)
    kinds = (
        models.sources.read("facility_rules")
        .groupBy("facility_kind")
        .agg(
            expr(
                "collect_set(IF(match_type = 'basic_equals', lower(term), NULL)) AS basic"
            ),
            expr(
                "collect_set(IF(match_type = 'primary_contains', lower(term), NULL)) AS words"
            ),
        )
    )
    areas = materialize(models.residents.select(AREA_ID, *POINT))
    candidates = models.place_rows.filter(places.is_located() & ~places.is_closed())
    counts = union_all(
        _count_facilities(areas, candidates, batch) for batch in iter_batches(kinds)
    )
    rating = scoring.accessibility_rating(
        walkable="within_half_mile", reachable="within_1_mile"
    )
    return counts.withColumn("accessibility_rating", rating)


def _count_facilities(
    areas: DataFrame, candidates: DataFrame, kinds: Sequence[Row]
) -> DataFrame:
    """Count nearby facilities of the given kinds in one radius join, using a 0/1 weight per kind."""

    def matches_kind(kind: Row) -> Column:
        keyword_matches = (
            lower("primary_category").contains(keyword) for keyword in kind.words
        )
        return reduce(or_, keyword_matches, lower("basic_category").isin(kind.basic))

    flags = {f"kind_{n}": matches_kind(kind) for n, kind in enumerate(kinds)}
    facilities = (
        candidates.withColumns(flags)
        .filter(" OR ".join(["false", *flags]))
        .select(PLACE_ID, *POINT, *flags)
        .distinct()
    )
    radii = {"within_half_mile": HALF_MILE_M, "within_1_mile": MILE_M}
    weights = {flag: f"int({flag})" for flag in flags}
    facility_index = PointIndex.of_spots(facilities, MILE_M, weights=weights)
    totals = {
        f"{name}_{flag}": RadiusTotal(radius, flag)
        for name, radius in radii.items()
        for flag in flags
    }
    kind_names = lit([kind.facility_kind for kind in kinds]).cast("array<string>")
    return (
        with_totals(areas, facility_index, totals)
        .select("*", posexplode(kind_names).alias("n", "facility_kind"))
        .selectExpr(
            AREA_ID,
            "facility_kind",
            *(
                f"bigint(array({', '.join(f'{name}_{flag}' for flag in flags)})[n]) AS {name}"
                for name in radii
            ),
        )
    )


def shared_supply_access(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allocate each gym across the prime-age residents in range, then sum the ratios per area.

    This is the two-step floating catchment area method (Luo and Wang, 2003).
    """
    models = Models(spark, source_dir)
    areas, gyms = materialize_while(
        models.residents.select(AREA_ID, *POINT, "pop_age_18_54"),
        lambda: materialize(models.gyms.select(*POINT)),
    )
    cohort_index = PointIndex.of_spots(
        areas, MILE_M, weights={"cohort": "pop_age_18_54"}
    )
    gyms = with_totals(gyms, cohort_index, {"users": RadiusTotal(MILE_M, "cohort")})
    supply_index = PointIndex.of_spots(
        gyms, MILE_M, weights={"share": "IF(users > 0, 10000 / users, 0)"}
    )
    totals = {
        REACHABLE_GYMS_COLUMN: RadiusTotal(MILE_M),
        "gyms_per_10000": RadiusTotal(MILE_M, "share"),
    }
    return with_totals(areas, supply_index, totals).select(AREA_ID, *totals)


def walkable_area_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the fraction of each area that is within walking distance of a gym."""
    models = Models(spark, source_dir)
    shapes = models.shapes.select(AREA_ID, "geography")
    areas, gym_index = materialize_while(
        select_populated_areas(shapes, models.head_counts.drop("pop_age_18_54")),
        lambda: PointIndex.of_spots(models.gyms, HALF_MILE_M, details=[PLACE_ID]),
    )
    pieces = subdivide_shapes(areas, AREA_ID)
    shares = (
        compute_covered_fraction(pieces, PIECE, gym_index)
        .join(pieces.select(PIECE, AREA_ID, "portion"), PIECE)
        .groupBy(AREA_ID)
        .agg(expr("round(sum(share * portion), 6) AS share"))
    )
    return areas.join(shares, AREA_ID, "left").selectExpr(
        AREA_ID, "total_population", "coalesce(share, 0D) AS walkable_share"
    )


def gym_trade_areas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the population and demand within half a mile and within a mile of every gym.

    Partially covered areas are weighted by their overlap fraction. Gyms are evaluated independently.
    """
    models = Models(spark, source_dir)
    radii = [HALF_MILE_M, MILE_M]
    metrics = {
        "residents": "total_population",
        "prime_age_residents": "pop_age_18_54",
        "demand": "demand_score",
    }
    areas, gyms = materialize_while(
        score_demand(models.shapes, models.demographics).select(
            AREA_ID, "geography", *metrics.values()
        ),
        lambda: materialize(models.gyms.select(PLACE_ID, *POINT)),
    )
    join_keys = [*POINT, "radius"]
    pieces = subdivide_shapes(areas, AREA_ID).selectExpr(
        PIECE,
        "geography",
        *(f"portion * {source_col} AS {name}" for name, source_col in metrics.items()),
    )
    totals = totals_in_circles(
        pieces, PIECE, gyms.select(*POINT).distinct(), radii, list(metrics)
    )
    return join_lookup(
        gyms.withColumn("radius", explode(lit(radii))), totals, join_keys
    ).selectExpr(
        PLACE_ID,
        "bigint(radius) AS radius_meters",
        *(f"coalesce({name}, 0D) AS {name}" for name in metrics),
    )


def approx_reachable_gyms(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct reachable gyms per county, per state and overall.

    Writes one small sketch per county to ``county_gym_sketches``, which ``merge_sketches`` can roll
    up to any other grouping of counties. Area-gym pairs are never materialized: nearby areas are
    counted by county for each gym location.
    """
    models = Models(spark, source_dir)
    gym_locations, centroid_index = materialize_while(
        models.gyms.groupBy(*POINT).agg(
            count("*").alias("gyms"),
            hll_sketch_agg(xxhash64(PLACE_ID), HLL_LG_CONFIG_K).alias("sketch"),
        ),
        lambda: PointIndex.of_spots(
            models.residents.select(level_code("county"), *POINT),
            MILE_M,
            by=["county_code"],
        ),
    )
    sketches = (
        totals_by_group(gym_locations, centroid_index, {"areas": RadiusTotal(MILE_M)})
        .filter("areas > 0")
        .groupBy("county_code")
        .agg(
            expr("sum(areas * gyms) AS pair_count"),
            hll_union_agg("sketch").alias("sketch"),
        )
    )
    table = Table(
        spark, resolve_output_folder(spark, output_dir), "county_gym_sketches"
    )
    by_level = table.replace(sketches).read().select("*", enclosing_levels("county"))
    return merge_sketches(by_level, ["level", "code"])


def merge_sketches(sketches: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Merge stored county sketches into a pair count and approximate distinct gym count per group."""
    return sketches.groupBy(*group_cols).agg(
        F.sum("pair_count").alias("pair_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("reachable_gyms"),
    )
