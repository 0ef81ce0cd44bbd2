"""Filtering and ranking of mart areas for the dashboard."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, explode, expr, struct

from walkshed.config import (
    AREA_ID,
    DEFAULT_FILTERS,
    HIGH_OPPORTUNITY,
    MEDIUM_OPPORTUNITY,
    Filters,
)
from walkshed.functions.scoring import WALKABLE_GYMS_COLUMN
from walkshed.operators.concurrency import materialize_while
from walkshed.operators.frames import result, get_top_n_per_key
from walkshed.operators.ordered import with_rank
from walkshed.plans.marts.markets import MARKET_ID, select_markets, market_marts
from walkshed.plans.models.mart import (
    MILES,
    ranking_order,
    build_mart,
    index_gyms,
    get_mart,
    with_nearest_gym,
)
from walkshed.plans.models.staging import Models
from walkshed.sources.scratch import materialize

RANKING_COLUMNS = (
    AREA_ID,
    "total_population",
    "median_household_income",
    WALKABLE_GYMS_COLUMN,
    MILES,
    "opportunity_tier",
    "opportunity_score",
)
PROSPECT_FILTERS = Filters(
    tiers=(HIGH_OPPORTUNITY, MEDIUM_OPPORTUNITY), min_population=1000, max_miles=10
)


def matches_filters(filters: Filters) -> Column:
    """Build the mart filter predicate. Rows without a centroid have no distance and never match."""
    predicate = (
        col("longitude").isNotNull()
        & (col("total_population") >= filters.min_population)
        & ~col(AREA_ID).isin(*filters.excluded_ids)
    )
    if filters.tiers is not None:
        predicate &= col("opportunity_tier").isin(*filters.tiers)
    if filters.max_miles is not None:
        predicate &= col(MILES) <= filters.max_miles
    return predicate


def get_mart_for_filters(
    models: Models, filters: Filters, distances: bool = False
) -> DataFrame:
    """Return the mart, with the nearest gym only if ``distances`` or the filters require it."""
    return get_mart(models, nearest=distances or filters.max_miles is not None)


def shown_areas(models: Models, filters: Filters, distances: bool = False) -> DataFrame:
    """Return the rows of ``get_mart_for_filters`` that match the filters."""
    return get_mart_for_filters(models, filters, distances).filter(
        matches_filters(filters)
    )


def select_candidate_areas(
    models: Models, filters: Filters, count: int | None = None
) -> DataFrame:
    """Return the filtered areas with their distances, possibly limited to the top ``count``.

    Scores do not depend on the nearest gym, so that search runs only on the remaining candidates.
    """
    if models.mart_table:
        return shown_areas(models, filters)
    areas, gym_index = materialize_while(
        models.areas, lambda: index_gyms(models.gyms, models.rules)
    )
    candidates = build_mart(areas, gym_index.for_totals(), models.rules)
    candidates = candidates.filter(matches_filters(replace(filters, max_miles=None)))
    if count is not None and filters.max_miles is None:
        candidates = candidates.orderBy(*ranking_order()).limit(count)
    return with_nearest_gym(materialize(candidates), gym_index).filter(
        matches_filters(filters)
    )


def get_filter_options(mart: DataFrame) -> DataFrame:
    """Return the distinct tiers, each with the mart-wide maximum population and distance."""
    return mart.agg(
        collect_set("opportunity_tier").alias("tiers"),
        F.max("total_population").alias("max_population"),
        F.max(MILES).alias("max_miles"),
    ).select(explode("tiers").alias("opportunity_tier"), "max_population", "max_miles")


def rank_top_areas(areas: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` areas by score, with their ``score_rank``."""
    entry = struct(expr("-opportunity_score AS sort_key"), *RANKING_COLUMNS)
    top_areas = (
        areas.orderBy(*ranking_order())
        .limit(count)
        .agg(collect_list(entry).alias("best"))
    )
    ranked = top_areas.selectExpr("posexplode(sort_array(best)) AS (i, area)")
    return result(ranked.selectExpr("i + 1L AS score_rank", "area.*").drop("sort_key"))


def filter_options(
    spark: SparkSession, source_dir: str, mart_table: str | None = None
) -> DataFrame:
    """Derive the dashboard's tier choices and slider limits from the unfiltered mart."""
    return get_filter_options(
        get_mart(Models(spark, source_dir, mart_table=mart_table))
    )


def filtered_ranking(
    spark: SparkSession,
    source_dir: str,
    filters: Filters = PROSPECT_FILTERS,
    mart_table: str | None = None,
) -> DataFrame:
    """Rank all areas that match the filters by descending opportunity score."""
    candidates = select_candidate_areas(
        Models(spark, source_dir, mart_table=mart_table), filters
    )
    ranked = with_rank(
        materialize(candidates.select(*RANKING_COLUMNS)),
        [],
        ranking_order(),
        "score_rank",
    )
    return result(ranked, "score_rank", *RANKING_COLUMNS)


def top_opportunities(
    spark: SparkSession,
    source_dir: str,
    filters: Filters = DEFAULT_FILTERS,
    count: int = 10,
    mart_table: str | None = None,
) -> DataFrame:
    """Return the top ``count`` areas for a new gym, ranked by opportunity score."""
    models = Models(spark, source_dir, mart_table=mart_table)
    return rank_top_areas(select_candidate_areas(models, filters, count), count)


def market_top_opportunities(
    spark: SparkSession,
    source_dir: str,
    filters: Filters = DEFAULT_FILTERS,
    count: int = 10,
) -> DataFrame:
    """Return the top ``count`` areas per market, ranked within each market's own mart."""
    models = Models(spark, source_dir)
    filtered = market_marts(select_markets(models), models).filter(
        matches_filters(filters)
    )
    top_areas = get_top_n_per_key(
        filtered, [MARKET_ID], ranking_order(), count, "score_rank"
    )
    return result(top_areas, MARKET_ID, "score_rank", *RANKING_COLUMNS)
