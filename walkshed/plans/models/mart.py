"""Build the opportunity mart, which compares each area's demand with the gyms near its centroid."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, desc

from walkshed.config import AREA_ID, PLACE_ID, RULES, Rules
from walkshed.functions import scoring
from walkshed.functions.scoring import REACHABLE_GYMS_COLUMN, WALKABLE_GYMS_COLUMN
from walkshed.operators.concurrency import materialize_while, run_concurrently
from walkshed.operators.nearest import with_nearest
from walkshed.operators.point_index import PointIndex
from walkshed.operators.radius import Totals, RadiusTotal, with_totals
from walkshed.plans.models.staging import DEMAND_COLUMNS, Models, with_geography
from walkshed.sources.scratch import materialize
from walkshed.sources.table import Table

DISTANCE_METERS = "distance_to_nearest_gym_meters"
MILES = "distance_to_nearest_gym_miles"

MART_COLUMNS = (
    *DEMAND_COLUMNS,
    REACHABLE_GYMS_COLUMN,
    WALKABLE_GYMS_COLUMN,
    DISTANCE_METERS,
    MILES,
    "nearest_gym_name",
    "nearest_gym_type",
    "accessibility_rating",
    "is_underserved",
    "opportunity_score",
    "opportunity_tier",
)
NEAREST_GYM_COLUMNS = {
    PLACE_ID: "nearest_place_id",
    "display_name": "nearest_gym_name",
    "gym_type": "nearest_gym_type",
}


def ranking_order() -> list[Column]:
    """Return the sort order for all rankings: opportunity score descending, then id ascending."""
    return [desc("opportunity_score"), asc(AREA_ID)]


def gym_count_specs(rules: Rules = RULES) -> dict[str, RadiusTotal]:
    """Return the specs for the walkable and reachable gym counts used by ratings and tiers."""
    return {
        WALKABLE_GYMS_COLUMN: RadiusTotal(rules.walk_m),
        REACHABLE_GYMS_COLUMN: RadiusTotal(rules.reach_m),
    }


def index_gyms(
    gyms: DataFrame, rules: Rules = RULES, by: Sequence[str] = (), nearest: bool = True
) -> PointIndex:
    """Build a spatial index of gyms for radius counts and, if ``nearest``, nearest-gym search.

    The nearest-gym search is the most expensive step, and no rating, score or tier depends on it.
    """
    detail_columns = list(NEAREST_GYM_COLUMNS) if nearest else []
    return PointIndex.of_spots(gyms, rules.reach_m, by, details=detail_columns)


def with_gym_access(
    areas: DataFrame, gyms: PointIndex, rules: Rules = RULES
) -> DataFrame:
    """Add gym counts to materialized areas, plus the nearest gym if the index supports it."""
    if not gyms.details:
        return with_totals(areas, gyms, gym_count_specs(rules))
    return with_nearest_gym(areas, gyms, gym_count_specs(rules))


def with_nearest_gym(
    areas: DataFrame, gyms: PointIndex, totals: Totals | None = None
) -> DataFrame:
    """Add the nearest gym, its distance and any radius ``totals`` to materialized areas."""
    return (
        with_nearest(areas, gyms, totals)
        .withColumnsRenamed({**NEAREST_GYM_COLUMNS, "distance_meters": DISTANCE_METERS})
        .withColumn(MILES, scoring.meters_to_miles(DISTANCE_METERS))
    )


def build_mart(areas: DataFrame, gyms: PointIndex, rules: Rules = RULES) -> DataFrame:
    """Add gym access, rating, opportunity score and tier to materialized, demand-scored areas.

    If the gyms are indexed by group, a separate mart is computed for each group. A mart with no
    gyms is empty.
    """
    areas_with_access = with_gym_access(gyms.origins_with_targets(areas), gyms, rules)
    return areas_with_access.withColumns(scoring.opportunity_columns(rules))


def get_mart(models: Models, nearest: bool = True) -> DataFrame:
    """Read the mart from ``mart_table`` or build it, with centroids but without boundaries."""
    if models.mart_table:
        return (
            Table(models.spark, models.mart_table)
            .read()
            .drop("geometry_json", "geography")
        )
    areas, gym_index = materialize_while(
        models.areas, lambda: index_gyms(models.gyms, models.rules, nearest=nearest)
    )
    return build_mart(areas, gym_index, models.rules)


@contextmanager
def mart_beside_boundaries(
    models: Models, *columns: str | Column, gyms: DataFrame | None = None
) -> Iterator[tuple[DataFrame, Models]]:
    """Yield the mart and the ``parsed_once`` models that can join boundary ``columns`` onto it.

    Pass ``gyms`` to reuse an already materialized copy of ``models.gyms``.
    """
    with ExitStack() as stack:

        def parse_and_score() -> tuple[DataFrame, Models]:
            parsed_models = stack.enter_context(models.parsed_once(*columns))
            return materialize(parsed_models.areas), parsed_models

        (areas, parsed_models), gym_index = run_concurrently(
            models.spark,
            parse_and_score,
            lambda: index_gyms(models.gyms if gyms is None else gyms, models.rules),
        )
        yield build_mart(areas, gym_index, models.rules), parsed_models


def get_mart_with_boundaries(models: Models) -> DataFrame:
    """Return the mart in its storage schema, with each area's GeoJSON and parsed boundary."""
    return with_geography(models.with_boundary_text(get_mart(models)))
