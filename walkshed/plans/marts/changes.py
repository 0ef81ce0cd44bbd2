"""Report how the place and demographic change feeds affect area classifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from walkshed.config import AREA_ID, PLACE_ID
from walkshed.functions import scoring
from walkshed.functions.sphere import POINT
from walkshed.operators.concurrency import run_concurrently
from walkshed.operators.frames import get_latest_per_key, result, ensure_min_partitions
from walkshed.operators.point_index import PointIndex
from walkshed.plans.loads.demographics import get_latest_revisions, apply_revisions
from walkshed.plans.loads.places import (
    CHANGE_ORDER,
    is_gym_after_change,
    parse_valid_changes,
)
from walkshed.plans.models.mart import index_gyms, with_gym_access
from walkshed.plans.models.staging import Models, score_demand
from walkshed.sources.scratch import materialize


def get_current_gyms(models: Models) -> DataFrame:
    """Return gym locations after applying the place feed, without shuffling non-gym source places."""
    changes = parse_valid_changes(
        ensure_min_partitions(models.sources.read("place_feed"), "line_id")
    )
    latest_changes = materialize(get_latest_per_key(changes, [PLACE_ID], CHANGE_ORDER))
    unchanged_gyms = models.gyms.join(latest_changes, PLACE_ID, "left_anti")
    return unchanged_gyms.select(*POINT).union(
        latest_changes.filter(is_gym_after_change()).select(*POINT)
    )


def mart_change_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """List areas that the feeds add or remove, or whose tier, rating or underserved flag changes."""
    models = Models(spark, source_dir)
    centroids, old_gym_index, new_gym_index = run_concurrently(
        spark,
        lambda: materialize(models.centroids),
        lambda: index_gyms(models.gyms, nearest=False),
        lambda: index_gyms(get_current_gyms(models), nearest=False),
    )

    def score_areas(gym_index: PointIndex, demographics: DataFrame) -> DataFrame:
        areas_with_access = with_gym_access(
            gym_index.origins_with_targets(centroids), gym_index
        )
        return score_demand(areas_with_access, demographics).withColumns(
            scoring.opportunity_columns()
        )

    revisions = get_latest_revisions(models.sources.read("demographic_updates"))
    new_demographics = apply_revisions(models.demographics, revisions)
    return compare_marts(
        score_areas(old_gym_index, models.demographics),
        score_areas(new_gym_index, new_demographics),
    )


def compare_marts(old_mart: DataFrame, new_mart: DataFrame) -> DataFrame:
    """Return areas whose classification differs between two marts, such as two table versions."""
    compared_columns = {
        "tier": "opportunity_tier",
        "rating": "accessibility_rating",
        "underserved": "is_underserved",
    }
    output_columns = {**compared_columns, "score": "opportunity_score"}
    change_type_expr = """CASE WHEN old.opportunity_tier IS NULL THEN 'added'
                     WHEN new.opportunity_tier IS NULL THEN 'removed' ELSE 'changed' END"""
    return result(
        old_mart.alias("old")
        .join(new_mart.alias("new"), AREA_ID, "full")
        .filter(
            " OR ".join(
                f"old.{name} IS DISTINCT FROM new.{name}"
                for name in compared_columns.values()
            )
        )
        .selectExpr(
            AREA_ID,
            f"{change_type_expr} AS change_type",
            *(
                f"{side}.{column} AS {side}_{name}"
                for name, column in output_columns.items()
                for side in ("old", "new")
            ),
        )
    )
