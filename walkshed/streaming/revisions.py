"""Streaming jobs for census data revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from walkshed.config import AREA_ID
from walkshed.functions import scoring
from walkshed.functions.areas import level_code
from walkshed.operators.frames import result
from walkshed.operators.merge import upsert_latest
from walkshed.plans.loads.demographics import (
    REVISION_ORDER,
    normalize_revisions,
    filter_valid_updates,
)
from walkshed.sources.reader import Sources
from walkshed.sources.scratch import materialize, resolve_output_folder
from walkshed.sources.table import Table
from walkshed.streaming.runner import AVAILABLE_NOW, StreamTrigger, consume_source

LATE_AFTER_DAYS = 7


def stream_demand_scores(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each area's latest demand score into ``live_demand``, handling out-of-order revisions.

    An area whose population drops to zero is excluded from the result but stays in the table, so
    an older revision cannot reinsert it.
    """
    scores_table = Table(spark, resolve_output_folder(spark, output_dir), "live_demand")

    def upsert_scores(batch_df: DataFrame) -> None:
        scored_df = normalize_revisions(batch_df).withColumns(scoring.demand_columns())
        upsert_latest(scores_table, scored_df, [AREA_ID], REVISION_ORDER)

    consume_source(
        Sources(spark, source_dir),
        "demographic_updates",
        scores_table,
        upsert_scores,
        pace,
    )
    return result(
        scores_table.read().filter("total_population > 0"),
        AREA_ID,
        "update_id",
        "updated_at",
        "total_population",
        "demand_score",
        "is_high_demand_area",
    )


def stream_update_windows(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Count revisions by state and event-time week in ``weekly_revisions``.

    Revisions that arrive more than a week late go to ``late_revisions`` instead. Lateness is
    computed from each row's own timestamps, so it does not depend on batch boundaries.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    weekly_table, accepted_table, late_table = (
        Table(spark, output_dir, f"{name}_revisions")
        for name in ("weekly", "accepted", "late")
    )
    is_late = expr(f"loaded_at - updated_at > INTERVAL {LATE_AFTER_DAYS} DAYS")
    group_columns = ["state_code", "week_start"]

    def update_weekly_counts(batch_df: DataFrame) -> None:
        valid_df = materialize(filter_valid_updates(batch_df).distinct())
        late_table.append_new(valid_df.filter(is_late), ["update_id"])
        on_time_df = valid_df.filter(~is_late).select(
            "update_id",
            level_code("state"),
            expr("trunc(date(updated_at), 'week') AS week_start"),
            expr("b19013e1 IS NULL AS lacks_income"),
            "loaded_at",
        )
        accepted_table.append_new(on_time_df, ["update_id"])
        # Recomputing the affected weeks is idempotent; incrementing their counts is not.
        min_week, max_week = on_time_df.selectExpr(
            "min(week_start)", "max(week_start)"
        ).first()
        affected_df = accepted_table.read().filter(
            col("week_start").between(min_week, max_week)
        )
        weekly_stats_df = affected_df.groupBy(*group_columns).agg(
            count("*").alias("updates"),
            count_if("lacks_income").alias("missing_income"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        weekly_table.upsert(weekly_stats_df, group_columns)

    consume_source(
        Sources(spark, source_dir),
        "demographic_updates",
        weekly_table,
        update_weekly_counts,
        pace,
    )
    return weekly_table.read()
