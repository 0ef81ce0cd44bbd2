"""Streaming jobs for the place change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, struct, when

from walkshed.config import AREA_ID, HALF_MILE_M, MILE_M, PLACE_ID
from walkshed.functions import places, scoring
from walkshed.functions.scoring import REACHABLE_GYMS_COLUMN, WALKABLE_GYMS_COLUMN
from walkshed.functions.sphere import POINT
from walkshed.operators.concurrency import materialize_while
from walkshed.operators.merge import filter_newer_changes
from walkshed.operators.ordered import with_previous
from walkshed.operators.point_index import PointIndex
from walkshed.operators.radius import (
    RadiusTotal,
    prefilter_origins,
    find_pairs_in_range,
    with_totals,
)
from walkshed.plans.loads.places import (
    BASELINE_ORDER_EXPRS,
    CHANGE_ORDER,
    FeedTables,
    is_gym_after_change,
    parse_valid_changes,
)
from walkshed.plans.models.mart import index_gyms, with_gym_access
from walkshed.plans.models.staging import Models
from walkshed.sources.reader import Sources
from walkshed.sources.scratch import materialize, resolve_output_folder
from walkshed.sources.table import Table
from walkshed.streaming.runner import AVAILABLE_NOW, StreamTrigger, consume_source


def stream_feed_landing(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest each line of the place feed exactly once and return a per-file summary."""
    tables = FeedTables(spark, resolve_output_folder(spark, output_dir))
    consume_source(
        Sources(spark, source_dir), "place_feed", tables.changes, tables.land, pace
    )
    return (
        tables.read()
        .groupBy("file_name")
        .agg(
            expr("count_if(op = 'upsert') AS upserts"),
            expr("count_if(op = 'delete') AS deletes"),
            expr("count_if(status != 'ok') AS quarantined"),
            F.max("updated_at").alias("newest_change"),
        )
    )


def stream_gym_change_impact(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Append the populated areas within a mile of each gym change to ``gym_change_impact``."""
    impact_table = Table(
        spark, resolve_output_folder(spark, output_dir), "gym_change_impact"
    )
    models = Models(spark, source_dir)
    areas_df = materialize(models.residents.select(AREA_ID, *POINT))

    def append_affected_areas(batch_df: DataFrame) -> None:
        changes_df = (
            parse_valid_changes(batch_df)
            .filter(expr("op = 'upsert'") & places.is_located() & places.is_fitness())
            .select("line_id", PLACE_ID, places.is_closed().alias("is_closed"), *POINT)
        )
        new_changes_df = impact_table.unseen(materialize(changes_df), ["line_id"])
        index = PointIndex.of_rows(
            new_changes_df, MILE_M, ["line_id", PLACE_ID, "is_closed"]
        )
        pairs_df = find_pairs_in_range(prefilter_origins(areas_df, index), index)
        impact_table.append(
            pairs_df.select(
                "line_id", AREA_ID, PLACE_ID, "is_closed", "distance_meters"
            )
        )

    consume_source(
        models.sources, "place_feed", impact_table, append_affected_areas, pace
    )
    return impact_table.read()


def stream_radius_counts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update each area's gym counts and rating in ``live_gym_counts``.

    ``live_gym_points`` stores the location at which each place is counted, or null if it is not
    counted. Each batch subtracts the old locations of changed places and adds their new ones.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    counts_table, points_table = (
        Table(spark, output_dir, f"live_gym_{name}") for name in ("counts", "points")
    )
    models = Models(spark, source_dir)
    rating_columns = {"accessibility_rating": scoring.accessibility_rating()}
    if not counts_table.exists():
        snapshot_df = models.gyms.selectExpr(PLACE_ID, *BASELINE_ORDER_EXPRS, *POINT)
        areas_df, gym_index = materialize_while(
            models.residents.select(AREA_ID, *POINT),
            lambda: index_gyms(points_table.replace(snapshot_df).read(), nearest=False),
        )
        initial_counts_df = with_gym_access(areas_df, gym_index)
        counts_table.replace(
            initial_counts_df.withColumns(rating_columns),
            points_version=points_table.version,
        )

    def update_gym_counts(batch_df: DataFrame) -> None:
        # Roll back points that an interrupted batch committed without updating the counts.
        if points_table.version != (
            counted_version := counts_table.manifest().notes["points_version"]
        ):
            points_table.restore(counted_version)
        old_points_df = points_table.read()
        changes_df = parse_valid_changes(batch_df).select(
            PLACE_ID,
            *CHANGE_ORDER,
            *(when(is_gym_after_change(), col(c)).alias(c) for c in POINT),
        )
        updates_df = materialize(
            filter_newer_changes(old_points_df, changes_df, [PLACE_ID], CHANGE_ORDER)
        )
        deltas_df = updates_df.selectExpr(*POINT, "1 AS step").union(
            old_points_df.join(updates_df, PLACE_ID, "left_semi").selectExpr(
                *POINT, "-1 AS step"
            )
        )
        delta_totals = {
            "walk_step": RadiusTotal(HALF_MILE_M, "step"),
            "reach_step": RadiusTotal(MILE_M, "step"),
        }
        index = PointIndex.of_spots(deltas_df, MILE_M, weights={"step": "step"})
        updated_counts_df = (
            with_totals(
                prefilter_origins(counts_table.read(), index), index, delta_totals
            )
            .filter("walk_step != 0 OR reach_step != 0")
            .selectExpr(
                AREA_ID,
                *POINT,
                f"{WALKABLE_GYMS_COLUMN} + walk_step AS {WALKABLE_GYMS_COLUMN}",
                f"{REACHABLE_GYMS_COLUMN} + reach_step AS {REACHABLE_GYMS_COLUMN}",
            )
        )
        points_table.upsert(updates_df, [PLACE_ID])
        counts_table.upsert(
            updated_counts_df.withColumns(rating_columns),
            [AREA_ID],
            points_version=points_table.version,
        )

    consume_source(models.sources, "place_feed", counts_table, update_gym_counts, pace)
    return counts_table.read().select(
        AREA_ID, WALKABLE_GYMS_COLUMN, REACHABLE_GYMS_COLUMN, *rating_columns
    )


def stream_gym_transitions(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Track how often each place became or stopped being an open gym in ``gym_transitions``.

    ``gym_states`` logs the state of a place after each change. A late change can fall anywhere in
    that history, so each batch recomputes the affected places from their full history.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    transitions_table, states_table = (
        Table(spark, output_dir, name) for name in ("gym_transitions", "gym_states")
    )
    models = Models(spark, source_dir)
    if not states_table.exists():
        states_table.replace(
            models.gyms.selectExpr(PLACE_ID, *BASELINE_ORDER_EXPRS, "true AS is_gym")
        )

    def recompute_transitions(batch_df: DataFrame) -> None:
        states_df = materialize(
            parse_valid_changes(batch_df).select(
                PLACE_ID, *CHANGE_ORDER, is_gym_after_change().alias("is_gym")
            )
        )
        affected_places_df = materialize(states_df.select(PLACE_ID).distinct())
        history_df = (
            states_table.append_new(states_df, ["line_id"])
            .read()
            .join(affected_places_df, PLACE_ID, "left_semi")
        )
        transitions_table.upsert(count_gym_transitions(history_df), [PLACE_ID])

    consume_source(
        models.sources, "place_feed", transitions_table, recompute_transitions, pace
    )
    return transitions_table.read()


def count_gym_transitions(history_df: DataFrame) -> DataFrame:
    """Return openings, closings and the last transition for each place whose ``is_gym`` changed."""
    return (
        with_previous(history_df, [PLACE_ID], CHANGE_ORDER, "is_gym", "was_gym")
        .filter("line_id IS NOT NULL AND is_gym != coalesce(was_gym, false)")
        .groupBy(PLACE_ID)
        .agg(
            expr("count_if(is_gym) AS openings"),
            expr("count_if(NOT is_gym) AS closings"),
            max_by("is_gym", struct(*CHANGE_ORDER)).alias("is_gym"),
            F.max("updated_at").alias("last_flip_at"),
        )
    )
