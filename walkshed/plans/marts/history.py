"""SCD Type 2 history of the mart, based on the changes loaded before each daily run."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, greatest, least, lit, when

from walkshed.config import AREA_ID, HALF_MILE_M, MILE_M, PLACE_ID
from walkshed.functions import scoring
from walkshed.functions.scoring import REACHABLE_GYMS_COLUMN, WALKABLE_GYMS_COLUMN
from walkshed.functions.sphere import POINT
from walkshed.operators.concurrency import materialize_while
from walkshed.operators.frames import (
    get_latest_per_key,
    result,
    ensure_min_partitions,
    union_all,
)
from walkshed.operators.point_index import PointIndex
from walkshed.operators.radius import RadiusTotal, totals_by_group
from walkshed.plans.loads.demographics import REVISION_ORDER, normalize_revisions
from walkshed.plans.loads.places import CHANGE_ORDER, is_gym_after_change, parse_feed
from walkshed.plans.models.staging import DEMOGRAPHIC_COLUMNS, Models
from walkshed.sources.scratch import materialize, resolve_output_folder
from walkshed.sources.table import Table

RUN_HOUR_UTC = 6
# A change in any of these columns starts a new validity interval for the area.
_TRACKED_COLUMNS = (
    "total_population",
    "demand_score",
    "is_high_demand_area",
    WALKABLE_GYMS_COLUMN,
    REACHABLE_GYMS_COLUMN,
)


def mart_history_backfill(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    first_day: date = date(2025, 1, 1),
    last_day: date = date(2025, 4, 1),
) -> DataFrame:
    """Backfill ``mart_history`` for all daily runs from ``first_day`` to ``last_day`` in one pass.

    Each run includes the feed rows loaded by 06:00 UTC. The table has one row per area and interval
    of unchanged runs. Stored history outside the range is preserved, and intervals are merged
    across the range boundaries, so a backfill can be split into chunks or rerun.
    """
    if first_day > last_day:
        raise ValueError("the first day must not be after the last")
    table = Table(spark, resolve_output_folder(spark, output_dir), "mart_history")
    intervals = _build_state_intervals(Models(spark, source_dir), first_day, last_day)
    if table.exists():
        existing = table.read().select(*intervals.columns)
        before_range = existing.withColumn(
            "last_run", least("last_run", lit(first_day) - 1)
        )
        after_range = existing.withColumn(
            "first_run", greatest("first_run", lit(last_day) + 1)
        )
        intervals = intervals.union(
            before_range.union(after_range).filter("first_run <= last_run")
        )
    opportunity_columns = scoring.opportunity_columns()
    history = table.replace(
        _merge_adjacent_intervals(intervals).withColumns(opportunity_columns)
    ).read()
    return result(
        history,
        AREA_ID,
        "first_run",
        "last_run",
        *_TRACKED_COLUMNS,
        *opportunity_columns,
    )


def _build_state_intervals(
    models: Models, first_day: date, last_day: date
) -> DataFrame:
    """Return each area's state per interval, from one event date to the day before the next."""
    run_date_expr = (
        f"date(loaded_at - INTERVAL {RUN_HOUR_UTC} HOURS - INTERVAL 1 MICROSECOND) + 1"
    )
    day_expr = f"greatest({run_date_expr}, DATE '{first_day}') AS day"
    first_day_expr = f"DATE '{first_day}' AS day"
    in_range = col("day") <= last_day

    revisions = normalize_revisions(
        models.sources.read("demographic_updates"), day_expr
    ).filter(in_range)
    census = models.demographics.selectExpr(
        AREA_ID, *DEMOGRAPHIC_COLUMNS, first_day_expr
    )
    demographic_states = _get_daily_states(
        [revisions, census], AREA_ID, REVISION_ORDER, DEMOGRAPHIC_COLUMNS
    )
    changes = (
        parse_feed(ensure_min_partitions(models.sources.read("place_feed"), "line_id"))
        .filter("status = 'ok'")
        .withColumns({axis: when(is_gym_after_change(), col(axis)) for axis in POINT})
        .selectExpr(PLACE_ID, *CHANGE_ORDER, *POINT, day_expr)
        .filter(in_range)
    )
    gym_states = _get_daily_states(
        [changes, models.gyms.selectExpr(PLACE_ID, *POINT, first_day_expr)],
        PLACE_ID,
        CHANGE_ORDER,
        POINT,
    )
    areas, gym_deltas = materialize_while(
        models.centroids.select(AREA_ID, *POINT),
        lambda: _compute_gym_deltas(gym_states),
    )

    delta_index = PointIndex.of_spots(
        gym_deltas, MILE_M, by=["day"], weights={"step": "step"}
    )
    delta_totals = {
        WALKABLE_GYMS_COLUMN: RadiusTotal(HALF_MILE_M, "step"),
        REACHABLE_GYMS_COLUMN: RadiusTotal(MILE_M, "step"),
    }
    has_delta = " OR ".join(f"{name} != 0" for name in delta_totals)
    presence_change_day = explode(
        lit(_get_gym_presence_change_dates(gym_deltas)).cast("array<date>")
    )
    events = [
        demographic_states,
        totals_by_group(areas, delta_index, delta_totals)
        .filter(has_delta)
        .drop(*POINT),
        areas.select(AREA_ID, presence_change_day.alias("day"), lit(1).alias("flips")),
    ]
    area_window = f"OVER (PARTITION BY {AREA_ID} ORDER BY day)"
    sum_columns = (WALKABLE_GYMS_COLUMN, REACHABLE_GYMS_COLUMN, "flips")
    # There are few events per area and day, so the aggregation and the windows share one shuffle.
    return (
        union_all(events, allow_missing=True)
        .repartition(AREA_ID)
        .groupBy(AREA_ID, "day")
        .agg(
            F.max("state").alias("state"),
            *(F.sum(name).alias(name) for name in sum_columns),
        )
        .selectExpr(
            AREA_ID,
            "day AS first_run",
            f"coalesce(lead(day) {area_window} - 1, DATE '{last_day}') AS last_run",
            f"max(state) {area_window} AS state",
            *(
                f"coalesce(sum({name}) {area_window}, 0) AS {name}"
                for name in sum_columns
            ),
        )
        .filter("flips % 2 = 1 AND state.total_population > 0")
        .select("*", "state.*")
        .withColumns(scoring.demand_columns())
        .select(AREA_ID, "first_run", "last_run", *_TRACKED_COLUMNS)
    )


def _get_daily_states(
    versions: list[DataFrame],
    key: str,
    order: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """For each key and day with new records, return the latest version as of that day as ``state``."""
    latest_per_day = get_latest_per_key(
        union_all(versions, allow_missing=True), [key, "day"], order
    )
    state_expr = f"max(struct({', '.join([*order, *value_columns])})) OVER (PARTITION BY {key} ORDER BY day)"
    return latest_per_day.selectExpr(key, "day", f"{state_expr} AS state")


def _compute_gym_deltas(gym_states: DataFrame) -> DataFrame:
    """Return daily deltas by location: ``step`` is 1 for an added gym and -1 for a removed one."""
    return materialize(
        gym_states.selectExpr(
            "*", f"lag(state) OVER (PARTITION BY {PLACE_ID} ORDER BY day) AS before"
        )
        .filter(
            " OR ".join(
                f"state.{axis} IS DISTINCT FROM before.{axis}" for axis in POINT
            )
        )
        .selectExpr(
            "day",
            "inline(array(struct(state AS at, 1 AS step), struct(before AS at, -1 AS step)))",
        )
        .select("day", *(f"at.{axis}" for axis in POINT), "step")
        .filter("longitude IS NOT NULL")
    )


def _get_gym_presence_change_dates(gym_deltas: DataFrame) -> list[date]:
    """Return the dates when the gym count changes to or from zero. A mart without gyms is empty."""
    change_dates, gym_count = [], 0
    for day, delta in sorted(gym_deltas.groupBy("day").sum("step").collect()):
        if bool(gym_count) != bool(gym_count := gym_count + delta):
            change_dates.append(day)
    return change_dates


def _merge_adjacent_intervals(intervals: DataFrame) -> DataFrame:
    """Merge an area's adjacent intervals when their tracked values are equal."""
    area_window = f"OVER (PARTITION BY {AREA_ID} ORDER BY first_run)"
    tracked_values = f"struct({', '.join(_TRACKED_COLUMNS)})"
    extends_previous = f"lag({tracked_values}) {area_window} = {tracked_values} AND lag(last_run) {area_window} + 1 = first_run"
    return (
        intervals.withColumn("begins", expr(f"({extends_previous}) IS NOT TRUE"))
        .withColumn("number", expr(f"count_if(begins) {area_window}"))
        .groupBy(AREA_ID, "number", *_TRACKED_COLUMNS)
        .agg(F.min("first_run").alias("first_run"), F.max("last_run").alias("last_run"))
        .drop("number")
    )
