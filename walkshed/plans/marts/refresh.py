"""Incrementally refresh the stored national mart from the place and demographic change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from walkshed.config import AREA_ID, PLACE_ID, Rules
from walkshed.functions.scoring import REACHABLE_GYMS_COLUMN
from walkshed.functions.sphere import HAS_POINT, POINT
from walkshed.operators.concurrency import run_concurrently
from walkshed.operators.frames import (
    get_latest_per_key,
    result,
    ensure_min_partitions,
    union_all,
)
from walkshed.operators.merge import filter_newer_changes, get_rows_after_position
from walkshed.operators.nearest import with_nearest
from walkshed.operators.point_index import PointIndex
from walkshed.operators.radius import prefilter_origins
from walkshed.plans.loads.demographics import (
    REVISION_ORDER,
    normalize_revisions,
    apply_revisions,
)
from walkshed.plans.loads.places import (
    CHANGE_ORDER,
    is_gym_after_change,
    parse_valid_changes,
)
from walkshed.plans.marts.national import (
    GYM_VALUE_COLUMNS,
    MART_GYMS,
    NATIONAL_MART,
    GEOMETRY_COLUMNS,
    build_gym_snapshot,
    national_mart,
)
from walkshed.plans.models.mart import (
    MART_COLUMNS,
    DISTANCE_METERS,
    build_mart,
    index_gyms,
)
from walkshed.plans.models.staging import (
    CODE_COLUMNS,
    DEMOGRAPHIC_COLUMNS,
    Models,
    score_demand,
    stage_boundaries,
    with_gym_labels,
)
from walkshed.sources.scratch import materialize, resolve_output_folder
from walkshed.sources.table import Table

_FEED_ID_COLUMNS = {"demographic_updates": "update_id", "place_feed": "line_id"}
_LOCATION_COLUMNS = (AREA_ID, "state", "county", *POINT)


def mart_incremental_refresh(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh ``national_mart`` from both feeds, using the rules it was built with.

    Builds the mart first if it does not exist. Only unprocessed feed rows are parsed, only the
    areas they can affect are rescored, and only changed rows are written.

    ``mart_revisions`` and ``mart_gyms`` hold the latest change per area and place. Each mart version
    records which versions of those tables it reflects, so an interrupted refresh is safe to rerun.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    mart_table, revisions_table, gyms_table = (
        Table(spark, output_dir, name)
        for name in (NATIONAL_MART, "mart_revisions", MART_GYMS)
    )
    if not mart_table.exists():
        national_mart(spark, source_dir, output_dir, keep_gyms=True)
    metadata = mart_table.manifest().notes
    models = Models(
        spark, source_dir, rules=Rules.from_json(metadata.get("rules", "{}"))
    )
    unprocessed, positions = {}, {}
    for feed, id_column in _FEED_ID_COLUMNS.items():
        unprocessed[feed], positions[feed] = get_rows_after_position(
            models.sources.read(feed), id_column, metadata.get(feed)
        )

    if any(position != metadata.get(feed) for feed, position in positions.items()):
        revisions, (gym_changes, had_gyms) = run_concurrently(
            spark,
            lambda: _upsert_revisions(
                revisions_table, metadata, models, unprocessed["demographic_updates"]
            ),
            lambda: _upsert_place_changes(
                gyms_table, metadata, models, unprocessed["place_feed"]
            ),
        )
        metadata.update(
            positions,
            revisions_version=revisions_table.version,
            gyms_version=gyms_table.version,
        )
        gym_index = index_gyms(gyms_table.read(), models.rules)
        if had_gyms and gym_index.cube_count:
            _patch(mart_table, models, gym_index, revisions, gym_changes, metadata)
        else:
            # A mart without gyms is empty, so adding the first or removing the last needs a full rebuild.
            demographics = apply_revisions(models.demographics, revisions_table.read())
            boundaries = _stage_boundaries_for_areas(models, demographics)
            mart_table.replace(
                _build_mart_rows(models, boundaries, demographics, gym_index),
                **metadata,
            )
    return result(mart_table.read(), *MART_COLUMNS)


def _roll_back_to_version(table: Table, version: int) -> DataFrame:
    """Restore and read the given table version, undoing any writes from an interrupted refresh."""
    if version != table.version:
        table.restore(version)
    return table.read()


def _upsert_revisions(
    revisions_table: Table, metadata: dict, models: Models, updates: DataFrame
) -> DataFrame:
    """Upsert and return the revisions that are newer than their area's stored revision."""
    incoming = normalize_revisions(updates, rules=models.rules)
    if "revisions_version" not in metadata:
        return revisions_table.replace(
            get_latest_per_key(incoming, [AREA_ID], REVISION_ORDER)
        ).read()
    existing = _roll_back_to_version(revisions_table, metadata["revisions_version"])
    return revisions_table.upserted(
        filter_newer_changes(existing, incoming, [AREA_ID], REVISION_ORDER), [AREA_ID]
    )


def _upsert_place_changes(
    gyms_table: Table, metadata: dict, models: Models, feed_lines: DataFrame
) -> tuple[DataFrame, bool]:
    """Upsert the latest changes; return added and removed gym rows, and whether any gym existed before.

    Non-gym places keep a tombstone row with null coordinates, so an older change cannot make them gyms.
    """
    version = (
        metadata.get("gyms_version")
        or gyms_table.replace(build_gym_snapshot(models)).version
    )
    existing = _roll_back_to_version(gyms_table, version)
    value_columns = (
        when(is_gym_after_change(models.rules), col(name)).alias(name)
        for name in GYM_VALUE_COLUMNS
    )
    changes = with_gym_labels(
        parse_valid_changes(ensure_min_partitions(feed_lines, "line_id")), models.rules
    )
    changes = changes.select(PLACE_ID, *CHANGE_ORDER, *value_columns)
    applied_changes = gyms_table.upserted(
        filter_newer_changes(existing, changes, [PLACE_ID], CHANGE_ORDER), [PLACE_ID]
    )
    old_and_new = existing.join(applied_changes, PLACE_ID, "left_semi").unionByName(
        applied_changes
    )
    gym_changes = (
        old_and_new.groupBy(PLACE_ID, *GYM_VALUE_COLUMNS).count().filter("count = 1")
    )
    return gym_changes, not existing.filter(HAS_POINT).isEmpty()


def _patch(
    mart_table: Table,
    models: Models,
    gym_index: PointIndex,
    revisions: DataFrame,
    gym_changes: DataFrame,
    metadata: dict,
) -> None:
    """Rescore the affected areas from their stored centroids and upsert the rows that changed.

    Boundaries are static, so they are parsed only for newly added areas. They account for nearly
    all of a row's size, so they are joined last.
    """
    existing = mart_table.read()
    areas = existing.select(
        *_LOCATION_COLUMNS, *DEMOGRAPHIC_COLUMNS, REACHABLE_GYMS_COLUMN, DISTANCE_METERS
    )
    affected_dfs = [
        _find_affected_areas(gym_changes, areas, models.rules),
        areas.join(revisions, AREA_ID, "left_semi"),
    ]
    affected_areas = materialize(
        union_all(affected_dfs).drop(REACHABLE_GYMS_COLUMN, DISTANCE_METERS).distinct()
    )
    added_areas, removed_areas = _find_added_and_removed_areas(
        affected_areas, revisions
    )
    added_boundaries = materialize(_stage_boundaries_for_areas(models, added_areas))
    centroids = affected_areas.select(*_LOCATION_COLUMNS).union(
        added_boundaries.select(*_LOCATION_COLUMNS)
    )
    rescored = materialize(
        _build_mart_rows(
            models, centroids, apply_revisions(affected_areas, revisions), gym_index
        )
    )

    value_struct = struct(*(name for name in rescored.columns if name != AREA_ID))
    baseline = existing.unionByName(added_boundaries, allowMissingColumns=True)
    changed_rows = (
        rescored.join(
            baseline.select(AREA_ID, *GEOMETRY_COLUMNS, value_struct.alias("before")),
            AREA_ID,
        )
        .filter(~value_struct.eqNullSafe(col("before")))
        .drop("before")
    )
    mart_table.upsert(changed_rows, [AREA_ID], clear=removed_areas, **metadata)


def _find_affected_areas(
    gym_changes: DataFrame, areas: DataFrame, rules: Rules
) -> DataFrame:
    """Return areas that may have a gym change within reach, or no farther than their nearest gym."""
    change_index = PointIndex.of_spots(gym_changes, rules.reach_m, details=[PLACE_ID])
    if not change_index.cube_count:
        return areas.filter("false")
    remote_areas = with_nearest(
        materialize(areas.filter(f"{REACHABLE_GYMS_COLUMN} = 0")), change_index
    )
    affected_dfs = [
        prefilter_origins(areas.filter(f"{REACHABLE_GYMS_COLUMN} > 0"), change_index),
        remote_areas.filter(f"distance_meters <= {DISTANCE_METERS} + 1"),
    ]
    return union_all(df.select(*areas.columns) for df in affected_dfs)


def _find_added_and_removed_areas(
    existing_areas: DataFrame, revisions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the ids of newly populated areas and of mart areas that are no longer populated."""
    revised_areas = revisions.selectExpr(
        AREA_ID, "(total_population > 0) IS TRUE AS is_in"
    )
    membership = revised_areas.join(
        existing_areas.selectExpr(AREA_ID, "true AS was_in"), AREA_ID, "left"
    )
    membership_changes = materialize(membership.filter("is_in != (was_in IS TRUE)"))
    return membership_changes.filter("is_in"), membership_changes.filter("was_in")


def _stage_boundaries_for_areas(models: Models, areas: DataFrame) -> DataFrame:
    """Stage the boundaries of the given areas without parsing any others."""
    raw_boundaries = models.sources.read("area_boundaries").join(
        areas, AREA_ID, "left_semi"
    )
    return stage_boundaries(
        raw_boundaries.dropDuplicates([AREA_ID]), models.rules
    ).drop(*CODE_COLUMNS)


def _build_mart_rows(
    models: Models, areas: DataFrame, demographics: DataFrame, gym_index: PointIndex
) -> DataFrame:
    """Build mart rows from area locations and their matching demographics."""
    return build_mart(
        materialize(score_demand(areas, demographics, models.rules)),
        gym_index,
        models.rules,
    )
