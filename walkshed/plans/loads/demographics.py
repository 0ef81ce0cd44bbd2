"""Load census revisions. Each revision replaces its area's entire row and may arrive late."""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from walkshed.config import AREA_ID, RULES, Rules
from walkshed.functions import scoring
from walkshed.functions.times import timestamp_literal, seconds_between
from walkshed.operators.frames import get_latest_per_key, result, union_all
from walkshed.operators.merge import load_increment
from walkshed.operators.ordered import with_next
from walkshed.plans.models.staging import DEMOGRAPHIC_COLUMNS, Models
from walkshed.sources.reader import Sources
from walkshed.sources.scratch import resolve_output_folder
from walkshed.sources.table import Table

log = logging.getLogger(__name__)

REVISION_ORDER = ("updated_at", "update_id")
CURRENT_DEMOGRAPHICS = "current_demographics"
# Date on which the source dropped the income margin of error and added the household count.
SCHEMA_CHANGE_DATE = date(2024, 10, 1)
DEMOGRAPHICS_HISTORY = "demographics_history"
YEAR_END = datetime(2025, 1, 1)


def filter_valid_updates(updates: DataFrame) -> DataFrame:
    """Return the updates with a non-null area id and ``updated_at``."""
    return updates.filter(f"{AREA_ID} IS NOT NULL AND updated_at IS NOT NULL")


def normalize_revisions(
    updates: DataFrame, *extra_exprs: str, rules: Rules = RULES
) -> DataFrame:
    """Map valid updates to the models' demographic columns, appending any ``extra_exprs``."""
    revisions = filter_valid_updates(updates).withColumns(
        scoring.demographic_columns(rules)
    )
    return revisions.selectExpr(
        AREA_ID, "update_id", "updated_at", *DEMOGRAPHIC_COLUMNS, *extra_exprs
    )


def get_latest_revisions(updates: DataFrame) -> DataFrame:
    """Return the latest revision for each area, regardless of arrival time."""
    return get_latest_per_key(normalize_revisions(updates), [AREA_ID], REVISION_ORDER)


def apply_revisions(demographics: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert ``revisions`` into ``demographics`` by area, replacing matched rows in full."""
    columns = [AREA_ID, *DEMOGRAPHIC_COLUMNS]
    combined = revisions.selectExpr(*columns, "true AS is_revised").union(
        demographics.selectExpr(*columns, "false")
    )
    current = get_latest_per_key(combined, [AREA_ID], ["is_revised"]).drop("is_revised")
    return current.withColumn("pct_prime_gym_age", scoring.prime_age_percent())


def demographics_full_refresh(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild ``current_demographics`` from all revisions, including those that came late."""
    table = Table(spark, resolve_output_folder(spark, output_dir), CURRENT_DEMOGRAPHICS)
    updates = Sources(spark, source_dir).read("demographic_updates")
    return table.replace(get_latest_revisions(updates)).read()


def demographics_incremental_upsert(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load revisions into ``current_demographics``, one run for each quarter of arrival.

    A run takes only rows revised after the table's newest row, so it skips those that came late;
    ``skipped_updates_audit`` finds them and ``demographics_full_refresh`` picks them up.
    """
    table = Table(spark, resolve_output_folder(spark, output_dir), CURRENT_DEMOGRAPHICS)
    updates = Sources(spark, source_dir).read("demographic_updates")
    quarters = updates.selectExpr(
        "collect_set(trunc(date(loaded_at), 'quarter'))"
    ).first()[0]
    for next_quarter in sorted(quarters)[1:]:
        in_batch = col("loaded_at") < timestamp_literal(next_quarter)
        load_increment(
            table,
            normalize_revisions(updates.filter(in_batch)),
            [AREA_ID],
            REVISION_ORDER,
        )
        updates = updates.filter(~in_batch)
    load_increment(table, normalize_revisions(updates), [AREA_ID], REVISION_ORDER)
    return table.read()


def demographics_schema_sync(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load ``synced_demographics`` incrementally with schema evolution.

    New source columns are added, with nulls for existing rows, and removed ones are dropped. Each
    schema change is logged and recorded in the notes of the table version that applies it.
    """
    table = Table(
        spark, resolve_output_folder(spark, output_dir), "synced_demographics"
    )
    updates = Sources(spark, source_dir).read("demographic_updates")
    is_old_schema = col("loaded_at") < timestamp_literal(SCHEMA_CHANGE_DATE)
    if not table.exists():
        old_schema_df = normalize_revisions(
            updates.filter(is_old_schema), "b19013m1 AS income_margin"
        )
        load_increment(table, old_schema_df, [AREA_ID], REVISION_ORDER)
    new_schema_df = normalize_revisions(
        updates.filter(~is_old_schema), "b19001e1 AS households"
    )
    added, removed = load_increment(table, new_schema_df, [AREA_ID], REVISION_ORDER)
    if added or removed:
        log.info("%s gained columns %s and lost columns %s", table.path, added, removed)
    return table.read()


def skipped_updates_audit(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the areas that ``current_demographics`` lacks or holds in an outdated revision.

    If there is no such table yet, it is loaded incrementally first.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    table = Table(spark, output_dir, CURRENT_DEMOGRAPHICS)
    if not table.exists():
        demographics_incremental_upsert(spark, source_dir, output_dir)
    latest_revisions = get_latest_revisions(
        Sources(spark, source_dir).read("demographic_updates")
    )
    return (
        latest_revisions.alias("newest")
        .join(table.read().alias("stored"), AREA_ID, "left")
        .filter("stored.update_id IS DISTINCT FROM newest.update_id")
        .selectExpr(
            AREA_ID,
            "IF(stored.update_id IS NULL, 'missing', 'stale') AS problem",
            "stored.update_id AS stored_update_id",
            "newest.update_id AS newest_update_id",
            f"bigint(floor({seconds_between('stored.updated_at', 'newest.updated_at')}))"
            " AS seconds_behind",
            "newest.total_population - stored.total_population AS population_difference",
        )
    )


def demographics_history(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``demographics_history`` (SCD Type 2), each row valid until its area's next revision."""
    updates = Sources(spark, source_dir).read("demographic_updates")
    versions = get_latest_per_key(
        normalize_revisions(updates), [AREA_ID, "updated_at"], ["update_id"]
    )
    history = with_next(
        versions, [AREA_ID], ["updated_at"], "updated_at", "valid_to"
    ).selectExpr(
        AREA_ID,
        "updated_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
        "update_id",
        *DEMOGRAPHIC_COLUMNS,
    )
    table = Table(spark, resolve_output_folder(spark, output_dir), DEMOGRAPHICS_HISTORY)
    return table.replace(history).read()


def demand_as_of(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: datetime = YEAR_END,
) -> DataFrame:
    """Return point-in-time demographics and demand scores for each populated area.

    Reads ``demographics_history``, building it first if it does not exist. An area with no revision
    by ``as_of`` keeps its census values and has a null ``update_id``. As in ``demand_metrics``,
    ids missing from ``area_boundaries`` are excluded.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    history_table = Table(spark, output_dir, DEMOGRAPHICS_HISTORY)
    if not history_table.exists():
        demographics_history(spark, source_dir, output_dir)
    history = history_table.read().withColumn("as_of", timestamp_literal(as_of))
    revised = history.filter("valid_from <= as_of AND (is_current OR as_of < valid_to)")
    models = Models(spark, source_dir)
    unrevised = models.demographics.join(revised, AREA_ID, "left_anti")
    demand_exprs = scoring.demand_columns()
    areas = union_all([revised, unrevised], allow_missing=True).filter(
        "total_population > 0"
    )
    areas = areas.join(models.sources.read("area_boundaries"), AREA_ID, "left_semi")
    return result(
        areas.withColumns(demand_exprs),
        AREA_ID,
        "update_id",
        *DEMOGRAPHIC_COLUMNS,
        *demand_exprs,
    )
