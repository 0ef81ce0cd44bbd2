"""Retention policy for archived demographic revisions."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit

from walkshed.functions.times import as_utc, timestamp_literal
from walkshed.sources.reader import Sources
from walkshed.sources.scratch import materialize, resolve_output_folder
from walkshed.sources.table import Manifest, Table

RETENTION_DAYS = 365
PURGE_TIMESTAMP = datetime(2025, 4, 15, 5)
_LOAD_MONTH = "trunc(date(loaded_at), 'month') AS load_month"


def retention_purge(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: datetime = PURGE_TIMESTAMP,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Purge expired revisions from ``revision_archive`` and return row counts by load month.

    The archive is seeded from the source and partitioned by month. A purge drops expired partitions
    and rewrites only the one containing the cutoff. ``purge_log`` records the cutoff and counts.

    Versions from before a purge cannot be read or restored. Expired files written by this run are
    deleted. Those from earlier runs are listed in the ``expired_folders`` note for the storage
    owner to delete, and their purged rows are logged as ``rows_awaiting_deletion``.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    archive = Table(spark, output_dir, "revision_archive")
    if not (archive_existed := archive.exists()):
        updates = Sources(spark, source_dir).read("demographic_updates")
        archive.publish(
            Manifest(updates.schema.jsonValue(), _stage_by_month(archive, updates))
        )

    cutoff = as_utc(as_of) - timedelta(days=retention_days)
    is_expired = col("loaded_at") < timestamp_literal(cutoff)
    archive_df = archive.read()
    manifest = archive.manifest()
    counts = materialize(
        archive_df.groupBy(expr(_LOAD_MONTH)).agg(
            count_if(is_expired).alias("rows_purged"),
            count_if(~is_expired).alias("rows_kept"),
        )
    )
    # Upsert the log first, keyed by version, so an interrupted purge is recorded exactly once.
    log_df = counts.withColumns(
        {"cutoff": timestamp_literal(cutoff), "version": lit(archive.version)}
    )
    log_df = log_df.withColumn(
        "rows_awaiting_deletion", col("rows_purged") * int(archive_existed)
    )
    Table(spark, output_dir, "purge_log").upsert(log_df, ["version"])

    affected_folders = [
        f for f in manifest.folders if _partition_start_date(f) <= cutoff.date()
    ]
    retained_df = archive.scan(affected_folders, archive_df.schema).filter(~is_expired)
    folders = [f for f in manifest.folders if f not in affected_folders]
    folders += _stage_by_month(archive, retained_df)
    expired_folders = [
        *filter(archive.has_folder, manifest.notes.get("expired_folders", [])),
        *affected_folders,
    ]
    notes = {"expired_folders": expired_folders}
    archive.publish(
        replace(manifest, folders=folders, notes=notes, floor=archive.version + 1)
    )
    archive.discard(affected_folders)
    return counts


def _partition_start_date(folder: str) -> date:
    """Return the folder's earliest possible load date (``date.min`` if not a month partition)."""
    _, separator, month = folder.partition("load_month=")
    return date.fromisoformat(month) if separator else date.min


def _stage_by_month(archive: Table, df: DataFrame) -> list[str]:
    # Rebalance to avoid small files and to split skewed months.
    rebalanced_df = df.selectExpr("*", _LOAD_MONTH).hint("rebalance", "load_month")
    return archive.partitions(archive.stage(rebalanced_df, partition_by=["load_month"]))
