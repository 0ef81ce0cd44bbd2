"""Publish and roll back releases of the national mart with no downtime for readers."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from walkshed.config import AREA_ID
from walkshed.functions.scoring import REACHABLE_GYMS_COLUMN, WALKABLE_GYMS_COLUMN
from walkshed.operators.frames import result, union_all
from walkshed.plans.marts.national import NATIONAL_MART, national_mart
from walkshed.plans.marts.refresh import mart_incremental_refresh
from walkshed.sources.published import CatalogEntry, PublishedFolder
from walkshed.sources.releases import Release, Releases
from walkshed.sources.scratch import materialize, resolve_output_folder
from walkshed.sources.table import Table

RELEASED_MART = "released_mart"
FIRST_RELEASE = datetime(2025, 3, 31, 6)
_COMPARED_COLUMNS = (
    AREA_ID,
    "total_population",
    "demand_score",
    WALKABLE_GYMS_COLUMN,
    REACHABLE_GYMS_COLUMN,
    "nearest_gym_name",
    "accessibility_rating",
    "is_underserved",
    "opportunity_score",
    "opportunity_tier",
)


def get_mart_releases(
    spark: SparkSession, output_dir: str, database: str | None = None
) -> Releases:
    """The releases of ``<output>/released_mart``, which may also be a view in a ``database``."""
    view = CatalogEntry(database, RELEASED_MART) if database else None
    return Releases(PublishedFolder(spark, output_dir, RELEASED_MART, view))


def release_mart(
    releases: Releases, mart_table: Table, released_at: datetime
) -> Release:
    """Release a stored mart with all its columns, as plain Parquet."""
    return releases.publish(lambda: result(mart_table.read()), released_at)


def mart_release_restore(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    first_release: datetime = FIRST_RELEASE,
) -> DataFrame:
    """Run a rollback drill and return the rows clients see in ``released_mart`` after each release.

    Release 1 is the mart built from the sources. Release 2, a day later, is that mart refreshed from
    the feeds. Release 3, 30 minutes after that, is a point-in-time restore to one hour earlier from
    the retained releases. An interrupted drill resumes at the first unpublished release.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    releases = get_mart_releases(spark, output_dir, database)
    second_release = first_release + timedelta(days=1)
    third_release = second_release + timedelta(minutes=30)

    def run_mart_job(job, **options) -> DataFrame:
        job(spark, source_dir, output_dir, **options)
        return result(Table(spark, output_dir, NATIONAL_MART).read())

    steps = (
        partial(
            releases.publish,
            partial(run_mart_job, national_mart, keep_gyms=True),
            first_release,
        ),
        partial(
            releases.publish,
            partial(run_mart_job, mart_incremental_refresh),
            second_release,
        ),
        partial(releases.restore, third_release - timedelta(hours=1), third_release),
    )
    published, snapshots = releases.published, []
    for number, step in enumerate(steps, 1):
        release_no = lit(number).cast("long").alias("release_no")
        snapshot = _read_release(releases, step()).select(
            release_no, *_COMPARED_COLUMNS
        )
        # Published versions are immutable, so materialize only if the next release moves their files.
        files_move_on_release = published.folder().path == published.path
        snapshots.append(materialize(snapshot) if files_move_on_release else snapshot)
    return union_all(snapshots)


def _read_release(releases: Releases, release: Release) -> DataFrame:
    """Read the current release by name, as a client would, or a replaced one from its retained files.

    The name is resolved eagerly, so repointing it to another version does not affect the result.
    """
    published = releases.published
    if release.replaced_at:
        return releases.read(release)
    if published.catalog_name:
        return published.spark.table(str(published.catalog_name))
    return published.spark.read.parquet(published.folder(published.current()).path)
