"""Store the four area tables bucketed and pre-parsed for reuse by later builds.

Boundaries and census data change once a year, while marts are built daily. All four tables use the
same bucketing on area id, and the boundaries are stored already parsed. Jobs that read from the
store skip text parsing and can join the tables to each other without a shuffle.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from walkshed.config import AREA_ID, RULES, Rules
from walkshed.operators.concurrency import run_concurrently
from walkshed.operators.frames import task_count
from walkshed.plans.marts.national import national_mart
from walkshed.plans.models.staging import with_parsed_boundary
from walkshed.sources.buckets import MAX_BUCKETS, write_bucketed
from walkshed.sources.published import PublishedFolder
from walkshed.sources.reader import Location, Sources
from walkshed.sources.schemas import AREA_TABLES
from walkshed.sources.scratch import resolve_output_folder

AREA_STORE = "area_store"


def store_areas(
    sources: Sources, store_dir: str, buckets: int | None = None
) -> Location:
    """Overwrite the store in ``store_dir`` and return source locations that use it for the area tables.

    Boundaries are deduplicated, and the census tables keep all their columns. Defaults to one
    bucket per core or one per 64 MB of the largest table, whichever gives more buckets.
    """
    tables = {table: sources.read_with_extras(table) for table in AREA_TABLES}
    buckets = buckets or min(max(map(task_count, tables.values())), MAX_BUCKETS)
    folders = {
        t: PublishedFolder(sources.spark, store_dir, f"{t}.parquet")
        for t in AREA_TABLES
    }

    def stage_table(table: str) -> str:
        df = tables[table].repartition(buckets, AREA_ID)
        if table == "area_boundaries":
            df = with_parsed_boundary(df.dropDuplicates([AREA_ID]))
        write = partial(write_bucketed, df, key=AREA_ID, buckets=buckets)
        return folders[table].stage(df.schema, write)

    staged_versions = run_concurrently(
        sources.spark, *(partial(stage_table, table) for table in folders)
    )
    for published, version in zip(folders.values(), staged_versions):
        published.switch_to(version)
    return {**sources.locations, **{table: folders[table].path for table in folders}}


def bucketed_mart_build(
    spark: SparkSession,
    source_dir: Location,
    output_dir: str | None = None,
    rules: Rules = RULES,
    buckets: int | None = None,
) -> DataFrame:
    """Write the bucketed, parsed area tables to ``area_store`` and build the mart from them.

    Returns the same rows as ``national_mart``. Any later job can use that directory as the source
    for these four tables.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    source_locations = store_areas(
        Sources(spark, source_dir), f"{output_dir}/{AREA_STORE}", buckets
    )
    return national_mart(spark, source_locations, output_dir, rules)
