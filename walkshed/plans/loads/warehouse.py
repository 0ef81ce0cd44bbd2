"""Load the five sources from a warehouse export that stores nested values and points as strings."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, create_map, explode, expr, lit, when
from pyspark.sql.types import StringType

from walkshed.config import PLACE_ID
from walkshed.functions import points
from walkshed.functions.places import PLACE_FIELDS
from walkshed.operators.concurrency import run_concurrently
from walkshed.operators.frames import ensure_min_partitions
from walkshed.plans.models.staging import flatten_places
from walkshed.sources.published import PublishedFolder
from walkshed.sources.reader import Location, Sources, cast_declared_columns
from walkshed.sources.schemas import AREA_TABLES
from walkshed.sources.scratch import resolve_output_folder
from walkshed.sources.table import Table

MODEL_SOURCES = (*AREA_TABLES, "places")
NESTED_COLUMNS = ("names", "categories", "addresses", "phones", "websites")


def load_warehouse_export(
    spark: SparkSession, source_dir: Location, output_dir: str | None = None
) -> DataFrame:
    """Write the five exported tables with typed, lowercase columns and return the loaded places.

    Other jobs can then use ``<output>/sources`` as their source. The encoding is detected for each
    point individually. ``unreadable_values`` lists every point or JSON string that parsed to null,
    other than the literal ``null``.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    export = {
        table: Sources(spark, source_dir).read_all_columns(table)
        for table in MODEL_SOURCES
    }
    places = ensure_min_partitions(export["places"], "id")
    encoding = (
        expr(points.detect_encoding("geometry"))
        if _is_string_column(places, "geometry")
        else lit(None)
    )
    export["places"] = places.withColumn("point_encoding", encoding.cast("string"))
    folders = {
        t: PublishedFolder(spark, f"{output_dir}/sources", f"{t}.parquet")
        for t in export
    }

    def stage_table(table: str) -> str:
        typed_df = export[table].withColumns(
            cast_declared_columns(export[table], table)
        )
        return folders[table].stage(typed_df.schema, typed_df.write.parquet)

    report = Table(spark, output_dir, "unreadable_values")
    staged_versions = run_concurrently(
        spark,
        *(partial(stage_table, table) for table in AREA_TABLES),
        partial(_stage_places, export["places"], folders["places"], report),
    )
    for folder, version in zip(folders.values(), staged_versions):
        folder.switch_to(version)
    loaded_places = flatten_places(
        spark.read.parquet(folders["places"].folder().path), "point_encoding"
    )
    return loaded_places.select(*PLACE_FIELDS, "point_encoding").dropDuplicates(
        [PLACE_ID]
    )


def _is_string_column(df: DataFrame, column: str) -> bool:
    return column in df.columns and isinstance(df.schema[column].dataType, StringType)


def _stage_places(places: DataFrame, folder: PublishedFolder, report: Table) -> str:
    """Stage the typed places, overwrite the parse failure report, and return the staged version.

    Failures are counted per column during the write. Only columns with failures are parsed again.
    """
    raw_columns = {
        c: f"_text_of_{c}"
        for c in (*NESTED_COLUMNS, "geometry")
        if _is_string_column(places, c)
    }
    typed_df = places.withColumns({raw: col(name) for name, raw in raw_columns.items()})
    typed_df = typed_df.withColumns(cast_declared_columns(places, "places"))
    observation = Observation()
    if raw_columns:
        failure_counts = (
            count(_unparsed_text(col(raw), col(c))).alias(c)
            for c, raw in raw_columns.items()
        )
        typed_df = typed_df.observe(observation, *failure_counts).drop(
            *raw_columns.values()
        )
    staged_version = folder.stage(typed_df.schema, typed_df.write.parquet)
    report.replace(
        _find_parse_failures(
            places, [name for name in raw_columns if observation.get.get(name) != 0]
        )
    )
    return staged_version


def _unparsed_text(raw: Column, parsed: Column) -> Column:
    """Return the raw string if it parsed to null and is not the literal ``null``, else null."""
    return when(parsed.isNull() & ~raw.rlike(r"\A\s*null\s*\z"), raw)


def _find_parse_failures(places: DataFrame, columns: list[str]) -> DataFrame:
    """Return ``place_id``, ``column_name`` and ``text`` for each parse failure in ``columns``."""
    parsed_columns = cast_declared_columns(places, "places")
    map_args = []
    for name in columns:
        map_args += [lit(name), _unparsed_text(col(name), parsed_columns[name])]
    exploded = explode(create_map(*map_args).cast("map<string, string>"))
    values = places.select(
        col("id").alias(PLACE_ID), exploded.alias("column_name", "text")
    )
    return values.filter("text IS NOT NULL").distinct() if columns else values.limit(0)
