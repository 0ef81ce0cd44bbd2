"""Publish the six nationwide models under stable names for downstream consumers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from walkshed.config import RULES, Rules
from walkshed.functions.places import PLACE_FIELDS
from walkshed.operators.concurrency import run_concurrently
from walkshed.operators.frames import result, union_all
from walkshed.plans.models.expectations import LAYERS
from walkshed.plans.models.mart import MART_COLUMNS, get_mart
from walkshed.plans.models.staging import (
    BOUNDARY_COLUMNS,
    DEMAND_COLUMNS,
    GYM_COLUMNS,
    Models,
)
from walkshed.sources.published import CatalogEntry, PublishedFolder
from walkshed.sources.reader import Location
from walkshed.sources.scratch import resolve_output_folder

LAYER_BY_MODEL = {
    model: layer
    for layer, models in zip(("staging", "intermediate", "marts"), LAYERS)
    for model in models
}


def model_catalog_publish(
    spark: SparkSession,
    source_dir: Location,
    output_dir: str | None = None,
    database: str | None = None,
    rules: Rules = RULES,
) -> DataFrame:
    """Publish each model as plain Parquet to ``<output>/<layer>/<model>`` and list its columns.

    All six models are staged before any is published, so a failed build changes nothing and an
    interrupted publish leaves each model at either its old or its new version. If ``database`` is
    set, they are registered in the session catalog as ``<database>.<layer>_<model>``: the mart as
    a table and the others as views.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    models = Models(spark, source_dir, rules=rules)
    folders = {
        model: _published(spark, output_dir, model, database)
        for model in LAYER_BY_MODEL
    }
    builders = {
        "boundaries": lambda: models.boundaries.selectExpr(*BOUNDARY_COLUMNS),
        "demographics": lambda: models.demographics,
        "places": lambda: models.places.select(*PLACE_FIELDS),
        "gyms": lambda: models.gyms.select(*GYM_COLUMNS),
        "demand": lambda: result(models.demand, *DEMAND_COLUMNS, "geometry_json"),
        "mart": lambda: result(
            models.with_boundary_text(get_mart(models)), *MART_COLUMNS, "geometry_json"
        ),
    }

    def stage_model(model: str) -> str:
        df = builders[model]()
        return folders[model].stage(df.schema, df.write.parquet)

    versions = run_concurrently(
        spark, *(partial(stage_model, model) for model in folders)
    )
    published = {}
    for (model, folder), version in zip(folders.items(), versions):
        folder.switch_to(version)
        name = folder.catalog_name
        published[model] = (
            spark.table(str(name)) if name else spark.read.parquet(folder.path)
        )
    return union_all(_describe_model(model, df) for model, df in published.items())


def _published(
    spark: SparkSession, output_dir: str, model: str, database: str | None
) -> PublishedFolder:
    layer = LAYER_BY_MODEL[model]
    table_format = "parquet" if model == "mart" else None
    catalog_entry = (
        CatalogEntry(database, f"{layer}_{model}", table_format) if database else None
    )
    return PublishedFolder(spark, f"{output_dir}/{layer}", model, catalog_entry)


def _describe_model(model: str, df: DataFrame) -> DataFrame:
    column_stats = (
        f"""struct('{name}' AS column_name, '{dtype}' AS data_type,
                   count(*) AS row_count, count_if({name} IS NULL) AS null_count)"""
        for name, dtype in df.dtypes
    )
    return df.agg(expr(f"array({', '.join(column_stats)}) AS columns")).selectExpr(
        f"'{LAYER_BY_MODEL[model]}' AS layer", f"'{model}' AS model", "inline(columns)"
    )
