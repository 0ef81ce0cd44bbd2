"""Build the six model tables with write-audit-publish, running checks during each write."""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from walkshed.config import RULES, Rules
from walkshed.operators.checks import ChecksFailed
from walkshed.operators.concurrency import run_concurrently
from walkshed.operators.observed import COPIES, ObservedChecks, deduplicate_with_count
from walkshed.plans.models.expectations import MODELS, build_model_checks
from walkshed.plans.models.mart import build_mart, index_gyms
from walkshed.plans.models.staging import (
    CODE_COLUMNS,
    Models,
    score_demand,
    select_gyms,
    stage_boundaries,
)
from walkshed.sources.reader import Location
from walkshed.sources.scratch import resolve_output_folder
from walkshed.sources.table import Manifest, Table


def audited_model_build(
    spark: SparkSession,
    source_dir: Location,
    output_dir: str | None = None,
    rules: Rules = RULES,
    strict: bool = False,
) -> DataFrame:
    """Write the six models under ``models`` and evaluate their checks in the same pass.

    Each source is read once. Tables are deduplicated, with each record's source row count in
    ``copies``. The report matches that of ``model_test_suite`` and overwrites ``models/report``.
    No table is published until all are written. With ``strict``, a failed check leaves the
    previously published tables in place and raises ``ChecksFailed``.
    """
    build = _StagedBuild(
        spark, f"{resolve_output_folder(spark, output_dir)}/models", rules
    )
    models = Models(spark, source_dir, rules=rules, keep_repeats=True)

    def deduplicate(model: str, df: DataFrame) -> DataFrame:
        return deduplicate_with_count(df, MODELS[model].record_id)

    boundaries, demographics, places = build.layer(
        boundaries=stage_boundaries(
            deduplicate("boundaries", models.raw_boundaries), rules
        ),
        demographics=deduplicate("demographics", models.demographics),
        places=deduplicate("places", models.places),
    )
    demographics = demographics.withColumnRenamed(COPIES, "figure_copies")
    demand, gyms = build.layer(
        demand=score_demand(boundaries.drop(*CODE_COLUMNS), demographics, rules)
        .withColumn(COPIES, col(COPIES) * col("figure_copies"))
        .drop("figure_copies"),
        gyms=select_gyms(places, rules),
    )
    build.layer(mart=build_mart(demand, index_gyms(gyms, rules), rules))
    return build.finish(strict)


class _StagedBuild:
    """Tracks staged, unpublished models and their check results."""

    def __init__(self, spark: SparkSession, folder: str, rules: Rules) -> None:
        self._table = partial(Table, spark, folder)
        self._spark = spark
        self._checks = build_model_checks(rules)
        self._staged: list[tuple[Table, Manifest]] = []
        self._outcomes: list[dict] = []

    def layer(self, **models: DataFrame) -> list[DataFrame]:
        """Write the given models concurrently and return DataFrames over the staged data."""
        return run_concurrently(
            self._spark, *(partial(self._write, *item) for item in models.items())
        )

    def finish(self, strict: bool) -> DataFrame:
        """Write the report, then publish the models unless a check failed in ``strict`` mode."""
        results = self._spark.createDataFrame(pa.Table.from_pylist(self._outcomes))
        report = self._table("report").replace(
            results.selectExpr("*", "failures = 0 AS passed")
        )
        failed_models = sorted(
            {result["model"] for result in self._outcomes if result["failures"]}
        )
        if strict and failed_models:
            for table, manifest in self._staged:
                table.discard(manifest.folders)
            raise ChecksFailed(
                f"failed: {failed_models}; nothing was published; see {report.path}"
            )
        for table, manifest in self._staged:
            table.publish(manifest)
        return report.read()

    def _write(self, model: str, df: DataFrame) -> DataFrame:
        table = self._table(model)
        observed = ObservedChecks(df, MODELS[model].record_id, self._checks[model])
        manifest = Manifest(df.schema.jsonValue(), [table.stage(observed.rows)])
        staged_df = table.scan(manifest.folders, df.schema)
        self._staged.append((table, manifest))
        self._outcomes.extend(
            {
                "model": model,
                "column_name": check.column,
                "check_name": check.name,
                "failures": n,
            }
            for check, n in observed.failures(staged_df).items()
        )
        return staged_df
