"""Run the models' data quality checks and list the records that fail them."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, octet_length

from walkshed.config import PLACE_ID
from walkshed.operators.checks import (
    Check,
    ChecksFailed,
    find_failing_records,
    run_checks,
)
from walkshed.operators.concurrency import run_concurrently
from walkshed.operators.frames import union_all
from walkshed.plans.models.expectations import MODELS, build_model_checks
from walkshed.plans.models.mart import build_mart, index_gyms
from walkshed.plans.models.staging import CODE_COLUMNS, Models, score_demand
from walkshed.sources.scratch import materialize, resolve_output_folder
from walkshed.sources.table import Table


def check_models(
    dfs: Mapping[str, DataFrame],
    checks: Mapping[str, Sequence[Check]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Run checks on the given models and return one row per model, check and group."""
    return union_all(
        run_checks(df, checks[model], by).select(lit(model).alias("model"), "*")
        for model, df in dfs.items()
    )


def get_failed_models(report: DataFrame) -> set[str]:
    """Return the names of the models with a failed check in the report."""
    return set(report.filter("NOT passed").agg(collect_set("model")).first()[0])


def prepare_boundaries_for_checks(models: Models) -> DataFrame:
    """Replace the staged boundaries' two geometry columns with small null-preserving placeholders.

    These columns make up nearly all of the table's size, and the checks only test them for nulls.
    """
    return models.boundaries.drop(*CODE_COLUMNS).withColumns(
        {
            "geography": col("geography.type"),
            "geometry_json": octet_length("geometry_json"),
        }
    )


def model_test_suite(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    select: Sequence[str] = ("*",),
    strict: bool = False,
) -> DataFrame:
    """Run the declared checks on the six nationwide models and write ``check_report``.

    Duplicate source rows are kept so that the checks can find them. ``select`` filters checks with
    glob patterns over ``model.column.check``, such as ``gyms.*`` or ``*.unique``. With ``strict``,
    a failure raises ``ChecksFailed``.
    """
    checks = _select_checks(select)
    table = Table(spark, resolve_output_folder(spark, output_dir), "check_report")
    report = table.replace(
        check_models(_build(spark, source_dir, checks), checks)
    ).read()
    if strict and (failed_models := get_failed_models(report)):
        raise ChecksFailed(f"failed: {sorted(failed_models)}; see {table.path}")
    return report.drop("row_count")


def failed_check_records(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    select: Sequence[str] = ("*",),
) -> DataFrame:
    """Write the records that fail a check to ``check_failures`` so they can be fixed upstream."""
    checks = _select_checks(select)
    failures = union_all(
        find_failing_records(df, checks[model], MODELS[model].record_id).select(
            lit(model).alias("model"), "*"
        )
        for model, df in _build(spark, source_dir, checks).items()
    )
    return (
        Table(spark, resolve_output_folder(spark, output_dir), "check_failures")
        .replace(failures)
        .read()
    )


def _select_checks(patterns: Sequence[str]) -> dict[str, list[Check]]:
    selected: dict[str, list[Check]] = {}
    for model, checks in build_model_checks().items():
        for check in checks:
            if any(
                fnmatchcase(f"{model}.{check.column}.{check.name}", p) for p in patterns
            ):
                selected.setdefault(model, []).append(check)
    if not selected:
        raise ValueError(f"no check matches {list(patterns)}")
    return selected


def _build(
    spark: SparkSession, source_dir: str, names: Collection[str]
) -> dict[str, DataFrame]:
    """Build only the named models, keeping duplicate source rows."""
    models = Models(spark, source_dir, keep_repeats=True)
    dfs = {name: getattr(models, name) for name in ("demographics", "places", "gyms")}
    if set(names) - set(dfs):
        gyms = models.gyms.dropDuplicates([PLACE_ID])
        # Materialize both sides so Spark can split a skewed join if one area has many duplicates.
        dfs["boundaries"], dfs["demographics"], gym_index = run_concurrently(
            spark,
            lambda: materialize(prepare_boundaries_for_checks(models)),
            lambda: materialize(models.demographics),
            lambda: index_gyms(gyms, nearest=False) if "mart" in names else None,
        )
        dfs["demand"] = score_demand(dfs["boundaries"], dfs["demographics"])
        if gym_index:
            dfs["mart"] = build_mart(materialize(dfs["demand"]), gym_index)
    return {name: dfs[name] for name in names}
