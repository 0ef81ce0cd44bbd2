"""Build, store and validate a single city's mart from the raw sources."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from walkshed.config import AREA_ID, CITY, PLACE_ID, RULES, Region, Rules
from walkshed.operators.checks import ChecksFailed
from walkshed.operators.concurrency import materialize_while, run_concurrently
from walkshed.operators.frames import result, union_all
from walkshed.plans.models.expectations import LAYERS, MODELS, build_model_checks
from walkshed.plans.models.mart import (
    MART_COLUMNS,
    build_mart,
    index_gyms,
    get_mart_with_boundaries,
)
from walkshed.plans.models.staging import (
    CODE_COLUMNS,
    Models,
    score_demand,
    select_gyms,
)
from walkshed.plans.models.views import publish
from walkshed.plans.quality.suite import check_models, get_failed_models
from walkshed.sources.scratch import materialize, resolve_output_folder
from walkshed.sources.table import Table

CITY_MART = "city_mart"


def store_city_mart(
    models: Models, output_dir: str, mart: DataFrame | None = None
) -> Table:
    """Overwrite the stored mart and record its region. Defaults to the mart built from ``models``."""
    mart = get_mart_with_boundaries(models) if mart is None else mart
    return Table(models.spark, output_dir, CITY_MART).replace(
        mart, region=str(models.region)
    )


def _build_models_with_duplicates(models: Models) -> dict[str, DataFrame]:
    """Build the five upstream models without deduplication, reading each source once."""
    models, staging_names = replace(models, keep_repeats=True), LAYERS[0]
    materialize_tasks = (
        partial(materialize, getattr(models, name)) for name in staging_names
    )
    staged = dict(
        zip(staging_names, run_concurrently(models.spark, *materialize_tasks))
    )
    boundaries = staged["boundaries"].drop(*CODE_COLUMNS)
    return staged | {
        "gyms": select_gyms(staged["places"], models.rules),
        "demand": score_demand(boundaries, staged["demographics"], models.rules),
    }


def city_mart_build(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    region: Region = CITY,
    rules: Rules = RULES,
    strict: bool = False,
) -> DataFrame:
    """Build one city's six models, store its mart and run data quality checks on every model.

    The five upstream models are published as views. The mart overwrites ``city_mart`` and the check
    results overwrite ``city_check_report``. Gyms outside the region's bounding box are excluded.
    Source rows are deduplicated for the views and the mart, but not for the checks.

    By default, failed checks are only reported. With ``strict``, models downstream of a failure are
    skipped, which leaves the previous mart in place, and ``ChecksFailed`` is raised.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    models = Models(spark, source_dir, region, rules)
    checks = build_model_checks(rules)
    upstream = _build_models_with_duplicates(models)

    def build_model(name: str) -> DataFrame:
        """Publish a model and return it with duplicates retained for the checks."""
        if name in upstream:
            publish(name, getattr(models, name))
            return upstream[name]
        areas, gym_index = materialize_while(
            upstream["demand"].dropDuplicates([AREA_ID]),
            lambda: index_gyms(upstream["gyms"].dropDuplicates([PLACE_ID]), rules),
        )
        mart = store_city_mart(
            models, output_dir, build_mart(areas, gym_index, rules)
        ).read()
        return publish(name, mart).join(upstream["boundaries"].select(AREA_ID), AREA_ID)

    def build_and_check(names: Iterable[str]) -> DataFrame:
        return check_models({name: build_model(name) for name in names}, checks)

    reports, failed, skipped = [], set(), set()
    if strict:
        for layer in LAYERS:
            skipped |= {
                name
                for name in layer
                if (failed | skipped) & set(MODELS[name].depends_on)
            }
            if runnable := [name for name in layer if name not in skipped]:
                reports.append(materialize(build_and_check(runnable)))
                failed |= get_failed_models(reports[-1])
    else:
        reports = materialize_while(
            build_and_check(upstream), lambda: build_and_check(LAYERS[-1])
        )

    report_table = Table(spark, output_dir, "city_check_report")
    report_table.replace(union_all(reports), skipped=sorted(skipped))
    if failed:
        raise ChecksFailed(
            f"failed: {sorted(failed)}; skipped: {sorted(skipped)}; see {report_table.path}"
        )
    return result(Table(spark, output_dir, CITY_MART).read(), *MART_COLUMNS)
