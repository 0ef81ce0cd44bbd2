"""Build all markets behind a quality gate, where a failed check blocks only its own market."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, inline

from walkshed.config import AREA_ID, RULES, Rules
from walkshed.operators.concurrency import materialize_while, run_concurrently
from walkshed.operators.frames import union_all
from walkshed.plans.marts.markets import (
    MARKET_ID,
    MARKET_MARTS,
    select_markets,
    join_places_to_markets,
    join_areas_to_markets,
)
from walkshed.plans.models.expectations import MODELS, build_model_checks
from walkshed.plans.models.mart import build_mart, index_gyms
from walkshed.plans.models.staging import Models, score_demand, select_gyms
from walkshed.plans.quality.suite import prepare_boundaries_for_checks, check_models
from walkshed.sources.scratch import materialize, resolve_output_folder
from walkshed.sources.table import Table


def gated_market_build(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    market_ids: Sequence[int] | None = None,
    rules: Rules = RULES,
) -> DataFrame:
    """Build and check each market's models layer by layer, and publish only the marts that pass.

    Returns the status of every market and model: ``passed``, ``failed``, or ``skipped`` because of
    an upstream failure. Passing marts replace their rows in ``market_marts``; the other markets
    keep their existing rows, and their failed checks are written to ``market_failed_checks``.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    models = Models(spark, source_dir, rules=rules, keep_repeats=True)
    markets = select_markets(models, market_ids)
    quality_gate = _QualityGate(markets.select(MARKET_ID), rules)

    boundaries, demographics, places = run_concurrently(
        spark,
        lambda: materialize(
            join_areas_to_markets(markets, prepare_boundaries_for_checks(models))
        ),
        lambda: materialize(models.demographics),
        lambda: join_places_to_markets(markets, models.places),
    )
    market_demographics = (
        boundaries.select(MARKET_ID, AREA_ID).distinct().join(demographics, AREA_ID)
    )
    quality_gate.check(
        {
            "boundaries": boundaries,
            "demographics": market_demographics,
            "places": places,
        }
    )
    demand, gyms = materialize_while(
        score_demand(quality_gate.admit("demand", boundaries), demographics, rules),
        lambda: materialize(quality_gate.admit("gyms", select_gyms(places, rules))),
    )
    quality_gate.check({"gyms": gyms, "demand": demand})
    gym_index = index_gyms(quality_gate.admit("mart", gyms), rules, by=[MARKET_ID])
    mart = materialize(build_mart(quality_gate.admit("mart", demand), gym_index, rules))
    quality_gate.check({"mart": mart})

    statuses = materialize(quality_gate.statuses())
    passed_markets = statuses.filter("model = 'mart' AND status = 'passed'").select(
        MARKET_ID
    )
    passed_marts = mart.drop("geography", "geometry_json").join(
        passed_markets, MARKET_ID, "left_semi"
    )
    Table(spark, output_dir, MARKET_MARTS).upsert(
        passed_marts, [MARKET_ID], clear=passed_markets
    )
    failed_checks_table = Table(spark, output_dir, "market_failed_checks")
    failed_checks_table.upsert(quality_gate.failures(), [MARKET_ID], clear=markets)
    return statuses


class _QualityGate:
    """Accumulates check results and blocks a market's downstream models after a failure."""

    def __init__(self, markets: DataFrame, rules: Rules) -> None:
        self._markets = markets
        self._checks = build_model_checks(rules)
        self._reports: list[DataFrame] = []

    def check(self, layer: Mapping[str, DataFrame]) -> None:
        self._reports.append(
            materialize(check_models(layer, self._checks, by=[MARKET_ID]))
        )

    def failures(self) -> DataFrame:
        return union_all(self._reports).filter("NOT passed").drop("passed")

    def admit(self, model: str, df: DataFrame) -> DataFrame:
        """Filter ``df`` to markets with no failed checks upstream of ``model``."""
        upstream_failures = self.failures().filter(
            col("model").isin(_get_upstream_models(model))
        )
        return df.join(upstream_failures, MARKET_ID, "left_anti")

    def statuses(self) -> DataFrame:
        """Return the status per market and model. A model with no report is skipped or empty."""
        reports = self._markets.join(union_all(self._reports), MARKET_ID, "left")

        def build_status_expr(model: str) -> str:
            def count_failures(*names: str) -> str:
                return (
                    f"count_if(NOT passed AND model IN ({', '.join(map(repr, names))}))"
                )

            failure_count = count_failures(model)
            upstream = _get_upstream_models(model)
            upstream_passed = f"{count_failures(*upstream)} = 0" if upstream else "true"
            return f"""struct(
                '{model}' AS model,
                IF({upstream_passed}, IF({failure_count} = 0, 'passed', 'failed'), 'skipped') AS status,
                IF({upstream_passed}, max(IF(model = '{model}', row_count, 0)), NULL) AS row_count,
                IF({upstream_passed}, {failure_count}, NULL) AS failed_checks)"""

        outcomes = expr(
            f"array({', '.join(map(build_status_expr, MODELS))}) AS outcomes"
        )
        return (
            reports.groupBy(MARKET_ID)
            .agg(outcomes)
            .select(MARKET_ID, inline("outcomes"))
        )


def _get_upstream_models(model: str) -> list[str]:
    return [
        name
        for parent in MODELS[model].depends_on
        for name in (parent, *_get_upstream_models(parent))
    ]
