"""Estimate demand weights from existing gym locations."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, count, expr, when

from walkshed.functions.areas import state_rollup_codes
from walkshed.functions.scoring import REACHABLE_GYMS_COLUMN
from walkshed.operators.frames import register_module_by_value
from walkshed.plans.models.mart import get_mart
from walkshed.plans.models.staging import Models

MIN_AREAS = 30
_FEATURES = {
    "cohort_weight": "pop_age_18_54",
    "income_weight": "median_household_income / 1000",
    "employed_weight": "employed_population",
}
# Features are treated as collinear if their correlation matrix has an eigenvalue below this.
_SINGULARITY_TOLERANCE = 1e-12

register_module_by_value(__name__)


def demand_weight_fit(
    spark: SparkSession, source_dir: str, mart_table: str | None = None
) -> DataFrame:
    """Regress the gym count within a mile on the three demand features, per state and overall.

    A single aggregation computes each group's means and covariances, which are sufficient for a
    least-squares fit. The fit is null if the group has too few areas, a constant target, or no
    unique solution.
    """
    complete_areas = get_mart(
        Models(spark, source_dir, mart_table=mart_table), nearest=False
    ).dropna(subset=["longitude", "median_household_income", "employed_population"])
    variables = [*_FEATURES.values(), REACHABLE_GYMS_COLUMN]
    means = ", ".join(f"avg({v})" for v in variables)
    covariances = ", ".join(
        f"covar_pop({a}, {b})" for a, b in combinations_with_replacement(variables, 2)
    )
    all_nonconstant = " AND ".join(f"min({v}) < max({v})" for v in variables)

    @arrow_udf("array<double>")
    def fit_groups(group_moments: pa.Array) -> pa.Array:
        fits = [
            moments and _solve_least_squares(np.array(moments))
            for moments in group_moments.to_pylist()
        ]
        return pa.array(fits, pa.list_(pa.float64()))

    output_columns = ["intercept", *_FEATURES, "r_squared"]
    return (
        complete_areas.select("*", state_rollup_codes())
        .groupBy("state_code")
        .agg(
            count("*").alias("areas"),
            when(
                expr(f"count(*) >= {MIN_AREAS} AND {all_nonconstant}"),
                expr(f"array({means}, {covariances})"),
            ).alias("moments"),
        )
        .withColumn("fit", fit_groups("moments"))
        .selectExpr(
            "state_code",
            "areas",
            *(f"fit[{i}] AS {c}" for i, c in enumerate(output_columns)),
        )
    )


def _solve_least_squares(moments: np.ndarray) -> list[float] | None:
    """Return the intercept, weights and R-squared, or None if the features are collinear.

    ``moments`` holds the means followed by the upper triangle of the covariance matrix.
    """
    size = len(_FEATURES) + 1
    means = moments[:size]
    covariance = np.zeros((size, size))
    covariance[np.triu_indices(size)] = moments[size:]
    covariance += np.triu(covariance, 1).T
    stddevs = np.sqrt(covariance.diagonal())
    correlation = covariance / np.outer(stddevs, stddevs)
    feature_corr = correlation[:-1, :-1]
    target_corr = correlation[:-1, -1]
    if np.linalg.eigvalsh(feature_corr)[0] < _SINGULARITY_TOLERANCE:
        return None
    standardised_weights = np.linalg.solve(feature_corr, target_corr)
    weights = standardised_weights * stddevs[-1] / stddevs[:-1]
    return [
        means[-1] - weights @ means[:-1],
        *weights,
        standardised_weights @ target_corr,
    ]
