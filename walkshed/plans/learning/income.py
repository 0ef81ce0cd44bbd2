"""Impute the household incomes that the census suppresses.

Log income is regressed on an area's age and employment mix. The residuals are then averaged by
county and by tract, since neighbouring areas have similar incomes.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from walkshed.config import AREA_ID
from walkshed.functions.areas import level_code
from walkshed.operators.frames import join_lookup, with_columns_computed_once, union_all
from walkshed.sources.reader import Sources
from walkshed.sources.scratch import materialize, resolve_output_folder
from walkshed.sources.table import Table

# Male age bands grouped into five life stages. The matching female band is 24 columns later.
_LIFE_STAGE_BANDS = (
    range(3, 7),
    range(7, 11),
    range(11, 14),
    range(14, 20),
    range(20, 26),
)
_FEMALE_BAND_OFFSET = 24
# Number of areas at which a county's or tract's mean residual is shrunk by half.
_SHRINKAGE_STRENGTH = {"county": 3, "tract": 2}
_RIDGE_PENALTY = 0.005


def income_imputation(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict income for every populated area, so suppressed values need not score as zero.

    Areas whose id ends in 1 form the test set. The model is written to ``income_model``. Its test
    error and that of a median baseline are written to ``income_model_error``.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    areas = materialize(_build_features(Sources(spark, source_dir)))
    model = _train(
        areas.filter("split = 'train'"), Table(spark, output_dir, "income_model")
    )
    predictions = predict_income(areas, model).select(
        AREA_ID, "split", "actual_income", "predicted_income"
    )
    median = model.manifest().notes["median"]
    Table(spark, output_dir, "income_model_error").replace(
        predictions.filter("split = 'test'").selectExpr(
            "count(*) AS test_areas",
            "avg(abs(actual_income - predicted_income)) AS mean_absolute_error",
            f"avg(abs(actual_income - exp({median!r}D))) AS error_of_median",
        )
    )
    return predictions


def predict_income(areas: DataFrame, model: Table) -> DataFrame:
    """Add ``predicted_income``, clipped to the range of incomes in the training data."""
    params = model.manifest().notes
    offsets = model.read()
    areas = areas.withColumn(
        "estimate", _linear_predictor(params["intercept"], params["weights"])
    )
    for level in _SHRINKAGE_STRENGTH:
        areas = _apply_offsets(areas, offsets, level)
    clipped = (
        f"least(greatest(estimate, {params['lowest']!r}D), {params['highest']!r}D)"
    )
    return areas.withColumn("predicted_income", expr(f"round(exp({clipped}), 2)"))


def _build_features(sources: Sources) -> DataFrame:
    def ratio_expr(numerator: str, denominator: str) -> str:
        return f"least(greatest(coalesce(try_divide({numerator}, {denominator}), 0D), 0D), 1D)"

    def population_expr(bands: range) -> str:
        return " + ".join(
            f"coalesce(b01001e{b + offset}, 0)"
            for b in bands
            for offset in (0, _FEMALE_BAND_OFFSET)
        )

    stages = {
        f"stage_{i}": population_expr(bands)
        for i, bands in enumerate(_LIFE_STAGE_BANDS)
    }
    features = [
        *(ratio_expr(stage, "b01001e1") for stage in stages),
        ratio_expr("b23025e2", "b23025e1"),
        ratio_expr("b23025e4", "b01001e1"),
        ratio_expr("b23025e5", "b23025e3"),
        "double(isnull(b23025e2 + b23025e1))",
        "double(isnull(b23025e4))",
    ]
    return (
        with_columns_computed_once(
            sources.read("census_age").filter("b01001e1 > 0"), **stages
        )
        .join(sources.read("census_income"), AREA_ID, "left")
        .join(sources.read("census_employment"), AREA_ID, "left")
        .selectExpr(
            AREA_ID,
            f"""CASE WHEN b19013e1 IS NULL THEN 'missing'
                     WHEN endswith({AREA_ID}, '1') THEN 'test' ELSE 'train' END AS split""",
            "b19013e1 AS actual_income",
            f"array({', '.join(features)}) AS features",
        )
    )


def _train(train_df: DataFrame, model: Table) -> Table:
    """Fit the model, storing the offsets as table rows and the regression in the manifest notes."""
    train_df = train_df.withColumn("label", expr("ln(greatest(actual_income, 1))"))
    min_label, median_label, max_label = (
        train_df.selectExpr("min(label)", "percentile_approx(label, 0.5)", "max(label)")
        .toDF("lowest", "median", "highest")
        .fillna(0.0)
        .first()
    )
    intercept, weights = min_label, []
    if min_label < max_label:
        regression = LinearRegression(regParam=_RIDGE_PENALTY, solver="normal").fit(
            train_df.withColumn("features", array_to_vector("features"))
        )
        # Round for reproducibility: the last digits depend on task completion order.
        intercept, *weights = (
            round(float(value), 5)
            for value in (regression.intercept, *regression.coefficients)
        )

    train_df = train_df.withColumn("estimate", _linear_predictor(intercept, weights))
    offsets = []
    for level, shrinkage in _SHRINKAGE_STRENGTH.items():
        residual_sum = "double(sum(cast(label - estimate AS decimal(18, 9))))"
        offsets.append(
            materialize(
                train_df.groupBy(
                    lit(level).alias("level"), level_code(level).alias("code")
                ).agg(expr(f"{residual_sum} / (count(*) + {shrinkage}) AS shift"))
            )
        )
        train_df = _apply_offsets(train_df, offsets[-1], level)
    return model.replace(
        union_all(offsets),
        intercept=intercept,
        weights=weights,
        lowest=min_label,
        median=median_label,
        highest=max_label,
    )


def _linear_predictor(intercept: float, weights: list[float]) -> Column:
    terms = (f"({weight!r}D) * features[{i}]" for i, weight in enumerate(weights))
    return expr(" + ".join([f"{intercept!r}D", *terms]))


def _apply_offsets(areas: DataFrame, offsets: DataFrame, level: str) -> DataFrame:
    level_offsets = offsets.filter(col("level") == level).drop("level")
    return (
        join_lookup(
            areas.withColumn("code", level_code(level)), level_offsets, ["code"]
        )
        .withColumn("estimate", expr("estimate + coalesce(shift, 0)"))
        .drop("code", "shift")
    )
