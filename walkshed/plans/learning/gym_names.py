"""Identify gyms by name when the source provides no category.

The model is a naive Bayes classifier over name tokens. It is stored as a human-readable table of
each token's contribution to the log-odds that a place is fitness-related.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, explode_outer, expr, when

from walkshed.config import PLACE_ID
from walkshed.functions.places import is_fitness
from walkshed.operators.concurrency import run_concurrently
from walkshed.operators.ordered import with_running_total
from walkshed.plans.models.staging import Models
from walkshed.sources.scratch import materialize, resolve_output_folder
from walkshed.sources.table import Table

# Pseudocount that smooths each token towards the base rate, so rare tokens carry little weight.
_PRIOR_PSEUDOCOUNT = 10
_TOKENS_EXPR = (
    r"array_distinct(regexp_extract_all(lower(place_name), r'[\p{L}\p{M}\p{N}]+', 0))"
)


def uncategorised_gym_finder(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the probability that each named place is fitness-related, based on its name.

    Labelled places whose id ends in 0, 1 or 2 form the test set. Writes the model to
    ``gym_name_model``, its test metrics to ``gym_name_model_test``, and the uncategorised places,
    by descending probability, to ``gym_candidates``.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    split_expr = f"""CASE WHEN basic_category IS NULL AND primary_category IS NULL THEN 'unlabelled'
        WHEN right({PLACE_ID}, 1) IN ('0', '1', '2') THEN 'test' ELSE 'train' END"""
    named_places = materialize(
        Models(spark, source_dir)
        .place_rows.filter("place_name IS NOT NULL")
        .withColumn("split", expr(split_expr))
        .withColumn("is_fitness", when(col("split") != "unlabelled", is_fitness()))
        .select(PLACE_ID, "place_name", "split", "is_fitness")
        .distinct()
    )
    model = _train(
        named_places.filter("split = 'train'"),
        Table(spark, output_dir, "gym_name_model"),
    )
    predictions = materialize(score_names(named_places, model))
    candidates = (
        predictions.filter("split = 'unlabelled'")
        .join(named_places, [PLACE_ID, "split"])
        .select(PLACE_ID, "place_name", "fitness_probability")
        .orderBy(desc("fitness_probability"), PLACE_ID)
    )
    test_predictions = predictions.filter("split = 'test'")
    run_concurrently(
        spark,
        lambda: Table(spark, output_dir, "gym_name_model_test").replace(
            _evaluate(test_predictions)
        ),
        lambda: Table(spark, output_dir, "gym_candidates").replace(candidates),
    )
    return predictions


def score_names(places: DataFrame, model: Table) -> DataFrame:
    """Replace ``place_name`` with the predicted ``fitness_probability``. Expects distinct places."""
    log_odds = (
        f"{model.manifest().notes['log_odds']!r}D + coalesce(double(sum(shift)), 0)"
    )
    return (
        places.withColumn("word", explode_outer(expr(_TOKENS_EXPR)))
        .join(model.read().select("word", "shift"), "word", "left")
        .groupBy(*places.drop("place_name").columns)
        .agg(expr(f"1 / (1 + exp(-({log_odds}))) AS fitness_probability"))
    )


def _train(examples: DataFrame, model: Table) -> Table:
    base_rate = examples.selectExpr(
        "(count_if(is_fitness) + 1) / (count(*) + 2)"
    ).first()[0]
    prior_log_odds = math.log(base_rate / (1 - base_rate))
    smoothed_odds = f"(fitness + {_PRIOR_PSEUDOCOUNT * base_rate!r}D) / (others + {_PRIOR_PSEUDOCOUNT * (1 - base_rate)!r}D)"
    # Store weights as decimals so that sums are order-independent and equal names get equal scores.
    token_weights = (
        examples.selectExpr(f"explode({_TOKENS_EXPR}) AS word", "is_fitness")
        .groupBy("word")
        .agg(
            expr("count_if(is_fitness) AS fitness"),
            expr("count_if(NOT is_fitness) AS others"),
        )
        .withColumn(
            "shift",
            expr(f"cast(ln({smoothed_odds}) - ({prior_log_odds!r}D) AS decimal(8, 5))"),
        )
    )
    return model.replace(token_weights, log_odds=prior_log_odds)


def _evaluate(predictions: DataFrame) -> DataFrame:
    """Compute the class counts and ROC AUC, counting tied scores as half."""
    counts_by_score = predictions.groupBy("fitness_probability").agg(
        expr("count_if(is_fitness) AS fitness"),
        expr("count_if(NOT is_fitness) AS others"),
    )
    mann_whitney_u = "sum(fitness * (running_total - others / 2))"
    return with_running_total(
        counts_by_score, [], ["fitness_probability"], "others"
    ).selectExpr(
        "sum(fitness) AS fitness_places",
        "sum(others) AS other_places",
        f"try_divide({mann_whitney_u}, double(sum(fitness)) * sum(others)) AS auc",
    )
