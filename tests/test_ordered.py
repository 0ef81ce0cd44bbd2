"""Tests that skew-resistant window operators match native windows and split hot keys."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import collect_list, count, desc

from tests.support import assert_same_rows, final_plan, create_df, index_by_key
from walkshed.operators.frames import get_latest_per_key, with_group_totals
from walkshed.operators.ordered import (
    exact_quantiles,
    with_running_total,
    with_next,
    with_previous,
    with_rank,
)


@pytest.fixture
def rows(spark, as_if_large):
    rng = random.Random(1)
    keys = ["hot"] * 12 + ["a", "b", None]
    values = [(rng.choice(keys), n, rng.choice([None, *range(9)])) for n in range(500)]
    return create_df(
        spark, [*values, ("single", 500, 4)], "key string, n long, value long"
    )


def test_running_total(rows):
    weight = "coalesce(value, 0)"
    expected_df = rows.selectExpr(
        "*",
        f"sum({weight}) OVER (PARTITION BY key) AS group_total",
        f"sum({weight}) OVER (PARTITION BY key ORDER BY n) AS running_total",
    )
    assert_same_rows(with_running_total(rows, ["key"], ["n"], weight), expected_df)


def test_global_rank_matches_row_number(rows):
    expected_df = rows.selectExpr(
        "*", "bigint(row_number() OVER (ORDER BY value DESC, n)) AS rank"
    )
    assert_same_rows(with_rank(rows, [], [desc("value"), "n"], "rank"), expected_df)


@pytest.mark.parametrize(
    "operator, function", [(with_previous, "lag"), (with_next, "lead")]
)
def test_previous_and_next_match_lag_and_lead(rows, operator, function):
    expected_df = rows.selectExpr(
        "*", f"{function}(value) OVER (PARTITION BY key ORDER BY n) AS other"
    )
    assert_same_rows(operator(rows, ["key"], ["n"], "value", "other"), expected_df)


def test_quantiles(rows):
    probabilities = {"least": 0, "low": 0.05, "median": 0.5, "most": 1}
    actual = index_by_key(exact_quantiles(rows, ["key"], "n", probabilities), "key")

    for key, values in rows.groupBy("key").agg(collect_list("n")).collect():
        expected = np.quantile(values, list(probabilities.values()))
        assert [actual[key][name] for name in probabilities] == pytest.approx(expected)


def test_quantiles_count_duplicates_and_ignore_nulls(spark):
    df = create_df(spark, [(1,), (2,), (2,), (None,), (10,)], "value long")
    actual = exact_quantiles(df, [], "value", {"low": 0.05, "high": 0.95}).first()
    assert tuple(actual) == pytest.approx((1.15, 8.8))


def test_group_totals_use_skew_join_for_hot_key(spark, as_if_large, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(50_000, numPartitions=8).selectExpr(
        "id", "IF(id & 7 = 0, id, -1) AS key"
    )
    assert "skew=true" in final_plan(
        with_group_totals(skewed_df, ["key"], size=count("*"))
    )


def test_latest_per_key_applies_partial_limit_before_shuffle(rows):
    assert "row_number(), 1, Partial" in final_plan(
        get_latest_per_key(rows, ["key"], ["n"])
    )
