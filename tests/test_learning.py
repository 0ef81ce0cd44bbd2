"""Tests for ML model accuracy on held-out data and for reproducibility."""

import numpy as np
import pandas as pd
import pytest

from tests.builders import area, area_tables, north_of, place
from tests.support import index_by_key, rows_in_file_order, collect_dicts, run_sql
from walkshed.operators import kmeans
from walkshed.plain_sql import load_statement
from walkshed.plans.learning.gym_names import uncategorised_gym_finder
from walkshed.plans.learning.income import income_imputation
from walkshed.plans.learning.segments import area_segments
from walkshed.plans.learning.weights import demand_weight_fit
from walkshed.sources.table import Table

AREA_ID = "census_block_group"
FEATURE_COLUMNS = ["pop_age_18_54", "median_household_income", "employed_population"]


def test_income_model_beats_median_baseline_on_test_split(spark, sample_dir, out):
    predictions = pd.DataFrame(collect_dicts(income_imputation(spark, sample_dir, out)))
    populated_areas = [
        r
        for r in run_sql(load_statement("demographics_staging"), sample_dir)
        if r["total_population"]
    ]
    test = predictions[predictions.split == "test"]
    train = predictions[predictions.split == "train"]
    mae = (test.predicted_income - test.actual_income).abs().mean()

    assert sorted(predictions[AREA_ID]) == sorted(
        row[AREA_ID] for row in populated_areas
    )
    assert (
        test[AREA_ID].str.endswith("1").all()
        and not train[AREA_ID].str.endswith("1").any()
    )
    assert ((predictions.split == "missing") == predictions.actual_income.isna()).all()
    assert predictions.predicted_income.between(1, 1e6).all()
    assert mae < 0.65 * (test.actual_income - train.actual_income.median()).abs().mean()
    stored_metrics = Table(spark, out, "income_model_error").read().first()
    assert stored_metrics.mean_absolute_error == pytest.approx(mae)


def test_held_out_incomes_do_not_leak_into_the_model(spark, sample_dir, land):
    def predict_incomes(source):
        return {
            row[AREA_ID]: row["predicted_income"]
            for row in collect_dicts(income_imputation(spark, source))
        }

    tables = {
        t: run_sql(f"FROM {t}", sample_dir)[::-1]
        for t in ("census_age", "census_employment")
    }
    train_incomes = run_sql(
        f"FROM census_income WHERE {AREA_ID} NOT LIKE '%1'", sample_dir
    )
    assert predict_incomes(
        land(**tables, census_income=train_incomes)
    ) == predict_incomes(sample_dir)


@pytest.mark.parametrize("incomes", [[None, 5], [-7, 0, 40_000]])
def test_predicted_income_is_positive_with_minimal_training_data(spark, land, incomes):
    areas = (
        area(f"06075000000{n}", income=i, cohort=None, employed=0)
        for n, i in enumerate(incomes)
    )
    predictions = collect_dicts(income_imputation(spark, land(**area_tables(*areas))))
    assert len(predictions) == len(incomes) and all(
        0 < row["predicted_income"] < 1e6 for row in predictions
    )


def test_weights_match_least_squares_fit(spark, sample_dir):
    actual = index_by_key(demand_weight_fit(spark, sample_dir), "state_code")
    areas = pd.DataFrame(run_sql(load_statement("rated_areas"), sample_dir)).dropna(
        subset=["longitude", *FEATURE_COLUMNS]
    )

    groups = {"all": areas, **dict(list(areas.groupby(areas[AREA_ID].str[:2])))}
    assert set(actual) == set(groups)
    for state, group in groups.items():
        design_matrix = np.column_stack(
            [np.ones(len(group)), group[FEATURE_COLUMNS] / [1, 1000, 1]]
        )
        weights, (residual_sum_squares,), *_ = np.linalg.lstsq(
            design_matrix, group.gyms_within_1_mile
        )
        r_squared = 1 - residual_sum_squares / len(
            group
        ) / group.gyms_within_1_mile.var(ddof=0)
        assert list(actual[state].values())[1:] == pytest.approx(
            [len(group), *weights, r_squared]
        )


def test_weights_are_null_for_insufficient_or_degenerate_data(spark, land):
    def make_state_areas(code, count, employed_fn, spacing_m=100):
        return [
            area(
                f"{code}{n:010d}",
                north_of((0, 0), n * spacing_m),
                900,
                n * n,
                1000 * n,
                employed_fn(n),
            )
            for n in range(count)
        ]

    def vary_employment(n):
        return n % 7

    source = land(
        **area_tables(
            *make_state_areas("01", 30, vary_employment),
            *make_state_areas("02", 29, vary_employment),
            *make_state_areas("03", 30, vary_employment, spacing_m=1),
            *make_state_areas("04", 30, lambda n: 3 * n * n - 7 * n + 11),
            *make_state_areas("05", 30, lambda n: 333),
        ),
        places=[place("gym", (0, 0))],
    )
    actual = collect_dicts(demand_weight_fit(spark, source))
    assert {row["state_code"] for row in actual if row["r_squared"] is not None} == {
        "01",
        "all",
    }


def test_segments_are_compact_converged_and_deterministic(
    spark, sample_dir, out, request
):
    actual = index_by_key(area_segments(spark, sample_dir, out), AREA_ID)
    areas = pd.DataFrame(run_sql(load_statement("demand_metrics"), sample_dir)).dropna(
        subset=FEATURE_COLUMNS
    )
    areas["employed_share"] = areas.employed_population / areas.total_population
    features = areas[
        ["pct_prime_gym_age", "median_household_income", "employed_share"]
    ].to_numpy()
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([actual[key]["segment"] - 1 for key in areas[AREA_ID]])
    centroid_distances = np.linalg.norm(
        scaled[:, None] - [scaled[labels == n].mean(axis=0) for n in range(5)], axis=2
    )
    assigned_distances = centroid_distances[np.arange(len(labels)), labels]

    assert len(actual) == len(areas)
    assert [
        actual[key]["distance_to_centre"] for key in areas[AREA_ID]
    ] == pytest.approx(assigned_distances)
    assert (centroid_distances.argmin(axis=1) == labels).mean() >= 0.995
    assert (assigned_distances**2).sum() < 0.25 * (scaled**2).sum()
    for centroid in Table(spark, out, "segment_centres").read().collect():
        assert centroid[2:] == pytest.approx(
            features[labels == centroid.segment - 1].mean(axis=0)
        )
    request.getfixturevalue("as_if_large")
    assert index_by_key(area_segments(spark, sample_dir), AREA_ID) == actual


@pytest.mark.parametrize(
    "incomes, segments", [([1, 2, 3, 4, 4, 250_000], 5), ([7, 7, 9], 2), ([7], 1)]
)
def test_segment_count_is_capped_by_distinct_points(spark, land, incomes, segments):
    source = land(
        **area_tables(
            *(area(f"06075000000{n}", income=i) for n, i in enumerate(incomes))
        )
    )
    actual = collect_dicts(area_segments(spark, source))

    assert {row["segment"] for row in actual} == set(range(1, segments + 1))
    assert max(row["distance_to_centre"] for row in actual) < 1e-9


def test_segmentation_raises_when_kmeans_does_not_converge(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(kmeans, "_MAX_PASSES", 1)
    monkeypatch.setattr(kmeans, "_SETTLED_SHARE", -1)
    with pytest.raises(ArithmeticError, match="did not settle"):
        area_segments(spark, sample_dir)


def test_name_classifier_identifies_gyms_in_test_split(spark, sample_dir, out):
    predictions = pd.DataFrame(
        collect_dicts(uncategorised_gym_finder(spark, sample_dir, out))
    )
    named_places_sql = f"SELECT DISTINCT * FROM ({load_statement('flat_places')}) WHERE place_name IS NOT NULL"
    places = pd.DataFrame(run_sql(named_places_sql, sample_dir)).merge(
        predictions, "outer", on="place_id", suffixes=("_expected", ""), validate="1:1"
    )
    unlabelled = places.split == "unlabelled"
    test = places[places.split == "test"]
    pos_scores, neg_scores = (
        test.fitness_probability[test.is_fitness == v].to_numpy() for v in (True, False)
    )
    auc = (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2

    assert places.fitness_probability.between(0, 1).all()
    assert (
        unlabelled == (places.basic_category.isna() & places.primary_category.isna())
    ).all()
    assert (places.is_fitness == places.is_fitness_expected)[~unlabelled].all()
    assert places.is_fitness[unlabelled].isna().all() and set(
        test.place_id.str[-1]
    ) == set("012")
    assert places.groupby("place_name").fitness_probability.nunique().max() == 1
    assert auc > 0.95
    assert Table(spark, out, "gym_name_model_test").read().first().auc == pytest.approx(
        auc
    )
    candidates_table = Table(spark, out, "gym_candidates")
    candidate_scores = [
        r["fitness_probability"]
        for r in rows_in_file_order(
            f"{candidates_table.path}/{candidates_table.manifest().folders[0]}"
        )
    ]
    assert candidate_scores == sorted(
        places.fitness_probability[unlabelled], reverse=True
    )
