"""Tests for site selection and reachability estimates against brute-force references."""

from collections import defaultdict

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    distances,
    create_df,
    index_by_key,
    collect_dicts,
    run_sql,
)
from walkshed.jobs import JOBS
from walkshed.operators import settings
from walkshed.operators.median_point import compute_geometric_medians
from walkshed.plain_sql import load_statement
from walkshed.plans.access.supply import approx_reachable_gyms, merge_sketches
from walkshed.plans.siting.hot_spots import with_local_z_scores
from walkshed.plans.siting.sites import county_best_site, greedy_site_selection
from walkshed.sources.table import Table

AREA_ID = "census_block_group"


def areas_by_county(source: str, condition: str) -> dict[str, list[dict]]:
    counties = defaultdict(list)
    sql = f"FROM ({load_statement('rated_areas')}) WHERE longitude IS NOT NULL AND {condition}"
    for row in run_sql(f"{sql} ORDER BY {AREA_ID}", source):
        counties[row[AREA_ID][:5]].append(
            {**row, "point": (row["longitude"], row["latitude"])}
        )
    return counties


def min_mean_distance(points, weights) -> float:
    """Minimize weighted mean distance by grid refinement, seeded with the points and a global grid."""
    offsets = np.stack(np.meshgrid(*[np.linspace(-1, 1, 31)] * 2), axis=-1).reshape(
        -1, 2
    )
    candidates = np.vstack([points, offsets * (180, 90)])
    for level in range(28):
        means = distances(candidates, points) @ weights / sum(weights)
        candidates = candidates[means.argmin()] + offsets * (180, 90) / 2**level
        candidates[:, 1] = candidates[:, 1].clip(-90, 90)
    return means.min()


def assert_is_median(row: dict, points, weights) -> None:
    mean_distance = (
        distances([(row["longitude"], row["latitude"])], points)[0]
        @ weights
        / sum(weights)
    )
    assert -180 <= row["longitude"] <= 180
    assert row["mean_distance_meters"] == pytest.approx(mean_distance, abs=1e-6)
    assert mean_distance <= min_mean_distance(points, weights) * 1.002 + 0.5


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_greedy_site_selection_matches_brute_force(spark, request, folder):
    source = request.getfixturevalue(folder)
    expected = []
    for county, areas in areas_by_county(source, "true").items():
        points = [row["point"] for row in areas]
        walkable = distances(points, points) <= 804
        unserved_pop = np.array(
            [r["total_population"] * (r["gyms_within_half_mile"] == 0) for r in areas]
        )
        for pick_no in range(1, 6):
            best_idx = (walkable @ unserved_pop).argmax()
            served_pop = unserved_pop[walkable[best_idx] & (unserved_pop > 0)]
            if len(served_pop):
                expected.append(
                    (
                        county,
                        pick_no,
                        areas[best_idx][AREA_ID],
                        served_pop.sum(),
                        len(served_pop),
                    )
                )
            unserved_pop[walkable[best_idx]] = 0

    assert (
        sorted(map(tuple, greedy_site_selection(spark, source).collect())) == expected
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_county_best_site_is_weighted_geometric_median(spark, request, folder):
    source = request.getfixturevalue(folder)
    actual = index_by_key(county_best_site(spark, source), "county_code")
    counties = areas_by_county(source, "is_underserved")

    assert actual and set(actual) == set(counties)
    for county, areas in counties.items():
        weights = [row["total_population"] for row in areas]
        assert (actual[county]["areas"], actual[county]["total_population"]) == (
            len(areas),
            sum(weights),
        )
        assert_is_median(actual[county], [row["point"] for row in areas], weights)


def test_geometric_median_edge_cases(spark):
    rng = np.random.default_rng(1)
    groups = {
        "one point": ([(5.0, 5.0)], [3]),
        "nearly even pair": ([(0.0, 0.0), (0.1, 0.0), (0.1, 0.00001)], [100, 51, 51]),
        "longitude 180": (
            [(179.99, 60.0), (-179.99, 60.01), (-179.98, 59.99)],
            [1, 1, 1],
        ),
        "around the pole": ([(0.0, 89.9), (120.0, 89.9), (-120.0, 89.9)], [1, 1, 1]),
        "opposite": ([(0.0, 0.0), (180.0, 0.0)], [2, 1]),
        "far outlier": (
            [*rng.normal(0, 0.001, (300, 2)).tolist(), (40.0, 9.0)],
            [50] * 300 + [99],
        ),
        "whole Earth": ((rng.uniform(-1, 1, (80, 2)) * (180, 70)).tolist(), [1] * 80),
    }
    rows = [
        (name, *p, w)
        for name, (points, weights) in groups.items()
        for p, w in zip(points, weights)
    ]
    points = create_df(
        spark, rows, "name string, longitude double, latitude double, weight long"
    )

    actual = index_by_key(compute_geometric_medians(points, ["name"], "weight"), "name")
    for name, group in groups.items():
        assert_is_median(actual[name], *group)


def test_reachable_gym_sketches_roll_up_across_counties(spark, sample_dir, out):
    actual = {
        (r["level"], r["code"]): r
        for r in collect_dicts(approx_reachable_gyms(spark, sample_dir, out))
    }
    gyms_by_region = defaultdict(list)
    for pair in run_sql(load_statement("radius_pairs"), sample_dir):
        for key in [
            ("county", pair[AREA_ID][:5]),
            ("state", pair[AREA_ID][:2]),
            ("all", "all"),
        ]:
            gyms_by_region[key].append(pair["place_id"])

    assert set(actual) == set(gyms_by_region)
    for key, gyms in gyms_by_region.items():
        assert actual[key]["pair_count"] == len(gyms)
        assert actual[key]["reachable_gyms"] == pytest.approx(len(set(gyms)), rel=0.03)
    county_codes = sorted(code for level, code in gyms_by_region if level == "county")[
        :3
    ]
    sketches_df = Table(spark, out, "county_gym_sketches").read()
    estimate = merge_sketches(
        sketches_df.filter(sketches_df.county_code.isin(county_codes))
    ).first()
    distinct_gyms = {
        gym for code in county_codes for gym in gyms_by_region["county", code]
    }
    assert estimate.reachable_gyms == pytest.approx(len(distinct_gyms), rel=0.03)


@pytest.mark.parametrize("name", ["scenario_sweep", "facility_access"])
def test_settings_split_across_passes_match_sql(spark, awkward_dir, monkeypatch, name):
    monkeypatch.setattr(settings, "SETTINGS_PER_PASS", 3)
    assert_same_rows(
        JOBS[name](spark, awkward_dir), run_sql(load_statement(name), awkward_dir)
    )


def test_local_z_scores_match_hand_computed_values(spark):
    """Four areas of 10 across longitude 180, four of 2 in another place, and one of 6 alone."""
    points = [(179.999, 0.0), (-179.999, 0.0)] * 2 + [(5.0, 5.0)] * 4 + [(9.0, 9.0)]

    def compute_z_scores(scores, points=points):
        rows = [
            (n, *point, float(score))
            for n, (point, score) in enumerate(zip(points, scores))
        ]
        areas_df = create_df(
            spark, rows, "id long, longitude double, latitude double, score double"
        )
        return [
            row.z_score
            for row in sorted(with_local_z_scores(areas_df, "score", 1609).collect())
        ]

    z = 4 * (10 - 6) / ((128 / 9) ** 0.5 * (4 * 5 / 8) ** 0.5)
    assert compute_z_scores([10] * 4 + [2] * 4 + [6]) == pytest.approx(
        [z] * 4 + [-z] * 4 + [0]
    )
    assert (
        compute_z_scores([0.1] * 9) == [None] * 9
        and compute_z_scores([1, 2], points[:2]) == [None] * 2
    )
