"""Tests of job output against hand-calculated rows for a synthetic village on the equator.

From west to east: area A (demand exactly 450, high), adjacent area B (460, null income) and, 1,334 m
further, C (454), which has two duplicate gym listings at its centre and a third gym 111 m east.
D has a malformed boundary, and E is far from the others and has no residents.
"""

from datetime import date, datetime

import pytest

from tests.builders import (
    area,
    area_tables,
    change_event,
    market,
    place,
    polygon,
    demographic_update,
    square_ring,
    upload,
    write_source_tables,
)
from walkshed.jobs import JOBS
from walkshed.sources.table import Table

A = "010010000011"
B = "010010000012"
C = "010010000021"
D = "010010000022"
E = "010030000011"
UNKNOWN_AREA_ID = "990010000001"
HIGH = "High Opportunity"
MEDIUM = "Medium Opportunity"
METERS_PER_DEGREE = 111_195.08
DEFAULT_DEMOGRAPHICS = (2000, 600, 90_000, 900)


def block(lon, half_width=0.002):
    return polygon(square_ring((lon, 0), half_width))


@pytest.fixture(scope="module")
def village(spark, tmp_path_factory):
    return write_source_tables(
        tmp_path_factory.mktemp("village"),
        **area_tables(
            area(A, block(0), residents=1000, cohort=600, income=100_000, employed=600),
            area(
                B, block(0.004), residents=3000, cohort=400, income=None, employed=1000
            ),
            area(
                C,
                block(0.016),
                residents=4000,
                cohort=1000,
                income=80_000,
                employed=100,
            ),
            area(D, "broken", residents=500, employed=None),
            area(E, block(1), residents=0, income=None, county="Empty County"),
        ),
        places=[
            place("g1", (0.016, 0.0)),
            place("g2", (0.016, 0.0), name=" IRON works ", confidence=0.1),
            place("g3", (0.017, 0.0)),
            place("shut", (0.0, 0.0), name="", operating_status="Closed"),
            *[place("cafe", (0.0, 0.0), "CAFE", name="")] * 2,
            place("hut", (1.0, 0.0), None),
        ],
        markets=[market(1, (0.0165, 1, -1, 1))],
        demographic_updates=[
            demographic_update(1, A, "2024-03-01", residents=1),
            demographic_update(2, A, "2024-03-01"),
            demographic_update(3, A, "2024-02-01", "2024-04-01", residents=3),
            demographic_update(4, A, "2025-02-01", residents=0),
            *[demographic_update(5, UNKNOWN_AREA_ID, "2024-01-01")] * 2,
            demographic_update(6, E, "2025-01-01"),
        ],
        place_feed=[change_event(1, 1, "g3")],
        manual_uploads=upload(
            "a.csv", [f"{A},1,200000,,", f"{A},1100,,,", f"{UNKNOWN_AREA_ID},5,,,"]
        ),
    )


EXPECTED = {
    "demand_as_of": [
        (A, 2, *DEFAULT_DEMOGRAPHICS, 537.0, True),
        (B, None, 3000, 400, None, 1000, 460.0, False),
        (C, None, 4000, 1000, 80_000, 100, 454.0, False),
        (D, None, 500, 600, 90_000, None, 267.0, False),
        (E, 6, *DEFAULT_DEMOGRAPHICS, 537.0, True),
    ],
    "correction_review": [
        (A, 2, 1100, 200_000, 600, 450.0, 480.0),
        (UNKNOWN_AREA_ID, 1, 5, None, None, None, None),
    ],
    "duplicate_gym_effects": [
        (B, 0, 3, 0, 2, HIGH, HIGH),
        (C, 3, 3, 2, 2, MEDIUM, HIGH),
    ],
    "duplicate_places": [("g1", "g2", 2), ("g2", "g2", 2)],
    "mart_change_report": [
        (A, "removed", HIGH, None, "Very Poor", None, True, None, 900.0, None),
        (C, "changed", MEDIUM, HIGH, "Excellent", "Good", False, False, 454.0, 454.0),
        (E, "added", None, HIGH, None, "Very Poor", None, True, None, 1074.0),
    ],
    "demographics_history": [
        (
            A,
            datetime(2024, 2, 1),
            datetime(2024, 3, 1),
            False,
            3,
            3,
            *DEFAULT_DEMOGRAPHICS[1:],
        ),
        (
            A,
            datetime(2024, 3, 1),
            datetime(2025, 2, 1),
            False,
            2,
            *DEFAULT_DEMOGRAPHICS,
        ),
        (A, datetime(2025, 2, 1), None, True, 4, 0, *DEFAULT_DEMOGRAPHICS[1:]),
        (E, datetime(2025, 1, 1), None, True, 6, *DEFAULT_DEMOGRAPHICS),
        (UNKNOWN_AREA_ID, datetime(2024, 1, 1), None, True, 5, *DEFAULT_DEMOGRAPHICS),
    ],
    "kpi_rollup": [
        ("all", "all", 3, -1, 8000, 1.0, 1),
        ("county", "01001", 3, -1, 8000, 1.0, 1),
        ("state", "01", 3, -1, 8000, 1.0, 1),
        ("tract", "01001000001", 2, 0, 4000, 0.0, 1),
        ("tract", "01001000002", 1, -1, 4000, 3.0, 0),
    ],
    "county_quality_score": [
        ("01001", 4, 1, 0, 1, 1, 0.5),
        ("01003", 1, 0, 0, 0, 0, 1.0),
    ],
    "county_distance_bands": [("01001", 4000, 3000, 1000, 500, 0.0)],
    "category_supply": [
        ("01001", "cafe", 1, 8500, 10_000 / 8500),
        ("01001", "gym", 3, 8500, 30_000 / 8500),
        ("01003", "unknown", 1, 0, None),
    ],
    "gym_catchments": [
        ("g1", "Traditional Gym", 3, 8000, 1364.0, 0.016 * METERS_PER_DEGREE),
        ("g2", "Traditional Gym", 0, 0, 0.0, None),
        ("g3", "Traditional Gym", 0, 0, 0.0, None),
    ],
    "shared_supply_access": [
        (A, 0, 0.0),
        (B, 3, 30_000 / 1400),
        (C, 3, 30_000 / 1400),
        (D, 0, 0.0),
    ],
    "market_edge_effects": [
        (1, B, 2, 0, HIGH, HIGH, 230.0),
        (1, C, 2, 2, HIGH, MEDIUM, 227.0),
    ],
    "new_site_impact": [
        (A, 4000, 4000, 910.0, 1),
        (B, 8000, 4000, 910.0, 1),
        (C, 7000, 0, 0.0, 0),
    ],
    "opportunity_zones": [(A, A, 2, 4000, 1360.0), (B, A, 2, 4000, 1360.0)],
    "orphan_keys": [("demographic_updates", "area_boundaries", UNKNOWN_AREA_ID, 2)],
}


def assert_rows(actual_df, expected):
    def approx_if_float(value):
        return (
            pytest.approx(value, rel=1e-6, abs=1e-6)
            if isinstance(value, float)
            else value
        )

    assert sorted(map(tuple, actual_df.collect())) == [
        tuple(map(approx_if_float, row)) for row in expected
    ]


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_hand_calculated_rows(spark, village, name):
    assert_rows(JOBS[name](spark, village), EXPECTED[name])


def test_oversized_areas_are_flagged_and_added_to_exclusion_list(spark, land, out):
    half_widths = {A: 0.001, B: 0.001, C: 0.002, D: 0.0051}
    source = land(
        **area_tables(
            *(area(area_id, block(0, hw)) for area_id, hw in half_widths.items())
        )
    )
    unit_km2 = (0.002 * METERS_PER_DEGREE / 1000) ** 2

    sizes = [
        (A, unit_km2, False),
        (B, unit_km2, False),
        (C, 4 * unit_km2, False),
        (D, 26.01 * unit_km2, True),
    ]
    expected = [
        (area_id, size, 2.5 * unit_km2, oversized) for area_id, size, oversized in sizes
    ]
    assert_rows(JOBS["oversized_areas"](spark, source, out), expected)
    assert_rows(Table(spark, out, "excluded_areas").read(), [(D,)])


def test_volume_anomalies_at_threshold_boundaries(spark, land):
    daily_counts = [2, 2, 2, 2, 2, 2, 2, 4, 0, 1, 4]
    days = [
        f"2024-01-{n + 1:02d}"
        for n, count in enumerate(daily_counts)
        for _ in range(count)
    ]
    source = land(
        demographic_updates=[
            demographic_update(n, A, day) for n, day in enumerate(days)
        ]
    )

    outcomes = [(None, "no_baseline")] * 7
    outcomes += [(2.0, "normal"), (16 / 7, "drop"), (2.0, "normal"), (13 / 7, "spike")]
    expected = [
        ("demographic_updates", date(2024, 1, n + 1), daily_counts[n], *outcomes[n])
        for n in range(11)
    ]
    assert_rows(JOBS["volume_anomalies"](spark, source), expected)
