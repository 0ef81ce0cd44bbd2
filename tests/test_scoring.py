"""Boundary-value tests for every threshold in the scoring rules."""

from decimal import Decimal

from tests.builders import DOWNTOWN, area, area_tables, north_of, place
from tests.support import create_df
from walkshed.config import Rules
from walkshed.functions import scoring
from walkshed.plans.marts.national import national_mart

HIGH = "High Opportunity"
MEDIUM = "Medium Opportunity"
LOW = "Low Priority"


def test_demand_score_and_high_demand_thresholds(spark):
    cases = [
        (501, 75_001, 301, "313.2003", True),
        (500, 75_001, 301, "312.8003", False),
        (501, 75_000, 301, "313.2", False),
        (501, 75_001, 300, "312.9003", False),
        (600, None, 400, "360", False),
        (300, 243_000, 857, "450", False),
        (0, 2**63 - 1, None, "2767011611056432.7421", False),
    ]
    schema = (
        "pop_age_18_54 long, median_household_income long, employed_population long"
    )
    scored_df = create_df(spark, [case[:3] for case in cases], schema).withColumns(
        scoring.demand_columns()
    )
    assert [row[3:] for row in scored_df.collect()] == [
        (Decimal(c[3]), c[4]) for c in cases
    ]


def test_opportunity_score_and_tier_thresholds(spark):
    cases = [
        ("500", True, 0, 0, "Very Poor", True, "1000", HIGH),
        ("500", True, 0, 1, "Poor", True, "1000", HIGH),
        ("500", True, 0, 2, "Fair", False, "1000", HIGH),
        ("500", True, 1, 1, "Good", False, "750", HIGH),
        ("450", False, 2, 2, "Good", False, "450", HIGH),
        ("449.9999", False, 2, 2, "Good", False, "449.9999", MEDIUM),
        ("450", False, 3, 3, "Excellent", False, "450", MEDIUM),
        ("350", False, 5, 9, "Excellent", False, "350", MEDIUM),
        ("349.9999", False, 0, 0, "Very Poor", False, "524.99985", LOW),
        ("549.9999", True, 6, 9, "Excellent", False, "549.9999", LOW),
        ("550", True, 8, 9, "Excellent", False, "550", MEDIUM),
        ("900", True, 9, 20, "Excellent", False, "900", LOW),
        ("900", True, 14, 20, "Excellent", False, "900", LOW),
        ("900", True, 15, 20, "Excellent", False, "900", "Saturated"),
    ]
    areas_df = create_df(
        spark,
        [(Decimal(case[0]), *case[1:4]) for case in cases],
        f"""demand_score decimal(12, 4), is_high_demand_area boolean,
            {scoring.WALKABLE_GYMS_COLUMN} long, {scoring.REACHABLE_GYMS_COLUMN} long""",
    )
    actual = [
        row[4:] for row in areas_df.withColumns(scoring.opportunity_columns()).collect()
    ]
    assert actual == [(c[4], c[5], Decimal(c[6]), c[7]) for c in cases]


def test_custom_rules_propagate_to_all_models(spark, land):
    rules = Rules.from_settings(
        {
            "gym_types": {"pool": "Swimmer's Pool"},
            "gym_words": [],
            "closed_statuses": ["drained"],
            "cohort_bands": [1],
            "income_weight": 0,
            "walk_m": 2000,
            "reach_m": 4000,
            "tiers": [{"label": "Open", "max_walkable": 1}, {"label": "Taken"}],
        }
    )
    places = [
        place("gym"),
        place("dry", category="pool", operating_status="Drained"),
        *(place(f"pool {m}", north_of(DOWNTOWN, m), "Pool") for m in (1900, 3900)),
    ]
    source = land(**area_tables(area("060750000001")), places=places)

    row = national_mart(spark, source, rules=rules).first()
    assert (row.demand_score, row.gyms_within_half_mile, row.gyms_within_1_mile) == (
        1070,
        1,
        2,
    )
    assert (row.nearest_gym_type, row.opportunity_tier) == ("Swimmer's Pool", "Open")
