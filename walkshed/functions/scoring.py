"""Column expressions for the demand, accessibility and opportunity scores of an area.

Scores stay decimals until a job outputs them. With doubles, a score of exactly 450 can evaluate to
449.99999999999994 and fall into the wrong tier.
"""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, when

from walkshed.config import MILES_PER_METER, RULES, Rules, Tier

WALKABLE_GYMS_COLUMN = "gyms_within_half_mile"
REACHABLE_GYMS_COLUMN = "gyms_within_1_mile"


def demographic_columns(rules: Rules = RULES) -> dict[str, Column]:
    """Derive an area's four demographic metrics from the raw census columns."""
    band_exprs = (f"coalesce(b01001e{band}, 0)" for band in rules.cohort_bands)
    return {
        "total_population": col("b01001e1"),
        "pop_age_18_54": expr(" + ".join(band_exprs)),
        "median_household_income": col("b19013e1"),
        "employed_population": col("b23025e3"),
    }


def prime_age_percent() -> Column:
    """Return the prime-age percentage of the population, or 0 if the population is 0 or null."""
    return expr("IF(total_population > 0, 100D * pop_age_18_54 / total_population, 0D)")


def demand_score(
    cohort_weight: Decimal | str,
    income_weight: Decimal | str,
    employed_weight: Decimal | str,
) -> Column:
    """Return the exact weighted sum of the metrics. Weights are numbers or decimal columns."""
    weights = {
        "pop_age_18_54": cohort_weight,
        "median_household_income": f"0.001 * {income_weight}",
        "employed_population": employed_weight,
    }
    return expr(
        " + ".join(f"({w}) * coalesce({name}, 0)" for name, w in weights.items())
    )


def demand_columns(rules: Rules = RULES) -> dict[str, Column]:
    """Return the demand score and the high-demand flag, which is false if any metric is null."""
    thresholds = {
        "pop_age_18_54": rules.high_cohort,
        "median_household_income": rules.high_income,
        "employed_population": rules.high_employed,
    }
    exceeds_thresholds = " AND ".join(
        f"{name} > {threshold}" for name, threshold in thresholds.items()
    )
    score = demand_score(
        rules.cohort_weight, rules.income_weight, rules.employed_weight
    )
    return {
        "demand_score": score,
        "is_high_demand_area": expr(f"({exceeds_thresholds}) IS TRUE"),
    }


def accessibility_rating(
    rules: Rules = RULES,
    walkable: str = WALKABLE_GYMS_COLUMN,
    reachable: str = REACHABLE_GYMS_COLUMN,
) -> Column:
    """Return the highest rating that the walkable and reachable counts qualify for."""
    return _first_match(
        (
            f"{walkable} >= {r.min_walkable} AND {reachable} >= {r.min_reachable}",
            r.label,
        )
        for r in rules.ratings
    )


def opportunity_tier(
    rules: Rules = RULES,
    demand: str = "demand_score",
    walkable: str = WALKABLE_GYMS_COLUMN,
) -> Column:
    """Return the first tier whose thresholds the area satisfies."""

    def build_condition(tier: Tier) -> str:
        bounds = {
            f"{demand} >=": tier.min_demand,
            f"{walkable} >=": tier.min_walkable,
            f"{walkable} <=": tier.max_walkable,
        }
        return " AND ".join(
            f"{comparison} {bound}"
            for comparison, bound in bounds.items()
            if bound is not None
        )

    return _first_match((build_condition(tier), tier.label) for tier in rules.tiers)


def opportunity_columns(rules: Rules = RULES) -> dict[str, Column]:
    """Derive rating, underserved flag, opportunity score and tier from demand and gym counts."""
    unserved = f"is_high_demand_area AND {WALKABLE_GYMS_COLUMN} = 0"
    thin_supply = f"{REACHABLE_GYMS_COLUMN} <= {rules.thin_supply_gyms}"
    factor = f"""IF({unserved}, {rules.unserved_factor},
                    IF({thin_supply}, {rules.thin_supply_factor}, 1.0))"""
    return {
        "accessibility_rating": accessibility_rating(rules),
        "is_underserved": expr(f"{unserved} AND {thin_supply}"),
        "opportunity_score": expr(f"demand_score * {factor}"),
        "opportunity_tier": opportunity_tier(rules),
    }


def meters_to_miles(meters: str) -> Column:
    """Convert metres to miles, rounded half up to two decimal places."""
    return expr(f"round({meters} * {MILES_PER_METER}D, 2)")


def _first_match(cases: Iterable[tuple[str, str]]) -> Column:
    return coalesce(*(when(expr(condition), label) for condition, label in cases))
