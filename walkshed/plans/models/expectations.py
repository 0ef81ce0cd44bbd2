"""Model dependencies and data quality check definitions."""

from __future__ import annotations

from typing import NamedTuple

from walkshed.config import AREA_ID, PLACE_ID, RULES, Rules
from walkshed.operators.checks import Check, accepted_values, not_null, unique


class ModelSpec(NamedTuple):
    """A model's primary key column, published view name and upstream models."""

    record_id: str
    view: str
    depends_on: tuple[str, ...] = ()


MODELS = {
    "boundaries": ModelSpec(AREA_ID, "staging_boundaries"),
    "demographics": ModelSpec(AREA_ID, "staging_demographics"),
    "places": ModelSpec(PLACE_ID, "staging_places"),
    "gyms": ModelSpec(PLACE_ID, "intermediate_gyms", ("places",)),
    "demand": ModelSpec(AREA_ID, "intermediate_demand", ("boundaries", "demographics")),
    "mart": ModelSpec(AREA_ID, "mart_opportunities", ("gyms", "demand")),
}
LAYERS = (("boundaries", "demographics", "places"), ("gyms", "demand"), ("mart",))


def build_model_checks(rules: Rules = RULES) -> dict[str, list[Check]]:
    """Return the data quality checks for each model (38 in total)."""
    booleans = (True, False)
    return {
        "boundaries": [unique(AREA_ID), *not_null(AREA_ID, "geography")],
        "demographics": [unique(AREA_ID), *not_null(AREA_ID, "total_population")],
        "places": [
            unique(PLACE_ID),
            *not_null(PLACE_ID, "geography", "latitude", "longitude"),
        ],
        "gyms": [
            unique(PLACE_ID),
            *not_null(PLACE_ID, "display_name", "gym_type", "geography"),
            accepted_values("gym_type", rules.gym_type_labels),
        ],
        "demand": [
            unique(AREA_ID),
            *not_null(AREA_ID, "demand_score", "is_high_demand_area", "geography"),
            accepted_values("is_high_demand_area", booleans),
        ],
        "mart": [
            unique(AREA_ID),
            *not_null(
                AREA_ID,
                "geography",
                "geometry_json",
                "total_population",
                "demand_score",
            ),
            *not_null(
                "gyms_within_1_mile", "gyms_within_half_mile", "accessibility_rating"
            ),
            *not_null("is_underserved", "opportunity_score", "opportunity_tier"),
            accepted_values(
                "accessibility_rating", (rating.label for rating in rules.ratings)
            ),
            accepted_values("is_underserved", booleans),
            accepted_values("opportunity_tier", (tier.label for tier in rules.tiers)),
        ],
    }
