"""Business configuration for gym classification, demand scoring and area filtering."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, fields
from decimal import Decimal
from numbers import Number
from typing import Any, NamedTuple

AREA_ID = "census_block_group"
PLACE_ID = "place_id"

HALF_MILE_M = 804
MILE_M = 1609
MILES_PER_METER = 0.000621371

# These two areas extend far into water, so their centroids are not where their residents live.
WATER_AREAS = ("060750179021", "060750601001")

HIGH_OPPORTUNITY = "High Opportunity"
MEDIUM_OPPORTUNITY = "Medium Opportunity"


class Box(NamedTuple):
    """Inclusive longitude and latitude bounds."""

    min_lon: float
    max_lon: float
    min_lat: float
    max_lat: float


@dataclass(frozen=True)
class Region:
    """A county for filtering areas and a bounding box for filtering places."""

    state: str
    county: str
    box: Box

    def __str__(self) -> str:
        return (
            f"{self.county}, {self.state}, box {[float(bound) for bound in self.box]}"
        )


CITY = Region("CA", "San Francisco County", Box(-122.52, -122.35, 37.70, 37.84))


class Rating(NamedTuple):
    """An accessibility rating and the minimum gym counts it requires."""

    label: str
    min_walkable: int = 0
    min_reachable: int = 0


class Tier(NamedTuple):
    """An opportunity tier and its thresholds for demand and walkable gym count."""

    label: str
    min_demand: int | None = None
    min_walkable: int = 0
    max_walkable: int | None = None


@dataclass(frozen=True)
class Rules:
    """Classification and scoring rules. Lists are evaluated in order and the first match wins."""

    # Basic categories classified as gyms, each paired with its gym type label.
    gym_types: tuple[tuple[str, str], ...] = (
        ("gym", "Traditional Gym"),
        ("fitness_studio", "Boutique Fitness"),
        ("sport_fitness_facility", "Sports Facility"),
    )
    # Primary category keywords that classify any other place as a gym, and its fallback label.
    gym_words: tuple[str, ...] = ("fitness", "gym")
    other_gym_type: str = "Other Fitness"
    closed_statuses: tuple[str, ...] = ("closed",)

    # Census age bands (male, then female) that make up the prime gym-going cohort.
    cohort_bands: tuple[int, ...] = (
        7,
        8,
        9,
        10,
        11,
        12,
        13,
        31,
        32,
        33,
        34,
        35,
        36,
        37,
    )

    # Demand weights per prime-age resident, per $1,000 of income and per employed resident.
    cohort_weight: Decimal = Decimal("0.4")
    income_weight: Decimal = Decimal("0.3")
    employed_weight: Decimal = Decimal("0.3")

    # An area has high demand when it exceeds all three thresholds.
    high_cohort: int = 500
    high_income: int = 75000
    high_employed: int = 300

    # Maximum distances, in meters, for a gym to count as walkable and as reachable.
    walk_m: float = HALF_MILE_M
    reach_m: float = MILE_M
    # Distances are measured from the area centroid, either planar (lon/lat degrees) or spherical.
    spherical_centroids: bool = False

    # Demand multipliers for high-demand areas with no walkable gym, and for low-supply areas.
    unserved_factor: Decimal = Decimal("2.0")
    thin_supply_factor: Decimal = Decimal("1.5")
    thin_supply_gyms: int = 1

    ratings: tuple[Rating, ...] = (
        Rating("Excellent", min_walkable=3),
        Rating("Good", min_walkable=1),
        Rating("Fair", min_reachable=2),
        Rating("Poor", min_reachable=1),
        Rating("Very Poor"),
    )
    tiers: tuple[Tier, ...] = (
        Tier(HIGH_OPPORTUNITY, min_demand=450, max_walkable=2),
        Tier(MEDIUM_OPPORTUNITY, min_demand=350, max_walkable=5),
        Tier(MEDIUM_OPPORTUNITY, min_demand=550, max_walkable=8),
        Tier("Saturated", min_walkable=15),
        Tier("Low Priority"),
    )

    def __post_init__(self) -> None:
        for field in fields(self):
            is_number = isinstance(getattr(self, field.name), Number)
            if isinstance(field.default, Number) and not is_number:
                raise ValueError(f"{field.name} must be a number")
        if not 0 < self.walk_m <= self.reach_m:
            raise ValueError("walk_m must be positive and at most reach_m")
        terms = [*dict(self.gym_types), *self.gym_words, *self.closed_statuses]
        if any(term != term.lower() for term in terms):
            raise ValueError(
                "categories, words and statuses must be given in lower case"
            )

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> Rules:
        """Build rules by overriding the defaults with settings deserialized from JSON."""
        converters = {
            "gym_types": lambda types: tuple(types.items()),
            "ratings": lambda entries: tuple(Rating(**entry) for entry in entries),
            "tiers": lambda entries: tuple(Tier(**entry) for entry in entries),
            **dict.fromkeys(
                ["walk_m", "reach_m"], lambda m: float(m) if type(m) is Decimal else m
            ),
        }

        def list_to_tuple(value: Any) -> Any:
            return tuple(value) if isinstance(value, list) else value

        return cls(
            **{
                name: converters.get(name, list_to_tuple)(value)
                for name, value in settings.items()
            }
        )

    @classmethod
    def from_json(cls, text: str) -> Rules:
        """Build rules from a JSON object of overrides, parsing floats as exact decimals."""
        return cls.from_settings(json.loads(text, parse_float=Decimal))

    def to_json(self) -> str:
        """Serialize all settings in the format that ``from_json`` reads."""
        settings = vars(self) | {
            "gym_types": dict(self.gym_types),
            "ratings": [rating._asdict() for rating in self.ratings],
            "tiers": [tier._asdict() for tier in self.tiers],
        }
        members = (
            f'"{name}": {value if isinstance(value, Decimal) else json.dumps(value, default=float)}'
            for name, value in settings.items()
        )
        return f"{{{', '.join(members)}}}"

    @property
    def gym_type_labels(self) -> tuple[str, ...]:
        """All distinct gym type labels, including the fallback."""
        return tuple(
            dict.fromkeys(
                [*(label for _, label in self.gym_types), self.other_gym_type]
            )
        )


RULES = Rules()


@dataclass(frozen=True)
class Filters:
    """User-selected area filters. ``None`` disables a filter."""

    tiers: tuple[str, ...] | None = None
    min_population: int = 0
    max_miles: float | None = None
    excluded_ids: tuple[str, ...] = WATER_AREAS


DEFAULT_FILTERS = Filters()
