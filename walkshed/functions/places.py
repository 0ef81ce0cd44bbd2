"""Expressions that classify flattened places by location, operating status and category."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, create_map, lit, lower, try_element_at

from walkshed.config import RULES, Box, Rules

# Flattened column name -> (SQL type, path in the nested source record).
PLACE_FIELDS = {
    "place_id": ("string", "id"),
    "place_name": ("string", "names.primary"),
    "common_name": ("string", "names.common[0].primary"),
    "primary_category": ("string", "categories.primary"),
    "basic_category": ("string", "basic_category"),
    "address": ("string", "addresses[0].freeform"),
    "phone": ("string", "phones[0]"),
    "website": ("string", "websites[0]"),
    "operating_status": ("string", "operating_status"),
    "confidence_score": ("double", "confidence"),
    "longitude": ("double", "geometry.lon"),
    "latitude": ("double", "geometry.lat"),
}

WORLD = Box(-180.0, 180.0, -90.0, 90.0)


def nested_field(path: str) -> str:
    """Extract the value at a ``PLACE_FIELDS`` path. Empty arrays return null instead of raising."""
    array_path, subscript, suffix = path.partition("[0]")
    return f"get({array_path}{suffix}, 0)" if subscript else path


def in_box(bbox: Box) -> Column:
    """Check whether the point is within the bounding box, including its edges."""
    return col("longitude").between(bbox.min_lon, bbox.max_lon) & col(
        "latitude"
    ).between(bbox.min_lat, bbox.max_lat)


def is_located() -> Column:
    """Check whether both coordinates are non-null and in range."""
    return in_box(WORLD)


def is_closed(rules: Rules = RULES) -> Column:
    """Check whether the operating status is closed. Null or unknown statuses count as open."""
    return lower("operating_status").isin(*rules.closed_statuses).eqNullSafe(True)


def is_fitness(rules: Rules = RULES) -> Column:
    """Check whether the basic or primary category is fitness-related."""
    matches_basic = lower("basic_category").isin(
        *(category for category, _ in rules.gym_types)
    )
    primary_category = lower("primary_category")
    return reduce(
        or_, (primary_category.contains(w) for w in rules.gym_words), matches_basic
    ).eqNullSafe(True)


def is_gym(rules: Rules = RULES) -> Column:
    """Check whether the place has valid coordinates, is fitness-related and is not closed."""
    return is_located() & is_fitness(rules) & ~is_closed(rules)


def gym_type(rules: Rules = RULES) -> Column:
    """Map the basic category to a gym type label, falling back to ``rules.other_gym_type``."""
    label_map = create_map(*(lit(text) for pair in rules.gym_types for text in pair))
    label = try_element_at(label_map, lower("basic_category"))
    return coalesce(label, lit(rules.other_gym_type))
