"""Distance calculations on a spherical Earth."""

from __future__ import annotations

import math

EARTH_RADIUS_M = 6_371_008.8

# Rounding tolerance for chord-length comparisons on the unit sphere, about six micrometres.
# Values within this margin of a threshold are resolved with ``haversine_distance``.
CHORD_MARGIN = 1e-12

POINT = ("longitude", "latitude")
HAS_POINT = "longitude IS NOT NULL AND latitude IS NOT NULL"

# Cartesian coordinates on the unit sphere need no special cases for the poles or the antimeridian.
AXES = ("_x", "_y", "_z")
UNIT_VECTOR = (
    "cos(radians(latitude)) * cos(radians(longitude)) AS _x",
    "cos(radians(latitude)) * sin(radians(longitude)) AS _y",
    "sin(radians(latitude)) AS _z",
)


def haversine_distance(lon_a: str, lat_a: str, lon_b: str, lat_b: str) -> str:
    """Return SQL for the great-circle distance in metres; null if any coordinate is null."""
    haversine = f"""
        pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b}))
          * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"""
    return f"""
        IF(isnull({lon_a} + {lat_a} + {lon_b} + {lat_b}), NULL,
           {2 * EARTH_RADIUS_M}D * asin(least(1D, sqrt({haversine}))))"""


def chord_length(meters: float) -> float:
    """Convert a great-circle distance in metres to a chord length on the unit sphere."""
    return 2 * math.sin(min(max(meters, 0) / EARTH_RADIUS_M, math.pi) / 2)


def vector_norm(template: str) -> str:
    """Return SQL for a vector's norm, given a component template with an ``{axis}`` placeholder."""
    return (
        "sqrt(" + " + ".join(f"pow({template.format(axis=a)}, 2)" for a in AXES) + ")"
    )


def grid_cell_index(coordinate: str, cell_size: float) -> str:
    """Return SQL for the grid cell index of a unit-sphere coordinate along one axis."""
    return f"floor(({coordinate} + 1) / {cell_size!r}D)"
