"""Radius searches that aggregate or list the targets within a distance of each origin.

Origins are scanned more than once, so they should be materialized or cheap to compute.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from walkshed.functions import sphere
from walkshed.functions.sphere import AXES, CHORD_MARGIN, HAS_POINT, POINT
from walkshed.operators.frames import (
    join_lookup,
    broadcast_if_small,
    repartition_for_compute,
    union_all,
)
from walkshed.operators.point_index import (
    CHORD_EXPR,
    CUBE_COLUMNS,
    DISTANCE_METERS_EXPR,
    PointIndex,
    expand_bundles,
)

_CUBES_IN_RANGE = 8


class RadiusTotal(NamedTuple):
    """The sum of a weight over the targets within ``meters``. Defaults to a target count."""

    meters: float
    weight: str = "targets"


Totals = Mapping[str, RadiusTotal]


def with_totals(origins: DataFrame, index: PointIndex, totals: Totals) -> DataFrame:
    """Add one column per total; 0 for origins with no targets in range or no coordinates."""
    if not totals:
        return origins
    matches = find_targets_in_range(
        get_distinct_locations(origins, index), index, totals
    )
    per_location = matches.groupBy(*index.spot_key).agg(*sums(totals))
    return fill_missing_totals(
        join_lookup(origins, per_location, index.spot_key), totals
    )


def totals_by_group(origins: DataFrame, index: PointIndex, totals: Totals) -> DataFrame:
    """Return totals per origin and nearby target group. Origins must not have the ``by`` columns.

    Every group in range is included; a few just out of range may appear with totals of 0. Each
    location is searched once for all groups, and group values come from the matched targets.
    """
    locations = repartition_for_compute(
        origins.filter(HAS_POINT).select(*POINT).distinct(), *POINT
    )
    per_group = (
        find_targets_in_range(locations, index, totals)
        .groupBy(*index.spot_key)
        .agg(*sums(totals))
    )
    return fill_missing_totals(
        join_lookup(origins, per_group.hint("merge"), POINT, "inner"), totals
    )


def find_pairs_in_range(
    origins: DataFrame, index: PointIndex, distance_band: tuple[str, str] | None = None
) -> DataFrame:
    """Return every origin-target pair in range, with target details and ``distance_meters``.

    ``distance_band`` names the two origin columns holding the minimum and maximum distance.
    Bundles that do not overlap the band are not expanded.
    """
    in_band = overlaps_band = "true"
    if distance_band:
        inner, outer = (
            f"2 * sin({meters} / {2 * sphere.EARTH_RADIUS_M}D)"
            for meters in distance_band
        )
        overlaps_band = (
            f"_far >= {inner} - {CHORD_MARGIN}D AND _near <= {outer} + {CHORD_MARGIN}D"
        )
        in_band = f"distance_meters BETWEEN {distance_band[0]} AND {distance_band[1]}"
    origins = repartition_for_compute(origins.filter(HAS_POINT), *origins.columns)
    probes, results = _probes(origins, index), []
    for level in range(index.depth + 1):
        results.append(
            _join_nearby_targets(probes, index, level)
            .selectExpr(
                *origins.columns,
                "_target.*",
                f"{DISTANCE_METERS_EXPR} AS distance_meters",
            )
            .filter(f"distance_meters <= {index.reach_m} AND {in_band}")
        )
        if level < index.depth:
            bundles = index.meet_bundles(probes, level).filter(
                _bundle_touches(index.reach_m)
            )
            probes = expand_bundles(bundles.filter(overlaps_band), probes.columns)
    return union_all(results)


def prefilter_origins(origins: DataFrame, index: PointIndex) -> DataFrame:
    """Return all origins with a target in range, plus a few false positives.

    The origins are not shuffled when the index is small enough to broadcast.
    """
    vectors = origins.filter(HAS_POINT).selectExpr("*", *sphere.UNIT_VECTOR)
    return (
        vectors.selectExpr("*", *index.cube(0))
        .join(_find_cubes_in_range(index), [*CUBE_COLUMNS, *index.by], "left_semi")
        .select(*origins.columns)
    )


def _find_cubes_in_range(index: PointIndex) -> DataFrame:
    """Return the base cubes within range of each target group."""
    cubes = _probes(index.targets.select(*index.spot_key), index).select(
        *CUBE_COLUMNS, *index.by
    )
    return broadcast_if_small(cubes.distinct(), _CUBES_IN_RANGE * index.size_bytes)


def get_distinct_locations(origins: DataFrame, index: PointIndex) -> DataFrame:
    """Return the distinct location keys of the origins."""
    key = index.spot_key
    return repartition_for_compute(
        origins.filter(HAS_POINT).select(*key).distinct(), *key
    )


def find_targets_in_range(
    locations: DataFrame, index: PointIndex, totals: Totals
) -> DataFrame:
    """Return the targets and bundles in range of each location, with their contributions to totals.

    A bundle is expanded only if it may straddle the radius of a total. An unexpanded bundle has no
    ``_target``, and its ``_meters`` is a strict lower bound for its targets. ``_far`` is an upper
    bound on the chord distance to a row's targets. Locations without the ``by`` columns match
    every group.
    """
    if any(total.meters > index.reach_m for total in totals.values()):
        raise ValueError(f"the index reaches only {index.reach_m} metres")
    radii = sorted({total.meters for total in totals.values()})
    crosses_radius = " OR ".join(
        f"({_bundle_touches(m)} AND NOT {_bundle_within(m)})" for m in radii
    )
    min_meters = f"(_near - {CHORD_MARGIN}D) * {sphere.EARTH_RADIUS_M}D"
    key = index.spot_key
    target_columns = ["_target"] if index.details else []

    def select_contributions(
        matches: DataFrame, within: Callable[[float], str], *columns: str
    ) -> DataFrame:
        in_range_flags = (
            f"{within(meters)} AS _inside_{n}" for n, meters in enumerate(radii)
        )
        contributions = (
            f"IF(_inside_{radii.index(total.meters)}, _weight_{total.weight}, NULL) AS {name}"
            for name, total in totals.items()
        )
        return matches.selectExpr("*", *in_range_flags).selectExpr(
            *key, *columns, *contributions
        )

    probes, results = _probes(locations, index), []
    probe_columns = list(dict.fromkeys([*probes.columns, *index.by]))
    for level in range(index.depth + 1):
        targets = _join_nearby_targets(probes, index, level).selectExpr(
            "*", f"{CHORD_EXPR} AS _chord"
        )
        distance_exprs = f"{DISTANCE_METERS_EXPR} AS _meters", "_chord AS _far"
        results.append(
            select_contributions(
                targets, _target_within, *distance_exprs, *target_columns
            )
        )
        if level == index.depth:
            break
        bundles = index.meet_bundles(probes, level).filter(
            _bundle_touches(index.reach_m)
        )
        unexpanded = bundles.filter(f"NOT ({crosses_radius})") if totals else bundles
        results.append(
            select_contributions(
                unexpanded, _bundle_within, f"{min_meters} AS _meters", "_far"
            )
        )
        if not totals:
            break
        probes = expand_bundles(bundles.filter(crosses_radius), probe_columns)
    return union_all(results, allow_missing=True)


def sums(totals: Totals) -> list[Column]:
    """Return the aggregates that sum the contributions from ``find_targets_in_range``."""
    return [expr(f"sum({name}) AS {name}") for name in totals]


def fill_missing_totals(rows: DataFrame, totals: Totals) -> DataFrame:
    """Replace null totals with 0."""
    return rows.withColumns({name: expr(f"coalesce({name}, 0)") for name in totals})


def build_probes(origins: DataFrame, index: PointIndex, chord: str) -> DataFrame:
    """Explode each origin into one row per base cube that may lie within ``chord`` distance."""
    probes = origins.selectExpr("*", *sphere.UNIT_VECTOR)
    for axis in AXES:
        first, last = (
            sphere.grid_cell_index(f"{axis} {sign} {chord}", index.edge(0))
            for sign in "-+"
        )
        probes = probes.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS _cube{axis}"
        )
    return probes


def _probes(origins: DataFrame, index: PointIndex) -> DataFrame:
    """Explode each origin into one row per base cube that may lie within the search radius."""
    return build_probes(
        origins, index, f"{sphere.chord_length(index.reach_m) + CHORD_MARGIN!r}D"
    )


def _join_nearby_targets(probes: DataFrame, index: PointIndex, level: int) -> DataFrame:
    max_chord = sphere.chord_length(index.reach_m) + CHORD_MARGIN
    return index.meet_targets(probes, level).filter(f"{CHORD_EXPR} <= {max_chord!r}D")


def _target_within(meters: float) -> str:
    """Build a predicate for targets within ``meters``, using haversine only near the boundary."""
    limit = f"{sphere.chord_length(meters)!r}D"
    return f"IF(abs(_chord - {limit}) > {CHORD_MARGIN}D, _chord < {limit}, {DISTANCE_METERS_EXPR} <= {meters})"


def _bundle_touches(meters: float) -> str:
    return f"_near <= {sphere.chord_length(meters) + CHORD_MARGIN!r}D"


def _bundle_within(meters: float) -> str:
    return f"_far < {sphere.chord_length(meters) - CHORD_MARGIN!r}D"
