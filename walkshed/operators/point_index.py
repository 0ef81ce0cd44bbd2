"""A spatial index that expresses exact searches on the sphere as equi-joins.

Targets are assigned to a grid of cubes around the unit sphere, and an origin joins only the few
cubes near it. The cost therefore depends on local density rather than the size of either table.

Two techniques keep dense areas from degenerating into a cross join. Targets and origins are each
deduplicated by location before any join, and dense cubes are subdivided recursively. Each child
cube is summarised as a *bundle*, with a bounding box and totals, which a search expands only if the
box is inconclusive. Subdivision cannot separate rows that share a location and must be returned
individually, so their join key is salted instead. This bounds the number of matches for every
join key.

Base cubes are at level 0, smaller ones at positive levels and larger ones at negative levels.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from walkshed.functions import sphere
from walkshed.functions.sphere import AXES, HAS_POINT, POINT
from walkshed.operators.frames import (
    join_lookup,
    broadcast_if_small,
    with_columns_computed_once,
    repartition_for_compute,
    get_top_n_per_key,
)
from walkshed.sources.scratch import materialize

# Base cube edge length, in search radii. A search intersects 4.6 cubes on average, and at most 8.
BASE_EDGE = 3
# Child cubes along one edge of their parent. A power of two, so that the levels nest exactly.
FAN_OUT = 8
# Target counts above which base cubes and child cubes, respectively, are subdivided.
CROWDED_BASE_CUBE = 2048
CROWDED_SMALL_CUBE = 128
MAX_DEPTH = 8

CUBE_COLUMNS = tuple(f"_cube{axis}" for axis in AXES)
# Distances from an origin: metres and chord length to a target, and min/max chord to a bundle.
DISTANCE_METERS_EXPR = sphere.haversine_distance(*POINT, "_to_lon", "_to_lat")
CHORD_EXPR = (
    "sqrt(" + " + ".join(f"({a} - _to{a}) * ({a} - _to{a})" for a in AXES) + ")"
)
_MIN_DISTANCE_EXPR = sphere.vector_norm(
    "greatest(_low{axis} - {axis}, {axis} - _high{axis}, 0D)"
)
_MAX_DISTANCE_EXPR = sphere.vector_norm(
    "greatest({axis} - _low{axis}, _high{axis} - {axis})"
)


@dataclass(frozen=True)
class PointIndex:
    """A materialized spatial index of targets for the ``radius`` and ``nearest`` operators.

    Origins and targets have ``longitude`` and ``latitude``. An origin matches only targets with
    the same values in the ``by`` columns. ``details`` are the columns returned for a matched
    target; the first is its id, and ties are broken by the lowest id.
    """

    targets: DataFrame
    reach_m: float
    by: tuple[str, ...]
    details: tuple[str, ...]
    depth: int = 0
    cube_count: int = 0
    size_bytes: int = 0
    # Skewed cubes that cannot be subdivided, with their salt bucket counts, keyed by level.
    piles: Mapping[int, DataFrame] = field(default_factory=dict)

    @classmethod
    def of_spots(
        cls,
        points: DataFrame,
        reach_m: float,
        by: Sequence[str] = (),
        weights: Mapping[str, str] | None = None,
        details: Sequence[str] = (),
    ) -> PointIndex:
        """Index one target per distinct location, for summing ``weights`` or finding the nearest."""
        weight_exprs = {"targets": "1L", **(weights or {})}
        aggs = [
            f"sum({value}) AS _weight_{name}" for name, value in weight_exprs.items()
        ]
        if details:
            aggs.append(f"min(struct({', '.join(details)})) AS _target")
        locations = points.filter(HAS_POINT).groupBy(*POINT, *by).agg(*map(expr, aggs))
        return cls._build(locations, reach_m, by, details)

    @classmethod
    def of_rows(
        cls,
        points: DataFrame,
        reach_m: float,
        details: Sequence[str],
        by: Sequence[str] = (),
        nearest: int | None = None,
    ) -> PointIndex:
        """Index one target per row, for searches that return individual targets.

        If ``nearest`` is set, keep only that many ids per location, as no others can be returned.
        """
        points = points.filter(HAS_POINT)
        if nearest is not None:
            points = get_top_n_per_key(
                points, [*POINT, *by], details[:1], nearest, "_no"
            )
        rows = points.select(*POINT, *by, struct(*details).alias("_target"))
        return cls._build(rows, reach_m, by, details)

    @classmethod
    def _build(
        cls,
        points: DataFrame,
        reach_m: float,
        by: Sequence[str],
        details: Sequence[str],
    ) -> PointIndex:
        """Materialize the targets and subdivide dense cubes until none can be split further."""
        targets = materialize(
            points.selectExpr("*", *sphere.UNIT_VECTOR, "0 AS _level")
        )
        index = cls(targets, reach_m, tuple(by), tuple(details))
        attributes = [*by, *(f"_target.{name}" for name in details)]
        row_bytes = (
            f"{8 * (len(targets.columns) + 2 * len(attributes) + 4)}L"
            + "".join(
                f" + coalesce(octet_length(string({column})), 0)"
                for column in attributes
            )
        )
        has_extent = " OR ".join(f"min({axis}) < max({axis})" for axis in AXES)
        key = [*CUBE_COLUMNS, *by]
        while True:
            binned = index.targets.selectExpr("*", *index.cube(index.depth))
            limit = CROWDED_SMALL_CUBE if index.depth else CROWDED_BASE_CUBE
            can_split = has_extent if index.depth < MAX_DEPTH else "false"
            cubes = binned.groupBy(*key).agg(
                expr(f"sum({row_bytes}) AS _bytes"),
                expr(f"ceil(count_if(_level = {index.depth}) / {limit}) AS _lots"),
                expr(f"{can_split} AS _splits"),
            )
            cubes = cubes.selectExpr(
                "*",
                "_lots > 1 AND _splits AS _crowded",
                "_lots > 1 AND NOT _splits AS _piled",
            )
            count, size, needs_split, needs_salting = cubes.selectExpr(
                "count(*)",
                "coalesce(sum(_bytes), 0)",
                "bool_or(_crowded)",
                "bool_or(_piled)",
            ).first()
            if needs_salting:
                skewed_cubes = materialize(cubes.filter("_piled").select(*key, "_lots"))
                index = replace(index, piles={**index.piles, index.depth: skewed_cubes})
            if not needs_split:
                return replace(index, cube_count=count, size_bytes=size)
            subdivided = join_lookup(binned, cubes.filter("_crowded"), key).withColumn(
                "_level", expr("_level + int(_crowded IS TRUE)")
            )
            subdivided = materialize(subdivided.select(*targets.columns))
            index = replace(index, targets=subdivided, depth=index.depth + 1)

    @property
    def spot_key(self) -> list[str]:
        """The location key. Origins with the same key get the same search results."""
        return [*POINT, *self.by]

    def restricted_to(self, targets: DataFrame) -> PointIndex:
        """Return the index restricted to a subset of the rows of ``self.targets``."""
        return replace(self, targets=targets)

    def for_totals(self) -> PointIndex:
        """Return the index without its detail columns, for aggregate-only searches."""
        return replace(self, targets=self.targets.drop("_target"), details=())

    def origins_with_targets(self, origins: DataFrame) -> DataFrame:
        """Return the origins that have at least one matching target, at any distance."""
        if self.by:
            groups = self.targets.select(*self.by).distinct()
            return join_lookup(origins, groups, self.by, "left_semi")
        return origins if self.cube_count else origins.filter("false")

    def edge(self, level: int) -> float:
        """Return the cube edge length at ``level``, relative to the unit sphere."""
        return BASE_EDGE * sphere.chord_length(max(self.reach_m, 1.0)) / FAN_OUT**level

    def cube(self, level: int, name: str = "_cube") -> list[str]:
        """Return SQL expressions for the three grid indices of a point's cube at ``level``."""
        return [
            f"{sphere.grid_cell_index(axis, self.edge(level))} AS {name}{axis}"
            for axis in AXES
        ]

    def meet_targets(self, probes: DataFrame, level: int) -> DataFrame:
        """Join each probe, an (origin, cube) pair, to the targets stored directly in that cube."""
        targets = self.targets.filter(f"_level = {level}").selectExpr(
            f"* EXCEPT (longitude, latitude, {', '.join(AXES)}, _level)",
            "longitude AS _to_lon",
            "latitude AS _to_lat",
            *(f"{axis} AS _to{axis}" for axis in AXES),
            *self.cube(level),
        )
        if level not in self.piles:
            return self._meet(probes, targets)
        key = self._meeting_key(probes)
        skewed_cubes = self.piles[level]
        if key != [*CUBE_COLUMNS, *self.by]:
            skewed_cubes = skewed_cubes.groupBy(*key).agg(F.max("_lots").alias("_lots"))
        probes, targets = (
            join_lookup(rows, skewed_cubes, key)
            .withColumn("_lot", expr(salt))
            .drop("_lots")
            for rows, salt in [
                (probes, "explode(sequence(0L, coalesce(_lots, 1) - 1))"),
                (
                    targets,
                    f"pmod(xxhash64({', '.join(targets.columns)}), coalesce(_lots, 1))",
                ),
            ]
        )
        return self._meet(
            repartition_for_compute(probes, *key, "_lot"), targets, "_lot"
        ).drop("_lot")

    def meet_bundles(self, probes: DataFrame, level: int, step: int = 1) -> DataFrame:
        """Join each probe of a subdivided cube to the bundles ``step`` levels below it.

        ``_near`` and ``_far`` bound the chord distance from the origin to the bundle's targets.
        """
        weights = (name for name in self.targets.columns if name.startswith("_weight_"))
        bundles = (
            self.targets.filter(f"_level > {level}")
            .groupBy(*map(expr, self.cube(level + step, "_inner")), *self.by)
            .agg(
                expr("count(*) AS _rows"),
                *(expr(f"min({axis}) AS _low{axis}") for axis in AXES),
                *(expr(f"max({axis}) AS _high{axis}") for axis in AXES),
                *(expr(f"sum({name}) AS {name}") for name in weights),
            )
            .selectExpr(
                "*", *(f"_inner{a} div {FAN_OUT**step} AS _cube{a}" for a in AXES)
            )
        )
        return with_columns_computed_once(
            self._meet(probes, bundles),
            _near=_MIN_DISTANCE_EXPR,
            _far=_MAX_DISTANCE_EXPR,
        )

    def _meet(
        self, probes: DataFrame, entries: DataFrame, *extra_keys: str
    ) -> DataFrame:
        entries = broadcast_if_small(entries, self.size_bytes)
        return probes.join(entries, [*self._meeting_key(probes), *extra_keys])

    def _meeting_key(self, probes: DataFrame) -> list[str]:
        """Return the join key. Probes without the ``by`` columns match every group in their cube."""
        return [*CUBE_COLUMNS, *(name for name in self.by if name in probes.columns)]


def expand_bundles(bundles: DataFrame, probe_columns: Sequence[str]) -> DataFrame:
    """Convert matched bundles into probes of the child cubes they summarise."""
    child_cube = {f"_cube{axis}": f"_inner{axis} AS _cube{axis}" for axis in AXES}
    return bundles.selectExpr(*(child_cube.get(name, name) for name in probe_columns))
