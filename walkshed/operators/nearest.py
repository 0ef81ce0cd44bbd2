"""Exact nearest-neighbour search with no distance limit.

A radius join gives most origins an upper bound on their search distance. The rest traverse the
index from the root, at each level pruning the bundles that cannot contain a closer target (branch
and bound, after Roussopoulos, Kelley and Vincent, 1995). A distant city therefore costs a few
bounding-box comparisons rather than one comparison per target.

Origins are scanned more than once, so they should be materialized or cheap to compute.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr, monotonically_increasing_id

from walkshed.functions import sphere
from walkshed.functions.sphere import AXES, CHORD_MARGIN
from walkshed.operators.frames import (
    join_lookup,
    core_count,
    repartition_for_compute,
    get_top_n_per_key,
    union_all,
)
from walkshed.operators.point_index import (
    CHORD_EXPR,
    CUBE_COLUMNS,
    FAN_OUT,
    DISTANCE_METERS_EXPR,
    PointIndex,
    expand_bundles,
)
from walkshed.operators.radius import (
    Totals,
    find_targets_in_range,
    build_probes,
    get_distinct_locations,
    sums,
    fill_missing_totals,
)
from walkshed.sources.scratch import materialize

# Origins in the same cube at this level share one traversal from the root down to it.
_SHARED_LEVEL = -1
# Up to this many occupied cubes, the shared traversal is done in a single step.
FEW_CUBES = 2048
# Up to this many (origin, occupied cube) pairs, sharing costs more in shuffles than it saves.
FEW_MEETINGS = 100_000
_FEWEST_SPOTS_PER_TASK = 500
_MOST_SPOTS_PER_TASK = 200_000


def with_nearest(
    origins: DataFrame, index: PointIndex, totals: Totals | None = None
) -> DataFrame:
    """Add the details and ``distance_meters`` of the nearest target, and any ``totals``.

    The first pass aggregates only numeric columns over the many pairs in range, so Spark can use
    hash aggregation; selecting details there would force a sort. A second pass, bounded by the
    minimum distance found, fetches the nearest target and any ties.
    """
    totals, key = totals or {}, index.spot_key
    bound = expr(f"min(_far) + {CHORD_MARGIN}D AS _bound")
    locations = _with_location_id(
        _find_nearby_targets(origins, index, totals)
        .groupBy(*key)
        .agg(bound, *sums(totals))
    )
    probes = build_probes(locations.filter("_bound IS NOT NULL"), index, "_bound")
    remote = locations.filter("_bound IS NULL").drop("_bound")
    if remote_count := remote.count():
        probes = probes.unionByName(_remote_probes(remote, remote_count, index, 1))
    best = expr("min(struct(_meters, _target)) AS _best")
    nearest = (
        _find_candidates(probes, remote.columns, index, 1)
        .groupBy(*remote.columns)
        .agg(best)
    )
    nearest = nearest.selectExpr(
        *key, *totals, "_best._target.*", "_best._meters AS distance_meters"
    )
    return fill_missing_totals(join_lookup(origins, nearest, key), totals)


def with_k_nearest(
    origins: DataFrame, index: PointIndex, count: int, name: str
) -> DataFrame:
    """Add an array of the ``count`` nearest targets sorted by distance, or null if there are none.

    Each entry holds the target's ``distance_meters`` and its details.
    """
    key = index.spot_key
    fields = ", ".join(f"_target.{detail} AS {detail}" for detail in index.details)
    entry = f"IF(_target IS NULL, NULL, struct(_meters AS distance_meters, {fields}))"

    def collect_nearest(
        candidates: DataFrame, location_columns: Sequence[str]
    ) -> DataFrame:
        top_k = get_top_n_per_key(
            candidates,
            location_columns,
            [asc_nulls_last("_meters"), "_target"],
            count,
            "_no",
        )
        return top_k.groupBy(*location_columns).agg(
            expr(f"sort_array(collect_list({entry})) AS {name}")
        )

    nearest = _with_location_id(
        collect_nearest(_find_nearby_targets(origins, index, {}), key)
    )
    remote = nearest.filter(f"size({name}) < {count}").drop(name)
    if remote_count := remote.count():
        probes = _remote_probes(remote, remote_count, index, count)
        remote_nearest = collect_nearest(
            _find_candidates(probes, remote.columns, index, count), remote.columns
        )
        nearest = nearest.filter(f"size({name}) = {count}").unionByName(remote_nearest)
    return join_lookup(origins, nearest.drop("_spot"), key)


def _with_location_id(locations: DataFrame) -> DataFrame:
    """Add a ``_spot`` id and materialize. Windowing by coordinates would need another shuffle."""
    return materialize(locations.withColumn("_spot", monotonically_increasing_id()))


def _find_nearby_targets(
    origins: DataFrame, index: PointIndex, totals: Totals
) -> DataFrame:
    """Return each location's matches in range, plus a placeholder row to keep unmatched ones."""
    locations = get_distinct_locations(origins, index)
    return union_all(
        [find_targets_in_range(locations, index, totals), locations], allow_missing=True
    )


def _find_candidates(
    probes: DataFrame, location_columns: Sequence[str], index: PointIndex, count: int
) -> DataFrame:
    """Resolve base-cube probes to a few candidates per location, including its ``count`` nearest."""
    candidates = []
    for level in range(index.depth + 1):
        matches = index.meet_targets(probes, level).filter(f"{CHORD_EXPR} <= _bound")
        candidates.append(
            matches.selectExpr(
                *location_columns, f"{DISTANCE_METERS_EXPR} AS _meters", "_target"
            )
        )
        if level < index.depth:
            bundles = _prune_bundles(
                index.meet_bundles(probes, level), ["_spot"], count
            )
            probes = expand_bundles(bundles, probes.columns)
    return union_all(candidates)


def _remote_probes(
    locations: DataFrame, location_count: int, index: PointIndex, count: int
) -> DataFrame:
    """Pair each location with a ``_bound`` and the base cubes that may hold its ``count`` nearest."""
    # The search is compute-heavy relative to its input size, so set the task count explicitly.
    usable_cores = min(core_count(locations), location_count / _FEWEST_SPOTS_PER_TASK)
    num_partitions = math.ceil(max(usable_cores, location_count / _MOST_SPOTS_PER_TASK))
    vectors = locations.selectExpr("*", *sphere.UNIT_VECTOR)
    if location_count * index.cube_count <= FEW_MEETINGS:
        start_level, probes = _root_probes(vectors, index)
    else:
        start_level = _SHARED_LEVEL
        probes = _shared_descent(vectors, index, count)
    probes = probes.select(*vectors.columns, *CUBE_COLUMNS, "_bound").repartition(
        num_partitions, "_spot"
    )
    bundles = _prune_bundles(
        index.meet_bundles(probes, start_level, step=-start_level), ["_spot"], count
    )
    return expand_bundles(bundles, probes.columns)


def _root_probes(query_points: DataFrame, index: PointIndex) -> tuple[int, DataFrame]:
    """Return the root level, where one cube contains the whole sphere, and its unbounded probes."""
    root_level = (
        min(-math.floor(math.log(2 / index.edge(0), FAN_OUT)), _SHARED_LEVEL) - 1
    )
    return root_level, query_points.selectExpr(
        "*", *index.cube(root_level), "double('inf') AS _bound"
    )


def _shared_descent(locations: DataFrame, index: PointIndex, count: int) -> DataFrame:
    """Pair locations with candidate cubes at the shared level, traversing once per origin cube."""
    locations = locations.selectExpr("*", *index.cube(_SHARED_LEVEL, "_home"))
    origin_key = [*(f"_home{axis}" for axis in AXES), *index.by]
    origin_cubes = locations.groupBy(*origin_key).agg(
        expr(f"{sphere.vector_norm('max({axis}) - min({axis})')} AS _spread"),
        *(expr(f"(min({axis}) + max({axis})) / 2 AS {axis}") for axis in AXES),
    )
    root_level, probes = _root_probes(origin_cubes, index)
    if index.cube_count <= FEW_CUBES:
        step = _SHARED_LEVEL - root_level
    else:
        step = 1
        probes = repartition_for_compute(probes, *origin_key)
    for level in range(root_level, _SHARED_LEVEL, step):
        bundles = _prune_bundles(
            index.meet_bundles(probes, level, step), origin_key, count, "_spread"
        )
        probes = expand_bundles(bundles, probes.columns)
    return join_lookup(
        locations,
        probes.select(*origin_key, *CUBE_COLUMNS, "_bound"),
        origin_key,
        "inner",
    )


def _prune_bundles(
    bundles: DataFrame, query_key: Sequence[str], count: int, spread: str = "0D"
) -> DataFrame:
    """Tighten each query's ``_bound`` and drop the bundles whose minimum distance exceeds it.

    The bound is a distance known to contain ``count`` targets, widened by the ``spread`` of the
    origins that the query represents.
    """
    partition_by = f"PARTITION BY {', '.join(query_key)}"
    has_k_targets = (
        "true"
        if count == 1
        else f"sum(_rows) OVER ({partition_by} ORDER BY _far) >= {count}"
    )
    new_bound = f"least(_bound, min(_certain) OVER ({partition_by}) + {spread} + {CHORD_MARGIN}D)"
    return (
        bundles.filter("_near <= _bound")
        .withColumn("_certain", expr(f"IF({has_k_targets}, _far, NULL)"))
        .withColumn("_bound", expr(new_bound))
        .filter("_near <= _bound")
    )
