"""Single-linkage clustering of points without enumerating all point pairs.

Space is partitioned into cubes small enough that all points in a cube are within the distance
threshold, so only links between neighbouring cubes need checking. Bounding boxes resolve most
pairs. The rest are subdivided until they are resolved or have few enough points to compare directly.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from walkshed.functions import sphere
from walkshed.functions.sphere import AXES, CHORD_MARGIN
from walkshed.operators.components import connected_components
from walkshed.operators.frames import join_lookup, union_all
from walkshed.sources.scratch import materialize

# Unresolved cube pairs are compared point by point once none needs more comparisons than this.
DIRECT_COMPARISONS = 4096
_FAN_OUT = 4
_MAX_REFINEMENTS = 12
# Linked cubes are at most two apart along each axis. Blocks of cubes serve as the join key.
_NEIGHBOURHOOD = 2
_BLOCK_SIZE = 16


def cluster_single_linkage(
    points: DataFrame,
    threshold_m: float,
    by: Sequence[str] = (),
    keep_lone: bool = True,
) -> DataFrame:
    """Add a cluster ID, ``chain``, shared by points connected by links of at most ``threshold_m``.

    Only points with equal ``by`` columns are linked. Isolated points get a null ``chain``, or are
    dropped if ``keep_lone`` is false. ``points`` must have non-null coordinates and is read several
    times.
    """
    cube_size = (sphere.chord_length(threshold_m) - CHORD_MARGIN) / math.sqrt(3)
    if cube_size <= 0:
        raise ValueError("the step must be a positive distance")
    points_xyz = points.selectExpr("*", *sphere.UNIT_VECTOR)
    cubes = materialize(_summarize_cubes(points_xyz, by, cube_size))
    links = materialize(_links(points_xyz, cubes, by, cube_size, threshold_m))

    components = connected_components(
        links.selectExpr(
            f"{_cube_node_id('root_a', by)} AS a", f"{_cube_node_id('root_b', by)} AS b"
        )
    )
    clusters = materialize(
        links.selectExpr(*by, "explode(array(root_a, root_b)) AS cube")
        .union(cubes.filter("box.points > 1").select(*by, "cube"))
        .distinct()
        .selectExpr("*", f"{_cube_node_id('cube', by)} AS node")
        .join(components, "node", "left")
        .selectExpr(*by, "cube", "coalesce(component, node) AS chain")
    )
    points_with_cube = points_xyz.selectExpr("*", f"{_cube(cube_size)} AS cube")
    clustered = join_lookup(
        points_with_cube, clusters, [*by, "cube"], "left" if keep_lone else "inner"
    )
    return clustered.select(*points.columns, "chain")


def _per_axis_struct(value: str) -> str:
    return (
        "named_struct("
        + ", ".join(f"'{a}', {value.format(axis=a)}" for a in AXES)
        + ")"
    )


def _cube(cube_size: float) -> str:
    return _per_axis_struct(sphere.grid_cell_index("{axis}", cube_size))


def _cube_node_id(cube_col: str, by: Sequence[str]) -> str:
    """Return SQL for a cube's string ID, prefixed by region so neighbours sort close together."""
    parts = [f"{cube_col}.{axis} div 256" for axis in AXES] + [
        f"{cube_col}.{axis}" for axis in AXES
    ]
    if by:
        parts.append(f"to_json(struct({', '.join(by)}))")
    return f"concat_ws(',', {', '.join(parts)})"


def _summarize_cubes(
    points_xyz: DataFrame, by: Sequence[str], cube_size: float
) -> DataFrame:
    """Return each occupied ``cube`` with its point count and bounding box in a ``box`` struct."""
    bounds = ", ".join(
        f"min({axis}) AS low{axis}, max({axis}) AS high{axis}" for axis in AXES
    )
    return points_xyz.groupBy(*by, expr(f"{_cube(cube_size)} AS cube")).agg(
        expr(f"struct(count(*) AS points, {bounds}) AS box")
    )


def _find_neighbour_pairs(cubes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return unique candidate cube pairs by joining on blocks with a bounded number of cubes."""
    replicated_cubes = cubes.selectExpr(*by, "cube AS cube_a", "box AS box_a")
    for axis in AXES:
        first, last = (
            f"(cube_a.{axis} {sign} {_NEIGHBOURHOOD}) div {_BLOCK_SIZE}"
            for sign in "-+"
        )
        replicated_cubes = replicated_cubes.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS block{axis}"
        )
    base_cubes = cubes.selectExpr(
        *by,
        "cube AS cube_b",
        "box AS box_b",
        *(f"cube.{axis} div {_BLOCK_SIZE} AS block{axis}" for axis in AXES),
    )
    return (
        replicated_cubes.join(
            base_cubes.hint("merge"), [*(f"block{axis}" for axis in AXES), *by]
        )
        .filter("cube_a < cube_b")
        .selectExpr("*", "cube_a AS root_a", "cube_b AS root_b")
    )


def _links(
    points_xyz: DataFrame,
    cubes: DataFrame,
    by: Sequence[str],
    cube_size: float,
    threshold_m: float,
) -> DataFrame:
    """Return cube pairs (``root_a``, ``root_b``) whose closest points are within ``threshold_m``."""
    chord_threshold = sphere.chord_length(threshold_m)
    min_box_distance = sphere.vector_norm(
        "greatest(box_a.low{axis} - box_b.high{axis}, box_b.low{axis} - box_a.high{axis}, 0D)"
    )
    max_box_distance = sphere.vector_norm(
        "greatest(box_a.high{axis} - box_b.low{axis}, box_b.high{axis} - box_a.low{axis})"
    )
    root_keys = [*by, "root_a", "root_b"]
    pairs = _find_neighbour_pairs(cubes, by)
    links = []
    for refinements_left in range(_MAX_REFINEMENTS, -1, -1):
        pairs = materialize(
            pairs.filter(
                f"{min_box_distance} <= {chord_threshold + CHORD_MARGIN!r}D"
            ).selectExpr(
                *root_keys,
                "cube_a",
                "cube_b",
                f"{max_box_distance} < {chord_threshold - CHORD_MARGIN!r}D AS linked",
                "double(box_a.points) * box_b.points AS comparisons",
            )
        )
        links.append(pairs.filter("linked").select(*root_keys))
        unresolved_pairs = pairs.filter("NOT linked").join(
            links[-1], root_keys, "left_anti"
        )
        max_comparisons = unresolved_pairs.agg(F.max("comparisons")).first()[0]
        if max_comparisons is None:
            break
        unresolved_cubes = unresolved_pairs.selectExpr(
            *by, "explode(array(cube_a, cube_b)) AS parent"
        ).distinct()
        candidate_points = join_lookup(
            points_xyz.selectExpr("*", f"{_cube(cube_size)} AS parent"),
            unresolved_cubes,
            [*by, "parent"],
            "semi",
        )
        if max_comparisons <= DIRECT_COMPARISONS or not refinements_left:
            distinct_points = candidate_points.select(
                *by, "parent", "longitude", "latitude"
            ).distinct()
            distance_expr = sphere.haversine_distance(
                "longitude_a", "latitude_a", "longitude_b", "latitude_b"
            )
            linked_pairs = _expand_cube_pairs(
                unresolved_pairs, distinct_points, by
            ).filter(f"{distance_expr} <= {float(threshold_m)!r}D")
            links.append(linked_pairs.select(*root_keys))
            break
        cube_size /= _FAN_OUT
        pairs = _expand_cube_pairs(
            unresolved_pairs,
            _summarize_cubes(candidate_points, [*by, "parent"], cube_size),
            by,
        )
    return union_all(links).distinct()


def _expand_cube_pairs(
    pairs: DataFrame, children: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Expand each cube pair into all pairs of its ``children``, joining each side on ``parent``."""
    pairs = pairs.selectExpr(
        *by, "root_a", "root_b", "cube_a AS parent_a", "cube_b AS parent_b"
    )
    for side in "ab":
        aliases = {
            name: f"{name}_{side}" for name in children.columns if name not in by
        }
        pairs = pairs.join(
            children.withColumnsRenamed(aliases), [*by, f"parent_{side}"]
        )
    return pairs
