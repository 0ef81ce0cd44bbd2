"""Compute the full distance matrix between two point sets, for jobs that need every pair."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walkshed.functions import sphere
from walkshed.operators.frames import core_count
from walkshed.operators.ordered import with_rank
from walkshed.sources.scratch import materialize

PAIRS_PER_TASK = 2_000_000


def distance_matrix(
    origins: DataFrame,
    origin_id: str,
    targets: DataFrame,
    target_id: str,
    rank_col: str,
) -> DataFrame:
    """Return all origin-target pairs with ``distance_meters``, ranked per origin in ``rank_col``.

    The matrix is partitioned into tiles with a bounded number of pairs, and both sides are shuffled
    by tile. Nothing is broadcast, so either side may be large.
    """
    origins = materialize(origins.select(origin_id, "longitude", "latitude").dropna())
    targets = materialize(
        targets.selectExpr(
            target_id, "longitude AS to_lon", "latitude AS to_lat"
        ).dropna()
    )
    origin_count = origins.count()
    target_count = targets.count()
    num_tiles = max(
        math.ceil(origin_count * target_count / PAIRS_PER_TASK), core_count(origins)
    )
    # Square tiles minimise replication of both sides.
    num_tile_rows = min(
        num_tiles,
        max(1, round(math.sqrt(num_tiles * origin_count / max(target_count, 1)))),
    )
    grid_shape = {
        "tile_row": num_tile_rows,
        "tile_column": math.ceil(num_tiles / num_tile_rows),
    }

    def partition_by_tile(
        points: DataFrame, point_id: str, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        return points.selectExpr(
            "*",
            f"pmod(hash({point_id}), {grid_shape[hashed_axis]}) AS {hashed_axis}",
            f"explode(sequence(0, {grid_shape[replicated_axis] - 1})) AS {replicated_axis}",
        ).repartition(num_tiles, *grid_shape)

    distance_expr = sphere.haversine_distance(
        "longitude", "latitude", "to_lon", "to_lat"
    )
    pairs = (
        partition_by_tile(origins, origin_id, "tile_row", "tile_column")
        .join(
            partition_by_tile(targets, target_id, "tile_column", "tile_row").hint(
                "merge"
            ),
            list(grid_shape),
        )
        .selectExpr(origin_id, target_id, f"{distance_expr} AS distance_meters")
    )
    sort_cols = ["distance_meters", target_id]
    if target_count > PAIRS_PER_TASK:
        return with_rank(pairs, [origin_id], sort_cols, rank_col)
    row_number = F.row_number().over(Window.partitionBy(origin_id).orderBy(*sort_cols))
    return pairs.withColumn(rank_col, row_number.cast("bigint"))
