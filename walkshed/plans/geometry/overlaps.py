"""Detect overlapping boundaries, where a place would match more than one area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from walkshed.config import AREA_ID, Box
from walkshed.operators.containment import find_overlapping_boxes
from walkshed.operators.rings import with_bounding_box
from walkshed.operators.subdivide import PIECE, subdivide_shapes
from walkshed.operators.trapezoids import intersection_area
from walkshed.plans.models.staging import Models
from walkshed.sources.scratch import materialize

# About twelve square metres. Smaller overlaps are treated as digitising errors.
MIN_OVERLAP_DEG2 = 1e-9
_SIDES = ("first", "second")


def boundary_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """List overlapping area pairs, with the intersection size and its fraction of each area.

    Shared borders and exclaves that fill another area's hole do not count as overlaps. Sizes are
    planar, in square degrees, and the lower id comes first in each pair.
    """
    shapes = materialize(Models(spark, source_dir).shapes.select(AREA_ID, "geography"))
    pieces = materialize(with_bounding_box(subdivide_shapes(shapes, AREA_ID)))
    id_cols = [f"{side}_area" for side in _SIDES]
    boxes = pieces.select(struct(AREA_ID, PIECE).alias("name"), *Box._fields)
    pairs = find_overlapping_boxes(boxes, "name").selectExpr("a.*", "b.*")
    key_cols = [f"{side}_{suffix}" for side in _SIDES for suffix in ("area", PIECE)]
    pairs = pairs.toDF(*key_cols).filter(" != ".join(id_cols))
    for side in _SIDES:
        side_pieces = pieces.select(PIECE, "geography").toDF(
            f"{side}_{PIECE}", f"{side}_shape"
        )
        pairs = pairs.join(side_pieces, f"{side}_{PIECE}")
    intersections = pairs.select(
        *id_cols, intersection_area([f"{side}_shape" for side in _SIDES]).alias("size")
    )
    intersections = (
        intersections.filter("size != 0")
        .groupBy(*id_cols)
        .agg(F.sum("size").alias("overlap"))
    )
    overlaps = materialize(intersections.filter(f"overlap > {MIN_OVERLAP_DEG2}D"))

    overlapping_ids = overlaps.selectExpr(
        f"explode(array({', '.join(id_cols)})) AS {AREA_ID}"
    ).distinct()
    sizes = pieces.join(overlapping_ids, AREA_ID, "left_semi").select(
        AREA_ID, intersection_area().alias("size")
    )
    sizes = materialize(sizes.groupBy(AREA_ID).agg(F.sum("size").alias("size")))
    for side, id_col in zip(_SIDES, id_cols):
        overlaps = overlaps.join(sizes.toDF(id_col, f"{side}_size"), id_col)
    share_exprs = (f"overlap / {side}_size AS {side}_share" for side in _SIDES)
    return overlaps.selectExpr(
        *id_cols, "overlap AS overlap_square_degrees", *share_exprs
    )
