"""Store and simplify each shared border once, for a lightweight map without gaps between areas."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, size, to_json

from walkshed.config import AREA_ID
from walkshed.functions import geojson
from walkshed.operators.concurrency import run_concurrently
from walkshed.operators.frames import repartition_for_compute
from walkshed.operators.simplify import with_simplified_line
from walkshed.operators.topology import assemble_shapes, build_topology
from walkshed.plans.geometry.outlines import TOLERANCE_DEGREES
from walkshed.plans.models.staging import Models
from walkshed.sources.reader import Location
from walkshed.sources.scratch import resolve_output_folder
from walkshed.sources.table import Table


def shared_border_topology(
    spark: SparkSession,
    source_dir: Location,
    output_dir: str | None = None,
    tolerance: float = TOLERANCE_DEGREES,
) -> DataFrame:
    """Split all valid boundaries into shared arcs, simplify each arc once, and return the arcs.

    ``border_arcs`` holds each arc in original and simplified (``thinned``) form, with every dropped
    vertex within ``tolerance`` degrees of the simplified line. ``area_arcs`` holds each area's
    parts and rings as directed arc references, and ``thinned_boundaries`` holds its GeoJSON rebuilt
    from the simplified arcs. Adjacent areas share arcs, so simplification creates no gaps.
    """
    if not tolerance >= 0:
        raise ValueError("the tolerance must not be negative")
    output_table = partial(Table, spark, resolve_output_folder(spark, output_dir))
    topology = build_topology(Models(spark, source_dir).shapes, AREA_ID)
    repartitioned = repartition_for_compute(topology.arcs, "arc_id")
    simplified = with_simplified_line(repartitioned, "positions", tolerance, "thinned")
    arcs, areas = run_concurrently(
        spark,
        lambda: output_table("border_arcs")
        .replace(simplified, tolerance=tolerance)
        .read(),
        lambda: output_table("area_arcs").replace(topology.shapes).read(),
    )
    shapes = assemble_shapes(areas, arcs, AREA_ID, "thinned")
    output_table("thinned_boundaries").replace(
        shapes.select(AREA_ID, geojson.to_geojson().alias("geometry")),
        tolerance=tolerance,
    )
    return arcs.select(
        concat_ws(",", "owners").alias("owners"),
        "arc_no",
        size("positions").cast("long").alias("vertices"),
        size("thinned").cast("long").alias("kept_vertices"),
        to_json("thinned").alias("line"),
    )
