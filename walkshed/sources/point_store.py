"""A spatially clustered point table that lets bounding box queries skip most of the data.

Rows are sorted along a Hilbert curve and written as plain Parquet. Data skipping works at three
levels: a small index of file extents, Parquet row group statistics, and page statistics.
The last two benefit any client that pushes down a filter on the coordinates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from walkshed.config import Box
from walkshed.functions.places import in_box, is_located
from walkshed.operators.frames import task_count
from walkshed.operators.hilbert import with_hilbert_key
from walkshed.sources.table import Manifest, Table

# Target number of row groups per table, subject to the row count limits below.
ROW_GROUPS = 1024
_FEWEST_GROUP_ROWS = 100
_MOST_GROUP_ROWS = 200_000
_PAGE_ROWS = 4000
# If a box intersects more files than this, scan the folder to avoid collecting a long file list.
MAX_NAMED_FILES = 10_000
# The leading underscore hides the index folder from readers of the data files.
_EXTENTS_PATH = "_index/extents"
_EXTENT_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        *(StructField(edge, DoubleType()) for edge in Box._fields),
    ]
)


class PointStore:
    """A versioned table of points with ``longitude`` and ``latitude`` columns."""

    def __init__(self, table: Table) -> None:
        self.table = table

    def replace(self, points: DataFrame, key: str) -> PointStore:
        """Overwrite the table with the rows that have a location, dropping duplicates.

        Rows with the same key are assumed to be identical. The key is the last sort column, so
        many rows at the same coordinates can be split across files.
        """
        located_df = points.filter(is_located())
        rows_per_group = min(
            max(located_df.count() // ROW_GROUPS, _FEWEST_GROUP_ROWS), _MOST_GROUP_ROWS
        )
        sort_cols = ["_curve", key]
        sorted_df = (
            with_hilbert_key(located_df, "_curve")
            .repartitionByRange(task_count(points), *sort_cols)
            .dropDuplicates(sort_cols)
            .sortWithinPartitions(*sort_cols)
            .select(*points.columns)
        )
        row_limits = {
            "block.row.count.limit": rows_per_group,
            "page.row.count.limit": _PAGE_ROWS,
        }
        folder = self.table.stage(
            sorted_df, **{f"parquet.{k}": v for k, v in row_limits.items()}
        )

        extents = (
            self.table.scan([folder], sorted_df.schema)
            .groupBy("_metadata.file_name")
            .agg(
                *(
                    expr(f"{agg_func}({axis}) AS {agg_func}_{axis[:3]}")
                    for axis in ("longitude", "latitude")
                    for agg_func in ("min", "max")
                )
            )
        )
        extents.write.parquet(f"{self.table.path}/{folder}/{_EXTENTS_PATH}")
        self.table.publish(Manifest(sorted_df.schema.jsonValue(), [folder]))
        return self

    def read(self, box: Box) -> DataFrame:
        """Read the rows in a bounding box, edges included. Inverted bounds return no rows."""
        manifest = self.table.manifest()
        (folder,) = manifest.folders
        extents = self.table.scan([f"{folder}/{_EXTENTS_PATH}"], _EXTENT_SCHEMA)
        intersecting = extents.filter(
            (col("min_lon") <= box.max_lon)
            & (col("max_lon") >= box.min_lon)
            & (col("min_lat") <= box.max_lat)
            & (col("max_lat") >= box.min_lat)
        )
        files = [
            f"{folder}/{row.file_name}"
            for row in intersecting.take(MAX_NAMED_FILES + 1)
        ]
        scan_paths = files if len(files) <= MAX_NAMED_FILES else [folder]
        return self.table.scan(scan_paths, StructType.fromJson(manifest.schema)).filter(
            in_box(box)
        )
