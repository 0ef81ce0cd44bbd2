"""CSV exports with display headers. Each export replaces the previous one."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from walkshed.sources.published import CatalogEntry, PublishedFolder

# Escape quotes by doubling them and preserve whitespace, as spreadsheets expect.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class CsvExport:
    """CSV files at a stable path, each with a header. File name order preserves row order.

    If ``database`` is set, the export is also registered as a catalog table of the same name.
    """

    def __init__(
        self, spark: SparkSession, parent: str, name: str, database: str | None = None
    ) -> None:
        catalog_entry = (
            CatalogEntry(database, name, "csv", _CSV_OPTIONS) if database else None
        )
        self._published = PublishedFolder(spark, parent, name, catalog_entry)
        self.folder = self._published.path

    def replace(self, rows: DataFrame, labels: Mapping[str, str]) -> CsvExport:
        """Export the columns in ``labels``, using their labels as headers."""
        rows = rows.select(*labels)
        write = partial(rows.toDF(*labels.values()).write.csv, **_CSV_OPTIONS)
        self._published.switch_to(self._published.stage(rows.schema, write))
        return self

    def read(self) -> DataFrame:
        """Read the export with its original column names and types, without schema inference."""
        published = self._published
        return published.spark.read.csv(
            published.folder().path, published.schema(), **_CSV_OPTIONS
        )
