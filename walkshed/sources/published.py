"""Publish outputs at a stable path or catalog name that clients can read without this library.

Each version of an output (an edition) is written to its own immutable folder. Publishing logs the
edition and then points the stable names at it, using the safest method the storage supports:

- A catalog entry is updated atomically on any storage, without affecting in-flight reads.
- On a mounted file system the stable path is a symlink, which is also updated atomically.
- Otherwise, and only if there is no catalog entry, the editions are swapped with two renames. If
  the second fails, the first is rolled back; after a crash between them, ``recover`` completes
  the swap.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from walkshed.sources.files import Folder, ManagedFolder

_SCHEMA_FILE = "_walkshed_schema.json"
_MARK = "Published by walkshed"


@dataclass(frozen=True)
class CatalogEntry:
    """A view over Parquet files or, if ``table_format`` is set, a table with a fixed schema."""

    database: str
    name: str
    table_format: str | None = None
    options: Mapping[str, Any] = field(default_factory=dict)

    def __str__(self) -> str:
        return f"{self.database}.{self.name}"

    def check(self, spark: SparkSession, schema: StructType) -> None:
        """Raise unless the name is unused or was published by walkshed with a compatible schema."""
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": self.database}
        )
        if not spark.catalog.tableExists(str(self)):
            return
        if spark.catalog.getTable(str(self)).description != _MARK:
            raise FileExistsError(f"{self} is something other than an earlier edition")
        if self.table_format and _get_column_types(
            spark.table(str(self)).schema
        ) != _get_column_types(schema):
            raise ValueError(f"the table {self} has other columns than the new edition")

    def point_at(self, spark: SparkSession, folder: Folder, schema: StructType) -> None:
        """Point the entry at a folder. Uses ALTER because REPLACE would drop the entry first."""
        exists = spark.catalog.tableExists(str(self))
        if not self.table_format:
            ddl_prefix = (
                f"ALTER VIEW {self}"
                if exists
                else f"CREATE VIEW {self} COMMENT '{_MARK}'"
            )
            spark.sql(
                f"{ddl_prefix} AS SELECT * FROM parquet.`{folder.uri.replace('`', '``')}`"
            )
        elif exists:
            spark.sql(f"ALTER TABLE {self} SET LOCATION {folder.sql_literal}")
        else:
            options = {key: str(value) for key, value in self.options.items()}
            spark.catalog.createTable(
                str(self), folder.uri, self.table_format, schema, _MARK, **options
            )


def _get_column_types(schema: StructType) -> list[tuple[str, str]]:
    return [(column.name, column.dataType.simpleString()) for column in schema]


class PublishedFolder:
    """A stable path and optional catalog entry that expose only the current edition.

    All editions are stored under ``_editions``, which Spark and other readers ignore. Concurrent
    publishers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        parent: str,
        name: str,
        catalog_name: CatalogEntry | None = None,
    ) -> None:
        self.spark = spark
        self.name = name
        self.catalog_name = catalog_name
        self._parent = Folder(spark, parent)
        self.path = f"{self._parent.path}/{name}"
        self._editions = f"_editions/{name}"
        self._log = Folder(spark, f"{self._parent.path}/{self._editions}/log")

    def stage(self, schema: StructType, write: Callable[[str], object]) -> str:
        """Call ``write`` with a new folder path and return the edition name for ``switch_to``."""
        folder = ManagedFolder(self.spark, f"{self._parent.path}/{self._editions}")
        write(folder.path)
        metadata = {"edition": folder.name, "schema": schema.jsonValue()}
        Folder(self.spark, folder.path).create_text(_SCHEMA_FILE, json.dumps(metadata))
        return folder.name

    def switch_to(self, edition: str, **metadata: Any) -> None:
        """Make a staged or earlier edition current. Never overwrites an unmanaged folder."""
        if self._parent.exists(self.name) and not self.current():
            raise FileExistsError(
                f"{self.path} holds something other than an earlier edition"
            )
        schema = self.schema(edition)
        if self.catalog_name:
            self.catalog_name.check(self.spark, schema)
        entry = json.dumps({"edition": edition, **metadata})
        self._log.create_text(f"{len(self._entries()) + 1:010d}.json", entry)
        self._turn_to(edition)

    def recover(self) -> None:
        """Complete the last switch if it was interrupted."""
        if latest_entry := next(self.history(), None):
            self._turn_to(latest_entry["edition"])

    def history(self) -> Iterator[dict[str, Any]]:
        """Iterate over the ``edition`` and metadata logged for each switch, newest first."""
        return (
            json.loads(self._log.read_text(name)) for name in reversed(self._entries())
        )

    def current(self) -> str | None:
        """Return the edition currently at the stable path, if any."""
        if not self._parent.exists(f"{self.name}/{_SCHEMA_FILE}"):
            return None
        return json.loads(self._parent.read_text(f"{self.name}/{_SCHEMA_FILE}"))[
            "edition"
        ]

    def folder(self, edition: str | None = None) -> Folder:
        """Return an edition's data folder, defaulting to the most recently published edition."""
        edition = edition or next(self.history(), {}).get("edition") or self.current()
        if self._parent.exists(f"{self._editions}/{edition}/{_SCHEMA_FILE}"):
            return Folder(self.spark, f"{self._parent.path}/{self._editions}/{edition}")
        if edition and edition == self.current():
            return Folder(self.spark, self.path)
        raise FileNotFoundError(f"{self.path} has no edition {edition or 'yet'}")

    def schema(self, edition: str | None = None) -> StructType:
        """Return the schema that an edition was staged with."""
        return StructType.fromJson(
            json.loads(self.folder(edition).read_text(_SCHEMA_FILE))["schema"]
        )

    def _entries(self) -> list[str]:
        return [name for name in self._log.names() if name.endswith(".json")]

    def _turn_to(self, edition: str) -> None:
        if self.catalog_name:
            self.catalog_name.point_at(
                self.spark, self.folder(edition), self.schema(edition)
            )
        current_edition = self.current()
        edition_path = f"{self._editions}/{edition}"
        if current_edition == edition:
            return
        published_by_rename = (
            current_edition and self.folder(current_edition).path == self.path
        )
        if published_by_rename:
            self._parent.rename(self.name, f"{self._editions}/{current_edition}")
        try:
            if not self._parent.link(self.name, edition_path) and not self.catalog_name:
                self._parent.rename(edition_path, self.name)
        except BaseException:
            if published_by_rename and not self._parent.exists(self.name):
                self._parent.rename(f"{self._editions}/{current_edition}", self.name)
            raise
