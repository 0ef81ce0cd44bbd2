"""Versioned Parquet tables with atomic commits.

Every write is staged in a new folder under ``data/`` and becomes visible once a small manifest
under ``versions/`` references it. Readers see either the old version or the new one, and an
interrupted job leaves the old version intact. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, StructType

from walkshed.sources.files import Folder, ManagedFolder

# An upsert writes only the changed keys, as a patch. At this limit, the newest patches are merged.
MAX_PATCHES = 8
# At this limit, appended folders are merged into one, which later append merges skip.
MAX_APPENDS = 32
_TOMBSTONE_COLUMN = "_removed"


@dataclass(frozen=True)
class Manifest:
    """Metadata for one table version: its data folders and the patches that override them by key.

    Versions below the latest manifest's ``floor`` can no longer be read or restored.
    """

    schema: dict[str, Any]
    folders: list[str]
    patches: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    unmerged_appends: int = 0
    notes: dict[str, Any] = field(default_factory=dict)
    floor: int = 1


class Table:
    """A versioned table. ``notes`` are small metadata values committed atomically with the data."""

    def __init__(self, spark: SparkSession, *path: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, "/".join(path))
        self._written: list[ManagedFolder] = []
        self.path = self._folder.path

    @property
    def version(self) -> int:
        """The latest version number, starting at 1, or 0 before the first write."""
        # Versions are contiguous, so an exponential search finds the latest without listing them.
        latest, step = 0, 1
        while step:
            if self._folder.exists(_manifest_name(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._folder.exists(_manifest_name(1))

    def manifest(self, version: int | None = None) -> Manifest:
        """Load the manifest for ``version``, defaulting to the latest."""
        name = _manifest_name(self.version if version is None else version)
        if not self._folder.exists(name):
            raise FileNotFoundError(f"{self.path} has no version {version or 'yet'}")
        if version is not None and version < self.manifest().floor:
            raise FileNotFoundError(f"version {version} of {self.path} was purged")
        return Manifest(**json.loads(self._folder.read_text(name)))

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot of ``version`` (default: latest), unaffected by later writes."""
        manifest = self.manifest(version)
        schema = StructType.fromJson(manifest.schema)
        base_df = self.scan(manifest.folders, schema)
        if not manifest.patches:
            return base_df
        patch_df = self._merged(manifest, manifest.patches)
        unchanged_df = base_df.join(
            patch_df.select(*manifest.key).distinct(), manifest.key, "left_anti"
        )
        return unchanged_df.select(*base_df.columns).union(
            patch_df.filter(f"{_TOMBSTONE_COLUMN} IS NULL").drop(_TOMBSTONE_COLUMN)
        )

    def read_with_superseded(self) -> DataFrame:
        """Read the current rows plus any superseded by upserts. Cheaper than ``read``."""
        manifest = self.manifest()
        return self.scan(
            manifest.folders + manifest.patches, StructType.fromJson(manifest.schema)
        )

    def replace(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **notes: Any
    ) -> Table:
        """Overwrite the table with ``rows``."""
        folder = self.stage(rows, partition_by)
        return self.publish(Manifest(rows.schema.jsonValue(), [folder], notes=notes))

    def append(self, rows: DataFrame, **notes: Any) -> Table:
        """Add rows to an append-only table. Empty input is a no-op if the table exists."""
        if not self.exists():
            return self.replace(rows, **notes)
        manifest = self._manifest_for(rows)
        manifest = replace(manifest, notes={**manifest.notes, **notes})
        if manifest.patches:
            raise ValueError(f"{self.path} is keyed by {manifest.key}; upsert instead")
        if not (new_folders := self._stage_unless_empty(rows)):
            return self
        folders = manifest.folders + new_folders
        unmerged_count = manifest.unmerged_appends + 1
        if unmerged_count >= MAX_APPENDS:
            merged_folder = self.stage(
                self.scan(folders[-unmerged_count:], rows.schema).hint("rebalance")
            )
            folders = [*folders[:-unmerged_count], merged_folder]
            unmerged_count = 0
        return self.publish(
            replace(manifest, folders=folders, unmerged_appends=unmerged_count)
        )

    def unseen(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows whose key is not in the table yet. Evaluates ``rows`` twice."""
        if not self.exists():
            return rows
        # When keys increase over time, Parquet statistics let the range filter skip most files.
        min_key, max_key = rows.agg(F.min(key[0]), F.max(key[0])).first()
        existing_keys_df = (
            self.read()
            .filter(col(key[0]).between(min_key, max_key))
            .select(*key)
            .distinct()
        )
        return rows.join(existing_keys_df, list(key), "left_anti").select(*rows.columns)

    def append_new(self, rows: DataFrame, key: Sequence[str]) -> Table:
        """Append only rows whose key is not in the table yet, making reloads idempotent."""
        return self.append(self.unseen(rows, key))

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        clear: DataFrame | None = None,
        **notes: Any,
    ) -> Table:
        """Insert ``rows``, replacing all existing rows with the same key. Keys must be non-null.

        Existing rows for keys in ``clear`` are also deleted, even if ``rows`` has no replacement.
        """
        if not self.exists():
            return self.replace(rows, **notes)
        manifest = self._manifest_for(rows)
        if manifest.patches and manifest.key != list(key):
            raise ValueError(f"{self.path} is keyed by {manifest.key}, not {list(key)}")
        if clear is not None:
            tombstones_df = clear.select(*key).withColumn(_TOMBSTONE_COLUMN, lit(True))
            rows = rows.unionByName(tombstones_df, allowMissingColumns=True)
        patches = manifest.patches + self._stage_unless_empty(rows)
        notes = {**manifest.notes, **notes}
        if (patches, notes) != (manifest.patches, manifest.notes):
            self.publish(replace(manifest, patches=patches, key=list(key), notes=notes))
        return self._merge_patches() if len(patches) >= MAX_PATCHES else self

    def upserted(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Upsert rows into an existing table and return them, read back from the new patch."""
        version = self.version
        old_manifest = self.manifest()
        self.upsert(rows, key)
        # The upsert may trigger a merge, but the very next version still has the unmerged patch.
        new_manifest = self.manifest(min(version + 1, self.version))
        return self.scan(new_manifest.patches[len(old_manifest.patches) :], rows.schema)

    def compact(self) -> Table:
        """Compact the table into one folder of well-sized files if it spans multiple folders."""
        manifest = self.manifest()
        if len(manifest.folders) + len(manifest.patches) <= 1:
            return self
        return self.replace(self.read().hint("rebalance"), **manifest.notes)

    def restore(self, version: int) -> Table:
        """Restore an earlier version as the latest, without copying data."""
        manifest = self.manifest(version)
        for folder in (*manifest.folders, *manifest.patches):
            if not self.has_folder(folder):
                raise FileNotFoundError(f"version {version} needs {self.path}/{folder}")
        return self.publish(manifest)

    def stage(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **options: Any
    ) -> str:
        """Write rows to a new, uncommitted folder and return its relative path."""
        folder = ManagedFolder(self.spark, f"{self.path}/data")
        self._written.append(folder)
        rows.write.options(**options).parquet(
            folder.path, partitionBy=list(partition_by)
        )
        return f"data/{folder.name}"

    def publish(self, manifest: Manifest) -> Table:
        """Commit ``manifest`` as the latest version. The ``floor`` never decreases."""
        if latest_version := self.version:
            manifest = replace(
                manifest, floor=max(manifest.floor, self.manifest().floor)
            )
        self._folder.create_text(
            _manifest_name(latest_version + 1), json.dumps(asdict(manifest))
        )
        return self

    def scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        """Read the given data folders using ``schema``."""
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{f}" for f in folders)
        )

    def has_folder(self, folder: str) -> bool:
        """Return whether a folder referenced by a manifest still exists in storage."""
        return self._folder.exists(folder)

    def unused_folders(self) -> list[str]:
        """List the data folders that neither the latest nor the previous version needs."""
        latest = self.manifest()
        retained = latest, self.manifest(max(self.version - 1, latest.floor))
        referenced = {
            folder.split("/")[1]
            for m in retained
            for folder in (*m.folders, *m.patches)
        }
        return [
            f"data/{name}"
            for name in self._folder.names("data")
            if name not in referenced
        ]

    def partitions(self, folder: str) -> list[str]:
        """List the partition folders inside a staged folder."""
        return [
            f"{folder}/{name}" for name in self._folder.names(folder) if "=" in name
        ]

    def discard(self, folders: Sequence[str]) -> None:
        """Delete the given folders, skipping any that this instance did not write."""
        owned_folders = {f"data/{folder.name}": folder for folder in self._written}
        for folder in folders:
            root = "/".join(folder.split("/")[:2])
            if root in owned_folders:
                owned_folders[root].remove(folder.removeprefix(root))

    def _stage_unless_empty(self, rows: DataFrame) -> list[str]:
        folders = [self.stage(rows)]
        if not self.scan(folders, rows.schema).isEmpty():
            return folders
        self.discard(folders)
        return []

    def _merge_patches(self) -> Table:
        """Merge the newest patches, adding older ones while each is at most twice the merged size.

        The full table is therefore rewritten only once the patches reach half the base data size.
        """
        manifest = self.manifest()
        *patch_sizes, merged_size = map(self._folder.size, manifest.patches)
        merged_size += patch_sizes.pop()
        while patch_sizes and patch_sizes[-1] <= 2 * merged_size:
            merged_size += patch_sizes.pop()
        if (
            not patch_sizes
            and sum(map(self._folder.size, manifest.folders)) <= 2 * merged_size
        ):
            return self.compact()
        older = manifest.patches[: len(patch_sizes)]
        newer = manifest.patches[len(patch_sizes) :]
        merged_patch = self.stage(self._merged(manifest, newer).hint("rebalance"))
        return self.publish(replace(manifest, patches=[*older, merged_patch]))

    def _merged(self, manifest: Manifest, patches: Sequence[str]) -> DataFrame:
        """Return each key's rows and tombstones from the latest of ``patches`` that contains it."""
        schema = StructType.fromJson(manifest.schema).add(
            _TOMBSTONE_COLUMN, BooleanType()
        )
        patch_dfs = [
            self.scan([p], schema).withColumn("_patch", lit(i))
            for i, p in enumerate(patches)
        ]
        merged_df = reduce(DataFrame.union, patch_dfs)
        if len(patches) > 1:
            latest_patch_df = merged_df.groupBy(*manifest.key).agg(
                F.max("_patch").alias("_patch")
            )
            merged_df = merged_df.join(
                latest_patch_df, [*manifest.key, "_patch"], "left_semi"
            )
        return merged_df.select(*schema.names)

    def _manifest_for(self, rows: DataFrame) -> Manifest:
        manifest = self.manifest()
        stored_columns = StructType.fromJson(manifest.schema).names
        if set(rows.columns) != set(stored_columns):
            raise ValueError(
                f"{self.path} has columns {stored_columns}, not {rows.columns}"
            )
        return manifest


def _manifest_name(version: int) -> str:
    return f"versions/{version:010d}.json"
