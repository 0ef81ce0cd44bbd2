"""Bucketed Parquet folders that can be joined on their bucket key without a shuffle.

Spark stores bucketing metadata in its catalog. This module stores it in a sidecar file instead, and
registers a table only while Spark writes or resolves the folder. The folders therefore outlive the
session and need no metastore.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from walkshed.sources.files import Folder

# Spark's limit on the number of buckets.
MAX_BUCKETS = 100_000
_BUCKET_SPEC_FILE = "_walkshed_buckets.json"


class CatalogPermissionError(RuntimeError):
    """The session cannot create a table in its current database. No rows were written."""


def write_bucketed(rows: DataFrame, path: str, key: str, buckets: int) -> DataFrame:
    """Write a new bucketed folder and read it back. Each task writes a file per bucket it holds."""
    spark = rows.sparkSession
    folder = Folder(rows.sparkSession, path)
    bucket_spec = {
        "key": key,
        "buckets": buckets,
        "columns": rows.schema.toNullable().toDDL(),
    }
    folder.create_text(_BUCKET_SPEC_FILE, json.dumps(bucket_spec))
    with _temporary_table(spark, folder, **bucket_spec) as table_name:
        rows.write.insertInto(table_name)
        return spark.table(table_name)


def is_bucketed(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a folder written by ``write_bucketed``."""
    return Folder(spark, path).exists(_BUCKET_SPEC_FILE)


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Read a bucketed folder, with one partition per bucket where that avoids a shuffle."""
    folder = Folder(spark, path)
    with _temporary_table(
        spark, folder, **json.loads(folder.read_text(_BUCKET_SPEC_FILE))
    ) as table_name:
        return spark.table(table_name)


@contextmanager
def _temporary_table(
    spark: SparkSession, folder: Folder, key: str, buckets: int, columns: str
) -> Iterator[str]:
    """Register a temporary external table on the folder. Dropping it on exit keeps the files."""
    table_name = f"walkshed_{uuid.uuid4().hex}"
    try:
        spark.sql(f"""
            CREATE TABLE {table_name} ({columns}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key})
            INTO {buckets} BUCKETS LOCATION {folder.sql_literal}""")
    except (PySparkException, Py4JJavaError) as exc:
        raise CatalogPermissionError(
            f"the catalog takes no table for {folder.path}"
        ) from exc
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE {table_name}")
