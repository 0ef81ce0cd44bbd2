"""Result comparison utilities and brute-force reference helpers independent of the library."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from walkshed.sources.table import Table

EARTH_RADIUS_M = 6_371_008.8


def run_sql(sql: str, source_dir: str | Path) -> list[dict]:
    """Run a DuckDB query against the Parquet source tables in a directory."""
    with duckdb.connect() as db:
        for path in Path(source_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            db.read_parquet(str(files)).create_view(path.stem)
        result = db.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def create_df(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, r)) for r in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return _executed_plan(df)


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every table write in the block, including intermediate ones."""
    plans = []
    with _before_each_write(lambda df: plans.append(_executed_plan(df))):
        yield plans


def count_column_scans(column: str, plans: Iterable[str]) -> int:
    """Count the file scans in the plans that read the given column."""
    scans = re.findall(r"FileScan parquet \S*?\[(.*?)\] Batched", "\n".join(plans))
    return sum(column in re.findall(r"(\w+)#", columns) for columns in scans)


@contextmanager
def shuffled_columns() -> Iterator[set[str]]:
    """Capture the names of columns that pass through an exchange in any write in the block."""
    column_names = set()

    def record_exchange_columns(df: DataFrame) -> None:
        explain = df.sparkSession._jvm.PythonSQLUtils.explainString
        plan = explain(df._jdf.queryExecution(), "formatted")
        for columns in re.findall(r"Exchange\nInput \[\d+\]: (.*)", plan):
            column_names.update(re.findall(r"(\w+)#", columns))

    with _before_each_write(record_exchange_columns):
        yield column_names


@contextmanager
def _before_each_write(note: Callable[[DataFrame], None]) -> Iterator[None]:
    def patch_writer(method_name: str):
        original_write = getattr(DataFrameWriter, method_name)

        def write_with_hook(writer, *args, **kwargs):
            note(writer._df)
            original_write(writer, *args, **kwargs)

        return patch.object(DataFrameWriter, method_name, write_with_hook)

    with patch_writer("parquet"), patch_writer("insertInto"):
        yield


def _executed_plan(df: DataFrame) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


class Stopped(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stop_at(table_name: str, write: int = 1) -> Iterator[None]:
    """Simulate a crash just before write number `write` to the given table is published."""
    original_publish = Table.publish
    write_counter = count(1)

    def publish_or_fail(table, manifest):
        if table.path.endswith(f"/{table_name}") and next(write_counter) == write:
            raise Stopped(table_name)
        return original_publish(table, manifest)

    with patch.object(Table, "publish", publish_or_fail):
        yield


def rows_in_file_order(directory: str) -> list[dict]:
    files = sorted(Path(directory).glob("*.parquet"))
    return [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]


def collect_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def index_by_key(df: DataFrame, key: str) -> dict:
    """Collect rows into a dict indexed by `key`, asserting that the key is unique."""
    rows = collect_dicts(df)
    by_key = {row[key]: row for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def assert_same_rows(
    actual: DataFrame | Iterable[Mapping], expected: DataFrame | Iterable[Mapping]
) -> None:
    """Assert that columns and rows match, ignoring row order and small floating-point errors."""

    def sort_rows(rows):
        rows = collect_dicts(rows) if isinstance(rows, DataFrame) else rows
        return sorted(
            rows,
            key=lambda row: (
                repr([value for value in row.values() if not isinstance(value, float)]),
                [value for value in row.values() if isinstance(value, float)],
            ),
        )

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-7)
        return type(left) is type(right) and left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for act, exp in zip(actual, expected):
        assert list(act) == list(exp), f"columns {list(act)}, expected {list(exp)}"
        mismatches = {
            name: (act[name], exp[name])
            for name in act
            if not values_match(act[name], exp[name])
        }
        assert not mismatches, f"(got, expected) {mismatches} in {exp}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def distances(origins, targets) -> np.ndarray:
    """Return the haversine distance matrix in metres for two lists of (longitude, latitude)."""
    a = np.array(origins, dtype=float).reshape(-1, 1, 2)
    b = np.array(targets, dtype=float).reshape(1, -1, 2)
    hav_delta = np.sin(np.radians(b - a) / 2) ** 2
    hav_angle = (
        hav_delta[..., 1]
        + np.cos(np.radians(a[..., 1]))
        * np.cos(np.radians(b[..., 1]))
        * hav_delta[..., 0]
    )
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(hav_angle, 1)))


def connected_components(nodes: Iterable, edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components of an undirected graph."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {
        frozenset(members)
        for members in {id(c): c for c in components.values()}.values()
    }


def contains_points(parts: list, lon: np.ndarray, lat: np.ndarray) -> np.ndarray:
    """Return a mask of points inside a part's outer ring and outside its holes (even-odd rule)."""

    def in_ring(ring):
        odd = np.zeros(lon.shape, dtype=bool)
        for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
            if y1 != y2:
                odd ^= ((y1 > lat) != (y2 > lat)) & (
                    lon < x1 + (lat - y1) * (x2 - x1) / (y2 - y1)
                )
        return odd

    return np.any(
        [
            np.all([in_ring(outer), *(~in_ring(h) for h in holes)], axis=0)
            for outer, *holes in parts
        ],
        axis=0,
    )
