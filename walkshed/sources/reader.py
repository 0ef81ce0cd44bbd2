"""Read source tables from Parquet files or a catalog."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, try_variant_get
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    StringType,
    StructType,
    VariantType,
)

from walkshed.functions import points
from walkshed.functions.json_fields import parse_typed_value
from walkshed.sources import buckets
from walkshed.sources.schemas import AREA_TABLES, SCHEMAS
from walkshed.sources.scratch import materialize
from walkshed.sources.text_lines import with_read_order, read_lines, with_line_numbers

CATALOG_PREFIX = "catalog:"
LINES_PREFIX = "lines:"
# Tables of raw text lines, mapped to the renames for their line id and text columns.
_LINE_TABLES = {
    "place_feed": {"text": "payload"},
    "manual_uploads": {"line_id": "upload_line_id", "text": "raw_line"},
}
# Key of the default location, used for tables without their own entry in a location mapping.
TABLE_WILDCARD = "*"
_POINT_TYPE = "struct<lon:double,lat:double>"

Location = str | Mapping[str, str]


class Sources:
    """Reader for the source tables.

    The location is either a folder containing ``<table>.parquet`` files or folders, or
    ``catalog:<database>``. It can also map each table to its own path or ``catalog:<name>``.
    Nested columns may be structs, variants or JSON strings, and points may also be GeoJSON,
    WKT or WKB.

    The place feed and manual uploads also accept ``lines:<folder>``, a folder of raw text files.
    Their lines are numbered in order of file modification time, then file name.
    """

    def __init__(self, spark: SparkSession, location: Location) -> None:
        self.spark = spark
        self.locations = (
            location if isinstance(location, Mapping) else {TABLE_WILDCARD: location}
        )

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema."""
        if self.is_bucketed(table) or self.is_raw_lines(table):
            return self.read_all_columns(table).select(
                *StructType.fromDDL(SCHEMAS[table]).names
            )
        location = self._where(table)
        in_catalog = location.startswith(CATALOG_PREFIX)
        if in_catalog or "struct<" in SCHEMAS[table]:
            # Casting blocks filter pushdown and pruning, so only cast file sources when needed.
            source_df = self.read_all_columns(table)
            if in_catalog or not _matches_nested_schema(source_df, table):
                return _conform_to_schema(source_df, table)
        return self.spark.read.schema(SCHEMAS[table]).parquet(location)

    def read_all_columns(self, table: str) -> DataFrame:
        """Read all columns of a table and lowercase their names."""
        location = self._where(table)
        if location.startswith(CATALOG_PREFIX):
            df = self.spark.table(location.removeprefix(CATALOG_PREFIX))
        elif self.is_raw_lines(table):
            lines = read_lines(self.spark.read, location.removeprefix(LINES_PREFIX))
            df = to_line_table(lines, table)
        elif self.is_bucketed(table):
            df = buckets.read_bucketed(self.spark, location)
        else:
            df = self.spark.read.parquet(location)
        return df.toDF(*(name.lower() for name in df.columns))

    def read_with_extras(self, table: str) -> DataFrame:
        """Read a table, casting its declared columns and passing extra columns through."""
        df = self.read_all_columns(table)
        return df.withColumns(cast_declared_columns(df, table))

    def is_bucketed(self, table: str) -> bool:
        """Return whether the table comes from an area store and is thus bucketed by area id."""
        location = self._where(table)
        is_file_area_table = table in AREA_TABLES and not location.startswith(
            CATALOG_PREFIX
        )
        return is_file_area_table and buckets.is_bucketed(self.spark, location)

    def is_raw_lines(self, table: str) -> bool:
        """Return whether the table's source is a folder of raw text files."""
        return table in _LINE_TABLES and self._where(table).startswith(LINES_PREFIX)

    def stream(self, table: str, **options: int | str) -> DataFrame:
        """Read a table as a stream of incoming files, oldest first.

        Each micro-batch of raw lines must still be passed through ``to_line_table``.
        """
        reader = self.spark.readStream.options(**options)
        location = self._where(table)
        if self.is_raw_lines(table):
            return read_lines(reader, location.removeprefix(LINES_PREFIX))
        if location.startswith(CATALOG_PREFIX):
            return _conform_to_schema(
                reader.table(location.removeprefix(CATALOG_PREFIX)), table
            )
        # A plain path must be a folder, whereas a glob also matches a single file.
        folder, slash, name = location.rpartition("/")
        return reader.schema(SCHEMAS[table]).parquet(f"{folder}{slash}{{{name}}}")

    def _where(self, table: str) -> str:
        if table in self.locations:
            return str(self.locations[table]).rstrip("/")
        if TABLE_WILDCARD not in self.locations:
            raise FileNotFoundError(f"no location is given for the table {table}")
        base = str(self.locations[TABLE_WILDCARD]).rstrip("/")
        return base + (
            f".{table}" if base.startswith(CATALOG_PREFIX) else f"/{table}.parquet"
        )


def to_line_table(lines: DataFrame, table: str, id_offset: int = 0) -> DataFrame:
    """Number the lines of complete raw files and conform them to the table's schema."""
    numbered_df = with_line_numbers(materialize(with_read_order(lines)), id_offset)
    renamed_df = numbered_df.withColumnsRenamed(
        {"landed_at": "loaded_at", **_LINE_TABLES[table]}
    )
    return _conform_to_schema(renamed_df, table)


def cast_declared_columns(df: DataFrame, table: str) -> dict[str, Column]:
    """Return expressions that cast each declared column to its declared type, keyed by name."""
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    return {
        field.name: _cast_column(
            field.name, source_types.get(field.name), field.dataType
        )
        for field in StructType.fromDDL(SCHEMAS[table])
    }


def _matches_nested_schema(df: DataFrame, table: str) -> bool:
    source_types = {field.name: field.dataType for field in df.schema}
    return all(
        (
            _has_fields(source_types[field.name], "lon", "lat")
            if field.dataType.simpleString() == _POINT_TYPE
            else isinstance(source_types[field.name], type(field.dataType))
        )
        for field in StructType.fromDDL(SCHEMAS[table])
        if field.name in source_types
    )


def _has_fields(data_type: DataType, *names: str) -> bool:
    return isinstance(data_type, StructType) and set(names) <= set(
        map(str.lower, data_type.names)
    )


def _conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    columns = (
        column.alias(name) for name, column in cast_declared_columns(df, table).items()
    )
    return df.select(*columns).to(StructType.fromDDL(SCHEMAS[table]))


def _cast_column(
    name: str, source_type: DataType | None, target_type: DataType
) -> Column:
    """Cast a column to the target type. Missing columns and incompatible fields become null."""
    if source_type is None:
        return lit(None).cast(target_type)
    if source_type == target_type:
        return col(name)
    if not isinstance(target_type, (StructType, ArrayType)):
        return col(name).try_cast(target_type)
    if target_type.simpleString() == _POINT_TYPE:
        return _parse_point(name, source_type)
    if isinstance(source_type, StringType):
        return expr(parse_typed_value(name, target_type.simpleString()))
    if isinstance(source_type, VariantType):
        return try_variant_get(name, "$", target_type.simpleString())
    return col(name)


def _parse_point(name: str, source_type: DataType) -> Column:
    to_string_sql = {StringType: "{}", VariantType: "string({})", BinaryType: "hex({})"}
    if type(source_type) in to_string_sql:
        return expr(points.parse_point(to_string_sql[type(source_type)].format(name)))
    if _has_fields(source_type, "lon", "lat"):
        return col(name)
    if _has_fields(source_type, "type", "coordinates"):
        return expr(points.from_geojson(name))
    raise ValueError(
        f"{name} is a {source_type.simpleString()}, which is no known form of a point"
    )
