"""Ingest the place change feed: raw JSON lines with schema drift and out-of-order delivery."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from walkshed.config import PLACE_ID, RULES, Rules
from walkshed.functions.json_fields import (
    allow_duplicate_keys,
    parse_object,
    typed_field,
)
from walkshed.functions.places import PLACE_FIELDS, is_gym
from walkshed.operators.concurrency import run_concurrently
from walkshed.operators.frames import with_columns_computed_once, ensure_min_partitions
from walkshed.operators.merge import upsert_latest
from walkshed.plans.models.staging import Models
from walkshed.sources.reader import Sources
from walkshed.sources.scratch import materialize, resolve_output_folder
from walkshed.sources.table import Table

CHANGE_ORDER = ("updated_at", "line_id")
# Null ordering keys for snapshot rows, so they sort before any change.
BASELINE_ORDER_EXPRS = (
    "cast(NULL AS timestamp_ntz) AS updated_at",
    "bigint(NULL) AS line_id",
)
_LINE_COLUMNS = ("line_id", "file_name", "loaded_at")
CHANGE_COLUMNS = ("op", "updated_at", *PLACE_FIELDS)
_UTC_TIMESTAMP_PATTERN = r"\A(?!0000)(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)Z\z"


def parse_feed(lines: DataFrame) -> DataFrame:
    """Deduplicate feed lines and parse them into typed changes, keeping invalid lines' payloads.

    ``status`` is ``unreadable``, ``no_id``, ``bad_op``, ``bad_time`` or ``ok``. A field of an
    unexpected type becomes null without invalidating the line. Duplicate keys use the last value.
    """
    return parse_lines(lines.distinct(), _LINE_COLUMNS)


def parse_lines(lines: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
    """Parse every row's ``payload`` as in ``parse_feed``, retaining ``passthrough_columns``."""
    field_exprs = {
        name: typed_field("doc", path, sql_type)
        for name, (sql_type, path) in PLACE_FIELDS.items()
    }
    op_expr, raw_timestamp = (
        typed_field("doc", key, "string") for key in ("op", "updated_at")
    )
    timestamp_expr = f"try_cast(regexp_extract({raw_timestamp}, r'{_UTC_TIMESTAMP_PATTERN}') AS timestamp_ntz)"
    status_expr = """CASE
        WHEN doc IS NULL THEN 'unreadable'
        WHEN coalesce(place_id, '') = '' THEN 'no_id'
        WHEN coalesce(op, '') NOT IN ('upsert', 'delete') THEN 'bad_op'
        WHEN updated_at IS NULL THEN 'bad_time'
        ELSE 'ok' END"""
    parsed = with_columns_computed_once(
        _with_parsed_payload(lines),
        place_id=field_exprs.pop(PLACE_ID),
        op=op_expr,
        updated_at=timestamp_expr,
    )
    return (
        with_columns_computed_once(parsed, status=status_expr)
        .selectExpr("*", *(f"{expr} AS {name}" for name, expr in field_exprs.items()))
        .selectExpr(
            *passthrough_columns,
            "status",
            *(f"IF(status = 'ok', {name}, NULL) AS {name}" for name in CHANGE_COLUMNS),
            "IF(status = 'ok', NULL, payload) AS payload",
        )
    )


def parse_json_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines and parse each payload into the variant ``doc`` (null if not an object)."""
    return _with_parsed_payload(lines.distinct())


def _with_parsed_payload(lines: DataFrame) -> DataFrame:
    allow_duplicate_keys(lines.sparkSession)
    return with_columns_computed_once(lines, doc=parse_object("payload"))


def parse_valid_changes(lines: DataFrame) -> DataFrame:
    """Parse the feed and return only the valid change records."""
    return parse_feed(lines).filter("status = 'ok'").select("line_id", *CHANGE_COLUMNS)


def is_gym_after_change(rules: Rules = RULES) -> Column:
    """Return whether the place qualifies as a gym after the change is applied."""
    return F.expr("op = 'upsert'") & is_gym(rules).eqNullSafe(True)


class FeedTables:
    """Landing tables: ``place_changes`` for valid lines, ``place_feed_quarantine`` for the rest."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.changes = Table(spark, output_dir, "place_changes")
        self.quarantine = Table(spark, output_dir, "place_feed_quarantine")

    def land(self, lines: DataFrame) -> None:
        """Parse and append feed lines, skipping any that are already stored."""
        parsed = materialize(parse_feed(lines))
        valid_df = parsed.filter("status = 'ok'").drop("payload")
        invalid_df = parsed.filter("status != 'ok'").drop(*CHANGE_COLUMNS)
        run_concurrently(
            lines.sparkSession,
            lambda: self.changes.append_new(valid_df, ["line_id"]),
            lambda: self.quarantine.append_new(invalid_df, ["line_id"]),
        )

    def read(self) -> DataFrame:
        """Return all stored lines, both valid and quarantined."""
        return self.changes.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )


def place_feed_ingest(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the place feed into a typed table and quarantine invalid lines."""
    tables = FeedTables(spark, resolve_output_folder(spark, output_dir))
    tables.land(
        ensure_min_partitions(Sources(spark, source_dir).read("place_feed"), "line_id")
    )
    return tables.read().select("line_id", "status", *CHANGE_COLUMNS)


def places_merge(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each place's latest change into ``current_places``, seeded from the snapshot.

    Deleted places are kept as tombstones with op ``delete``, so a late-arriving older change cannot
    reinsert them. Tombstones are excluded from the result.
    """
    table = Table(spark, resolve_output_folder(spark, output_dir), "current_places")
    models = Models(spark, source_dir)
    changes = parse_valid_changes(
        ensure_min_partitions(models.sources.read("place_feed"), "line_id")
    )
    if not table.exists():
        snapshot = models.place_rows.select(*PLACE_FIELDS).distinct()
        table.replace(snapshot.withColumn("op", lit("upsert")).to(changes.schema))
    upsert_latest(table, changes, [PLACE_ID], CHANGE_ORDER)
    attribute_columns = (name for name in PLACE_FIELDS if name != PLACE_ID)
    return (
        table.read()
        .filter("op = 'upsert'")
        .select(PLACE_ID, "updated_at", *attribute_columns)
    )
