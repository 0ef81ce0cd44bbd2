"""Derive a change feed by diffing two full releases of a provider's places."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import any_value, col, expr, lit, regexp_replace, struct

from walkshed.config import PLACE_ID, RULES, Rules
from walkshed.functions.places import PLACE_FIELDS, is_gym
from walkshed.operators.frames import union_all
from walkshed.operators.ordered import with_rank
from walkshed.plans.models.staging import flatten_places
from walkshed.sources.published import PublishedFolder
from walkshed.sources.reader import Sources
from walkshed.sources.scratch import materialize

_COMPARED_COLUMNS = sorted(PLACE_FIELDS.keys() - {PLACE_ID})


def diff_releases(
    spark: SparkSession,
    old_location: str,
    new_location: str,
    released_at: datetime,
    output_dir: str,
    rules: Rules = RULES,
) -> DataFrame:
    """Return the places added, removed or changed in a new release, and write them as feed lines.

    Each release is a path or a ``catalog:<name>``, and is either nested like ``places`` or flat.
    Duplicate rows are ignored. Strings are compared exactly and numbers by value; comparisons are
    null-safe and NaN equals NaN. ``changed_columns`` lists the differing columns alphabetically.

    The feed overwrites ``<output>/place_feed.parquet``. Merging it into the old release reproduces
    the new one, except that NaN becomes null because JSON cannot represent it.
    """
    changes = materialize(
        compare_releases(
            _read_release(spark, old_location),
            _read_release(spark, new_location),
            rules,
        )
    )
    lines = to_feed_lines(changes, released_at)
    feed = PublishedFolder(spark, str(output_dir), "place_feed.parquet")
    feed.switch_to(feed.stage(lines.schema, lines.write.parquet))
    return changes.drop("new")


def compare_releases(
    old_df: DataFrame, new_df: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Return one row per flattened place that differs, with its new values in the ``new`` struct.

    A single aggregation deduplicates and matches the two releases, so each is shuffled only once.
    """
    place_struct = struct(
        *_COMPARED_COLUMNS, is_gym(rules).eqNullSafe(True).alias("is_gym")
    )
    releases = {"old": old_df, "new": new_df}
    release_dfs = (
        df.select(PLACE_ID, place_struct.alias(side)) for side, df in releases.items()
    )
    diff_exprs = ", ".join(
        f"IF(old.{c} <=> new.{c}, NULL, '{c}')" for c in _COMPARED_COLUMNS
    )
    return (
        union_all(release_dfs, allow_missing=True)
        .groupBy(PLACE_ID)
        .agg(*(any_value(side, True).alias(side) for side in releases))
        .filter("NOT (old <=> new)")
        .selectExpr(
            PLACE_ID,
            "nvl2(old, nvl2(new, 'changed', 'removed'), 'added') AS change_type",
            f"IF(old IS NULL OR new IS NULL, NULL, concat_ws(',', {diff_exprs})) AS changed_columns",
            "old.is_gym IS TRUE AS was_gym",
            "new.is_gym IS TRUE AS is_gym",
            "new",
        )
    )


def to_feed_lines(changes: DataFrame, released_at: datetime) -> DataFrame:
    """Convert each change to a full-row upsert or a delete. A naive ``released_at`` is read as UTC.

    Line ids are offset by the release time in epoch nanoseconds, so they increase across releases.
    """
    released_utc = released_at.replace(
        tzinfo=released_at.tzinfo or UTC, microsecond=0
    ).astimezone(UTC)
    iso_timestamp = f"{released_utc:%Y-%m-%dT%H:%M:%S}"
    return with_rank(changes.select(PLACE_ID, "new"), [], [PLACE_ID], "line_no").select(
        (col("line_no") + int(released_utc.timestamp()) * 10**9).alias("line_id"),
        lit(f"release-{released_utc:%Y%m%dT%H%M%S}Z.jsonl").alias("file_name"),
        lit(iso_timestamp).cast("timestamp_ntz").alias("loaded_at"),
        _build_payload(f"{iso_timestamp}Z").alias("payload"),
    )


def _build_payload(updated_at: str) -> Column:
    field_tree = {
        "op": "nvl2(new, 'upsert', 'delete')",
        "updated_at": f"'{updated_at}'",
    }
    for name, (_, path) in PLACE_FIELDS.items():
        *parent_keys, leaf_key = path.split(".")
        node = field_tree
        for parent_key in parent_keys:
            node = node.setdefault(parent_key, {})
        node[leaf_key] = name if name == PLACE_ID else f"new.{name}"
    delete_fields = {key: field_tree[key] for key in ("op", "updated_at", "id")}
    payload = expr(
        f"nvl2(new, to_json({_nested_struct_expr(field_tree)}), to_json({_nested_struct_expr(delete_fields)}))"
    )
    # Spark writes infinity as a string. Use 1e999, which overflows a double to infinity on read.
    double_keys = "|".join(
        p.split(".")[-1]
        for sql_type, p in PLACE_FIELDS.values()
        if sql_type == "double"
    )
    return regexp_replace(
        payload, f'("(?:{double_keys})":)"(-?)Infinity"', "$1$2" + "1e999"
    )


def _nested_struct_expr(field_tree: dict | str) -> str:
    """Build a nested struct expression. A ``name[0]`` key becomes a single-element array."""
    if isinstance(field_tree, str):
        return field_tree
    fields = (
        (
            f"'{key[:-3]}', array({_nested_struct_expr(value)})"
            if "[0]" in key
            else f"'{key}', {_nested_struct_expr(value)}"
        )
        for key, value in field_tree.items()
    )
    return f"named_struct({', '.join(fields)})"


def _read_release(spark: SparkSession, location: str) -> DataFrame:
    source = Sources(spark, {"places": location})
    df = source.read_all_columns("places")
    if PLACE_ID not in df.columns:
        df = flatten_places(source.read("places"))
    return df.select(
        *(col(name).cast(sql_type) for name, (sql_type, _) in PLACE_FIELDS.items())
    )
