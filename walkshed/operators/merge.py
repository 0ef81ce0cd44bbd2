"""Idempotent strategies for merging changed rows into a stored table."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from walkshed.operators.frames import get_latest_per_key
from walkshed.sources.scratch import materialize
from walkshed.sources.table import Table


class SchemaChange(NamedTuple):
    """The columns that a load added to or removed from its table."""

    added: tuple[str, ...] = ()
    removed: tuple[str, ...] = ()


def get_rows_after_position(
    feed: DataFrame, row_id: str, position: dict | None
) -> tuple[DataFrame, dict[str, int | None]]:
    """Return the feed rows after a checkpoint position, along with the new position.

    Ids are expected to increase in arrival order. A late row with a lower id is detected by a row
    count mismatch, in which case the whole feed is replayed.
    """
    id_col = col(row_id)
    position = position or {"last_id": None, "rows": 0}
    was_read = id_col <= lit(position["last_id"])
    last_id, row_count, read_count = feed.agg(
        F.max(id_col), count(id_col), count_if(was_read)
    ).first()
    unread = feed.filter(id_col <= lit(last_id))
    if 0 < read_count == position["rows"]:
        unread = unread.filter(~was_read)
    return unread, {"last_id": last_id, "rows": row_count}


def filter_newer_changes(
    stored: DataFrame, changes: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest change per key, unless the stored row is as recent. Nulls sort oldest."""

    def build_sort_key(alias: str) -> str:
        return "struct(" + ", ".join(f"{alias}.{name}" for name in order) + ")"

    same_key = " AND ".join(f"stored.{name} = change.{name}" for name in key)
    is_stale = expr(
        f"{same_key} AND {build_sort_key('stored')} >= {build_sort_key('change')}"
    )
    latest = materialize(get_latest_per_key(changes, key, order))
    # For a small change set, the semi join lets Spark scan the stored rows without shuffling them.
    matched = stored.join(latest, list(key), "left_semi")
    return latest.alias("change").join(matched.alias("stored"), is_stale, "left_anti")


def upsert_latest(
    table: Table, changes: DataFrame, key: Sequence[str], order: Sequence[str]
) -> Table:
    """Upsert the latest row per key, tolerating out-of-order and duplicate changes."""
    if not table.exists():
        return table.replace(get_latest_per_key(changes, key, order))
    return table.upsert(filter_newer_changes(table.read(), changes, key, order), key)


def load_increment(
    table: Table, source: DataFrame, key: Sequence[str], order: Sequence[str]
) -> SchemaChange:
    """Upsert the source rows above the table's high watermark on ``order[0]``.

    The filter is pushed down to the source scan, which keeps the load cheap but skips late data.
    The table's schema evolves to match ``source``; existing rows get null in new columns.
    """
    if not table.exists():
        table.replace(get_latest_per_key(source, key, order))
        return SchemaChange()
    # A row is only ever replaced by a later one, so superseded rows cannot affect the watermark.
    stored = table.read_with_superseded()
    if (
        max_value := stored.selectExpr(f"string(max({order[0]}))").first()[0]
    ) is not None:
        watermark = lit(max_value).cast(stored.schema[order[0]].dataType)
        source = source.filter(col(order[0]) > watermark)
    updates = get_latest_per_key(source, key, order)

    change = SchemaChange(
        added=tuple(name for name in source.columns if name not in stored.columns),
        removed=tuple(name for name in stored.columns if name not in source.columns),
    )
    if change == SchemaChange():
        table.upsert(updates, key)
    else:
        unchanged = (
            table.read().drop(*change.removed).join(updates, list(key), "left_anti")
        )
        table.replace(
            updates.unionByName(unchanged, allowMissingColumns=True), **change._asdict()
        )
    return change
