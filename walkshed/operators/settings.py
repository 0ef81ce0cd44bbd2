"""Helpers for settings tables, such as scenarios or rules, applied to every row of a large table.

Settings rows are embedded in the query plan as literals, which avoids a join.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import from_json, lit
from pyspark.sql.types import ArrayType, StructType

SETTINGS_PER_PASS = 24


def iter_batches(settings: DataFrame) -> Iterator[list[Row]]:
    """Yield rows in batches sized for one query plan. An empty table yields one empty batch."""
    rows = settings.toLocalIterator()
    yield list(islice(rows, SETTINGS_PER_PASS))
    while batch := list(islice(rows, SETTINGS_PER_PASS)):
        yield batch


def to_array_literal(rows: Sequence[Row], schema: StructType) -> Column:
    """Convert rows to a literal array of structs."""
    rows_json = json.dumps([row.asDict() for row in rows], default=str)
    return from_json(lit(rows_json), ArrayType(schema))
