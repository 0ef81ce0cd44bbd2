"""Data quality checks collected as observed metrics during a write, to avoid a second scan.

The input is deduplicated by key, with each key's source row count in ``copies``. That count
determines the key's ``unique`` check and weights the row in all other checks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_compact,
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    struct,
    when,
)

from walkshed.operators.checks import ACCEPTED_VALUES, NOT_NULL, UNIQUE, Check

COPIES = "copies"


def deduplicate_with_count(rows: DataFrame, key: str) -> DataFrame:
    """Keep an arbitrary row per key with the key's row count, at the cost of plain deduplication."""
    row = any_value(struct(*rows.columns)).alias("row")
    return rows.groupBy(key).agg(row, count("*").alias(COPIES)).select("row.*", COPIES)


class ObservedChecks:
    """Collects check metrics during a write. Write ``rows`` once, then call ``failures``.

    Metrics are collected in the write stage, where Spark counts a retried task only once.
    """

    def __init__(self, rows: DataFrame, key: str, checks: Sequence[Check]) -> None:
        if any(check.name == UNIQUE and check.column != key for check in checks):
            raise ValueError(f"only {key} can be observed to be unique")
        self._checks = checks
        self._observation = Observation()
        metrics = (_build_metric(check).alias(str(i)) for i, check in enumerate(checks))
        self.rows = rows.observe(self._observation, *metrics)

    def failures(self, written: DataFrame) -> dict[Check, int]:
        """Return the failure counts that ``run_checks`` would report before deduplication.

        An observation cannot count distinct values in bounded memory. A column is read back from
        ``written`` for a distinct count only if it contains two or more unaccepted values.
        """
        metrics, failures = self._observation.get, {}
        for i, check in enumerate(self._checks):
            value = metrics.get(str(i))
            if check.name != ACCEPTED_VALUES:
                failures[check] = value or 0
            elif len(value or ()) < 2:
                failures[check] = len(value or ())
            else:
                failures[check] = written.agg(
                    count_distinct(_unaccepted_value(check))
                ).first()[0]
        return failures


def _build_metric(check: Check) -> Column:
    value, copies = col(check.column), col(COPIES)
    if check.name == NOT_NULL:
        return F.sum(when(value.isNull(), copies))
    if check.name == UNIQUE:
        return count_if(value.isNotNull() & (copies > 1))
    min_max = array(F.min(_unaccepted_value(check)), F.max(_unaccepted_value(check)))
    return array_distinct(array_compact(min_max))


def _unaccepted_value(check: Check) -> Column:
    return when(~col(check.column).isin(*check.values), col(check.column))
