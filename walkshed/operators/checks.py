"""Column-level data quality checks. All checks on a table run in a single scan."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, expr, inline, when

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"


class Check(NamedTuple):
    """A data quality check on a single column."""

    column: str
    name: str
    values: tuple[str | bool, ...] = ()


class ChecksFailed(RuntimeError):
    """Raised after the report is written, if the job is configured to stop on a failed check."""


def not_null(*columns: str) -> list[Check]:
    """Create a check for each column that counts one failure per null value."""
    return [Check(column, NOT_NULL) for column in columns]


def unique(column: str) -> Check:
    """Create a check that counts one failure per distinct non-null value that has duplicates."""
    return Check(column, UNIQUE)


def accepted_values(column: str, values: Iterable[str | bool]) -> Check:
    """Create a check that counts one failure per distinct non-null value not in ``values``."""
    return Check(column, ACCEPTED_VALUES, tuple(values))


def run_checks(
    df: DataFrame, checks: Sequence[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``column_name``, ``check_name``, ``failures`` and ``passed`` per group and check.

    Each result also has the group's ``row_count``. Without ``by``, an empty table passes.
    """
    # Each row also emits a sentinel check number, so the same scan yields the total row count.
    candidates = _count_candidate_failures(
        df, checks, by, [check.column for check in checks], count_rows=True
    )

    def failure_count_sql(check_no: int, check: Check) -> str:
        weights = {
            NOT_NULL: "row_count",
            UNIQUE: "int(row_count > 1)",
            ACCEPTED_VALUES: "1",
        }
        return f"coalesce(sum({weights[check.name]}) FILTER (WHERE check_no = {check_no}), 0)"

    outcomes_sql = ", ".join(
        f"struct({_check_labels_sql(check)}, {failure_count_sql(check_no, check)} AS failures)"
        for check_no, check in enumerate(checks)
    )
    return (
        candidates.groupBy(*by)
        .agg(
            expr(f"array({outcomes_sql}) AS outcomes"),
            expr(f"sum(IF(check_no = {len(checks)}, row_count, 0)) AS all_rows"),
        )
        .selectExpr(*by, "inline(outcomes)", "all_rows")
        .selectExpr("*", "failures = 0 AS passed", "coalesce(all_rows, 0) AS row_count")
        .drop("all_rows")
    )


def find_failing_records(
    df: DataFrame, checks: Sequence[Check], record_id: str
) -> DataFrame:
    """Return the ``row_count`` of failing rows per check and ``record_id``.

    For a ``unique`` check, the duplicated value is reported as the record id.
    """
    value_columns = [
        check.column if check.name == UNIQUE else record_id for check in checks
    ]
    labels_sql = ", ".join(f"struct({_check_labels_sql(check)})" for check in checks)
    return (
        _count_candidate_failures(df, checks, (), value_columns)
        .selectExpr(
            f"array({labels_sql})[check_no] AS label", "value AS record_id", "row_count"
        )
        .select("label.*", "record_id", "row_count")
        .filter(f"check_name != '{UNIQUE}' OR row_count > 1")
    )


def _check_labels_sql(check: Check) -> str:
    return f"'{check.column}' AS column_name, '{check.name}' AS check_name"


def _count_candidate_failures(
    df: DataFrame,
    checks: Sequence[Check],
    by: Sequence[str],
    value_columns: Sequence[str],
    count_rows: bool = False,
) -> DataFrame:
    """Count failing rows (all non-null rows for ``unique``) by group, check and reported value."""

    def build_entry(check_no: int, value_sql: str) -> Column:
        return expr(f"struct({check_no} AS check_no, string({value_sql}) AS value)")

    def is_candidate(check: Check) -> Column:
        if check.name == ACCEPTED_VALUES:
            return ~col(check.column).isin(*check.values)
        return expr(f"{check.column} IS {'NOT ' if check.name == UNIQUE else ''}NULL")

    entries = [
        when(is_candidate(c), build_entry(i, value_columns[i]))
        for i, c in enumerate(checks)
    ]
    if count_rows:
        entries.append(build_entry(len(checks), "NULL"))
    return (
        df.select(*by, inline(array(*entries)))
        .filter("check_no IS NOT NULL")
        .groupBy(*by, "check_no", "value")
        .agg(count("*").alias("row_count"))
    )
