"""Helpers for naive UTC timestamps, independent of the session and system time zones."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr


def as_utc(value: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be in UTC already."""
    return (
        value.astimezone(timezone.utc).replace(tzinfo=None) if value.tzinfo else value
    )


def timestamp_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is interpreted as the start of that day."""
    if isinstance(value, datetime):
        value = as_utc(value)
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def seconds_between(start: str, end: str) -> str:
    """Return SQL for the exact number of seconds from ``start`` to ``end``."""
    return f"cast({end} - {start} AS decimal(20, 6))"
