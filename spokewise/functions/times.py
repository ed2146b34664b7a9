"""Arithmetic on wall-clock times (``timestamp_ntz``).

``timestamp_diff`` and ``date_trunc`` convert through the session time zone, which shifts timestamps that
fall in a daylight-saving gap. These helpers use intervals instead, which are independent of the time zone.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, make_dt_interval, weekday


def timestamp_ntz_lit(value: datetime | date) -> Column:
    """Create a ``timestamp_ntz`` literal. A date is treated as midnight at the start of that day."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def _seconds_between_sql(start: str, end: str) -> str:
    return f"CAST({end} - {start} AS decimal(18, 6))"


def seconds_between(start: str, end: str) -> Column:
    """Return the signed difference from column ``start`` to column ``end`` in fractional seconds."""
    return expr(f"double({_seconds_between_sql(start, end)})")


def millis_between(start: str, end: str) -> Column:
    """Return the signed difference from column ``start`` to column ``end`` in milliseconds, rounded down."""
    return expr(f"bigint(floor({_seconds_between_sql(start, end)} * 1000))")


def epoch_millis(timestamp_col: str) -> Column:
    """Convert the named column to milliseconds since 1970-01-01 00:00:00, rounded down."""
    return millis_between("TIMESTAMP_NTZ '1970-01-01 00:00:00'", timestamp_col)


def timestamp_at_hour(day: Column, hour: Column) -> Column:
    """Return the timestamp at the start of ``hour`` on ``day``."""
    return day.cast("timestamp_ntz") + make_dt_interval(hours=hour)


def is_weekend(timestamp_col: Column | str) -> Column:
    """Return true for Saturdays and Sundays."""
    return weekday(timestamp_col) >= 5


@dataclass(frozen=True)
class Period:
    """A time range with inclusive bounds."""

    start: datetime
    end: datetime

    def holds_ride(self) -> Column:
        """Return true for rows where ``started_at >= start`` and ``ended_at <= end``."""
        return (col("started_at") >= timestamp_ntz_lit(self.start)) & (
            col("ended_at") <= timestamp_ntz_lit(self.end)
        )
