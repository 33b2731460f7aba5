"""Date arithmetic on ``timestamp_ntz`` values, independent of the session time zone.

Durations count unit boundaries crossed, matching the SLA definitions: 10:00:59 to 10:01:00 is
one minute, and 10:59 to 12:01 is two hours.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from accountlens.functions.columns import ColumnOrName, as_column


def start_of_day(day: date) -> Column:
    """Return the start of the given day as a ``timestamp_ntz``."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def coalesce_as_of(timestamp: ColumnOrName, as_of: date) -> Column:
    """Replace a null timestamp (an event that has not occurred yet) with the start of ``as_of``."""
    return F.coalesce(timestamp, start_of_day(as_of))


def in_last_days(timestamp: ColumnOrName, days: int, as_of: date) -> Column:
    """Check if a date or timestamp is at most ``days`` days before the start of ``as_of``."""
    return as_column(timestamp) >= F.lit(as_of - timedelta(days=days))


def in_last_months(timestamp: ColumnOrName, months: int, as_of: date) -> Column:
    """Check if a date or timestamp is at most ``months`` months before the start of ``as_of``."""
    return as_column(timestamp) >= F.add_months(F.lit(as_of), -months)


def start_of_month(timestamp: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(timestamp, "month")


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count minute boundaries from ``start`` to ``end``; negative if ``end`` is earlier."""
    return _to_time_units(end, "minute") - _to_time_units(start, "minute")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count hour boundaries from ``start`` to ``end``; negative if ``end`` is earlier."""
    return _to_time_units(end, "hour") - _to_time_units(start, "hour")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count day boundaries from ``start`` to ``end``; negative if ``end`` is earlier."""
    return F.datediff(end, start)


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp like ``2026-01-31 08:05:00``, dropping fractional seconds."""
    return F.substring_index(as_column(timestamp).cast("string"), ".", 1)


def _to_time_units(timestamp: ColumnOrName, unit: str) -> Column:
    # Avoid date_trunc and timestampdiff: they use the session time zone, so DST affects them.
    return (
        (as_column(timestamp) - start_of_day(date.min))
        .cast(f"interval {unit}")
        .cast("long")
    )
