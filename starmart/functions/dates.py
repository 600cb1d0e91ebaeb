"""Date and time dimension keys, and the date range of the warehouse calendar.

All timestamps are wall-clock times (``timestamp_ntz``) and are never converted to instants,
so results do not depend on the session time zone. Functions take column names.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, expr, lit

# The date dimension's sentinel member for "no date", and the keys assigned to null timestamps.
SENTINEL_TIMESTAMP = datetime(1900, 1, 1)
MISSING_DATE_KEY = -1
MISSING_TIME_KEY = 1

SECONDS_PER_DAY = 86_400


def get_calendar_range() -> tuple[date, date]:
    """Return the calendar's start date (inclusive) and end date (exclusive).

    Override them with ``spark.starmart.calendar.start`` and ``spark.starmart.calendar.end``.
    """
    conf = SparkSession.active().conf
    return (
        date.fromisoformat(conf.get("spark.starmart.calendar.start", "2015-01-01")),
        date.fromisoformat(conf.get("spark.starmart.calendar.end", "2025-01-01")),
    )


def timestamp_ntz_literal(value: datetime | None) -> Column:
    """Create a ``timestamp_ntz`` literal. Plain ``lit`` would interpret the value in the system time zone."""
    return lit(value and value.isoformat()).cast("timestamp_ntz")


def in_time_range(
    timestamp: str, start: datetime | None, end: datetime | None
) -> Column:
    """Check whether a timestamp is in ``[start, end)``, where ``None`` means unbounded."""
    start_condition = (
        col(timestamp) >= timestamp_ntz_literal(start) if start else lit(True)
    )
    return (
        start_condition & (col(timestamp) < timestamp_ntz_literal(end))
        if end
        else start_condition
    )


def _in_calendar_sql(timestamp: str, calendar_range: tuple[date, date]) -> str:
    return f"({timestamp} >= TIMESTAMP_NTZ '{calendar_range[0]}' AND {timestamp} < TIMESTAMP_NTZ '{calendar_range[1]}')"


def in_calendar(timestamp: str) -> Column:
    """Check whether a timestamp is within the calendar range; null for null input."""
    return expr(_in_calendar_sql(timestamp, get_calendar_range()))


def all_in_calendar_or_null(*timestamps: str) -> Column:
    """Check whether every timestamp is either null or within the calendar range."""
    calendar_range = get_calendar_range()
    return expr(
        " AND ".join(
            f"({name} IS NULL OR {_in_calendar_sql(name, calendar_range)})"
            for name in timestamps
        )
    )


def _epoch_seconds_sql(timestamp: str) -> str:
    """Build SQL for epoch seconds, which is several times faster than extracting the time fields.

    ``unix_timestamp`` truncates towards zero, so pre-1970 timestamps with fractional seconds need correcting.
    """
    was_rounded_up = f"{timestamp} < TIMESTAMP_NTZ '1970-01-01' AND extract(SECOND FROM {timestamp}) % 1 > 0"
    return f"(unix_timestamp({timestamp}) - int({was_rounded_up}))"


def date_key(timestamp: str) -> Column:
    """Return the date dimension key (yyyymmdd): -1 for a null timestamp, null outside the calendar range.

    Computing the key instead of looking it up avoids one join per date role.
    """
    return expr(
        f"""CASE WHEN {timestamp} IS NULL THEN {MISSING_DATE_KEY}
                 WHEN {_in_calendar_sql(timestamp, get_calendar_range())}
                 THEN year({timestamp}) * 10000 + month({timestamp}) * 100 + day({timestamp}) END"""
    )


def time_key(timestamp: str) -> Column:
    """Return the time dimension key: whole seconds since midnight plus 1, or 1 for a null timestamp."""
    return expr(
        f"nvl(int(pmod({_epoch_seconds_sql(timestamp)}, {SECONDS_PER_DAY})) + 1, {MISSING_TIME_KEY})"
    )


def date_from_key(key: str) -> Column:
    """Convert a date key to a date; null for the sentinel."""
    return expr(
        f"IF({key} > 0, make_date(int({key} div 10000), int({key} div 100) % 100, {key} % 100), NULL)"
    )


def month_from_key(key: str) -> Column:
    """Convert a date key to its month as yyyymm; null for the sentinel."""
    return expr(f"IF({key} > 0, int({key} div 100), NULL)")


def epoch_seconds(timestamp: str) -> Column:
    """Return whole wall-clock seconds since the epoch, for durations that ignore daylight saving time."""
    return expr(_epoch_seconds_sql(timestamp))


def year_month(date_col: str) -> Column:
    """Return the month of a date or timestamp as yyyymm."""
    return expr(f"year({date_col}) * 100 + month({date_col})")


def month_index(date_col: str) -> Column:
    """Convert a date or timestamp to a sequential index that increases by 1 each month."""
    return expr(f"year({date_col}) * 12 + month({date_col}) - 1")


def month_from_index(index: str) -> Column:
    """Convert a ``month_index`` value to yyyymm."""
    return expr(f"int({index} div 12) * 100 + {index} % 12 + 1")
