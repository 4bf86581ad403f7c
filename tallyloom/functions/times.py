"""Helpers for UTC timestamps, half-open time ranges and fixed-width time buckets."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, timestamp_micros, trunc, unix_micros

from tallyloom.functions.values import ColumnOrName, as_column

TimeLike = datetime | date | str

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def utc(moment: TimeLike) -> datetime:
    """Convert a date, datetime or ISO string to a UTC datetime. Naive values are assumed to be UTC."""
    parsed = datetime.fromisoformat(str(moment))
    return (
        parsed.astimezone(timezone.utc)
        if parsed.tzinfo
        else parsed.replace(tzinfo=timezone.utc)
    )


def to_utc_date(moment: TimeLike | None) -> date | None:
    """Return the UTC date of `moment`, passing through None (an unbounded range endpoint)."""
    return None if moment is None else utc(moment).date()


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for watermarks and time windows."""
    return f"{to_micros(duration)} microseconds"


def in_time_range(
    timestamp: ColumnOrName, start: TimeLike | None = None, end: TimeLike | None = None
) -> Column:
    """Check that a timestamp is non-null and in [start, end). An omitted bound leaves that side unbounded."""
    timestamp = as_column(timestamp)
    condition = timestamp.isNotNull()
    if start is not None:
        condition &= timestamp >= utc(start)
    if end is not None:
        condition &= timestamp < utc(end)
    return condition


def floor_time(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Round a timestamp down to the start of its epoch-aligned bucket of size `width`."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(width))))


def ceil_time(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Round a timestamp up to the first bucket boundary at or after it."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros + pmod(-epoch_micros, lit(to_micros(width))))


def trunc_to_week(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp or date to the Monday of its week."""
    return trunc(timestamp, "week")


def trunc_to_month(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return trunc(timestamp, "month")
