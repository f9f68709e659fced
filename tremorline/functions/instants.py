"""Timestamp helpers. All times are UTC, stored as ``timestamp_ntz`` and independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    date_format,
    lit,
    pmod,
    timestamp_add,
)

UNKNOWN_MONTH = "unknown"
_EPOCH = datetime(1970, 1, 1)


def timestamp_literal(value: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. A date is interpreted as the start of that day."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def duration_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def date_to_epoch_millis(day: date) -> int:
    """Return the start of the given day in epoch milliseconds."""
    return (day - _EPOCH.date()) // timedelta(milliseconds=1)


def from_epoch_millis(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp. The result is exact, including before 1970."""
    return timestamp_add("MILLISECOND", millis, timestamp_literal(_EPOCH))


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to integer epoch microseconds."""
    return (
        (timestamp - timestamp_literal(_EPOCH)).cast("decimal(19, 6)") * 1_000_000
    ).cast("bigint")


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without casting to double."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def day_of(column: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return col(column).cast("date")


def month_label(timestamp: Column) -> Column:
    """Format the UTC month as ``yyyy-MM``, or return ``unknown`` for a null timestamp."""
    return coalesce(date_format(timestamp.cast("date"), "yyyy-MM"), lit(UNKNOWN_MONTH))
