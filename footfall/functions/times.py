"""Time arithmetic on epoch milliseconds. Nothing here depends on the session's time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_millis,
    when,
)

SECOND = 1_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
MICROS_PER_MS = 1_000

# The Unix epoch (1970-01-01) was a Thursday.
_FIRST_MONDAY_MS = 4 * DAY
_MAX_TIMESTAMP_MS = (2**63 - 1) // MICROS_PER_MS


def datetime_to_epoch_ms(dt: datetime) -> int:
    """A Python datetime, which must have a time zone, as epoch milliseconds."""
    return (dt - datetime.fromtimestamp(0, UTC)) // timedelta(milliseconds=1)


def epoch_ms(timestamp: Column | str = "event_time") -> Column:
    """A timestamp as epoch milliseconds, rounded down."""
    return unix_millis(timestamp)


def floor_to(value: Column, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``. Negative values round toward negative infinity."""
    return value - pmod(value, lit(step))


def floor_div(value: Column, step: int) -> Column:
    """Compute ``value // step`` with integer arithmetic to avoid floating-point precision loss."""
    return call_function("div", floor_to(value, step), lit(step))


def period_end(ms: Column, period_ms: int) -> Column:
    """Return the exclusive end of the epoch-aligned period of length ``period_ms`` containing ``ms``."""
    return floor_to(ms, period_ms) + period_ms


def hour_end(timestamp: Column | str = "event_time") -> Column:
    """The exclusive end of a timestamp's UTC hour, in epoch milliseconds."""
    return period_end(epoch_ms(timestamp), HOUR)


def week_end(ms: Column) -> Column:
    """Return the exclusive end of the week containing ``ms``. Weeks start on Monday at 00:00 UTC."""
    return period_end(ms - _FIRST_MONDAY_MS, WEEK) + _FIRST_MONDAY_MS


def utc_date(ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(floor_div(ms, DAY).cast("int"))


def event_date(timestamp: Column | str = "event_time") -> Column:
    """Return the UTC date of a timestamp."""
    return utc_date(epoch_ms(timestamp))


def window_date() -> Column:
    """Return the UTC date of the last millisecond before the ``window_end`` column."""
    return utc_date(col("window_end") - 1)


def format_utc(ms: Column) -> Column:
    """Format ``ms`` as a UTC string with at least one fractional digit, such as ``2024-03-15 08:00:05.0``.

    Values outside the timestamp range (about 292,000 years from the epoch) are formatted as plain numbers.
    """
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    timestamp_str = (epoch + expr("INTERVAL '0.001' SECOND") * ms).cast("string")
    formatted = concat(timestamp_str, when(ms % SECOND == 0, ".0").otherwise(""))
    return when(ms.between(-_MAX_TIMESTAMP_MS, _MAX_TIMESTAMP_MS), formatted).otherwise(
        ms.cast("string")
    )


def add_millis(timestamp: Column, ms: int) -> Column:
    """Add exactly ``ms`` milliseconds to ``timestamp``, regardless of daylight saving transitions."""
    return timestamp_micros(unix_micros(timestamp) + ms * MICROS_PER_MS)


def is_within_interval(start: Column | str, end: Column | str, ms: int) -> Column:
    """Check whether the timestamp ``end`` is at most ``ms`` milliseconds after ``start``."""
    return unix_micros(end) - unix_micros(start) <= ms * MICROS_PER_MS
