"""Event-time helpers that control watermark advancement and state eviction.

A stateful operator evicts a group when the watermark reaches the single grouping column marked as event
time. ``with_time_column`` moves that metadata to a computed timestamp, such as a window end or a deadline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
)

from footfall.functions.times import epoch_ms, hour_end

# Event time of the end-of-input sentinel row, later than any window that contains a real event.
END_OF_INPUT_MS = 10**15

TIME_COLUMN = "clock"


def is_end_of_input() -> Column:
    """Return a predicate for the end-of-input sentinel row, whose other columns are all null."""
    return epoch_ms() >= END_OF_INPUT_MS


def filter_after_watermark(
    events: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Drop the sentinel row and filter by ``condition``. Dropped rows still advance the watermark.

    The optimizer pushes a filter below the watermark unless it references the event-time column,
    so the condition is ORed with an always-false predicate on that column.
    """
    real_events = events.filter(~is_end_of_input())
    return (
        real_events
        if condition is None
        else real_events.filter(condition | (epoch_ms() > END_OF_INPUT_MS))
    )


def with_time_column(df: DataFrame, timestamp: Column) -> DataFrame:
    """Add ``timestamp`` as ``TIME_COLUMN`` and mark it as the event time for downstream stateful operators.

    The watermark is still computed from ``event_time``, which remains as a regular column.
    """
    watermark_column = TIME_COLUMN if TIME_COLUMN in df.columns else "event_time"
    unmarked_columns = (
        (
            timestamp_micros(unix_micros(name)).alias(name)
            if name == watermark_column
            else name
        )
        for name in df.columns
    )
    marked_df = df.select(
        *unmarked_columns,
        timestamp.alias("_clock", metadata=df.schema[watermark_column].metadata),
    )
    return marked_df.drop(TIME_COLUMN).withColumnRenamed("_clock", TIME_COLUMN)


def with_expiry_time(df: DataFrame, end_ms: Column) -> DataFrame:
    """Set ``TIME_COLUMN`` to ``end_ms``, so a row is only considered late once the watermark reaches that time."""
    # The watermark starts at the epoch, so clamp earlier end times to keep those rows from always being late.
    return with_time_column(df, timestamp_millis(greatest(end_ms, lit(1))))


def group_by_window_end(df: DataFrame, end_column: str, *keys: str) -> GroupedData:
    """Group by ``end_column`` (epoch milliseconds) and ``keys``. A group closes when the watermark reaches its end."""
    return with_expiry_time(df, col(end_column)).groupBy(TIME_COLUMN, end_column, *keys)


def group_by_hour(events: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` and the UTC hour of ``event_time``, using the end of the hour as ``window_end``."""
    return group_by_window_end(
        events.withColumn("window_end", hour_end()), "window_end", *keys
    )
