"""Late-event analysis, based on replaying rows in arrival order.

These analyses show what a job would drop if it closed windows as soon as the watermark passed them, which
helps in choosing a watermark delay. Watermarks are tracked separately per file and per topic partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from footfall.functions.predicates import is_view
from footfall.functions.times import HOUR, MINUTE, SECOND, epoch_ms, floor_div, hour_end
from footfall.operators.parsing import parse_access_log, parse_behavior
from footfall.operators.sequences import with_preceding_max
from footfall.operators.window_totals import to_event_ranges, sum_ranges
from footfall.operators.windows import ITEM_WINDOW, URL_WINDOW, SlidingWindow
from footfall.sources.tables import BEHAVIOR_LINES, TOPIC_MESSAGES
from footfall.sources.topics import ACCESS_LOG_TOPIC, messages_to_lines
from footfall.sql_fragments import (
    ITEM_WINDOWS_SQL,
    STRICT_SHOP_EVENTS_SQL,
    TOPIC_REQUESTS_SQL,
    TRIMMED_SHOP_EVENTS_SQL,
    URL_WINDOWS_SQL,
    hour_end_sql,
)

CANDIDATE_DELAYS_MS = (0, 100, SECOND, MINUTE, 10 * MINUTE, HOUR)


def _views_with_watermark(events: DataFrame) -> DataFrame:
    """Return view events with the watermark ``clock_ms``: the maximum event time on earlier lines of the same file."""
    return with_preceding_max(
        events, ["file_name"], "line_no", clock_ms=epoch_ms()
    ).filter(is_view())


def _views_with_watermark_sql(events_sql: str) -> str:
    return f"""
    SELECT *, max(ms) OVER (
        PARTITION BY file_name ORDER BY line_no ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW
    ) AS clock_ms
    FROM ({events_sql}) QUALIFY behavior = 'pv'
    """


def count_late_item_views(
    events: DataFrame, window: SlidingWindow = ITEM_WINDOW, size: int = 0
) -> DataFrame:
    """Count on-time and late views per item and window.

    ``events`` must include ``file_name`` and ``line_no``; ``size`` is its approximate row count.
    """
    range_start = col("enters")
    range_end = col("leaves")
    is_late = col("late_cnt") == 1
    first_open_window = least(
        greatest(window.first_end(col("clock_ms")), range_start), range_end
    )
    # Split each view's window range into closed windows (late) and open windows (on time).
    ranges = (
        to_event_ranges(_views_with_watermark(events), window)
        .withColumn("late_cnt", explode(lit([1, 0])))
        .withColumns(
            {
                "enters": when(is_late, range_start).otherwise(first_open_window),
                "leaves": when(is_late, first_open_window).otherwise(range_end),
                "cnt": 1 - col("late_cnt"),
            }
        )
    )
    return sum_ranges(
        ranges, window, ["item_id"], ["cnt", "late_cnt"], size
    ).per_window()


def item_counts_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count item views per one-hour sliding window, dropping late views from closed windows but not open ones."""
    lines = BEHAVIOR_LINES.read(spark, data_dir)
    return count_late_item_views(parse_behavior(lines).valid(), size=lines.count())


ITEM_COUNTS_LATE_DROP_SQL = f"""
SELECT window_end, item_id, count(*) FILTER (clock_ms IS NULL OR clock_ms < window_end) AS cnt,
       count(*) FILTER (clock_ms >= window_end) AS late_cnt
FROM (SELECT item_id, clock_ms, {ITEM_WINDOWS_SQL} FROM ({_views_with_watermark_sql(TRIMMED_SHOP_EVENTS_SQL)}))
GROUP BY ALL
"""


def find_late_messages(
    messages: DataFrame, window: SlidingWindow = URL_WINDOW, delay_ms: int = SECOND
) -> DataFrame:
    """Find the late messages among one topic's parsed messages and count the windows each one missed."""
    watermarked = with_preceding_max(
        messages, ["partition_no"], "msg_offset", watermark_ms=epoch_ms() - delay_ms
    )
    closed_windows = floor_div(col("watermark_ms"), window.slide) - floor_div(
        epoch_ms(), window.slide
    )
    return watermarked.filter(closed_windows > 0).select(
        "partition_no",
        "msg_offset",
        epoch_ms().alias("event_ms"),
        "watermark_ms",
        least(closed_windows, lit(window.overlap)).alias("windows_missed"),
    )


def late_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the access-log messages that miss at least one window with a one-second watermark delay."""
    lines = messages_to_lines(TOPIC_MESSAGES.read(spark, data_dir), ACCESS_LOG_TOPIC)
    return find_late_messages(parse_access_log(lines).valid())


LATE_REQUESTS_SQL = f"""
WITH clocked AS (
    SELECT *, max(ms) OVER (
        PARTITION BY partition_no ORDER BY msg_offset ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW
    ) - 1000 AS watermark_ms
    FROM ({TOPIC_REQUESTS_SQL})
)
SELECT partition_no, msg_offset, ms AS event_ms, watermark_ms, count(*) AS windows_missed
FROM (SELECT partition_no, msg_offset, ms, watermark_ms, {URL_WINDOWS_SQL} FROM clocked)
WHERE window_end <= watermark_ms GROUP BY ALL
"""


def compare_watermark_delays(
    events: DataFrame, delays_ms: Sequence[int] = CANDIDATE_DELAYS_MS
) -> DataFrame:
    """Per watermark delay and UTC hour, count the dropped views and the visitors whose views are all dropped."""
    lateness_ms = col("clock_ms") - hour_end()
    lost_col_by_delay = {delay: f"lost_{i}" for i, delay in enumerate(delays_ms)}
    lost_view_counts = (
        count_if(lateness_ms >= delay).alias(name)
        for delay, name in lost_col_by_delay.items()
    )
    visitor_counts = (
        _views_with_watermark(events)
        .groupBy(hour_end().alias("window_end"), "user_id")
        .agg(count("*").alias("views"), *lost_view_counts)
    )
    loss_structs = (
        struct(
            lit(delay).cast("long").alias("delay_ms"),
            F.sum(name).alias("lost_views"),
            count_if(col(name) == col("views")).alias("lost_visitors"),
        )
        for delay, name in lost_col_by_delay.items()
    )
    return (
        visitor_counts.groupBy("window_end")
        .agg(F.sum("views").alias("page_views"), array(*loss_structs).alias("losses"))
        .select("window_end", "page_views", inline("losses"))
        .select("delay_ms", "window_end", "page_views", "lost_views", "lost_visitors")
    )


def watermark_delay_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the views and visitors dropped per hour for watermark delays from zero to one hour."""
    return compare_watermark_delays(
        parse_behavior(BEHAVIOR_LINES.read(spark, data_dir), trim=False).valid()
    )


WATERMARK_DELAY_LOSSES_SQL = f"""
WITH judged AS (
    SELECT user_id, {hour_end_sql()} AS window_end, delay_ms, coalesce(clock_ms >= window_end + delay_ms, false) AS lost
    FROM (
        SELECT *, unnest([0, 100, 1000, 60000, 600000, 3600000]::BIGINT[]) AS delay_ms
        FROM ({_views_with_watermark_sql(STRICT_SHOP_EVENTS_SQL)})
    )
)
SELECT delay_ms, window_end, count(*) AS page_views, count(*) FILTER (lost) AS lost_views,
       count(DISTINCT user_id) - count(DISTINCT user_id) FILTER (NOT lost) AS lost_visitors
FROM judged GROUP BY ALL
"""
