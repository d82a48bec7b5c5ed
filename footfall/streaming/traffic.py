"""Streaming traffic metrics: hourly views and visitors, day-to-date totals, and hourly anomaly alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_or,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    sequence,
    when,
    window,
)

from footfall.functions.predicates import VIEW, is_view
from footfall.functions.times import (
    DAY,
    HOUR,
    epoch_ms,
    hour_end,
    period_end,
    window_date,
)
from footfall.plans.visitors import (
    PAGE_VIEWS_BACKFILL_SQL,
    UNIQUE_VISITORS_BACKFILL_SQL,
)
from footfall.sources.sinks import collect_partition_values
from footfall.sources.tables import BEHAVIOR_EVENTS, BEHAVIOR_LINES, read_partitions
from footfall.sql_fragments import EVENT_DATE_SQL, hour_end_sql
from footfall.streaming.event_time import (
    TIME_COLUMN,
    END_OF_INPUT_MS,
    with_expiry_time,
    group_by_hour,
    group_by_window_end,
    filter_after_watermark,
)
from footfall.streaming.job import StreamJob

PAGE_VIEWS_SCHEMA = "window_end bigint, behavior string, cnt bigint"
UNIQUE_VISITORS_SCHEMA = "window_end bigint, cnt bigint"
ESTIMATED_VISITORS_SCHEMA = "window_end bigint, page_views bigint, visitors bigint"
DAY_TO_DATE_SCHEMA = (
    "event_date date, window_end bigint, page_views bigint, visitors bigint"
)
SPIKE_ALERTS_SCHEMA = (
    "window_end bigint, page_views bigint, baseline double, alert string"
)


def _stream_views_from_lines(job: StreamJob, source: str, delay_ms: int) -> DataFrame:
    events = job.stream_shop_lines(source, trim=False).select(
        "user_id", "behavior", "event_time"
    )
    return filter_after_watermark(job.with_watermark(events, delay_ms), is_view())


def _tumbling_window(job: StreamJob, window_ms: int) -> Column:
    job.pin(window_ms=window_ms)
    return window("event_time", f"{window_ms} milliseconds")


def run_page_views(
    job: StreamJob, source: str, window_ms: int = HOUR, delay_ms: int = 100
) -> DataFrame:
    """Count views per hour from a stream of shop CSV lines. Writes and returns the ``page_views`` table."""
    counts = (
        _stream_views_from_lines(job, source, delay_ms)
        .groupBy(_tumbling_window(job, window_ms))
        .agg(count("*").alias("cnt"))
    )
    job.run_into(
        "page_views",
        counts.select(
            epoch_ms("window.end").alias("window_end"),
            lit(VIEW).alias("behavior"),
            "cnt",
        ),
    )
    return job.read("page_views", PAGE_VIEWS_SCHEMA)


def page_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the shop's CSV lines and return views per hour."""
    return run_page_views(
        StreamJob.replay(spark, "page-views"), BEHAVIOR_LINES.path(data_dir)
    )


PAGE_VIEWS_JOB_SQL = PAGE_VIEWS_BACKFILL_SQL


def run_unique_visitors(
    job: StreamJob, source: str, window_ms: int = HOUR, delay_ms: int = 0
) -> DataFrame:
    """Compute exact distinct visitors per hour from a stream of shop CSV lines.

    State holds one row per user and open window. Deduplication uses an aggregation because, unlike
    ``dropDuplicates``, it combines a heavy user's views before the shuffle. Writes and returns the
    ``unique_visitors`` table.
    """
    user_counts = (
        _stream_views_from_lines(job, source, delay_ms)
        .groupBy(_tumbling_window(job, window_ms), "user_id")
        .count()
    )
    job.run_into(
        "unique_visitors",
        user_counts.select(epoch_ms("window.end").alias("window_end")),
        lambda batch_df: batch_df.groupBy("window_end").agg(count("*").alias("cnt")),
    )
    return job.read("unique_visitors", UNIQUE_VISITORS_SCHEMA)


def unique_visitors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the shop's CSV lines and return distinct visitors per hour."""
    return run_unique_visitors(
        StreamJob.replay(spark, "unique-visitors"), BEHAVIOR_LINES.path(data_dir)
    )


UNIQUE_VISITORS_JOB_SQL = UNIQUE_VISITORS_BACKFILL_SQL


def run_estimated_visitors(
    job: StreamJob, source: str, precision: int = 14, delay_ms: int = 0
) -> DataFrame:
    """Compute hourly views and approximate distinct visitors from a stream of typed shop events.

    Each open window holds one HyperLogLog sketch of at most ``2 ** precision`` bytes, with a standard
    error of 0.8% at the default precision. Writes and returns the ``estimated_visitors`` table.
    """
    job.pin(precision=precision)
    events = job.with_watermark(job.stream_table(source, BEHAVIOR_EVENTS), delay_ms)
    hourly_metrics = group_by_hour(
        filter_after_watermark(events, is_view("user_id"))
    ).agg(
        count("*").alias("page_views"),
        hll_sketch_estimate(hll_sketch_agg("user_id", precision)).alias("visitors"),
    )
    job.run_into("estimated_visitors", hourly_metrics.drop(TIME_COLUMN))
    return job.read("estimated_visitors", ESTIMATED_VISITORS_SCHEMA)


def approx_unique_visitors_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the shop's archive and return hourly views and approximate distinct visitors."""
    return run_estimated_visitors(
        StreamJob.replay(spark, "estimated-visitors"), BEHAVIOR_EVENTS.path(data_dir)
    )


def run_day_to_date_traffic(
    job: StreamJob, source: str, delay_ms: int = 0
) -> DataFrame:
    """Compute day-to-date views and exact distinct visitors per hour from a stream of typed shop events.

    When an hourly window closes, it emits two rows per visitor: one for the hour's views and one
    (``is_claim``) for the daily visitor count. The latter are deduplicated per user and day, with
    state expiring at the end of the day. Writes and returns the ``day_to_date`` table.
    """
    views = filter_after_watermark(
        job.with_watermark(job.stream_table(source, BEHAVIOR_EVENTS), delay_ms),
        is_view(),
    )
    user_counts = group_by_hour(views, "user_id").agg(count("*").alias("views"))
    expires_at = when(
        col("is_claim"), period_end(col("window_end") - 1, DAY)
    ).otherwise(col("window_end"))
    exploded = user_counts.withColumn(
        "is_claim", explode(lit([False, True]))
    ).withColumn("kept_until", expires_at)
    deduplicated = with_expiry_time(exploded, expires_at).dropDuplicates(
        [TIME_COLUMN, "kept_until", "is_claim", "user_id"]
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        dated_df = batch_df.withColumn("event_date", window_date())
        existing_totals = read_partitions(
            batch_df.sparkSession,
            job.path("day_to_date"),
            f"{DAY_TO_DATE_SCHEMA}, batch bigint",
            "event_date",
            collect_partition_values(dated_df, "event_date"),
        )
        totals = _compute_running_totals(
            _compute_hourly_deltas(dated_df),
            existing_totals.filter(col("batch") < batch_id),
        )
        job.append("day_to_date", totals, batch_id, col("event_date"))
        job.echo(totals)

    job.run_with(deduplicated.drop(TIME_COLUMN, "kept_until"), write_batch)
    return job.read("day_to_date", DAY_TO_DATE_SCHEMA)


def _compute_hourly_deltas(batch_df: DataFrame) -> DataFrame:
    """Count views and new visitors per hour, attributing each new visitor to their earliest closed hour."""
    user_day_window = Window.partitionBy("event_date", "user_id")
    attributed_hour = when(
        col("is_claim"), F.min("window_end").over(user_day_window)
    ).otherwise(col("window_end"))
    return (
        batch_df.withColumn("window_end", attributed_hour)
        .groupBy("event_date", "window_end")
        .agg(
            F.sum(when(~col("is_claim"), col("views"))).alias("page_views"),
            count(when(col("is_claim"), col("user_id"))).alias("visitors"),
        )
    )


def _compute_running_totals(deltas: DataFrame, existing_totals: DataFrame) -> DataFrame:
    """Compute the cumulative sum of ``deltas`` within each day, starting from ``existing_totals``."""
    metric_columns = ("page_views", "visitors")
    initial_totals = existing_totals.groupBy("event_date").agg(
        *(F.max(name).alias(name) for name in metric_columns)
    )
    cumulative_window = Window.partitionBy("event_date").orderBy(
        asc_nulls_first("window_end")
    )
    return (
        deltas.unionByName(initial_totals, allowMissingColumns=True)
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in metric_columns}
        )
        .filter(col("window_end").isNotNull())
    )


def day_to_date_traffic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the shop's archive and return day-to-date views and visitors for each hour."""
    return run_day_to_date_traffic(
        StreamJob.replay(spark, "day-to-date"), BEHAVIOR_EVENTS.path(data_dir)
    )


DAY_TO_DATE_TRAFFIC_STREAM_SQL = f"""
WITH views AS (
    SELECT user_id, {EVENT_DATE_SQL} AS event_date, {hour_end_sql()} AS window_end
    FROM behavior_events WHERE behavior = 'pv' AND event_time IS NOT NULL
)
SELECT hours.event_date, hours.window_end, count(*) AS page_views, count(DISTINCT user_id) AS visitors
FROM (SELECT DISTINCT event_date, window_end FROM views) AS hours
JOIN views ON views.event_date = hours.event_date AND views.window_end <= hours.window_end
GROUP BY ALL
"""


def run_traffic_spike_alerts(
    job: StreamJob, source: str, days: int = 3, factor: float = 2.0, delay_ms: int = 0
) -> DataFrame:
    """Alert on hours with views far above or below the baseline, from a stream of typed shop events.

    The baseline is the mean of the same hour over the previous ``days`` days, each of which must have
    at least one view in that hour. Each closed window adds its count to the state of those future
    windows, so hours with no views are evaluated too. Only views advance the watermark, so an outage
    is reported once views resume. Writes and returns the ``alerts`` table.
    """
    job.pin(days=days)
    views = job.with_watermark(
        job.stream_table(source, BEHAVIOR_EVENTS).filter(is_view()), delay_ms
    )
    # The end-of-input marker passes through as its own window, which identifies the last micro-batch.
    hourly_counts = group_by_window_end(
        views.withColumn("hour_end", least(hour_end(), lit(END_OF_INPUT_MS))),
        "hour_end",
    ).count()
    exploded = hourly_counts.withColumn(
        "days_later", explode(sequence(lit(0).cast("long"), lit(days)))
    )
    is_current_day = col("days_later") == 0
    counts_with_history = group_by_window_end(
        exploded.withColumn("window_end", col("hour_end") + col("days_later") * DAY),
        "window_end",
    ).agg(
        F.sum(when(is_current_day, col("count")).otherwise(0)).alias("page_views"),
        F.sum(when(~is_current_day, col("count"))).alias("earlier_views"),
        count_if(~is_current_day).alias("earlier_days"),
    )
    job.run_into(
        "alerts",
        counts_with_history.drop(TIME_COLUMN),
        lambda batch_df: _detect_spikes(
            _drop_hours_after_last_view(batch_df), days, factor
        ),
    )
    return job.read("alerts", SPIKE_ALERTS_SCHEMA)


def _drop_hours_after_last_view(batch_df: DataFrame) -> DataFrame:
    """Drop windows after the last view that were closed only by the end-of-input marker."""
    is_end_marker = col("window_end") == END_OF_INPUT_MS
    is_last_batch, last_view_window_end = batch_df.agg(
        bool_or(is_end_marker),
        F.max(when(~is_end_marker & (col("page_views") > 0), col("window_end"))),
    ).first()
    return (
        batch_df.filter(col("window_end") <= lit(last_view_window_end))
        if is_last_batch
        else batch_df
    )


def _detect_spikes(hourly_counts: DataFrame, days: int, factor: float) -> DataFrame:
    scaled_views = col("page_views") * days
    historical_views = col("earlier_views")
    alert = when(scaled_views > historical_views * factor, "surge").when(
        scaled_views * factor < historical_views, "drop"
    )
    return hourly_counts.filter(
        (col("earlier_days") == days) & alert.isNotNull()
    ).select(
        "window_end",
        "page_views",
        (historical_views / days).alias("baseline"),
        alert.alias("alert"),
    )


def traffic_spike_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the shop's archive and return hours with over twice or under half the three-day baseline views."""
    return run_traffic_spike_alerts(
        StreamJob.replay(spark, "spike-alerts"), BEHAVIOR_EVENTS.path(data_dir)
    )


TRAFFIC_SPIKE_ALERTS_STREAM_SQL = f"""
WITH hours AS (
    SELECT {hour_end_sql()} AS hour_end, count(*) AS views
    FROM behavior_events WHERE behavior = 'pv' AND event_time IS NOT NULL GROUP BY ALL
), judged AS (
    SELECT one.hour_end + 86400000 AS window_end, coalesce(own.views, 0) AS page_views,
           (one.views + two.views + three.views) / 3 AS baseline
    FROM hours AS one
    JOIN hours AS two ON two.hour_end = one.hour_end - 86400000
    JOIN hours AS three ON three.hour_end = two.hour_end - 86400000
    LEFT JOIN hours AS own ON own.hour_end = one.hour_end + 86400000
)
SELECT *, CASE WHEN page_views > baseline THEN 'surge' ELSE 'drop' END AS alert
FROM judged
WHERE window_end <= (SELECT max(hour_end) FROM hours) AND (page_views > 2 * baseline OR page_views < baseline / 2)
"""
