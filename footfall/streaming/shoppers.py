"""Per-shopper streaming jobs: sessionization, view-to-purchase matching, and abandoned cart detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    sequence,
    session_window,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    when,
)

from footfall.functions.predicates import BUY, CART, VIEW, behavior_is, all_not_null
from footfall.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_MS,
    MINUTE,
    epoch_ms,
    event_date,
    add_millis,
    period_end,
)
from footfall.operators.sequences import SESSION_GAP
from footfall.sources.tables import BEHAVIOR_EVENTS
from footfall.streaming.event_time import (
    TIME_COLUMN,
    END_OF_INPUT_MS,
    group_by_window_end,
    filter_after_watermark,
    with_time_column,
)
from footfall.streaming.job import StreamJob
from footfall.streaming.sliding import BACKLOG_INTERVAL_MS

SESSIONS_SCHEMA = "user_id bigint, first_time timestamp, last_time timestamp, event_count bigint, page_views bigint, purchases bigint"
MATCHES_SCHEMA = "user_id bigint, item_id bigint, bought_at timestamp, matched_views bigint, last_view_at timestamp"
ABANDONED_CARTS_SCHEMA = (
    "user_id bigint, item_id bigint, carted_at timestamp, deadline timestamp"
)

# Exactly 2,000 years, so the offset preserves calendar dates and times of day.
_SESSION_TIME_OFFSET_MS = 730_485 * DAY
# Spark merges adjacent sessions. Doubling timestamps keeps a cart's 1-microsecond session clear of its neighbours.
_CART_TIME_SCALE = 2
# Later than any shifted and scaled timestamp up to the year 9999, but earlier than the end-of-input sentinel.
_MAX_SESSION_TIME_MS = END_OF_INPUT_MS * 9 // 10
# About a million events, which expand to roughly 30 times their stored size during the sort.
_SESSION_SPLIT_BYTES = 8 * 2**20


def _with_session_watermark(
    job: StreamJob, events: DataFrame, delay_ms: int, time_scale: int = 1
) -> DataFrame:
    """Add a watermark for session windows, preserving the original event time as ``happened_at``.

    The watermark starts at the epoch, so a session that ends before 1970 would always be late. To avoid
    this, ``event_time`` is shifted forward by 2,000 years, then multiplied by ``time_scale``. The watermark
    that Spark reports is shifted and scaled in the same way.

    Merging sessions before the shuffle makes each task sort all of its input, so a small split size is used.
    """
    job.split_input(_SESSION_SPLIT_BYTES)
    shifted_time = timestamp_micros(
        unix_micros(add_millis(col("event_time"), _SESSION_TIME_OFFSET_MS)) * time_scale
    )
    shifted_events = events.withColumns(
        {"happened_at": col("event_time"), "event_time": shifted_time}
    )
    return job.with_watermark(shifted_events, delay_ms * time_scale)


def run_visitor_sessions(
    job: StreamJob, source: str, gap_ms: int = SESSION_GAP, delay_ms: int = 0
) -> DataFrame:
    """Sessionize a stream of typed shop events, ending each session after more than ``gap_ms`` of inactivity.

    Writes and returns the ``sessions`` table.
    """
    job.pin(gap_ms=gap_ms)
    events = _with_session_watermark(
        job, job.stream_table(source, BEHAVIOR_EVENTS), delay_ms
    )
    sessions = (
        filter_after_watermark(events, all_not_null("user_id"))
        .groupBy("user_id", session_window("event_time", f"{gap_ms} milliseconds"))
        .agg(
            F.min("happened_at").alias("first_time"),
            F.max("happened_at").alias("last_time"),
            count("*").alias("event_count"),
            count_if(behavior_is(VIEW)).alias("page_views"),
            count_if(behavior_is(BUY)).alias("purchases"),
        )
    )
    job.run_into(
        "sessions",
        sessions.drop("session_window"),
        date=event_date("first_time"),
        bulky=True,
    )
    return job.read("sessions", SESSIONS_SCHEMA)


def visitor_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived shop events and return each shopper's sessions."""
    return run_visitor_sessions(
        StreamJob.replay(spark, "sessions"), BEHAVIOR_EVENTS.path(data_dir)
    )


VISITOR_SESSIONS_STREAM_SQL = """
WITH gaps AS (
    SELECT *, epoch_us(event_time) - lag(epoch_us(event_time)) OVER (PARTITION BY user_id ORDER BY event_time) AS gap
    FROM behavior_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY user_id ORDER BY event_time) AS visit FROM gaps
)
SELECT user_id, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS event_count,
       count(*) FILTER (behavior = 'pv') AS page_views, count(*) FILTER (behavior = 'buy') AS purchases
FROM numbered GROUP BY user_id, visit
"""


def _stream_item_events(job: StreamJob, source: str) -> DataFrame:
    return job.stream_table(source, BEHAVIOR_EVENTS).filter(
        all_not_null("user_id", "item_id")
    )


def run_view_purchase_match(
    job: StreamJob,
    source: str,
    lookback_ms: int = HOUR,
    delay_ms: int = 0,
    publish_every: int = 15 * MINUTE,
) -> DataFrame:
    """Match each streamed purchase to the buyer's views of the item in the preceding ``lookback_ms``.

    Purchases are published every ``publish_every`` milliseconds of event time. Each distinct event stays
    in the state store until the last publish time that needs it. Matching uses running counts, which
    avoids joining views to purchases. Writes and returns the ``matches`` table.
    """
    job.pin(lookback_ms=lookback_ms, publish_every=publish_every)
    retain_until = epoch_ms() + when(behavior_is(VIEW), lookback_ms).otherwise(0)
    publish_times = sequence(
        period_end(epoch_ms(), publish_every),
        period_end(retain_until, publish_every),
        lit(publish_every),
    )
    exploded = (
        filter_after_watermark(
            job.with_watermark(_stream_item_events(job, source), delay_ms),
            behavior_is(VIEW, BUY),
        )
        .withColumn("publish_at", explode(publish_times))
        .withColumn("micros", unix_micros("event_time"))
    )
    deduplicated = group_by_window_end(
        exploded, "publish_at", "user_id", "item_id", "micros"
    ).agg(
        bool_or(behavior_is(VIEW)).alias("viewed"),
        bool_or(behavior_is(BUY)).alias("bought"),
    )
    job.run_into(
        "matches",
        deduplicated.drop(TIME_COLUMN),
        lambda batch_df: _match_views(batch_df, lookback_ms),
        event_date("bought_at"),
    )
    return job.read("matches", MATCHES_SCHEMA)


def _match_views(events: DataFrame, lookback_ms: int) -> DataFrame:
    """Count the views in each purchase's lookback as the difference of two running counts over expanding frames."""
    ordered_window = Window.partitionBy("publish_at", "user_id", "item_id").orderBy(
        "micros"
    )
    running_frame = ordered_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    expired_frame = ordered_window.rangeBetween(
        Window.unboundedPreceding, -lookback_ms * MICROS_PER_MS - 1
    )
    viewed_at = when(col("viewed"), col("micros"))
    with_view_counts = events.withColumns(
        {
            "matched_views": count(viewed_at).over(running_frame)
            - count(viewed_at).over(expired_frame),
            "last_view": F.max(viewed_at).over(running_frame),
        }
    )
    return with_view_counts.filter("bought").select(
        "user_id",
        "item_id",
        timestamp_micros("micros").alias("bought_at"),
        "matched_views",
        when(col("matched_views") > 0, timestamp_micros("last_view")).alias(
            "last_view_at"
        ),
    )


def view_purchase_match_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived shop events and match each purchase to the views in the preceding hour."""
    job = StreamJob.replay(spark, "view-purchase-match")
    return run_view_purchase_match(
        job, BEHAVIOR_EVENTS.path(data_dir), publish_every=BACKLOG_INTERVAL_MS
    )


_ITEM_EVENTS_SQL = """
SELECT DISTINCT user_id, item_id, behavior, event_time FROM behavior_events
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND event_time IS NOT NULL
"""

VIEW_PURCHASE_MATCH_STREAM_SQL = f"""
WITH used AS ({_ITEM_EVENTS_SQL})
SELECT buy.user_id, buy.item_id, buy.event_time AS bought_at,
       count(pv.event_time) AS matched_views, max(pv.event_time) AS last_view_at
FROM (FROM used WHERE behavior = 'buy') AS buy
LEFT JOIN (FROM used WHERE behavior = 'pv') AS pv
  ON pv.user_id = buy.user_id AND pv.item_id = buy.item_id
 AND pv.event_time BETWEEN buy.event_time - INTERVAL 1 HOUR AND buy.event_time
GROUP BY ALL
"""


def run_abandoned_carts(
    job: StreamJob, source: str, patience_ms: int = 2 * HOUR, delay_ms: int = 0
) -> DataFrame:
    """Detect items added to a cart but not purchased within ``patience_ms`` in a stream of typed shop events.

    A purchase converts every cart whose deadline falls in the following ``patience_ms``. Each purchase
    therefore opens a session window of that length, and each cart opens a 1-microsecond session at its
    deadline. A converted cart merges into a purchase's session. An abandoned cart does not, and is emitted
    as soon as the watermark passes its deadline. This avoids joining carts to purchases.

    At the end of input, a cart is only reported if some event is later than its deadline. Writes and
    returns the ``abandoned_carts`` table.
    """
    job.pin(patience_ms=patience_ms, clock_rate=_CART_TIME_SCALE)
    events = filter_after_watermark(
        _with_session_watermark(
            job, _stream_item_events(job, source), delay_ms, _CART_TIME_SCALE
        )
    )
    is_cart = behavior_is(CART)
    is_keyed = col("is_own")
    event_time = col("event_time")
    scaled_timeout_ms = patience_ms * _CART_TIME_SCALE
    # Every event also goes to a global null-key session that tracks the max event time and closes at end of input.
    keyed_flags = when(behavior_is(CART, BUY), lit([True, False])).otherwise(
        lit([False])
    )
    session_start = when(~is_keyed, timestamp_millis(lit(_MAX_SESSION_TIME_MS))).when(
        is_cart, add_millis(event_time, scaled_timeout_ms)
    )
    gap_duration = when(
        is_keyed & ~is_cart, f"{scaled_timeout_ms} milliseconds"
    ).otherwise("1 microsecond")
    keys = {name: when(is_keyed, col(name)) for name in ("user_id", "item_id")}
    sessions = (
        with_time_column(
            events.withColumn("is_own", explode(keyed_flags)).withColumns(keys),
            session_start.otherwise(event_time),
        )
        .groupBy(*keys, session_window(TIME_COLUMN, gap_duration))
        .agg(
            F.max("happened_at").alias("latest"),
            bool_and(is_cart | ~is_keyed).alias("unsettled"),
        )
    )

    def select_expired_carts(batch_df: DataFrame) -> DataFrame:
        [(max_event_micros,)] = (
            batch_df.filter(isnull("user_id"))
            .agg(F.max(unix_micros("latest")))
            .collect()
        )
        carts = batch_df.filter(all_not_null("user_id")).select(
            *keys,
            col("latest").alias("carted_at"),
            add_millis(col("latest"), patience_ms).alias("deadline"),
        )
        return (
            carts
            if max_event_micros is None
            else carts.filter(unix_micros("deadline") < max_event_micros)
        )

    job.run_into(
        "abandoned_carts",
        sessions.filter("unsettled"),
        select_expired_carts,
        event_date("deadline"),
    )
    return job.read("abandoned_carts", ABANDONED_CARTS_SCHEMA)


def abandoned_carts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived shop events and return the cart items not purchased within two hours."""
    return run_abandoned_carts(
        StreamJob.replay(spark, "abandoned-carts"), BEHAVIOR_EVENTS.path(data_dir)
    )


ABANDONED_CARTS_STREAM_SQL = f"""
WITH used AS ({_ITEM_EVENTS_SQL}), carts AS (
    SELECT user_id, item_id, event_time AS carted_at, event_time + INTERVAL 2 HOUR AS deadline
    FROM used WHERE behavior = 'cart'
)
SELECT * FROM carts
WHERE deadline < (SELECT max(event_time) FROM used) AND NOT EXISTS (
    FROM used
    WHERE behavior = 'buy' AND used.user_id = carts.user_id AND used.item_id = carts.item_id
      AND event_time BETWEEN carted_at AND deadline
)
"""
