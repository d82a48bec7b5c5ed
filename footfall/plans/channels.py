"""App marketing metrics by channel: event counts, shares and installed base."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    struct,
    when,
)

from footfall.functions.predicates import (
    INSTALL,
    UNINSTALL,
    behavior_is,
    behavior_is_not,
    all_not_null,
)
from footfall.functions.times import HOUR, period_end, format_utc
from footfall.operators.ranking import top_n
from footfall.operators.window_totals import sum_ranges
from footfall.operators.windows import CHANNEL_WINDOW, SlidingWindow
from footfall.sources.tables import MARKETING_EVENTS
from footfall.sql_fragments import CHANNEL_WINDOWS_SQL, hour_end_sql, window_counts_sql


def _count_events_per_window(
    events: DataFrame, window: SlidingWindow, *keys: str
) -> DataFrame:
    """Count non-uninstall events per window and ``keys``, skipping those whose window bounds could overflow 64 bits."""
    event_ms = col("event_ms")
    max_safe_ms = 2**63 - 3 * window.size
    valid_events = events.filter(
        all_not_null("channel")
        & behavior_is_not(UNINSTALL)
        & event_ms.between(-max_safe_ms, max_safe_ms)
    )
    first_window_end = window.first_end(event_ms)
    ranges = valid_events.withColumns(
        {
            "enters": first_window_end,
            "leaves": first_window_end + window.size,
            "cnt": lit(1),
        }
    )
    return sum_ranges(ranges, window, keys).per_window()


def format_channel_counts(counts: DataFrame, window: SlidingWindow) -> DataFrame:
    """Convert channel counts to the output schema, with window bounds as UTC strings and an empty ``behavior``."""
    return counts.select(
        format_utc(col("window_end") - window.size).alias("window_start"),
        format_utc(col("window_end")).alias("window_end"),
        "channel",
        lit("").alias("behavior"),
        "cnt",
    )


def count_channel_events(
    events: DataFrame, window: SlidingWindow = CHANNEL_WINDOW
) -> DataFrame:
    """Count events per channel and sliding window, excluding uninstalls."""
    return format_channel_counts(
        _count_events_per_window(events, window, "channel"), window
    )


def channel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill event counts per channel over a one-hour window that slides every five seconds."""
    return count_channel_events(MARKETING_EVENTS.read(spark, data_dir))


_SLIDING_COUNTS_SQL = window_counts_sql(
    "SELECT * FROM marketing_events WHERE channel IS NOT NULL AND behavior IS DISTINCT FROM 'UNINSTALL'",
    CHANNEL_WINDOWS_SQL,
    "channel",
)

CHANNEL_COUNTS_SQL = f"""
SELECT strftime(epoch_ms(counts.window_end - 3600000), '%Y-%m-%d %H:%M:%S.0') AS window_start,
       strftime(epoch_ms(counts.window_end), '%Y-%m-%d %H:%M:%S.0') AS window_end, channel, '' AS behavior, cnt
FROM ({_SLIDING_COUNTS_SQL}) AS counts
"""


def rank_channel_shares(
    events: DataFrame, window: SlidingWindow = CHANNEL_WINDOW, n: int = 3
) -> DataFrame:
    """Return the top ``n`` channels by event count per sliding window, with their share of non-uninstall events."""
    totals = _count_events_per_window(events, window).withColumnRenamed(
        "cnt", "total_cnt"
    )
    ranking = top_n(
        _count_events_per_window(events, window, "channel"),
        ["window_end"],
        "channel",
        n,
    )
    # Size estimates ignore the fan-out of rows into windows, so force a sort-merge join to prevent a broadcast.
    return ranking.join(totals.hint("merge"), "window_end").withColumn(
        "event_share", col("cnt") / col("total_cnt")
    )


def channel_share_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three channels per one-hour sliding window, with their event shares."""
    return rank_channel_shares(MARKETING_EVENTS.read(spark, data_dir))


CHANNEL_SHARE_RANKING_SQL = f"""
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, channel) AS rnk, channel, cnt,
       (sum(cnt) OVER (PARTITION BY window_end))::BIGINT AS total_cnt, cnt / total_cnt AS event_share
FROM ({_SLIDING_COUNTS_SQL}) QUALIFY rnk <= 3
"""


def count_channel_behaviors(events: DataFrame) -> DataFrame:
    """Count events and distinct users per UTC hour, channel and behavior, including uninstalls."""
    return (
        events.filter(all_not_null("event_ms", "channel", "behavior"))
        .groupBy(
            period_end(col("event_ms"), HOUR).alias("window_end"), "channel", "behavior"
        )
        .agg(count("*").alias("cnt"), count_distinct("user_id").alias("user_count"))
    )


def channel_behavior_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly marketing events and users by channel and behavior."""
    return count_channel_behaviors(MARKETING_EVENTS.read(spark, data_dir))


CHANNEL_BEHAVIOR_COUNTS_SQL = f"""
SELECT {hour_end_sql("event_ms")} AS window_end, channel, behavior,
       count(*) AS cnt, count(DISTINCT user_id) AS user_count
FROM marketing_events WHERE event_ms IS NOT NULL AND channel IS NOT NULL AND behavior IS NOT NULL GROUP BY ALL
"""


def compute_installed_base(events: DataFrame) -> DataFrame:
    """Count users gained, lost and still installed per channel, for each hour in which it gains or loses users.

    At the end of each hour, a user is attributed to the channel of their latest install unless they have since
    uninstalled. Events are first reduced to one per user and hour, so the sort stays small even for a shared id.
    """
    is_install = behavior_is(INSTALL) & all_not_null("channel")
    # Sort the latest event first. Uninstalls get a null channel, so they win ties.
    sort_key = struct(
        bitwise_not("event_ms").alias("age"),
        when(is_install, col("channel")).alias("channel"),
    )
    user_channels = (
        events.filter(
            all_not_null("user_id", "event_ms") & (is_install | behavior_is(UNINSTALL))
        )
        .groupBy("user_id", period_end(col("event_ms"), HOUR).alias("window_end"))
        .agg(F.min(sort_key)["channel"].alias("joined"))
        .withColumn(
            "left",
            lag("joined").over(Window.partitionBy("user_id").orderBy("window_end")),
        )
    )
    is_gain = col("change") == "joined"
    changes = (
        user_channels.filter(~col("joined").eqNullSafe(col("left")))
        .unpivot("window_end", ["joined", "left"], "change", "channel")
        .filter(all_not_null("channel"))
        .groupBy("window_end", "channel")
        .agg(count_if(is_gain).alias("gained"), count_if(~is_gain).alias("lost"))
    )
    cumulative_window = Window.partitionBy("channel").orderBy("window_end")
    return changes.withColumn(
        "installed", F.sum(col("gained") - col("lost")).over(cumulative_window)
    )


def channel_installed_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly number of users who have the app installed, by channel."""
    return compute_installed_base(MARKETING_EVENTS.read(spark, data_dir))


CHANNEL_INSTALLED_BASE_SQL = f"""
WITH deciding AS (
    SELECT user_id, {hour_end_sql("event_ms")} AS window_end, CASE WHEN behavior = 'INSTALL' THEN channel END AS now
    FROM marketing_events
    WHERE user_id IS NOT NULL AND event_ms IS NOT NULL
      AND (behavior = 'UNINSTALL' OR behavior = 'INSTALL' AND channel IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY user_id, window_end ORDER BY event_ms DESC, behavior DESC, channel) = 1
), changed AS (
    SELECT *, lag(now) OVER (PARTITION BY user_id ORDER BY window_end) AS earlier
    FROM deciding QUALIFY now IS DISTINCT FROM earlier
)
SELECT window_end, channel, count(*) FILTER (step = 1) AS gained, count(*) FILTER (step = -1) AS lost,
       (sum(sum(step)) OVER (PARTITION BY channel ORDER BY window_end))::BIGINT AS installed
FROM (SELECT window_end, unnest([now, earlier]) AS channel, unnest([1, -1]) AS step FROM changed)
WHERE channel IS NOT NULL GROUP BY window_end, channel
"""
