"""Conversion funnels and purchase attribution by marketing channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, struct, when

from footfall.functions.predicates import (
    DOWNLOAD,
    INSTALL,
    PURCHASE,
    UNINSTALL,
    behavior_is,
    all_not_null,
    is_touchpoint,
)
from footfall.functions.times import DAY
from footfall.operators.joins import aggregate_with_details
from footfall.operators.sequences import position_chunk, time_chunk, with_running_sums
from footfall.sources.scratch import materialize
from footfall.sources.tables import MARKETING_EVENTS

# Tie-break order for a user's timeline entries within the same millisecond.
_LOOKBACK_BEGINS, _TOUCH, _PURCHASE = range(3)


def build_channel_funnel(events: DataFrame) -> DataFrame:
    """Count users by the channel of their first download, and how many then installed, purchased and uninstalled.

    Later steps may come from any channel. An install counts if it is at or after the download, and a
    purchase or uninstall counts if it is at or after that install.
    """
    event_ms = col("event_ms")
    installs = aggregate_with_details(
        events.filter(
            all_not_null("user_id", "event_ms")
            & behavior_is(DOWNLOAD, INSTALL, PURCHASE, UNINSTALL)
        ),
        ["user_id"],
        behavior_is(INSTALL),
        ["event_ms"],
        download=F.min(
            when(
                behavior_is(DOWNLOAD) & all_not_null("channel"),
                struct("event_ms", "channel"),
            )
        ),
        last_purchase=F.max(when(behavior_is(PURCHASE), event_ms)),
        last_uninstall=F.max(when(behavior_is(UNINSTALL), event_ms)),
    )
    users = (
        installs.filter(all_not_null("download"))
        .groupBy("user_id", "download.channel", "last_purchase", "last_uninstall")
        .agg(
            F.min(when(event_ms >= col("download.event_ms"), event_ms)).alias(
                "install_ms"
            )
        )
    )
    return users.groupBy("channel").agg(
        count("*").alias("downloaders"),
        count("install_ms").alias("installers"),
        count_if(col("last_purchase") >= col("install_ms")).alias("buyers"),
        count_if(col("last_uninstall") >= col("install_ms")).alias("uninstallers"),
    )


def channel_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's funnel from download to install, purchase and uninstall."""
    return build_channel_funnel(MARKETING_EVENTS.read(spark, data_dir))


_VALID_EVENTS_SQL = "SELECT DISTINCT * FROM marketing_events WHERE user_id IS NOT NULL AND event_ms IS NOT NULL"

CHANNEL_FUNNEL_SQL = f"""
WITH used AS ({_VALID_EVENTS_SQL}), acquired AS (
    SELECT user_id, channel, (
        SELECT min(event_ms) FROM used
        WHERE user_id = download.user_id AND behavior = 'INSTALL' AND event_ms >= download.event_ms
    ) AS install_ms
    FROM used AS download WHERE behavior = 'DOWNLOAD' AND channel IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_ms, channel) = 1
)
SELECT acquired.channel, count(DISTINCT acquired.user_id) AS downloaders,
       count(DISTINCT acquired.user_id) FILTER (install_ms IS NOT NULL) AS installers,
       count(DISTINCT acquired.user_id) FILTER (behavior = 'PURCHASE') AS buyers,
       count(DISTINCT acquired.user_id) FILTER (behavior = 'UNINSTALL') AS uninstallers
FROM acquired LEFT JOIN used ON used.user_id = acquired.user_id AND event_ms >= install_ms
GROUP BY acquired.channel
"""


def attribute_purchases(events: DataFrame, lookback_ms: int = DAY) -> DataFrame:
    """Attribute purchases to the channels of the buyer's touchpoints within ``lookback_ms``, using three models.

    ``first_touch`` and ``last_touch`` credit a single touchpoint; ``shared_credit`` splits the credit equally.
    Each user's touchpoints are numbered in order, so a purchase maps to a range of numbers. A running sum over
    the range endpoints then gives each touchpoint its credit, which avoids joining purchases to touchpoints.
    """
    timeline = materialize(_build_touch_timeline(events, lookback_ms), "touch-timeline")
    touch_ranges = (
        timeline.filter(col("kind") != _TOUCH)
        .groupBy("user_id", "event_ms", "channel")
        .agg((F.min("touch_no") + 1).alias("first"), F.max("touch_no").alias("last"))
        .filter(col("first") <= col("last"))
        .withColumn("share", 1 / (col("last") - col("first") + 1))
    )
    range_endpoints = touch_ranges.unpivot(
        ["user_id", "share"], ["first", "last"], "end", "touch_no"
    )
    is_first = col("end") == "first"
    is_last = col("end") == "last"
    touchpoints = (
        timeline.filter(col("kind") == _TOUCH)
        .unionByName(range_endpoints, allowMissingColumns=True)
        .groupBy("user_id", "touch_no")
        .agg(
            F.max("channel").alias("channel"),
            count_if(is_first).alias("first_touch"),
            count_if(is_last).alias("last_touch"),
            F.sum(when(is_first, col("share")).otherwise(0)).alias("beginning"),
            F.sum(when(is_last, col("share")).otherwise(0)).alias("ending"),
        )
    )
    attributed = with_running_sums(
        materialize(touchpoints, "touches"),
        ["user_id"],
        ["touch_no"],
        position_chunk("touch_no"),
        open_shares=col("beginning") - col("ending"),
        open_ranges=col("first_touch") - col("last_touch"),
    )
    return (
        attributed.filter(col("open_ranges") + col("last_touch") > 0)
        .groupBy("channel")
        .agg(
            F.sum("first_touch").alias("first_touch"),
            F.sum("last_touch").alias("last_touch"),
            F.sum(col("open_shares") + col("ending")).alias("shared_credit"),
        )
    )


def _build_touch_timeline(events: DataFrame, lookback_ms: int) -> DataFrame:
    """Build a timeline of distinct touchpoints and the start and end of each purchase's lookback window.

    ``touch_no`` is the running count of the user's touchpoints.
    """
    entry_kinds = when(is_touchpoint(), lit([_TOUCH])).otherwise(
        lit([_LOOKBACK_BEGINS, _PURCHASE])
    )
    timeline = (
        events.filter(
            all_not_null("user_id", "event_ms")
            & (is_touchpoint() | behavior_is(PURCHASE))
        )
        .select("user_id", "behavior", "channel", "event_ms")
        .distinct()
        .select("user_id", "channel", "event_ms", explode(entry_kinds).alias("kind"))
        .withColumn(
            "at_ms",
            col("event_ms")
            - when(col("kind") == _LOOKBACK_BEGINS, lookback_ms).otherwise(0),
        )
    )
    touch_flag = (col("kind") == _TOUCH).cast("int")
    order_cols = ["at_ms", "kind", "channel"]
    return with_running_sums(
        timeline, ["user_id"], order_cols, time_chunk(col("at_ms")), touch_no=touch_flag
    )


def purchase_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute app purchases to channels using first-touch, last-touch and linear models with a one-day lookback."""
    return attribute_purchases(MARKETING_EVENTS.read(spark, data_dir))


PURCHASE_CHANNEL_ATTRIBUTION_SQL = f"""
WITH used AS ({_VALID_EVENTS_SQL}), paired AS (
    SELECT touch.channel, count(*) OVER purchase AS touches,
           row_number() OVER (purchase ORDER BY touch.event_ms, touch.channel) AS place
    FROM used AS buy JOIN used AS touch
      ON touch.user_id = buy.user_id AND touch.event_ms BETWEEN buy.event_ms - 86400000 AND buy.event_ms
    WHERE buy.behavior = 'PURCHASE' AND touch.behavior IN ('DOWNLOAD', 'INSTALL') AND touch.channel IS NOT NULL
    WINDOW purchase AS (PARTITION BY buy.user_id, buy.event_ms, buy.channel)
)
SELECT channel, count(*) FILTER (place = 1) AS first_touch, count(*) FILTER (place = touches) AS last_touch,
       fsum(1 / touches) AS shared_credit
FROM paired GROUP BY channel
"""
