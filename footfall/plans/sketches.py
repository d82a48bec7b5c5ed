"""Approximate aggregations using bounded-size sketches, where exact results would need a row per user or URL."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    count,
    create_map,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    least,
    lit,
    map_values,
    map_zip_with,
    percentile_approx,
    sequence,
    substring,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from footfall.functions.predicates import (
    UNINSTALL,
    behavior_is_not,
    all_not_null,
    is_page_request,
    is_view,
)
from footfall.functions.times import epoch_ms, event_date, hour_end
from footfall.operators.parsing import parse_access_log
from footfall.operators.sequences import explode_range, with_running_sums
from footfall.sources.scratch import materialize, new_scratch_path
from footfall.sources.sinks import upsert
from footfall.sources.tables import (
    ACCESS_EVENTS,
    BEHAVIOR_EVENTS,
    MARKETING_EVENTS,
    TOPIC_MESSAGES,
    read_output,
)
from footfall.sources.topics import ACCESS_LOG_TOPIC, messages_to_lines

DAILY_REACH_SCHEMA = (
    "event_date date, category_id int, page_views bigint, viewers binary"
)

# Distinct-count sketches with 2^14 buckets have a standard error of 0.8%.
_HLL_PRECISION = 14


def store_daily_reach(
    events: DataFrame,
    path: str,
    precision: int = _HLL_PRECISION,
    load: str | None = None,
) -> None:
    """Upsert view counts and HyperLogLog viewer sketches from ``events``, per UTC date and category.

    Views are tracked per ``load``, so rerunning a load does not double-count them, even if it has since grown.
    If ``load`` is omitted, the load is identified by a checksum of its views on each date.
    """
    daily = (
        events.filter(is_view("user_id", "category_id", "event_time"))
        .groupBy(event_date().alias("event_date"), "category_id")
        .agg(
            count("*").alias("page_views"),
            hll_sketch_agg("user_id", precision).alias("viewers"),
            F.sum(
                xxhash64("user_id", "category_id", "event_time").cast("decimal(28)")
            ).alias("checksum"),
        )
    )
    load_id = (
        lit(load)
        if load
        else F.sum("checksum").over(Window.partitionBy("event_date")).cast("string")
    )
    updates = daily.withColumn("views_by_load", create_map(load_id, "page_views")).drop(
        "checksum"
    )
    upsert(materialize(updates, "daily-reach"), path, "event_date", _merge_reach)


def _merge_reach(stored: DataFrame, added: DataFrame) -> DataFrame:
    def merge_column(name: str, combine: Callable[[str, str], Column]) -> Column:
        return coalesce(
            combine(f"old.{name}", f"new.{name}"), f"new.{name}", f"old.{name}"
        ).alias(name)

    def merge_maps(old_col: str, new_col: str) -> Column:
        return map_zip_with(
            old_col,
            new_col,
            lambda _, old_value, new_value: coalesce(new_value, old_value),
        )

    join_keys = ["event_date", "category_id"]
    joined = stored.alias("old").join(added.alias("new"), join_keys, "full")
    merged = joined.select(
        *join_keys,
        merge_column("viewers", hll_union),
        merge_column("views_by_load", merge_maps),
    )
    total_views = aggregate(
        map_values("views_by_load"), lit(0).cast("long"), lambda acc, views: acc + views
    )
    return merged.withColumn("page_views", total_views)


def estimate_rolling_reach(daily_reach: DataFrame, days: int = 7) -> DataFrame:
    """Estimate each category's visitors per date and over the trailing ``days`` days, using stored sketches."""
    is_current_day = col("days_later") == 0
    return (
        daily_reach.withColumn("day_visitors", hll_sketch_estimate("viewers"))
        .withColumn("days_later", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(
            date_add("event_date", "days_later").alias("event_date"), "category_id"
        )
        .agg(
            F.max(when(is_current_day, col("page_views"))).alias("page_views"),
            F.max(when(is_current_day, col("day_visitors"))).alias("day_visitors"),
            hll_sketch_estimate(hll_union_agg("viewers")).alias("week_visitors"),
        )
        .filter(all_not_null("page_views"))
    )


def approx_rolling_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's daily and trailing seven-day visitors."""
    path = new_scratch_path(spark, "daily-reach")
    store_daily_reach(BEHAVIOR_EVENTS.read(spark, data_dir), path)
    return estimate_rolling_reach(read_output(spark, path, DAILY_REACH_SCHEMA))


def find_heavy_hitter_urls(requests: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Find the heavy-hitter pages in each UTC hour using a frequent-items sketch.

    Every page with at least ``min_share`` of the hour's page requests is reported, and none with less than half of
    that. The sketch's error is at most 3.5 / num_counters of the total, which is kept below ``min_share`` / 4.
    """
    num_counters = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    hourly = (
        requests.filter(is_page_request())
        .groupBy(hour_end().alias("window_end"))
        .agg(
            call_function(
                "approx_top_k", col("url"), lit(top_k), lit(num_counters)
            ).alias("leaders"),
            count("*").alias("total_cnt"),
        )
    )
    top_urls = hourly.select(
        "window_end", inline("leaders").alias("url", "estimated_cnt"), "total_cnt"
    )
    return top_urls.filter(col("estimated_cnt") >= 0.75 * min_share * col("total_cnt"))


def approx_heavy_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages with roughly 2% or more of an hour's requests, without keeping a counter per URL."""
    return find_heavy_hitter_urls(ACCESS_EVENTS.read(spark, data_dir))


def estimate_delivery_lag(
    messages: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Per UTC hour of arrival, percentiles of the milliseconds from event time to the broker's append time.

    Each percentile is a real lag whose rank is off by at most 1 / ``accuracy`` of the hour's messages.
    """
    lag_ms = epoch_ms("append_time") - epoch_ms()
    hourly = messages.groupBy(hour_end("append_time").alias("window_end")).agg(
        count("*").alias("messages"),
        F.max(lag_ms).alias("max_lag_ms"),
        percentile_approx(
            lag_ms, [percentile / 100 for percentile in percentiles], accuracy
        ).alias("lags"),
    )
    percentile_cols = {
        f"p{percentile}_ms": col("lags")[index]
        for index, percentile in enumerate(percentiles)
    }
    return hourly.withColumns(percentile_cols).drop("lags")


def approx_delivery_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly percentiles of the time requests take to reach their topic."""
    lines = messages_to_lines(TOPIC_MESSAGES.read(spark, data_dir), ACCESS_LOG_TOPIC)
    return estimate_delivery_lag(parse_access_log(lines).valid())


def estimate_channel_overlap(
    events: DataFrame, precision: int = _HLL_PRECISION
) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of channels.

    A channel's audience is its users with any event other than an uninstall. Each audience is aggregated into one
    theta sketch before the self-join, so the join costs one row per channel pair regardless of the number of users.
    """
    sketches = (
        events.filter(
            all_not_null("user_id", "channel") & behavior_is_not(UNINSTALL)
        ).groupBy("channel")
        # Hash IDs first because the sketch ignores empty strings.
        .agg(theta_sketch_agg(xxhash64("user_id"), precision).alias("audience"))
    )
    audiences = with_running_sums(
        materialize(sketches, "audiences"),
        [],
        ["channel"],
        substring("channel", 1, 1),
        place=lit(1),
    )
    left = audiences.select("channel", "audience", "place").toDF(
        "channel_a", "audience_a", "partner"
    )
    right = explode_range(audiences, lit(1), col("place") - 1, "partner")
    union_size = theta_sketch_estimate(theta_union("audience_a", "audience", precision))
    intersection_size = theta_sketch_estimate(
        theta_intersection("audience_a", "audience")
    )
    return left.join(right, "partner").select(
        "channel_a",
        col("channel").alias("channel_b"),
        union_size.alias("combined_users"),
        least(intersection_size, union_size).alias("shared_users"),
    )


def approx_channel_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the combined and shared reach of each pair of marketing channels."""
    return estimate_channel_overlap(MARKETING_EVENTS.read(spark, data_dir))
