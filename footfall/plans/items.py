"""Item popularity: view counts and rankings per sliding window, plus ranking streaks and purchase metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, row_number, when

from footfall.functions.predicates import BUY, behavior_is, all_not_null, is_view
from footfall.functions.times import epoch_ms, floor_to
from footfall.operators.ranking import TOP_ITEMS, top_per_window
from footfall.operators.reports import ITEM_REPORT, render_reports
from footfall.operators.window_totals import (
    WindowTotals,
    count_members,
    to_event_ranges,
    sliding_counts,
    sum_ranges,
)
from footfall.operators.windows import ITEM_WINDOW, SlidingWindow
from footfall.sources.tables import BEHAVIOR_EVENTS
from footfall.sql_fragments import (
    EVENT_MS_SQL,
    ITEM_WINDOWS_SQL,
    top_n_sql,
    views_sql,
    window_counts_sql,
)


def _filter_item_views(events: DataFrame, *required_cols: str) -> DataFrame:
    return events.filter(is_view("item_id", "event_time", *required_cols))


def count_item_views(
    events: DataFrame, window: SlidingWindow = ITEM_WINDOW
) -> WindowTotals:
    """Count views per item and sliding window."""
    return sliding_counts(
        _filter_item_views(events), window, ["item_id"], size=events.count()
    )


def item_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill view counts per item and one-hour sliding window."""
    return count_item_views(BEHAVIOR_EVENTS.read(spark, data_dir)).per_window()


ITEM_VIEW_COUNTS_SQL = window_counts_sql(
    views_sql("item_id"), ITEM_WINDOWS_SQL, "item_id"
)


def rank_items(
    events: DataFrame, window: SlidingWindow = ITEM_WINDOW, top: int = TOP_ITEMS
) -> DataFrame:
    """Return ``window_end, rnk, item_id, cnt`` for the most viewed items in each sliding window."""
    return top_per_window(count_item_views(events, window), "item_id", top)


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the three most viewed items in each one-hour sliding window."""
    return rank_items(BEHAVIOR_EVENTS.read(spark, data_dir))


HOT_ITEMS_SQL = top_n_sql(ITEM_VIEW_COUNTS_SQL, "item_id", 3)


def hot_items_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the three most viewed items in each one-hour sliding window as a text report."""
    return render_reports(hot_items(spark, data_dir), ITEM_REPORT)


HOT_ITEMS_REPORT_SQL = f"""
SELECT window_end, concat_ws(
    chr(10),
    repeat('=', 41),
    '窗口关闭时间：' || strftime(epoch_ms(window_end), '%Y-%m-%d %H:%M:%S.0'),
    string_agg('NO' || rnk || ':  商品ID=' || item_id || ' 浏览量=' || cnt, chr(10) ORDER BY rnk),
    repeat('=', 41),
    ''
) AS report
FROM ({HOT_ITEMS_SQL}) GROUP BY window_end
"""


def rank_items_by_visitors(
    events: DataFrame, window: SlidingWindow = ITEM_WINDOW, top: int = TOP_ITEMS
) -> DataFrame:
    """Rank items by unique visitors, so that page reloads cannot inflate an item's rank."""
    ranges = to_event_ranges(_filter_item_views(events, "user_id"), window)
    totals = count_members(ranges, window, ["item_id"], "user_id", size=events.count())
    return top_per_window(totals, "item_id", top, "members").select(
        "window_end",
        "rnk",
        "item_id",
        col("members").alias("visitors"),
        col("cnt").alias("page_views"),
    )


def hot_items_by_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three items with the most unique visitors in each one-hour sliding window."""
    return rank_items_by_visitors(BEHAVIOR_EVENTS.read(spark, data_dir))


HOT_ITEMS_BY_VISITORS_SQL = f"""
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY count(DISTINCT user_id) DESC, item_id) AS rnk,
       item_id, count(DISTINCT user_id) AS visitors, count(*) AS page_views
FROM (SELECT *, {ITEM_WINDOWS_SQL} FROM ({views_sql("user_id", "item_id")}))
GROUP BY window_end, item_id QUALIFY rnk <= 3
"""


def rank_items_per_category(
    events: DataFrame, window: SlidingWindow = ITEM_WINDOW, top: int = TOP_ITEMS
) -> DataFrame:
    """Rank items within each category and add the category's total views, using each event's own ``category_id``."""
    views = _filter_item_views(events, "category_id")
    totals = (
        sliding_counts(views, window, ["category_id"])
        .per_window()
        .withColumnRenamed("cnt", "category_views")
    )
    item_counts = sliding_counts(
        views, window, ["category_id", "item_id"], size=events.count()
    )
    ranking = top_per_window(item_counts, "item_id", top)
    # Force a sort-merge join: size estimates ignore the fan-out into windows and could trigger a broadcast.
    return ranking.join(totals.hint("merge"), ["window_end", "category_id"])


def hot_items_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most viewed items per category in each one-hour sliding window."""
    return rank_items_per_category(BEHAVIOR_EVENTS.read(spark, data_dir))


HOT_ITEMS_PER_CATEGORY_SQL = f"""
SELECT window_end, category_id, row_number() OVER (category ORDER BY count(*) DESC, item_id) AS rnk,
       item_id, count(*) AS cnt, (sum(count(*)) OVER category)::BIGINT AS category_views
FROM (SELECT *, {ITEM_WINDOWS_SQL} FROM ({views_sql("item_id", "category_id")}))
GROUP BY window_end, category_id, item_id
WINDOW category AS (PARTITION BY window_end, category_id) QUALIFY rnk <= 3
"""


def rank_trending_items(
    events: DataFrame, window: SlidingWindow = ITEM_WINDOW, top: int = TOP_ITEMS
) -> DataFrame:
    """Rank items by their increase in views over the window that ended one window length earlier."""
    # Each view adds 1 to the gain of its own windows and subtracts 1 from those ending one window length later.
    sign = col("gain")
    offset_ms = when(sign < 0, window.size).otherwise(0)
    ranges = (
        to_event_ranges(_filter_item_views(events), window)
        .withColumn("gain", explode(lit([1, -1])))
        .withColumn("cnt", (sign > 0).cast("int"))
        .withColumns({bound: col(bound) + offset_ms for bound in ("enters", "leaves")})
    )
    totals = sum_ranges(
        ranges, window, ["item_id"], ["cnt", "gain"], size=2 * events.count()
    )
    ranking = top_per_window(totals, "item_id", top, "gain")
    previous_count = (col("cnt") - col("gain")).alias("previous_cnt")
    return ranking.filter(col("gain") > 0).select(
        "window_end", "rnk", "item_id", "cnt", previous_count, "gain"
    )


def trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three items with the largest hour-over-hour increase in views for each sliding window."""
    return rank_trending_items(BEHAVIOR_EVENTS.read(spark, data_dir))


TRENDING_ITEMS_SQL = f"""
WITH counts AS ({ITEM_VIEW_COUNTS_SQL}), compared AS (
    SELECT counts.*, coalesce(earlier.cnt, 0) AS previous_cnt, counts.cnt - previous_cnt AS gain
    FROM counts LEFT JOIN counts AS earlier
      ON earlier.item_id = counts.item_id AND earlier.window_end = counts.window_end - 3600000
)
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY gain DESC, item_id) AS rnk,
       item_id, cnt, previous_cnt, gain
FROM compared WHERE gain > 0 QUALIFY rnk <= 3
"""


def find_ranking_streaks(
    ranking: DataFrame, window: SlidingWindow = ITEM_WINDOW
) -> DataFrame:
    """Find the runs of consecutive windows in which an item appears in ``ranking`` (gaps and islands)."""
    row_num = (
        row_number()
        .over(Window.partitionBy("item_id").orderBy("window_end"))
        .cast("long")
    )
    return (
        ranking.withColumn("streak", col("window_end") - row_num * window.slide)
        .groupBy("item_id", "streak")
        .agg(
            F.min("window_end").alias("first_window_end"),
            F.max("window_end").alias("last_window_end"),
            count("*").alias("window_count"),
            F.min("rnk").alias("best_rnk"),
            F.max("cnt").alias("peak_cnt"),
        )
        .drop("streak")
    )


def hot_item_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs of consecutive windows in which an item is among the three most viewed."""
    return find_ranking_streaks(hot_items(spark, data_dir))


HOT_ITEM_STREAKS_SQL = f"""
WITH steps AS (
    SELECT *, window_end - lag(window_end) OVER (PARTITION BY item_id ORDER BY window_end) AS step
    FROM ({HOT_ITEMS_SQL})
)
SELECT item_id, min(window_end) AS first_window_end, max(window_end) AS last_window_end,
       count(*) AS window_count, min(rnk) AS best_rnk, max(cnt) AS peak_cnt
FROM (SELECT *, count(*) FILTER (step > 300000) OVER (PARTITION BY item_id ORDER BY window_end) AS breaks FROM steps)
GROUP BY item_id, breaks
"""


def count_hot_item_purchases(
    events: DataFrame, ranking: DataFrame, window: SlidingWindow = ITEM_WINDOW
) -> DataFrame:
    """For each item in ``ranking``, count its total purchases and those made while it was ranked.

    A window's ranking is in effect from the end of that window until the end of the next one.
    """
    purchases = events.filter(behavior_is(BUY) & all_not_null("item_id", "event_time"))
    purchase_count = coalesce("cnt", lit(0))
    return (
        purchases.groupBy(
            "item_id", floor_to(epoch_ms(), window.slide).alias("window_end")
        )
        .agg(count("*").alias("cnt"))
        .join(
            ranking.select("item_id", "window_end", "rnk"),
            ["item_id", "window_end"],
            "full",
        )
        .groupBy("item_id")
        .agg(
            count("rnk").alias("listed_windows"),
            F.sum(purchase_count).alias("purchases"),
            F.sum(when(all_not_null("rnk"), purchase_count)).alias("listed_purchases"),
        )
        .filter(col("listed_windows") > 0)
    )


def hot_item_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each hot item's purchases, in total and while it is among the three most viewed."""
    events = BEHAVIOR_EVENTS.read(spark, data_dir)
    return count_hot_item_purchases(events, rank_items(events))


HOT_ITEM_PURCHASES_SQL = f"""
WITH lists AS ({HOT_ITEMS_SQL}),
buys AS (SELECT item_id, {EVENT_MS_SQL} AS ms FROM behavior_events WHERE behavior = 'buy' AND event_time IS NOT NULL)
SELECT item_id, count(*) AS listed_windows,
       (SELECT count(*) FROM buys WHERE buys.item_id = listed.item_id) AS purchases,
       (SELECT count(*) FROM buys JOIN lists USING (item_id)
        WHERE item_id = listed.item_id AND ms >= window_end AND ms < window_end + 300000) AS listed_purchases
FROM lists AS listed GROUP BY item_id
"""
