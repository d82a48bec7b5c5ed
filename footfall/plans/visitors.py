"""Exact view and visitor counts by hour, day, category and visit history."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    inline,
    isnull,
    lag,
    lit,
    posexplode,
    struct,
    when,
)

from footfall.functions.predicates import (
    all_not_null,
    is_page_request,
    is_signed_in,
    is_view,
)
from footfall.functions.times import HOUR, epoch_ms, event_date, period_end, window_date
from footfall.operators.parsing import parse_behavior
from footfall.operators.partitioning import force_repartition
from footfall.operators.visitors import aggregate_hourly_viewers
from footfall.operators.window_totals import count_members, to_event_ranges
from footfall.operators.windows import ITEM_WINDOW, SlidingWindow
from footfall.sources.scratch import materialize
from footfall.sources.tables import ACCESS_EVENTS, BEHAVIOR_EVENTS, BEHAVIOR_LINES
from footfall.sql_fragments import (
    EVENT_DATE_SQL,
    ITEM_WINDOWS_SQL,
    STRICT_SHOP_EVENTS_SQL,
    hour_end_sql,
    pages_sql,
    views_sql,
)


def _group_views_by_window(
    events: DataFrame, window_ms: int, *keys: str
) -> GroupedData:
    return events.filter(is_view("event_time")).groupBy(
        period_end(epoch_ms(), window_ms).alias("window_end"), *keys
    )


def count_page_views(events: DataFrame, window_ms: int = HOUR) -> DataFrame:
    """Count views per tumbling window, returning ``window_end, behavior, cnt``."""
    return _group_views_by_window(events, window_ms, "behavior").agg(
        count("*").alias("cnt")
    )


def page_views_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill hourly view counts from the shop's CSV lines."""
    return count_page_views(
        parse_behavior(BEHAVIOR_LINES.read(spark, data_dir), trim=False).valid()
    )


PAGE_VIEWS_BACKFILL_SQL = f"""
SELECT {hour_end_sql()} AS window_end, behavior, count(*) AS cnt
FROM ({STRICT_SHOP_EVENTS_SQL}) WHERE behavior = 'pv' GROUP BY ALL
"""


def count_unique_visitors(events: DataFrame, window_ms: int = HOUR) -> DataFrame:
    """Count distinct viewers per tumbling window, returning ``window_end, cnt``."""
    return _group_views_by_window(events, window_ms).agg(
        count_distinct("user_id").alias("cnt")
    )


def unique_visitors_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill hourly distinct viewer counts from the shop's CSV lines."""
    return count_unique_visitors(
        parse_behavior(BEHAVIOR_LINES.read(spark, data_dir), trim=False).valid()
    )


UNIQUE_VISITORS_BACKFILL_SQL = f"""
SELECT {hour_end_sql()} AS window_end, count(DISTINCT user_id) AS cnt
FROM ({STRICT_SHOP_EVENTS_SQL}) WHERE behavior = 'pv' GROUP BY ALL
"""


def count_sliding_visitors(
    events: DataFrame, window: SlidingWindow = ITEM_WINDOW
) -> DataFrame:
    """Count views and distinct viewers per sliding window. Views with a null ``user_id`` count only as views."""
    ranges = to_event_ranges(events.filter(is_view("event_time")), window)
    counts = count_members(
        ranges, window, [], "user_id", size=events.count()
    ).per_window()
    return counts.withColumnsRenamed({"cnt": "page_views", "members": "visitors"})


def sliding_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views and distinct viewers in one-hour windows that slide every five minutes."""
    return count_sliding_visitors(BEHAVIOR_EVENTS.read(spark, data_dir))


SLIDING_UNIQUE_VISITORS_SQL = f"""
SELECT window_end, count(*) AS page_views, count(DISTINCT user_id) AS visitors
FROM (SELECT user_id, {ITEM_WINDOWS_SQL} FROM ({views_sql()})) GROUP BY window_end
"""


def count_site_visitors(requests: DataFrame) -> DataFrame:
    """Count page requests, distinct IP addresses and distinct accounts per UTC date.

    ``visitors`` is the number of accounts plus the number of IP addresses with no signed-in page request that day.
    """
    identities = array(
        struct(lit(True).alias("is_address"), col("ip").alias("identity")),
        struct(
            lit(False).alias("is_address"),
            when(is_signed_in(), col("user_id")).alias("identity"),
        ),
    )
    is_address = col("is_address")
    has_identity = all_not_null("identity")
    return (
        requests.filter(is_page_request())
        .select(
            event_date().alias("event_date"),
            is_signed_in().alias("signed_in"),
            inline(identities),
        )
        .groupBy("event_date", "is_address", "identity")
        .agg(count("*").alias("requests"), bool_or("signed_in").alias("signed_in"))
        .groupBy("event_date")
        .agg(
            F.sum(when(is_address, col("requests"))).alias("requests"),
            count_if(has_identity & is_address).alias("addresses"),
            count_if(has_identity & ~is_address).alias("accounts"),
            count_if(has_identity & ~(is_address & col("signed_in"))).alias("visitors"),
        )
    )


def daily_site_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the website's daily visitors by IP address and by account."""
    return count_site_visitors(ACCESS_EVENTS.read(spark, data_dir))


DAILY_SITE_VISITORS_SQL = f"""
SELECT {EVENT_DATE_SQL} AS event_date, count(*) AS requests, count(DISTINCT ip) AS addresses,
       count(DISTINCT user_id) FILTER (user_id NOT IN ('', '-')) AS accounts,
       accounts + addresses - count(DISTINCT ip) FILTER (user_id NOT IN ('', '-')) AS visitors
FROM ({pages_sql()}) GROUP BY event_date
"""


def roll_up_category_traffic(events: DataFrame) -> DataFrame:
    """Count views, distinct viewers and distinct items over the cube of date and category.

    Users and items are pre-aggregated at the finest grain, so far fewer rows are exploded for the subtotals. The rows
    are then repartitioned by ID, with the partition count scaled to the exploded size, so each ID is aggregated at
    all four grains without another shuffle.
    """
    user_and_item = posexplode(array("user_id", "item_id")).alias("kind", "id")
    preaggregated = materialize(
        events.filter(is_view("event_time"))
        .select(event_date().alias("event_date"), "category_id", user_and_item)
        .groupBy("event_date", "category_id", "kind", "id")
        .agg(count("*").alias("views")),
        "finest-traffic",
    )
    grains = ["date_category", "date", "category", "total"]
    grain = col("grain")
    is_user = col("kind") == 0
    return (
        force_repartition(
            preaggregated, "kind", "id", size=preaggregated.count() * len(grains)
        )
        .withColumn("grain", explode(lit(grains)))
        .groupBy(
            "grain",
            when(grain.isin("date_category", "date"), col("event_date")).alias(
                "event_date"
            ),
            when(grain.isin("date_category", "category"), col("category_id")).alias(
                "category_id"
            ),
            "kind",
            "id",
        )
        .agg(F.sum("views").alias("views"))
        .groupBy("grain", "event_date", "category_id")
        .agg(
            F.sum(when(is_user, col("views"))).alias("page_views"),
            count_if(is_user & all_not_null("id")).alias("visitors"),
            count_if(~is_user & all_not_null("id")).alias("viewed_items"),
        )
    )


def category_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views, visitors and viewed items by date and category, with all subtotals."""
    return roll_up_category_traffic(BEHAVIOR_EVENTS.read(spark, data_dir))


CATEGORY_TRAFFIC_ROLLUP_SQL = f"""
SELECT ['date_category', 'date', 'category', 'total'][grouping(event_date, category_id) + 1] AS grain,
       event_date, category_id, count(*) AS page_views,
       count(DISTINCT user_id) AS visitors, count(DISTINCT item_id) AS viewed_items
FROM (SELECT *, {EVENT_DATE_SQL} AS event_date FROM ({views_sql("event_time")}))
GROUP BY CUBE (event_date, category_id) HAVING count(*) > 0
"""


def count_new_and_returning_visitors(events: DataFrame) -> DataFrame:
    """Count hourly visitors, split into new, seen earlier the same UTC day, and returning from a previous day."""
    last_seen = lag(window_date()).over(
        Window.partitionBy("user_id").orderBy("window_end")
    )
    return (
        aggregate_hourly_viewers(events.filter(all_not_null("user_id")))
        .withColumn("last_seen", last_seen)
        .groupBy("window_end")
        .agg(
            count("*").alias("visitors"),
            count_if(isnull("last_seen")).alias("new_visitors"),
            count_if(col("last_seen") == window_date()).alias("same_day_visitors"),
            count_if(col("last_seen") < window_date()).alias("returning_visitors"),
        )
    )


def new_and_returning_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, same-day and returning visitors per hour."""
    return count_new_and_returning_visitors(BEHAVIOR_EVENTS.read(spark, data_dir))


NEW_AND_RETURNING_VISITORS_SQL = f"""
WITH visits AS (
    SELECT DISTINCT user_id, {EVENT_DATE_SQL} AS event_date, {hour_end_sql()} AS window_end
    FROM ({views_sql("user_id", "event_time")})
), placed AS (
    SELECT *, min(window_end) OVER (PARTITION BY user_id) AS first_ever,
           min(window_end) OVER (PARTITION BY user_id, event_date) AS first_today
    FROM visits
)
SELECT window_end, count(*) AS visitors, count(*) FILTER (window_end = first_ever) AS new_visitors,
       count(*) FILTER (window_end > first_today) AS same_day_visitors,
       visitors - new_visitors - same_day_visitors AS returning_visitors
FROM placed GROUP BY window_end
"""


def measure_retention(events: DataFrame) -> DataFrame:
    """Compute day-N retention for cohorts defined by the UTC date of each user's first view."""
    active_days = (
        events.filter(is_view("user_id", "event_time"))
        .select("user_id", event_date().alias("day"))
        .distinct()
    )
    cohort_activity = (
        active_days.withColumn(
            "cohort_date", F.min("day").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_date",
            datediff("day", "cohort_date").cast("long").alias("days_since"),
        )
        .agg(count("*").alias("visitors"))
    )
    # Every cohort member is active on day 0, so the maximum visitor count is the cohort size.
    with_cohort_size = cohort_activity.withColumn(
        "cohort_size", F.max("visitors").over(Window.partitionBy("cohort_date"))
    )
    retention = (col("visitors") / col("cohort_size")).alias("retention")
    return with_cohort_size.select(
        "cohort_date", "days_since", "cohort_size", "visitors", retention
    )


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each day's first-time viewers who return on each later day."""
    return measure_retention(BEHAVIOR_EVENTS.read(spark, data_dir))


VISITOR_RETENTION_SQL = f"""
WITH visits AS (SELECT DISTINCT user_id, {EVENT_DATE_SQL} AS event_date FROM ({views_sql("user_id", "event_time")})),
members AS (SELECT user_id, min(event_date) AS cohort_date FROM visits GROUP BY user_id),
cohorts AS (SELECT cohort_date, count(*) AS cohort_size FROM members GROUP BY cohort_date)
SELECT cohort_date, event_date - cohort_date AS days_since, cohort_size,
       count(*) AS visitors, count(*) / cohort_size AS retention
FROM visits JOIN members USING (user_id) JOIN cohorts USING (cohort_date) GROUP BY 1, 2, 3
"""
