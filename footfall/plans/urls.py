"""Page request counts and URL rankings per sliding window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from footfall.functions.predicates import ASSET_URLS, LEGACY_ASSET_URLS, is_page_request
from footfall.operators.parsing import parse_access_log
from footfall.operators.ranking import TOP_URLS, top_per_window
from footfall.operators.reports import URL_REPORT, render_reports
from footfall.operators.window_totals import WindowTotals, sliding_counts
from footfall.operators.windows import URL_WINDOW, SlidingWindow
from footfall.sources.tables import ACCESS_EVENTS, ACCESS_LOG_LINES
from footfall.sql_fragments import (
    LOGGED_REQUESTS_SQL,
    URL_WINDOWS_SQL,
    pages_sql,
    top_n_sql,
    window_counts_sql,
)


def count_url_requests(
    requests: DataFrame, window: SlidingWindow = URL_WINDOW, skip_urls: str = ASSET_URLS
) -> WindowTotals:
    """Count requests per page and sliding window, regardless of HTTP method."""
    return sliding_counts(
        requests.filter(is_page_request(skip_urls=skip_urls)), window, ["url"]
    )


def url_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill request counts per page and ten-minute sliding window."""
    return count_url_requests(ACCESS_EVENTS.read(spark, data_dir)).per_window()


URL_REQUEST_COUNTS_SQL = window_counts_sql(pages_sql(), URL_WINDOWS_SQL, "url")


def rank_urls(
    requests: DataFrame,
    window: SlidingWindow = URL_WINDOW,
    top_n: int = TOP_URLS,
    skip_urls: str = ASSET_URLS,
) -> DataFrame:
    """Return ``window_end, rnk, url, cnt`` for the most requested pages in each sliding window."""
    return top_per_window(count_url_requests(requests, window, skip_urls), "url", top_n)


def hot_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the five most requested pages in each ten-minute sliding window."""
    return rank_urls(ACCESS_EVENTS.read(spark, data_dir))


HOT_URLS_SQL = top_n_sql(URL_REQUEST_COUNTS_SQL, "url", 5)


def hot_urls_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the five most requested pages in each ten-minute sliding window as a text report."""
    return render_reports(hot_urls(spark, data_dir), URL_REPORT)


HOT_URLS_REPORT_SQL = f"""
SELECT window_end, concat_ws(
    chr(10),
    repeat('=', 39),
    '时间：' || strftime(epoch_ms(window_end), '%Y-%m-%d %H:%M:%S.0'),
    string_agg('No' || rnk || ':  URL=' || url || '  流量' || cnt, chr(10) ORDER BY rnk),
    repeat('=', 38),
    ''
) AS report
FROM ({HOT_URLS_SQL}) GROUP BY window_end
"""


def hot_urls_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank URLs from raw log lines using the legacy filter, for comparison with reports generated with it."""
    return rank_urls(
        parse_access_log(ACCESS_LOG_LINES.read(spark, data_dir)).valid(),
        skip_urls=LEGACY_ASSET_URLS,
    )


HOT_URLS_AS_WRITTEN_SQL = top_n_sql(
    window_counts_sql(
        rf"SELECT * FROM ({LOGGED_REQUESTS_SQL}) WHERE url NOT LIKE '%\_css' AND url NOT LIKE '%\_js'",
        URL_WINDOWS_SQL,
        "url",
    ),
    "url",
    5,
)


def compute_ranking_changes(
    ranking: DataFrame, key: str, window: SlidingWindow
) -> DataFrame:
    """Return the entries, exits and rank changes in ``ranking`` between consecutive windows, including empty ones."""
    window_end = col("window_end")
    rank = col("rnk")
    null_rank = lit(None).cast("long")
    current_and_next = array(
        struct(window_end, null_rank.alias("old_rnk"), rank.alias("new_rnk")),
        struct(
            (window_end + window.slide).alias("window_end"),
            rank.alias("old_rnk"),
            null_rank.alias("new_rnk"),
        ),
    )
    return (
        ranking.select(key, inline(current_and_next))
        .groupBy("window_end", key)
        .agg(F.max("old_rnk").alias("old_rnk"), F.max("new_rnk").alias("new_rnk"))
        .filter(~col("old_rnk").eqNullSafe(col("new_rnk")))
    )


def hot_url_ranking_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-second URL rankings as a change feed from which every ranking can be rebuilt."""
    return compute_ranking_changes(hot_urls(spark, data_dir), "url", URL_WINDOW)


HOT_URL_RANKING_CHANGES_SQL = f"""
WITH ranking AS ({HOT_URLS_SQL})
SELECT window_end, url, old_rnk, new_rnk
FROM (SELECT window_end, url, rnk AS new_rnk FROM ranking)
FULL JOIN (SELECT window_end + 5000 AS window_end, url, rnk AS old_rnk FROM ranking) USING (window_end, url)
WHERE old_rnk IS DISTINCT FROM new_rnk
"""
