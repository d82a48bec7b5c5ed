"""Streaming top-N rankings: the most viewed items and the most requested pages.

Counts for open windows are kept in the state store, partitioned by key. All of a window's counts are
emitted in the micro-batch that closes it, so each window is ranked once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.predicates import ASSET_URLS, is_page_request, is_view
from footfall.functions.times import SECOND, window_date
from footfall.operators.parsing import parse_access_log, parse_behavior
from footfall.operators.ranking import TOP_ITEMS, TOP_URLS, top_per_window
from footfall.operators.reports import (
    ITEM_REPORT,
    URL_REPORT,
    ReportLayout,
    render_reports,
)
from footfall.operators.window_totals import WindowTotals
from footfall.operators.windows import ITEM_WINDOW, URL_WINDOW, SlidingWindow
from footfall.sources.tables import BEHAVIOR_LINES, TOPIC_MESSAGES
from footfall.sources.topics import (
    ACCESS_LOG_TOPIC,
    BEHAVIOR_TOPIC,
    messages_to_lines,
    stream_messages,
)
from footfall.sql_fragments import (
    ITEM_WINDOWS_SQL,
    TOPIC_REQUESTS_SQL,
    TOPIC_SHOP_EVENTS_SQL,
    TRIMMED_SHOP_EVENTS_SQL,
    URL_WINDOWS_SQL,
    pages_sql,
    top_n_sql,
    window_counts_sql,
)
from footfall.streaming.job import StreamJob, cached
from footfall.streaming.sliding import BACKLOG_INTERVAL_MS, SlidingCounter

ITEM_COUNTS_SCHEMA = "window_end bigint, item_id bigint, cnt bigint"
ITEM_RANKING_SCHEMA = "window_end bigint, rnk bigint, item_id bigint, cnt bigint"
URL_RANKING_SCHEMA = "window_end bigint, rnk bigint, url string, cnt bigint"
REPORTS_SCHEMA = "window_end bigint, report string"


def _write_ranking(
    job: StreamJob,
    counts: WindowTotals,
    batch_id: int,
    layout: ReportLayout,
    top: int,
    label: str | None = None,
) -> None:
    with cached(top_per_window(counts, layout.key, top)) as ranking:
        reports = render_reports(ranking, layout)
        job.append("ranking", ranking, batch_id, window_date())
        job.append("reports", reports, batch_id, window_date())
        job.echo(reports.orderBy("window_end").select("report"), label)


def run_hot_items(
    job: StreamJob,
    source: str,
    window: SlidingWindow = ITEM_WINDOW,
    top: int = TOP_ITEMS,
    delay_ms: int = 0,
    publish_every: int | None = None,
) -> DataFrame:
    """Rank the most viewed items per sliding window from a stream of shop CSV lines.

    Writes the ``ranking``, ``reports`` and ``item_counts`` tables, and returns ``ranking``.
    """
    counter = SlidingCounter(window, ["item_id"], publish_every)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = counter.totals(batch_df)
        with cached(counts.rows):
            job.append(
                "item_counts", counts.per_window(), batch_id, window_date(), bulky=True
            )
            job.echo(counts.per_window(), "agg")
            _write_ranking(job, counts, batch_id, ITEM_REPORT, top, "result")

    events = job.stream_shop_lines(source, trim=True)
    job.run_with(counter.hold(job, events, is_view(), delay_ms), write_batch)
    return job.read("ranking", ITEM_RANKING_SCHEMA)


def hot_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the shop CSV lines and return the three most viewed items per one-hour sliding window."""
    job = StreamJob.replay(spark, "hot-items")
    return run_hot_items(
        job, BEHAVIOR_LINES.path(data_dir), publish_every=BACKLOG_INTERVAL_MS
    )


def _hot_items_sql(events_sql: str) -> str:
    views_sql = f"SELECT * FROM ({events_sql}) WHERE behavior = 'pv'"
    return top_n_sql(
        window_counts_sql(views_sql, ITEM_WINDOWS_SQL, "item_id"), "item_id", 3
    )


HOT_ITEMS_JOB_SQL = _hot_items_sql(TRIMMED_SHOP_EVENTS_SQL)


def run_hot_items_from_topic(
    job: StreamJob,
    source: str,
    topic: str = BEHAVIOR_TOPIC,
    starting_offsets: str = "latest",
    window: SlidingWindow = ITEM_WINDOW,
    top: int = TOP_ITEMS,
    delay_ms: int = 0,
    publish_every: int | None = None,
) -> DataFrame:
    """Rank the most viewed items per sliding window from a topic of shop CSV lines.

    Writes and returns the ``ranking`` table.
    """
    messages = stream_messages(
        job.spark, source, [topic], starting_offsets, job.options
    )
    events = job.accept(parse_behavior(messages_to_lines(messages, topic)))
    counter = SlidingCounter(window, ["item_id"], publish_every)
    job.run_into(
        "ranking",
        counter.hold(job, events, is_view(), delay_ms),
        lambda batch_df: top_per_window(counter.totals(batch_df), "item_id", top),
        window_date(),
    )
    return job.read("ranking", ITEM_RANKING_SCHEMA)


def hot_items_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the shop topic and return the three most viewed items per one-hour sliding window."""
    job = StreamJob.replay(spark, "hot-items-from-topic")
    return run_hot_items_from_topic(
        job, TOPIC_MESSAGES.path(data_dir), publish_every=BACKLOG_INTERVAL_MS
    )


HOT_ITEMS_FROM_TOPIC_SQL = _hot_items_sql(TOPIC_SHOP_EVENTS_SQL)


def run_hot_urls(
    job: StreamJob,
    source: str,
    topic: str = ACCESS_LOG_TOPIC,
    skip_urls: str = ASSET_URLS,
    starting_offsets: str = "earliest",
    window: SlidingWindow = URL_WINDOW,
    top: int = TOP_URLS,
    delay_ms: int = SECOND,
    publish_every: int | None = None,
) -> DataFrame:
    """Rank the most requested pages per sliding window from a topic of access-log lines.

    Requests matching the ``skip_urls`` pattern advance the watermark but are not counted. Writes the
    ``ranking`` and ``reports`` tables, and returns ``ranking``.
    """
    messages = stream_messages(
        job.spark, source, [topic], starting_offsets, job.options
    )
    requests = job.accept(parse_access_log(messages_to_lines(messages, topic)))
    counter = SlidingCounter(window, ["url"], publish_every)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = counter.totals(batch_df)
        with cached(counts.rows):
            _write_ranking(job, counts, batch_id, URL_REPORT, top)

    job.run_with(
        counter.hold(job, requests, is_page_request(skip_urls=skip_urls), delay_ms),
        write_batch,
    )
    return job.read("ranking", URL_RANKING_SCHEMA)


def hot_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the access-log topic and return the five most requested pages per ten-minute sliding window."""
    job = StreamJob.replay(spark, "hot-urls")
    return run_hot_urls(
        job, TOPIC_MESSAGES.path(data_dir), publish_every=BACKLOG_INTERVAL_MS
    )


HOT_URLS_JOB_SQL = top_n_sql(
    window_counts_sql(
        pages_sql(requests=f"({TOPIC_REQUESTS_SQL})"), URL_WINDOWS_SQL, "url"
    ),
    "url",
    5,
)
