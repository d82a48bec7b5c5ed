"""Streaming alerts for IP addresses whose request rate is high enough to distort the URL ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from footfall.functions.predicates import all_not_null
from footfall.functions.times import MINUTE, SECOND, window_date
from footfall.operators.windows import SlidingWindow
from footfall.sources.tables import ACCESS_EVENTS
from footfall.sql_fragments import BURST_WINDOWS_SQL
from footfall.streaming.job import StreamJob
from footfall.streaming.sliding import BACKLOG_INTERVAL_MS, SlidingCounter

BURST_WINDOW = SlidingWindow(MINUTE, 5 * SECOND)
BURST_ALERTS_SCHEMA = (
    "window_end bigint, ip string, requests bigint, distinct_urls bigint"
)


def run_client_burst_alerts(
    job: StreamJob,
    source: str,
    min_requests: int = 40,
    window: SlidingWindow = BURST_WINDOW,
    delay_ms: int = SECOND,
    publish_every: int | None = None,
) -> DataFrame:
    """Stream typed requests and emit one alert per sliding window and IP with at least ``min_requests`` requests.

    Writes and returns the ``alerts`` table.
    """
    counter = SlidingCounter(window, ["ip", "url"], publish_every)

    def detect_bursts(batch_df: DataFrame) -> DataFrame:
        totals = counter.totals_with_members(
            counter.near_peaks(job, batch_df, min_requests)
        )
        bursts = totals.per_window().filter(col("cnt") >= min_requests)
        return bursts.withColumnsRenamed(
            {"cnt": "requests", "members": "distinct_urls"}
        )

    requests = job.stream_table(source, ACCESS_EVENTS)
    job.run_into(
        "alerts",
        counter.hold(job, requests, all_not_null("ip"), delay_ms),
        detect_bursts,
        window_date(),
    )
    return job.read("alerts", BURST_ALERTS_SCHEMA)


def client_burst_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived requests and return alerts for IPs with 40 or more requests in a one-minute sliding window."""
    job = StreamJob.replay(spark, "burst-alerts")
    return run_client_burst_alerts(
        job, ACCESS_EVENTS.path(data_dir), publish_every=BACKLOG_INTERVAL_MS
    )


CLIENT_BURST_ALERTS_STREAM_SQL = f"""
SELECT window_end, ip, count(*) AS requests, count(DISTINCT url) AS distinct_urls
FROM (SELECT ip, url, {BURST_WINDOWS_SQL} FROM access_events WHERE ip IS NOT NULL)
GROUP BY ALL HAVING requests >= 40
"""
