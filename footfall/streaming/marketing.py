"""Streaming app-marketing metrics: event counts per channel and install state per user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, isnull, struct, when

from footfall.functions.predicates import (
    INSTALL,
    UNINSTALL,
    behavior_is,
    behavior_is_not,
    all_not_null,
)
from footfall.operators.parsing import validate_marketing_events
from footfall.operators.windows import CHANNEL_WINDOW, SlidingWindow
from footfall.plans.channels import CHANNEL_COUNTS_SQL, format_channel_counts
from footfall.sources.change_log import log_changes
from footfall.sources.tables import MARKETING_EVENTS
from footfall.streaming.job import StreamJob, StopCondition, cached
from footfall.streaming.sliding import BACKLOG_INTERVAL_MS, SlidingCounter

CHANNEL_COUNTS_SCHEMA = "window_start string, window_end string, channel string, behavior string, cnt bigint"
INSTALL_STATE_SCHEMA = "user_id string, installed boolean, channel string, changed_ms bigint, first_install_ms bigint"


def run_channel_counts(
    job: StreamJob,
    source: str,
    window: SlidingWindow = CHANNEL_WINDOW,
    delay_ms: int = 0,
    publish_every: int | None = None,
) -> DataFrame:
    """Count streaming marketing events per channel and sliding window.

    Uninstalls advance the watermark but are not counted. Writes and returns the ``channel_counts`` table.
    """
    events = job.accept(
        validate_marketing_events(job.stream_table(source, MARKETING_EVENTS))
    )
    counter = SlidingCounter(window, ["channel"], publish_every)
    job.run_into(
        "channel_counts",
        counter.hold(job, events, behavior_is_not(UNINSTALL), delay_ms),
        lambda batch_df: format_channel_counts(
            counter.totals(batch_df).per_window(), window
        ),
        col("window_end").try_cast("date"),
    )
    return job.read("channel_counts", CHANNEL_COUNTS_SCHEMA)


def channel_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the marketing events and count them per channel in one-hour windows sliding every five seconds."""
    job = StreamJob.replay(spark, "channel-counts")
    return run_channel_counts(
        job, MARKETING_EVENTS.path(data_dir), publish_every=BACKLOG_INTERVAL_MS
    )


CHANNEL_COUNTS_JOB_SQL = CHANNEL_COUNTS_SQL


def run_install_state(job: StreamJob, source: str, slots: int = 16) -> DataFrame:
    """Upsert each app user's install state from marketing events that may arrive out of order.

    Each micro-batch appends only the users it contains to the ``install_state`` change log, which is compacted
    every ``slots`` batches. Returns the log reduced to one row per user by ``current_install_state``. The merge
    keeps the latest state by event time, so late events and replayed batches are safe.
    """
    job.pin(slots=slots)
    events = job.stream_table(source, MARKETING_EVENTS)
    states = events.filter(
        all_not_null("user_id", "event_ms") & behavior_is(INSTALL, UNINSTALL)
    ).select(
        "user_id",
        behavior_is(INSTALL).alias("installed"),
        "channel",
        col("event_ms").alias("changed_ms"),
        when(behavior_is(INSTALL), col("event_ms")).alias("first_install_ms"),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(current_install_state(batch_df)) as changes:
            log_changes(
                changes,
                job.path("install_state"),
                batch_id,
                current_install_state,
                slots,
            )
            job.echo(changes)

    job.run_with(states, write_batch)
    return current_install_state(job.read("install_state", INSTALL_STATE_SCHEMA))


def current_install_state(states: DataFrame) -> DataFrame:
    """Reduce the install-state change log to the latest state for each user.

    Ties are broken by preferring an uninstall over an install, then by channel in ascending order, nulls last.
    """
    sort_key = struct(
        bitwise_not("changed_ms").alias("age"),
        "installed",
        isnull("channel").alias("unknown"),
        "channel",
    )
    return (
        states.groupBy("user_id")
        .agg(
            F.min(sort_key).alias("newest"),
            F.max("changed_ms").alias("changed_ms"),
            F.min("first_install_ms").alias("first_install_ms"),
        )
        .select(
            "user_id",
            "newest.installed",
            "newest.channel",
            "changed_ms",
            "first_install_ms",
        )
    )


def install_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the marketing events and return each app user's install state."""
    return run_install_state(
        StreamJob.replay(spark, "install-state", StopCondition.CAUGHT_UP),
        MARKETING_EVENTS.path(data_dir),
    )


INSTALL_STATE_UPSERT_SQL = """
SELECT user_id, behavior = 'INSTALL' AS installed, channel, event_ms AS changed_ms,
       min(event_ms) FILTER (behavior = 'INSTALL') OVER (PARTITION BY user_id) AS first_install_ms
FROM marketing_events
WHERE user_id IS NOT NULL AND event_ms IS NOT NULL AND behavior IN ('INSTALL', 'UNINSTALL')
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_ms DESC, installed, channel NULLS LAST) = 1
"""
