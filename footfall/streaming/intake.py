"""Ingestion streams that prepare input for other jobs by landing topics as text and deduplicating events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    is_valid_utf8,
    isnull,
    length,
    lit,
)

from footfall.functions.text import decode_utf8
from footfall.functions.times import DAY, epoch_ms, event_date
from footfall.operators.parsing import BEHAVIOR_COLUMNS, validate_event_time
from footfall.sources.tables import BEHAVIOR_EVENTS, TOPIC_MESSAGES
from footfall.sources.topics import stream_messages
from footfall.streaming.combine import combine_within_partitions
from footfall.streaming.event_time import (
    TIME_COLUMN,
    with_expiry_time,
    filter_after_watermark,
)
from footfall.streaming.job import StreamJob, StopCondition

LANDED_SCHEMA = (
    "topic string, partition_no bigint, msg_offset bigint, append_time timestamp, line_text string, "
    "value_bytes int, bad_encoding boolean"
)


def run_topic_landing(
    job: StreamJob,
    source: str,
    topics: tuple[str, ...] = (),
    starting_offsets: str = "earliest",
) -> DataFrame:
    """Land messages from ``topics`` (all by default) as text with their partitions and offsets, for later replay.

    Writes and returns the ``messages`` table, partitioned by topic.
    """
    value = col("msg_value")
    decoded_df = stream_messages(
        job.spark, source, topics, starting_offsets, job.options
    ).withColumns(
        {
            "line_text": decode_utf8(value),
            "value_bytes": length(value),
            "bad_encoding": ~is_valid_utf8(value.cast("string")),
        }
    )
    job.copy_to("messages", decoded_df.drop("msg_value"), "topic")
    job.run()
    return job.read("messages", LANDED_SCHEMA)


def summarize_offsets(landed_df: DataFrame) -> DataFrame:
    """Return message statistics, the next offset to read and the skipped offset count for each topic partition."""
    partition_stats = landed_df.groupBy("topic", "partition_no").agg(
        count("*").alias("messages"),
        count_if(isnull("value_bytes")).alias("null_values"),
        count_if("bad_encoding").alias("bad_encodings"),
        coalesce(F.sum("value_bytes"), lit(0)).alias("value_bytes"),
        F.min("msg_offset").alias("first_offset"),
        (F.max("msg_offset") + 1).alias("next_offset"),
    )
    return partition_stats.withColumn(
        "skipped_offsets", col("next_offset") - col("first_offset") - col("messages")
    )


def topic_landing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all topic messages and return an offset summary for each partition."""
    job = StreamJob.replay(spark, "topic-landing", StopCondition.CAUGHT_UP)
    return summarize_offsets(run_topic_landing(job, TOPIC_MESSAGES.path(data_dir)))


TOPIC_LANDING_STREAM_SQL = """
SELECT topic, partition_no, count(*) AS messages, count(*) - count(msg_value) AS null_values,
       count(msg_value) - count(try(decode(msg_value))) AS bad_encodings,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       min(msg_offset) AS first_offset, max(msg_offset) + 1 AS next_offset,
       next_offset - first_offset - messages AS skipped_offsets
FROM topic_messages GROUP BY topic, partition_no
"""


def run_behavior_dedup(job: StreamJob, source: str, delay_ms: int = DAY) -> DataFrame:
    """Deduplicate a stream of typed shop events, writing each distinct event as soon as it arrives.

    State is retained for ``delay_ms`` of event time; older events are dropped as late. Duplicates are combined
    within each partition before the shuffle to limit skew. Writes and returns the ``events`` table.
    """
    events = combine_within_partitions(
        job.accept(validate_event_time(job.stream_table(source, BEHAVIOR_EVENTS))),
        BEHAVIOR_COLUMNS,
    )
    watermarked_df = with_expiry_time(
        filter_after_watermark(job.with_watermark(events, delay_ms)), epoch_ms() + 1
    )
    job.run_into(
        "events",
        watermarked_df.dropDuplicates().drop(TIME_COLUMN),
        date=event_date(),
        bulky=True,
    )
    return job.read("events", BEHAVIOR_EVENTS.schema)


def behavior_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived shop events and return the deduplicated events."""
    return run_behavior_dedup(
        StreamJob.replay(spark, "dedup", StopCondition.CAUGHT_UP),
        BEHAVIOR_EVENTS.path(data_dir),
    )


BEHAVIOR_DEDUP_STREAM_SQL = """
SELECT DISTINCT user_id, item_id, category_id, behavior, event_time FROM behavior_events WHERE event_time IS NOT NULL
"""
