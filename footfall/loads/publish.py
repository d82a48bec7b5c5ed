"""Publish text files to message topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.sources.lines import LineFormat, read_lines
from footfall.sources.scratch import new_scratch_path
from footfall.sources.tables import ACCESS_LOG_LINES, BEHAVIOR_LINES, read_output
from footfall.sources.topics import (
    ACCESS_LOG_TOPIC,
    BEHAVIOR_TOPIC,
    is_broker,
    lines_to_messages,
    send_messages,
)

PUBLISHED_SCHEMA = (
    "file_name string, line_no bigint, topic string, msg_key binary, msg_value binary"
)


def run_publish(
    spark: SparkSession,
    source: str,
    topic: str,
    destination: str,
    line_format: LineFormat | None = None,
    client_options: tuple[str, ...] = (),
) -> None:
    """Publish each raw line, unchanged, to a topic as one message with a null key.

    ``destination`` is a broker or a directory. The job blocks until every message has been delivered.
    ``client_options`` are additional Kafka client options, such as ``kafka.security.protocol=SSL``.
    """
    lines = read_lines(spark, source, line_format, numbered=not is_broker(destination))
    send_messages(lines_to_messages(lines, topic), destination, client_options)


def _publish_and_read_back(spark: SparkSession, source: str, topic: str) -> DataFrame:
    output_dir = new_scratch_path(spark, "messages")
    run_publish(spark, source, topic, output_dir)
    return read_output(spark, output_dir, PUBLISHED_SCHEMA)


def publish_behavior_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the shop's CSV lines to a directory that simulates their topic, and read the messages back."""
    return _publish_and_read_back(spark, BEHAVIOR_LINES.path(data_dir), BEHAVIOR_TOPIC)


PUBLISH_BEHAVIOR_LINES_SQL = """
SELECT file_name, line_no, 'hotitems' AS topic, NULL::BLOB AS msg_key, encode(line_text) AS msg_value
FROM behavior_lines
"""


def publish_access_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the access-log lines to a directory that simulates their topic, and read the messages back."""
    return _publish_and_read_back(
        spark, ACCESS_LOG_LINES.path(data_dir), ACCESS_LOG_TOPIC
    )


PUBLISH_ACCESS_LOG_LINES_SQL = """
SELECT file_name, line_no, 'urlTopN' AS topic, NULL::BLOB AS msg_key, encode(line_text) AS msg_value
FROM access_log_lines
"""
