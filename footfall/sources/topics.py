"""Readers and writers for message topics.

A location is either a Kafka broker, ``kafka://host:9092[,host:9092]``, or a Parquet table of messages.
Connecting to a broker requires Spark's ``spark-sql-kafka`` package on the classpath.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from footfall.functions.text import decode_utf8
from footfall.sources.sinks import file_key, replace_partitions
from footfall.sources.tables import TOPIC_MESSAGES, StreamReadOptions, stream_files

# Topics for shop CSV lines and access log lines.
BEHAVIOR_TOPIC = "hotitems"
ACCESS_LOG_TOPIC = "urlTopN"

_BROKER_SCHEME = "kafka://"


def is_broker(location: str) -> bool:
    """Return whether ``location`` is a Kafka broker rather than a Parquet message table."""
    return location.startswith(_BROKER_SCHEME)


def _connection_options(broker: str) -> dict[str, str]:
    return {"kafka.bootstrap.servers": broker.removeprefix(_BROKER_SCHEME)}


def _parse_client_options(client_options: Sequence[str]) -> dict[str, str]:
    # Options may contain passwords, so leave them out of the error message.
    if not all("=" in option for option in client_options):
        raise ValueError("a client option is written name=value")
    return dict(option.split("=", 1) for option in client_options)


def consumer_options(
    broker: str,
    topics: Sequence[str],
    starting_offsets: str,
    read_options: StreamReadOptions = StreamReadOptions(),
) -> dict[str, str]:
    """Build Kafka source options that subscribe to ``topics``, or to all non-internal topics if none are given."""
    options = _connection_options(broker) | {"startingOffsets": starting_offsets}
    options |= (
        {"subscribe": ",".join(topics)} if topics else {"subscribePattern": "(?!__).*"}
    )
    if read_options.batch_limit:
        options["maxOffsetsPerTrigger"] = str(read_options.batch_limit)
    return options | _parse_client_options(read_options.client_options)


def producer_options(broker: str, client_options: Sequence[str] = ()) -> dict[str, str]:
    """Build Kafka sink options that make each task wait for all in-sync replicas to acknowledge its messages."""
    return (
        _connection_options(broker)
        | {"kafka.acks": "all"}
        | _parse_client_options(client_options)
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message table schema."""
    return records.select(
        "topic",
        col("partition").cast("long").alias("partition_no"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("append_time"),
        col("value").alias("msg_value"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert outgoing messages to the Kafka sink schema."""
    return messages.select(
        "topic", col("msg_key").alias("key"), col("msg_value").alias("value")
    )


def stream_messages(
    spark: SparkSession,
    source: str,
    topics: Sequence[str] = (),
    starting_offsets: str = "earliest",
    read_options: StreamReadOptions = StreamReadOptions(),
) -> DataFrame:
    """Stream messages from ``topics``, or from all topics if none are given.

    The batch limit counts messages for a broker and files for a table. A table is always read from the
    beginning, as if the job had subscribed before the first message.
    """
    if is_broker(source):
        options = consumer_options(source, topics, starting_offsets, read_options)
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )
    messages = stream_files(
        spark, source, "parquet", TOPIC_MESSAGES.schema, read_options
    )
    return messages.filter(col("topic").isin(*topics)) if topics else messages


def messages_to_lines(messages: DataFrame, topic: str) -> DataFrame:
    """Decode the messages in ``topic`` into ``line_text``, dropping those with a null value."""
    return (
        messages.filter((col("topic") == topic) & col("msg_value").isNotNull())
        .withColumn("line_text", decode_utf8(col("msg_value")))
        .drop("msg_value")
    )


def lines_to_messages(lines: DataFrame, topic: str) -> DataFrame:
    """Convert each line to a message with a null key, keeping its source file name and line number."""
    return lines.select(
        "file_name",
        "line_no",
        lit(topic).alias("topic"),
        lit(None).cast("binary").alias("msg_key"),
        col("line_text").cast("binary").alias("msg_value"),
    )


def send_messages(
    messages: DataFrame, destination: str, client_options: Sequence[str] = ()
) -> None:
    """Write the output of ``lines_to_messages`` to a broker or folder, blocking until all messages are stored.

    A folder uses the message table schema, with one topic partition per source file, so the topic jobs
    can read it. Resending a file overwrites its messages in a folder but duplicates them on a broker.
    A file's splits are sent to a broker in parallel, so line order is not preserved.
    """
    if is_broker(destination):
        options = producer_options(destination, client_options)
        to_kafka_records(messages).write.format("kafka").options(**options).save()
        return
    messages_with_offsets = messages.withColumns(
        {
            "partition_no": shiftrightunsigned(xxhash64("file_name"), 1),
            "msg_offset": col("line_no"),
            "append_time": current_timestamp(),
            "file_key": file_key(),
        }
    )
    replace_partitions(messages_with_offsets, destination, "topic", "file_key")
