"""Standard table definitions, their schemas, and batch and streaming Parquet readers."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall.sources import files


@dataclass(frozen=True)
class Table:
    """A table stored in a data folder as ``<name>.parquet``, either a single file or a folder of files."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table from ``data_dir``."""
        return read_parquet(spark, self.path(data_dir), self.schema)


@dataclass(frozen=True, kw_only=True)
class StreamReadOptions:
    """Options for reading a streaming source."""

    batch_limit: int | None = None
    """Maximum number of files or Kafka messages per micro-batch."""
    max_file_age_ms: int | None = None
    """Skip and stop tracking files modified this long before the newest file. Unlimited by default."""
    client_options: tuple[str, ...] = ()
    """Additional Kafka options, such as ``kafka.group.id=web`` or ``minPartitions=64``."""


# By default, Spark silently skips any file that is a week older than the newest one.
_UNLIMITED_FILE_AGE_MS = 2**62

LINES_SCHEMA = "file_name string, line_no bigint, line_text string"

BEHAVIOR_LINES = Table("behavior_lines", LINES_SCHEMA)
ACCESS_LOG_LINES = Table("access_log_lines", LINES_SCHEMA)
TOPIC_MESSAGES = Table(
    "topic_messages",
    "topic string, partition_no bigint, msg_offset bigint, append_time timestamp, msg_value binary",
)
BEHAVIOR_EVENTS = Table(
    "behavior_events",
    "user_id bigint, item_id bigint, category_id int, behavior string, event_time timestamp",
)
ACCESS_EVENTS = Table(
    "access_events",
    "ip string, user_id string, event_time timestamp, http_method string, url string",
)
MARKETING_EVENTS = Table(
    "marketing_events",
    "user_id string, behavior string, channel string, event_ms bigint",
)


def _read_paths(
    spark: SparkSession, paths: list[str], schema: str | StructType, **options: str
) -> DataFrame:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not paths:
        return spark.createDataFrame([], struct_type).limit(0)
    return (
        spark.read.schema(struct_type)
        .options(**options)
        .parquet(*paths)
        .select(*struct_type.names)
    )


def read_parquet(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read exactly the columns in ``schema`` from an input table. The table must exist."""
    return _read_paths(spark, [path], schema)


def read_output(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read a job's output table, or return an empty DataFrame if it has not been written yet."""
    return _read_paths(spark, [path] if files.exists(spark, path) else [], schema)


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    column: str,
    values: Iterable[object],
) -> DataFrame:
    """Read the given partitions of an output table, avoiding the cost of listing the whole table."""
    folders = (f"{path}/{column}={value}" for value in values)
    return _read_paths(
        spark,
        [folder for folder in folders if files.exists(spark, folder)],
        schema,
        basePath=path,
    )


def stream_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: str,
    read_options: StreamReadOptions = StreamReadOptions(),
) -> DataFrame:
    """Read a file, folder or glob pattern as a stream."""
    if files.is_file(spark, path):
        # The file stream source only accepts folders and globs, so convert the file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.format(file_format).schema(schema)
    if read_options.batch_limit:
        reader = reader.option("maxFilesPerTrigger", read_options.batch_limit)
    return reader.option(
        "maxFileAge", f"{read_options.max_file_age_ms or _UNLIMITED_FILE_AGE_MS}ms"
    ).load(path)
