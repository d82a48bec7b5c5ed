"""Read raw lines from text files or from a Parquet table with columns ``file_name, line_no, line_text``."""

from __future__ import annotations

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    raise_error,
    spark_partition_id,
    xxhash64,
)

from footfall.session import get_unset_defaults
from footfall.sources.scratch import materialize_measured
from footfall.sources.tables import (
    LINES_SCHEMA,
    StreamReadOptions,
    read_parquet,
    stream_files,
)

_MIN_PARTITION_NUM_KEY = "spark.sql.files.minPartitionNum"
# Each split is a row of two numbers, so this many broadcast as tens of megabytes and cover 250 TB of text.
_MAX_BROADCAST_SPLITS = 2_000_000


class LineFormat(StrEnum):
    """Storage format of raw lines."""

    TEXT = "text"
    TABLE = "table"

    @classmethod
    def of(cls, path: str, explicit_format: LineFormat | None = None) -> LineFormat:
        """Return ``explicit_format`` if given; otherwise infer ``TABLE`` for a ``.parquet`` path, else ``TEXT``."""
        if explicit_format:
            return cls(explicit_format)
        return cls.TABLE if path.rstrip("/").endswith(".parquet") else cls.TEXT


def list_files(
    spark: SparkSession, path: str, line_format: LineFormat | None = None
) -> DataFrame:
    """Return the ``file_name`` of every file at ``path`` without reading any lines."""
    if LineFormat.of(path, line_format) is LineFormat.TABLE:
        return read_parquet(spark, path, "file_name string").distinct()
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select(col("_metadata.file_path").alias("file_name"))
    )


def read_lines(
    spark: SparkSession,
    path: str,
    line_format: LineFormat | None = None,
    only_files: Sequence[str] | None = None,
    numbered: bool = True,
) -> DataFrame:
    """Read one row per line, numbered from 1 within each file. Text is read in splits and never shuffled.

    ``only_files`` takes names from ``list_files``; other text files are pruned without being opened. Numbering
    text requires an extra pass to count lines. With ``numbered=False``, that pass is skipped and ``line_no`` is null.
    """

    def is_selected_file(column_name: str) -> Column:
        return lit(True) if only_files is None else col(column_name).isin(*only_files)

    if LineFormat.of(path, line_format) is LineFormat.TABLE:
        return read_parquet(spark, path, LINES_SCHEMA).filter(
            is_selected_file("file_name")
        )
    text_df = spark.read.text(path).filter(is_selected_file("_metadata.file_path"))
    return (
        _with_line_numbers(text_df)
        if numbered
        else _to_lines_schema(text_df, lit(None))
    )


def _to_lines_schema(
    text_df: DataFrame, line_no: Column, *extra_cols: Column
) -> DataFrame:
    file_path = col("_metadata.file_path")
    line_text = make_valid_utf8("value")
    return text_df.select(
        file_path.alias("file_name"),
        line_no.cast("long").alias("line_no"),
        line_text.alias("line_text"),
        *extra_cols,
    )


def _with_line_numbers(text_df: DataFrame) -> DataFrame:
    """Compute line numbers by adding a per-split offset to the consecutive row IDs that each task assigns."""
    spark = text_df.sparkSession
    block_start = col("_metadata.file_block_start")
    # Both passes must use the same file splits, which by default depend on the current number of executors.
    for key, value in get_unset_defaults(
        spark, {_MIN_PARTITION_NUM_KEY: str(spark.sparkContext.defaultParallelism)}
    ).items():
        spark.conf.set(key, value)
    split_id = xxhash64(
        "_metadata.file_path",
        block_start,
        "_metadata.file_block_length",
        spark_partition_id(),
    )
    lines = _to_lines_schema(
        text_df,
        monotonically_increasing_id(),
        block_start.alias("start"),
        split_id.alias("split"),
    )

    splits = lines.groupBy("file_name", "start", "split").agg(
        count("*").alias("cnt"), F.max("line_no").alias("last")
    )
    offset = F.sum("cnt").over(Window.partitionBy("file_name").orderBy("start")) - col(
        "last"
    )
    offsets, metrics = materialize_measured(
        splits.select("split", offset.alias("shift")), "splits", splits=count("*")
    )
    if metrics["splits"] <= _MAX_BROADCAST_SPLITS:
        offsets = broadcast(offsets)
    checked_offset = coalesce(
        "shift",
        raise_error("the settings for splitting files changed while they were read"),
    )
    line_no = (col("line_no") + checked_offset).alias("line_no")
    return lines.join(offsets, "split", "left").select(
        "file_name", line_no, "line_text"
    )


def stream_lines(
    spark: SparkSession,
    path: str,
    line_format: LineFormat | None = None,
    read_options: StreamReadOptions = StreamReadOptions(),
) -> DataFrame:
    """Read lines as a stream. ``line_no`` is null for text input because Spark cannot number streamed text."""
    if LineFormat.of(path, line_format) is LineFormat.TABLE:
        return stream_files(spark, path, "parquet", LINES_SCHEMA, read_options)
    return _to_lines_schema(
        stream_files(spark, path, "text", "value string", read_options), lit(None)
    )
