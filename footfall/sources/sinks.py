"""Writers for plain partitioned Parquet tables and for the console."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, crc32, lit, xxhash64
from pyspark.sql.types import StructType

from footfall.session import changed_settings, get_split_size_settings
from footfall.sources import files
from footfall.sources.tables import read_parquet, read_partitions

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

_STAGED = "_STAGED"
_PUBLISHED = "_PUBLISHED"
# Each task that publishes staged rows sorts them by partition, so keep staged files and input splits small.
_ROWS_PER_STAGED_FILE = 1_000_000
_STAGED_SPLIT_BYTES = 8 * 2**20


def file_key() -> Column:
    """Return a deterministic partition value derived from ``file_name``."""
    return concat(
        lit("f"), F.hex(xxhash64("file_name")), lit("-"), F.hex(crc32("file_name"))
    )


def replace_partitions(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite only the partitions present in ``rows``, using dynamic partition overwrite."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)


def append_partitions(rows: DataFrame, path: str, partition_by: str) -> None:
    """Append ``rows`` to a partitioned table in a few evenly sized files. The caller must handle duplicate writes."""
    rows.hint("rebalance", partition_by).write.mode("append").partitionBy(
        partition_by
    ).parquet(path)


def collect_partition_values(rows: DataFrame, column: str) -> list:
    """Collect the distinct values of a partition column. The result is bounded by the number of partitions."""
    return [row[column] for row in rows.select(column).distinct().collect()]


def replace_by_keys(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that replaces all existing rows whose ``keys`` match an update."""

    def merge(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        # Deduplicate the join keys: a key such as a file name covers many rows, which the join would hold in memory.
        return existing_df.join(
            updates_df.select(*keys).distinct(), list(keys), "left_anti"
        ).unionByName(updates_df)

    return merge


def upsert(
    updates_df: DataFrame, path: str, partition_by: str, merge_fn: MergeFunction
) -> DataFrame:
    """Overwrite the affected partitions with ``merge_fn(existing rows, updates_df)`` and return their rows.

    Partition overwrite is not atomic, so the merged rows are first written to a staging folder next to
    the table. If the application fails during the overwrite, the next upsert completes it from the staged
    copy. ``updates_df`` is evaluated more than once, and ``merge_fn`` must be idempotent.
    """
    spark = updates_df.sparkSession
    schema = updates_df.schema
    staging_path = f"{path.rstrip('/')}.staging"
    for folder in files.list_children(spark, staging_path):
        if files.exists(spark, f"{folder}/{_STAGED}") and not files.exists(
            spark, f"{folder}/{_PUBLISHED}"
        ):
            _publish_staged_partitions(spark, folder, schema, path, partition_by)

    affected_partitions = collect_partition_values(updates_df, partition_by)
    if affected_partitions:
        merged_df = merge_fn(
            read_partitions(spark, path, schema, partition_by, affected_partitions),
            updates_df,
        )
        with files.staging_folder(spark, staging_path) as folder:
            writer = merged_df.hint("rebalance", partition_by).write.option(
                "maxRecordsPerFile", _ROWS_PER_STAGED_FILE
            )
            writer.parquet(f"{folder}/rows")
            files.write_marker(spark, folder, _STAGED)
            _publish_staged_partitions(spark, folder, schema, path, partition_by)
    return read_partitions(spark, path, schema, partition_by, affected_partitions)


def _publish_staged_partitions(
    spark: SparkSession, folder: str, schema: StructType, path: str, partition_by: str
) -> None:
    with changed_settings(spark, get_split_size_settings(spark, _STAGED_SPLIT_BYTES)):
        replace_partitions(
            read_parquet(spark, f"{folder}/rows", schema), path, partition_by
        )
    files.write_marker(spark, folder, _PUBLISHED)


def print_rows(rows: DataFrame, label: str | None = None) -> None:
    """Print every row as ``label> value,value``, fetching one partition at a time."""
    prefix = f"{label}> " if label else ""
    for row in rows.toLocalIterator():
        print(prefix + ",".join(map(str, row)))
