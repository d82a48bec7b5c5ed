"""Parse raw lines into typed tables and quarantine invalid lines.

A single write partitions all lines by UTC date and input file, with ``status`` set to ``accepted``, or to
``quarantined`` with a null date. Reloading a file replaces all its rows, regardless of how its path was specified. A
partition left without rows is overwritten with one ``vacated`` tombstone row, so readers must filter by status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from footfall.functions.times import event_date
from footfall.operators.parsing import (
    ValidationResult,
    OnInvalid,
    parse_access_log,
    parse_behavior,
)
from footfall.sources import files
from footfall.sources.lines import LineFormat, list_files, read_lines
from footfall.sources.scratch import materialize, new_scratch_path
from footfall.sources.sinks import file_key, replace_partitions
from footfall.sources.tables import (
    ACCESS_EVENTS,
    ACCESS_LOG_LINES,
    BEHAVIOR_EVENTS,
    BEHAVIOR_LINES,
    LINES_SCHEMA,
    read_output,
)
from footfall.sql_fragments import LOGGED_REQUESTS_SQL, TRIMMED_SHOP_EVENTS_SQL

ACCEPTED = "accepted"
QUARANTINED = "quarantined"
VACATED = "vacated"
QUARANTINE_SCHEMA = f"{LINES_SCHEMA}, reason string"

_LINEAGE_COLUMNS = ["file_name", "line_no"]
_PARTITION_COLUMNS = ("event_date", "file_key")
_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_ingested(
    spark: SparkSession, output: str, status: str, schema: str
) -> DataFrame:
    """Read the ``schema`` columns of an ingested table, filtered by ``status``."""
    return (
        read_output(spark, output, f"{schema}, status string")
        .filter(col("status") == status)
        .drop("status")
    )


def _list_data_files(spark: SparkSession, output: str) -> DataFrame:
    """List ``path, event_date, file_key`` for the table's data files without opening them."""
    reader = spark.read.format("binaryFile").schema(
        f"{_FILE_LISTING_SCHEMA}, event_date date, file_key string"
    )
    return reader.load(output).select("path", *_PARTITION_COLUMNS)


def _ingest(
    validation: ValidationResult,
    input_files: DataFrame,
    output: str,
    on_invalid: OnInvalid,
    schema: str,
) -> DataFrame:
    spark = input_files.sparkSession
    is_valid = col("reason").isNull()
    rows = validation.enforced(on_invalid).withColumns(
        {
            **{
                name: when(is_valid, col(name))
                for name in StructType.fromDDL(schema).names
            },
            "line_text": when(~is_valid, col("line_text")),
            "status": when(is_valid, ACCEPTED).otherwise(QUARANTINED),
            "event_date": when(is_valid, event_date()),
            "file_key": file_key(),
        }
    )
    previous_files = None
    if files.exists(spark, output):
        file_keys = input_files.select(file_key().alias("file_key"))
        previous_files = materialize(
            _list_data_files(spark, output).join(file_keys, "file_key", "left_semi"),
            "earlier-files",
        )
    replace_partitions(rows, output, *_PARTITION_COLUMNS)
    if previous_files is not None and not previous_files.isEmpty():
        stale_partitions = (
            previous_files.intersect(
                _list_data_files(spark, output).select(previous_files.columns)
            )
            .select(*_PARTITION_COLUMNS)
            .distinct()
        )
        tombstones = rows.limit(0).unionByName(
            stale_partitions.withColumn("status", lit(VACATED)),
            allowMissingColumns=True,
        )
        replace_partitions(tombstones, output, *_PARTITION_COLUMNS)
    return read_ingested(
        spark, output, ACCEPTED, f"file_name string, line_no bigint, {schema}"
    )


def run_behavior_ingest(
    spark: SparkSession,
    source: str,
    output: str,
    trim: bool = True,
    on_invalid: OnInvalid = OnInvalid.QUARANTINE,
    line_format: LineFormat | None = None,
) -> DataFrame:
    """Ingest shop CSV lines into a typed event table, and return that table."""
    validation = parse_behavior(read_lines(spark, source, line_format), trim)
    return _ingest(
        validation,
        list_files(spark, source, line_format),
        output,
        on_invalid,
        BEHAVIOR_EVENTS.schema,
    )


def behavior_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the shop's CSV lines into a scratch table, and return the typed events."""
    return run_behavior_ingest(
        spark, BEHAVIOR_LINES.path(data_dir), new_scratch_path(spark, "behavior-ingest")
    )


BEHAVIOR_INGEST_SQL = f"SELECT * EXCLUDE (ms) FROM ({TRIMMED_SHOP_EVENTS_SQL})"


def run_access_log_ingest(
    spark: SparkSession,
    source: str,
    output: str,
    on_invalid: OnInvalid = OnInvalid.QUARANTINE,
    line_format: LineFormat | None = None,
) -> DataFrame:
    """Ingest access-log lines into a typed request table, and return that table."""
    validation = parse_access_log(read_lines(spark, source, line_format))
    return _ingest(
        validation,
        list_files(spark, source, line_format),
        output,
        on_invalid,
        ACCESS_EVENTS.schema,
    )


def access_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the access-log lines into a scratch table, and return the typed requests."""
    return run_access_log_ingest(
        spark,
        ACCESS_LOG_LINES.path(data_dir),
        new_scratch_path(spark, "access-log-ingest"),
    )


ACCESS_LOG_INGEST_SQL = f"""
SELECT file_name, line_no, ip, user_id, event_time, http_method, url FROM ({LOGGED_REQUESTS_SQL})
"""


def quarantine_invalid_lines(
    validation: ValidationResult, quarantine_path: str, on_invalid: OnInvalid
) -> DataFrame:
    """Return the valid lines, and quarantine or fail on invalid ones according to ``on_invalid``.

    Lines already in the table at ``quarantine_path`` are not appended again.
    """
    if on_invalid == OnInvalid.QUARANTINE:
        existing = read_output(
            validation.rows.sparkSession, quarantine_path, QUARANTINE_SCHEMA
        )
        validation.invalid().join(existing, _LINEAGE_COLUMNS, "left_anti").write.mode(
            "append"
        ).parquet(quarantine_path)
    return validation.valid(on_invalid)
