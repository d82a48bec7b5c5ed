"""Incrementally maintain hourly views and visitors per category, including late-arriving files.

Distinct counts are not additive across loads, so ``viewers`` stores each file's views per hour, category
and user, and each load recomputes the affected hours of ``traffic`` from it. A file is recorded in
``loaded_files`` last, which makes an interrupted load safe to rerun.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from footfall.functions.predicates import is_view
from footfall.functions.times import hour_end, window_date
from footfall.loads.ingest import quarantine_invalid_lines
from footfall.operators.parsing import OnInvalid, parse_behavior
from footfall.operators.partitioning import force_repartition
from footfall.sources.lines import LineFormat, list_files, read_lines
from footfall.sources.scratch import materialize, materialize_measured, new_scratch_path
from footfall.sources.sinks import (
    append_partitions,
    collect_partition_values,
    replace_partitions,
)
from footfall.sources.tables import BEHAVIOR_LINES, read_output, read_partitions
from footfall.sql_fragments import STRICT_SHOP_EVENTS_SQL, hour_end_sql

TRAFFIC_SCHEMA = (
    "window_end bigint, category_id int, page_views bigint, visitors bigint"
)

_MAX_FILES_PER_LOAD = 10_000


def run_hourly_traffic(
    spark: SparkSession,
    source: str,
    output: str,
    loads: int = 1,
    on_invalid: OnInvalid = OnInvalid.QUARANTINE,
    line_format: LineFormat | None = None,
) -> DataFrame:
    """Update the hourly traffic table from unprocessed shop files, and return the table.

    New files are processed in name order and split into ``loads`` batches, or more if a batch would exceed
    ``_MAX_FILES_PER_LOAD``. After a failure, only the interrupted batch has to be reprocessed.
    """
    manifest_path = f"{output}/loaded_files"
    loaded_files = read_output(spark, manifest_path, "file_name string")
    new_files = list_files(spark, source, line_format).join(
        loaded_files, "file_name", "left_anti"
    )
    pending, metrics = materialize_measured(new_files, "new-files", files=count("*"))
    files_per_load = min(math.ceil(metrics["files"] / loads), _MAX_FILES_PER_LOAD)
    while file_names := [
        row.file_name for row in pending.orderBy("file_name").take(files_per_load)
    ]:
        _apply_load(
            read_lines(spark, source, line_format, file_names), output, on_invalid
        )
        is_loaded = col("file_name") <= file_names[-1]
        pending.filter(is_loaded).write.mode("append").parquet(manifest_path)
        pending = pending.filter(~is_loaded)
    return read_output(spark, f"{output}/traffic", TRAFFIC_SCHEMA)


def _apply_load(lines: DataFrame, output: str, on_invalid: OnInvalid) -> None:
    spark = lines.sparkSession
    events = quarantine_invalid_lines(
        parse_behavior(lines, trim=False), f"{output}/quarantine", on_invalid
    )
    viewers = materialize(
        events.filter(is_view())
        .groupBy(hour_end().alias("window_end"), "category_id", "user_id", "file_name")
        .agg(count("*").alias("views"))
        .withColumn("event_date", window_date()),
        "loaded-viewers",
    )
    if hours := collect_partition_values(viewers, "window_end"):
        append_partitions(viewers, f"{output}/viewers", "event_date")
        dates = collect_partition_values(viewers, "event_date")
        stored_viewers = read_partitions(
            spark, f"{output}/viewers", viewers.schema, "event_date", dates
        )
        # Deduplicate, since an interrupted load may already have appended some of these rows.
        affected_viewers = stored_viewers.filter(
            col("window_end").isin(hours)
        ).distinct()
        traffic = affected_viewers.groupBy("window_end", "category_id").agg(
            F.sum("views").alias("page_views"),
            count_distinct("user_id").alias("visitors"),
        )
        replace_partitions(
            force_repartition(traffic, "window_end"), f"{output}/traffic", "window_end"
        )


def hourly_traffic_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly traffic table from scratch by processing all shop files in two loads."""
    return run_hourly_traffic(
        spark,
        BEHAVIOR_LINES.path(data_dir),
        new_scratch_path(spark, "hourly-traffic"),
        loads=2,
    )


HOURLY_TRAFFIC_UPSERT_SQL = f"""
SELECT {hour_end_sql()} AS window_end, category_id, count(*) AS page_views, count(DISTINCT user_id) AS visitors
FROM ({STRICT_SHOP_EVENTS_SQL}) WHERE behavior = 'pv' GROUP BY ALL
"""
