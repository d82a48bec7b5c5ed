"""Incrementally merge new files into the typed archive of shop events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from footfall.functions.predicates import all_not_null
from footfall.functions.times import event_date
from footfall.loads.ingest import quarantine_invalid_lines
from footfall.operators.parsing import BEHAVIOR_COLUMNS, OnInvalid, parse_behavior
from footfall.sources.lines import LineFormat, read_lines
from footfall.sources.scratch import materialize, new_scratch_path
from footfall.sources.sinks import (
    append_partitions,
    collect_partition_values,
    replace_partitions,
)
from footfall.sources.tables import (
    BEHAVIOR_EVENTS,
    BEHAVIOR_LINES,
    read_output,
    read_parquet,
)
from footfall.sql_fragments import EVENT_DATE_SQL, TRIMMED_SHOP_EVENTS_SQL

ARCHIVE_SCHEMA = f"{BEHAVIOR_EVENTS.schema}, event_date date"


def run_archive_copy(spark: SparkSession, source: str, output: str) -> None:
    """Initialize an archive in ``output/events``, partitioned by UTC date, from a table of typed shop events."""
    events = read_parquet(spark, source, BEHAVIOR_EVENTS.schema).withColumn(
        "event_date", event_date()
    )
    replace_partitions(
        events.hint("rebalance", "event_date"), f"{output}/events", "event_date"
    )


def run_archive_merge(
    spark: SparkSession,
    source: str,
    output: str,
    on_invalid: OnInvalid = OnInvalid.QUARANTINE,
    line_format: LineFormat | None = None,
) -> DataFrame:
    """Merge shop CSV lines into the archive, inserting only events that are not already present.

    Only the date partitions found in the input are compared, and the merge is append-only, so a rerun or
    resumed run adds only the missing rows. Returns the row counts per date before and after the merge.
    """
    table_path = f"{output}/events"
    archive = read_output(spark, table_path, ARCHIVE_SCHEMA)
    events = quarantine_invalid_lines(
        parse_behavior(read_lines(spark, source, line_format)),
        f"{output}/quarantine",
        on_invalid,
    )
    incoming = materialize(
        events.select(*BEHAVIOR_COLUMNS, event_date().alias("event_date")).distinct(),
        "offered",
    )
    existing = archive.filter(
        col("event_date").isin(collect_partition_values(incoming, "event_date"))
    ).distinct()
    inserts = materialize(
        incoming.join(existing, incoming.columns, "left_anti"), "inserts"
    )
    append_partitions(inserts, table_path, "event_date")

    # ``archive`` still refers to the file listing from before the append.
    flagged = archive.withColumn("is_new", lit(False)).unionByName(
        inserts.withColumn("is_new", lit(True))
    )
    return (
        flagged.filter(all_not_null("event_date"))
        .groupBy("event_date")
        .agg(
            count_if(~col("is_new")).alias("rows_before"),
            count_if("is_new").alias("rows_inserted"),
            count("*").alias("rows_after"),
        )
    )


def behavior_archive_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the shop's CSV lines into a copy of the archive, and return before and after row counts per date."""
    output = new_scratch_path(spark, "archive")
    run_archive_copy(spark, BEHAVIOR_EVENTS.path(data_dir), output)
    return run_archive_merge(spark, BEHAVIOR_LINES.path(data_dir), output)


BEHAVIOR_ARCHIVE_MERGE_SQL = f"""
WITH inserts AS (
    SELECT user_id, item_id, category_id, behavior, event_time FROM ({TRIMMED_SHOP_EVENTS_SQL})
    EXCEPT SELECT user_id, item_id, category_id, behavior, event_time FROM behavior_events
)
SELECT {EVENT_DATE_SQL} AS event_date, count(*) FILTER (NOT is_new) AS rows_before,
       count(*) FILTER (is_new) AS rows_inserted, count(*) AS rows_after
FROM (SELECT event_time, false AS is_new FROM behavior_events UNION ALL SELECT event_time, true FROM inserts)
WHERE event_time IS NOT NULL GROUP BY event_date
"""
