"""Materialized item rankings that are incrementally refreshed when new or late files arrive.

Alongside ``rankings``, the ``pane_counts`` table stores view counts per item, five-minute pane and source file. A
refresh reads only the panes around its new views, and replaces only the windows that contain a new view.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
)

from footfall.functions.predicates import date_range_filter, is_view
from footfall.functions.times import epoch_ms, event_date, utc_date, window_date
from footfall.loads.ingest import quarantine_invalid_lines
from footfall.operators.parsing import BEHAVIOR_COLUMNS, OnInvalid, parse_behavior
from footfall.operators.partitioning import (
    repartition_if_large,
    estimate_num_partitions,
)
from footfall.operators.ranking import TOP_ITEMS, top_per_window
from footfall.operators.window_totals import sum_ranges
from footfall.operators.windows import ITEM_WINDOW
from footfall.plans.items import HOT_ITEMS_SQL
from footfall.sources.lines import LineFormat, list_files, read_lines
from footfall.sources.scratch import materialize, new_scratch_path
from footfall.sources.sinks import (
    collect_partition_values,
    replace_partitions,
    replace_by_keys,
    upsert,
)
from footfall.sources.tables import (
    BEHAVIOR_EVENTS,
    BEHAVIOR_LINES,
    read_output,
    read_parquet,
    read_partitions,
)
from footfall.sql_fragments import (
    ITEM_WINDOWS_SQL,
    TRIMMED_SHOP_EVENTS_SQL,
    top_n_sql,
    views_sql,
    window_counts_sql,
)

PANE_COUNTS_SCHEMA = (
    "item_id bigint, pane_end bigint, cnt bigint, file_name string, event_date date"
)
RANKINGS_SCHEMA = (
    "window_end bigint, rnk bigint, item_id bigint, cnt bigint, event_date date"
)

_WINDOW_OVERLAP_MS = ITEM_WINDOW.size - ITEM_WINDOW.slide


def run_rankings_build(spark: SparkSession, archive: str, output: str) -> None:
    """Build the initial rankings in the new directory ``output`` from a table of typed shop events."""
    events = read_parquet(spark, archive, BEHAVIOR_EVENTS.schema)
    keys = ["item_id", "pane_end"]
    views = events.filter(is_view("item_id", "event_time")).select(
        "item_id", _pane_end()
    )
    num_events = events.count()
    counts = (
        repartition_if_large(views, *keys, size=num_events)
        .groupBy(keys)
        .agg(count("*").alias("cnt"))
    )
    panes = _with_event_date(counts).withColumn("file_name", lit(None).cast("string"))
    # Each write task sorts all its rows by date. Range partitioning limits both rows per task and output file count.
    range_partitioned = panes.repartitionByRange(
        estimate_num_partitions(num_events), "pane_end", "item_id"
    )
    replace_partitions(range_partitioned, f"{output}/pane_counts", "event_date")
    ranking = _rank_items(
        read_output(spark, f"{output}/pane_counts", PANE_COUNTS_SCHEMA)
    )
    replace_partitions(
        ranking.repartition("event_date"), f"{output}/rankings", "event_date"
    )


def run_rankings_refresh(
    spark: SparkSession,
    source: str,
    archive: str,
    output: str,
    on_invalid: OnInvalid = OnInvalid.QUARANTINE,
    line_format: LineFormat | None = None,
) -> DataFrame:
    """Update the stored rankings with the views from shop CSV lines that are not in ``archive``.

    ``archive`` is the table that the rankings were built from. Returns the rewritten ranks, each with the
    item and count at that rank based on archived views only. Reprocessing a file replaces its previous
    counts. A window that loses all its views as a result keeps one placeholder row with a null rank.
    """
    table_path = f"{output}/pane_counts"
    events = quarantine_invalid_lines(
        parse_behavior(read_lines(spark, source, line_format)),
        f"{output}/quarantine",
        on_invalid,
    )
    retracted_panes = _read_stored_panes(
        table_path, list_files(spark, source, line_format)
    ).withColumn("cnt", lit(0))
    new_panes = _count_new_panes(
        events, read_parquet(spark, archive, BEHAVIOR_EVENTS.schema), retracted_panes
    )
    new_panes = materialize(new_panes, "new-panes")
    upsert(new_panes, table_path, "event_date", replace_by_keys(["file_name"]))

    affected_panes = materialize(_find_affected_panes(new_panes), "nearby-panes")
    panes = read_partitions(
        spark,
        table_path,
        PANE_COUNTS_SCHEMA,
        "event_date",
        collect_partition_values(affected_panes, "event_date"),
    )
    counts = panes.join(affected_panes, "pane_end", "left_semi")
    column_renames = {"item_id": "old_item_id", "cnt": "old_cnt"}
    archive_ranking = _rank_items(
        counts.filter(isnull("file_name"))
    ).withColumnsRenamed(column_renames)
    changes = materialize(
        affected_panes.filter("is_touched")
        .select(col("pane_end").alias("window_end"), "event_date")
        .join(_rank_items(counts), ["window_end", "event_date"], "left")
        .join(archive_ranking, ["window_end", "rnk", "event_date"], "left"),
        "ranking-changes",
    )
    upsert(
        changes.drop(*column_renames.values()),
        f"{output}/rankings",
        "event_date",
        replace_by_keys(["window_end"]),
    )
    return changes.filter(isnotnull("rnk")).drop("event_date")


def _read_stored_panes(table_path: str, input_files: DataFrame) -> DataFrame:
    """Read the pane counts that previous refreshes stored for ``input_files``."""
    spark = input_files.sparkSession
    file_dates = (
        read_output(spark, table_path, "file_name string, event_date date")
        .filter(isnotnull("file_name"))
        .distinct()
    )
    dates = collect_partition_values(
        file_dates.join(input_files, "file_name", "left_semi"), "event_date"
    )
    return read_partitions(
        spark, table_path, PANE_COUNTS_SCHEMA, "event_date", dates
    ).join(input_files, "file_name", "left_semi")


def _pane_end() -> Column:
    return ITEM_WINDOW.first_end(epoch_ms()).alias("pane_end")


def _with_event_date(panes: DataFrame) -> DataFrame:
    return panes.withColumn("event_date", utc_date(col("pane_end") - 1))


def _rank_items(panes: DataFrame) -> DataFrame:
    ranges = panes.withColumns(
        {"enters": col("pane_end"), "leaves": col("pane_end") + ITEM_WINDOW.size}
    )
    ranking = top_per_window(
        sum_ranges(ranges, ITEM_WINDOW, ["item_id"], size=panes.count()),
        "item_id",
        TOP_ITEMS,
    )
    return ranking.withColumn("event_date", window_date())


def _count_new_panes(
    events: DataFrame, archive: DataFrame, retracted_panes: DataFrame
) -> DataFrame:
    """Count the views that are not in ``archive`` per file, item and pane, and merge in ``retracted_panes``."""
    view_counts = (
        events.filter(is_view()).groupBy("file_name", *BEHAVIOR_COLUMNS).count()
    )
    views = materialize(
        view_counts.withColumn("event_date", event_date()), "offered-views"
    )
    archived_views = archive.filter(
        is_view() & date_range_filter(collect_partition_values(views, "event_date"))
    )
    num_views = views.count()
    # The join shuffles the views to match this partitioning, which bounds the task size on both sides.
    archived_views = repartition_if_large(
        archived_views, *BEHAVIOR_COLUMNS, size=num_views + archived_views.count()
    ).distinct()
    new_views = views.join(archived_views, list(BEHAVIOR_COLUMNS), "left_anti")
    incoming_panes = _with_event_date(
        new_views.select("file_name", "item_id", _pane_end(), col("count").alias("cnt"))
    )
    keys = incoming_panes.drop("cnt").columns
    repartitioned = repartition_if_large(
        incoming_panes.unionByName(retracted_panes),
        *keys,
        size=num_views + retracted_panes.count(),
    )
    return repartitioned.groupBy(keys).agg(F.sum("cnt").alias("cnt"))


def _find_affected_panes(new_panes: DataFrame) -> DataFrame:
    """Return the panes that share a window with a new pane.

    ``is_touched`` is true if the window ending with that pane contains a new pane.
    """
    return _with_event_date(
        new_panes.select("pane_end")
        .distinct()
        .withColumn(
            "shift",
            explode(
                sequence(
                    lit(-_WINDOW_OVERLAP_MS),
                    lit(_WINDOW_OVERLAP_MS),
                    lit(ITEM_WINDOW.slide),
                )
            ),
        )
        .groupBy((col("pane_end") + col("shift")).alias("pane_end"))
        .agg(bool_or(col("shift") >= 0).alias("is_touched"))
    )


def hot_items_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build rankings from the archive, refresh them with the shop's CSV lines, and return the rewritten ranks."""
    archive = BEHAVIOR_EVENTS.path(data_dir)
    output = new_scratch_path(spark, "item-rankings")
    run_rankings_build(spark, archive, output)
    return run_rankings_refresh(spark, BEHAVIOR_LINES.path(data_dir), archive, output)


_ALL_VIEWS_SQL = f"""
SELECT item_id, event_time FROM ({views_sql("item_id")}) UNION ALL SELECT item_id, event_time FROM new_views
"""

HOT_ITEMS_REFRESH_SQL = f"""
WITH new_views AS (
    SELECT * FROM ({TRIMMED_SHOP_EVENTS_SQL})
    ANTI JOIN behavior_events USING (user_id, item_id, category_id, behavior, event_time)
    WHERE behavior = 'pv'
)
SELECT window_end, rnk, refreshed.item_id, refreshed.cnt, archived.item_id AS old_item_id, archived.cnt AS old_cnt
FROM ({top_n_sql(window_counts_sql(_ALL_VIEWS_SQL, ITEM_WINDOWS_SQL, "item_id"), "item_id", 3)}) AS refreshed
LEFT JOIN ({HOT_ITEMS_SQL}) AS archived USING (window_end, rnk)
WHERE window_end IN (SELECT {ITEM_WINDOWS_SQL} FROM new_views)
"""
