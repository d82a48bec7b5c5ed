"""Bitmap-based unique visitor counts, and their accuracy against exact counts.

Each visitor hashes to one bit, so users whose hashes collide count once and the result never overcounts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    explode,
    inline,
    isnull,
    lit,
    log1p,
    row_number,
    struct,
    when,
)

from footfall.functions.bitmaps import VISITOR_BITMAP, Bitmap, word_mask, word_index
from footfall.functions.predicates import all_not_null
from footfall.functions.times import DAY, period_end, week_end, window_date
from footfall.operators.sequences import explode_range
from footfall.operators.visitors import aggregate_hourly_viewers, explode_repeat_views
from footfall.sources.scratch import materialize, new_scratch_path
from footfall.sources.sinks import upsert
from footfall.sources.tables import BEHAVIOR_EVENTS, read_output
from footfall.sql_fragments import VISITOR_OFFSET_SQL, hour_end_sql, views_sql

HOURLY_BITMAPS_SCHEMA = "window_end bigint, word_number bigint, word bigint"
CANDIDATE_BITMAP_SIZES = (2**6, 2**10, 2**16, 2**20, 2**24, 2**29)


def _viewer_offsets(events: DataFrame, bitmap: Bitmap) -> DataFrame:
    return aggregate_hourly_viewers(events.filter(all_not_null("user_id"))).withColumn(
        "offset", bitmap.offset()
    )


_OFFSETS_SQL = f"""
SELECT *, {hour_end_sql()} AS window_end, {VISITOR_OFFSET_SQL} AS bit_offset
FROM ({views_sql("user_id", "event_time")})
"""


def summarize_hourly_traffic(
    events: DataFrame, bitmap: Bitmap = VISITOR_BITMAP
) -> DataFrame:
    """Count page views, exact visitors, bitmap visitors and repeat views per UTC hour."""
    hourly_totals = (
        aggregate_hourly_viewers(events)
        .groupBy("window_end", bitmap.offset().alias("offset"))
        .agg(F.sum("views").alias("views"), count("user_id").alias("users"))
        .groupBy("window_end")
        .agg(
            F.sum("views").alias("page_views"),
            F.sum(when(isnull("offset"), col("views")).otherwise(0)).alias(
                "anonymous_views"
            ),
            F.sum("users").alias("visitors"),
            count("offset").alias("bitmap_visitors"),
        )
    )
    return hourly_totals.withColumn(
        "repeat_views",
        col("page_views") - col("anonymous_views") - col("bitmap_visitors"),
    )


def hourly_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill hourly page views, exact visitors, bitmap visitors and repeat views."""
    return summarize_hourly_traffic(BEHAVIOR_EVENTS.read(spark, data_dir))


HOURLY_TRAFFIC_SUMMARY_SQL = f"""
SELECT {hour_end_sql()} AS window_end, count(*) AS page_views, count(*) - count(user_id) AS anonymous_views,
       count(DISTINCT user_id) AS visitors, count(DISTINCT {VISITOR_OFFSET_SQL}) AS bitmap_visitors,
       count(user_id) - bitmap_visitors AS repeat_views
FROM ({views_sql("event_time")}) GROUP BY window_end
"""


def compute_running_visitors(
    events: DataFrame, bitmap: Bitmap = VISITOR_BITMAP
) -> DataFrame:
    """Return ``window_end, cnt, reached_at``: the time at which each hour's bitmap count reached 1, 2, 3 and so on."""
    new_visitors = (
        _viewer_offsets(events, bitmap)
        .groupBy("window_end", "offset")
        .agg(F.min("first_view").alias("reached_at"))
        .groupBy("window_end", "reached_at")
        .agg(count("*").alias("arrived"))
    )
    # The running total scans one row per distinct timestamp in the hour, regardless of the number of visitors.
    totals = new_visitors.withColumn(
        "total",
        F.sum("arrived").over(Window.partitionBy("window_end").orderBy("reached_at")),
    )
    running_counts = explode_range(
        totals, col("total") - col("arrived") + 1, col("total"), "cnt"
    )
    return running_counts.select("window_end", "cnt", "reached_at")


def running_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hour's running bitmap visitor count, with one row per new visitor."""
    return compute_running_visitors(BEHAVIOR_EVENTS.read(spark, data_dir))


RUNNING_UNIQUE_VISITORS_SQL = f"""
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY min(event_time)) AS cnt,
       min(event_time) AS reached_at
FROM ({_OFFSETS_SQL}) GROUP BY window_end, bit_offset
"""


def find_repeat_views(events: DataFrame, bitmap: Bitmap = VISITOR_BITMAP) -> DataFrame:
    """Return every view except the first per hour and bit offset. Ties are broken by the smaller user id."""
    offset_window = Window.partitionBy("window_end", "offset").orderBy(
        "first_view", "user_id"
    )
    repeat_count = col("views") - (row_number().over(offset_window) == 1).cast("int")
    return explode_repeat_views(
        _viewer_offsets(events, bitmap).withColumn("repeats", repeat_count)
    )


def repeat_views_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every view by a visitor who was already counted in that hour."""
    return find_repeat_views(BEHAVIOR_EVENTS.read(spark, data_dir))


REPEAT_VIEWS_BACKFILL_SQL = f"""
SELECT window_end, user_id::VARCHAR AS user_id, 'duplicated' AS tag
FROM (
    SELECT {hour_end_sql()} AS window_end, user_id
    FROM behavior_events WHERE behavior = 'pv' AND user_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY window_end, {VISITOR_OFFSET_SQL} ORDER BY event_time, user_id) > 1
)
"""


def compare_bitmap_sizes(
    events: DataFrame,
    sizes: Sequence[int] = CANDIDATE_BITMAP_SIZES,
    multiplier: int = VISITOR_BITMAP.multiplier,
) -> DataFrame:
    """Measure the hourly visitor undercount for each bitmap size in ``sizes``.

    ``corrected`` is the linear-counting estimate, which is null when the bitmap is saturated.
    """
    # Sizes are powers of two, so the offset in any smaller bitmap can be derived from the offset in the largest.
    largest_bitmap = max(
        (Bitmap(size, multiplier) for size in sizes), key=lambda bitmap: bitmap.size
    )
    bitmap_size = col("bitmap_size")
    bits_set = col("bits_set")
    return (
        _viewer_offsets(events, largest_bitmap)
        .withColumn(
            "bitmap_size", explode(lit(sorted(set(sizes))).cast("array<bigint>"))
        )
        .groupBy("window_end", "bitmap_size")
        .agg(
            count("*").alias("visitors"),
            count_distinct(col("offset") % bitmap_size).alias("bits_set"),
        )
        .withColumn("undercount", col("visitors") - bits_set)
        .withColumn(
            "corrected",
            when(bits_set < bitmap_size, -bitmap_size * log1p(-bits_set / bitmap_size)),
        )
    )


def bitmap_size_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly undercount for bitmaps of 2^6 to 2^29 bits, to help choose a size."""
    return compare_bitmap_sizes(BEHAVIOR_EVENTS.read(spark, data_dir))


BITMAP_SIZE_ACCURACY_SQL = f"""
SELECT window_end, bitmap_size, count(DISTINCT user_id) AS visitors,
       count(DISTINCT bit_offset % bitmap_size) AS bits_set, visitors - bits_set AS undercount,
       -bitmap_size * ln(nullif(1 - bits_set / bitmap_size, 0)) AS corrected
FROM (SELECT *, unnest([1::BIGINT << n FOR n IN [6, 10, 16, 20, 24, 29]]) AS bitmap_size FROM ({_OFFSETS_SQL}))
GROUP BY window_end, bitmap_size
"""


def store_hourly_bitmaps(
    events: DataFrame, path: str, bitmap: Bitmap = VISITOR_BITMAP
) -> None:
    """Upsert the viewers in ``events`` into the hourly bitmaps, which are stored sparsely as non-zero words.

    Bits are never cleared, so the upsert is idempotent and safe for late or duplicate events.
    """

    def merge_words(words: DataFrame) -> DataFrame:
        return words.groupBy("event_date", "window_end", "word_number").agg(
            bit_or("word").alias("word")
        )

    offset = col("offset")
    viewer_bits = _viewer_offsets(events, bitmap).withColumns(
        {
            "event_date": window_date(),
            "word_number": word_index(offset),
            "word": word_mask(offset),
        }
    )
    new_words = materialize(merge_words(viewer_bits), "bitmap-words")
    upsert(
        new_words,
        path,
        "event_date",
        lambda existing, updates: merge_words(existing.unionByName(updates)),
    )


def roll_up_bitmaps(hourly_bitmaps: DataFrame) -> DataFrame:
    """Count visitors per UTC hour, day and week (starting Monday) by merging stored bitmaps with bitwise OR."""
    last_ms = col("window_end") - 1
    period_ends = {
        "hour": col("window_end"),
        "day": period_end(last_ms, DAY),
        "week": week_end(last_ms),
    }
    periods = array(
        *(
            struct(lit(grain).alias("grain"), end.alias("window_end"))
            for grain, end in period_ends.items()
        )
    )
    return (
        hourly_bitmaps.select(inline(periods), "word_number", "word")
        .groupBy("grain", "window_end", "word_number")
        .agg(bit_or("word").alias("word"))
        .groupBy("grain", "window_end")
        .agg(F.sum(bit_count("word")).alias("cnt"))
    )


def visitor_bitmap_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store hourly visitor bitmaps and roll them up into hourly, daily and weekly visitor counts."""
    path = new_scratch_path(spark, "hourly-bitmaps")
    store_hourly_bitmaps(BEHAVIOR_EVENTS.read(spark, data_dir), path)
    return roll_up_bitmaps(read_output(spark, path, HOURLY_BITMAPS_SCHEMA))


VISITOR_BITMAP_ROLLUP_SQL = f"""
SELECT grain, epoch_ms(date_trunc(grain, event_time AT TIME ZONE 'UTC') + ('1 ' || grain)::INTERVAL) AS window_end,
       count(DISTINCT bit_offset) AS cnt
FROM (SELECT event_time, bit_offset, unnest(['hour', 'day', 'week']) AS grain FROM ({_OFFSETS_SQL}))
GROUP BY ALL
"""
