"""Running unique visitor counts in bounded memory, with repeat view detection.

Each open hourly window has one visitor bitmap in Spark's state store, sharded into fixed-size word ranges so that
a busy hour is distributed across the cluster. A range stores only its non-zero words: 12 bytes per visitor when
sparse, and at most 3 MB by default. A task holds one range and one Arrow batch at a time, regardless of the
number of visitors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    lit,
    row_number,
    timestamp_millis,
    unix_micros,
    when,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from footfall.functions.bitmaps import VISITOR_BITMAP, WORD_BITS, Bitmap, word_index
from footfall.functions.predicates import all_not_null, is_view
from footfall.functions.times import epoch_ms, floor_div, hour_end, window_date
from footfall.operators.visitors import REPEAT_TAG, explode_repeat_views
from footfall.plans.bitmap_counts import REPEAT_VIEWS_BACKFILL_SQL
from footfall.sources.sinks import upsert
from footfall.sources.tables import BEHAVIOR_EVENTS, BEHAVIOR_LINES
from footfall.sql_fragments import (
    STRICT_SHOP_EVENTS_SQL,
    VISITOR_OFFSET_SQL,
    hour_end_sql,
)
from footfall.streaming.combine import combine_within_partitions
from footfall.streaming.event_time import (
    TIME_COLUMN,
    with_expiry_time,
    filter_after_watermark,
)
from footfall.streaming.job import StreamJob, StopCondition, cached

COUNTS_SCHEMA = "window_end bigint, cnt bigint, repeats bigint"
REPEAT_VIEWS_SCHEMA = "window_end bigint, user_id string, tag string"

WORDS_PER_RANGE = 2**18

_BIT_TEST_SCHEMA = "window_end bigint, offset bigint, earliest bigint, user_id bigint, views bigint, was_set boolean"
_RANGE_STATE_SCHEMA = "places binary, words binary"
_VIEWER_COLUMNS = ("window_end", "offset", "earliest", "user_id", "views")


def track_visitors(
    job: StreamJob, events: DataFrame, bitmap: Bitmap, delay_ms: int, range_words: int
) -> DataFrame:
    """Return a stream of hourly viewers, where ``was_set`` marks bits set before the current micro-batch."""
    job.pin(bitmap=bitmap, range_words=range_words)
    views = events.where(all_not_null("event_time")).select(
        hour_end().alias("window_end"),
        when(is_view(), col("user_id")).alias("user_id"),
        lit(1).cast("long").alias("views"),
        unix_micros("event_time").alias("earliest"),
        epoch_ms().alias("latest"),
    )
    # Pre-aggregate each user's views so that a crawler does not skew its bitmap range.
    viewers = combine_within_partitions(
        views, ["window_end", "user_id"], views="sum", earliest="min", latest="max"
    )
    watermarked_df = job.with_watermark(
        viewers.withColumn("event_time", timestamp_millis("latest")), delay_ms
    )
    return (
        with_expiry_time(
            filter_after_watermark(watermarked_df, all_not_null("user_id")),
            col("window_end"),
        )
        .withColumn("offset", bitmap.offset())
        .select(
            TIME_COLUMN,
            floor_div(word_index(col("offset")), range_words).alias("word_range"),
            *_VIEWER_COLUMNS,
        )
        .groupBy("window_end", "word_range")
        .applyInPandasWithState(
            make_range_state_updater(range_words),
            _BIT_TEST_SCHEMA,
            _RANGE_STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )


def make_range_state_updater(
    range_words: int,
) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """Build the state update function that tests and sets bits in one bitmap range.

    The function is a self-contained closure, so executors do not need this package installed.
    """
    columns, word_bits = _VIEWER_COLUMNS, WORD_BITS

    def update_state(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        stored_indices, stored_words = state.getOption or (b"", b"")
        nonzero_indices = [np.frombuffer(stored_indices, np.int32)]
        old_words = np.zeros(range_words, np.int64)
        new_words = np.zeros(range_words, np.int64)
        old_words[nonzero_indices[0]] = new_words[nonzero_indices[0]] = np.frombuffer(
            stored_words, np.int64
        )
        for pdf in batches:
            viewers = {name: pdf[name].to_numpy() for name in columns}
            indices = viewers["offset"] // word_bits % range_words
            masks = 1 << viewers["offset"] % word_bits
            nonzero_indices.append(np.unique(indices[new_words[indices] == 0]))
            np.bitwise_or.at(new_words, indices, masks)
            yield pd.DataFrame(
                viewers | {"was_set": old_words[indices] & masks != 0}, copy=False
            )

        expiry_ms = max(int(key[0]), 1)
        if expiry_ms > state.getCurrentWatermarkMs():
            indices = np.concatenate(nonzero_indices, dtype=np.int32)
            state.update((indices.tobytes(), new_words[indices].tobytes()))
            state.setTimeoutTimestamp(expiry_ms)
        else:
            state.remove()

    return update_state


def _assign_new_bits(bit_tests_df: DataFrame) -> DataFrame:
    """Attribute each newly set bit to its earliest view, breaking ties by the lowest user ID.

    Returns the columns ``window_end, user_id, is_new, repeats``.
    """
    bit_window = Window.partitionBy("window_end", "offset").orderBy(
        "earliest", "user_id"
    )
    flagged_df = bit_tests_df.withColumn(
        "is_new", ~col("was_set") & (row_number().over(bit_window) == 1)
    )
    repeats = col("views") - col("is_new").cast("long")
    return flagged_df.select(
        "window_end", "user_id", "is_new", repeats.alias("repeats")
    )


def run_bitmap_visitors(
    job: StreamJob,
    source: str,
    bitmap: Bitmap = VISITOR_BITMAP,
    delay_ms: int = 0,
    range_words: int = WORDS_PER_RANGE,
) -> DataFrame:
    """Stream shop CSV lines into running hourly visitor counts, writing repeat views to a separate table.

    Each micro-batch upserts ``latest_counts``, appends the counts that increased to ``running_counts``, and
    appends the views whose bit was already set to ``repeat_views``. Returns ``latest_counts``.
    """

    def process_batch(bit_tests_df: DataFrame, batch_id: int) -> None:
        with cached(_assign_new_bits(bit_tests_df)) as viewers:
            write_outputs(viewers, batch_id)

    def write_outputs(viewers: DataFrame, batch_id: int) -> None:
        count_deltas = viewers.groupBy(
            window_date().alias("event_date"), "window_end"
        ).agg(
            count_if("is_new").alias("cnt"),
            F.sum("repeats").alias("repeats"),
            lit(batch_id).cast("long").alias("changed_in"),
            when(bool_or("is_new"), batch_id).cast("long").alias("grown_in"),
        )
        latest_counts = upsert(
            count_deltas, job.path("latest_counts"), "event_date", _merge_count_deltas
        )
        increased_counts = latest_counts.where(col("grown_in") == batch_id).select(
            "window_end", "cnt"
        )
        repeat_views = explode_repeat_views(viewers)
        job.append("running_counts", increased_counts, batch_id, window_date())
        job.append("repeat_views", repeat_views, batch_id, window_date(), bulky=True)
        job.echo(increased_counts)
        job.echo(repeat_views.select("user_id", "tag"), REPEAT_TAG)

    events = job.stream_shop_lines(source, trim=False)
    job.run_with(
        track_visitors(job, events, bitmap, delay_ms, range_words), process_batch
    )
    return job.read("latest_counts", COUNTS_SCHEMA)


def _merge_count_deltas(stored: DataFrame, gains: DataFrame) -> DataFrame:
    """Add a micro-batch's deltas to the stored counts idempotently, so a retried batch is not counted twice."""
    is_new_batch = F.min("changed_in") < F.max("changed_in")
    counts = (
        when(is_new_batch, F.sum(name)).otherwise(F.max(name)).alias(name)
        for name in ("cnt", "repeats")
    )
    batch_ids = (F.max(name).alias(name) for name in ("changed_in", "grown_in"))
    return (
        stored.unionByName(gains)
        .groupBy("event_date", "window_end")
        .agg(*counts, *batch_ids)
    )


def bitmap_visitors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the shop CSV lines and return hourly bitmap visitor counts and repeat view counts."""
    job = StreamJob.replay(spark, "bitmap-visitors", StopCondition.CAUGHT_UP)
    return run_bitmap_visitors(job, BEHAVIOR_LINES.path(data_dir))


BITMAP_VISITORS_JOB_SQL = f"""
SELECT {hour_end_sql()} AS window_end, count(DISTINCT {VISITOR_OFFSET_SQL}) AS cnt, count(*) - cnt AS repeats
FROM ({STRICT_SHOP_EVENTS_SQL}) WHERE behavior = 'pv' GROUP BY 1
"""


def run_repeat_views(
    job: StreamJob,
    source: str,
    bitmap: Bitmap = VISITOR_BITMAP,
    delay_ms: int = 0,
    range_words: int = WORDS_PER_RANGE,
) -> DataFrame:
    """Stream typed shop events and emit views from visitors already counted in that hour, as they are detected.

    Writes and returns the ``repeat_views`` table.
    """
    bit_tests_df = track_visitors(
        job, job.stream_table(source, BEHAVIOR_EVENTS), bitmap, delay_ms, range_words
    )
    job.run_into(
        "repeat_views",
        bit_tests_df,
        lambda batch_df: explode_repeat_views(_assign_new_bits(batch_df)),
        window_date(),
        bulky=True,
    )
    return job.read("repeat_views", REPEAT_VIEWS_SCHEMA)


def repeat_views_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived shop events and return all repeat views."""
    return run_repeat_views(
        StreamJob.replay(spark, "repeat-views", StopCondition.CAUGHT_UP),
        BEHAVIOR_EVENTS.path(data_dir),
    )


REPEAT_VIEWS_STREAM_SQL = REPEAT_VIEWS_BACKFILL_SQL
