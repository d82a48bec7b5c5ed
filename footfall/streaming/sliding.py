"""Streaming sliding-window counts with a configurable trade-off between latency and state size.

Windows are published at fixed event-time intervals, by default once per slide. For each publish time
that an event contributes to, its count stays in the state store until the watermark reaches that time.
A late event is therefore excluded from windows already published but still counted in the rest.

Publishing every slide requires one counter per key and open window. Publishing less often, which suits a
backfill, requires only about one counter per key and slide, and leaves window overlap to the batch operators.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    timestamp_millis,
    when,
    xxhash64,
)

from footfall.functions.times import DAY, epoch_ms, floor_to, period_end
from footfall.operators.partitioning import force_repartition
from footfall.operators.window_totals import WindowTotals, count_members, sum_ranges
from footfall.operators.windows import SlidingWindow
from footfall.streaming.combine import combine_within_partitions
from footfall.streaming.event_time import (
    TIME_COLUMN,
    with_expiry_time,
    filter_after_watermark,
)
from footfall.streaming.job import StreamJob

# Publish interval for backfills and replays, where latency does not matter.
BACKLOG_INTERVAL_MS = DAY

# Above this fan-out per event, pre-aggregation is worth the cost of a pass through Arrow.
_MAX_DIRECT_FANOUT = 16


class SlidingCounter:
    """Counts events per ``keys`` in sliding windows that are published every ``publish_every`` milliseconds."""

    def __init__(
        self,
        window: SlidingWindow,
        keys: Sequence[str],
        publish_every: int | None = None,
    ) -> None:
        self.window = window
        self.keys = keys
        self.interval = window.slide if publish_every is None else publish_every
        if self.interval <= 0 or self.interval % window.slide:
            raise ValueError(
                f"windows can be published at any multiple of {window.slide} ms, not at {self.interval}"
            )
        # An emitted range never spans two publish intervals, so summing can cap the window size at one interval.
        self._reach = SlidingWindow(min(window.size, self.interval), window.slide)

    def hold(
        self, job: StreamJob, events: DataFrame, predicate: Column, delay_ms: int
    ) -> DataFrame:
        """Aggregate the events matching ``predicate`` into a stream of counts per key and window range.

        Other events only advance the watermark. Each micro-batch emits exactly the ranges that contribute
        to the windows it closes.
        """
        job.pin(window=self.window, publish_every=self.interval)
        slide = self.window.slide
        publish_at = col("publish_at")
        range_start = self.window.first_end(epoch_ms())
        range_end = range_start + self.window.size
        first_publish, last_publish = (
            period_end(window_end - 1, self.interval)
            for window_end in (range_start, range_end - slide)
        )

        weighted = filter_after_watermark(
            job.with_watermark(self._weighted(events, predicate), delay_ms),
            col("cnt") > 0,
        )
        exploded = weighted.withColumn(
            "publish_at",
            explode(sequence(first_publish, last_publish, lit(self.interval))),
        )
        return (
            with_expiry_time(exploded, publish_at)
            .groupBy(
                TIME_COLUMN,
                *self.keys,
                greatest(range_start, publish_at - self.interval + slide).alias(
                    "enters"
                ),
                least(range_end, publish_at + slide).alias("leaves"),
            )
            .agg(F.sum("cnt").alias("cnt"))
            .drop(TIME_COLUMN)
        )

    def totals(self, ranges: DataFrame) -> WindowTotals:
        """Return the final count per key for the windows closed by one micro-batch of ``hold``."""
        return sum_ranges(ranges, self._reach, self.keys)

    def totals_with_members(self, ranges: DataFrame) -> WindowTotals:
        """Like ``totals``, but count the last key's distinct values as ``members`` instead of grouping by it."""
        return count_members(ranges, self._reach, self.keys[:-1], self.keys[-1])

    def near_peaks(
        self, job: StreamJob, ranges: DataFrame, min_count: int
    ) -> DataFrame:
        """Prune ``ranges``, keeping ``totals_with_members`` exact wherever the true ``cnt`` reaches ``min_count``.

        Smaller totals may be undercounted or missing. A window's ranges start in two adjacent window-sized periods,
        so one of them must hold at least half of ``min_count``. Only those periods and their neighbours are kept.
        """
        keys, size = self.keys[:-1], self._reach.size
        start_period = floor_to(col("enters"), size)
        period = col("period")
        period_counts = ranges.groupBy(*keys, start_period.alias("period")).agg(
            F.sum("cnt").alias("cnt")
        )
        peak_periods = period_counts.filter(2 * col("cnt") >= min_count)
        candidate_periods = peak_periods.withColumn(
            "period", explode(array(period - size, period, period + size))
        )
        # Hash collisions only keep extra ranges. Candidates grow with the input, so their size picks the join strategy.
        candidate_hashes = job.keep(
            candidate_periods.select(xxhash64(*keys, period).alias("wanted"))
        )
        return ranges.join(
            candidate_hashes,
            xxhash64(*keys, start_period) == col("wanted"),
            "left_semi",
        )

    def _weighted(self, events: DataFrame, predicate: Column) -> DataFrame:
        """Return the keys, ``event_time`` and ``cnt``, the number of matching events that each row represents."""
        weighted = events.select(
            *(when(predicate, col(key)).alias(key) for key in self.keys),
            when(predicate, 1).otherwise(0).cast("long").alias("cnt"),
            "event_time",
        )
        if self.window.size // self.interval <= _MAX_DIRECT_FANOUT:
            return weighted
        # Keep the max event time per slide so that pre-aggregation does not affect the watermark.
        bucketed = weighted.withColumns(
            {"enters": self.window.first_end(epoch_ms()), "latest": epoch_ms()}
        )
        preaggregated = combine_within_partitions(
            bucketed, [*self.keys, "enters"], cnt="sum", latest="max"
        )
        # Co-locate a key's adjacent slides so that their exploded rows are combined before the next shuffle.
        repartitioned = force_repartition(
            preaggregated, *self.keys, floor_to(col("enters"), self.window.size)
        )
        return repartitioned.select(
            *self.keys, "cnt", timestamp_millis("latest").alias("event_time")
        )
