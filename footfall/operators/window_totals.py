"""Per-key sliding-window aggregation that avoids shuffling a copy of each row for every window it falls in.

The input is *ranges*: rows that count toward the windows whose end is in ``[enters, leaves)``. Window ends
are bucketed into *blocks*, and all work is grouped by key and block, which bounds the size of every group
even for hot keys. Totals stay in a compact form until ``per_window`` expands them.

For high-cardinality keys, where the group count grows with the input, pass the approximate number of ranges as
``size``. A large input is then repartitioned before aggregation so that each task holds a bounded number of groups.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    explode,
    expr,
    get,
    greatest,
    inline,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from footfall.functions.times import epoch_ms, floor_to, period_end
from footfall.operators.partitioning import force_repartition, repartition_if_large
from footfall.operators.windows import SlidingWindow

# Up to this many overlapping windows, one counter per window is faster than sorting deltas.
_MAX_COUNTERS_PER_BLOCK = 24
# Most ranges span two blocks.
_ROWS_PER_RANGE = 2


@dataclass(frozen=True)
class WindowTotals(ABC):
    """Totals of ``measures`` per ``keys`` and window. A key is omitted from windows where no measure is positive."""

    rows: DataFrame
    window: SlidingWindow
    keys: Sequence[str]
    measures: Sequence[str]

    @abstractmethod
    def per_window(self) -> DataFrame:
        """Return one row per window and key, with ``window_end``, the keys and the measures."""

    @abstractmethod
    def lowest(self, measure: str) -> DataFrame:
        """Return the minimum of ``measure`` as ``lowest`` per key and ``block``, if positive in all its windows."""

    @abstractmethod
    def highest(self, measure: str) -> Column:
        """Return the maximum of ``measure`` over the windows covered by each row of ``rows``."""


class BlockCounterTotals(WindowTotals):
    """Totals for low-overlap windows: one row per key and block, with an array of per-window ``counters``.

    All measures are stored in that one array, so steps that need different measures can reuse the same shuffle.
    """

    def per_window(self) -> DataFrame:
        window_index = col("place")
        num_windows = _windows_per_block(self.window)
        exploded = self.rows.withColumn(
            "place", explode(sequence(lit(0), lit(num_windows - 1)))
        ).select(
            (col("block") + window_index.cast("long") * self.window.slide).alias(
                "window_end"
            ),
            *self.keys,
            *(
                get("counters", window_index + i * num_windows).alias(name)
                for i, name in enumerate(self.measures)
            ),
        )
        return exploded.filter(_has_positive_measure(self.measures))

    def lowest(self, measure: str) -> DataFrame:
        return self.rows.select(
            *self.keys, "block", array_min(self._of(measure)).alias("lowest")
        ).filter("lowest > 0")

    def highest(self, measure: str) -> Column:
        return array_max(self._of(measure))

    def _of(self, measure: str) -> Column:
        num_windows = _windows_per_block(self.window)
        return F.slice(
            "counters", self.measures.index(measure) * num_windows + 1, num_windows
        )


class RunLengthTotals(WindowTotals):
    """Totals for high-overlap windows: one row per key and run of equal totals, ``first_end`` to ``last_end``."""

    def per_window(self) -> DataFrame:
        window_ends = sequence("first_end", "last_end", lit(self.window.slide))
        return self.rows.select(
            explode(window_ends).alias("window_end"), *self.keys, *self.measures
        )

    def lowest(self, measure: str) -> DataFrame:
        covered_ms = F.sum(col("last_end") - col("first_end") + self.window.slide)
        block_min = when(covered_ms == self.window.size, F.min(measure)).alias("lowest")
        return (
            self.rows.groupBy(*self.keys, "block").agg(block_min).filter("lowest > 0")
        )

    def highest(self, measure: str) -> Column:
        return col(measure)


def to_event_ranges(events: DataFrame, window: SlidingWindow) -> DataFrame:
    """Convert each event to a range with ``cnt`` of 1 that covers all windows containing its ``event_time``."""
    first_window_end = window.first_end(epoch_ms())
    return events.withColumns(
        {
            "enters": first_window_end,
            "leaves": first_window_end + window.size,
            "cnt": lit(1),
        }
    )


def sliding_counts(
    events: DataFrame, window: SlidingWindow, keys: Sequence[str], size: int = 0
) -> WindowTotals:
    """Count events per key and window, as ``cnt``."""
    return sum_ranges(to_event_ranges(events, window), window, keys, size=size)


def sum_ranges(
    ranges: DataFrame,
    window: SlidingWindow,
    keys: Sequence[str],
    measures: Sequence[str] = ("cnt",),
    size: int = 0,
) -> WindowTotals:
    """Sum ``measures`` per key and window. No range may be longer than the window."""
    if window.overlap > _MAX_COUNTERS_PER_BLOCK:
        return RunLengthTotals(
            _aggregate_run_lengths(ranges, window, keys, measures, size),
            window,
            keys,
            measures,
        )
    return BlockCounterTotals(
        _aggregate_block_counters(ranges, window, keys, measures, size),
        window,
        keys,
        measures,
    )


def count_members(
    ranges: DataFrame,
    window: SlidingWindow,
    keys: Sequence[str],
    member: str,
    size: int = 0,
) -> WindowTotals:
    """Sum ``cnt`` and count distinct non-null values of ``member``, as ``members``, per key and window."""
    window_indexes = range(_windows_per_block(window))
    sum_exprs = [f"sum(counters[{i}])" for i in window_indexes]
    member_count_exprs = [
        f"count(if(counters[{i}] > 0, `{member}`, NULL))" for i in window_indexes
    ]
    per_member = _aggregate_block_counters(
        ranges, window, [*keys, member], ["cnt"], size
    )
    totals = per_member.groupBy(*keys, "block").agg(
        _build_counters_array(sum_exprs + member_count_exprs)
    )
    return BlockCounterTotals(totals, window, keys, ["cnt", "members"])


def _windows_per_block(window: SlidingWindow) -> int:
    return min(window.overlap, _MAX_COUNTERS_PER_BLOCK)


def _build_counters_array(expressions: Sequence[str]) -> Column:
    return expr(f"array({', '.join(expressions)}) AS counters")


def _has_positive_measure(measures: Sequence[str]) -> Column:
    return greatest(lit(0), *measures) > 0


def _aggregate_block_counters(
    ranges: DataFrame,
    window: SlidingWindow,
    keys: Sequence[str],
    measures: Sequence[str],
    size: int,
) -> DataFrame:
    """Aggregate ranges by key and block in a single pass, with one conditional sum per measure and window."""
    block_ms = _windows_per_block(window) * window.slide
    blocks = sequence(
        floor_to(col("enters"), block_ms),
        floor_to(col("leaves") - 1, block_ms),
        lit(block_ms),
    )
    sum_exprs = [
        f"sum(if(enters <= {offset} AND {offset} < leaves, `{name}`, 0))"
        for name in measures
        for offset in range(0, block_ms, window.slide)
    ]
    block_ranges = (
        ranges.filter("enters < leaves")
        .withColumn("block", explode(blocks))
        .withColumns({name: col(name) - col("block") for name in ("enters", "leaves")})
    )
    repartitioned = repartition_if_large(
        block_ranges, *keys, "block", size=_ROWS_PER_RANGE * size
    )
    return repartitioned.groupBy(*keys, "block").agg(_build_counters_array(sum_exprs))


def _aggregate_run_lengths(
    ranges: DataFrame,
    window: SlidingWindow,
    keys: Sequence[str],
    measures: Sequence[str],
    size: int,
) -> DataFrame:
    """Compute run-length encoded totals as a running sum of the deltas at range boundaries.

    The sum resets in each block, so a range that crosses into a block is added again at its start. When
    several deltas share a timestamp, only the last one starts a run.
    """
    enters, leaves = col("enters"), col("leaves")
    next_block = period_end(enters, window.size)
    boundaries = (
        (enters, 1),
        (when(leaves > next_block, next_block), 1),
        (when(leaves != next_block, leaves), -1),
    )
    delta_structs = (
        struct(
            boundary.alias("first_end"),
            *((col(name) * sign).alias(name) for name in measures),
        )
        for boundary, sign in boundaries
    )
    deltas = (
        ranges.groupBy(*keys, enters, leaves)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(*keys, inline(array(*delta_structs)))
        .filter(col("first_end").isNotNull())
        .withColumn("block", floor_to(col("first_end"), window.size))
    )
    block_window = Window.partitionBy(*keys, "block").orderBy("first_end")
    cumulative_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    next_boundary = coalesce(
        lead("first_end").over(block_window), col("block") + window.size
    )
    totals = {name: F.sum(name).over(cumulative_window) for name in measures}
    repartitioned = force_repartition(
        deltas, *keys, "block", size=_ROWS_PER_RANGE * size
    )
    runs = repartitioned.withColumns(
        {"last_end": next_boundary - window.slide, **totals}
    )
    return runs.filter(
        (col("first_end") <= col("last_end")) & _has_positive_measure(measures)
    )
