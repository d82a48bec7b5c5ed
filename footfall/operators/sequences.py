"""Ordered per-key scans that stay parallel under key skew.

A window partitioned by user, address or file sorts that key's rows in a single task. These operators
split each key into chunks, scan the chunks in parallel, and pass only one or two rows per chunk through
the per-key step that merges them. ``chunk`` must be non-decreasing in ``order``, and neither keys nor
chunks may be null.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from footfall.functions.times import MINUTE, is_within_interval, epoch_ms, floor_to
from footfall.operators.partitioning import force_repartition
from footfall.streaming.combine import combine_within_partitions

SESSION_GAP = 30 * MINUTE

_TIME_CHUNK_MS = MINUTE
_POSITION_CHUNK_SIZE = 16_384
_CHUNK_COLUMN = "_chunk"


def time_chunk(timestamp_ms: Column) -> Column:
    """Chunks for rows ordered by a time in epoch milliseconds."""
    return floor_to(timestamp_ms, _TIME_CHUNK_MS)


def position_chunk(position_col: str) -> Column:
    """Return the chunk key for rows ordered by a counter, such as a line number or an offset."""
    return floor_to(col(position_col), _POSITION_CHUNK_SIZE)


def with_previous(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's ``order`` columns, or null for a key's first row.

    Rows that tie on ``order`` are treated as consecutive.
    """

    def lag_order_columns(window_spec: WindowSpec) -> Column:
        lagged = struct(*(lag(name).over(window_spec).alias(name) for name in order))
        return when(lag(lit(True)).over(window_spec), lagged)

    chunk_window = Window.partitionBy(*keys, _CHUNK_COLUMN).orderBy(*order)
    # Repartition before adding the chunk column; the window's own shuffle would include it in every row.
    chunked = force_repartition(rows, *keys, chunk).withColumn(_CHUNK_COLUMN, chunk)
    scanned = chunked.withColumns(
        {
            "previous": lag_order_columns(chunk_window),
            "_is_last": lead(lit(False), 1, True).over(chunk_window),
        }
    )
    # The first and last rows of a key's chunks share one window partition; interior rows stay partitioned by chunk.
    interior_chunk = when(col("previous").isNotNull() & ~col("_is_last"), chunk)
    boundary_window = Window.partitionBy(*keys, interior_chunk).orderBy(
        *order, "_is_last"
    )
    repartitioned = force_repartition(
        scanned.drop(_CHUNK_COLUMN), *keys, interior_chunk
    )
    return repartitioned.withColumn(
        "previous", coalesce("previous", lag_order_columns(boundary_window))
    ).drop("_is_last")


def count_transitions(
    events: DataFrame, visitor_col: str, place: str, gap_ms: int = SESSION_GAP
) -> DataFrame:
    """Count direct transitions between distinct ``place`` values within ``gap_ms``, as ``source, target, moves``.

    Each visitor's events are ordered by time and then by ``place``, and duplicate events count once.
    """
    # Duplicates sort together and add no transition. Deduplicating within partitions is enough to keep chunks small.
    deduplicated = combine_within_partitions(events, [visitor_col, "event_time", place])
    source = col(f"previous.{place}")
    target = col(place)
    return (
        with_previous(
            deduplicated, [visitor_col], ["event_time", place], time_chunk(epoch_ms())
        )
        .filter(
            (source != target)
            & is_within_interval("previous.event_time", "event_time", gap_ms)
        )
        .groupBy(source.alias("source"), target.alias("target"))
        .agg(count("*").alias("moves"))
    )


def with_running_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    **values: Column,
) -> DataFrame:
    """Add a per-key running sum, including the current row, for each named expression in ``values``."""
    scanned = _chunked_prefix_scan(
        rows, keys, order, chunk, values, F.sum, Window.currentRow
    )
    sums = {
        name: col(name) + coalesce(_carry_column_name(name), lit(0)) for name in values
    }
    return scanned.withColumns(sums).drop(*map(_carry_column_name, values))


def with_preceding_max(
    rows: DataFrame, keys: Sequence[str], position_col: str, **values: Column
) -> DataFrame:
    """Add the per-key maximum over preceding rows, or null if none, for each named expression in ``values``."""
    scanned = _chunked_prefix_scan(
        rows, keys, [position_col], position_chunk(position_col), values, F.max, -1
    )
    maxima = {name: greatest(name, _carry_column_name(name)) for name in values}
    return scanned.withColumns(maxima).drop(*map(_carry_column_name, values))


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"


def _chunked_prefix_scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    values: Mapping[str, Column],
    agg_func: Callable[[Column | str], Column],
    frame_end: int,
) -> DataFrame:
    """Compute running aggregates within each chunk, and join carry columns that aggregate the key's earlier chunks."""
    chunked = rows.withColumn(_CHUNK_COLUMN, chunk)
    carry_window = (
        Window.partitionBy(*keys)
        .orderBy(_CHUNK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_carries = (
        chunked.groupBy(*keys, _CHUNK_COLUMN)
        .agg(*(agg_func(value).alias(name) for name, value in values.items()))
        .select(
            *keys,
            _CHUNK_COLUMN,
            *(
                agg_func(name).over(carry_window).alias(_carry_column_name(name))
                for name in values
            ),
        )
    )
    chunk_window = (
        Window.partitionBy(*keys, _CHUNK_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    scanned = chunked.withColumns(
        {name: agg_func(value).over(chunk_window) for name, value in values.items()}
    )
    return scanned.join(chunk_carries, [*keys, _CHUNK_COLUMN]).drop(_CHUNK_COLUMN)


def explode_range(rows: DataFrame, first: Column, last: Column, name: str) -> DataFrame:
    """Explode each row into one row per integer from ``first`` to ``last`` inclusive, added as column ``name``.

    Long ranges are split into chunks and repartitioned first, so that no task builds a huge array or has
    to write all copies of one row.
    """
    chunks = rows.filter(first <= last).withColumn(
        "_from", explode(sequence(first, last, lit(_POSITION_CHUNK_SIZE)))
    )
    chunk_values = sequence(
        "_from", least(col("_from") + (_POSITION_CHUNK_SIZE - 1), last)
    )
    return (
        force_repartition(chunks, *chunks.columns)
        .withColumn(name, explode(chunk_values))
        .drop("_from")
    )
