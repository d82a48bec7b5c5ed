"""Helpers for sizing partitions and repartitioning DataFrames."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame

from footfall.session import SHUFFLE_PARTITIONS_KEY

# Hashing or sorting this many rows with a few numeric columns takes 100 to 200 MB.
_ROWS_PER_TASK = 1_000_000


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))


def estimate_num_partitions(size: int) -> int:
    """Return the minimum number of partitions needed to process ``size`` rows in memory."""
    return max(1, math.ceil(size / _ROWS_PER_TASK))


def force_repartition(rows: DataFrame, *keys: Column | str, size: int = 0) -> DataFrame:
    """Repartition by ``keys`` at full parallelism, before a step that costs far more than its input size suggests.

    Adaptive query execution would otherwise coalesce such small partitions into a few tasks. ``size`` estimates the
    rows the step holds in memory across all tasks. The partition count grows with it to keep each partition small.
    """
    return rows.repartition(
        max(get_shuffle_partitions(rows), estimate_num_partitions(size)), *keys
    )


def repartition_if_large(rows: DataFrame, *keys: Column | str, size: int) -> DataFrame:
    """Apply ``force_repartition`` unless ``size`` rows fit in a single partition."""
    return (
        force_repartition(rows, *keys, size=size)
        if estimate_num_partitions(size) > 1
        else rows
    )
