"""Top-N ranking per group or window. Ties are broken by ascending key, so results are deterministic."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, desc, isnull, row_number

from footfall.operators.window_totals import WindowTotals

TOP_ITEMS = 3
TOP_URLS = 5

# Maximum number of pruning thresholds to broadcast. Each is about three numbers, so this totals a few megabytes.
_MOST_BARS = 200_000


def top_n(
    rows: DataFrame, group_cols: Sequence[str], key: str, n: int, score: str = "cnt"
) -> DataFrame:
    """Return the ``n`` rows with the highest ``score`` in each group, ranked from 1 in ``rnk``.

    Spark applies a row number limit both before and after the shuffle, so each task shuffles
    at most ``n`` rows per group, however large the group is.
    """
    window_spec = Window.partitionBy(*group_cols).orderBy(desc(score), key)
    ranked = rows.withColumn("rnk", row_number().over(window_spec)).filter(
        col("rnk") <= n
    )
    return ranked.select(
        *group_cols,
        col("rnk").cast("long"),
        *(name for name in rows.columns if name not in group_cols),
    )


def top_per_window(
    totals: WindowTotals, key: str, n: int, score: str = "cnt"
) -> DataFrame:
    """Return the top ``n`` values of ``key`` in each window, grouped by the remaining keys."""
    group_cols = [name for name in totals.keys if name != key]
    return top_n(
        _prune_top_n_candidates(totals, group_cols, key, n, score).per_window(),
        ["window_end", *group_cols],
        key,
        n,
        score,
    )


def _prune_top_n_candidates(
    totals: WindowTotals, group_cols: Sequence[str], key: str, n: int, score: str
) -> WindowTotals:
    """Drop rows that cannot reach the top ``n``, before they are exploded into windows.

    If ``n`` keys each meet a threshold in every window of a block, no key below that threshold can rank in
    the block. This removes the long tail, which is most of the data. Only the highest thresholds are broadcast;
    a block without one is ranked in full, so the result is the same either way.
    """
    block_keys = [*group_cols, "block"]
    thresholds = (
        top_n(totals.lowest(score), block_keys, key, n, "lowest")
        .filter(col("rnk") == n)
        .select(*block_keys, "lowest")
    )
    with_thresholds = totals.rows.join(
        broadcast(thresholds.orderBy(desc("lowest")).limit(_MOST_BARS)),
        block_keys,
        "left",
    )
    return replace(
        totals,
        rows=with_thresholds.filter(
            isnull("lowest") | (totals.highest(score) >= col("lowest"))
        ),
    )
