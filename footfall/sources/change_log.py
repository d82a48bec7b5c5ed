"""A keyed merge-on-read table whose write cost is proportional to the size of the changes.

As in an LSM tree, the table has levels, each with a fixed number of slots. A batch of changes is written to the next
slot of level 0. When a level is full, it is compacted into the next slot of the level above, and its own slots can be
reused. Each row is therefore rewritten once per level, and the directory count is logarithmic in the number of batches.

The merge function must be insensitive to row order and duplicates. A slot is only overwritten once its rows also
exist at a higher level, so a write that fails at any point is safe to retry.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from footfall.sources.sinks import replace_partitions
from footfall.sources.tables import read_partitions


def log_changes(
    changes: DataFrame,
    path: str,
    batch_id: int,
    merge: Callable[[DataFrame], DataFrame],
    slots: int,
) -> None:
    """Append a batch to the table at ``path``. Batch IDs must increase, but gaps and retries of the latest are allowed."""
    if slots < 2:
        raise ValueError(f"a level needs at least two slots, not {slots}")
    spark, rows = changes.sparkSession, changes
    prior_batches = read_partitions(
        spark, path, "batch bigint, serial bigint", "level", [0]
    ).filter(col("batch") < batch_id)
    [(sequence_number,)] = prior_batches.agg(
        coalesce(F.max("serial") + 1, lit(0))
    ).collect()
    for level in count():
        metadata = {
            "batch": batch_id,
            "serial": sequence_number,
            "level": level,
            "slot": sequence_number // slots**level % slots,
        }
        tagged_rows = rows.hint("rebalance").withColumns(
            {name: lit(value).cast("long") for name, value in metadata.items()}
        )
        replace_partitions(tagged_rows, path, "level", "slot")
        if metadata["slot"] < slots - 1:
            return
        rows = merge(read_partitions(spark, path, changes.schema, "level", [level]))
