"""Map-side pre-aggregation for streaming queries where Spark does not provide it."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame

MAX_BUFFERED_ARROW_BATCHES = 32


def combine_within_partitions(
    df: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Partially aggregate by ``keys`` within each partition, applying ``sum``, ``min`` or ``max`` to each named column.

    Unlike a streaming ``groupBy``, this step is stateless and does not wait for the watermark. Its
    memory use is bounded, so a key may appear more than once in the output.
    """
    key_names = list(keys)
    agg_specs = list(aggregates.items())
    chunk_size = MAX_BUFFERED_ARROW_BATCHES

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, chunk_size):
            table = pa.Table.from_batches(chunk)
            aggregated = table.group_by(key_names, use_threads=False).aggregate(
                agg_specs
            )
            reordered = aggregated.select(
                key_names + [f"{name}_{function}" for name, function in agg_specs]
            )
            yield from reordered.rename_columns(table.column_names).to_batches()

    projected_df = df.select(*keys, *aggregates)
    return projected_df.mapInArrow(combine, projected_df.schema.toNullable())
