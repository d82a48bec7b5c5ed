"""Brute-force Jaccard comparison within groups of sets, in bounded-size tiles and without materializing pairs.

A tile emits one row per linked set: its link count in that tile and a representative of its connected component. A
group too large for one tile is first compared with its centre, which each of its blocks derives from the same small
sample of members (the panel). Sets close to the centre form the group's core, which is treated as fully linked, so a
large cluster of near-duplicates costs one comparison per set. Only non-core sets are compared with all other sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.llm.batches import iter_sorted_groups
from footfall.operators.joins import salted_join
from footfall.operators.partitioning import force_repartition
from footfall.sources.scratch import materialize

_TOKENS_PER_BLOCK = 1 << 19
_PANELS_PER_BLOCK = 8
_COLUMN_BATCH_SIZE = 4_096
_TILES_PER_BATCH = 16
_LINKS_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("set_id", "linked_to", "links")]
)
_MEMBERSHIP_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("group", "weight", "size")]
)
_SCREENED_SCHEMA = pa.schema(
    [*_LINKS_SCHEMA, *_MEMBERSHIP_SCHEMA, ("core", pa.bool_()), ("body", pa.binary())]
)


@dataclass(frozen=True)
class SimilarityConfig:
    """How to extract a set's distinct tokens from its body, the link threshold, and whether to count links."""

    tokens_of: Callable[[bytes], np.ndarray]
    threshold: float
    counts_links: bool

    @property
    def core_threshold(self) -> float:
        """The minimum similarity to the centre for a set to be in the core."""
        # By the triangle inequality, sets within half the link distance of the same centre are all pairwise linked.
        return (1 + self.threshold) / 2 if self.counts_links else self.threshold

    def centre(self, sample: Sequence[np.ndarray]) -> np.ndarray:
        """Return the centre whose core covers the most of ``sample``: a member, or the majority-vote token set.

        Edited copies are twice as far from each other as from their original, which the majority vote recovers. When
        links are not counted, the core is connected only through its centre, so the centre must be an actual member.
        """
        tokens, counts = np.unique(np.concatenate(sample), return_counts=True)
        candidates = (
            [tokens[2 * counts > len(sample)], *sample] if self.counts_links else sample
        )
        in_core = pairwise_jaccard(candidates)[:, -len(sample) :] >= self.core_threshold
        return candidates[in_core.sum(axis=1).argmax()]


def pairwise_jaccard(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute the Jaccard similarity matrix from products of the incidence matrix. The diagonal is zero."""
    sizes = np.array([len(tokens) for tokens in sets])
    tokens = np.concatenate(sets)
    order = np.argsort(tokens)
    is_duplicate = np.append(False, tokens[order[1:]] == tokens[order[:-1]])[
        : len(order)
    ]
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    rows = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1
    intersections = np.zeros((len(sets), len(sets)))
    num_columns = columns.max(initial=-1) + 1
    for start in range(0, num_columns, _COLUMN_BATCH_SIZE):
        batch_slice = slice(
            *np.searchsorted(columns, [start, start + _COLUMN_BATCH_SIZE])
        )
        incidence = np.zeros(
            (len(sets), min(_COLUMN_BATCH_SIZE, num_columns - start)), np.float32
        )
        incidence[rows[batch_slice], columns[batch_slice] - start] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, 0)
    return intersections / np.maximum(sizes[:, None] + sizes - intersections, 1)


def _link_tile(comparison: SimilarityConfig, tile: pa.RecordBatch) -> pa.RecordBatch:
    """Find the links within a single-block tile, or between the blocks of a two-block tile."""
    adjacency = (
        pairwise_jaccard([*map(comparison.tokens_of, tile["body"].to_pylist())])
        >= comparison.threshold
    )
    ids, weights, blocks, lows, highs = (
        tile[name].to_numpy() for name in ("set_id", "weight", "block", "low", "high")
    )
    if lows[0] != highs[0]:
        adjacency &= blocks[:, None] != blocks
    labels = np.arange(len(ids))
    while (
        (min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
        != labels
    ).any():
        labels = min_labels[min_labels]
    has_link = adjacency.any(axis=1)
    return pa.record_batch(
        [values[has_link] for values in (ids, ids[labels], adjacency @ weights)],
        _LINKS_SCHEMA,
    )


def _screen_tile(comparison: SimilarityConfig, tile: pa.RecordBatch) -> pa.RecordBatch:
    """Return the links of an entire small group, or one block of a large group with its core sets flagged."""
    if tile["on_panel"].null_count:
        links = _link_tile(comparison, tile)
        null_columns = [
            pa.nulls(len(links), dtype)
            for dtype in _SCREENED_SCHEMA.types[len(_LINKS_SCHEMA) :]
        ]
        return pa.record_batch([*links.columns, *null_columns], _SCREENED_SCHEMA)
    sets = [*map(comparison.tokens_of, tile["body"].to_pylist())]
    on_panel = tile["on_panel"].to_numpy(zero_copy_only=False)
    centre = comparison.centre([*compress(sets, on_panel)])
    intersections = np.array(
        [len(np.intersect1d(tokens, centre, assume_unique=True)) for tokens in sets]
    )
    is_core = (
        intersections / (np.array([*map(len, sets)]) + len(centre) - intersections)
        >= comparison.core_threshold
    )
    nulls = pa.nulls(len(tile), pa.int64())
    membership_columns = tile.select(_MEMBERSHIP_SCHEMA.names).columns
    flagged = pa.record_batch(
        [tile["set_id"], nulls, nulls, *membership_columns, is_core, tile["body"]],
        _SCREENED_SCHEMA,
    )
    return flagged.filter(~on_panel | (tile["block"].to_numpy() == 0))


def _map_tiles(
    df: DataFrame,
    tile_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: pa.Schema,
) -> DataFrame:
    keys = ("group", "low", "high")

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            pa.concat_batches,
            batched(map(tile_fn, iter_sorted_groups(batches, *keys)), _TILES_PER_BATCH),
        )

    # Sort for determinism, so that a retried task produces the same links.
    return (
        force_repartition(df, *keys)
        .sortWithinPartitions(*keys, "set_id")
        .mapInArrow(map_partition, from_arrow_schema(schema))
    )


def _assign_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("set_id"), num_blocks)


def link_similar_sets(
    members_df: DataFrame,
    add_bodies: Callable[[DataFrame], DataFrame],
    comparison: SimilarityConfig,
    block_size: int,
) -> DataFrame:
    """Return ``set_id, linked_to, links`` rows for ``members_df``, which has distinct ``group, set_id, weight, size``.

    The first two columns form an edge list with the same connected components as the full similarity graph. If
    ``comparison`` counts links, a set's ``links`` sum to the total weight of its neighbours. ``add_bodies`` must add
    a non-empty ``body`` for each set.
    """
    load = greatest(col("size") / _TOKENS_PER_BLOCK, lit(1 / block_size))
    max_weight_id = max_by(
        "set_id", col("weight") + F.hash("group", "set_id") / (1 << 32)
    )
    groups_df = members_df.groupBy("group").agg(
        count("*").alias("sets"),
        ceil(F.sum(load)).alias("blocks"),
        max_weight_id.alias("heaviest"),
    )
    large_groups_df = materialize(groups_df.where(col("blocks") > 1), "large-groups")
    sizes_df = large_groups_df.select("group", "sets")

    num_blocks = coalesce("blocks", lit(1))
    block = col("block")
    is_core = col("core")
    # The panel is a sample of the first block and is never empty. Small groups have no panel, so this is null for them.
    on_panel = (_assign_block(col("blocks") * _PANELS_PER_BLOCK) == 0) | (
        col("set_id") == col("heaviest")
    )
    block_ids = when(on_panel, sequence(lit(0), num_blocks - 1)).otherwise(
        array(_assign_block(num_blocks))
    )
    blocked_df = add_bodies(
        salted_join(members_df, large_groups_df, sizes_df, "set_id", "left")
    ).withColumn("on_panel", on_panel)
    blocked_df = blocked_df.select(
        "group",
        "set_id",
        "weight",
        "size",
        "on_panel",
        "body",
        explode(block_ids).alias("block"),
    )
    blocked_df = blocked_df.withColumns({"low": block, "high": block})
    screened_df = materialize(
        _map_tiles(blocked_df, partial(_screen_tile, comparison), _SCREENED_SCHEMA),
        "screened-sets",
    )

    # Non-core blocks are numbered first and paired with every block. Core blocks are paired only with non-core blocks.
    pending_df = screened_df.where(is_core.isNotNull())
    group_stats_df = pending_df.groupBy("group").agg(
        ceil(F.sum(when(is_core, 0).otherwise(load))).alias("rest_blocks"),
        ceil(F.sum(when(is_core, load).otherwise(0))).alias("core_blocks"),
        F.min(when(is_core, col("set_id"))).alias("core_leader"),
        F.sum(when(is_core, col("weight"))).alias("core_weight"),
    )
    with_stats_df = salted_join(
        pending_df, materialize(group_stats_df, "group-shapes"), sizes_df, "set_id"
    )
    rest_blocks = col("rest_blocks")
    core_blocks = col("core_blocks")
    tiled_df = (
        with_stats_df.where(rest_blocks > 0)
        .withColumn(
            "block",
            when(is_core, rest_blocks + _assign_block(core_blocks)).otherwise(
                _assign_block(rest_blocks)
            ),
        )
        .withColumn(
            "met",
            explode(
                sequence(
                    lit(0), rest_blocks + when(is_core, 0).otherwise(core_blocks) - 1
                )
            ),
        )
        .withColumns({"low": least("block", "met"), "high": greatest("block", "met")})
        .select("group", "low", "high", "block", "set_id", "weight", "body")
    )
    return (
        screened_df.where(is_core.isNull())
        .select(*_LINKS_SCHEMA.names)
        .union(
            with_stats_df.where(is_core).select(
                "set_id", "core_leader", col("core_weight") - col("weight")
            )
        )
        .union(_map_tiles(tiled_df, partial(_link_tile, comparison), _LINKS_SCHEMA))
    )
