"""Approximate nearest neighbour search by cosine similarity, using multiprobe cross-polytope LSH.

Based on Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015. Each unit vector is rotated by
alternating random sign flips and Hadamard transforms, then hashed to the nearest signed axis. Queries also probe the
next nearest buckets, and all candidates are reranked by exact cosine similarity. The probe count is tuned to a target
recall, measured against brute force on a bounded query sample. Oversized buckets are tiled, never truncated.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    exists,
    explode,
    forall,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)

from footfall.llm.batches import enumerate_parts, to_list_array, iter_sorted_groups
from footfall.llm.corpus import read_table
from footfall.operators.joins import salted_join
from footfall.operators.partitioning import force_repartition
from footfall.sources.scratch import materialize

log = logging.getLogger(__name__)

_NUM_TRANSFORMS = 3
_ROWS_PER_BUCKET = 256
_ROW_BLOCK_SIZE = 512
_PAIR_BATCH_SIZE = 8_192
_MAX_BUFFERED_PAIRS = 200_000
_PAIRS_SCHEMA = "query_id long, vec_id long, score double"


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. The column length must be a power of two."""
    result = columns / math.sqrt(len(columns))
    stride = 1
    result = np.ascontiguousarray(result)
    while stride < len(columns):
        pairs = result.reshape(len(columns) // (2 * stride), 2, -1)
        pairs[:, 0], pairs[:, 1] = pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]
        stride *= 2
    return result


@dataclass(frozen=True)
class CrossPolytopeHasher:
    """LSH parameters: random signs indexed by (table, polytope, transform, dimension), and axes per polytope."""

    signs: np.ndarray
    axes: tuple[int, ...]

    @classmethod
    def draw(
        cls, dimensions: int, rows: int, tables: int, seed: int
    ) -> CrossPolytopeHasher:
        """Create a hasher with one full polytope per table, adding axes to keep buckets small for ``rows`` vectors."""
        polytope_bits = (dimensions - 1).bit_length() + 1
        total_bits = max(polytope_bits, (rows // _ROWS_PER_BUCKET).bit_length())
        axes = tuple(
            1 << (min(polytope_bits, total_bits - used_bits) - 1)
            for used_bits in range(0, total_bits, polytope_bits)
        )
        shape = (tables, len(axes), _NUM_TRANSFORMS, axes[0], 1)
        return cls(
            np.random.default_rng(seed).choice(np.array([-1, 1], np.float32), shape),
            axes,
        )

    @property
    def buckets(self) -> int:
        """The number of buckets in each table."""
        return math.prod(2 * axes for axes in self.axes)

    def unit_vectors(self, embeddings: pa.ListArray) -> np.ndarray:
        """Return the embeddings as L2-normalized rows, zero-padded to the rotation dimension."""
        vectors = np.zeros((len(embeddings), self.axes[0]))
        vectors[enumerate_parts(embeddings.value_lengths().to_numpy())] = (
            embeddings.flatten().to_numpy()
        )
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    def probe(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the best ``num_probes`` buckets per vector and table, own bucket first. Ids are unique across tables."""
        table_buckets = []
        for table, rotations in enumerate(self.signs):
            buckets = np.full((len(vectors), 1), table)
            costs = np.zeros((len(vectors), 1), np.float32)
            for sign_flips, axes in zip(rotations, self.axes, strict=True):
                rotated = reduce(
                    lambda columns, signs: hadamard_transform(columns * signs),
                    sign_flips,
                    vectors.T.astype(np.float32),
                )
                projections = np.vstack([rotated[:axes], -rotated[:axes]]).T
                vertices, vertex_costs = _select_lowest_costs(
                    (projections.max(axis=1, keepdims=True) - projections) ** 2,
                    num_probes,
                )
                # Prune combinations: the i-th best prefix with the j-th best vertex ranks below at least i * j - 1 others.
                prefix_idx, vertex_idx = enumerate_parts(
                    np.minimum(
                        num_probes // np.arange(1, costs.shape[1] + 1),
                        vertex_costs.shape[1],
                    )
                )
                best_idx, costs = _select_lowest_costs(
                    costs[:, prefix_idx] + vertex_costs[:, vertex_idx], num_probes
                )
                buckets = np.take_along_axis(
                    buckets[:, prefix_idx] * 2 * axes + vertices[:, vertex_idx],
                    best_idx,
                    axis=1,
                )
            table_buckets.append(buckets)
        return np.stack(table_buckets, axis=1)


def _select_lowest_costs(
    costs: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    indices = (
        costs.argmin(axis=1, keepdims=True)
        if count == 1
        else costs.argsort(axis=1, kind="stable")[:, :count]
    )
    return indices, np.take_along_axis(costs, indices, axis=1)


def _select_top_pairs(pairs: pd.DataFrame, top_k: int) -> pd.DataFrame:
    sorted_pairs = pairs.sort_values(
        ["score", "vec_id"], ascending=[False, True]
    ).drop_duplicates(["query_id", "vec_id"])
    return sorted_pairs.groupby("query_id", sort=False).head(top_k)


def _rerank(
    tiles: Iterable[tuple[pa.RecordBatch, pa.RecordBatch]],
    hasher: CrossPolytopeHasher,
    top_k: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top pairs by exact cosine similarity over one task's (queries, rows) tiles."""
    buffer, num_buffered = [], 0

    def flush() -> pa.RecordBatch:
        columns = dict(
            zip(
                ("query_id", "vec_id", "score"),
                map(np.concatenate, zip(*buffer, strict=True)),
                strict=True,
            )
        )
        return pa.RecordBatch.from_pandas(
            _select_top_pairs(pd.DataFrame(columns), top_k), preserve_index=False
        )

    for queries, rows in tiles:
        if not (len(queries) and len(rows)):
            continue
        query_ids = queries["vec_id"].to_numpy()
        row_ids = rows["vec_id"].to_numpy()
        query_vectors = hasher.unit_vectors(queries["embedding"])
        row_vectors = hasher.unit_vectors(rows["embedding"])
        is_not_self = query_ids[:, None] != row_ids
        approx_scores = np.where(is_not_self, query_vectors @ row_vectors.T, -np.inf)
        num_candidates = min(
            top_k + len(row_ids) - len(np.unique(row_ids)), len(row_ids)
        )
        # Matrix product rounding depends on position, so rescore the top candidates pairwise to preserve ties.
        min_score = (
            np.partition(approx_scores, -num_candidates, axis=1)[
                :, -num_candidates, None
            ]
            - 1e-12
        )
        candidates = np.argwhere(is_not_self & (approx_scores >= min_score))
        for start in range(0, len(candidates), _PAIR_BATCH_SIZE):
            query_idx, row_idx = candidates[start : start + _PAIR_BATCH_SIZE].T
            buffer.append(
                (
                    query_ids[query_idx],
                    row_ids[row_idx],
                    (query_vectors[query_idx] * row_vectors[row_idx]).sum(axis=1),
                )
            )
        if (num_buffered := num_buffered + len(candidates)) >= _MAX_BUFFERED_PAIRS:
            yield flush()
            buffer, num_buffered = [], 0
    if buffer:
        yield flush()


def _iter_row_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, _ROW_BLOCK_SIZE)
        for batch in batches
        for start in range(0, len(batch), _ROW_BLOCK_SIZE)
    )


def _rank_pairs(pairs: DataFrame, top_k: int) -> DataFrame:
    distinct_pairs = (
        pairs.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return distinct_pairs.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(col("rank") <= top_k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_float32 = dict(vectors.dtypes)["embedding"] == "array<float>"
    embedding = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    typed = vectors.select(col("vec_id").cast("long"), embedding)
    return typed.where(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )


def _tune_probe_count(
    rows: DataFrame,
    sample: pa.Table,
    hasher: CrossPolytopeHasher,
    top_k: int,
    recall: float,
) -> int:
    """Estimate the minimum number of probes per table that reaches ``recall`` for the queries in ``sample``."""
    if not len(sample):
        return 1
    [query_batch] = sample.combine_chunks().to_batches()
    pairs = rows.mapInArrow(
        lambda batches: _rerank(
            zip(repeat(query_batch), _iter_row_blocks(batches)), hasher, top_k
        ),
        _PAIRS_SCHEMA,
    )
    ground_truth = (
        rows.join(broadcast(_rank_pairs(pairs, top_k)), "vec_id")
        .dropDuplicates(["query_id", "vec_id"])
        .toArrow()
    )
    if not len(ground_truth):
        return 1
    true_buckets = hasher.probe(
        hasher.unit_vectors(ground_truth["embedding"].combine_chunks()), 1
    )
    queries = hasher.unit_vectors(query_batch["embedding"])
    query_idx = (
        ground_truth["query_id"].to_numpy()[:, None] == query_batch["vec_id"].to_numpy()
    ).argmax(axis=1)
    num_probes = 1
    while (
        sample_recall := (hasher.probe(queries, num_probes)[query_idx] == true_buckets)
        .any(axis=(1, 2))
        .mean()
    ) < recall:
        num_probes = math.ceil(1.2 * num_probes)
    log.info(
        "%d probes of %d buckets per table give a recall of %.3f on the sample",
        num_probes,
        hasher.buckets,
        sample_recall,
    )
    return num_probes


def _assign_buckets(
    vectors: DataFrame, hasher: CrossPolytopeHasher, num_probes: int
) -> DataFrame:
    def add_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_row_blocks(batches):
            buckets = hasher.probe(hasher.unit_vectors(block["embedding"]), num_probes)
            offsets = np.arange(len(block) + 1) * buckets[0].size
            yield block.append_column(
                "buckets", to_list_array(buckets.ravel(), offsets)
            )

    schema = vectors.withColumn("buckets", lit(None).cast("array<long>")).schema
    hashed = materialize(vectors.mapInArrow(add_buckets, schema), "hashed-vectors")
    return hashed.select("vec_id", "embedding", explode("buckets").alias("bucket"))


def _search_buckets(
    index: DataFrame,
    queries: DataFrame,
    hasher: CrossPolytopeHasher,
    top_k: int,
    tile_size: int,
) -> DataFrame:
    """Co-partition indexed rows and queries by bucket and rank their pairs, in tiles of about ``tile_size`` per side."""
    is_query = col("asks")
    combined = index.withColumn("asks", lit(False)).union(
        queries.withColumn("asks", lit(True))
    )
    sides = {"query_block": is_query, "row_block": ~is_query}
    block_counts = (
        ceil(count_if(is_side) / tile_size).alias(name)
        for name, is_side in sides.items()
    )
    oversized = (
        combined.groupBy("bucket")
        .agg(F.count("*").alias("size"), *block_counts)
        .where(greatest(*sides) > 1)
    )
    oversized = materialize(oversized, "crowded-buckets")
    tiled = salted_join(
        combined,
        oversized.drop("size"),
        oversized.select("bucket", "size"),
        "vec_id",
        "left",
    )
    for name, is_side in sides.items():
        num_blocks = greatest(name, lit(1))
        block_ids = when(
            is_side, array(pmod(xxhash64("vec_id"), num_blocks))
        ).otherwise(sequence(lit(0), num_blocks - 1))
        tiled = tiled.withColumn(name, explode(block_ids))
    keys = ("bucket", *sides)

    def rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = (
            (tile, tile["asks"].false_count)
            for tile in iter_sorted_groups(batches, *keys)
        )
        return _rerank(
            ((tile[num_rows:], tile[:num_rows]) for tile, num_rows in tiles),
            hasher,
            top_k,
        )

    return _rank_pairs(
        force_repartition(tiled, *keys)
        .sortWithinPartitions(*keys, "asks")
        .mapInArrow(rerank, _PAIRS_SCHEMA),
        top_k,
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    top_k: int = 5,
    recall: float = 0.97,
    tables: int = 16,
    sample_queries: int = 256,
    tile_size: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's ``top_k`` matches in ``vectors``, excluding itself.

    Both inputs need ``vec_id, embedding``; other columns are ignored. All valid rows are indexed, and at most
    ``sample_queries`` queries are collected to tune the probe count. Ties go to the smaller id. Rows are skipped if
    the id is null, or the vector is null, all zeros or has a non-finite value. Shorter vectors are zero-padded.
    Duplicate ids count once, with their highest score. If either input is empty, the result is empty.
    """
    if not 0 < recall <= 1:
        raise ValueError(f"recall must be above 0 and at most 1, not {recall}")
    rows = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    [(num_rows, dimensions)] = rows.agg(
        F.count("*"), F.max(size("embedding"))
    ).collect()
    [(query_dimensions,)] = queries.agg(F.max(size("embedding"))).collect()
    hasher = CrossPolytopeHasher.draw(
        max(dimensions or 1, query_dimensions or 1), num_rows, tables, seed
    )
    sample = queries.orderBy(xxhash64("vec_id")).limit(sample_queries).toArrow()
    index = _assign_buckets(rows, hasher, 1)
    num_probes = _tune_probe_count(rows, sample, hasher, top_k, recall)
    results = []
    while True:
        matches = materialize(
            _search_buckets(
                index,
                _assign_buckets(queries, hasher, num_probes),
                hasher,
                top_k,
                tile_size,
            ),
            "neighbours",
        )
        # Queries in sparse regions may have too few matches, so retry them with more probes.
        completed_ids = matches.where(col("rank") == top_k).select("query_id")
        queries = queries.join(completed_ids.toDF("vec_id"), "vec_id", "left_anti")
        if num_probes >= hasher.buckets or queries.isEmpty():
            return reduce(DataFrame.union, results, matches)
        results.append(matches.join(completed_ids, "query_id", "left_semi"))
        num_probes *= 16


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours, among all embeddings, of each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.where(col("vec_id") % 50 == 0))
