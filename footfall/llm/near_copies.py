"""Near-duplicate clustering with a chosen-path similarity join on word shingles.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join", 2018:

1. Documents with identical shingles are deduplicated into one set, sketched as a fixed number of MinHash tokens.
2. For each branch, a bucket samples sketch slots and groups its sets into child buckets by their tokens in those
   slots. This recurses until a bucket is small, or so uniform that splitting it would add comparisons.
3. Splitting runs as many times as the target recall requires, and sketches are compared pairwise in each leaf bucket.
4. Connected candidates are verified against their exact shingles, which determines every link and counts it once.

Words are split on ASCII whitespace, and a text shorter than the shingle size is a single shingle, so null, empty and
blank texts are duplicates of each other. Long texts are not truncated, and the similarity threshold is inclusive.
Repeated rows count as duplicates, a null id represents a cluster only if the cluster has no other id, and empty input
gives empty output.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    substring,
    xxhash64,
)

from footfall.llm.batches import split_batches_by_size
from footfall.llm.corpus import ROW_KEY_TYPE, drop_rows, read_table, row_key, doc_text
from footfall.llm.set_groups import SimilarityConfig, link_similar_sets
from footfall.operators.graphs import connected_components
from footfall.operators.joins import salted_join
from footfall.sources.scratch import materialize, materialize_measured

_SKETCH_SIZE = 128
_TOKEN_BITS = 9
_TOKENS_PER_SPLIT = 4
_SHINGLE_BATCH_SIZE = 1_024
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class ChosenPathConfig:
    """Similarity join settings. A pair with similarity ``threshold`` is found with probability at least ``recall``."""

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.99
    bucket_size: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0.5 <= self.threshold <= 1
            and 0 < self.recall < 1
            and min(self.shingle_words, self.bucket_size) > 0
        ):
            raise ValueError(
                "the threshold must be from 0.5 to 1, the recall between 0 and 1, and sizes positive"
            )

    @cached_property
    def _agreement(self) -> np.ndarray:
        """Binomial distribution of the number of matching sketch tokens for a pair at the threshold."""
        p, n = self.threshold, _SKETCH_SIZE
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )

    @cached_property
    def least_agreement(self) -> int:
        """Minimum number of matching tokens for a candidate pair. The cutoff uses 5% of the false-negative budget."""
        return int(np.searchsorted(np.cumsum(self._agreement), (1 - self.recall) / 20))

    @cached_property
    def branches(self) -> int:
        """Branching factor, chosen so that any candidate pair is expected to share more than one child bucket."""
        return math.ceil(
            1.05 / (self.least_agreement / _SKETCH_SIZE) ** _TOKENS_PER_SPLIT
        )

    @cached_property
    def runs(self) -> int:
        """Minimum number of runs needed to reach the target recall at any recursion depth."""
        collision_prob = (
            np.arange(_SKETCH_SIZE + 1) / _SKETCH_SIZE
        ) ** _TOKENS_PER_SPLIT
        collision_prob[: self.least_agreement] = 0
        # A pair's shared paths form a branching process. Find its extinction probability by fixed-point iteration.
        extinction_prob = np.zeros_like(collision_prob)
        for _ in range(1_000):
            extinction_prob = (
                1 - collision_prob * (1 - extinction_prob)
            ) ** self.branches
        return next(
            runs
            for runs in count(1)
            if self._agreement @ extinction_prob**runs <= 1 - self.recall
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of the text's shingles."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.split()), np.uint64
        )
        hashes = np.zeros(max(len(word_hashes) - self.shingle_words, 0) + 1, np.uint64)
        for offset in range(min(self.shingle_words, len(word_hashes))):
            hashes = (hashes ^ hashes >> 29) * 0x9E3779B97F4A7C15 + word_hashes[
                offset : offset + len(hashes)
            ]
        hashes.sort()
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each text's shingle digest, shingle count and sketch of 16-bit tokens (slot index and MinHash)."""
        multipliers = (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=(_SKETCH_SIZE, 1), dtype=np.uint32
            )
            | 1
        )
        slots = np.arange(_SKETCH_SIZE, dtype=np.uint32) << _TOKEN_BITS
        for batch in split_batches_by_size(batches, _SLICE_BYTES):
            shingle_sets = [*map(self.shingles, batch["text"].to_pylist())]
            sketches = []
            for shingles in shingle_sets:
                odd_hashes = shingles.astype(np.uint32) | 1
                chunks = (
                    odd_hashes[start : start + _SHINGLE_BATCH_SIZE]
                    for start in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE)
                )
                min_hashes = reduce(
                    np.minimum, ((multipliers * chunk).min(axis=1) for chunk in chunks)
                )
                sketches.append(
                    (slots | min_hashes * 0x9E3779B1 >> (32 - _TOKEN_BITS))
                    .astype("<u2")
                    .tobytes()
                )
            digests = [*map(xxhash.xxh3_128_digest, shingle_sets)]
            sizes = [*map(len, shingle_sets)]
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "digest": digests,
                    "size": sizes,
                    "sketch": sketches,
                }
            )


def _child_bucket(branch: int) -> Column:
    """Return a set's child bucket id, hashed from the tokens that its current bucket samples for ``branch``."""
    slot_hashes = (
        F.hash("bucket", lit(branch), lit(i)) for i in range(_TOKENS_PER_SPLIT)
    )
    slots = (pmod(slot_hash, lit(_SKETCH_SIZE)) for slot_hash in slot_hashes)
    return xxhash64(
        "bucket",
        lit(branch),
        *(substring("sketch", 2 * slot + 1, lit(2)) for slot in slots),
    )


def _split_buckets(parents: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Explode each ``set_id, sketch, bucket, sets`` row into one ``set_id, parent_sets, bucket`` row per branch."""
    children = array(*map(_child_bucket, range(config.branches)))
    return parents.select(
        "set_id", col("sets").alias("parent_sets"), explode(children).alias("bucket")
    )


def _build_leaf_buckets(sets: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Return ``group, set_id`` for the leaf buckets of all runs, excluding buckets with a single set."""
    sketches = sets.select("set_id", "sketch")
    leaves = []
    roots = explode(lit(list(range(config.runs))))
    children = _split_buckets(
        sketches.select("*", roots.alias("bucket"), lit(math.inf).alias("sets")), config
    )
    # Splitting only helps while a bucket's children contain fewer pairs in total than the bucket itself.
    should_split = (col("sets") > config.bucket_size) & (
        col("sets") * config.branches**0.5 < col("parent_sets")
    )
    while True:
        # Many paths end in the same few sets, so buckets with the same min and max set id are merged into one group.
        group_id = xxhash64(F.min("set_id"), F.max("set_id"))
        bucket_stats = (
            children.groupBy("bucket")
            .agg(F.count("*").alias("sets"), group_id.alias("group"))
            .filter(col("sets") > 1)
        )
        bucket_stats = materialize(bucket_stats, "shared-buckets")
        members = salted_join(
            children, bucket_stats, bucket_stats.drop("group"), "set_id"
        )
        members, metrics = materialize_measured(
            members, "buckets", splitting=count_if(should_split)
        )
        leaves.append(members.filter(~should_split).select("group", "set_id"))
        if not metrics["splitting"]:
            return materialize(
                reduce(DataFrame.union, leaves).distinct(), "final-buckets"
            )
        children = materialize(
            _split_buckets(
                members.filter(should_split).join(sketches, "set_id"), config
            ),
            "paths",
        )


def _cluster_documents(
    docs: DataFrame, config: ChosenPathConfig, counts_links: bool
) -> DataFrame:
    """Return ``key, leader, class_size`` per row, keyed by ``corpus.row_key``. ``n_links`` is valid only if counted."""
    texts = docs.select(row_key(), doc_text().cast("binary").alias("text"))
    sketches = texts.mapInArrow(
        config.sketch, f"key {ROW_KEY_TYPE}, digest binary, size long, sketch binary"
    )
    sketches = materialize(sketches, "sketches")
    sets = sketches.groupBy("digest", "size", "sketch").agg(
        F.min("key").alias("key"), F.count("*").alias("weight")
    )
    sets = materialize(
        sets.withColumn("set_id", monotonically_increasing_id()), "shingle-sets"
    )

    def add_sketches(members: DataFrame) -> DataFrame:
        return members.join(
            sets.select("set_id", col("sketch").alias("body")), "set_id"
        )

    def add_texts(members: DataFrame) -> DataFrame:
        return (
            members.hint("shuffle_hash")
            .join(texts.toDF("key", "body"), "key")
            .dropDuplicates(["key"])
        )

    buckets = _build_leaf_buckets(sets, config).withColumns(
        {"weight": lit(1).cast("long"), "size": lit(_SKETCH_SIZE).cast("long")}
    )
    sketch_threshold = config.least_agreement / (
        2 * _SKETCH_SIZE - config.least_agreement
    )
    sketch_config = SimilarityConfig(
        lambda sketch: np.frombuffer(sketch, "<u2"),
        sketch_threshold,
        counts_links=False,
    )
    groups = connected_components(
        link_similar_sets(
            buckets, add_sketches, sketch_config, config.bucket_size
        ).drop("links")
    )
    candidates = materialize(
        groups.toDF("set_id", "group").join(sets.drop("digest", "sketch"), "set_id"),
        "candidates",
    )
    shingle_config = SimilarityConfig(config.shingles, config.threshold, counts_links)
    links = materialize(
        link_similar_sets(candidates, add_texts, shingle_config, config.bucket_size),
        "near-links",
    )

    clustered = (
        sets.join(
            connected_components(links.drop("links")).toDF("set_id", "class"),
            "set_id",
            "left",
        )
        .join(
            links.groupBy("set_id").agg(F.sum("links").alias("links")), "set_id", "left"
        )
        .withColumns(
            {"class": coalesce("class", "set_id"), "links": coalesce("links", lit(0))}
        )
    )
    clustered = materialize(
        clustered.select("digest", "key", "weight", "class", "links"), "near-classes"
    )
    clusters = clustered.groupBy("class").agg(
        F.sum("weight").alias("class_size"), F.min("key").alias("leader")
    )
    set_clusters = salted_join(
        clustered.drop("key"), clusters, clusters.drop("leader"), "digest"
    )
    row_clusters = salted_join(
        sketches.select("key", "digest"),
        set_clusters,
        clustered.select("digest", "weight"),
        "key",
    )
    return row_clusters.select(
        "key",
        "leader",
        "class_size",
        (col("links") + col("weight") - 1).alias("n_links"),
    )


def find_near_duplicates(
    docs: DataFrame, config: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Return ``doc_id, class_id, n_links, class_size`` for every row. Other columns are ignored.

    ``n_links`` counts the other rows that meet the similarity threshold, including exact duplicates. A cluster is a
    connected component of these links, and ``class_id`` is its smallest ``doc_id``.
    """
    clusters = _cluster_documents(docs, config, counts_links=True)
    return clusters.select(
        "key.doc_id", col("leader.doc_id").alias("class_id"), "n_links", "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, config: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, with all its columns unchanged."""
    clusters = _cluster_documents(docs, config, counts_links=False)
    return drop_rows(
        docs,
        materialize(
            clusters.filter(col("key") != col("leader")).select("key"), "near-copies"
        ),
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, using a Jaccard threshold of 0.8 on five-word shingles."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))
