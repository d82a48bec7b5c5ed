"""Find items with similar audiences using MinHash LSH, avoiding an all-pairs comparison.

Each audience is reduced to a MinHash signature, and each band is a fixed sample of its values. Two items become
candidates only if they match on an entire band, which a few shared crawlers rarely cause. Exact similarity is then
computed for the candidates. Large buckets are split into blocks rather than dropped.

Banding generates hundreds of rows per item, and most items have only a few viewers, so small audiences that
cannot match any other are pruned first. Pruning does not affect recall.
"""

from __future__ import annotations

import math
import random
from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from footfall.functions.predicates import is_view
from footfall.operators.joins import salted_join
from footfall.operators.partitioning import force_repartition
from footfall.sources.scratch import materialize, materialize_measured
from footfall.sources.tables import BEHAVIOR_EVENTS
from footfall.sql_fragments import views_sql

_NUM_HASHES = 96
_MAX_BAND_WIDTH = 16
# Use the widest bands for which a pair at the threshold still collides with at least this probability per band.
_MIN_BAND_COLLISION_PROBABILITY = 1 / 32
_MAX_FALSE_NEGATIVE_RATE = 0.005
_ITEMS_PER_BLOCK = 256
# These two limits only affect how many items can be pruned, not which pairs are found.
_SMALL_AUDIENCE_THRESHOLD = 128
_MAX_ITEMS_PER_LIGHT_USER = 128


def find_similar_items(
    events: DataFrame, min_similarity: float = 0.5, min_audience: int = 5
) -> DataFrame:
    """Return item pairs whose audiences have a Jaccard similarity of at least ``min_similarity``.

    The false negative rate is 0.5% for pairs exactly at the threshold, and much lower above it.
    """
    if not 0.1 <= min_similarity <= 1:
        raise ValueError(
            f"the least similarity must be from 0.1 to 1, not {min_similarity}"
        )
    views = events.filter(is_view("user_id", "item_id"))
    viewers = materialize(views.select("item_id", "user_id").distinct(), "viewers")
    candidates = materialize(
        find_candidate_pairs(viewers, min_similarity, min_audience), "item-pairs"
    )
    audience_sizes = candidates.select("small", "small_size").distinct()
    overlaps = (
        salted_join(
            viewers.toDF("small", "user_id"), candidates, audience_sizes, "user_id"
        )
        .join(viewers.toDF("large", "user_id"), ["large", "user_id"])
        .groupBy(candidates.columns)
        .agg(F.count("*").alias("shared_visitors"))
    )
    intersection_size = col("shared_visitors")
    union_size = col("small_size") + col("large_size") - intersection_size
    return overlaps.filter(
        _meets_min_ratio(intersection_size, min_similarity, union_size)
    ).select(
        least("small", "large").alias("item_a"),
        greatest("small", "large").alias("item_b"),
        intersection_size,
        (intersection_size / union_size).alias("similarity"),
    )


def _meets_min_ratio(
    numerator: Column, min_ratio: float, denominator: Column
) -> Column:
    exact_ratio = Fraction(str(min_ratio))
    return numerator * exact_ratio.denominator >= denominator * exact_ratio.numerator


def _build_lsh_bands(threshold: float) -> list[list[int]]:
    """Return each band's signature indices, using enough bands to bound the false negative rate at the threshold."""
    width = max(
        width
        for width in range(1, _MAX_BAND_WIDTH + 1)
        if threshold**width >= _MIN_BAND_COLLISION_PROBABILITY
    )
    # Per number of matching hashes for a pair at the threshold: (its probability, probability that a band then misses).
    outcomes = [
        (
            math.comb(_NUM_HASHES, matches)
            * threshold**matches
            * (1 - threshold) ** (_NUM_HASHES - matches),
            1 - math.comb(matches, width) / math.comb(_NUM_HASHES, width),
        )
        for matches in range(_NUM_HASHES + 1)
    ]
    num_bands = next(
        n
        for n in count(1)
        if sum(prob * miss_prob**n for prob, miss_prob in outcomes)
        <= _MAX_FALSE_NEGATIVE_RATE
    )
    rng = random.Random(0)
    return [rng.sample(range(_NUM_HASHES), width) for _ in range(num_bands)]


def find_candidate_pairs(
    viewers: DataFrame, threshold: float, min_audience: int
) -> DataFrame:
    """Return ``small, small_size, large, large_size`` for items of comparable audience size that share an LSH bucket."""
    minhashes = expr(
        f"array({', '.join(f'min(xxhash64({seed}, user_id))' for seed in range(_NUM_HASHES))})"
    )
    audiences = viewers.groupBy("item_id").agg(F.count("*").alias("size"))
    audience_sizes = materialize(
        audiences.filter(col("size") >= min_audience), "audience-sizes"
    )
    # The join co-locates each item's viewers. Otherwise every task would shuffle a partial signature for each item.
    colocated_viewers = salted_join(
        viewers,
        _prune_unmatchable_items(viewers, audience_sizes, threshold),
        audience_sizes,
        "user_id",
        hint="shuffle_hash",
    )
    signatures = materialize(
        colocated_viewers.groupBy("item_id", "size").agg(minhashes.alias("least")),
        "signatures",
    )
    bands = _build_lsh_bands(threshold)
    band_indices = expr(
        f"array({', '.join(f'array({str(band)[1:-1]})' for band in bands)})"
    )
    band_values = (get("least", get("band", index)) for index in range(len(bands[0])))
    members = (
        force_repartition(signatures, "item_id")
        .withColumn("band", explode(band_indices))
        .select(xxhash64(*band_values).alias("bucket"), "item_id", "size")
    )
    # Skew is bounded: even a bucket containing every item holds only one band's share of these rows.
    members = force_repartition(members, "bucket", size=signatures.count() * len(bands))
    members = members.withColumn(
        "count", F.count("*").over(Window.partitionBy("bucket"))
    )
    members = materialize(members.filter(col("count") > 1), "bucket-members")

    num_blocks = ceil(col("count") / _ITEMS_PER_BLOCK)
    smaller_items = members.select(
        "bucket", pmod(xxhash64("item_id"), num_blocks), "item_id", "size"
    )
    larger_items = members.select(
        "bucket", explode(sequence(lit(0), num_blocks - 1)), "item_id", "size"
    )
    join_keys = ["bucket", "block"]
    return (
        smaller_items.toDF(*join_keys, "small", "small_size")
        .join(larger_items.toDF(*join_keys, "large", "large_size"), join_keys)
        .filter(array("small_size", "small") < array("large_size", "large"))
        .filter(_meets_min_ratio(col("small_size"), threshold, col("large_size")))
        .drop(*join_keys)
        .distinct()
    )


def _prune_unmatchable_items(
    viewers: DataFrame, audience_sizes: DataFrame, threshold: float
) -> DataFrame:
    """Return the ``item_id, size`` rows of ``audience_sizes``, excluding small audiences that cannot match any other.

    The overlap of two audiences is at most their shared light users, counted exactly, plus all heavy users of either
    one. Heavy users' items are never expanded into pairs. An item is kept if this upper bound allows a match, or if
    it could match an audience too large to be included in the counts.
    """
    size = col("size")
    item_count = col("items")
    heavy_user_count = col("busy")
    small_audiences = salted_join(
        viewers,
        audience_sizes.filter(size <= _SMALL_AUDIENCE_THRESHOLD),
        audience_sizes,
        "user_id",
        hint="shuffle_hash",
    )
    small_audiences = materialize(small_audiences, "small-audiences")
    is_light_user = item_count <= _MAX_ITEMS_PER_LIGHT_USER
    users, metrics = materialize_measured(
        small_audiences.groupBy("user_id").agg(F.count("*").alias("items")),
        "items-per-user",
        views=coalesce(F.sum(item_count), lit(0)),
        pairs=coalesce(
            F.sum(when(is_light_user, floor(item_count * (item_count - 1) / 2))), lit(0)
        ),
    )
    heavy_users = materialize(users.filter(~is_light_user), "busy-users")
    flagged_viewers = force_repartition(
        salted_join(small_audiences, heavy_users, heavy_users, "item_id", "left"),
        "item_id",
        size=metrics["views"],
    )
    flagged_viewers = materialize(
        flagged_viewers.withColumn(
            "busy", F.count(item_count).over(Window.partitionBy("item_id"))
        ),
        "busy-counts",
    )

    left, right = col("one"), col("other")
    cooccurrences = (
        force_repartition(
            flagged_viewers.filter(item_count.isNull()),
            "user_id",
            size=metrics["views"],
        )
        .groupBy("user_id")
        .agg(collect_list(struct("size", "item_id", "busy")).alias("viewed"))
        .select(explode("viewed").alias("one"), "viewed")
        .select(left, explode("viewed").alias("other"))
        .filter(
            (left < right) & _meets_min_ratio(left["size"], threshold, right["size"])
        )
        .select(
            left["item_id"],
            right["item_id"],
            left["size"] + right["size"],
            least(left["busy"], right["busy"]),
        )
        .toDF("one", "other", "both_sizes", "busy")
    )
    max_overlap = col("count") + heavy_user_count
    matchable_items = (
        force_repartition(cooccurrences, "one", size=metrics["pairs"])
        .groupBy(cooccurrences.columns)
        .count()
        .filter(
            _meets_min_ratio(max_overlap, threshold, col("both_sizes") - max_overlap)
        )
        .select(explode(array(left, right)).alias("item_id"))
    )
    heavy_user_items = flagged_viewers.filter(
        _meets_min_ratio(heavy_user_count, threshold, size)
    ).select("item_id")
    large_match_items = audience_sizes.filter(
        _meets_min_ratio(
            size, threshold, lit(_SMALL_AUDIENCE_THRESHOLD + 1).cast("long")
        )
    ).select("item_id")
    return audience_sizes.join(
        matchable_items.union(heavy_user_items).union(large_match_items).distinct(),
        "item_id",
        "left_semi",
    )


def approx_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item pairs with at least five viewers each and a Jaccard similarity of at least 0.5."""
    return find_similar_items(BEHAVIOR_EVENTS.read(spark, data_dir))


APPROX_SIMILAR_ITEMS_SQL = f"""
WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS size
    FROM (SELECT DISTINCT item_id, user_id FROM ({views_sql("user_id", "item_id")})) QUALIFY size >= 5
)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS shared_visitors,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM audiences AS a JOIN audiences AS b ON a.user_id = b.user_id AND a.item_id < b.item_id
GROUP BY item_a, item_b, a.size, b.size HAVING similarity >= 0.5
"""
