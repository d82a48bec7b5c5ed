"""Item recommendations based on each shopper's category preferences.

A shopper's next item is modeled as a draw from a mixture of item rankings, keyed by the ``shelf`` column.
There is one ranking per category, weighted by how many items the shopper has viewed in it, and a global
ranking of all items, which acts as a prior. Within a ranking, an item's probability is proportional to its
distinct viewers. The score is the resulting probability.

Only the head of each ranking can reach a shopper's top N: the first N positions, plus one for each item the
shopper has already seen in that ranking. The exact top N can therefore be computed by joining on position,
without a cross join of shoppers and items.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    mode,
    pmod,
    struct,
    when,
    xxhash64,
)

from footfall.functions.predicates import is_view
from footfall.functions.times import floor_div
from footfall.models.cutoffs import SHOP_CUTOFF
from footfall.operators.joins import salted_join
from footfall.operators.ranking import top_n
from footfall.operators.sequences import explode_range, with_running_sums
from footfall.sources.scratch import materialize, new_scratch_path
from footfall.sources.tables import BEHAVIOR_EVENTS, read_parquet

SEEN_SCHEMA = "user_id bigint, item_id bigint"
CATEGORY_RANKINGS_SCHEMA = (
    "shelf bigint, place bigint, item_id bigint, viewers bigint, shelf_viewers bigint"
)
USER_PREFERENCES_SCHEMA = "user_id bigint, shelf bigint, seen bigint"

# Sentinel ``shelf`` keys. Category IDs are 32-bit integers, so these cannot collide with them.
_ALL_ITEMS_KEY = 2**32
_UNCATEGORIZED_KEY = 2**32 + 1
_TIE_CHUNKS = 64
_PAGE_SIZE = 16


def train_recommender(events: DataFrame, cutoff: datetime, path: str) -> None:
    """Train on views before ``cutoff``, and save the model as three tables in the new directory ``path``."""
    spark = events.sparkSession
    views = events.filter(is_view("user_id", "item_id") & (col("event_time") < cutoff))
    views.groupBy("user_id", "item_id").agg(
        F.max("category_id").alias("category_id")
    ).write.parquet(f"{path}/seen")
    seen = read_parquet(spark, f"{path}/seen", f"{SEEN_SCHEMA}, category_id int")

    category = coalesce(
        mode("category_id", deterministic=True), lit(_UNCATEGORIZED_KEY)
    )
    items = seen.groupBy("item_id").agg(
        count("*").alias("viewers"), category.alias("shelf")
    )
    category_items = materialize(
        items.withColumn("shelf", explode(array("shelf", lit(_ALL_ITEMS_KEY)))),
        "shelved-items",
    )

    # Most items have only a few viewers, so ties are hashed into several chunks to avoid skew.
    chunk = -col("viewers") * _TIE_CHUNKS + pmod(xxhash64("item_id"), lit(_TIE_CHUNKS))
    ranked_items = with_running_sums(
        category_items, ["shelf"], ["item_id"], chunk, place=lit(1)
    )
    totals = category_items.groupBy("shelf").agg(
        F.sum("viewers").alias("shelf_viewers")
    )
    ranked_items.join(totals, "shelf").write.parquet(f"{path}/shelves")
    viewer_counts = category_items.filter(col("shelf") == _ALL_ITEMS_KEY).select(
        "item_id", "viewers"
    )
    by_user_category = salted_join(
        seen, category_items, viewer_counts, "user_id"
    ).groupBy("user_id", "shelf")
    by_user_category.agg(count("*").alias("seen")).write.parquet(f"{path}/tastes")


def recommend(
    spark: SparkSession, path: str, top: int = 10, prior_items: float = 5.0
) -> DataFrame:
    """Return ``user_id, rnk, item_id, score`` for each shopper's ``top`` unseen items, using the model at ``path``.

    The global ranking has the same weight as ``prior_items`` viewed items.
    """
    rankings = read_parquet(spark, f"{path}/shelves", CATEGORY_RANKINGS_SCHEMA)
    preferences = read_parquet(spark, f"{path}/tastes", USER_PREFERENCES_SCHEMA)
    is_global = col("shelf") == _ALL_ITEMS_KEY
    total_viewers = rankings.agg(F.max("shelf_viewers")).scalar()
    category_weight = when(is_global, 0).otherwise(col("seen") / col("shelf_viewers"))
    candidates = (
        _join_top_category_items(preferences, rankings, top)
        .groupBy("user_id", "item_id")
        .agg(
            F.max(
                col("viewers") * (category_weight + prior_items / total_viewers)
            ).alias("weight")
        )
        .join(
            read_parquet(spark, f"{path}/seen", SEEN_SCHEMA),
            ["user_id", "item_id"],
            "left_anti",
        )
    )
    top_items = top_n(candidates, ["user_id"], "item_id", top, "weight").join(
        preferences.filter(is_global), "user_id"
    )
    return top_items.select(
        "user_id",
        "rnk",
        "item_id",
        (col("weight") / (col("seen") + prior_items)).alias("score"),
    )


def _join_top_category_items(
    preferences: DataFrame, rankings: DataFrame, top: int
) -> DataFrame:
    """Join each preference to the top items of its ranking. Items are batched into pages to keep the shuffle small."""
    max_position = col("seen") + top
    pages = rankings.groupBy(
        "shelf", "shelf_viewers", floor_div(col("place"), _PAGE_SIZE).alias("page")
    ).agg(collect_list(struct("place", "item_id", "viewers")).alias("items"))
    user_pages = explode_range(
        preferences, lit(0), floor_div(max_position, _PAGE_SIZE), "page"
    )
    # Force a sort-merge join: user_pages can look small enough to broadcast, leaving a hot page to a single task.
    joined = salted_join(
        user_pages,
        pages,
        user_pages.groupBy("shelf", "page").count(),
        "user_id",
        hint="merge",
    )
    return joined.select("*", inline("items")).filter(col("place") <= max_position)


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen items per shopper, using a model trained on views before ``SHOP_CUTOFF``."""
    path = new_scratch_path(spark, "recommender")
    train_recommender(BEHAVIOR_EVENTS.read(spark, data_dir), SHOP_CUTOFF, path)
    return recommend(spark, path)
