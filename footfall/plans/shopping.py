"""Shopping behavior analysis: purchase funnels, item-to-item transitions and frequent category sets."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    posexplode,
    size,
    sort_array,
    when,
)

from footfall.functions.predicates import (
    BUY,
    CART,
    FAVOURITE,
    VIEW,
    behavior_is,
    all_not_null,
    is_view,
)
from footfall.functions.times import event_date
from footfall.operators.joins import salted_join, aggregate_with_details
from footfall.operators.ranking import TOP_ITEMS, top_n
from footfall.operators.sequences import SESSION_GAP, count_transitions
from footfall.sources.scratch import materialize, materialize_measured
from footfall.sources.tables import BEHAVIOR_EVENTS
from footfall.sql_fragments import transitions_sql, views_sql


def build_category_funnel(events: DataFrame) -> DataFrame:
    """Per category, count the user-item pairs with a view and how many of them led to a save or a purchase.

    A save is an add-to-cart or favourite event. Each step must occur at or after the previous step.
    """
    journey_keys = ["user_id", "item_id", "category_id"]
    event_time = col("event_time")
    saves = aggregate_with_details(
        events.filter(
            all_not_null(*journey_keys, "event_time")
            & behavior_is(VIEW, CART, FAVOURITE, BUY)
        ),
        journey_keys,
        behavior_is(CART, FAVOURITE),
        ["event_time"],
        first_view=F.min(when(behavior_is(VIEW), event_time)),
        last_buy=F.max(when(behavior_is(BUY), event_time)),
    )
    journeys = (
        saves.filter(all_not_null("first_view"))
        .groupBy(*journey_keys, "first_view", "last_buy")
        .agg(F.min(when(event_time >= col("first_view"), event_time)).alias("saved_at"))
    )
    funnel = journeys.groupBy("category_id").agg(
        count("*").alias("journeys"),
        count("saved_at").alias("saved"),
        count_if(col("last_buy") >= col("saved_at")).alias("saved_then_bought"),
        count_if(col("last_buy") >= col("first_view")).alias("bought"),
    )
    return funnel.withColumn("conversion", col("bought") / col("journeys"))


def category_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view, save and purchase funnel for each category."""
    return build_category_funnel(BEHAVIOR_EVENTS.read(spark, data_dir))


CATEGORY_PURCHASE_FUNNEL_SQL = """
WITH viewed AS (
    SELECT *, min(event_time) FILTER (behavior = 'pv') OVER (PARTITION BY user_id, item_id, category_id) AS viewed_at
    FROM behavior_events WHERE COLUMNS(*) IS NOT NULL QUALIFY viewed_at IS NOT NULL
), steps AS (
    SELECT *, (user_id, item_id) AS journey,
           min(event_time) FILTER (behavior IN ('cart', 'fav') AND event_time >= viewed_at)
               OVER (PARTITION BY user_id, item_id, category_id) AS saved_at
    FROM viewed
)
SELECT category_id, count(DISTINCT journey) AS journeys,
       count(DISTINCT journey) FILTER (saved_at IS NOT NULL) AS saved,
       count(DISTINCT journey) FILTER (behavior = 'buy' AND event_time >= saved_at) AS saved_then_bought,
       count(DISTINCT journey) FILTER (behavior = 'buy' AND event_time >= viewed_at) AS bought,
       bought / journeys AS conversion
FROM steps GROUP BY category_id
"""


def rank_next_items(
    events: DataFrame, top: int = TOP_ITEMS, gap_ms: int = SESSION_GAP
) -> DataFrame:
    """For each item, rank the other items that users most often view next, within ``gap_ms``."""
    transitions = count_transitions(
        events.filter(is_view("user_id", "item_id", "event_time")),
        "user_id",
        "item_id",
        gap_ms,
    )
    totals = transitions.groupBy("source").agg(F.sum("moves").alias("all_moves"))
    ranking = top_n(transitions, ["source"], "target", top, "moves").join(
        totals, "source"
    )
    return ranking.withColumnsRenamed({"source": "item_id", "target": "next_item_id"})


def items_viewed_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three items most often viewed directly after each item."""
    return rank_next_items(BEHAVIOR_EVENTS.read(spark, data_dir))


ITEMS_VIEWED_NEXT_SQL = f"""
SELECT source AS item_id, row_number() OVER (PARTITION BY source ORDER BY moves DESC, target) AS rnk,
       target AS next_item_id, moves, (sum(moves) OVER (PARTITION BY source))::BIGINT AS all_moves
FROM ({transitions_sql(views_sql("user_id", "item_id", "event_time"), "user_id", "item_id")}) QUALIFY rnk <= 3
"""


def mine_frequent_category_sets(
    events: DataFrame, min_support: float = 0.005, min_baskets: int = 5
) -> DataFrame:
    """Mine frequent itemsets of two or more categories, level by level.

    A basket is the set of categories that one user viewed on one UTC date. An itemset is frequent if its
    support is at least ``min_support`` and it occurs in at least ``min_baskets`` baskets. Each frequent itemset
    keeps its distinct basket suffixes with their counts, and is extended by one suffix category per iteration.
    """
    baskets = (
        events.filter(is_view("user_id", "category_id", "event_time"))
        .groupBy("user_id", event_date())
        .agg(sort_array(collect_set("category_id")).alias("rest"))
        .groupBy(array().cast("array<int>").alias("chosen"), "rest")
        .agg(count("*").alias("baskets"))
    )
    suffixes, metrics = materialize_measured(
        baskets, "baskets", total=coalesce(F.sum("baskets"), lit(1))
    )
    min_count = max(
        math.ceil(Fraction(str(min_support)) * metrics["total"]), min_baskets
    )
    basket_count = F.sum("baskets").alias("baskets")
    frequent_by_level = []
    while True:
        candidates = suffixes.select(
            "*", posexplode("rest").alias("place", "next")
        ).select(
            array_append("chosen", col("next")).alias("chosen"),
            F.slice("rest", col("place") + 2, size("rest")).alias("rest"),
            "baskets",
        )
        frequent = materialize(
            candidates.groupBy("chosen")
            .agg(basket_count)
            .filter(col("baskets") >= min_count),
            "category-sets",
        )
        frequent_by_level.append(frequent)
        if frequent.isEmpty():
            break
        extendable = salted_join(
            candidates.filter(size("rest") > 0),
            frequent.select("chosen"),
            frequent,
            "rest",
        )
        suffixes = materialize(
            extendable.groupBy("chosen", "rest").agg(basket_count), "basket-remainders"
        )
    itemsets = reduce(DataFrame.union, frequent_by_level).filter(size("chosen") >= 2)
    return itemsets.select(
        array_join(col("chosen").cast("array<string>"), ",").alias("categories"),
        size("chosen").cast("long").alias("set_size"),
        "baskets",
        (col("baskets") / metrics["total"]).alias("support"),
    )


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sets of categories that users frequently view on the same day."""
    return mine_frequent_category_sets(BEHAVIOR_EVENTS.read(spark, data_dir))
