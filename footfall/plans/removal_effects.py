"""Markov chain attribution: how much the app conversion probability drops when each channel is removed.

A path runs from a start state through a user's channel touchpoints up to their first purchase, and ends in
either the conversion state or the null (no conversion) state. Removing a channel redirects all transitions
into it to the null state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnull,
    lit,
    when,
    zeroifnull,
)

from footfall.functions.predicates import (
    PURCHASE,
    behavior_is,
    all_not_null,
    is_touchpoint,
)
from footfall.operators.joins import aggregate_with_details
from footfall.operators.sequences import time_chunk, with_previous
from footfall.sources.scratch import materialize, materialize_measured
from footfall.sources.tables import MARKETING_EVENTS

_NEGLIGIBLE_PROBABILITY = 1e-15


def estimate_removal_effects(events: DataFrame) -> DataFrame:
    """Return ``channel, touched_users, base_chance, chance_without`` for each channel on any user's path.

    Removing a channel lowers the conversion probability by the probability of reaching it times the probability
    of converting from it. Both are derived from expected visit counts, so all channels are solved at once.
    """
    touches = materialize(_extract_path_touches(events), "path-touches")
    chain = materialize(_build_markov_chain(touches), "chain")
    conversion_probs = chain.select("target", "buys").distinct()
    visits = _compute_expected_visits(chain).join(conversion_probs, "target")
    expected_conversions = col("visits") * col("buys")
    visits_from_start = visits.filter(isnull("source"))
    [(base_prob,)] = visits_from_start.agg(
        coalesce(F.sum(expected_conversions), lit(0.0))
    ).collect()

    downstream_stats = visits.groupBy(col("source").alias("channel")).agg(
        F.sum(expected_conversions).alias("buys_later"),
        F.sum(when(col("source") == col("target"), col("visits"))).alias("returns"),
    )
    reach_prob = col("visits") / (1 + zeroifnull("returns"))
    prob_after_removal = greatest(
        base_prob - reach_prob * (col("buys") + zeroifnull("buys_later")), lit(0.0)
    )
    return (
        touches.groupBy(col("target").alias("channel"))
        .agg(count_distinct("user_id").alias("touched_users"))
        .join(visits_from_start.withColumnRenamed("target", "channel"), "channel")
        .join(downstream_stats, "channel", "left")
        .select(
            "channel",
            "touched_users",
            lit(base_prob).alias("base_chance"),
            prob_after_removal.alias("chance_without"),
        )
    )


def _extract_path_touches(events: DataFrame) -> DataFrame:
    """Return ``user_id, source, target, bought`` per touchpoint. ``source`` is null for a path's first touchpoint."""
    order_cols = ["event_ms", "channel", "behavior"]
    touches = aggregate_with_details(
        events.filter(
            all_not_null("user_id", "event_ms")
            & (is_touchpoint() | behavior_is(PURCHASE))
        ),
        ["user_id"],
        is_touchpoint(),
        order_cols,
        bought_ms=F.min(when(behavior_is(PURCHASE), col("event_ms"))),
    ).filter(col("event_ms") <= coalesce("bought_ms", "event_ms"))
    return with_previous(
        touches, ["user_id"], order_cols, time_chunk(col("event_ms"))
    ).select(
        "user_id",
        col("previous.channel").alias("source"),
        col("channel").alias("target"),
        all_not_null("bought_ms").alias("bought"),
    )


def _build_markov_chain(touches: DataFrame) -> DataFrame:
    """Return ``source, target, chance, buys`` for each transition.

    ``chance`` is the transition probability and ``buys`` the probability of converting directly from ``target``.
    """
    transitions = touches.groupBy("source", "target").agg(
        count("*").alias("steps"), count_if("bought").alias("of_buyers")
    )
    # A channel's outflow equals its inflow. Buyers with no further transition convert at that channel.
    flows = transitions.select(
        col("target").alias("state"), "steps", "of_buyers"
    ).union(
        transitions.select(
            "source", when(isnull("source"), col("steps")), -col("of_buyers")
        )
    )
    states = flows.groupBy("state").agg(
        F.sum("steps").alias("departures"), F.sum("of_buyers").alias("purchases")
    )
    sources = states.select(col("state").alias("left"), "departures")
    targets = states.select(
        col("state").alias("target"),
        (col("purchases") / col("departures")).alias("buys"),
    )
    return (
        transitions.join(sources, col("source").eqNullSafe(col("left")))
        .join(targets, "target")
        .select(
            "source",
            "target",
            (col("steps") / col("departures")).alias("chance"),
            "buys",
        )
    )


def _compute_expected_visits(chain: DataFrame) -> DataFrame:
    """Return ``source, target, visits``: the expected visits to ``target`` on a random walk from ``source``.

    Uses repeated squaring: each iteration self-joins the walks, doubling their maximum length. ``chance`` holds
    the probability of the maximum-length walks only.
    """
    walks = chain.select("source", "target", "chance", col("chance").alias("visits"))
    while True:
        prefixes = (
            walks.filter(col("chance") > 0)
            .drop("visits")
            .toDF("origin", "source", "reached")
        )
        weighted_cols = (col("reached") * col(name) for name in ("chance", "visits"))
        extended_walks = prefixes.join(walks, "source").select(
            "origin", "target", *weighted_cols
        )
        walks, metrics = materialize_measured(
            walks.withColumn("chance", lit(0.0))
            .union(extended_walks)
            .groupBy("source", "target")
            .agg(F.sum("chance").alias("chance"), F.sum("visits").alias("visits")),
            "walks",
            walking=coalesce(F.sum("chance"), lit(0.0)),
        )
        if metrics["walking"] < _NEGLIGIBLE_PROBABILITY:
            return walks.drop("chance")


def channel_removal_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the app conversion probability with all channels and with each channel removed."""
    return estimate_removal_effects(MARKETING_EVENTS.read(spark, data_dir))
