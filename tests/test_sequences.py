"""Tests that compare the chunked and salted operators with the equivalent standard windows and joins."""

import random
from unittest import mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    lag,
    lit,
    spark_partition_id,
    when,
)

from footfall.operators import sequences
from footfall.operators.joins import salted_join, aggregate_with_details
from footfall.operators.sequences import (
    explode_range,
    position_chunk,
    with_preceding_max,
    with_previous,
    with_running_sums,
)
from footfall.plans.shopping import rank_next_items
from footfall.session import changed_settings
from footfall.sources.tables import BEHAVIOR_EVENTS
from tests.support import collect_sorted, make_df, shop_event


def build_ordered_window():
    return Window.partitionBy("key").orderBy("position")


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame: one hot key with dense chunks, and other keys with one or two rows per chunk."""
    rng = random.Random(4)
    positions = rng.sample(range(-50_000, 200_000), 400)
    records = [
        (rng.choice("hhhhhhabc"), position, rng.randrange(-9, 99) + position // 999)
        for position in positions
    ]
    return make_df(
        spark, "key string, position bigint, value bigint", [*records, ("lone", 5, 5)]
    ).repartition(3)


def test_with_previous_matches_lag_across_chunks(rows):
    expected_df = rows.withColumn(
        "previous", lag("position").over(build_ordered_window())
    )
    actual_df = with_previous(rows, ["key"], ["position"], position_chunk("position"))
    assert collect_sorted(
        actual_df.withColumn("previous", col("previous.position"))
    ) == collect_sorted(expected_df)


def test_with_previous_matches_lag_for_duplicate_rows(rows):
    duplicated_df = rows.union(rows).union(rows)
    expected_df = duplicated_df.withColumn(
        "previous", lag("position").over(build_ordered_window())
    )
    actual_df = with_previous(
        duplicated_df, ["key"], ["position"], position_chunk("position")
    )
    assert collect_sorted(
        actual_df.withColumn("previous", col("previous.position"))
    ) == collect_sorted(expected_df)


def test_with_previous_spreads_hot_key_across_partitions(spark):
    hot_key_df = spark.range(500_000).select(
        lit("h").alias("key"), col("id").alias("position")
    )
    actual_df = with_previous(
        hot_key_df, ["key"], ["position"], position_chunk("position")
    )
    counts_per_partition = [
        count
        for _, count in collect_sorted(
            actual_df.groupBy(spark_partition_id()).agg(F.count("previous"))
        )
    ]
    assert sum(counts_per_partition) == 499_999
    assert max(counts_per_partition) < 250_000


@pytest.mark.parametrize("copies", [1, 2, 3])
def test_duplicate_and_incomplete_views_add_no_transitions(spark, copies):
    # One user's views, with a timestamp tie, a page reload, and gaps of exactly and just over 30 minutes.
    clickstream = [
        (0, 1),
        (10, 3),
        (10, 2),
        (59, 3),
        (60, 1),
        (1860, 2),
        (3660.000001, 4),
        (3720, 1),
    ]
    events = [shop_event(second, item=item) for second, item in clickstream]
    events += [
        shop_event(1, None, 8),
        shop_event(2, None, 9),
        shop_event(5, item=None),
        (1, 9, 1, "pv", None),
    ]
    events += [
        shop_event(6, item=9, behavior=None),
        shop_event(0, 2, 1),
        shop_event(0, 2, 5),
    ]
    ranking_df = rank_next_items(
        make_df(spark, BEHAVIOR_EVENTS.schema, events * copies).repartition(3)
    )
    assert collect_sorted(ranking_df) == [
        (1, 1, 2, 2, 3),
        (1, 2, 5, 1, 3),
        (2, 1, 3, 1, 1),
        (3, 1, 1, 1, 1),
        (4, 1, 1, 1, 1),
    ]


def test_duplicate_views_are_deduplicated_before_chunked_window(spark):
    duplicated_df = make_df(
        spark, BEHAVIOR_EVENTS.schema, [shop_event(0)] * 5_000 + [shop_event(1, item=2)]
    ).repartition(3)
    with mock.patch.object(
        sequences, "with_previous", wraps=with_previous
    ) as with_previous_spy:
        assert collect_sorted(rank_next_items(duplicated_df)) == [(1, 1, 2, 1, 1)]
    assert with_previous_spy.call_args.args[0].count() <= 4


def test_empty_input_produces_no_transitions(spark):
    assert (
        collect_sorted(rank_next_items(make_df(spark, BEHAVIOR_EVENTS.schema, [])))
        == []
    )


def test_running_sums_match_window_sum_across_chunks(rows):
    actual_df = with_running_sums(
        rows, ["key"], ["position"], position_chunk("position"), total=col("value")
    )
    assert collect_sorted(actual_df) == collect_sorted(
        rows.withColumn("total", F.sum("value").over(build_ordered_window()))
    )


def test_preceding_max_spans_chunks_and_excludes_current_row(rows):
    expected_df = rows.withColumn(
        "peak",
        F.max("value").over(
            build_ordered_window().rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    assert collect_sorted(
        with_preceding_max(rows, ["key"], "position", peak=col("value"))
    ) == collect_sorted(expected_df)


def test_aggregate_with_details_matches_unsalted_join(rows):
    detail_filter = col("value") > 50
    expected_df = (
        rows.groupBy("key")
        .count()
        .join(
            rows.filter(detail_filter).select("key", "value").distinct(), "key", "left"
        )
    )
    assert collect_sorted(
        aggregate_with_details(
            rows, ["key"], detail_filter, ["value"], count=F.count("*")
        )
    ) == collect_sorted(expected_df)


def test_salted_join_matches_unsalted_join_and_spreads_hot_key(spark):
    skewed_df = spark.range(90_000).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id") % 100)
    )
    lookup_df = spark.range(150).select(
        (col("id") % 90).alias("key"), col("id").alias("label")
    )
    key_counts_df = skewed_df.groupBy("key").count()
    with changed_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        joined_df = salted_join(skewed_df, lookup_df, key_counts_df, "id")
        assert collect_sorted(joined_df) == collect_sorted(
            skewed_df.join(lookup_df, "key")
        )
        assert (
            joined_df.select("key", spark_partition_id())
            .filter("key = 0")
            .distinct()
            .count()
            > 2
        )


def test_explode_range_fully_expands_long_range_across_partitions(spark):
    ranges_df = make_df(
        spark, "first bigint, last bigint", [(1, 200_000), (7, 7), (5, 4)]
    )
    exploded_df = explode_range(ranges_df, col("first"), col("last"), "n").withColumn(
        "task", spark_partition_id()
    )
    summary_df = exploded_df.groupBy("first").agg(
        F.count("n"), F.sum("n"), count_distinct("task") > 1
    )
    assert collect_sorted(summary_df) == [
        (1, 200_000, 200_000 * 200_001 // 2, True),
        (7, 1, 7, False),
    ]
