"""Tests that compare approximate queries and frequent itemset mining with exact results."""

import random
from bisect import bisect_left, bisect_right
from itertools import combinations
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from footfall.functions.times import HOUR
from footfall.plans import (
    bitmap_counts,
    new_visitors,
    shopping,
    similar_items,
    sketches,
)
from footfall.sources.tables import BEHAVIOR_EVENTS
from footfall.sql_fragments import (
    EVENT_DATE_SQL,
    STRICT_SHOP_EVENTS_SQL,
    TOPIC_REQUESTS_SQL,
    hour_end_sql,
    pages_sql,
    views_sql,
)
from footfall.streaming.traffic import approx_unique_visitors_stream
from tests.support import (
    timestamp_at,
    list_data_files,
    collect_sorted,
    make_df,
    shop_event,
)


def approx_count(count):
    return pytest.approx(count, rel=0.03, abs=1)


def create_page_views_df(spark, start, end):
    return spark.range(start, end).select(
        col("id").alias("user_id"),
        lit("pv").alias("behavior"),
        lit(timestamp_at(0)).alias("event_time"),
    )


def test_estimated_hourly_visitors(spark, data_dir, duck):
    views_query = views_sql("user_id", "event_time")
    exact = duck.sql(
        f"SELECT {hour_end_sql()}, count(*), count(DISTINCT user_id) FROM ({views_query}) GROUP BY 1 ORDER BY 1"
    )
    expected = [
        (window_end, page_views, approx_count(visitors))
        for window_end, page_views, visitors in exact.fetchall()
    ]
    assert collect_sorted(approx_unique_visitors_stream(spark, data_dir)) == expected


def test_rolling_category_reach(spark, data_dir, duck):
    exact = duck.sql(f"""
        WITH views AS (SELECT *, {EVENT_DATE_SQL} AS day FROM ({views_sql("user_id", "category_id", "event_time")}))
        SELECT day, category_id, count(*), count(DISTINCT user_id), (
            SELECT count(DISTINCT user_id) FROM views
            WHERE category_id = today.category_id AND day BETWEEN today.day - 6 AND today.day
        )
        FROM views AS today GROUP BY 1, 2 ORDER BY 1, 2
    """)
    expected = [
        (*exact_fields, approx_count(daily_reach), approx_count(weekly_reach))
        for *exact_fields, daily_reach, weekly_reach in exact.fetchall()
    ]
    assert (
        collect_sorted(sketches.approx_rolling_category_reach(spark, data_dir))
        == expected
    )


def test_heavy_hitter_urls(spark, data_dir, duck):
    exact = duck.sql(f"""
        SELECT {hour_end_sql()} AS window_end, url, count(*), sum(count(*)) OVER (PARTITION BY window_end)
        FROM ({pages_sql()}) GROUP BY 1, 2
    """)
    heavy_hitters = {
        (window_end, url): metrics
        for window_end, url, *metrics in collect_sorted(
            sketches.approx_heavy_urls(spark, data_dir)
        )
    }
    for window_end, url, count, total in exact.fetchall():
        if (window_end, url) in heavy_hitters:
            assert count >= 0.01 * total
            assert heavy_hitters.pop((window_end, url)) == [
                pytest.approx(count, abs=0.005 * total),
                total,
            ]
        else:
            assert count < 0.02 * total
    assert not heavy_hitters


def test_heavy_hitter_urls_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    url = (
        when(bucket < 20, "/heavy")
        .when(bucket < 29, "/light")
        .otherwise(col("id").cast("string"))
    )
    requests_df = spark.range(300_000).select(
        url.alias("url"), lit(timestamp_at(0)).alias("event_time")
    )
    [(_, actual_url, estimate, total)] = collect_sorted(
        sketches.find_heavy_hitter_urls(requests_df)
    )
    assert (actual_url, estimate, total) == (
        "/heavy",
        pytest.approx(6_000, abs=1_500),
        300_000,
    )


def test_delivery_lag_quantiles(spark, data_dir, duck):
    lags_by_window = {}
    for append_time_us, event_ms in duck.sql(
        f"SELECT epoch_us(append_time), ms FROM ({TOPIC_REQUESTS_SQL})"
    ).fetchall():
        lags_by_window.setdefault(
            (append_time_us // 1000 // HOUR + 1) * HOUR, []
        ).append(append_time_us // 1000 - event_ms)
    for window_end, message_count, max_lag, *quantiles in collect_sorted(
        sketches.approx_delivery_lag_quantiles(spark, data_dir)
    ):
        sorted_lags = sorted(lags_by_window.pop(window_end))
        assert (message_count, max_lag) == (len(sorted_lags), sorted_lags[-1])
        for probability, lag in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = range(
                bisect_left(sorted_lags, lag) + 1, bisect_right(sorted_lags, lag) + 1
            )
            assert any(
                abs(rank - probability * message_count) <= 0.0002 * message_count + 1
                for rank in ranks
            )
    assert not lags_by_window


def test_channel_overlap(spark, data_dir, duck):
    audiences = duck.sql("""
        SELECT channel, list(user_id) FROM marketing_events
        WHERE user_id IS NOT NULL AND channel IS NOT NULL AND behavior IS DISTINCT FROM 'UNINSTALL' GROUP BY 1
    """)
    expected = [
        (
            a,
            b,
            approx_count(len({*users_a, *users_b})),
            approx_count(len(set(users_a) & set(users_b))),
        )
        for (a, users_a), (b, users_b) in combinations(sorted(audiences.fetchall()), 2)
    ]
    assert collect_sorted(sketches.approx_channel_overlap(spark, data_dir)) == expected


def test_channel_overlap_when_cardinality_exceeds_sketch_capacity(spark):
    def create_channel_events_df(channel, start, end):
        return create_page_views_df(spark, start, end).withColumn(
            "channel", lit(channel)
        )

    events_df = create_channel_events_df("a", 0, 300_000).union(
        create_channel_events_df("b", 200_000, 400_000)
    )
    [(_, _, union_size, intersection_size)] = collect_sorted(
        sketches.estimate_channel_overlap(events_df)
    )
    assert (union_size, intersection_size) == pytest.approx(
        (400_000, 100_000), abs=12_000
    )


def test_new_visitors(spark, data_dir, duck):
    exact = duck.sql(f"""
        SELECT user_id, min(event_time), count(*) FROM ({STRICT_SHOP_EVENTS_SQL})
        ANTI JOIN ({views_sql()}) USING (user_id) WHERE behavior = 'pv' GROUP BY 1
    """).fetchall()
    actual = collect_sorted(new_visitors.approx_new_visitors(spark, data_dir))
    assert set(actual) <= set(exact)
    assert len(actual) >= len(exact) - 3


def test_known_viewers_filter_is_compact_and_misses_few_new_viewers(spark, tmp_path):
    path = str(tmp_path / "known")
    new_visitors.store_known_viewers(create_page_views_df(spark, 0, 200_000), path)
    new_viewers_df = new_visitors.find_new_viewers(
        create_page_views_df(spark, 100_000, 300_000), path
    )
    [(min_user_id, count)] = collect_sorted(
        new_viewers_df.agg(F.min("user_id"), F.count("*"))
    )
    assert min_user_id >= 200_000
    assert count >= 99_700
    assert sum(file.stat().st_size for file in list_data_files(path)) < 5 * 200_000


def test_frequent_category_sets(spark, data_dir, duck):
    views_query = views_sql("user_id", "category_id", "event_time")
    baskets = duck.sql(
        f"SELECT list(category_id) FROM ({views_query}) GROUP BY user_id, {EVENT_DATE_SQL}"
    ).fetchall()
    baskets_by_category = {}
    for basket_id, (categories,) in enumerate(baskets):
        for category in categories:
            baskets_by_category.setdefault(category, set()).add(basket_id)

    expected, itemsets = [], {
        (category,): basket_ids for category, basket_ids in baskets_by_category.items()
    }
    while itemsets:
        candidates = {
            (*itemset, category): basket_ids & baskets_by_category[category]
            for itemset, basket_ids in itemsets.items()
            for category in baskets_by_category
            if category > itemset[-1]
        }
        itemsets = {
            itemset: basket_ids
            for itemset, basket_ids in candidates.items()
            if len(basket_ids) >= max(5, len(baskets) / 200)
        }
        for itemset, basket_ids in itemsets.items():
            expected.append(
                (
                    ",".join(map(str, itemset)),
                    len(itemset),
                    len(basket_ids),
                    len(basket_ids) / len(baskets),
                )
            )
    assert collect_sorted(shopping.frequent_category_sets(spark, data_dir)) == sorted(
        expected
    )


@pytest.mark.parametrize(("users", "expected"), [(4, []), (5, [("-3,9", 2, 5, 1.0)])])
def test_category_set_requires_min_support_of_five_baskets(spark, users, expected):
    views = [
        shop_event(0, user, category=category)
        for user in range(users)
        for category in (9, -3, 9)
    ]
    assert (
        collect_sorted(
            shopping.mine_frequent_category_sets(
                make_df(spark, BEHAVIOR_EVENTS.schema, views)
            )
        )
        == expected
    )


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8])
def test_similar_items_have_exact_scores_and_high_recall_with_crawlers(
    spark, threshold
):
    rng = random.Random(6)
    audiences = {
        n: {-1, -2, *rng.sample(range(n // 6, n // 6 + 12), rng.randrange(12))}
        for n in range(120)
    }
    views = [
        shop_event(0, user, item) for item, users in audiences.items() for user in users
    ]
    expected = [
        (a, b, len(users_a & users_b), len(users_a & users_b) / len(users_a | users_b))
        for (a, users_a), (b, users_b) in combinations(audiences.items(), 2)
        if min(len(users_a), len(users_b)) >= 5
        and len(users_a & users_b) / len(users_a | users_b) >= threshold
    ]
    events_df = make_df(spark, BEHAVIOR_EVENTS.schema, views * 2)
    actual = collect_sorted(similar_items.find_similar_items(events_df, threshold))
    assert actual == sorted(set(actual) & set(expected))
    assert len(actual) >= 0.98 * len(expected)


def test_similar_items(spark, data_dir, duck):
    expected = duck.sql(similar_items.APPROX_SIMILAR_ITEMS_SQL).fetchall()
    actual = collect_sorted(similar_items.approx_similar_items(spark, data_dir))
    assert actual == sorted(set(actual) & set(expected))
    assert len(actual) >= 0.98 * len(expected)


def test_crawlers_do_not_cause_candidate_pair_explosion(spark):
    rng, num_items = random.Random(3), 1_500
    views = [
        (item, user)
        for item in range(num_items)
        for user in (*rng.sample(range(-40, 0), 5), 2 * item, 2 * item + 1)
    ]
    candidates_df = similar_items.find_candidate_pairs(
        make_df(spark, "item_id bigint, user_id bigint", views), 0.5, 5
    )
    # About half of all item pairs share a crawler.
    assert candidates_df.count() < 0.02 * num_items * (num_items - 1) / 2


def test_signatures_are_computed_only_for_matchable_items(spark):
    crawler_ids = range(-4, 0)
    matchable_audiences = {
        1: range(5),
        2: range(10),
        # Item 4 has too many viewers to enumerate its user pairs.
        3: range(100, 170),
        4: range(100, 230),
        # Items 5 and 6 have only crawlers in common.
        5: [*crawler_ids, 300],
        6: [*crawler_ids, 301],
        # Items 7 and 8 reach the similarity threshold only if crawlers are counted.
        7: [-1, -2, 310, 311, 312],
        8: [-1, -2, 310, 311, 313],
    }
    unmatchable_audiences = {
        item: [crawler_ids[item % 4], *range(4 * item, 4 * item + 5)]
        for item in range(1_000, 1_600)
    }
    views = [
        shop_event(0, user, item)
        for item, users in (matchable_audiences | unmatchable_audiences).items()
        for user in users
    ]
    with mock.patch.object(
        similar_items, "materialize", wraps=similar_items.materialize
    ) as materialize_spy:
        similar_pairs_df = similar_items.find_similar_items(
            make_df(spark, BEHAVIOR_EVENTS.schema, views)
        )
    assert collect_sorted(similar_pairs_df.drop("similarity")) == [
        (1, 2, 5),
        (3, 4, 70),
        (5, 6, 4),
        (7, 8, 4),
    ]
    [signatures_df] = [
        call.args[0]
        for call in materialize_spy.call_args_list
        if call.args[1] == "signatures"
    ]
    assert [
        item for (item,) in collect_sorted(signatures_df.select("item_id"))
    ] == sorted(matchable_audiences)


def test_stored_bitmaps_and_sketches_handle_late_data_and_duplicate_loads(
    spark, tmp_path
):
    monday_batch = [shop_event(5, user) for user in range(50)]
    tuesday_batch = [
        shop_event(86_399, 77),
        shop_event(86_399, 1),
        *(shop_event(86_400, user) for user in range(40, 60)),
    ]
    bitmaps_path = str(tmp_path / "bitmaps")
    reach_path = str(tmp_path / "reach")
    for batch in (monday_batch, tuesday_batch, tuesday_batch):
        bitmap_counts.store_hourly_bitmaps(
            make_df(spark, BEHAVIOR_EVENTS.schema, batch), bitmaps_path
        )
        sketches.store_daily_reach(
            make_df(spark, BEHAVIOR_EVENTS.schema, batch), reach_path
        )

    rollup_df = bitmap_counts.roll_up_bitmaps(spark.read.parquet(bitmaps_path)).filter(
        "grain != 'hour'"
    )
    assert [count for *_, count in collect_sorted(rollup_df)] == [51, 20, 61]
    estimates = collect_sorted(
        sketches.estimate_rolling_reach(spark.read.parquet(reach_path))
    )
    assert [metrics for _, _, *metrics in estimates] == [[52, 51, 51], [20, 20, 61]]


def test_rerunning_named_load_with_more_events_replaces_its_view_count(spark, tmp_path):
    for num_users in (2, 3):
        events_df = make_df(
            spark,
            BEHAVIOR_EVENTS.schema,
            [shop_event(0, user) for user in range(num_users)],
        )
        sketches.store_daily_reach(events_df, str(tmp_path / "reach"), load="morning")
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "reach")).select("page_views")
    ) == [(3,)]
