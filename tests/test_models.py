"""Tests for the models: accuracy on held-out data and no leakage from after the training cutoff."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from footfall.functions.times import datetime_to_epoch_ms
from footfall.models import (
    crawlers,
    forecast,
    purchase_propensity,
    recommendations,
    segments,
    uninstall_risk,
)
from footfall.models.cutoffs import APP_CUTOFF, SHOP_CUTOFF
from footfall.plans.urls import HOT_URLS_SQL
from footfall.plans.visitors import DAILY_SITE_VISITORS_SQL
from footfall.sources.tables import ACCESS_EVENTS, BEHAVIOR_EVENTS, MARKETING_EVENTS
from footfall.sql_fragments import hour_end_sql, pages_sql, views_sql
from tests.support import (
    assert_matches_sql,
    timestamp_at,
    connect_duckdb,
    collect_sorted,
    make_df,
    epoch_ms_at,
    shop_event,
)

HOUR, DAY = 3_600, 86_400
BEFORE_CUTOFF_FILTER = f"event_time < '{SHOP_CUTOFF}'"


@pytest.fixture(scope="module")
def large_dir(samples):
    return str(samples / "sf0.1")


def compute_roc_auc(scores, labels):
    ranks = pd.Series(scores).rank().to_numpy()
    labels = np.asarray(labels)
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_purchase_propensity_meets_auc_and_calibration_thresholds(
    spark, data_dir, duck
):
    user_ids, past_event_counts, probabilities = zip(
        *collect_sorted(purchase_propensity.purchase_propensity(spark, data_dir)),
        strict=True,
    )
    ground_truth = duck.sql(f"""
        SELECT user_id, count(*) FILTER ({BEFORE_CUTOFF_FILTER}) AS past,
               count(*) FILTER (behavior = 'buy' AND NOT {BEFORE_CUTOFF_FILTER}) > 0 AS bought
        FROM behavior_events WHERE user_id IS NOT NULL GROUP BY 1 HAVING past > 0 ORDER BY 1
    """).df()
    assert (list(user_ids), list(past_event_counts)) == (
        ground_truth.user_id.tolist(),
        ground_truth.past.tolist(),
    )
    assert compute_roc_auc(probabilities, ground_truth.bought) > 0.75
    assert np.mean(probabilities) == pytest.approx(ground_truth.bought.mean(), abs=0.03)


def test_purchase_propensity_ignores_events_after_cutoff(spark, data_dir, tmp_path):
    pre_cutoff_df = BEHAVIOR_EVENTS.read(spark, data_dir).where(
        col("event_time") < SHOP_CUTOFF
    )
    purchase_propensity.train_purchase_model(
        pre_cutoff_df, SHOP_CUTOFF, str(tmp_path / "model")
    )
    pre_cutoff_scores = collect_sorted(
        purchase_propensity.score_shoppers(
            pre_cutoff_df, SHOP_CUTOFF, str(tmp_path / "model")
        )
    )
    full_data_scores = collect_sorted(
        purchase_propensity.purchase_propensity(spark, data_dir)
    )
    np.testing.assert_allclose(pre_cutoff_scores, full_data_scores, rtol=1e-9)


def test_uninstall_risk_meets_auc_threshold(spark, large_dir):
    user_ids, install_times, risks = zip(
        *collect_sorted(uninstall_risk.uninstall_risk(spark, large_dir)), strict=True
    )
    ground_truth = connect_duckdb(large_dir).execute(f"""
        WITH installs AS (
            SELECT user_id, min(event_ms) AS install_ms FROM marketing_events WHERE behavior = 'INSTALL' GROUP BY 1
        )
        SELECT user_id, install_ms,
               count(*) FILTER (behavior = 'UNINSTALL' AND event_ms - install_ms BETWEEN 1 AND 21600000) > 0 AS gone
        FROM installs JOIN marketing_events USING (user_id)
        WHERE install_ms >= {datetime_to_epoch_ms(APP_CUTOFF)} GROUP BY 1, 2 ORDER BY 1
    """).df()
    assert (list(user_ids), list(install_times)) == (
        ground_truth.user_id.tolist(),
        ground_truth.install_ms.tolist(),
    )
    assert compute_roc_auc(risks, ground_truth.gone) > 0.65


def test_uninstall_risk_ignores_events_after_install(spark, data_dir, tmp_path):
    model_path = str(tmp_path / "model")
    uninstall_risk.train_uninstall_model(
        MARKETING_EVENTS.read(spark, data_dir), APP_CUTOFF, model_path
    )
    identical_histories = [
        (user, behavior, "unheard of", epoch_ms_at(1))
        for user in "ab"
        for behavior in ("DOWNLOAD", "INSTALL")
    ]
    events = [
        *identical_histories,
        ("b", "UNINSTALL", "x", epoch_ms_at(2)),
        ("b", "DOWNLOAD", "x", epoch_ms_at(3)),
        ("c", "INSTALL", None, epoch_ms_at(1)),
    ]
    scored_df = uninstall_risk.score_installs(
        make_df(spark, MARKETING_EVENTS.schema, events), timestamp_at(0), model_path
    )
    risks = dict(collect_sorted(scored_df.drop("install_ms")))
    assert risks["a"] == risks["b"]
    assert 0 < risks["c"] < 1


def test_recommendations_outperform_popularity_baseline(spark, data_dir, duck):
    views_query = (
        f"SELECT DISTINCT user_id, item_id FROM ({views_sql('user_id', 'item_id')})"
    )
    train_pairs, holdout_pairs = (
        set(
            duck.sql(
                f"{views_query} WHERE {negation} {BEFORE_CUTOFF_FILTER}"
            ).fetchall()
        )
        for negation in ("", "NOT")
    )
    viewer_counts = Counter(item for _, item in train_pairs)
    items_by_popularity = sorted(
        viewer_counts, key=lambda item: (-viewer_counts[item], item)
    )
    users = sorted({user for user, _ in train_pairs})
    baseline_pairs = {
        pair
        for user in users
        for pair in [
            (user, i) for i in items_by_popularity if (user, i) not in train_pairs
        ][:10]
    }

    rows = collect_sorted(recommendations.item_recommendations(spark, data_dir))
    recommended_pairs = {(user, item) for user, _, item, _ in rows}
    assert [row[:2] for row in rows] == [
        (user, rank) for user in users for rank in range(1, 11)
    ]
    assert len(recommended_pairs - train_pairs) == len(rows)
    assert len(recommended_pairs & holdout_pairs) > 2 * len(
        baseline_pairs & holdout_pairs
    )


def test_recommendations_match_brute_force_scoring(spark, tmp_path):
    rng = random.Random(8)
    category_by_item = {item: rng.choice([None, 1, 2, 3]) for item in range(40)}
    train_pairs = {
        (user, item) for user in range(41) for item in rng.sample(range(40), user)
    }
    views = [
        shop_event(0, user, item, category=category_by_item[item])
        for user, item in train_pairs
    ] * 2 + [shop_event(9, 1, 99)]
    recommendations.train_recommender(
        make_df(spark, BEHAVIOR_EVENTS.schema, views),
        timestamp_at(9),
        str(tmp_path / "model"),
    )
    rows = collect_sorted(
        recommendations.recommend(spark, str(tmp_path / "model"), top=3)
    )

    viewer_counts = Counter(item for _, item in train_pairs)
    category_counts = Counter(category_by_item[item] for _, item in train_pairs)
    user_category_counts = Counter(
        (user, category_by_item[item]) for user, item in train_pairs
    )
    for user in range(1, 41):
        scores = {
            item: viewer_counts[item]
            * (
                user_category_counts[user, category] / category_counts[category]
                + 5 / len(train_pairs)
            )
            / (user + 5)
            for item, category in category_by_item.items()
            if (user, item) not in train_pairs
        }
        expected_top_scores = pytest.approx(sorted(scores.values(), reverse=True)[:3])
        assert [
            score for row_user, _, _, score in rows if row_user == user
        ] == expected_top_scores
        assert [
            scores[item] for row_user, _, item, _ in rows if row_user == user
        ] == expected_top_scores


def test_segments_have_low_within_cluster_variance(spark, data_dir, duck):
    rows = collect_sorted(segments.visitor_segments(spark, data_dir))
    count_exprs = ", ".join(
        f"count(*) FILTER (behavior = '{behavior}')"
        for behavior in ("pv", "cart", "fav", "buy")
    )
    expected = duck.sql(
        f"SELECT user_id, {count_exprs} FROM behavior_events WHERE user_id IS NOT NULL GROUP BY 1 ORDER BY 1"
    )
    assert [row[:5] for row in rows] == expected.fetchall()

    features = np.log1p([row[1:5] for row in rows])
    assignments = np.array([row[5] for row in rows])
    centroids = [features[assignments == segment].mean(axis=0) for segment in range(4)]
    squared_distances = np.array(
        [((features - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )
    assert (squared_distances.argmin(axis=0) == assignments).mean() > 0.99
    assert (
        np.choose(assignments, squared_distances).sum()
        < 0.4 * ((features - features.mean(axis=0)) ** 2).sum()
    )


def test_segment_centroids_and_sizes_are_written_for_small_input(spark, tmp_path):
    events = [
        shop_event(0, 1),
        shop_event(0, 2),
        shop_event(0, 3, behavior="share"),
        shop_event(0, None),
    ]
    assignments_df = segments.segment_shoppers(
        make_df(spark, BEHAVIOR_EVENTS.schema, events), str(tmp_path / "segments")
    )
    assert collect_sorted(assignments_df.select("user_id", "segment")) == [
        (1, 1),
        (2, 1),
        (3, 0),
    ]
    segment_rows = collect_sorted(
        spark.read.schema(segments.SEGMENTS_SCHEMA).parquet(str(tmp_path / "segments"))
    )
    assert segment_rows == [
        (0, 1, [0, 0, 0, 0]),
        (1, 2, pytest.approx([np.log(2), 0, 0, 0])),
    ]


def test_forecast_outperforms_mean_baseline(spark, large_dir):
    connection = connect_duckdb(large_dir)
    connection.register(
        "predicted", forecast.page_view_forecast(spark, large_dir).toArrow()
    )
    [(relative_mae, row_count)] = connection.sql(f"""
        WITH hours AS (
            SELECT category_id, {hour_end_sql()} AS window_end, count(*) AS n FROM ({views_sql()}) GROUP BY ALL
        ), level AS (
            SELECT category_id, sum(n) / 264 AS flat FROM hours
            WHERE {datetime_to_epoch_ms(SHOP_CUTOFF)} - window_end BETWEEN 0 AND 263 * 3600000 GROUP BY 1
        )
        SELECT sum(abs(forecast - coalesce(n, 0))) / sum(abs(flat - coalesce(n, 0))), count(*)
        FROM predicted JOIN level USING (category_id) LEFT JOIN hours USING (category_id, window_end)
    """).fetchall()
    assert row_count == 120 * 24
    assert relative_mae < 0.85


def test_forecast_captures_weekend_seasonality_and_ignores_spikes_and_future_events(
    spark,
):
    hourly_profile = [hour % 3 + 1 for hour in range(24)]
    views = [
        shop_event(day * DAY + hour * HOUR, category=category)
        for category in (0, 1)
        for day in range(12)
        for hour, base_views in enumerate(hourly_profile)
        for _ in range(base_views * (2 if day in (5, 6) else 1))
    ]
    views += [shop_event(5 * DAY), shop_event(12 * DAY, category=3)] * 500 + [
        shop_event(-999 * DAY, category=2)
    ]
    predictions = collect_sorted(
        forecast.forecast_page_views(
            make_df(spark, BEHAVIOR_EVENTS.schema, views), timestamp_at(12 * DAY)
        )
    )
    assert predictions == [
        (
            category,
            epoch_ms_at(12 * DAY + (hour + 1) * HOUR),
            pytest.approx(base_views * scale),
        )
        for category, scale in ((0, 2), (1, 2), (2, 0))
        for hour, base_views in enumerate(hourly_profile)
    ]


def test_flags_synthetic_crawlers_but_not_high_traffic_proxy(spark, samples):
    normal_df = ACCESS_EVENTS.read(spark, str(samples / "sf0.01"))
    request_intervals = {"fast": 0.5, "slow": 60}
    crawler_requests = [
        (ip, "-", timestamp_at(n * interval), "GET", f"/{n}")
        for ip, interval in request_intervals.items()
        for n in range(900)
    ]
    proxy_df = normal_df.withColumn("ip", lit("proxy"))
    scored_df = crawlers.detect_crawlers(
        normal_df.union(proxy_df).union(
            make_df(spark, ACCESS_EVENTS.schema, crawler_requests)
        )
    )
    flags = dict(collect_sorted(scored_df.select("ip", "is_automated")))
    assert (flags["fast"], flags["slow"], flags["proxy"]) == (True, True, False)
    assert sum(flags.values()) < 0.01 * len(flags)


def test_rankings_and_visitor_counts_exclude_exactly_the_flagged_ips(
    spark, data_dir, duck
):
    scored_df = crawlers.automated_client_detection(spark, data_dir)
    flagged_ips = [
        ip for (ip,) in collect_sorted(scored_df.where("is_automated").select("ip"))
    ]
    assert flagged_ips
    non_crawler_pages_sql = f"{pages_sql()} AND (ip IS NULL OR ip NOT IN {flagged_ips})"
    for query, sql in (
        (crawlers.hot_urls_without_crawlers, HOT_URLS_SQL),
        (crawlers.daily_visitors_without_crawlers, DAILY_SITE_VISITORS_SQL),
    ):
        assert_matches_sql(
            query(spark, data_dir),
            duck,
            sql.replace(pages_sql(), non_crawler_pages_sql),
        )
