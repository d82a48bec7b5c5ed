"""Test that jobs which iterate, train models or branch on their data handle empty input."""

import pytest

from footfall.loads import archive, hourly_traffic, ingest, item_rankings
from footfall.models import (
    crawlers,
    forecast,
    purchase_propensity,
    recommendations,
    segments,
)
from footfall.plans import navigation, new_visitors, removal_effects, shopping
from footfall.streaming import bitmap_visitors, intake, traffic


@pytest.mark.parametrize(
    "query",
    [
        archive.behavior_archive_merge,
        hourly_traffic.hourly_traffic_upsert,
        ingest.behavior_ingest,
        item_rankings.hot_items_refresh,
        crawlers.automated_client_detection,
        forecast.page_view_forecast,
        purchase_propensity.purchase_propensity,
        recommendations.item_recommendations,
        segments.visitor_segments,
        navigation.url_pagerank,
        navigation.url_click_depth,
        navigation.visitor_identity_groups,
        new_visitors.approx_new_visitors,
        removal_effects.channel_removal_effects,
        shopping.frequent_category_sets,
        bitmap_visitors.bitmap_visitors_job,
        intake.topic_landing_stream,
        traffic.traffic_spike_alerts_stream,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
