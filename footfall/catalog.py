"""Registry of the functions exposed as CLI commands."""

from footfall.loads import archive, hourly_traffic, ingest, item_rankings, publish
from footfall.models import (
    crawlers,
    forecast,
    purchase_propensity,
    recommendations,
    segments,
    uninstall_risk,
)
from footfall.plans import (
    attribution,
    bitmap_counts,
    channels,
    items,
    lateness,
    line_quality,
    navigation,
    new_visitors,
    removal_effects,
    shopping,
    similar_items,
    sketches,
    urls,
    visitors,
)
from footfall.streaming import (
    bitmap_visitors,
    clients,
    intake,
    marketing,
    rankings,
    shoppers,
    traffic,
)

STREAMS = (
    rankings.run_hot_items,
    rankings.run_hot_items_from_topic,
    rankings.run_hot_urls,
    traffic.run_page_views,
    traffic.run_unique_visitors,
    traffic.run_estimated_visitors,
    traffic.run_day_to_date_traffic,
    traffic.run_traffic_spike_alerts,
    bitmap_visitors.run_bitmap_visitors,
    bitmap_visitors.run_repeat_views,
    marketing.run_channel_counts,
    marketing.run_install_state,
    shoppers.run_visitor_sessions,
    shoppers.run_view_purchase_match,
    shoppers.run_abandoned_carts,
    clients.run_client_burst_alerts,
    intake.run_topic_landing,
    intake.run_behavior_dedup,
)

LOADS = (
    publish.run_publish,
    ingest.run_behavior_ingest,
    ingest.run_access_log_ingest,
    archive.run_archive_copy,
    archive.run_archive_merge,
    hourly_traffic.run_hourly_traffic,
    item_rankings.run_rankings_build,
    item_rankings.run_rankings_refresh,
)

ANALYSES = (
    items.item_view_counts,
    items.hot_items,
    items.hot_items_report,
    items.hot_items_by_visitors,
    items.hot_items_per_category,
    items.trending_items,
    items.hot_item_streaks,
    items.hot_item_purchases,
    urls.url_request_counts,
    urls.hot_urls,
    urls.hot_urls_report,
    urls.hot_urls_as_written,
    urls.hot_url_ranking_changes,
    visitors.page_views_backfill,
    visitors.unique_visitors_backfill,
    visitors.sliding_unique_visitors,
    visitors.daily_site_visitors,
    visitors.category_traffic_rollup,
    visitors.new_and_returning_visitors,
    visitors.visitor_retention,
    bitmap_counts.hourly_traffic_summary,
    bitmap_counts.running_unique_visitors,
    bitmap_counts.repeat_views_backfill,
    bitmap_counts.bitmap_size_accuracy,
    bitmap_counts.visitor_bitmap_rollup,
    channels.channel_counts,
    channels.channel_share_ranking,
    channels.channel_behavior_counts,
    channels.channel_installed_base,
    attribution.channel_funnel,
    attribution.purchase_channel_attribution,
    removal_effects.channel_removal_effects,
    shopping.category_purchase_funnel,
    shopping.items_viewed_next,
    shopping.frequent_category_sets,
    similar_items.approx_similar_items,
    navigation.landing_and_exit_pages,
    navigation.url_pagerank,
    navigation.url_click_depth,
    navigation.visitor_identity_groups,
    line_quality.behavior_line_validation,
    lateness.item_counts_late_drop,
    lateness.late_requests,
    lateness.watermark_delay_losses,
    new_visitors.approx_new_visitors,
    sketches.approx_rolling_category_reach,
    sketches.approx_heavy_urls,
    sketches.approx_delivery_lag_quantiles,
    sketches.approx_channel_overlap,
    recommendations.item_recommendations,
    purchase_propensity.purchase_propensity,
    uninstall_risk.uninstall_risk,
    segments.visitor_segments,
    forecast.page_view_forecast,
    crawlers.automated_client_detection,
    crawlers.hot_urls_without_crawlers,
    crawlers.daily_visitors_without_crawlers,
)

MODEL_STEPS = (
    recommendations.train_recommender,
    recommendations.recommend,
    purchase_propensity.train_purchase_model,
    purchase_propensity.score_shoppers,
    uninstall_risk.train_uninstall_model,
    uninstall_risk.score_installs,
    segments.segment_shoppers,
    forecast.forecast_page_views,
    bitmap_counts.store_hourly_bitmaps,
    bitmap_counts.roll_up_bitmaps,
    sketches.store_daily_reach,
    sketches.estimate_rolling_reach,
    new_visitors.store_known_viewers,
    new_visitors.find_new_viewers,
    marketing.current_install_state,
)
