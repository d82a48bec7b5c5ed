"""Hourly page view forecasts per category for the next day.

A forecast is the site's typical traffic at that hour of the day, scaled by a weekday or weekend factor and
multiplied by the category's share. Site-level figures are medians, and each category's busiest day is capped
at its second busiest, so the forecast is robust to spikes and outages.
"""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    get,
    lit,
    posexplode,
    sort_array,
    when,
)

from footfall.functions.predicates import is_view
from footfall.functions.times import (
    DAY,
    HOUR,
    epoch_ms,
    floor_div,
    datetime_to_epoch_ms,
)
from footfall.models.cutoffs import SHOP_CUTOFF
from footfall.sources.scratch import materialize, materialize_measured
from footfall.sources.tables import BEHAVIOR_EVENTS

_HOURS_PER_DAY = DAY // HOUR


def forecast_page_views(
    events: DataFrame, cutoff: datetime, lookback_days: int = 28
) -> DataFrame:
    """Return ``category_id, window_end, forecast`` for the 24 hours from ``cutoff``, per previously viewed category."""
    start_ms = datetime_to_epoch_ms(cutoff)
    hour_index = floor_div(epoch_ms() - start_ms, HOUR) + lookback_days * _HOURS_PER_DAY
    hourly_views = materialize(
        events.filter(is_view("category_id") & (col("event_time") < cutoff))
        .groupBy("category_id", when(hour_index >= 0, hour_index).alias("slot"))
        .agg(count_if(hour_index >= 0).alias("views")),
        "category-hours",
    )
    # Site-wide view count for each hour of the lookback window.
    site_views = np.zeros(lookback_days * _HOURS_PER_DAY)
    for index, views in (
        hourly_views.filter(col("slot").isNotNull())
        .groupBy("slot")
        .sum("views")
        .collect()
    ):
        site_views[index] = views

    category_views, metrics = materialize_measured(
        _winsorized_category_views(hourly_views), "category-views", total=F.sum("views")
    )
    hourly_factors = _forecast_site_views(site_views, start_ms) / (
        metrics["total"] or 1
    )
    return category_views.select(
        "*", posexplode(lit(hourly_factors.tolist())).alias("hour", "factor")
    ).select(
        "category_id",
        ((col("hour") + 1).cast("long") * HOUR + start_ms).alias("window_end"),
        (col("views") * col("factor")).alias("forecast"),
    )


def _winsorized_category_views(hourly_views: DataFrame) -> DataFrame:
    """Sum each category's views over the lookback window, capping its busiest day at its second busiest."""
    daily_views = hourly_views.groupBy(
        "category_id", floor_div(col("slot"), _HOURS_PER_DAY)
    ).agg(F.sum("views").alias("views"))
    sorted_views = sort_array(collect_list("views"), asc=False)
    excess = coalesce(get(sorted_views, 0) - get(sorted_views, 1), lit(0))
    return daily_views.groupBy("category_id").agg(
        (F.sum("views") - excess).alias("views")
    )


def _forecast_site_views(site_views: np.ndarray, start_ms: int) -> np.ndarray:
    """Forecast the next 24 hourly totals from the history ending at ``start_ms``, ignoring days with no views."""
    hour_starts = (
        start_ms + HOUR * np.arange(-len(site_views), _HOURS_PER_DAY)
    ).astype("datetime64[ms]")
    is_weekday = np.is_busday(hour_starts.astype("datetime64[D]")).reshape(
        -1, _HOURS_PER_DAY
    )
    views_by_day = site_views.reshape(-1, _HOURS_PER_DAY)
    has_views = views_by_day.any(axis=1)
    if not has_views.any():
        return np.zeros(_HOURS_PER_DAY)
    history = views_by_day[has_views]
    history_is_weekday = is_weekday[:-1][has_views]
    hourly_profile = np.median(history, axis=0)

    def day_type_factor(weekday: bool) -> float:
        mask = (history_is_weekday == weekday) & (hourly_profile > 0)
        return (
            np.median(
                history[mask] / np.broadcast_to(hourly_profile, history.shape)[mask]
            )
            if mask.any()
            else 1.0
        )

    return hourly_profile * np.where(
        is_weekday[-1], day_type_factor(True), day_type_factor(False)
    )


def page_view_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly page views per category for the day starting at ``SHOP_CUTOFF``."""
    return forecast_page_views(BEHAVIOR_EVENTS.read(spark, data_dir), SHOP_CUTOFF)
