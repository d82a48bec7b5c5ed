"""Unsupervised crawler detection, which scores each IP address against a baseline fitted on all addresses.

Three signals are each expressed as a z-score: an address's peak request rate, the number of distinct pages
it requests, and how rarely it loads the static assets (style sheets and scripts) that a browser would.
The score is the median of the three, so at least two must be high to flag an address. Request rate and page
count are normalized per signed-in account, which avoids false positives on office proxies.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    log1p,
    percentile_approx,
    sort_array,
    sqrt,
    when,
)

from footfall.functions.predicates import (
    ASSET_URLS,
    all_not_null,
    is_page_request,
    is_signed_in,
)
from footfall.functions.times import MINUTE, epoch_ms, floor_to
from footfall.plans.urls import rank_urls
from footfall.plans.visitors import count_site_visitors
from footfall.sources.scratch import materialize
from footfall.sources.tables import ACCESS_EVENTS

# The standard outlier threshold for robust z-scores (Iglewicz and Hoaglin, 1993).
CRAWLER_SCORE_THRESHOLD = 3.5

# In a normal distribution, this quantile lies one standard deviation above the median.
_ONE_SIGMA_QUANTILE = 0.8413
# Lower bound on the log-scale spread, so that small differences among near-identical addresses do not inflate z-scores.
_MIN_SPREAD = 0.3


@dataclass(frozen=True)
class TrafficBaseline:
    """Baseline statistics for typical addresses. ``speed`` and ``coverage`` are log-scale (median, spread) pairs."""

    speed: tuple[float, float]
    coverage: tuple[float, float]
    asset_share: float


def profile_addresses(requests: DataFrame) -> DataFrame:
    """Compute ``requests, assets, peak_per_minute`` and distinct ``pages`` and ``accounts`` counts per IP address."""
    valid_requests = requests.filter(all_not_null("ip", "event_time"))
    rates = (
        valid_requests.groupBy("ip", floor_to(epoch_ms(), MINUTE))
        .agg(
            count("*").alias("requests"),
            count_if(col("url").rlike(ASSET_URLS)).alias("assets"),
        )
        .groupBy("ip")
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("assets").alias("assets"),
            F.max("requests").alias("peak_per_minute"),
        )
    )
    distinct_counts = valid_requests.groupBy("ip").agg(
        count_distinct(when(is_page_request(), col("url"))).alias("pages"),
        count_distinct(when(is_signed_in(), col("user_id"))).alias("accounts"),
    )
    return rates.join(distinct_counts, "ip")


def _log_per_account(col_name: str) -> Column:
    return log1p(col(col_name) / greatest("accounts", lit(1)))


def fit_baseline(profiles: DataFrame) -> TrafficBaseline:
    """Fit the traffic baseline. Addresses are weighted equally, so a few high-volume crawlers cannot skew it."""
    speed, coverage, asset_share = profiles.agg(
        percentile_approx(
            _log_per_account("peak_per_minute"), [0.5, _ONE_SIGMA_QUANTILE]
        ),
        percentile_approx(_log_per_account("pages"), [0.5, _ONE_SIGMA_QUANTILE]),
        avg(col("assets") / col("requests")),
    ).first()

    def median_and_spread(quantiles: list[float] | None) -> tuple[float, float]:
        median, upper_quantile = quantiles or (0.0, 0.0)
        return median, max(upper_quantile - median, _MIN_SPREAD)

    return TrafficBaseline(
        median_and_spread(speed), median_and_spread(coverage), asset_share or 0.0
    )


def score_addresses(
    profiles: DataFrame,
    baseline: TrafficBaseline,
    threshold: float = CRAWLER_SCORE_THRESHOLD,
) -> DataFrame:
    """Add ``score`` and ``is_automated`` to address profiles."""

    def z_score(col_name: str, median: float, spread: float) -> Column:
        return (_log_per_account(col_name) - median) / spread

    expected_assets = col("requests") * baseline.asset_share
    signals = array(
        z_score("peak_per_minute", *baseline.speed),
        z_score("pages", *baseline.coverage),
        (expected_assets - col("assets"))
        / sqrt(greatest(expected_assets * (1 - baseline.asset_share), lit(1))),
    )
    scored = profiles.withColumn("score", sort_array(signals)[1])
    return scored.withColumn("is_automated", col("score") >= threshold)


def detect_crawlers(requests: DataFrame) -> DataFrame:
    """Profile each address with a timestamped request, and score it against a baseline fitted on the same data."""
    profiles = materialize(profile_addresses(requests), "address-profiles")
    return score_addresses(profiles, fit_baseline(profiles))


def exclude_crawlers(requests: DataFrame) -> DataFrame:
    """Filter out requests from addresses flagged as crawlers."""
    crawler_ips = materialize(
        detect_crawlers(requests).filter("is_automated").select("ip"), "crawlers"
    )
    return requests.join(crawler_ips, "ip", "left_anti")


def automated_client_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile, score and crawler flag for each IP address."""
    return detect_crawlers(ACCESS_EVENTS.read(spark, data_dir))


def hot_urls_without_crawlers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most requested pages per ten-minute sliding window, excluding crawler traffic."""
    return rank_urls(exclude_crawlers(ACCESS_EVENTS.read(spark, data_dir)))


def daily_visitors_without_crawlers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the website's daily request and visitor counts, excluding crawler traffic."""
    return count_site_visitors(exclude_crawlers(ACCESS_EVENTS.read(spark, data_dir)))
