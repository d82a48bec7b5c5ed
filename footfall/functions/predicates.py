"""Filter predicates shared across jobs. String comparisons are case- and whitespace-sensitive."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, date, datetime, time
from functools import reduce
from itertools import pairwise
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

# Behavior values for shop events.
VIEW = "pv"
CART = "cart"
FAVOURITE = "fav"
BUY = "buy"

# Behavior values for app-marketing events.
DOWNLOAD = "DOWNLOAD"
INSTALL = "INSTALL"
PURCHASE = "PURCHASE"
UNINSTALL = "UNINSTALL"

# URL patterns to exclude from rankings. The first matches stylesheets and scripts. The second is
# its over-escaped legacy form, which requires a literal backslash and so fails to exclude them.
ASSET_URLS = r"\.(css|js)\z"
LEGACY_ASSET_URLS = r"(?s)\\.(css|js)\z"

# Placeholder user ids that the access log records for anonymous requests.
_ANONYMOUS_USER_IDS = ("", "-")

_MAX_SKIPPED_GAPS = 16


def all_not_null(*columns: str) -> Column:
    """Match rows where all ``columns`` are non-null."""
    return reduce(and_, (col(name).isNotNull() for name in columns), lit(True))


def behavior_is(*behaviors: str) -> Column:
    """Match rows whose behavior is one of ``behaviors``."""
    return col("behavior").isin(*behaviors)


def behavior_is_not(behavior: str) -> Column:
    """Match rows whose behavior is null or differs from ``behavior``."""
    return ~col("behavior").eqNullSafe(behavior)


def is_view(*required_cols: str) -> Column:
    """Match shop view events with no nulls in ``required_cols``."""
    return behavior_is(VIEW) & all_not_null(*required_cols)


def is_page_request(*required_cols: str, skip_urls: str = ASSET_URLS) -> Column:
    """Match requests with a non-null event time, URL and ``required_cols``, excluding URLs matching ``skip_urls``."""
    return all_not_null("event_time", "url", *required_cols) & ~col("url").rlike(
        skip_urls
    )


def is_signed_in() -> Column:
    """Match requests with a non-null, non-anonymous user id."""
    return all_not_null("user_id") & ~col("user_id").isin(*_ANONYMOUS_USER_IDS)


def is_touchpoint() -> Column:
    """Match download and install events that can be attributed to a channel."""
    return behavior_is(DOWNLOAD, INSTALL) & all_not_null("channel")


def date_range_filter(dates: Iterable[date]) -> Column:
    """Build a bounded number of ``event_time`` ranges that cover the UTC ``dates`` and exclude the largest gaps.

    Unlike a filter on a derived date, range predicates are pushed down so Parquet can skip files and row groups.
    """
    sorted_dates = sorted(dates)
    if not sorted_dates:
        return lit(False)
    largest_gaps = sorted(pairwise(sorted_dates), key=lambda gap: gap[0] - gap[1])[
        :_MAX_SKIPPED_GAPS
    ]
    start_dates = sorted([sorted_dates[0], *(gap_end for _, gap_end in largest_gaps)])
    end_dates = sorted(
        [sorted_dates[-1], *(gap_start for gap_start, _ in largest_gaps)]
    )
    range_filters = (
        col("event_time").between(
            datetime.combine(start, time.min, UTC), datetime.combine(end, time.max, UTC)
        )
        for start, end in zip(start_dates, end_dates, strict=True)
    )
    return reduce(or_, range_filters)
