"""Transformations shared by the batch and streaming visitor counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from footfall.functions.predicates import is_view
from footfall.functions.times import hour_end
from footfall.operators.sequences import explode_range

# Tag for views whose visitor was already counted.
REPEAT_TAG = "duplicated"


def aggregate_hourly_viewers(events: DataFrame) -> DataFrame:
    """Return ``window_end, user_id, views, first_view`` per UTC hour and user, including null user ids."""
    return (
        events.filter(is_view("event_time"))
        .groupBy(hour_end().alias("window_end"), "user_id")
        .agg(count("*").alias("views"), F.min("event_time").alias("first_view"))
    )


def explode_repeat_views(viewers: DataFrame) -> DataFrame:
    """Explode each ``window_end, user_id, repeats`` row into ``repeats`` rows of ``window_end, user_id, tag``."""
    exploded = explode_range(
        viewers.select("window_end", "user_id", "repeats"),
        lit(1),
        col("repeats"),
        "copy",
    )
    return exploded.select(
        "window_end", col("user_id").cast("string"), lit(REPEAT_TAG).alias("tag")
    )
