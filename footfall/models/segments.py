"""Shopper segmentation using k-means on view, cart, favourite and purchase counts."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    count_if,
    log1p,
)

from footfall.functions.predicates import (
    BUY,
    CART,
    FAVOURITE,
    VIEW,
    behavior_is,
    all_not_null,
)
from footfall.sources.scratch import materialize, materialize_measured, new_scratch_path
from footfall.sources.tables import BEHAVIOR_EVENTS

SEGMENTS_SCHEMA = "segment int, users bigint, centre array<double>"

_BEHAVIOR_COUNT_COLUMNS = {
    "page_views": VIEW,
    "carts": CART,
    "favs": FAVOURITE,
    "purchases": BUY,
}


def segment_shoppers(
    events: DataFrame, path: str, segments: int = 4, attempts: int = 3
) -> DataFrame:
    """Return each shopper's four behavior counts and ``segment``, numbered in ascending order of page views.

    The feature vector is the log1p of each count. The lowest-cost of ``attempts`` k-means runs is kept,
    and its segment sizes and centroids are written to the new directory ``path``.
    """
    counts = (
        count_if(behavior_is(behavior)).alias(name)
        for name, behavior in _BEHAVIOR_COUNT_COLUMNS.items()
    )
    shoppers = materialize(
        events.filter(all_not_null("user_id")).groupBy("user_id").agg(*counts),
        "shoppers",
    )
    assigned = shoppers.withColumn(
        "segment", _nearest_centroid(_fit_centroids(shoppers, segments, attempts))
    )
    centroid = array(*(avg(log1p(name)) for name in _BEHAVIOR_COUNT_COLUMNS))
    assigned.groupBy("segment").agg(
        count("*").alias("users"), centroid.alias("centre")
    ).write.parquet(path)
    return assigned


def _fit_centroids(
    shoppers: DataFrame, segments: int, attempts: int
) -> list[list[float]]:
    """Fit k-means on distinct points weighted by shopper count, which gives the same result from far fewer rows."""
    features = array_to_vector(array(*map(log1p, _BEHAVIOR_COUNT_COLUMNS)))
    weighted = (
        shoppers.groupBy(*_BEHAVIOR_COUNT_COLUMNS)
        .count()
        .select("count", features.alias("features"))
    )
    points, metrics = materialize_measured(weighted, "points", points=count("*"))
    if metrics["points"] <= segments:
        return sorted(row.features.toArray().tolist() for row in points.collect()) or [
            [0.0] * len(_BEHAVIOR_COUNT_COLUMNS)
        ]
    kmeans = KMeans(k=segments, weightCol="count", maxIter=100, tol=1e-3)
    models = (kmeans.setSeed(seed).fit(points) for seed in range(attempts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    distances = array(
        *(
            sum(
                (log1p(name) - value) ** 2
                for name, value in zip(_BEHAVIOR_COUNT_COLUMNS, centroid, strict=True)
            )
            for centroid in centroids
        )
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shopper's behavior counts and assignment to one of four segments."""
    return segment_shoppers(
        BEHAVIOR_EVENTS.read(spark, data_dir), new_scratch_path(spark, "segments")
    )
