"""Uninstall risk model: the probability that an app user uninstalls soon, predicted at their first install."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log1p, struct, when

from footfall.functions.predicates import (
    DOWNLOAD,
    INSTALL,
    UNINSTALL,
    behavior_is,
    all_not_null,
)
from footfall.functions.times import HOUR, SECOND, datetime_to_epoch_ms
from footfall.models.classifier import train_classifier, with_probability
from footfall.models.cutoffs import APP_CUTOFF
from footfall.operators.joins import aggregate_with_details
from footfall.sources.scratch import new_scratch_path
from footfall.sources.tables import MARKETING_EVENTS

_FEATURES = (
    "install_channel",
    "downloads",
    "downloaded_again",
    "changed_channel",
    "hesitation",
)
_PREDICTION_HORIZON_MS = 6 * HOUR


def _build_install_features(events: DataFrame) -> DataFrame:
    """Build per-user features from events up to the first install, plus ``left_ms``, the next uninstall time."""
    event_ms = col("event_ms")
    install_ms = col("install.event_ms")
    history = aggregate_with_details(
        events.filter(
            all_not_null("user_id", "event_ms")
            & behavior_is(DOWNLOAD, INSTALL, UNINSTALL)
        ),
        ["user_id"],
        behavior_is(DOWNLOAD, UNINSTALL),
        ["behavior", "channel", "event_ms"],
        install=F.min(when(behavior_is(INSTALL), struct("event_ms", "channel"))),
    )
    is_prior_download = behavior_is(DOWNLOAD) & (event_ms <= install_ms)
    return (
        history.filter(all_not_null("install"))
        .groupBy(
            "user_id",
            install_ms.alias("install_ms"),
            col("install.channel").alias("install_channel"),
        )
        .agg(
            log1p(count_if(is_prior_download)).alias("downloads"),
            (count_if(is_prior_download) > 1).alias("downloaded_again"),
            (
                count_if(is_prior_download & (col("channel") != col("install.channel")))
                > 0
            ).alias("changed_channel"),
            log1p(
                F.min(when(is_prior_download, (install_ms - event_ms) / SECOND))
            ).alias("hesitation"),
            F.min(
                when(behavior_is(UNINSTALL) & (event_ms > install_ms), event_ms)
            ).alias("left_ms"),
        )
    )


def train_uninstall_model(
    events: DataFrame,
    cutoff: datetime,
    path: str,
    horizon_ms: int = _PREDICTION_HORIZON_MS,
) -> None:
    """Train on events before ``cutoff`` to predict an uninstall within ``horizon_ms``, and save the model to ``path``.

    Installs whose horizon has not ended before the cutoff are excluded, since their labels are not yet final.
    """
    horizon_end_ms = col("install_ms") + horizon_ms
    examples = (
        _build_install_features(
            events.filter(col("event_ms") < datetime_to_epoch_ms(cutoff))
        )
        .filter(horizon_end_ms < datetime_to_epoch_ms(cutoff))
        .withColumn("left", coalesce(col("left_ms") <= horizon_end_ms, lit(False)))
    )
    train_classifier(examples, _FEATURES, "left", path)


def score_installs(events: DataFrame, since: datetime, path: str) -> DataFrame:
    """Return ``user_id, install_ms, risk`` for users who first installed at or after ``since``, using a saved model."""
    installs = _build_install_features(events).filter(
        col("install_ms") >= datetime_to_epoch_ms(since)
    )
    return with_probability(installs, path, "risk").select(
        "user_id", "install_ms", "risk"
    )


def uninstall_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the six-hour uninstall probability for each user who first installs at or after ``APP_CUTOFF``."""
    events = MARKETING_EVENTS.read(spark, data_dir)
    path = new_scratch_path(spark, "uninstall-model")
    train_uninstall_model(events, APP_CUTOFF, path)
    return score_installs(events, APP_CUTOFF, path)
