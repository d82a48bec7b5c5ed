"""Purchase propensity model: the probability that each shopper buys in the next few days.

The model is trained on the latest period with known outcomes. Features are computed as of one prediction
horizon before the cutoff, and the label is whether the shopper bought between then and the cutoff. Events
at or after the cutoff are never used.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count_if,
    exp,
    floor,
    least,
    lit,
    log1p,
    when,
)

from footfall.functions.predicates import (
    BUY,
    CART,
    FAVOURITE,
    VIEW,
    behavior_is,
    all_not_null,
)
from footfall.functions.times import DAY, epoch_ms, datetime_to_epoch_ms
from footfall.models.classifier import train_classifier, with_probability
from footfall.models.cutoffs import SHOP_CUTOFF
from footfall.sources.scratch import new_scratch_path
from footfall.sources.tables import BEHAVIOR_EVENTS

_FEATURES = (
    "views",
    "saves",
    "buys",
    "recent_events",
    "active_days",
    "save_rate",
    "buy_rate",
    "idle",
    "tenure",
)
_LOOKBACK_DAYS = 7
# Rates are smoothed as if every shopper had this many extra events with no save or purchase.
_PRIOR_EVENTS = 10


def _build_shopper_features(
    events: DataFrame, cutoff: datetime, as_of_ms: int
) -> DataFrame:
    """Build features from events before ``as_of_ms``, labeled by whether a purchase followed before ``cutoff``."""
    age_days = (as_of_ms - epoch_ms()) / DAY
    is_past = age_days > 0
    in_lookback = is_past & (age_days < _LOOKBACK_DAYS)
    is_save = behavior_is(CART, FAVOURITE)
    is_buy = behavior_is(BUY)
    past_events = count_if(is_past)
    day_bit = call_function("shiftleft", lit(1), floor(age_days).cast("int"))
    return (
        events.filter(all_not_null("user_id") & (col("event_time") < cutoff))
        .groupBy("user_id")
        .agg(
            past_events.alias("past_events"),
            log1p(count_if(in_lookback & behavior_is(VIEW))).alias("views"),
            log1p(count_if(in_lookback & is_save)).alias("saves"),
            log1p(count_if(in_lookback & is_buy)).alias("buys"),
            log1p(F.sum(when(is_past, exp(-age_days)))).alias("recent_events"),
            log1p(bit_count(bit_or(when(in_lookback, day_bit).otherwise(0)))).alias(
                "active_days"
            ),
            (count_if(is_past & is_save) / (past_events + _PRIOR_EVENTS)).alias(
                "save_rate"
            ),
            (count_if(is_past & is_buy) / (past_events + _PRIOR_EVENTS)).alias(
                "buy_rate"
            ),
            log1p(least(F.min(when(is_past, age_days)), lit(_LOOKBACK_DAYS))).alias(
                "idle"
            ),
            log1p(least(F.max(age_days), lit(_LOOKBACK_DAYS))).alias("tenure"),
            (count_if(~is_past & is_buy) > 0).alias("bought"),
        )
        .filter(col("past_events") > 0)
    )


def train_purchase_model(
    events: DataFrame, cutoff: datetime, path: str, horizon_ms: int = 3 * DAY
) -> None:
    """Train on events before ``cutoff`` to predict a purchase within ``horizon_ms``, and save the model to ``path``."""
    train_classifier(
        _build_shopper_features(
            events, cutoff, datetime_to_epoch_ms(cutoff) - horizon_ms
        ),
        _FEATURES,
        "bought",
        path,
    )


def score_shoppers(events: DataFrame, cutoff: datetime, path: str) -> DataFrame:
    """Return ``user_id, past_events, probability`` for users with an event before ``cutoff``, using a saved model."""
    features = _build_shopper_features(events, cutoff, datetime_to_epoch_ms(cutoff))
    return with_probability(features, path, "probability").select(
        "user_id", "past_events", "probability"
    )


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each shopper's probability of buying within three days of ``SHOP_CUTOFF``."""
    events = BEHAVIOR_EVENTS.read(spark, data_dir)
    path = new_scratch_path(spark, "purchase-model")
    train_purchase_model(events, SHOP_CUTOFF, path)
    return score_shoppers(events, SHOP_CUTOFF, path)
