"""Classify riders as casual or member from their trip features."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from spokewise.functions.times import timestamp_ntz_lit
from spokewise.learning.linear import assemble_features, indicator, predict_probability
from spokewise.learning.trip_features import (
    START_ATTRIBUTE_COLUMNS,
    quantized_log,
    cyclical_hour_features,
    add_start_attributes,
    estimate_station_positions,
    start_features,
)
from spokewise.plans.staging import Staged, stage

_ATTRIBUTE_COLUMNS = (
    *START_ATTRIBUTE_COLUMNS,
    "is_round_trip",
    "log_speed",
    "log_minutes",
)
_TYPICAL_SPEED_KMH = 8.0


def _clamp(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))


def _add_trip_attributes(trips: DataFrame, positions: Staged) -> DataFrame:
    """Add the start attributes, a round-trip flag, and log speed (or log duration if speed is unavailable)."""
    seconds = col("duration_s")
    has_speed = (col("km") > 0) & (seconds > 0)
    return add_start_attributes(trips, positions).withColumns(
        {
            "is_round_trip": col("src") == col("dst"),
            "log_speed": when(
                has_speed,
                quantized_log(
                    _clamp(col("km") * 3600 / seconds, 3.0, 25.0) / _TYPICAL_SPEED_KMH
                ),
            ),
            "log_minutes": when(has_speed, 0.0).otherwise(
                quantized_log(_clamp(seconds / 60, 1.0, 180.0))
            ),
        }
    )


def _build_features() -> dict[str, Column]:
    features = start_features()
    log_speed = coalesce("log_speed", lit(0.0))
    return {
        **features,
        **{
            f"weekend_{name}": features["weekend"] * hour_feature
            for name, hour_feature in cyclical_hour_features().items()
        },
        "round_trip": indicator(col("is_round_trip")),
        "speed": log_speed,
        "speed_squared": log_speed * log_speed,
        "no_speed": indicator(isnull("log_speed")),
        "duration": col("log_minutes"),
    }


def score_casual_riders(trips: DataFrame, split_time: datetime) -> DataFrame:
    """Train on labelled trips before ``split_time`` and return ``casual_probability`` for all other trips.

    A trip is labelled if ``member_casual`` is exactly ``member`` or ``casual``. The probability is null
    unless the training set contains both classes.
    """
    is_casual = col("member_casual") == "casual"
    is_labelled = col("member_casual").isin("member", "casual") & isnotnull(
        "member_casual"
    )
    is_train = is_labelled & (col("started_at") < timestamp_ntz_lit(split_time))
    train_trips = trips.where(is_train)
    trips_to_score = trips.where(~is_train)
    positions = estimate_station_positions(train_trips)
    weighted_examples = stage(
        _add_trip_attributes(train_trips, positions)
        .groupBy(*_ATTRIBUTE_COLUMNS, indicator(is_casual).alias("label"))
        .count(),
        both_labels=F.min("label") < F.max("label"),
    )
    if weighted_examples.metrics["both_labels"]:
        features = _build_features()
        estimator = LogisticRegression(
            weightCol="count", regParam=1e-3, maxIter=20, tol=1e-4
        )
        model = estimator.fit(assemble_features(weighted_examples.frame, features))
        trips_to_score = _add_trip_attributes(trips_to_score, positions)
        probability = predict_probability(model, features)
    else:
        probability = lit(None).cast("double")
    return trips_to_score.select(
        "ride_id",
        "started_at",
        "member_casual",
        probability.alias("casual_probability"),
    )
