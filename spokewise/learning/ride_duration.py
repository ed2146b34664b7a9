"""Predict ride duration from features available at the start of the ride."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, exp, greatest, least, lit, log, lower

from spokewise.functions.times import timestamp_ntz_lit
from spokewise.learning.linear import assemble_features, indicator, linear_score
from spokewise.learning.trip_features import (
    START_ATTRIBUTE_COLUMNS,
    add_start_attributes,
    estimate_station_positions,
    start_features,
)
from spokewise.operators.graph import remove_self_loops
from spokewise.plans.staging import stage


def predict_durations(
    trips: DataFrame, split_time: datetime, *, max_seconds: float = 10800
) -> DataFrame:
    """Train on one-way trips before ``split_time`` and return ``predicted_s`` for the later ones.

    Only trips with a positive duration of at most ``max_seconds`` are included. The model is linear in
    log duration, so bike and rider type have multiplicative effects and the fit targets the typical
    duration rather than the mean, which slow outliers would inflate. Predictions are null if there
    are no training trips.
    """
    valid_trips = remove_self_loops(trips).where(
        (col("duration_s") > 0) & (col("duration_s") <= max_seconds)
    )
    is_train = col("started_at") < timestamp_ntz_lit(split_time)
    train_trips = valid_trips.where(is_train)
    test_trips = valid_trips.where(~is_train)
    positions = estimate_station_positions(train_trips)
    if positions.rows:
        features = start_features() | {
            "casual": indicator(lower("member_casual") == "casual")
        }
        weighted_examples = stage(
            add_start_attributes(train_trips, positions)
            .groupBy(*START_ATTRIBUTE_COLUMNS, "member_casual")
            .agg(count("*").alias("count"), avg(log("duration_s")).alias("label"))
        )
        model = LinearRegression(solver="normal", weightCol="count", regParam=1e-4).fit(
            assemble_features(weighted_examples.frame, features)
        )
        predicted_seconds = greatest(
            least(exp(linear_score(model, features)), lit(max_seconds)), lit(1.0)
        )
        scored = add_start_attributes(test_trips, positions).withColumn(
            "predicted_s", predicted_seconds
        )
    else:
        scored = test_trips.withColumn("predicted_s", lit(None).cast("double"))
    return scored.select(
        "ride_id",
        "started_at",
        "src",
        "dst",
        col("duration_s").alias("actual_s"),
        "predicted_s",
    )
