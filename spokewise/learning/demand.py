"""Forecast each station's daily departures."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    try_divide,
    when,
)

from spokewise.functions.times import is_weekend, timestamp_ntz_lit
from spokewise.plans.staging import stage

# Prior strength, in departures, for smoothing a station's weekend share toward the network-wide share.
_PRIOR_DEPARTURES = 6.0
# Lower bound on the time-decay weight, so that stale history still produces a forecast.
_MIN_WEIGHT = 1e-9


def _poisson_median(rate: Column) -> Column:
    """Approximate the Poisson median, the integer that minimises expected absolute error (Choi, 1994)."""
    return when(rate < 0.5, 0.0).otherwise(
        floor(rate + 1 / 3 - 0.02 / rate).cast("double")
    )


def forecast_departures(
    trips: DataFrame, first_day: date, days: int = 14, *, half_life_days: float = 14.0
) -> DataFrame:
    """Return ``forecast`` and ``actual`` departures per station and day, starting at ``first_day``.

    The forecast uses only earlier trips, weighted by exponential time decay. Each station's departures
    are split between weekdays and weekends by its historical share, smoothed toward the network-wide
    share where history is sparse. The forecast is the Poisson median of the resulting daily rate.
    """
    if days < 1:
        raise ValueError("days must be at least 1")
    last_day = first_day + timedelta(days=days - 1)
    daily_counts = stage(
        trips.where(col("started_at") < timestamp_ntz_lit(last_day + timedelta(days=1)))
        .groupBy(
            col("src").alias("station_id"), col("started_at").cast("date").alias("day")
        )
        .agg(count("*").alias("actual"))
    ).frame
    history = daily_counts.where(col("day") < lit(first_day))
    on_weekend = is_weekend("day")
    weight = greatest(
        F.pow(0.5, datediff(lit(first_day), "day") / half_life_days), lit(_MIN_WEIGHT)
    )

    def sum_by_day_type(value: Column) -> list[Column]:
        day_types = {"weekends": on_weekend, "workdays": ~on_weekend}
        return [
            coalesce(F.sum(when(condition, value)), lit(0.0)).alias(name)
            for name, condition in day_types.items()
        ]

    network_daily_counts = history.groupBy("day").agg(F.sum("actual").alias("actual"))
    weekend_days, workdays, weekend_trips, workday_trips = network_daily_counts.agg(
        *sum_by_day_type(weight), *sum_by_day_type(weight * col("actual"))
    ).first()

    volume = col("weekends") + col("workdays")
    if weekend_days and workdays:
        prior_share = weekend_trips / (weekend_trips + workday_trips)
        weekend_share = (col("weekends") + _PRIOR_DEPARTURES * prior_share) / (
            volume + _PRIOR_DEPARTURES
        )
        rate = volume * when(on_weekend, weekend_share / weekend_days).otherwise(
            (1 - weekend_share) / workdays
        )
    else:
        rate = try_divide(volume, lit(weekend_days + workdays))
    return (
        history.groupBy("station_id")
        .agg(*sum_by_day_type(weight * col("actual")))
        .withColumn("day", explode(sequence(lit(first_day), lit(last_day))))
        .join(
            daily_counts.where(col("day") >= lit(first_day)),
            ["station_id", "day"],
            "left",
        )
        .select("station_id", "day", "actual", _poisson_median(rate).alias("forecast"))
        .fillna(0, ["actual"])
    )
