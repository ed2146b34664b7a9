"""Attributes available at the start of a trip, and the numeric features derived from them.

Attributes are bucketed so that many trips share the same values. Models then train on the distinct
combinations, weighted by their counts, which takes one scan regardless of the number of trips.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    hour,
    isnull,
    lit,
    log,
    rint,
    sin,
    when,
)

from spokewise.functions.times import is_weekend
from spokewise.learning.linear import indicator
from spokewise.plans.joins import join_vertex_attributes
from spokewise.plans.staging import Staged, stage
from spokewise.rides.network import (
    edge_distance_km,
    count_votes,
    resolve_stations,
    sightings,
)

START_ATTRIBUTE_COLUMNS = ("log_km", "is_electric", "is_docked", "on_weekend", "hour")

# Distances above this threshold indicate invalid coordinates rather than a real ride.
_MAX_PLAUSIBLE_KM = 100.0
# Distance offset that accounts for undocking and docking overhead and avoids log(0).
_DOCKING_KM = 0.1
_LOG_STEP = 0.04
_DAILY_HARMONICS = (1, 2, 3)


def quantized_log(value: Column) -> Column:
    """Return the natural logarithm, quantized into buckets about four percent wide."""
    return rint(log(value) / _LOG_STEP) * _LOG_STEP


def estimate_station_positions(train_trips: DataFrame) -> Staged:
    """Estimate station coordinates from the training trips only."""
    return stage(
        resolve_stations(count_votes(sightings(train_trips))).select("id", "lat", "lng")
    )


def add_start_attributes(trips: DataFrame, positions: Staged) -> DataFrame:
    """Add ``km`` (null if implausible) and the columns in ``START_ATTRIBUTE_COLUMNS``.

    Stations not seen in training fall back to the trip's own coordinates.
    """
    trips_with_coords = join_vertex_attributes(trips, positions, "left").withColumns(
        {
            f"{endpoint}_{axis}": coalesce(
                f"{endpoint}_{axis}", f"{trip_prefix}_{axis}"
            )
            for endpoint, trip_prefix in (("src", "start"), ("dst", "end"))
            for axis in ("lat", "lng")
        }
    )
    km = when(col("km") <= _MAX_PLAUSIBLE_KM, col("km"))
    return trips_with_coords.select(
        *trips.columns, edge_distance_km().alias("km")
    ).withColumns(
        {
            "km": km,
            "log_km": quantized_log(km + _DOCKING_KM),
            "is_electric": col("rideable_type").startswith("electric"),
            "is_docked": col("rideable_type").startswith("docked"),
            "on_weekend": is_weekend("started_at"),
            "hour": hour("started_at"),
        }
    )


def cyclical_hour_features() -> dict[str, Column]:
    """Encode the ``hour`` of the day as sine and cosine harmonics."""
    angle = col("hour") * (2 * math.pi / 24)
    return {
        f"{trig_fn.__name__}_{n}": trig_fn(n * angle)
        for trig_fn in (sin, cos)
        for n in _DAILY_HARMONICS
    }


def start_features() -> dict[str, Column]:
    """Return non-null feature expressions derived from ``START_ATTRIBUTE_COLUMNS``."""
    return {
        "length": coalesce("log_km", lit(0.0)),
        "length_unknown": indicator(isnull("log_km")),
        "electric": indicator(col("is_electric")),
        "docked": indicator(col("is_docked")),
        "weekend": indicator(col("on_weekend")),
        **cyclical_hour_features(),
    }
