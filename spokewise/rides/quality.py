"""Data quality checks for rides that would distort the station table or trip duration metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, when

from spokewise.functions.geo import haversine_km
from spokewise.plans.joins import lookup_join
from spokewise.plans.staging import stage
from spokewise.rides.network import (
    StationNetwork,
    count_votes,
    resolve_stations,
    sightings,
)


def sighting_conflicts(trips: DataFrame) -> DataFrame:
    """Return stations with conflicting names or positions across trips, with metrics on how much they differ."""
    observation_counts = stage(count_votes(sightings(trips))).frame
    conflicting_stations = resolve_stations(observation_counts).where(
        col("votes") < col("sightings")
    )
    canonical_values = conflicting_stations.selectExpr(
        "id",
        "name AS chosen_name",
        "lat AS chosen_lat",
        "lng AS chosen_lng",
        "votes / sightings AS agreement",
    )
    return (
        lookup_join(observation_counts, canonical_values, ["id"])
        .groupBy("id", "chosen_name", "agreement")
        .agg(
            count("*").alias("variants"),
            count_distinct("name").alias("names"),
            F.max(haversine_km("chosen_lat", "chosen_lng", "lat", "lng")).alias(
                "max_offset_km"
            ),
        )
        .selectExpr(
            "id AS station_id",
            "chosen_name AS name",
            "variants",
            "names",
            "agreement",
            "max_offset_km",
        )
    )


def implausible_trips(
    network: StationNetwork, *, max_seconds: float = 86400, max_kmh: float = 50
) -> DataFrame:
    """Return trips whose duration is ``not_positive`` or ``too_long``, or whose speed is ``too_fast``."""
    duration_s = col("duration_s")
    reason = (
        when(duration_s <= 0, "not_positive")
        .when(duration_s > max_seconds, "too_long")
        .when(col("speed_kmh") > max_kmh, "too_fast")
    )
    return (
        network.with_stations(
            network.trips.select("ride_id", "started_at", "src", "dst", "duration_s")
        )
        .select("ride_id", "started_at", "src", "dst", "duration_s", "distance_km")
        .withColumn(
            "speed_kmh", when(duration_s > 0, col("distance_km") * 3600 / duration_s)
        )
        .withColumn("reason", reason)
        .where(isnotnull("reason"))
    )
