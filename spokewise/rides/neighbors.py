"""Distances and minimum trip durations between stations directly connected by a trip."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, stack, struct

from spokewise.operators.graph import (
    Message,
    aggregate_messages,
    symmetrize_edges,
    endpoints,
    incident_edges,
    canonicalize_edges,
    remove_self_loops,
)
from spokewise.plans.ranking import top_k
from spokewise.plans.staging import stage
from spokewise.rides.network import StationNetwork


def incident_trips(trips: DataFrame, anchor: str) -> DataFrame:
    """Return trips between the anchor and another station, with their direction relative to the anchor."""
    anchor_trips = incident_edges(trips, anchor)
    return anchor_trips.select(
        "ride_id", "direction", col("id").alias("neighbor_id"), "started_at", "ended_at"
    )


def anchor_neighbors(network: StationNetwork, anchor: str) -> DataFrame:
    """Return the distance, trip count and minimum duration, in either direction, for each neighbor of the anchor.

    Zero and negative durations are included; filter the rides first to exclude them.
    """
    pairs = stage(
        incident_edges(network.trips, anchor)
        .groupBy(col("id").alias("dst"))
        .agg(count("*").alias("trips"), F.min("duration_s").alias("duration_s"))
        .withColumn("src", lit(anchor))
    )
    enriched_pairs = network.with_stations(
        pairs.frame, network.stations_among(pairs.shrink(endpoints))
    )
    return enriched_pairs.selectExpr(
        "dst AS station_id", "dst_name AS name", "distance_km", "trips", "duration_s"
    )


def nearest_station(network: StationNetwork, anchor: str) -> DataFrame:
    """Return the anchor's nearest neighbor by ``distance`` and by ``duration``, or no rows if it has none."""
    measures = stack(
        lit(2), lit("distance"), "distance_km", lit("duration"), "duration_s"
    )
    scored_neighbors = anchor_neighbors(network, anchor).select(
        "*", measures.alias("measure", "score")
    )
    nearest = top_k(scored_neighbors, ["measure"], ["score", "station_id"], 1)
    return nearest.select("measure", "station_id", "name", "distance_km", "duration_s")


def nearest_neighbors(network: StationNetwork) -> DataFrame:
    """Return each station's nearest neighbor by distance and by duration, breaking ties by smallest id."""
    pairs = canonicalize_edges(remove_self_loops(network.trips)).groupBy("src", "dst")
    enriched_pairs = network.with_stations(
        pairs.agg(F.min("duration_s").alias("duration_s"))
    )
    nearest = (
        symmetrize_edges(
            enriched_pairs.select("src", "dst", "distance_km", "duration_s")
        )
        .groupBy("src")
        .agg(
            F.min(struct("distance_km", "dst")).alias("nearest"),
            F.min(struct("duration_s", "dst")).alias("quickest"),
        )
    )
    return nearest.selectExpr(
        "src AS station_id",
        "nearest.dst AS nearest_id",
        "nearest.distance_km AS nearest_km",
        "quickest.dst AS quickest_id",
        "quickest.duration_s AS quickest_s",
    )


def neighbor_aggregates(network: StationNetwork, **messages: Message) -> DataFrame:
    """Aggregate per station the messages that trips send to their endpoints, excluding self-loops.

    Messages may reference trip columns, attributes of either station and ``distance_km``.
    """
    triplets = network.with_stations(remove_self_loops(network.trips))
    return aggregate_messages(triplets, **messages).withColumnRenamed(
        "id", "station_id"
    )
