"""Spatial proximity of stations and ride endpoints, whether or not a trip connects them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    when,
)

from spokewise.functions.geo import (
    cartesian_km,
    haversine_km,
    is_finite,
    is_valid_coordinate,
)
from spokewise.functions.text import empty_to_null
from spokewise.functions.times import seconds_between
from spokewise.operators.density import dbscan_clusters
from spokewise.operators.graph import Graph, canonicalize_edges, remove_self_loops
from spokewise.operators.spatial import nearest_within, within_radius
from spokewise.plans.joins import lookup_join
from spokewise.plans.ranking import running_total
from spokewise.plans.staging import stage
from spokewise.rides.network import StationNetwork


def nearby_pairs(network: StationNetwork, radius_km: float) -> DataFrame:
    """Return each unordered pair of stations within ``radius_km``, with the number of trips between them."""
    positions = network.stations.frame.select("id", "lat", "lng")
    matches = within_radius(positions, positions, radius_km).where(
        col("id") < col("place_id")
    )
    trip_counts = (
        canonicalize_edges(remove_self_loops(network.trips))
        .groupBy(col("src").alias("station_a"), col("dst").alias("station_b"))
        .agg(count("*").alias("trips"))
    )
    pairs = matches.selectExpr(
        "id AS station_a", "place_id AS station_b", "distance_km"
    )
    return pairs.join(trip_counts, ["station_a", "station_b"], "left").fillna(
        0, ["trips"]
    )


def dockless_ends(rides: DataFrame) -> DataFrame:
    """Return the ``ride_id``, ``side`` and position of each ride endpoint with coordinates but no station id."""

    def build_endpoint(side: str) -> Column:
        return struct(
            lit(side).alias("side"),
            empty_to_null(col(f"{side}_station_id")).isNull().alias("dockless"),
            col(f"{side}_lat").alias("lat"),
            col(f"{side}_lng").alias("lng"),
        )

    endpoints = rides.select(
        "ride_id", inline(array(build_endpoint("start"), build_endpoint("end")))
    )
    return endpoints.where(col("dockless") & is_finite("lat") & is_finite("lng")).drop(
        "dockless"
    )


def dockless_hotspots(rides: DataFrame, radius_km: float, min_points: int) -> DataFrame:
    """Cluster dockless ride endpoints with DBSCAN to find candidate dock sites, ranked largest first."""
    locations = (
        dockless_ends(rides)
        .where(is_valid_coordinate("lat", "lng"))
        .groupBy("lat", "lng")
        .agg(
            count("*").alias("points"), count_if(col("side") == "start").alias("starts")
        )
    )
    agg_exprs = (
        F.sum("points").alias("points"),
        F.sum("starts").alias("starts"),
        F.min(when(col("is_core"), struct("lat", "lng"))).alias("first_core"),
        *(
            F.sum(col("points") * axis).alias(name)
            for name, axis in zip("xyz", cartesian_km("lat", "lng"))
        ),
    )
    hotspots = stage(
        dbscan_clusters(locations, radius_km, min_points)
        .groupBy("group")
        .agg(*agg_exprs)
    ).frame
    return running_total(
        hotspots, [], [desc("points"), "first_core"], lit(1), "rank"
    ).selectExpr(
        "int(rank) AS rank",
        "degrees(atan2(z, hypot(x, y))) AS lat",
        "degrees(atan2(y, x)) AS lng",
        "starts",
        "points - starts AS ends",
    )


def snap_dockless_ends(network: StationNetwork, radius_km: float) -> DataFrame:
    """Match each endpoint from ``dockless_ends`` to the nearest station within ``radius_km``, if any."""
    endpoints = stage(dockless_ends(network.rides)).frame
    nearest_stations = nearest_within(endpoints, network.stations.frame, radius_km)
    snapped = lookup_join(endpoints, nearest_stations, ["lat", "lng"], "left")
    return snapped.selectExpr(
        "ride_id", "side", "lat", "lng", "id AS station_id", "distance_km"
    )


def subgraph_toward_anchor(
    network: StationNetwork, anchor: str, min_kmh: float
) -> Graph:
    """Build a graph of all stations, with ``anchor_km``, and trips approaching the anchor at ``min_kmh`` or faster."""
    stations = network.stations.frame
    anchor_position = (
        stations.where(col("id") == anchor).select(struct("lat", "lng")).scalar()
    )
    anchor_km = haversine_km("lat", "lng", "goal.lat", "goal.lng")
    vertices = (
        stations.withColumn("goal", anchor_position)
        .withColumn("anchor_km", anchor_km)
        .drop("goal")
    )
    hours = seconds_between("started_at", "ended_at") / 3600
    progress_km = col("src_anchor_km") - col("dst_anchor_km")
    return Graph(vertices, network.graph().edges).subgraph(
        triplet=(hours > 0) & (progress_km >= min_kmh * hours)
    )
