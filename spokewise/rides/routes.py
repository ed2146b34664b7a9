"""Distances, routes and journeys through the station network."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    hour,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from spokewise.functions.text import format_route, two_decimals
from spokewise.functions.times import Period, millis_between, timestamp_ntz_lit
from spokewise.operators import paths
from spokewise.operators.graph import symmetrize_edges, remove_self_loops
from spokewise.operators.propagation import Rule, propagate
from spokewise.plans.concurrency import run_concurrently
from spokewise.rides.network import StationNetwork


def _literal_source(trips: DataFrame, anchor: str) -> DataFrame:
    return trips.sparkSession.range(0, 1, numPartitions=1).select(
        lit(anchor).alias("id")
    )


def distance_table(
    network: StationNetwork, anchor: str, distances: DataFrame
) -> DataFrame:
    """Join distances onto all stations and add a ``reachable`` flag, which is false for the anchor itself."""
    return network.stations.frame.join(distances, "id", "left").select(
        col("id").alias("station_id"),
        "name",
        col("distance").alias("distance_km"),
        (isnotnull("distance") & (col("id") != anchor)).alias("reachable"),
    )


def network_distances(
    network: StationNetwork, anchor: str, *, max_rounds: int | None = None
) -> DataFrame:
    """Return the shortest distance from the anchor to each station, or null if it is unreachable."""
    distances = paths.shortest_distances(
        network.station(anchor), network.links, max_rounds=max_rounds
    )
    return distance_table(network, anchor, distances)


def network_routes(
    network: StationNetwork, anchor: str, *, max_rounds: int | None = None
) -> DataFrame:
    """Return the shortest route from the anchor to each station, or ``''`` if it is unreachable."""
    source = network.station(anchor)
    routes = paths.shortest_routes(
        source, network.links, max_rounds=max_rounds, layout=network.layout
    )
    return network.stations.frame.join(routes, "id", "left").select(
        col("id").alias("station_id"),
        col("distance").alias("distance_km"),
        "hops",
        coalesce(format_route("path"), lit("")).alias("route"),
    )


def closest_routes(network: StationNetwork, anchor: str, k: int = 10) -> DataFrame:
    """Return the anchor's ``k`` nearest stations by network distance, with formatted distances and routes."""
    closest = paths.nearest_vertices(network.station(anchor), network.links, k)
    return closest.join(network.stations.join_side, "id").select(
        "rank",
        col("id").alias("station_id"),
        "name",
        col("distance").alias("distance_km"),
        two_decimals(col("distance")).alias("distance_text"),
        "hops",
        format_route("path").alias("route"),
    )


def _requested_stations(network: StationNetwork, requests: DataFrame) -> DataFrame:
    requested_ids = requests.select(col("station_id").alias("id")).distinct()
    return requested_ids.join(network.stations.join_side, "id", "semi")


def closest_per_anchor(
    network: StationNetwork, requests: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` nearest stations by network distance for each distinct requested ``station_id``."""
    closest = paths.nearest_vertices(
        _requested_stations(network, requests), network.links, k
    )
    return closest.selectExpr(
        "origin AS anchor_id", "rank", "id AS station_id", "distance AS distance_km"
    )


def catchments(network: StationNetwork, requests: DataFrame) -> DataFrame:
    """Assign every station to the requested anchor that reaches it by the shortest route.

    Runs a single multi-source search. Ties are broken by fewest hops, then by smallest anchor id.
    """

    def build_label(cost: Column, anchor: Column, distance: Column) -> Column:
        return struct(
            cost.cast("long").alias("cost"),
            anchor.alias("anchor_id"),
            distance.alias("distance_km"),
        )

    label, weight = col("claim"), col("weight")
    sources = _requested_stations(network, requests).withColumn(
        "claim", build_label(lit(0), col("id"), lit(0.0))
    )
    next_label = build_label(
        label.cost + paths.fixed_point_cost(weight),
        label.anchor_id,
        label.distance_km + weight,
    )
    assignments = propagate(sources, network.links, {"claim": Rule(next_label)}).frame
    all_stations = network.stations.frame.join(assignments, "id", "left")
    return all_stations.select(
        col("id").alias("station_id"), "claim.anchor_id", "claim.distance_km"
    )


def _hubs(network: StationNetwork, count: int) -> DataFrame:
    departures = network.trips.groupBy(col("src").alias("id")).count()
    return departures.orderBy(desc("count"), "id").limit(count).select("id")


def hub_distances(network: StationNetwork, hubs: int = 10) -> DataFrame:
    """Return the shortest distance and fewest hops from each of the busiest origins to every reachable station."""
    sources = _hubs(network, hubs).withColumn("hub_id", col("id"))
    distances = paths.distances_and_hops(sources, network.links, network.layout)
    return distances.selectExpr(
        "hub_id", "id AS station_id", "distance AS distance_km", "hops AS fewest_links"
    )


def closure_impact(network: StationNetwork, anchor: str, hubs: int = 10) -> DataFrame:
    """Find the stations that become farther from the anchor, or unreachable, when a hub is closed.

    Runs one search per closed hub (the busiest start stations, excluding the anchor). An extra search
    closes the anchor itself and yields the baseline distances, since no shortest route re-enters it.
    """
    closures = _hubs(network, hubs).unionByName(network.station(anchor)).distinct()
    sources = closures.select(lit(anchor).alias("id"), col("id").alias("closed_id"))
    is_open = col("dst") != col("closed_id")
    distances = paths.shortest_distances(
        sources, network.links, allowed=is_open, layout=network.layout
    )
    closed_ids = (
        distances.where(col("id") == anchor).agg(collect_list("closed_id")).scalar()
    )
    baseline = distances.where(col("closed_id") == anchor).select(
        "id", col("distance").alias("open_km"), closed_ids.alias("closed_ids")
    )
    return (
        baseline.withColumn("closed_id", explode("closed_ids"))
        .join(distances, ["closed_id", "id"], "left")
        .where(
            (col("id") != col("closed_id"))
            & ~col("distance").eqNullSafe(col("open_km"))
        )
        .selectExpr("closed_id", "id AS station_id", "open_km", "distance AS closed_km")
    )


def hop_limited_distances(
    network: StationNetwork, anchor: str, max_links: int
) -> DataFrame:
    """Return the shortest distances from the anchor for each hop limit from 1 to ``max_links``."""
    distances = paths.distances_by_hop_limit(
        network.station(anchor), network.links, max_links
    )
    other_stations = distances.where(col("id") != anchor)
    return other_stations.selectExpr(
        "hop_limit AS max_links", "id AS station_id", "distance AS distance_km"
    )


def round_trips(network: StationNetwork, anchor: str) -> DataFrame:
    """Return each other station's distance from and to the anchor, and the ``detour`` ratio to a straight line."""
    is_return = col("homeward")
    sources = network.station(anchor).withColumn(
        "homeward", explode(lit([False, True]))
    )
    reached = paths.shortest_distances(
        sources, symmetrize_edges(network.links), allowed=is_return == col("backward")
    )
    legs = reached.groupBy(col("id").alias("dst")).agg(
        F.min(when(~is_return, col("distance"))).alias("out_km"),
        F.min(when(is_return, col("distance"))).alias("back_km"),
    )
    detours = network.with_stations(legs.withColumn("src", lit(anchor))).select(
        col("dst").alias("station_id"),
        "out_km",
        "back_km",
        try_divide(col("out_km") + col("back_km"), 2 * col("distance_km")).alias(
            "detour"
        ),
    )
    other_stations = network.stations.frame.where(col("id") != anchor).select(
        col("id").alias("station_id")
    )
    return other_stations.join(detours, "station_id", "left")


def compare_distances(anchor: str, **networks: StationNetwork) -> DataFrame:
    """Compare distances from the anchor across networks, with one column per keyword argument.

    Returns one row per station found in any network. All searches run in the same iterative loop.
    """
    spark = next(iter(networks.values())).rides.sparkSession
    run_concurrently(spark, *(network.elect_all for network in networks.values()))
    sources = [
        network.station(anchor).withColumn("search", lit(name))
        for name, network in networks.items()
    ]
    links = [
        network.links.withColumn("network", lit(name))
        for name, network in networks.items()
    ]
    layouts = reduce(
        DataFrame.unionByName, (network.layout for network in networks.values())
    )
    distances = paths.shortest_distances(
        reduce(DataFrame.unionByName, sources),
        reduce(DataFrame.unionByName, links),
        allowed=col("search") == col("network"),
        layout=layouts.groupBy("id").agg(F.min("place").alias("place")),
    )
    for network in networks.values():
        distances = distances.unionByName(
            network.stations.frame.select("id"), allowMissingColumns=True
        )
    return distances.groupBy(col("id").alias("station_id")).agg(
        *(
            F.min(when(col("search") == name, col("distance"))).alias(name)
            for name in networks
        )
    )


def fastest_routes(
    trips: DataFrame, anchor: str, layout: DataFrame | None = None
) -> DataFrame:
    """Return the fastest route from the anchor to each station, weighting links by minimum positive duration.

    Passing the network's ``layout`` reduces the number of iterations on large networks.
    """
    with_duration = trips.withColumn("millis", millis_between("started_at", "ended_at"))
    links = (
        with_duration.where(col("millis") > 0)
        .groupBy("src", "dst")
        .agg(F.min("millis").alias("weight"))
    )
    routes = paths.shortest_routes(_literal_source(trips, anchor), links, layout=layout)
    return routes.where(col("id") != anchor).select(
        col("id").alias("station_id"),
        col("distance").alias("total_ms"),
        "hops",
        format_route("path").alias("route"),
    )


def prune_dominated_trips(trips: DataFrame) -> DataFrame:
    """Remove self-loops, duplicates and dominated trips.

    A trip is dominated if another on the same link departs no earlier and arrives no later. Trips are only
    compared within their departure hour, to avoid sorting all trips on a busy link in a single task.
    """
    fastest = (
        remove_self_loops(trips)
        .groupBy("src", "dst", "started_at")
        .agg(F.min("ended_at").alias("ended_at"))
    )
    hour_window = Window.partitionBy(
        "src", "dst", col("started_at").cast("date"), hour("started_at")
    )
    later_departures = hour_window.orderBy(desc("started_at")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    flagged = fastest.withColumn(
        "beaten", F.min("ended_at").over(later_departures) <= col("ended_at")
    )
    return flagged.where("beaten IS NOT TRUE").drop("beaten")


def earliest_arrivals(trips: DataFrame, anchor: str, period: Period) -> DataFrame:
    """Return the earliest arrival at each non-anchor station by chaining the period's trips in time order."""
    timetable = prune_dominated_trips(
        trips.where(period.holds_ride() & (col("ended_at") > col("started_at")))
    )
    source = _literal_source(trips, anchor).withColumn(
        "arrived_at", timestamp_ntz_lit(period.start)
    )
    arrival_rule = Rule(when(col("started_at") >= col("arrived_at"), col("ended_at")))
    arrivals = propagate(source, timetable, {"arrived_at": arrival_rule}).frame
    return arrivals.where(col("id") != anchor).select(
        col("id").alias("station_id"), "arrived_at"
    )


def route_load(network: StationNetwork, anchor: str) -> DataFrame:
    """Count the shortest ``routes`` from the anchor that use each link, omitting unused links."""
    routes = paths.shortest_routes(
        network.station(anchor), network.links, layout=network.layout
    )
    return (
        routes.select(inline(paths.path_legs("path")))
        .groupBy("src", "dst")
        .agg(F.count("*").alias("routes"))
    )
