"""Analyses of riders' saved routes, each with a unique ``route_id`` and a ``stops`` array of station ids."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    transform,
    try_element_at,
    when,
)

from spokewise.functions.text import format_route
from spokewise.operators.graph import remove_self_loops
from spokewise.operators.labels import resolve_paths
from spokewise.operators.paths import validate_edges, path_legs, shortest_distances
from spokewise.plans.joins import lookup_join
from spokewise.plans.staging import Staged, stage
from spokewise.rides.network import StationNetwork

# Placeholder for a stop that matches no station or has no name.
UNKNOWN_STATION = "Unknown Station"

# Distance limits for successive searches, as multiples of the straight-line distance; None means no detour limit.
_DETOUR_FACTORS = (1.5, None)
# Origins with more journeys than this use one shared search instead of a goal-directed search per journey.
_SHARED_SEARCH_THRESHOLD = 32


def label_routes(network: StationNetwork, routes: DataFrame) -> DataFrame:
    """Resolve each route's stops to station names in order, using a placeholder for unknown stops."""
    labeled_routes = resolve_paths(
        routes, "route_id", "stops", network.stations.select("id", label="name")
    )
    names = col("labels")
    return labeled_routes.select(
        "route_id",
        format_route(
            transform(names, lambda name: coalesce(name, lit(UNKNOWN_STATION)))
        ).alias("labels"),
        coalesce(array_size(names), lit(0)).alias("stop_count"),
        coalesce(array_size(F.filter(names, lambda name: name.isNull())), lit(0)).alias(
            "unknown_stops"
        ),
        try_element_at(names, lit(-1)).alias("destination_name"),
    )


def _stage_journeys(journeys: DataFrame) -> Staged:
    return stage(journeys, unsolved=count_if(isnull("shortest_km")))


def _search_within_detour(
    network: StationNetwork,
    journeys: DataFrame,
    links: Staged,
    detour_factor: float | None,
) -> DataFrame:
    """Add ``shortest_km`` to journeys that have a path within ``detour_factor`` times the straight-line distance.

    Each search prunes stations whose straight-line distance to the goal exceeds the remaining budget, so it
    explores a shrinking ellipse rather than the whole network. A shared search has no goal and is bounded by a radius.
    """
    origins = journeys.groupBy("src").agg(
        count("*").alias("journeys"),
        F.min("journey").alias("shared"),
        F.max("known_km").alias("radius_km"),
    )
    shared_origins = origins.where(col("journeys") > _SHARED_SEARCH_THRESHOLD)
    assignments = lookup_join(journeys, shared_origins, ["src"], "left").withColumn(
        "search", coalesce("shared", "journey")
    )
    searches = assignments.where("search = journey")
    budget = coalesce(
        "radius_km", least("known_km", col("distance_km") * lit(detour_factor))
    ).alias("budget")
    goals = searches.select(
        "search", budget, when(isnull("shared"), col("dst")).alias("goal")
    )
    distances = shortest_distances(
        searches.selectExpr("src AS id", "search"),
        links,
        layout=network.layout,
        goals=goals,
    )
    dst_distances = distances.selectExpr(
        "search", "id AS dst", "distance AS shortest_km"
    )
    return assignments.join(dst_distances, ["search", "dst"], "left").select(
        *journeys.columns, "shortest_km"
    )


def _shortest_journey_distances(
    network: StationNetwork, links: Staged, journeys: DataFrame
) -> DataFrame:
    """Compute ``shortest_km`` for distinct ``src`` and ``dst`` connected by a known route of length ``known_km``.

    A direct link is always a shortest path. Other journeys are searched with tight distance budgets first. Any
    distance found within budget is exact; the rest are retried, finally with ``known_km`` as the upper bound.
    """
    enriched_journeys = network.with_stations(journeys).select(
        "src", "dst", "known_km", "distance_km"
    )
    direct_distances = lookup_join(
        enriched_journeys,
        links.select("src", "dst", shortest_km="weight"),
        ["src", "dst"],
        "left",
    )
    attempts = [
        _stage_journeys(
            direct_distances.withColumn("journey", monotonically_increasing_id())
        )
    ]
    for detour_factor in _DETOUR_FACTORS:
        if attempts[-1].metrics["unsolved"]:
            unsolved = (
                attempts[-1].frame.where(isnull("shortest_km")).drop("shortest_km")
            )
            attempts.append(
                _stage_journeys(
                    _search_within_detour(network, unsolved, links, detour_factor)
                )
            )
    results = reduce(DataFrame.unionByName, (attempt.frame for attempt in attempts))
    return results.where(isnotnull("shortest_km")).select("src", "dst", "shortest_km")


def route_savings(network: StationNetwork, routes: DataFrame) -> DataFrame:
    """Flag ``rideable`` routes and compare their planned length with the shortest path between their endpoints.

    A route is rideable if it has at least two stops and each leg follows a link or stays at the same station.
    """
    links = validate_edges(network.links)
    self_loops = network.stations.frame.select(
        col("id").alias("src"), col("id").alias("dst"), lit(0.0)
    )
    legs = routes.where(array_size("stops") >= 2).select(
        "route_id",
        element_at("stops", 1).alias("first"),
        element_at("stops", -1).alias("last"),
        inline(path_legs("stops")),
    )
    rideable = stage(
        lookup_join(legs, links.frame.union(self_loops), ["src", "dst"], "left")
        .groupBy("route_id", "first", "last")
        .agg(
            F.sum("weight").alias("planned_km"),
            bool_and(isnotnull("weight")).alias("rideable"),
        )
        .where("rideable")
        .withColumnsRenamed({"first": "src", "last": "dst"})
    ).frame
    journeys = (
        remove_self_loops(rideable)
        .groupBy("src", "dst")
        .agg(F.min("planned_km").alias("known_km"))
    )
    route_distances = lookup_join(
        rideable,
        _shortest_journey_distances(network, links, journeys),
        ["src", "dst"],
        "left",
    )
    return (
        routes.select("route_id")
        .join(route_distances, "route_id", "left")
        .select(
            "route_id",
            isnotnull("rideable").alias("rideable"),
            "planned_km",
            when(col("src") == col("dst"), 0.0)
            .otherwise(col("shortest_km"))
            .alias("shortest_km"),
        )
    )
