"""Tests for station analyses on a five-station network, using hand-computed expected results."""

import random
from datetime import timedelta
from itertools import pairwise

import pytest

from spokewise import Period, StationNetwork
from spokewise.rides import neighbors, planned, routes, traffic
from spokewise.rides.network import select_trips
from spokewise.sources.ride_files import read_rides
from spokewise.sources.tables import COORDINATE_COLUMNS, SCHEMAS
from tests import brute_force
from tests.samples import DECEMBER, FIVE_STATIONS_CSV
from tests.support import (
    NOON,
    collect_by_key,
    make_ride,
    make_rides_df,
    rows,
    table,
    write_files,
)


@pytest.fixture(scope="module")
def rides(spark, tmp_path_factory):
    return read_rides(
        spark, write_files(tmp_path_factory.mktemp("rides"), december=FIVE_STATIONS_CSV)
    ).checkpoint()


@pytest.fixture
def network(rides):
    return StationNetwork(rides)


def test_station_uses_most_frequent_name_and_coordinates(network):
    assert collect_by_key(network.stations.frame)["B"] == ("Birch", 40.71, -74.0)


def test_station_attribute_ties_break_by_name_ascending_nulls_last(spark):
    observations = [(None, 1), ("b", 2), ("a", 4), ("a", 3)]
    ride_rows = [
        make_ride("A", "B", start_station_name=name, start_lat=lat)
        for name, lat in observations
    ]
    assert collect_by_key(
        StationNetwork(make_rides_df(spark, ride_rows)).stations.frame
    )["A"] == ("a", 3, -74)


def test_period_filter_includes_both_bounds_and_keeps_all_stations(network):
    assert sorted(collect_by_key(network.graph(DECEMBER).edges)) == [
        "r1",
        "r2",
        "r3",
        "r6",
        "r7",
        "r8",
    ]
    edgeless_graph = network.graph(Period(NOON, NOON))
    assert (edgeless_graph.edges.count(), edgeless_graph.vertices.count()) == (0, 5)


def test_both_rankings_include_departure_and_arrival_counts(network):
    assert rows(traffic.busiest_stations(network, DECEMBER, k=2)) == [
        ("arrivals", 1, "A", "Alder", 4, 3),
        ("arrivals", 2, "B", "Birch", 0, 2),
        ("departures", 1, "A", "Alder", 4, 3),
        ("departures", 2, "D", "Dogwood", 1, 0),
    ]


@pytest.mark.parametrize(
    ("swap_axes", "nearest", "km_to_d", "route_to_d"),
    [(False, "C", 3.131304, "A -> B -> D"), (True, "B", 2.381939, "A -> C -> D")],
)
def test_swapped_axes_change_nearest_station_and_routes(
    rides, swap_axes, nearest, km_to_d, route_to_d
):
    network = StationNetwork(rides, swap_axes=swap_axes)
    nearest_df = neighbors.nearest_station(network, "A").select("measure", "station_id")
    assert collect_by_key(nearest_df) == {"distance": nearest, "duration": "E"}
    routes_by_station = collect_by_key(routes.network_routes(network, "A"))
    assert routes_by_station["D"] == (pytest.approx(km_to_d), 2, route_to_d)
    assert (routes_by_station["A"], routes_by_station["E"]) == (
        (0, 0, "A"),
        (None, None, ""),
    )


def test_unknown_anchor_has_no_reachable_stations(network):
    assert neighbors.nearest_station(network, "a").isEmpty()
    assert routes.closest_routes(network, "a").isEmpty()
    assert (
        rows(routes.network_distances(network, "a").select("distance_km", "reachable"))
        == [(None, False)] * 5
    )


def test_missing_ids_form_a_station_only_with_keep_unknown(spark):
    missing_ids_df = make_rides_df(spark, [make_ride("A", None), make_ride("", "B")])
    assert select_trips(missing_ids_df).isEmpty()
    network_with_unknown = StationNetwork(missing_ids_df, keep_unknown=True)
    assert (
        collect_by_key(routes.network_routes(network_with_unknown, "A"))["B"][2]
        == "A ->  -> B"
    )


def test_earliest_arrivals_exclude_missed_connections(spark):
    def minutes_after_noon(minutes):
        return NOON + timedelta(minutes=minutes)

    timetable = [
        make_ride("A", "B", minutes_after_noon(0)),
        make_ride("B", "C", minutes_after_noon(4)),
        make_ride("B", "D", minutes_after_noon(5)),
        make_ride("D", "E", minutes_after_noon(20), seconds=0),
    ]
    arrivals_df = routes.earliest_arrivals(
        select_trips(make_rides_df(spark, timetable)), "A", DECEMBER
    )
    assert collect_by_key(arrivals_df) == {
        "B": minutes_after_noon(5),
        "D": minutes_after_noon(10),
    }


def test_route_savings_shortest_distances_match_brute_force(spark):
    """Use a chain graph with shortcut edges, where enough routes start at station 0 to share one search."""
    rng = random.Random(6)
    coords = [(40 + rng.random() / 50, -74 + rng.random() / 50) for _ in range(45)]
    edges = [*pairwise(range(45)), *((n, n + 5) for n in range(0, 40, 3))]
    weighted_edges = [
        (a, b, brute_force.haversine_km(coords[a], coords[b])) for a, b in edges
    ]
    trips = [
        make_ride(
            str(a), str(b), **dict(zip(COORDINATE_COLUMNS, (*coords[a], *coords[b])))
        )
        for a, b in edges
    ]
    endpoints = [(0, dst) for dst in range(1, 45)] + [
        (src, src + n) for src in range(1, 35) for n in (2, 9)
    ]
    planned_routes = [
        (i, [str(stop) for stop in range(src, dst + 1)])
        for i, (src, dst) in enumerate(endpoints)
    ]

    network = StationNetwork(make_rides_df(spark, trips))
    savings_df = planned.route_savings(
        network, table(spark, planned_routes, SCHEMAS["planned_routes"])
    )
    expected_km = [
        brute_force.find_shortest_routes(weighted_edges, src)[dst][0]
        for src, dst in endpoints
    ]
    assert collect_by_key(
        savings_df.select("route_id", "shortest_km")
    ) == pytest.approx(dict(enumerate(expected_km)))
