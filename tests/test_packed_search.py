"""Tests that shortest-path searches on a long chain spanning several regions are exact and avoid a join per hop."""

from itertools import pairwise

import pytest

from spokewise.operators.propagation import Adjacency
from spokewise.plans.settings import BROADCAST_BYTES, TASK_ROWS, settings
from spokewise.rides import planned, routes
from spokewise.rides.network import StationNetwork
from spokewise.sources.tables import COORDINATE_COLUMNS, SCHEMAS
from tests import brute_force
from tests.support import collect_by_key, make_ride, make_rides_df, rows, table

STATION_POSITIONS = {f"{n:02}": (40 + n % 3 / 500, -74 + n / 2000) for n in range(40)}
STATION_IDS = list(STATION_POSITIONS)
# A zigzag chain with a few shortcuts and one back edge. The last station has no outgoing links.
STATION_LINKS = [
    *pairwise(STATION_IDS),
    *((STATION_IDS[n], STATION_IDS[n + 3]) for n in range(0, 36, 5)),
    ("30", "02"),
]


@pytest.fixture(autouse=True)
def in_regions(spark, monkeypatch):
    for join_method in ("fan_out", "out_edges"):
        monkeypatch.delattr(Adjacency, join_method)
    with settings(spark, {BROADCAST_BYTES: "2000", TASK_ROWS: "35"}):
        yield


def make_network(spark, links):
    trips = [
        make_ride(
            a,
            b,
            **dict(
                zip(COORDINATE_COLUMNS, (*STATION_POSITIONS[a], *STATION_POSITIONS[b]))
            ),
        )
        for a, b in links
    ]
    return StationNetwork(make_rides_df(spark, trips))


def distances(
    links,
    source,
    weight_fn=lambda a, b: brute_force.haversine_km(
        STATION_POSITIONS[a], STATION_POSITIONS[b]
    ),
):
    shortest_routes = brute_force.find_shortest_routes(
        [(a, b, weight_fn(a, b)) for a, b in links], source
    )
    return {dst: route[0] for dst, route in shortest_routes.items()}


def test_route_savings_finds_shortest_distances_across_regions(spark):
    endpoints = [(0, last) for last in range(1, 40)] + [
        (first, first + n) for first in range(1, 15) for n in (2, 6, 25)
    ]
    planned_routes = [STATION_IDS[first : last + 1] for first, last in endpoints] + [
        ["29", "30", "02", "03"]
    ]
    savings = planned.route_savings(
        make_network(spark, STATION_LINKS),
        table(spark, enumerate(planned_routes), SCHEMAS["planned_routes"]),
    )
    expected = {
        route_id: distances(STATION_LINKS, stops[0])[stops[-1]]
        for route_id, stops in enumerate(planned_routes)
    }
    assert collect_by_key(savings.select("route_id", "shortest_km")) == pytest.approx(
        expected, rel=1e-9
    )


def test_hub_distances_and_min_hops_are_exact_across_regions(spark):
    actual = rows(routes.hub_distances(make_network(spark, STATION_LINKS), hubs=2))
    assert {hub for hub, *_ in actual} == {"00", "30"}
    for hub in ("00", "30"):
        hub_rows = [record[1:] for record in actual if record[0] == hub]
        assert {dst: km for dst, km, _ in hub_rows} == pytest.approx(
            distances(STATION_LINKS, hub), rel=1e-9
        )
        assert [(dst, hops) for dst, _, hops in hub_rows] == sorted(
            distances(STATION_LINKS, hub, lambda *_: 1).items()
        )


def test_closure_impact_excludes_each_station_independently_across_regions(spark):
    baseline = distances(STATION_LINKS, "01")
    expected = {}
    for closed in ("05", "06"):
        rerouted = distances(
            [link for link in STATION_LINKS if link[1] != closed], "01"
        )
        changed = (
            dst
            for dst in baseline
            if dst != closed and rerouted.get(dst) != baseline[dst]
        )
        expected |= {(closed, dst): rerouted.get(dst) for dst in changed}
    hub_trips = [("05", "06"), ("06", "07")] * 3
    actual = rows(
        routes.closure_impact(
            make_network(spark, STATION_LINKS + hub_trips), "01", hubs=2
        )
    )
    assert {(closed, dst): km for closed, dst, _, km in actual} == pytest.approx(
        expected, abs=1e-9
    )


def test_compare_distances_keeps_networks_separate_across_regions(spark):
    revised_links = [link for link in STATION_LINKS if link[1] != "39"] + [("01", "20")]
    actual = rows(
        routes.compare_distances(
            "00",
            before=make_network(spark, STATION_LINKS),
            after=make_network(spark, revised_links),
        )
    )
    assert {dst: km for dst, km, _ in actual} == pytest.approx(
        distances(STATION_LINKS, "00"), rel=1e-9
    )
    assert {dst: km for dst, _, km in actual} == pytest.approx(
        distances(revised_links, "00") | {"39": None}, abs=1e-9
    )
