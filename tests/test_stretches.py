"""Tests that routes assembled from path segments match Dijkstra's algorithm without one iteration per hop."""

from itertools import pairwise

import pytest

from spokewise.operators import paths
from spokewise.plans.layers import LayeredState
from spokewise.plans.settings import BROADCAST_BYTES, TASK_ROWS, settings
from spokewise.rides import routes
from spokewise.rides.network import StationNetwork
from tests import brute_force
from tests.support import collect_by_key, make_ride, make_rides_df, rows, table
from tests.test_paths import sources, make_edges_with_ties


@pytest.fixture(autouse=True)
def in_regions(spark):
    with settings(spark, {BROADCAST_BYTES: "1000", TASK_ROWS: "100"}):
        yield


def compute_routes_by_region(spark, edges, weight_type, *source_ids):
    layout_df = spark.range(1000).selectExpr("id", "id AS place")
    edges_df = table(spark, edges, f"src long, dst long, weight {weight_type}")
    return collect_by_key(
        paths.shortest_routes(sources(spark, *source_ids), edges_df, layout=layout_df)
    )


def test_route_load_on_long_chain_does_not_iterate_per_edge(spark, monkeypatch):
    monkeypatch.delattr(LayeredState, "update")
    edges = list(pairwise(range(60)))
    trips = [
        make_ride(f"{a:02}", f"{b:02}", start_lat=40 + a / 100, end_lat=40 + b / 100)
        for a, b in edges
    ]
    route_load_df = routes.route_load(StationNetwork(make_rides_df(spark, trips)), "00")
    assert rows(route_load_df) == [(f"{a:02}", f"{b:02}", 60 - b) for a, b in edges]


@pytest.mark.parametrize("kind", ["double", "long"])
def test_ties_break_by_hop_count_then_vertex_ids(spark, kind):
    edges = make_edges_with_ties(1)
    assert compute_routes_by_region(
        spark, edges, kind, 7
    ) == brute_force.find_shortest_routes(edges, 7)


def test_integer_costs_beyond_double_precision_are_compared_exactly(spark):
    edges = [
        (0, 1, 2**60),
        (1, 2, 1),
        (0, 2, 2**60 + 2),
        *((0, dst, 1) for dst in range(3, 40)),
    ]
    assert compute_routes_by_region(spark, edges, "long", 0)[2] == (
        2**60 + 1,
        2,
        [0, 1, 2],
    )


def test_empty_sources_return_no_routes(spark):
    assert compute_routes_by_region(spark, make_edges_with_ties(1), "double") == {}
