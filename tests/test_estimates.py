"""Tests comparing approximate and iterative queries with reference results on the edge-case and sample datasets."""

import math
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from spokewise.queries import followers, structure
from spokewise.queries.definitions import FOLLOWERS, NETWORK
from spokewise.sources.tables import COORDINATE_COLUMNS, RIDE_SCHEMA
from tests import brute_force
from tests.support import arrow_table, collect_by_key, make_ride, rows, run_sql


@pytest.fixture(
    params=["odd", "sf0.01", pytest.param("sf0.1", marks=pytest.mark.exhaustive)]
)
def dataset(request, odd_dataset, data_dir):
    return odd_dataset if request.param == "odd" else data_dir / request.param


def run_exact_query(dataset_dir, statement):
    return rows(run_sql(dataset_dir, f"WITH {NETWORK}, {FOLLOWERS} {statement}"))


def write_gateway_network(output_dir, positions, num_gateways):
    """Write a network where station 0 links to gateways, which link round-robin to the rest, which link back to 0.

    Return the exact betweenness of each gateway, which can be computed directly because every pair has one route.
    """
    num_stations = len(positions)
    gateway_by_station = {
        n: (n - 1) % num_gateways + 1 for n in range(num_gateways + 1, len(positions))
    }
    links = [(0, n) for n in range(1, num_gateways + 1)]
    links += [
        link
        for n, gateway in gateway_by_station.items()
        for link in ((gateway, n), (n, 0))
    ]
    rides = [
        make_ride(
            str(a), str(b), **dict(zip(COORDINATE_COLUMNS, positions[a] + positions[b]))
        )
        for a, b in links
    ]
    pq.write_table(arrow_table(rides, RIDE_SCHEMA), output_dir / "rides.parquet")
    return {
        str(gateway): num_served
        * (num_stations - 2)
        / (num_stations * (num_stations - 1))
        for gateway, num_served in Counter(gateway_by_station.values()).items()
    }


def make_random_positions(count):
    rng = random.Random(count)
    return [(40 + rng.random(), -74 + rng.random()) for _ in range(count)]


MERIDIAN_POSITIONS = [(40 + n / 1000, -74.0) for n in range(768)]


def test_station_pagerank_is_within_one_percent(spark, dataset):
    scores = collect_by_key(structure.station_pagerank(spark, str(dataset)))
    stations = [
        station for (station,) in run_exact_query(dataset, "SELECT id FROM stations")
    ]
    weighted_edges = run_exact_query(dataset, "SELECT src, dst, 1 FROM trips")
    assert scores == pytest.approx(
        brute_force.pagerank(stations, weighted_edges), rel=0.01
    )


def test_follower_pagerank_is_within_one_percent(spark, dataset):
    scores = collect_by_key(followers.follower_pagerank(spark, str(dataset)))
    users = [user for (user,) in run_exact_query(dataset, "SELECT id FROM users")]
    weighted_edges = run_exact_query(dataset, "SELECT dst, src, 1 FROM follows")
    assert scores == pytest.approx(
        brute_force.pagerank(users, weighted_edges), rel=0.01
    )


def test_station_community_modularity_is_within_tolerance_of_sequential_louvain(
    spark, dataset
):
    community_by_station = collect_by_key(
        structure.station_flow_communities(spark, str(dataset)).drop("community_size")
    )
    flows = run_exact_query(
        dataset, "SELECT src, dst, count(*) FROM trips WHERE src <> dst GROUP BY ALL"
    )
    assert (
        brute_force.modularity(flows, community_by_station)
        >= brute_force.modularity(flows, brute_force.louvain(flows)) - 0.03
    )


def test_core_numbers_and_longest_walks_are_exact(spark, dataset):
    users, edges = [
        user for (user,) in run_exact_query(dataset, "SELECT id FROM users")
    ], run_exact_query(dataset, "FROM edges")
    assert collect_by_key(
        followers.follower_core_numbers(spark, str(dataset))
    ) == brute_force.core_numbers(users, edges)
    walks_df = followers.longest_outgoing_walks(spark, str(dataset)).drop(
        "reaches_cycle"
    )
    assert collect_by_key(walks_df) == brute_force.compute_longest_walks(users, edges)
