"""Tests comparing graph algorithms with brute-force reference implementations."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import col

from spokewise import Graph
from spokewise.operators import cohesion, communities, components, reach, spatial, walks
from tests import brute_force
from tests.support import collect_by_key, rows, table

VERTICES, EDGES = brute_force.make_edge_case_graph(seed=11)


def make_graph(spark, edges, vertices=()):
    schema = "src long, dst long, weight long"
    return Graph.bind(
        table(spark, zip(vertices), "id long"),
        table(spark, [(*edge, 1)[:3] for edge in edges], schema),
    )


@pytest.fixture
def graph(spark, either_size):
    return make_graph(spark, EDGES, VERTICES)


def test_connected_components(graph):
    component_by_vertex = {
        v: brute_force.compute_hop_distances(EDGES + [(b, a) for a, b in EDGES], v)
        for v in VERTICES
    }
    assert collect_by_key(components.connected_components(graph)) == {
        v: (min(members), len(members)) for v, members in component_by_vertex.items()
    }


def test_long_sorted_chain_is_one_component(spark):
    result_df = components.connected_components(
        make_graph(spark, pairwise(range(3000)))
    )
    assert rows(result_df.groupBy("group_id", "group_size").count()) == [
        (0, 3000, 3000)
    ]


def test_strong_components(graph):
    reachable = {v: brute_force.compute_hop_distances(EDGES, v) for v in VERTICES}
    component_by_vertex = {
        v: [w for w in reachable[v] if v in reachable[w]] for v in VERTICES
    }
    assert collect_by_key(components.strong_components(graph)) == {
        v: (min(members), len(members)) for v, members in component_by_vertex.items()
    }


def test_triangle_counts(graph):
    neighbors = brute_force.build_adjacency(EDGES)
    triangle_counts = {
        v: sum(b in neighbors[a] for a, b in combinations(neighbors[v], 2))
        for v in VERTICES
    }
    result_df = cohesion.triangle_counts(graph).drop("clustering")
    assert collect_by_key(result_df) == {
        v: (len(neighbors[v]), triangle_counts[v]) for v in VERTICES
    }


def test_core_numbers(spark, either_size):
    edges = (
        EDGES + list(combinations(range(20, 27), 2)) + list(pairwise(range(500, 520)))
    )
    vertices = {*VERTICES, *range(20, 27), *range(500, 520)}
    assert collect_by_key(
        cohesion.core_numbers(make_graph(spark, edges, vertices))
    ) == brute_force.core_numbers(vertices, edges)


def test_label_propagation(graph):
    neighbors, labels = brute_force.build_adjacency(EDGES), {v: v for v in VERTICES}
    for _ in range(3):
        label_counts = {
            v: Counter(labels[w] for w in {v, *neighbors[v]}) for v in VERTICES
        }
        labels = {
            v: max(sorted(counts), key=counts.get) for v, counts in label_counts.items()
        }
    sizes = Counter(labels.values())
    result_df = communities.label_propagation(graph, 3).select("id", "label", "size")
    assert collect_by_key(result_df) == {
        v: (label, sizes[label]) for v, label in labels.items()
    }


def test_longest_outgoing_walks(graph):
    walk_lengths = brute_force.compute_longest_walks(VERTICES, EDGES)
    assert collect_by_key(walks.longest_outgoing_walks(graph)) == {
        v: (n is None, n) for v, n in walk_lengths.items()
    }


@pytest.mark.parametrize("rounds", [0, 1, 3, 7])
def test_bounded_depths_propagate_one_hop_per_iteration(spark, rounds):
    depths = dict.fromkeys(VERTICES, 0)
    for _ in range(rounds):
        depths = {
            v: max([depths[v], *(depths[src] + 1 for src, dst in EDGES if dst == v)])
            for v in VERTICES
        }
    assert (
        collect_by_key(walks.bounded_depths(make_graph(spark, EDGES, VERTICES), rounds))
        == depths
    )


def test_estimate_reach_is_exact_for_small_neighborhoods(graph):
    hops = {v: brute_force.compute_hop_distances(EDGES, v).values() for v in VERTICES}
    expected = {
        v: tuple(sum(h <= limit for h in hops[v]) for limit in (1, 2, 3))
        for v in VERTICES
    }
    assert collect_by_key(reach.estimate_reach(graph)) == expected


GRAPH_TOPOLOGIES = {
    "random": [(a, b, 1 + (a * b) % 5) for a, b in sorted(set(EDGES)) if a != b],
    "rising path": [(n, n + 1, 100 + n) for n in range(150)],
    "grid": [
        (n, n + step, 1)
        for n in range(144)
        for step in (1, 12)
        if n + step < 144 and (step > 1 or n % 12 < 11)
    ],
    "two stars": [(n % 2, n, 1) for n in range(1, 60)],
}


@pytest.mark.parametrize("shape", GRAPH_TOPOLOGIES)
def test_modularity_is_within_tolerance_of_sequential_louvain(spark, shape):
    edges = GRAPH_TOPOLOGIES[shape]
    community_by_vertex = collect_by_key(
        communities.modularity_communities(make_graph(spark, edges)).select(
            "id", "group_id"
        )
    )
    assert (
        brute_force.modularity(edges, community_by_vertex)
        >= brute_force.modularity(edges, brute_force.louvain(edges)) - 0.05
    )


def test_separate_cliques_become_separate_communities(spark, either_size):
    edges = [
        pair
        for first_id in (0, 10, 20)
        for pair in combinations(range(first_id, first_id + 5), 2)
    ] + [(0, 10), (99, 99)]
    result_df = communities.modularity_communities(make_graph(spark, edges))
    assert rows(result_df.select("group_id", "group_size").distinct()) == [
        (0, 5),
        (10, 5),
        (20, 5),
        (99, 1),
    ]


def test_radius_join_finds_all_pairs_near_pole_and_antimeridian(spark, either_size):
    rng = random.Random(3)
    positions = [(90 - rng.uniform(0, 0.01), rng.uniform(-180, 180)) for _ in range(40)]
    positions += [
        (rng.uniform(-0.01, 0.01), rng.choice([-1, 1]) * rng.uniform(179.99, 180))
        for _ in range(40)
    ]
    positions += [
        (rng.uniform(-0.01, 0.01), rng.uniform(-0.01, 0.01)) for _ in range(40)
    ] + [(0.0, 0.0)] * 10
    positions_with_invalid = [*positions, (90.001, 0)]
    points_df = table(
        spark,
        [(n, *position) for n, position in enumerate(positions_with_invalid)],
        "id int, lat double, lng double",
    )
    result_df = spatial.within_radius(points_df, points_df, 0.5).where(
        col("id") < col("place_id")
    )
    pairs = combinations(range(len(positions)), 2)
    expected_pairs = [
        (a, b)
        for a, b in pairs
        if brute_force.haversine_km(positions[a], positions[b]) <= 0.5
    ]
    assert rows(result_df.select("id", "place_id")) == expected_pairs


def test_finds_nearest_place_in_and_around_dense_cluster(spark, either_size):
    rng = random.Random(9)

    def sample_positions(count, stddev_degrees):
        return [
            (51.5 + rng.gauss(0, stddev_degrees), rng.gauss(0, stddev_degrees))
            for _ in range(count)
        ]

    places = sample_positions(600, 0.0002) + sample_positions(20, 0.003)
    places += places[:300]
    points = sample_positions(40, 0.0002) + sample_positions(60, 0.003) + places[:5]
    nearest_by_point = {
        p: min(
            (brute_force.haversine_km(p, place), n) for n, place in enumerate(places)
        )
        for p in points
    }
    result_df = spatial.nearest_within(
        table(spark, points * 2, "lat double, lng double"),
        table(
            spark,
            [(n, *place) for n, place in enumerate(places)],
            "id int, lat double, lng double",
        ),
        0.25,
    )
    assert rows(result_df.select("id", "lat", "lng")) == sorted(
        (n, *p) for p, (km, n) in nearest_by_point.items() if km <= 0.25
    )
