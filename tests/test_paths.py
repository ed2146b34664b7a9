"""Tests for propagation and shortest paths, using Dijkstra's algorithm as the reference."""

import math
import random
from unittest.mock import patch

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least, lit

from spokewise import NotConvergedError, Rule, propagate
from spokewise.operators import paths
from spokewise.plans import settings as session
from spokewise.plans.layers import LayeredState
from spokewise.plans.staging import stage
from tests import brute_force
from tests.support import collect_by_key, simulate_executor_loss, rows, table

WEIGHTED_EDGE_SCHEMA = "src long, dst long, weight double"


def make_edges_with_ties(seed, weights=(0, 1, 1, 2, 3)):
    """Return deduplicated edges with few distinct weights, so that many routes tie on distance."""
    rng = random.Random(seed)
    _, edges = brute_force.make_edge_case_graph(seed)
    return [(src, dst, rng.choice(weights)) for src, dst in sorted(set(edges))]


def sources(spark, *ids):
    return table(spark, zip(ids), "id long")


def make_chain_edges(spark, length):
    return table(spark, [(n, n + 1, 1) for n in range(length)], WEIGHTED_EDGE_SCHEMA)


def test_routes_break_ties_by_hops_and_then_by_ids(spark, either_size):
    edges = make_edges_with_ties(1)
    actual = paths.shortest_routes(
        sources(spark, 7), table(spark, edges, WEIGHTED_EDGE_SCHEMA)
    )
    assert collect_by_key(actual) == brute_force.find_shortest_routes(edges, 7)


def test_tie_break_uses_lexicographic_path_order_not_predecessor_id(spark):
    edges = [(0, 1, 1), (1, 4, 1), (4, 5, 1), (0, 2, 1), (2, 3, 1), (3, 5, 1)]
    assert collect_by_key(
        paths.shortest_routes(
            sources(spark, 0), table(spark, edges, WEIGHTED_EDGE_SCHEMA)
        )
    )[5] == (3, 3, [0, 1, 4, 5])


vertex_ids = strategies.integers(0, 6)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(
        strategies.tuples(vertex_ids, vertex_ids, strategies.floats(0, 100)),
        min_size=8,
        max_size=25,
    )
)
def test_distances_match_dijkstra_on_random_multigraphs(spark, edges):
    actual = paths.shortest_distances(
        sources(spark, 0), table(spark, edges, WEIGHTED_EDGE_SCHEMA)
    )
    assert collect_by_key(actual) == {
        dst: route[0]
        for dst, route in brute_force.find_shortest_routes(edges, 0).items()
    }


@pytest.mark.parametrize("k", [1, 4])
def test_pruned_nearest_vertex_search_matches_full_search(spark, either_size, k):
    edges = make_edges_with_ties(3)
    expected = []
    for origin in range(40):
        routes = brute_force.find_shortest_routes(edges, origin)
        candidates = sorted(
            (d, dst, path) for dst, (d, hops, path) in routes.items() if hops
        )
        expected += [
            (origin, rank, *nearest) for rank, nearest in enumerate(candidates[:k], 1)
        ]
    actual = paths.nearest_vertices(
        sources(spark, *range(40)), table(spark, edges, WEIGHTED_EDGE_SCHEMA), k
    )
    assert rows(actual.select("origin", "rank", "distance", "id", "path")) == expected


def test_result_includes_searches_that_converge_early(spark, as_if_huge):
    origins = sources(spark, *range(9)).withColumn("origin", col("id"))
    edges = make_chain_edges(spark, 7).union(
        table(spark, [(8, leaf, 1) for leaf in range(100, 140)], WEIGHTED_EDGE_SCHEMA)
    )
    actual = (
        paths.shortest_distances(origins, edges)
        .groupBy("origin")
        .agg(count("*"), F.max("distance"))
    )
    assert collect_by_key(actual) == {
        origin: (8 - origin, 7 - origin) for origin in range(8)
    } | {8: (41, 1)}


def test_search_switches_to_frontier_updates_above_task_row_limit(spark):
    edges = make_chain_edges(spark, 8)
    origins = sources(spark, 0, 1, 2).selectExpr("id", "id AS origin")
    budgets = {0: 7, 1: 2, 2: 9}
    staged_budgets = stage(table(spark, budgets.items(), "origin long, budget long"))
    within_budget = expr("distance < budget")
    with (
        session.settings(spark, {session.TASK_ROWS: "4"}),
        patch.object(
            LayeredState, "update", autospec=True, side_effect=LayeredState.update
        ) as update_spy,
    ):
        actual = paths.shortest_distances(
            origins, edges, allowed=within_budget, steer=lambda reached: staged_budgets
        )
    candidates = [
        (origin, origin + hops, hops)
        for origin, budget in budgets.items()
        for hops in range(budget + 1)
    ]
    assert rows(actual) == [record for record in candidates if record[1] <= 8]
    assert update_spy.call_count == 3


def test_search_recovers_from_executor_loss(spark, as_if_huge):
    actual = paths.shortest_distances(
        sources(spark, 0),
        make_chain_edges(spark, 7),
        on_progress=lambda _: simulate_executor_loss(spark),
    )
    assert collect_by_key(actual) == {n: n for n in range(8)}


def test_hop_limit_keeps_longer_direct_edge(spark):
    edges = table(spark, [(0, 2, 10), (0, 1, 1), (1, 2, 1)], WEIGHTED_EDGE_SCHEMA)
    actual = paths.distances_by_hop_limit(sources(spark, 0), edges, 3).where("id = 2")
    assert collect_by_key(actual.select("hop_limit", "distance")) == {1: 10, 2: 2, 3: 2}


def test_search_raises_when_not_converged(spark):
    with pytest.raises(NotConvergedError):
        paths.shortest_routes(
            sources(spark, 0), make_chain_edges(spark, 4), max_rounds=3
        )
    assert (
        collect_by_key(
            paths.shortest_distances(sources(spark, 0), make_chain_edges(spark, 12))
        )[12]
        == 12
    )


@pytest.mark.parametrize("weight", [-1.0, math.nan])
def test_invalid_weights_raise(spark, weight):
    with pytest.raises(ValueError, match="negative or NaN"):
        paths.shortest_distances(
            sources(spark, 0), table(spark, [(0, 1, weight)], WEIGHTED_EDGE_SCHEMA)
        )


def test_edges_with_null_weight_are_skipped(spark):
    edges = table(spark, [(0, 1, None), (0, 2, 1)], WEIGHTED_EDGE_SCHEMA)
    assert collect_by_key(paths.shortest_distances(sources(spark, 0), edges)) == {
        0: 0,
        2: 1,
    }


def test_custom_rule_finds_widest_path(spark):
    edges = table(
        spark, [(0, 1, 5), (1, 2, 4), (0, 2, 1), (2, 0, 9)], WEIGHTED_EDGE_SCHEMA
    )
    initial_state = sources(spark, 0).withColumn("width", lit(math.inf))
    result = propagate(
        initial_state, edges, {"width": Rule(least("width", "weight"), F.max, greatest)}
    )
    assert result.settled
    assert collect_by_key(result.frame) == {0: math.inf, 1: 5, 2: 4}


def test_rule_can_compare_message_with_destination_state(spark, either_size):
    edges = table(
        spark,
        [(0, 1, 1), (0, 2, 3), (0, 3, 9), (1, 2, 1), (1, 3, 1)],
        WEIGHTED_EDGE_SCHEMA,
    )
    halving_rule = Rule(
        expr("if(2 * (distance + weight) > dst_distance, NULL, distance + weight)")
    )
    initial_state = sources(spark, 0).withColumn("distance", lit(0.0))
    assert collect_by_key(
        propagate(
            initial_state, edges, {"distance": halving_rule}, see_receivers=True
        ).frame
    ) == {0: 0, 1: 1, 2: 3, 3: 2}
