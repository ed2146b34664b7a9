"""Tests for k-core decomposition on graphs partitioned into regions."""

from spokewise.operators.cohesion import core_numbers
from spokewise.operators.graph import Graph, endpoints
from spokewise.plans.settings import TASK_ROWS, settings
from tests import brute_force
from tests.support import collect_by_key, counted_jobs, table


def test_core_numbers_are_exact_across_regions(spark):
    vertices, edges = brute_force.make_edge_case_graph(5)
    graph = Graph(
        table(spark, zip(vertices), "id long"),
        table(spark, edges, "src long, dst long"),
    )
    with settings(spark, {TASK_ROWS: "30"}):
        assert collect_by_key(core_numbers(graph)) == brute_force.core_numbers(
            vertices, edges
        )


def test_core_numbers_avoid_one_job_per_edge_on_long_chain(spark):
    chain = spark.range(200).selectExpr("id AS src", "id + 1 AS dst")
    with settings(spark, {TASK_ROWS: "90"}), counted_jobs(spark) as get_job_count:
        assert collect_by_key(
            core_numbers(Graph(endpoints(chain), chain))
        ) == dict.fromkeys(range(201), 1)
    assert get_job_count() < 60
