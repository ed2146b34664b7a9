"""Tests for graph construction and single-hop operators."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, upper, when

from spokewise import Graph, Message
from spokewise.operators.graph import incident_edges, out_degrees
from spokewise.sources.graphs import read_graph, write_graph
from tests.support import assert_same_result, collect_by_key, rows, table


@pytest.fixture
def graph(spark):
    vertices_df = table(
        spark,
        [(1, "b"), (1, None), (1, "a"), (2, "c"), (4, "alone")],
        "id long, name string",
    )
    edges_df = table(
        spark,
        [(1, 2, 5), (1, 2, 5), (2, 3, 7), (1, 1, 1)],
        "src long, dst long, weight int",
    )
    return Graph.bind(vertices_df, edges_df)


def test_bind_deduplicates_adds_missing_endpoints_and_keeps_isolated_vertices(graph):
    assert collect_by_key(graph.vertices) == {1: "a", 2: "c", 3: None, 4: "alone"}
    assert rows(Graph.bind(graph.vertices.select("id"), graph.edges).vertices) == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_triplets_keep_every_edge(either_size, graph):
    triplets_df = graph.triplets().select("src_name", "dst_name", "weight")
    assert rows(triplets_df) == [
        ("a", "a", 1),
        ("a", "c", 5),
        ("a", "c", 5),
        ("c", None, 7),
    ]


def test_subgraph_filters_edges_and_keeps_all_vertices(graph):
    assert rows(graph.subgraph(src=col("name") == "c").edges) == [(2, 3, 7)]
    subgraph = graph.subgraph(edge=col("weight") > 1, dst=col("name").isin("a", "c"))
    assert rows(subgraph.edges) == [(1, 2, 5), (1, 2, 5)]
    assert subgraph.vertices.count() == 4


def test_map_vertices_preserves_topology(graph):
    mapped_graph = graph.map_vertices(name=upper("name"))
    assert collect_by_key(mapped_graph.vertices)[4] == "ALONE"
    assert mapped_graph.edges is graph.edges
    with pytest.raises(ValueError, match="ids"):
        graph.map_vertices(id=lit(0))


def test_aggregate_neighbors_omits_vertices_without_messages(graph):
    aggregated_df = graph.aggregate_neighbors(
        heard=Message(F.max, to_src=col("dst_name")),
        heavy=Message(F.sum, to_dst=when(col("weight") > 6, col("weight"))),
    )
    assert collect_by_key(aggregated_df) == {1: ("c", None), 3: (None, 7)}


def test_degrees_count_parallel_edges_and_self_loops(graph):
    assert collect_by_key(graph.topology().with_degrees()) == {
        1: (1, 3),
        2: (2, 1),
        3: (1, 0),
        4: (0, 0),
    }
    assert collect_by_key(out_degrees(graph.edges)) == {1: 3, 2: 1}


def test_incident_edges_have_exactly_one_endpoint_at_anchor(graph):
    assert (
        rows(incident_edges(graph.edges, 1).select("direction", "id"))
        == [("out", 2)] * 2
    )
    assert rows(incident_edges(graph.edges, 2).select("direction", "id")) == [
        ("in", 1),
        ("in", 1),
        ("out", 3),
    ]


def test_graph_write_read_round_trip(spark, graph, tmp_path):
    write_graph(graph, str(tmp_path))
    loaded_graph = read_graph(spark, str(tmp_path))
    assert_same_result(loaded_graph.vertices, graph.vertices)
    assert_same_result(loaded_graph.edges, graph.edges)
