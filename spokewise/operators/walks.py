"""Lengths of the walks that end or start at each vertex."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, when

from spokewise.operators.graph import Graph, degrees, reverse_edges
from spokewise.operators.propagation import Rule, propagate
from spokewise.plans.staging import stage


def bounded_depths(graph: Graph, max_depth: int) -> DataFrame:
    """Return each vertex with its ``depth``: the length of the longest walk ending there, capped at ``max_depth``.

    All vertices start at 0, and in each round every edge sends its source's depth plus one.
    Walks may repeat edges, so any vertex on or downstream of a cycle reaches the cap.
    """
    initial_graph = Graph(graph.staged_vertices.frame, graph.edges).map_vertices(
        depth=lit(0)
    )
    rules = {"depth": Rule(col("depth") + 1, F.max, greatest)}
    depths = propagate(
        initial_graph.vertices.select("id", "depth"),
        graph.edges.select("src", "dst"),
        rules,
        rounds=max_depth,
    )
    return initial_graph.vertices.drop("depth").join(depths.frame, "id")


def longest_outgoing_walks(graph: Graph) -> DataFrame:
    """Return each ``id`` with a ``reaches_cycle`` flag and, if false, the edge count of its ``longest`` walk.

    Vertices are processed in reverse topological order, starting from the sinks: each notifies its predecessors
    once all its successors are resolved. Any vertex left unresolved is on a cycle or leads to one.
    """
    reversed_edges = stage(reverse_edges(graph.edges.select("src", "dst").distinct()))
    initial_state = degrees(reversed_edges.frame).select(
        "id", col("in_degree").alias("waiting"), lit(0).alias("longest")
    )
    is_resolved = col("waiting") == 0
    rules = {
        "waiting": Rule(
            when(is_resolved, 1),
            count,
            lambda num_pending, num_resolved: num_pending - num_resolved,
        ),
        "longest": Rule(when(is_resolved, col("longest") + 1), F.max, greatest),
    }
    final_state = graph.vertices.select("id").join(
        propagate(initial_state, reversed_edges, rules).frame, "id", "left"
    )
    return final_state.fillna(0, ["waiting", "longest"]).select(
        "id",
        (~is_resolved).alias("reaches_cycle"),
        when(is_resolved, col("longest")).alias("longest"),
    )
