"""Read and write graphs as ``vertices`` and ``edges`` tables that are committed atomically."""

from __future__ import annotations

from pyspark.sql import SparkSession

from spokewise.operators.graph import Graph
from spokewise.sources.store import TableStore


def write_graph(graph: Graph, path: str) -> None:
    """Commit the graph as a new version of the store at ``path``."""
    with TableStore(graph.vertices.sparkSession, path).commit() as commit:
        commit.replace("vertices", graph.vertices)
        commit.replace("edges", graph.edges)


def read_graph(spark: SparkSession, path: str) -> Graph:
    """Read the latest committed graph at ``path`` using its stored schemas."""
    snapshot = TableStore(spark, path).snapshot()
    return Graph(snapshot.read("vertices"), snapshot.read("edges"))
