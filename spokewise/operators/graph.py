"""A directed property multigraph backed by two DataFrames, and its one-hop operators."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from spokewise.plans.joins import join_vertex_attributes, lookup_join
from spokewise.plans.staging import Staged, stage


@dataclass(frozen=True)
class Message:
    """The values each edge sends to its source, destination or both, and the function that aggregates them."""

    reduce: Callable[[Column], Column]
    to_src: Column | None = None
    to_dst: Column | None = None


def aggregate_messages(edges: DataFrame, /, **messages: Message) -> DataFrame:
    """Return one row per receiving ``id``, with an aggregated column per message. Null values are not sent."""

    def build_message_struct(endpoint: str) -> Column:
        payloads = (
            lit(getattr(message, f"to_{endpoint}")).alias(name)
            for name, message in messages.items()
        )
        return struct(col(endpoint).alias("id"), *payloads)

    return (
        edges.select(
            inline(array(build_message_struct("src"), build_message_struct("dst")))
        )
        .where(reduce(or_, map(isnotnull, messages)))
        .groupBy("id")
        .agg(
            *(
                message.reduce(col(name)).alias(name)
                for name, message in messages.items()
            )
        )
    )


def degrees(edges: DataFrame) -> DataFrame:
    """Return the ``in_degree`` and ``out_degree`` of each endpoint ``id``. A self-loop adds one to both."""
    return aggregate_messages(
        edges,
        in_degree=Message(count, to_dst=lit(1)),
        out_degree=Message(count, to_src=lit(1)),
    )


def out_degrees(edges: DataFrame) -> DataFrame:
    """Return the ``out_degree`` of each ``id`` that has an outgoing edge."""
    return edges.groupBy(col("src").alias("id")).agg(count("*").alias("out_degree"))


def endpoints(edges: DataFrame) -> DataFrame:
    """Return the distinct ``id`` values that appear as a source or destination."""
    return edges.select(explode(array("src", "dst")).alias("id")).distinct()


def remove_self_loops(edges: DataFrame) -> DataFrame:
    """Drop edges whose source and destination are the same vertex."""
    return edges.where("src != dst")


def simple_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct ``(src, dst)`` pairs, excluding self-loops."""
    return remove_self_loops(edges).select("src", "dst").distinct()


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap ``src`` and ``dst``, preserving edge attributes."""
    return edges.withColumns({"src": col("dst"), "dst": col("src")})


def canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient each edge from its smaller to its larger endpoint, so both directions share a grouping key."""
    return edges.withColumns(
        {"src": least("src", "dst"), "dst": greatest("src", "dst")}
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions in a single scan, flagging the reversed copy as ``backward``."""
    attributes = [f"`{name}`" for name in edges.columns if name not in ("src", "dst")]
    return edges.selectExpr(
        "stack(2, src, dst, false, dst, src, true) AS (src, dst, backward)", *attributes
    )


def neighbor_pairs(edges: DataFrame) -> DataFrame:
    """Return each pair of adjacent vertices once per direction, excluding self-loops."""
    return symmetrize_edges(simple_edges(canonicalize_edges(edges))).drop("backward")


def incident_edges(edges: DataFrame, vertex_id: str | int) -> DataFrame:
    """Return the non-loop edges incident to ``vertex_id``, with their ``direction`` and the neighbor's ``id``."""
    is_outgoing = col("src") == vertex_id
    is_incoming = col("dst") == vertex_id
    return remove_self_loops(edges.where(is_outgoing | is_incoming)).withColumns(
        {
            "direction": when(is_outgoing, "out").otherwise("in"),
            "id": when(is_outgoing, col("dst")).otherwise(col("src")),
        }
    )


@dataclass(frozen=True)
class Graph:
    """Vertices unique by ``id`` and edges from ``src`` to ``dst``. Parallel edges and self-loops are allowed."""

    vertices: DataFrame
    edges: DataFrame

    @classmethod
    def bind(cls, vertices: DataFrame, edges: DataFrame) -> Graph:
        """Build a graph from vertex and edge tables that may be inconsistent.

        Vertices are deduplicated by id, keeping the row with the smallest attributes (nulls last). Missing
        endpoints are added as vertices with null attributes, and isolated vertices are kept.
        """
        attributes = [name for name in vertices.columns if name != "id"]
        all_vertices = vertices.unionByName(endpoints(edges), allowMissingColumns=True)
        if not attributes:
            return cls(all_vertices.distinct(), edges)
        nulls_last = [
            field
            for name in attributes
            for field in (isnull(name).alias(f"no_{name}"), name)
        ]
        deduplicated = all_vertices.groupBy("id").agg(
            F.min(struct(*nulls_last)).alias("chosen")
        )
        return cls(
            deduplicated.select("id", *(f"chosen.{name}" for name in attributes)), edges
        )

    @cached_property
    def staged_vertices(self) -> Staged:
        """The vertex table, materialized and measured once for reuse across operators."""
        return stage(self.vertices)

    def topology(self) -> Graph:
        """Return the graph without vertex or edge attributes."""
        return Graph(self.vertices.select("id"), self.edges.select("src", "dst"))

    def map_vertices(self, **attributes: Column) -> Graph:
        """Add or replace vertex attributes without changing the topology."""
        if "id" in attributes:
            raise ValueError("changing ids would detach the vertices from their edges")
        return Graph(self.vertices.withColumns(attributes), self.edges)

    def subgraph(
        self,
        *,
        edge: Column | None = None,
        src: Column | None = None,
        dst: Column | None = None,
        triplet: Column | None = None,
    ) -> Graph:
        """Filter edges by predicates on the edge and its endpoints, keeping all vertices.

        The ``triplet`` predicate can reference an edge and both endpoints, using the columns of ``triplets``.
        """
        edges = self.edges if edge is None else self.edges.where(edge)
        for endpoint, condition in (("src", src), ("dst", dst)):
            if condition is not None:
                matching_ids = self.vertices.where(condition).select(
                    col("id").alias(endpoint)
                )
                edges = lookup_join(edges, matching_ids, [endpoint], "semi")
        if triplet is not None:
            edges = join_vertex_attributes(edges, self.staged_vertices, "left").where(
                triplet
            )
        return Graph(self.vertices, edges.select(*self.edges.columns))

    def triplets(self) -> DataFrame:
        """Return each edge with the attributes of both endpoints, as ``src_*`` and ``dst_*`` columns."""
        return join_vertex_attributes(self.edges, self.staged_vertices, "left")

    def aggregate_neighbors(self, **messages: Message) -> DataFrame:
        """Aggregate the messages each vertex receives from its edges. Messages may use any triplet column."""
        return aggregate_messages(self.triplets(), **messages)

    def with_degrees(self) -> DataFrame:
        """Return every vertex with its ``in_degree`` and ``out_degree``, defaulting to zero."""
        joined = self.vertices.join(degrees(self.edges), "id", "left")
        return joined.fillna(0, ["in_degree", "out_degree"])
