"""Build and audit the follower graph from potentially inconsistent profiles and edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from spokewise.operators.graph import Graph, Message, aggregate_messages
from spokewise.sources.follower_files import fill_missing_nickname


def follower_graph(profiles: DataFrame, edges: DataFrame) -> Graph:
    """Build a graph with one vertex per ``user_id`` or edge endpoint, keeping its minimum (``name``, ``nickname``)."""
    users = profiles.select(
        col("user_id").alias("id"),
        "name",
        fill_missing_nickname(col("nickname")).alias("nickname"),
    )
    return Graph.bind(users, edges.select("src", "dst"))


def resolve_user_names(profiles: DataFrame) -> DataFrame:
    """Return each profile ``id`` with its minimum non-null ``name``, without scanning the edges."""
    return profiles.groupBy(col("user_id").alias("id")).agg(F.min("name").alias("name"))


def audit_follower_graph(profiles: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute data quality metrics for the profiles and edges as (``measure``, ``total``) rows."""
    profile_stats = (
        profiles.groupBy(col("user_id").alias("id"), "name", "nickname")
        .count()
        .groupBy("id")
        .agg(F.sum("count").alias("profiles"), count("*").alias("variants"))
    )
    edge_count = col("count")
    edge_stats = aggregate_messages(
        edges.groupBy("src", "dst").count(),
        edges=Message(F.sum, to_src=edge_count, to_dst=lit(0)),
        repeats=Message(F.sum, to_src=edge_count - 1),
        loops=Message(F.sum, to_src=when(col("src") == col("dst"), edge_count)),
    )
    metrics = {
        "users": count("*"),
        "edges": F.sum("edges"),
        "repeated_ids": count_if(col("profiles") > 1),
        "conflicting_ids": count_if(col("variants") > 1),
        "missing_profiles": count_if(isnull("profiles")),
        "isolated_users": count_if(isnull("edges")),
        "repeated_edges": F.sum("repeats"),
        "self_loops": F.sum("loops"),
    }
    totals = profile_stats.join(edge_stats, "id", "full").agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    return totals.fillna(0).unpivot([], list(metrics), "measure", "total")
