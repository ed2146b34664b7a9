"""Build, store and report on the follower graph from user and edge files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from spokewise.followers.watched import list_followers
from spokewise.operators.graph import Graph, out_degrees
from spokewise.operators.walks import bounded_depths
from spokewise.plans.concurrency import run_concurrently
from spokewise.plans.joins import lookup_join
from spokewise.sources.follower_files import parse_edge_lines, parse_user_lines
from spokewise.sources.graphs import read_graph
from spokewise.sources.lines import read_lines
from spokewise.sources.store import Commit, TableStore


def _store_parsed_lines(
    commit: Commit, parsed_lines: DataFrame, table: str, columns: list[str]
) -> DataFrame:
    rejected_table = f"rejected_{table}"
    commit.drop(table, rejected_table)
    target_table = when(col("valid"), table).otherwise(rejected_table)
    commit.append_split(
        parsed_lines,
        target_table,
        {table: columns, rejected_table: ["file_name", "line"]},
    )
    return commit.read(table)


def _store_graph(
    spark: SparkSession, commit: Commit, users_path: str, edges_path: str, strict: bool
) -> Graph:
    user_lines = parse_user_lines(read_lines(spark, users_path), strict=strict)
    edge_lines = parse_edge_lines(read_lines(spark, edges_path), strict=strict)
    profiles = _store_parsed_lines(
        commit, user_lines, "profiles", ["id", "name", "nickname"]
    )
    edges = _store_parsed_lines(commit, edge_lines, "edges", ["src", "dst", "weight"])
    commit.replace("vertices", Graph.bind(profiles, edges).vertices)
    return Graph(commit.read("vertices"), edges)


def _build_user_report(graph: Graph, names: DataFrame, rounds: int) -> DataFrame:
    watched_flags = names.select("name", lit(True).alias("watched")).distinct()
    return (
        lookup_join(bounded_depths(graph, rounds), watched_flags, ["name"], "left")
        .join(out_degrees(graph.edges), "id", "left")
        .fillna({"watched": False, "out_degree": 0})
        .selectExpr(
            "id AS user_id", "name", "nickname", "watched", "out_degree", "depth"
        )
    )


def build_follower_graph(
    spark: SparkSession,
    users_path: str,
    edges_path: str,
    output_path: str,
    *,
    strict: bool = False,
) -> Graph:
    """Write a graph with one vertex per user and one edge per valid line, then read it back.

    Lines with invalid ids are quarantined in ``rejected_profiles`` and ``rejected_edges``. With ``strict``,
    they fail the job instead and nothing is committed.
    """
    with TableStore(spark, output_path).commit() as commit:
        _store_graph(spark, commit, users_path, edges_path, strict)
    return read_graph(spark, output_path)


def run_follower_report(
    spark: SparkSession,
    users_path: str,
    edges_path: str,
    output_path: str,
    names: DataFrame,
    rounds: int = 2,
    *,
    strict: bool = False,
) -> TableStore:
    """Atomically commit the graph, a ``listing`` of the followers of ``names`` and a ``users`` report.

    ``users`` contains each user's watched flag, out-degree and depth after ``rounds`` iterations.
    """
    store = TableStore(spark, output_path)
    with store.commit() as commit:
        graph = _store_graph(spark, commit, users_path, edges_path, strict)
        run_concurrently(
            spark,
            lambda: commit.replace(
                "listing", list_followers(graph.vertices, graph.edges, names)
            ),
            lambda: commit.replace("users", _build_user_report(graph, names, rounds)),
        )
    return store
