"""Per-vertex cohesion metrics, ignoring edge direction: triangle counts and k-core decomposition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    when,
)

from spokewise.operators.graph import (
    Graph,
    Message,
    aggregate_messages,
    neighbor_pairs,
    out_degrees,
    simple_edges,
    canonicalize_edges,
)
from spokewise.operators.packed_cores import core_numbers_by_region
from spokewise.operators.propagation import Adjacency
from spokewise.plans.iteration import ACTIVE, iterate
from spokewise.plans.joins import repartition_across_cores, join_vertex_attributes
from spokewise.plans.layers import LayeredState
from spokewise.plans.settings import broadcast_bytes, task_rows
from spokewise.plans.staging import stage

_BYTES_PER_NEIGHBOR = 8


def triangle_counts(graph: Graph) -> DataFrame:
    """Compute the ``neighbors`` count, ``triangles`` count and ``clustering`` coefficient for each vertex ``id``.

    Each edge is oriented towards its higher-degree endpoint. This bounds out-degree by sqrt(2 * edges),
    regardless of a vertex's degree, and each triangle is found exactly once by intersecting the
    adjacency lists of its two lowest-ranked vertices. Pairs of neighbours are never enumerated.
    """
    edges = stage(simple_edges(canonicalize_edges(graph.edges)))
    degrees = stage(
        aggregate_messages(edges.frame, neighbors=Message(count, lit(1), lit(1)))
    )
    src_is_lower = col("src_neighbors") <= col("dst_neighbors")
    lower = when(src_is_lower, col("src")).otherwise(col("dst"))
    higher = when(src_is_lower, col("dst")).otherwise(col("src"))
    adjacency_lists = (
        join_vertex_attributes(edges.frame, degrees)
        .groupBy(lower.alias("id"))
        .agg(collect_list(higher).alias("above"))
    )
    triangles = (
        join_vertex_attributes(repartition_across_cores(edges), adjacency_lists)
        .select(
            "src",
            "dst",
            explode(array_intersect("src_above", "dst_above")).alias("apex"),
        )
        .select(explode(array("src", "dst", "apex")).alias("id"))
        .groupBy("id")
        .agg(count("*").alias("triangles"))
    )
    max_triangles = col("neighbors") / 2 * (col("neighbors") - 1)
    return (
        graph.vertices.select("id")
        .join(degrees.frame, "id", "left")
        .join(triangles, "id", "left")
        .fillna(0, ["neighbors", "triangles"])
        .withColumn(
            "clustering",
            when(col("neighbors") > 1, col("triangles") / max_triangles).otherwise(0.0),
        )
    )


def _supported_core_level() -> Column:
    """Given ``votes`` per ``id`` and ``core``, cap ``core`` at the number of neighbours with at least that estimate.

    Estimates are pre-aggregated by value before the shuffle, and there are at most 2 * sqrt(edges) distinct values.
    """
    cumulative_window = (
        Window.partitionBy("id")
        .orderBy(desc("core"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return least("core", F.sum("votes").over(cumulative_window))


def _update_all_cores(start: DataFrame, adjacency: Adjacency) -> DataFrame:
    """Recompute every vertex's core estimate in each round, running several rounds per Spark job."""
    vote_aggs = [
        count_if(adjacency.travels).alias("votes"),
        bool_or(adjacency.stays).alias("own"),
    ]
    estimate = F.max("supported")
    update_aggs = [
        estimate.alias("core"),
        (estimate < F.max(when(col("own"), col("core")))).alias(ACTIVE),
    ]
    send_messages = adjacency.fan_out()

    def update_estimates(estimates: DataFrame) -> DataFrame:
        votes = (
            send_messages(estimates).groupBy(adjacency.receiver, "core").agg(*vote_aggs)
        )
        return (
            votes.withColumn("supported", _supported_core_level())
            .groupBy("id")
            .agg(*update_aggs)
        )

    return iterate(
        start,
        update_estimates,
        max_rounds=adjacency.edges.rows + 2,
        arrange=adjacency.by_vertex,
    ).frame


def _update_cores_incrementally(start: DataFrame, adjacency: Adjacency) -> DataFrame:
    """In each round, recompute a vertex's core estimate only if a neighbour's estimate has just dropped below it."""
    with LayeredState(
        stage(start.withColumn(ACTIVE, lit(True)), active=count("*")), ["id"]
    ) as state:
        while state.frontier.rows:
            candidates = (
                adjacency.out_edges(state.frontier)
                .groupBy("dst")
                .agg(F.min("core").alias("fallen_to"))
            )
            affected = state.attach(candidates, "dst").where("dst_core > fallen_to")
            to_recompute = state.stage_for_round(
                affected.selectExpr("dst AS id", "dst_core AS core")
            )
            neighbor_cores = state.attach(adjacency.out_edges(to_recompute), "dst")
            votes = neighbor_cores.groupBy(
                "id", least("core", "dst_core").alias("core")
            ).agg(count("*").alias("votes"))
            levels = votes.select("id", _supported_core_level().alias("supported"))
            state.update(
                levels.groupBy("id").agg(F.max("supported").alias("estimate")),
                lambda *_: col("estimate"),
            )
        return state.whole.frame


def core_numbers(graph: Graph) -> DataFrame:
    """Compute the ``core`` number of each ``id``: the largest k such that it is in a subgraph of minimum degree k.

    Estimates start at the vertex degrees. Each is lowered to the h-index of its neighbours' estimates until all
    converge to the exact values (Montresor, De Pellegrini and Miorandi, 2013).

    Convergence takes many rounds with few updates each, so a graph too large for one task is partitioned into regions
    that keep each adjacency list intact. If a list exceeds the session's broadcast threshold, a join-based
    implementation that can split it is used instead.
    """
    spark = graph.edges.sparkSession
    edges = stage(neighbor_pairs(graph.edges))
    start = stage(
        out_degrees(edges.frame).withColumnRenamed("out_degree", "core"),
        most=F.max("core"),
    )
    if edges.rows > task_rows(spark) and _BYTES_PER_NEIGHBOR * start.metrics[
        "most"
    ] <= broadcast_bytes(spark):
        cores = core_numbers_by_region(edges)
    else:
        with Adjacency(edges) as adjacency:
            cores = (
                _update_all_cores
                if adjacency.is_light()
                else _update_cores_incrementally
            )(start.frame, adjacency)
    all_vertices = graph.vertices.select("id").join(cores, "id", "left")
    return all_vertices.select("id", coalesce("core", lit(0)).cast("int").alias("core"))
