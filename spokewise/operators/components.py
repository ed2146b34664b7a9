"""Connected components, strongly connected components and minimum spanning forests."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    when,
    xxhash64,
)

from spokewise.operators.graph import (
    Graph,
    Message,
    aggregate_messages,
    symmetrize_edges,
    endpoints,
    neighbor_pairs,
    simple_edges,
    canonicalize_edges,
    remove_self_loops,
)
from spokewise.operators.propagation import Rule, propagate
from spokewise.plans.iteration import ROUNDS_PER_WRITE
from spokewise.plans.joins import join_vertex_attributes, lookup_join
from spokewise.plans.staging import Staged, stage, stage_table


def _random_order_key(seed: int) -> Column:
    """Return a deterministic pseudo-random sort key for ``id``, avoiding the worst case on paths with sorted ids."""
    return struct(xxhash64("id", lit(seed)).alias("priority"), "id")


def resolve_merges(levels: Sequence[DataFrame]) -> DataFrame:
    """Resolve each ``id`` to its final ``group``, where the groups of each level are the ids of the next."""
    resolved = levels[-1]
    for level in reversed(levels[:-1]):
        parents = resolved.select(col("id").alias("group"), col("group").alias("above"))
        resolved = lookup_join(level, parents, ["group"], "left").select(
            "id", coalesce("above", "group").alias("group")
        )
    return resolved


def label_groups(
    vertices: DataFrame, groups: DataFrame, **aggregations: Column
) -> DataFrame:
    """Label each ``id`` with its group's minimum id (``group_id``), ``group_size`` and any extra aggregations.

    ``groups`` maps ids to a ``group`` identified by one of its members. Unmapped vertices form singleton groups.
    """
    members = stage(
        vertices.join(groups, "id", "left").withColumn("group", coalesce("group", "id"))
    ).frame
    summary = members.groupBy("group").agg(
        F.min("id").alias("group_id"),
        count("*").alias("group_size"),
        *(aggregation.alias(name) for name, aggregation in aggregations.items()),
    )
    return lookup_join(members.select("id", "group"), summary, ["group"]).drop("group")


def _assign_representatives(edges: Staged, level: int) -> tuple[Staged, bool]:
    """Return each ``id`` with the lowest-labeled vertex within a few hops as its ``group``, and a convergence flag."""
    # The first level holds all the data, and plain ids are cheaper to aggregate than structs.
    label, representative_col = (
        (_random_order_key(level), "label.id") if level else (col("id"), "label")
    )
    initial_state = (
        edges.frame.select(col("src").alias("id")).distinct().withColumn("label", label)
    )
    result = propagate(
        initial_state, edges, {"label": Rule(col("label"))}, rounds=ROUNDS_PER_WRITE
    )
    return (
        result.state.shrink(
            lambda state: state.select("id", col(representative_col).alias("group"))
        ),
        result.settled,
    )


def connected_components(graph: Graph, **aggregations: Column) -> DataFrame:
    """Label each vertex with its weakly connected component; see ``label_groups`` for the output columns.

    Each pass propagates the minimum label for a few rounds, then contracts vertices that share a
    label. Paths shrink by a constant factor per pass, so the number of passes is logarithmic in the
    graph's diameter.
    """
    edges = stage(neighbor_pairs(graph.edges))
    levels: list[DataFrame] = []
    while True:
        groups, converged = _assign_representatives(edges, len(levels))
        levels.append(groups.frame)
        if converged:
            break
        contracted = join_vertex_attributes(edges.frame, groups).selectExpr(
            "src_group AS src", "dst_group AS dst"
        )
        previous_edges = edges
        edges = stage_table(simple_edges(contracted))
        previous_edges.discard()
        if edges.rows == 0:
            break
    return label_groups(graph.vertices, resolve_merges(levels), **aggregations)


def strong_components(graph: Graph) -> DataFrame:
    """Label each vertex with its strongly connected component.

    Each pass finds every vertex's minimum ancestor and minimum descendant in a pseudo-random order.
    If they are the same vertex, it identifies the component. Members of any other component share
    both labels, so edges whose endpoints' labels differ are dropped before the next pass.
    """
    edges = stage(simple_edges(graph.edges))
    components = [graph.vertices.select("id", col("id").alias("group")).limit(0)]
    upstream = col("upstream")
    while edges.rows:
        initial_state = endpoints(edges.frame).select(
            "id",
            _random_order_key(len(components)).alias("label"),
            explode(lit([False, True])).alias("upstream"),
        )
        rules = {"label": Rule(when(upstream == col("backward"), col("label")))}
        labels = propagate(
            initial_state, symmetrize_edges(edges.frame), rules, lanes=["upstream"]
        )
        label_pairs = stage(
            labels.frame.groupBy("id").agg(
                F.max(when(~upstream, col("label.id"))).alias("group"),
                F.max(when(upstream, col("label.id"))).alias("reaches"),
            )
        ).frame
        is_resolved = col("group") == col("reaches")
        components.append(label_pairs.where(is_resolved).select("id", "group"))
        unresolved = label_pairs.where(~is_resolved).select(
            "id", struct("group", "reaches").alias("answer")
        )
        remaining_edges = join_vertex_attributes(edges.frame, unresolved).where(
            col("src_answer") == col("dst_answer")
        )
        previous_edges = edges
        edges = stage_table(remaining_edges.select("src", "dst"))
        previous_edges.discard()
        labels.state.discard()
    return label_groups(
        graph.vertices.select("id"), reduce(DataFrame.unionByName, components)
    )


def spanning_forest(edges: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the minimum spanning forest, ignoring edge direction. ``order_by`` must rank the edges without ties.

    Uses Boruvka's algorithm: each tree selects its minimum edge to another tree, and the connected trees
    are merged. Each pass at least halves the number of trees.
    """
    record = struct(
        struct(*order_by).alias("rank"), struct(*edges.columns).alias("edge")
    )
    candidates = stage_table(
        remove_self_loops(edges).select("src", "dst", record.alias("record"))
    )
    selected = [candidates.frame.limit(0)]
    while candidates.rows:
        payload = struct("record", "src", "dst")
        min_edges = aggregate_messages(
            candidates.frame, first=Message(F.min, payload, payload)
        )
        selected.append(stage(min_edges.select("first.*").distinct()).frame)
        trees = connected_components(
            Graph(endpoints(selected[-1]), selected[-1])
        ).select("id", "group_id")
        contracted = join_vertex_attributes(candidates.frame, trees).selectExpr(
            "src_group_id AS src", "dst_group_id AS dst", "record"
        )
        deduplicated = (
            canonicalize_edges(remove_self_loops(contracted))
            .groupBy("src", "dst")
            .agg(F.min("record").alias("record"))
        )
        previous_candidates = candidates
        candidates = stage_table(deduplicated)
        previous_candidates.discard()
    return reduce(DataFrame.unionByName, selected).select("record.edge.*")
