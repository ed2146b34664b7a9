"""Helpers for reconstructing shortest paths on large graphs in few rounds.

A region search first computes only the costs. These identify the shortest-path edges, which form a tree except
where paths tie. Unbranched segments are then built by pointer doubling, in a logarithmic number of joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_repeat, col, count_if, lit

from spokewise.operators.packed_search import search_by_region
from spokewise.plans.iteration import ACTIVE
from spokewise.plans.joins import join_vertex_attributes, salted_join
from spokewise.plans.staging import Staged, stage, stage_result, stage_table

# The region search sums costs as doubles, which represent every integer below this limit exactly.
_MAX_EXACT_COST = 2**53


def shortest_path_edges(
    sources: DataFrame, edges: Staged, cost: Column, layout: DataFrame
) -> Staged:
    """Return the edges on any path of minimum integer ``cost``. Only valid if the ``is_exact`` metric is true."""
    starts = stage(sources.selectExpr("id", "0L AS search"))
    cost_edges = edges.shrink(
        lambda df: df.select("src", "dst", cost.cast("double").alias("weight"))
    )
    min_costs = stage_result(
        lambda: search_by_region(starts, cost_edges, layout).selectExpr(
            "id", "distance AS cost"
        )
    )
    triplets = join_vertex_attributes(
        edges.frame.select("src", "dst", "weight"), min_costs
    )
    path_edges = triplets.where(col("src_cost") + cost == col("dst_cost")).drop(
        "src_cost"
    )
    is_exact = count_if(col("dst_cost") >= _MAX_EXACT_COST) == 0
    return stage_table(path_edges, is_exact=is_exact).select("src", "dst", "weight")


def _prepend_segments(suffixes: DataFrame, segments: DataFrame) -> DataFrame:
    """Prepend to each suffix the segment that ends at its ``src``."""
    prefixes = segments.selectExpr("dst AS src", "struct(*) AS before")
    return salted_join(suffixes, prefixes, ["src"]).selectExpr(
        "before.src",
        "dst",
        "before.weight + weight AS weight",
        "concat(before.steps, steps) AS steps",
        f"before.{ACTIVE}",
    )


def contract_unbranched_paths(
    sources: DataFrame, edges: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Contract edges into path segments. All edges must be reachable from ``sources``.

    A *merge vertex* is a source or a vertex with multiple in-edges. Returns the segment leading to each vertex from
    its last merge vertex, and all segments between consecutive merge vertices.
    A segment has a ``src``, a ``dst``, a total ``weight`` and ``steps``, which lists its vertices after the first.
    """
    multi_parent_vertices = (
        edges.groupBy("dst").count().where("count > 1").select("dst")
    )
    merge_vertices = stage_table(
        multi_parent_vertices.union(sources.select("id")).distinct()
    ).frame
    edge_segments = edges.withColumns({"steps": array("dst"), ACTIVE: lit(True)})
    zero = lit(0).cast(edges.schema["weight"].dataType)
    empty_segment = {
        "src": col("dst"),
        "weight": zero,
        "steps": array_repeat("dst", 0),
        ACTIVE: lit(False),
    }
    initial_state = edge_segments.join(merge_vertices, "dst", "anti").unionByName(
        merge_vertices.withColumns(empty_segment)
    )
    state = stage_table(initial_state, active=count_if(ACTIVE))
    while state.metrics[ACTIVE]:
        previous_state = state
        extended = _prepend_segments(
            state.frame.where(ACTIVE), state.frame.hint("merge")
        )
        state = stage_table(
            state.frame.where(~col(ACTIVE)).unionByName(extended),
            active=count_if(ACTIVE),
        )
        previous_state.discard()
    return state.frame.drop(ACTIVE), _prepend_segments(
        edge_segments.join(merge_vertices, "dst", "semi"), state.frame
    ).drop(ACTIVE)
