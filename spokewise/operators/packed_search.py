"""Shortest-path distances on a ``PackedGraph``.

Between rounds, a search stores only the distances to its entry vertices in each region. It needs one round per
region boundary on a shortest path, whereas a join-based search needs one per edge.
"""

from __future__ import annotations

import sys
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
)

from spokewise.operators.packed import (
    PackedGraph,
    Region,
    distinct,
    iter_equal_runs,
    concat_ranges,
    assign_region_keys,
)
from spokewise.plans.iteration import ACTIVE
from spokewise.plans.joins import join_vertex_attributes, lookup_join
from spokewise.plans.staging import Staged, stage, stage_table

# Pickle this module's functions by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

AXES = ("x", "y", "z")
_GOAL_AXES = tuple(f"goal_{axis}" for axis in AXES)
# A path may exceed its budget by this much, so that rounding errors never prune the shortest path.
_ROUNDING_TOLERANCE = 1e-6
# Above this queue size, expand only the lower-cost half, since the other distances are likely to improve again.
_SENDER_BATCH_SIZE = 32


def _index_region(edges: Region) -> Region:
    """Build adjacency arrays that index into ``keys``: the region's vertices and their remote out-neighbors."""
    keys, first_indices, dst = np.unique(
        edges.dst, return_index=True, return_inverse=True
    )
    degree = np.bincount(keys.searchsorted(edges.src), minlength=len(keys))
    return Region(
        number=edges.number,
        span=edges.span,
        keys=keys,
        degree=degree,
        starts=degree.cumsum() - degree,
        dst=dst.astype(np.int32),
        weight=edges.weight,
        barred=edges.barred.astype(np.min_scalar_type(edges.barred.max())),
        points=(
            np.column_stack([getattr(edges, axis)[first_indices] for axis in AXES])
            if hasattr(edges, "x")
            else None
        ),
    )


def _relax_region(
    region: Region, distance: np.ndarray, queue: np.ndarray, search: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Lower ``distance`` and the search budget in place. Return the visited vertices and the subset within budget."""
    weight = np.ones(len(region.dst)) if search["counts_hops"] else region.weight
    if search["bit"]:
        weight = np.where(region.barred & np.uint64(search["bit"]), np.inf, weight)
    goal = search["goal"]
    goal_point = np.array([search[axis] for axis in _GOAL_AXES])
    goal_distance = (
        distance[slice(*region.keys.searchsorted([goal, goal + 1]))]
        if goal is not None
        else distance[:0]
    )

    def estimate_total_cost(vertices: np.ndarray, path_cost: np.ndarray) -> np.ndarray:
        if goal is None:
            return path_cost
        deltas = region.points.take(vertices, axis=0) - goal_point
        return path_cost + np.sqrt(np.einsum("ij,ij->i", deltas, deltas))

    visited = [queue]
    budget = goal_distance.min(initial=search["budget"])
    while len(queue):
        senders, queue = queue, queue[:0]
        if len(senders) > _SENDER_BATCH_SIZE:
            estimates = estimate_total_cost(senders, distance[senders])
            half = len(senders) // 2
            order = estimates.argpartition(half)
            senders, queue = np.split(
                senders[order[estimates[order] <= budget + _ROUNDING_TOLERANCE]], [half]
            )
        counts = region.degree[senders]
        edge_indices = concat_ranges(region.starts[senders], counts)
        tentative = distance[senders].repeat(counts) + weight[edge_indices]
        receivers = region.dst[edge_indices]
        (improved,) = (tentative < distance[receivers]).nonzero()
        improved = improved[
            estimate_total_cost(receivers[improved], tentative[improved])
            <= budget + _ROUNDING_TOLERANCE
        ]
        np.minimum.at(distance, receivers[improved], tentative[improved])
        visited.append(receivers[improved])
        queue = distinct(np.concatenate([queue, visited[-1]]))
        budget = goal_distance.min(initial=budget)
    visited, search["budget"] = distinct(np.concatenate(visited)), budget
    return (
        visited,
        visited[
            estimate_total_cost(visited, distance[visited])
            <= budget + _ROUNDING_TOLERANCE
        ],
    )


def _to_list_array(
    arrays: tuple[np.ndarray, ...], data_type: pa.DataType
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, arrays)]), np.concatenate(arrays), data_type
    )


def _advance(finishing: bool, region: Region, rows: pa.Table) -> pa.Table:
    """Advance the searches that have active rows: messages with tentative distances to the region's entry ``keys``.

    Return the entry distances so far, active messages to other regions, and result rows with a null region.
    """
    is_active = pc.is_in(
        rows["search"], rows["search"].filter(rows[ACTIVE]).combine_chunks()
    )
    idle_rows, rows = rows.filter(pc.invert(is_active)), rows.filter(is_active).sort_by(
        "search"
    )
    if not rows.num_rows:
        return idle_rows
    sizes = pc.list_value_length(rows["keys"]).to_numpy()
    offsets = np.append(0, sizes.cumsum())
    is_message = rows[ACTIVE].to_numpy().repeat(sizes)
    flat_vertices = region.keys.searchsorted(pc.list_flatten(rows["keys"]).to_numpy())
    flat_distances = pc.list_flatten(rows["distances"]).to_numpy()
    budgets = rows["budget"].to_numpy()
    searches = rows.select(["counts_hops", "bit", "goal", *_GOAL_AXES]).to_pylist()
    distance = np.full(len(region.keys), np.inf)
    is_local = region.keys // region.span == region.number
    output_rows = []
    for _, run in iter_equal_runs(rows["search"].to_numpy()):
        search, search_slice = searches[run.start] | {
            "budget": budgets[run].min()
        }, slice(offsets[run.start], offsets[run.stop])
        entries = flat_vertices[search_slice]
        entry_distances = flat_distances[search_slice]
        is_stored = ~is_message[search_slice]
        distance[entries[is_stored]] = entry_distances[is_stored]
        improved = distinct(entries[entry_distances < distance[entries]])
        np.minimum.at(distance, entries, entry_distances)
        visited, reached = _relax_region(region, distance, improved, search)
        remote = reached[:0] if finishing else reached[~is_local[reached]]
        batches = [
            (region_id, True, remote[region_run])
            for region_id, region_run in iter_equal_runs(
                region.keys[remote] // region.span
            )
        ]
        if search["goal"] is not None:
            batches.append(
                (None, False, reached[region.keys[reached] == search["goal"]])
            )
        elif finishing:
            batches.append((None, False, reached[is_local[reached]]))
        # A goal-directed search that never left its source region is complete and needs no state.
        if not finishing and (
            search["goal"] is None
            or len(remote)
            or is_stored.any()
            or entry_distances.any()
        ):
            batches.append((region.number, False, distinct(entries)))
        output_rows += [
            (
                run.start,
                region_id,
                active,
                search["budget"],
                region.keys[indices],
                distance[indices],
            )
            for region_id, active, indices in batches
        ]
        distance[visited] = distance[entries] = np.inf
    row_indices, region_ids, active_flags, updated_budgets, keys, distances = zip(
        *output_rows
    )
    types = dict(zip(rows.column_names, rows.schema.types))
    columns = {"region": region_ids, ACTIVE: active_flags, "budget": updated_budgets}
    columns |= {
        "keys": _to_list_array(keys, types["keys"]),
        "distances": _to_list_array(distances, types["distances"]),
    }
    columns |= {
        name: rows[name].take(pa.array(row_indices))
        for name in types
        if name not in columns
    }
    return pa.concat_tables([idle_rows, pa.table(columns, rows.schema)])


def search_by_region(sources: Staged, edges: Staged, layout: DataFrame) -> DataFrame:
    """Compute the shortest ``distance`` from the ``sources`` of each numbered ``search`` to every reachable ``id``.

    Optional columns configure a search. ``counts_hops`` gives every edge weight 1. Edges with the search's ``bit``
    set in ``barred`` are skipped, and paths longer than ``budget`` are pruned. With a ``goal``, only that vertex is
    returned, and the Euclidean distance to it over the layout's ``AXES`` is the heuristic for pruning by budget.
    """
    vertices = keys = assign_region_keys(edges.frame, layout)
    searches = sources.frame
    axes = AXES if "goal" in sources.frame.columns else ()
    if axes:
        vertices = stage_table(keys.frame.join(layout.select("id", *axes), "id"))
        goals = vertices.select(goal_id="id", goal="key", **dict(zip(_GOAL_AXES, axes)))
        searches = lookup_join(
            searches.withColumnRenamed("goal", "goal_id"), goals, ["goal_id"], "left"
        )
    keyed_sources = stage(lookup_join(searches, keys, ["id"], "left")).frame
    keyed_edges = join_vertex_attributes(edges.frame, vertices).selectExpr(
        "src_key AS src",
        "dst_key AS dst",
        "weight",
        "barred" if "barred" in edges.frame.columns else "0L AS barred",
        *(f"dst_{axis} AS {axis}" for axis in axes),
    )
    # Add self-loops so every vertex is indexed in its region, even if it has no outgoing edges.
    self_loops = vertices.frame.selectExpr(
        "key AS src", "key AS dst", "0D AS weight", "0L AS barred", *axes
    )
    defaults = {
        "counts_hops": "false",
        "bit": "0L",
        "budget": "double('inf')",
        "goal": "bigint(NULL)",
    }
    defaults |= dict.fromkeys(_GOAL_AXES, "double(NULL)")
    with PackedGraph(
        keyed_edges.unionByName(self_loops), _index_region, sources.rows
    ) as graph:
        rows = keyed_sources.where(isnotnull("key")).selectExpr(
            "search",
            f"key DIV {graph.span} AS region",
            f"true AS {ACTIVE}",
            "array(key) AS keys",
            "array(0D) AS distances",
            *(
                name if name in keyed_sources.columns else f"{value} AS {name}"
                for name, value in defaults.items()
            ),
        )
        metrics = {ACTIVE: count_if(ACTIVE), "answers": count_if(isnull("region"))}
        state, results = stage_table(rows, **metrics), []
        schema = state.frame.schema.simpleString()
        while graph.regions > 1 and state.metrics[ACTIVE]:
            previous_state, pending = state, state.frame.where(isnotnull("region"))
            state = stage_table(
                graph.visit(pending, partial(_advance, False), schema), **metrics
            )
            if state.metrics["answers"]:
                results.append(state.frame.where(isnull("region")))
            if not previous_state.metrics["answers"]:
                previous_state.discard()
        entries = state.frame.where(f"{ACTIVE} OR goal IS NULL").withColumn(
            ACTIVE, lit(True)
        )
        results.append(
            stage_table(graph.visit(entries, partial(_advance, True), schema)).frame
        )
    pairs = arrays_zip(col("keys").alias("key"), col("distances").alias("distance"))
    reached = reduce(DataFrame.unionByName, results).select(
        "search", "goal", inline(pairs)
    )
    goal_distances = (
        reached.where(isnotnull("goal"))
        .groupBy("search", "key")
        .agg(F.min("distance").alias("distance"))
    )
    with_ids = lookup_join(
        reached.where(isnull("goal")).drop("goal").unionByName(goal_distances),
        keys,
        ["key"],
    )
    isolated_sources = keyed_sources.where(isnull("key")).selectExpr(
        "search", "id", "0D AS distance"
    )
    return with_ids.select("search", "id", "distance").unionByName(isolated_sources)
