"""PageRank random-walk iterations on a ``PackedGraph``.

Each region pre-aggregates its edge contributions per destination vertex and sends one row per destination region.
"""

from __future__ import annotations

import sys
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spokewise.operators.packed import PackedGraph, Region, iter_equal_runs
from spokewise.plans.joins import join_vertex_attributes
from spokewise.plans.staging import Staged

# Pickle this module's functions by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows hold contributions to the keys at these region offsets. One row per region, with null offsets, holds its visits.
_MESSAGE_SCHEMA = "region long, offsets binary, walkers binary"


def _index_region(edges: Region) -> Region:
    keys, degree = np.unique(edges.src, return_counts=True)
    targets, dst = np.unique(edges.dst, return_inverse=True)
    offsets = (targets % edges.span).astype(np.uint32)
    routing_table = [
        (region_id, run, offsets[run].tobytes())
        for region_id, run in iter_equal_runs(targets // edges.span)
    ]
    arrays = {
        "keys": keys,
        "degree": degree,
        "dst": dst.astype(np.int32),
        "chance": edges.chance,
    }
    return Region(number=edges.number, span=edges.span, outlets=routing_table, **arrays)


def _build_messages(region: Region, visits: np.ndarray) -> pa.Table:
    contributions = np.bincount(
        region.dst, visits.repeat(region.degree) * region.chance
    )
    rows = [
        (region_id, offsets, contributions[run].tobytes())
        for region_id, run, offsets in region.outlets
    ]
    columns = zip((region.number, None, visits.tobytes()), *rows)
    return pa.table(dict(zip(("region", "offsets", "walkers"), columns)))


def _build_initial_messages(region: Region, state: pa.Table) -> pa.Table:
    return _build_messages(region, state.sort_by("id")["visits"].to_numpy())


def _process_messages(goes_on: bool, region: Region, rows: pa.Table) -> pa.Table:
    local_offsets = region.keys % region.span
    incoming = np.zeros(local_offsets[-1] + 1)
    previous_visits = None
    for offsets, payload in zip(
        rows["offsets"].to_pylist(), rows["walkers"].to_pylist()
    ):
        if offsets is None:
            previous_visits = np.frombuffer(payload)
        else:
            incoming[np.frombuffer(offsets, np.uint32)] += np.frombuffer(payload)
    visits = 1 + incoming[local_offsets]
    if goes_on:
        return _build_messages(region, visits)
    return pa.table(
        {"id": region.keys, "visits": visits, "change": visits - previous_visits}
    )


def pack_transitions(transitions: DataFrame, keys: Staged) -> PackedGraph:
    """Pack edges with transition probability ``chance``, adding zero-probability self-loops to keep dangling vertices."""
    keyed_edges = join_vertex_attributes(transitions, keys).selectExpr(
        "src_key AS src", "dst_key AS dst", "chance"
    )
    return PackedGraph(
        keyed_edges.union(
            keys.frame.selectExpr("key AS src", "key AS dst", "0D AS chance")
        ),
        _index_region,
    )


def advance_random_walk(graph: PackedGraph, steps: int, state: DataFrame) -> DataFrame:
    """Run ``steps`` iterations and return each key (as ``id``) with its ``visits`` and last-step ``change``."""
    rows = graph.visit(
        state.withColumn("region", expr(f"id DIV {graph.span}")),
        _build_initial_messages,
        _MESSAGE_SCHEMA,
    )
    for _ in range(steps - 1):
        rows = graph.visit(rows, partial(_process_messages, True), _MESSAGE_SCHEMA)
    return graph.visit(
        rows, partial(_process_messages, False), "id long, visits double, change double"
    )
