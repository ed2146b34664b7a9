"""K-core decomposition on a ``PackedGraph``.

Each vertex keeps a histogram of the neighbor estimates below its own. When an estimate decreases, the vertex sends
its old and new values once, so histograms are updated incrementally rather than recomputed.
"""

from __future__ import annotations

import pickle
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if

from spokewise.operators.packed import (
    PackedGraph,
    Region,
    distinct,
    iter_equal_runs,
    concat_ranges,
    assign_region_keys,
)
from spokewise.plans.iteration import ACTIVE
from spokewise.plans.joins import join_vertex_attributes
from spokewise.plans.settings import releasing_shuffles
from spokewise.plans.staging import Staged, stage, stage_table

# Pickle this module's functions by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Active rows hold a region's incoming messages; its single inactive row holds its estimates and histograms.
_STATE_SCHEMA = f"region long, {ACTIVE} boolean, content binary"
# Sentinel for a neighbor's estimate before its first message.
_UNKNOWN_CORE = 2**32 - 1


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _build_adjacency_lists(edges: Region) -> Region:
    keys, starts, degree = np.unique(edges.src, return_index=True, return_counts=True)
    dst = _downcast(edges.dst)
    return Region(
        number=edges.number,
        span=edges.span,
        keys=keys,
        starts=starts,
        degree=degree,
        dst=dst,
    )


def _build_messages(
    region: Region, senders: np.ndarray, old: np.ndarray, new: np.ndarray
) -> np.ndarray:
    """Build messages to the neighbors of ``senders`` as a three-row array: receiver key, old and new estimate."""
    counts = region.degree[senders]
    receivers = region.dst[concat_ranges(region.starts[senders], counts)].astype(
        np.int64
    )
    return np.stack([receivers, old.repeat(counts), new.repeat(counts)])


def _refine_core_estimates(
    region: Region, core: np.ndarray, histogram: np.ndarray, messages: np.ndarray
) -> None:
    """Apply messages and lower the estimates in place until the region converges. Histograms have one bin per edge."""
    while messages.size:
        receivers, (old, new) = region.keys.searchsorted(messages[0]), messages[1:]
        for estimates, delta in ((old, -1), (new, 1)):
            is_lower = estimates < core[receivers]
            np.add.at(
                histogram,
                region.starts[receivers[is_lower]] + estimates[is_lower],
                delta,
            )
        affected = distinct(receivers[new < core[receivers]])
        previous_core = core[affected]
        bin_vertex = np.arange(len(affected)).repeat(previous_core)
        bins = concat_ranges(region.starts[affected], previous_core)
        cumulative = histogram[bins].cumsum()
        # Reset the prefix sum per vertex. No neighbor has estimate 0, so the first sum covers only earlier vertices.
        cumulative -= cumulative[previous_core.cumsum() - previous_core][bin_vertex]
        is_supported = (
            region.degree[affected][bin_vertex] - cumulative
            > bins - region.starts[affected][bin_vertex]
        )
        core[affected] = np.bincount(bin_vertex[is_supported], minlength=len(affected))
        histogram[bins[~is_supported]] = 0
        decreased = core[affected] < previous_core
        messages = _build_messages(
            region,
            affected[decreased],
            previous_core[decreased],
            core[affected[decreased]],
        )
        messages = messages[:, messages[0] // region.span == region.number]


def _update_region_state(region: Region, rows: pa.Table) -> pa.Table:
    """Return a region's updated state and outgoing messages. A region without state sends its vertex degrees."""
    incoming, state = [], None
    for is_message, content in zip(
        rows[ACTIVE].to_pylist(), rows["content"].to_pylist()
    ):
        if is_message:
            incoming.append(pickle.loads(content).astype(np.int64))
        else:
            state = content
    if state and not incoming:
        return rows
    if state:
        previous_core, histogram = (
            values.astype(np.int64) for values in pickle.loads(state)
        )
        core = previous_core.copy()
        _refine_core_estimates(region, core, histogram, np.hstack(incoming))
        (decreased,) = (core < previous_core).nonzero()
        messages = _build_messages(
            region, decreased, previous_core[decreased], core[decreased]
        )
        messages = messages[:, messages[0] // region.span != region.number]
    else:
        core = region.degree
        histogram = np.zeros(len(region.dst), np.uint8)
        messages = _build_messages(
            region, np.arange(len(core)), np.full(len(core), _UNKNOWN_CORE), core
        )
    messages = messages[:, messages[0].argsort()]
    outgoing = [
        (region_id, True, _downcast(messages[:, run]))
        for region_id, run in iter_equal_runs(messages[0] // region.span)
    ]
    region_ids, active_flags, contents = zip(
        (region.number, False, (_downcast(core), _downcast(histogram))), *outgoing
    )
    return pa.table(
        {
            "region": region_ids,
            ACTIVE: active_flags,
            "content": [pickle.dumps(content) for content in contents],
        }
    )


def _unpack_core_estimates(region: Region, state: pa.Table) -> pa.Table:
    return pa.table(
        {
            "key": region.keys,
            "core": pickle.loads(state["content"][0].as_py())[0].astype(np.int64),
        }
    )


def core_numbers_by_region(pairs: Staged) -> DataFrame:
    """Compute the ``core`` number of each ``id``. ``pairs`` must contain each neighbor pair once per direction."""
    keys = assign_region_keys(pairs.frame)
    keyed_edges = join_vertex_attributes(pairs.frame, keys).selectExpr(
        "src_key AS src", "dst_key AS dst"
    )
    with PackedGraph(keyed_edges, _build_adjacency_lists) as graph, releasing_shuffles(
        keyed_edges.sparkSession
    ):
        initial_state = graph.numbers.selectExpr(
            "region", f"false AS {ACTIVE}", "binary(NULL) AS content"
        )
        state = stage(initial_state, active=count("*"))
        while state.metrics[ACTIVE]:
            previous_state, state = state, stage(
                graph.visit(state.frame, _update_region_state, _STATE_SCHEMA),
                active=count_if(ACTIVE),
            )
            previous_state.discard()
        cores = stage_table(
            graph.visit(state.frame, _unpack_core_estimates, "key long, core long")
        )
    state.discard()
    return cores.frame.join(keys.frame, "key").select("id", "core")
