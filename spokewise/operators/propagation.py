"""Propagate values along edges by iterative message passing: one join and one aggregation per round.

Each round joins only the frontier (the rows that just changed) to the edges and leaves other rows in place.
While searches are small enough for job startup overhead to dominate, several rounds are chained into one
job instead. Both plans compute the same rounds and produce the same result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count
from operator import or_
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count_if,
    explode,
    isnotnull,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from spokewise.plans.iteration import ACTIVE, ROUNDS_PER_WRITE, Progress, Step, iterate
from spokewise.plans.joins import (
    SHARD_COLUMN,
    SHARD_COUNT_COLUMN,
    find_hot_keys,
    join_many,
    lookup_join,
    replicate_to_shards,
    add_salt,
    with_shard_count,
)
from spokewise.plans.layers import LayeredState
from spokewise.plans.settings import shuffle_partitions, task_rows
from spokewise.plans.staging import Staged, as_staged, stage

Steer = Callable[[Staged], Staged]

# Each replica of a state row targets one shard of its edges, or the sentinel shard, which has no edges.
_TO_SHARD, _STAYS = "_to_shard", -1
# Assumed out-degree, used to choose the partition count for senders.
_EDGES_PER_SENDER = 32
_SMALL_FRONTIER_SIZE = 1000


class Adjacency:
    """An edge table prepared once for repeated joins against a changing state.

    Small edge tables are broadcast. Larger ones are partitioned by source and cached, so each round
    shuffles only its messages; lost cache blocks are recomputed from the staged table. To handle skew,
    the edges of hubs (high-degree vertices) are salted into shards, and a hub's state is replicated to each.
    """

    def __init__(self, edges: DataFrame | Staged) -> None:
        self.edges = as_staged(edges)
        self.stays = col(_TO_SHARD) == _STAYS
        self.travels = isnotnull("dst")
        self.receiver = coalesce("dst", "id").alias("id")
        self._table = self.edges.join_side
        self._hubs: Staged | None = None
        if self.edges.is_small:
            return
        hot_keys = find_hot_keys(self._table, ["src"])
        partition_keys = ["src"]
        if hot_keys.rows:
            self._hubs = hot_keys.select(SHARD_COUNT_COLUMN, id="src")
            self._table = add_salt(self._table, hot_keys, ["src"])
            partition_keys = ["src", SHARD_COLUMN]
        num_partitions = shuffle_partitions(self._table.sparkSession)
        self._table = (
            self._table.repartition(num_partitions, *partition_keys)
            .sortWithinPartitions(*partition_keys)
            .persist()
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        if self._table.is_cached:
            self._table.unpersist()

    def is_light(self, num_searches: int = 1) -> bool:
        """Return whether the searches fit in a few tasks even if each uses every edge in every round."""
        return self.edges.is_small and num_searches * self.edges.rows <= 4 * task_rows(
            self._table.sparkSession
        )

    def by_vertex(self, state: DataFrame) -> DataFrame:
        """Repartition the state by core count and potential message volume; Spark would size partitions by bytes."""
        spark = state.sparkSession
        num_partitions = max(
            math.ceil(2 * self.edges.rows / task_rows(spark)),
            spark.sparkContext.defaultParallelism,
        )
        return state.repartition(num_partitions, "id") if self.edges.is_small else state

    def out_edges(self, senders: Staged, lanes: Sequence[str] = ()) -> DataFrame:
        """Join each sender to the out-edges of its ``id``. Senders must be unique by lane and id."""
        spark = self._table.sparkSession
        senders_df = senders.frame
        join_condition = col("id") == col("src")
        num_tasks = _EDGES_PER_SENDER * senders.rows // task_rows(spark) + 1
        if self.edges.is_small and (num_tasks > 1 or not senders.is_small):
            repartitioned = senders_df.repartition(
                min(num_tasks, 4 * shuffle_partitions(spark)), *lanes or ["id"]
            )
            return repartitioned.join(self._table, join_condition)
        # Broadcasts go through the driver every round, so only broadcast small frontiers.
        if senders.is_small and (
            self.edges.is_small or senders.rows <= _SMALL_FRONTIER_SIZE
        ):
            return (self.edges.frame if self.edges.is_small else self._table).join(
                senders.join_side, join_condition
            )
        if (
            lanes
            and senders.rows > task_rows(spark)
            and find_hot_keys(senders_df, ["id"]).rows
        ):
            return join_many(
                senders_df.withColumn("src", col("id")), self.edges, ["src"]
            )
        if self._hubs:
            senders_df = replicate_to_shards(senders_df, self._hubs, ["id"], _TO_SHARD)
            join_condition = self._own_edges()
        return senders_df.hint("merge").join(self._table, join_condition)

    def fan_out(
        self, sender_filter: Column | None = None, edge_filter: Column | None = None
    ) -> Step:
        """Build a join that emits each state row once for itself (``stays``) and once per out-edge (``travels``).

        Only rows matching ``sender_filter`` send messages, and only along edges matching ``edge_filter``. Grouping
        the result by ``receiver`` combines a vertex's current values with its messages in a single scan of the
        state. A sender with no matching edge produces a row that satisfies neither ``stays`` nor ``travels``.
        """
        shards = (
            sequence(lit(_STAYS), col(SHARD_COUNT_COLUMN) - 1)
            if self._hubs
            else lit([_STAYS, 0])
        )
        if sender_filter is not None:
            shards = when(sender_filter, shards).otherwise(lit([_STAYS]))
        replica_columns = [col("*"), explode(shards).alias(_TO_SHARD)]
        join_condition = (
            self._own_edges()
            if edge_filter is None
            else self._own_edges() & edge_filter
        )

        def join_edges(state: DataFrame) -> DataFrame:
            if self._hubs:
                state = with_shard_count(state, self._hubs, ["id"])
            return state.select(*replica_columns).join(
                self._table, join_condition, "left"
            )

        return join_edges

    def _own_edges(self) -> Column:
        if self._hubs:
            return (col("id") == col("src")) & (col(_TO_SHARD) == col(SHARD_COLUMN))
        if self.edges.is_small:
            # A null join key lets rows in the sentinel shard skip probing the broadcast table.
            return when(~self.stays, col("id")) == col("src")
        return (col("id") == col("src")) & ~self.stays


@dataclass(frozen=True)
class Rule:
    """The message-passing rule for one state column.

    ``send`` computes a message from the sender's values and the edge's columns; null sends nothing.
    ``merge`` aggregates a vertex's incoming messages. ``update(current, merged)`` returns its new value, where
    ``current`` is null for a vertex reached for the first time. If only other rules sent messages to the vertex,
    ``merged`` is the aggregate of an empty input, and ``update`` must return ``current``.
    """

    send: Column
    merge: Callable[[Column], Column] = F.min
    update: Callable[[Column, Column], Column] = least


def build_superstep(
    adjacency: Adjacency, rules: Mapping[str, Rule], lanes: Sequence[str] = ()
) -> Step:
    """Build one superstep, in which active rows send messages and rows whose values change become active."""
    lane_columns = [col(name) for name in lanes]
    send_messages = adjacency.fan_out(
        col(ACTIVE), reduce(or_, (rule.send.isNotNull() for rule in rules.values()))
    )
    aggregations = []
    updated_columns = []
    change_flags = []
    for name, rule in rules.items():
        current_name = f"_held_{name}"
        merged_name = f"_merged_{name}"
        aggregations.append(F.max(when(adjacency.stays, col(name))).alias(current_name))
        aggregations.append(
            rule.merge(when(adjacency.travels, rule.send)).alias(merged_name)
        )
        new_value = rule.update(col(current_name), col(merged_name))
        updated_columns.append(new_value.alias(name))
        change_flags.append(~new_value.eqNullSafe(col(current_name)))
    output_columns = [
        *lane_columns,
        col("id"),
        *updated_columns,
        reduce(or_, change_flags).alias(ACTIVE),
    ]

    def run_superstep(state: DataFrame) -> DataFrame:
        return (
            send_messages(state)
            .groupBy(*lane_columns, adjacency.receiver)
            .agg(*aggregations)
            .select(*output_columns)
        )

    return run_superstep


class _ChainedRounds:
    """Rounds chained into one job, all using the table that ``steer`` returned at the start of that job."""

    def __init__(
        self,
        superstep: Step,
        lanes: Sequence[str],
        prune: Step | None,
        steer: Steer | None,
    ) -> None:
        self._advance = superstep
        self._lanes = list(lanes)
        self._prune = prune
        self._steer = steer
        self._advice: Staged | None = None

    def carry_on(self, progress: Progress) -> DataFrame:
        if self._steer:
            self._advice = self._steer(progress.state)
        return progress.state.frame

    def step(self, state: DataFrame) -> DataFrame:
        next_state = self._advance(
            state.join(self._advice.join_side, self._lanes) if self._advice else state
        )
        return self._prune(next_state) if self._prune else next_state


def _run_frontier_round(
    state: LayeredState,
    frontier_edges: DataFrame,
    rules: Mapping[str, Rule],
    lanes: Sequence[str],
    prune: Step | None,
) -> None:
    messages = frontier_edges.where(
        reduce(or_, (rule.send.isNotNull() for rule in rules.values()))
    )
    merged = messages.groupBy(*lanes, col("dst").alias("id")).agg(
        *(
            rule.merge(rule.send).alias(f"_merged_{name}")
            for name, rule in rules.items()
        )
    )
    state.update(
        merged,
        lambda name, current: rules[name].update(current, col(f"_merged_{name}")),
        prune,
    )


def propagate(
    initial_state: DataFrame,
    edges: DataFrame | Staged,
    rules: Mapping[str, Rule],
    *,
    lanes: Sequence[str] = (),
    rounds: int | None = None,
    max_rounds: int | None = None,
    prune: Step | None = None,
    steer: Steer | None = None,
    see_receivers: bool = False,
    on_progress: Callable[[Progress], None] = lambda progress: None,
) -> Progress:
    """Propagate the values in ``initial_state`` along ``edges`` until convergence.

    ``initial_state`` has an ``id``, one column per rule and the ``lanes`` columns, which identify independent
    searches. It must be unique by lane and id, and neither may be null. Only rows that changed in one round
    send messages in the next, and unreached vertices are omitted. To resume a run, use a state that was passed
    to ``on_progress`` as ``initial_state``.

    ``rounds`` stops early without requiring convergence. ``max_rounds`` raises instead of returning unconverged
    values and defaults to an upper bound on path length. ``prune`` may drop rows that cannot affect the result
    after each round. ``steer`` is called between jobs with at least the rows changed since its previous call. It
    returns one row per lane with extra columns for the rules; these may reduce work but must not change the
    result. With ``see_receivers``, the rules can also read the receiver's values as ``dst_*``.
    """
    spark = initial_state.sparkSession
    active_count = count_if(ACTIVE)
    staged_state = stage(
        (
            initial_state
            if ACTIVE in initial_state.columns
            else initial_state.withColumn(ACTIVE, lit(True))
        ),
        active=active_count,
        searches=approx_count_distinct(xxhash64(*lanes)) if lanes else lit(1),
    )
    num_searches = max(staged_state.metrics["searches"], 1)
    progress = Progress(staged_state, 0, staged_state.metrics[ACTIVE])
    with Adjacency(edges) as adjacency:

        def is_too_large_to_chain(state: Staged) -> bool:
            is_small = (
                bool(lanes)
                and adjacency.edges.is_small
                and state.rows <= task_rows(spark)
            )
            return not (is_small or adjacency.is_light(num_searches))

        round_limit = next(
            n for n in (rounds, max_rounds, adjacency.edges.rows + 1) if n is not None
        )
        if not (is_too_large_to_chain(staged_state) or see_receivers):
            chain = _ChainedRounds(
                build_superstep(adjacency, rules, lanes), lanes, prune, steer
            )
            num_partitions = min(num_searches, shuffle_partitions(spark))
            progress = iterate(
                chain.carry_on(progress),
                chain.step,
                max_rounds=round_limit,
                must_settle=rounds is None,
                # Keeping each search in a single partition avoids a shuffle between rounds.
                arrange=(
                    (lambda state: state.repartition(num_partitions, *lanes))
                    if lanes
                    else adjacency.by_vertex
                ),
                carry_on=chain.carry_on,
                on_progress=on_progress,
                hand_over=is_too_large_to_chain,
                active=active_count,
            )

        with LayeredState(progress.state, [*lanes, "id"]) as state:
            for completed_rounds in count(progress.rounds):
                progress, senders = (
                    Progress(state.whole, completed_rounds, state.frontier.rows),
                    state.frontier,
                )
                if progress.is_final(round_limit, must_settle=rounds is None):
                    return progress
                if completed_rounds and completed_rounds % ROUNDS_PER_WRITE == 0:
                    on_progress(progress)
                if steer:
                    senders = state.stage_for_round(
                        lookup_join(senders.frame, steer(senders), lanes)
                    )
                frontier_edges = adjacency.out_edges(senders, lanes)
                _run_frontier_round(
                    state,
                    (
                        state.attach(frontier_edges, "dst")
                        if see_receivers
                        else frontier_edges
                    ),
                    rules,
                    lanes,
                    prune,
                )


def propagation_history(
    initial_state: DataFrame,
    edges: DataFrame | Staged,
    rules: Mapping[str, Rule],
    rounds: int,
    lanes: Sequence[str] = (),
) -> DataFrame:
    """Return the state that ``propagate`` would produce after each ``round`` from 1 to ``rounds``."""
    if rounds < 1:
        raise ValueError("rounds must be at least 1")
    state = initial_state.withColumn(ACTIVE, lit(True))
    history = []
    with Adjacency(edges) as adjacency:
        superstep = build_superstep(adjacency, rules, lanes)
        for round_number in range(1, rounds + 1):
            state = stage(superstep(state)).frame
            history.append(state.drop(ACTIVE).withColumn("round", lit(round_number)))
    return reduce(DataFrame.unionByName, history)
