"""Community detection by label propagation and modularity optimization, ignoring edge direction."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from spokewise.operators.components import resolve_merges, label_groups
from spokewise.operators.graph import (
    Graph,
    symmetrize_edges,
    neighbor_pairs,
    remove_self_loops,
)
from spokewise.operators.propagation import Adjacency
from spokewise.plans.iteration import repeat
from spokewise.plans.joins import join_vertex_attributes, find_hot_keys, lookup_join
from spokewise.plans.staging import Staged, stage, stage_table

_SWEEPS_PER_LEVEL = 3
# Only a fraction of vertices may move per sweep; otherwise neighbours would swap communities indefinitely.
_MOVE_FRACTION = 0.85
_MIN_MOVE_FRACTION = 0.05


def label_propagation(graph: Graph, rounds: int) -> DataFrame:
    """Run ``rounds`` of synchronous label propagation and return each ``id``, its ``label`` and the community ``size``.

    Labels are initialized to the vertex ids. Each vertex adopts the most frequent label among its neighbours and
    itself, breaking ties by the smallest label.
    """
    with Adjacency(neighbor_pairs(graph.edges)) as adjacency:
        most_frequent_label = F.min(struct(-col("count"), "label"))["label"].alias(
            "label"
        )

        def update_labels(state: DataFrame) -> DataFrame:
            messages = adjacency.fan_out()(state).where(
                adjacency.stays | adjacency.travels
            )
            return (
                messages.groupBy(adjacency.receiver, "label")
                .count()
                .groupBy("id")
                .agg(most_frequent_label)
            )

        labels = repeat(
            graph.vertices.select("id", col("id").alias("label")), update_labels, rounds
        )
    return lookup_join(
        labels, labels.groupBy("label").agg(count("*").alias("size")), ["label"]
    )


@dataclass(frozen=True)
class _WeightedGraph:
    """A weighted graph with each edge stored in both directions. Self-loops hold a vertex's internal weight."""

    edges: Staged
    volumes: Staged

    @classmethod
    def of(cls, edges: DataFrame) -> _WeightedGraph:
        aggregated_edges = edges.groupBy("src", "dst").agg(
            F.sum("weight").alias("weight")
        )
        internal_weight = when(col("src") == col("dst"), col("weight")).otherwise(0)
        staged = stage_table(
            aggregated_edges, total=F.sum("weight"), inside=F.sum(internal_weight)
        )
        volumes = staged.frame.groupBy(col("src").alias("id")).agg(
            F.sum("weight").alias("volume")
        )
        return cls(
            staged,
            stage(
                volumes,
                squares=F.sum(col("volume").cast("decimal(18,0)") * col("volume")),
            ),
        )

    @property
    def total(self) -> int:
        return self.edges.metrics["total"]

    @property
    def modularity(self) -> float:
        """The modularity when each vertex at this level is its own community."""
        return (
            self.edges.metrics["inside"] / self.total
            - int(self.volumes.metrics["squares"]) / self.total**2
        )

    def merge_potential(self) -> float:
        """Return an upper bound on the modularity gain from further merges."""
        expected_weight = col("src_volume") / self.total * col("dst_volume")
        excess_weight = greatest(col("weight") - expected_weight, lit(0.0))
        edges_with_volumes = join_vertex_attributes(
            remove_self_loops(self.edges.frame), self.volumes
        )
        return (
            edges_with_volumes.agg(F.sum(excess_weight)).first()[0] or 0.0
        ) / self.total


def _run_local_moves(level: _WeightedGraph, seed: int, move_fraction: float) -> Staged:
    """Start each vertex in a singleton ``group`` and let it move to the adjacent one with the best modularity gain."""
    edges = remove_self_loops(level.edges.frame)
    assignments = level.volumes.select("id", "volume", group="id")
    group_volumes = level.volumes.select(option="id", option_volume="volume")
    volume = col("volume")
    is_current_group = col("option") == col("group")
    volume_excluding_self = col("option_volume") - when(
        is_current_group, volume
    ).otherwise(0)
    hot_sources = None if assignments.is_small else find_hot_keys(edges, ["src"])
    for sweep in range(_SWEEPS_PER_LEVEL):
        neighbor_groups = lookup_join(
            edges,
            assignments.select(src="id", option="group"),
            ["src"],
            hot=hot_sources,
        ).select(col("dst").alias("id"), "option", "weight")
        current_groups = assignments.frame.select(
            "id", col("group").alias("option"), lit(0).alias("weight")
        )
        group_weights = (
            neighbor_groups.unionByName(current_groups)
            .groupBy("id", "option")
            .agg(F.sum("weight").alias("weight"))
        )
        hot_groups = None
        if not assignments.is_small:
            # Materialize the weights: both joins count their hot keys first, which would otherwise recompute them.
            group_weights = stage(group_weights).frame
            hot_groups = find_hot_keys(group_weights, ["option"])
        candidates = lookup_join(
            lookup_join(group_weights, assignments, ["id"]),
            group_volumes,
            ["option"],
            hot=hot_groups,
        )

        gain = col("weight") - volume / level.total * volume_excluding_self
        size_key = struct("option_volume", xxhash64("option", lit(seed)), "option")
        best_moves = candidates.groupBy("id", "volume", "group").agg(
            F.max(struct(gain, is_current_group, size_key.alias("size")))["size"].alias(
                "best"
            ),
            F.max(when(is_current_group, size_key)).alias("current"),
        )
        # A singleton may only join a larger group, so two singletons that pick each other merge instead of swapping.
        can_move = (col("current.option_volume") > volume) | (
            col("best") > col("current")
        )
        is_sampled = (
            pmod(xxhash64("id", lit(seed), lit(sweep)), lit(1000))
            < move_fraction * 1000
        )
        new_group = when(can_move & is_sampled, col("best.option")).otherwise(
            col("group")
        )
        assignments = stage(best_moves.select("id", "volume", new_group.alias("group")))
        if sweep + 1 < _SWEEPS_PER_LEVEL:
            by_group = assignments.frame.groupBy(col("group").alias("option"))
            group_volumes = stage(by_group.agg(F.sum("volume").alias("option_volume")))
    return assignments.select("id", "group")


def modularity_communities(graph: Graph, *, min_gain: float = 0.01) -> DataFrame:
    """Detect communities by optimizing modularity over the integer edge ``weight``.

    Uses the Louvain method (Blondel et al., 2008) with synchronous moves: vertices join the neighbouring group
    with the best modularity gain, groups are contracted into vertices, and this repeats until the maximum
    possible gain falls below ``min_gain``. Moves that together fail to improve modularity are rolled back and
    retried with fewer vertices moving at once. The result is deterministic; see ``label_groups`` for the
    output columns.
    """
    level = _WeightedGraph.of(
        symmetrize_edges(remove_self_loops(graph.edges.where(col("weight") > 0)))
    )
    merges: list[DataFrame] = []
    seed, move_fraction = 0, _MOVE_FRACTION
    while (
        level.edges.rows
        and move_fraction >= _MIN_MOVE_FRACTION
        and level.merge_potential() >= min_gain
    ):
        seed += 1
        assignments = _run_local_moves(level, seed, move_fraction)
        edges_with_groups = join_vertex_attributes(level.edges.frame, assignments)
        contracted = _WeightedGraph.of(
            edges_with_groups.selectExpr(
                "src_group AS src", "dst_group AS dst", "weight"
            )
        )
        if contracted.modularity > level.modularity:
            merges.append(assignments.frame)
            level = contracted
        else:
            move_fraction /= 2
    singletons = level.volumes.select("id", group="id").frame
    return label_groups(
        graph.vertices.select("id"), resolve_merges(merges or [singletons])
    )
