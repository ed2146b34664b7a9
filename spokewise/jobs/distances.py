"""Resumable job that computes shortest-path distances from an anchor station."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, xxhash64

from spokewise.operators.paths import validate_edges, shortest_distances
from spokewise.plans.iteration import Progress
from spokewise.rides.network import StationNetwork
from spokewise.rides.routes import distance_table
from spokewise.sources.store import TableStore


def store_network_distances(
    network: StationNetwork,
    anchor: str,
    output_path: str,
    *,
    max_rounds: int | None = None,
) -> DataFrame:
    """Compute and commit the ``distances`` table, then read it back.

    The search checkpoints its state to the ``progress`` table every few rounds. A later call with the same
    anchor and links resumes from the checkpoint; different input restarts the search. If it does not
    converge within ``max_rounds``, the call raises and no distances are committed.
    """
    store = TableStore(network.trips.sparkSession, output_path)
    links = validate_edges(
        network.links, checksum=bit_xor(xxhash64("src", "dst", "weight"))
    )
    fingerprint = {
        "anchor": anchor,
        "links": links.rows,
        "checksum": links.metrics["checksum"],
    }

    def save_checkpoint(progress: Progress) -> None:
        with store.commit() as commit:
            commit.replace("progress", progress.state.frame)
            commit.notes["search"] = fingerprint
        store.release_own_history()

    snapshot = store.snapshot()
    can_resume = "progress" in snapshot and snapshot.notes.get("search") == fingerprint
    distances = shortest_distances(
        network.station(anchor),
        links,
        max_rounds=max_rounds,
        resume_from=snapshot.read("progress") if can_resume else None,
        on_progress=save_checkpoint,
    )
    with store.commit() as commit:
        commit.replace("distances", distance_table(network, anchor, distances))
        commit.drop("progress")
    store.release_own_history()
    return store.read("distances")
