"""Ingest ride CSV files into a ride table or a station graph."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from spokewise.operators.graph import Graph
from spokewise.plans.staging import stage_table
from spokewise.rides.network import StationNetwork, trip_edges
from spokewise.sources.graphs import read_graph, write_graph
from spokewise.sources.lines import read_lines
from spokewise.sources.ride_files import is_valid_ride, parse_ride_lines, read_rides
from spokewise.sources.store import Commit, TableStore
from spokewise.sources.tables import RIDE_COLUMNS


def append_parsed_lines(
    commit: Commit, parsed_lines: DataFrame, partition_by: Sequence[str] = ()
) -> None:
    """Append valid lines to the ``rides`` table and the rest to ``rejected`` in a single pass."""
    commit.append_split(
        parsed_lines,
        when(is_valid_ride(), "rides").otherwise("rejected"),
        {
            "rides": [*RIDE_COLUMNS, *partition_by],
            "rejected": ["file_name", "line", "outcome", *partition_by],
        },
        partition_by,
    )


def ingest_ride_files(
    spark: SparkSession, input_path: str, output_path: str
) -> TableStore:
    """Parse valid lines into ``rides`` and quarantine the rest in ``rejected`` with the rejection reason.

    Each run overwrites both tables, so reruns are idempotent.
    """
    store = TableStore(spark, output_path)
    with store.commit() as commit:
        commit.drop("rides", "rejected")
        append_parsed_lines(commit, parse_ride_lines(read_lines(spark, input_path)))
    return store


def build_station_graph(
    spark: SparkSession, input_path: str, output_path: str
) -> Graph:
    """Write a graph with one vertex per station and one edge per trip, then read it back."""
    rides = stage_table(read_rides(spark, input_path))
    network = StationNetwork(rides.frame)
    write_graph(Graph(network.graph().vertices, trip_edges(network.trips)), output_path)
    rides.discard()
    return read_graph(spark, output_path)
