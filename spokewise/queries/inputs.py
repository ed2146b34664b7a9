"""Default query parameters and helpers for loading inputs from a dataset directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spokewise.followers.network import follower_graph, resolve_user_names
from spokewise.functions.times import Period
from spokewise.operators.graph import Graph
from spokewise.plans.staging import create_scratch_dir
from spokewise.rides.network import StationNetwork, select_trips
from spokewise.sources.lines import restore_files
from spokewise.sources.tables import read_table

# Default anchor station and date range for reports.
ANCHOR = "JC013"
PERIOD = Period(datetime(2021, 12, 5), datetime(2021, 12, 25))


def load_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the rides that qualify as trips."""
    return select_trips(read_table(spark, sf_dir, "rides"))


def load_network(spark: SparkSession, sf_dir: str) -> StationNetwork:
    """Build the station network from the dataset's rides."""
    return StationNetwork(read_table(spark, sf_dir, "rides"))


def load_followers(spark: SparkSession, sf_dir: str) -> Graph:
    """Build the follower graph from the dataset's profiles and edges."""
    return follower_graph(
        read_table(spark, sf_dir, "user_profiles"),
        read_table(spark, sf_dir, "follow_edges"),
    )


def load_watch_list(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the resolved user names, follower edges and watched names."""
    users = resolve_user_names(read_table(spark, sf_dir, "user_profiles"))
    return (
        users,
        read_table(spark, sf_dir, "follow_edges"),
        read_table(spark, sf_dir, "watched_names"),
    )


def extract_archived_files(spark: SparkSession, sf_dir: str, archive_table: str) -> str:
    """Restore text files from a table of lines into a scratch directory and return its path."""
    path = create_scratch_dir(spark, archive_table).path
    restore_files(read_table(spark, sf_dir, archive_table), path)
    return path


def create_output_dir(spark: SparkSession) -> str:
    """Create a scratch directory for job output and return its path."""
    return create_scratch_dir(spark, "output").path
