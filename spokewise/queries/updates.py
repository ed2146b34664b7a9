"""Incremental updates to stored rides, stations and distances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokewise.jobs.graph_refresh import StationGraphTables, write_monthly_deliveries
from spokewise.jobs.ride_table import RideTable
from spokewise.plans.staging import create_scratch_dir
from spokewise.queries.definitions import NETWORK, REVISED_RIDES, distances, network
from spokewise.queries.inputs import ANCHOR, create_output_dir
from spokewise.queries.routes import ANCHOR_ID_QUERY
from spokewise.rides.network import StationNetwork
from spokewise.rides.revisions import revised_rides
from spokewise.rides.routes import compare_distances
from spokewise.sources.tables import read_table


def merge_ride_revisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the ride table, merge all updates, inserts and deletes, and return the result."""
    table = RideTable(spark, create_output_dir(spark))
    table.load(read_table(spark, sf_dir, "rides"))
    table.merge(read_table(spark, sf_dir, "ride_revisions"))
    return table.read()


MERGE_RIDE_REVISIONS_SQL = f"WITH {REVISED_RIDES} SELECT * FROM revised_rides"


def refresh_station_graph(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the station and link tables from monthly batches of rides and return the links."""
    deliveries_dir = create_scratch_dir(spark, "deliveries").path
    write_monthly_deliveries(read_table(spark, sf_dir, "rides"), deliveries_dir)
    tables = StationGraphTables(spark, create_output_dir(spark))
    tables.refresh(deliveries_dir)
    return tables.links()


REFRESH_STATION_GRAPH_SQL = f"""
WITH {NETWORK}
SELECT src, dst, src_name, dst_name, count(*) AS trips, max(started_at) AS last_started_at, distance_km
FROM triplets WHERE src <> dst GROUP BY ALL"""


def distance_changes_after_revisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each station's distance from the anchor before and after applying ride revisions."""
    rides = read_table(spark, sf_dir, "rides")
    updated_rides = revised_rides(rides, read_table(spark, sf_dir, "ride_revisions"))
    return compare_distances(
        ANCHOR, before_km=StationNetwork(rides), after_km=StationNetwork(updated_rides)
    )


DISTANCE_CHANGES_AFTER_REVISIONS_SQL = f"""
WITH RECURSIVE {NETWORK}, {REVISED_RIDES}, {network("revised_rides", "revised_")}, {distances("earlier", ANCHOR_ID_QUERY)},
{distances("later", f"SELECT id FROM revised_stations WHERE id = '{ANCHOR}'", "revised_links")}
SELECT id AS station_id, earlier.total AS before_km, later.total AS after_km
FROM (SELECT id FROM stations UNION SELECT id FROM revised_stations)
LEFT JOIN earlier USING (id) LEFT JOIN later USING (id)"""
