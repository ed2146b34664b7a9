"""End-to-end bike-share analysis job that reads ride CSV files and writes report tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, when

from spokewise.functions.times import Period
from spokewise.plans.concurrency import run_concurrently
from spokewise.plans.staging import stage_table
from spokewise.rides.neighbors import nearest_station
from spokewise.rides.network import StationNetwork
from spokewise.rides.routes import closest_routes
from spokewise.rides.traffic import busiest_stations
from spokewise.sources.lines import read_lines
from spokewise.sources.ride_files import preview, parse_valid_rides
from spokewise.sources.store import TableStore


def run_ride_report(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    anchor: str,
    period: Period,
    k: int = 10,
) -> TableStore:
    """Write a ``preview`` of the rides and four station reports in one atomic commit.

    The reports are ``closest_routes``, ``closest_stations``, ``nearest_station`` and, for the given period,
    ``busiest_stations``. File parsing and station resolution run once and are shared by all reports.
    """
    rides = stage_table(parse_valid_rides(read_lines(spark, input_path)))
    network = StationNetwork(rides.frame)
    network.elect_all()
    store = TableStore(spark, output_path)
    with store.commit() as commit:
        run_concurrently(
            spark,
            lambda: commit.replace(
                "closest_routes", closest_routes(network, anchor, k)
            ),
            lambda: commit.replace("nearest_station", nearest_station(network, anchor)),
            lambda: commit.replace(
                "busiest_stations", busiest_stations(network, period, k)
            ),
            lambda: commit.replace(
                "preview", preview(rides.frame, place="place").drop("place")
            ),
        )
        commit.replace(
            "closest_stations", commit.read("closest_routes").drop("hops", "route")
        )
    rides.discard()
    return store


def summarize_reports(store: TableStore) -> DataFrame:
    """Union the stored reports into one table of ``section``, ``rank``, station, ``value`` and ``route``."""
    snapshot = store.snapshot()

    def build_section(table_name: str, title: Column, value: Column) -> DataFrame:
        report = snapshot.read(table_name)
        rank = col("rank") if "rank" in report.columns else lit(1)
        route = col("route") if "route" in report.columns else lit(None).cast("string")
        columns = {
            "section": title,
            "rank": rank,
            "value": value.cast("double"),
            "route": route,
        }
        return report.withColumns(columns).select(
            "section", "rank", "station_id", "name", "value", "route"
        )

    distance_km = col("distance_km")
    trip_count = when(col("ranking") == "departures", col("departures")).otherwise(
        col("arrivals")
    )
    distance_or_duration = when(col("measure") == "distance", distance_km).otherwise(
        col("duration_s")
    )
    sections = [
        build_section("busiest_stations", col("ranking"), trip_count),
        build_section(
            "nearest_station", concat(lit("nearest_"), "measure"), distance_or_duration
        ),
        build_section("closest_stations", lit("closest_stations"), distance_km),
        build_section("closest_routes", lit("closest_routes"), distance_km),
    ]
    return reduce(DataFrame.unionByName, sections)
