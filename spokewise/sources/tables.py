"""Schemas for rides and other input tables, and a reader for datasets of named Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Ride columns and their types, in CSV field order.
RIDE_TYPES = {
    "ride_id": "string",
    "rideable_type": "string",
    "started_at": "timestamp_ntz",
    "ended_at": "timestamp_ntz",
    "start_station_name": "string",
    "start_station_id": "string",
    "end_station_name": "string",
    "end_station_id": "string",
    "start_lat": "double",
    "start_lng": "double",
    "end_lat": "double",
    "end_lng": "double",
    "member_casual": "string",
}
RIDE_COLUMNS = tuple(RIDE_TYPES)
TIME_COLUMNS = ("started_at", "ended_at")
COORDINATE_COLUMNS = ("start_lat", "start_lng", "end_lat", "end_lng")

RIDE_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in RIDE_TYPES.items())
LINES_SCHEMA = "file_name string, line_no long, line string"

SCHEMAS = {
    "rides": RIDE_SCHEMA,
    "ride_revisions": f"revision_id long, revised_at timestamp_ntz, is_deleted boolean, {RIDE_SCHEMA}",
    "planned_routes": "route_id long, stops array<string>",
    "anchor_stations": "request_id long, station_id string",
    "report_periods": "period_id long, period_start timestamp_ntz, period_end timestamp_ntz",
    "user_profiles": "user_id long, name string, nickname string",
    "follow_edges": "src long, dst long",
    "watched_names": "name string",
    "ride_lines": LINES_SCHEMA,
    "user_lines": LINES_SCHEMA,
    "follower_lines": LINES_SCHEMA,
}


def table_path(dataset_dir: str, name: str) -> str:
    """Return the path of a dataset's table, which may be a single file or a directory."""
    return f"{str(dataset_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, dataset_dir: str, name: str) -> DataFrame:
    """Read a table from a dataset using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(dataset_dir, name))
