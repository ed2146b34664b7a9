"""Queries that run the file-based jobs on text files archived in a dataset as tables of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokewise.jobs import follower_files, ride_files
from spokewise.jobs.ride_report import summarize_reports, run_ride_report
from spokewise.queries.definitions import (
    FOLLOWER_GRAPH,
    PARSED_FOLLOWERS,
    PARSED_RIDES,
    RIDE_FIELDS,
    network,
)
from spokewise.queries.followers import DEPTH_ROUNDS
from spokewise.queries.inputs import (
    ANCHOR,
    PERIOD,
    extract_archived_files,
    create_output_dir,
)
from spokewise.queries.neighbors import NEIGHBORS
from spokewise.queries.routes import CLOSEST
from spokewise.queries.traffic import BUSIEST
from spokewise.sources.follower_files import read_edge_list, read_vertex_list
from spokewise.sources.lines import read_lines
from spokewise.sources.ride_files import (
    summarize_file_quality,
    preview,
    split_ride_lines,
    parse_valid_rides,
)
from spokewise.sources.tables import RIDE_COLUMNS, read_table


def raw_ride_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each line's 13 fields as unvalidated strings; all are null when ``is_short`` is true."""
    lines_df = read_lines(spark, extract_archived_files(spark, sf_dir, "ride_lines"))
    return split_ride_lines(lines_df).select(*RIDE_COLUMNS, "is_short")


RAW_RIDE_FIELDS_SQL = f"""
WITH {PARSED_RIDES}
SELECT {", ".join(f"whole[{position}] AS {name}" for position, name in enumerate(RIDE_COLUMNS, 1))},
       whole IS NULL AS is_short
FROM (SELECT CASE WHEN len(f) >= 13 THEN f END AS whole FROM ride_fields)"""


def clean_rides(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse valid lines into typed ride records, with their source file and line number."""
    return parse_valid_rides(read_table(spark, sf_dir, "ride_lines"))


CLEAN_RIDES_SQL = f"WITH {PARSED_RIDES} SELECT * FROM parsed_rides"


def preview_rides(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first ten valid rides in file order."""
    return preview(parse_valid_rides(read_table(spark, sf_dir, "ride_lines")))


PREVIEW_RIDES_SQL = f"""
WITH {PARSED_RIDES}
SELECT (row_number() OVER (ORDER BY file_name, line_no))::INT AS position, * FROM parsed_rides QUALIFY position <= 10"""


def ride_file_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the accepted and rejected lines in each ride file by validation outcome."""
    return summarize_file_quality(read_table(spark, sf_dir, "ride_lines"))


RIDE_FILE_QUALITY_SQL = f"""
WITH {PARSED_RIDES}
SELECT file_name, outcome, count(*) AS line_count, min(line_no) AS first_line_no FROM parsed_lines GROUP BY ALL"""


def ingest_ride_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest valid rides from the CSV files, quarantine invalid lines, and read the rides back."""
    csv_files = extract_archived_files(spark, sf_dir, "ride_lines")
    return ride_files.ingest_ride_files(
        spark, csv_files, create_output_dir(spark)
    ).read("rides")


INGEST_RIDE_FILES_SQL = f"WITH {PARSED_RIDES} SELECT {RIDE_FIELDS} FROM parsed_rides"


def build_station_graph(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and write the station graph from the CSV files, then read back each station with its degrees."""
    graph = ride_files.build_station_graph(
        spark,
        extract_archived_files(spark, sf_dir, "ride_lines"),
        create_output_dir(spark),
    )
    return graph.with_degrees().selectExpr(
        "id AS station_id",
        "name",
        "lat",
        "lng",
        "out_degree AS out_edges",
        "in_degree AS in_edges",
    )


BUILD_STATION_GRAPH_SQL = f"""
WITH {PARSED_RIDES}, {network("parsed_rides")}
SELECT id AS station_id, name, lat, lng, (SELECT count(*) FROM trips WHERE src = id) AS out_edges,
       (SELECT count(*) FROM trips WHERE dst = id) AS in_edges
FROM stations"""


def ride_network_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full bike-share analysis on the CSV files and return its reports as one table."""
    csv_files = extract_archived_files(spark, sf_dir, "ride_lines")
    return summarize_reports(
        run_ride_report(spark, csv_files, create_output_dir(spark), ANCHOR, PERIOD)
    )


RIDE_NETWORK_REPORT_SQL = f"""
WITH RECURSIVE {PARSED_RIDES}, {network("parsed_rides")}, {BUSIEST}, {NEIGHBORS}, {CLOSEST}
SELECT ranking AS section, rank, station_id, name, if(ranking = 'departures', departures, arrivals)::DOUBLE AS value,
       NULL::VARCHAR AS route
FROM busiest
UNION ALL SELECT 'nearest_' || measure, 1, station_id, name, if(measure = 'distance', distance_km, duration_s), NULL
          FROM nearest
UNION ALL SELECT 'closest_stations', rank, station_id, name, distance_km, NULL FROM closest
UNION ALL SELECT 'closest_routes', rank, station_id, name, distance_km, route FROM closest"""


def user_file_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one user per valid line of the user files, including duplicates."""
    return read_vertex_list(spark, extract_archived_files(spark, sf_dir, "user_lines"))


USER_FILE_ROWS_SQL = f"WITH {PARSED_FOLLOWERS} SELECT * FROM profiles"


def edge_file_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one edge per valid line of the edge files, with weight 1."""
    return read_edge_list(
        spark, extract_archived_files(spark, sf_dir, "follower_lines")
    )


EDGE_FILE_ROWS_SQL = f"WITH {PARSED_FOLLOWERS} SELECT *, 1 AS weight FROM edges"


def build_follower_graph(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and write the follower graph from the user and edge files, then read it back as edge triplets."""
    user_files = extract_archived_files(spark, sf_dir, "user_lines")
    edge_files = extract_archived_files(spark, sf_dir, "follower_lines")
    graph = follower_files.build_follower_graph(
        spark, user_files, edge_files, create_output_dir(spark)
    )
    return graph.triplets().select(
        "src", "src_name", "src_nickname", "dst", "dst_name", "dst_nickname", "weight"
    )


BUILD_FOLLOWER_GRAPH_SQL = f"""
WITH {PARSED_FOLLOWERS}, {FOLLOWER_GRAPH}
SELECT src, a.name AS src_name, a.nickname AS src_nickname, dst, b.name AS dst_name, b.nickname AS dst_nickname,
       1 AS weight
FROM edges JOIN users a ON a.id = src JOIN users b ON b.id = dst"""


def follower_graph_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full follower analysis on the user and edge files and return the user report."""
    user_files = extract_archived_files(spark, sf_dir, "user_lines")
    edge_files = extract_archived_files(spark, sf_dir, "follower_lines")
    names_df = read_table(spark, sf_dir, "watched_names")
    store = follower_files.run_follower_report(
        spark, user_files, edge_files, create_output_dir(spark), names_df, DEPTH_ROUNDS
    )
    return store.read("users")


FOLLOWER_GRAPH_REPORT_SQL = f"""
WITH {PARSED_FOLLOWERS}, {FOLLOWER_GRAPH}
SELECT id AS user_id, name, nickname, id IN (SELECT id FROM watched) AS watched, out_degree, depth
FROM user_degrees JOIN depths USING (id)"""
