"""Queries that run the streaming jobs to completion by replaying a dataset in micro-batches."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull
from pyspark.sql.streaming import StreamingQuery

from spokewise.followers.watched import filter_watched_users
from spokewise.queries.definitions import (
    EVENT_COUNTS,
    EVENTS,
    FOLLOWERS,
    NETWORK,
    PARSED_RIDES,
)
from spokewise.queries.inputs import (
    extract_archived_files,
    load_watch_list,
    create_output_dir,
)
from spokewise.queries.neighbors import NEIGHBORS
from spokewise.sources.lines import read_lines, stream_lines
from spokewise.sources.store import TableStore
from spokewise.sources.tables import RIDE_COLUMNS, RIDE_SCHEMA, table_path
from spokewise.streaming import followers, rides
from spokewise.streaming.replay import count_files, replay_table

BATCHES = 3


def _replay_rides(
    spark: SparkSession,
    sf_dir: str,
    start_query: Callable[[DataFrame, str], StreamingQuery],
    output_table: str,
) -> DataFrame:
    output_dir = create_output_dir(spark)
    start_query(
        replay_table(spark, table_path(sf_dir, "rides"), BATCHES), output_dir
    ).awaitTermination()
    return TableStore(spark, output_dir).read(output_table)


def stream_ride_file_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the ride files as a stream and aggregate the stored rides by start date."""
    input_dir = extract_archived_files(spark, sf_dir, "ride_lines")
    output_dir = create_output_dir(spark)
    files_per_batch = math.ceil(count_files(read_lines(spark, input_dir)) / BATCHES)
    rides.start_file_ingest(
        stream_lines(spark, input_dir, files_per_batch), output_dir
    ).awaitTermination()
    stored_rides = TableStore(spark, output_dir).read(
        "rides", like=f"{RIDE_SCHEMA}, start_date date"
    )
    return stored_rides.groupBy("start_date").agg(
        count("*").alias("rides"),
        count_if(isnull("start_station_id") | isnull("end_station_id")).alias(
            "without_station"
        ),
        F.min("started_at").alias("first_start"),
        F.max("ended_at").alias("last_end"),
    )


STREAM_RIDE_FILE_INGEST_SQL = f"""
WITH {PARSED_RIDES}
SELECT started_at::DATE AS start_date, count(*) AS rides,
       count(*) FILTER (start_station_id IS NULL OR end_station_id IS NULL) AS without_station,
       min(started_at) AS first_start, max(ended_at) AS last_end
FROM parsed_rides GROUP BY ALL"""


def stream_distinct_rides(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate redelivered rows in the ride stream."""
    return _replay_rides(spark, sf_dir, rides.start_distinct_rides, "rides").select(
        *RIDE_COLUMNS
    )


STREAM_DISTINCT_RIDES_SQL = "SELECT DISTINCT * FROM rides"


def stream_busiest_stations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each day's top ten stations by departures after replaying the ride stream."""
    return _replay_rides(spark, sf_dir, rides.start_busiest_stations, "rankings")


STREAM_BUSIEST_STATIONS_SQL = f"""
WITH {NETWORK}
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY departures DESC, src))::INT AS rank,
       src AS station_id, departures
FROM (SELECT started_at::DATE AS day, src, count(*) AS departures FROM trips GROUP BY ALL) QUALIFY rank <= 10"""


def stream_station_traffic_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each station's departures and arrivals in seven-day windows sliding by one day."""
    return _replay_rides(spark, sf_dir, rides.start_traffic_windows, "windows")


STREAM_STATION_TRAFFIC_WINDOWS_SQL = f"""
WITH {NETWORK}, {EVENTS}
SELECT station_id, moment::DATE - back::INT AS window_start, {EVENT_COUNTS}
FROM (SELECT *, unnest(range(7)) AS back FROM trip_events) GROUP BY ALL"""


def stream_quickest_neighbors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each station's quickest trip to or from another station after replaying the ride stream."""
    return _replay_rides(spark, sf_dir, rides.start_quickest_neighbors, "records")


STREAM_QUICKEST_NEIGHBORS_SQL = f"""
WITH {NETWORK}, {NEIGHBORS}
SELECT id AS station_id, other AS neighbor_id, duration_s, started_at FROM sides
QUALIFY row_number() OVER (PARTITION BY id ORDER BY duration_s, other, started_at) = 1"""


def stream_station_busy_spells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group each station's departures into session windows with a maximum gap of 30 minutes."""
    return _replay_rides(spark, sf_dir, rides.start_busy_spells, "spells")


STREAM_STATION_BUSY_SPELLS_SQL = f"""
WITH {NETWORK},
gaps AS (
    SELECT src, started_at,
           started_at > lag(started_at) OVER (PARTITION BY src ORDER BY started_at) + INTERVAL 30 MINUTE AS opens
    FROM trips),
spells AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY src ORDER BY started_at) AS spell FROM gaps)
SELECT src AS station_id, min(started_at) AS first_start, max(started_at) AS last_start, count(*) AS departures
FROM spells GROUP BY src, spell"""


def stream_watched_followers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each watched user's out-degree and follower count after replaying the follower edge stream."""
    users, _, watched_names = load_watch_list(spark, sf_dir)
    edges = replay_table(spark, table_path(sf_dir, "follow_edges"), BATCHES)
    output_dir = create_output_dir(spark)
    followers.start_watched_audiences(
        edges, filter_watched_users(users, watched_names), output_dir
    ).awaitTermination()
    return TableStore(spark, output_dir).read("audiences")


STREAM_WATCHED_FOLLOWERS_SQL = f"""
WITH {FOLLOWERS}
SELECT id AS user_id, name, count(*) AS out_degree, count(DISTINCT dst) FILTER (dst <> id) AS followers
FROM watched JOIN edges ON src = id GROUP BY id, name"""
