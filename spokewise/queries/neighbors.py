"""Neighbor queries for the anchor and for all stations. Neighbors are stations connected by a trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spokewise.operators.graph import Message
from spokewise.queries.definitions import NETWORK
from spokewise.queries.inputs import ANCHOR, load_network, load_trips
from spokewise.rides import neighbors

NEIGHBORS = f"""
sides AS (
    SELECT src AS id, dst AS other, dst_name AS name, distance_km, duration_s, started_at FROM triplets WHERE src <> dst
    UNION ALL SELECT dst, src, src_name, distance_km, duration_s, started_at FROM triplets WHERE src <> dst),
anchor_neighbors AS (
    SELECT other AS station_id, name, min(distance_km) AS distance_km, count(*) AS trips, min(duration_s) AS duration_s
    FROM sides WHERE id = '{ANCHOR}' GROUP BY other, name),
nearest AS (
    (SELECT 'distance' AS measure, * EXCLUDE (trips) FROM anchor_neighbors ORDER BY distance_km, station_id LIMIT 1)
    UNION ALL (SELECT 'duration', * EXCLUDE (trips) FROM anchor_neighbors ORDER BY duration_s, station_id LIMIT 1))"""


def anchor_incident_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all trips between the anchor and another station, in either direction."""
    return neighbors.incident_trips(load_trips(spark, sf_dir), ANCHOR)


ANCHOR_INCIDENT_TRIPS_SQL = f"""
WITH {NETWORK}
SELECT ride_id, if(src = '{ANCHOR}', 'out', 'in') AS direction, if(src = '{ANCHOR}', dst, src) AS neighbor_id,
       started_at, ended_at
FROM trips WHERE (src = '{ANCHOR}') <> (dst = '{ANCHOR}')"""


def anchor_neighbors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distance and minimum trip duration between the anchor and each of its neighbors."""
    return neighbors.anchor_neighbors(load_network(spark, sf_dir), ANCHOR)


ANCHOR_NEIGHBORS_SQL = f"WITH {NETWORK}, {NEIGHBORS} SELECT * FROM anchor_neighbors"


def nearest_station_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the anchor's nearest neighbor by distance and by trip duration."""
    return neighbors.nearest_station(load_network(spark, sf_dir), ANCHOR)


NEAREST_STATION_REPORT_SQL = f"WITH {NETWORK}, {NEIGHBORS} SELECT * FROM nearest"


def nearest_neighbors_all_stations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each station's nearest neighbor by distance and by trip duration."""
    return neighbors.nearest_neighbors(load_network(spark, sf_dir))


NEAREST_NEIGHBORS_ALL_STATIONS_SQL = f"""
WITH {NETWORK}, {NEIGHBORS}
SELECT id AS station_id, first(other ORDER BY distance_km, other) AS nearest_id, min(distance_km) AS nearest_km,
       first(other ORDER BY duration_s, other) AS quickest_id, min(duration_s) AS quickest_s
FROM sides GROUP BY id"""


def station_neighbor_aggregates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each station's total inbound distance, maximum outbound duration and maximum neighbor distance."""
    distance_km = col("distance_km")
    return neighbors.neighbor_aggregates(
        load_network(spark, sf_dir),
        km_in=Message(F.sum, to_dst=distance_km),
        longest_out_s=Message(F.max, to_src=col("duration_s")),
        farthest_km=Message(F.max, to_src=distance_km, to_dst=distance_km),
    )


STATION_NEIGHBOR_AGGREGATES_SQL = f"""
WITH {NETWORK}
SELECT station_id, sum(distance_km) FILTER (station_id = dst) AS km_in,
       max(duration_s) FILTER (station_id = src) AS longest_out_s, max(distance_km) AS farthest_km
FROM (SELECT *, unnest([src, dst]) AS station_id FROM triplets WHERE src <> dst) GROUP BY station_id"""
