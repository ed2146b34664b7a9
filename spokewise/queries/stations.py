"""Station graph tables and data quality checks on the underlying rides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from spokewise.jobs.station_aliases import store_merged_graph
from spokewise.operators.graph import endpoints
from spokewise.operators.labels import key_dictionary
from spokewise.queries.definitions import IN_PERIOD, NETWORK, km
from spokewise.queries.inputs import (
    ANCHOR,
    PERIOD,
    load_network,
    load_trips,
    create_output_dir,
)
from spokewise.rides import network, proximity, quality
from spokewise.sources.tables import read_table

WALKING_KM = 0.5
SNAPPING_KM = 0.25
HOTSPOT_KM, HOTSPOT_POINTS = 0.1, 4
APPROACH_KMH = 5


def trip_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one edge per trip, with timestamps in epoch milliseconds and a signed duration."""
    return network.with_epoch_times(network.trip_edges(load_trips(spark, sf_dir)))


TRIP_EDGES_SQL = f"""
WITH {NETWORK}
SELECT ride_id, src, dst, start_station_name AS src_name, end_station_name AS dst_name,
       floor(epoch_us(started_at) * 0.001)::BIGINT AS start_ms, floor(epoch_us(ended_at) * 0.001)::BIGINT AS end_ms,
       end_ms - start_ms AS duration_ms, duration_ms / 1e3 AS duration_s
FROM trips"""


def station_vertices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each station's most frequently reported name and coordinates, with their occurrence count."""
    variant_counts = network.count_votes(network.sightings(load_trips(spark, sf_dir)))
    return network.resolve_stations(variant_counts).withColumnRenamed(
        "id", "station_id"
    )


STATION_VERTICES_SQL = f"WITH {NETWORK} SELECT id AS station_id, name, lat, lng, sightings, votes FROM stations"


def trip_triplets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each trip with the attributes of both stations and the distance between them."""
    triplets = load_network(spark, sf_dir).graph().triplets()
    endpoint_cols = [
        f"{endpoint}{suffix}"
        for endpoint in ("src", "dst")
        for suffix in ("", "_name", "_lat", "_lng")
    ]
    return triplets.select(
        "ride_id",
        "started_at",
        "ended_at",
        *endpoint_cols,
        network.edge_distance_km().alias("distance_km"),
    )


TRIP_TRIPLETS_SQL = f"""
WITH {NETWORK}
SELECT ride_id, started_at, ended_at, src, src_name, src_lat, src_lng, dst, dst_name, dst_lat, dst_lng, distance_km
FROM triplets"""


def period_subgraph(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the station graph edges within the default period."""
    return load_network(spark, sf_dir).graph(PERIOD).edges


PERIOD_SUBGRAPH_SQL = f"WITH {NETWORK} SELECT ride_id, src, dst, started_at, ended_at FROM trips WHERE {IN_PERIOD}"


def seeded_stations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each station's initial shortest-path state: distance 0 at the anchor, null elsewhere."""
    is_anchor = col("id") == ANCHOR
    initial_values = {
        "distance_km": when(is_anchor, 0.0),
        "route": when(is_anchor, col("id")),
    }
    initial_graph = load_network(spark, sf_dir).graph().map_vertices(**initial_values)
    return initial_graph.vertices.withColumnRenamed("id", "station_id")


SEEDED_STATIONS_SQL = f"""
WITH {NETWORK}
SELECT id AS station_id, name, lat, lng, if(id = '{ANCHOR}', 0::DOUBLE, NULL) AS distance_km,
       if(id = '{ANCHOR}', id, NULL) AS route
FROM stations"""


def station_key_dictionary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each station id's unsigned 32-bit hash key and the number of ids sharing that key."""
    return key_dictionary(endpoints(load_trips(spark, sf_dir))).selectExpr(
        "id AS station_id", "vertex_key", "ids_with_key"
    )


STATION_KEY_DICTIONARY_SQL = f"""
WITH {NETWORK},
units AS (
    SELECT id, flatten([if(c < 65536, [c], [55296 + (c - 65536) // 1024, 56320 + c % 1024])
                        FOR c IN [unicode(id[i])::BIGINT FOR i IN generate_series(1, length(id))]]) AS utf16
    FROM stations),
keyed AS (SELECT id, list_reduce(utf16, lambda key, unit: (key * 31 + unit) % 4294967296) AS vertex_key FROM units)
SELECT id AS station_id, vertex_key, count(*) OVER (PARTITION BY vertex_key) AS ids_with_key FROM keyed"""


def station_sighting_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return stations with conflicting names or coordinates across trips, with the maximum position offset."""
    return quality.sighting_conflicts(load_trips(spark, sf_dir))


STATION_SIGHTING_CONFLICTS_SQL = f"""
WITH {NETWORK}
SELECT s.id AS station_id, s.name, count(*) AS variants, count(DISTINCT v.name) AS names,
       s.votes / s.sightings AS agreement, max({km("s", "v")}) AS max_offset_km
FROM stations s JOIN votes v ON v.id = s.id GROUP BY ALL HAVING count(*) > 1"""


def implausible_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return trips with a non-positive duration, a duration over one day or a speed above 50 km/h."""
    return quality.implausible_trips(load_network(spark, sf_dir))


IMPLAUSIBLE_TRIPS_SQL = f"""
WITH {NETWORK}
SELECT ride_id, started_at, src, dst, duration_s, distance_km,
       CASE WHEN duration_s > 0 THEN distance_km * 3600 / duration_s END AS speed_kmh,
       CASE WHEN duration_s <= 0 THEN 'not_positive' WHEN duration_s > 86400 THEN 'too_long'
            WHEN speed_kmh > 50 THEN 'too_fast' END AS reason
FROM triplets WHERE reason IS NOT NULL"""


def nearby_station_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all station pairs within walking distance, with the number of trips between them."""
    return proximity.nearby_pairs(load_network(spark, sf_dir), WALKING_KM)


NEARBY_STATION_PAIRS_SQL = f"""
WITH {NETWORK},
placed AS (SELECT * FROM stations WHERE abs(lat) <= 90 AND abs(lng) <= 180)
SELECT a.id AS station_a, b.id AS station_b, {km("a", "b")} AS distance_km,
       (SELECT count(*) FROM trips WHERE least(src, dst) = a.id AND greatest(src, dst) = b.id) AS trips
FROM placed a JOIN placed b ON a.id < b.id WHERE distance_km <= {WALKING_KM}"""


def snap_dockless_ends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Snap each ride endpoint without a station id to the nearest station within 250 m, if any."""
    return proximity.snap_dockless_ends(load_network(spark, sf_dir), SNAPPING_KM)


SNAP_DOCKLESS_ENDS_SQL = f"""
WITH {NETWORK},
ends AS (
    SELECT * FROM (
        SELECT ride_id, 'start' AS side, start_station_id AS id, start_lat AS lat, start_lng AS lng FROM rides
        UNION ALL SELECT ride_id, 'end', end_station_id, end_lat, end_lng FROM rides)
    WHERE coalesce(id, '') = '' AND isfinite(lat) AND isfinite(lng)),
nearest AS (
    SELECT e.lat, e.lng, s.id AS station_id, {km("e", "s")} AS distance_km
    FROM ends e JOIN stations s
      ON greatest(abs(e.lat), abs(s.lat)) <= 90 AND greatest(abs(e.lng), abs(s.lng)) <= 180
    WHERE distance_km <= {SNAPPING_KM}
    QUALIFY row_number() OVER (PARTITION BY e.lat, e.lng ORDER BY distance_km, s.id) = 1)
SELECT ride_id, side, lat, lng, station_id, distance_km FROM ends LEFT JOIN nearest USING (lat, lng)"""


def dockless_hotspots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find dense clusters of ride endpoints that have no station."""
    return proximity.dockless_hotspots(
        read_table(spark, sf_dir, "rides"), HOTSPOT_KM, HOTSPOT_POINTS
    )


def merge_station_aliases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge station ids that refer to the same location, write the graph and return the alias mapping."""
    return store_merged_graph(
        load_network(spark, sf_dir), create_output_dir(spark)
    ).read("aliases")


def triplet_subgraph(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return trips that approach the anchor at walking speed or faster, with the reduction in distance to it."""
    subgraph = proximity.subgraph_toward_anchor(
        load_network(spark, sf_dir), ANCHOR, APPROACH_KMH
    )
    return subgraph.triplets().selectExpr(
        *subgraph.edges.columns, "src_anchor_km - dst_anchor_km AS gain_km"
    )


TRIPLET_SUBGRAPH_SQL = f"""
WITH {NETWORK},
away AS (SELECT s.id, {km("s", "goal")} AS km FROM stations s, stations goal WHERE goal.id = '{ANCHOR}')
SELECT ride_id, src, dst, started_at, ended_at, a.km - b.km AS gain_km
FROM trips JOIN away a ON a.id = src JOIN away b ON b.id = dst
WHERE duration_s > 0 AND gain_km >= {APPROACH_KMH} * duration_s / 3600"""
