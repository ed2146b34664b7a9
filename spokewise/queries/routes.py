"""Shortest-path, route and journey queries over the station network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokewise.jobs.distances import store_network_distances
from spokewise.queries import definitions
from spokewise.queries.definitions import IN_PERIOD, NETWORK, distances, km
from spokewise.queries.inputs import (
    ANCHOR,
    PERIOD,
    load_network,
    load_trips,
    create_output_dir,
)
from spokewise.rides import planned, routes, segments
from spokewise.rides.network import StationNetwork
from spokewise.sources.tables import read_table

MAX_LINKS = 4

ANCHOR_ID_QUERY = f"SELECT id FROM stations WHERE id = '{ANCHOR}'"
REQUESTED_IDS_QUERY = (
    "SELECT id FROM stations WHERE id IN (SELECT station_id FROM anchor_stations)"
)
CLOSEST = f"""
{definitions.routes(ANCHOR_ID_QUERY)},
closest AS (
    SELECT (row_number() OVER (ORDER BY round(total, 9), id))::INT AS rank,
           id AS station_id, name, total AS distance_km,
           round(total, 2)::DECIMAL(18, 2)::VARCHAR AS distance_text, hops, array_to_string(path, ' -> ') AS route
    FROM routes JOIN stations USING (id) WHERE hops > 0 QUALIFY rank <= 10)"""


def shortest_distances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute and store each station's shortest distance from the anchor using a resumable job."""
    return store_network_distances(
        load_network(spark, sf_dir), ANCHOR, create_output_dir(spark)
    )


SHORTEST_DISTANCES_SQL = f"""
WITH RECURSIVE {NETWORK}, {distances("reached", ANCHOR_ID_QUERY)}
SELECT id AS station_id, name, total AS distance_km, total IS NOT NULL AND id <> '{ANCHOR}' AS reachable
FROM stations LEFT JOIN reached USING (id)"""


def reachable_stations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the other stations reachable from the anchor, with their shortest distances."""
    return (
        routes.network_distances(load_network(spark, sf_dir), ANCHOR)
        .where("reachable")
        .drop("reachable")
    )


REACHABLE_STATIONS_SQL = (
    f"SELECT * EXCLUDE (reachable) FROM ({SHORTEST_DISTANCES_SQL}) WHERE reachable"
)


def shortest_routes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the shortest route from the anchor to each station, listing every stop."""
    return routes.network_routes(load_network(spark, sf_dir), ANCHOR)


SHORTEST_ROUTES_SQL = f"""
WITH RECURSIVE {NETWORK}, {definitions.routes(ANCHOR_ID_QUERY)}
SELECT id AS station_id, total AS distance_km, hops, coalesce(array_to_string(path, ' -> '), '') AS route
FROM stations LEFT JOIN routes USING (id)"""


def closest_stations_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten stations closest to the anchor by network distance."""
    return routes.closest_routes(load_network(spark, sf_dir), ANCHOR).drop(
        "hops", "route"
    )


CLOSEST_STATIONS_REPORT_SQL = (
    f"WITH RECURSIVE {NETWORK}, {CLOSEST} SELECT * EXCLUDE (hops, route) FROM closest"
)


def closest_routes_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten stations closest to the anchor by network distance, with their routes."""
    return routes.closest_routes(load_network(spark, sf_dir), ANCHOR)


CLOSEST_ROUTES_REPORT_SQL = f"WITH RECURSIVE {NETWORK}, {CLOSEST} SELECT * FROM closest"


def closest_stations_per_anchor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten stations closest to each requested anchor by network distance."""
    return routes.closest_per_anchor(
        load_network(spark, sf_dir), read_table(spark, sf_dir, "anchor_stations")
    )


CLOSEST_STATIONS_PER_ANCHOR_SQL = f"""
WITH RECURSIVE {NETWORK}, {distances("reached", REQUESTED_IDS_QUERY)}
SELECT origin AS anchor_id, (row_number() OVER (PARTITION BY origin ORDER BY round(total, 9), id))::INT AS rank,
       id AS station_id, total AS distance_km
FROM reached WHERE id <> origin QUALIFY rank <= 10"""


def nearest_anchor_by_network(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each station to the requested anchor with the shortest route to it."""
    return routes.catchments(
        load_network(spark, sf_dir), read_table(spark, sf_dir, "anchor_stations")
    )


NEAREST_ANCHOR_BY_NETWORK_SQL = f"""
WITH RECURSIVE {NETWORK}, {definitions.routes(REQUESTED_IDS_QUERY)}
SELECT id AS station_id, path[1] AS anchor_id, total AS distance_km FROM stations LEFT JOIN routes USING (id)"""


def hub_distance_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return shortest distances and minimum hop counts from each of the ten busiest start stations."""
    return routes.hub_distances(load_network(spark, sf_dir))


HUB_DISTANCE_MATRIX_SQL = f"""
WITH RECURSIVE {NETWORK},
hubs AS (SELECT src FROM trips GROUP BY src ORDER BY count(*) DESC, src LIMIT 10),
{distances("by_length", "FROM hubs")},
{distances("by_links", "FROM hubs", "(SELECT src, dst, 1 AS weight FROM links)")}
SELECT origin AS hub_id, id AS station_id, by_length.total AS distance_km, by_links.total::INT AS fewest_links
FROM by_length JOIN by_links USING (origin, id)"""


def station_closure_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find stations that become farther or unreachable from the anchor when one of the ten busiest closes."""
    return routes.closure_impact(load_network(spark, sf_dir), ANCHOR)


STATION_CLOSURE_IMPACT_SQL = f"""
WITH RECURSIVE {NETWORK}, {distances("usual", ANCHOR_ID_QUERY)},
hubs AS (SELECT src AS closed_id FROM trips GROUP BY src ORDER BY count(*) DESC, src LIMIT 10),
diverted(closed_id, id, total) USING KEY (closed_id, id) AS (
    SELECT closed_id, '{ANCHOR}', 0::DOUBLE FROM hubs
    UNION ALL
    SELECT s.closed_id, dst, min(s.total + weight)
    FROM diverted s JOIN links ON src = s.id AND dst <> s.closed_id
    LEFT JOIN recurring.diverted known ON known.closed_id = s.closed_id AND known.id = dst
    WHERE known.id IS NULL OR s.total + weight < known.total
    GROUP BY s.closed_id, dst)
SELECT h.closed_id, u.id AS station_id, u.total AS open_km, d.total AS closed_km
FROM hubs h JOIN usual u ON u.id <> h.closed_id LEFT JOIN diverted d ON d.closed_id = h.closed_id AND d.id = u.id
WHERE closed_km IS DISTINCT FROM open_km"""


def hop_limited_distances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return shortest distances from the anchor for each hop limit from one to four."""
    return routes.hop_limited_distances(load_network(spark, sf_dir), ANCHOR, MAX_LINKS)


HOP_LIMITED_DISTANCES_SQL = f"""
WITH RECURSIVE {NETWORK},
chains(hops, id, total) AS (
    SELECT 0, id, 0::DOUBLE FROM ({ANCHOR_ID_QUERY})
    UNION ALL
    SELECT hops + 1, dst, min(total + weight) FROM chains JOIN links ON src = id
    WHERE hops < {MAX_LINKS} GROUP BY hops, dst)
SELECT n::INT AS max_links, id AS station_id, min(total) AS distance_km
FROM chains JOIN generate_series(1, {MAX_LINKS}) limits(n) ON hops <= n WHERE id <> '{ANCHOR}' GROUP BY n, id"""


def anchor_round_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each station's distance from the anchor and back, and the ratio to the straight-line round trip."""
    return routes.round_trips(load_network(spark, sf_dir), ANCHOR)


ANCHOR_ROUND_TRIPS_SQL = f"""
WITH RECURSIVE {NETWORK}, {distances("outward", ANCHOR_ID_QUERY)},
{distances("homeward", ANCHOR_ID_QUERY, "(SELECT dst AS src, src AS dst, weight FROM links)")}
SELECT s.id AS station_id, o.total AS out_km, h.total AS back_km,
       (out_km + back_km) / nullif(2 * {km("a", "s")}, 0) AS detour
FROM stations s LEFT JOIN outward o ON o.id = s.id LEFT JOIN homeward h ON h.id = s.id
LEFT JOIN stations a ON a.id = o.origin
WHERE s.id <> '{ANCHOR}'"""


def legacy_shortest_distances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare correct distances from the anchor with legacy ones (swapped lat/lng and a single blank station)."""
    rides = read_table(spark, sf_dir, "rides")
    legacy_network = StationNetwork(rides, keep_unknown=True, swap_axes=True)
    return routes.compare_distances(
        ANCHOR, distance_km=StationNetwork(rides), legacy_km=legacy_network
    )


LEGACY_SHORTEST_DISTANCES_SQL = f"""
WITH RECURSIVE {NETWORK}, {definitions.network(prefix="legacy_", legacy=True)}, {distances("reached", ANCHOR_ID_QUERY)},
{distances("legacy", f"SELECT id FROM legacy_stations WHERE id = '{ANCHOR}'", "legacy_links")}
SELECT id AS station_id, reached.total AS distance_km, legacy.total AS legacy_km
FROM legacy_stations LEFT JOIN reached USING (id) LEFT JOIN legacy USING (id)"""


def fastest_routes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the fastest route from the anchor to each station, weighting links by minimum trip duration."""
    network = load_network(spark, sf_dir)
    return routes.fastest_routes(network.trips, ANCHOR, network.layout)


FASTEST_ROUTES_SQL = f"""
WITH RECURSIVE {NETWORK},
quickest AS (
    SELECT src, dst, min((epoch_us(ended_at) - epoch_us(started_at)) // 1000) AS weight
    FROM trips WHERE duration_s >= 0.001 GROUP BY src, dst),
{definitions.routes(ANCHOR_ID_QUERY, "quickest")}
SELECT id AS station_id, total::BIGINT AS total_ms, hops, array_to_string(path, ' -> ') AS route
FROM routes WHERE hops > 0"""


def earliest_arrivals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the earliest arrival at each station from the anchor, chaining trips recorded in the period."""
    return routes.earliest_arrivals(load_trips(spark, sf_dir), ANCHOR, PERIOD)


EARLIEST_ARRIVALS_SQL = f"""
WITH RECURSIVE {NETWORK},
reached(id, arrived_at) USING KEY (id) AS (
    SELECT '{ANCHOR}', TIMESTAMP '{PERIOD.start}'
    UNION ALL
    SELECT dst, min(ended_at)
    FROM reached r JOIN trips ON src = r.id AND started_at >= r.arrived_at
    LEFT JOIN recurring.reached known ON known.id = dst
    WHERE {IN_PERIOD} AND ended_at > started_at AND (known.id IS NULL OR ended_at < known.arrived_at)
    GROUP BY dst)
SELECT id AS station_id, arrived_at FROM reached WHERE id <> '{ANCHOR}'"""


def anchor_route_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the shortest routes from the anchor that use each link."""
    return routes.route_load(load_network(spark, sf_dir), ANCHOR)


ANCHOR_ROUTE_LOAD_SQL = f"""
WITH RECURSIVE {NETWORK}, {definitions.routes(ANCHOR_ID_QUERY)}
SELECT path[leg] AS src, path[leg + 1] AS dst, count(*) AS routes
FROM (SELECT path, unnest(generate_series(1, hops)) AS leg FROM routes) GROUP BY ALL"""


def resolve_route_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each planned route's stops to station names, marking unknown stations."""
    return planned.label_routes(
        load_network(spark, sf_dir), read_table(spark, sf_dir, "planned_routes")
    )


RESOLVE_ROUTE_LABELS_SQL = f"""
WITH {NETWORK},
named AS (
    SELECT route_id, list(name ORDER BY n) AS names
    FROM (SELECT route_id, unnest(stops) AS id, generate_subscripts(stops, 1) AS n FROM planned_routes)
    LEFT JOIN stations USING (id) GROUP BY route_id)
SELECT route_id,
       if(len(stops) = 0, '', array_to_string([coalesce(x, 'Unknown Station') FOR x IN names], ' -> ')) AS labels,
       coalesce(len(stops), 0)::INT AS stop_count, coalesce(len(names) - list_count(names), 0)::INT AS unknown_stops,
       names[-1] AS destination_name
FROM planned_routes LEFT JOIN named USING (route_id)"""


def planned_route_savings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether each planned route is rideable and compare it with the shortest route between its endpoints."""
    return planned.route_savings(
        load_network(spark, sf_dir), read_table(spark, sf_dir, "planned_routes")
    )


PLANNED_ROUTE_SAVINGS_SQL = f"""
WITH RECURSIVE {NETWORK},
steps AS (SELECT * FROM links UNION ALL SELECT id, id, 0 FROM stations),
measured AS (
    SELECT route_id, stops[1] AS origin, stops[-1] AS id, sum(weight) AS planned_km
    FROM (SELECT *, unnest(range(1, len(stops))) AS leg FROM planned_routes)
    LEFT JOIN steps ON src = stops[leg] AND dst = stops[leg + 1]
    GROUP BY ALL HAVING count(weight) = count(*)),
{distances("reached", "SELECT origin FROM measured")}
SELECT route_id, planned_km IS NOT NULL AS rideable, planned_km, total AS shortest_km
FROM planned_routes LEFT JOIN measured USING (route_id) LEFT JOIN reached USING (origin, id)"""


def frequent_route_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the longest contiguous station sequences shared by at least three planned routes."""
    return segments.frequent_segments(read_table(spark, sf_dir, "planned_routes"))
