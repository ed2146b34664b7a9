"""Common table expressions (CTEs) shared by the DuckDB reference queries."""

from __future__ import annotations

from spokewise.queries.inputs import PERIOD
from spokewise.sources.tables import RIDE_COLUMNS

RIDE_FIELDS = ", ".join(RIDE_COLUMNS)
IN_PERIOD = (
    f"started_at >= TIMESTAMP '{PERIOD.start}' AND ended_at <= TIMESTAMP '{PERIOD.end}'"
)


def km(a: str, b: str, lat: str = "lat", lng: str = "lng") -> str:
    """Build a SQL expression for the haversine distance in km between the rows aliased ``a`` and ``b``."""
    return f"""2 * 6371 * asin(sqrt(least(1, greatest(0, pow(sin(radians({b}.{lat} - {a}.{lat}) / 2), 2)
        + cos(radians({a}.{lat})) * cos(radians({b}.{lat})) * pow(sin(radians({b}.{lng} - {a}.{lng}) / 2), 2)))))"""


def network(
    rides_table: str = "rides", prefix: str = "", *, legacy: bool = False
) -> str:
    """Build prefixed ``trips``, ``votes``, ``stations``, ``triplets`` and ``links`` CTEs from a ride table."""
    distance_sql = km("a", "b", "lng", "lat") if legacy else km("a", "b")
    return f"""
{prefix}trips AS (
    SELECT *, coalesce(start_station_id, '') AS src, coalesce(end_station_id, '') AS dst,
           (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_s
    FROM {rides_table}
    WHERE started_at IS NOT NULL AND ended_at IS NOT NULL
      AND isfinite(start_lat) AND isfinite(start_lng) AND isfinite(end_lat) AND isfinite(end_lng)
      AND ({legacy} OR start_station_id <> '' AND end_station_id <> '')),
{prefix}votes AS (
    SELECT *, count(*) AS votes FROM (
        SELECT src AS id, start_station_name AS name, start_lat AS lat, start_lng AS lng FROM {prefix}trips
        UNION ALL SELECT dst, end_station_name, end_lat, end_lng FROM {prefix}trips)
    GROUP BY ALL),
{prefix}stations AS (
    SELECT *, (sum(votes) OVER (PARTITION BY id))::BIGINT AS sightings FROM {prefix}votes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY votes DESC, name NULLS LAST, lat, lng) = 1),
{prefix}triplets AS (
    SELECT t.*, a.name AS src_name, a.lat AS src_lat, a.lng AS src_lng,
           b.name AS dst_name, b.lat AS dst_lat, b.lng AS dst_lng, {distance_sql} AS distance_km
    FROM {prefix}trips t JOIN {prefix}stations a ON a.id = src JOIN {prefix}stations b ON b.id = dst),
{prefix}links AS (
    SELECT src, dst, min(distance_km) AS weight FROM {prefix}triplets WHERE src <> dst GROUP BY ALL)"""


def distances(cte_name: str, origins_sql: str, links: str = "links") -> str:
    """Build a recursive CTE of shortest distances (``origin``, ``id``, ``total``) from each ID in ``origins_sql``."""
    return f"""
{cte_name}(origin, id, total) USING KEY (origin, id) AS (
    SELECT DISTINCT id, id, 0::DOUBLE FROM ({origins_sql}) o(id)
    UNION ALL
    SELECT s.origin, l.dst, min(s.total + l.weight)
    FROM {cte_name} s JOIN {links} l ON l.src = s.id
    LEFT JOIN recurring.{cte_name} known ON known.origin = s.origin AND known.id = l.dst
    WHERE known.id IS NULL OR s.total + l.weight < known.total
    GROUP BY s.origin, l.dst)"""


def routes(origins_sql: str, links: str = "links") -> str:
    """Build the ``routes`` CTE: the shortest path (``total``, ``hops``, ``path``) to each ``id`` from any origin."""
    return f"""
best(id, route) USING KEY (id) AS (
    SELECT DISTINCT id, {{'cost': 0::HUGEINT, 'hops': 0, 'path': [id], 'total': 0::DOUBLE}}
    FROM ({origins_sql}) o(id)
    UNION ALL
    SELECT o.dst, min(o.offer)
    FROM (SELECT l.dst, {{'cost': s.route.cost + floor(l.weight * 1e10 + 0.5)::HUGEINT + 64,
                          'hops': s.route.hops + 1, 'path': list_append(s.route.path, l.dst),
                          'total': s.route.total + l.weight}} AS offer
          FROM best s JOIN {links} l ON l.src = s.id) o
    LEFT JOIN recurring.best known ON known.id = o.dst
    WHERE known.id IS NULL OR o.offer < known.route
    GROUP BY o.dst),
routes AS (SELECT id, route.total AS total, route.hops AS hops, route.path AS path FROM best)"""


NETWORK = network()

EVENTS = """
trip_events AS (
    SELECT src AS station_id, started_at AS moment, 1 AS departs, started_at, ended_at FROM trips
    UNION ALL SELECT dst, ended_at, 0, started_at, ended_at FROM trips)"""
EVENT_COUNTS = (
    "sum(departs)::BIGINT AS departures, sum(1 - departs)::BIGINT AS arrivals"
)

REVISED_RIDES = f"""
winners AS (
    SELECT * FROM ride_revisions
    QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY revised_at DESC, revision_id DESC) = 1),
revised_rides AS (
    SELECT {RIDE_FIELDS}, revision_id FROM winners WHERE NOT is_deleted
    UNION ALL SELECT {RIDE_FIELDS}, NULL FROM rides ANTI JOIN winners USING (ride_id))"""

PARSED_RIDES = r"""
ride_fields AS (
    SELECT file_name, line_no,
           [nullif(CASE WHEN x LIKE '"%' THEN replace(regexp_extract(x, '^"((?:[^"]|"")*)', 1), '""', '"')
                        ELSE x END, '')
            FOR x IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?|[^,]*)', 1)] AS f,
           [try_strptime(regexp_extract(x, '^\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?'), '%Y-%m-%d %H:%M:%S')
            FOR x IN f[3:4]] AS times,
           [CASE WHEN isfinite(try_cast(x AS DOUBLE)) THEN try_cast(x AS DOUBLE) END FOR x IN f[9:12]] AS degrees
    FROM ride_lines),
parsed_lines AS (
    SELECT file_name, line_no, f[1] AS ride_id, f[2] AS rideable_type, times[1] AS started_at, times[2] AS ended_at,
           f[5] AS start_station_name, f[6] AS start_station_id, f[7] AS end_station_name, f[8] AS end_station_id,
           degrees[1] AS start_lat, degrees[2] AS start_lng, degrees[3] AS end_lat, degrees[4] AS end_lng,
           f[13] AS member_casual,
           CASE WHEN len(f) < 13 THEN 'short'
                WHEN list_count(times) < 2 THEN 'bad_time'
                WHEN list_count(degrees) < 4 THEN 'bad_coordinate'
                WHEN f[13] IS NULL THEN 'no_rider_type'
                WHEN f[6] IS NULL OR f[8] IS NULL THEN 'kept_without_station'
                ELSE 'kept' END AS outcome
    FROM ride_fields),
parsed_rides AS (SELECT * EXCLUDE (outcome) FROM parsed_lines WHERE outcome LIKE 'kept%')"""

PARSED_FOLLOWERS = r"""
profiles AS (
    SELECT try_cast(f[1] AS BIGINT) AS id, nullif(f[2], '') AS name,
           coalesce(nullif(f[3], ''), 'NOT DEFINED') AS nickname
    FROM (SELECT string_split(line, ',') AS f FROM user_lines)
    WHERE regexp_full_match(f[1], '[+-]?\d+') AND id IS NOT NULL),
edges AS (
    SELECT try_cast(f[1] AS BIGINT) AS src, try_cast(f[2] AS BIGINT) AS dst
    FROM (SELECT string_split(line, ' ') AS f FROM follower_lines)
    WHERE regexp_full_match(f[1] || ' ' || f[2], '[+-]?\d+ [+-]?\d+') AND src IS NOT NULL AND dst IS NOT NULL)"""

FOLLOWER_TABLES = """
profiles AS (
    SELECT user_id AS id, name, coalesce(nullif(nickname, ''), 'NOT DEFINED') AS nickname FROM user_profiles),
edges AS (SELECT src, dst FROM follow_edges)"""

FOLLOWER_GRAPH = """
users AS (
    SELECT * FROM (
        SELECT id, name, nickname FROM profiles UNION ALL SELECT unnest([src, dst]), NULL, NULL FROM edges)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY name NULLS LAST, nickname NULLS LAST) = 1),
user_degrees AS (
    SELECT *, (SELECT count(*) FROM edges WHERE dst = id) AS in_degree,
           (SELECT count(*) FROM edges WHERE src = id) AS out_degree
    FROM users),
depths AS (
    SELECT id, CASE WHEN id IN (SELECT dst FROM edges WHERE src IN (SELECT dst FROM edges)) THEN 2
                    WHEN id IN (SELECT dst FROM edges) THEN 1 ELSE 0 END AS depth
    FROM users),
watched AS (SELECT id, name FROM users WHERE name IN (SELECT name FROM watched_names)),
follows AS (SELECT DISTINCT src, dst FROM edges WHERE src <> dst),
neighbors AS (SELECT src, dst FROM follows UNION SELECT dst, src FROM follows)"""

FOLLOWERS = f"{FOLLOWER_TABLES}, {FOLLOWER_GRAPH}"
