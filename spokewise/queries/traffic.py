"""Trip volumes by station, pair, hour, month and rider segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokewise.operators.labels import resolve_labels
from spokewise.queries.definitions import EVENT_COUNTS, EVENTS, IN_PERIOD, NETWORK
from spokewise.queries.inputs import PERIOD, load_network, load_trips
from spokewise.rides import rebalancing, traffic
from spokewise.sources.tables import read_table

BUSIEST = f"""
{EVENTS},
period_counts AS (SELECT station_id, {EVENT_COUNTS} FROM trip_events WHERE {IN_PERIOD} GROUP BY ALL),
busiest AS (
    SELECT ranking, (row_number() OVER (
               PARTITION BY ranking ORDER BY if(ranking = 'departures', departures, arrivals) DESC, station_id
           ))::INT AS rank, station_id, name, departures, arrivals
    FROM (SELECT *, unnest(['departures', 'arrivals']) AS ranking FROM period_counts) JOIN stations ON id = station_id
    QUALIFY rank <= 10)"""


def station_degrees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count arrivals and departures per station in the default reporting period."""
    counts = traffic.station_degrees(load_trips(spark, sf_dir), PERIOD)
    return counts.withColumnsRenamed(
        {"arrivals": "in_count", "departures": "out_count"}
    )


STATION_DEGREES_SQL = f"""
WITH {NETWORK}, {BUSIEST} SELECT station_id, arrivals AS in_count, departures AS out_count FROM period_counts"""


def busiest_stations_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten stations by departures and by arrivals in the default reporting period."""
    return traffic.busiest_stations(load_network(spark, sf_dir), PERIOD)


BUSIEST_STATIONS_REPORT_SQL = f"WITH {NETWORK}, {BUSIEST} SELECT * FROM busiest"


def named_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each report request with its station name, or null if the station is unknown."""
    requests = read_table(spark, sf_dir, "anchor_stations").withColumnRenamed(
        "station_id", "id"
    )
    labeled_requests = resolve_labels(
        requests, load_network(spark, sf_dir).stations.select("id", label="name")
    )
    return labeled_requests.selectExpr(
        "request_id", "id AS station_id", "label AS name"
    )


NAMED_REQUESTS_SQL = f"""
WITH {NETWORK} SELECT request_id, station_id, name FROM anchor_stations LEFT JOIN stations ON id = station_id"""


def busiest_stations_per_period(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten stations by departures and by arrivals for each reporting period."""
    return traffic.busiest_stations_per_period(
        load_trips(spark, sf_dir), read_table(spark, sf_dir, "report_periods")
    )


BUSIEST_STATIONS_PER_PERIOD_SQL = f"""
WITH {NETWORK}, {EVENTS},
counts AS (
    SELECT period_id, station_id, {EVENT_COUNTS}
    FROM trip_events JOIN report_periods ON started_at >= period_start AND ended_at <= period_end GROUP BY ALL)
SELECT period_id, ranking, (row_number() OVER (
           PARTITION BY period_id, ranking ORDER BY if(ranking = 'departures', departures, arrivals) DESC, station_id
       ))::INT AS rank, station_id, departures, arrivals
FROM (SELECT *, unnest(['departures', 'arrivals']) AS ranking FROM counts) QUALIFY rank <= 10"""


def hourly_station_balance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each station's cumulative net arrivals by hour, resetting daily."""
    return traffic.hourly_balance(load_trips(spark, sf_dir))


HOURLY_STATION_BALANCE_SQL = f"""
WITH {NETWORK}, {EVENTS},
hours AS (SELECT station_id, date_trunc('hour', moment) AS hour_start, {EVENT_COUNTS} FROM trip_events GROUP BY ALL)
SELECT *, (sum(arrivals - departures) OVER (
           PARTITION BY station_id, hour_start::DATE ORDER BY hour_start))::BIGINT AS day_balance
FROM hours"""


def station_rebalancing_needs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the bikes and free docks each station needed at midnight to meet that day's demand."""
    return traffic.rebalancing_needs(load_trips(spark, sf_dir))


STATION_REBALANCING_NEEDS_SQL = f"""
WITH {NETWORK}, {EVENTS},
balances AS (
    SELECT station_id, moment::DATE AS day, 1 - 2 * departs AS change,
           sum(1 - 2 * departs) OVER (PARTITION BY station_id, moment::DATE ORDER BY moment) AS balance
    FROM trip_events)
SELECT station_id, day, greatest(-min(balance), 0)::BIGINT AS bikes_needed,
       greatest(max(balance), 0)::BIGINT AS docks_needed, sum(change)::BIGINT AS net_gain
FROM balances GROUP BY ALL"""


def station_pair_flows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the origin-destination table with volumes, ranks, distances and exact median durations."""
    return traffic.pair_flows(load_network(spark, sf_dir))


STATION_PAIR_FLOWS_SQL = f"""
WITH {NETWORK}
SELECT src, dst, count(*) AS trips, count(*) / sum(count(*)) OVER (PARTITION BY src) AS src_share,
       (row_number() OVER (PARTITION BY src ORDER BY count(*) DESC, dst))::INT AS src_rank,
       min(distance_km) AS distance_km, min(duration_s) AS min_s, median(duration_s) AS median_s
FROM triplets GROUP BY src, dst"""


def rider_segment_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate trips, distance and duration by bike type and rider type, with subtotals and a grand total."""
    return traffic.segment_summary(load_network(spark, sf_dir))


RIDER_SEGMENT_SUMMARY_SQL = f"""
WITH {NETWORK}
SELECT ['both', 'bike', 'rider', 'all'][grouping(rideable_type, member_casual) + 1] AS level,
       rideable_type, member_casual, count(*) AS trips, count(*) FILTER (src = dst) AS round_trips,
       count(DISTINCT src) AS start_stations, sum(distance_km) AS total_km, avg(duration_s) AS mean_s
FROM triplets GROUP BY CUBE (rideable_type, member_casual) HAVING count(*) > 0"""


def monthly_link_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the links added or removed from one month to the next."""
    return traffic.monthly_link_changes(load_trips(spark, sf_dir))


MONTHLY_LINK_CHANGES_SQL = f"""
WITH {NETWORK},
used AS (SELECT date_trunc('month', started_at)::DATE AS month, src, dst, count(*) AS trips FROM trips GROUP BY ALL),
steps AS (SELECT month, lag(month) OVER (ORDER BY month) AS earlier FROM (SELECT DISTINCT month FROM used))
SELECT s.month, src, dst, if(max(u.month) = s.month, 'appeared', 'vanished') AS change, max(u.trips) AS trips
FROM steps s JOIN used u ON u.month IN (s.month, s.earlier)
WHERE s.earlier IS NOT NULL AND src <> dst GROUP BY s.month, src, dst HAVING count(*) = 1"""


def bike_rebalancing_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plan nightly bike moves from stations with a surplus to nearby stations with a deficit."""
    return rebalancing.plan_moves(load_network(spark, sf_dir))
