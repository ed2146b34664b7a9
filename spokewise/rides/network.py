"""Build the station graph from a table of rides.

A *trip* is a ride with both timestamps, both station ids and four finite coordinates. A *station* is an
id referenced by a trip, with its most frequently reported name and position. A *link* is a directed
pair of distinct stations with at least one trip, weighted by great-circle distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr

from spokewise.functions.geo import cartesian_km, haversine_km, is_finite_sql, z_order
from spokewise.functions.times import Period, epoch_millis, seconds_between
from spokewise.operators.graph import Graph, simple_edges
from spokewise.plans.joins import join_vertex_attributes, lookup_join
from spokewise.plans.staging import Staged, stage
from spokewise.sources.tables import COORDINATE_COLUMNS, TIME_COLUMNS


def select_trips(rides: DataFrame, *, keep_unknown: bool = False) -> DataFrame:
    """Filter rides to valid trips, rename the station ids to ``src`` and ``dst``, and add a signed ``duration_s``.

    Duplicate rows are preserved. With ``keep_unknown``, missing ids map to a single station ``''``.
    """
    conditions = [f"{time_col} IS NOT NULL" for time_col in TIME_COLUMNS] + [
        is_finite_sql(c) for c in COORDINATE_COLUMNS
    ]
    if keep_unknown:
        rides = rides.fillna("", ["start_station_id", "end_station_id"])
    else:
        conditions += ["start_station_id != ''", "end_station_id != ''"]
    return (
        rides.where(" AND ".join(conditions))
        .withColumnsRenamed({"start_station_id": "src", "end_station_id": "dst"})
        .withColumn("duration_s", seconds_between("started_at", "ended_at"))
    )


def trip_edges(trips: DataFrame) -> DataFrame:
    """Return one edge per trip, with the station names and timestamps recorded on that trip."""
    return trips.select(
        "ride_id",
        "src",
        "dst",
        col("start_station_name").alias("src_name"),
        col("end_station_name").alias("dst_name"),
        *TIME_COLUMNS,
    )


def with_epoch_times(rides: DataFrame) -> DataFrame:
    """Replace both timestamps with epoch milliseconds and add the signed duration."""
    epoch_columns = {
        "start_ms": epoch_millis("started_at"),
        "end_ms": epoch_millis("ended_at"),
    }
    duration_ms = col("end_ms") - col("start_ms")
    epoch_rides = rides.withColumns(epoch_columns).drop(*TIME_COLUMNS)
    return epoch_rides.withColumns(
        {"duration_ms": duration_ms, "duration_s": duration_ms / 1000}
    )


def trip_events(trips: DataFrame) -> DataFrame:
    """Unpivot each trip into a departure and an arrival event with ``station_id``, ``at`` and a ``departs`` flag."""
    return trips.selectExpr(
        "stack(2, src, started_at, true, dst, ended_at, false) AS (station_id, at, departs)"
    )


def event_counts() -> list[Column]:
    """Return aggregate expressions that count ``departures`` and ``arrivals`` over trip events."""
    return [
        count_if("departs").alias("departures"),
        count_if(~col("departs")).alias("arrivals"),
    ]


def sightings(trips: DataFrame) -> DataFrame:
    """Unpivot each trip into two station observations with ``id``, ``name``, ``lat`` and ``lng``."""
    start_cols = "src, start_station_name, start_lat, start_lng"
    end_cols = "dst, end_station_name, end_lat, end_lng"
    return trips.selectExpr(
        f"stack(2, {start_cols}, {end_cols}) AS (id, name, lat, lng)"
    )


def count_votes(observations: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct station observation as ``votes``."""
    return observations.groupBy("id", "name", "lat", "lng").agg(
        count("*").alias("votes")
    )


def resolve_stations(observation_counts: DataFrame) -> DataFrame:
    """Return each station's most frequent observation, its count (``votes``) and the total count (``sightings``).

    Name and position are selected together, so they always come from the same observation. Ties are
    broken by smallest name (nulls last), then by smallest position.
    """
    most_frequent = expr(
        "min(struct(-votes, name IS NULL, name, lat, lng, votes)) AS winner"
    )
    return (
        observation_counts.groupBy("id")
        .agg(most_frequent, expr("sum(votes) AS sightings"))
        .selectExpr(
            "id", "winner.name", "winner.lat", "winner.lng", "sightings", "winner.votes"
        )
    )


def edge_distance_km(*, swap_axes: bool = False) -> Column:
    """Return the haversine distance between an edge's source and destination coordinates."""
    lat, lng = ("lng", "lat") if swap_axes else ("lat", "lng")
    return haversine_km(f"src_{lat}", f"src_{lng}", f"dst_{lat}", f"dst_{lng}")


class StationNetwork:
    """Trips, stations and links derived from a ride table. Stations are computed lazily and cached.

    Two options reproduce results that were computed with known flaws: ``keep_unknown`` merges all missing
    station ids into one station, and ``swap_axes`` computes distances with latitude and longitude swapped.
    """

    def __init__(
        self, rides: DataFrame, *, keep_unknown: bool = False, swap_axes: bool = False
    ) -> None:
        self.rides = rides
        self.trips = select_trips(rides, keep_unknown=keep_unknown)
        self.swap_axes = swap_axes
        self._stations: Staged | None = None

    def elect_all(self) -> Staged:
        """Materialize and cache the station table so later analyses of this network can reuse it."""
        if self._stations is None:
            self._stations = stage(self._elect(sightings(self.trips)))
        return self._stations

    @property
    def stations(self) -> Staged:
        """The station table, with columns ``id``, ``name``, ``lat`` and ``lng``."""
        return self.elect_all()

    def stations_among(self, ids: Staged) -> DataFrame:
        """Return the stations whose ``id`` is in ``ids``, without computing the full station table."""
        if self._stations is not None:
            return lookup_join(self._stations.frame, ids, ["id"], "semi")
        return self._elect(lookup_join(sightings(self.trips), ids, ["id"], "semi"))

    def station(self, station_id: str) -> DataFrame:
        """Return a one-row ``id`` DataFrame to use as a search source, or no rows if the station is unknown."""
        return self.stations.frame.where(col("id") == station_id).select("id")

    def with_stations(
        self, pairs: DataFrame, stations: DataFrame | Staged | None = None
    ) -> DataFrame:
        """Join station attributes on ``src`` and ``dst`` and add the ``distance_km`` between them."""
        triplets = join_vertex_attributes(
            pairs, self.stations if stations is None else stations
        )
        return triplets.withColumn(
            "distance_km", edge_distance_km(swap_axes=self.swap_axes)
        )

    @property
    def links(self) -> DataFrame:
        """Deduplicated edges with ``src``, ``dst`` and the distance in kilometers as ``weight``."""
        return self.with_stations(simple_edges(self.trips)).selectExpr(
            "src", "dst", "distance_km AS weight"
        )

    @property
    def layout(self) -> DataFrame:
        """Each station's ``id``, Z-order key ``place`` for spatial locality, and Cartesian ``x``, ``y`` and ``z``."""
        axes = ("lng", "lat") if self.swap_axes else ("lat", "lng")
        return self.stations.frame.select(
            "id", z_order(*axes), *cartesian_km(*axes)
        ).toDF("id", "place", "x", "y", "z")

    def graph(self, period: Period | None = None) -> Graph:
        """Build a graph with all stations as vertices and trips as edges, optionally limiting trips to ``period``."""
        stations = (
            self._stations.frame
            if self._stations
            else self._elect(sightings(self.trips))
        )
        full_graph = Graph(
            stations, self.trips.select("ride_id", "src", "dst", *TIME_COLUMNS)
        )
        return full_graph.subgraph(edge=period.holds_ride()) if period else full_graph

    @staticmethod
    def _elect(observations: DataFrame) -> DataFrame:
        return resolve_stations(count_votes(observations)).drop("sightings", "votes")
