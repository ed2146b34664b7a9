"""Incrementally update the station and link tables, one delivery (batch of rides) at a time."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct, trunc

from spokewise.filesystem import HadoopPath
from spokewise.operators.graph import remove_self_loops
from spokewise.plans.concurrency import run_concurrently
from spokewise.plans.joins import join_vertex_attributes
from spokewise.plans.staging import stage
from spokewise.rides.network import (
    edge_distance_km,
    count_votes,
    resolve_stations,
    select_trips,
    sightings,
)
from spokewise.sources.store import Commit, TableStore

_OBSERVATION_COLUMNS = ["id", "name", "lat", "lng"]
_LINKS_SCHEMA = "src string, dst string, trips long, last_started_at timestamp_ntz"
_STATIONS_SCHEMA = "id string, name string, lat double, lng double, votes long"


def write_monthly_deliveries(rides: DataFrame, path: str) -> None:
    """Write rides partitioned by the calendar month of ``ended_at``, one delivery per partition, for a backfill."""
    month = trunc(col("ended_at").cast("date"), "month")
    rides.where(isnotnull("ended_at")).withColumn("month", month).write.partitionBy(
        "month"
    ).parquet(str(path))


class StationGraphTables:
    """Incrementally maintained ``stations`` and ``links`` tables, equivalent to a full rebuild.

    The vote count of every distinct station observation is also stored, so deliveries are never reread and
    only the rows affected by a new delivery are shuffled. A delivery's changes are committed atomically
    with the metadata that marks it as applied.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.store = TableStore(spark, path)

    def refresh(self, deliveries_path: str) -> list[str]:
        """Apply the pending Parquet deliveries in a directory and return their names."""
        deliveries_dir = HadoopPath(self.spark, deliveries_path)
        applied = set(self.store.snapshot().notes.get("deliveries", []))
        pending = [name for name in deliveries_dir.names() if name not in applied]
        for name in pending:
            self.apply(name, self.spark.read.parquet((deliveries_dir / name).path))
        return pending

    def apply(self, delivery_name: str, rides: DataFrame) -> None:
        """Upsert a delivery's changes. This is a no-op if ``delivery_name`` was already applied."""
        if delivery_name in self.store.snapshot().notes.get("deliveries", []):
            return
        trips = select_trips(rides)
        with self.store.commit() as commit:
            updates = (self._update_stations, self._update_links)
            run_concurrently(
                self.spark, *(partial(update, commit, trips) for update in updates)
            )
            commit.notes["deliveries"] = [
                *commit.notes.get("deliveries", []),
                delivery_name,
            ]

    def links(self) -> DataFrame:
        """Return the stored links, enriched with names and distances from the current station records."""
        snapshot = self.store.snapshot()
        stations = snapshot.read("stations", like=_STATIONS_SCHEMA).drop("votes")
        links = join_vertex_attributes(
            snapshot.read("links", like=_LINKS_SCHEMA), stations
        )
        distance_km = edge_distance_km().alias("distance_km")
        return links.select(
            "src",
            "dst",
            "src_name",
            "dst_name",
            "trips",
            "last_started_at",
            distance_km,
        )

    @staticmethod
    def _update_stations(commit: Commit, trips: DataFrame) -> None:
        # Wrap the observation in a struct so the join key is never null, even when the name is.
        new_votes = stage(
            count_votes(sightings(trips)).select(
                struct(*_OBSERVATION_COLUMNS).alias("sighting"), "votes"
            )
        )
        existing_votes = commit.read(
            "votes", like=new_votes.frame.schema, needed=new_votes.select("sighting")
        )
        joined_votes = new_votes.frame.join(
            existing_votes.withColumnRenamed("votes", "earlier"), "sighting", "left"
        )
        totals = joined_votes.selectExpr(
            "sighting", "votes + coalesce(earlier, 0) AS votes"
        )
        candidates = commit.upsert("votes", totals, ["sighting"]).select(
            "sighting.*", "votes"
        )
        # Vote counts only increase, so the top observation is either the current one or one that was just updated.
        station_ids = new_votes.shrink(lambda df: df.select("sighting.id").distinct())
        current_stations = commit.read(
            "stations", like=_STATIONS_SCHEMA, needed=station_ids
        ).join(station_ids.join_side, "id", "semi")
        commit.upsert(
            "stations",
            resolve_stations(candidates.unionByName(current_stations)).drop(
                "sightings"
            ),
            ["id"],
        )
        new_votes.discard()

    @staticmethod
    def _update_links(commit: Commit, trips: DataFrame) -> None:
        trips_by_link = remove_self_loops(trips).groupBy("src", "dst")
        link_updates = stage(
            trips_by_link.agg(
                count("*").alias("new_trips"), F.max("started_at").alias("new_start")
            )
        )
        existing_links = commit.read(
            "links", like=_LINKS_SCHEMA, needed=link_updates.select("src", "dst")
        )
        merged_links = link_updates.frame.join(
            existing_links, ["src", "dst"], "left"
        ).selectExpr(
            "src",
            "dst",
            "new_trips + coalesce(trips, 0) AS trips",
            "greatest(new_start, last_started_at) AS last_started_at",
        )
        commit.upsert("links", merged_links, ["src", "dst"])
        link_updates.discard()
