"""Streaming jobs over rides. Each returns its running query; see ``start_stream`` for ``every``.

None of them sets a watermark, since a watermark would drop late rows. Spark's state therefore holds
only aggregates per station and day; anything that grows with the number of rides stays in the table store.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    desc,
    isnull,
    lit,
    struct,
    trunc,
    when,
    window,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from spokewise.jobs.ride_files import append_parsed_lines
from spokewise.operators.graph import symmetrize_edges, remove_self_loops
from spokewise.plans.joins import prefilter_by_keys
from spokewise.plans.ranking import top_k
from spokewise.plans.staging import stage, stage_table
from spokewise.rides.network import event_counts, select_trips, trip_events
from spokewise.sources.ride_files import parse_ride_lines
from spokewise.sources.store import Commit
from spokewise.sources.tables import RIDE_COLUMNS
from spokewise.streaming.sink import start_stream


def start_file_ingest(
    lines: DataFrame, output_path: str, *, every: str | None = None
) -> StreamingQuery:
    """Ingest a stream of CSV lines into ``rides``, partitioned by ``start_date``. Invalid lines go to ``rejected``."""

    def write_batch(commit: Commit, batch: DataFrame) -> None:
        # Rebalance to write few files per date while still splitting oversized partitions.
        append_parsed_lines(
            commit, batch.hint("rebalance", "start_date"), ["start_date"]
        )

    parsed = parse_ride_lines(lines).withColumn(
        "start_date", col("started_at").cast("date")
    )
    return start_stream(parsed, output_path, write_batch, every=every)


def start_distinct_rides(
    rides: DataFrame, output_path: str, *, every: str | None = None
) -> StreamingQuery:
    """Deduplicate the stream and append new rows to ``rides``. Comparison is null-safe, and NaN equals NaN.

    The stored table serves as the deduplication state. It is partitioned by ``start_week``, and since
    duplicates share a start time, a batch reads only the partitions for its own weeks. Row hashes are
    compared first, and full rows only when a hash occurs more than once.
    """

    def write_batch(commit: Commit, batch: DataFrame) -> None:
        week = trunc(col("started_at").cast("date"), "week")
        incoming = stage_table(
            batch.select(*RIDE_COLUMNS).withColumn("start_week", week),
            weeks=collect_set(col("start_week").cast("string")),
        )
        week_filter = col("start_week").cast("string").isin(
            *incoming.metrics["weeks"]
        ) | isnull("start_week")
        row_hash = xxhash64(*RIDE_COLUMNS).alias("row_hash")
        hashed_rows = incoming.frame.select("*", row_hash)
        hashes = stage_table(incoming.frame.select(row_hash))
        stored = (
            commit.read("rides", like=incoming.frame.schema)
            .where(week_filter)
            .select("*", row_hash)
        )
        combined_hashes = prefilter_by_keys(stored.select("row_hash"), hashes).union(
            hashes.frame
        )
        dup_hashes = stage(
            combined_hashes.groupBy("row_hash")
            .count()
            .where("count > 1")
            .select("row_hash")
        )

        candidates = prefilter_by_keys(hashed_rows, dup_hashes).distinct()
        existing = prefilter_by_keys(stored, dup_hashes)
        new_rows = candidates.join(
            existing,
            [candidates[name].eqNullSafe(existing[name]) for name in RIDE_COLUMNS],
            "anti",
        )
        if dup_hashes.is_small:
            new_rows = new_rows.unionByName(
                hashed_rows.join(dup_hashes.join_side, "row_hash", "anti")
            )
        commit.append(
            "rides",
            new_rows.drop("row_hash").hint("rebalance", "start_week"),
            ["start_week"],
        )
        for table in (incoming, hashes, dup_hashes):
            table.discard()

    return start_stream(rides, output_path, write_batch, every=every)


def start_busiest_stations(
    rides: DataFrame, output_path: str, k: int = 10, *, every: str | None = None
) -> StreamingQuery:
    """Maintain ``rankings``: the top ``k`` stations by departures for each day.

    Counts only increase, so a day's new top ``k`` can be computed from its previous top ``k`` and the updated counts.
    """

    def select_top_stations(counts: DataFrame) -> DataFrame:
        ranked = top_k(counts, ["day"], [desc("departures"), "station_id"], k)
        return ranked.select("day", "rank", "station_id", "departures")

    def write_batch(commit: Commit, updates: DataFrame) -> None:
        top_updates = select_top_stations(updates)
        candidates = top_updates.unionByName(
            commit.read("rankings", like=top_updates.schema)
        )
        latest_counts = candidates.groupBy("day", "station_id").agg(
            F.max("departures").alias("departures")
        )
        commit.replace("rankings", select_top_stations(latest_counts))

    day = col("started_at").cast("date").alias("day")
    counts = (
        select_trips(rides)
        .groupBy(day, col("src").alias("station_id"))
        .agg(count("*").alias("departures"))
    )
    return start_stream(
        counts, output_path, write_batch, output_mode="update", every=every
    )


def start_traffic_windows(
    rides: DataFrame, output_path: str, days: int = 7, *, every: str | None = None
) -> StreamingQuery:
    """Maintain ``windows``: departures and arrivals per station in ``days``-day windows starting every midnight."""

    def write_batch(commit: Commit, updates: DataFrame) -> None:
        commit.upsert("windows", updates, ["station_id", "window_start"])

    windows = (
        trip_events(select_trips(rides))
        .groupBy("station_id", window("at", f"{days} days", "1 day"))
        .agg(*event_counts())
        .select(
            "station_id",
            col("window.start").cast("date").alias("window_start"),
            "departures",
            "arrivals",
        )
    )
    return start_stream(
        windows, output_path, write_batch, output_mode="update", every=every
    )


def start_quickest_neighbors(
    rides: DataFrame, output_path: str, *, every: str | None = None
) -> StreamingQuery:
    """Maintain ``records``: each station's quickest trip to or from another station."""

    def write_batch(commit: Commit, updates: DataFrame) -> None:
        commit.upsert("records", updates, ["station_id"])

    quickest_trips = (
        symmetrize_edges(remove_self_loops(select_trips(rides)))
        .groupBy(col("src").alias("station_id"))
        .agg(
            F.min(
                struct("duration_s", col("dst").alias("neighbor_id"), "started_at")
            ).alias("record")
        )
        .select(
            "station_id", "record.neighbor_id", "record.duration_s", "record.started_at"
        )
    )
    return start_stream(
        quickest_trips, output_path, write_batch, output_mode="update", every=every
    )


def _merge_sessions(sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge sessions at most ``gap`` apart. Flag ``stored`` sessions merged into an earlier one as ``absorbed``."""
    station_window = Window.partitionBy("station_id").orderBy("first_start", "stored")
    previous_end = F.max("last_start").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = coalesce(col("first_start") > previous_end + lit(gap), lit(True))
    session_window = Window.partitionBy("station_id", "spell_start")
    return (
        sessions.withColumn("opens", is_session_start)
        .withColumn(
            "spell_start",
            F.max(when(col("opens"), col("first_start"))).over(station_window),
        )
        .withColumns(
            {
                "last_start": F.max("last_start").over(session_window),
                "departures": F.sum("departures").over(session_window),
            }
        )
        .where(
            col("opens") | (col("stored") & (col("first_start") != col("spell_start")))
        )
        .select(
            "station_id",
            "first_start",
            "last_start",
            "departures",
            (~col("opens")).alias("absorbed"),
        )
    )


def start_busy_spells(
    rides: DataFrame,
    output_path: str,
    gap: timedelta = timedelta(minutes=30),
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``spells``: per-station sessions in which consecutive departures are at most ``gap`` apart.

    Each batch is pre-aggregated by station and time bucket of length ``gap``, which cannot span two sessions.
    Even a very busy station therefore contributes only one row per bucket to the window that merges buckets
    with stored sessions. A late-arriving trip may bridge two sessions, in which case the later one is deleted.
    """

    def write_batch(commit: Commit, trips: DataFrame) -> None:
        time_bucket = window("started_at", f"{gap.total_seconds()} seconds")
        buckets = stage_table(
            trips.groupBy(col("src").alias("station_id"), time_bucket)
            .agg(
                F.min("started_at").alias("first_start"),
                F.max("started_at").alias("last_start"),
                count("*").alias("departures"),
            )
            .drop("window"),
            earliest=F.min("first_start").cast("string"),
        )
        earliest = lit(buckets.metrics["earliest"]).cast("timestamp_ntz")
        candidates = (
            commit.read("spells", like=buckets.frame.schema)
            .where(col("last_start") >= earliest - lit(gap))
            .join(
                buckets.frame.groupBy("station_id").agg(
                    F.min("first_start").alias("since")
                ),
                "station_id",
            )
            .where(col("last_start") >= col("since") - lit(gap))
            .drop("since")
        )
        sessions = candidates.withColumn("stored", lit(True)).unionByName(
            buckets.frame.withColumn("stored", lit(False))
        )
        commit.upsert(
            "spells",
            _merge_sessions(sessions, gap),
            ["station_id", "first_start"],
            deleted="absorbed",
        )
        buckets.discard()

    return start_stream(
        select_trips(rides).select("src", "started_at"),
        output_path,
        write_batch,
        every=every,
    )
