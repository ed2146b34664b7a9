"""Tests for streaming jobs that restart after a mid-batch failure, with late and duplicate rows."""

import math
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from spokewise import TableStore
from spokewise.sources.lines import stream_lines
from spokewise.sources.tables import RIDE_SCHEMA
from spokewise.streaming import followers, rides
from spokewise.streaming.replay import replay_table
from spokewise.streaming.sink import start_stream
from tests.samples import FIVE_STATIONS_CSV
from tests.support import (
    NOON,
    arrow_table,
    collect_by_key,
    make_ride,
    rows,
    stop_after_commit,
    stop_before_commit,
    table,
    write_files,
)


def at(minutes):
    return NOON + timedelta(minutes=minutes)


@pytest.fixture(params=[stop_before_commit, stop_after_commit])
def run_with_a_stop(request, spark, tmp_path):
    """Run a job on two micro-batches, fail the second just before or after its commit, then restart."""

    def run(start_query, first_batch, second_batch, schema=RIDE_SCHEMA):
        input_dir = tmp_path / "inbox"
        output_dir = str(tmp_path / "output")
        input_dir.mkdir()

        def process_available_files():
            start_query(
                spark.readStream.schema(schema).parquet(str(input_dir)), output_dir
            ).awaitTermination()

        pq.write_table(arrow_table(first_batch, schema), input_dir / "first.parquet")
        process_available_files()
        pq.write_table(arrow_table(second_batch, schema), input_dir / "second.parquet")
        with pytest.raises(StreamingQueryException, match="Stopped"), request.param(1):
            process_available_files()
        process_available_files()
        return TableStore(spark, output_dir)

    return run


def test_deduplicates_rides_across_restart(run_with_a_stop):
    edge_cases = [make_ride("A", "B", start_lat=math.nan), (None,) * 13]
    store = run_with_a_stop(
        rides.start_distinct_rides,
        edge_cases * 2,
        [*edge_cases, make_ride("A", "B"), make_ride("A", "b")],
    )
    assert rows(store.read("rides").select("end_station_id")) == [
        ("B",),
        ("B",),
        ("b",),
        (None,),
    ]


def test_unranked_station_can_enter_top_k_in_later_batch(run_with_a_stop):
    first_batch = (
        [make_ride("A", "X")] * 3
        + [make_ride("B", "X")] * 2
        + [make_ride("C", "X", at(24 * 60))]
    )
    store = run_with_a_stop(
        lambda *args: rides.start_busiest_stations(*args, k=1),
        first_batch,
        [make_ride("B", "X")] * 2,
    )
    assert rows(store.read("rankings")) == [
        (NOON.date(), 1, "B", 4),
        (at(24 * 60).date(), 1, "C", 1),
    ]


def test_late_trip_is_counted_in_all_its_sliding_windows(run_with_a_stop):
    store = run_with_a_stop(
        rides.start_traffic_windows,
        [make_ride("A", "B"), make_ride("A", "B", at(99_999))],
        [make_ride("A", "A")],
    )
    windows_df = store.read("windows")
    assert rows(windows_df.agg(F.sum("departures"), F.sum("arrivals"))) == [(21, 21)]
    assert collect_by_key(windows_df.where("station_id = 'A'").drop("station_id"))[
        NOON.date() - timedelta(days=6)
    ] == (2, 1)


def test_quickest_neighbor_is_only_replaced_by_faster_trip(run_with_a_stop):
    second_batch = [make_ride("C", "A", seconds=-5), make_ride("B", "D", seconds=70)]
    store = run_with_a_stop(
        rides.start_quickest_neighbors, [make_ride("A", "B", seconds=60)], second_batch
    )
    quickest_neighbors = collect_by_key(store.read("records").drop("started_at"))
    assert quickest_neighbors == {
        "A": ("C", -5),
        "B": ("A", 60),
        "C": ("A", -5),
        "D": ("B", 70),
    }


def test_late_trips_merge_extend_and_update_session_windows(run_with_a_stop):
    first_batch = [
        make_ride("A", "X", at(minute)) for minute in (0, 60, 90, 120, 300, 500)
    ]
    second_batch = [
        make_ride("A", "X", at(minute)) for minute in (0, 30, 75, 280, 330.01)
    ]
    sessions_df = (
        run_with_a_stop(rides.start_busy_spells, first_batch, second_batch)
        .read("spells")
        .drop("station_id")
    )
    single_trip_sessions = (at(330.01), at(330.01), 1), (at(500), at(500), 1)
    assert rows(sessions_df) == [
        (at(0), at(120), 7),
        (at(280), at(300), 2),
        *single_trip_sessions,
    ]


def test_follower_count_ignores_duplicate_edges(spark, run_with_a_stop):
    watchlist_df = table(spark, [(1, "wren"), (5, "finch")], "id long, name string")
    store = run_with_a_stop(
        lambda edges_df, output_dir: followers.start_watched_audiences(
            edges_df, watchlist_df, output_dir
        ),
        [(1, 2), (1, 1), (2, 1)],
        [(1, 2), (1, 3), (1, 3)],
        "src long, dst long",
    )
    assert rows(store.read("audiences")) == [(1, "wren", 5, 2)]


def test_file_ingest_is_exactly_once_and_partitioned_by_date(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "inbox", a=FIVE_STATIONS_CSV, b=FIVE_STATIONS_CSV
    )
    output_dir = str(tmp_path / "output")
    with pytest.raises(StreamingQueryException), stop_after_commit(1):
        rides.start_file_ingest(
            stream_lines(spark, input_dir, 1), output_dir
        ).awaitTermination()
    rides.start_file_ingest(
        stream_lines(spark, input_dir, 1), output_dir
    ).awaitTermination()
    store = TableStore(spark, output_dir)
    assert (store.read("rides").count(), store.read("rejected").count()) == (16, 2)
    assert all(
        "/start_date=2021-12-" in path for path in store.read("rides").inputFiles()
    )


@pytest.mark.parametrize("files", [1, 6])
def test_replay_emits_all_rows_across_multiple_batches(spark, tmp_path, files):
    spark.range(0, 100, numPartitions=files).write.parquet(str(tmp_path / "table"))
    replay_df = replay_table(spark, str(tmp_path / "table"), 3)
    store = TableStore(spark, str(tmp_path / "output"))
    start_stream(
        replay_df,
        store.location.path,
        lambda commit, batch_df: commit.append("seen", batch_df),
    ).awaitTermination()
    assert store.snapshot().version == 3
    assert rows(store.read("seen")) == list(zip(range(100)))
