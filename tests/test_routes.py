"""Tests for routes, timetables and daily bike balances, using hand-computed cases."""

import random
from datetime import timedelta

import pyarrow.parquet as pq

from spokewise import Period
from spokewise.jobs.ride_report import run_ride_report
from spokewise.queries import files
from spokewise.queries import routes as route_queries
from spokewise.queries.inputs import ANCHOR, PERIOD
from spokewise.rides import routes, traffic
from spokewise.rides.network import select_trips
from spokewise.sources.lines import restore_files
from spokewise.sources.tables import LINES_SCHEMA, RIDE_SCHEMA
from tests.support import (
    NOON,
    arrow_table,
    collect_by_key,
    make_ride,
    make_rides_df,
    rows,
    table,
)


def test_all_reports_prefer_direct_edge_over_equal_length_path(
    spark, either_size, tmp_path
):
    lat = {ANCHOR: 40.7, "B": 40.701, "C": 40.707, "D": 40.9}
    edges = [(ANCHOR, "B"), ("B", "C"), (ANCHOR, "C"), ("C", "D")]
    rides = [
        make_ride(
            a, b, start_lat=lat[a], end_lat=lat[b], end_lng=-73.9 if b == "D" else -74.0
        )
        for a, b in edges
    ]
    pq.write_table(arrow_table(rides, RIDE_SCHEMA), tmp_path / "rides.parquet")
    expected = {"B": "JC013 -> B", "C": "JC013 -> C", "D": "JC013 -> C -> D"}
    for query in (route_queries.shortest_routes, route_queries.closest_routes_report):
        assert (
            collect_by_key(
                query(spark, str(tmp_path))
                .where("hops > 0")
                .select("station_id", "route")
            )
            == expected
        )
    route_load_df = route_queries.anchor_route_load(spark, str(tmp_path))
    assert rows(route_load_df) == [("C", "D", 1), (ANCHOR, "B", 1), (ANCHOR, "C", 2)]


def test_earliest_arrivals_prune_dominated_trips_on_skewed_edge(spark, either_size):
    rng = random.Random(3)
    pairs = (
        [("B", "C")] * 2000
        + [("A", "B")] * 3
        + [rng.choices("ABCDEFGH", k=2) for _ in range(40)]
    )
    start_times = [NOON + timedelta(minutes=n) for n in range(300)]
    timetable = [
        (*pair, rng.choice(start_times), rng.randrange(-60, 4000)) for pair in pairs
    ]
    expected = {"A": NOON}
    for src, dst, start, seconds in sorted(timetable, key=lambda trip: trip[2]):
        if seconds > 0 and src in expected and start >= expected[src]:
            end = start + timedelta(seconds=seconds)
            expected[dst] = min(end, expected.get(dst, end))
    trips_df = select_trips(
        make_rides_df(spark, [make_ride(*trip) for trip in timetable])
    )
    arrivals_df = routes.earliest_arrivals(
        trips_df, "A", Period(NOON, NOON + timedelta(days=1))
    )
    assert collect_by_key(arrivals_df) | {"A": NOON} == expected
    assert (
        len(expected) > 4
        and routes.prune_dominated_trips(trips_df.where("duration_s > 0")).count() < 200
    )


def test_rebalancing_needs_count_bikes_returned_within_same_hour(spark):
    eight_am = NOON - timedelta(hours=4)
    rides = [make_ride("A", "A", eight_am + timedelta(minutes=5), 50 * 60)] * 5 + [
        make_ride("B", "B", eight_am, 0)
    ]
    rebalancing_df = traffic.rebalancing_needs(
        select_trips(make_rides_df(spark, rides))
    )
    assert collect_by_key(rebalancing_df.drop("day")) == {
        "A": (5, 0, 0),
        "B": (0, 0, 0),
    }


def test_raw_ride_fields_returns_one_row_per_line(spark, odd_dataset):
    counts = collect_by_key(
        files.raw_ride_fields(spark, str(odd_dataset)).groupBy("is_short").count()
    )
    assert (
        counts[True] == 2
        and sum(counts.values())
        == pq.read_metadata(odd_dataset / "ride_lines.parquet").num_rows
    )


def test_preview_of_repartitioned_archive_preserves_file_order(spark, tmp_path):
    lines = [
        ("rides.csv", n, ",".join(map(str, make_ride("A", "B", ride_id=f"r{n}"))))
        for n in range(1, 41)
    ]
    restore_files(
        table(spark, lines, LINES_SCHEMA).repartition(4, "line_no"),
        str(tmp_path / "files"),
    )
    store = run_ride_report(
        spark, str(tmp_path / "files"), str(tmp_path / "report"), "A", PERIOD
    )
    assert collect_by_key(store.read("preview").select("position", "ride_id")) == {
        n: f"r{n}" for n in range(1, 11)
    }
