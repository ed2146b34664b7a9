"""End-to-end tests for batch jobs: outputs, failure recovery and idempotent reruns."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import SparkRuntimeException

from spokewise import NotConvergedError, StationNetwork, TableStore
from spokewise.cli import main
from spokewise.jobs import ride_report
from spokewise.jobs.distances import store_network_distances
from spokewise.jobs.follower_files import build_follower_graph
from spokewise.jobs.graph_refresh import StationGraphTables, write_monthly_deliveries
from spokewise.jobs.ride_table import RideTable
from spokewise.rides.routes import network_distances
from spokewise.sources.tables import SCHEMAS
from tests.samples import DECEMBER, EDGES_TXT, FIVE_STATIONS_CSV, USERS_TXT
from tests.support import (
    NOON,
    Stopped,
    assert_same_result,
    collect_by_key,
    make_ride,
    make_rides_df,
    rows,
    stop_before_commit,
    table,
    write_files,
)


@pytest.fixture
def ride_files(tmp_path):
    return write_files(
        tmp_path / "rides", december=FIVE_STATIONS_CSV, junk="\nnot a ride\n"
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_ride_ingestion_is_idempotent(spark, ride_files, output):
    for _ in range(2):
        main(["ingest-rides", ride_files, output])
    store = TableStore(spark, output)
    assert store.read("rides").count() == 8
    header = FIVE_STATIONS_CSV.splitlines()[0]
    rejected_df = store.read("rejected").select("line", "outcome")
    assert collect_by_key(rejected_df) == {
        "": "short",
        "not a ride": "short",
        header: "bad_time",
    }


def test_interrupted_report_commits_nothing_and_rerun_writes_all_tables(
    spark, ride_files, output, capsys
):
    with pytest.raises(Stopped), stop_before_commit(1):
        ride_report.run_ride_report(spark, ride_files, output, "B", DECEMBER)
    store = TableStore(spark, output)
    assert list(store.snapshot()) == []

    main(
        [
            "ride-report",
            ride_files,
            output,
            "--anchor=A",
            "--start=2021-12-05",
            "--end=2021-12-25",
            "-k",
            "1",
        ]
    )
    assert collect_by_key(
        ride_report.summarize_reports(store).select("section", "name", "value", "route")
    ) == {
        "departures": ("Alder", 4, None),
        "arrivals": ("Alder", 3, None),
        "nearest_distance": ("Cedar", pytest.approx(0.843007), None),
        "nearest_duration": ("Elm", 90, None),
        "closest_stations": ("Cedar", pytest.approx(0.843007), None),
        "closest_routes": ("Cedar", pytest.approx(0.843007), "A -> C"),
    }
    assert collect_by_key(store.read("preview").select("position", "ride_id")) == {
        n: f"r{n}" for n in range(1, 9)
    }
    main(["show", output, "closest_routes"])
    assert "A -> C" in capsys.readouterr().out


def test_follower_report_quarantines_malformed_lines_unless_strict(
    spark, tmp_path, output
):
    users_path = write_files(tmp_path / "users", all=USERS_TXT)
    edges_path = write_files(tmp_path / "edges", all=EDGES_TXT + "10 twenty\n")
    with pytest.raises(SparkRuntimeException, match="10 twenty"):
        build_follower_graph(spark, users_path, edges_path, output, strict=True)
    store = TableStore(spark, output)
    assert list(store.snapshot()) == []

    main(
        [
            "follower-report",
            users_path,
            edges_path,
            output,
            "--name",
            "wren",
            "--name",
            "finch",
            "--rounds",
            "3",
        ]
    )
    sentences_df = store.read("listing").select("sentence")
    assert rows(sentences_df) == [
        ("finch is followed by wren",),
        ("wren is followed by finch",),
    ]
    report = collect_by_key(store.read("users"))
    assert report[10] == ("wren", "Wren W", True, 1, 3)
    assert report[60] == ("owl", "O", False, 1, 0)
    assert report[70] == ("rook", "NOT DEFINED", False, 0, 0)
    assert rows(store.read("rejected_edges").select("line")) == [("10 twenty",)]
    assert store.read("rejected_profiles").isEmpty()


@pytest.fixture
def long_road(spark):
    rides = [
        make_ride(f"s{n}", f"s{n + 1}", start_lat=n / 100, end_lat=(n + 1) / 100)
        for n in range(9)
    ]
    return StationNetwork(make_rides_df(spark, rides))


def test_interrupted_search_resumes_from_saved_progress(spark, long_road, output):
    with pytest.raises(NotConvergedError):
        store_network_distances(long_road, "s0", output, max_rounds=6)
    assert list(TableStore(spark, output).snapshot()) == ["progress"]
    resumed_df = store_network_distances(long_road, "s0", output, max_rounds=6)
    assert_same_result(resumed_df, network_distances(long_road, "s0"))
    assert list(TableStore(spark, output).snapshot()) == ["distances"]


def test_progress_from_another_anchor_is_ignored(long_road, output):
    with pytest.raises(NotConvergedError):
        store_network_distances(long_road, "s0", output, max_rounds=2)
    assert rows(
        store_network_distances(long_road, "s8", output)
        .where("reachable")
        .select("station_id")
    ) == [("s9",)]


@pytest.mark.parametrize("order", [[0, 1], [1, 0, 1]])
def test_revision_merge_is_order_independent(spark, output, order):
    next_day = NOON + timedelta(days=1)
    null_fields = (None,) * 12
    batches = [
        [
            (9, NOON, False, *make_ride("A", "stale", ride_id="fixed")),
            (8, NOON, False, *make_ride("A", "back", ride_id="gone")),
        ],
        [
            (1, next_day, False, *make_ride("A", "right", ride_id="fixed")),
            (2, next_day, True, "gone", *null_fields),
        ],
    ]
    ride_table = RideTable(spark, output)
    ride_table.load(
        make_rides_df(
            spark,
            [
                make_ride("A", "B", ride_id=ride_id)
                for ride_id in ("fixed", "fixed", "gone", None, None)
            ],
        )
    )
    with pytest.raises(Stopped), stop_before_commit(1):
        ride_table.merge(table(spark, batches[1], SCHEMAS["ride_revisions"]))
    assert ride_table.read().count() == 5

    for batch_index in order:
        ride_table.merge(table(spark, batches[batch_index], SCHEMAS["ride_revisions"]))
    merged_df = ride_table.read().select("ride_id", "end_station_id", "revision_id")
    assert rows(merged_df) == [
        ("fixed", "right", 1),
        (None, "B", None),
        (None, "B", None),
    ]


def test_refresh_resumes_and_updates_station_names_on_links_without_new_trips(
    spark, tmp_path, output
):
    november = datetime(2021, 11, 5)
    december = datetime(2021, 12, 5)
    november_rides = [
        make_ride("A", "B", november, start_station_name=name)
        for name in ("Old", "Old", None)
    ]
    december_rides = [make_ride("A", "C", december, start_station_name=None)] * 2
    deliveries_path = str(tmp_path / "deliveries")
    write_monthly_deliveries(
        make_rides_df(spark, november_rides + december_rides), deliveries_path
    )
    with pytest.raises(Stopped), stop_before_commit(2):
        StationGraphTables(spark, output).refresh(deliveries_path)

    tables = StationGraphTables(spark, output)
    assert rows(tables.links().select("dst", "src_name", "trips")) == [("B", "Old", 3)]
    assert tables.refresh(deliveries_path) == ["month=2021-12-01"]
    tables.apply("month=2021-11-01", make_rides_df(spark, november_rides))
    assert rows(tables.links().select("dst", "src_name", "trips")) == [
        ("B", None, 3),
        ("C", None, 2),
    ]
