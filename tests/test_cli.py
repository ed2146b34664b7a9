"""End-to-end tests for CLI commands, including commands that read each other's output."""

import pyarrow.parquet as pq
import pytest

from spokewise import TableStore
from spokewise.cli import main
from spokewise.sources.tables import RIDE_SCHEMA, SCHEMAS
from tests.samples import EDGES_TXT, FIVE_STATIONS_CSV, USERS_TXT
from tests.support import (
    NOON,
    arrow_table,
    collect_by_key,
    make_ride,
    rows,
    write_files,
)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a CLI command on paths under ``tmp_path`` and returns its output store."""

    def run_command(command, *directories, options=()):
        paths = [str(tmp_path / directory) for directory in directories]
        main([command, *paths, *options])
        return TableStore(spark, paths[-1])

    write_files(tmp_path / "csv", december=FIVE_STATIONS_CSV)
    return run_command


def test_distances_reflect_revisions_to_ingested_rides(run, tmp_path):
    delete_revision = arrow_table([(1, NOON, True, "r4")], SCHEMAS["ride_revisions"])
    pq.write_table(delete_revision, tmp_path / "revisions")
    run("ingest-rides", "csv", "ingested")
    run("load-rides", "ingested", "table")
    run("merge-revisions", "revisions", "table")
    distances_df = run(
        "distances", "table", "distances", options=["--anchor", "B"]
    ).read("distances")
    assert collect_by_key(distances_df.select("station_id", "distance_km")) == {
        "A": None,
        "B": 0,
        "C": None,
        "D": None,
        "E": None,
    }


def test_graph_commands_write_all_vertices_and_edges(run, tmp_path):
    station_store = run("station-graph", "csv", "stations")
    assert (
        station_store.read("vertices").count(),
        station_store.read("edges").count(),
    ) == (5, 8)
    write_files(tmp_path / "users", all=USERS_TXT)
    write_files(tmp_path / "edges", all=EDGES_TXT)
    follower_store = run(
        "follower-graph", "users", "edges", "followers", options=["--strict"]
    )
    assert (
        follower_store.read("vertices").count(),
        follower_store.read("edges").count(),
    ) == (7, 7)


def test_refresh_and_stream_commands_read_delivery_directory(run, tmp_path):
    (tmp_path / "inbox").mkdir()
    for name in ("monday", "tuesday"):
        pq.write_table(
            arrow_table([make_ride("A", "B")], RIDE_SCHEMA), tmp_path / "inbox" / name
        )
    assert rows(run("refresh-graph", "inbox", "graph").read("links")) == [
        ("A", "B", 2, NOON)
    ]
    sessions_df = run(
        "stream-rides", "inbox", "spells", options=["--job", "busy-spells"]
    ).read("spells")
    assert rows(sessions_df) == [("A", NOON, NOON, 2)]
    assert run("stream-files", "csv", "streamed").read("rides").count() == 8
    assert run("load-rides", "inbox/monday", "table").read("rides").count() == 1


def test_query_command_writes_one_table_per_query(run, odd_dataset):
    store = run(
        "query",
        odd_dataset,
        "answers",
        options=["follower_graph_audit", "user_out_degrees"],
    )
    assert list(store.snapshot()) == ["follower_graph_audit", "user_out_degrees"]
    assert store.read("follower_graph_audit").count() == 8


def test_query_help_describes_built_in_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "station_components\n    The separate islands" in capsys.readouterr().out


def test_stream_audiences_tracks_only_named_users(run, tmp_path):
    (tmp_path / "edges").mkdir()
    pq.write_table(
        arrow_table([(1, 2), (2, 1)], SCHEMAS["follow_edges"]),
        tmp_path / "edges" / "today",
    )
    pq.write_table(
        arrow_table([(1, "wren"), (2, "finch")], SCHEMAS["user_profiles"]),
        tmp_path / "profiles",
    )
    store = run(
        "stream-audiences", "profiles", "edges", "audiences", options=["--name", "wren"]
    )
    assert rows(store.read("audiences")) == [(1, "wren", 1, 1)]
