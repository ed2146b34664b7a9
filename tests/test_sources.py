"""Tests for input file readers and table storage. The malformed lines are synthetic."""

import csv
import random

import pytest
from pyspark.sql.functions import lit

from spokewise import TableStore
from spokewise.filesystem import HadoopPath
from spokewise.plans.settings import settings
from spokewise.sources import store as store_module
from spokewise.sources.follower_files import read_edge_list, read_vertex_list
from spokewise.sources.lines import read_lines, restore_files
from spokewise.sources.ride_files import (
    parse_ride_lines,
    preview,
    split_ride_lines,
    parse_valid_rides,
)
from spokewise.sources.tables import LINES_SCHEMA
from tests.support import collect_by_key, rows, table, write_files

VALID_RIDE_LINE = "r,classic,2021-12-06 00:00:00,2021-12-06 00:10:00,Alder,A,Birch,B,40.7,-74.0,40.8,-74.1,member"


def test_each_line_gets_first_matching_outcome(spark):
    outcomes = {
        VALID_RIDE_LINE: "kept",
        VALID_RIDE_LINE + "," * 30_000: "kept",
        VALID_RIDE_LINE.replace("Alder", '"' + 'Alder, ""N"" ' * 5000 + '"'): "kept",
        VALID_RIDE_LINE.replace("00:00:00", "00:20:00.250"): "kept",
        VALID_RIDE_LINE.replace("Birch,B", ',""'): "kept_without_station",
        VALID_RIDE_LINE.removesuffix("member"): "no_rider_type",
        VALID_RIDE_LINE.replace("40.7", "NaN").removesuffix("member"): "bad_coordinate",
        VALID_RIDE_LINE.replace("2021-12-06 00:00:00", "yesterday").replace(
            "40.7", ""
        ): "bad_time",
        VALID_RIDE_LINE.removesuffix(",member"): "short",
        VALID_RIDE_LINE.replace("Alder", '"Alder'): "short",
        "": "short",
    }
    assert (
        collect_by_key(
            parse_ride_lines(table(spark, zip(outcomes), "line string")).select(
                "line", "outcome"
            )
        )
        == outcomes
    )


def test_field_splitting_matches_csv_reader_on_truncated_lines(spark):
    rng = random.Random(8)
    field_samples = [
        "",
        "a",
        " b ",
        '""',
        '"c,d"',
        '"e""f "',
        '""""',
        '""",g"',
        "h\\",
        'i"j',
        "#k",
        "霧🚲",
        '" "',
    ]
    full_lines = [",".join(rng.choices(field_samples, k=14)) for _ in range(300)]
    lines = sorted(
        {
            line[:end]
            for line in full_lines
            for end in range(len(line) - 18, len(line) + 1)
        }
    )
    expected = {}
    for line in lines:
        fields = [field or None for field in next(csv.reader([line]), [])]
        expected[line] = (
            (True, *[None] * 13) if len(fields) < 13 else (False, *fields[:13])
        )
    assert (
        collect_by_key(split_ride_lines(table(spark, zip(lines), "line string")))
        == expected
    )


def test_preview_preserves_file_order_across_splits(spark, tmp_path):
    first_file_text = "\n".join(
        ["header", *(f"{n}{VALID_RIDE_LINE}" for n in (9, 8, 7, 6, 5))]
    )
    input_dir = write_files(
        tmp_path, b=f"1{VALID_RIDE_LINE}\n0{VALID_RIDE_LINE}", a=first_file_text
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "150"}):
        actual = collect_by_key(
            preview(parse_valid_rides(read_lines(spark, input_dir)), 6, "place").select(
                "position", "ride_id"
            )
        )
    assert actual == dict(enumerate(["9r", "8r", "7r", "6r", "5r", "1r"], 1))


def test_restored_files_contain_every_archived_line(spark, tmp_path):
    lines = [("_a/b.csv", 1, "x"), ("_a/b.csv", 2, ""), ("", 1, " é "), ("c", 1, "x")]
    restore_files(table(spark, lines, LINES_SCHEMA), str(tmp_path / "files"))
    assert rows(read_lines(spark, str(tmp_path / "files")).select("line")) == [
        ("",),
        (" é ",),
        ("x",),
        ("x",),
    ]


def test_reads_vertex_and_edge_lists(spark, tmp_path):
    users_dir = write_files(
        tmp_path / "users", a="1,wren,W,extra\n2,finch\n3,,\nid,name\n"
    )
    edges_dir = write_files(tmp_path / "edges", a="1 2\n1 2 9\n7000000001 1\n1,2\n")
    profiles = collect_by_key(read_vertex_list(spark, users_dir))
    assert profiles == {
        1: ("wren", "W"),
        2: ("finch", "NOT DEFINED"),
        3: (None, "NOT DEFINED"),
    }
    assert rows(read_edge_list(spark, edges_dir)) == [
        (1, 2, 1),
        (1, 2, 1),
        (7000000001, 1, 1),
    ]


@pytest.fixture
def store(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with store.commit() as commit:
        commit.replace(
            "t",
            table(
                spark,
                [(1, "old"), (1, "old"), (2, "old"), (None, "old")],
                "k int, v string",
            ),
        )
    return store


def test_failed_commit_publishes_nothing(spark, store):
    with pytest.raises(ZeroDivisionError), store.commit() as commit:
        commit.replace("t", spark.range(1))
        commit.replace("other", spark.range(1))
        commit.notes["done"] = 1 / 0
    assert list(store.snapshot()) == ["t"]
    assert store.read("t").count() == 4
    assert len(store.unused_folders()) == 1


@pytest.mark.parametrize("compact_after", [1, 16])
def test_upserts_replace_and_delete_by_key(spark, store, monkeypatch, compact_after):
    monkeypatch.setattr(store_module, "COMPACT_AFTER", compact_after)
    for changes in (
        [(1, "a", False), (2, None, True), (3, "a", False)],
        [(3, None, True)],
        [(2, "c", False)],
    ):
        with store.commit() as commit:
            commit.upsert(
                "t",
                table(spark, changes, "k int, v string, gone boolean"),
                ["k"],
                deleted="gone",
            )
    assert rows(store.read("t")) == [(1, "a"), (2, "c"), (None, "old")]


def test_compaction_preserves_all_appended_rows(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "COMPACT_AFTER", 2)
    for batch_id in range(5):
        with store.commit() as commit:
            commit.append(
                "log",
                table(
                    spark, [(batch_id, "day"), (batch_id, None)], "n int, part string"
                ),
                ["part"],
            )
    assert rows(store.read("log")) == [
        (batch_id, part) for batch_id in range(5) for part in ("day", None)
    ]
    assert (
        len({path.split("/part=")[0] for path in store.read("log").inputFiles()}) == 2
    )


def test_reader_snapshot_is_isolated_from_later_commit(spark, store):
    snapshot_df = store.read("t")
    with store.commit() as commit:
        commit.append("t", snapshot_df.withColumn("v", lit("new")))
    assert (snapshot_df.count(), store.read("t").count()) == (4, 8)


def test_later_of_two_concurrent_commits_fails(spark, store):
    with pytest.raises(FileExistsError), store.commit(), TableStore(
        spark, store.location.path
    ).commit():
        pass


def test_store_instance_deletes_only_its_own_superseded_commits(spark, store):
    second_store = TableStore(spark, store.location.path)
    for row_count in (1, 2):
        with second_store.commit() as commit:
            commit.replace("t", spark.range(row_count))
    second_store.release_own_history()
    assert [
        name.split("-")[0] for name in HadoopPath(spark, store.location.path).names()
    ] == ["commit=1", "commit=3"]
