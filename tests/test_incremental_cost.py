"""Tests that iteration cost scales with the frontier, batch cost with the batch size, and old files are cleaned up."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, sequence, sin, xxhash64

from spokewise import TableStore
from spokewise.filesystem import HadoopPath
from spokewise.jobs.graph_refresh import StationGraphTables
from spokewise.jobs.ride_table import RideTable
from spokewise.operators.cohesion import core_numbers
from spokewise.operators.graph import Graph, endpoints
from spokewise.operators.paths import shortest_distances
from spokewise.operators.propagation import Adjacency
from spokewise.plans.settings import settings
from spokewise.sources import store as store_module
from spokewise.streaming.followers import start_watched_audiences
from spokewise.streaming.rides import start_distinct_rides
from spokewise.streaming.sink import RETAINED_VERSIONS, start_stream
from tests.support import NOON, collect_by_key, make_ride, make_rides_df, rows, table

HISTORY, BATCH = 20_000, 10
# Shuffling just the keys of the historical rows would take several times this limit.
BATCH_SHUFFLE_BYTES = 30_000


@pytest.fixture
def senders_per_join(monkeypatch):
    """Record the number of vertex state rows passed to each join with the edges."""
    counts = []
    original_out_edges = Adjacency.out_edges

    def out_edges_spy(adjacency, senders, *args):
        counts.append(senders.frame.count())
        return original_out_edges(adjacency, senders, *args)

    monkeypatch.setattr(Adjacency, "out_edges", out_edges_spy)
    monkeypatch.delattr(Adjacency, "fan_out")
    return counts


def measure_shuffle_bytes(spark, action):
    """Return the shuffle bytes written by an action, preventing Spark from auto-broadcasting the historical rows.

    The value comes from the executor's metrics, since any garbage collection may remove the shuffle files.
    """
    executor_metrics = (
        spark.sparkContext._jsc.sc()
        .env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    shuffle_counter = executor_metrics.metricRegistry().counter("shuffleBytesWritten")
    bytes_before = shuffle_counter.getCount()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        action()
    return shuffle_counter.getCount() - bytes_before


def make_synthetic_rides(spark, start, end):
    """Generate rides with distinct IDs, start stations and coordinates."""
    template_df = make_rides_df(spark, [make_ride("A", "B")])
    unique_columns = {
        "ride_id": F.hex(xxhash64("n")),
        "start_station_id": F.hex(xxhash64("n")),
        "start_lat": sin("n"),
    }
    return (
        template_df.withColumn("n", explode(sequence(lit(start), lit(end - 1))))
        .withColumns(unique_columns)
        .drop("n")
    )


def run_stream_on_rows(spark, base_dir, start_job, df):
    """Append rows to a stream's source directory and run the streaming job to completion."""
    df.write.mode("append").parquet(str(base_dir / "inbox"))
    stream_df = spark.readStream.schema(df.schema).parquet(str(base_dir / "inbox"))
    start_job(stream_df, str(base_dir / "out")).awaitTermination()


def test_shortest_distances_joins_only_frontier_with_edges(
    spark, as_if_huge, senders_per_join
):
    edges = [(0, leaf, 1) for leaf in range(100, 130)] + [
        (n, n + 1, 1) for n in range(4)
    ]
    distances_df = shortest_distances(
        spark.range(1), table(spark, edges, "src long, dst long, weight long")
    )
    assert collect_by_key(distances_df) == {n: n for n in range(5)} | dict.fromkeys(
        range(100, 130), 1
    )
    assert senders_per_join == [1, 31, 1, 1, 1]


def test_core_numbers_are_recomputed_only_around_changed_vertices(
    spark, as_if_huge, senders_per_join
):
    clique_edges = [(a, b) for a in range(8) for b in range(a)]
    path_edges = [(n, n + 1) for n in range(10, 14)]
    edges_df = table(spark, clique_edges + path_edges, "src long, dst long")
    assert collect_by_key(core_numbers(Graph(endpoints(edges_df), edges_df))) == {
        n: 7 if n < 8 else 1 for n in {*range(15)} - {8, 9}
    }
    assert senders_per_join == [13, 2, 2, 1, 1, 0]


def test_long_search_retains_bounded_number_of_checkpoints(spark, either_size):
    checkpoint_dir = Path(urlparse(spark.conf.get("spark.checkpoint.dir")).path)
    checkpoint_counts = []
    chain_df = spark.range(40, numPartitions=1).selectExpr(
        "id AS src", "id + 1 AS dst", "1 AS weight"
    )
    distances_df = shortest_distances(
        spark.range(1),
        chain_df,
        on_progress=lambda _: checkpoint_counts.append(
            len(list(checkpoint_dir.glob("*/*")))
        ),
    )
    assert collect_by_key(distances_df)[40] == 40
    assert (
        len(checkpoint_counts) == 8
        and max(checkpoint_counts) - min(checkpoint_counts) <= 1
    )


def test_long_stream_retains_bounded_number_of_commits(spark, tmp_path):
    spark.range(40, numPartitions=1).write.option("maxRecordsPerFile", 1).parquet(
        str(tmp_path / "inbox")
    )
    stream_df = (
        spark.readStream.schema("id long")
        .option("maxFilesPerTrigger", 1)
        .parquet(str(tmp_path / "inbox"))
    )
    output_path = str(tmp_path / "out")
    start_stream(
        stream_df,
        output_path,
        lambda commit, batch_df: commit.replace("latest", batch_df),
    ).awaitTermination()
    assert (
        TableStore(spark, output_path).snapshot().version == 40
        and TableStore(spark, output_path).read("latest").count() == 1
    )
    assert len(HadoopPath(spark, output_path).names()) == RETAINED_VERSIONS


def test_ride_batch_does_not_shuffle_existing_rides(spark, tmp_path):
    run_stream_on_rows(
        spark, tmp_path, start_distinct_rides, make_synthetic_rides(spark, 0, HISTORY)
    )
    batch_df = make_synthetic_rides(spark, HISTORY - 5, HISTORY - 5 + BATCH)
    assert (
        0
        < measure_shuffle_bytes(
            spark,
            lambda: run_stream_on_rows(spark, tmp_path, start_distinct_rides, batch_df),
        )
        < BATCH_SHUFFLE_BYTES
    )
    assert TableStore(spark, str(tmp_path / "out")).read("rides").count() == HISTORY + 5


def test_follow_batch_does_not_shuffle_existing_follows(spark, tmp_path):
    def start_job(edges_df, output_path):
        return start_watched_audiences(
            edges_df, table(spark, [(1, "star")], "id long, name string"), output_path
        )

    history_df, batch_df = (
        spark.range(*id_range).selectExpr("1L AS src", "xxhash64(id) AS dst")
        for id_range in ((5, HISTORY + 5), (0, BATCH))
    )
    run_stream_on_rows(spark, tmp_path, start_job, history_df)
    assert (
        0
        < measure_shuffle_bytes(
            spark, lambda: run_stream_on_rows(spark, tmp_path, start_job, batch_df)
        )
        < BATCH_SHUFFLE_BYTES
    )
    assert rows(TableStore(spark, str(tmp_path / "out")).read("audiences")) == [
        (1, "star", HISTORY + 10, HISTORY + 5)
    ]


def test_incremental_refresh_does_not_shuffle_existing_graph(spark, tmp_path):
    tables = StationGraphTables(spark, str(tmp_path))
    tables.apply("history", make_synthetic_rides(spark, 5, HISTORY + 5))
    assert (
        0
        < measure_shuffle_bytes(
            spark, lambda: tables.apply("new", make_synthetic_rides(spark, 0, BATCH))
        )
        < BATCH_SHUFFLE_BYTES
    )
    assert collect_by_key(tables.links().groupBy("trips").count()) == {1: HISTORY, 2: 5}


def test_small_merges_do_not_shuffle_or_rewrite_existing_rides(
    spark, tmp_path, monkeypatch
):
    def make_revisions(revision_id, count):
        revision_columns = {
            "revision_id": lit(revision_id).cast("long"),
            "revised_at": lit(str(NOON)).cast("timestamp_ntz"),
        }
        return make_synthetic_rides(spark, 0, count).withColumns(
            revision_columns | {"is_deleted": lit(False)}
        )

    monkeypatch.setattr(store_module, "COMPACT_AFTER", 2)
    ride_table = RideTable(spark, str(tmp_path))
    ride_table.load(make_synthetic_rides(spark, 0, 2 * HISTORY))
    initial_files = set(ride_table.read().inputFiles())
    ride_table.merge(make_revisions(0, HISTORY))
    for revision_id in (1, 2, 3):
        assert (
            0
            < measure_shuffle_bytes(
                spark, lambda: ride_table.merge(make_revisions(revision_id, BATCH))
            )
            < BATCH_SHUFFLE_BYTES
        )
    assert initial_files <= set(ride_table.read().inputFiles())
    assert collect_by_key(ride_table.read().groupBy("revision_id").count()) == {
        None: HISTORY,
        0: HISTORY - BATCH,
        3: BATCH,
    }


def test_unique_rides_are_shuffled_only_on_write(spark, tmp_path):
    batch_df = make_synthetic_rides(spark, 0, HISTORY)
    single_shuffle_bytes = measure_shuffle_bytes(
        spark,
        batch_df.repartition("started_at").write.format("noop").mode("append").save,
    )
    assert (
        measure_shuffle_bytes(
            spark,
            lambda: run_stream_on_rows(spark, tmp_path, start_distinct_rides, batch_df),
        )
        < 1.7 * single_shuffle_bytes
    )
    assert TableStore(spark, str(tmp_path / "out")).read("rides").count() == HISTORY
