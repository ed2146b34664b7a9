"""Tests for predicate pushdown, column pruning, shuffles and join strategies in physical plans."""

import re

import pytest
from pyspark.sql.functions import count_if, lit

from spokewise.followers.relations import find_second_degree_follows
from spokewise.operators.propagation import Adjacency
from spokewise.plans import layers, staging
from spokewise.plans.settings import BROADCAST_BYTES, TASK_ROWS, settings
from spokewise.queries import files, followers, neighbors, stations, traffic


@pytest.fixture
def plan_of(spark, data_dir, capsys, monkeypatch):
    """Return a function that captures a query's physical plans, including staged ones unless `result_only` is set."""
    original_observed = staging._observed

    def explain_and_observe(df, metrics):
        df.explain("formatted")
        return original_observed(df, metrics)

    def explain(query, result_only=False):
        if not result_only:
            monkeypatch.setattr(staging, "_observed", explain_and_observe)
        query(spark, str(data_dir / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_period_counts_push_down_time_filter_and_shuffle_once(plan_of):
    plan = plan_of(traffic.station_degrees)
    assert "station_name" not in re.search("ReadSchema.*", plan)[0]
    assert "GreaterThanOrEqual(started_at" in re.search("PushedFilters.*", plan)[0]
    assert len(re.findall(r"\) Exchange", plan)) == 1


def test_anchor_filter_is_pushed_down(plan_of):
    pushed_filters = re.search(
        "PushedFilters.*", plan_of(neighbors.anchor_incident_trips)
    )[0]
    assert (
        "Or(EqualTo(start_station_id,JC013),EqualTo(end_station_id,JC013))"
        in pushed_filters
    )


def test_small_graph_state_is_partitioned_across_all_cores(spark):
    with Adjacency(
        spark.range(1000).selectExpr("id AS src", "id + 1 AS dst")
    ) as adjacency:
        state = adjacency.by_vertex(spark.range(1000, numPartitions=1))
        assert state.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism


def test_large_frontier_joins_partitioned_edges_without_broadcast(spark, capsys):
    edges = spark.range(20_000).selectExpr("id AS src", "id + 1 AS dst")
    with settings(spark, {BROADCAST_BYTES: "100000"}), Adjacency(edges) as adjacency:
        out_edges = adjacency.out_edges(staging.stage(spark.range(2000)))
        assert len(out_edges.collect()) == 2000
        out_edges.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_settled_rows_are_not_broadcast_when_joining_updates(
    spark, monkeypatch, capsys
):
    def explain_and_stage(df, **metrics):
        df.explain()
        return staging.stage_table(df, **metrics)

    levels = spark.range(100).selectExpr("id", "9L AS level", "id = 0 AS active")
    initial_state = staging.stage(levels, active=count_if("active"))
    with settings(spark, {TASK_ROWS: "10"}), layers.LayeredState(
        initial_state, ["id"]
    ) as state:
        state.update(spark.range(2), lambda *_: lit(5).cast("long"))
        monkeypatch.setattr(layers, "stage_table", explain_and_stage)
        state.update(spark.range(3), lambda _, current: current - 1)
        assert state.settled.rows == 99 and dict(state.frontier.frame.collect()) == {
            0: 4,
            1: 4,
            2: 8,
        }
    assert "Broadcast" not in capsys.readouterr().out


def test_second_degree_follow_partitions_scale_with_path_count(spark, capsys):
    star_edges = spark.range(1, 3001).selectExpr(
        "stack(2, 0L, id, -id, 0L) AS (src, dst)"
    )
    find_second_degree_follows(staging.stage(star_edges)).explain()
    num_partitions = re.search(
        r"hashpartitioning\(user_id#\w+, suggested_id#\w+, (\d+)\)",
        capsys.readouterr().out,
    )[1]
    assert int(num_partitions) >= 3000**2 / 500_000


def test_each_line_is_parsed_once(plan_of):
    plan = plan_of(files.preview_rides)
    assert plan.count("from_csv(") == 1
    assert "TakeOrderedAndProject" in plan


def test_rank_limit_is_applied_before_shuffle(plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial", plan_of(traffic.busiest_stations_per_period)
    )


def test_join_with_small_station_table_does_not_shuffle_trips(plan_of):
    assert ") Exchange" not in plan_of(stations.trip_triplets, result_only=True)


@pytest.mark.parametrize(
    "query",
    [
        stations.trip_triplets,
        stations.nearby_station_pairs,
        traffic.busiest_stations_per_period,
        followers.follower_triangles,
        followers.follow_suggestions,
    ],
)
def test_large_tables_use_salted_equi_joins_without_python_udfs(
    as_if_huge, plan_of, query
):
    plan = plan_of(query)
    assert "SPARK_PARTITION_ID" in plan
    assert not re.search("NestedLoop|Cartesian|EvalPython|InPandas", plan)
    assert all(
        "_hot_" in columns
        for columns in re.findall(r"\) BroadcastExchange\n(.*)", plan)
    )
