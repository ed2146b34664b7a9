"""Tests that each query with a reference SQL statement returns the same result as that statement."""

from __future__ import annotations

import inspect
from collections.abc import Container

import pytest

from spokewise.catalog import all_queries
from tests.odd_dataset import write_dataset
from tests.support import assert_same_result, run_sql

# Route, join and update queries, whose plans depend most on input table size.
SIZE_SENSITIVE_QUERIES = {
    "shortest_routes",
    "closest_routes_report",
    "planned_route_savings",
    "trip_triplets",
    "resolve_route_labels",
    "watched_ego_networks",
    "merge_ride_revisions",
    "refresh_station_graph",
}


def _build_sql_query_params(default_queries: Container[str] | None = None) -> list:
    return [
        pytest.param(
            query,
            statement,
            id=name,
            marks=[] if name in (default_queries or [name]) else pytest.mark.exhaustive,
        )
        for name, query in all_queries().items()
        if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
    ]


parametrize_sql_queries = pytest.mark.parametrize(
    ("query", "statement"), _build_sql_query_params()
)


@pytest.fixture(scope="module")
def empty_dataset(spark, tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"), empty=True)


@parametrize_sql_queries
def test_matches_sql_on_edge_cases(spark, odd_dataset, query, statement):
    assert_same_result(query(spark, str(odd_dataset)), run_sql(odd_dataset, statement))


@pytest.mark.parametrize(
    ("query", "statement"), _build_sql_query_params(SIZE_SENSITIVE_QUERIES)
)
def test_matches_sql_on_edge_cases_with_large_table_plans(
    spark, as_if_huge, odd_dataset, query, statement
):
    assert_same_result(query(spark, str(odd_dataset)), run_sql(odd_dataset, statement))


@pytest.mark.exhaustive
@parametrize_sql_queries
def test_matches_sql_on_empty_tables(spark, empty_dataset, query, statement):
    assert_same_result(
        query(spark, str(empty_dataset)), run_sql(empty_dataset, statement)
    )


@pytest.mark.exhaustive
@parametrize_sql_queries
def test_matches_sql_on_sample_dataset(spark, data_dir, query, statement):
    assert_same_result(
        query(spark, str(data_dir / "sf0.01")), run_sql(data_dir / "sf0.01", statement)
    )
