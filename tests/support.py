"""Test helpers for building small tables, injecting failures and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from spokewise.filesystem import HadoopPath
from spokewise.sources.tables import RIDE_COLUMNS, RIDE_SCHEMA, SCHEMAS

NOON = datetime(2021, 12, 10, 12)


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def _fail_at_commit(number: int, published: bool) -> AbstractContextManager:
    original_create_text = HadoopPath.create_text
    call_counter = count(1)

    def create_text_or_fail(path: HadoopPath, text: str) -> None:
        should_fail = next(call_counter) == number
        if published or not should_fail:
            original_create_text(path, text)
        if should_fail:
            raise Stopped

    return patch.object(HadoopPath, "create_text", create_text_or_fail)


def stop_before_commit(number: int) -> AbstractContextManager:
    """Fail a job after it writes the files for its n-th commit but before it publishes them."""
    return _fail_at_commit(number, published=False)


def stop_after_commit(number: int) -> AbstractContextManager:
    """Fail a job immediately after it publishes its n-th commit."""
    return _fail_at_commit(number, published=True)


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all cached tables and shuffle outputs, as if every executor had been replaced."""
    spark.catalog.clearCache()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@contextmanager
def counted_jobs(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Yield a function that returns the number of Spark jobs started inside the block."""
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield lambda: len(sc.statusTracker().getJobIdsForGroup(job_group_id))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def arrow_table(records: Iterable[tuple], schema: str) -> pa.Table:
    """Create an Arrow table from tuples and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, record)) for record in records], arrow_schema
    )


def table(spark: SparkSession, records: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples and a Spark DDL schema."""
    return spark.createDataFrame(arrow_table(records, schema), schema)


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as deterministically sorted tuples, with floating-point columns last in the sort key."""
    result_table = result.toArrow() if isinstance(result, DataFrame) else result
    sort_column_indices = sorted(
        range(result_table.num_columns),
        key=lambda i: pa.types.is_floating(result_table.schema.types[i]),
    )

    def sort_key(record: tuple) -> list:
        return [
            (
                (1,)
                if record[i] is None
                else (2,) if record[i] != record[i] else (0, record[i])
            )
            for i in sort_column_indices
        ]

    return sorted(
        zip(*(column.to_pylist() for column in result_table.columns)), key=sort_key
    )


def collect_by_key(df: DataFrame) -> dict:
    """Collect a DataFrame as a dict mapping its unique first column to the remaining value or tuple of values."""
    records = rows(df)
    values_by_key = {
        key: values[0] if len(values) == 1 else tuple(values)
        for key, *values in records
    }
    assert len(values_by_key) == len(records)
    return values_by_key


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(
            a, b, rel_tol=1e-9, abs_tol=1e-9
        )
    return a == b


def assert_same_result(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and allowing a floating-point tolerance."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert list(zip(actual_table.schema.names, actual_table.schema.types)) == list(
        zip(expected_table.schema.names, expected_table.schema.types)
    )
    assert actual_table.num_rows == expected_table.num_rows
    mismatches = [
        (a, b)
        for a, b in zip(rows(actual_table), rows(expected_table))
        if not all(map(_values_equal, a, b))
    ]
    assert not mismatches, mismatches[:3]


def run_sql(dataset_dir: Path, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the dataset's tables registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(str(dataset_dir / f"{name}.parquet")).create_view(
                name
            )
        return connection.sql(statement).to_arrow_table()


def make_ride(
    src: str | None,
    dst: str | None,
    start: datetime = NOON,
    seconds: float = 300,
    **changes: object,
) -> tuple:
    """Build a valid ride record that uses the station IDs as station names. ``changes`` overrides individual fields."""
    end = start + timedelta(seconds=seconds)
    defaults = (
        "r",
        "classic",
        start,
        end,
        src,
        src,
        dst,
        dst,
        40.0,
        -74.0,
        40.0,
        -74.0,
        "member",
    )
    return tuple((dict(zip(RIDE_COLUMNS, defaults)) | changes).values())


def make_rides_df(spark: SparkSession, rides: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ride records."""
    return table(spark, rides, RIDE_SCHEMA)


def write_files(output_dir: Path, **files: str) -> str:
    """Write text files to a directory and return its path."""
    output_dir.mkdir(exist_ok=True)
    for name, text in files.items():
        (output_dir / name).write_text(text, encoding="utf-8")
    return str(output_dir)
