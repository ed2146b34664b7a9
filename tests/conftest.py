"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from spokewise.plans.settings import TASK_ROWS, settings
from tests.odd_dataset import write_dataset

# Force large-table plans on tiny inputs: disable broadcast joins and treat most keys as hot keys.
LARGE_DATA_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1", TASK_ROWS: "4"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a Spark session in a time zone with daylight saving time, which must not affect any result."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the ``sf0.001``, ``sf0.01`` and ``sf0.1`` datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dataset(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Write a small dataset of handcrafted edge cases and return its path."""
    return write_dataset(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["sf0.01", pytest.param("sf0.1", marks=pytest.mark.exhaustive)])
def dataset(request: pytest.FixtureRequest, data_dir: Path) -> Path:
    """Return the path of a sample dataset large enough to test estimates and models."""
    return data_dir / request.param


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Force the plans for tables too large to broadcast."""
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=[{}, LARGE_DATA_CONF], ids=["small", "huge"])
def either_size(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test once with small-table plans and once with large-table plans."""
    with settings(spark, request.param):
        yield
