"""Session settings that control query plan selection."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.spokewise.broadcastBytes"
TASK_ROWS = "spark.spokewise.taskRows"

DEFAULT_BROADCAST_BYTES = 64 * 2**20
DEFAULT_TASK_ROWS = 500_000


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold in uncompressed bytes, or -1 if the session disables broadcasts."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(BROADCAST_BYTES, str(DEFAULT_BROADCAST_BYTES)))


def task_rows(spark: SparkSession) -> int:
    """Return the per-task row limit for a single key. Keys above it are hot and get split across tasks."""
    return int(spark.conf.get(TASK_ROWS, str(DEFAULT_TASK_ROWS)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def partitions_for(spark: SparkSession, row_count: int) -> int:
    """Return the shuffle partition count, increased if needed to fit ``row_count`` rows with distinct keys."""
    return max(row_count // DEFAULT_TASK_ROWS + 1, shuffle_partitions(spark))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def releasing_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each query's shuffle files as soon as the query finishes.

    Peak disk usage for a chain of staged steps is then that of the largest step rather than the sum of all steps.
    """
    return settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
