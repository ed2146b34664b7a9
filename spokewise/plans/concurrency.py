"""Run independent Spark jobs concurrently to use cores that would otherwise be idle."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently[Result](
    spark: SparkSession, *tasks: Callable[[], Result]
) -> list[Result]:
    """Run tasks in the caller's job group and return results in order. All tasks finish before any error is raised."""
    with ThreadPoolExecutor(len(tasks)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]
