"""Read a static table as a stream to backfill a streaming job from historical data."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from spokewise.plans.staging import create_scratch_dir


def count_files(df: DataFrame) -> int:
    """Count a DataFrame's input files without transferring their paths from the JVM."""
    return len(df._jdf.inputFiles())


def replay_table(spark: SparkSession, path: str, num_batches: int = 3) -> DataFrame:
    """Stream all rows of a Parquet table in approximately ``num_batches`` micro-batches.

    A table with enough files is read in place. Otherwise it is first split into more files in a scratch directory.
    """
    df = spark.read.parquet(path)
    num_files = count_files(df)
    if num_files < max(num_batches, 2):
        path = create_scratch_dir(spark, "replay").path
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(path)
        num_files = count_files(spark.read.schema(df.schema).parquet(path))
    reader = spark.readStream.schema(df.schema).option(
        "maxFilesPerTrigger", max(math.ceil(num_files / num_batches), 1)
    )
    return reader.parquet(path)
