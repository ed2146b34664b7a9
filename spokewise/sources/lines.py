"""Read and write text files as DataFrames with one row per line.

Files are read line by line and parsed afterwards, so that a rejected line can be kept verbatim
and an unclosed quote affects only its own line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every ``line`` under ``path`` with its ``file_name`` and ``place``, a sort key for order within the file."""
    sort_key = struct(
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("row"),
    )
    return spark.read.text(str(path), recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_name"),
        sort_key.alias("place"),
        col("value").alias("line"),
    )


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``file_name`` and ``line`` from the files that land under ``path``."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(str(path), recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_name"), col("value").alias("line")
    )


def restore_files(archive: DataFrame, path: str) -> None:
    """Write a table of ``file_name``, ``line_no`` and ``line`` as text files in a new directory.

    The output is partitioned by ``file_name``. Large files are range-partitioned into part files whose
    names sort in line order.
    """
    sort_cols = ["file_name", "line_no"]
    ordered = (
        archive.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("file_name", "line")
    )
    ordered.write.partitionBy("file_name").text(str(path))
