"""Skew-aware ranks, running totals and medians that never sort a hot group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    median,
    rank,
    row_number,
    spark_partition_id,
    when,
)

from spokewise.plans.joins import (
    SHARD_COUNT_COLUMN,
    find_hot_keys,
    lookup_join,
    with_shard_count,
)
from spokewise.plans.settings import task_rows
from spokewise.plans.staging import Staged, stage

Order = Sequence[Column | str]


def first_rows(
    df: DataFrame, order: Order, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the global top ``k`` rows, numbered from 1. Each task emits only its local top ``k``."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn(rank_col, row_number().over(Window.orderBy(*order)))
    )


def top_k(
    df: DataFrame, by: Sequence[str], order: Order, k: int, *, keep_ties: bool = False
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their ``rank``.

    Spark limits each partition to its top rows per group before the shuffle, for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, so the size of a group does not matter.
    """
    rank_expr = rank() if keep_ties else row_number()
    ranked_df = df.withColumn(
        "rank", rank_expr.over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked_df.where(col("rank") <= k)


def running_total(
    df: DataFrame, by: Sequence[str], order: Order, amount: Column, output_col: str
) -> DataFrame:
    """Add the cumulative sum of ``amount`` within each group, for groups of any size.

    The rows are range-partitioned. Each partition is summed independently and then offset by the
    totals of the preceding partitions. ``by`` may be empty; its columns must not contain nulls.
    """
    ranges_df = stage(
        df.repartitionByRange(*by, *order).withColumn("_range", spark_partition_id())
    ).frame
    range_keys = [*by, "_range"]
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        ranges_df.groupBy(*range_keys)
        .agg(F.sum(amount).alias("_total"))
        .select(
            *range_keys,
            coalesce(F.sum("_total").over(preceding_window), lit(0)).alias("_offset"),
        )
    )
    running_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = col("_offset") + F.sum(amount).over(running_window)
    return ranges_df.join(offsets_df, range_keys).select(
        *df.columns, total.alias(output_col)
    )


def group_running_total(
    table: Staged, by: Sequence[str], order: Order, amount: Column, output_col: str
) -> DataFrame:
    """Add a cumulative sum per group, using the range-partitioned ``running_total`` only for hot groups."""
    total = F.sum(amount).over(
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    df = table.frame
    if (
        table.rows <= task_rows(df.sparkSession)
        or (hot := find_hot_keys(df, by)).rows == 0
    ):
        return df.withColumn(output_col, total)
    non_skewed_df = df.join(hot.frame, list(by), "anti").withColumn(output_col, total)
    skewed_df = running_total(
        df.join(hot.frame, list(by), "semi"), by, order, amount, output_col
    )
    return non_skewed_df.unionByName(skewed_df)


def number_rows(
    table: Staged, by: Sequence[str], order: Order, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, for groups of any size."""
    return group_running_total(table, by, order, lit(1), output_col)


def summarize_with_median(
    df: DataFrame, by: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Aggregate each group and add the exact ``median`` of ``value_col``, which must not contain nulls.

    Spark's built-in median holds a group's distinct values in memory, so the median of a hot group
    is computed from cumulative value counts instead.
    """
    hot = find_hot_keys(df, by)
    if hot.rows == 0:
        return df.groupBy(*by).agg(*aggregates, median(value_col).alias("median"))

    skewed_df = df.join(hot.frame, list(by), "semi")
    counts_df = stage(
        skewed_df.groupBy(*by, value_col).agg(count("*").alias("_copies"))
    ).frame
    sizes_df = counts_df.groupBy(*by).agg(F.sum("_copies").alias("_size"))
    cumulative_count = col("_through")
    group_size = col("_size")
    skewed_medians_df = (
        lookup_join(
            running_total(counts_df, by, [value_col], col("_copies"), "_through"),
            sizes_df,
            by,
            hot=hot,
        )
        .where(
            (2 * cumulative_count >= group_size)
            & (2 * (cumulative_count - col("_copies")) <= group_size)
        )
        .groupBy(*by)
        .agg(avg(value_col).alias("_middle"))
    )
    non_skewed_value = when(col(SHARD_COUNT_COLUMN) == 1, col(value_col))
    return (
        with_shard_count(df, hot, by)
        .groupBy(*by)
        .agg(*aggregates, median(non_skewed_value).alias("median"))
        .join(skewed_medians_df, list(by), "left")
        .withColumn("median", coalesce("median", "_middle"))
        .drop("_middle")
    )
