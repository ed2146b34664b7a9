"""Skew-aware equi-joins that stay balanced when one key holds a large share of the rows.

A side is broadcast only if its measured size is within the threshold. Otherwise, hot keys are salted
across numbered shards and the matching rows are replicated to every shard; other keys have one shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import (
    DateType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from spokewise.plans.settings import (
    DEFAULT_BROADCAST_BYTES,
    shuffle_partitions,
    task_rows,
)
from spokewise.plans.staging import Staged, as_staged, stage

SHARD_COUNT_COLUMN = "_shards"
SHARD_COLUMN = "_shard"
_EXACT_TYPES = (StringType, IntegralType, DateType, TimestampType, TimestampNTZType)


def find_hot_keys(df: DataFrame, on: Sequence[str]) -> Staged:
    """Return the keys that exceed the per-task row limit, with the number of shards each one needs.

    If small enough, the result is broadcast even when the session disables other broadcasts:
    a shuffle join against it would suffer from the same skew that it is meant to fix.
    """
    return hot_keys_from_counts(
        df.groupBy(*on).agg(count("*").alias("_rows")), on, col("_rows")
    )


def hot_keys_from_counts(
    counts_df: DataFrame, on: Sequence[str], row_count: Column
) -> Staged:
    """Find hot keys like ``find_hot_keys``, using a precomputed ``row_count`` for each key."""
    spark = counts_df.sparkSession
    max_rows = task_rows(spark)
    shard_count = least(ceil(row_count / max_rows), lit(4 * shuffle_partitions(spark)))
    hot = stage(
        counts_df.where(row_count > max_rows).select(
            *on, shard_count.cast("int").alias(SHARD_COUNT_COLUMN)
        )
    )
    if hot.rows == 0:
        hot.discard()
        return hot.shrink(lambda df: df.limit(0))
    return hot.shrink(broadcast) if hot.size_bytes <= DEFAULT_BROADCAST_BYTES else hot


def with_shard_count(df: DataFrame, hot: Staged, on: Sequence[str]) -> DataFrame:
    """Add the shard count for each row's key. The join is null-safe, since null can also be a hot key."""
    if hot.rows == 0:
        return df.withColumn(SHARD_COUNT_COLUMN, lit(1))
    key_aliases = {f"_hot_{name}": name for name in on}
    join_condition = [
        col(alias).eqNullSafe(col(name)) for alias, name in key_aliases.items()
    ]
    joined_df = df.join(
        hot.select(SHARD_COUNT_COLUMN, **key_aliases).frame, join_condition, "left"
    )
    return joined_df.drop(*key_aliases).withColumn(
        SHARD_COUNT_COLUMN, coalesce(SHARD_COUNT_COLUMN, lit(1))
    )


def add_salt(
    df: DataFrame, hot: Staged, on: Sequence[str], shard_col: str = SHARD_COLUMN
) -> DataFrame:
    """Add a salt column that assigns each row to one shard of its key."""
    # The salt must be deterministic across task retries. That rules out a random salt, and also hashing
    # floating-point sums or collected arrays. The input partition ID separates exact duplicate rows.
    deterministic_cols = [
        field.name for field in df.schema if isinstance(field.dataType, _EXACT_TYPES)
    ]
    salt = xxhash64(*deterministic_cols, spark_partition_id())
    return _with_shard(
        df, hot, on, shard_col, pmod(salt, col(SHARD_COUNT_COLUMN)).cast("int")
    )


def replicate_to_shards(
    df: DataFrame, hot: Staged, on: Sequence[str], shard_col: str = SHARD_COLUMN
) -> DataFrame:
    """Replicate each row to every shard of its key."""
    return _with_shard(
        df, hot, on, shard_col, explode(sequence(lit(0), col(SHARD_COUNT_COLUMN) - 1))
    )


def _with_shard(
    df: DataFrame, hot: Staged, on: Sequence[str], shard_col: str, shard_expr: Column
) -> DataFrame:
    return (
        with_shard_count(df, hot, on)
        .withColumn(shard_col, shard_expr)
        .drop(SHARD_COUNT_COLUMN)
    )


def lookup_join(
    fact_df: DataFrame,
    lookup_table: DataFrame | Staged,
    on: Sequence[str],
    how: str = "inner",
    *,
    hot: Staged | None = None,
) -> DataFrame:
    """Join ``fact_df``, whose keys may be skewed, to a ``lookup_table`` that has few rows per key.

    ``how`` is inner, left, semi or anti. Pass precomputed ``hot`` keys to skip hot key detection.
    """
    lookup_table = as_staged(lookup_table)
    if lookup_table.is_small:
        return fact_df.join(lookup_table.join_side, list(on), how)
    return salted_join(fact_df, lookup_table.frame, on, how, hot=hot)


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    hot: Staged | None = None,
) -> DataFrame:
    """Join like ``lookup_join``, without staging or measuring a ``lookup_df`` that is known to be large."""
    hot = hot or find_hot_keys(fact_df, on)
    if hot.rows == 0:
        return fact_df.join(lookup_df, list(on), how)
    return (
        add_salt(fact_df, hot, on)
        .join(replicate_to_shards(lookup_df, hot, on), [*on, SHARD_COLUMN], how)
        .drop(SHARD_COLUMN)
    )


def prefilter_by_keys(df: DataFrame, keys: Staged) -> DataFrame:
    """Filter a large table during its scan with a semi join, if ``keys`` is small enough to broadcast.

    Otherwise the input is returned unfiltered, so only use this before a join on the same columns.
    """
    if not keys.is_small:
        return df
    return df.join(keys.join_side, keys.frame.columns, "semi").select(*df.columns)


def join_many(
    left: DataFrame, right: DataFrame | Staged, on: Sequence[str]
) -> DataFrame:
    """Inner join two tables that may both be skewed. A key that is hot on both sides is salted in two dimensions."""
    right = as_staged(right)
    if right.is_small:
        return left.join(right.join_side, list(on))
    left_hot = find_hot_keys(left, on)
    right_hot = find_hot_keys(right.frame, on)
    salted_left_df = replicate_to_shards(
        add_salt(left, left_hot, on, "_row"), right_hot, on, "_column"
    )
    salted_right_df = replicate_to_shards(
        add_salt(right.frame, right_hot, on, "_column"), left_hot, on, "_row"
    )
    return salted_left_df.join(salted_right_df, [*on, "_row", "_column"]).drop(
        "_row", "_column"
    )


def join_vertex_attributes(
    edges: DataFrame, vertices: DataFrame | Staged, how: str = "inner"
) -> DataFrame:
    """Join vertex attributes by ``id`` to both endpoints of each edge, as ``src_*`` and ``dst_*``."""
    vertices = as_staged(vertices)
    attribute_cols = [name for name in vertices.frame.columns if name != "id"]
    endpoints_df = edges.select(explode(array("src", "dst")).alias("id"))
    hot = None if vertices.is_small else find_hot_keys(endpoints_df, ["id"])
    for end in ("src", "dst"):
        lookup_table = vertices.select(
            **{end: "id"}, **{f"{end}_{name}": name for name in attribute_cols}
        )
        edges = lookup_join(
            edges,
            lookup_table,
            [end],
            how,
            hot=hot and hot.select(SHARD_COUNT_COLUMN, **{end: "id"}),
        )
    return edges


def repartition_across_cores(table: Staged) -> DataFrame:
    """Repartition a small table of distinct rows across all cores before a step with high fan-out.

    Spark sizes scan tasks by bytes, so a small table would otherwise be processed by only a few tasks.
    """
    if not table.is_small:
        return table.frame
    parallelism = table.frame.sparkSession.sparkContext.defaultParallelism
    return table.frame.repartition(parallelism, *table.frame.columns)
