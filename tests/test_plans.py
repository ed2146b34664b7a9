"""Tests that staging, skew joins and ranking match plain Spark results and that hot keys are salted."""

import random
import re
import statistics
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    lit,
    repeat,
    row_number,
    struct,
)

from spokewise.plans import joins, ranking
from spokewise.plans.settings import BROADCAST_BYTES, settings
from spokewise.plans.staging import create_scratch_dir, stage, stage_result, stage_table
from tests.support import assert_same_result, collect_by_key, rows, table


@pytest.fixture
def skewed(spark):
    rng = random.Random(1)
    keys = ["hot"] * 120 + ["warm"] * 31 + ["a", "a", "b", "c", "c", "c"]
    records = [(key, n, float(rng.randrange(40))) for n, key in enumerate(keys)]
    return table(spark, records, "key string, n int, x double")


@pytest.mark.parametrize("write", [stage, stage_table])
def test_staging_measures_rows_and_uncompressed_bytes(spark, write):
    df = spark.range(100).select(
        "id", array(struct(repeat(lit("x"), 1000).alias("text"))).alias("nested")
    )
    staged = write(df, largest=F.max("id"))
    assert (staged.rows, staged.metrics) == (100, {"largest": 99})
    assert 100_000 < staged.size_bytes < 110_000
    assert staged.is_small
    with settings(spark, {BROADCAST_BYTES: "100000"}):
        assert not staged.is_small


def test_discard_deletes_only_target_table(spark):
    retained = stage_table(spark.range(3))
    discarded = stage_table(spark.range(3))
    discarded.discard()
    assert not Path(urlparse(discarded.folder.path).path).exists()
    assert retained.frame.count() == 3


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="application_1", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(sparkContext=context, conf={}), "table")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_plain_join(spark, either_size, skewed, how):
    fact_df = skewed.union(
        table(spark, [(None, 0, 0.0)] * 20, "key string, n int, x double")
    )
    lookup_df = table(
        spark,
        [("hot", "H"), ("a", "A"), ("unused", "U"), (None, "N")],
        "key string, name string",
    )
    assert_same_result(
        joins.lookup_join(fact_df, lookup_df, ["key"], how),
        fact_df.join(lookup_df, "key", how),
    )


def test_join_many_matches_plain_join_when_both_sides_are_skewed(either_size, skewed):
    right_df = skewed.selectExpr("key", "n AS m")
    assert_same_result(
        joins.join_many(skewed, right_df, ["key"]), skewed.join(right_df, "key")
    )


def test_salting_distributes_duplicate_rows_across_shards(spark, as_if_huge):
    duplicates_df = spark.range(0, 400, numPartitions=16).select(
        lit("hot").alias("key")
    )
    shard_sizes = collect_by_key(
        joins.add_salt(
            duplicates_df, joins.find_hot_keys(duplicates_df, ["key"]), ["key"]
        )
        .groupBy(joins.SHARD_COLUMN)
        .count()
    )
    assert sum(shard_sizes.values()) == 400
    assert max(shard_sizes.values()) <= 100


def test_lookup_join_shuffles_only_on_salted_keys(spark, as_if_huge, capsys):
    rides = spark.range(400).select((col("id") % 2).alias("key"), "id")
    joins.lookup_join(rides, spark.range(2).toDF("key"), ["key"]).explain()
    shuffles = re.findall(r"hashpartitioning\(.*", capsys.readouterr().out)
    assert shuffles and all(joins.SHARD_COLUMN in shuffle for shuffle in shuffles)


@pytest.mark.parametrize("by", [[], ["key"]])
def test_running_total_matches_window_sum(as_if_huge, spark, skewed, by):
    order_by = [desc("x"), "n"]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals = ranking.running_total(skewed, by, order_by, col("n"), "total")
    assert_same_result(
        totals,
        skewed.withColumn(
            "total", F.sum("n").over(Window.partitionBy(*by).orderBy(*order_by))
        ),
    )


def test_number_rows_matches_window_row_number_on_skewed_keys(either_size, skewed):
    expected = skewed.withColumn(
        "place", row_number().over(Window.partitionBy("key").orderBy("x", "n"))
    )
    assert rows(
        ranking.number_rows(stage(skewed), ["key"], ["x", "n"], "place")
    ) == rows(expected)


@pytest.mark.parametrize("value", ["x", "n"])
def test_medians_are_exact_for_groups_of_odd_and_even_size(either_size, skewed, value):
    values_by_key = collect_by_key(skewed.groupBy("key").agg(collect_list(value)))
    actual = collect_by_key(
        ranking.summarize_with_median(skewed, ["key"], value, count("*").alias("size"))
    )
    assert actual == {
        key: (len(group), statistics.median(group))
        for key, group in values_by_key.items()
    }


def test_stage_result_deletes_only_its_intermediate_tables(spark):
    existing = stage(spark.range(3))
    intermediates = []

    def build():
        intermediates.append(stage(existing.frame.selectExpr("id + 1 AS id")))
        intermediates.append(stage_table(intermediates[0].frame))
        return intermediates[1].frame

    assert rows(stage_result(build).frame) == [(1,), (2,), (3,)]
    assert existing.folder.exists() and not any(
        staged.folder.exists() for staged in intermediates
    )
