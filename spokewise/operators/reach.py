"""Approximate k-hop neighbourhood sizes for every vertex."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
)

from spokewise.operators.graph import Graph
from spokewise.plans.joins import lookup_join
from spokewise.plans.staging import stage


def estimate_reach(
    graph: Graph, max_hops: int = 3, *, precision: int = 11
) -> DataFrame:
    """Estimate how many vertices each ``id`` reaches within k hops, itself included, as ``reach_1`` to ``reach_<max_hops>``.

    A vertex's HyperLogLog sketch is the union of its successors' sketches from the previous hop (HyperANF;
    Boldi, Rosa and Vigna, 2011), so each hop costs one sketch per edge regardless of neighbourhood
    size. The standard error is 1.04 / sqrt(2 ** precision), and small sets are counted exactly.
    """
    if max_hops < 1:
        raise ValueError("steps must be at least 1")
    self_loops = graph.vertices.select(col("id").alias("src"), col("id").alias("dst"))
    edges = stage(
        graph.edges.select("src", "dst").unionByName(self_loops).distinct()
    ).frame
    vertex_id = col("src").alias("id")
    estimate = hll_sketch_estimate("sketch")
    sketches = edges.groupBy(vertex_id).agg(
        hll_sketch_agg("dst", precision).alias("sketch")
    )
    sketches = sketches.withColumn("reach_1", estimate)
    reach_columns = ["reach_1"]
    for hop in range(2, max_hops + 1):
        previous_estimates = [
            F.max(when(col("src") == col("dst"), col(name))).alias(name)
            for name in reach_columns
        ]
        sketches = (
            lookup_join(edges, sketches.withColumnRenamed("id", "dst"), ["dst"])
            .groupBy(vertex_id)
            .agg(hll_union_agg("sketch").alias("sketch"), *previous_estimates)
            .withColumn(f"reach_{hop}", greatest(estimate, reach_columns[-1]))
        )
        reach_columns.append(f"reach_{hop}")
    return sketches.select("id", *reach_columns)
