"""One- and two-hop follower relationships: degrees, reciprocity and follow suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, desc, greatest, least

from spokewise.operators.graph import (
    Graph,
    Message,
    aggregate_messages,
    degrees,
    simple_edges,
    remove_self_loops,
)
from spokewise.plans.joins import repartition_across_cores, join_many
from spokewise.plans.ranking import top_k
from spokewise.plans.settings import partitions_for
from spokewise.plans.staging import Staged, stage


def degree_distribution(graph: Graph) -> DataFrame:
    """Count ``users`` per in-degree and out-degree, with the fraction of users at or above each degree."""
    degrees_df = graph.with_degrees().selectExpr(
        "stack(2, 'out', out_degree, 'in', in_degree) AS (direction, degree)"
    )
    histogram = degrees_df.groupBy("direction", "degree").agg(count("*").alias("users"))
    # Distinct degrees sum to at most the edge count, so a window partition has at most about sqrt(2 * edges) rows.
    direction_window = Window.partitionBy("direction")
    cumulative_users = F.sum("users").over(direction_window.orderBy(desc("degree")))
    return histogram.withColumn(
        "share_at_least", cumulative_users / F.sum("users").over(direction_window)
    )


def count_mutual_follows(edges: DataFrame) -> DataFrame:
    """Count each user's distinct ``followers``, ``followed`` users and ``mutual`` follows."""
    is_forward = col("src") < col("dst")
    pairs = (
        remove_self_loops(edges)
        .groupBy(least("src", "dst").alias("src"), greatest("src", "dst").alias("dst"))
        .agg(bool_or(is_forward).alias("ahead"), bool_or(~is_forward).alias("back"))
    )
    has_forward = col("ahead")
    has_reverse = col("back")
    counts = aggregate_messages(
        pairs,
        followers=Message(count_if, to_src=has_forward, to_dst=has_reverse),
        followed=Message(count_if, to_src=has_reverse, to_dst=has_forward),
        mutual=Message(
            count_if, to_src=has_forward & has_reverse, to_dst=has_forward & has_reverse
        ),
    )
    neighbor_count = col("followers") + col("followed") - col("mutual")
    return counts.withColumn(
        "reciprocity", col("mutual") / neighbor_count
    ).withColumnRenamed("id", "user_id")


def estimate_second_degree_partitions(
    follows: Staged, extra_rows_per_user: int = 0
) -> int:
    """Estimate the partition count needed for all one- and two-hop paths, plus ``extra_rows_per_user``."""
    path_count = col("in_degree") * (col("out_degree") + 1)
    row_count = (
        degrees(follows.frame).agg(F.sum(path_count + extra_rows_per_user)).first()[0]
    )
    return partitions_for(follows.frame.sparkSession, row_count or 0)


def find_second_degree_follows(
    follows: Staged, num_partitions: int | None = None
) -> DataFrame:
    """Count the two-hop follow paths (``via_count``) from each ``user_id`` to each other user (``suggested_id``).

    ``follows`` must contain distinct edges without self-loops. Paths far outnumber edges, so they are
    repartitioned into ``num_partitions`` (estimated by default) before aggregation.
    """
    first_hops = repartition_across_cores(follows).selectExpr(
        "dst AS user_id", "src AS via"
    )
    return (
        join_many(first_hops, follows.select(via="dst", suggested_id="src"), ["via"])
        .where(col("user_id") != col("suggested_id"))
        .repartition(
            num_partitions or estimate_second_degree_partitions(follows),
            "user_id",
            "suggested_id",
        )
        .groupBy("user_id", "suggested_id")
        .agg(count("*").alias("via_count"))
    )


def exclude_already_followed(candidates: DataFrame, follows: Staged) -> DataFrame:
    """Drop candidates where ``user_id`` already follows ``suggested_id``."""
    existing_follows = follows.select(user_id="dst", suggested_id="src")
    return candidates.join(
        existing_follows.join_side, ["user_id", "suggested_id"], "anti"
    )


def suggest_follows(edges: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` accounts each user does not follow yet, ranked by how many of its followees follow them."""
    follows = stage(simple_edges(edges))
    candidates = exclude_already_followed(find_second_degree_follows(follows), follows)
    suggestions = top_k(candidates, ["user_id"], [desc("via_count"), "suggested_id"], k)
    return suggestions.select("user_id", "rank", "suggested_id", "via_count")
