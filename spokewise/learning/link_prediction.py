"""Link prediction on the follower graph: predict which accounts each user is likely to follow next."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    log1p,
    pmod,
    sequence,
    xxhash64,
)

from spokewise.followers.relations import (
    exclude_already_followed,
    find_second_degree_follows,
    estimate_second_degree_partitions,
)
from spokewise.learning.linear import assemble_features, indicator, predict_probability
from spokewise.operators.graph import degrees, simple_edges
from spokewise.plans.concurrency import run_concurrently
from spokewise.plans.joins import lookup_join
from spokewise.plans.ranking import running_total, top_k
from spokewise.plans.settings import settings, shuffle_partitions
from spokewise.plans.staging import Staged, stage, stage_table

# About one in this many edges is held out during training to provide positive examples of future follows.
_HOLDOUT_MODULUS = 8
_RANKS_PER_BLOCK = 10_000
_FEATURE_COLUMNS = ("follows_back", "via_count", "followers")


def _explode_ranks(users: DataFrame) -> DataFrame:
    """Emit one row per ``user_id`` and ``place`` from 1 to ``places``, splitting large ranges across tasks."""
    block_start = explode(sequence(lit(1), "places", lit(_RANKS_PER_BLOCK))).alias(
        "first"
    )
    rank = explode(
        sequence("first", least("places", col("first") + _RANKS_PER_BLOCK - 1))
    ).alias("place")
    return (
        users.select("user_id", "places", block_start)
        .repartition("user_id", "first")
        .select("user_id", rank)
    )


def _generate_candidates(follows: Staged, k: int) -> DataFrame:
    """Return (``user_id``, ``suggested_id``) candidate pairs with their features, excluding existing follows.

    Candidates are a user's followers, their second-degree follows, and the most followed accounts.
    Each user gets just enough popular accounts that ``k`` remain after existing follows are excluded.
    """
    by_popularity = running_total(
        degrees(follows.frame), [], [desc("out_degree"), "id"], lit(1), "place"
    )
    users = stage(by_popularity)
    eligible_users = users.where(col("in_degree") > 0).select("in_degree", user_id="id")
    candidate_ranks = _explode_ranks(
        eligible_users.frame.withColumn("places", col("in_degree") + k + 1)
    )
    popular_candidates = lookup_join(
        candidate_ranks, users.select("place", suggested_id="id"), ["place"]
    ).drop("place")
    follower_pairs = follows.frame.selectExpr(
        "src AS user_id", "dst AS suggested_id", "true AS follows_back"
    )
    follower_candidates = lookup_join(
        follower_pairs, eligible_users.select("user_id"), ["user_id"], "semi"
    )
    pair_features = (
        find_second_degree_follows(
            follows, shuffle_partitions(follows.frame.sparkSession)
        )
        .unionByName(follower_candidates, allowMissingColumns=True)
        .unionByName(
            popular_candidates.where(col("user_id") != col("suggested_id")),
            allowMissingColumns=True,
        )
        .groupBy("user_id", "suggested_id")
        .agg(
            F.max("via_count").alias("via_count"),
            F.max("follows_back").alias("follows_back"),
        )
        .fillna({"via_count": 0, "follows_back": False})
    )
    candidates = exclude_already_followed(pair_features, follows)
    if not users.is_small:
        # Stage the candidates: they are expensive to compute, and a salted join scans its fact side twice.
        candidates = stage(candidates).frame
    return lookup_join(
        candidates,
        users.select(suggested_id="id", followers="out_degree"),
        ["suggested_id"],
    )


def _fit_score_expression(follows: Staged, k: int) -> Column:
    """Fit a logistic regression to predict held-out edges and return its score expression.

    Falls back to an unweighted sum of the base features if the graph is too small to yield both classes.
    """
    is_holdout = pmod(xxhash64("src", "dst"), lit(_HOLDOUT_MODULUS)) == 0
    positives = follows.where(is_holdout).select(
        user_id="dst", suggested_id="src", followed="src"
    )
    examples = _generate_candidates(follows.where(~is_holdout), k).join(
        positives.join_side, ["user_id", "suggested_id"], "left"
    )
    # Aggregate identical examples into weighted rows to shrink the training set without sampling.
    weighted_examples = stage(
        examples.groupBy(
            *_FEATURE_COLUMNS, indicator(isnotnull("followed")).alias("label")
        ).count(),
        both_labels=F.min("label") < F.max("label"),
    )
    features = {
        "is_follower": indicator(col("follows_back")),
        "has_via": indicator(col("via_count") > 0),
        "log_via": log1p("via_count"),
        "log_followers": log1p("followers"),
        "log_followers_squared": F.pow(log1p("followers"), 2),
        "log_via_by_followers": log1p("via_count") * log1p("followers"),
    }
    if not weighted_examples.metrics["both_labels"]:
        return features["is_follower"] + features["log_via"] + features["log_followers"]
    estimator = LogisticRegression(
        weightCol="count", regParam=1e-5, maxIter=40, tol=1e-5
    )
    return predict_probability(
        estimator.fit(assemble_features(weighted_examples.frame, features)), features
    )


def predict_follows(edges: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` accounts not yet followed, by ``score``, for each user who follows at least one."""
    spark = edges.sparkSession
    follows = stage(simple_edges(edges))
    # Candidates are grouped, joined and sorted, so the shuffle partition count must scale with their volume.
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": str(
                estimate_second_degree_partitions(follows, k + 1)
            )
        },
    ):
        candidates, score = run_concurrently(
            spark,
            lambda: _generate_candidates(follows, k),
            lambda: _fit_score_expression(follows, k),
        )
        scored = candidates.select("user_id", "suggested_id", score.alias("score"))
        top_candidates = top_k(scored, ["user_id"], [desc("score"), "suggested_id"], k)
        return stage_table(
            top_candidates.select("user_id", "rank", "suggested_id", "score")
        ).frame


def is_test_edge(modulus: int = 10) -> Column:
    """Return true for edges in the test split: those whose vertex ids sum to a multiple of ``modulus``."""
    return (col("src") % modulus + col("dst") % modulus) % modulus == 0
