"""Streaming jobs over follower edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from spokewise.plans.joins import lookup_join
from spokewise.plans.staging import stage, stage_table
from spokewise.sources.store import Commit
from spokewise.streaming.sink import start_stream

_AUDIENCES_SCHEMA = "user_id long, name string, out_degree long, followers long"


def start_watched_audiences(
    edges: DataFrame,
    watched_users: DataFrame,
    output_path: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``audiences``: the out-degree and distinct follower count of each watched ``id`` and ``name``.

    The ``follows`` table stores one row per pair seen so far, so a high-degree user's followers are never
    collected into a single value in one task. Only stored pairs that reappear in the batch are shuffled.
    """
    watchlist = stage(watched_users.select(col("id").alias("src"), "name"))

    def write_batch(commit: Commit, batch: DataFrame) -> None:
        counts = stage(
            lookup_join(batch, watchlist, ["src"]).groupBy("src", "name", "dst").count()
        )
        stored_pairs = commit.read(
            "follows", like="src long, dst long", needed=counts.select("src", "dst")
        )
        joined = counts.frame.join(
            stored_pairs.withColumn("known", lit(True)), ["src", "dst"], "left"
        )
        pairs = stage_table(
            joined.withColumn("is_new", isnull("known") & (col("src") != col("dst")))
        )
        increments = pairs.frame.groupBy(col("src").alias("user_id"), "name").agg(
            F.sum("count").alias("new_edges"), count_if("is_new").alias("new_followers")
        )
        previous = commit.read(
            "audiences", like=_AUDIENCES_SCHEMA, needed=counts.select(user_id="src")
        ).drop("name")
        audiences = increments.join(previous, "user_id", "left").selectExpr(
            "user_id",
            "name",
            "new_edges + coalesce(out_degree, 0) AS out_degree",
            "new_followers + coalesce(followers, 0) AS followers",
        )
        commit.upsert("audiences", audiences, ["user_id"])
        commit.append("follows", pairs.frame.where("is_new").select("src", "dst"))
        pairs.discard()
        counts.discard()

    return start_stream(
        edges.select("src", "dst"), output_path, write_batch, every=every
    )
