"""Neighborhood analytics for a watchlist of users selected by name.

``users`` has one ``id`` and ``name`` per user. ``names`` has a ``name`` column that may contain duplicates.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, concat, count, isnull, lit, struct, when

from spokewise.operators.graph import (
    Graph,
    symmetrize_edges,
    simple_edges,
    remove_self_loops,
)
from spokewise.operators.paths import hop_counts
from spokewise.operators.propagation import Rule, propagate
from spokewise.plans.joins import join_vertex_attributes, join_many, lookup_join
from spokewise.plans.staging import stage


def filter_watched_users(users: DataFrame, names: DataFrame) -> DataFrame:
    """Return the ``id`` and ``name`` of users whose name exactly matches one in ``names``."""
    return lookup_join(users, names.select("name").distinct(), ["name"], "semi").select(
        "id", "name"
    )


def list_followers(users: DataFrame, edges: DataFrame, names: DataFrame) -> DataFrame:
    """Return the outgoing edges of watched users, each with the sentence "X is followed by Y"."""
    user_names = stage(users.select("id", "name"))
    watched = filter_watched_users(user_names.frame, names).selectExpr(
        "id AS src", "name AS src_name"
    )
    outgoing_edges = lookup_join(edges.select("src", "dst"), watched, ["src"])
    sentence = concat("src_name", lit(" is followed by "), "dst_name").alias("sentence")
    enriched_edges = lookup_join(
        outgoing_edges, user_names.select(dst="id", dst_name="name"), ["dst"], "left"
    )
    return enriched_edges.select("src", "dst", "src_name", "dst_name", sentence)


def build_ego_networks(
    users: DataFrame, edges: DataFrame, names: DataFrame
) -> DataFrame:
    """Return the distinct edges among each watched user and its neighbors.

    Each edge is joined on the endpoint that belongs to fewer ego networks. This limits join fan-out
    for high-degree users who appear in every ego network.
    """
    watched = filter_watched_users(users, names).select(col("id").alias("src"))
    incident_edges = lookup_join(
        symmetrize_edges(remove_self_loops(edges.select("src", "dst"))),
        watched,
        ["src"],
    )
    ego_members = stage(
        incident_edges.selectExpr(
            "src AS watched_id", "explode(array(src, dst)) AS id"
        ).distinct()
    )
    membership_counts = ego_members.shrink(
        lambda df: df.groupBy("id").agg(count("*").alias("circles"))
    )

    join_on_src = col("src_circles") <= col("dst_circles")
    member_edges = join_vertex_attributes(
        remove_self_loops(edges.select("src", "dst")), membership_counts
    ).select(
        "src",
        "dst",
        when(join_on_src, col("src")).otherwise(col("dst")).alias("id"),
        when(join_on_src, col("dst")).otherwise(col("src")).alias("other"),
    )
    # Joins to a large membership table scan the other side twice (first to count hot keys), so stage that side.
    maybe_stage = (
        (lambda df: df) if ego_members.is_small else (lambda df: stage(df).frame)
    )
    candidates = maybe_stage(
        join_many(maybe_stage(member_edges.distinct()), ego_members, ["id"])
    )
    ego_edges = lookup_join(
        candidates,
        ego_members.select("watched_id", other="id"),
        ["watched_id", "other"],
        "semi",
    )
    return ego_edges.selectExpr(
        "watched_id", "src", "dst", "watched_id IN (src, dst) AS touches_watched"
    )


def reach_by_hops(users: DataFrame, edges: DataFrame, names: DataFrame) -> DataFrame:
    """Count the ``users`` at each distance in follower ``hops`` from each watched user, with a running total."""
    sources = filter_watched_users(users, names).selectExpr("id", "id AS watched_id")
    counts = (
        hop_counts(sources, simple_edges(edges))
        .groupBy("watched_id", "hops")
        .agg(count("*").alias("users"))
    )
    hop_window = Window.partitionBy("watched_id").orderBy("hops")
    return counts.withColumn("users_so_far", F.sum("users").over(hop_window))


def simulate_adoption_cascade(
    users: DataFrame, edges: DataFrame, names: DataFrame, threshold: Fraction
) -> DataFrame:
    """Simulate a threshold cascade seeded by the watched users and return each user's adoption round, or null.

    A user adopts once at least one of its followees, and at least a ``threshold`` fraction of them, have adopted.
    ``exposures`` counts the followees who had adopted by then, or by the end if the user never adopts.
    """

    def make_state(
        min_exposures: Column, exposures: Column, adopted_round: Column
    ) -> Column:
        return struct(
            min_exposures.alias("needed"),
            exposures.alias("exposures"),
            adopted_round.alias("adopted_round"),
        )

    def combine_messages(rounds: Column) -> Column:
        return struct(count(rounds).alias("examples"), F.max(rounds).alias("round"))

    def update_state(state: Column, incoming: Column) -> Column:
        exposures = state.exposures + incoming.examples
        return make_state(
            state.needed, exposures, when(exposures >= state.needed, incoming["round"])
        )

    follows = stage(simple_edges(edges))
    vertices = Graph(
        Graph.bind(users.select("id"), edges).vertices, follows.frame
    ).with_degrees()
    seeded = vertices.join(
        filter_watched_users(users, names).select("id", lit(0).alias("first_round")),
        "id",
        "left",
    )
    min_exposures = ceil(col("in_degree") * threshold.numerator / threshold.denominator)
    initial = seeded.select(
        "id",
        make_state(min_exposures, lit(0).cast("long"), col("first_round")).alias(
            "stance"
        ),
    )
    message = when(isnull("dst_stance.adopted_round"), col("stance.adopted_round") + 1)
    result = propagate(
        initial,
        follows,
        {"stance": Rule(message, combine_messages, update_state)},
        see_receivers=True,
    )
    return result.frame.select(
        col("id").alias("user_id"), "stance.adopted_round", "stance.exposures"
    )
