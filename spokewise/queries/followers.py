"""Follower graph queries: users, follow relationships and graph structure."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spokewise.followers import network, relations, watched
from spokewise.operators import walks
from spokewise.operators.centrality import pagerank
from spokewise.operators.cohesion import core_numbers, triangle_counts
from spokewise.operators.communities import label_propagation
from spokewise.operators.components import connected_components
from spokewise.operators.graph import Graph, out_degrees, simple_edges
from spokewise.queries.definitions import FOLLOWERS, distances
from spokewise.queries.inputs import load_followers, load_watch_list, create_output_dir
from spokewise.sources.graphs import read_graph, write_graph
from spokewise.sources.tables import read_table

DEPTH_ROUNDS = 2
VOTING_ROUNDS = 5


def _with_user_id(vertices: DataFrame) -> DataFrame:
    return vertices.withColumnRenamed("id", "user_id")


def user_vertices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per user, deduplicating profiles and adding edge endpoints that have no profile."""
    return _with_user_id(load_followers(spark, sf_dir).vertices)


USER_VERTICES_SQL = f"WITH {FOLLOWERS} SELECT id AS user_id, name, nickname FROM users"


def stored_user_degrees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the follower graph, read it back and return each user with its degrees."""
    path = create_output_dir(spark)
    write_graph(load_followers(spark, sf_dir), path)
    return _with_user_id(read_graph(spark, path).with_degrees())


STORED_USER_DEGREES_SQL = (
    f"WITH {FOLLOWERS} SELECT id AS user_id, * EXCLUDE (id) FROM user_degrees"
)


def user_out_degrees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the out-degree of each user with at least one outgoing edge."""
    return _with_user_id(out_degrees(read_table(spark, sf_dir, "follow_edges")))


USER_OUT_DEGREES_SQL = (
    "SELECT src AS user_id, count(*) AS out_degree FROM follow_edges GROUP BY src"
)


def user_depths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the length of the longest walk ending at each user, capped at two."""
    return _with_user_id(
        walks.bounded_depths(load_followers(spark, sf_dir), DEPTH_ROUNDS)
    )


USER_DEPTHS_SQL = f"WITH {FOLLOWERS} SELECT id AS user_id, name, nickname, depth FROM users JOIN depths USING (id)"


def follower_graph_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count duplicate and missing profiles, isolated users, duplicate edges and self-loops."""
    return network.audit_follower_graph(
        read_table(spark, sf_dir, "user_profiles"),
        read_table(spark, sf_dir, "follow_edges"),
    )


FOLLOWER_GRAPH_AUDIT_SQL = f"""
WITH {FOLLOWERS}
SELECT 'users' AS measure, count(*) AS total FROM users
UNION ALL SELECT 'edges', count(*) FROM edges
UNION ALL SELECT 'repeated_ids', count(*) FROM (SELECT id FROM profiles GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'conflicting_ids', count(*)
          FROM (SELECT user_id FROM (SELECT DISTINCT * FROM user_profiles) GROUP BY user_id HAVING count(*) > 1)
UNION ALL SELECT 'missing_profiles', count(*) FROM users ANTI JOIN profiles USING (id)
UNION ALL SELECT 'isolated_users', count(*) FROM user_degrees WHERE in_degree + out_degree = 0
UNION ALL SELECT 'repeated_edges', count(*) - count(DISTINCT (src, dst)) FROM edges
UNION ALL SELECT 'self_loops', count(*) FROM edges WHERE src = dst"""


def follower_degree_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the in-degree and out-degree distributions over all users, including the heavy tail."""
    return relations.degree_distribution(load_followers(spark, sf_dir))


FOLLOWER_DEGREE_DISTRIBUTION_SQL = f"""
WITH {FOLLOWERS}
SELECT direction, degree, count(*) AS users,
       sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC) / (SELECT count(*) FROM users) AS share_at_least
FROM (SELECT unnest(['in', 'out']) AS direction, unnest([in_degree, out_degree]) AS degree FROM user_degrees)
GROUP BY direction, degree"""


def mutual_follows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's mutual follow count and reciprocity."""
    return relations.count_mutual_follows(read_table(spark, sf_dir, "follow_edges"))


MUTUAL_FOLLOWS_SQL = f"""
WITH {FOLLOWERS}
SELECT n.src AS user_id, count(a.src) AS followers, count(b.src) AS followed,
       followers + followed - count(*) AS mutual, mutual / count(*) AS reciprocity
FROM neighbors n LEFT JOIN follows a ON a.src = n.src AND a.dst = n.dst
LEFT JOIN follows b ON b.src = n.dst AND b.dst = n.src GROUP BY n.src"""


def follow_suggestions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest up to five new accounts per user, ranked by how many of the user's followees follow them."""
    return relations.suggest_follows(read_table(spark, sf_dir, "follow_edges"))


FOLLOW_SUGGESTIONS_SQL = f"""
WITH {FOLLOWERS},
candidates AS (
    SELECT a.dst, b.src, count(*) AS via_count FROM follows a JOIN follows b ON b.dst = a.src
    WHERE a.dst <> b.src GROUP BY ALL)
SELECT dst AS user_id, (row_number() OVER (PARTITION BY dst ORDER BY via_count DESC, src))::INT AS rank,
       src AS suggested_id, via_count
FROM candidates ANTI JOIN follows USING (src, dst) QUALIFY rank <= 5"""


def watched_subgraph(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the follower edges whose source user's name is on the watch list."""
    watched_names = read_table(spark, sf_dir, "watched_names").select("name")
    return (
        load_followers(spark, sf_dir)
        .subgraph(src=col("name").isin(watched_names))
        .edges
    )


WATCHED_SUBGRAPH_SQL = (
    f"WITH {FOLLOWERS} SELECT src, dst FROM edges JOIN watched ON id = src"
)


def watched_user_listing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each outgoing edge of a watched user as "X is followed by Y"."""
    return watched.list_followers(*load_watch_list(spark, sf_dir))


WATCHED_USER_LISTING_SQL = f"""
WITH {FOLLOWERS}
SELECT src, dst, w.name AS src_name, u.name AS dst_name, w.name || ' is followed by ' || u.name AS sentence
FROM edges JOIN watched w ON w.id = src JOIN users u ON u.id = dst"""


def watched_ego_networks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each watched user's ego network: all edges among the user and its neighbors."""
    return watched.build_ego_networks(*load_watch_list(spark, sf_dir))


WATCHED_EGO_NETWORKS_SQL = f"""
WITH {FOLLOWERS},
circles AS (SELECT id, id AS member FROM watched UNION SELECT id, dst FROM watched JOIN neighbors ON src = id)
SELECT a.id AS watched_id, src, dst, a.id IN (src, dst) AS touches_watched
FROM follows JOIN circles a ON a.member = src JOIN circles b ON b.member = dst AND b.id = a.id"""


def watched_user_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the users reachable from each watched user through followers, by number of hops."""
    return watched.reach_by_hops(*load_watch_list(spark, sf_dir))


WATCHED_USER_REACH_SQL = f"""
WITH RECURSIVE {FOLLOWERS}, {distances("reached", "SELECT id FROM watched", "(SELECT *, 1 AS weight FROM follows)")}
SELECT origin AS watched_id, total::INT AS hops, count(*) AS users,
       (sum(count(*)) OVER (PARTITION BY origin ORDER BY total))::BIGINT AS users_so_far
FROM reached GROUP BY origin, total"""


def follower_triangles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's triangle count and local clustering coefficient."""
    return _with_user_id(triangle_counts(load_followers(spark, sf_dir)))


FOLLOWER_TRIANGLES_SQL = f"""
WITH {FOLLOWERS},
rising AS (SELECT * FROM neighbors WHERE src < dst),
corners AS (
    SELECT unnest([a.src, a.dst, b.dst]) AS corner
    FROM rising a JOIN rising b ON b.src = a.dst SEMI JOIN rising c ON c.src = a.src AND c.dst = b.dst),
counted AS (
    SELECT id AS user_id, (SELECT count(*) FROM neighbors WHERE src = id) AS neighbors,
           (SELECT count(*) FROM corners WHERE corner = id) AS triangles
    FROM users)
SELECT *, if(neighbors > 1, 2 * triangles / (neighbors * (neighbors - 1)), 0) AS clustering FROM counted"""


def follower_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's connected component, identified by its smallest user id."""
    components = connected_components(load_followers(spark, sf_dir).topology())
    return components.selectExpr(
        "id AS user_id", "group_id AS component_id", "group_size AS component_size"
    )


FOLLOWER_COMPONENTS_SQL = f"""
WITH RECURSIVE {FOLLOWERS},
smallest(id, label) USING KEY (id) AS (
    SELECT id, id FROM users
    UNION ALL
    SELECT dst, min(s.label) FROM smallest s JOIN neighbors ON src = s.id
    JOIN recurring.smallest known ON known.id = dst
    WHERE s.label < known.label GROUP BY dst)
SELECT id AS user_id, label AS component_id, count(*) OVER (PARTITION BY label) AS component_size FROM smallest"""


def follower_communities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect user communities with five iterations of synchronous label propagation."""
    labels = label_propagation(load_followers(spark, sf_dir), VOTING_ROUNDS)
    return labels.selectExpr("id AS user_id", "label", "size AS community_size")


FOLLOWER_COMMUNITIES_SQL = f"""
WITH RECURSIVE {FOLLOWERS},
voters AS (SELECT src, dst FROM neighbors UNION ALL SELECT id, id FROM users),
voted(step, id, label) AS (
    SELECT 0, id, id FROM users
    UNION ALL
    SELECT step + 1, dst, first(label ORDER BY ballots DESC, label)
    FROM (SELECT step, dst, label, count(*) AS ballots FROM voted JOIN voters ON src = id
          WHERE step < {VOTING_ROUNDS} GROUP BY ALL)
    GROUP BY step, dst)
SELECT id AS user_id, label, count(*) OVER (PARTITION BY label) AS community_size
FROM voted WHERE step = {VOTING_ROUNDS}"""


def follower_pagerank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each user's influence with PageRank, reversing edges to point from follower to followee."""
    graph = load_followers(spark, sf_dir)
    reversed_edges = simple_edges(graph.edges).selectExpr(
        "dst AS src", "src AS dst", "1 AS weight"
    )
    return _with_user_id(pagerank(Graph(graph.vertices, reversed_edges)))


def follower_core_numbers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's k-core number, which distinguishes the graph's dense core from its periphery."""
    return core_numbers(load_followers(spark, sf_dir)).selectExpr(
        "id AS user_id", "core AS core_number"
    )


def longest_outgoing_walks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each user's longest outgoing walk, flagging users that can reach a cycle."""
    return _with_user_id(walks.longest_outgoing_walks(load_followers(spark, sf_dir)))


def follower_cascade(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simulate a threshold cascade from the watched users: a user adopts once a third of its followees have."""
    return watched.simulate_adoption_cascade(
        *load_watch_list(spark, sf_dir), Fraction(1, 3)
    )
