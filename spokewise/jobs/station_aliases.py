"""Find station ids that refer to the same location, and store the graph with each group merged into one vertex."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from spokewise.operators.components import connected_components
from spokewise.operators.density import single_linkage_clusters
from spokewise.operators.graph import Graph, degrees
from spokewise.plans.joins import join_vertex_attributes, lookup_join
from spokewise.plans.staging import stage
from spokewise.rides.network import StationNetwork
from spokewise.sources.store import TableStore


def find_aliases(network: StationNetwork, radius_km: float) -> DataFrame:
    """Map each station to the busiest one in its alias group (``merged_id``), with the group's size and trip counts.

    Stations are aliases if they lie within ``radius_km`` and their ids or their names match, ignoring case
    and leading or trailing spaces. Aliases are grouped transitively.
    """
    unpivot_expr = "stack(2, 'id', lower(trim(id)), 'name', lower(trim(name))) AS (field, spelling)"
    match_keys = network.stations.frame.selectExpr(
        "id", "lat", "lng", unpivot_expr
    ).where("spelling != ''")
    clusters = stage(
        single_linkage_clusters(
            match_keys, radius_km, ["field", "spelling"]
        ).selectExpr("id AS src", "group")
    ).frame
    alias_edges = lookup_join(
        clusters, clusters.groupBy("group").agg(F.min("src").alias("dst")), ["group"]
    )
    components = connected_components(
        Graph(degrees(network.trips), alias_edges),
        merged_id=expr("min(struct(-out_degree - in_degree, id)).id"),
        out_edges=F.sum("out_degree"),
        in_edges=F.sum("in_degree"),
    )
    return components.selectExpr(
        "id AS station_id", "merged_id", "group_size", "out_edges", "in_edges"
    )


def store_merged_graph(
    network: StationNetwork, output_path: str, radius_km: float = 0.25
) -> TableStore:
    """Atomically write ``aliases``, ``vertices`` (one per alias group) and ``edges`` (one per trip)."""
    aliases = stage(find_aliases(network, radius_km))
    graph = network.graph()
    canonical_ids = aliases.where(col("station_id") == col("merged_id")).select(
        id="station_id"
    )
    mapped_edges = join_vertex_attributes(
        graph.edges, aliases.select("merged_id", id="station_id")
    )
    merged_endpoints = {"src": col("src_merged_id"), "dst": col("dst_merged_id")}
    store = TableStore(network.rides.sparkSession, output_path)
    with store.commit() as commit:
        commit.replace("aliases", aliases.frame)
        commit.replace(
            "vertices", graph.vertices.join(canonical_ids.join_side, "id", "semi")
        )
        commit.replace(
            "edges",
            mapped_edges.withColumns(merged_endpoints).select(*graph.edges.columns),
        )
    aliases.discard()
    return store
