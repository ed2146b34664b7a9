"""Single-linkage and density-based (DBSCAN) clustering of positions anywhere on Earth.

All positions in a small enough grid cell are within the radius of each other, so dense areas are counted and
connected per cell rather than pairwise (Gan and Tao, "DBSCAN Revisited", 2015).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from spokewise.functions.geo import haversine_km
from spokewise.operators.components import connected_components
from spokewise.operators.graph import Graph, simple_edges, canonicalize_edges
from spokewise.operators.spatial import within_radius_by_key, grid_cell, within_radius
from spokewise.plans.joins import join_many, lookup_join
from spokewise.plans.staging import stage


def _grid_cell_for_radius(radius_km: float) -> Column:
    """Return each row's cubic grid cell, sized so that its diagonal is shorter than the radius."""
    if radius_km <= 0:
        raise ValueError("radius_km must be positive")
    return grid_cell(radius_km / 1.8).alias("cube")


def single_linkage_clusters(
    locations: DataFrame, radius_km: float, by: Sequence[str] = ()
) -> DataFrame:
    """Add a ``group`` label shared by rows connected through hops of at most ``radius_km``, per ``by`` key.

    Each position is compared with one representative of every nearby cell. Only cell pairs for which
    this is inconclusive are compared exhaustively.
    """
    with_cells = stage(
        locations.withColumn("src", struct(*by, _grid_cell_for_radius(radius_km)))
    ).frame
    positions = stage(with_cells.select(*by, "src", "lat", "lng").distinct())
    aggregations = [
        F.min(struct(*by, "lat", "lng")).alias("one"),
        count("*").alias("spots"),
    ]
    cells = stage(
        positions.frame.groupBy(col("src").alias("id"))
        .agg(*aggregations)
        .select("id", "spots", "one.*")
    ).frame

    candidates = within_radius_by_key(
        positions.frame, cells, 2 * radius_km, by
    ).withColumnRenamed("place_id", "dst")
    known_edges = stage(
        simple_edges(
            canonicalize_edges(candidates.where(col("distance_km") <= radius_km))
        )
    )
    unresolved = lookup_join(
        candidates.where("src < dst AND place_spots > 1"),
        known_edges,
        ["src", "dst"],
        "anti",
    )
    pairs = join_many(
        unresolved, positions.select(dst="src", dst_lat="lat", dst_lng="lng"), ["dst"]
    )
    confirmed_edges = simple_edges(
        pairs.where(haversine_km("lat", "lng", "dst_lat", "dst_lng") <= radius_km)
    )

    groups = connected_components(
        Graph(cells.select("id"), known_edges.frame.union(confirmed_edges))
    )
    return lookup_join(
        with_cells, groups.selectExpr("id AS src", "group_id AS group"), ["src"]
    ).drop("src")


def dbscan_clusters(
    positions: DataFrame, radius_km: float, min_points: int
) -> DataFrame:
    """Assign a cluster ``group`` to distinct positions weighted by their ``points`` count, dropping noise.

    A position ``is_core`` if at least ``min_points`` lie within the radius, including its own. Connected core
    points form a cluster. Border points join their nearest core point, with ties going to the smaller position.
    """
    with_cells = stage(positions.select("*", _grid_cell_for_radius(radius_km))).frame
    dense_cells = stage(
        with_cells.groupBy("cube")
        .agg(F.sum("points").alias("n"))
        .where(col("n") >= min_points)
        .drop("n")
    )
    # Sparse cells hold few positions, which bounds the number of comparisons per position in the radius join.
    sparse = lookup_join(with_cells, dense_cells, ["cube"], "anti").select(
        *positions.columns
    )
    neighbors = within_radius(
        sparse, with_cells.select("lat", "lng", "points"), radius_km
    )
    classified = stage(
        neighbors.groupBy(*positions.columns).agg(
            (F.sum("place_points") >= min_points).alias("is_core")
        )
    ).frame
    dense = lookup_join(with_cells, dense_cells, ["cube"], "semi").select(
        *positions.columns, lit(True).alias("is_core")
    )
    cores = stage(
        single_linkage_clusters(
            dense.unionByName(classified.where("is_core")), radius_km
        )
    ).frame

    candidates = within_radius(
        classified.where("NOT is_core"), cores.select("lat", "lng", "group"), radius_km
    )
    nearest_group = F.min(
        struct("distance_km", "place_lat", "place_lng", "place_group")
    )["place_group"]
    return cores.unionByName(
        candidates.groupBy(*classified.columns).agg(nearest_group.alias("group"))
    )
