"""Connectivity, community detection and centrality queries over the station network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokewise.queries.definitions import NETWORK
from spokewise.queries.inputs import load_network, load_trips
from spokewise.rides import structure


def station_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The separate islands of the network, with their stations and trips."""
    return structure.islands(load_trips(spark, sf_dir))


STATION_COMPONENTS_SQL = f"""
WITH RECURSIVE {NETWORK},
joined(id, other) AS (
    SELECT id, id FROM stations
    UNION
    SELECT id, dst FROM joined JOIN (SELECT src, dst FROM links UNION SELECT dst, src FROM links) ON src = other),
members AS (SELECT id, min(other) AS component_id, count(*) AS component_size FROM joined GROUP BY id),
ridden AS (SELECT component_id, count(*) AS component_trips FROM trips JOIN members ON id = src GROUP BY ALL)
SELECT id AS station_id, component_id, component_size, component_trips FROM members JOIN ridden USING (component_id)"""


def station_strong_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each station's strongly connected component, classified as source, sink, through or closed."""
    return structure.circulation_groups(load_trips(spark, sf_dir))


STATION_STRONG_COMPONENTS_SQL = f"""
WITH RECURSIVE {NETWORK},
reaches(id, other) AS (SELECT id, id FROM stations UNION SELECT id, dst FROM reaches JOIN links ON src = other),
members AS (
    SELECT a.id, min(a.other) AS group_id, count(*) AS group_size
    FROM reaches a JOIN reaches b ON a.id = b.other AND a.other = b.id GROUP BY a.id),
crossings AS (
    SELECT a.group_id AS leaves, b.group_id AS enters
    FROM links JOIN members a ON a.id = src JOIN members b ON b.id = dst WHERE leaves <> enters)
SELECT id AS station_id, group_id, group_size,
       CASE WHEN group_id IN (SELECT leaves FROM crossings)
            THEN if(group_id IN (SELECT enters FROM crossings), 'through', 'source')
            ELSE if(group_id IN (SELECT enters FROM crossings), 'sink', 'closed') END AS role
FROM members"""


def station_pagerank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute PageRank weighted by trip count to estimate where bikes accumulate."""
    return structure.gathering_scores(load_trips(spark, sf_dir))


def station_flow_communities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group stations into communities (service districts) so that most trips start and end in the same one."""
    return structure.service_districts(load_trips(spark, sf_dir))


def station_backbone(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the minimum spanning forest of the station network, weighted by distance."""
    return structure.backbone(load_network(spark, sf_dir))
