"""Cluster stations by their hourly distribution of departures."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_element_at,
)

from spokewise.plans.concurrency import run_concurrently
from spokewise.plans.joins import lookup_join
from spokewise.plans.ranking import first_rows
from spokewise.plans.staging import stage


def hourly_profiles(trips: DataFrame) -> DataFrame:
    """Return each start station's ``departures``, ``peak_hour`` and ``profile`` of 24 hourly shares."""
    hourly_counts = trips.groupBy(
        col("src").alias("station_id"), F.hour("started_at").alias("hour")
    ).count()
    stations = hourly_counts.groupBy("station_id").agg(
        F.sum("count").alias("departures"),
        F.min(struct(-col("count"), "hour"))["hour"].alias("peak_hour"),
        map_from_entries(collect_list(struct("hour", "count"))).alias("counts"),
    )
    shares = transform(
        sequence(lit(0), lit(23)),
        lambda hour: coalesce(try_element_at("counts", hour), lit(0))
        / col("departures"),
    )
    return stations.select(
        "station_id", "departures", "peak_hour", shares.alias("profile")
    )


def fit_best_kmeans(points: DataFrame, k: int, restarts: int) -> KMeansModel:
    """Fit k-means on weighted ``features`` ``restarts`` times and return the best model.

    Models are ranked by most non-empty clusters, then lowest training cost. Initialisation is random
    because k-means|| favours the outlier profiles of stations with a single departure. The runs execute
    concurrently on one cached copy of the points.
    """

    def fit(seed: int) -> tuple[tuple[int, float], KMeansModel]:
        model = KMeans(
            k=k, seed=seed, initMode="random", weightCol="weight", tol=1e-3
        ).fit(points)
        non_empty_clusters = sum(size > 0 for size in model.summary.clusterSizes)
        return (-non_empty_clusters, model.summary.trainingCost), model

    points.persist()
    try:
        runs = run_concurrently(
            points.sparkSession, *(partial(fit, seed) for seed in range(restarts))
        )
    finally:
        points.unpersist()
    return min(runs, key=lambda run: run[0])[1]


def cluster_stations(trips: DataFrame, k: int = 3, *, restarts: int = 8) -> DataFrame:
    """Assign each start station a ``cluster`` based on its hourly profile. Stations are weighted equally."""
    stations = stage(hourly_profiles(trips)).frame
    profiles = stage(
        stations.groupBy("profile")
        .agg(count("*").alias("weight"))
        .sortWithinPartitions("profile")
    )
    if profiles.rows > k:
        features = array_to_vector("profile").alias("features")
        model = fit_best_kmeans(profiles.frame.select(features, "weight"), k, restarts)
        clustered = model.transform(stations.select("*", features)).withColumnRenamed(
            "prediction", "cluster"
        )
    else:
        cluster_by_profile = first_rows(profiles.frame, ["profile"], k).select(
            "profile", (col("rank") - 1).alias("cluster")
        )
        clustered = lookup_join(stations, cluster_by_profile, ["profile"])
    return clustered.select("station_id", "departures", "peak_hour", "cluster")
