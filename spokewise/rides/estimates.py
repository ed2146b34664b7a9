"""Trip statistics computed from mergeable, fixed-size sketches to avoid shuffling raw trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    left,
    length,
    lit,
    percentile_approx,
    pmod,
    stack,
    xxhash64,
)

from spokewise.plans.joins import lookup_join
from spokewise.plans.staging import stage

_BUCKETS_PER_HEAVY_PAIR = 16


def active_connections(trips: DataFrame, *, precision: int = 14) -> DataFrame:
    """Count trips and estimate distinct start stations and station pairs per day, per month and overall.

    HyperLogLog sketches are built once per day, then merged for the monthly and overall estimates.
    """
    daily_sketches = trips.groupBy(col("started_at").cast("date").alias("date")).agg(
        count("*").alias("trips"),
        hll_sketch_agg(xxhash64("src"), precision).alias("stations"),
        hll_sketch_agg(xxhash64("src", "dst"), precision).alias("pairs"),
    )
    day = col("date").cast("string")
    month = left(day, length(day) - len("-01"))
    levels = stack(lit(3), lit("day"), day, lit("month"), month, lit("all"), lit("all"))
    return (
        daily_sketches.select("*", levels.alias("level", "period"))
        .groupBy("level", "period")
        .agg(
            F.sum("trips").alias("trips"),
            hll_sketch_estimate(hll_union_agg("stations")).alias("start_stations"),
            hll_sketch_estimate(hll_union_agg("pairs")).alias("station_pairs"),
        )
    )


def duration_quantiles(trips: DataFrame, *, accuracy: int = 2000) -> DataFrame:
    """Estimate p50, p90 and p99 trip duration per start station, with relative rank error 1/``accuracy``."""
    quantiles = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}
    summary = trips.groupBy(col("src").alias("station_id")).agg(
        count("*").alias("trips"),
        percentile_approx("duration_s", list(quantiles.values()), accuracy).alias(
            "values"
        ),
    )
    return summary.select(
        "station_id",
        "trips",
        *(col("values")[i].alias(name) for i, name in enumerate(quantiles)),
    )


def heavy_pairs(trips: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find the heavy hitters: station pairs that account for at least ``min_share`` of all trips.

    The first pass counts trips in a fixed number of hash buckets. A heavy hitter's bucket always meets the
    threshold, and at most 1/``min_share`` buckets can, so the second pass counts only pairs in those buckets.
    There are no false negatives, the counts are exact, and the long tail of rare pairs is never shuffled.
    """
    bucket = pmod(
        xxhash64("src", "dst"), lit(round(_BUCKETS_PER_HEAVY_PAIR / min_share))
    ).alias("bucket")
    bucketed_trips = trips.select("src", "dst", bucket)
    bucket_counts = stage(
        bucketed_trips.groupBy("bucket").count(), total=F.sum("count")
    )
    total_trips = bucket_counts.metrics["total"] or 0
    meets_threshold = col("count") >= round(min_share * total_trips, 6)
    candidates = lookup_join(
        bucketed_trips,
        bucket_counts.where(meets_threshold).select("bucket"),
        ["bucket"],
        "semi",
    )
    heavy_hitters = (
        candidates.groupBy("src", "dst")
        .count()
        .where(meets_threshold)
        .withColumnRenamed("count", "trips_estimate")
    )
    return heavy_hitters.withColumn("total_trips", lit(total_trips).cast("long"))
