"""Station traffic metrics: departures, arrivals and flows over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    greatest,
    grouping_id,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    stack,
    trunc,
    when,
    year,
)

from spokewise.functions.times import Period, timestamp_at_hour
from spokewise.operators.graph import symmetrize_edges, degrees, remove_self_loops
from spokewise.plans.joins import join_many, lookup_join
from spokewise.plans.ranking import number_rows, summarize_with_median, top_k
from spokewise.plans.staging import stage
from spokewise.rides.network import StationNetwork, event_counts, trip_events


def station_degrees(trips: DataFrame, period: Period) -> DataFrame:
    """Count ``arrivals`` and ``departures`` per ``station_id`` for trips within the period."""
    counts = degrees(trips.where(period.holds_ride()))
    return counts.withColumnsRenamed(
        {"id": "station_id", "in_degree": "arrivals", "out_degree": "departures"}
    )


def _rank_departures_and_arrivals(
    counts: DataFrame, group_cols: Sequence[str], k: int
) -> DataFrame:
    rankings = stack(
        lit(2), lit("departures"), "departures", lit("arrivals"), "arrivals"
    )
    scored = counts.select("*", rankings.alias("ranking", "score"))
    return top_k(
        scored, [*group_cols, "ranking"], [desc("score"), "station_id"], k
    ).drop("score")


def busiest_stations(network: StationNetwork, period: Period, k: int = 10) -> DataFrame:
    """Return the period's top ``k`` stations by departures and top ``k`` by arrivals, with station names."""
    top_stations = stage(
        _rank_departures_and_arrivals(station_degrees(network.trips, period), [], k)
    )
    names = network.stations_among(top_stations.select(id="station_id")).selectExpr(
        "id AS station_id", "name"
    )
    with_names = names.join(top_stations.join_side, "station_id")
    return with_names.select(
        "ranking", "rank", "station_id", "name", "departures", "arrivals"
    )


def _month_number(timestamp: Column | str) -> Column:
    return year(timestamp) * 12 + F.month(timestamp)


def busiest_stations_per_period(
    trips: DataFrame, periods: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` stations by departures and by arrivals for each row of ``periods``.

    ``periods`` has the columns ``period_id``, ``period_start`` and ``period_end``. The range join is
    binned by month. A trip that ends before it starts can match a period that only overlaps it, so it
    is exploded to every month it spans and counted in the first month it shares with the period.
    """
    bounds = ["period_start", "period_end"]
    period_months = (
        periods.select(*bounds)
        .distinct()
        .withColumn("period_first", _month_number(least(*bounds)))
        .withColumn(
            "month", explode(sequence("period_first", _month_number(greatest(*bounds))))
        )
    )
    trip_months = (
        trips.select("src", "dst", "started_at", "ended_at")
        .withColumn("trip_first", _month_number(least("started_at", "ended_at")))
        .withColumn(
            "month", explode(sequence("trip_first", _month_number("started_at")))
        )
    )
    period_trips = join_many(trip_months, period_months, ["month"]).where(
        (col("started_at") >= col("period_start"))
        & (col("ended_at") <= col("period_end"))
        & (col("month") == greatest("trip_first", "period_first"))
    )
    events = symmetrize_edges(period_trips).selectExpr(
        *bounds, "src AS station_id", "NOT backward AS departs"
    )
    counts = events.groupBy(*bounds, "station_id").agg(*event_counts())
    ranked = lookup_join(
        periods, _rank_departures_and_arrivals(counts, bounds, k), bounds
    )
    return ranked.select(
        "period_id", "ranking", "rank", "station_id", "departures", "arrivals"
    )


def hourly_balance(trips: DataFrame) -> DataFrame:
    """Count departures and arrivals per station and hour, with the running net inflow since midnight."""
    day = col("at").cast("date").alias("day")
    hour = F.hour("at").alias("hour")
    hourly_counts = (
        trip_events(trips).groupBy("station_id", day, hour).agg(*event_counts())
    )
    # Each window partition has at most 24 rows, one per hour.
    day_window = Window.partitionBy("station_id", "day").orderBy("hour")
    return hourly_counts.select(
        "station_id",
        timestamp_at_hour(col("day"), col("hour")).alias("hour_start"),
        "departures",
        "arrivals",
        F.sum(col("arrivals") - col("departures"))
        .over(day_window)
        .alias("day_balance"),
    )


def rebalancing_needs(trips: DataFrame) -> DataFrame:
    """Compute the bikes and free docks each station needs at midnight to serve all of that day's events.

    Only events with the same timestamp are netted. The net change and min/max balance are pre-aggregated
    per hour and then combined, to avoid sorting a busy station's whole day in a single task.
    """
    day_keys = ["station_id", "day"]
    change = F.sum(when(col("departs"), -1).otherwise(1)).alias("change")
    net_changes = trip_events(trips).groupBy("station_id", "at").agg(change)
    hourly_stats = (
        net_changes.withColumns({"day": col("at").cast("date"), "hour": F.hour("at")})
        .withColumn(
            "balance",
            F.sum("change").over(Window.partitionBy(*day_keys, "hour").orderBy("at")),
        )
        .groupBy(*day_keys, "hour")
        .agg(
            F.sum("change").alias("gain"),
            F.min("balance").alias("lowest"),
            F.max("balance").alias("highest"),
        )
        .withColumn(
            "before",
            F.sum("gain").over(Window.partitionBy(*day_keys).orderBy("hour"))
            - col("gain"),
        )
    )
    return hourly_stats.groupBy(*day_keys).agg(
        expr("greatest(-min(before + lowest), 0) AS bikes_needed"),
        expr("greatest(max(before + highest), 0) AS docks_needed"),
        F.sum("gain").alias("net_gain"),
    )


def pair_flows(network: StationNetwork) -> DataFrame:
    """Build the origin-destination table: trip count, share and rank within the origin, distance and durations."""
    aggregations = [count("*").alias("trips"), F.min("duration_s").alias("min_s")]
    pairs = stage(
        summarize_with_median(
            network.trips, ["src", "dst"], "duration_s", *aggregations
        )
    )
    ranked = number_rows(pairs, ["src"], [desc("trips"), "dst"], "src_rank")
    totals = pairs.frame.groupBy("src").agg(F.sum("trips").alias("src_trips"))
    return network.with_stations(lookup_join(ranked, totals, ["src"])).select(
        "src",
        "dst",
        "trips",
        (col("trips") / col("src_trips")).alias("src_share"),
        col("src_rank").cast("int"),
        "distance_km",
        "min_s",
        col("median").alias("median_s"),
    )


def segment_summary(network: StationNetwork) -> DataFrame:
    """Summarize trips, distance and duration by bike type and rider type, with subtotals and a grand total.

    Trips are pre-aggregated, so distances are computed per station pair and the cube runs on per-origin totals.
    """
    dimensions = ["rideable_type", "member_casual"]
    pairs = network.trips.groupBy(*dimensions, "src", "dst").agg(
        count("*").alias("trips"), F.sum("duration_s").alias("seconds")
    )
    origins = (
        network.with_stations(pairs)
        .groupBy(*dimensions, "src")
        .agg(
            F.sum("trips").alias("trips"),
            F.sum(when(col("src") == col("dst"), col("trips")).otherwise(0)).alias(
                "round_trips"
            ),
            F.sum(col("trips") * col("distance_km")).alias("km"),
            F.sum("seconds").alias("seconds"),
        )
    )
    summary = origins.cube(*dimensions).agg(
        lit(["both", "bike", "rider", "all"])[grouping_id()].alias("level"),
        F.sum("trips").alias("trips"),
        F.sum("round_trips").alias("round_trips"),
        count_distinct("src").alias("start_stations"),
        F.sum("km").alias("total_km"),
        (F.sum("seconds") / F.sum("trips")).alias("mean_s"),
    )
    return summary.select(
        "level",
        *dimensions,
        "trips",
        "round_trips",
        "start_stations",
        "total_km",
        "mean_s",
    )


def monthly_link_changes(trips: DataFrame) -> DataFrame:
    """Return the links added or removed month over month, skipping months without trips."""
    month = trunc(col("started_at").cast("date"), "month").alias("month")
    monthly_links = stage(
        trips.groupBy(month, "src", "dst").agg(count("*").alias("trips"))
    ).frame
    # Both windows have at most one row per calendar month in each partition.
    month_window = Window.orderBy("month")
    link_window = Window.partitionBy("src", "dst").orderBy("month")
    months = (
        monthly_links.select("month")
        .distinct()
        .withColumns(
            {
                "before": lag("month").over(month_window),
                "after": lead("month").over(month_window),
            }
        )
    )

    def is_absent_in(month_col: str, nearest_active_month: Column) -> Column:
        return isnotnull(month_col) & ~nearest_active_month.over(
            link_window
        ).eqNullSafe(col(month_col))

    with_change_months = lookup_join(
        remove_self_loops(monthly_links), months, ["month"]
    ).withColumns(
        {
            "appeared": when(is_absent_in("before", lag("month")), col("month")),
            "vanished": when(is_absent_in("after", lead("month")), col("after")),
        }
    )
    changes = with_change_months.unpivot(
        ["src", "dst", "trips"], ["appeared", "vanished"], "change", "month"
    )
    return changes.where(isnotnull("month")).select(
        "month", "src", "dst", "change", "trips"
    )
