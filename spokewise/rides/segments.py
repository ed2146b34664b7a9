"""Frequent segment mining: contiguous stop sequences, of any length, shared by saved routes.

The maximum segment length doubles on each pass. A segment is identified by a hash of the two overlapping
blocks from the previous pass that cover it, and is counted only if every block it contains was frequent.
The cost of a long route is therefore linear in its stops, except for the parts shared with other routes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    get,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from spokewise.functions.text import format_route
from spokewise.plans.joins import lookup_join
from spokewise.plans.staging import Staged, stage


def _filter_frequent_segments(candidates: DataFrame, min_routes: int) -> Staged:
    """Return the first occurrence and ``routes`` count of each segment found in at least ``min_routes`` routes."""
    first_occurrence = F.min(
        struct(
            *(
                column
                for column in candidates.columns
                if column not in ("name", "copies")
            )
        )
    )
    per_route = candidates.groupBy("name", "route_id", "copies").agg(
        first_occurrence.alias("first")
    )
    counts = per_route.groupBy("name").agg(
        F.sum("copies").alias("routes"), F.min("first").alias("first")
    )
    return stage(
        counts.where(col("routes") >= min_routes).select("name", "routes", "first.*")
    )


def _extend_segments(blocks: DataFrame, width: int) -> DataFrame:
    """Generate candidates of up to ``2 * width`` stops; ``parts`` holds their two subsegments one stop shorter."""
    route_window = Window.partitionBy("route_id").orderBy("start")
    runs = (
        blocks.withColumn("run", col("start") - row_number().over(route_window))
        .groupBy("route_id", "copies", "run")
        .agg(
            F.min("start").alias("run_start"),
            sort_array(collect_list(struct("start", "name"))).alias("blocks"),
        )
        .where(size("blocks") > 1)
    )
    offset = col("at")
    extra = col("extra")
    last = size("blocks") - 1

    def hash_segment(offset: Column, extra: Column) -> Column:
        head = col("blocks")[offset]["name"]
        tail = col("blocks")[offset + extra]["name"]
        return when(extra == 0, head).otherwise(xxhash64(head, tail, extra))

    starts = runs.withColumn("at", explode(sequence(lit(0), last - 1)))
    return starts.withColumn(
        "extra", explode(sequence(lit(1), least(lit(width), last - offset)))
    ).select(
        "route_id",
        (col("run_start") + offset).alias("start"),
        (extra + width).alias("stop_count"),
        array(
            hash_segment(offset, extra - 1), hash_segment(offset + 1, extra - 1)
        ).alias("parts"),
        hash_segment(offset, extra).alias("name"),
        "copies",
    )


def frequent_segments(routes: DataFrame, min_routes: int = 3) -> DataFrame:
    """Return the closed segments of two or more stops that occur in at least ``min_routes`` routes.

    A segment is closed if no longer segment containing it occurs in as many routes. Consecutive duplicate
    stops are collapsed, and segments never span a null or empty stop.
    """
    deduped = F.filter(
        "stops", lambda stop, index: ~stop.eqNullSafe(get("stops", index - 1))
    ).alias("stops")
    paths = stage(
        routes.groupBy(deduped).agg(
            F.min("route_id").alias("route_id"), count("*").alias("copies")
        )
    )
    stops = paths.frame.select(
        "route_id", "copies", posexplode("stops").alias("start", "stop")
    ).where("stop != ''")
    blocks = stops.withColumn("name", xxhash64("stop"))
    width = 1
    levels = []
    while not levels or levels[-1].rows:
        segments = stage(_extend_segments(blocks, width)).frame
        levels.append(_filter_frequent_segments(segments, min_routes))
        width *= 2
        blocks = lookup_join(
            segments.where(col("stop_count") == width),
            levels[-1].select("name"),
            ["name"],
            "semi",
        )

    frequent = reduce(Staged.union, levels).frame
    subsegments = frequent.select(explode("parts").alias("name"), "routes").distinct()
    closed = lookup_join(
        frequent.join(subsegments, ["name", "routes"], "anti"), paths, ["route_id"]
    )
    segment = format_route(F.slice("stops", col("start") + 1, col("stop_count"))).alias(
        "segment"
    )
    return closed.select(
        segment, "stop_count", "routes", col("route_id").alias("first_route_id")
    )
