"""Plan nightly bike moves from stations with a surplus to stations with a deficit.

Supply and demand are matched within small 3D grid cells first, and the remainder on progressively coarser,
randomly shifted grids (as in Charikar's quadtree bound on transport cost, 2002). This matches nearby stations
first and avoids an all-pairs comparison of each day's stations.
"""

from __future__ import annotations

from functools import reduce
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from spokewise.operators.spatial import grid_cell
from spokewise.plans.joins import lookup_join
from spokewise.plans.ranking import group_running_total
from spokewise.plans.staging import Staged, stage_table
from spokewise.rides.network import StationNetwork

_INITIAL_CELL_SIDE_KM = 0.25
# Cell size multipliers between grid levels; the larger one applies after a level with no matches.
_GROWTH, _IDLE_GROWTH = 1.5, 4
# Bin size, in bikes, for the range join between supply and demand.
_BLOCK_SIZE = 32
_MATCH_KEYS = ("day", "cube")


def _match_supply_and_demand(imbalances: Staged, side_km: float) -> Staged:
    """Match surpluses to deficits per day and grid cell, up to the smaller of total supply and total demand.

    Each station gets a matched range [``low``, ``high``) of cumulative supply or demand; ``bikes`` is the remainder.
    """
    rng = Random(side_km)
    cell = struct(lit(side_km), grid_cell(side_km, [rng.random() for _ in "xyz"]))
    binned_stations = imbalances.shrink(
        lambda df: df.where("bikes > 0").drop("low", "high").withColumn("cube", cell)
    )
    volume = least(
        *(
            F.sum(when(col("gives") == is_supply, col("bikes")).otherwise(0))
            for is_supply in (True, False)
        )
    )
    cell_volumes = binned_stations.shrink(
        lambda df: df.groupBy(*_MATCH_KEYS)
        .agg(volume.alias("volume"))
        .where("volume > 0")
    )
    running_totals = group_running_total(
        binned_stations, [*_MATCH_KEYS, "gives"], ["lat", "id"], col("bikes"), "through"
    )
    match_limit = coalesce("volume", lit(0))
    cumulative_bikes = col("through")
    low = least(cumulative_bikes - col("bikes"), match_limit)
    high = least(cumulative_bikes, match_limit)
    allocations = lookup_join(
        running_totals, cell_volumes, _MATCH_KEYS, "left"
    ).withColumns({"low": low, "high": high, "bikes": col("bikes") - (high - low)})
    return stage_table(
        allocations.drop("volume", "through"),
        left=F.sum("bikes"),
        traded=expr("sum(high - low)"),
    )


def plan_moves(network: StationNetwork) -> DataFrame:
    """Compute the ``bikes`` to move from ``src`` to ``dst`` per ``day`` to restore each station's starting inventory."""
    changes = network.trips.selectExpr(
        "date(started_at) AS day", "stack(2, src, -1, dst, 1) AS (id, change)"
    )
    net_changes = (
        changes.groupBy("day", "id")
        .agg(F.sum("change").alias("surplus"))
        .where("surplus != 0")
    )
    stations = lookup_join(
        net_changes, network.stations.select("id", "lat", "lng"), ["id"]
    )
    imbalances = stations.selectExpr(
        "day", "id", "lat", "lng", "surplus > 0 AS gives", "abs(surplus) AS bikes"
    )
    levels = [_match_supply_and_demand(stage_table(imbalances), _INITIAL_CELL_SIDE_KM)]
    side_km = _INITIAL_CELL_SIDE_KM
    while levels[-1].metrics["left"]:
        side_km *= _GROWTH if levels[-1].metrics["traded"] else _IDLE_GROWTH
        levels.append(_match_supply_and_demand(levels[-1], side_km))

    block_ids = expr(
        f"explode(sequence(low DIV {_BLOCK_SIZE}, (high - 1) DIV {_BLOCK_SIZE}))"
    )
    allocations = (
        reduce(Staged.union, levels)
        .frame.where("high > low")
        .withColumn("block", block_ids)
    )
    clipped_bounds = (
        f"greatest(low, block * {_BLOCK_SIZE}) AS given_low",
        f"least(high, (block + 1) * {_BLOCK_SIZE}) AS given_high",
    )
    supply = allocations.where("gives").selectExpr(
        *_MATCH_KEYS, "block", "id AS src", *clipped_bounds
    )
    demand = allocations.where("NOT gives").selectExpr(
        *_MATCH_KEYS, "block", "id AS dst", "low", "high"
    )
    overlap = least("high", "given_high") - greatest("low", "given_low")
    pairs = supply.join(demand, [*_MATCH_KEYS, "block"]).where(overlap > 0)
    moves = pairs.groupBy("day", "src", "dst").agg(F.sum(overlap).alias("bikes"))
    return network.with_stations(moves).select(
        "day", "src", "dst", "bikes", "distance_km"
    )
