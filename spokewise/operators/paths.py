"""Shortest distances and paths over directed edges with a ``weight``.

All searches relax the out-edges of vertices updated in the previous round (frontier-based Bellman-Ford).
``sources`` holds the distinct ``id`` values to start from. Any additional columns form the search key,
which lets one loop run many independent searches; these columns are included in the result.
Deduplicate parallel edges first, since each one is relaxed separately.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat,
    count_if,
    expr,
    floor,
    isnan,
    isnotnull,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, IntegralType

from spokewise.operators.graph import remove_self_loops
from spokewise.operators.packed_search import search_by_region
from spokewise.operators.propagation import Rule, Steer, propagate, propagation_history
from spokewise.operators.stretches import shortest_path_edges, contract_unbranched_paths
from spokewise.plans.iteration import Progress, Step
from spokewise.plans.joins import lookup_join
from spokewise.plans.ranking import top_k
from spokewise.plans.staging import Staged, stage

# Each edge stores the searches that may not use it as a bitmask in one signed long.
_MAX_BITMASK_SEARCHES = 63


def validate_edges(edges: DataFrame | Staged, **metrics: Column) -> Staged:
    """Stage the edges, dropping self-loops and null weights. Raise on negative or NaN weights."""
    if isinstance(edges, Staged):
        return edges
    weight = col("weight")
    filtered_edges = remove_self_loops(edges).where(weight.isNotNull())
    staged = stage(
        filtered_edges, invalid=count_if((weight < 0) | isnan(weight)), **metrics
    )
    if staged.metrics["invalid"]:
        raise ValueError(
            f"{staged.metrics['invalid']} edges have a negative or NaN weight"
        )
    return staged


def _lanes(sources: DataFrame) -> list[str]:
    return [name for name in sources.columns if name != "id"]


def _lane_struct(sources: DataFrame) -> Column:
    return struct(*_lanes(sources) or [lit(0)]).alias("lane")


def _zero_distance(edges: Staged) -> Column:
    return lit(0).cast(edges.frame.schema["weight"].dataType)


def distance_rule(allowed: Column | None = None) -> Rule:
    """Build a rule that sends ``distance`` plus ``weight`` along ``allowed`` edges and keeps the minimum."""
    candidate_distance = col("distance") + col("weight")
    return Rule(
        candidate_distance if allowed is None else when(allowed, candidate_distance)
    )


def _index_searches(sources: DataFrame) -> tuple[Staged, DataFrame]:
    """Assign a ``search`` id to each search key (``lane``). Return that mapping and the sources joined to it."""
    starts = stage(sources.select("id", _lane_struct(sources))).frame
    searches = stage(
        starts.select("lane")
        .distinct()
        .withColumn("search", monotonically_increasing_id())
    )
    return searches, lookup_join(starts, searches, ["lane"])


def _add_exclusion_masks(
    starts: DataFrame, edges: Staged, searches: Staged, allowed: Column
) -> tuple[DataFrame, Staged]:
    """Assign each of a few searches a ``bit``, and set it in the ``barred`` mask of edges that fail ``allowed``."""
    masked_edges, search_bit = edges.frame.withColumn(
        "barred", lit(0).cast("long")
    ), lit(0).cast("long")
    for bit_index, (lane, search_id) in enumerate(searches.frame.collect()):
        masked_edges = masked_edges.withColumns(
            {name: lit(value) for name, value in lane.asDict().items()}
        )
        masked_edges = masked_edges.withColumn(
            "barred", col("barred") + when(allowed, 0).otherwise(2**bit_index)
        )
        search_bit += when(col("search") == search_id, 2**bit_index).otherwise(0)
    return starts.withColumn("bit", search_bit), edges.shrink(
        lambda _: masked_edges.select("src", "dst", "weight", "barred")
    )


def _should_search_by_region(edges: Staged, layout: DataFrame | None) -> bool:
    return (
        layout is not None
        and not edges.is_small
        and edges.frame.schema["weight"].dataType == DoubleType()
    )


def shortest_distances(
    sources: DataFrame,
    edges: DataFrame | Staged,
    *,
    allowed: Column | None = None,
    max_rounds: int | None = None,
    steer: Steer | None = None,
    resume_from: DataFrame | None = None,
    on_progress: Callable[[Progress], None] = lambda progress: None,
    layout: DataFrame | None = None,
    goals: DataFrame | None = None,
) -> DataFrame:
    """Return the minimum total weight, as ``distance``, to every ``id`` that each search reaches.

    ``allowed`` is a predicate on the search key columns, the current ``distance``, the edge columns
    and any columns added by ``steer`` (see ``propagate``).
    ``resume_from`` is a state passed to ``on_progress`` in an earlier run on the same input.

    ``layout`` maps each ``id`` to ``place``, a locality-preserving sort key. With it, edge tables too large to
    broadcast are searched by region, which gives the same result in far fewer rounds. A region search does not support
    ``max_rounds``, ``steer`` or ``resume_from``, reports no progress, and cannot use the distance in ``allowed``.

    ``goals`` gives each search a maximum distance (``budget``) and a ``goal``: the only ``id`` to return, or null
    for all. It requires a layout with ``x``, ``y`` and ``z`` for every vertex, such that no edge is shorter than the
    Euclidean distance between its endpoints. A search then explores a shrinking ellipse rather than the whole graph.
    """
    edges = validate_edges(edges)
    lanes = _lanes(sources)
    if layout is not None and any(
        option is not None for option in (max_rounds, steer, resume_from)
    ):
        raise ValueError(
            "a search with a layout cannot be limited in rounds, steered or resumed"
        )
    if goals is not None and (layout is None or allowed is not None):
        raise ValueError("goals need a layout, and all edges must be allowed")
    if goals is not None or _should_search_by_region(edges, layout):
        searches, starts = _index_searches(sources)
        if allowed is None or searches.rows <= _MAX_BITMASK_SEARCHES:
            search_edges = edges.select("src", "dst", "weight")
            if allowed is not None:
                starts, search_edges = _add_exclusion_masks(
                    starts, edges, searches, allowed
                )
            if goals is not None:
                starts = starts.join(
                    goals.select(_lane_struct(sources), "goal", "budget"), "lane"
                )
            distances = search_by_region(stage(starts), search_edges, layout)
            return lookup_join(distances, searches, ["search"]).select(
                *(f"lane.`{name}`" for name in lanes), "id", "distance"
            )
    initial_state = (
        sources.withColumn("distance", _zero_distance(edges))
        if resume_from is None
        else resume_from
    )
    rules = {"distance": distance_rule(allowed)}
    return propagate(
        initial_state,
        edges,
        rules,
        lanes=_lanes(sources),
        max_rounds=max_rounds,
        steer=steer,
        on_progress=on_progress,
    ).frame


def distances_and_hops(
    sources: DataFrame, edges: DataFrame, layout: DataFrame | None = None
) -> DataFrame:
    """Return the minimum ``distance`` and, independently, the minimum ``hops`` to every reachable ``id``.

    A ``layout`` speeds up searches on large graphs, as in ``shortest_distances``.
    """
    valid_edges = validate_edges(edges)
    if _should_search_by_region(valid_edges, layout):
        searches, starts = _index_searches(sources)
        starts_per_metric = starts.selectExpr(
            "id",
            "stack(2, 2 * search, false, 2 * search + 1, true) AS (search, counts_hops)",
        )
        distances = search_by_region(
            stage(starts_per_metric), valid_edges.select("src", "dst", "weight"), layout
        )
        pivoted = distances.groupBy(expr("search DIV 2").alias("search"), "id").agg(
            expr("min(distance) FILTER (WHERE search % 2 = 0) AS distance"),
            expr("int(min(distance) FILTER (WHERE search % 2 = 1)) AS hops"),
        )
        lanes = (f"lane.`{name}`" for name in _lanes(sources))
        return lookup_join(pivoted, searches, ["search"]).select(
            *lanes, "id", "distance", "hops"
        )
    initial_state = sources.withColumns(
        {"distance": _zero_distance(valid_edges), "hops": lit(0)}
    )
    rules = {"distance": distance_rule(), "hops": Rule(col("hops") + 1)}
    return propagate(initial_state, valid_edges, rules, lanes=_lanes(sources)).frame


def hop_counts(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the minimum number of edges, as ``hops``, to every reachable ``id``. Weights are not required."""
    initial_state = sources.withColumn("hops", lit(0))
    return propagate(
        initial_state, edges, {"hops": Rule(col("hops") + 1)}, lanes=_lanes(sources)
    ).frame


def distances_by_hop_limit(
    sources: DataFrame, edges: DataFrame, max_hops: int
) -> DataFrame:
    """Return the minimum ``distance`` using at most ``hop_limit`` edges, for each limit from 1 to ``max_hops``."""
    valid_edges = validate_edges(edges)
    initial_state = sources.withColumn("distance", _zero_distance(valid_edges))
    history = propagation_history(
        initial_state,
        valid_edges,
        {"distance": distance_rule()},
        max_hops,
        _lanes(sources),
    )
    return history.withColumnRenamed("round", "hop_limit")


def fixed_point_cost(weight: Column) -> Column:
    """Convert a fractional weight to a positive integer cost, so routes compare without floating-point error.

    The unit is 1e-10. Each edge adds a penalty of 64 units, well above its rounding error, so the route
    with fewer edges is cheaper when two routes have the same length.
    """
    return floor(weight * 1e10 + 0.5) + 64


def _edge_cost(edges: Staged) -> Column:
    weight = col("weight")
    return (
        weight
        if isinstance(edges.frame.schema["weight"].dataType, IntegralType)
        else fixed_point_cost(weight)
    )


def _find_best_routes(
    sources: DataFrame,
    edges: Staged,
    max_rounds: int | None = None,
    prune: Step | None = None,
    *,
    tied: bool = False,
) -> DataFrame:
    """Find the best route to each vertex. If ``tied``, costs are equal and each edge expands to its ``steps`` vertices."""

    def build_route(
        cost: Column, hops: Column, path: Column, distance: Column
    ) -> Column:
        fields = {
            "cost": cost.cast("long"),
            "hops": hops,
            "path": path,
            "distance": distance,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    lanes = _lanes(sources)
    weight = col("weight")
    current = col("route")
    cost, steps = (lit(0), col("steps")) if tied else (_edge_cost(edges), array("dst"))
    initial_state = sources.withColumn(
        "route", build_route(lit(0), lit(0), array("id"), _zero_distance(edges))
    )
    extended = build_route(
        current.cost + cost,
        current.hops + size(steps),
        concat(current.path, steps),
        current.distance + weight,
    )
    result = propagate(
        initial_state,
        edges,
        {"route": Rule(extended)},
        lanes=lanes,
        max_rounds=max_rounds,
        prune=prune,
    )
    return result.frame.select(
        *lanes, "id", "route.distance", "route.hops", "route.path"
    )


def _resolve_tied_routes(sources: DataFrame, path_edges: Staged) -> DataFrame:
    """Select the best routes from the edges of all shortest paths. Ties only need breaking where paths merge."""
    segments, contracted_edges = contract_unbranched_paths(sources, path_edges.frame)
    best_routes = _find_best_routes(
        sources, stage(remove_self_loops(contracted_edges)), tied=True
    ).withColumnRenamed("id", "src")
    return lookup_join(segments, best_routes, ["src"]).selectExpr(
        "dst AS id",
        "distance + weight AS distance",
        "hops + size(steps) AS hops",
        "concat(path, steps) AS path",
    )


def shortest_routes(
    sources: DataFrame,
    edges: DataFrame,
    *,
    max_rounds: int | None = None,
    layout: DataFrame | None = None,
) -> DataFrame:
    """Return ``distance``, ``hops`` and the ``path`` of ids, including both endpoints, for every reachable ``id``.

    Ties are broken by fewest hops, then by the lexicographically smallest path. This ordering also keeps
    routes out of zero-weight cycles. Fractional weights are compared by their ``fixed_point_cost``, so the
    best routes always form a tree.

    With a ``layout`` (see ``shortest_distances``), a single search over a large graph avoids running one round
    per hop, unless ``max_rounds`` is set. The routes are the same, but their weights are summed in a
    different order.
    """
    valid_edges = validate_edges(edges)
    if (
        layout is not None
        and not valid_edges.is_small
        and max_rounds is None
        and not _lanes(sources)
    ):
        path_edges = shortest_path_edges(
            sources, valid_edges, _edge_cost(valid_edges), layout
        )
        if path_edges.metrics["is_exact"]:
            return _resolve_tied_routes(sources, path_edges)
    return _find_best_routes(sources, valid_edges, max_rounds)


def nearest_vertices(origins: DataFrame, edges: DataFrame, k: int) -> DataFrame:
    """Return the routes from each ``id`` in ``origins``, as ``origin``, to its ``k`` nearest other vertices.

    Each search keeps only its top ``k`` vertices plus ties. The result is still exact, because every vertex
    on the path to a nearest vertex is at least as close itself. For the same reason, only the lowest-weight
    edges of each vertex are needed, so high-degree vertices add no extra cost.
    ``edges`` must have one row per vertex pair. ``rank`` starts at 1, with ties broken by the smaller id.
    """
    # Round so that distances differing only by floating-point error compare as equal.
    distance, route_distance, weight = (
        F.round(name, 9) for name in ("distance", "route.distance", "weight")
    )
    candidate_edges = top_k(
        edges.where(isnotnull("weight")), ["src"], [weight], k + 1, keep_ties=True
    )
    routes = _find_best_routes(
        origins.select("id", col("id").alias("origin")),
        validate_edges(candidate_edges.drop("rank")),
        prune=lambda state: top_k(
            state, ["origin"], [route_distance], k + 1, keep_ties=True
        ).drop("rank"),
    )
    return top_k(
        routes.where(col("id") != col("origin")), ["origin"], [distance, "id"], k
    )


def path_legs(path: Column | str) -> Column:
    """Return the consecutive pairs in a non-empty array of ids as an array of (``src``, ``dst``) structs."""
    num_legs = size(path) - 1
    return arrays_zip(
        F.slice(path, 1, num_legs).alias("src"), F.slice(path, 2, num_legs).alias("dst")
    )
