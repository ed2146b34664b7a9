"""Brute-force reference implementations used to verify the Spark graph algorithms."""

from __future__ import annotations

import heapq
import math
import random
from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np


def make_edge_case_graph(
    seed: int, size: int = 40
) -> tuple[list[int], list[tuple[int, int]]]:
    """Build a sparse random graph with a hub, duplicates, self-loops, a cycle, a chain, extreme IDs and isolates."""
    rng = random.Random(seed)
    edges = [(rng.randrange(size), rng.randrange(size)) for _ in range(2 * size)]
    edges += (
        [(7, dst) for dst in range(0, size, 2)] + [(7, 8)] * size + [(3, 3), (300, 300)]
    )
    edges += [
        (100, 101),
        (101, 102),
        (102, 100),
        (102, 103),
        (200, 201),
        (201, 202),
        (202, 203),
        (200, 203),
    ]
    edges += [(-(2**63), 2**63 - 1)]
    return sorted({vertex for edge in edges for vertex in edge} | {400, 401}), edges


def build_adjacency(edges: Iterable[tuple]) -> dict:
    """Map each vertex to its set of neighbours, ignoring edge direction and self-loops."""
    neighbors = defaultdict(set)
    for src, dst in edges:
        if src != dst:
            neighbors[src].add(dst)
            neighbors[dst].add(src)
    return neighbors


def find_shortest_routes(edges: Iterable[tuple], source: object) -> dict:
    """Return the minimum (distance, hops, path) to each reachable vertex using Dijkstra's algorithm."""
    outgoing = defaultdict(list)
    for src, dst, weight in edges:
        outgoing[src].append((dst, weight))
    settled, queue = {}, [(0, 0, [source])]
    while queue:
        distance, hops, path = heapq.heappop(queue)
        if path[-1] not in settled:
            settled[path[-1]] = (distance, hops, path)
            for dst, weight in outgoing[path[-1]]:
                heapq.heappush(queue, (distance + weight, hops + 1, [*path, dst]))
    return settled


def compute_hop_distances(edges: Iterable[tuple], source: object) -> dict:
    """Return the minimum hop count to each reachable vertex."""
    return {
        vertex: route[1]
        for vertex, route in find_shortest_routes(
            [(*edge, 1) for edge in edges], source
        ).items()
    }


def count_routes_through_vertices(edges: list[tuple], vertices: Iterable) -> Counter:
    """Count the shortest paths, one per pair of endpoints, that pass through each vertex."""
    routes = (
        route
        for source in vertices
        for route in find_shortest_routes(edges, source).values()
    )
    return Counter(vertex for _, _, path in routes for vertex in path[1:-1])


def pagerank(vertices: list, edges: Iterable[tuple], damping: float = 0.85) -> dict:
    """Compute weighted PageRank by power iteration, with enough iterations to converge."""
    index = {vertex: i for i, vertex in enumerate(vertices)}
    size = len(vertices)
    src, dst, weight = np.array(
        [(index[a], index[b], weight) for a, b, weight in edges]
    ).T
    transition_probs = damping * weight / np.bincount(src, weight, size)[src]
    scores = np.full(size, 1 / size)
    for _ in range(300):
        contributions = np.bincount(dst, scores[src] * transition_probs, size)
        scores = contributions + (1 - contributions.sum()) / size
    return dict(zip(vertices, scores))


def core_numbers(vertices: Iterable, edges: Iterable[tuple]) -> dict:
    """Compute core numbers by repeatedly removing vertices of degree at most k, for k = 0, 1, ..."""
    neighbors, remaining, cores, k = build_adjacency(edges), set(vertices), {}, 0
    while remaining:
        while low_degree := {
            vertex for vertex in remaining if len(neighbors[vertex] & remaining) <= k
        }:
            cores |= dict.fromkeys(low_degree, k)
            remaining -= low_degree
        k += 1
    return cores


def compute_longest_walks(vertices: Iterable, edges: Iterable[tuple]) -> dict:
    """Return the length of the longest walk from each vertex, or None if the vertex can reach a cycle."""
    successors, longest = defaultdict(set), {}
    for src, dst in edges:
        successors[src].add(dst)
    while ready := [
        v for v in vertices if v not in longest and successors[v] <= longest.keys()
    ]:
        longest |= {
            v: max((longest[w] + 1 for w in successors[v]), default=0) for v in ready
        }
    return {vertex: longest.get(vertex) for vertex in vertices}


def _compute_weights(edges: Iterable[tuple]) -> dict:
    weights = defaultdict(Counter)
    for src, dst, weight in edges:
        weights[src][dst] += weight
        weights[dst][src] += weight
    return weights


def modularity(edges: list[tuple], communities: dict) -> float:
    """Compute the weighted modularity of a community assignment. Assumes no self-loops."""
    total_weight = sum(weight for *_, weight in edges)
    volumes = Counter()
    for vertex, neighbor_weights in _compute_weights(edges).items():
        volumes[communities[vertex]] += neighbor_weights.total()
    internal_weight = sum(
        weight for src, dst, weight in edges if communities[src] == communities[dst]
    )
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


def louvain(edges: list[tuple]) -> dict:
    """Detect communities with the sequential Louvain method."""
    weights = _compute_weights(edges)
    communities = {v: v for v in weights}
    degrees = {v: neighbor_weights.total() for v, neighbor_weights in weights.items()}
    volumes = dict(degrees)
    total_volume = sum(degrees.values())
    moved = True
    while moved:
        moved = False
        for vertex, neighbor_weights in weights.items():
            volumes[communities[vertex]] -= degrees[vertex]
            community_weights = Counter({communities[vertex]: 0})
            for neighbor in sorted(neighbor_weights.keys() - {vertex}):
                community_weights[communities[neighbor]] += neighbor_weights[neighbor]
            best = max(
                community_weights,
                key=lambda c: community_weights[c] * total_volume
                - degrees[vertex] * volumes[c],
            )
            moved |= best != communities[vertex]
            communities[vertex] = best
            volumes[best] += degrees[vertex]
    if len(set(communities.values())) == len(communities):
        return communities
    parent_communities = louvain(
        [(communities[src], communities[dst], weight) for src, dst, weight in edges]
    )
    return {vertex: parent_communities[communities[vertex]] for vertex in communities}


def union_find(items: Iterable, edges: Iterable[tuple]) -> tuple[dict, list[tuple]]:
    """Return each item's connected component and the edges that merged two components, in input order."""
    components = {item: {item} for item in items}
    forest_edges = []
    for a, b in edges:
        if components[a] is not components[b]:
            forest_edges.append((a, b))
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components, forest_edges


def to_unit_vector(lat: float, lng: float) -> tuple[float, float, float]:
    """Convert a latitude and longitude to a 3D unit vector."""
    lat, lng = math.radians(lat), math.radians(lng)
    return math.cos(lat) * math.cos(lng), math.cos(lat) * math.sin(lng), math.sin(lat)


def haversine_km(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Compute the great-circle distance between two (lat, lng) pairs from their chord length."""
    return (
        2
        * 6371
        * math.asin(min(math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2, 1))
    )
