"""Tests comparing queries with row-by-row Python reference implementations on the edge-case dataset."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import accumulate, combinations, count, groupby, pairwise
from statistics import fmean, median
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from spokewise.catalog import all_queries
from spokewise.queries.inputs import ANCHOR
from spokewise.sources.tables import SCHEMAS
from tests import brute_force
from tests.support import rows

REFERENCE_IMPLEMENTATIONS = {}


def definition(function):
    """Register a reference implementation that produces the expected rows for the query of the same name."""
    REFERENCE_IMPLEMENTATIONS[function.__name__] = function
    return function


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def rank_top_k(counts, k=None):
    return enumerate(sorted(counts, key=lambda key: (-counts[key], key))[:k], 1)


class Network:
    """In-memory trips, stations and links derived from a list of rides."""

    def __init__(self, rides):
        self.trips = []
        self.sightings = defaultdict(Counter)
        for ride in rides:
            src, dst = ride.start_station_id, ride.end_station_id
            coords = (ride.start_lat, ride.start_lng, ride.end_lat, ride.end_lng)
            if (
                src
                and dst
                and None not in (ride.started_at, ride.ended_at, *coords)
                and math.isfinite(sum(coords))
            ):
                seconds = (ride.ended_at - ride.started_at).total_seconds()
                self.trips.append(
                    SimpleNamespace(**vars(ride), src=src, dst=dst, seconds=seconds)
                )
                self.sightings[src][ride.start_station_name, *coords[:2]] += 1
                self.sightings[dst][ride.end_station_name, *coords[2:]] += 1
        self.stations = {
            station: min(
                counts,
                key=lambda obs: (-counts[obs], obs[0] is None, obs[0] or "", obs[1:]),
            )
            for station, counts in self.sightings.items()
        }
        self.pairs = group_by(self.trips, lambda trip: (trip.src, trip.dst))
        self.links = [
            (src, dst, self.km(src, dst)) for src, dst in self.pairs if src != dst
        ]
        self.hubs = [
            hub for _, hub in rank_top_k(Counter(trip.src for trip in self.trips), 10)
        ]
        self.events = [(trip.src, trip.started_at, -1) for trip in self.trips]
        self.events += [(trip.dst, trip.ended_at, 1) for trip in self.trips]

    def km(self, a, b):
        return brute_force.haversine_km(self.stations[a][1:], self.stations[b][1:])

    def distances(self, origin, links=None):
        return {
            dst: route[0]
            for dst, route in brute_force.find_shortest_routes(
                links or self.links, origin
            ).items()
        }


class Dataset(Network):
    """All tables loaded as lists of rows, with the derived station network and follower graph."""

    def __init__(self, folder):
        for name in SCHEMAS:
            records = pq.read_table(folder / f"{name}.parquet").to_pylist()
            setattr(self, name, [SimpleNamespace(**record) for record in records])
        super().__init__(self.rides)
        self.edges = [(edge.src, edge.dst) for edge in self.follow_edges]
        self.follows = {(src, dst) for src, dst in self.edges if src != dst}
        self.profiles = dict(
            group_by(self.user_profiles, lambda profile: profile.user_id)
        )
        self.ends = {endpoint for edge in self.edges for endpoint in edge}
        self.users = self.ends | self.profiles.keys()
        self.followed = {
            user: {src for src, dst in self.follows if dst == user}
            for user in self.users
        }
        self.watched = [
            user
            for user, profiles in self.profiles.items()
            if min({row.name for row in profiles} - {None}, default=None)
            in {row.name for row in self.watched_names}
        ]


@definition
def hourly_station_balance(data):
    hourly_events = group_by(
        data.events,
        lambda event: (event[0], event[1].replace(minute=0, second=0, microsecond=0)),
    )
    for (station, hour), events in hourly_events.items():
        daily_events = [
            (ts, delta)
            for station_id, ts, delta in data.events
            if (station_id, ts.date()) == (station, hour.date())
        ]
        deltas = [delta for *_, delta in events]
        yield station, hour, deltas.count(-1), deltas.count(1), sum(
            delta for ts, delta in daily_events if ts.hour <= hour.hour
        )


@definition
def station_rebalancing_needs(data):
    for (station, day), events in group_by(
        data.events, lambda event: (event[0], event[1].date())
    ).items():
        balances = [
            sum(delta for _, ts, delta in events if ts <= cutoff)
            for _, cutoff, _ in sorted(events)
        ]
        yield station, day, max(0, -min(balances)), max(0, *balances), balances[-1]


@definition
def station_pair_flows(data):
    for src, departures in group_by(data.trips, lambda trip: trip.src).items():
        for rank, dst in rank_top_k(Counter(trip.dst for trip in departures)):
            durations = [trip.seconds for trip in data.pairs[src, dst]]
            yield src, dst, len(durations), len(durations) / len(
                departures
            ), rank, data.km(src, dst), min(durations), median(durations)


@definition
def rider_segment_summary(data):
    for level, by_bike, by_rider in (
        ("both", 1, 1),
        ("bike", 1, None),
        ("rider", None, 1),
        ("all", None, None),
    ):
        for key, trips in group_by(
            data.trips,
            lambda t: (by_bike and t.rideable_type, by_rider and t.member_casual),
        ).items():
            counts = (
                len(trips),
                sum(trip.src == trip.dst for trip in trips),
                len({trip.src for trip in trips}),
            )
            yield level, *key, *counts, sum(
                data.km(t.src, t.dst) for t in trips
            ), fmean(t.seconds for t in trips)


@definition
def monthly_link_changes(data):
    trips_by_month = group_by(
        data.trips, lambda trip: trip.started_at.date().replace(day=1)
    )
    link_counts = {
        month: Counter((t.src, t.dst) for t in trips if t.src != t.dst)
        for month, trips in trips_by_month.items()
    }
    for prev_month, month in pairwise(sorted(link_counts)):
        for change, present_in, absent_in in (
            ("appeared", month, prev_month),
            ("vanished", prev_month, month),
        ):
            yield from (
                (month, *pair, change, trips)
                for pair, trips in link_counts[present_in].items()
                if pair not in link_counts[absent_in]
            )


@definition
def busiest_stations_per_period(data):
    for period in data.report_periods:
        trips = [
            t
            for t in data.trips
            if t.started_at >= period.period_start and t.ended_at <= period.period_end
        ]
        stations = {endpoint for trip in trips for endpoint in (trip.src, trip.dst)}
        departures = {
            station: sum(trip.src == station for trip in trips) for station in stations
        }
        arrivals = {
            station: sum(trip.dst == station for trip in trips) for station in stations
        }
        for ranking, counts in (("departures", departures), ("arrivals", arrivals)):
            for rank, station in rank_top_k(counts, 10):
                yield period.period_id, ranking, rank, station, departures[
                    station
                ], arrivals[station]


@definition
def station_sighting_conflicts(data):
    for station, counts in data.sightings.items():
        canonical, names = data.stations[station], {name for name, *_ in counts} - {
            None
        }
        max_offset_km = max(
            brute_force.haversine_km(canonical[1:], obs[1:]) for obs in counts
        )
        if len(counts) > 1:
            yield station, canonical[0], len(counts), len(names), counts[
                canonical
            ] / counts.total(), max_offset_km


@definition
def implausible_trips(data):
    for trip in data.trips:
        km = data.km(trip.src, trip.dst)
        speed = km / trip.seconds * 3600 if trip.seconds > 0 else None
        reason = (
            "not_positive"
            if speed is None
            else "too_long" if trip.seconds > 86400 else speed > 50 and "too_fast"
        )
        if reason:
            yield trip.ride_id, trip.started_at, trip.src, trip.dst, trip.seconds, km, speed, reason


@definition
def nearest_neighbors_all_stations(data):
    for station, neighbors in brute_force.build_adjacency(data.pairs).items():
        durations = [
            (t.seconds, neighbor)
            for neighbor in neighbors
            for t in data.trips
            if {t.src, t.dst} == {station, neighbor}
        ]
        yield station, *min(
            (data.km(station, neighbor), neighbor) for neighbor in neighbors
        )[::-1], *min(durations)[::-1]


@definition
def nearest_anchor_by_network(data):
    anchors = {
        request.station_id for request in data.anchor_stations
    } & data.stations.keys()
    anchor_routes = [
        brute_force.find_shortest_routes(data.links, anchor) for anchor in anchors
    ]
    for station in data.stations:
        km, _, path = min(
            (routes[station] for routes in anchor_routes if station in routes),
            default=(None, None, [None]),
        )
        yield station, path[0], km


@definition
def hub_distance_matrix(data):
    for hub in data.hubs:
        hops = brute_force.compute_hop_distances(data.pairs, hub)
        yield from (
            (hub, station, km, hops[station])
            for station, km in data.distances(hub).items()
        )


@definition
def station_closure_impact(data):
    for hub in set(data.hubs) - {ANCHOR}:
        rerouted = data.distances(
            ANCHOR, [link for link in data.links if hub not in link]
        )
        for station, km in data.distances(ANCHOR).items():
            if station != hub and rerouted.get(station) != km:
                yield hub, station, km, rerouted.get(station)


@definition
def anchor_round_trips(data):
    outbound = data.distances(ANCHOR)
    inbound = data.distances(ANCHOR, [(dst, src, km) for src, dst, km in data.links])
    for station in data.stations.keys() - {ANCHOR}:
        direct_km = (
            station in outbound and station in inbound and 2 * data.km(ANCHOR, station)
        )
        detour_ratio = (
            (outbound[station] + inbound[station]) / direct_km if direct_km else None
        )
        yield station, outbound.get(station), inbound.get(station), detour_ratio


@definition
def fastest_routes(data):
    weighted_edges = [
        (t.src, t.dst, (t.ended_at - t.started_at) // timedelta(milliseconds=1))
        for t in data.trips
    ]
    for station, (total_ms, hops, path) in brute_force.find_shortest_routes(
        [e for e in weighted_edges if e[2] > 0], ANCHOR
    ).items():
        if hops:
            yield station, total_ms, hops, " -> ".join(path)


@definition
def anchor_route_load(data):
    leg_counts = Counter(
        leg
        for *_, path in brute_force.find_shortest_routes(data.links, ANCHOR).values()
        for leg in pairwise(path)
    )
    yield from ((*leg, route_count) for leg, route_count in leg_counts.items())


@definition
def distance_changes_after_revisions(data):
    latest = {
        row.ride_id: row
        for row in sorted(
            data.ride_revisions, key=lambda r: (r.revised_at, r.revision_id)
        )
    }
    unchanged = [ride for ride in data.rides if ride.ride_id not in latest]
    revised = Network(
        unchanged + [ride for ride in latest.values() if not ride.is_deleted]
    )
    before = data.distances(ANCHOR)
    after = revised.distances(ANCHOR)
    yield from (
        (station, before.get(station), after.get(station))
        for station in data.stations | revised.stations
    )


@definition
def approx_heavy_station_pairs(data):
    # With so few trips, every pair is a heavy hitter and the error tolerance is less than one trip.
    yield from (
        (*pair, len(trips), len(data.trips)) for pair, trips in data.pairs.items()
    )


@definition
def follower_graph_audit(data):
    yield "users", len(data.users)
    yield "edges", len(data.edges)
    yield "repeated_ids", sum(len(profiles) > 1 for profiles in data.profiles.values())
    yield "conflicting_ids", sum(
        len({(row.name, row.nickname) for row in profiles}) > 1
        for profiles in data.profiles.values()
    )
    yield "missing_profiles", len(data.ends - data.profiles.keys())
    yield "isolated_users", len(data.users - data.ends)
    yield "repeated_edges", len(data.edges) - len(set(data.edges))
    yield "self_loops", sum(src == dst for src, dst in data.edges)


@definition
def follower_degree_distribution(data):
    for endpoint_index, direction in enumerate(("out", "in")):
        degrees = Counter(
            sum(edge[endpoint_index] == user for edge in data.edges)
            for user in data.users
        )
        for degree, user_count in degrees.items():
            yield direction, degree, user_count, fmean(
                other >= degree for other in degrees.elements()
            )


@definition
def mutual_follows(data):
    for user, neighbors in brute_force.build_adjacency(data.edges).items():
        followers = {dst for src, dst in data.follows if src == user}
        followees = data.followed[user]
        yield user, len(followers), len(followees), len(followers & followees), len(
            followers & followees
        ) / len(neighbors)


@definition
def follow_suggestions(data):
    for user, followees in data.followed.items():
        path_counts = Counter(
            candidate
            for followee in followees
            for candidate in data.followed[followee] - followees - {user}
        )
        yield from (
            (user, rank, candidate, path_counts[candidate])
            for rank, candidate in rank_top_k(path_counts, 5)
        )


@definition
def watched_ego_networks(data):
    for user in data.watched:
        ego_vertices = brute_force.build_adjacency(data.edges)[user] | {user}
        yield from (
            (user, *edge, user in edge)
            for edge in data.follows
            if ego_vertices.issuperset(edge)
        )


@definition
def watched_user_reach(data):
    for user in data.watched:
        hops, user_counts = zip(
            *sorted(
                Counter(
                    brute_force.compute_hop_distances(data.edges, user).values()
                ).items()
            )
        )
        yield from (
            (user, *hop_stats)
            for hop_stats in zip(hops, user_counts, accumulate(user_counts))
        )


@definition
def follower_cascade(data):
    adoption_rounds, exposures = dict.fromkeys(data.watched, 0), dict.fromkeys(
        data.watched, 0
    )
    for round_number in count(1):
        round_exposures = {
            user: len(data.followed[user] & adoption_rounds.keys())
            for user in data.users - adoption_rounds.keys()
        }
        exposures |= round_exposures
        new_adopters = [
            user
            for user, exposure in round_exposures.items()
            if 3 * exposure >= max(len(data.followed[user]), 1)
        ]
        adoption_rounds |= dict.fromkeys(new_adopters, round_number)
        if not new_adopters:
            return [
                (user, adoption_rounds.get(user), exposures[user])
                for user in data.users
            ]


@definition
def triplet_subgraph(data):
    for trip in data.trips:
        progress_km = data.km(trip.src, ANCHOR) - data.km(trip.dst, ANCHOR)
        if trip.seconds > 0 and progress_km / trip.seconds * 3600 >= 5:
            yield trip.ride_id, trip.src, trip.dst, trip.started_at, trip.ended_at, progress_km


@definition
def station_backbone(data):
    trip_counts = Counter(tuple(sorted((trip.src, trip.dst))) for trip in data.trips)
    sorted_edges = sorted(
        trip_counts, key=lambda edge: (round(data.km(*edge) * 1e6), edge)
    )
    components, forest = brute_force.union_find(data.stations, sorted_edges)
    yield from (
        (a, b, data.km(a, b), trip_counts[a, b], min(components[a])) for a, b in forest
    )


@definition
def merge_station_aliases(data):
    def get_match_keys(station):
        return {
            (n, text.strip(" ").lower())
            for n, text in enumerate((station, data.stations[station][0] or ""))
        }

    candidate_pairs = [
        (a, b)
        for a, b in combinations(data.stations, 2)
        if any(text for _, text in get_match_keys(a) & get_match_keys(b))
    ]
    groups, _ = brute_force.union_find(
        data.stations, [pair for pair in candidate_pairs if data.km(*pair) <= 0.25]
    )
    departures = Counter(trip.src for trip in data.trips)
    arrivals = Counter(trip.dst for trip in data.trips)
    for station, group in groups.items():
        busiest = min(
            group, key=lambda member: (-departures[member] - arrivals[member], member)
        )
        yield station, busiest, len(group), sum(
            departures[member] for member in group
        ), sum(arrivals[member] for member in group)


@definition
def dockless_hotspots(data):
    endpoints = [
        (ride.start_station_id, ride.start_lat, ride.start_lng, 1)
        for ride in data.rides
    ]
    endpoints += [
        (ride.end_station_id, ride.end_lat, ride.end_lng, 0) for ride in data.rides
    ]
    dockless = [
        endpoint[1:]
        for endpoint in endpoints
        if not endpoint[0] and None not in endpoint[1:]
    ]
    points = [
        (lat, lng, is_start)
        for lat, lng, is_start in dockless
        if abs(lat) <= 90 and abs(lng) <= 180
    ]
    neighbors = {
        a[:2]: [b[:2] for b in points if brute_force.haversine_km(a[:2], b[:2]) <= 0.1]
        for a in points
    }
    core_points = {
        location for location, nearby in neighbors.items() if len(nearby) >= 4
    }
    clusters, _ = brute_force.union_find(
        core_points,
        [(a, b) for a in core_points for b in core_points.intersection(neighbors[a])],
    )

    def assign_cluster(point):
        candidates = [
            (brute_force.haversine_km(point[:2], core), core)
            for core in core_points.intersection(neighbors[point[:2]])
        ]
        return min(clusters[min(candidates)[1]]) if candidates else None

    members = group_by(points, assign_cluster)
    for rank, core in rank_top_k(
        {core: len(cluster_points) for core, cluster_points in members.items() if core}
    ):
        x, y, z = map(
            sum,
            zip(
                *(brute_force.to_unit_vector(lat, lng) for lat, lng, _ in members[core])
            ),
        )
        start_count = sum(is_start for *_, is_start in members[core])
        centroid = math.degrees(math.atan2(z, math.hypot(x, y))), math.degrees(
            math.atan2(y, x)
        )
        yield rank, *centroid, start_count, len(members[core]) - start_count


@definition
def frequent_route_segments(data):
    routes_by_segment = defaultdict(set)
    for route in data.planned_routes:
        stops = [stop for stop, _ in groupby(route.stops or [])]
        for first, last in combinations(range(len(stops)), 2):
            if all(segment := tuple(stops[first : last + 1])):
                routes_by_segment[segment].add(route.route_id)
    subsumed = {
        subsegment
        for parent, ids in routes_by_segment.items()
        for subsegment in (parent[1:], parent[:-1])
        if routes_by_segment.get(subsegment) == ids
    }
    for segment, route_ids in routes_by_segment.items():
        if len(route_ids) >= 3 and segment not in subsumed:
            yield " -> ".join(segment), len(segment), len(route_ids), min(route_ids)


@pytest.fixture(
    scope="module", params=["odd", pytest.param("sf0.01", marks=pytest.mark.exhaustive)]
)
def folder(request, odd_dataset, data_dir):
    return odd_dataset if request.param == "odd" else data_dir / request.param


@pytest.fixture(scope="module")
def data(folder):
    return Dataset(folder)


def test_rebalancing_plan_clears_daily_imbalances_at_near_greedy_cost(
    spark, folder, data
):
    net_flow = defaultdict(Counter)
    for trip in data.trips:
        net_flow[trip.started_at.date()][trip.src] -= 1
        net_flow[trip.started_at.date()][trip.dst] += 1
    greedy_cost = 0
    for surplus, deficit in (
        (+daily_flow, -daily_flow) for daily_flow in net_flow.values()
    ):
        for km, src, dst in sorted(
            (data.km(src, dst), src, dst) for src in surplus for dst in deficit
        ):
            bikes = min(surplus[src], deficit[dst])
            surplus[src], deficit[dst] = surplus[src] - bikes, deficit[dst] - bikes
            greedy_cost += bikes * km
    moves = rows(all_queries()["bike_rebalancing_plan"](spark, str(folder)))
    for day, src, dst, bikes, km in moves:
        assert 0 < bikes <= min(
            net_flow[day][src], -net_flow[day][dst]
        ) and km == pytest.approx(data.km(src, dst))
        net_flow[day].update({src: -bikes, dst: bikes})
    assert not any(
        imbalance
        for daily_flow in net_flow.values()
        for imbalance in daily_flow.values()
    )
    assert sum(bikes * km for *_, bikes, km in moves) <= 1.25 * greedy_cost
