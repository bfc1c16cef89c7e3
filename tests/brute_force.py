"""Brute-force reference implementations of the graph algorithms, used to verify the library's results."""

import heapq
import math
from collections import defaultdict
from functools import lru_cache


def min_edge_distances(rows, directed=False, keep=lambda origin, dest, distance: True):
    """Return {(origin, dest): minimum distance} over rows with non-null endpoints and a finite distance."""
    min_distances = {}
    for origin, dest, distance in rows:
        if (
            None not in (origin, dest, distance)
            and math.isfinite(distance)
            and keep(origin, dest, distance)
        ):
            for pair in (
                [(origin, dest)] if directed else [(origin, dest), (dest, origin)]
            ):
                min_distances[pair] = min(distance, min_distances.get(pair, math.inf))
    return min_distances


def links(rows, directed=False):
    return min_edge_distances(
        rows, directed, lambda origin, dest, distance: origin != dest and distance >= 0
    )


def cities(edges):
    return sorted({city for pair in edges for city in pair})


def build_adjacency(edges):
    adjacency = defaultdict(dict)
    for (origin, dest), distance in edges.items():
        adjacency[origin][dest] = distance
    return adjacency


def single_source_distances(
    adjacency, start, combine=lambda total, weight: total + weight
):
    distances, queue = {}, [(0.0, start)]
    while queue:
        total, city = heapq.heappop(queue)
        if city not in distances:
            distances[city] = total
            for neighbour, weight in adjacency[city].items():
                if neighbour not in distances:
                    heapq.heappush(queue, (combine(total, weight), neighbour))
    return distances


def all_pairs_distances(edges, **options):
    """Return {origin: {dest: distance}}, including a zero distance from each city to itself."""
    return _all_pairs_distances(frozenset(edges.items()), **options)


@lru_cache(maxsize=4)
def _all_pairs_distances(items, **options):
    adjacency = build_adjacency(dict(items))
    return {
        city: single_source_distances(adjacency, city, **options)
        for city in cities(dict(items))
    }


def shortest(edges, **options):
    return {
        (a, b): total
        for a, reachable in all_pairs_distances(edges, **options).items()
        for b, total in reachable.items()
        if a != b
    }


def exact_hop_distances(edges, num_hops):
    walks, adjacency = dict(edges), build_adjacency(edges)
    for _ in range(num_hops - 1):
        extended_walks = [
            (a, c, total + weight)
            for (a, b), total in walks.items()
            for c, weight in adjacency[b].items()
        ]
        walks = min_edge_distances(extended_walks, directed=True)
    return walks


def within(edges, max_hops):
    all_walks = [
        (*pair, total)
        for num_hops in range(1, max_hops + 1)
        for pair, total in exact_hop_distances(edges, num_hops).items()
    ]
    return min_edge_distances(all_walks, directed=True)


def without_self_pairs(distances):
    return {(a, b): total for (a, b), total in distances.items() if a != b}


def enumerate_simple_paths(edges, origin, dest, max_hops=math.inf):
    """Yield (total distance, path) for every path from `origin` to `dest` with no repeated city."""
    adjacency = build_adjacency(edges)
    stack = [(0.0, [origin])]
    while stack:
        total, path = stack.pop()
        if path[-1] == dest:
            yield total, path
        elif len(path) <= max_hops:
            stack += [
                (total + weight, [*path, c])
                for c, weight in adjacency[path[-1]].items()
                if c not in path
            ]


def enumerate_shortest_paths(adjacency, distances, dest):
    """Return every shortest path to `dest`, given the `distances` from the origin. Edge weights must be positive."""
    if distances[dest] == 0:
        return [[dest]]
    totals = {
        city: distances[city] + weight for city, weight in adjacency[dest].items()
    }
    predecessors = [
        city
        for city, total in totals.items()
        if math.isclose(total, distances[dest], rel_tol=1e-12)
    ]
    return [
        [*path, dest]
        for city in predecessors
        for path in enumerate_shortest_paths(adjacency, distances, city)
    ]


def compute_traffic_load(edges, trips):
    """Return the load per intermediate city and per link, splitting each (origin, dest) trip evenly over its shortest paths."""
    adjacency = build_adjacency(edges)
    distances = all_pairs_distances(edges)
    city_load = dict.fromkeys(distances, 0.0)
    link_load = {pair: 0.0 for pair in edges if pair[0] < pair[1]}
    for origin, dest in trips:
        if dest in distances.get(origin, {}):
            paths = enumerate_shortest_paths(adjacency, distances[origin], dest)
            for path in paths:
                for city in path[1:-1]:
                    city_load[city] += 1 / len(paths)
                for pair in zip(path, path[1:]):
                    link_load[min(pair), max(pair)] += 1 / len(paths)
    return city_load, link_load


def find_bridges(edges):
    adjacency, bridges = build_adjacency(edges), {}
    for a, b in [pair for pair in edges if pair[0] < pair[1]]:
        del adjacency[a][b], adjacency[b][a]
        if b not in (component := single_source_distances(adjacency, a)):
            bridges[a, b] = len(component), len(single_source_distances(adjacency, b))
        adjacency[a][b] = adjacency[b][a] = edges[a, b]
    return bridges


def greedy_spanner(edges, stretch):
    """Build a greedy spanner, shortest edges first. If `stretch` is None, return the minimum spanning forest."""
    adjacency, spanner_edges = defaultdict(dict), {}
    for distance, a, b in sorted(
        (distance, a, b) for (a, b), distance in edges.items() if a < b
    ):
        detour = single_source_distances(adjacency, a).get(b)
        if detour is None or (stretch is not None and detour > stretch * distance):
            spanner_edges[a, b] = adjacency[a][b] = adjacency[b][a] = distance
    return spanner_edges


def greedy_site_cost(edges, num_sites):
    distances, cost = all_pairs_distances(edges), 0.0
    for component in {tuple(sorted(reachable)) for reachable in distances.values()}:
        site_distances = dict.fromkeys(component, math.inf)
        for _ in range(num_sites):
            options = [
                {
                    city: min(site_distances[city], distances[site][city])
                    for city in component
                }
                for site in component
            ]
            site_distances = min(options, key=lambda option: sum(option.values()))
        cost += sum(site_distances.values())
    return cost


def name_hash(name):
    encoded, hash_value = name.encode("utf-16-be"), 0
    for index in range(0, len(encoded), 2):
        hash_value = (
            31 * hash_value + int.from_bytes(encoded[index : index + 2])
        ) % 2**32
    return hash_value - 2**32 if hash_value >= 2**31 else hash_value
