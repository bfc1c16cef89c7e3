"""In-task enumeration of the k shortest loop-free routes between requested pairs."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from milepost.graph.in_task.arrays import OUTPUT_ROWS, slice_by_cost
from milepost.graph.in_task.shard import Shard

# Much larger than the distance equality tolerance, so pruning never drops a route that could win a tie.
TIE_TOLERANCE = 1e-6


class PartialRoutes(NamedTuple):
    """Routes missing the leg after stop index `gap`. `pair` holds pair indices; `stops` has one row per route."""

    pair: np.ndarray
    stops: np.ndarray
    gap: np.ndarray
    distance: np.ndarray


class Routes(NamedTuple):
    """Complete routes with the same number of legs."""

    pair: np.ndarray
    stops: np.ndarray
    distance: np.ndarray

    def within(self, bounds: np.ndarray) -> "Routes":
        """Return the routes within their pair's distance bound, including possible ties."""
        mask = self.distance <= bounds[self.pair] * (1 + TIE_TOLERANCE)
        return Routes(*(values[mask] for values in self))


def find_candidate_routes(
    shard: Shard, choices: int, max_legs: int
) -> Iterator[pa.RecordBatch]:
    """Yield (origin, dest, distance, stops) candidates for each requested pair's `choices` shortest routes."""
    origin, dest = shard.pairs()
    for rows in slice_by_cost(np.minimum(shard.degree(origin), shard.degree(dest)) + 1):
        stops = np.column_stack([origin[rows], dest[rows]])
        pair = np.arange(len(stops))
        seeds = PartialRoutes(pair, stops, np.zeros_like(pair), np.zeros(len(pair)))
        bounds, candidates = np.full(len(pair), np.inf), []
        for routes in _complete_routes(shard, seeds, max_legs, bounds):
            candidates = _prune_candidates(
                [*candidates, routes.within(bounds)], choices, bounds
            )
            if sum(len(routes.pair) for routes in candidates) > OUTPUT_ROWS:
                yield from (
                    _to_record_batch(shard.names, routes) for routes in candidates
                )
                candidates = []
        yield from (_to_record_batch(shard.names, routes) for routes in candidates)


def _complete_routes(
    shard: Shard, routes: PartialRoutes, max_legs: int, bounds: np.ndarray
) -> Iterator[Routes]:
    """Close each gap with a direct link, then recursively expand its lower-degree endpoint within `bounds`."""
    route_idx = np.arange(len(routes.pair))
    legs = routes.stops.shape[1] - 1
    left = routes.stops[route_idx, routes.gap]
    right = routes.stops[route_idx, routes.gap + 1]
    matched, link = shard.between(left, right)
    yield Routes(
        routes.pair[matched],
        routes.stops[matched],
        routes.distance[matched] + shard.lengths[link],
    )
    if legs >= max_legs:
        return
    expand_left = shard.degree(left) <= shard.degree(right)
    frontier = np.where(expand_left, left, right)
    positions = np.arange(legs + 2)
    for rows in slice_by_cost(shard.degree(frontier)):
        parent, link = shard.leaving(frontier[rows])
        parent += rows.start
        new_stop = shard.heads[link]
        distance = routes.distance[parent] + shard.lengths[link]
        is_valid = (distance <= bounds[routes.pair[parent]] * (1 + TIE_TOLERANCE)) & (
            routes.stops[parent].T != new_stop
        ).all(axis=0)
        parent = parent[is_valid]
        new_stop = new_stop[is_valid]
        distance = distance[is_valid]
        gap = routes.gap[parent]
        stops = routes.stops[parent[:, None], positions - (positions > gap[:, None])]
        stops[np.arange(len(new_stop)), gap + 1] = new_stop
        extended = PartialRoutes(
            routes.pair[parent], stops, gap + expand_left[parent], distance
        )
        yield from _complete_routes(shard, extended, max_legs, bounds)


def _prune_candidates(
    candidates: list[Routes], choices: int, bounds: np.ndarray
) -> list[Routes]:
    """Tighten `bounds` in place for pairs with at least `choices` routes, and drop the routes that exceed them."""
    pair = np.concatenate([routes.pair for routes in candidates])
    distance = np.concatenate([routes.distance for routes in candidates])
    order = np.lexsort((distance, pair))
    kth_shortest = order[
        np.arange(len(order)) - np.searchsorted(pair[order], pair[order]) == choices - 1
    ]
    np.minimum.at(bounds, pair[kth_shortest], distance[kth_shortest])
    return [
        remaining
        for routes in candidates
        if len((remaining := routes.within(bounds)).pair)
    ]


def _to_record_batch(names: pa.Array, routes: Routes) -> pa.RecordBatch:
    offsets = pa.array(
        np.arange(len(routes.stops) + 1) * routes.stops.shape[1], pa.int32()
    )
    endpoints = {
        "origin": names.take(routes.stops[:, 0]),
        "dest": names.take(routes.stops[:, -1]),
    }
    stops = pa.ListArray.from_arrays(offsets, names.take(routes.stops.ravel()))
    return pa.record_batch(endpoints | {"distance": routes.distance, "stops": stops})
