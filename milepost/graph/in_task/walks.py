"""In-task extension of walks by a fixed number of legs. Edge weights may be negative."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from milepost.graph.in_task.arrays import OUTPUT_ROWS
from milepost.graph.in_task.shard import Lanes, Shard


class Walks(NamedTuple):
    """Parallel arrays describing walks from the source of a `lane` to a `city`."""

    lane: np.ndarray
    city: np.ndarray
    distance: np.ndarray


def extend_walks(shard: Shard, times: int) -> Iterator[pa.RecordBatch]:
    """Extend each request by exactly `times` links and yield the shortest (origin, dest, distance) per pair."""
    for lanes in shard.batches():
        walks = Walks(lanes.lane, lanes.city, lanes.requests["distance"].to_numpy())
        for _ in range(times):
            walks = _shortest_per_city(shard, lanes, _onward(shard, walks))
        yield from _to_record_batches(shard, lanes, walks)


def walks_over_marked(shard: Shard) -> Iterator[pa.RecordBatch]:
    """Yield the shortest walk per pair that has at most three links and includes a `marked` link.

    Output rows are (origin, dest, distance) with origin < dest. Links are undirected, and each request
    starts at its source. A walk with no marked link is only extended by a second link that leads to one,
    so hubs are expanded only for walks that can qualify.
    """
    marked_links = np.flatnonzero(shard.links["marked"].to_numpy())
    links_to_marked = np.flatnonzero(np.isin(shard.heads, shard.heads[marked_links]))
    for lanes in shard.batches():
        starts = Walks(lanes.lane, lanes.city, np.zeros(len(lanes.lane)))
        first_legs = _onward(shard, starts)
        within_one = _onward(shard, starts, marked_links)
        within_two = _shortest_per_city(
            shard,
            lanes,
            within_one,
            _onward(shard, within_one),
            _onward(shard, first_legs, marked_links),
        )
        prefixes = _shortest_per_city(
            shard, lanes, _onward(shard, first_legs, links_to_marked)
        )
        within_three = _shortest_per_city(
            shard,
            lanes,
            within_two,
            _onward(shard, within_two),
            _onward(shard, prefixes, marked_links),
        )
        is_forward = lanes.city[within_three.lane] < within_three.city
        yield from _to_record_batches(
            shard, lanes, Walks(*(values[is_forward] for values in within_three))
        )


def _onward(
    shard: Shard, walks: Walks, link_indices: np.ndarray | None = None
) -> Walks:
    """Extend each walk along every outgoing link, optionally restricted to the sorted `link_indices`."""
    walk_idx, link_idx = (
        shard.leaving(walks.city)
        if link_indices is None
        else shard.leaving_among(walks.city, link_indices)
    )
    return Walks(
        walks.lane[walk_idx],
        shard.heads[link_idx],
        walks.distance[walk_idx] + shard.lengths[link_idx],
    )


def _shortest_per_city(shard: Shard, lanes: Lanes, *candidates: Walks) -> Walks:
    """Return the minimum distance per lane and city. Adding zero normalizes -0.0, which ties with 0.0."""
    lane, city, distance = map(np.concatenate, zip(*candidates))
    min_distance = np.empty(shard.most_cells)
    last_position = np.empty(shard.most_cells, dtype=np.int64)
    cell = lanes.first_cell[lane] + shard.slot[city]
    positions = np.arange(len(lane))
    min_distance[cell], last_position[cell] = np.inf, positions
    np.minimum.at(min_distance, cell, distance)
    unique_idx = np.flatnonzero(last_position[cell] == positions)
    return Walks(
        lane[unique_idx], city[unique_idx], min_distance[cell[unique_idx]] + 0.0
    )


def _to_record_batches(
    shard: Shard, lanes: Lanes, walks: Walks
) -> Iterator[pa.RecordBatch]:
    source_order = np.argsort(walks.lane, kind="stable")
    for offset in range(0, len(source_order), OUTPUT_ROWS):
        lane, city, distance = (
            values[source_order[offset : offset + OUTPUT_ROWS]] for values in walks
        )
        endpoints = {"origin": lanes.sources.take(lane), "dest": shard.names.take(city)}
        yield pa.record_batch(endpoints | {"distance": distance})
