"""In-task assignment of trips to their shortest routes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from milepost.graph.in_task.arrays import OUTPUT_ROWS, expand_ranges
from milepost.graph.in_task.shard import Lanes, Shard
from milepost.graph.in_task.sweep import Steps, FrontierSearch


def load_shard(shard: Shard, tolerance: float) -> Iterator[pa.RecordBatch]:
    """Yield each link's total `trips` and its `through` trips, which exclude those starting at its origin."""
    trips = np.zeros(len(shard.heads))
    through_trips = np.zeros(len(shard.heads))
    search = FrontierSearch(shard)
    for lanes, steps in search:
        tail, head, link = _shortest_path_edges(shard, search, lanes, steps, tolerance)
        route_counts = _accumulate_along_edges(steps.legs == 0, tail, head)
        if np.isinf(route_counts).any():
            raise OverflowError("too many equally short routes to count")
        trips_per_route = _demand_per_step(
            search, lanes, len(route_counts)
        ) / np.maximum(route_counts, 1)
        flow = (
            route_counts[tail]
            * _accumulate_along_edges(trips_per_route, head, tail)[head]
        )
        np.add.at(trips, link, flow)
        np.add.at(through_trips, link, flow * (steps.legs[tail] > 0))
    loads = {
        "origin": shard.links["origin"],
        "dest": shard.links["dest"],
        "trips": trips,
        "through": through_trips,
    }
    yield from pa.table(loads).filter(trips > 0).to_batches(OUTPUT_ROWS)


def _shortest_path_edges(
    shard: Shard, search: FrontierSearch, lanes: Lanes, steps: Steps, tolerance: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (final tail step, final head step, link) indices for the edges in each lane's shortest-path DAG."""
    final_steps = np.flatnonzero(steps.distance == search.best[steps.cell])
    row, link = shard.leaving(steps.city[final_steps])
    tail = final_steps[row]
    cell = lanes.first_cell[steps.lane[tail]] + shard.head_slot[link]
    tail_dist = steps.distance[tail]
    head_dist = search.best[cell]
    head = search.latest[cell]
    is_forward = (head_dist < np.inf) & (
        (tail_dist < head_dist) | ((tail_dist == head_dist) & (tail < head))
    )
    dag_edges = np.flatnonzero(
        is_forward & ((tail_dist + shard.lengths[link]) * (1 - tolerance) <= head_dist)
    )
    return tail[dag_edges], head[dag_edges], link[dag_edges]


def _demand_per_step(
    search: FrontierSearch, lanes: Lanes, num_steps: int
) -> np.ndarray:
    """Return the number of trips that end at each step."""
    if not lanes.has_targets:
        return np.ones(num_steps)
    rows, cells = search.targets(lanes)
    reached = search.best[cells] < np.inf
    return np.bincount(
        search.latest[cells[reached]],
        lanes.requests["trips"].to_numpy()[rows[reached]],
        num_steps,
    )


def _accumulate_along_edges(
    values: np.ndarray, tails: np.ndarray, heads: np.ndarray
) -> np.ndarray:
    """Traverse a DAG in topological order, adding each node's total to its successors."""
    totals = values.astype(float)
    heads = heads[np.argsort(tails, kind="stable")]
    offsets = np.concatenate(
        [[0], np.cumsum(np.bincount(tails, minlength=len(totals)))]
    )
    in_degree = np.bincount(heads, minlength=len(totals))
    ready = np.flatnonzero(in_degree == 0)
    while len(ready):
        row, edge = expand_ranges(offsets[ready], offsets[ready + 1])
        successors = heads[edge]
        np.add.at(totals, successors, totals[ready][row])
        np.subtract.at(in_degree, successors, 1)
        ready = np.sort(successors[in_degree[successors] == 0])
        ready = ready[np.diff(ready, prepend=-1) > 0]
    return totals
