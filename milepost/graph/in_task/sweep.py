"""In-task shortest-path search. Applies the same rules at each leg as the iterative join-based search."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from milepost.graph.in_task.arrays import OUTPUT_ROWS, slice_by_cost
from milepost.graph.in_task.shard import Lanes, Shard

# The remaining distance budget is computed by subtraction, so it is padded to absorb rounding error.
BOUND_TOLERANCE = 1e-9

# Only these columns require the search to retain its full step history.
STEP_DERIVED_COLUMNS = {"before", "until", "shortest", "previous", "stops"}


class Steps(NamedTuple):
    """Routes that improved their cell's best distance. `parent` is the index of the step that each extends."""

    lane: np.ndarray
    city: np.ndarray
    cell: np.ndarray
    distance: np.ndarray
    parent: np.ndarray
    shadowed: np.ndarray
    legs: np.ndarray | None = None
    before: np.ndarray | None = None

    def take(self, rows: np.ndarray | slice) -> "Steps":
        """Return the steps at `rows`."""
        return Steps(*(values[rows] for values in self if values is not None))


class FrontierSearch:
    """Shortest-path search that extends newly improved routes one leg at a time, vectorized over a batch of lanes."""

    def __init__(self, shard: Shard, max_legs: int | None = None, shadow: bool = False):
        self._shard = shard
        self._max_legs = max_legs
        self._shadow = shadow
        self.best = np.full(shard.most_cells, np.inf)
        self.latest = np.zeros(shard.most_cells, dtype=np.int64)

    def __iter__(self) -> Iterator[tuple[Lanes, Steps]]:
        """Yield each batch with all its steps. `best` and `latest` hold each cell's distance and step until the next batch."""
        for lanes in self._shard.batches():
            steps = Steps(*map(np.concatenate, zip(*self._waves(lanes))))
            yield lanes, steps
            self.best[steps.cell] = np.inf

    def settled(self) -> Iterator[tuple[Lanes, dict]]:
        """Yield the columns of each batch's final routes in chunks, without keeping superseded routes in memory."""
        city, legs, shadowed = (
            np.empty(len(self.best), dtype=dtype)
            for dtype in (np.int32, np.int32, bool)
        )
        for lanes in self._shard.batches():
            for frontier in self._waves(lanes):
                city[frontier.cell], legs[frontier.cell], shadowed[frontier.cell] = (
                    frontier.city,
                    frontier.legs,
                    frontier.shadowed,
                )
            reached = np.flatnonzero(self.best < np.inf)
            output_cells = reached[~shadowed[reached]]
            if lanes.has_targets:
                output_cells = output_cells[
                    np.isin(output_cells, self.targets(lanes)[1], kind="table")
                ]
            for start in range(0, len(output_cells), OUTPUT_ROWS):
                cell = output_cells[start : start + OUTPUT_ROWS]
                lane = np.searchsorted(lanes.first_cell, cell, side="right") - 1
                yield lanes, {
                    "lane": lane,
                    "city": city[cell],
                    "distance": self.best[cell],
                    "legs": legs[cell],
                }
            self.best[reached] = np.inf

    def targets(self, lanes: Lanes) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and cells of the target requests, which have no starting distance."""
        rows = np.flatnonzero(lanes.requests["distance"].is_null().to_numpy())
        return (
            rows,
            lanes.first_cell[lanes.lane[rows]] + self._shard.slot[lanes.city[rows]],
        )

    def _waves(self, lanes: Lanes) -> Iterator[Steps]:
        cell = lanes.first_cell[lanes.lane] + self._shard.slot[lanes.city]
        distance = lanes.requests["distance"].to_numpy()
        seeds = Steps(
            lanes.lane,
            lanes.city,
            cell,
            distance,
            np.full(len(cell), -1),
            np.zeros(len(cell), dtype=bool),
        )
        compute_bounds = self._bounds(lanes)
        max_rank = lanes.limit("max_rank")
        legs = 0
        first_step = 0
        frontier = self._keep_best(seeds.take(distance < np.inf), legs, first_step)
        yield frontier
        while len(frontier.cell) and legs != self._max_legs:
            legs = legs + 1
            next_step = first_step + len(frontier.cell)
            chunks = self._advance(
                lanes, frontier, legs, first_step, compute_bounds(frontier), max_rank
            )
            frontier = Steps(*map(np.concatenate, zip(*chunks)))
            first_step = next_step
            yield frontier

    def _advance(
        self,
        lanes: Lanes,
        frontier: Steps,
        legs: int,
        first_step: int,
        bound: np.ndarray,
        max_rank: np.ndarray,
    ) -> Iterator[Steps]:
        """Yield the next frontier a few lanes at a time, because candidate links far outnumber the routes retained."""
        next_step = first_step + len(frontier.cell)
        for lane_slice in slice_by_cost(
            np.bincount(frontier.lane, self._shard.degree(frontier.city))
        ):
            rows = slice(
                *np.searchsorted(frontier.lane, [lane_slice.start, lane_slice.stop])
            )
            candidates = self._extend(
                lanes, frontier.take(rows), first_step + rows.start, bound, max_rank
            )
            chunk = self._keep_best(candidates, legs, next_step)
            next_step += len(chunk.cell)
            yield chunk

    def _bounds(self, lanes: Lanes) -> Callable[[Steps], np.ndarray]:
        """Return a function that computes per-lane distance bounds for pruning. Call it on each frontier in order."""
        radius, (target_rows, target_cells) = lanes.limit("radius"), self.targets(lanes)
        has_targets = lanes.has_targets
        max_unshadowed = np.full(len(radius), -np.inf)

        def compute_bounds(frontier: Steps) -> np.ndarray:
            if has_targets:
                return np.minimum(
                    radius,
                    lanes.maximum(lanes.lane[target_rows], self.best[target_cells]),
                )
            if self._shadow:
                frontier_max = lanes.maximum(
                    frontier.lane[~frontier.shadowed],
                    frontier.distance[~frontier.shadowed],
                )
                np.maximum(max_unshadowed, frontier_max, out=max_unshadowed)
                return np.where(frontier_max > -np.inf, radius, max_unshadowed)
            return radius

        return compute_bounds

    def _extend(
        self,
        lanes: Lanes,
        frontier: Steps,
        first_step: int,
        bound: np.ndarray,
        max_rank: np.ndarray,
    ) -> Steps:
        """Extend `frontier` by one leg and return the allowed routes that improve their cell's best distance."""
        shard = self._shard
        parent, link = shard.leaving(
            frontier.city,
            room=bound[frontier.lane] * (1 + BOUND_TOLERANCE) - frontier.distance,
        )
        cell = lanes.first_cell[frontier.lane][parent] + shard.head_slot[link]
        distance = frontier.distance[parent] + shard.lengths[link]
        improved = np.flatnonzero(distance < self.best[cell])
        parent = parent[improved]
        link = link[improved]
        cell = cell[improved]
        distance = distance[improved]
        lane = frontier.lane[parent]
        shadowed = frontier.shadowed[parent]
        if shard.ranks is not None:
            shadowed |= shard.ranks[link] > max_rank[lane]
        is_allowed = (distance <= bound[lane]) & (self._shadow | ~shadowed)
        candidates = Steps(
            lane, shard.heads[link], cell, distance, parent + first_step, shadowed
        )
        return candidates if is_allowed.all() else candidates.take(is_allowed)

    def _keep_best(self, candidates: Steps, legs: int, first_step: int) -> Steps:
        """Keep the shortest candidate per cell, preferring shadowed ones on ties, and index them from `first_step`."""
        cell = candidates.cell
        previous_best = self.best[candidates.cell]
        np.minimum.at(self.best, cell, candidates.distance)
        tied = np.flatnonzero(candidates.distance == self.best[cell])
        for rows in (tied, tied[candidates.shadowed[tied]]):
            self.latest[cell[rows]] = rows
        selected = tied[self.latest[cell[tied]] == tied]
        self.latest[cell[selected]] = np.arange(first_step, first_step + len(selected))
        return candidates.take(selected)._replace(
            legs=np.full(len(selected), legs, dtype=np.int32),
            before=previous_best[selected],
        )


def search_shard(
    shard: Shard, columns: list[str], max_legs: int | None, shadow: bool
) -> Iterator[pa.RecordBatch]:
    """Run a shard's search requests and yield the selected `columns` of the resulting routes."""
    search = FrontierSearch(shard, max_legs, shadow)
    for lanes, values in (
        search.settled()
        if STEP_DERIVED_COLUMNS.isdisjoint(columns)
        else _results_from_steps(shard, search, columns)
    ):
        values.update(
            source=lanes.sources.take(values["lane"]),
            city=shard.names.take(values["city"]),
        )
        values.update(
            {
                name: lanes.limit(name)[values["lane"]]
                for name in ("radius", "weight")
                if name in columns
            }
        )
        yield pa.record_batch({name: values[name] for name in columns})


def _results_from_steps(
    shard: Shard, search: FrontierSearch, columns: list[str]
) -> Iterator[tuple[Lanes, dict]]:
    """Like `FrontierSearch.settled`, but also computes the `columns` derived from the step history."""
    for lanes, steps in search:
        output_mask = ~steps.shadowed
        if "before" not in columns:
            output_mask &= steps.distance == search.best[steps.cell]
        if lanes.has_targets:
            output_mask &= np.isin(steps.cell, search.targets(lanes)[1], kind="table")
        rows = np.flatnonzero(output_mask)
        rows = rows[np.argsort(steps.lane[rows], kind="stable")]
        if "until" in columns:
            rows = rows[np.argsort(steps.cell[rows], kind="stable")]
            until = pa.array(
                np.roll(steps.legs[rows], -1),
                mask=np.diff(steps.cell[rows], append=-1) != 0,
            )
        for start in range(0, len(rows), OUTPUT_ROWS):
            routes = steps.take(rows[start : start + OUTPUT_ROWS])
            values = routes._asdict()
            if "until" in columns:
                values.update(
                    until=until[start : start + OUTPUT_ROWS],
                    shortest=search.best[routes.cell],
                )
            if "previous" in columns:
                values["previous"] = shard.names.take(
                    pa.array(steps.city[routes.parent], mask=routes.parent < 0)
                )
            if "stops" in columns:
                values["stops"] = _reconstruct_paths(shard.names, steps, routes)
            yield lanes, values


def _reconstruct_paths(names: pa.Array, steps: Steps, routes: Steps) -> pa.ListArray:
    """Return the cities on each route by following parent pointers back from its last step."""
    end_offsets = np.cumsum(routes.legs + 1)
    cities = np.empty(end_offsets[-1], dtype=np.int64)
    positions = end_offsets - 1
    city = routes.city
    parent = routes.parent
    while len(positions):
        cities[positions] = city
        positions = positions[parent >= 0] - 1
        parent = parent[parent >= 0]
        city = steps.city[parent]
        parent = steps.parent[parent]
    return pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], end_offsets]), pa.int32()), names.take(cities)
    )
