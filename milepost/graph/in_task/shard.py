"""Index-array representation of a task's edges and search requests."""

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from milepost.graph.in_task.arrays import dictionary_encode_columns, expand_ranges
from milepost.graph.in_task.merges import compute_merge_levels

# Number of (source, city) and (source, link) combinations searched per batch.
BATCH_CELLS = 1 << 20

# Above this out-degree, binary searching a city's links by length is cheaper than scanning them all.
HIGH_DEGREE_THRESHOLD = 32


class Lanes(NamedTuple):
    """A batch of lanes. A lane is a search from one source in one network, with a state cell per city in that network.

    `sources` and `first_cell` have one entry per lane; `lane` and `city` have one per row of `requests`.
    """

    sources: pa.Array
    first_cell: np.ndarray
    requests: pa.Table
    lane: np.ndarray
    city: np.ndarray

    @property
    def has_targets(self) -> bool:
        """Whether the requests specify target cities."""
        return "trips" in self.requests.column_names

    def limit(self, column: str) -> np.ndarray:
        """Return each lane's value for an optional limit column, or infinity if the column is absent."""
        if column not in self.requests.column_names:
            return np.full(len(self.sources), np.inf)
        return self.maximum(
            self.lane, self.requests[column].fill_null(-np.inf).to_numpy()
        )

    def maximum(self, lane: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the maximum of `values` for each lane."""
        result = np.full(len(self.sources), -np.inf)
        np.maximum.at(result, lane, values)
        return result


class Shard:
    """Links sorted by origin and length, and requests grouped into lanes.

    Cities are indexed in name order, so results do not depend on input row order.
    `slot` is a city's index within its network: its cell in a lane is the lane's `first_cell` plus `slot`.
    """

    def __init__(self, rows: pa.Table):
        links = rows.filter(rows["origin"].is_valid())
        requests = rows.filter(rows["city"].is_valid())
        self.names, (tails, heads, request_cities) = dictionary_encode_columns(
            links["origin"], links["dest"], requests["city"]
        )
        num_cities = len(self.names)

        self._distinct_lengths, length_rank = np.unique(
            links["distance"].to_numpy(), return_inverse=True
        )
        keys = tails * len(self._distinct_lengths) + length_rank
        order = np.lexsort((heads, keys))
        self.links = links.take(order)
        self.heads = heads[order]
        self._keys = keys[order]
        self.lengths = self.links["distance"].to_numpy()
        self.ranks = (
            self.links["rank"].to_numpy() if "rank" in links.column_names else None
        )
        self._first_link = np.searchsorted(tails[order], np.arange(num_cities + 1))

        network = compute_merge_levels(num_cities, tails[order], self.heads)[0][-1]
        sizes = np.bincount(network, minlength=num_cities)
        self.slot = (
            np.argsort(np.argsort(network, kind="stable"))
            - (np.cumsum(sizes) - sizes)[network]
        )
        self.head_slot = self.slot[self.heads]

        sources, (source_idx,) = dictionary_encode_columns(requests["source"])
        lane_keys, lane = np.unique(
            source_idx * num_cities + network[request_cities], return_inverse=True
        )
        order = np.argsort(lane * num_cities + request_cities, kind="stable")
        self._requests = requests.take(order)
        self._asked = request_cities[order]
        self._lane = lane[order]
        self._sources = sources.take(lane_keys // num_cities)
        self._cells = sizes[lane_keys % num_cities]
        self._costs = (
            self._cells
            + np.bincount(network[tails], minlength=num_cities)[lane_keys % num_cities]
        )
        self.most_cells = min(self._cells.sum(), BATCH_CELLS + num_cities)

    def batches(self) -> Iterator[Lanes]:
        """Yield the lanes in batches of at most `most_cells` cells."""
        _, starts = np.unique(np.cumsum(self._costs) // BATCH_CELLS, return_index=True)
        for start, end in zip(starts, [*starts[1:], len(self._costs)]):
            rows = slice(*np.searchsorted(self._lane, [start, end]))
            first_cell = np.cumsum(self._cells[start:end]) - self._cells[start:end]
            lane = self._lane[rows] - start
            yield Lanes(
                self._sources[start:end],
                first_cell,
                self._requests[rows],
                lane,
                self._asked[rows],
            )

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return (source, city) indices for each request whose source is a city in this shard."""
        origin = (
            pc.index_in(self._sources, self.names)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)[self._lane]
        )
        return origin[origin >= 0], self._asked[origin >= 0]

    def degree(self, cities: np.ndarray) -> np.ndarray:
        """Return the out-degree of each of `cities`."""
        return self._first_link[cities + 1] - self._first_link[cities]

    def leaving_among(
        self, cities: np.ndarray, links: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like `leaving`, but restricted to `links`, which must be sorted."""
        city_idx, positions = expand_ranges(
            *(
                np.searchsorted(links, self._first_link[idx])
                for idx in (cities, cities + 1)
            )
        )
        return city_idx, links[positions]

    def between(
        self, tails: np.ndarray, heads: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (pair index, link index) for each pair of cities with a direct link."""
        keys, links = self._by_ends
        lookup_keys = tails * len(self.names) + heads
        positions = np.searchsorted(keys[:-1], lookup_keys)
        matched = np.flatnonzero(keys[positions] == lookup_keys)
        return matched, links[positions[matched]]

    @cached_property
    def _by_ends(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted (tail, head) keys with a trailing sentinel, and the link indices in the same order."""
        keys = (
            np.repeat(np.arange(len(self.names)), np.diff(self._first_link))
            * len(self.names)
            + self.heads
        )
        links = np.argsort(keys)
        return np.append(keys[links], -1), links

    def leaving(
        self, cities: np.ndarray, room: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (index into `cities`, link index) for every outgoing link of `cities`.

        At high-degree cities, links longer than the remaining distance budget `room` are skipped.
        """
        starts = self._first_link[cities]
        ends = self._first_link[cities + 1]
        if room is not None:
            hubs = np.flatnonzero(ends - starts > HIGH_DEGREE_THRESHOLD)
            cutoff_rank = np.searchsorted(
                self._distinct_lengths, room[hubs], side="right"
            )
            ends[hubs] = np.searchsorted(
                self._keys, cities[hubs] * len(self._distinct_lengths) + cutoff_rank
            )
        return expand_ranges(starts, ends)
