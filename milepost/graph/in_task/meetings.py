"""In-task intersection of hub labels for requested pairs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from milepost.graph.in_task.arrays import slice_by_cost
from milepost.graph.in_task.shard import Shard


def best_meetings(shard: Shard) -> Iterator[pa.RecordBatch]:
    """Yield (origin, dest, out, back) for each common hub that gives a pair's minimum total distance.

    The shard's links are city-to-hub labels. `out` and `back` are the two endpoints' `half` routes to the hub.
    """
    origin, dest = shard.pairs()
    half_routes = shard.links["half"].combine_chunks()
    for rows in slice_by_cost(shard.degree(origin) + 1):
        pair, origin_label = shard.leaving(origin[rows])
        matched, dest_label = shard.between(dest[rows][pair], shard.heads[origin_label])
        pair, origin_label = pair[matched], origin_label[matched]
        distance = shard.lengths[origin_label] + shard.lengths[dest_label]
        min_distance = np.full(rows.stop - rows.start, np.inf)
        np.minimum.at(min_distance, pair, distance)
        best = np.flatnonzero(distance == min_distance[pair])
        endpoints = [
            shard.names.take(cities[rows][pair[best]]) for cities in (origin, dest)
        ]
        routes = [
            half_routes.take(labels[best]) for labels in (origin_label, dest_label)
        ]
        yield pa.record_batch(
            [*endpoints, *routes], names=["origin", "dest", "out", "back"]
        )
