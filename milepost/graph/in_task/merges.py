"""In-task Boruvka merging for connected components, spanning forests and merge hierarchies."""

import numpy as np
import pyarrow as pa

from milepost.graph.in_task.arrays import dictionary_encode_columns


def compute_merge_levels(
    num_cities: int, tails: np.ndarray, heads: np.ndarray
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Repeatedly merge each group of cities along its lowest-index link until no links between groups remain.

    Returns each city's group at every level, the last being its connected component, and for every
    level but the last, the index of the link that group merged along (-1 if it did not merge).
    """
    levels, merge_links = [np.arange(num_cities)], []
    links = np.flatnonzero(tails != heads)
    while len(links):
        endpoints = levels[-1][tails[links]], levels[-1][heads[links]]
        min_link = np.full(num_cities, len(links))
        for endpoint in endpoints:
            np.minimum.at(min_link, endpoint, np.arange(len(links)))
        merge_links.append(np.append(links, -1)[min_link[levels[-1]]])

        # Each group's parent is the other endpoint of its link. In a 2-cycle, the lower index becomes the root.
        groups = np.flatnonzero(min_link < len(links))
        parent = np.arange(num_cities)
        parent[groups] = (
            endpoints[0][min_link[groups]] + endpoints[1][min_link[groups]] - groups
        )
        roots = groups[(parent[parent[groups]] == groups) & (groups < parent[groups])]
        parent[roots] = roots
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]

        levels.append(parent[levels[-1]])
        links = links[levels[-1][tails[links]] != levels[-1][heads[links]]]
    return levels, merge_links


def network_labels(links: pa.Table) -> pa.Table:
    """Return (city, label) for each endpoint of the (city_a, city_b) links. Connected cities share a label."""
    names, endpoints = dictionary_encode_columns(links["city_a"], links["city_b"])
    levels, _ = compute_merge_levels(len(names), *endpoints)
    return pa.table({"city": names, "label": names.take(levels[-1])})


def spanning_forest_links(links: pa.Table) -> pa.Table:
    """Return the spanning forest of the (group_a, group_b) links, which must be sorted by preference."""
    names, endpoints = dictionary_encode_columns(links["group_a"], links["group_b"])
    _, merge_links = compute_merge_levels(len(names), *endpoints)
    return links.take(np.setdiff1d(merge_links, [-1]))


def level_lists(links: pa.Table) -> pa.Table:
    """Return each endpoint's group and merge link length per level, for (group_a, group_b) links sorted by preference."""
    names, endpoints = dictionary_encode_columns(links["group_a"], links["group_b"])
    levels, merge_links = compute_merge_levels(len(names), *endpoints)
    offsets = pa.array(np.arange(len(names) + 1) * len(merge_links), pa.int32())
    groups = np.column_stack(levels[:-1]).ravel()
    link_idx = np.column_stack(merge_links).ravel()
    lengths = (
        links["distance"].take(pa.array(link_idx, mask=link_idx < 0)).combine_chunks()
    )
    return pa.table(
        {
            "group": names,
            "more_groups": pa.ListArray.from_arrays(
                offsets, pa.array(groups).cast(names.type)
            ),
            "more_exits": pa.ListArray.from_arrays(offsets, lengths),
        }
    )
