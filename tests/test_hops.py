import pytest

from milepost.operators import hops
from milepost.operators.edges import get_min_undirected_edges
from tests import brute_force
from tests.samples import (
    CHAIN_EDGES,
    NEAR_TIE_EDGES,
    IRREGULAR_EDGES,
    frame,
    collect_by_key,
)


@pytest.mark.parametrize(("max_hops", "distance"), [(1, 50), (2, 29), (3, 21), (4, 19)])
def test_chain_distance_decreases_as_max_hops_increases(spark, max_hops, distance):
    assert (
        collect_by_key(
            hops.compute_shortest_within_hops(frame(spark, CHAIN_EDGES), max_hops)
        )["A", "E"]
        == distance
    )


@pytest.mark.parametrize("directed", [False, True])
def test_exact_hop_distances_match_brute_force(spark, small_and_large, directed):
    legs = brute_force.min_edge_distances(IRREGULAR_EDGES, directed)
    assert collect_by_key(
        hops.compute_two_hop_distances(frame(spark, IRREGULAR_EDGES), directed)
    ) == brute_force.exact_hop_distances(legs, 2)
    assert collect_by_key(
        hops.compute_three_hop_distances(frame(spark, IRREGULAR_EDGES), directed)
    ) == brute_force.exact_hop_distances(legs, 3)


@pytest.mark.parametrize(("directed", "self_pairs"), [(False, False), (True, True)])
def test_hop_limited_distances_match_brute_force(
    spark, small_and_large, directed, self_pairs
):
    expected = brute_force.within(
        brute_force.min_edge_distances(IRREGULAR_EDGES, directed), 4
    )
    actual = collect_by_key(
        hops.compute_shortest_within_hops(
            frame(spark, IRREGULAR_EDGES), 4, directed, self_pairs
        )
    )
    assert actual == (
        expected if self_pairs else brute_force.without_self_pairs(expected)
    )


def test_undirected_distances_are_exactly_symmetric(spark):
    actual = collect_by_key(
        hops.compute_three_hop_distances(frame(spark, NEAR_TIE_EDGES))
    )
    assert actual == {
        (dest, origin): distance for (origin, dest), distance in actual.items()
    }


def test_relax_paths_via_any_or_specific_city(spark, small_and_large):
    direct_distances = brute_force.min_edge_distances(IRREGULAR_EDGES)
    edges_df = get_min_undirected_edges(frame(spark, IRREGULAR_EDGES))
    assert collect_by_key(hops.relax_paths(edges_df)) == brute_force.within(
        direct_distances, 2
    )
    hub_distances = brute_force.build_adjacency(direct_distances)["hub"]
    paths_via_hub = [
        (a, b, hub_distances[a] + hub_distances[b])
        for a in hub_distances
        for b in hub_distances
    ]
    assert collect_by_key(
        hops.relax_paths(edges_df, via="hub")
    ) == brute_force.min_edge_distances(IRREGULAR_EDGES + paths_via_hub)
    assert (
        collect_by_key(hops.relax_paths(edges_df, via="unserved")) == direct_distances
    )


def test_rejects_max_hops_below_one(spark):
    with pytest.raises(ValueError, match="at least one leg"):
        hops.compute_shortest_within_hops(frame(spark, CHAIN_EDGES), 0)
