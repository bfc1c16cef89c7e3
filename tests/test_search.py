"""Test the operators built on graph search with both the in-task and iterative join strategies."""

from collections import Counter
from functools import cache

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pytest import approx
from milepost.graph.in_task import shard
from milepost.operators import (
    buckets,
    centrality,
    distances,
    nearest,
    scenarios,
    thinning,
)
from milepost.operators.distance_index import DistanceIndex, hub_labels
from tests import brute_force, expectations
from tests.conftest import settings
from tests.samples import (
    CHAIN_EDGES,
    NEAR_TIE_EDGES,
    IRREGULAR_EDGES,
    frame,
    build_graph,
    collect_by_key,
    make_grid_edges,
    make_irregular_tables,
    rows_equal,
)

LINKS = brute_force.links(IRREGULAR_EDGES)
NON_NEGATIVE_EDGES = [edge for edge in IRREGULAR_EDGES if edge[2] != -2.0]
POSITIVE_EDGES = [edge for edge in IRREGULAR_EDGES if edge[2] != 0] + NEAR_TIE_EDGES
TRIPS = make_irregular_tables()["trip_requests"]
REQUESTED_PAIRS = {
    (origin, dest)
    for _, origin, dest, *_ in TRIPS
    if None not in (origin, dest) and origin != dest
}


@pytest.fixture(scope="module")
def prepared_graphs(spark):
    return cache(lambda strategy: build_graph(spark, IRREGULAR_EDGES))


@pytest.fixture
def odd_graph(prepared_graphs, small_and_large):
    """Return one cached graph per strategy, reused across operators as it would be in an application."""
    return prepared_graphs(small_and_large)


def test_all_pairs_with_self_pairs(spark, every_strategy):
    expected = brute_force.within(brute_force.min_edge_distances(NON_NEGATIVE_EDGES), 8)
    assert (
        collect_by_key(
            distances.all_pairs_distances(
                frame(spark, NON_NEGATIVE_EDGES), self_pairs=True
            )
        )
        == expected
    )


@hypothesis_settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    rows=st.lists(
        st.tuples(*[st.sampled_from("abcdefghij")] * 2, st.integers(0, 9).map(float)),
        max_size=25,
    ),
    directed=st.booleans(),
)
def test_all_pairs_matches_brute_force_on_random_graphs(spark, rows, directed):
    expected = brute_force.shortest(brute_force.links(rows, directed))
    assert (
        collect_by_key(distances.all_pairs_distances(frame(spark, rows), directed))
        == expected
    )


def test_long_path_is_fully_traversed_in_multiple_batches(spark, monkeypatch):
    monkeypatch.setattr(shard, "BATCH_CELLS", 5000)
    path_edges = [(f"c{i}", f"c{i + 1}", 1.0) for i in range(300)]
    assert collect_by_key(
        distances.all_pairs_distances(frame(spark, path_edges))
    ) == brute_force.shortest(brute_force.links(path_edges))


@pytest.mark.parametrize(
    "operator", [distances.all_pairs_distances, buckets.bucketed_shortest_distances]
)
def test_rejects_negative_distances(spark, operator):
    with pytest.raises(ValueError, match="negative"):
        operator(frame(spark, IRREGULAR_EDGES))


@pytest.mark.parametrize(
    ("count", "rows", "total", "a_to_e"),
    [(1, 29, 237, 19), (2, 20, 235, 29), (8, 17, 201, 50)],
)
def test_higher_bucket_count_finds_fewer_paths(spark, count, rows, total, a_to_e):
    actual = collect_by_key(
        buckets.bucketed_shortest_distances(frame(spark, CHAIN_EDGES), count)
    )
    assert (len(actual), sum(actual.values()), actual["A", "E"], actual["G", "G"]) == (
        rows,
        total,
        a_to_e,
        1,
    )


def test_hub_transfer_distances_allow_only_hubs_as_intermediate_cities(
    spark, odd_graph
):
    hubs = {"hub", "", "m2"}
    routes = [
        route
        for a, b in brute_force.shortest(LINKS)
        for route in brute_force.enumerate_simple_paths(LINKS, a, b)
    ]
    expected = brute_force.min_edge_distances(
        (path[0], path[-1], distance)
        for distance, path in routes
        if set(path[1:-1]) <= hubs
    )
    result_df = distances.compute_hub_transfer_distances(
        odd_graph, frame(spark, zip(hubs), "city string")
    )
    assert collect_by_key(result_df) == expected


def test_radius_is_inclusive(spark, small_and_large):
    actual = collect_by_key(
        distances.find_cities_within_radius(
            build_graph(spark, NEAR_TIE_EDGES + IRREGULAR_EDGES), 0.3
        )
    )
    all_distances = brute_force.shortest(
        brute_force.links(NEAR_TIE_EDGES + IRREGULAR_EDGES)
    )
    assert actual == approx(
        {pair: distance for pair, distance in all_distances.items() if distance < 0.31}
    )


def test_bottleneck_distances_match_brute_force(spark, odd_graph):
    bottleneck_distances = brute_force.shortest(LINKS, combine=max)
    actual = collect_by_key(
        distances.compute_bottleneck_distances(
            odd_graph, frame(spark, TRIPS, "trip_requests")
        )
    )
    assert actual == {pair: bottleneck_distances.get(pair) for pair in REQUESTED_PAIRS}


def test_equal_length_detour_does_not_make_link_redundant(spark, small_and_large):
    edges = [*IRREGULAR_EDGES, ("p", "q", 0.7), ("q", "r", 0.1), ("p", "r", 0.8)]
    expected = [("hub", "～", 9.0, 8.25), ("hub", "\U0001f600", 30.0, 8.25)]
    assert rows_equal(
        distances.find_redundant_links(build_graph(spark, edges)), expected
    )


def test_nearest_depot_breaks_ties_by_id(spark, small_and_large):
    depots = [*make_irregular_tables()["depots"], (21, "u"), (20, "b")]
    expected = {}
    for city, distance_to in brute_force.all_pairs_distances(
        brute_force.links(IRREGULAR_EDGES + NEAR_TIE_EDGES)
    ).items():
        nearest_depot = min(
            (
                (round(distance_to[depot_city], 6), depot_id)
                for depot_id, depot_city in depots
                if depot_city in distance_to
            ),
            default=(None, None),
        )
        expected[city, nearest_depot[1]] = nearest_depot[0]
    result_df = nearest.find_nearest_depot(
        build_graph(spark, IRREGULAR_EDGES + NEAR_TIE_EDGES),
        frame(spark, depots, "depots"),
    )
    assert collect_by_key(result_df) == approx(expected)


def test_nearest_cities_break_ties_by_name(spark, small_and_large):
    edges = (
        IRREGULAR_EDGES
        + NEAR_TIE_EDGES
        + [(f"n{i}", f"n{i + 1}", 0.0) for i in range(7)]
    )
    expected = {}
    for city, distance_to in brute_force.all_pairs_distances(
        brute_force.links(edges)
    ).items():
        candidates = sorted(
            (round(distance, 6), dest)
            for dest, distance in distance_to.items()
            if dest != city
        )
        expected |= {
            (city, rank, dest): distance
            for rank, (distance, dest) in enumerate(candidates[:3], start=1)
        }
    assert collect_by_key(
        nearest.find_nearest_cities(build_graph(spark, edges), 3), 3
    ) == approx(expected)


def test_cities_beyond_very_long_edge_tie_within_tolerance(spark):
    edges = [
        ("far", "m", 1e15),
        ("m", "a", 50.0),
        *[("m", f"z{i}", i + 1.0) for i in range(7)],
    ]
    actual = collect_by_key(
        nearest.find_nearest_cities(build_graph(spark, edges)).drop("distance")
    )
    assert [actual["far", rank] for rank in range(1, 6)] == ["a", "m", "z0", "z1", "z2"]
    assert [actual["m", rank] for rank in range(1, 6)] == ["z0", "z1", "z2", "z3", "z4"]


def test_betweenness_splits_across_tied_shortest_paths(spark, small_and_large):
    links = brute_force.links(POSITIVE_EDGES)
    expected, _ = brute_force.compute_traffic_load(
        links, [(a, b) for a, b in brute_force.shortest(links) if a < b]
    )
    assert collect_by_key(
        centrality.compute_city_betweenness(build_graph(spark, POSITIVE_EDGES)), 1
    ) == approx(expected)


def test_link_load_splits_across_tied_shortest_paths(spark, small_and_large):
    links = brute_force.links(POSITIVE_EDGES)
    trips = [trip[1:3] for trip in TRIPS] + [("u", "v"), ("s", "t"), ("t", "s")]
    result_df = centrality.compute_link_load(
        build_graph(spark, POSITIVE_EDGES),
        frame(spark, trips, "origin string, dest string"),
    )
    assert collect_by_key(result_df.drop("distance")) == approx(
        brute_force.compute_traffic_load(links, trips)[1]
    )


def test_farthest_city_breaks_ties_by_name(spark):
    actual = collect_by_key(
        centrality.compute_city_closeness(
            build_graph(spark, [("s", "x", 0.1), ("x", "y", 0.2), ("s", "a", 0.3)])
        ),
        1,
    )
    assert actual["s"] == (3, approx(0.7 / 3), approx(0.3), "a")


def test_farthest_city_distinguishes_near_ties(spark):
    edges = [("s", "m", 1e11), ("m", "a", 1.0), ("m", "z", 2.0), ("p", "q", 0.0)]
    actual = collect_by_key(
        centrality.compute_city_closeness(build_graph(spark, edges)).select(
            "city", "farthest_city"
        ),
        1,
    )
    assert actual == {"s": "z", "m": "s", "a": "s", "z": "s", "p": "q", "q": "p"}


def test_diameters_are_exact_when_most_sources_are_pruned(spark):
    edges = (
        make_grid_edges(14)
        + IRREGULAR_EDGES
        + [(f"r{i}", f"r{(i + 1) % 30}", 1.0) for i in range(30)]
    )
    distances_by_origin = brute_force.all_pairs_distances(brute_force.links(edges))
    expected = {}
    for component in {
        tuple(sorted(distance_to)) for distance_to in distances_by_origin.values()
    }:
        eccentricities = sorted(
            (max(distances_by_origin[city].values()), city) for city in component
        )
        expected[component[0]] = (
            len(component),
            eccentricities[-1][0],
            *eccentricities[0],
        )
    assert (
        collect_by_key(
            centrality.compute_network_diameters(
                build_graph(spark, edges), probe_all_up_to=5
            ),
            1,
        )
        == expected
    )


def test_proposed_links_are_evaluated_independently(spark, odd_graph):
    proposals = make_irregular_tables()["proposed_links"]
    before = brute_force.shortest(LINKS)
    trip_counts = Counter(trip[1:3] for trip in TRIPS)
    expected = {}
    for proposal_id, *link in proposals:
        if brute_force.links([link]):
            after = brute_force.shortest(brute_force.links([*IRREGULAR_EDGES, link]))
            savings = [
                before[pair] - after[pair]
                for pair in trip_counts.elements()
                if pair in before
            ]
            newly_reachable_count = sum(
                trip_counts[pair] for pair in after.keys() - before.keys()
            )
            expected[proposal_id] = (
                sum(saving > 0 for saving in savings),
                sum(savings),
                newly_reachable_count,
            )
    inputs = frame(spark, proposals, "proposed_links"), frame(
        spark, TRIPS, "trip_requests"
    )
    assert (
        collect_by_key(scenarios.compute_proposed_link_benefit(odd_graph, *inputs), 1)
        == expected
    )


def test_spanner_respects_stretch_bound(odd_graph):
    expectations.check_thinned_links(thinning.sparse_route_network(odd_graph), LINKS)


def test_spanner_of_complete_graph_matches_greedy_spanner(spark):
    edges = [
        (a, b, distance + 1)
        for (a, b), distance in brute_force.shortest(
            brute_force.links(make_grid_edges(5))
        ).items()
    ]
    result_df = (
        thinning.sparse_route_network(build_graph(spark, edges))
        .filter("kept")
        .drop("kept")
    )
    assert collect_by_key(result_df) == brute_force.greedy_spanner(
        brute_force.links(edges), 1.5
    )


def test_index_lookup_returns_exact_distances(spark, tmp_path, odd_graph):
    index = DistanceIndex.store(hub_labels(odd_graph), str(tmp_path / "index"))
    expectations.check_exact_labels(index.labels, LINKS)
    shortest = brute_force.shortest(LINKS)
    expected = {
        request_id: 0 if a is not None and a == b else shortest.get((a, b))
        for request_id, a, b, *_ in TRIPS
    }
    assert (
        collect_by_key(
            index.lookup(frame(spark, TRIPS, "trip_requests")).select(
                "request_id", "distance"
            ),
            1,
        )
        == expected
    )


def test_grid_index_is_much_smaller_than_all_pairs_table(spark):
    assert (
        expectations.check_exact_labels(
            hub_labels(build_graph(spark, make_grid_edges(20))),
            brute_force.links(make_grid_edges(20)),
        )
        < 60
    )


HUB_EDGES = (
    IRREGULAR_EDGES
    + make_grid_edges(5)
    + [
        (hub, edge[1], 150.0)
        for hub, step in (("north", 4), ("south", 7))
        for edge in make_grid_edges(5)[::step]
    ]
)


def test_bounded_search_prunes_only_hub_edges_beyond_radius(spark):
    star_edges = [("hub", f"leaf{i}", i / 10) for i in range(100)]
    expected = {
        pair: distance
        for pair, distance in brute_force.shortest(
            brute_force.links(star_edges)
        ).items()
        if distance < 6.05
    }
    assert (
        collect_by_key(
            distances.find_cities_within_radius(build_graph(spark, star_edges), 6.0)
        )
        == expected
    )
