"""Test how much data the operators shuffle, broadcast and pass to Python workers at once."""

import re
import tracemalloc
from contextlib import contextmanager
from itertools import combinations, pairwise, permutations
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from milepost import limits
from milepost.estimates.depot_sites import place_depots
from milepost.estimates.sampling import approx_city_closeness
from milepost.graph import placement, tasks
from milepost.graph.in_task.arrays import rebatch_by_key
from milepost.graph.in_task.shard import Shard
from milepost.graph.in_task.sweep import search_shard
from milepost.graph.route_graph import RouteGraph
from milepost.graph.search import single_source_requests, search
from milepost.operators import (
    buckets,
    centrality,
    distances,
    hops,
    nearest,
    scenarios,
    structure,
    thinning,
)
from milepost.plans import restartable
from milepost.plans.all_pairs_table import AllPairsTable
from milepost.storage.scratch import checkpoint_and_measure, new_scratch_path
from tests import brute_force
from tests.conftest import settings
from tests.samples import frame, build_graph, collect_by_key, collect_sorted_rows

NO_BROADCAST_LIMITS = {limits.BROADCAST_BYTES: 1}


def make_clique_edges(num_cliques, clique_size):
    """Generate the edges of disjoint cliques."""
    pairs = list(combinations(range(clique_size), 2))
    return [
        (f"n{n}_{a}", f"n{n}_{b}", 10.0 + (a * b + a + n) % 9)
        for n in range(num_cliques)
        for a, b in pairs
    ]


@contextmanager
def joins_of(spark):
    """Yield metrics set on exit: row counts of the largest join (`most_rows`) and broadcast (`most_broadcast`)."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    join_stats = SimpleNamespace(most_rows=0, most_broadcast=0)
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def run_marker_query():
        spark.range(1).collect()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    first_execution_id = run_marker_query()
    yield join_stats
    for execution_id in range(first_execution_id, run_marker_query()):
        metric_values = dict(
            re.findall(
                r"(\d+) -> ([\d,]*\d)",
                status_store.executionMetrics(execution_id).toString(),
            )
        )
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            stat_name = (
                "most_rows"
                if "Join" in node.name()
                else {"BroadcastExchange": "most_broadcast"}.get(node.name())
            )
            for metric in as_java(node.metrics()) if stat_name else []:
                if metric.name() == "number of output rows":
                    row_count = int(
                        metric_values.get(str(metric.accumulatorId()), "0").replace(
                            ",", ""
                        )
                    )
                    setattr(
                        join_stats,
                        stat_name,
                        max(getattr(join_stats, stat_name), row_count),
                    )


@pytest.mark.parametrize("kind", ["at most", "exactly", "staged"])
def test_walks_avoid_join_fanout_when_components_fit_in_a_task(spark, kind):
    rows = make_clique_edges(3, 16) + [("n0_9", "n0_2", -40.0), ("n1_4", "n1_4", -1.0)]
    edges_df = frame(spark, rows)
    legs = brute_force.min_edge_distances(rows, kind != "staged")
    with settings(spark, NO_BROADCAST_LIMITS), joins_of(spark) as join_stats:
        if kind == "at most":
            assert collect_by_key(
                hops.compute_shortest_within_hops(edges_df, 4, True, True)
            ) == brute_force.within(legs, 4)
        elif kind == "exactly":
            assert collect_by_key(
                hops.compute_three_hop_distances(edges_df, True)
            ) == brute_force.exact_hop_distances(legs, 3)
        else:
            actual = collect_by_key(
                hops.compute_staged_within_hops(
                    edges_df,
                    3,
                    lambda name, build: checkpoint_and_measure(build()).frame,
                )
            )
            assert actual == brute_force.without_self_pairs(brute_force.within(legs, 3))
    assert 0 < join_stats.most_rows <= 2 * len(legs)


def test_walks_preserve_integer_city_ids(spark):
    edges_df = frame(
        spark, [(1, 2, 5), (2, 3, 7)], "origin int, dest int, distance int"
    )
    assert collect_by_key(
        hops.compute_shortest_within_hops(edges_df, 2, directed=True)
    ) == {(1, 2): 5, (2, 3): 7, (1, 3): 12}


# Three rings. Under this limit one row per city fits in a broadcast, but the graph is partitioned by component.
RING_EDGES = [
    (f"r{n}_{stop}", f"r{n}_{(stop + 1) % 40}", 1.0 + stop % 7)
    for n in range(3)
    for stop in range(40)
]
RING_LIMITS = {limits.BROADCAST_BYTES: 9000}


@pytest.fixture
def spares_the_broadcast(spark, monkeypatch):
    """Check that a job on RING_EDGES broadcasts at most one row per city group and that its results are unchanged."""

    def check(job, groups=3):
        with settings(spark, RING_LIMITS), joins_of(spark) as join_stats:
            actual = collect_sorted_rows(job())
        assert 0 < join_stats.most_broadcast <= groups
        assert actual and actual == collect_sorted_rows(job())

    monkeypatch.setattr(limits, "task_slots", lambda spark: 8)
    return check


def test_sparsification_does_not_broadcast_cities_or_edges(spark, spares_the_broadcast):
    spares_the_broadcast(
        lambda: thinning.sparse_route_network(
            build_graph(spark, [*RING_EDGES, ("r0_0", "r0_2", 2.5)])
        )
    )


def test_depot_placement_does_not_broadcast_clients(spark, spares_the_broadcast):
    spares_the_broadcast(lambda: place_depots(build_graph(spark, RING_EDGES), sites=2))


def test_restartable_search_slices_do_not_broadcast_cities(spark, spares_the_broadcast):
    def run_job():
        progress_path = new_scratch_path(spark, "progress")
        output_path = new_scratch_path(spark, "output")
        restartable.run_all_pairs(
            frame(spark, RING_EDGES), progress_path, output_path, slices=2
        )
        return spark.read.parquet(output_path)

    spares_the_broadcast(run_job)


TRIANGLE_EDGES = make_clique_edges(300, 3)


@pytest.fixture
def few_networks_at_once(spark, monkeypatch):
    """Fail a search if a Python worker loads the edges of more than 20 TRIANGLE_EDGES components at once."""

    def build_checked_shard(rows, build_shard=placement.Shard):
        shard = build_shard(rows)
        if shard.links.num_rows > 20 * 6:
            raise MemoryError(f"{shard.links.num_rows} links at once")
        return shard

    monkeypatch.setattr(placement, "Shard", build_checked_shard)
    monkeypatch.setattr(tasks, "PORTION_ROWS", 60)
    monkeypatch.setattr(limits, "task_slots", lambda spark: 2)
    with settings(spark, NO_BROADCAST_LIMITS):
        yield


@pytest.mark.parametrize("batch_rows", [1, 2, 5, 100])
def test_rebatch_splits_only_at_key_boundaries(batch_rows):
    keys = [-7, -7, -7, -7, -7, 0, 1, 2, 2, 3, 4, 5, 6]
    batches = pa.table({"key": keys, "value": keys}).to_batches(batch_rows)
    actual = [batch.to_pydict() for batch in rebatch_by_key(batches, "key", 3)]
    assert actual == [
        {"value": values} for values in ([-7] * 5, [0, 1, 2, 2], [3, 4, 5], [6])
    ]


def test_incremental_update_limits_shard_size(spark, tmp_path, few_networks_at_once):
    table = AllPairsTable(spark, str(tmp_path))
    new_edges = [(a, b, 0.5) for a, b, _ in TRIANGLE_EDGES[::3]]
    table.build(frame(spark, TRIANGLE_EDGES))
    table.add_legs(frame(spark, new_edges))
    expected = brute_force.shortest(
        brute_force.links(TRIANGLE_EDGES[:30] + new_edges[:10])
    )
    actual = collect_by_key(table.distances())
    assert (
        len(actual) == 2 * len(TRIANGLE_EDGES)
        and brute_force.without_self_pairs(expected).items() <= actual.items()
    )


def test_returns_only_walks_via_marked_edges(spark, small_and_large):
    chain_edges = [(f"c{stop}", f"c{stop + 1}", 2.0) for stop in range(9)]
    marked_df = frame(spark, [("c4", "c5", 1.0), ("c5", "c4", 1.0)])
    actual = collect_by_key(
        hops.compute_three_hop_walks_via(
            marked_df,
            hops.materialize_direct_legs(frame(spark, chain_edges).union(marked_df)),
        )
    )
    crossing_distances = {
        (f"c{a}", f"c{b}"): 2 * (b - a) - 1
        for a in range(2, 5)
        for b in range(5, a + 4)
    }
    assert actual == crossing_distances | {("c3", "c4"): 4, ("c5", "c6"): 4}


def test_walks_via_new_edges_avoid_join_fanout(spark):
    rows = make_clique_edges(2, 16)
    links = brute_force.links(rows)
    legs = hops.materialize_direct_legs(frame(spark, rows))
    with settings(spark, NO_BROADCAST_LIMITS), joins_of(spark) as join_stats:
        actual = collect_by_key(hops.compute_three_hop_walks_via(legs.frame, legs))
    assert actual == {
        (a, b): distance
        for (a, b), distance in brute_force.within(links, 3).items()
        if a < b
    }
    assert join_stats.most_rows <= 2 * len(links)


def test_closeness_limits_shard_size(spark, few_networks_at_once):
    result_df = centrality.compute_city_closeness(
        build_graph(spark, TRIANGLE_EDGES)
    ).select("city", "reachable", "max_distance")
    adjacency = brute_force.build_adjacency(brute_force.links(TRIANGLE_EDGES))
    assert collect_by_key(result_df, 1) == {
        city: (2, max(neighbors.values())) for city, neighbors in adjacency.items()
    }


def test_bucketed_search_does_not_broadcast_cities(spark, spares_the_broadcast):
    spares_the_broadcast(
        lambda: buckets.bucketed_shortest_distances(frame(spark, RING_EDGES), 1)
    )


def test_nearest_depot_search_does_not_broadcast_cities(spark, spares_the_broadcast):
    depots_df = frame(
        spark, [(7, "r0_3"), (5, "r0_20"), (9, "r1_0")], "depot_id bigint, city string"
    )
    spares_the_broadcast(
        lambda: nearest.find_nearest_depot(build_graph(spark, RING_EDGES), depots_df)
    )


def test_approx_closeness_does_not_broadcast_sample(spark, spares_the_broadcast):
    spares_the_broadcast(lambda: approx_city_closeness(build_graph(spark, RING_EDGES)))


def test_search_propagates_source_radius_and_weight(spark, small_and_large):
    graph = build_graph(spark, make_clique_edges(1, 6))
    sources_df = frame(
        spark,
        [("n0_0", 10.0, 2.5), ("n0_1", 0.0, 4.0)],
        "city string, far double, heavy double",
    )
    requests = single_source_requests(
        sources_df, radius=col("far"), weight=col("heavy")
    )
    expected = {
        ("n0_0", f"n0_{city}"): (10 if city else 0, 10, 2.5) for city in range(6)
    }
    assert collect_by_key(search(graph, requests, ["radius", "weight"])) == expected | {
        ("n0_1", "n0_1"): (0, 0, 4)
    }


def test_hub_transfers_limit_shard_size(spark, few_networks_at_once):
    graph = build_graph(spark, TRIANGLE_EDGES)
    hubs_df = graph.cities.frame.filter("city LIKE '%0' AND city > 'n2'")
    assert collect_by_key(
        distances.compute_hub_transfer_distances(graph, hubs_df)
    ) == brute_force.links(TRIANGLE_EDGES)


def test_proposed_link_benefit_limits_shard_size(spark, few_networks_at_once):
    proposal_rows = [
        (proposal_id, a, b, distance - 1)
        for proposal_id, (a, b, distance) in enumerate(TRIANGLE_EDGES[::3])
    ]
    proposals_df = frame(
        spark,
        proposal_rows,
        "proposal_id bigint, origin string, dest string, distance double",
    )
    result_df = scenarios.compute_proposed_link_benefit(
        build_graph(spark, TRIANGLE_EDGES), proposals_df, frame(spark, TRIANGLE_EDGES)
    )
    assert collect_by_key(result_df, 1) == {
        proposal_id: (1, 1, 0) for proposal_id, *_ in proposal_rows
    }


def test_strongly_connected_components_do_not_broadcast_cities(
    spark, spares_the_broadcast
):
    legs_df = frame(spark, [*RING_EDGES, ("r0_0", "dead end", 1.0)])
    spares_the_broadcast(
        lambda: structure.find_strongly_connected_components(
            RouteGraph.one_way(legs_df)
        ),
        groups=4,
    )


def test_all_pairs_search_limits_shard_size(spark, few_networks_at_once):
    assert collect_by_key(
        distances.all_pairs_distances(frame(spark, TRIANGLE_EDGES))
    ) == brute_force.links(TRIANGLE_EDGES)


# Single-edge components. Under this limit one row for each fits in a broadcast, but the graph is partitioned by component.
ISOLATED_EDGES = make_clique_edges(400, 2)
ISOLATED_EDGE_LIMITS = {limits.BROADCAST_BYTES: 100_000}
ISOLATED_EDGE_DISTANCES = {
    (x, y): distance * (1 + (x == y))
    for a, b, distance in ISOLATED_EDGES
    for x in (a, b)
    for y in (a, b)
}


def test_search_slice_does_not_broadcast_one_row_per_small_component(
    spark, monkeypatch
):
    monkeypatch.setattr(limits, "task_slots", lambda spark: 8)
    graph = build_graph(spark, ISOLATED_EDGES)
    first_legs = graph.edges.view(graph.edges.frame.filter("origin LIKE '%0'"))
    assert graph.network_loads.rows == len(ISOLATED_EDGES)
    with settings(spark, ISOLATED_EDGE_LIMITS), joins_of(spark) as join_stats:
        actual = collect_by_key(distances.compute_walk_distances(graph, first_legs))
    assert actual == {
        pair: distance
        for pair, distance in ISOLATED_EDGE_DISTANCES.items()
        if pair[0].endswith("0")
    }
    assert join_stats.most_rows and join_stats.most_broadcast <= 1


# A chain with a high-cost bypass around every stop, so each additional hop improves most routes again.
STOPS = range(160)
CHAIN_WITH_BYPASS_EDGES = [
    (f"c{a}", f"c{b}", float(b - a) ** 2)
    for a, b in combinations(STOPS, 2)
    if b - a <= 2
]


def profile_search_task(edges, requests, details=(), shadow=False):
    """Run a single search task and return its routes and peak traced memory in MB."""
    shard = Shard(
        pa.concat_tables(
            map(pa.Table.from_pylist, (edges, requests)), promote_options="default"
        )
    )
    tracemalloc.start()
    try:
        batches = list(
            search_shard(shard, ["source", "city", "distance", *details], None, shadow)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    return (
        sorted(tuple(row.values()) for batch in batches for row in batch.to_pylist()),
        peak_bytes / 1e6,
    )


def make_edge_records(rows):
    return [
        {"origin": a, "dest": b, "distance": distance}
        for (a, b), distance in brute_force.links(rows).items()
    ]


def test_distance_search_does_not_retain_superseded_routes():
    requests = [
        {"source": f"c{stop}", "city": f"c{stop}", "distance": 0.0} for stop in STOPS
    ]
    actual, peak_mb = profile_search_task(
        make_edge_records(CHAIN_WITH_BYPASS_EDGES), requests
    )
    assert actual == sorted(
        (f"c{a}", f"c{b}", abs(a - b)) for a in STOPS for b in STOPS
    )
    assert peak_mb < 15


def test_bucketed_search_does_not_broadcast_small_component_ids(spark, monkeypatch):
    monkeypatch.setattr(limits, "task_slots", lambda spark: 8)
    with settings(spark, ISOLATED_EDGE_LIMITS), joins_of(spark) as join_stats:
        assert (
            collect_by_key(
                buckets.bucketed_shortest_distances(frame(spark, ISOLATED_EDGES), 1)
            )
            == ISOLATED_EDGE_DISTANCES
        )
    assert join_stats.most_rows and join_stats.most_broadcast <= 1


def test_hub_transfers_do_not_start_second_python_worker_pool(spark, monkeypatch):
    graph = build_graph(spark, TRIANGLE_EDGES)
    hubs_df = graph.cities.frame.filter("city LIKE '%0'")
    monkeypatch.setattr(
        spark.sparkContext,
        "parallelize",
        lambda *_: pytest.fail("a Python RDD has its own workers"),
    )
    with settings(spark, NO_BROADCAST_LIMITS):
        for selected_hubs_df in (hubs_df, hubs_df.filter("city = 'nowhere'")):
            assert collect_by_key(
                distances.compute_hub_transfer_distances(graph, selected_hubs_df)
            ) == brute_force.links(TRIANGLE_EDGES)


def test_hub_label_search_does_not_retain_superseded_routes():
    ranks = {f"c{stop}": -float(stop) for stop in STOPS}
    edges = [
        edge | {"rank": ranks[edge["dest"]]}
        for edge in make_edge_records(CHAIN_WITH_BYPASS_EDGES)
    ]
    requests = [
        {"source": city, "city": city, "distance": 0.0, "max_rank": rank}
        for city, rank in ranks.items()
    ]
    actual, peak_mb = profile_search_task(edges, requests, ["legs"], shadow=True)
    assert actual == sorted(
        (f"c{a}", f"c{b}", b - a, b - a) for a in STOPS for b in STOPS[a:]
    )
    assert peak_mb < 15


def test_all_pairs_search_does_not_relax_edges_for_all_sources_at_once():
    edges = make_edge_records(make_clique_edges(1, 100))
    first_legs = [
        dict(zip(("source", "city", "distance"), edge.values())) for edge in edges
    ]
    actual, peak_mb = profile_search_task(edges, first_legs)
    assert [route for route in actual if route[0] != route[1]] == sorted(
        tuple(edge.values()) for edge in edges
    )
    assert peak_mb < 15
