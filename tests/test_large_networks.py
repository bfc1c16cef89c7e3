"""Test that the large-graph strategies match the default results and keep their cost bounded."""

import random

import pytest
from pyspark.sql import functions as F
from pytest import approx

from milepost import limits
from milepost.estimates.landmarks import landmark_summary
from milepost.graph import flows, join_search
from milepost.graph.search import (
    SearchConstraints,
    pair_requests,
    single_source_requests,
    search,
)
from milepost.operators import centrality, thinning
from milepost.operators.distance_index import hub_labels
from milepost.storage.scratch import IterationTables
from tests import brute_force
from tests.conftest import settings
from tests.samples import (
    CHAIN_EDGES,
    frame,
    build_graph,
    collect_by_key,
    make_grid_edges,
    collect_sorted_rows,
)

PAIR_SCHEMA = "origin string, dest string"
FORCE_JOIN_LIMITS = {limits.TASK_BYTES: 200}


@pytest.fixture
def saved(monkeypatch):
    """Record every table saved through ``IterationTables.save``."""

    def save_and_record(*args, original_save=IterationTables.save, **metrics):
        tables.append(original_save(*args, **metrics))
        return tables[-1]

    tables = []
    monkeypatch.setattr(IterationTables, "save", save_and_record)
    return tables


def build_partitioned_graph(spark, edges):
    graph = build_graph(spark, edges)
    assert graph.network_loads.rows
    return graph


def test_long_path_converges_in_few_iterations_and_writes_only_improvements(
    spark, saved
):
    graph = build_partitioned_graph(
        spark, [(f"c{i}", f"c{i + 1}", 2.0) for i in range(300)]
    )
    with settings(spark, FORCE_JOIN_LIMITS):
        result_df = search(
            graph,
            single_source_requests(frame(spark, [("c0",)], "city string")),
            ["legs", "previous", "stops"],
        )
    path = [f"c{i}" for i in range(301)]
    assert collect_by_key(result_df) == {
        ("c0", path[n]): (2 * n, n, path[n - 1] if n else None, path[: n + 1])
        for n in range(301)
    }
    row_counts = [table.rows for table in saved if "clear" in table.frame.columns]
    assert len(row_counts) < 20 and sum(row_counts) < 2 * len(path)


@pytest.mark.parametrize("kind", ["history", "targets", "shadow"])
def test_join_search_with_shortcuts_matches_in_task_search(spark, monkeypatch, kind):
    monkeypatch.setattr(join_search, "PASSES_WITHOUT_SHORTCUTS", 1)
    rng = random.Random(2)
    cycle_edges = [
        (f"r{i}", f"r{(i + 1) % 14}", float(rng.randint(0, 9))) for i in range(14)
    ]
    graph = build_partitioned_graph(
        spark,
        [
            *cycle_edges,
            ("r0", "x", 30.0),
            ("x", "y", 30.0),
            ("y", "r8", 1.0),
            ("x", "z", 0.0),
        ],
    )
    ranked_graph = graph.part(
        graph.edges.frame.withColumn("rank", F.hash("dest").cast("double"))
    )
    search_args = {
        "history": (
            graph,
            single_source_requests(graph.cities),
            ["legs", "before", "until", "shortest"],
            SearchConstraints(max_legs=9),
        ),
        "targets": (
            graph,
            pair_requests(frame(spark, [("r1", "r9"), ("r13", "r6")], PAIR_SCHEMA)),
            ["legs", "before"],
        ),
        "shadow": (
            ranked_graph,
            single_source_requests(graph.cities, max_rank=F.hash("city") * 1.0),
            ["legs"],
            SearchConstraints(shadow=True),
        ),
    }[kind]
    with settings(spark, FORCE_JOIN_LIMITS):
        join_result_df = search(*search_args)
    assert collect_sorted_rows(join_result_df) == collect_sorted_rows(
        search(*search_args)
    )


def build_graph_with_supernodes(spark, edges, degree_threshold):
    with settings(spark, {limits.GIANT_HUB_LINKS: degree_threshold}):
        graph = build_graph(spark, edges)
        assert graph.hub_split
    return graph


@pytest.fixture(scope="module")
def many_hubs():
    """Return edges for a grid with ten hubs, using few distinct weights so that many paths tie."""
    rng = random.Random(5)
    cities = brute_force.cities(brute_force.links(make_grid_edges(6)))
    spokes = [
        (f"hub{hub}", city) for hub in range(10) for city in rng.sample(cities, 13)
    ]
    return [
        (a, b, float(rng.choice([1, 1, 2, 3, 4])))
        for a, b, *_ in make_grid_edges(6) + spokes + [("hub0", "hub1")] + CHAIN_EDGES
    ]


@pytest.mark.parametrize(
    "operator", [thinning.sparse_route_network, hub_labels, landmark_summary]
)
def test_supernode_split_preserves_results(spark, many_hubs, monkeypatch, operator):
    monkeypatch.setattr(thinning, "PROBES_PER_HUB", 40)
    split_graph = build_graph_with_supernodes(spark, many_hubs, 13)
    assert split_graph.hub_split.cities.rows >= 10
    assert collect_sorted_rows(operator(split_graph)) == collect_sorted_rows(
        operator(build_graph(spark, many_hubs))
    )


def test_link_load_splits_across_paths_through_and_around_supernodes(spark, many_hubs):
    links = brute_force.links(many_hubs)
    trips = [
        *random.Random(0).choices(list(brute_force.shortest(links)), k=600),
        ("hub0", "A"),
        ("hub0", "unserved"),
    ]
    result_df = centrality.compute_link_load(
        build_graph_with_supernodes(spark, many_hubs, 13),
        frame(spark, trips, PAIR_SCHEMA),
    )
    assert collect_by_key(result_df.drop("distance")) == approx(
        brute_force.compute_traffic_load(links, trips)[1]
    )


def test_spanner_finds_detour_between_supernodes(spark):
    spokes = [
        (hub, f"c{leaf}", distance)
        for leaf in range(8100)
        for hub, distance in (("H1", 10.0), ("H2", 11.0))
    ]
    result_df = thinning.sparse_route_network(
        build_graph(spark, [("H1", "x", 1.0), ("x", "H2", 1.0), *spokes])
    )
    assert result_df.filter("kept").count() == 8102


def test_large_star_graph_is_traversed_only_from_its_hub(spark, monkeypatch):
    def count_visits(graph, requests, original_edge_flows=flows.edge_flows):
        visit_counts.append(
            graph.edges.frame.count()
            * requests.frame.select("source").distinct().count()
        )
        return original_edge_flows(graph, requests)

    visit_counts, num_leaves = [], 32_000
    monkeypatch.setattr(flows, "edge_flows", count_visits)
    star_graph = build_graph(
        spark, [("hub", f"c{leaf}", 1.0 + leaf % 7) for leaf in range(num_leaves)]
    )
    trips_df = frame(
        spark,
        [(f"c{leaf}", f"c{(leaf + 1) % num_leaves}") for leaf in range(num_leaves)],
        PAIR_SCHEMA,
    )
    assert collect_by_key(
        centrality.compute_link_load(star_graph, trips_df).groupBy("trips").count(), 1
    ) == {2.0: num_leaves}
    assert sum(visit_counts) == 3 * num_leaves
