import math

import pytest
from pyspark.sql.functions import map_keys, spark_partition_id

from milepost.operators import edges, ordering
from tests import brute_force
from tests.conftest import settings
from tests.samples import (
    CHAIN_EDGES,
    IRREGULAR_EDGES,
    INVALID_EDGES,
    frame,
    collect_by_key,
    random_edges,
    collect_sorted_rows,
    rows_equal,
)


def test_symmetrize_preserves_duplicates_and_doubles_self_loops(spark):
    result_df = edges.symmetrize_edges(frame(spark, CHAIN_EDGES + INVALID_EDGES))
    assert rows_equal(
        result_df,
        CHAIN_EDGES
        + [(dest, origin, distance) for origin, dest, distance in CHAIN_EDGES],
    )


def test_min_distance_for_directed_and_undirected_edges(spark):
    assert collect_by_key(
        edges.get_min_direct_edges(frame(spark, IRREGULAR_EDGES))
    ) == brute_force.min_edge_distances(IRREGULAR_EDGES, directed=True)
    assert collect_by_key(
        edges.get_min_undirected_edges(frame(spark, IRREGULAR_EDGES))
    ) == brute_force.min_edge_distances(IRREGULAR_EDGES)


def test_negative_zero_is_normalized_regardless_of_row_order(spark):
    for zeros in ([0.0, -0.0], [-0.0, 0.0]):
        (min_distance,) = collect_by_key(
            edges.get_min_direct_edges(
                frame(spark, [("A", "B", zero) for zero in zeros])
            )
        ).values()
        assert math.copysign(1, min_distance) == 1


def test_distinct_neighbors_preserves_parallel_edges_and_is_idempotent(spark):
    neighbors_df = edges.get_distinct_neighbors(
        frame(spark, CHAIN_EDGES + INVALID_EDGES)
    )
    assert rows_equal(
        neighbors_df,
        {
            *CHAIN_EDGES,
            *[(dest, origin, distance) for origin, dest, distance in CHAIN_EDGES],
        },
    )
    assert collect_sorted_rows(
        edges.get_distinct_neighbors(neighbors_df)
    ) == collect_sorted_rows(neighbors_df)


def test_flatten_adjacency_returns_direct_edges(spark):
    adjacency_df = edges.build_adjacency_map(frame(spark, IRREGULAR_EDGES))
    assert collect_by_key(
        edges.flatten_adjacency(adjacency_df)
    ) == brute_force.min_edge_distances(IRREGULAR_EDGES, directed=True)
    assert all(
        row[0] == sorted(row[0])
        for row in adjacency_df.select(map_keys("neighbors")).collect()
    )


def test_each_direct_stage_matches_recomputation_from_all_previous_stages(spark):
    routes_df = frame(spark, IRREGULAR_EDGES + CHAIN_EDGES)
    hop1_df, hop2_df, hop3_df, final_df = edges.build_direct_distance_stages(
        routes_df
    ).values()
    assert collect_sorted_rows(hop2_df) == collect_sorted_rows(
        edges.get_distinct_neighbors(routes_df.union(hop1_df))
    )
    assert collect_sorted_rows(hop3_df) == collect_sorted_rows(
        edges.get_distinct_neighbors(routes_df.union(hop1_df).union(hop2_df))
    )
    assert collect_sorted_rows(final_df) == collect_sorted_rows(
        edges.merge_min_distances(routes_df, hop1_df, hop2_df, hop3_df)
    )


@pytest.mark.parametrize("num_files", [1, 3])
def test_positions_are_consecutive_across_partitions(spark, num_files):
    rows = [
        *IRREGULAR_EDGES,
        *random_edges(3, 15, 150),
        ("a", "b,hub", 1.0),
        ("a,b", "hub", 1.0),
        ("a b", "hub", 1.0),
    ]
    pairs = sorted(
        brute_force.min_edge_distances(rows, directed=True),
        key=lambda pair: (",".join(pair), pair[0]),
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered_df = ordering.add_pair_positions(
            edges.get_min_direct_edges(frame(spark, rows))
        )
    actual = (
        ordering.repartition_and_sort_pairs(numbered_df, num_files)
        .withColumn("part", spark_partition_id())
        .collect()
    )
    assert {row.position: (row.origin, row.dest) for row in actual} == dict(
        enumerate(pairs, start=1)
    )
    assert actual == sorted(actual, key=lambda row: (row.part, row.position))
    assert len({row.part for row in actual}) == num_files


def test_distances_within_tolerance_are_ranked_as_ties(spark):
    # 2 ** 24 + 1 is halfway between two single-precision floats, so values on either side round to different ones.
    boundary = 2.0**24 + 1
    rows = [
        ("g", "d", 1.0),
        ("g", "c", boundary),
        ("g", "b", math.nextafter(boundary, math.inf)),
        ("g", "a", boundary + 0.001),
    ]
    shortest_df = ordering.get_shortest_n_per_group(
        frame(spark, rows), ["origin"], ["dest"], 2
    )
    assert collect_by_key(shortest_df.select("position", "dest"), 1) == {1: "d", 2: "b"}
