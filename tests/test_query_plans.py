"""Test the physical plan properties that the library relies on at scale."""

import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from milepost import limits
from milepost.graph import placement
from milepost.graph.search import multi_source_requests, single_source_requests
from milepost.operators.centrality import compute_city_betweenness
from milepost.operators.fanout import SkewAwareJoin
from milepost.plans.text_jobs import run_direct_distance_stages
from milepost.queries import buckets, edges, hops, text_files
from milepost.storage.scratch import checkpoint_and_measure
from tests import brute_force
from tests.conftest import FIXED_PARTITIONS, settings
from tests.samples import (
    build_graph,
    collect_by_key,
    make_grid_edges,
    read_part_files,
    write_text_folder,
)


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain_query(query):
        with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
            query(spark, f"{data_root}/sf0.001").explain()
        return capsys.readouterr().out

    return explain_query


def count_shuffles(plan):
    return len(re.findall(r"- Exchange ", plan))


@pytest.mark.parametrize(
    "query",
    [edges.min_direct_edges, edges.min_undirected_edges, edges.distinct_neighbors],
)
def test_leg_aggregation_uses_one_column_pruned_scan_and_one_shuffle(plan_of, query):
    plan = plan_of(query)
    assert plan.count("FileScan") == count_shuffles(plan) == 1
    assert plan.index("Exchange") < plan.rindex("HashAggregate")
    assert "ReadSchema: struct<origin:string,dest:string,distance:double>" in plan
    assert "LessThan(distance,Infinity)" in plan


@pytest.mark.parametrize(
    "query",
    [
        edges.symmetrize_edges,
        edges.flatten_adjacency,
        buckets.assign_buckets,
        text_files.read_routes_header_csv,
    ],
)
def test_narrow_transformations_avoid_shuffles_and_python_udfs(plan_of, query):
    plan = plan_of(query)
    assert (
        plan.count("FileScan") == 1
        and count_shuffles(plan) == 0
        and "Python" not in plan
    )


def test_filter_after_bucket_assignment_is_pushed_down_to_scan(plan_of):
    assert "EqualTo(leg_id,7)" in plan_of(
        lambda *args: buckets.assign_buckets(*args).filter("leg_id = 7")
    )


def test_hub_neighbor_writes_are_balanced_across_tasks(spark, tmp_path):
    source = write_text_folder(tmp_path / "in", [f"hub,c{i},5" for i in range(3000)])
    with settings(spark, FIXED_PARTITIONS):
        run_direct_distance_stages(
            spark, source, str(tmp_path / "stages"), str(tmp_path / "out")
        )
    for stage in ("hop2", "hop3"):
        hub_rows_per_file = [
            sum(line.startswith("hub") for line in lines)
            for lines in read_part_files(tmp_path / "stages" / stage)
        ]
        assert sum(hub_rows_per_file) == 3000 and max(hub_rows_per_file) < 1200


@pytest.mark.parametrize("broadcast_bytes", [64 << 20, 2000])
def test_small_source_sets_and_multi_source_searches_are_balanced_across_tasks(
    spark, monkeypatch, broadcast_bytes
):
    def count_requests(shard):
        return [
            pa.record_batch(
                {
                    "requests": [
                        sum(batch.requests.num_rows for batch in shard.batches())
                    ]
                }
            )
        ]

    monkeypatch.setattr(limits, "task_slots", lambda spark: 8)
    monkeypatch.setattr(placement, "VISITS_PER_COPY", 1000)
    graph = build_graph(
        spark,
        make_grid_edges(12)
        + [edge for i in range(100) for edge in make_grid_edges(2, prefix=f"s{i}_")],
    )
    hub_requests = single_source_requests(graph.cities.frame.filter("city LIKE 'm3%'"))
    for requests, expected_total in (
        (hub_requests, 12),
        (multi_source_requests(graph, graph.cities, lit(0.0)), 544),
    ):
        with settings(spark, {limits.BROADCAST_BYTES: broadcast_bytes}):
            counts = placement.execute_requests(
                graph, requests, count_requests, None, "requests bigint"
            ).collect()
        assert (
            sum(row.requests for row in counts) == expected_total
            and max(counts).requests <= expected_total / 3
        )


def test_broadcast_hop_joins_share_one_shuffle(plan_of):
    plan = plan_of(hops.three_hop_distances)
    assert plan.count("BroadcastHashJoin") == 2 and count_shuffles(plan) == 1


def test_skewed_join_key_is_balanced_across_tasks(spark):
    skewed_table = checkpoint_and_measure(
        spark.range(400).select(lit("hub").alias("via"), "id")
    )
    no_coalesce_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.shuffle.partitions": 16,
    }
    with settings(
        spark, {limits.BROADCAST_BYTES: 1, limits.HOT_KEY_ROWS: 10, **no_coalesce_conf}
    ):
        joined_df = SkewAwareJoin(skewed_table, "via").join(
            skewed_table.frame.toDF("via", "other")
        )
        rows_per_task = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert (
        sum(rows_per_task) == 400 * 400 and max(rows_per_task) < sum(rows_per_task) / 3
    )


def test_oversized_component_falls_back_to_joins(spark):
    def count_links(shard):
        return shard.links.group_by([]).aggregate([([], "count_all")]).to_batches()

    def count_oversized_edges(oversized_edges, requests, tables):
        return spark.range(1).select(
            lit(-oversized_edges.rows).cast("bigint").alias("count_all")
        )

    small_component_edges = [
        edge for i in range(200) for edge in make_grid_edges(2, prefix=f"s{i}_")
    ]
    graph = build_graph(spark, make_grid_edges(12) + small_component_edges)
    with settings(spark, {limits.TASK_BYTES: 20_000}):
        requests = single_source_requests(graph.cities)
        counts_df = placement.execute_requests(
            graph, requests, count_links, count_oversized_edges, "count_all bigint"
        )
    negated_join_count, *in_task_counts = sorted(
        row.count_all for row in counts_df.collect()
    )
    assert -negated_join_count == 2 * len(make_grid_edges(12)) and sum(
        in_task_counts
    ) == 2 * len(small_component_edges)
    assert max(in_task_counts) * graph.edges.size / graph.edges.rows < 20_000


def test_component_replicas_partition_sources_without_duplicating_edges(
    spark, monkeypatch
):
    monkeypatch.setattr(placement, "VISITS_PER_COPY", 100)
    monkeypatch.setattr(placement, "MANY_COPIES", 1)
    links = brute_force.links(make_grid_edges(10))
    graph = build_graph(spark, make_grid_edges(10))
    with settings(spark, {limits.BROADCAST_BYTES: 2000}):
        actual = collect_by_key(compute_city_betweenness(graph), 1)
    expected, _ = brute_force.compute_traffic_load(
        links, [(a, b) for a, b in brute_force.shortest(links) if a < b]
    )
    assert actual == pytest.approx(expected)
