"""Structural graph analysis: degrees, connected components, spanning forests and bridges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    when,
    xxhash64,
)

from milepost.graph.forest import MergeHierarchy
from milepost.graph.route_graph import RouteGraph
from milepost.graph.search import single_source_requests, propagate_min_rank, search
from milepost.operators.edges import sorted_endpoints, filter_valid_edges
from milepost.operators.ordering import add_global_rank
from milepost.schemas import EDGE_COLUMNS, PAIR_COLUMNS
from milepost.storage.scratch import IterationTables, checkpoint_and_measure


def find_busiest_origin(edges: DataFrame) -> str | None:
    """Return the origin with the most valid edges, breaking ties by name, or None if there are no valid edges."""
    top_row = (
        filter_valid_edges(edges)
        .groupBy("origin")
        .count()
        .orderBy(desc("count"), "origin")
        .first()
    )
    return top_row.origin if top_row else None


def compute_city_degree_profile(graph: RouteGraph) -> DataFrame:
    """Return each city's neighbour count, shortest and longest link, and number of outgoing two-leg walks."""
    dest_degrees = graph.degrees.lookup(
        col("city").alias("dest"), col("neighbor_count").alias("onward")
    )
    return (
        graph.edges.frame.join(dest_degrees, "dest")
        .groupBy(col("origin").alias("city"))
        .agg(
            count("*").alias("neighbor_count"),
            F.min("distance").alias("shortest_link"),
            F.max("distance").alias("longest_link"),
            F.sum("onward").alias("two_leg_walks"),
        )
    )


def find_connected_components(graph: RouteGraph) -> DataFrame:
    """Return (city, network, network_size), labelling each connected component with its minimum city name."""
    return graph.networks.frame


def compute_minimum_spanning_forest(graph: RouteGraph) -> DataFrame:
    """Return the links of minimum total distance that keep every component connected."""
    return MergeHierarchy(graph).forest()


def find_strongly_connected_components(graph: RouteGraph) -> DataFrame:
    """Return (city, group_name, group_size) for the strongly connected components of a directed graph.

    Each city gets a pseudorandom rank, and the minimum rank is propagated both forward and backward.
    If a city's two labels match, that rank identifies its component. Cities that differ in either label
    cannot share a component, so edges between them are dropped before repeating on the unassigned cities.
    """
    tables = IterationTables(graph.spark, "groups")
    ranks = add_global_rank(graph.cities.frame, xxhash64("city"), "city")
    assignments = ranks.frame
    unassigned = ranks
    edges = graph.edges
    is_assigned = col("reached_by") == col("reaches")
    while edges.rows:
        forward_graph = RouteGraph.of_edges(edges, graph.whole)
        reverse_graph = forward_graph.part(
            edges.frame.select("dest", "origin", "distance").toDF(*EDGE_COLUMNS)
        )
        min_ranks = (
            propagate_min_rank(forward_graph, unassigned)
            .toDF("city", "reached_by")
            .unionByName(
                propagate_min_rank(reverse_graph, unassigned).toDF("city", "reaches"),
                allowMissingColumns=True,
            )
        )
        labels = tables.save(
            min_ranks.groupBy("city").agg(
                *[F.min(name).alias(name) for name in ("reached_by", "reaches")]
            )
        )
        assignments = assignments.unionByName(
            labels.frame.filter(is_assigned).select(
                "city", col("reaches").alias("rank")
            )
        )
        unassigned_labels = labels.view(labels.frame.filter(~is_assigned)).peer()
        same_label_edges = edges.frame.join(
            unassigned_labels.withColumnRenamed("city", "origin"), "origin"
        ).join(
            unassigned_labels.withColumnRenamed("city", "dest"),
            ["dest", "reached_by", "reaches"],
        )
        edges = tables.supersede(edges, same_label_edges.select(EDGE_COLUMNS))
        unassigned = labels.view(
            ranks.frame.join(unassigned_labels, "city", "left_semi")
        )
    components = checkpoint_and_measure(
        assignments.groupBy("city").agg(F.min("rank").alias("rank"))
    )
    component_stats = checkpoint_and_measure(
        components.frame.groupBy("rank").agg(
            F.min("city").alias("group_name"), count("*").alias("group_size")
        )
    )
    return components.frame.join(component_stats.peer(), "rank").drop("rank")


def find_bridges(graph: RouteGraph) -> DataFrame:
    """Return the links whose removal disconnects a component, with the number of cities on each side.

    A bridge is the only link leaving some subtree of a spanning tree. Every link gets a 128-bit fingerprint.
    XOR-ing the fingerprints of all links incident to a subtree's cities cancels the internal links, so the result
    equals the tree link's fingerprint exactly when no other link leaves the subtree (Pritchard and Thurimella, 2011).
    """
    roots = graph.networks.view(
        graph.networks.frame.filter(col("city") == col("network"))
    )
    unit_weight_graph = graph.part(graph.edges.frame.withColumn("distance", lit(1.0)))
    tree = checkpoint_and_measure(
        search(unit_weight_graph, single_source_requests(roots), ["previous"]).select(
            "city", col("previous").alias("parent")
        )
    )
    fingerprint_aggs = [
        bit_xor(hash_col).alias(name)
        for name, hash_col in _link_fingerprint_columns().items()
    ]
    city_fingerprints = graph.edges.frame.groupBy(col("origin").alias("city")).agg(
        lit(1).cast("bigint").alias("size"), *fingerprint_aggs
    )
    subtrees = _aggregate_subtrees(city_fingerprints.join(tree.lookup(), "city"))

    tree_edges = subtrees.join(tree.lookup(), "city").join(
        graph.networks.lookup("city", "network_size"), "city"
    )
    bridges = tree_edges.withColumnsRenamed(
        {"city": "origin", "parent": "dest"}
    ).dropna(subset="dest")
    for name, hash_col in _link_fingerprint_columns().items():
        bridges = bridges.filter(col(name) == hash_col)
    subtree_size = col("size")
    remaining_size = col("network_size") - col("size")
    side_a = when(col("origin") < col("dest"), subtree_size).otherwise(remaining_size)
    return bridges.select(
        *sorted_endpoints(),
        side_a.alias("side_a"),
        (col("network_size") - side_a).alias("side_b")
    )


def _link_fingerprint_columns() -> dict[str, Column]:
    endpoints = least(*PAIR_COLUMNS), greatest(*PAIR_COLUMNS)
    return {name: xxhash64(lit(name), *endpoints) for name in ("high", "low")}


def _aggregate_subtrees(nodes: DataFrame) -> DataFrame:
    """Sum the sizes and XOR the fingerprints of (city, parent, ...) rows over each subtree.

    Pointer jumping doubles the distance to the ancestor on every iteration, so depth d takes log2(d) iterations.
    """
    tables = IterationTables(nodes.sparkSession, "subtrees")
    subtree_aggs = [
        F.sum("size").alias("size"),
        *[bit_xor(name).alias(name) for name in _link_fingerprint_columns()],
    ]
    state = tables.save(nodes, climbing=count("parent"))
    while state.metrics["climbing"]:
        ancestors = state.lookup(
            col("city").alias("parent"), col("parent").alias("ancestor")
        )
        current_totals = state.frame.join(ancestors, "parent", "left").drop("parent")
        descendant_totals = (
            state.frame.dropna(subset="parent")
            .drop("city")
            .withColumnRenamed("parent", "city")
        )
        grouped = current_totals.unionByName(
            descendant_totals, allowMissingColumns=True
        ).groupBy("city")
        state = tables.supersede(
            state,
            grouped.agg(F.max("ancestor").alias("parent"), *subtree_aggs),
            climbing=count("parent"),
        )
    return state.frame.drop("parent")
