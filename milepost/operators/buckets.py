"""Shortest-path search within hash buckets of cities, and metrics for the resulting loss of accuracy.

A bucketed search is cheap because it ignores every route that leaves a bucket. Its distances are
upper bounds, exact only with a single bucket.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from milepost import limits
from milepost.functions.cities import check_bucket_count, city_bucket
from milepost.functions.distances import is_shorter
from milepost.graph.route_graph import RouteGraph
from milepost.operators.distances import compute_walk_distances
from milepost.operators.edges import (
    LINK_TO_EDGE_COLUMNS,
    links_to_edges,
    filter_valid_edges,
)
from milepost.operators.hops import symmetrize_upper_triangle
from milepost.schemas import LINK_COLUMNS, PAIR_COLUMNS
from milepost.storage.scratch import checkpoint_and_measure

DEFAULT_BUCKETS = 10
LOSS_SCHEMA = "num_buckets int, exact_pairs bigint, longer_pairs bigint, missing_pairs bigint, excess_miles double"


def assign_buckets(edges: DataFrame, num_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Return the valid edges with a `bucket` column holding the hash bucket of their origin."""
    return filter_valid_edges(edges).withColumn(
        "bucket", city_bucket(col("origin"), num_buckets)
    )


def bucket_vertices(bucketed_edges: DataFrame) -> DataFrame:
    """Return (bucket, vertex) for each distinct origin. These are the cities a bucket's search may visit."""
    return bucketed_edges.select("bucket", col("origin").alias("vertex")).distinct()


def bucketed_shortest_distances(
    edges: DataFrame, num_buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Return shortest distances within each bucket, including round trips, plus direct cross-bucket links."""
    check_bucket_count(num_buckets)
    return bucketed_distances(RouteGraph.two_way(edges), num_buckets)


def bucketed_distances(graph: RouteGraph, num_buckets: int) -> DataFrame:
    """Compute `bucketed_shortest_distances` for a prebuilt undirected graph.

    Buckets only filter links and do not limit parallelism: the intra-bucket links are searched like
    any other graph, so eight buckets can still use a thousand executors.
    """
    intra_bucket_graph, cross_bucket_links = _split_by_buckets(graph, num_buckets)
    return symmetrize_upper_triangle(
        compute_walk_distances(intra_bucket_graph)
    ).unionByName(links_to_edges(cross_bucket_links))


def bucket_balance(graph: RouteGraph, bucket_counts: Sequence[int]) -> DataFrame:
    """Count the cities, intra-bucket links and cross-bucket links per bucket, for each bucket count."""
    cities = _with_bucket_columns(graph.cities.frame, bucket_counts, bucket="city")
    edges = _with_bucket_columns(
        graph.edges.frame, bucket_counts, bucket="origin", other_bucket="dest"
    )
    counts = graph.spark.range(1, numPartitions=1).select(
        explode(lit(list(bucket_counts))).alias("num_buckets")
    )
    all_buckets = counts.withColumn(
        "bucket", explode(sequence(lit(0), col("num_buckets") - 1))
    )
    is_intra_bucket = col("bucket") == col("other_bucket")
    return (
        cities.unionByName(edges, allowMissingColumns=True)
        .unionByName(all_buckets, allowMissingColumns=True)
        .groupBy("num_buckets", "bucket")
        .agg(
            F.count("city").alias("cities"),
            (count_if(is_intra_bucket) / 2).cast("bigint").alias("inside_links"),
            count_if(~is_intra_bucket).alias("crossing_links"),
        )
    )


def bucketing_loss(graph: RouteGraph, bucket_counts: Sequence[int]) -> DataFrame:
    """Count the ordered pairs that a bucketed search computes exactly, overestimates or misses, per bucket count.

    Missing pairs are derived from the network sizes. Only the pairs that a bucketed search finds are
    compared with the exact distances, one batch of origins at a time.
    """
    num_connected_pairs = (
        graph.networks.frame.agg(F.sum(col("network_size") - 1)).first()[0] or 0
    )
    splits = {count: _split_by_buckets(graph, count) for count in bucket_counts}
    num_batches = math.ceil(num_connected_pairs / limits.state_rows(graph.spark))
    totals = dict.fromkeys(bucket_counts, (0, 0, 0.0))
    for batch_index in range(num_batches):
        in_batch = pmod(xxhash64("origin"), lit(num_batches)) == batch_index
        for count, *batch_totals in _compare_with_shortest_distances(
            graph, splits, in_batch
        ).collect():
            totals[count] = tuple(
                total + 2 * delta for total, delta in zip(totals[count], batch_totals)
            )
    losses = [
        (count, *sums[:2], num_connected_pairs - sum(sums[:2]), sums[2])
        for count, sums in totals.items()
    ]
    return graph.spark.createDataFrame(losses, LOSS_SCHEMA)


def _split_by_buckets(
    graph: RouteGraph, num_buckets: int
) -> tuple[RouteGraph, DataFrame]:
    """Split a graph into its intra-bucket subgraph and its cross-bucket links."""
    is_intra_bucket = city_bucket(col("city_a"), num_buckets) == city_bucket(
        col("city_b"), num_buckets
    )
    return RouteGraph.of_links(
        checkpoint_and_measure(graph.links.frame.filter(is_intra_bucket))
    ), graph.links.frame.filter(~is_intra_bucket).select(LINK_COLUMNS)


def _compare_with_shortest_distances(
    graph: RouteGraph, splits: dict[int, tuple[RouteGraph, DataFrame]], in_batch: Column
) -> DataFrame:
    """Count the batch's exact and overestimated unordered pairs and sum the excess distance, per bucket count."""

    def compute_batch_distances(subgraph: RouteGraph) -> DataFrame:
        walks = compute_walk_distances(
            subgraph, subgraph.edges.view(subgraph.edges.frame.filter(in_batch))
        )
        return walks.filter(col("origin") < col("dest"))

    def estimate_distances(num_buckets: int) -> DataFrame:
        intra_bucket_graph, cross_bucket_links = splits[num_buckets]
        estimates = compute_batch_distances(intra_bucket_graph).unionByName(
            cross_bucket_links.withColumnsRenamed(LINK_TO_EDGE_COLUMNS).filter(in_batch)
        )
        return estimates.select(
            *PAIR_COLUMNS,
            lit(num_buckets).alias("num_buckets"),
            col("distance").alias("found")
        )

    estimates = checkpoint_and_measure(
        reduce(DataFrame.unionByName, map(estimate_distances, splits))
    )
    is_overestimate = is_shorter(col("distance"), col("found"))
    excess = F.sum(when(is_overestimate, col("found") - col("distance")).otherwise(0.0))
    comparison = compute_batch_distances(graph).join(estimates.lookup(), PAIR_COLUMNS)
    return comparison.groupBy("num_buckets").agg(
        count_if(~is_overestimate), count_if(is_overestimate), excess
    )


def _with_bucket_columns(
    df: DataFrame, bucket_counts: Sequence[int], **city_columns: str
) -> DataFrame:
    """Replicate each row per bucket count, adding `num_buckets` and a bucket column for each of `city_columns`."""

    def build_bucket_struct(num_buckets: int) -> Column:
        buckets = [
            city_bucket(col(column), num_buckets).alias(name)
            for name, column in city_columns.items()
        ]
        return struct(lit(num_buckets).alias("num_buckets"), *buckets)

    return df.select(
        "*", inline(array([build_bucket_struct(count) for count in bucket_counts]))
    )
