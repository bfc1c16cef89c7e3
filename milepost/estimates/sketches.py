"""Approximate counts and quantiles using mergeable sketches, whose size does not grow with the row count."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    date_format,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    least,
    left,
    length,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    split,
    substr,
    substring_index,
    xxhash64,
)

from milepost.functions.dates import utc_month
from milepost.graph.route_graph import RouteGraph
from milepost.operators.edges import has_endpoints, filter_valid_edges
from milepost.schemas import PAIR_COLUMNS
from milepost.storage.scratch import checkpoint_and_measure

# A HyperLogLog sketch with 2 ** lg_k registers has a standard error of 1.04 / sqrt(2 ** lg_k).
REACH_LG_K = 11
SIZE_LG_K = 14

# The error of a frequent-items sketch that tracks k items is at most this factor times N / k.
FREQUENT_ITEMS_ERROR = 3.5

# Partition sketches are merged in this many groups first, so no task has to merge them all.
MERGE_GROUPS = 256


def approx_leg_distance_quantiles(legs: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Return each origin's exact `reports` count and p50, p90 and p99 distances, with a rank error of 1 / accuracy."""
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "distance", [percentile / 100 for percentile in percentiles], accuracy
    )
    percentile_cols = [
        quantiles[index].alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    ]
    return (
        filter_valid_edges(legs)
        .groupBy("origin")
        .agg(count("*").alias("reports"), *percentile_cols)
    )


def approx_busiest_links(
    legs: DataFrame, support_divisor: int = 2000, error_divisor: int = 10_000
) -> DataFrame:
    """Return the ordered pairs that account for at least N / `support_divisor` of all N legs.

    Counts are accurate to within N / `error_divisor`. The sketch never undercounts, so no frequent pair is missed.
    """
    max_items_tracked = math.ceil(
        FREQUENT_ITEMS_ERROR * max(support_divisor, error_divisor)
    )
    pair_key = concat(length("origin"), lit(":"), *PAIR_COLUMNS)
    partial_sketches = (
        legs.filter(has_endpoints())
        .select(pair_key.alias("pair"), _merge_group())
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(pair, {max_items_tracked})").alias("sketch"),
            count("*").alias("legs"),
        )
    )
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {max_items_tracked})"
    )
    merged = partial_sketches.groupBy(lit("all")).agg(
        top_k.alias("top"), F.sum("legs").alias("legs")
    )
    frequent_pairs = merged.select("legs", inline("top")).filter(
        col("count") * support_divisor >= col("legs")
    )
    origin_length = substring_index("item", ":", 1).cast("int")
    concatenated_names = split("item", ":", 2)[1]
    return frequent_pairs.select(
        left(concatenated_names, origin_length).alias("origin"),
        substr(concatenated_names, origin_length + 1).alias("dest"),
        col("count").alias("reports_estimate"),
    )


def approx_network_size(legs: DataFrame) -> DataFrame:
    """Estimate distinct city and unordered pair counts per UTC travel month and overall (period "all") in one scan."""
    month = utc_month(col("travelled_at")).alias("month")
    hash_exprs = {
        "origins": xxhash64("origin"),
        "dests": xxhash64("dest"),
        "pairs": xxhash64(least(*PAIR_COLUMNS), greatest(*PAIR_COLUMNS)),
    }
    union_exprs = [hll_union_agg(name).alias(name) for name in hash_exprs]
    monthly_sketches = checkpoint_and_measure(
        legs.filter(has_endpoints())
        .select(month, _merge_group(), *PAIR_COLUMNS)
        .groupBy("month", "merge_group")
        .agg(
            *[
                hll_sketch_agg(hash_expr, SIZE_LG_K).alias(name)
                for name, hash_expr in hash_exprs.items()
            ]
        )
        .groupBy("month")
        .agg(*union_exprs)
    ).frame
    period_sketches = monthly_sketches.dropna(subset="month").select(
        date_format("month", "yyyy-MM").alias("period"), *hash_exprs
    )
    return period_sketches.unionByName(
        monthly_sketches.agg(*union_exprs).withColumn("period", lit("all"))
    ).select(
        "period",
        hll_sketch_estimate(hll_union("origins", "dests")).alias("cities_estimate"),
        hll_sketch_estimate("pairs").alias("pairs_estimate"),
    )


def approx_reach_counts(graph: RouteGraph, max_legs: int = 3) -> DataFrame:
    """Return (city, max_legs, reach_estimate): the estimated number of other cities reachable within 1, 2, ... legs.

    A city's reachable set is the union of its neighbours' reachable sets with one fewer leg. Merging
    sketches instead of sets takes one pass over the edges per leg (Boldi, Rosa and Vigna, 2011).
    """
    edges_with_self_loops = graph.edges.frame.select(PAIR_COLUMNS).union(
        graph.cities.frame.select("city", "city")
    )
    estimate = hll_sketch_estimate("sketch") - 1
    levels = [
        checkpoint_and_measure(
            edges_with_self_loops.groupBy("origin").agg(
                hll_sketch_agg(xxhash64("dest"), REACH_LG_K).alias("sketch")
            )
        )
    ]
    while len(levels) < max_legs:
        neighbour_sketches = edges_with_self_loops.join(
            levels[-1].lookup().toDF("dest", "sketch"), "dest"
        )
        levels.append(
            checkpoint_and_measure(
                neighbour_sketches.groupBy("origin").agg(
                    hll_union_agg("sketch").alias("sketch")
                )
            )
        )
    counts = [
        level.frame.select(
            col("origin").alias("city"),
            lit(num_legs).alias("legs"),
            estimate.alias("reach"),
        )
        for num_legs, level in enumerate(levels, start=1)
    ]
    # An estimate also applies to every higher leg limit; taking the maximum keeps the counts non-decreasing.
    leg_limits = explode(sequence("legs", lit(max_legs)))
    counts_by_limit = reduce(DataFrame.unionByName, counts).withColumn(
        "max_legs", leg_limits
    )
    return counts_by_limit.groupBy("city", "max_legs").agg(
        F.max("reach").alias("reach_estimate")
    )


def _merge_group() -> Column:
    return (spark_partition_id() % MERGE_GROUPS).alias("merge_group")
