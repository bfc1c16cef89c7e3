"""Balanced graph partitioning that co-locates linked cities (based on Aydin, Bateni and Mirrokni, 2016)."""

import math
import warnings
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    least,
    lit,
    max_by,
    reverse,
    struct,
    when,
)

from milepost.estimates.annealing import assign_buckets_by_annealing
from milepost.estimates.sampling import deterministic_uniform
from milepost.functions.cities import check_bucket_count
from milepost.graph.forest import MergeHierarchy
from milepost.graph.route_graph import RouteGraph
from milepost.operators.ordering import add_global_row_number
from milepost.schemas import ENDPOINT_COLUMNS
from milepost.storage.scratch import IterationTables, Measured, checkpoint_and_measure

# Fraction of cities eligible to move per iteration. If all could move, neighbours would swap buckets indefinitely.
MOVE_FRACTION = 0.7
# Stop refining when this many iterations together raise the share of intra-bucket links by less than MIN_GAIN.
EARLY_STOPPING_ROUNDS = 3
MIN_GAIN = 0.005
# A graph with more links than this is coarsened before it is annealed.
ANNEALED_LINKS = 200_000


def learned_buckets(
    graph: RouteGraph,
    num_buckets: int = 8,
    imbalance: float = 1.25,
    good_share: float = 0.7,
    min_share: float = 0.5,
    attempts: int = 3,
) -> DataFrame:
    """Return (city, bucket) for an undirected graph. No bucket exceeds `imbalance` times the mean size, rounded up.

    Cities are ordered by proximity and split into equal ranges. Local refinement then moves cities to
    the bucket with the most of their neighbours, subject to capacity, until the share of intra-bucket
    links reaches `good_share` or stops improving.

    If the share is still below `min_share`, link length was a poor heuristic. The fallback is simulated
    annealing on link counts alone, with new seeds and twice as many moves on each attempt. Finding the
    optimal cut is NP-hard, and even that cut may fall short, so a result below `min_share` is returned
    with a warning.
    """
    check_bucket_count(num_buckets)
    tables = IterationTables(graph.spark, "buckets")
    ordered_cities = _order_by_proximity(graph)
    capacity = math.ceil(imbalance * ordered_cities.rows / num_buckets)
    internal_share = coalesce(F.sum("at_home") / max(graph.edges.rows, 1), lit(1.0))

    def refine_buckets(buckets: DataFrame) -> Measured:
        best = current = tables.save(
            _propose_moves(graph, ordered_cities.view(buckets)), inside=internal_share
        )
        share_history = [_internal_link_fraction(best)]
        while share_history[-1] < good_share and (
            len(share_history) <= EARLY_STOPPING_ROUNDS
            or share_history[-1] - share_history[-1 - EARLY_STOPPING_ROUNDS] >= MIN_GAIN
        ):
            reassigned = tables.save(
                _apply_moves(
                    current,
                    capacity,
                    deterministic_uniform(f"move {len(share_history)}", "city")
                    <= MOVE_FRACTION,
                )
            )
            current = tables.supersede(
                reassigned, _propose_moves(graph, reassigned), inside=internal_share
            )
            best = max(best, current, key=_internal_link_fraction)
            share_history.append(_internal_link_fraction(best))
        return best

    initial_bucket = expr(
        f"(position - 1) * {num_buckets} div {max(ordered_cities.rows, 1)}"
    ).cast("int")
    best = refine_buckets(ordered_cities.frame.select("city", initial_bucket))
    if _internal_link_fraction(best) < min_share:
        groups, links, group_size = _coarsen(graph, ordered_cities)
        for attempt in range(
            attempts
            if capacity // group_size * num_buckets * group_size >= ordered_cities.rows
            else 0
        ):
            group_buckets = assign_buckets_by_annealing(
                links,
                math.ceil(ordered_cities.rows / group_size),
                num_buckets,
                capacity // group_size,
                attempt,
            )
            buckets = groups.join(broadcast(group_buckets), "group").select(
                "city", "bucket"
            )
            candidate = (
                refine_buckets(buckets)
                if group_size > 1
                else tables.save(
                    _propose_moves(graph, ordered_cities.view(buckets)),
                    inside=internal_share,
                )
            )
            best = max(best, candidate, key=_internal_link_fraction)
            if _internal_link_fraction(best) >= min_share:
                break
        else:
            warnings.warn(
                f"the best buckets found keep only {_internal_link_fraction(best):.1%} of the links inside",
                stacklevel=2,
            )
    return best.frame.select("city", "bucket")


def _internal_link_fraction(buckets: Measured) -> float:
    return buckets.metrics["inside"]


def _order_by_proximity(graph: RouteGraph) -> Measured:
    """Assign each city a `position` in a linear ordering that keeps the endpoints of short links close."""
    lineage = (
        MergeHierarchy(graph)
        .ancestry()
        .frame.select("city", "network", reverse("groups").alias("lineage"))
    )
    return add_global_row_number(lineage, "network", "lineage")


def _coarsen(
    graph: RouteGraph, ordered_cities: Measured
) -> tuple[DataFrame, Measured, int]:
    """Return a (city, group) mapping, at most ANNEALED_LINKS rows of (group_a, group_b, count), and the group size.

    Low-degree cities are grouped first because each link accounts for more of their connectivity.
    """
    group_size = 1
    if graph.links.rows > ANNEALED_LINKS:
        group_size = math.ceil(ordered_cities.rows / math.isqrt(2 * ANNEALED_LINKS))
        links_with_degrees = _join_endpoint_values(
            graph, graph.degrees, "count_a", "count_b"
        )
        weighted_links = links_with_degrees.select(
            *ENDPOINT_COLUMNS,
            (col("count_a").cast("double") * col("count_b")).alias("distance"),
        )
        ordered_cities = _order_by_proximity(
            RouteGraph.of_links(checkpoint_and_measure(weighted_links))
        )
    groups = ordered_cities.view(
        ordered_cities.frame.selectExpr(
            "city", f"(position - 1) div {group_size} AS group"
        )
    )
    group_cols = ["group_a", "group_b"]
    cross_group_links = _join_endpoint_values(graph, groups, *group_cols).filter(
        "group_a != group_b"
    )
    return (
        groups.frame,
        checkpoint_and_measure(
            cross_group_links.groupBy(least(*group_cols), greatest(*group_cols))
            .count()
            .toDF(*group_cols, "count")
        ),
        group_size,
    )


def _join_endpoint_values(
    graph: RouteGraph, values: Measured, *names: str
) -> DataFrame:
    links = graph.links.frame
    for endpoint, name in zip(ENDPOINT_COLUMNS, names):
        links = links.join(values.lookup().toDF(endpoint, name), endpoint)
    return links


def _propose_moves(graph: RouteGraph, buckets: Measured) -> DataFrame:
    """Return each city's bucket, same-bucket neighbour count (`at_home`), target bucket (`wanted`) and move `gain`."""
    neighbour_counts = (
        graph.edges.frame.join(buckets.lookup().toDF("origin", "bucket"), "origin")
        .join(buckets.lookup().toDF("dest", "wanted"), "dest")
        .groupBy(col("origin").alias("city"), "bucket", "wanted")
        .count()
    )
    internal_degree = F.max(
        when(col("wanted") == col("bucket"), col("count")).otherwise(0)
    )
    return neighbour_counts.groupBy("city", "bucket").agg(
        internal_degree.alias("at_home"),
        max_by("wanted", struct("count", F.hash("city", "wanted"))).alias("wanted"),
        (F.max("count") - internal_degree).alias("gain"),
    )


def _apply_moves(proposals: Measured, capacity: int, is_eligible: Column) -> DataFrame:
    """Apply the highest-gain moves that keep every bucket within `capacity` and return (city, bucket).

    Only counts per bucket pair are collected to the driver; the moves themselves stay distributed.
    """
    candidate_moves = proposals.frame.filter((col("gain") > 0) & is_eligible)
    ranked_moves = add_global_row_number(
        candidate_moves, "bucket", "wanted", desc("gain"), "city"
    )
    bucket_pair_stats = (
        ranked_moves.frame.groupBy("bucket", "wanted")
        .agg(F.min("position"), F.count("*"))
        .collect()
    )
    move_counts = Counter(
        {(source, target): count for source, target, _, count in bucket_pair_stats}
    )
    free_capacity = {
        bucket: capacity - size
        for bucket, size in proposals.frame.groupBy("bucket").count().collect()
    }
    cutoffs = []
    for source, target, first_position, count in sorted(bucket_pair_stats):
        # Swaps leave bucket sizes unchanged; any additional moves consume free capacity.
        num_swaps = min(count, move_counts[target, source])
        num_extra_moves = max(0, min(count - num_swaps, free_capacity[target]))
        free_capacity[target] -= num_extra_moves
        cutoffs.append((source, target, first_position + num_swaps + num_extra_moves))
    quotas = broadcast(
        proposals.frame.sparkSession.createDataFrame(
            cutoffs, "bucket int, wanted int, cut bigint"
        )
    )
    accepted_moves = ranked_moves.frame.join(quotas, ["bucket", "wanted"]).filter(
        col("position") < col("cut")
    )
    moves = ranked_moves.view(accepted_moves).lookup(
        "city", col("wanted").alias("new_bucket")
    )
    return proposals.frame.join(moves, "city", "left").select(
        "city", coalesce("new_bucket", "bucket").alias("bucket")
    )
