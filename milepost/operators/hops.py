"""Hop-limited shortest distances.

These operators work on walks, which may revisit cities, so negative distances are allowed. Walks are
reduced to the minimum distance per pair after every hop, so a table never has more than one row per pair.
"""

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from milepost.graph.in_task.walks import extend_walks, walks_over_marked
from milepost.graph.placement import execute_requests
from milepost.graph.route_graph import RouteGraph
from milepost.operators.edges import (
    LINK_TO_EDGE_COLUMNS,
    EDGE_TO_LINK_COLUMNS,
    has_distinct_endpoints,
    links_to_edges,
    min_distance_expr,
    sorted_endpoints,
    merge_min_distances,
    get_min_direct_edges,
    get_min_links,
    get_min_undirected_edges,
    add_reverse_edges,
)
from milepost.operators.fanout import SkewAwareJoin
from milepost.schemas import EDGE_COLUMNS, EDGE_SCHEMA, PAIR_COLUMNS, ROUTE_KEY_COLUMNS
from milepost.storage.scratch import (
    IterationTables,
    Measured,
    measure_stored,
    checkpoint_and_measure,
)

StageCache = Callable[[str, Callable[[], DataFrame]], DataFrame]

# Edges with other column types, such as numeric city IDs, fall back to joins.
TASK_COLUMN_TYPES = {"origin": "string", "dest": "string", "distance": "double"}


class HopExpander:
    """Extends walks along the given legs, using one join per hop."""

    def __init__(self, legs: Measured):
        self._onward = SkewAwareJoin(
            legs.renamed({"origin": "via", "distance": "leg"}), "via"
        )

    def extend(self, walks: DataFrame, times: int = 1) -> DataFrame:
        """Extend `walks` by exactly `times` hops and return the minimum distance per pair."""
        # If the legs are broadcast, partitioning by origin avoids any further shuffle in the loop.
        walks = self._onward.spread(walks, "origin")
        for _ in range(times):
            joined = self._onward.join(walks.withColumnRenamed("dest", "via"))
            extended = joined.withColumn("distance", col("distance") + col("leg"))
            walks = extended.groupBy(PAIR_COLUMNS).agg(min_distance_expr())
        return walks


class NetworkHopExpander:
    """Like `HopExpander`, but co-locates walks with their network's legs once and runs all hops in that task.

    When the legs are too large to broadcast, a join shuffles every walk it produces. This class
    avoids that cost except for networks that are too large for a single task.
    """

    def __init__(self, legs: Measured):
        self._legs = legs
        # The graph is only used for partitioning, so duplicate legs and negative distances are allowed.
        self._graph = RouteGraph.of_edges(legs)

    def extend(self, walks: Measured, times: int = 1) -> DataFrame:
        """Extend `walks` by exactly `times` hops and return the minimum distance per pair."""

        def extend_with_joins(
            legs: Measured, requests: DataFrame, _: IterationTables
        ) -> DataFrame:
            return HopExpander(legs).extend(
                requests.select(*ROUTE_KEY_COLUMNS, "distance").toDF(*EDGE_COLUMNS),
                times,
            )

        if not times:
            return walks.frame
        if any(
            dict(table.frame.select(EDGE_COLUMNS).dtypes) != TASK_COLUMN_TYPES
            for table in (self._legs, walks)
        ):
            return HopExpander(self._legs).extend(walks.frame, times)
        requests = walks.renamed(dict(zip(PAIR_COLUMNS, ROUTE_KEY_COLUMNS)))
        extend_in_task = partial(extend_walks, times=times)
        return execute_requests(
            self._graph,
            requests,
            extend_in_task,
            extend_with_joins,
            EDGE_SCHEMA,
            in_slices=False,
        )


def materialize_direct_legs(edges: DataFrame, directed: bool = False) -> Measured:
    """Compute the minimum direct distance per ordered pair and checkpoint it for reuse."""
    if directed:
        return checkpoint_and_measure(get_min_direct_edges(edges))
    links = checkpoint_and_measure(get_min_links(edges))
    return links.view(links_to_edges(links.frame), growth=2)


def symmetrize_upper_triangle(distances: DataFrame) -> DataFrame:
    """Build a symmetric distance table from the pairs with origin <= dest.

    This halves the final aggregation and makes both directions bitwise identical, even though
    they would sum the same legs in opposite orders.
    """
    return add_reverse_edges(distances.filter(col("origin") <= col("dest")))


def compute_exact_hop_distances(
    edges: DataFrame, hops: int, directed: bool = False
) -> DataFrame:
    """Return the minimum distance per pair over walks of exactly `hops` legs, including self-pairs."""
    _validate_hops(hops)
    legs = materialize_direct_legs(edges, directed).for_joining
    walks = (
        HopExpander(legs).extend(legs.frame, hops - 1)
        if legs.fits_broadcast
        else NetworkHopExpander(legs).extend(legs, hops - 1)
    )
    return walks if directed else symmetrize_upper_triangle(walks)


def compute_two_hop_distances(edges: DataFrame, directed: bool = False) -> DataFrame:
    """Return the minimum distance per pair over walks of exactly two legs."""
    return compute_exact_hop_distances(edges, 2, directed)


def compute_three_hop_distances(edges: DataFrame, directed: bool = False) -> DataFrame:
    """Return the minimum distance per pair over walks of exactly three legs."""
    return compute_exact_hop_distances(edges, 3, directed)


def compute_bounded_walks(legs: Measured, max_hops: int) -> DataFrame:
    """Return the minimum distance per pair over 1 to `max_hops` hops. `legs` must have one row per pair."""
    return NetworkHopExpander(_with_zero_self_loops(legs)).extend(legs, max_hops - 1)


def compute_shortest_within_hops(
    edges: DataFrame,
    max_hops: int = 3,
    directed: bool = False,
    self_pairs: bool = False,
) -> DataFrame:
    """Return the minimum distance per pair over 1 to `max_hops` hops. `self_pairs` includes round trips."""
    _validate_hops(max_hops)
    walks = compute_bounded_walks(materialize_direct_legs(edges, directed), max_hops)
    if not self_pairs:
        walks = walks.filter(has_distinct_endpoints())
    return walks if directed else symmetrize_upper_triangle(walks)


def get_hop_stage_names(max_hops: int) -> list[str]:
    """Return the stage names used by `compute_staged_within_hops`."""
    _validate_hops(max_hops)
    return [f"hop{hops}" for hops in range(1, max_hops + 1)]


def compute_staged_within_hops(
    edges: DataFrame, max_hops: int, stage_cache: StageCache
) -> DataFrame:
    """Like `compute_shortest_within_hops`, but takes the minimum over stored tables of exactly 1, 2, ... hops.

    `stage_cache(name, build)` returns a stage's stored rows, calling `build` if they need to be computed.
    """
    first_name, *remaining_names = get_hop_stage_names(max_hops)
    stages = [stage_cache(first_name, lambda: get_min_undirected_edges(edges))]
    get_legs = cache(lambda: measure_stored(stages[0]))
    get_expander = cache(lambda: NetworkHopExpander(get_legs()))

    def extend_last_stage() -> DataFrame:
        return (
            HopExpander(get_legs()).extend(stages[-1])
            if get_legs().fits_broadcast
            else get_expander().extend(measure_stored(stages[-1]))
        )

    for name in remaining_names:
        stages.append(
            stage_cache(name, lambda: symmetrize_upper_triangle(extend_last_stage()))
        )
    return symmetrize_upper_triangle(
        merge_min_distances(*stages).filter(has_distinct_endpoints())
    )


def compute_three_hop_walks_via(marked_legs: DataFrame, legs: Measured) -> DataFrame:
    """Return (city_a, city_b, distance) for the shortest walks of up to three undirected `legs` that use a marked leg.

    Each marked leg must be the shortest between its endpoints. A network that fits in one task is processed in a
    single pass. The join fallback only appends legs, so it reverses walks to put the marked leg in every position.
    """

    def compute_with_joins(edges: Measured, *_) -> DataFrame:
        expander = HopExpander(
            _with_zero_self_loops(edges.view(edges.frame.select(EDGE_COLUMNS)))
        )
        within_two_hops = get_min_undirected_edges(
            expander.extend(edges.frame.filter("marked").select(EDGE_COLUMNS))
        )
        return get_min_links(
            expander.extend(within_two_hops).filter(has_distinct_endpoints())
        ).withColumnsRenamed(LINK_TO_EDGE_COLUMNS)

    all_legs = legs.frame.unionByName(
        marked_legs.withColumn("marked", lit(True)), allowMissingColumns=True
    )
    links = all_legs.groupBy(sorted_endpoints()).agg(
        min_distance_expr(), (count("marked") > 0).alias("marked")
    )
    graph = RouteGraph.of_links(checkpoint_and_measure(links))
    requests = checkpoint_and_measure(
        graph.cities.frame.withColumn("source", col("city"))
    )
    walks = execute_requests(
        graph,
        requests,
        walks_over_marked,
        compute_with_joins,
        EDGE_SCHEMA,
        in_slices=False,
    )
    return walks.withColumnsRenamed(EDGE_TO_LINK_COLUMNS)


def relax_paths(distances: DataFrame, via: str | None = None) -> DataFrame:
    """Relax each d(i, j) with d(i, k) + d(k, j), where k is `via` if given, or any city otherwise.

    Missing pairs are treated as having infinite distance, so the result can contain new pairs.
    """
    known_distances = materialize_direct_legs(distances, directed=True)
    if via is None:
        return compute_bounded_walks(known_distances, 2)
    outgoing_legs = checkpoint_and_measure(
        known_distances.frame.filter(col("origin") == via)
    )
    candidates = HopExpander(outgoing_legs).extend(
        known_distances.frame.filter(col("dest") == via)
    )
    return merge_min_distances(known_distances.frame, candidates)


def _with_zero_self_loops(legs: Measured) -> Measured:
    """Add a zero-distance self-loop at each destination, which turns "exactly n hops" into "at most n"."""
    self_loops = (
        legs.frame.select("dest")
        .distinct()
        .withColumns({"origin": col("dest"), "distance": lit(0.0)})
    )
    return checkpoint_and_measure(legs.frame.unionByName(self_loops))


def _validate_hops(hops: int) -> None:
    if hops < 1:
        raise ValueError(f"a walk has at least one leg, not {hops}")
