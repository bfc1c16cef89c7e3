"""Exact shortest-path distances with no hop limit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    get,
    greatest,
    lit,
    size,
    struct,
    when,
)

from milepost.functions.distances import TOLERANCE, is_shorter
from milepost.graph.forest import MergeHierarchy
from milepost.graph.labels import shortest_routes
from milepost.graph.pairs import routes_between
from milepost.graph.route_graph import RouteGraph
from milepost.graph.search import PAIR_RENAMES, single_source_requests, search
from milepost.operators.edges import has_distinct_endpoints
from milepost.operators.hops import symmetrize_upper_triangle
from milepost.schemas import EDGE_COLUMNS, ENDPOINT_COLUMNS, PAIR_COLUMNS
from milepost.storage.scratch import Measured


def all_pairs_distances(
    edges: DataFrame, directed: bool = False, self_pairs: bool = False
) -> DataFrame:
    """Return the shortest distance for every connected pair. Negative distances raise ValueError.

    With `self_pairs`, each city is also paired with itself at the distance of its shortest round trip.
    """
    if directed:
        distances = compute_walk_distances(RouteGraph.one_way(edges))
    else:
        distances = symmetrize_upper_triangle(
            compute_walk_distances(RouteGraph.two_way(edges))
        )
    return distances if self_pairs else distances.filter(has_distinct_endpoints())


def compute_walk_distances(
    graph: RouteGraph, first_legs: Measured | None = None
) -> DataFrame:
    """Return the minimum distance per pair over walks that start with one of `first_legs` (default: any edge)."""
    first_legs = first_legs or graph.edges
    requests = first_legs.view(
        first_legs.frame.select(EDGE_COLUMNS).toDF("source", "city", "distance")
    )
    return search(graph, requests).withColumnsRenamed(PAIR_RENAMES)


def compute_unordered_pair_distances(graph: RouteGraph) -> DataFrame:
    """Return the shortest distances in an undirected graph, one row per pair with origin < dest."""
    return compute_walk_distances(graph).filter(col("origin") < col("dest"))


def compute_link_distances(graph: RouteGraph, pairs: Measured) -> Measured:
    """Return (city_a, city_b, distance) for each connected pair in `pairs`, which must be distinct.

    The search from each city_a stops at its farthest city_b, so this works best for few or nearby pairs.
    """
    routes = routes_between(
        graph, pairs.view(pairs.frame.select(ENDPOINT_COLUMNS).toDF(*PAIR_COLUMNS))
    )
    return pairs.view(routes.toDF(*ENDPOINT_COLUMNS, "distance"), growth=2)


def compute_trip_distances(graph: RouteGraph, pairs: DataFrame) -> DataFrame:
    """Like `compute_link_distances`, but uses hub labeling, which suits many, possibly distant, pairs."""
    return shortest_routes(
        graph, pairs.select(ENDPOINT_COLUMNS).toDF(*PAIR_COLUMNS)
    ).toDF(*ENDPOINT_COLUMNS, "distance")


def find_cities_within_radius(graph: RouteGraph, radius: float) -> DataFrame:
    """Return the pairs at most `radius` apart in an undirected graph. Each search is bounded by the radius."""
    max_distance = radius / (1 - TOLERANCE)
    pruned_graph = RouteGraph.of_links(
        graph.links.view(graph.links.frame.filter(col("distance") <= max_distance))
    )
    nearby_pairs = search(
        pruned_graph,
        single_source_requests(pruned_graph.cities, radius=lit(max_distance)),
    ).withColumnsRenamed(PAIR_RENAMES)
    return symmetrize_upper_triangle(nearby_pairs.filter(has_distinct_endpoints()))


def compute_hub_transfer_distances(graph: RouteGraph, hubs: DataFrame) -> DataFrame:
    """Return the shortest distances in an undirected graph, allowing transfers only at the cities in `hubs`."""
    hub_edges = graph.edges.frame.join(
        hubs.select(col("city").alias("origin")), "origin", "left_semi"
    )
    distances = compute_walk_distances(
        RouteGraph.of_edges(graph.edges.view(hub_edges)), first_legs=graph.edges
    )
    return symmetrize_upper_triangle(distances.filter(has_distinct_endpoints()))


def compute_hub_distances(graph: RouteGraph, hubs: DataFrame) -> DataFrame:
    """Return (hub, city, distance, fewest_legs) from each city in `hubs` to itself and every reachable city.

    The route with the fewest legs is not necessarily the shortest.
    """
    history = search(
        graph, single_source_requests(hubs.select("city").dropna()), ["legs", "before"]
    )
    return history.groupBy(col("source").alias("hub"), "city").agg(
        F.min("distance").alias("distance"), F.min("legs").alias("fewest_legs")
    )


def compute_bottleneck_distances(graph: RouteGraph, trips: DataFrame) -> DataFrame:
    """Return the minimax link distance for each distinct (origin, dest) in `trips`, or null if unreachable.

    No search is needed. When components are merged along their shortest links, the bottleneck is the
    longest merge link of either city below their lowest common ancestor (King, 1997).
    """
    ancestry = (
        MergeHierarchy(graph)
        .ancestry()
        .lookup("city", struct("network", "groups", "exits"))
    )
    pairs = trips.filter(has_distinct_endpoints()).select(PAIR_COLUMNS).distinct()
    pairs = pairs.join(ancestry.toDF("origin", "a"), "origin", "left").join(
        ancestry.toDF("dest", "b"), "dest", "left"
    )
    unmerged_levels = size(
        F.filter("a.groups", lambda group, level: group != get("b.groups", level))
    )
    bottleneck = greatest(
        *[
            array_max(F.slice(f"{endpoint}.exits", 1, unmerged_levels))
            for endpoint in ("a", "b")
        ]
    )
    return pairs.select(
        *PAIR_COLUMNS,
        when(col("a.network") == col("b.network"), bottleneck).alias("range_needed"),
    )


def find_redundant_links(graph: RouteGraph) -> DataFrame:
    """Return the links that have a shorter indirect route, with their direct and shortest distances."""
    shortest_distances = compute_link_distances(graph, graph.links).lookup(
        *ENDPOINT_COLUMNS, col("distance").alias("shortest_distance")
    )
    joined = graph.links.frame.withColumnRenamed("distance", "direct_distance").join(
        shortest_distances, ENDPOINT_COLUMNS
    )
    return joined.filter(is_shorter(col("shortest_distance"), col("direct_distance")))


def pivot_distance_tables(**tables: DataFrame) -> DataFrame:
    """Return one row per pair, with a nullable distance column named after each table. Uses a single shuffle."""
    combined = None
    for name, table in tables.items():
        renamed = table.select(*PAIR_COLUMNS, col("distance").alias(name))
        combined = (
            renamed
            if combined is None
            else combined.unionByName(renamed, allowMissingColumns=True)
        )
    return combined.groupBy(PAIR_COLUMNS).agg(
        *[F.min(name).alias(name) for name in tables]
    )


def diff_distances(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return (origin, dest, old_distance, new_distance) for added, removed and changed pairs."""
    old_distance = col("old_distance")
    new_distance = col("new_distance")
    has_changed = coalesce(
        is_shorter(old_distance, new_distance) | is_shorter(new_distance, old_distance),
        lit(True),
    )
    return pivot_distance_tables(old_distance=old, new_distance=new).filter(has_changed)
