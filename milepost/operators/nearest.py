"""Nearest-neighbor queries on an undirected graph. Cost scales with the number of links, not city pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, xxhash64

from milepost.functions.distances import TOLERANCE, is_shorter
from milepost.graph.route_graph import RouteGraph
from milepost.graph.search import (
    PAIR_RENAMES,
    multi_source_requests,
    single_source_requests,
    propagate_min_rank,
    search,
)
from milepost.operators.edges import has_distinct_endpoints
from milepost.operators.hops import HopExpander
from milepost.operators.ordering import (
    get_top_n_per_group,
    add_global_rank,
    get_shortest_n_per_group,
)
from milepost.schemas import EDGE_COLUMNS
from milepost.storage.scratch import IterationTables, checkpoint_and_measure


def find_nearest_depot(graph: RouteGraph, depots: DataFrame) -> DataFrame:
    """Return (city, depot_id, distance) for each city's nearest depot, with nulls if none is reachable.

    One multi-source search per network computes the distances. Depot IDs are then propagated along
    the shortest-path edges, with ties broken by the smallest ID.
    """
    depot_cities = (
        depots.dropna(subset="city")
        .groupBy("city")
        .agg(F.min("depot_id").alias("depot_id"))
    )
    depot_cities = add_global_rank(depot_cities, "depot_id")
    depot_distances = checkpoint_and_measure(
        search(graph, multi_source_requests(graph, depot_cities, lit(0.0))).drop(
            "source"
        )
    )

    edges = graph.edges.frame
    for endpoint in ("origin", "dest"):
        edges = edges.join(
            depot_distances.peer(
                col("city").alias(endpoint), col("distance").alias(f"to_{endpoint}")
            ),
            endpoint,
        )
    shortest_path_edges = edges.filter(
        ~is_shorter(col("to_dest"), col("to_origin") + col("distance"))
    ).select(EDGE_COLUMNS)
    assignments = depot_distances.view(
        propagate_min_rank(graph.part(shortest_path_edges), depot_cities)
    )
    return (
        graph.cities.frame.join(assignments.peer(), "city", "left")
        .join(depot_cities.peer("rank", "depot_id"), "rank", "left")
        .join(depot_distances.peer(), "city", "left")
        .select("city", "depot_id", "distance")
    )


def find_nearest_cities(graph: RouteGraph, k: int = 5) -> DataFrame:
    """Return (origin, position, dest, distance) for the `k` nearest other cities, breaking ties by name.

    Each of a city's nearest cities is also among the nearest of the neighbor it is reached through.
    Top-k lists, which include the city itself, are therefore propagated between neighbors until convergence.

    The exception is a leg so long that distances which differ at the neighbor tie within the tolerance.
    Cities whose radius is large enough for this get an extra search, bounded by the last city on their list.
    """
    tables = IterationTables(graph.spark, "nearest")
    self_loops = graph.cities.frame.select("city", "city", lit(0.0)).toDF(*EDGE_COLUMNS)
    first_legs = checkpoint_and_measure(
        graph.edges.frame.select(EDGE_COLUMNS).unionByName(self_loops)
    ).frame
    checksum = bit_xor(xxhash64(*EDGE_COLUMNS))

    def select_nearest(candidates: DataFrame) -> DataFrame:
        return get_shortest_n_per_group(candidates, ["origin"], ["dest"], k + 1)

    nearest = tables.save(select_nearest(first_legs), content=checksum)
    previous_metrics = None
    while nearest.metrics != previous_metrics:
        known_distances = nearest.frame.select(EDGE_COLUMNS)
        previous_metrics = nearest.metrics
        candidate_walks = HopExpander(nearest).extend(
            first_legs.unionByName(known_distances)
        )
        nearest = tables.supersede(
            nearest, select_nearest(candidate_walks), content=checksum
        )

    distance = col("distance")
    radius = col("radius")
    radii = nearest.view(
        nearest.frame.groupBy("origin").agg(F.max(distance).alias("radius"))
    )
    candidate_walks = (
        HopExpander(nearest).extend(first_legs).join(radii.lookup(), "origin")
    )
    non_tied_walks = candidate_walks.filter(
        is_shorter(distance, radius) | is_shorter(radius, distance)
    )
    min_gap = non_tied_walks.agg(F.min(F.abs(distance - radius))).first()[0]
    origins_to_recheck = checkpoint_and_measure(
        radii.frame.filter(2 * TOLERANCE * radius >= lit(min_gap))
    )
    ranked = nearest.frame
    if origins_to_recheck.rows:
        requests = single_source_requests(
            origins_to_recheck.renamed({"origin": "city"}),
            radius=radius / (1 - TOLERANCE),
        )
        recomputed = select_nearest(
            search(graph, requests).withColumnsRenamed(PAIR_RENAMES)
        )
        ranked = ranked.join(
            origins_to_recheck.lookup(), "origin", "left_anti"
        ).unionByName(recomputed)
    non_self_pairs = ranked.filter(has_distinct_endpoints())
    return get_top_n_per_group(non_self_pairs, ["origin"], ["position"], k).select(
        "origin", "position", "dest", "distance"
    )
