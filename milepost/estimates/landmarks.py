"""Estimate distances in an undirected graph from each city's distances to a few landmarks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, log, sqrt

from milepost.estimates.sampling import deterministic_uniform
from milepost.graph.route_graph import RouteGraph
from milepost.graph.search import single_source_requests, search
from milepost.operators.distance_index import DistanceIndex, hub_labels
from milepost.operators.edges import has_distinct_endpoints, min_distance_expr
from milepost.operators.ordering import get_top_n_per_group
from milepost.storage.scratch import Measured, checkpoint_and_measure


def choose_landmarks(graph: RouteGraph, count: int) -> Measured:
    """Sample `count` cities per network, weighted by squared degree, and return (city, position, network_size)."""
    cities = graph.networks.frame.join(graph.degrees.lookup(), "city")
    sampling_key = -log(deterministic_uniform("landmark", "city")) / F.pow(
        "neighbor_count", 2
    )
    return checkpoint_and_measure(
        get_top_n_per_group(cities, ["network"], [sampling_key, "city"], count).select(
            "city", "position", "network_size"
        )
    )


def landmark_summary(
    graph: RouteGraph, max_landmarks: int = 24, local_legs: int = 3
) -> DataFrame:
    """Build a small, nearly constant number of DistanceIndex labels per city.

    Every city is labelled with all landmarks of its network, so connectivity checks are exact, and long
    trips pass near a landmark. A network of n cities gets sqrt(n) landmarks, up to `max_landmarks`.
    Short trips are covered by the hubs within `local_legs` of each city.
    """
    candidates = choose_landmarks(graph, max_landmarks)
    landmarks = candidates.view(
        candidates.frame.filter(col("position") <= ceil(sqrt("network_size")))
    )
    landmark_labels = search(
        graph, single_source_requests(landmarks)
    ).withColumnRenamed("source", "hub")
    return (
        hub_labels(graph, local_legs)
        .unionByName(landmark_labels)
        .groupBy("city", "hub")
        .agg(min_distance_expr())
    )


def approx_trip_distances(index: DistanceIndex, trips: DataFrame) -> DataFrame:
    """Return (request_id, connected, estimate) for requests between distinct cities. Estimates are upper bounds."""
    trip_distances = index.lookup(trips.filter(has_distinct_endpoints()))
    estimate = col("distance")
    return trip_distances.select(
        "request_id",
        estimate.isNotNull().alias("connected"),
        estimate.alias("estimate"),
    )
