"""Greedy k-median selection of depot sites within each network."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct

from milepost.estimates.sampling import find_nearest_sites
from milepost.graph.route_graph import RouteGraph
from milepost.graph.search import single_source_requests, search
from milepost.storage.scratch import Measured, checkpoint_and_measure


def place_depots(graph: RouteGraph, sites: int = 3) -> DataFrame:
    """Select `sites` sites per network of an undirected graph and return (city, is_site, site, distance).

    Each iteration adds one site to every network: the city that minimises the total distance, with ties
    broken by name. Every city is both a candidate and a client. Distances are aggregated per candidate
    during the search, so no pairwise table is materialised.
    """
    if sites < 1:
        raise ValueError(f"sites must be at least 1, not {sites}")

    def sum_distances(distances: DataFrame) -> DataFrame:
        return distances.groupBy(col("source").alias("city")).agg(
            F.sum("distance").alias("cost")
        )

    selected_sites = checkpoint_and_measure(
        _select_lowest_cost_sites(
            graph,
            search(
                graph, single_source_requests(graph.networks), summary=sum_distances
            ),
        )
    )
    for _ in range(sites - 1):
        candidates = _candidate_cost_deltas(graph, selected_sites).join(
            selected_sites.peer(), "city", "left_anti"
        )
        selected_sites = checkpoint_and_measure(
            selected_sites.frame.union(_select_lowest_cost_sites(graph, candidates))
        )
    is_site = (col("city") == col("site")).alias("is_site")
    return find_nearest_sites(graph, selected_sites).select(
        "city", is_site, "site", "distance"
    )


def _candidate_cost_deltas(graph: RouteGraph, selected_sites: Measured) -> DataFrame:
    """Return partial sums (city, cost) of the cost change from adding each city as a site.

    Each client's search radius is limited to the distance to its current site.
    """
    clients = checkpoint_and_measure(
        find_nearest_sites(graph, selected_sites).select(
            "city", col("distance").alias("served")
        )
    )

    def sum_cost_deltas(distances: DataFrame) -> DataFrame:
        return distances.groupBy("city").agg(
            F.sum(col("distance") - col("radius")).alias("cost")
        )

    return search(
        graph,
        single_source_requests(clients, radius=col("served")),
        ["radius"],
        summary=sum_cost_deltas,
    )


def _select_lowest_cost_sites(graph: RouteGraph, costs: DataFrame) -> DataFrame:
    totals = graph.with_network(costs.groupBy("city").agg(F.sum("cost").alias("cost")))
    return (
        totals.groupBy("network")
        .agg(min_by("city", struct("cost", "city")).alias("city"))
        .select("city")
    )
