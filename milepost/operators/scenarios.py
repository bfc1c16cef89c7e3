"""What-if analysis for closing a city or adding a link in an undirected graph."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    when,
)

from milepost.functions.distances import is_shorter
from milepost.graph.route_graph import RouteGraph
from milepost.graph.search import single_source_requests, search
from milepost.operators.distances import (
    diff_distances,
    compute_trip_distances,
    compute_unordered_pair_distances,
)
from milepost.operators.edges import (
    EDGE_TO_LINK_COLUMNS,
    has_distinct_endpoints,
    links_to_edges,
    sorted_endpoints,
    filter_searchable_edges,
)
from milepost.operators.fanout import SkewAwareJoin
from milepost.schemas import ENDPOINT_COLUMNS, LINK_COLUMNS
from milepost.storage.scratch import Measured, checkpoint_and_measure

NETWORK_COLUMNS = ["network_a", "network_b"]


def compute_closure_impact(graph: RouteGraph, city: str | None) -> DataFrame:
    """Return (city_a, city_b, old_distance, new_distance) for pairs whose distance increases without `city`.

    `new_distance` is null where no route remains. Only the network containing the city is searched.
    """
    is_closed = {
        column: col(column) == lit(city) for column in ("city", "origin", "dest")
    }
    closed_city = graph.cities.view(graph.cities.frame.filter(is_closed["city"]))
    network_cities = graph.cities.view(
        search(graph, single_source_requests(closed_city)).select(
            col("city").alias("city_a")
        )
    )
    graph_before = RouteGraph.of_links(
        checkpoint_and_measure(
            graph.links.frame.join(network_cities.lookup(), "city_a", "left_semi")
        )
    )
    has_open_endpoints = ~is_closed["origin"] & ~is_closed["dest"]
    graph_after = graph_before.part(graph_before.edges.frame.filter(has_open_endpoints))
    changes = diff_distances(
        compute_unordered_pair_distances(graph_before).filter(has_open_endpoints),
        compute_unordered_pair_distances(graph_after),
    )
    return changes.withColumnsRenamed(EDGE_TO_LINK_COLUMNS)


def compute_proposed_link_benefit(
    graph: RouteGraph, proposals: DataFrame, trips: DataFrame
) -> DataFrame:
    """Return (proposal_id, shortened_trips, miles_saved, enabled_trips), evaluating each link independently.

    Proposals that are not valid links are dropped. Duplicate proposals and trips are evaluated only once.
    """
    valid_proposals = checkpoint_and_measure(
        _with_networks(
            graph,
            filter_searchable_edges(proposals).select(
                "proposal_id", *sorted_endpoints(), "distance"
            ),
        )
    )
    trip_counts = (
        trips.filter(has_distinct_endpoints())
        .groupBy(sorted_endpoints())
        .agg(count("*").alias("trips"))
    )
    demand = checkpoint_and_measure(_with_networks(graph, trip_counts))
    is_same_network = col("network_a") == col("network_b")

    # A link between two networks shortens no existing route and enables exactly the trips between them.
    enabled_trips = (
        demand.frame.filter(~is_same_network)
        .groupBy(NETWORK_COLUMNS)
        .agg(F.sum("trips").alias("enabled_trips"))
    )
    shortcuts = valid_proposals.view(
        valid_proposals.frame.filter(is_same_network)
        .select(*LINK_COLUMNS, "network_a")
        .distinct()
    )
    relevant_demand = demand.frame.filter(is_same_network).join(
        shortcuts.lookup("network_a"), "network_a", "left_semi"
    )
    savings = _compute_shortcut_savings(graph, shortcuts, demand.view(relevant_demand))
    return (
        valid_proposals.frame.join(
            valid_proposals.view(savings).lookup(), LINK_COLUMNS, "left"
        )
        .join(demand.view(enabled_trips).lookup(), NETWORK_COLUMNS, "left")
        .select("proposal_id", "shortened_trips", "miles_saved", "enabled_trips")
        .fillna(0)
    )


def _with_networks(graph: RouteGraph, links: DataFrame) -> DataFrame:
    """Add the networks of both endpoints, in sort order. An isolated city is treated as its own network."""
    for endpoint_column, network_column in zip(ENDPOINT_COLUMNS, NETWORK_COLUMNS):
        links = graph.with_network(links, endpoint_column, network_column).withColumn(
            network_column, coalesce(network_column, endpoint_column)
        )
    return links.withColumns(
        {"network_a": least(*NETWORK_COLUMNS), "network_b": greatest(*NETWORK_COLUMNS)}
    )


def _compute_shortcut_savings(
    graph: RouteGraph, shortcuts: Measured, demand: Measured
) -> DataFrame:
    """Return the number of shortened trips and the total miles saved for each shortcut.

    A trip can only improve if the shortcut brings its origin closer to city_b and its dest closer to
    city_a, so each shortcut is joined only with the trips of the cities it improves.
    """
    current_distances = compute_trip_distances(graph, demand.frame).withColumnRenamed(
        "distance", "current"
    )
    trip_join = SkewAwareJoin(
        checkpoint_and_measure(
            links_to_edges(
                current_distances.join(
                    demand.lookup(*ENDPOINT_COLUMNS, "trips"), ENDPOINT_COLUMNS
                )
            )
        ),
        "origin",
    )
    improved_cities = checkpoint_and_measure(_find_improved_cities(graph, shortcuts))
    is_closer_to_a = col("to_a") < col("to_b")
    origins = improved_cities.frame.filter(is_closer_to_a).select(
        *LINK_COLUMNS, col("city").alias("origin"), "to_a"
    )
    dests = improved_cities.view(improved_cities.frame.filter(~is_closer_to_a)).lookup(
        *LINK_COLUMNS, col("city").alias("dest"), "to_b"
    )
    new_distance = col("to_a") + col("distance") + col("to_b")
    return (
        trip_join.join(trip_join.spread(origins, *ENDPOINT_COLUMNS, "origin"))
        .join(dests, [*LINK_COLUMNS, "dest"])
        .filter(is_shorter(new_distance, col("current")))
        .groupBy(LINK_COLUMNS)
        .agg(
            F.sum("trips").alias("shortened_trips"),
            F.sum(col("trips") * (col("current") - new_distance)).alias("miles_saved"),
        )
    )


def _find_improved_cities(graph: RouteGraph, shortcuts: Measured) -> DataFrame:
    """Return the cities that each shortcut brings closer to its far endpoint, with distances `to_a` and `to_b`."""
    endpoints = shortcuts.view(
        shortcuts.frame.select(
            *LINK_COLUMNS, explode(array(*ENDPOINT_COLUMNS)).alias("source")
        ),
        growth=2,
    )
    reachable = search(
        graph,
        single_source_requests(
            endpoints.view(
                endpoints.frame.select(col("source").alias("city")).distinct()
            )
        ),
    )
    endpoint_distances = [
        F.min(when(col("source") == col(endpoint), col("away")).otherwise(math.inf))
        for endpoint in ENDPOINT_COLUMNS
    ]
    cities = (
        SkewAwareJoin(endpoints, "source")
        .join(reachable.withColumnRenamed("distance", "away"))
        .groupBy(*LINK_COLUMNS, "city")
        .agg(endpoint_distances[0].alias("to_a"), endpoint_distances[1].alias("to_b"))
    )
    return cities.filter(
        least("to_a", "to_b") + col("distance") < greatest("to_a", "to_b")
    )
