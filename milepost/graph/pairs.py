"""Shortest routes between given pairs of cities in an undirected graph."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, concat, reverse, size, struct

from milepost.graph.route_graph import RouteGraph
from milepost.graph.search import (
    PAIR_RENAMES,
    SearchConstraints,
    pair_requests,
    single_source_requests,
    search,
)
from milepost.operators.edges import min_distance_expr
from milepost.schemas import EDGE_COLUMNS, PAIR_COLUMNS
from milepost.storage.scratch import Measured, checkpoint_and_measure


def routes_between(
    graph: RouteGraph,
    pairs: Measured,
    details: Sequence[str] = (),
    max_legs: int | None = None,
) -> DataFrame:
    """Return (origin, dest, distance) for each connected pair in the distinct (origin, dest) `pairs`.

    If `details` includes "legs", a pair can have several routes, including the shortest for every leg
    limit. "stops" adds the cities on each route.

    A search that crosses a giant hub expands to the whole network, so these hubs are removed first. A
    route either avoids all of them or combines two routes found by a single search from a hub.
    """
    search_details = [*details, "before"] if "legs" in details else details
    constraints = SearchConstraints(max_legs)
    split = graph.hub_split
    remaining_graph = split.rest if split else graph
    routes = (
        search(remaining_graph, pair_requests(pairs), search_details, constraints)
        .withColumnsRenamed(PAIR_RENAMES)
        .select(*EDGE_COLUMNS, *details)
    )
    if split is None:
        return routes
    hub_routes = checkpoint_and_measure(
        search(graph, single_source_requests(split.cities), search_details, constraints)
    )
    routes_via_hubs = join_via_hubs(
        pairs.frame.select(PAIR_COLUMNS), hub_routes, details
    )
    if "legs" not in details:
        return (
            routes.unionByName(routes_via_hubs)
            .groupBy(PAIR_COLUMNS)
            .agg(min_distance_expr())
        )
    return routes.unionByName(routes_via_hubs)


def join_via_hubs(
    pairs: DataFrame, hub_routes: Measured, details: Sequence[str] = ()
) -> DataFrame:
    """Join `pairs` to the routes from each hub, returning one row per route through a hub, with its distance."""
    segments = hub_routes.lookup("source", "city", struct("distance", *details))
    joined = pairs.join(segments.toDF("hub", "origin", "inward"), "origin").join(
        segments.toDF("hub", "dest", "outward"), ["hub", "dest"]
    )
    route_columns = {
        name: col(f"inward.{name}") + col(f"outward.{name}")
        for name in ("distance", "legs")
    }
    route_columns["stops"] = concat(
        reverse("inward.stops"), F.slice("outward.stops", 2, size("outward.stops"))
    )
    routes = joined.select(
        *pairs.columns,
        *[route_columns[name].alias(name) for name in ("distance", *details)],
    )
    return (
        routes.filter(array_distinct("stops") == col("stops"))
        if "stops" in details
        else routes
    )
