"""Shortest-path search from many sources at once, shared by all path operators."""

from collections.abc import Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from milepost.graph.in_task.sweep import search_shard
from milepost.graph.join_search import SearchConstraints, search_by_joins
from milepost.graph.placement import ResultReducer, execute_requests, unchanged
from milepost.graph.route_graph import RouteGraph
from milepost.schemas import ROUTE_KEY_COLUMNS
from milepost.storage.scratch import Measured, ensure_measured

PAIR_RENAMES = {"source": "origin", "city": "dest"}
COLUMN_TYPES = {
    "source": "string",
    "city": "string",
    "distance": "double",
    "legs": "int",
    "before": "double",
    "until": "int",
    "shortest": "double",
    "radius": "double",
    "weight": "double",
    "previous": "string",
    "stops": "array<string>",
}


def single_source_requests(cities: DataFrame | Measured, **columns: Column) -> Measured:
    """Build one search request per `city`, with any optional `columns`. The cities must be distinct."""
    cities = ensure_measured(cities)
    starts = cities.frame.withColumns(
        {"source": col("city"), "distance": lit(0.0), **columns}
    )
    return cities.view(
        starts.select(*ROUTE_KEY_COLUMNS, "distance", *columns), growth=3
    )


def multi_source_requests(
    graph: RouteGraph, cities: Measured, initial_distance: Column
) -> Measured:
    """Build requests with one source per network, starting from each of its `cities` at `initial_distance`."""
    starts = graph.whole.with_network(cities.frame)
    return ensure_measured(
        starts.select(
            coalesce("network", "city").alias("source"),
            "city",
            initial_distance.alias("distance"),
        )
    )


def pair_requests(pairs: DataFrame | Measured) -> Measured:
    """Build requests from each origin to its destinations only, preserving optional `trips` and `radius` columns."""
    pairs = ensure_measured(pairs)
    trips = col("trips") if "trips" in pairs.frame.columns else lit(1)
    radius_aggs = (
        [F.max("radius").alias("radius")] if "radius" in pairs.frame.columns else []
    )
    source = col("origin").alias("source")
    starts = pairs.frame.groupBy(source, col("origin").alias("city")).agg(
        lit(0.0).alias("distance"), *radius_aggs
    )
    targets = pairs.frame.select(
        source, col("dest").alias("city"), trips.cast("double").alias("trips")
    )
    return pairs.view(starts.unionByName(targets, allowMissingColumns=True), growth=3)


def search(
    graph: RouteGraph,
    requests: DataFrame | Measured,
    details: Sequence[str] = (),
    rules: SearchConstraints = SearchConstraints(),
    summary: ResultReducer = unchanged,
) -> DataFrame:
    """Return (source, city, distance) for every city reachable from each source, including its start cities.

    A request (source, city, distance) starts `source` at `city` with that initial distance. A source
    is only an identifier and may have several start cities. Optional columns restrict its search:

    radius: routes whose total distance exceeds it are pruned.
    max_rank: edges whose `rank` exceeds it are not traversed.
    trips: marks a row without a distance as a target. Only targets are then returned, and a search
        stops once none of its targets can improve.

    `details` adds any of these columns:

    legs: the number of edges on the route, taking the fewest among equally short routes.
    previous: the predecessor of the route's last city; null for a start city.
    stops: all cities on the route.
    radius, weight: the source's single value for that request column, passed through to avoid a join.
    before: the minimum distance using fewer legs, or infinity if there is none. Requesting it turns
        the result into a history, with one row for each leg count that shortens the route.
    until, shortest: in a history, the next row's leg count (null for the last row) and the last row's distance.

    `summary` is applied to the routes of one subset of sources at a time, and its output is returned
    instead of the routes. This avoids materializing an all-pairs table.
    """
    columns = [*ROUTE_KEY_COLUMNS, "distance", *details]
    schema = ", ".join(f"{name} {COLUMN_TYPES[name]}" for name in columns)
    task_solver = partial(search_shard, columns=columns, **asdict(rules))
    join_solver = partial(search_by_joins, details=details, rules=rules)
    return execute_requests(
        graph, ensure_measured(requests), task_solver, join_solver, schema, summary
    )


def propagate_min_rank(graph: RouteGraph, ranks: Measured) -> DataFrame:
    """Return (city, rank) with the minimum rank among the cities in `ranks` that can reach each city."""
    zero_weight_graph = graph.part(graph.edges.frame.withColumn("distance", lit(0.0)))
    reached = search(
        zero_weight_graph,
        multi_source_requests(graph, ranks, col("rank").cast("double")),
    )
    return reached.select("city", col("distance").cast("bigint").alias("rank"))
