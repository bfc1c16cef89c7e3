"""Edge flows, computed by splitting trips evenly across their shortest routes and summing per edge.

Uses the accumulation of Brandes (2001): count the shortest routes into each city, then propagate each
city's demand backwards along them. Routes are never enumerated.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    when,
)

from milepost.functions.distances import TOLERANCE, is_shorter
from milepost.graph.in_task.loads import load_shard
from milepost.graph.join_search import search_by_joins
from milepost.graph.placement import execute_requests
from milepost.graph.route_graph import RouteGraph
from milepost.graph.search import pair_requests, single_source_requests, search
from milepost.operators.fanout import SkewAwareJoin
from milepost.schemas import EDGE_COLUMNS, PAIR_COLUMNS, ROUTE_KEY_COLUMNS
from milepost.storage.scratch import IterationTables, Measured, checkpoint_and_measure

FLOW_SCHEMA = "origin string, dest string, trips double, through double"


def edge_flows(graph: RouteGraph, requests: Measured) -> DataFrame:
    """Return partial sums (origin, dest, trips, through), to be aggregated by edge or by city.

    `through` excludes trips that start at the edge's origin. With `single_source_requests`, each
    source sends one trip to every reachable city; `pair_requests` specifies the trips explicitly.
    All distances must be strictly positive.
    """

    def sum_by_edge(flows: DataFrame) -> DataFrame:
        return flows.groupBy(PAIR_COLUMNS).agg(
            *[F.sum(name).alias(name) for name in ("trips", "through")]
        )

    shard_fn = partial(load_shard, tolerance=TOLERANCE)
    return execute_requests(
        graph, requests, shard_fn, _flows_by_joins, FLOW_SCHEMA, sum_by_edge
    )


def compute_trip_flows(graph: RouteGraph, demand: Measured) -> DataFrame:
    """Return partial sums (origin, dest, trips), in either direction, for `demand` in an undirected graph.

    `demand` has columns (origin, dest, trips). Per-trip searches never cross a giant hub. Instead, each
    trip is split between the routes that avoid all such hubs and, for each hub, those that reach it
    first. Routes via a hub are cut into two halves, both computed by searches from that hub.
    """
    split = graph.hub_split
    if split is None:
        return edge_flows(graph, pair_requests(demand)).drop("through")
    first_hub_graph = graph.part(
        graph.edges.frame.join(
            split.cities.lookup().toDF("dest"), "dest", "left_anti"
        ).select(EDGE_COLUMNS)
    )
    shares = checkpoint_and_measure(
        _split_demand_by_first_hub(graph, first_hub_graph, demand)
    ).frame
    flows = edge_flows(split.rest, pair_requests(shares.filter(isnull("hub"))))
    for subgraph, endpoint in ((first_hub_graph, "origin"), (graph, "dest")):
        hub_demand = (
            shares.filter(col("hub") != col(endpoint))
            .groupBy("hub", endpoint)
            .agg(F.sum("trips"))
        )
        flows = flows.unionByName(
            edge_flows(subgraph, pair_requests(hub_demand.toDF(*PAIR_COLUMNS, "trips")))
        )
    return flows.drop("through")


def _split_demand_by_first_hub(
    graph: RouteGraph, first_hub_graph: RouteGraph, demand: Measured
) -> DataFrame:
    """Return (origin, dest, hub, trips), with a null hub for hub-free routes. Ties are weighted by route count."""
    hubs, hub_free_graph = graph.hub_split
    inbound, outbound = (
        checkpoint_and_measure(search(g, single_source_requests(hubs), ["legs"]))
        for g in (first_hub_graph, graph)
    )
    via_hub = demand.frame.join(
        inbound.lookup(*ROUTE_KEY_COLUMNS, "distance").toDF("hub", "origin", "inward"),
        "origin",
    )
    via_hub = via_hub.join(
        outbound.lookup(*ROUTE_KEY_COLUMNS, "distance").toDF("hub", "dest", "outward"),
        ["hub", "dest"],
    )
    via_hub = via_hub.select(
        *PAIR_COLUMNS, "hub", (col("inward") + col("outward")).alias("distance")
    )
    radius = coalesce(F.min("distance") / (1 - TOLERANCE), lit(math.inf)).alias(
        "radius"
    )
    bounded_pairs = (
        via_hub.unionByName(demand.frame, allowMissingColumns=True)
        .groupBy(PAIR_COLUMNS)
        .agg(radius)
    )
    candidates = via_hub.unionByName(
        search(hub_free_graph, pair_requests(bounded_pairs)).toDF(*EDGE_COLUMNS),
        allowMissingColumns=True,
    )

    pair_window = Window.partitionBy(PAIR_COLUMNS)
    candidates = candidates.withColumn(
        "least", F.min("distance").over(pair_window)
    ).filter(~is_shorter(col("least"), col("distance")))
    candidates = checkpoint_and_measure(
        candidates.withColumn("tied", count("*").over(pair_window) > 1),
        tied=count_if("tied"),
    )
    shares = candidates.frame.join(demand.lookup(), PAIR_COLUMNS)
    fraction = lit(1.0)
    if candidates.metrics["tied"]:
        origins = candidates.frame.filter(col("tied") & isnull("hub")).groupBy(
            col("origin").alias("city")
        )
        requests = single_source_requests(
            origins.agg(F.max("distance").alias("far")),
            radius=col("far") / (1 - TOLERANCE),
        )
        hub_free_reached = checkpoint_and_measure(
            search(hub_free_graph, requests, ["legs"])
        )
        for count_column, subgraph, reached, join_keys in (
            ("routes_in", first_hub_graph, inbound, ["hub", "origin"]),
            ("routes_out", graph, outbound, ["hub", "dest"]),
            ("routes_around", hub_free_graph, hub_free_reached, PAIR_COLUMNS),
        ):
            shares = shares.join(
                _count_shortest_routes(subgraph, reached.frame).toDF(
                    *join_keys, count_column
                ),
                join_keys,
                "left",
            )
        route_count = when(isnull("hub"), col("routes_around")).otherwise(
            col("routes_in") * col("routes_out")
        )
        fraction = when(
            col("tied"), route_count / F.sum(route_count).over(pair_window)
        ).otherwise(fraction)
    return shares.select(*PAIR_COLUMNS, "hub", (col("trips") * fraction).alias("trips"))


def _count_shortest_routes(graph: RouteGraph, reached: DataFrame) -> DataFrame:
    """Return shortest-route counts as (source, city, amount), given single-source search results."""
    tables = IterationTables(graph.spark, "route-counts")
    dag_edges = tables.save(_shortest_path_edges(graph.edges, reached)).frame
    initial_counts = reached.filter(col("source") == col("city")).select(
        *ROUTE_KEY_COLUMNS, lit(1.0).alias("amount")
    )
    return _accumulate_along_edges(tables, initial_counts, dag_edges, "origin", "dest")


def _flows_by_joins(
    edges: Measured, requests: DataFrame, tables: IterationTables
) -> DataFrame:
    seeds = requests.filter(col("distance").isNotNull()).select(
        *ROUTE_KEY_COLUMNS, "distance"
    )
    reached = tables.save(search_by_joins(edges, seeds, tables, ["legs"])).frame
    dag_edges = tables.save(_shortest_path_edges(edges, reached)).frame

    route_counts = _accumulate_along_edges(
        tables,
        seeds.select(*ROUTE_KEY_COLUMNS, lit(1.0).alias("amount")),
        dag_edges,
        "origin",
        "dest",
    )
    if "trips" in requests.columns:
        demand = requests.filter(col("trips").isNotNull()).join(
            route_counts, ROUTE_KEY_COLUMNS
        )
    else:
        demand = route_counts.withColumn("trips", lit(1.0))
    trips_per_route = demand.select(
        *ROUTE_KEY_COLUMNS, (col("trips") / col("amount")).alias("amount")
    )
    downstream_demand = _accumulate_along_edges(
        tables, trips_per_route, dag_edges, "dest", "origin"
    )

    joined = dag_edges.join(
        route_counts.toDF("source", "origin", "routes"), ["source", "origin"]
    ).join(downstream_demand.toDF("source", "dest", "onward"), ["source", "dest"])
    trips = col("routes") * col("onward")
    through_trips = when(col("origin") == col("source"), 0.0).otherwise(trips)
    return joined.select(
        *PAIR_COLUMNS, trips.alias("trips"), through_trips.alias("through")
    )


def _shortest_path_edges(edges: Measured, reached: DataFrame) -> DataFrame:
    """Return (source, origin, dest) for the edges in each source's shortest-path DAG."""
    cost = struct("distance", "legs")
    origin_costs = reached.select(
        "source", col("city").alias("origin"), cost.alias("near")
    )
    dest_costs = reached.select("source", col("city").alias("dest"), cost.alias("far"))
    candidates = (
        SkewAwareJoin(edges, "origin")
        .join(origin_costs)
        .join(dest_costs.hint("merge"), ["source", "dest"])
    )
    is_detour = is_shorter(col("far.distance"), col("near.distance") + col("distance"))
    return candidates.filter(~is_detour & (col("near") < col("far"))).select(
        "source", *PAIR_COLUMNS
    )


def _accumulate_along_edges(
    tables: IterationTables,
    amounts: DataFrame,
    dag_edges: DataFrame,
    start: str,
    end: str,
) -> DataFrame:
    """Return (source, city, amount): each city's own amount plus all amounts propagated to it from `start` to `end`."""
    frontiers = [tables.save(amounts)]
    while frontiers[-1].rows:
        propagated = dag_edges.withColumnRenamed(start, "city").join(
            frontiers[-1].lookup(), ROUTE_KEY_COLUMNS
        )
        frontiers.append(
            tables.save(
                propagated.groupBy("source", col(end).alias("city")).agg(_sum_amount())
            )
        )
    totals = tables.save(
        tables.together(frontiers).groupBy(ROUTE_KEY_COLUMNS).agg(_sum_amount()),
        most=F.max("amount"),
    )
    for frontier in frontiers:
        tables.drop(frontier)
    if totals.metrics["most"] == math.inf:
        raise OverflowError("too many equally short routes to count")
    return totals.frame


def _sum_amount() -> Column:
    return F.sum("amount").alias("amount")
