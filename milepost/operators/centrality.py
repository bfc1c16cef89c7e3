"""Centrality metrics for cities and links in an undirected graph.

Distances are aggregated in the tasks that compute them. For a network too large for a single task,
routes are materialized for only one batch of source cities at a time.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    least,
    lit,
    log,
    max_by,
    pmod,
    xxhash64,
)

from milepost.functions.distances import TOLERANCE, is_shorter
from milepost.graph.flows import edge_flows, compute_trip_flows
from milepost.graph.route_graph import RouteGraph
from milepost.graph.search import single_source_requests, search
from milepost.operators.edges import (
    LINK_TO_EDGE_COLUMNS,
    has_distinct_endpoints,
    sorted_endpoints,
)
from milepost.operators.ordering import get_top_n_per_group, add_global_row_number
from milepost.schemas import ENDPOINT_COLUMNS, LINK_COLUMNS
from milepost.storage.scratch import IterationTables, Measured, checkpoint_and_measure

# Bounds are differences of summed distances, so they need a larger floating-point tolerance than the sums.
BOUND_TOLERANCE = 1e-9

# The probe count grows by this factor per iteration, so even a cycle graph, where bounds prune nothing, needs few.
PROBE_GROWTH_FACTOR = 8

# Log distances, bounded by MAX_ABS_LOG, are quantized into levels somewhat coarser than the tie tolerance.
MAX_QUANTIZATION_LEVELS = 1 << 30
MAX_ABS_LOG = 750


def compute_city_closeness(graph: RouteGraph) -> DataFrame:
    """Return each city's reachable city count, mean and maximum distance, and farthest city (ties broken by name).

    The farthest city is found in the same pass by finely quantizing distances. A second search from a city
    is only needed in the rare case that its highest quantization level cannot resolve ties.
    """
    indexed_cities = add_global_row_number(graph.cities.frame, "city")
    stride = indexed_cities.rows + 1
    levels_per_unit = min(MAX_QUANTIZATION_LEVELS, (1 << 62) // (MAX_ABS_LOG * stride))

    def quantize(distance: Column) -> Column:
        return floor(coalesce(log(distance), lit(-MAX_ABS_LOG)) * levels_per_unit + 0.5)

    def aggregate_by_source(distances: DataFrame) -> DataFrame:
        sort_key = quantize(col("distance")) * stride - col("position")
        destinations = distances.filter(col("source") != col("city")).join(
            indexed_cities.lookup(), "city"
        )
        return destinations.groupBy("source").agg(
            count("*").alias("reachable"),
            avg("distance").alias("mean_distance"),
            F.max("distance").alias("max_distance"),
            pmod(-F.max(sort_key), lit(stride)).alias("position"),
            max_by("distance", sort_key).alias("distance"),
        )

    summary = search(
        graph, single_source_requests(indexed_cities), summary=aggregate_by_source
    ).join(indexed_cities.lookup(), "position")
    max_distance = col("max_distance")
    is_farthest = ~is_shorter(col("distance"), max_distance)
    is_resolved = is_farthest & (
        quantize(max_distance * (1 - TOLERANCE)) == quantize(max_distance)
    )
    summary = checkpoint_and_measure(summary, unsettled=count_if(~is_resolved))
    summary_columns = ["source", "reachable", "mean_distance", "max_distance"]
    resolved = summary.frame.filter(is_resolved).select(*summary_columns, "city")
    if summary.metrics["unsettled"]:
        unresolved = checkpoint_and_measure(
            summary.frame.filter(~is_resolved).select(summary_columns)
        )

        def resolve_farthest_city(distances: DataFrame) -> DataFrame:
            return (
                distances.join(unresolved.lookup(), "source")
                .filter(is_farthest)
                .groupBy(summary_columns)
                .agg(F.min("city"))
            )

        resolved = resolved.union(
            search(
                graph,
                single_source_requests(unresolved.renamed({"source": "city"})),
                summary=resolve_farthest_city,
            )
        )
    return resolved.toDF("city", *summary_columns[1:], "farthest_city")


def compute_network_diameters(
    graph: RouteGraph, probe_all_up_to: int = 2048
) -> DataFrame:
    """Return (network, cities, diameter, radius, center) from each network's maximum and minimum eccentricity.

    Networks of up to `probe_all_up_to` cities are searched from every city. In larger networks, each
    search bounds the other cities' eccentricities, and cities that cannot affect the result are
    pruned (Takes and Kosters, 2011). The result is exact either way.
    """
    eccentricities = _compute_candidate_eccentricities(graph, probe_all_up_to)
    extremes = eccentricities.view(_aggregate_diameter_and_radius(eccentricities.frame))
    centers = eccentricities.frame.join(extremes.lookup(), "network").filter(
        ~is_shorter(col("radius"), col("eccentricity"))
    )
    num_cities = col("network_size").alias("cities")
    return centers.groupBy("network", num_cities, "diameter", "radius").agg(
        F.min("city").alias("center")
    )


def compute_city_betweenness(graph: RouteGraph) -> DataFrame:
    """Compute each city's unnormalized betweenness centrality. Link distances must be positive."""
    transit_flows = edge_flows(graph, single_source_requests(graph.cities)).select(
        col("origin").alias("city"), "through"
    )
    all_cities = graph.cities.frame.withColumn("through", lit(0.0))
    return (
        transit_flows.unionByName(all_cities)
        .groupBy("city")
        .agg((F.sum("through") / 2).alias("betweenness"))
    )


def compute_link_load(graph: RouteGraph, trips: DataFrame) -> DataFrame:
    """Sum `trips` per link, splitting each evenly across its shortest routes. Link distances must be positive."""
    demand = (
        trips.filter(has_distinct_endpoints())
        .groupBy(sorted_endpoints())
        .agg(count("*").alias("trips"))
    )
    flows = compute_trip_flows(
        graph, checkpoint_and_measure(demand.withColumnsRenamed(LINK_TO_EDGE_COLUMNS))
    ).select(*sorted_endpoints(), "trips")
    all_links = graph.links.frame.select(LINK_COLUMNS).withColumn("trips", lit(0.0))
    return (
        all_links.unionByName(flows, allowMissingColumns=True)
        .groupBy(ENDPOINT_COLUMNS)
        .agg(F.min("distance").alias("distance"), F.sum("trips").alias("trips"))
    )


def _aggregate_diameter_and_radius(eccentricities: DataFrame) -> DataFrame:
    return eccentricities.groupBy("network").agg(
        F.max("eccentricity").alias("diameter"), F.min("eccentricity").alias("radius")
    )


def _compute_eccentricities(graph: RouteGraph, distances: DataFrame) -> Measured:
    eccentricities = distances.groupBy(col("source").alias("city")).agg(
        F.max("distance").alias("eccentricity")
    )
    return checkpoint_and_measure(eccentricities.join(graph.networks.lookup(), "city"))


def _compute_candidate_eccentricities(
    graph: RouteGraph, probe_all_up_to: int
) -> Measured:
    """Compute eccentricities for all candidate centers and enough other cities to determine the diameter."""
    if graph.networks.metrics["largest"] <= probe_all_up_to:
        return _compute_eccentricities(
            graph, search(graph, single_source_requests(graph.networks))
        )
    tables = IterationTables(graph.spark, "eccentricities")
    candidates = tables.save(
        graph.networks.frame.withColumns({"low": lit(0.0), "high": lit(math.inf)})
    )
    results = []
    probes_per_network = PROBE_GROWTH_FACTOR
    while candidates.rows:
        distances = search(
            graph,
            single_source_requests(
                _choose_probes(candidates.frame, probe_all_up_to, probes_per_network)
            ),
        )
        probed = _compute_eccentricities(graph, distances)
        results.append(probed.frame)
        extremes = checkpoint_and_measure(
            _aggregate_diameter_and_radius(reduce(DataFrame.unionByName, results))
        )
        unprobed = candidates.frame.join(probed.lookup("city"), "city", "left_anti")
        is_candidate = (col("low") <= col("radius") * (1 + BOUND_TOLERANCE)) | (
            col("high") > col("diameter")
        )
        remaining = (
            _tighten_bounds(unprobed, distances, probed)
            .join(extremes.lookup(), "network")
            .filter(is_candidate)
        )
        candidates = tables.supersede(candidates, remaining.select(unprobed.columns))
        probes_per_network *= PROBE_GROWTH_FACTOR
    return checkpoint_and_measure(reduce(DataFrame.unionByName, results))


def _choose_probes(
    candidates: DataFrame, probe_all_up_to: int, top_n: int
) -> DataFrame:
    is_small = col("network_size") <= probe_all_up_to
    probes = candidates.filter(is_small).select("city")
    for sort_order in (asc("low"), desc("high")):
        top_candidates = get_top_n_per_group(
            candidates.filter(~is_small),
            ["network"],
            [sort_order, xxhash64("city")],
            top_n,
        )
        probes = probes.unionByName(top_candidates.select("city"))
    return probes.distinct()


def _tighten_bounds(
    candidates: DataFrame, distances: DataFrame, probed: Measured
) -> DataFrame:
    """Tighten each candidate's eccentricity bounds by applying the triangle inequality to every probed city."""
    distance = col("distance")
    eccentricity = col("eccentricity")
    bounds = (
        distances.join(
            probed.lookup(col("city").alias("source"), "eccentricity"), "source"
        )
        .groupBy("city")
        .agg(
            F.max(greatest(distance, eccentricity - distance)).alias("at_least"),
            F.min(eccentricity + distance).alias("at_most"),
        )
    )
    updated_bounds = {
        "low": greatest("low", "at_least"),
        "high": least("high", "at_most"),
    }
    return candidates.join(bounds.hint("merge"), "city").withColumns(updated_bounds)
