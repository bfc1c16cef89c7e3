"""Estimate all-pairs shortest distance statistics in an undirected graph from a sample of source cities.

Sampling is based on hashes of city names, so reruns and task retries select the same sample.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    percentile_approx,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from milepost.graph.route_graph import RouteGraph
from milepost.graph.search import single_source_requests, search
from milepost.operators.ordering import get_top_n_per_group
from milepost.storage.scratch import Measured, checkpoint_and_measure

UNIFORM_BITS = 53
CITIES_PER_ANCHOR = 16
PAIRS_PER_SOURCE = 32


def deterministic_uniform(salt: str, *columns: str) -> Column:
    """Hash `columns` to a deterministic uniform value in (0, 1]. Different salts give independent values."""
    return (
        shiftrightunsigned(xxhash64(lit(salt), *columns), 64 - UNIFORM_BITS) + 1
    ) / float(1 << UNIFORM_BITS)


def find_nearest_sites(graph: RouteGraph, sites: Measured) -> DataFrame:
    """Return (city, site, distance) for each city's nearest site.

    `sites` holds a few (city) rows per network. A site is always assigned to itself.
    """
    sort_key = struct(
        "distance", (col("source") != col("city")).alias("is_other"), "source"
    )
    nearest = (
        search(graph, single_source_requests(sites))
        .groupBy("city")
        .agg(F.min(sort_key).alias("nearest"))
    )
    return nearest.select(
        "city", col("nearest.source").alias("site"), "nearest.distance"
    )


def weighted_sample(graph: RouteGraph, sample_size: int) -> Measured:
    """Return (city, network, weight) for about `sample_size` cities per network, weighted to represent all cities.

    Networks with at most `sample_size` cities are included in full. In larger ones, a single remote city
    can dominate the total distance, so a city's inclusion probability increases with its distance from a
    few random anchors. Weights are scaled to sum to the number of cities in each anchor's cluster
    (based on Chechik, Cohen and Kaplan, 2015).
    """
    networks = graph.networks
    is_small = col("network_size") <= sample_size
    small_network_cities = networks.frame.filter(is_small).select(
        "city", "network", lit(1.0).alias("weight")
    )
    if networks.metrics["largest"] <= sample_size:
        return networks.view(small_network_cities)
    anchor_count = max(1, sample_size // CITIES_PER_ANCHOR)
    anchors = get_top_n_per_group(
        networks.frame.filter(~is_small),
        ["network"],
        [deterministic_uniform("anchor", "city")],
        anchor_count,
    )
    cities = checkpoint_and_measure(
        find_nearest_sites(graph, networks.view(anchors)).join(networks.peer(), "city")
    )
    cluster_sizes = cities.view(
        cities.frame.groupBy("site").agg(count("*").alias("around"))
    )
    distance_totals = cities.view(
        cities.frame.groupBy("network").agg(F.sum("distance").alias("spread"))
    )
    distance_share = coalesce(try_divide("distance", "spread"), lit(0.0))
    importance = (
        distance_share + 1 / col("network_size") + 1 / (anchor_count * col("around"))
    ) / 3
    inclusion_prob = least(sample_size * importance, lit(1.0))
    weighted_cities = checkpoint_and_measure(
        cities.frame.join(cluster_sizes.lookup(), "site")
        .join(distance_totals.lookup(), "network")
        .withColumns(
            {
                "is_certain": inclusion_prob == 1,
                "weight": when(
                    deterministic_uniform("sample", "city") <= inclusion_prob,
                    1 / inclusion_prob,
                ),
            }
        )
        .select("city", "network", "site", "is_certain", "weight")
    )
    scale_factors = weighted_cities.frame.groupBy("site", "is_certain").agg(
        (count("*") / F.sum("weight")).alias("scale")
    )
    sample = weighted_cities.frame.dropna(subset="weight").join(
        weighted_cities.view(scale_factors).lookup(), ["site", "is_certain"]
    )
    return checkpoint_and_measure(
        small_network_cities.union(
            sample.select("city", "network", col("weight") * col("scale"))
        )
    )


def approx_city_closeness(graph: RouteGraph, sample_size: int = 256) -> DataFrame:
    """Return each city's exact count of other reachable cities and its estimated mean distance to them."""
    sample = weighted_sample(graph, sample_size)
    distances = search(
        graph, single_source_requests(sample, weight=col("weight")), ["weight"]
    )
    totals = distances.groupBy("city").agg(
        F.sum(col("weight") * col("distance")).alias("total")
    )
    reachable_count = col("network_size") - 1
    totals_with_size = totals.join(graph.networks.peer("city", "network_size"), "city")
    return totals_with_size.select(
        "city",
        reachable_count.alias("reachable"),
        (col("total") / reachable_count).alias("mean_estimate"),
    )


def approx_pair_distance_quantiles(
    graph: RouteGraph,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90),
    sources: int = 2000,
) -> DataFrame:
    """Estimate (percent, distance) over all connected pairs, using about `sources` searches regardless of graph size.

    Sources are sampled in proportion to their pair count, and their pairs are subsampled so that every
    pair has the same inclusion probability. The standard error of a rank is below 0.36 / sqrt(sources).
    """
    networks = graph.networks
    reachable_count = col("network_size") - 1
    num_pairs = (
        networks.frame.agg(F.sum(reachable_count.cast("double"))).first()[0] or 1.0
    )
    pair_prob = min(1.0, sources * PAIRS_PER_SOURCE / num_pairs)
    source_prob = least(
        greatest(reachable_count * (sources / num_pairs), lit(pair_prob)), lit(1.0)
    )
    city_probs = networks.frame.select("city", source_prob.alias("chance"))
    sample = networks.view(
        city_probs.filter(deterministic_uniform("source", "city") <= col("chance"))
    )
    distances = search(graph, single_source_requests(sample)).join(
        sample.lookup().toDF("source", "chance"), "source"
    )
    is_sampled = (
        deterministic_uniform("pair", "source", "city") * col("chance") <= pair_prob
    )
    quantiles = percentile_approx(
        "distance", [percentile / 100 for percentile in percentiles]
    ).alias("distance")
    sample_quantiles = distances.filter(
        (col("source") != col("city")) & is_sampled
    ).agg(quantiles)
    return sample_quantiles.withColumn("percent", lit(list(percentiles))).select(
        inline(arrays_zip("percent", "distance"))
    )
