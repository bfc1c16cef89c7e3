"""Data quality reports on route data, to review before running an expensive search."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    min_by,
    struct,
    when,
)

from milepost.functions.cities import plain_name
from milepost.functions.distances import is_finite
from milepost.functions.lines import LENIENT, STRICT
from milepost.graph.components import apply_labels
from milepost.operators.edges import (
    has_distinct_endpoints,
    has_endpoints,
    sorted_endpoints,
    filter_valid_edges,
)
from milepost.schemas import (
    EDGE_SCHEMA,
    ENDPOINT_COLUMNS,
    PAIR_COLUMNS,
    require_columns,
)
from milepost.sources.readers import ACCEPTED, REJECTED, SKIPPED, parse_lines
from milepost.storage.scratch import checkpoint_and_measure

CLEAN = "clean"


def classify_legs(legs: DataFrame) -> DataFrame:
    """Add a `verdict` column with the first reason a leg is invalid for a route search, or "clean"."""
    require_columns(legs, EDGE_SCHEMA)
    distance = col("distance")
    verdict = (
        when(~has_endpoints(), "no_city")
        .when(distance.isNull(), "no_distance")
        .when(~is_finite(distance), "not_finite")
        .when(distance < 0, "negative")
        .otherwise(CLEAN)
    )
    return legs.withColumn("verdict", verdict)


def audit_route_lines(route_lines: DataFrame) -> DataFrame:
    """Count the lenient and strict parsing outcomes per (folder, file_name).

    `disputed` counts the lines accepted by exactly one of the two readers.
    """
    lenient_results = parse_lines(route_lines, LENIENT).withColumnRenamed(
        "verdict", "lenient"
    )
    combined_results = parse_lines(lenient_results, STRICT).withColumnRenamed(
        "verdict", "strict"
    )
    outcomes = [("lenient", verdict) for verdict in (ACCEPTED, SKIPPED, REJECTED)]
    outcomes += [("strict", verdict) for verdict in (ACCEPTED, REJECTED)]
    return combined_results.groupBy("folder", "file_name").agg(
        count("*").alias("line_count"),
        *[
            count_if(col(reader) == verdict).alias(f"{reader}_{verdict}")
            for reader, verdict in outcomes
        ],
        count_if((col("lenient") == ACCEPTED) != (col("strict") == ACCEPTED)).alias(
            "disputed"
        ),
    )


def find_conflicting_distances(legs: DataFrame) -> DataFrame:
    """Return the pairs with conflicting distances, which taking the minimum would hide.

    `usual_distance` is the most frequent distance, with ties broken by the smallest value. `forward_min`
    and `backward_min` are the minimum distances from city_a and from city_b, respectively.
    """
    is_forward = col("origin") < col("dest")
    distance_counts = (
        filter_valid_edges(legs)
        .filter(has_distinct_endpoints())
        .groupBy(*sorted_endpoints(), "distance")
        .agg(count("*").alias("times"), count_if(is_forward).alias("forward_times"))
    )
    distance = col("distance")
    report_count = col("times")
    forward_count = col("forward_times")
    pair_stats = distance_counts.groupBy(ENDPOINT_COLUMNS).agg(
        F.sum(report_count).alias("reports"),
        count("*").alias("distinct_distances"),
        min_by(distance, struct(-report_count, distance)).alias("usual_distance"),
        F.max(distance).alias("max_distance"),
        F.min(when(forward_count > 0, distance)).alias("forward_min"),
        F.min(when(forward_count < report_count, distance)).alias("backward_min"),
    )
    return pair_stats.filter(col("distinct_distances") > 1)


def find_city_spelling_variants(legs: DataFrame) -> DataFrame:
    """Return the city names that differ from another only in case, padding, quotes or Unicode form.

    Each row includes the name's occurrence count (`mentions`) and the most frequent spelling (`preferred`).
    """
    mentions = legs.select(explode(array(*PAIR_COLUMNS)).alias("city")).dropna()
    mention_counts = mentions.groupBy("city").agg(count("*").alias("mentions"))
    cities = checkpoint_and_measure(
        mention_counts.withColumn("plain_name", plain_name(col("city")))
    )
    name_groups = cities.frame.groupBy("plain_name").agg(
        count("*").alias("spellings"),
        min_by("city", struct(-col("mentions"), "city")).alias("preferred"),
    )
    variant_groups = cities.view(name_groups.filter(col("spellings") > 1))
    return cities.frame.join(variant_groups.lookup(), "plain_name").select(
        "city", "plain_name", "mentions", "preferred"
    )


def normalize_city_names(edges: DataFrame, variants: DataFrame) -> DataFrame:
    """Replace both endpoints of every edge with their `preferred` spelling from `find_city_spelling_variants`."""
    preferred_names = checkpoint_and_measure(
        variants.select("city", col("preferred").alias("label"))
    )
    return apply_labels(
        apply_labels(edges, "origin", preferred_names), "dest", preferred_names
    )
