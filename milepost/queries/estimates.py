"""Approximate and model-based queries. They have no SQL equivalent, so their tests measure accuracy."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from milepost.estimates import (
    depot_sites,
    embedding,
    landmarks,
    link_lengths,
    partitioning,
    sampling,
    sketches,
)
from milepost.operators.distance_index import DistanceIndex
from milepost.queries.inputs import load_link_graph, route_legs, trip_requests
from milepost.storage.scratch import new_scratch_path

# Time-based train/test split: models train on data before these cutoffs and are evaluated on later data.
LENGTHS_CUTOFF = datetime(2025, 2, 1, tzinfo=timezone.utc)
REQUESTS_CUTOFF = datetime(2025, 3, 1, tzinfo=timezone.utc)


def approx_leg_distance_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of leg distance for each origin."""
    return sketches.approx_leg_distance_quantiles(route_legs(spark, sf_dir))


def approx_busiest_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ordered pairs that carry at least one leg in 2000, with approximate counts."""
    return sketches.approx_busiest_links(route_legs(spark, sf_dir))


def approx_network_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the distinct counts of cities and city pairs, per month and overall."""
    return sketches.approx_network_size(route_legs(spark, sf_dir))


def approx_reach_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate how many cities each city reaches within one, two and three hops, to predict a run's output size."""
    return sketches.approx_reach_counts(load_link_graph(spark, sf_dir))


def approx_city_closeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each city's mean distance to the other cities in its connected component."""
    return sampling.approx_city_closeness(load_link_graph(spark, sf_dir))


def approx_pair_distance_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate percentiles of the shortest distance over all connected pairs."""
    return sampling.approx_pair_distance_quantiles(load_link_graph(spark, sf_dir))


def approx_trip_distances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store a compact landmark index and use it to estimate each requested trip's distance."""
    labels = landmarks.landmark_summary(load_link_graph(spark, sf_dir))
    landmark_index = DistanceIndex.store(labels, new_scratch_path(spark, "summary"))
    return landmarks.approx_trip_distances(landmark_index, trip_requests(spark, sf_dir))


def learned_distance_estimates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train 16-dimensional city embeddings and predict distances for pairs first requested in March 2025 or later."""
    graph = load_link_graph(spark, sf_dir)
    trips_df = trip_requests(spark, sf_dir)
    is_training = col("requested_at") < REQUESTS_CUTOFF
    return embedding.learned_distance_estimates(
        graph, trips_df, is_training, new_scratch_path(spark, "model")
    )


def learned_missing_distances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the length of the links that had no valid distance before February 2025."""
    is_training = col("received_at") < LENGTHS_CUTOFF
    return link_lengths.learned_missing_distances(
        route_legs(spark, sf_dir), is_training, new_scratch_path(spark, "model")
    )


def learned_buckets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Partition the graph into eight balanced buckets that co-locate linked cities, then store and return them."""
    path = new_scratch_path(spark, "buckets")
    buckets_df = partitioning.learned_buckets(load_link_graph(spark, sf_dir), 8)
    buckets_df.write.parquet(path)
    return spark.read.schema(buckets_df.schema).parquet(path)


def place_depots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select three depot sites per connected component and assign each city to its nearest depot."""
    return depot_sites.place_depots(load_link_graph(spark, sf_dir), 3)
