"""A persistent hub label index that answers distance queries without an all-pairs table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from milepost.graph.labels import build_hub_labels
from milepost.graph.route_graph import RouteGraph
from milepost.operators.edges import has_distinct_endpoints, sorted_endpoints
from milepost.operators.fanout import SkewAwareJoin
from milepost.schemas import ENDPOINT_COLUMNS
from milepost.storage.scratch import measure_stored, checkpoint_and_measure

LABEL_SCHEMA = "city string, hub string, distance double"


def hub_labels(graph: RouteGraph, max_legs: int | None = None) -> DataFrame:
    """Return (city, hub, distance) such that any two connected cities share a hub on a shortest route between them.

    With `max_legs`, this is only guaranteed for pairs with a shortest route of at most that many legs.
    """
    return build_hub_labels(graph, max_legs=max_legs).select(
        "city", col("source").alias("hub"), "distance"
    )


class DistanceIndex:
    """A Parquet table of (city, hub, distance) labels. A pair's distance is the minimum over its shared hubs.

    The result is exact for `hub_labels`, and an upper bound for any labels that are lengths of real routes.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.labels = spark.read.schema(LABEL_SCHEMA).parquet(path)

    @classmethod
    def store(
        cls, labels: DataFrame, path: str, mode: str = "errorifexists"
    ) -> "DistanceIndex":
        """Write labels and return the index. Clustering by city enables data skipping for city filters."""
        labels.repartition("city").sortWithinPartitions("city", "hub").write.mode(
            mode
        ).parquet(path)
        return cls(labels.sparkSession, path)

    def lookup(self, trips: DataFrame) -> DataFrame:
        """Add `distance` to (origin, dest, ...) rows: 0 if the endpoints are equal, null if they share no hub."""
        labels = measure_stored(self.labels)
        queries = trips.select("*", *sorted_endpoints())
        pairs = (
            queries.filter(has_distinct_endpoints()).select(ENDPOINT_COLUMNS).distinct()
        )
        outward = SkewAwareJoin(
            labels.view(labels.frame.toDF("city_a", "hub", "outward")), "city_a"
        )
        inward = labels.lookup().toDF("city_b", "hub", "inward")
        shared_hubs = outward.join(outward.spread(pairs, "city_b", "city_a")).join(
            inward, ["city_b", "hub"]
        )
        min_distances = checkpoint_and_measure(
            shared_hubs.groupBy(ENDPOINT_COLUMNS).agg(
                F.min(col("outward") + col("inward")).alias("via_hub")
            )
        )
        distance = when(col("origin") == col("dest"), 0.0).otherwise(col("via_hub"))
        return queries.join(min_distances.lookup(), ENDPOINT_COLUMNS, "left").select(
            *trips.columns, distance.alias("distance")
        )
