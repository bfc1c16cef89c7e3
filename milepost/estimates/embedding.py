"""Predict shortest distances from low-dimensional city embeddings.

A city's coordinates are its distances to the landmarks of its network. By the triangle inequality,
two cities' coordinates give lower and upper bounds on their distance. The model learns to
interpolate between those bounds based on how tight they are.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    count_if,
    get,
    least,
    lit,
    percentile_approx,
    try_divide,
    when,
    zip_with,
)

from milepost.estimates.landmarks import choose_landmarks
from milepost.graph.route_graph import RouteGraph
from milepost.graph.search import PAIR_RENAMES, single_source_requests, search
from milepost.operators.distances import compute_trip_distances
from milepost.operators.edges import has_distinct_endpoints, sorted_endpoints
from milepost.schemas import ENDPOINT_COLUMNS
from milepost.storage.scratch import Measured, measure_stored, checkpoint_and_measure

COORDINATE_SCHEMA = "city string, coordinates array<double>"
MODEL_SCHEMA = "shares array<double>, typical_distance double"
TIGHTNESS_BANDS = 10


class DistanceModel:
    """A distance model persisted as two tables: `coordinates` (one row per city) and `model` (a single row)."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    @property
    def coordinates(self) -> DataFrame:
        """The (city, coordinates) table. Unknown or withheld coordinates are null."""
        return self._spark.read.schema(COORDINATE_SCHEMA).parquet(
            f"{self._path}/coordinates"
        )

    def fit(
        self,
        graph: RouteGraph,
        examples: DataFrame,
        withheld: Measured,
        dimensions: int = 16,
    ) -> None:
        """Fit the model on (city_a, city_b, actual) `examples` and save it.

        To prevent leakage, the distances of `withheld` pairs are never used, not even as a coordinate
        when one endpoint is a landmark.
        """
        landmarks = choose_landmarks(graph, dimensions)
        distances = (
            search(graph, single_source_requests(landmarks))
            .withColumnsRenamed(PAIR_RENAMES)
            .select("*", *sorted_endpoints())
        )
        training_distances = distances.join(
            withheld.lookup(*ENDPOINT_COLUMNS), ENDPOINT_COLUMNS, "left_anti"
        )
        coordinate_exprs = [
            F.min(when(col("position") == axis + 1, col("distance")))
            for axis in range(dimensions)
        ]
        coordinates = (
            training_distances.join(
                landmarks.lookup("city", "position").toDF("origin", "position"),
                "origin",
            )
            .groupBy(col("dest").alias("city"))
            .agg(array(coordinate_exprs).alias("coordinates"))
        )
        coordinates.write.parquet(f"{self._path}/coordinates")

        interpolation_weight = try_divide(
            col("actual") - col("lower"), col("upper") - col("lower")
        )
        band_weights = [
            percentile_approx(
                when(_tightness_band() == band, interpolation_weight), 0.5
            )
            for band in range(TIGHTNESS_BANDS)
        ]
        model = self._with_bounds(
            examples.join(
                withheld.lookup(*ENDPOINT_COLUMNS), ENDPOINT_COLUMNS, "left_anti"
            )
        ).agg(
            array(band_weights).alias("shares"),
            percentile_approx("actual", 0.5).alias("typical_distance"),
        )
        model.write.parquet(f"{self._path}/model")

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a `predicted` column to connected (city_a, city_b) pairs, using only the saved tables."""
        model = (
            self._spark.read.schema(MODEL_SCHEMA).parquet(f"{self._path}/model").first()
        )
        band_weights = lit(
            [
                1.0 if weight is None else min(max(weight, 0.0), 1.0)
                for weight in model.shares
            ]
        )
        interpolated = col("lower") + get(band_weights, _tightness_band()) * (
            col("upper") - col("lower")
        )
        predicted = coalesce(interpolated, lit(model.typical_distance or 0.0))
        return self._with_bounds(pairs).select(
            *pairs.columns, predicted.alias("predicted")
        )

    def _with_bounds(self, pairs: DataFrame) -> DataFrame:
        coordinates = measure_stored(self.coordinates).lookup()
        for endpoint, name in zip(ENDPOINT_COLUMNS, ("at_a", "at_b")):
            pairs = pairs.join(coordinates.toDF(endpoint, name), endpoint, "left")
        return pairs.withColumns(
            {
                "lower": array_max(zip_with("at_a", "at_b", lambda a, b: F.abs(a - b))),
                "upper": array_min(zip_with("at_a", "at_b", lambda a, b: a + b)),
            }
        )


def learned_distance_estimates(
    graph: RouteGraph, trips: DataFrame, is_past: Column, path: str
) -> DataFrame:
    """Fit a model on pairs with a request matching `is_past`; return (actual, predicted) for the held-out pairs."""
    was_requested = (count_if(is_past) > 0).alias("was_requested")
    requested_pairs = checkpoint_and_measure(
        trips.filter(has_distinct_endpoints())
        .groupBy(sorted_endpoints())
        .agg(was_requested)
    )
    ground_truth = checkpoint_and_measure(
        compute_trip_distances(graph, requested_pairs.frame)
        .toDF(*ENDPOINT_COLUMNS, "actual")
        .join(requested_pairs.lookup(), ENDPOINT_COLUMNS)
    )
    holdout = ground_truth.view(
        ground_truth.frame.filter(~col("was_requested")).drop("was_requested")
    )
    model = DistanceModel(graph.spark, path)
    model.fit(graph, ground_truth.frame.filter("was_requested"), withheld=holdout)
    return model.predict(holdout.frame)


def _tightness_band() -> Column:
    """Bin the ratio of lower to upper bound, from band 0 for a ratio near zero to the last band for equal bounds."""
    tightness = try_divide("lower", "upper") * TIGHTNESS_BANDS
    return least(tightness, lit(TIGHTNESS_BANDS - 1.0)).cast("int")
