"""Impute the lengths of reported links that have no valid distance."""

import json
import math
from dataclasses import asdict, dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exp,
    explode,
    greatest,
    isnull,
    least,
    lit,
    log,
    struct,
    when,
)

from milepost.functions.distances import is_finite
from milepost.graph.route_graph import RouteGraph
from milepost.operators.edges import (
    EDGE_TO_LINK_COLUMNS,
    has_distinct_endpoints,
    sorted_endpoints,
)
from milepost.operators.itineraries import simple_routes
from milepost.schemas import ENDPOINT_COLUMNS, LINK_COLUMNS, PAIR_COLUMNS
from milepost.storage import folders
from milepost.storage.scratch import Measured, checkpoint_and_measure

# Known lengths are clipped to the first and last of these quantiles so that placeholder values cannot skew the fit.
QUANTILES = [0.01, 0.5, 0.99]
REGULARISATION = 0.01


@dataclass(frozen=True)
class LengthModel:
    """A linear model of log link length, with the length quantiles used for scaling and clipping."""

    shortest: float
    median: float
    longest: float
    intercept: float
    weights: list[float]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        folders.write_text_file(spark, path, json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LengthModel":
        """Read a saved model."""
        return cls(**json.loads(folders.read_text_file(spark, path)))

    def predict(self, features: Column) -> Column:
        """Predict a length from a feature array, clipped to the range of the known lengths."""
        log_length = sum(
            (features[index] * weight for index, weight in enumerate(self.weights)),
            lit(self.intercept),
        )
        return _clip(exp(log_length), self.shortest, self.longest)


def learned_missing_distances(
    legs: DataFrame, is_known: Column, path: str
) -> DataFrame:
    """Return (city_a, city_b, actual, predicted) for pairs with no positive distance in rows matching `is_known`.

    Fits a ridge regression that predicts a link's length from adjacent known links and saves it to `path`.
    `actual` is the minimum distance across the pair's rows; it is reported but never used for training.
    """
    length = when(is_finite(col("distance")) & (col("distance") > 0), col("distance"))
    legs_by_pair = legs.filter(has_distinct_endpoints()).groupBy(sorted_endpoints())
    pairs = checkpoint_and_measure(
        legs_by_pair.agg(
            F.min(length).alias("actual"), F.min(when(is_known, length)).alias("known")
        )
    )
    shortest, median, longest = (
        pairs.frame.approxQuantile("known", QUANTILES, 0.001) or [1.0] * 3
    )
    clipped = when(col("known").isNotNull(), _clip(col("known"), shortest, longest))
    examples = checkpoint_and_measure(
        _add_features(pairs.view(pairs.frame.withColumn("known", clipped)), median)
    ).frame

    fitted_params = (
        _fit_ridge_regression(examples.dropna(subset="known"))
        if shortest < longest
        else (math.log(median), [])
    )
    model = LengthModel(shortest, median, longest, *fitted_params)
    model.save(legs.sparkSession, path)
    predicted = model.predict(col("features")).alias("predicted")
    return examples.filter(isnull("known")).select(
        *ENDPOINT_COLUMNS, "actual", predicted
    )


def _fit_ridge_regression(examples: DataFrame) -> tuple[float, list[float]]:
    training_data = examples.select(
        array_to_vector("features").alias("features"), log("known").alias("label")
    )
    model = LinearRegression(regParam=REGULARISATION, solver="normal").fit(
        training_data
    )
    return model.intercept, model.coefficients.toArray().tolist()


def _clip(length: Column, min_length: float, max_length: float) -> Column:
    return least(greatest(length, lit(min_length)), lit(max_length))


def _add_features(pairs: Measured, median: float) -> DataFrame:
    """Add `features` based on each endpoint's degree, its other links' lengths, and the shortest two-leg detour.

    No feature depends on the pair's own length, so features are comparable for labelled and unlabelled pairs.
    """
    log_length = log(col("known") / median)
    endpoints = pairs.frame.select(
        explode(array(*ENDPOINT_COLUMNS)).alias("city"), log_length.alias("own")
    )
    profile = struct(
        count("*").alias("links"),
        count("own").alias("known"),
        F.sum("own").alias("total"),
    )
    city_profiles = checkpoint_and_measure(
        endpoints.groupBy("city").agg(profile.alias("profile"))
    ).lookup()

    known_graph = RouteGraph.of_links(
        pairs.view(
            pairs.frame.select(*ENDPOINT_COLUMNS, "known").dropna().toDF(*LINK_COLUMNS)
        )
    )
    _, two_leg_routes = simple_routes(
        known_graph,
        pairs.view(pairs.frame.select(ENDPOINT_COLUMNS).toDF(*PAIR_COLUMNS)),
        max_legs=2,
    )
    shortest_detours = two_leg_routes.groupBy(PAIR_COLUMNS).agg(
        F.min(struct("distance", "longest_leg")).alias("detour")
    )
    enriched_pairs = (
        pairs.frame.join(city_profiles.toDF("city_a", "at_a"), "city_a")
        .join(city_profiles.toDF("city_b", "at_b"), "city_b")
        .join(
            pairs.view(
                shortest_detours.withColumnsRenamed(EDGE_TO_LINK_COLUMNS), growth=2
            ).lookup(),
            ENDPOINT_COLUMNS,
            "left",
        )
    )

    features = []
    for endpoint in (least("at_a", "at_b"), greatest("at_a", "at_b")):
        other_link_count = endpoint["known"] - log_length.isNotNull().cast("int")
        features += [
            log(endpoint["links"]),
            (endpoint["total"] - coalesce(log_length, lit(0.0)))
            / (other_link_count + 1),
        ]
    log_detour = log(col("detour.distance") / median)
    longest_leg_ratio = col("detour.longest_leg") / col("detour.distance")
    features += [
        log_detour.isNotNull().cast("double"),
        log_detour,
        longest_leg_ratio,
        log_detour * longest_leg_ratio,
    ]
    vector = array([coalesce(feature, lit(0.0)) for feature in features])
    return enriched_pairs.select(*pairs.frame.columns, vector.alias("features"))
