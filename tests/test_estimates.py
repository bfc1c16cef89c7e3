"""Test estimate accuracy on inputs that exceed the sketch capacities and sample sizes."""

import random
import statistics
import warnings

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, floor, lit, sqrt, when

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
from milepost.storage.scratch import checkpoint_and_measure
from tests import brute_force, expectations
from tests.samples import (
    IRREGULAR_EDGES,
    frame,
    build_graph,
    collect_by_key,
    make_grid_edges,
    collect_sorted_rows,
)

GRID_EDGES = make_grid_edges(28)
EDGES_WITH_REMOTE_CITIES = [
    *GRID_EDGES,
    *IRREGULAR_EDGES,
    ("m3_3", "far", 1e7),
    ("far", "farther", 10.0),
    ("m20_9", "island", 4e4),
]


def random_trips(num_trips, max_offset):
    """Generate trip requests between grid cities at most `max_offset` rows and columns apart."""
    rng = random.Random(num_trips)
    origins = [(rng.randrange(28), rng.randrange(28)) for _ in range(num_trips)]
    dests = [
        [
            rng.randint(max(0, coord - max_offset), min(27, coord + max_offset))
            for coord in origin
        ]
        for origin in origins
    ]
    return [
        (request_id, "m{}_{}".format(*a), "m{}_{}".format(*b))
        for request_id, (a, b) in enumerate(zip(origins, dests))
    ]


def test_finds_busiest_pairs_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    hot_key = floor(sqrt(row_id % 90_000) / 2)
    origin = when(row_id % 7 == 0, concat(hot_key, lit(":\U0001f600"))).otherwise(
        row_id.cast("string")
    )
    legs_df = spark.range(400_000, numPartitions=3).select(
        origin.alias("origin"), lit("1:x").alias("dest")
    )
    pairs = list(zip(*legs_df.toArrow().to_pydict().values()))
    expectations.check_busiest_pairs(sketches.approx_busiest_links(legs_df), pairs)


def test_approx_reach_counts_with_hub(spark):
    rows = GRID_EDGES + [("m0_0", edge[1], 1.0) for edge in GRID_EDGES[::4]]
    expectations.check_reach_counts(
        sketches.approx_reach_counts(build_graph(spark, rows)), brute_force.links(rows)
    )


@pytest.mark.parametrize(
    "rows", [GRID_EDGES, EDGES_WITH_REMOTE_CITIES], ids=["mesh", "remote"]
)
def test_estimates_mean_distances_from_sample(spark, rows):
    graph = build_graph(spark, rows)
    assert sampling.weighted_sample(graph, 128).rows < 200
    expectations.check_mean_distances(
        sampling.approx_city_closeness(graph, 128), brute_force.links(rows)
    )


@pytest.mark.parametrize(
    "rows", [GRID_EDGES, EDGES_WITH_REMOTE_CITIES], ids=["mesh", "remote"]
)
def test_depot_sites_match_greedy_selection(spark, rows):
    expectations.check_sites(
        depot_sites.place_depots(build_graph(spark, rows)), brute_force.links(rows)
    )


def test_depot_placement_accounts_for_all_cities_when_first_site_is_tied(spark):
    star_sizes = {"a": 400, "b": 100, "z": 97}
    rows = [
        (star, f"{star}{leaf}", 1.0 + leaf % 20)
        for star, size in star_sizes.items()
        for leaf in range(size - 1)
    ]
    rows += [
        *[(star, "mid", 1000.0) for star in star_sizes],
        ("mid", "near1", 5.0),
        ("mid", "near2", 5.0),
    ]
    expectations.check_sites(
        depot_sites.place_depots(build_graph(spark, rows)), brute_force.links(rows)
    )


def test_pair_quantiles_weight_components_by_pair_count(spark):
    star_edges = [
        (f"s{star}", f"s{star}_{leaf}", 1.0 + leaf)
        for star in range(300)
        for leaf in range(20)
    ]
    result_df = sampling.approx_pair_distance_quantiles(
        build_graph(spark, make_grid_edges(20) + star_edges), sources=2000
    )
    expectations.check_pair_quantiles(
        result_df, brute_force.links(make_grid_edges(20) + star_edges)
    )


def test_trip_estimates_for_short_and_long_trips(spark, tmp_path):
    landmark_index = DistanceIndex.store(
        landmarks.landmark_summary(build_graph(spark, GRID_EDGES)),
        str(tmp_path / "summary"),
    )
    assert landmark_index.labels.count() < 40 * 28**2
    for max_offset in (2, 5, 28):
        trips = random_trips(400, max_offset)
        result_df = landmarks.approx_trip_distances(
            landmark_index, frame(spark, trips, "trip_requests")
        )
        expectations.check_trip_estimates(
            result_df, brute_force.links(GRID_EDGES), trips
        )


def test_distance_model_is_accurate_on_unseen_pairs(spark, tmp_path):
    trips_df = frame(spark, random_trips(1500, 28), "trip_requests")
    is_train = col("request_id") < 1000
    result_df = embedding.learned_distance_estimates(
        build_graph(spark, GRID_EDGES), trips_df, is_train, str(tmp_path)
    )
    assert (
        statistics.median(
            abs(row.predicted / row.actual - 1) for row in result_df.collect()
        )
        < 0.05
    )
    assert {
        len(row.coordinates)
        for row in embedding.DistanceModel(spark, str(tmp_path)).coordinates.collect()
    } == {16}


def test_holdout_distance_is_not_persisted(spark, tmp_path):
    examples_df = frame(
        spark,
        [("a", "b", 3.0), ("a", "c", 777.0)],
        "city_a string, city_b string, actual double",
    )
    model = embedding.DistanceModel(spark, str(tmp_path))
    model.fit(
        build_graph(spark, [("a", "b", 3.0), ("b", "c", 774.0)]),
        examples_df,
        checkpoint_and_measure(examples_df.filter("city_b = 'c'")),
    )
    assert "777" not in str(
        [
            collect_sorted_rows(spark.read.parquet(str(path)))
            for path in tmp_path.iterdir()
        ]
    )


def test_holdout_distances_do_not_leak_into_predicted_lengths(spark, tmp_path):
    def predict_with_scaled_holdout(factor):
        scaled_df = legs_df.withColumn(
            "distance", col("distance") * when(is_train, 1).otherwise(factor)
        )
        result_df = link_lengths.learned_missing_distances(
            scaled_df, is_train, str(tmp_path / f"model-{factor}")
        )
        return collect_by_key(result_df.drop("actual"))

    legs_df = frame(spark, GRID_EDGES)
    is_train = F.hash("origin", "dest") % 4 != 0
    assert predict_with_scaled_holdout(1) == pytest.approx(
        predict_with_scaled_holdout(50)
    )
    first_model, second_model = (
        link_lengths.LengthModel.load(spark, str(path))
        for path in tmp_path.glob("model-*")
    )
    assert first_model.weights and first_model.weights == pytest.approx(
        second_model.weights
    )


def test_learned_buckets_on_grid(spark, small_and_large):
    result_df = partitioning.learned_buckets(
        build_graph(spark, make_grid_edges(9)), good_share=0.6
    )
    expectations.check_buckets(result_df, brute_force.links(make_grid_edges(9)))


def test_buckets_follow_connectivity_despite_misleading_edge_lengths(spark):
    rng = random.Random(1)
    intra_edges = [
        (f"g{g}_{a}", f"g{g}_{rng.randrange(30)}", 100.0)
        for g in range(8)
        for a in range(30)
        for _ in range(5)
    ]
    inter_edges = [
        (f"g{g}_{a}", f"g{rng.randrange(8)}_{rng.randrange(30)}", 1.0)
        for g in range(8)
        for a in range(30)
    ]
    result_df = partitioning.learned_buckets(
        build_graph(spark, intra_edges + inter_edges)
    )
    expectations.check_buckets(result_df, brute_force.links(intra_edges + inter_edges))


def make_community_edges(seed, size, num_intra_edges, num_inter_edges):
    """Generate random-length edges within and between eight communities of `size` cities with shuffled names."""
    rng = random.Random(seed)
    names = rng.sample([f"c{i}" for i in range(8 * size)], 8 * size)
    pairs = [(a, b) for a in range(8 * size) for b in range(a)]
    sampled_pairs = rng.sample(
        [(a, b) for a, b in pairs if a // size == b // size], num_intra_edges
    )
    sampled_pairs += rng.sample(
        [(a, b) for a, b in pairs if a // size != b // size], num_inter_edges
    )
    return [(names[a], names[b], float(rng.randint(1, 500))) for a, b in sampled_pairs]


@pytest.mark.parametrize(
    "shape",
    [(1, 50, 1200, 960), (2, 50, 1200, 960), (3, 3, 24, 24), (4, 5, 60, 60)],
    ids=str,
)
def test_buckets_keep_half_of_edges_internal_on_planted_partitions(spark, shape):
    rows = make_community_edges(*shape)
    with warnings.catch_warnings():
        warnings.filterwarnings("error", "the best buckets")
        expectations.check_buckets(
            partitioning.learned_buckets(build_graph(spark, rows)),
            brute_force.links(rows),
        )


@pytest.mark.parametrize("annealed_links", [1000, 50])
def test_buckets_below_locality_target_respect_size_limit_and_warn(
    spark, monkeypatch, annealed_links
):
    monkeypatch.setattr(partitioning, "ANNEALED_LINKS", annealed_links)
    clique_edges = [(f"c{a}", f"c{b}", 1.0) for a in range(24) for b in range(a)]
    with pytest.warns(UserWarning, match="keep only"):
        result_df = partitioning.learned_buckets(
            build_graph(spark, clique_edges), attempts=1
        )
    expectations.check_buckets(
        result_df, brute_force.links(clique_edges), least_inside=0
    )
