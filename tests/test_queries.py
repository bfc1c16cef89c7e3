"""Test every built-in query on full datasets against its reference SQL or a brute-force implementation."""

import math
import os
import statistics
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import duckdb
import pyarrow.parquet as pq
import pytest
from pytest import approx

from milepost.queries import (
    buckets,
    distances,
    edges,
    estimates,
    hops,
    jobs,
    maintenance,
    quality,
    scenarios,
    streams,
    structure,
    text_files,
)
from milepost.sources.tables import TABLE_SCHEMAS
from tests import brute_force, expectations
from tests.conftest import FIXED_PARTITIONS, settings
from tests.samples import collect_by_key, make_irregular_tables, write_tables

SQL_EQUIVALENCE_CASES = [
    (jobs.direct_distance_stages, jobs.DIRECT_STAGES_SQL),
    (jobs.shortest_within_hops, jobs.ROUTES_WITHIN_THREE_LEGS_SQL),
    (jobs.bucketed_shortest_distances, jobs.EIGHT_BUCKET_DISTANCES_SQL),
    (jobs.bucketed_rerun_replace, jobs.TWO_BUCKET_DISTANCES_SQL),
    (jobs.all_pairs_distances, jobs.ROUTE_DISTANCES_SQL),
    (jobs.shortest_within_hops_restart, jobs.LEGS_WITHIN_THREE_SQL),
    (jobs.all_pairs_restart, jobs.DISTANCES_WITH_RETURN_TRIPS_SQL),
    (text_files.read_routes_lenient, text_files.LENIENT_ROUTES_SQL),
    (text_files.read_routes_strict, text_files.STRICT_ROUTES_SQL),
    (text_files.read_routes_multi, text_files.ROUTES_BY_FOLDER_SQL),
    (text_files.read_routes_header_csv, text_files.QUOTED_ROUTES_SQL),
    (text_files.filter_route_lines, text_files.THREE_FIELD_LINES_SQL),
    (text_files.write_pairs_tsv, text_files.PAIR_TAB_LINES_SQL),
    (text_files.write_adjacency_text, text_files.NEIGHBOR_LINES_SQL),
    (text_files.write_pairs_csv, text_files.PAIR_COMMA_LINES_SQL),
    (edges.symmetrize_edges, edges.BOTH_DIRECTIONS_SQL),
    (edges.min_direct_edges, edges.MIN_DIRECT_SQL),
    (edges.min_undirected_edges, edges.MIN_TWO_WAY_SQL),
    (edges.distinct_neighbors, edges.DISTINCT_NEIGHBORS_SQL),
    (edges.adjacency_map, edges.NEIGHBOR_LISTS_SQL),
    (edges.flatten_adjacency, edges.SHEET_DISTANCES_SQL),
    (edges.merge_min_distances, edges.MIN_ACROSS_SOURCES_SQL),
    (edges.order_pairs, edges.PAIRS_IN_ORDER_SQL),
    (hops.relax_paths, hops.WITHIN_TWO_LEGS_SQL),
    (hops.relax_paths_via_pivot, hops.VIA_BUSIEST_CITY_SQL),
    (hops.two_hop_distances, hops.EXACTLY_TWO_LEGS_SQL),
    (hops.three_hop_distances, hops.EXACTLY_THREE_LEGS_SQL),
    (hops.directed_shortest_within_hops, hops.ONE_WAY_WITHIN_FOUR_LEGS_SQL),
    (buckets.assign_buckets, buckets.LEG_BUCKETS_SQL),
    (buckets.bucket_vertices, buckets.BUCKET_CITIES_SQL),
    (buckets.bucket_balance, buckets.BUCKET_BALANCE_SQL),
    (buckets.bucketing_loss, buckets.BUCKETING_LOSS_SQL),
    (quality.validate_route_legs, quality.LEG_VERDICTS_SQL),
    (quality.route_line_audit, quality.LINE_AUDIT_SQL),
    (quality.conflicting_distances, quality.CONFLICTING_DISTANCES_SQL),
    (quality.city_spelling_variants, quality.SPELLING_VARIANTS_SQL),
    (quality.unified_spelling_links, quality.UNIFIED_LINKS_SQL),
    (distances.directed_all_pairs_distances, distances.ONE_WAY_DISTANCES_SQL),
    (distances.hub_transfer_distances, distances.DISTANCES_VIA_HUBS_SQL),
    (distances.hub_distances, distances.DISTANCES_FROM_HUBS_SQL),
    (distances.cities_within_radius, distances.WITHIN_500_MILES_SQL),
    (distances.redundant_links, distances.REDUNDANT_LINKS_SQL),
    (distances.minimum_range, distances.RANGE_NEEDED_SQL),
    (distances.nearest_depot, distances.NEAREST_DEPOT_SQL),
    (distances.nearest_cities, distances.FIVE_NEAREST_CITIES_SQL),
    (distances.indexed_trip_distances, distances.TRIP_DISTANCES_SQL),
    (structure.city_degree_profile, structure.DEGREE_PROFILE_SQL),
    (structure.connected_networks, structure.CITY_NETWORKS_SQL),
    (structure.round_trip_groups, structure.ROUND_TRIP_GROUPS_SQL),
    (structure.backbone_links, structure.SPANNING_FOREST_SQL),
    (structure.city_closeness, structure.CITY_CLOSENESS_SQL),
    (structure.network_diameters, structure.NETWORK_DIAMETERS_SQL),
    (scenarios.hub_closure_impact, scenarios.CLOSURE_IMPACT_SQL),
    (scenarios.proposed_link_benefit, scenarios.PROPOSAL_BENEFIT_SQL),
    (maintenance.upsert_min_links, maintenance.MONTHLY_MINIMUM_SQL),
    (maintenance.apply_link_changes, maintenance.OPEN_LINKS_SQL),
    (maintenance.all_pairs_add_links, maintenance.DISTANCES_BEFORE_AND_AFTER_SQL),
    (maintenance.all_pairs_repair, maintenance.CHANGED_DISTANCES_SQL),
    (streams.stream_route_files, streams.LOADED_ROUTES_SQL),
    (streams.stream_min_links, streams.LINK_REPORTS_SQL),
    (streams.stream_latest_legs, streams.LATEST_LEGS_SQL),
    (streams.stream_daily_min_links, streams.DAILY_LINKS_SQL),
    (streams.stream_link_changes, streams.LINK_STATES_SQL),
    (streams.stream_trip_quotes, streams.TRIP_QUOTES_SQL),
    (streams.stream_three_hop_distances, streams.LINKS_WITHIN_THREE_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd", "handmade", "empty"])
def folder(request, spark, data_root, tmp_path_factory):
    if request.param == "handmade":
        conf_overrides = {
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.ansi.enabled": False,
        }
        with settings(spark, conf_overrides | FIXED_PARTITIONS):
            yield write_tables(
                tmp_path_factory.mktemp("handmade"), make_irregular_tables()
            )
    elif request.param == "empty":
        yield write_tables(tmp_path_factory.mktemp("empty"), {})
    elif request.param == "odd" and not os.path.isdir(f"{data_root}/odd"):
        pytest.skip("the optional folder odd is not among the test data")
    else:
        yield f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def runs(request, spark, folder):
    """Submit the selected queries concurrently, since each is too small to saturate Spark on its own."""

    def run_query(query):
        arrow_table = query(spark, folder).toArrow()
        return arrow_table.column_names, list(
            zip(*[column.to_pylist() for column in arrow_table.columns])
        )

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            query: pool.submit(run_query, query)
            for query in dict.fromkeys(params["query"] for params in selected_params)
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(runs, query):
    return runs[query].result()[1]


def parametrize_query(query):
    return pytest.mark.parametrize("query", [query], ids=["rows"])


def table(folder, name, *columns):
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{folder}/{name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


@pytest.fixture(scope="module")
def legs(folder):
    return table(folder, "route_legs", "origin", "dest", "distance")


@pytest.fixture(scope="module")
def links(legs):
    return brute_force.links(legs)


@pytest.fixture(scope="module")
def positive_links(legs):
    return brute_force.min_edge_distances(
        legs, keep=lambda origin, dest, distance: origin != dest and distance > 0
    )


@pytest.fixture(scope="module")
def trips(folder):
    return table(
        folder,
        "trip_requests",
        "request_id",
        "origin",
        "dest",
        "max_legs",
        "requested_at",
    )


def comparable(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(comparable, value))
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return f"{value:.12e}" if isinstance(value, float) else value


@pytest.mark.parametrize(
    ("query", "sql"),
    SQL_EQUIVALENCE_CASES,
    ids=[query.__name__ for query, _ in SQL_EQUIVALENCE_CASES],
)
def test_query_matches_reference_sql(runs, folder, query, sql):
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    expected = connection.execute(sql)
    columns, rows = runs[query].result()
    assert columns == [column[0] for column in expected.description]
    assert Counter(map(comparable, rows)) == Counter(
        map(comparable, expected.fetchall())
    )


@parametrize_query(distances.distance_lookup_index)
def test_distance_lookup_index(result, links):
    assert expectations.check_exact_labels(result, links) < 10


@parametrize_query(structure.critical_links)
def test_critical_links(result, links):
    assert collect_by_key(result) == brute_force.find_bridges(links)


@parametrize_query(structure.sparse_route_network)
def test_sparse_route_network(result, links):
    expectations.check_thinned_links(result, links)


@parametrize_query(structure.city_betweenness)
def test_city_betweenness(result, positive_links):
    pairs = [(a, b) for a, b in brute_force.shortest(positive_links) if a < b]
    expected, _ = brute_force.compute_traffic_load(positive_links, pairs)
    assert collect_by_key(result, 1) == approx(expected)


@parametrize_query(structure.link_load)
def test_link_load(result, positive_links, trips):
    _, expected_load = brute_force.compute_traffic_load(
        positive_links, [trip[1:3] for trip in trips]
    )
    actual = collect_by_key(result, 3)
    assert actual == approx(
        {(*pair, positive_links[pair]): count for pair, count in expected_load.items()}
    )


@parametrize_query(estimates.approx_leg_distance_quantiles)
def test_approx_leg_distance_quantiles(result, legs):
    distances_by_origin = defaultdict(list)
    for origin, dest, distance in legs:
        if None not in (origin, dest, distance) and math.isfinite(distance):
            distances_by_origin[origin].append(distance)
    actual = collect_by_key(result, 1)
    assert actual.keys() == distances_by_origin.keys()
    for origin, (leg_count, *quantiles) in actual.items():
        assert leg_count == len(distances_by_origin[origin]) and quantiles == sorted(
            quantiles
        )
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in distances_by_origin[origin] and expectations.is_quantile(
                sorted(distances_by_origin[origin]), value, probability, 0.01
            )


@parametrize_query(estimates.approx_busiest_links)
def test_approx_busiest_links(result, legs):
    expectations.check_busiest_pairs(result, legs)


@parametrize_query(estimates.approx_network_size)
def test_approx_network_size(result, folder):
    pairs_by_period = defaultdict(set, all=set())
    for origin, dest, travelled_at in table(
        folder, "route_legs", "origin", "dest", "travelled_at"
    ):
        if None not in (origin, dest):
            for period in ["all", f"{travelled_at:%Y-%m}"] if travelled_at else ["all"]:
                pairs_by_period[period].add(frozenset((origin, dest)))
    actual = collect_by_key(result, 1)
    assert actual.keys() == pairs_by_period.keys()
    for period, pairs in pairs_by_period.items():
        assert actual[period] == approx(
            (len(brute_force.cities(pairs)), len(pairs)), rel=0.05, abs=2
        )


@parametrize_query(estimates.approx_reach_counts)
def test_approx_reach_counts(result, links):
    expectations.check_reach_counts(result, links)


@parametrize_query(estimates.approx_city_closeness)
def test_approx_city_closeness(result, links):
    expectations.check_mean_distances(result, links)


@parametrize_query(estimates.approx_pair_distance_quantiles)
def test_approx_pair_distance_quantiles(result, links):
    expectations.check_pair_quantiles(result, links)


@parametrize_query(estimates.approx_trip_distances)
def test_approx_trip_distances(result, links, trips):
    expectations.check_trip_estimates(result, links, trips)


@parametrize_query(estimates.learned_distance_estimates)
def test_learned_distance_estimates(result, links, trips):
    shortest = brute_force.shortest(links)
    requests = [
        ((min(a, b), max(a, b)), requested_at)
        for _, a, b, _, requested_at in trips
        if (a, b) in shortest
    ]
    training_pairs = {
        pair
        for pair, requested_at in requests
        if requested_at and requested_at < estimates.REQUESTS_CUTOFF
    }
    predictions = collect_by_key(result)
    holdout_distances = {
        pair: shortest[pair] for pair, _ in requests if pair not in training_pairs
    }
    assert {pair: actual for pair, (actual, _) in predictions.items()} == approx(
        holdout_distances
    )
    assert all(0 <= predicted < math.inf for _, predicted in predictions.values())
    relative_errors = [
        abs(predicted - actual) / actual
        for actual, predicted in predictions.values()
        if actual > 0
    ]
    assert len(relative_errors) < 30 or statistics.median(relative_errors) <= 0.15


@parametrize_query(estimates.learned_missing_distances)
def test_learned_missing_distances(result, folder):
    true_distances, training_distances = {}, {}
    for a, b, distance, received_at in table(
        folder, "route_legs", "origin", "dest", "distance", "received_at"
    ):
        if None not in (a, b) and a != b:
            pair = min(a, b), max(a, b)
            true_distances.setdefault(pair, None)
            if distance is not None and 0 < distance < math.inf:
                for min_distances in (
                    [true_distances, training_distances]
                    if received_at < estimates.LENGTHS_CUTOFF
                    else [true_distances]
                ):
                    min_distances[pair] = min(
                        distance, min_distances.get(pair) or math.inf
                    )
    predictions = collect_by_key(result)
    assert {pair: actual for pair, (actual, _) in predictions.items()} == {
        p: v for p, v in true_distances.items() if p not in training_distances
    }
    assert all(0 < predicted < math.inf for _, predicted in predictions.values())
    labeled_predictions = [
        (actual, predicted) for actual, predicted in predictions.values() if actual
    ]
    if len(labeled_predictions) >= 100:
        baseline = statistics.median(training_distances.values())
        assert sum(abs(math.log(p / v)) for v, p in labeled_predictions) < 0.8 * sum(
            abs(math.log(baseline / v)) for v, _ in labeled_predictions
        )


@parametrize_query(estimates.learned_buckets)
def test_learned_buckets(result, links):
    expectations.check_buckets(result, links)


@parametrize_query(estimates.place_depots)
def test_place_depots(result, links):
    expectations.check_sites(result, links)
