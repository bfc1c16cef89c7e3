"""Assertion helpers for results that are approximate or have more than one valid answer."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from pytest import approx

from tests import brute_force
from tests.samples import collect_by_key


def fraction_true(flags):
    flags = list(flags)
    return sum(flags) / len(flags) if flags else 1.0


def is_quantile(sorted_values, value, quantile, tolerance):
    lower_rank = bisect_left(sorted_values, value) / len(sorted_values)
    upper_rank = bisect_right(sorted_values, value) / len(sorted_values)
    return lower_rank <= quantile + tolerance and upper_rank >= quantile - tolerance


def check_routing_table(result, links):
    table = collect_by_key(result)
    assert {pair: distance for pair, (distance, _) in table.items()} == approx(
        brute_force.shortest(links)
    )
    for (origin, dest), (distance, _) in table.items():
        stops = [origin]
        while stops[-1] != dest:
            stops.append(table[stops[-1], dest][1])
            assert len(set(stops)) == len(stops)
        assert math.isclose(sum(links[leg] for leg in zip(stops, stops[1:])), distance)


def check_itineraries(result, links, trips):
    itineraries = collect_by_key(result, 1)
    assert len(itineraries) == len(trips)
    shortest_by_limit = {
        max_hops: brute_force.within(links, max_hops)
        for max_hops in {trip[3] for trip in trips} - {None}
    }
    shortest_by_limit[None] = brute_force.shortest(links)
    for request_id, origin, dest, max_hops, *_ in trips:
        status, distance, stops = itineraries[request_id]
        if None in (origin, dest) or (max_hops or 0) < 0:
            assert (status, distance, stops) == ("invalid", None, None)
        elif origin == dest:
            assert (status, distance, stops) == ("ok", 0, [origin])
        elif (origin, dest) not in shortest_by_limit[max_hops]:
            assert (status, distance, stops) == ("no_route", None, None)
        else:
            assert (status, stops[0], stops[-1]) == ("ok", origin, dest)
            assert len(set(stops)) == len(stops) <= (max_hops or math.inf) + 1
            assert math.isclose(distance, shortest_by_limit[max_hops][origin, dest])
            assert math.isclose(
                distance, sum(links[leg] for leg in zip(stops, stops[1:]))
            )


def check_exact_labels(result, links):
    """Assert that the hub labels give exact distances, and return the mean number of labels per city."""
    labels = defaultdict(dict)
    distances = brute_force.all_pairs_distances(links)
    for (city, hub), distance in collect_by_key(result).items():
        assert math.isclose(distance, distances[city][hub])
        labels[city][hub] = distance
    for a, reachable in distances.items():
        for b, distance in reachable.items():
            assert math.isclose(
                min(
                    labels[a][hub] + labels[b][hub]
                    for hub in labels[a].keys() & labels[b]
                ),
                distance,
            )
    return sum(map(len, labels.values())) / max(len(labels), 1)


def check_thinned_links(result, links):
    flagged_links = collect_by_key(result)
    assert {pair: distance for pair, (distance, _) in flagged_links.items()} == {
        p: d for p, d in links.items() if p[0] < p[1]
    }
    spanner_edges = [
        (*pair, distance)
        for pair, (distance, in_spanner) in flagged_links.items()
        if in_spanner
    ]
    spanner_distances = brute_force.shortest(brute_force.links(spanner_edges))
    assert all(
        spanner_distances[pair] <= 1.5 * distance for pair, distance in links.items()
    )
    assert collect_by_key(spanner_edges) == brute_force.greedy_spanner(links, 1.5)


def check_buckets(result, links, least_inside=0.5):
    buckets = collect_by_key(result, 1)
    assert sorted(buckets) == brute_force.cities(links)
    assert set(buckets.values()) <= set(range(8))
    assert max(Counter(buckets.values()).values(), default=0) <= math.ceil(
        1.25 * len(buckets) / 8
    )
    assert fraction_true(buckets[a] == buckets[b] for a, b in links) >= least_inside


def check_sites(result, links):
    assignments = collect_by_key(result, 1)
    distances = brute_force.all_pairs_distances(links)
    assert assignments.keys() == distances.keys()
    for city, (is_site, site, distance) in assignments.items():
        sites = [other for other in distances[city] if assignments[other][0]]
        assert len(sites) == min(3, len(distances[city]))
        assert site in sites and is_site == (site == city)
        assert (
            distance
            == distances[city][site]
            == min(distances[city][other] for other in sites)
        )
    assert sum(distance for _, _, distance in assignments.values()) == approx(
        brute_force.greedy_site_cost(links, 3)
    )


def check_mean_distances(result, links):
    estimates = collect_by_key(result, 1)
    distances = brute_force.all_pairs_distances(links)
    assert {city: count for city, (count, _) in estimates.items()} == {
        c: len(d) - 1 for c, d in distances.items()
    }
    means = {
        city: sum(reachable.values()) / (len(reachable) - 1)
        for city, reachable in distances.items()
    }
    assert (
        fraction_true(
            abs(estimates[city][1] - mean) <= 0.1 * mean for city, mean in means.items()
        )
        >= 0.9
    )


def check_pair_quantiles(result, links):
    quantiles = collect_by_key(result, 1)
    sorted_distances = sorted(brute_force.shortest(links).values())
    assert sorted(quantiles) == ([10, 25, 50, 75, 90] if links else [])
    assert all(
        is_quantile(sorted_distances, distance, percentile / 100, 0.03)
        for percentile, distance in quantiles.items()
    )


def check_reach_counts(result, links):
    estimates = collect_by_key(result)
    cities = brute_force.cities(links)
    assert len(estimates) == 3 * len(cities)
    assert all(
        0 <= estimates[city, 1] <= estimates[city, 2] <= estimates[city, 3]
        for city in cities
    )
    for max_hops in (1, 2, 3):
        counts = Counter(a for a, b in brute_force.within(links, max_hops) if a != b)
        assert (
            fraction_true(
                abs(estimates[city, max_hops] - count) <= max(2, count / 10)
                for city, count in counts.items()
            )
            >= 0.95
        )


def check_trip_estimates(result, links, trips):
    actual = collect_by_key(result, 1)
    distances = brute_force.shortest(links)
    expected = {
        request_id: distances.get((a, b))
        for request_id, a, b, *_ in trips
        if None not in (a, b) and a != b
    }
    assert {request_id: connected for request_id, (connected, _) in actual.items()} == {
        request_id: distance is not None for request_id, distance in expected.items()
    }
    assert all(
        estimate is None for connected, estimate in actual.values() if not connected
    )
    estimated_and_exact = [
        (actual[request_id][1], distance)
        for request_id, distance in expected.items()
        if distance is not None
    ]
    assert all(
        distance <= estimate < math.inf for estimate, distance in estimated_and_exact
    )
    assert (
        fraction_true(
            estimate <= 1.25 * distance for estimate, distance in estimated_and_exact
        )
        >= 0.8
    )


def check_busiest_pairs(result, legs):
    estimates = collect_by_key(result)
    counts = Counter(leg[:2] for leg in legs if None not in leg[:2])
    total = counts.total()
    assert {
        pair for pair, count in counts.items() if count >= total / 2000
    } <= estimates.keys()
    for pair, estimate in estimates.items():
        assert (
            counts[pair] >= total / 2500
            and abs(estimate - counts[pair]) <= total / 10_000
        )
