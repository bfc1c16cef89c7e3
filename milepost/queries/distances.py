"""Queries for shortest distances with no hop limit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from milepost.operators import distances, nearest
from milepost.operators.distance_index import DistanceIndex, hub_labels
from milepost.operators.edges import filter_searchable_edges
from milepost.queries.inputs import (
    LINKS_CTE,
    REACHABLE_CTE,
    REQUESTED_PAIRS_CTE,
    SHORTEST_CTE,
    min_distance_sql,
    load_link_graph,
    route_legs,
    shortest_paths_sql,
    trip_requests,
)
from milepost.sources.tables import read_table
from milepost.storage.scratch import new_scratch_path

ONE_WAY_WALKS_CTE = f"{LINKS_CTE}, one_way AS MATERIALIZED ({min_distance_sql('searchable')}), {shortest_paths_sql('walks', 'one_way')}"

ONE_WAY_DISTANCES_SQL = (
    f"WITH RECURSIVE {ONE_WAY_WALKS_CTE} SELECT * FROM walks WHERE origin <> dest"
)


def directed_all_pairs_distances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return exact all-pairs shortest distances, treating legs as directed edges."""
    return distances.all_pairs_distances(
        filter_searchable_edges(route_legs(spark, sf_dir)), directed=True
    )


DISTANCES_VIA_HUBS_SQL = f"""WITH RECURSIVE {LINKS_CTE},
    from_hubs AS MATERIALIZED (FROM links WHERE origin IN (SELECT city FROM trunk_cities WHERE tier IN (1, 2))),
    {shortest_paths_sql("walks", "from_hubs", first_legs="links")}
SELECT * FROM walks WHERE origin <> dest"""


def hub_transfer_distances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the shortest distances when transfers are allowed only at tier 1 and tier 2 hubs."""
    return distances.compute_hub_transfer_distances(
        load_link_graph(spark, sf_dir), _read_trunk_cities(spark, sf_dir, 1, 2)
    )


DISTANCES_FROM_HUBS_SQL = f"""WITH RECURSIVE {LINKS_CTE},
    hubs AS (SELECT city AS origin, city AS dest, 0::DOUBLE AS distance FROM trunk_cities WHERE tier = 1),
    {shortest_paths_sql("miles", "links", first_legs="hubs")},
    {shortest_paths_sql("steps", "links", first_legs="hubs", total="p.distance + 1")}
SELECT origin AS hub, dest AS city, miles.distance, steps.distance::INTEGER AS fewest_legs
FROM miles JOIN steps USING (origin, dest)"""


def hub_distances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the shortest distance and minimum hop count from each tier 1 hub to every reachable city."""
    return distances.compute_hub_distances(
        load_link_graph(spark, sf_dir), _read_trunk_cities(spark, sf_dir, 1)
    )


WITHIN_500_MILES_SQL = (
    f"WITH RECURSIVE {SHORTEST_CTE} SELECT * FROM shortest WHERE distance <= 500"
)


def cities_within_radius(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all city pairs whose shortest-path distance is at most 500 miles."""
    return distances.find_cities_within_radius(load_link_graph(spark, sf_dir), 500.0)


REDUNDANT_LINKS_SQL = f"""WITH RECURSIVE {SHORTEST_CTE}
SELECT origin AS city_a, dest AS city_b, l.distance AS direct_distance, s.distance AS shortest_distance
FROM links l JOIN shortest s USING (origin, dest) WHERE origin < dest AND s.distance < l.distance"""


def redundant_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the direct links that are longer than the shortest path between their endpoints."""
    return distances.find_redundant_links(load_link_graph(spark, sf_dir))


RANGE_NEEDED_SQL = f"""WITH RECURSIVE {LINKS_CTE}, {REQUESTED_PAIRS_CTE},
    {shortest_paths_sql("ranges", "links", total="greatest(p.distance, e.distance)")}
SELECT origin, dest, distance AS range_needed FROM requested LEFT JOIN ranges USING (origin, dest)"""


def minimum_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the minimum nonstop vehicle range (bottleneck distance) needed for each requested trip."""
    return distances.compute_bottleneck_distances(
        load_link_graph(spark, sf_dir), trip_requests(spark, sf_dir)
    )


NEAREST_DEPOT_SQL = f"""WITH RECURSIVE {REACHABLE_CTE}, served AS (
    SELECT origin AS city, depot_id, distance FROM reach JOIN depots ON depots.city = dest
    QUALIFY row_number() OVER (PARTITION BY origin ORDER BY distance, depot_id) = 1)
SELECT * FROM (SELECT DISTINCT origin AS city FROM links) LEFT JOIN served USING (city)"""


def nearest_depot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every city with its nearest depot by shortest-path distance."""
    return nearest.find_nearest_depot(
        load_link_graph(spark, sf_dir), read_table(spark, sf_dir, "depots")
    )


FIVE_NEAREST_CITIES_SQL = f"""WITH RECURSIVE {SHORTEST_CTE}
SELECT origin, row_number() OVER (PARTITION BY origin ORDER BY distance, dest)::INTEGER AS position, dest, distance
FROM shortest QUALIFY position <= 5"""


def nearest_cities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each city's five nearest cities by shortest-path distance."""
    return nearest.find_nearest_cities(load_link_graph(spark, sf_dir), 5)


def distance_lookup_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store a compact index of exact shortest distances and return its (city, hub, distance) labels."""
    return _build_distance_index(spark, sf_dir).labels


TRIP_DISTANCES_SQL = f"""WITH RECURSIVE {SHORTEST_CTE}
SELECT request_id, CASE WHEN origin = dest THEN 0 ELSE distance END AS distance
FROM trip_requests LEFT JOIN shortest USING (origin, dest)"""


def indexed_trip_distances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up each trip request's exact distance in the stored index, with no hop limit."""
    return (
        _build_distance_index(spark, sf_dir)
        .lookup(trip_requests(spark, sf_dir))
        .select("request_id", "distance")
    )


def _build_distance_index(spark: SparkSession, sf_dir: str) -> DistanceIndex:
    return DistanceIndex.store(
        hub_labels(load_link_graph(spark, sf_dir)), new_scratch_path(spark, "index")
    )


def _read_trunk_cities(spark: SparkSession, sf_dir: str, *tiers: int) -> DataFrame:
    return read_table(spark, sf_dir, "trunk_cities").filter(col("tier").isin(*tiers))
