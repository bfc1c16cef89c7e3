"""Queries for graph connectivity and centrality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from milepost.graph.route_graph import RouteGraph
from milepost.operators import centrality, structure, thinning
from milepost.operators.edges import filter_searchable_edges
from milepost.queries.distances import ONE_WAY_WALKS_CTE
from milepost.queries.inputs import (
    LINKS_CTE,
    REACHABLE_CTE,
    SHORTEST_CTE,
    load_link_graph,
    route_legs,
    shortest_paths_sql,
    trip_requests,
)

DEGREE_PROFILE_SQL = f"""WITH {LINKS_CTE}, degrees AS (SELECT origin AS dest, count(*) AS onward FROM links GROUP BY ALL)
SELECT origin AS city, count(*) AS neighbor_count, min(distance) AS shortest_link, max(distance) AS longest_link,
       sum(onward)::BIGINT AS two_leg_walks
FROM links JOIN degrees USING (dest) GROUP BY ALL"""


def city_degree_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each city's degree and two-hop fan-out, to identify the hubs that drive search size."""
    return structure.compute_city_degree_profile(load_link_graph(spark, sf_dir))


CITY_NETWORKS_SQL = f"""WITH RECURSIVE {REACHABLE_CTE}
SELECT origin AS city, min(dest) AS network, count(*) AS network_size FROM reach GROUP BY ALL"""


def connected_networks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the connected components, which determine whether a path exists between two cities."""
    return structure.find_connected_components(load_link_graph(spark, sf_dir))


ROUND_TRIP_GROUPS_SQL = f"""WITH RECURSIVE {ONE_WAY_WALKS_CTE}, mutual AS (
    (SELECT origin, dest FROM walks INTERSECT SELECT dest, origin FROM walks) UNION SELECT origin, origin FROM links)
SELECT origin AS city, min(dest) AS group_name, count(*) AS group_size FROM mutual GROUP BY ALL"""


def round_trip_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the strongly connected components of the directed route graph."""
    return structure.find_strongly_connected_components(
        RouteGraph.one_way(filter_searchable_edges(route_legs(spark, sf_dir)))
    )


SPANNING_FOREST_SQL = f"""WITH RECURSIVE {LINKS_CTE}, ranked AS MATERIALIZED (
        SELECT origin, dest, distance AS miles,
               dense_rank() OVER (ORDER BY miles, least(origin, dest), greatest(origin, dest)) AS distance
        FROM links),
    {shortest_paths_sql("connecting", "ranked", total="greatest(p.distance, e.distance)")}
SELECT origin AS city_a, dest AS city_b, miles AS distance
FROM ranked JOIN connecting USING (origin, dest, distance) WHERE origin < dest"""


def backbone_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the links in the minimum spanning forest."""
    return structure.compute_minimum_spanning_forest(load_link_graph(spark, sf_dir))


def critical_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the bridges: links whose removal would split a connected component."""
    return structure.find_bridges(load_link_graph(spark, sf_dir))


def sparse_route_network(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the links of a graph spanner in which no shortest distance grows by more than 50%."""
    return thinning.sparse_route_network(load_link_graph(spark, sf_dir), stretch=1.5)


CITY_CLOSENESS_SQL = f"""WITH RECURSIVE {SHORTEST_CTE}
SELECT origin AS city, count(*) AS reachable, sum(distance) / count(*) AS mean_distance, max(distance) AS max_distance,
       first(dest ORDER BY distance DESC, dest) AS farthest_city
FROM shortest GROUP BY ALL"""


def city_closeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each city's closeness centrality by its mean and maximum shortest distance to reachable cities."""
    return centrality.compute_city_closeness(load_link_graph(spark, sf_dir))


NETWORK_DIAMETERS_SQL = f"""WITH RECURSIVE {REACHABLE_CTE},
    cities AS (SELECT origin, min(dest) AS network, max(distance) AS eccentricity FROM reach GROUP BY ALL)
SELECT network, count(*) AS cities, max(eccentricity) AS diameter, min(eccentricity) AS radius,
       first(origin ORDER BY eccentricity, origin) AS center
FROM cities GROUP BY ALL"""


def network_diameters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each connected component's diameter, radius and center."""
    return centrality.compute_network_diameters(load_link_graph(spark, sf_dir))


def city_betweenness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each city's betweenness centrality from the shortest paths that pass through it."""
    return centrality.compute_city_betweenness(_load_positive_link_graph(spark, sf_dir))


def link_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the traffic on each link when all requested trips follow shortest paths."""
    return centrality.compute_link_load(
        _load_positive_link_graph(spark, sf_dir), trip_requests(spark, sf_dir)
    )


def _load_positive_link_graph(spark: SparkSession, sf_dir: str) -> RouteGraph:
    return RouteGraph.two_way(
        filter_searchable_edges(route_legs(spark, sf_dir)).filter(col("distance") > 0)
    )
