"""Queries for hop-limited shortest distances."""

from pyspark.sql import DataFrame, SparkSession

from milepost.operators import hops
from milepost.operators.edges import get_min_undirected_edges
from milepost.operators.structure import find_busiest_origin
from milepost.queries.inputs import (
    DIRECT_CTE,
    TWO_WAY_CTE,
    min_distance_sql,
    route_legs,
)


def hop_tables_sql(edge_table: str, max_hops: int) -> str:
    """Build the CTEs hop1, hop2, ... of minimum distances per exact hop count, and `within_hops`, their minimum."""
    ctes = [f"hop1 AS (SELECT origin, dest, distance FROM {edge_table})"]
    ctes += [
        f"""hop{hop} AS (SELECT p.origin, e.dest, min(p.distance + e.distance) AS distance
            FROM hop{hop - 1} p JOIN hop1 e ON e.origin = p.dest GROUP BY ALL)"""
        for hop in range(2, max_hops + 1)
    ]
    union_sql = " UNION ALL ".join(f"FROM hop{hop}" for hop in range(1, max_hops + 1))
    return ", ".join([*ctes, f"within_hops AS ({min_distance_sql(f'({union_sql})')})"])


WITHIN_TWO_LEGS_SQL = (
    f"WITH {TWO_WAY_CTE}, {hop_tables_sql('two_way', 2)} SELECT * FROM within_hops"
)


def relax_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Relax the undirected edge distances once, via any intermediate city."""
    return hops.relax_paths(get_min_undirected_edges(route_legs(spark, sf_dir)))


VIA_BUSIEST_CITY_SQL = f"""WITH {TWO_WAY_CTE},
    busiest AS (SELECT origin FROM legs GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1),
    detours AS (
        SELECT a.origin, b.dest, a.distance + b.distance AS distance
        FROM two_way a JOIN two_way b ON a.dest = b.origin WHERE b.origin IN (FROM busiest))
{min_distance_sql("(FROM two_way UNION ALL FROM detours)")}"""


def relax_paths_via_pivot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Relax the undirected edge distances once, via the city with the most outgoing legs."""
    legs_df = route_legs(spark, sf_dir)
    return hops.relax_paths(
        get_min_undirected_edges(legs_df), via=find_busiest_origin(legs_df)
    )


EXACTLY_TWO_LEGS_SQL = (
    f"WITH {TWO_WAY_CTE}, {hop_tables_sql('two_way', 2)} SELECT * FROM hop2"
)


def two_hop_distances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each pair's minimum distance over exactly two hops."""
    return hops.compute_two_hop_distances(route_legs(spark, sf_dir))


EXACTLY_THREE_LEGS_SQL = (
    f"WITH {TWO_WAY_CTE}, {hop_tables_sql('two_way', 3)} SELECT * FROM hop3"
)


def three_hop_distances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each pair's minimum distance over exactly three hops."""
    return hops.compute_three_hop_distances(route_legs(spark, sf_dir))


ONE_WAY_WITHIN_FOUR_LEGS_SQL = (
    f"WITH {DIRECT_CTE}, {hop_tables_sql('direct', 4)} SELECT * FROM within_hops"
)


def directed_shortest_within_hops(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the shortest directed distances within four hops, including round trips."""
    return hops.compute_shortest_within_hops(
        route_legs(spark, sf_dir), max_hops=4, directed=True, self_pairs=True
    )
