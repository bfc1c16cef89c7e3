"""Queries that filter, symmetrize and aggregate direct edges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import map_keys, map_values, size

from milepost import limits
from milepost.functions.lines import LENIENT
from milepost.operators import edges, ordering
from milepost.queries.inputs import (
    DIRECT_CTE,
    LEGS_CTE,
    LENIENT_ROUTES_CTE,
    TWO_WAY_CTE,
    VALID_EDGE_PREDICATE,
    min_distance_sql,
    symmetrize_sql,
    route_legs,
)
from milepost.schemas import EDGE_COLUMNS
from milepost.sources.readers import get_accepted_routes, parse_lines
from milepost.sources.tables import read_table
from milepost.storage.scratch import new_scratch_path

SHEET_ENTRIES_CTE = f"""entries AS (
    SELECT * FROM (SELECT sheet_id, origin, unnest(neighbors, recursive := true) FROM mileage_sheets) WHERE {VALID_EDGE_PREDICATE})"""

BOTH_DIRECTIONS_SQL = f"""WITH {LEGS_CTE}
SELECT leg_id, origin, dest, distance FROM legs UNION ALL SELECT leg_id, dest, origin, distance FROM legs"""


def symmetrize_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every valid leg in both directions."""
    return edges.symmetrize_edges(
        route_legs(spark, sf_dir).select("leg_id", *EDGE_COLUMNS)
    )


MIN_DIRECT_SQL = f"WITH {DIRECT_CTE} SELECT * FROM direct"


def min_direct_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the minimum reported distance per ordered pair."""
    return edges.get_min_direct_edges(route_legs(spark, sf_dir))


MIN_TWO_WAY_SQL = f"WITH {TWO_WAY_CTE} SELECT * FROM two_way"


def min_undirected_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the minimum reported distance per pair across both directions."""
    return edges.get_min_undirected_edges(route_legs(spark, sf_dir))


DISTINCT_NEIGHBORS_SQL = (
    f"WITH {LEGS_CTE} SELECT DISTINCT * FROM {symmetrize_sql('legs')}"
)


def distinct_neighbors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each city's distinct (neighbor, distance) pairs, including parallel edges."""
    return edges.get_distinct_neighbors(route_legs(spark, sf_dir))


NEIGHBOR_LISTS_SQL = f"""WITH {DIRECT_CTE}
SELECT origin, count(*)::INTEGER AS neighbor_count,
       list(dest ORDER BY dest) AS dests, list(distance ORDER BY dest) AS distances
FROM direct GROUP BY origin"""


def adjacency_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write one adjacency map per origin to Parquet and read back each map's size, keys and values."""
    path = new_scratch_path(spark, "adjacency")
    adjacency_df = edges.build_adjacency_map(route_legs(spark, sf_dir))
    adjacency_df.write.parquet(path)
    stored_df = spark.read.schema(adjacency_df.schema).parquet(path)
    return stored_df.select(
        "origin",
        size("neighbors").alias("neighbor_count"),
        map_keys("neighbors").alias("dests"),
        map_values("neighbors").alias("distances"),
    )


SHEET_DISTANCES_SQL = f"""WITH {SHEET_ENTRIES_CTE}
SELECT sheet_id, origin, dest, min(distance) AS distance FROM entries GROUP BY ALL"""


def flatten_adjacency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten the mileage sheets to one row per sheet and destination."""
    return edges.flatten_adjacency(read_table(spark, sf_dir, "mileage_sheets"))


MIN_ACROSS_SOURCES_SQL = f"""WITH {LEGS_CTE}, {LENIENT_ROUTES_CTE}, {SHEET_ENTRIES_CTE}
{min_distance_sql("(FROM legs UNION ALL BY NAME FROM routes UNION ALL BY NAME FROM entries)")}"""


def merge_min_distances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the minimum distance per ordered pair across legs, raw lines and mileage sheets."""
    routes_df = get_accepted_routes(
        parse_lines(read_table(spark, sf_dir, "route_lines"), LENIENT)
    )
    return edges.merge_min_distances(
        route_legs(spark, sf_dir), routes_df, flatten_adjacency(spark, sf_dir)
    )


PAIRS_IN_ORDER_SQL = f"""WITH {DIRECT_CTE}
SELECT row_number() OVER (ORDER BY origin || ',' || dest, origin) AS position, * FROM direct"""


def order_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number the direct pairs in the byte order of `origin,dest`, and write them as sorted files."""
    path = new_scratch_path(spark, "ordered")
    numbered_df = ordering.add_pair_positions(
        edges.get_min_direct_edges(route_legs(spark, sf_dir))
    )
    ordering.repartition_and_sort_pairs(
        numbered_df, num_files=limits.task_slots(spark)
    ).write.parquet(path)
    return spark.read.schema(numbered_df.schema).parquet(path)
