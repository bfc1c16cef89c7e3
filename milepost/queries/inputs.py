"""Shared query inputs, as Spark readers and DuckDB common table expressions (CTEs)."""

from pyspark.sql import DataFrame, SparkSession

from milepost.graph.route_graph import RouteGraph
from milepost.operators.edges import filter_searchable_edges
from milepost.sources.archive import unpack_lines
from milepost.sources.tables import read_table
from milepost.storage.scratch import new_scratch_path


def route_legs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all leg reports, including invalid rows."""
    return read_table(spark, sf_dir, "route_legs")


def trip_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all trip requests, including invalid rows."""
    return read_table(spark, sf_dir, "trip_requests")


def load_link_graph(spark: SparkSession, sf_dir: str) -> RouteGraph:
    """Build the undirected graph without self-loops, using each link's minimum non-negative distance."""
    return RouteGraph.two_way(filter_searchable_edges(route_legs(spark, sf_dir)))


def restore_route_files(spark: SparkSession, sf_dir: str) -> str:
    """Restore the archived route lines as text files and return their folder path."""
    return unpack_lines(
        read_table(spark, sf_dir, "route_lines"), new_scratch_path(spark, "routes")
    )


def parse_number_sql(text_expr: str) -> str:
    """Build SQL that parses `text_expr` as a finite decimal, or NULL. Unlike the readers, it rejects hexadecimal."""
    pattern = (
        r"^[\x00-\x20]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[dDfF]?[\x00-\x20]*$"
    )
    number_expr = f"TRY_CAST(regexp_extract({text_expr}, '{pattern}', 1) AS DOUBLE)"
    return f"CASE WHEN isfinite({number_expr}) THEN {number_expr} END"


def min_distance_sql(edge_table: str) -> str:
    """Build SQL for the minimum distance per ordered pair in `edge_table`."""
    return (
        f"SELECT origin, dest, min(distance) AS distance FROM {edge_table} GROUP BY ALL"
    )


def symmetrize_sql(edge_table: str) -> str:
    """Build a SQL subquery that unions `edge_table` with its reversed edges."""
    return f"(SELECT origin, dest, distance FROM {edge_table} UNION ALL SELECT dest, origin, distance FROM {edge_table})"


def shortest_paths_sql(
    cte_name: str,
    edge_table: str,
    first_legs: str | None = None,
    total: str = "p.distance + e.distance",
) -> str:
    """Build a recursive CTE that minimizes `total` per pair along `edge_table`, seeded from `first_legs` if given."""
    return f"""{cte_name}(origin, dest, distance) USING KEY (origin, dest) AS (
        SELECT origin, dest, distance FROM {first_legs or edge_table}
        UNION ALL
        SELECT p.origin, e.dest, min({total})
        FROM {cte_name} p
        JOIN {edge_table} e ON e.origin = p.dest
        LEFT JOIN recurring.{cte_name} known ON known.origin = p.origin AND known.dest = e.dest
        WHERE known.distance IS NULL OR {total} < known.distance
        GROUP BY 1, 2)"""


VALID_EDGE_PREDICATE = "origin IS NOT NULL AND dest IS NOT NULL AND isfinite(distance)"
SEARCHABLE_EDGE_PREDICATE = "origin <> dest AND isfinite(distance) AND distance >= 0"

LEGS_CTE = f"legs AS (SELECT * FROM route_legs WHERE {VALID_EDGE_PREDICATE})"
DIRECT_CTE = f"{LEGS_CTE}, direct AS ({min_distance_sql('legs')})"
TWO_WAY_CTE = f"{LEGS_CTE}, two_way AS ({min_distance_sql(symmetrize_sql('legs'))})"
LINKS_CTE = f"""searchable AS (SELECT * FROM route_legs WHERE {SEARCHABLE_EDGE_PREDICATE}),
    links AS MATERIALIZED ({min_distance_sql(symmetrize_sql("searchable"))})"""
SHORTEST_CTE = f"{LINKS_CTE}, {shortest_paths_sql('walks', 'links')}, shortest AS (SELECT * FROM walks WHERE origin <> dest)"
REACHABLE_CTE = f"{SHORTEST_CTE}, reach AS (SELECT * FROM shortest UNION SELECT origin, origin, 0 FROM links)"
REQUESTED_PAIRS_CTE = "requested AS (SELECT DISTINCT origin, dest FROM trip_requests WHERE origin <> dest)"

LENIENT_FIELDS_EXPR = (
    r"regexp_split_to_array(regexp_replace(line, '[,\t]+$', ''), '[,\t]')"
)
LENIENT_ROUTES_CTE = f"""routes AS (
    SELECT folder, fields[1] AS origin, fields[2] AS dest, {parse_number_sql("fields[3]")} AS distance
    FROM (SELECT folder, {LENIENT_FIELDS_EXPR} AS fields FROM route_lines)
    WHERE len(fields) = 3 AND distance IS NOT NULL)"""
STRICT_ROUTES_CTE = f"""routes AS (
    SELECT fields[1] AS origin, fields[2] AS dest, {parse_number_sql("fields[3]")} AS distance
    FROM (SELECT string_split(line, ',') AS fields FROM route_lines)
    WHERE distance IS NOT NULL)"""

LATEST_CHANGES_CTE = """winners AS (
    SELECT least(origin, dest) AS city_a, greatest(origin, dest) AS city_b, kind = 'set' AS is_open,
           CASE WHEN kind = 'set' THEN distance END AS distance, change_id
    FROM link_changes c
    WHERE changed_at IS NOT NULL AND origin <> dest
      AND (kind = 'close' OR kind = 'set' AND isfinite(c.distance) AND c.distance >= 0)
    QUALIFY row_number() OVER (PARTITION BY city_a, city_b ORDER BY changed_at DESC, change_id DESC) = 1)"""
