"""Queries that read route text files and write the three text output formats."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from milepost.functions.lines import HEADER
from milepost.operators import edges
from milepost.queries.inputs import (
    DIRECT_CTE,
    LEGS_CTE,
    LENIENT_ROUTES_CTE,
    LENIENT_FIELDS_EXPR,
    STRICT_ROUTES_CTE,
    TWO_WAY_CTE,
    symmetrize_sql,
    parse_number_sql,
    restore_route_files,
    route_legs,
)
from milepost.sources import archive, readers, writers
from milepost.sources.tables import read_table
from milepost.storage.scratch import new_scratch_path

LENIENT_ROUTES_SQL = (
    f"WITH {LENIENT_ROUTES_CTE} SELECT origin, dest, distance FROM routes"
)


def read_routes_lenient(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read routes from text files delimited by any mix of commas and tabs."""
    return readers.read_routes_lenient(
        spark, restore_route_files(spark, sf_dir), new_scratch_path(spark, "quarantine")
    )


STRICT_ROUTES_SQL = f"WITH {STRICT_ROUTES_CTE} SELECT * FROM routes"


def read_routes_strict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read routes from comma-separated text files, ignoring extra fields."""
    return readers.read_routes_strict(
        spark, restore_route_files(spark, sf_dir), new_scratch_path(spark, "quarantine")
    )


ROUTES_BY_FOLDER_SQL = f"WITH {LENIENT_ROUTES_CTE} SELECT * FROM routes"


def read_routes_multi(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read routes from multiple folders of mixed formats, tagging each with its source folder."""
    lines_df = read_table(spark, sf_dir, "route_lines")
    root_path = new_scratch_path(spark, "routes")
    paths = archive.unpack_folders(lines_df, root_path) or [root_path]
    routes_df = readers.read_routes_multi(
        spark, paths, new_scratch_path(spark, "quarantine")
    )
    return archive.restore_archived_folder_names(routes_df, lines_df)


CSV_FIELD_PATTERN = '"((?:[^"]|"")*)"|([^",]*)'
CSV_LINE_PATTERN = (
    f"^(?:{CSV_FIELD_PATTERN}),(?:{CSV_FIELD_PATTERN}),(?:{CSV_FIELD_PATTERN})$"
)
QUOTED_ROUTES_SQL = f"""
SELECT replace(a || b, '""', '"') AS origin, replace(c || d, '""', '"') AS dest, {parse_number_sql("e || f")} AS distance
FROM (SELECT unnest(regexp_extract(line, '{CSV_LINE_PATTERN}', ['a', 'b', 'c', 'd', 'e', 'f']))
      FROM route_lines WHERE line <> '{HEADER}')
WHERE distance IS NOT NULL"""


def read_routes_header_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read routes from CSV exports with header lines and quoted fields."""
    return readers.read_routes_header_csv(
        spark, restore_route_files(spark, sf_dir), new_scratch_path(spark, "quarantine")
    )


THREE_FIELD_LINES_SQL = (
    f"SELECT line_id, line FROM route_lines WHERE len({LENIENT_FIELDS_EXPR}) = 3"
)


def filter_route_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the raw route lines that have exactly three fields."""
    return readers.filter_route_lines(
        read_table(spark, sf_dir, "route_lines").select("line_id", "line")
    )


WRITABLE_PREDICATE = (
    rf"NOT regexp_matches(origin || dest, '{writers.SEPARATOR_PATTERN}')"
)
DISTANCE_TEXT_EXPR = r"""CASE WHEN distance = 0 OR abs(distance) >= 0.001 AND abs(distance) < 1e7 THEN distance::VARCHAR
    ELSE regexp_replace(
        list_filter([printf('%.14e', distance), printf('%.15e', distance), printf('%.16e', distance)],
                    lambda text: text::DOUBLE = distance)[1],
        '(\.\d+?)0*e\+?(-?)0*(\d+)', '\1E\2\3') END"""

PAIR_TAB_LINES_SQL = f"""WITH {DIRECT_CTE}
SELECT origin || ',' || dest || chr(9) || {DISTANCE_TEXT_EXPR} AS line FROM direct WHERE {WRITABLE_PREDICATE}"""


def write_pairs_tsv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the minimum distance per ordered pair as `origin,dest<TAB>distance` and read back the lines."""
    return _write_and_read_lines(
        writers.write_pairs_tsv, edges.get_min_direct_edges(route_legs(spark, sf_dir))
    )


NEIGHBOR_LINES_SQL = f"""WITH {LEGS_CTE}
SELECT origin || chr(9) || dest || ',' || {DISTANCE_TEXT_EXPR} AS line
FROM (SELECT DISTINCT * FROM {symmetrize_sql("legs")}) WHERE {WRITABLE_PREDICATE}"""


def write_adjacency_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each city's distinct neighbors as `origin<TAB>dest,distance` and read back the lines."""
    return _write_and_read_lines(
        writers.write_adjacency_text,
        edges.get_distinct_neighbors(route_legs(spark, sf_dir)),
    )


PAIR_COMMA_LINES_SQL = f"""WITH {TWO_WAY_CTE}
SELECT origin || ',' || dest || ',' || {DISTANCE_TEXT_EXPR} AS line FROM two_way WHERE {WRITABLE_PREDICATE}"""


def write_pairs_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the minimum undirected edge distances as `origin,dest,distance` and read back the lines."""
    return _write_and_read_lines(
        writers.write_pairs_csv,
        edges.get_min_undirected_edges(route_legs(spark, sf_dir)),
    )


def _write_and_read_lines(
    write_fn: Callable[[DataFrame, str, str], None], df: DataFrame
) -> DataFrame:
    scratch_path = new_scratch_path(df.sparkSession, "lines")
    write_fn(df, f"{scratch_path}/output", f"{scratch_path}/quarantine")
    return readers.read_lines(df.sparkSession, f"{scratch_path}/output").select("line")
