"""Read folders of route text files into typed DataFrames.

Every route reader accepts a `quarantine` path for rejected lines. If it is omitted, a rejected line
raises RejectedRowsError, so malformed routes are never silently dropped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    get,
    isnull,
    left,
    length,
    size,
    substring_index,
    when,
)

from milepost.functions.distances import parse_distance
from milepost.functions.lines import LENIENT, QUOTED, STRICT, LineFormat, loose_fields
from milepost.schemas import EDGE_COLUMNS, PAIR_COLUMNS
from milepost.storage.quarantine import quarantine_rows
from milepost.storage.scratch import checkpoint_and_measure

Paths = str | Sequence[str]

# Values of the `verdict` column: a valid route, a non-route line, or a malformed route.
ACCEPTED = "accepted"
SKIPPED = "skipped"
REJECTED = "rejected"


def select_file_and_line(text_df: DataFrame) -> DataFrame:
    """Select (file, line) from a batch or streaming text source."""
    return text_df.select(
        col("_metadata.file_path").alias("file"), col("value").alias("line")
    )


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read (file, line) rows from one or more folders in a single scan. Fail if a folder is missing."""
    return select_file_and_line(
        spark.read.text(paths if isinstance(paths, str) else list(paths))
    )


def filter_route_lines(lines_df: DataFrame) -> DataFrame:
    """Keep the rows whose `line` has the three comma- or tab-separated fields of a route."""
    return lines_df.filter(size(loose_fields(col("line"))) == 3)


def parse_lines(lines_df: DataFrame, line_format: LineFormat) -> DataFrame:
    """Parse the `line` column and add origin, dest, distance and verdict columns."""
    line, fields = col("line"), col("fields")
    verdict = (
        when(line_format.skips(line, fields), SKIPPED)
        .when(isnull("distance"), REJECTED)
        .otherwise(ACCEPTED)
    )
    return (
        lines_df.withColumn("fields", _evaluate_once(line_format.split(line)))
        .withColumn("distance", _evaluate_once(parse_distance(get(fields, 2))))
        .withColumns(
            {"origin": get(fields, 0), "dest": get(fields, 1), "verdict": verdict}
        )
        .drop("fields")
    )


def get_accepted_routes(parsed_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return the accepted rows, with any `passthrough_columns` followed by the edge columns."""
    return parsed_df.filter(col("verdict") == ACCEPTED).select(
        *passthrough_columns, *EDGE_COLUMNS
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected (file, line) rows to quarantine."""
    return parsed_df.filter(col("verdict") == REJECTED).select("file", "line")


def read_routes_lenient(
    spark: SparkSession, path: Paths, quarantine: str | None = None
) -> DataFrame:
    """Read comma- or tab-separated routes, skipping lines that do not have three fields."""
    return get_accepted_routes(_parse_and_quarantine(spark, path, LENIENT, quarantine))


def read_routes_strict(
    spark: SparkSession, path: Paths, quarantine: str | None = None
) -> DataFrame:
    """Read comma-separated routes. Extra fields are ignored; short and blank lines are rejected."""
    return get_accepted_routes(_parse_and_quarantine(spark, path, STRICT, quarantine))


def read_routes_header_csv(
    spark: SparkSession, path: Paths, quarantine: str | None = None
) -> DataFrame:
    """Read CSV exports with headers and quoted fields into the fixed edge schema."""
    return get_accepted_routes(_parse_and_quarantine(spark, path, QUOTED, quarantine))


def read_routes_multi(
    spark: SparkSession, paths: Sequence[str], quarantine: str | None = None
) -> DataFrame:
    """Leniently read folders with mixed layouts into one DataFrame, adding the source folder URI as `folder`."""
    if not paths:
        raise ValueError("give at least one folder to read")
    parsed_df = _parse_and_quarantine(spark, paths, LENIENT, quarantine)
    name_length = length(substring_index("file", "/", -1))
    return get_accepted_routes(
        parsed_df.withColumn("folder", left("file", length("file") - name_length - 1)),
        "folder",
    )


def load_routes(
    parsed_df: DataFrame,
    quarantine: str | None = None,
    mode: str = "errorifexists",
    keep_parallel: bool = False,
) -> DataFrame:
    """Deduplicate parsed routes, keeping the minimum distance per ordered pair.

    With `keep_parallel`, keep every distinct distance instead. A single scan produces both the routes
    and the rejected lines. Each distinct rejected line is quarantined once per file, with an
    `occurrences` count.
    """
    is_accepted = col("verdict") == ACCEPTED
    route_keys = [when(is_accepted, col(name)).alias(name) for name in PAIR_COLUMNS]
    rejected_keys = [
        when(~is_accepted, col(name)).alias(name) for name in ("file", "line")
    ]
    parallel_keys = [col("distance").alias("parallel")] if keep_parallel else []
    grouped = parsed_df.filter(col("verdict") != SKIPPED).groupBy(
        *route_keys, *rejected_keys, *parallel_keys
    )
    agg_df = checkpoint_and_measure(
        grouped.agg(
            F.min("distance").alias("distance"), count("*").alias("occurrences")
        )
    ).frame
    quarantine_rows(
        agg_df.filter(col("line").isNotNull()).select("file", "line", "occurrences"),
        quarantine,
        mode,
    )
    return agg_df.filter(col("line").isNull()).select(EDGE_COLUMNS)


def reject_negative_distances(parsed_df: DataFrame) -> DataFrame:
    """Mark accepted routes with a negative distance as rejected."""
    is_negative = (col("verdict") == ACCEPTED) & (col("distance") < 0)
    return parsed_df.withColumn(
        "verdict", when(is_negative, REJECTED).otherwise(col("verdict"))
    )


def _parse_and_quarantine(
    spark: SparkSession, paths: Paths, line_format: LineFormat, quarantine: str | None
) -> DataFrame:
    parsed_df = parse_lines(read_lines(spark, paths), line_format)
    quarantine_rows(get_rejected_lines(parsed_df), quarantine)
    return parsed_df


def _evaluate_once(expr: Column) -> Column:
    """Evaluate `expr` once per row. The optimizer would inline a plain projection into every downstream filter."""
    return explode(array(expr))
