"""Write edges as plain text, one per line, without headers or quoting.

`mode` is the Spark save mode: writing to an existing folder fails unless the mode is "overwrite".
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit

from milepost.functions.distances import format_distance, is_finite
from milepost.functions.lines import LENIENT, STRICT, LineFormat
from milepost.operators.ordering import sort_partitions
from milepost.schemas import EDGE_COLUMNS, PAIR_COLUMNS
from milepost.sources.readers import get_accepted_routes, parse_lines, read_lines
from milepost.storage import folders
from milepost.storage.quarantine import quarantine_rows
from milepost.storage.scratch import checkpoint_and_measure

# Field and line delimiters, which cannot appear in an unquoted city name.
SEPARATOR_PATTERN = r"[,\t\r\n]"


@dataclass(frozen=True)
class LineLayout:
    """A text layout, defined by its two field delimiters and the LineFormat used to parse it."""

    after_origin: str
    after_dest: str
    reading: LineFormat
    grouped_by_origin: bool = False

    def line(self) -> Column:
        """Return an expression that formats an edge as a line in this layout."""
        distance = format_distance(col("distance"))
        return concat(
            "origin", lit(self.after_origin), "dest", lit(self.after_dest), distance
        )

    def write(
        self,
        edges: DataFrame,
        path: str,
        mode: str = "errorifexists",
        *,
        sort: bool = True
    ) -> None:
        """Write edges whose city names are already known to be valid for this layout.

        Each file is sorted if `sort` is set or the layout is grouped by origin.
        """
        if self.grouped_by_origin:
            edges = edges.repartition("origin").sortWithinPartitions(EDGE_COLUMNS)
        elif sort:
            edges = sort_partitions(edges)
        writer = edges.select(self.line()).write.mode(mode)
        (
            writer.option("maxRecordsPerFile", 0) if self.grouped_by_origin else writer
        ).text(path)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read edges from a folder written in this layout."""
        return get_accepted_routes(parse_lines(read_lines(spark, path), self.reading))


PAIRS_TSV = LineLayout(",", "\t", LENIENT)
ADJACENCY_TEXT = LineLayout("\t", ",", LENIENT, grouped_by_origin=True)
PAIRS_CSV = LineLayout(",", ",", STRICT)


def write_pairs_tsv(
    distances: DataFrame,
    path: str,
    quarantine: str | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write `origin,dest<TAB>distance` lines, sorting each file by `origin,dest` in byte order."""
    _write_with_quarantine(PAIRS_TSV, distances, path, quarantine, mode)


def write_adjacency_text(
    edges: DataFrame,
    path: str,
    quarantine: str | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write `origin<TAB>dest,distance` lines, keeping each origin's lines together in one file."""
    _write_with_quarantine(ADJACENCY_TEXT, edges, path, quarantine, mode)


def write_pairs_csv(
    distances: DataFrame,
    path: str,
    quarantine: str | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write `origin,dest,distance` lines, which both the lenient and strict readers can parse."""
    _write_with_quarantine(PAIRS_CSV, distances, path, quarantine, mode)


def _write_with_quarantine(
    layout: LineLayout, edges: DataFrame, path: str, quarantine: str | None, mode: str
) -> None:
    """Write edges. Rows that would not round-trip go to `quarantine`, or raise RejectedRowsError if it is None."""
    folders.validate_output_paths(
        edges.sparkSession, [path, quarantine] if quarantine else [path], mode
    )
    is_parseable = ~concat(*PAIR_COLUMNS).rlike(SEPARATOR_PATTERN) & is_finite(
        col("distance")
    )
    is_valid = coalesce(is_parseable, lit(False))
    checkpointed_df = checkpoint_and_measure(edges.select(EDGE_COLUMNS)).frame
    quarantine_rows(checkpointed_df.filter(~is_valid), quarantine, mode)
    layout.write(checkpointed_df.filter(is_valid), path, mode)
