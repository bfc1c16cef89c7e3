"""Streaming ingestion of route text files."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from milepost.functions.lines import LENIENT
from milepost.sources.readers import (
    get_accepted_routes,
    select_file_and_line,
    parse_lines,
    get_rejected_lines,
)
from milepost.streaming.sinks import StreamRunConfig

# By default, Spark ignores files more than a week older than the newest one, and copied files may keep old timestamps.
MAX_FILE_AGE = "36500d"


def stream_route_files(
    spark: SparkSession, inbox: str, run: StreamRunConfig, table: str, quarantine: str
) -> list[StreamingQuery]:
    """Leniently parse each file under `inbox` once, appending routes to `table` and rejected lines to `quarantine`."""
    text_df = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=MAX_FILE_AGE
    ).text(inbox)
    parsed_df = parse_lines(select_file_and_line(text_df), LENIENT)
    return [
        run.append(get_accepted_routes(parsed_df), "routes", table),
        run.append(get_rejected_lines(parsed_df), "quarantine", quarantine),
    ]
