"""Streaming jobs that maintain link tables. Spark holds one state row per link and emits the updated rows.

There is deliberately no watermark, so late reports are never dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from milepost.operators.changes import (
    LINK_STATE_SCHEMA,
    get_invalid_changes,
    get_latest_link_states,
)
from milepost.operators.edges import (
    min_distance_expr,
    sorted_endpoints,
    filter_valid_edges,
)
from milepost.schemas import ENDPOINT_COLUMNS, LINK_SCHEMA
from milepost.storage.stored_table import VersionedTable
from milepost.streaming.sinks import StreamRunConfig


def open_min_link_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table maintained by `stream_min_links`."""
    return VersionedTable(
        spark, path, f"{LINK_SCHEMA}, reports bigint", ENDPOINT_COLUMNS
    )


def stream_min_links(
    legs: DataFrame, run: StreamRunConfig, path: str
) -> list[StreamingQuery]:
    """Maintain the minimum distance and report count for each unordered pair."""
    links_df = (
        filter_valid_edges(legs)
        .groupBy(sorted_endpoints())
        .agg(min_distance_expr(), count("*").alias("reports"))
    )
    return [run.upsert(links_df, open_min_link_table(legs.sparkSession, path))]


def open_link_state_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table maintained by `stream_link_changes`."""
    return VersionedTable(spark, path, LINK_STATE_SCHEMA, ENDPOINT_COLUMNS)


def stream_link_changes(
    changes: DataFrame, run: StreamRunConfig, path: str, quarantine: str
) -> list[StreamingQuery]:
    """Upsert each link's state from its latest change event, regardless of arrival order; quarantine invalid events."""
    return [
        run.upsert(
            get_latest_link_states(changes),
            open_link_state_table(changes.sparkSession, path),
        ),
        run.append(get_invalid_changes(changes), "quarantine", quarantine),
    ]
