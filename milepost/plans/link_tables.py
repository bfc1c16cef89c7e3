"""Versioned tables of direct links, updated incrementally from batches of legs and change events.

An update writes only the changed rows, in a single VersionedTable commit. Updates are idempotent:
repeating one changes nothing.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, isnull, lit, struct

from milepost.functions.dates import utc_month
from milepost.operators.changes import (
    LINK_STATE_SCHEMA,
    get_invalid_changes,
    get_latest_link_states,
)
from milepost.operators.edges import (
    min_distance_expr,
    get_min_direct_edges,
    get_min_links,
    filter_searchable_edges,
    filter_valid_edges,
)
from milepost.schemas import (
    EDGE_COLUMNS,
    EDGE_SCHEMA,
    ENDPOINT_COLUMNS,
    LINK_COLUMNS,
    PAIR_COLUMNS,
)
from milepost.storage.appends import append_new_keys
from milepost.storage.quarantine import raise_if_rejected
from milepost.storage.scratch import checkpoint_and_measure
from milepost.storage.stored_table import VersionedTable


class DirectDistanceTable:
    """The minimum direct distance per ordered pair, with the months it was inserted and last updated."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(
            spark,
            path,
            f"{EDGE_SCHEMA}, inserted_month date, updated_month date",
            PAIR_COLUMNS,
        )

    def merge_delivery(self, legs: DataFrame, month: date) -> None:
        """Upsert a batch of legs: insert new pairs and update those with a strictly smaller incoming distance."""
        stored = self.table.read().select(
            *PAIR_COLUMNS, col("distance").alias("stored"), "inserted_month"
        )
        candidates = get_min_direct_edges(legs).join(stored, PAIR_COLUMNS, "left")
        audit_columns = {
            "inserted_month": coalesce("inserted_month", lit(month)),
            "updated_month": lit(month),
        }
        upserts = candidates.filter(
            isnull("stored") | (col("distance") < col("stored"))
        )
        self.table.merge(
            upserts.withColumns({**audit_columns, "inserted": isnull("stored")})
        )

    def merge_monthly(self, legs: DataFrame) -> None:
        """Merge one batch per UTC month of `received_at`, in chronological order. The legs are scanned once."""
        month = utc_month(col("received_at")).alias("month")
        monthly_batches = checkpoint_and_measure(
            filter_valid_edges(legs)
            .groupBy(month, *PAIR_COLUMNS)
            .agg(min_distance_expr()),
            months=collect_set("month"),
        )
        for month_start in sorted(monthly_batches.metrics["months"]):
            self.merge_delivery(
                monthly_batches.frame.filter(col("month") == month_start).select(
                    EDGE_COLUMNS
                ),
                month_start,
            )


class LinkTable:
    """The current state of undirected links, loaded from legs and updated by change events.

    Deleting a link leaves a tombstone with its closure timestamp, so that an older, late-arriving
    event cannot reopen it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, LINK_STATE_SCHEMA, ENDPOINT_COLUMNS)

    def load(self, legs: DataFrame) -> None:
        """Overwrite the table with the minimum distance of every pair that has a leg."""
        links = get_min_links(filter_searchable_edges(legs)).withColumn(
            "is_open", lit(True)
        )
        self.table.replace(
            links.unionByName(self.table.read(version=0), allowMissingColumns=True)
        )

    def apply(self, changes: DataFrame, quarantine: str | None = None) -> None:
        """Apply change events newer than the stored state. Write invalid ones to `quarantine`, or raise if it is None."""
        if quarantine is None:
            raise_if_rejected(get_invalid_changes(changes))
        else:
            append_new_keys(get_invalid_changes(changes), quarantine, "change_id")
        sequence_key = struct("changed_at", "change_id")
        stored = (
            self.table.read()
            .dropna(subset="change_id")
            .select(*ENDPOINT_COLUMNS, sequence_key.alias("stored"))
        )
        latest_states = get_latest_link_states(changes).join(
            stored, ENDPOINT_COLUMNS, "left"
        )
        self.table.merge(
            latest_states.filter(isnull("stored") | (sequence_key > col("stored")))
        )

    def open_links(self) -> DataFrame:
        """Return open links as (city_a, city_b, distance, change_id); change_id is null if no change event applies."""
        return self.table.read().filter("is_open").select(*LINK_COLUMNS, "change_id")
