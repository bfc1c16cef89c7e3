"""Streaming jobs that handle late, duplicate and corrected leg reports.

These jobs need state for every leg, which does not fit in executor memory. They store that state in
versioned tables, partitioned by id or by day, and read and write only the partitions that a batch touches.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    isnull,
    least,
    lit,
    pmod,
    struct,
    unix_date,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from milepost.functions.dates import utc_day
from milepost.operators.edges import min_distance_expr, filter_valid_edges
from milepost.operators.ordering import get_top_n_per_group
from milepost.schemas import EDGE_SCHEMA, PAIR_COLUMNS
from milepost.sources.tables import TABLE_SCHEMAS
from milepost.storage.appends import append_batch
from milepost.storage.scratch import checkpoint_and_measure
from milepost.storage.stored_table import VersionedTable
from milepost.streaming.sinks import StreamRunConfig

DAILY_PAIR_COLUMNS = ["travel_day", *PAIR_COLUMNS]
DAILY_LEG_COLUMNS = [*DAILY_PAIR_COLUMNS, "leg_id"]
DAILY_LEG_SCHEMA = "travel_day date, origin string, dest string, leg_id bigint"
MICROS_PER_HOUR = 3_600_000_000

# Id and day ranges are assigned round-robin to a fixed number of partitions, so outliers cannot increase the count.
NUM_PARTITIONS = 1024
IDS_PER_RANGE = 1 << 22
DAYS_PER_RANGE = 3


def open_latest_leg_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table maintained by `stream_latest_legs`."""
    return VersionedTable(
        spark,
        path,
        TABLE_SCHEMAS["route_legs"],
        ["leg_id"],
        _range_partition_expr(col("leg_id"), IDS_PER_RANGE),
    )


def stream_latest_legs(
    legs: DataFrame, run: StreamRunConfig, path: str
) -> list[StreamingQuery]:
    """Upsert the most recently received version of each leg. Break ties by ascending values, nulls last."""
    table = open_latest_leg_table(legs.sparkSession, path)

    def build_sort_keys(prefix: str = "") -> list[Column]:
        tiebreakers = [
            col(prefix + name)
            for name in ("distance", "origin", "dest", "travelled_at")
        ]
        return [
            -unix_micros(f"{prefix}received_at"),
            *[key for column in tiebreakers for key in (column.isNull(), column)],
        ]

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = table.beside(
            get_top_n_per_group(batch_df, ["leg_id"], build_sort_keys(), 1)
        )
        updates_df = candidates_df.filter(
            isnull("stored")
            | (struct(build_sort_keys()) < struct(build_sort_keys("stored.")))
        )
        table.merge(updates_df.withColumn("inserted", isnull("stored")), batch_id)

    return [run.each_batch(legs, upsert_batch)]


def open_daily_link_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table maintained by `stream_daily_min_links`."""
    return VersionedTable(
        spark,
        path,
        f"travel_day date, {EDGE_SCHEMA}, legs bigint",
        DAILY_PAIR_COLUMNS,
        _day_partition_expr(),
    )


def stream_daily_min_links(
    legs: DataFrame,
    run: StreamRunConfig,
    path: str,
    late_path: str,
    hours_allowed: int = 48,
) -> list[StreamingQuery]:
    """Maintain the minimum distance and distinct leg count per UTC travel day and ordered pair.

    A report received more than `hours_allowed` after its travel time goes to `late_path` instead. Lateness is
    checked per row, not with a watermark: one future-dated report would advance the watermark and cause
    on-time reports to be dropped, and the most recent days would never be written.

    The deduplication state is committed last, so a replayed batch identifies the same legs as new.
    """
    table = open_daily_link_table(legs.sparkSession, path)
    dedup_table = VersionedTable(
        legs.sparkSession,
        f"{run.checkpoint}/sightings",
        DAILY_LEG_SCHEMA,
        DAILY_LEG_COLUMNS,
        _day_partition_expr(),
    )
    is_late = (
        unix_micros("received_at") - unix_micros("travelled_at")
        > hours_allowed * MICROS_PER_HOUR
    )

    def aggregate_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(batch_df.filter(is_late), late_path, batch_id)
        on_time_df = batch_df.filter(~is_late).withColumn(
            "travel_day", utc_day(col("travelled_at"))
        )
        daily_legs_df = dedup_table.beside(
            on_time_df.groupBy(DAILY_LEG_COLUMNS).agg(min_distance_expr())
        )
        daily_legs_df = checkpoint_and_measure(
            daily_legs_df.withColumn("inserted", isnull("stored")).drop("stored")
        ).frame
        batch_totals_df = daily_legs_df.groupBy(DAILY_PAIR_COLUMNS).agg(
            min_distance_expr(), count_if("inserted").alias("legs")
        )
        merge_exprs = {
            "distance": least("distance", "stored.distance"),
            "legs": col("legs") + coalesce("stored.legs", lit(0)),
            "inserted": isnull("stored"),
        }
        table.merge(table.beside(batch_totals_df).withColumns(merge_exprs), batch_id)
        dedup_table.merge(daily_legs_df.filter("inserted"), batch_id)

    return [
        run.each_batch(
            filter_valid_edges(legs).dropna(subset="travelled_at"), aggregate_batch
        )
    ]


def _range_partition_expr(value: Column, range_width: int) -> Column:
    return pmod(floor(value / range_width), lit(NUM_PARTITIONS))


def _day_partition_expr() -> Column:
    return _range_partition_expr(unix_date("travel_day"), DAYS_PER_RANGE)
