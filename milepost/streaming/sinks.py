"""Start streaming queries and write each micro-batch exactly once.

Spark replays an uncommitted batch with the same batch id and rows. A sink is exactly-once
if it is idempotent on that id, as `append_batch` and `VersionedTable.merge` are.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from milepost.storage.stored_table import VersionedTable


@dataclass(frozen=True)
class StreamRunConfig:
    """Checkpoint location and trigger interval for a streaming job.

    Without an `interval`, such as "1 minute", the job processes all available input and then stops.
    """

    checkpoint: str
    interval: str | None = None

    def each_batch(
        self, df: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a query that calls `write_batch` with each micro-batch of new or updated rows and its batch id."""
        return (
            self._writer(df, "batches")
            .outputMode("update")
            .foreachBatch(write_batch)
            .start()
        )

    def upsert(self, aggregated_df: DataFrame, table: VersionedTable) -> StreamingQuery:
        """Start a query that merges the updated rows of a streaming aggregation into `table`."""

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            if table.has_applied(batch_id):
                # The batch is already merged, but Spark updates its state store only for rows that are consumed.
                batch_df.write.format("noop").mode("append").save()
            table.merge(batch_df, batch_id)

        return self.each_batch(aggregated_df, merge_batch)

    def append(self, df: DataFrame, checkpoint_name: str, path: str) -> StreamingQuery:
        """Start a query, checkpointed under `checkpoint_name`, that appends `df` to a Parquet table."""
        return self._writer(df, checkpoint_name).format("parquet").start(path)

    def _writer(self, df: DataFrame, checkpoint_name: str) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return df.writeStream.option(
            "checkpointLocation", f"{self.checkpoint}/{checkpoint_name}"
        ).trigger(**trigger)


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for a job's queries to terminate. If one fails, the others are stopped and its error is raised."""
    try:
        active_queries = queries
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()
