"""Replay stored data through a streaming job, for example to run a backfill.

The data is written to an input directory in a few batches. The job is started for each batch and stops
when it has caught up, so it resumes from its checkpoint for every batch after the first.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import least, lit, width_bucket
from pyspark.sql.streaming import StreamingQuery

from milepost.sources.archive import unpack_files
from milepost.storage import folders
from milepost.storage.scratch import new_scratch_path
from milepost.streaming.sinks import StreamRunConfig, await_all

DEFAULT_REPLAY_BATCHES = 2


def replay_rows(
    df: DataFrame,
    arrival_col: Column,
    start_job: Callable[[DataFrame, StreamRunConfig], list[StreamingQuery]],
    columns: list[str] | None = None,
    deliveries: int = DEFAULT_REPLAY_BATCHES,
) -> None:
    """Replay the `columns` of `df` through a streaming job, batched by equal-width ranges of the non-null `arrival_col`."""
    spark = df.sparkSession
    arrival_value = arrival_col.cast("double")
    columns = columns or df.columns
    work_dir = new_scratch_path(spark, "replay")
    min_arrival, max_arrival = df.agg(
        F.min(arrival_value), F.max(arrival_value)
    ).first()
    batch_expr = least(
        width_bucket(
            arrival_value, lit(min_arrival), lit(max_arrival), lit(deliveries)
        ),
        lit(deliveries),
    )
    for batch_number in range(1, deliveries + 1):
        batch_df = df.filter(batch_expr == batch_number).select(columns)
        batch_df.write.mode("append").parquet(f"{work_dir}/inbox")
        await_all(
            start_job(
                spark.readStream.schema(batch_df.schema).parquet(f"{work_dir}/inbox"),
                StreamRunConfig(f"{work_dir}/log"),
            )
        )


def replay_files(
    route_lines: DataFrame,
    start_job: Callable[[str, StreamRunConfig], list[StreamingQuery]],
    deliveries: int = DEFAULT_REPLAY_BATCHES,
) -> None:
    """Replay the text files archived in `route_lines` by moving them into the job's input directory in batches."""
    spark = route_lines.sparkSession
    work_dir = new_scratch_path(spark, "replay")
    files = list(enumerate(unpack_files(route_lines, f"{work_dir}/waiting")))
    folders.make_folder(spark, f"{work_dir}/inbox")
    for batch_index in range(deliveries):
        for file_index, file in files[batch_index::deliveries]:
            folders.move(spark, file, f"{work_dir}/inbox/routes-{file_index}.txt")
        await_all(start_job(f"{work_dir}/inbox", StreamRunConfig(f"{work_dir}/log")))
