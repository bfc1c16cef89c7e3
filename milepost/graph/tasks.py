"""Partition rows into numbered shards and pass them to Python tasks as Arrow tables."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    get,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    when,
)

from milepost import limits
from milepost.graph import in_task
from milepost.graph.in_task.arrays import rebatch_by_key
from milepost.storage.scratch import Measured, checkpoint_and_measure

cloudpickle.register_pickle_by_value(in_task)

# Networks are packed in independent window partitions (lanes) of about this size, so no single task sorts them all.
NETWORKS_PER_LANE = 1_000_000

# A task processes a chunk once it has buffered this many rows and the last network in it is complete.
PORTION_ROWS = 1 << 14


def pack_shards(loads: Measured, total_bytes: int) -> tuple[Measured, int]:
    """Bin-pack (network, copies, bytes) `loads` by measured size and return (network, shards) and the shard count.

    Replicas of a network go to different shards. A shard holds one network, or several that together fit in a task.
    """
    spark = loads.frame.sparkSession
    target_bytes = max(
        1,
        min(
            limits.task_bytes(spark) // 2,
            math.ceil(total_bytes / limits.task_slots(spark)),
        ),
    )
    num_shared_lanes = loads.rows // NETWORKS_PER_LANE + 1
    lane = when(
        col("bytes") < target_bytes, pmod(F.hash("network"), lit(num_shared_lanes))
    ).otherwise(num_shared_lanes)
    replicas = loads.frame.withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    ).select(
        "network",
        (col("copy") * (num_shared_lanes + 1) + lane).alias("lane"),
        least("bytes", lit(target_bytes)).alias("bytes"),
    )
    byte_offset = F.sum("bytes").over(
        Window.partitionBy("lane").orderBy("network")
    ) - col("bytes")
    packed = replicas.withColumn("shard", floor(byte_offset / target_bytes))

    shard_counts = dict(packed.groupBy("lane").agg(F.max("shard") + 1).collect())
    lane_offsets = np.cumsum(
        [
            0,
            *(
                shard_counts.get(lane_id, 0)
                for lane_id in range(max(shard_counts, default=0) + 1)
            ),
        ]
    )
    # Pass the offsets as a literal: a DataFrame of Python rows would start a second worker pool on every executor.
    shard_ids = sort_array(collect_list(get(lit(lane_offsets), "lane") + col("shard")))
    return checkpoint_and_measure(
        packed.groupBy("network").agg(shard_ids.alias("shards"))
    ), max(int(lane_offsets[-1]), 1)


def apply_to_shards(
    rows: DataFrame,
    count: int,
    work: Callable[[pa.Table], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Repartition `rows` by `shard` modulo `count` and run `work` on each partition.

    The caller must ensure that each shard fits in memory. Results are streamed batch by batch, so a
    task's output can be much larger than its memory.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if non_empty_batches := [batch for batch in batches if batch.num_rows]:
            yield from work(pa.Table.from_batches(non_empty_batches).combine_chunks())

    return (
        rows.repartitionById(count, col("shard").cast("int"))
        .drop("shard")
        .mapInArrow(process_partition, schema)
    )


def apply_to_networks(
    rows: DataFrame,
    count: int,
    work: Callable[[pa.Table], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Like `apply_to_shards`, but process a few networks at a time, keeping rows with the same `network_key` together.

    Python memory usage stays close to the size of the largest network, however many networks a shard has.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_key(batches, "network_key", PORTION_ROWS):
            yield from work(chunk)

    partitioned_df = rows.repartitionById(count, col("shard").cast("int")).drop("shard")
    return partitioned_df.sortWithinPartitions("network_key").mapInArrow(
        process_partition, schema
    )
