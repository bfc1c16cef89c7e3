"""Operators to sort and rank rows without shuffling them into a single partition."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    dense_rank,
    get,
    lag,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from milepost import limits
from milepost.functions.distances import is_shorter
from milepost.schemas import PAIR_COLUMNS
from milepost.storage.scratch import Measured, checkpoint_and_measure


def sort_partitions(distances: DataFrame) -> DataFrame:
    """Sort each partition by the string `origin,dest` in byte order, so "A B,X" precedes "A,X"."""
    return (
        _with_pair_key(distances)
        .sortWithinPartitions("pair_key", "origin")
        .drop("pair_key")
    )


def repartition_and_sort_pairs(
    distances: DataFrame, num_files: int | None = None
) -> DataFrame:
    """Hash pairs into `num_files` partitions (default: the shuffle partition count), each sorted by `origin,dest`."""
    if num_files is None:
        num_files = limits.shuffle_partitions(distances.sparkSession)
    if num_files < 1:
        raise ValueError(f"num_files must be at least 1, not {num_files}")
    return sort_partitions(distances.repartition(num_files, *PAIR_COLUMNS))


def add_pair_positions(distances: DataFrame) -> DataFrame:
    """Prepend a `position` column with each pair's 1-based row number in the byte order of `origin,dest`."""
    return add_global_row_number(
        _with_pair_key(distances), "pair_key", "origin"
    ).frame.select("position", *distances.columns)


def add_global_rank(df: DataFrame, *order_by: Column | str) -> Measured:
    """Add a unique `rank` column that increases in the given order, with gaps between partitions."""
    return checkpoint_and_measure(
        df.orderBy(*order_by).withColumn("rank", monotonically_increasing_id())
    )


def add_global_row_number(df: DataFrame, *order_by: Column | str) -> Measured:
    """Add a `position` column with consecutive 1-based row numbers in the given order.

    The rows are range-partitioned and numbered locally; only one count per partition is collected.
    """
    index_columns = {
        "part": spark_partition_id(),
        "position": monotonically_increasing_id(),
    }
    ordered = checkpoint_and_measure(df.orderBy(*order_by).withColumns(index_columns))
    partition_stats = sorted(
        ordered.frame.groupBy("part").agg(F.min("position"), count("*")).collect()
    )
    offsets = np.zeros(
        partition_stats[-1].part + 1 if partition_stats else 1, dtype=np.int64
    )
    next_position = 1
    for partition_id, min_position, row_count in partition_stats:
        offsets[partition_id] = next_position - min_position
        next_position += row_count
    position = col("position") + get(lit(offsets), "part")
    return ordered.view(ordered.frame.withColumn("position", position).drop("part"))


def get_top_n_per_group(
    df: DataFrame, group_by: list[str], order_by: list[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with their 1-based `position`.

    Spark limits every group to `n` rows before the shuffle, so large groups add no shuffle cost.
    """
    position = row_number().over(Window.partitionBy(group_by).orderBy(order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def get_shortest_n_per_group(
    df: DataFrame, group_by: list[str], tie_breakers: list[Column | str], n: int
) -> DataFrame:
    """Like `get_top_n_per_group`, but orders by `distance`, using `tie_breakers` for distances within the tolerance."""
    group_window = Window.partitionBy(group_by)
    distance_window = group_window.orderBy("distance")
    # Tied distances have equal or adjacent single-precision values, so pre-filtering on this rank is safe.
    coarse_rank = dense_rank().over(group_window.orderBy(col("distance").cast("float")))
    exceeds_previous = is_shorter(
        lag("distance").over(distance_window), col("distance")
    )
    ranked = (
        df.withColumn("level", coarse_rank)
        .filter(col("level") <= n + 1)
        .withColumn("level", count_if(exceeds_previous).over(distance_window))
    )
    return get_top_n_per_group(ranked, group_by, ["level", *tie_breakers], n).drop(
        "level"
    )


def _with_pair_key(distances: DataFrame) -> DataFrame:
    """Add the sort key as a `pair_key` column, so it is computed once per row instead of once per comparison."""
    return distances.withColumn("pair_key", concat("origin", lit(","), "dest"))
