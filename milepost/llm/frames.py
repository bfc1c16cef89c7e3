"""Shared helpers for corpus operators: materializing intermediate tables and joining results back to source rows.

Results are computed on narrow tables of hashes and counts, then joined to the texts in one final step.
The texts are shuffled only if the measured result table is too large to broadcast.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    md5,
    sequence,
    struct,
    transform,
    unhex,
    when,
)

from milepost.storage.scratch import Measured, new_scratch_path, write_and_measure


def store(df: DataFrame, label: str, **metrics: Column) -> Measured:
    """Materialize `df` as Parquet in the shared checkpoint directory, collecting metrics during the write."""
    return write_and_measure(df, new_scratch_path(df.sparkSession, label), **metrics)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def fingerprint(text: Column) -> Column:
    """Return a 128-bit content hash of `text`, which exact duplicates share regardless of their IDs."""
    return unhex(md5(text))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def add_lookup_columns(
    df: DataFrame,
    join_key: Column,
    table: Measured,
    columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join `table` on its unique `key` and add or replace `columns(match)`. `match` is the matched row or null."""
    key_col = unique_column_name(df, "wanted")
    match_col = unique_column_name(df, "found")
    lookup_df = table.lookup(struct("*").alias(match_col))
    joined_df = df.withColumn(key_col, join_key).join(
        lookup_df, col(key_col) == col(match_col)["key"], "left"
    )
    return joined_df.withColumns(columns(col(match_col))).drop(key_col, match_col)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row rather than once per element inside array functions."""
    return transform(array(value), func)[0]


def index_range(count: Column) -> Column:
    """Return the array [0, 1, ..., count - 1], or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )
