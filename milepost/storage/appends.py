"""Append-only Parquet tables with idempotent writes."""

from pyspark.sql import DataFrame, SparkSession

from milepost.schemas import create_empty_df
from milepost.storage import folders


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write `df` to the `batch=<batch_id>` partition of the table at `path`, unless that partition exists."""
    partition_path = f"{path}/batch={batch_id}"
    if not folders.exists(df.sparkSession, partition_path):
        folders.publish(df.sparkSession, partition_path, df.write.parquet)


def append_new_keys(df: DataFrame, path: str, key: str) -> None:
    """Append the rows of `df` whose `key` is not yet in the table at `path`."""
    existing_keys = read_append_table(
        df.sparkSession, path, f"{key} {dict(df.dtypes)[key]}"
    )
    df.join(existing_keys, key, "left_anti").write.mode("append").parquet(path)


def read_append_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the `schema` columns of an append-only table, or return an empty DataFrame if it does not exist yet."""
    empty_df = create_empty_df(spark, schema)
    return (
        spark.read.schema(schema).parquet(path).select(empty_df.columns)
        if folders.exists(spark, path)
        else empty_df
    )
