"""A many-to-many join that handles the data skew caused by hub cities."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from milepost import limits
from milepost.storage.scratch import Measured, checkpoint_and_measure

# The list of salted keys is broadcast, so it is capped to the most frequent keys, stored as 8-byte hashes.
# Keys beyond the cap are still joined in full, but are not salted.
MAX_SALTED_KEYS = 100_000


class SkewAwareJoin:
    """A reusable inner join against a table on `key`, where one row may have very many matches.

    The table is broadcast if it is small enough. Otherwise its hot keys are salted into buckets
    (the `lane` column) and the other side is replicated to every bucket, so the k * k walks through
    a hub with k neighbors are produced by many tasks instead of one.
    """

    def __init__(self, table: Measured, key: str):
        self._spark = table.frame.sparkSession
        self._table = table.for_joining
        self._key = key
        self._partitions = limits.shuffle_partitions(self._spark)

    def spread(self, df: DataFrame, *columns: str) -> DataFrame:
        """Repartition `df` by `columns` if the table is broadcast, since that join does not shuffle.

        A small input would otherwise stay in a few partitions, however many rows the join produces.
        """
        return (
            df.repartition(self._partitions, *columns)
            if self._table.fits_broadcast
            else df
        )

    def join(self, df: DataFrame, rows_size: int | None = None) -> DataFrame:
        """Inner join `df` with the table on the join key.

        If only `df` fits the broadcast limit, judging by `rows_size` in bytes, it is broadcast to
        avoid shuffling the table.
        """
        if self._table.fits_broadcast:
            return df.join(self._table.lookup(), self._key)
        if rows_size is not None and rows_size <= limits.broadcast_bytes(self._spark):
            return broadcast(df).join(self._table.frame, self._key)
        row_salt = pmod(F.hash(*self._table.frame.columns), col("lanes"))
        all_salts = explode(sequence(lit(0), col("lanes") - 1))
        salted_table = self._in_lanes(self._table.frame, row_salt).hint("merge")
        return (
            self._in_lanes(df, all_salts)
            .join(salted_table, [self._key, "lane"])
            .drop("lane")
        )

    @cached_property
    def _heavy_keys(self) -> DataFrame:
        rows_per_bucket = limits.hot_key_rows(self._spark)
        key_counts = self._table.frame.groupBy(
            xxhash64(self._key).alias("key_hash")
        ).count()
        hot_keys = (
            key_counts.filter(col("count") > rows_per_bucket)
            .orderBy(desc("count"))
            .limit(MAX_SALTED_KEYS)
        )
        num_buckets = least(ceil(col("count") / rows_per_bucket), lit(self._partitions))
        return checkpoint_and_measure(
            hot_keys.select("key_hash", num_buckets.cast("int").alias("lanes"))
        ).frame

    def _in_lanes(self, df: DataFrame, salt: Column) -> DataFrame:
        """Add `salt` as the `lane` column. The expression can reference `lanes`, the key's bucket count."""
        hashed = df.withColumn("key_hash", xxhash64(self._key))
        with_bucket_counts = hashed.join(
            broadcast(self._heavy_keys), "key_hash", "left"
        ).fillna({"lanes": 1})
        return with_bucket_counts.withColumn("lane", salt).drop("key_hash", "lanes")
