"""Hash and normalise city names."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, lit, pandas_udf, shiftright, split, when


def city_hash(name: Column) -> Column:
    """Return Java's signed 32-bit `String.hashCode` of a name (31 * h + unit over UTF-16 code units) as a bigint.

    Spark's built-in `hash` uses a different algorithm and would assign cities to different buckets.
    """

    def update_hash(acc: Column, character: Column) -> Column:
        code_point = F.ascii(character)
        high_surrogate = 0xD7C0 + shiftright(code_point, 10)
        low_surrogate = 0xDC00 + code_point % 0x400
        return when(code_point < 0x10000, acc * 31 + code_point).otherwise(
            (acc * 31 + high_surrogate) * 31 + low_surrogate
        ) % (1 << 32)

    unsigned_hash = aggregate(split(name, ""), lit(0).cast("bigint"), update_hash)
    return (unsigned_hash + (1 << 31)) % (1 << 32) - (1 << 31)


def check_bucket_count(num_buckets: int) -> None:
    """Raise ValueError if `num_buckets` is less than 1."""
    if num_buckets < 1:
        raise ValueError(f"num_buckets must be at least 1, not {num_buckets}")


def city_bucket(name: Column, num_buckets: int) -> Column:
    """Return a city's bucket: the absolute value of its hash modulo `num_buckets`."""
    check_bucket_count(num_buckets)
    return (F.abs(city_hash(name)) % num_buckets).cast("int")


def plain_name(name: Column) -> Column:
    """Normalise a name to Unicode NFC, remove double quotes, trim spaces and convert to lower case.

    Spark has no Unicode normalisation, so this uses a pandas UDF; apply it to deduplicated names.
    """

    @pandas_udf("string")
    def normalise(names: pd.Series) -> pd.Series:
        return (
            names.str.normalize("NFC").str.replace('"', "").str.strip(" ").str.lower()
        )

    return normalise(name)
