"""Shared schemas, column lists and schema helpers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

# An edge is directed from origin to dest. Distance tables use this schema, with one row per ordered pair.
PAIR_COLUMNS = ["origin", "dest"]
EDGE_COLUMNS = [*PAIR_COLUMNS, "distance"]
EDGE_SCHEMA = "origin string, dest string, distance double"

# A link is undirected and stored once, with the city that sorts first as city_a.
ENDPOINT_COLUMNS = ["city_a", "city_b"]
LINK_COLUMNS = [*ENDPOINT_COLUMNS, "distance"]
LINK_SCHEMA = "city_a string, city_b string, distance double"

# A route is keyed by its search source and the city where it ends.
ROUTE_KEY_COLUMNS = ["source", "city"]


def require_columns(df: DataFrame, schema: str) -> None:
    """Raise ValueError if any column in `schema` is missing from `df` or has a different type."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} must be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in StructType.fromDDL(schema)
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise ValueError("; ".join(errors))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    columns = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(0).select(columns).limit(0)
