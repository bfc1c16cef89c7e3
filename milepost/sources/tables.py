"""Schemas and a reader for the Parquet tables in a route data folder."""

from pyspark.sql import DataFrame, SparkSession

TABLE_SCHEMAS = {
    "route_legs": (
        "leg_id bigint, origin string, dest string, distance double, travelled_at timestamp, received_at timestamp"
    ),
    "route_lines": "line_id bigint, folder string, file_name string, line string",
    "mileage_sheets": "sheet_id bigint, origin string, neighbors array<struct<dest: string, distance: double>>",
    "link_changes": (
        "change_id bigint, origin string, dest string, kind string, distance double, changed_at timestamp"
    ),
    "trip_requests": "request_id bigint, origin string, dest string, max_legs int, requested_at timestamp",
    "proposed_links": "proposal_id bigint, origin string, dest string, distance double",
    "depots": "depot_id bigint, city string",
    "trunk_cities": "city string, tier int",
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, as_stored: bool = False
) -> DataFrame:
    """Read the file or folder `<data_dir>/<name>.parquet`, applying its declared schema unless `as_stored` is set."""
    reader = spark.read if as_stored else spark.read.schema(TABLE_SCHEMAS[name])
    return reader.parquet(f"{data_dir}/{name}.parquet")
