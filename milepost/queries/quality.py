"""Queries that check route data quality before graph searches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from milepost.operators import quality
from milepost.operators.edges import get_min_links, filter_searchable_edges
from milepost.plans import validation
from milepost.queries.inputs import (
    LEGS_CTE,
    LENIENT_FIELDS_EXPR,
    SEARCHABLE_EDGE_PREDICATE,
    parse_number_sql,
    route_legs,
)
from milepost.sources.tables import read_table
from milepost.storage.scratch import new_scratch_path

LEG_VERDICTS_SQL = """
SELECT leg_id, origin, dest,
    CASE WHEN origin IS NULL OR dest IS NULL THEN 'no_city' WHEN distance IS NULL THEN 'no_distance'
         WHEN NOT isfinite(distance) THEN 'not_finite' WHEN distance < 0 THEN 'negative' ELSE 'clean' END AS verdict
FROM route_legs"""


def validate_route_legs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the legs into clean and quarantine tables and return both with their validation results."""
    scratch_path = new_scratch_path(spark, "validated")
    legs_df = read_table(spark, sf_dir, "route_legs", as_stored=True)
    validation.validate_route_legs(
        legs_df, f"{scratch_path}/clean", f"{scratch_path}/quarantine"
    )
    base_schema = "leg_id bigint, origin string, dest string"
    clean_df = (
        spark.read.schema(base_schema)
        .parquet(f"{scratch_path}/clean")
        .withColumn("verdict", lit(quality.CLEAN))
    )
    return clean_df.unionByName(
        spark.read.schema(f"{base_schema}, verdict string").parquet(
            f"{scratch_path}/quarantine"
        )
    )


LINE_AUDIT_SQL = f"""WITH judged AS (
    SELECT folder, file_name, len({LENIENT_FIELDS_EXPR}) <> 3 AS skipped,
           NOT skipped AND {parse_number_sql(f"{LENIENT_FIELDS_EXPR}[3]")} IS NOT NULL AS lenient,
           {parse_number_sql("string_split(line, ',')[3]")} IS NOT NULL AS strict
    FROM route_lines)
SELECT folder, file_name, count(*) AS line_count,
    count(*) FILTER (lenient) AS lenient_accepted, count(*) FILTER (skipped) AS lenient_skipped,
    count(*) FILTER (NOT lenient AND NOT skipped) AS lenient_rejected,
    count(*) FILTER (strict) AS strict_accepted, count(*) FILTER (NOT strict) AS strict_rejected,
    count(*) FILTER (lenient <> strict) AS disputed
FROM judged GROUP BY ALL"""


def route_line_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the lines per input file that the lenient and strict readers would accept, skip or reject."""
    return quality.audit_route_lines(read_table(spark, sf_dir, "route_lines"))


CONFLICTING_DISTANCES_SQL = f"""WITH {LEGS_CTE}, reported AS (
    SELECT least(origin, dest) AS city_a, greatest(origin, dest) AS city_b, origin < dest AS is_forward, distance,
           count(*) OVER (PARTITION BY city_a, city_b, distance) AS times
    FROM legs WHERE origin <> dest)
SELECT city_a, city_b, count(*) AS reports, count(DISTINCT distance) AS distinct_distances,
    first(distance ORDER BY times DESC, distance) AS usual_distance, max(distance) AS max_distance,
    min(distance) FILTER (is_forward) AS forward_min, min(distance) FILTER (NOT is_forward) AS backward_min
FROM reported GROUP BY ALL HAVING distinct_distances > 1"""


def conflicting_distances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the city pairs with conflicting reported distances."""
    return quality.find_conflicting_distances(route_legs(spark, sf_dir))


SPELLING_VARIANTS_SQL = """WITH cities AS (
    SELECT city, lower(trim(replace(nfc_normalize(city), '"', ''), ' ')) AS plain_name, count(*) AS mentions
    FROM (SELECT unnest([origin, dest]) AS city FROM route_legs) WHERE city IS NOT NULL GROUP BY city)
SELECT *, first_value(city) OVER (PARTITION BY plain_name ORDER BY mentions DESC, city) AS preferred
FROM cities QUALIFY count(*) OVER (PARTITION BY plain_name) > 1"""


def city_spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find city names that differ only in case, padding, quotes or Unicode normalization form."""
    return quality.find_city_spelling_variants(route_legs(spark, sf_dir))


UNIFIED_LINKS_SQL = f"""WITH {LEGS_CTE}, variants AS ({SPELLING_VARIANTS_SQL}), renamed AS (
    SELECT coalesce(a.preferred, origin) AS origin, coalesce(b.preferred, dest) AS dest, distance
    FROM legs LEFT JOIN variants a ON a.city = origin LEFT JOIN variants b ON b.city = dest)
SELECT least(origin, dest) AS city_a, greatest(origin, dest) AS city_b, min(distance) AS distance
FROM (FROM renamed WHERE {SEARCHABLE_EDGE_PREDICATE}) GROUP BY ALL"""


def unified_spelling_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize city names to their preferred spelling and return the searchable undirected links."""
    legs_df = route_legs(spark, sf_dir)
    normalized_df = quality.normalize_city_names(
        filter_searchable_edges(legs_df), quality.find_city_spelling_variants(legs_df)
    )
    return get_min_links(filter_searchable_edges(normalized_df))
