"""Queries that analyse the hash bucketing of cities."""

from pyspark.sql import DataFrame, SparkSession

from milepost.operators import buckets
from milepost.operators.edges import get_min_undirected_edges
from milepost.queries.inputs import (
    LINKS_CTE,
    SHORTEST_CTE,
    TWO_WAY_CTE,
    load_link_graph,
    route_legs,
    shortest_paths_sql,
)
from milepost.schemas import EDGE_COLUMNS

BUCKET_COUNTS = (2, 8, 10)

# Computes the absolute hash value of each distinct origin. Requires a `links` table.
CITY_HASHES_CTE = """hashes AS MATERIALIZED (
    SELECT city, least(unsigned, 4294967296 - unsigned) AS hash
    FROM (
        SELECT city, list_reduce(
            flatten(list_transform(range(length(city)), lambda i:
                CASE WHEN unicode(city[i + 1]) < 65536 THEN [unicode(city[i + 1])::BIGINT]
                ELSE [55296 + (unicode(city[i + 1]) - 65536) // 1024, 56320 + unicode(city[i + 1]) % 1024] END)),
            lambda state, unit: (31 * state + unit) % 4294967296, 0) AS unsigned
        FROM (SELECT DISTINCT origin AS city FROM links)))"""


def bucketed_sql(count: int) -> str:
    """Build the CTEs for `bucketed_<count>`: shortest distances within each bucket, plus cross-bucket `links`."""
    return f"""inside_{count} AS MATERIALIZED (
        SELECT l.* FROM links l JOIN hashes a ON a.city = l.origin JOIN hashes b ON b.city = l.dest
        WHERE (a.hash - b.hash) % {count} = 0),
    {shortest_paths_sql(f"within_{count}", f"inside_{count}")},
    bucketed_{count} AS (FROM within_{count} UNION ALL (FROM links EXCEPT FROM inside_{count}))"""


LEG_BUCKETS_SQL = f"""WITH {TWO_WAY_CTE}, links AS (FROM two_way), {CITY_HASHES_CTE}
SELECT leg_id, origin, dest, distance, (hash % 10)::INTEGER AS bucket FROM legs JOIN hashes ON city = origin"""


def assign_buckets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each valid leg to one of ten hash buckets by origin."""
    return buckets.assign_buckets(
        route_legs(spark, sf_dir).select("leg_id", *EDGE_COLUMNS)
    )


BUCKET_CITIES_SQL = f"""WITH {TWO_WAY_CTE}, links AS (FROM two_way), {CITY_HASHES_CTE}
SELECT (hash % 8)::INTEGER AS bucket, city AS vertex FROM hashes"""


def bucket_vertices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cities in each of eight hash buckets."""
    return buckets.bucket_vertices(
        buckets.assign_buckets(get_min_undirected_edges(route_legs(spark, sf_dir)), 8)
    )


BUCKET_BALANCE_SQL = f"""WITH {LINKS_CTE}, {CITY_HASHES_CTE},
    buckets AS (SELECT num_buckets, unnest(range(num_buckets))::INTEGER AS bucket
                FROM unnest({list(BUCKET_COUNTS)}) counts(num_buckets)),
    ends AS (SELECT a.hash AS a, b.hash AS b
             FROM links JOIN hashes a ON a.city = origin JOIN hashes b ON b.city = dest WHERE origin < dest)
SELECT num_buckets, bucket,
    (SELECT count(*) FROM hashes WHERE hash % num_buckets = bucket) AS cities,
    (SELECT count(*) FROM ends WHERE a % num_buckets = bucket AND b % num_buckets = bucket) AS inside_links,
    (SELECT count(*) FROM ends WHERE (a % num_buckets = bucket) <> (b % num_buckets = bucket)) AS crossing_links
FROM buckets"""


def bucket_balance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the cities, internal links and cross-bucket links per bucket for 2, 8 and 10 buckets."""
    return buckets.bucket_balance(load_link_graph(spark, sf_dir), BUCKET_COUNTS)


def _bucketing_loss_sql(count: int) -> str:
    return f"""SELECT {count} AS num_buckets,
        count(*) FILTER (b.distance = s.distance) AS exact_pairs,
        count(*) FILTER (b.distance > s.distance) AS longer_pairs,
        count(*) FILTER (b.distance IS NULL) AS missing_pairs,
        coalesce(sum(b.distance - s.distance), 0) AS excess_miles
    FROM shortest s LEFT JOIN bucketed_{count} b USING (origin, dest)"""


BUCKETING_LOSS_SQL = f"""WITH RECURSIVE {SHORTEST_CTE}, {CITY_HASHES_CTE}, {", ".join(map(bucketed_sql, BUCKET_COUNTS))}
{" UNION ALL ".join(map(_bucketing_loss_sql, BUCKET_COUNTS))}"""


def bucketing_loss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the pairs that a bucketed search misses or overestimates for 2, 8 and 10 buckets."""
    return buckets.bucketing_loss(load_link_graph(spark, sf_dir), BUCKET_COUNTS)
