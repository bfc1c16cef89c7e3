"""Queries that materialize a table and then update it incrementally."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from milepost.plans.all_pairs_table import AllPairsTable
from milepost.plans.link_tables import DirectDistanceTable, LinkTable
from milepost.queries.inputs import (
    LEGS_CTE,
    LINKS_CTE,
    SHORTEST_CTE,
    LATEST_CHANGES_CTE,
    min_distance_sql,
    symmetrize_sql,
    route_legs,
    shortest_paths_sql,
)
from milepost.sources.tables import read_table
from milepost.storage.scratch import new_scratch_path

NEW_LEGS_SINCE = datetime(2025, 3, 15, tzinfo=timezone.utc)

MONTHLY_MINIMUM_SQL = f"""WITH {LEGS_CTE},
    dated AS (SELECT *, date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE AS delivery FROM legs)
SELECT origin, dest, min(distance) AS distance, min(delivery) AS inserted_month,
       first(delivery ORDER BY dated.distance, delivery) AS updated_month
FROM dated GROUP BY ALL"""


def upsert_min_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the legs in monthly batches into a table of minimum direct distances and return it."""
    distance_table = DirectDistanceTable(spark, new_scratch_path(spark, "direct"))
    distance_table.merge_monthly(route_legs(spark, sf_dir))
    return distance_table.table.read()


CHANGED_LINKS_CTE = f"""{LATEST_CHANGES_CTE}, changed AS MATERIALIZED (
    SELECT city_a AS origin, city_b AS dest, coalesce(w.distance, l.distance) AS distance, change_id
    FROM (FROM links WHERE origin < dest) l(city_a, city_b, distance) FULL JOIN winners w USING (city_a, city_b)
    WHERE is_open IS NOT false)"""

OPEN_LINKS_SQL = f"WITH {LINKS_CTE}, {CHANGED_LINKS_CTE} SELECT * FROM changed c(city_a, city_b, distance, change_id)"


def apply_link_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Materialize the link table, apply the link change events and return the open links."""
    link_table = LinkTable(spark, new_scratch_path(spark, "links"))
    link_table.load(route_legs(spark, sf_dir))
    link_table.apply(
        read_table(spark, sf_dir, "link_changes"), new_scratch_path(spark, "quarantine")
    )
    return link_table.open_links()


DISTANCES_BEFORE_AND_AFTER_SQL = f"""WITH RECURSIVE {SHORTEST_CTE},
    early AS (FROM searchable WHERE epoch(received_at) < {NEW_LEGS_SINCE.timestamp()}),
    early_links AS MATERIALIZED ({min_distance_sql(symmetrize_sql("early"))}), {shortest_paths_sql("earlier", "early_links")}
SELECT s.*, e.distance AS old_distance FROM shortest s LEFT JOIN earlier e USING (origin, dest)"""


def all_pairs_add_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Materialize all-pairs distances as of mid-March 2025, add later legs and return the new and old distances."""
    legs_df = route_legs(spark, sf_dir)
    is_new = col("received_at") >= NEW_LEGS_SINCE
    all_pairs_table = AllPairsTable(spark, new_scratch_path(spark, "all-pairs"))
    all_pairs_table.build(legs_df.filter(~is_new))
    previous_version = all_pairs_table.table.version
    all_pairs_table.add_legs(legs_df.filter(is_new))
    return all_pairs_table.compared_with(previous_version)


CHANGED_DISTANCES_SQL = f"""WITH RECURSIVE {SHORTEST_CTE}, {CHANGED_LINKS_CTE},
    new_links AS MATERIALIZED (FROM {symmetrize_sql("changed")}), {shortest_paths_sql("repaired", "new_links")}
SELECT origin, dest, s.distance AS old_distance, r.distance AS new_distance
FROM shortest s FULL JOIN repaired r USING (origin, dest)
WHERE origin <> dest AND s.distance IS DISTINCT FROM r.distance"""


def all_pairs_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Materialize all-pairs distances, apply the link change events and return the pairs that changed."""
    all_pairs_table = AllPairsTable(spark, new_scratch_path(spark, "all-pairs"))
    all_pairs_table.build(route_legs(spark, sf_dir))
    previous_version = all_pairs_table.table.version
    all_pairs_table.apply_changes(read_table(spark, sf_dir, "link_changes"))
    return all_pairs_table.changes_since(previous_version)
