"""Queries that run a job end to end and read back its output."""

from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from milepost.functions.distances import is_valid_length
from milepost.plans import restartable, text_jobs
from milepost.queries.buckets import CITY_HASHES_CTE, bucketed_sql
from milepost.queries.hops import hop_tables_sql
from milepost.queries.inputs import (
    LEGS_CTE,
    LENIENT_ROUTES_CTE,
    STRICT_ROUTES_CTE,
    TWO_WAY_CTE,
    min_distance_sql,
    symmetrize_sql,
    restore_route_files,
    route_legs,
    shortest_paths_sql,
)
from milepost.schemas import EDGE_SCHEMA
from milepost.sources.writers import PAIRS_CSV, PAIRS_TSV
from milepost.storage.scratch import new_scratch_path

DIRECT_STAGES_SQL = f"""WITH {LENIENT_ROUTES_CTE}, neighbors AS (SELECT DISTINCT * FROM {symmetrize_sql("routes")})
SELECT 'hop1' AS stage, * FROM ({min_distance_sql("routes")})
UNION ALL SELECT 'hop2', * FROM neighbors
UNION ALL SELECT 'hop3', * FROM neighbors
UNION ALL SELECT 'final', * FROM ({min_distance_sql("neighbors")})"""


def direct_distance_stages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute minimum undirected edge distances from route files and return them with three intermediate stages."""
    intermediate_path, output_path = _allocate_job_folders(spark)
    text_jobs.run_direct_distance_stages(
        spark, restore_route_files(spark, sf_dir), intermediate_path, output_path
    )
    stage_dfs = [
        text_jobs.STAGE_LAYOUTS[stage]
        .read(spark, stage_path)
        .select(lit(stage).alias("stage"), "*")
        for stage, stage_path in text_jobs.get_direct_stage_folders(
            intermediate_path, output_path
        ).items()
    ]
    return reduce(DataFrame.unionByName, stage_dfs)


ROUTES_WITHIN_THREE_LEGS_SQL = f"""WITH {LENIENT_ROUTES_CTE},
    two_way AS ({min_distance_sql(symmetrize_sql("routes"))}), {hop_tables_sql("two_way", 3)}
SELECT * FROM within_hops WHERE origin <> dest"""


def shortest_within_hops(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read route files and compute the shortest distances between cities within three hops."""
    intermediate_path, output_path = _allocate_job_folders(spark)
    text_jobs.run_shortest_within_hops(
        spark, restore_route_files(spark, sf_dir), intermediate_path, output_path
    )
    return PAIRS_TSV.read(spark, output_path)


ROUTE_LINKS_CTE = f"""{STRICT_ROUTES_CTE}, lengths AS (SELECT * FROM routes WHERE distance >= 0),
    links AS MATERIALIZED ({min_distance_sql(symmetrize_sql("lengths"))})"""

EIGHT_BUCKET_DISTANCES_SQL = f"WITH RECURSIVE {ROUTE_LINKS_CTE}, {CITY_HASHES_CTE}, {bucketed_sql(8)} FROM bucketed_8"


def bucketed_shortest_distances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read route files and return shortest distances within each of eight buckets, plus direct cross-bucket routes."""
    intermediate_path, output_path = _allocate_job_folders(spark)
    text_jobs.run_bucketed_shortest_distances(
        spark, restore_route_files(spark, sf_dir), intermediate_path, output_path, 8
    )
    return PAIRS_CSV.read(spark, output_path)


TWO_BUCKET_DISTANCES_SQL = f"WITH RECURSIVE {ROUTE_LINKS_CTE}, {CITY_HASHES_CTE}, {bucketed_sql(2)} FROM bucketed_2"


def bucketed_rerun_replace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the bucketed job with eight buckets, then rerun it with two in overwrite mode."""
    input_path, (intermediate_path, output_path) = restore_route_files(
        spark, sf_dir
    ), _allocate_job_folders(spark)
    text_jobs.run_bucketed_shortest_distances(
        spark, input_path, intermediate_path, output_path, 8
    )
    overwrite_options = text_jobs.JobOptions(mode="overwrite")
    text_jobs.run_bucketed_shortest_distances(
        spark, input_path, intermediate_path, output_path, 2, overwrite_options
    )
    return PAIRS_CSV.read(spark, output_path)


ROUTE_DISTANCES_SQL = f"WITH RECURSIVE {ROUTE_LINKS_CTE}, {shortest_paths_sql('walks', 'links')} FROM walks WHERE origin <> dest"


def all_pairs_distances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read route files and compute the exact shortest distance for every pair of connected cities."""
    intermediate_path, output_path = _allocate_job_folders(spark)
    text_jobs.run_all_pairs_distances(
        spark, restore_route_files(spark, sf_dir), intermediate_path, output_path
    )
    return PAIRS_CSV.read(spark, output_path)


LEGS_WITHIN_THREE_SQL = f"WITH {TWO_WAY_CTE}, {hop_tables_sql('two_way', 3)} FROM within_hops WHERE origin <> dest"


def shortest_within_hops_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pause the three-hop job after its second stage, then resume it in a new run."""
    legs_df, (checkpoint_path, output_path) = route_legs(
        spark, sf_dir
    ), _allocate_job_folders(spark)
    with suppress(restartable.JobPaused):
        restartable.run_within_hops(legs_df, checkpoint_path, output_path, max_stages=2)
    restartable.run_within_hops(legs_df, checkpoint_path, output_path)
    return spark.read.schema(EDGE_SCHEMA).parquet(output_path)


DISTANCES_WITH_RETURN_TRIPS_SQL = f"""WITH RECURSIVE {LEGS_CTE}, lengths AS (SELECT * FROM legs WHERE distance >= 0),
    links AS MATERIALIZED ({min_distance_sql(symmetrize_sql("lengths"))}), {shortest_paths_sql("walks", "links")}
SELECT * FROM walks"""


def all_pairs_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pause the all-pairs search after half of its cities, then resume it in a new run."""
    legs_df, (checkpoint_path, output_path) = route_legs(spark, sf_dir).filter(
        is_valid_length(col("distance"))
    ), _allocate_job_folders(spark)
    with suppress(restartable.JobPaused):
        restartable.run_all_pairs(
            legs_df, checkpoint_path, output_path, slices=2, max_stages=2
        )
    restartable.run_all_pairs(legs_df, checkpoint_path, output_path, slices=2)
    return spark.read.schema(EDGE_SCHEMA).parquet(output_path)


def _allocate_job_folders(spark: SparkSession) -> tuple[str, str]:
    scratch_path = new_scratch_path(spark, "job")
    return f"{scratch_path}/intermediate", f"{scratch_path}/output"
