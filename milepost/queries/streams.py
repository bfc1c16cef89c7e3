"""Queries that replay a table through a streaming job, with a stop and a restart, and return the sink table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from milepost.operators.edges import links_to_edges
from milepost.queries.hops import hop_tables_sql
from milepost.queries.inputs import (
    LEGS_CTE,
    LENIENT_ROUTES_CTE,
    LINKS_CTE,
    LATEST_CHANGES_CTE,
    load_link_graph,
    route_legs,
    trip_requests,
)
from milepost.schemas import EDGE_COLUMNS, EDGE_SCHEMA, ENDPOINT_COLUMNS
from milepost.sources.tables import read_table
from milepost.storage.appends import read_append_table
from milepost.storage.scratch import new_scratch_path
from milepost.streaming import distances, files, legs, links
from milepost.streaming.replay import replay_files, replay_rows

LOADED_ROUTES_SQL = (
    f"WITH {LENIENT_ROUTES_CTE} SELECT origin, dest, distance FROM routes"
)


def stream_route_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest route text files into a typed table as they arrive, processing each line exactly once."""
    table_path = new_scratch_path(spark, "routes")
    quarantine_path = new_scratch_path(spark, "quarantine")
    job = partial(
        files.stream_route_files, spark, table=table_path, quarantine=quarantine_path
    )
    replay_files(read_table(spark, sf_dir, "route_lines"), job)
    return read_append_table(spark, table_path, EDGE_SCHEMA)


LINK_REPORTS_SQL = f"""WITH {LEGS_CTE}
SELECT least(origin, dest) AS city_a, greatest(origin, dest) AS city_b, min(distance) AS distance, count(*) AS reports
FROM legs GROUP BY ALL"""


def stream_min_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain each undirected link's minimum distance from a stream of leg reports."""
    path = new_scratch_path(spark, "links")
    replay_rows(
        route_legs(spark, sf_dir),
        col("received_at"),
        partial(links.stream_min_links, path=path),
        EDGE_COLUMNS,
    )
    return links.open_min_link_table(spark, path).read()


LATEST_LEGS_SQL = """
SELECT leg_id, origin, dest, distance,
       make_timestamp(epoch_us(travelled_at)) AS travelled_at, make_timestamp(epoch_us(received_at)) AS received_at
FROM route_legs l
QUALIFY row_number() OVER (PARTITION BY leg_id ORDER BY l.received_at DESC, distance, origin, dest, l.travelled_at) = 1
"""


def stream_latest_legs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the latest record for each leg from a stream with duplicates and corrections."""
    path = new_scratch_path(spark, "legs")
    replay_rows(
        route_legs(spark, sf_dir),
        col("received_at"),
        partial(legs.stream_latest_legs, path=path),
    )
    return legs.open_latest_leg_table(spark, path).read()


DAILY_LINKS_SQL = f"""WITH {LEGS_CTE}
SELECT make_timestamp(epoch_us(travelled_at))::DATE AS travel_day, origin, dest,
       min(distance) AS distance, count(DISTINCT leg_id) AS legs
FROM legs WHERE epoch_us(received_at) - epoch_us(travelled_at) <= 48 * 3600000000 GROUP BY ALL"""


def stream_daily_min_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the daily minimum distance and leg count per pair from a stream with late and duplicate reports."""
    path = new_scratch_path(spark, "daily")
    job = partial(
        legs.stream_daily_min_links,
        path=path,
        late_path=new_scratch_path(spark, "late"),
    )
    replay_rows(route_legs(spark, sf_dir), col("received_at"), job)
    return legs.open_daily_link_table(spark, path).read()


LINK_STATES_SQL = f"WITH {LATEST_CHANGES_CTE} SELECT * FROM winners"


def stream_link_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track whether each link is open or closed from a stream of out-of-order change events."""
    path = new_scratch_path(spark, "states")
    job = partial(
        links.stream_link_changes,
        path=path,
        quarantine=new_scratch_path(spark, "quarantine"),
    )
    replay_rows(read_table(spark, sf_dir, "link_changes"), col("change_id"), job)
    return (
        links.open_link_state_table(spark, path)
        .read()
        .select(*ENDPOINT_COLUMNS, "is_open", "distance", "change_id")
    )


TRIP_QUOTES_SQL = f"""WITH {LINKS_CTE}, {hop_tables_sql("links", 3)}
SELECT request_id, least(max_legs, 3) AS leg_limit,
    least(CASE WHEN leg_limit >= 0 AND origin = dest THEN 0 END, CASE WHEN leg_limit >= 1 THEN hop1.distance END,
          CASE WHEN leg_limit >= 2 THEN hop2.distance END, CASE WHEN leg_limit >= 3 THEN hop3.distance END) AS distance
FROM trip_requests
LEFT JOIN hop1 USING (origin, dest) LEFT JOIN hop2 USING (origin, dest) LEFT JOIN hop3 USING (origin, dest)"""


def stream_trip_quotes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the shortest distance within three hops for each trip request in a stream."""
    path = new_scratch_path(spark, "quotes")
    job = partial(
        distances.stream_trip_quotes, graph=load_link_graph(spark, sf_dir), path=path
    )
    replay_rows(trip_requests(spark, sf_dir), col("request_id"), job)
    return read_append_table(spark, path, distances.QUOTE_SCHEMA)


LINKS_WITHIN_THREE_SQL = f"WITH {LINKS_CTE}, {hop_tables_sql('links', 3)} SELECT * FROM within_hops WHERE origin <> dest"


def stream_three_hop_distances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the shortest distances within three hops from a stream of legs."""
    path = new_scratch_path(spark, "three-hop")
    job = partial(distances.stream_three_hop_distances, path=path)
    replay_rows(
        route_legs(spark, sf_dir), col("received_at"), job, EDGE_COLUMNS, deliveries=3
    )
    return links_to_edges(distances.open_three_hop_table(spark, path).read())
