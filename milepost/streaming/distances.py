"""Streaming jobs that quote trip requests and incrementally maintain hop-limited shortest distances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, isnull, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from milepost.graph.route_graph import RouteGraph
from milepost.operators.edges import (
    EDGE_TO_LINK_COLUMNS,
    links_to_edges,
    get_min_links,
    filter_searchable_edges,
)
from milepost.operators.hops import compute_three_hop_walks_via, compute_bounded_walks
from milepost.operators.itineraries import trip_quotes
from milepost.schemas import ENDPOINT_COLUMNS, LINK_COLUMNS, LINK_SCHEMA, PAIR_COLUMNS
from milepost.storage.appends import append_batch
from milepost.storage.scratch import Measured, checkpoint_and_measure
from milepost.storage.stored_table import VersionedTable
from milepost.streaming.sinks import StreamRunConfig

QUOTE_SCHEMA = "request_id bigint, leg_limit int, distance double"

# The three-hop tables are hash-partitioned by city_a.
NUM_PARTITIONS = 16


def stream_trip_quotes(
    trips: DataFrame,
    run: StreamRunConfig,
    graph: RouteGraph,
    path: str,
    max_legs: int = 3,
) -> list[StreamingQuery]:
    """Append a quote for every request to the table at `path`. Only the requested pairs are searched."""
    return [
        run.each_batch(
            trips,
            lambda df, batch_id: append_batch(
                trip_quotes(graph, df, max_legs), path, batch_id
            ),
        )
    ]


def open_three_hop_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the distance table maintained by `stream_three_hop_distances`, with one row per unordered pair."""
    return _open_pair_table(spark, f"{path}/distances")


def stream_three_hop_distances(
    legs: DataFrame, run: StreamRunConfig, path: str
) -> list[StreamingQuery]:
    """Incrementally update the shortest distances within three hops on every micro-batch.

    A distance can decrease only through a link that the batch added or shortened, so only routes using
    those links are computed, from their two-hop neighborhood. Links are committed last so that a batch
    replayed after a partial failure detects the same changes.
    """
    distances = open_three_hop_table(legs.sparkSession, path)
    links = _open_pair_table(legs.sparkSession, f"{path}/links")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_links = checkpoint_and_measure(
            _find_improved_distances(links, get_min_links(batch_df))
        )
        if not changed_links.rows:
            return
        new_edges = changed_links.view(
            links_to_edges(changed_links.frame.select(LINK_COLUMNS)), growth=2
        )
        if links.version:
            candidates = compute_three_hop_walks_via(
                new_edges.frame,
                _get_two_hop_neighborhood(new_edges, links_to_edges(links.read())),
            )
        else:
            candidates = (
                compute_bounded_walks(new_edges, 3)
                .filter(col("origin") < col("dest"))
                .withColumnsRenamed(EDGE_TO_LINK_COLUMNS)
            )
        distances.merge(_find_improved_distances(distances, candidates), batch_id)
        links.merge(changed_links.frame, batch_id)

    return [run.each_batch(filter_searchable_edges(legs), process_batch)]


def _open_pair_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(
        spark,
        path,
        LINK_SCHEMA,
        ENDPOINT_COLUMNS,
        pmod(xxhash64("city_a"), lit(NUM_PARTITIONS)),
    )


def _find_improved_distances(table: VersionedTable, candidates: DataFrame) -> DataFrame:
    improved_df = table.beside(candidates).filter(
        isnull("stored") | (col("distance") < col("stored.distance"))
    )
    return improved_df.select(*LINK_COLUMNS, isnull("stored").alias("inserted"))


def _get_two_hop_neighborhood(
    new_edges: Measured, existing_edges: DataFrame
) -> Measured:
    """Return the new edges plus the existing edges a walk can traverse within two hops after a new edge."""
    edges = new_edges
    for _ in range(2):
        reached = edges.view(
            edges.frame.select(explode(array(*PAIR_COLUMNS)).alias("origin")).distinct()
        )
        edges = checkpoint_and_measure(
            new_edges.frame.unionByName(
                existing_edges.join(reached.lookup(), "origin", "left_semi")
            )
        )
    return edges
