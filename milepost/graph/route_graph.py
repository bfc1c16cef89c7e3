"""A graph of deduplicated, checkpointed and measured links that can be reused across searches."""

from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, count_if, explode, lit

from milepost import limits
from milepost.graph.components import label_networks
from milepost.operators.edges import (
    EDGE_TO_LINK_COLUMNS,
    links_to_edges,
    get_min_direct_edges,
    get_min_links,
)
from milepost.schemas import ENDPOINT_COLUMNS, PAIR_COLUMNS
from milepost.storage.scratch import (
    Measured,
    checkpoint_and_measure,
    estimate_row_bytes,
)

# Splitting off giant hubs is worthwhile once the link count reaches this multiple of the giant hub threshold.
SPLIT_FROM = 4


class RouteGraph:
    """A graph with one edge per ordered pair of cities and no negative distances.

    `edges` holds (origin, dest, distance) for every traversable direction. `links` holds the same data as
    (city_a, city_b, distance), with one row per undirected link. Everything else is computed lazily.
    """

    def __init__(
        self, edges: Measured, links: Measured, parent: "RouteGraph | None" = None
    ):
        self.edges = edges
        self.links = links
        self._whole = parent
        self._networks_of: RouteGraph | None = None

    @classmethod
    def two_way(cls, edges: DataFrame) -> "RouteGraph":
        """Build an undirected graph, keeping the minimum distance for each pair of cities."""
        return cls.of_links(_pin_valid_edges(get_min_links(edges)))

    @classmethod
    def one_way(cls, edges: DataFrame) -> "RouteGraph":
        """Build a directed graph whose edges run from origin to dest."""
        return cls.of_edges(_pin_valid_edges(get_min_direct_edges(edges)))

    @classmethod
    def of_links(cls, links: Measured) -> "RouteGraph":
        """Build an undirected graph from links that are already deduplicated and non-negative."""
        return cls(links.view(links_to_edges(links.frame), growth=2), links)

    @classmethod
    def of_edges(
        cls, edges: Measured, parent: "RouteGraph | None" = None
    ) -> "RouteGraph":
        """Build a directed graph from edges that are already deduplicated and non-negative."""
        return cls(
            edges,
            edges.view(edges.frame.withColumnsRenamed(EDGE_TO_LINK_COLUMNS)),
            parent,
        )

    def part(self, edges: DataFrame) -> "RouteGraph":
        """Build a directed subgraph from a subset of the edges, reusing this graph's size and placement."""
        return RouteGraph.of_edges(self.edges.view(edges), self.whole)

    def overlay(self, edges: Measured) -> "RouteGraph":
        """Build a directed graph from new edges between already connected cities, reusing this graph's networks."""
        graph = RouteGraph.of_edges(edges)
        graph._networks_of = self.whole
        return graph

    @property
    def whole(self) -> "RouteGraph":
        """The parent graph if this is a subgraph, otherwise this graph."""
        return self._whole or self

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that the graph belongs to."""
        return self.edges.frame.sparkSession

    @cached_property
    def cities(self) -> Measured:
        """One (city) row per distinct edge endpoint."""
        endpoints = self.edges.frame.select(explode(array(*PAIR_COLUMNS)).alias("city"))
        return self.edges.view(endpoints.distinct())

    @cached_property
    def degrees(self) -> Measured:
        """The out-degree, as (city, neighbor_count), of every city with an outgoing edge."""
        return checkpoint_and_measure(
            self.edges.frame.groupBy(col("origin").alias("city")).agg(
                count("*").alias("neighbor_count")
            )
        )

    @cached_property
    def networks(self) -> Measured:
        """Weakly connected components as (city, network, network_size), each identified by its minimum city name."""
        if self._networks_of:
            return self._networks_of.networks
        labels = label_networks(self.links)
        components = labels.frame.groupBy("label").agg(
            F.min("city").alias("network"), count("*").alias("network_size")
        )
        city_networks = labels.frame.join(
            labels.view(components, growth=2).peer(), "label"
        )
        return checkpoint_and_measure(
            city_networks.drop("label"), largest=coalesce(F.max("network_size"), lit(0))
        )

    @cached_property
    def network_loads(self) -> Measured:
        """The edge count and size that a task must hold to search each network, as (network, edges, edge_bytes)."""
        edges = self.edges.frame
        edge_sizes = self.with_network(
            edges.select("origin", estimate_row_bytes(edges).alias("size")), "origin"
        )
        return checkpoint_and_measure(
            edge_sizes.groupBy("network").agg(
                count("*").alias("edges"), F.sum("size").alias("edge_bytes")
            )
        )

    @cached_property
    def hub_split(self) -> "HubSplit | None":
        """An undirected graph split into giant hubs and the rest; None if it has none or is too small to benefit."""
        threshold = limits.giant_hub_links(self.spark)
        if self.links.rows < SPLIT_FROM * threshold:
            return None
        giant_hubs = checkpoint_and_measure(
            self.degrees.frame.filter(col("neighbor_count") >= threshold).select("city")
        )
        if not giant_hubs.rows:
            return None
        remaining_links = self.links.frame
        for endpoint_col in ENDPOINT_COLUMNS:
            remaining_links = remaining_links.join(
                giant_hubs.lookup().toDF(endpoint_col), endpoint_col, "left_anti"
            )
        return HubSplit(
            giant_hubs,
            RouteGraph.of_links(
                checkpoint_and_measure(remaining_links.select(self.links.frame.columns))
            ),
        )

    def with_network(
        self,
        df: DataFrame,
        city_col: str = "city",
        output_col: str = "network",
        size: int = 0,
    ) -> DataFrame:
        """Add the network of `city_col` as `output_col`, which is null for a city with no links.

        Pass the `size` of `df` if it may be much larger than the graph.
        """
        networks = self.networks.peer(
            col("city").alias(city_col),
            col("network").alias(output_col),
            other_size=size,
        )
        return df.join(networks, city_col, "left")


class HubSplit(NamedTuple):
    """A graph's giant hubs, as (city) rows, and the graph without their links."""

    cities: Measured
    rest: RouteGraph


def _pin_valid_edges(edges: DataFrame) -> Measured:
    checkpointed = checkpoint_and_measure(edges, negative=count_if(col("distance") < 0))
    if checkpointed.metrics["negative"]:
        raise ValueError(
            "a search without a leg limit has no answer when distances are negative"
        )
    return checkpointed
