"""Minimum spanning forest and merge hierarchy, using Boruvka's algorithm.

Cities are merged along their shortest links, which form the forest. The merged groups form a
hierarchy of at most log2(n) levels that clusters nearby cities.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat, explode, lit, struct

from milepost import limits
from milepost.graph.components import label_networks, apply_labels
from milepost.graph.in_task.arrays import OUTPUT_ROWS
from milepost.graph.in_task.merges import level_lists, spanning_forest_links
from milepost.graph.route_graph import RouteGraph
from milepost.graph.tasks import apply_to_shards, pack_shards
from milepost.schemas import ENDPOINT_COLUMNS, LINK_COLUMNS, LINK_SCHEMA
from milepost.storage.scratch import (
    IterationTables,
    Measured,
    checkpoint_and_measure,
    estimate_row_bytes,
)

GROUP_COLUMNS = ["group_a", "group_b"]
LINK_SORT_COLUMNS = ["distance", *ENDPOINT_COLUMNS]
LEVELS_SCHEMA = "group string, more_groups array<string>, more_exits array<double>"


class MergeHierarchy:
    """Boruvka merge hierarchy of an undirected graph without self-loops. Ties are broken by city_a, then city_b.

    Networks too large for a task are merged with joins until the links between their groups fit; each
    iteration at least halves the number of groups. Each network is then completed in a single task.
    """

    def __init__(self, graph: RouteGraph):
        self._graph = graph
        self._task_bytes = limits.task_bytes(graph.spark)
        self._levels: list[tuple[Measured, Measured]] = []
        links = graph.with_network(graph.links.frame.select(LINK_COLUMNS), "city_a")
        self._links = links.withColumns(
            {
                group: col(endpoint)
                for group, endpoint in zip(GROUP_COLUMNS, ENDPOINT_COLUMNS)
            }
        )
        if graph.edges.size > self._task_bytes:
            oversized = checkpoint_and_measure(
                graph.network_loads.frame.filter(col("edge_bytes") > self._task_bytes)
            ).lookup("network")
            merged = self._merge_by_joins(
                self._links.join(oversized, "network", "left_semi")
            )
            self._links = self._links.join(
                oversized, "network", "left_anti"
            ).unionByName(merged)

    def forest(self) -> DataFrame:
        """Return the (city_a, city_b, distance) links of the minimum spanning forest."""
        forest = self._finish(
            lambda links: spanning_forest_links(links).select(LINK_COLUMNS), LINK_SCHEMA
        )
        for merge_links, _ in self._levels:
            forest = forest.unionByName(
                merge_links.frame.select(LINK_COLUMNS).distinct()
            )
        return forest

    def ancestry(self) -> Measured:
        """Return (city, network, groups, exits). Both arrays have one entry per level, from the singleton group up.

        `groups` identifies the city's group within its network at each level. `exits` is the length
        of that group's shortest outgoing link, or null if the group did not merge at that level.
        """
        initial_columns = {"group": col("city"), "groups": array(), "exits": array()}
        cities = self._graph.networks.frame.select("city", "network").withColumns(
            initial_columns
        )
        for merge_links, labels in self._levels:
            level = merge_links.lookup("group", array("group"), array("distance"))
            cities = apply_labels(
                _add_levels(cities, level.toDF("group", "more_groups", "more_exits")),
                "group",
                labels,
            )
        last_levels = checkpoint_and_measure(self._finish(level_lists, LEVELS_SCHEMA))
        return checkpoint_and_measure(
            _add_levels(cities, last_levels.lookup()).drop("group")
        )

    def _merge_by_joins(self, links_df: DataFrame) -> DataFrame:
        tables = IterationTables(self._graph.spark, "forest")
        links = tables.save(links_df)
        while links.size > self._task_bytes:
            candidates = links.frame.withColumn("group", explode(array(*GROUP_COLUMNS)))
            shortest = candidates.groupBy("group").agg(
                F.min(struct(*LINK_SORT_COLUMNS, *GROUP_COLUMNS)).alias("link")
            )
            merge_links = tables.save(shortest.select("group", "link.*"))
            labels = label_networks(
                merge_links.view(
                    merge_links.frame.select(GROUP_COLUMNS).toDF(*ENDPOINT_COLUMNS)
                )
            )
            merged = apply_labels(
                apply_labels(links.frame, "group_a", labels), "group_b", labels
            )
            links = tables.supersede(
                links, merged.filter(col("group_a") != col("group_b"))
            )
            self._levels.append((merge_links, labels))
        return links.frame

    def _finish(
        self, transform: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        def merge_shard(links: pa.Table) -> list[pa.RecordBatch]:
            return transform(
                links.sort_by([(name, "ascending") for name in LINK_SORT_COLUMNS])
            ).to_batches(OUTPUT_ROWS)

        links = self._links
        if self._graph.edges.size <= self._task_bytes:
            sharded_links = links.withColumn("shard", F.hash("network"))
            num_shards = limits.task_slots(self._graph.spark)
        else:
            network_sizes = links.groupBy("network").agg(
                lit(1).alias("copies"), F.sum(estimate_row_bytes(links)).alias("bytes")
            )
            network_sizes = checkpoint_and_measure(network_sizes, total=F.sum("bytes"))
            assignments, num_shards = pack_shards(
                network_sizes, network_sizes.metrics["total"] or 0
            )
            sharded_links = links.join(
                assignments.lookup("network", col("shards")[0].alias("shard")),
                "network",
            )
        return apply_to_shards(sharded_links, num_shards, merge_shard, schema)


def _add_levels(cities: DataFrame, levels: DataFrame) -> DataFrame:
    extended_columns = {
        name: coalesce(concat(name, f"more_{name}"), name)
        for name in ("groups", "exits")
    }
    return (
        cities.join(levels, "group", "left")
        .withColumns(extended_columns)
        .select(cities.columns)
    )
