"""An all-pairs shortest distance table that is updated incrementally when links change.

An update searches from the endpoints of the changed links. A shortened link directly yields candidate
distances for the pairs on either side of it. For a lengthened or closed link, only the pairs whose
shortest path used it are recomputed.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    isnull,
    least,
    lit,
    struct,
    when,
)

from milepost.functions.distances import is_shorter
from milepost.graph.pairs import routes_between
from milepost.graph.route_graph import RouteGraph
from milepost.graph.search import PAIR_RENAMES, single_source_requests, search
from milepost.operators.changes import get_latest_link_states
from milepost.operators.distances import (
    diff_distances,
    pivot_distance_tables,
    compute_unordered_pair_distances,
)
from milepost.operators.edges import (
    links_to_edges,
    get_min_links,
    add_reverse_edges,
    filter_searchable_edges,
)
from milepost.operators.fanout import SkewAwareJoin
from milepost.schemas import (
    EDGE_COLUMNS,
    EDGE_SCHEMA,
    ENDPOINT_COLUMNS,
    LINK_COLUMNS,
    PAIR_COLUMNS,
)
from milepost.storage.scratch import Measured, checkpoint_and_measure
from milepost.storage.stored_table import VersionedTable


class AllPairsTable:
    """Shortest distances over undirected links, stored once per pair with origin < dest.

    Each row also stores the distance of the pair's direct `link`, if any. Updates therefore need no
    other table, and links and distances always change in the same commit.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(
            spark, path, f"{EDGE_SCHEMA}, link double", PAIR_COLUMNS
        )

    def build(self, legs: DataFrame) -> None:
        """Rebuild the table with a full all-pairs search."""
        graph = RouteGraph.two_way(filter_searchable_edges(legs))
        self.table.replace(
            compute_unordered_pair_distances(graph).join(
                graph.links.lookup().toDF(*PAIR_COLUMNS, "link"), PAIR_COLUMNS, "left"
            )
        )

    def add_legs(self, legs: DataFrame) -> None:
        """Merge new legs, which can only add or shorten links."""
        self._update(
            get_min_links(filter_searchable_edges(legs)), least("old", "offered")
        )

    def apply_changes(self, changes: DataFrame) -> None:
        """Upsert or close each link according to its latest valid change event in `changes`."""
        self._update(
            get_latest_link_states(changes),
            when(col("is_offered"), col("offered")).otherwise(col("old")),
        )

    def distances(self, version: int | None = None) -> DataFrame:
        """Return (origin, dest, distance) for both directions of every connected pair."""
        return add_reverse_edges(self.table.read(version).select(EDGE_COLUMNS))

    def compared_with(self, version: int) -> DataFrame:
        """Return every currently connected pair with its `old_distance` at an earlier version."""
        comparison = pivot_distance_tables(
            distance=self.table.read(), old_distance=self.table.read(version)
        )
        return add_reverse_edges(comparison.dropna(subset="distance"))

    def changes_since(self, version: int) -> DataFrame:
        """Return the pairs whose distance differs from an earlier version, with old_distance and new_distance."""
        return add_reverse_edges(
            diff_distances(self.table.read(version), self.table.read())
        )

    def _update(self, link_updates: DataFrame, new_distance: Column) -> None:
        """Set each link to `new_distance`, an expression over `old` and `offered`, and update the affected pairs."""
        stored = self.table.read()
        old_links = (
            stored.dropna(subset="link")
            .select(*PAIR_COLUMNS, "link")
            .toDF(*ENDPOINT_COLUMNS, "old")
        )
        incoming_links = link_updates.select(
            *ENDPOINT_COLUMNS,
            col("distance").alias("offered"),
            lit(True).alias("is_offered"),
        )
        is_changed = ~col("old").eqNullSafe(col("distance"))
        links = checkpoint_and_measure(
            old_links.join(incoming_links, ENDPOINT_COLUMNS, "full").select(
                *ENDPOINT_COLUMNS, "old", new_distance.alias("distance")
            ),
            edited=count_if(is_changed),
        )
        if not links.metrics["edited"]:
            return
        graph = RouteGraph.of_links(
            links.view(links.frame.select(LINK_COLUMNS).dropna())
        )
        changed_links = checkpoint_and_measure(links.frame.filter(is_changed))
        direct_pairs = (
            changed_links.frame.select(LINK_COLUMNS)
            .toDF(*PAIR_COLUMNS, "link")
            .withColumn("is_relinked", lit(True))
        )
        affected_pairs = (
            _find_affected_pairs(graph, changed_links, stored)
            .unionByName(direct_pairs, allowMissingColumns=True)
            .groupBy(PAIR_COLUMNS)
        )
        affected_pairs = affected_pairs.agg(
            *[
                F.min(name).alias(name)
                for name in ("offered", "lost", "link", "is_relinked")
            ]
        )

        old_distance = col("stored.distance")
        is_invalidated = coalesce(~is_shorter(old_distance, col("lost")), lit(False))
        pairs = checkpoint_and_measure(
            self.table.beside(affected_pairs), broken=count_if(is_invalidated)
        )
        is_improved = is_shorter(col("offered"), coalesce(old_distance, lit(math.inf)))
        updates = pairs.frame
        distance = when(is_improved, col("offered")).otherwise(old_distance)
        if pairs.metrics["broken"]:
            recomputed = pairs.view(
                routes_between(
                    graph,
                    checkpoint_and_measure(
                        updates.filter(is_invalidated).select(PAIR_COLUMNS)
                    ),
                )
            )
            updates = updates.join(
                recomputed.lookup().toDF(*PAIR_COLUMNS, "searched"),
                PAIR_COLUMNS,
                "left",
            )
            distance = when(is_invalidated, col("searched")).otherwise(distance)
        link_distance = when(col("is_relinked"), col("link")).otherwise(
            col("stored.link")
        )
        updates = updates.withColumns({"distance": distance, "link": link_distance})
        matches_stored = col("distance").eqNullSafe(old_distance) & col(
            "link"
        ).eqNullSafe(col("stored.link"))
        self.table.merge(
            updates.filter(~matches_stored).withColumns(
                {"deleted": isnull("distance"), "inserted": old_distance.isNull()}
            )
        )


def _find_affected_pairs(
    graph: RouteGraph, changed_links: Measured, stored: DataFrame
) -> DataFrame:
    """Return (origin, dest, offered, lost) for pairs that `changed_links` (city_a, city_b, old, distance) may affect.

    `offered` is the path distance in the new `graph` via a shortened link; `lost` is the `stored` path distance via a
    lengthened one. A city is considered only if its own path to the link's far endpoint is affected in the same way.
    """
    endpoint_requests = single_source_requests(
        changed_links.view(
            changed_links.frame.select(
                explode(array(*ENDPOINT_COLUMNS)).alias("city")
            ).distinct(),
            growth=2,
        )
    )
    self_pairs = endpoint_requests.renamed(PAIR_RENAMES)
    old_distances = add_reverse_edges(stored.select(EDGE_COLUMNS)).join(
        self_pairs.lookup("origin"), "origin", "left_semi"
    )
    new_distances = search(graph, endpoint_requests).withColumnsRenamed(PAIR_RENAMES)
    endpoint_distances = pivot_distance_tables(
        before=old_distances.unionByName(self_pairs.frame), after=new_distances
    )
    endpoint_distances = checkpoint_and_measure(
        endpoint_distances.fillna(math.inf).select(
            *PAIR_COLUMNS, struct("before", "after").alias("totals")
        )
    )

    edge_join = SkewAwareJoin(
        changed_links.view(
            links_to_edges(changed_links.frame).fillna(math.inf), growth=2
        ),
        "origin",
    )
    affected_cities = edge_join.join(
        edge_join.spread(endpoint_distances.frame, "dest").toDF(
            "origin", "city", "near"
        )
    )
    affected_cities = affected_cities.join(
        endpoint_distances.lookup().toDF("dest", "city", "far"), ["dest", "city"]
    )
    near = col("near")
    far = col("far")
    is_shortened = col("distance") < col("old")
    improves_path = (far["after"] < far["before"]) & ~is_shorter(
        far["after"], near["after"] + col("distance")
    )
    was_on_shortest_path = (far["before"] < math.inf) & ~is_shorter(
        far["before"], near["before"] + col("old")
    )
    affected_cities = checkpoint_and_measure(
        affected_cities.filter(
            when(is_shortened, improves_path).otherwise(was_on_shortest_path)
        ).drop("far")
    )

    # If a path uses several shortened links, the first link that improves it produces the candidate distance.
    path_prefixes = affected_cities.frame.filter(
        ~is_shortened | ~is_shorter(near["after"], near["before"])
    )
    path_suffixes = affected_cities.frame.select(
        array("dest", "origin"), "city", "near"
    ).toDF("step", "other", "rest")
    suffix_join = SkewAwareJoin(affected_cities.view(path_suffixes), "step")
    paths = suffix_join.join(
        suffix_join.spread(path_prefixes, "city").withColumn(
            "step", array(*PAIR_COLUMNS)
        )
    )
    return paths.filter(col("city") < col("other")).select(
        col("city").alias("origin"),
        col("other").alias("dest"),
        when(is_shortened, near["after"] + col("distance") + col("rest.after")).alias(
            "offered"
        ),
        when(~is_shortened, near["before"] + col("old") + col("rest.before")).alias(
            "lost"
        ),
    )
