"""Hub labelling for undirected graphs: any two connected cities share a hub on a shortest route between them.

Cities are ranked by degree. A hub is in a city's labels only if no higher-ranked city lies on a best
route to it, so most searches terminate after a few legs (Lakhotia et al., 2019). Once the labels are
built, a query only compares two short lists, regardless of network size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    col,
    concat,
    lit,
    pmod,
    reverse,
    size,
    struct,
    xxhash64,
)

from milepost.graph.in_task.meetings import best_meetings
from milepost.graph.pairs import join_via_hubs
from milepost.graph.placement import execute_requests
from milepost.graph.route_graph import RouteGraph
from milepost.graph.search import (
    PAIR_RENAMES,
    SearchConstraints,
    single_source_requests,
    search,
)
from milepost.operators.edges import min_distance_expr
from milepost.operators.fanout import SkewAwareJoin
from milepost.schemas import PAIR_COLUMNS, ROUTE_KEY_COLUMNS
from milepost.storage.scratch import IterationTables, Measured, checkpoint_and_measure


def build_hub_labels(
    graph: RouteGraph, details: Sequence[str] = (), max_legs: int | None = None
) -> DataFrame:
    """Return (source, city, distance, legs) and `details` for the route from each hub to each city it labels.

    Giant hubs outrank all other cities, so a route through one is never a label for another hub. They are
    excluded from the other cities' searches, and the routes they would have dominated are dropped afterwards.
    """
    tie_break = pmod(xxhash64("city"), lit(1 << 30)) / (1 << 30)
    ranks = graph.degrees.view(
        graph.degrees.frame.select(
            "city", (col("neighbor_count") + tie_break).alias("rank")
        )
    )

    def compute_labels(subgraph: RouteGraph, hubs: DataFrame) -> DataFrame:
        ranked_graph = subgraph.part(
            subgraph.edges.frame.join(ranks.lookup().toDF("dest", "rank"), "dest")
        )
        requests = single_source_requests(ranks.view(hubs), max_rank=col("rank"))
        return search(
            ranked_graph,
            requests,
            ["legs", *details],
            SearchConstraints(max_legs, shadow=True),
        )

    if graph.hub_split is None:
        return compute_labels(graph, ranks.frame)
    giant_hubs, remaining_graph = graph.hub_split
    candidate_labels = checkpoint_and_measure(
        compute_labels(
            remaining_graph, ranks.frame.join(giant_hubs.lookup(), "city", "left_anti")
        )
    ).frame
    giant_hub_routes = checkpoint_and_measure(
        search(
            graph,
            single_source_requests(giant_hubs),
            ["legs", "before"],
            SearchConstraints(max_legs),
        )
    )
    alternatives = candidate_labels.select(
        *ROUTE_KEY_COLUMNS, struct("distance", "legs").alias("own")
    ).withColumnsRenamed(PAIR_RENAMES)
    alternatives = join_via_hubs(alternatives, giant_hub_routes, ["legs"]).filter(
        struct("distance", "legs") <= col("own")
    )
    dominated = (
        alternatives
        if max_legs is None
        else alternatives.filter(col("legs") <= max_legs)
    )
    valid_labels = candidate_labels.join(
        dominated.select(PAIR_COLUMNS).toDF(*ROUTE_KEY_COLUMNS).hint("merge"),
        ROUTE_KEY_COLUMNS,
        "left_anti",
    )
    return valid_labels.unionByName(
        compute_labels(
            graph, ranks.frame.join(giant_hubs.lookup(), "city", "left_semi")
        )
    )


def shortest_routes(
    graph: RouteGraph, pairs: DataFrame, with_stops: bool = False
) -> DataFrame:
    """Return (origin, dest, distance) per connected pair in distinct `pairs`; `with_stops` adds legs and stops."""
    hub_matches = _match_shared_hubs(
        graph,
        checkpoint_and_measure(build_hub_labels(graph, ["stops"] * with_stops)),
        pairs,
    )
    hub_matches = hub_matches.withColumns(
        {
            name: col(f"out.{name}") + col(f"back.{name}")
            for name in ("distance", "legs")
        }
    )
    if not with_stops:
        return hub_matches.groupBy(PAIR_COLUMNS).agg(min_distance_expr())

    best_routes = hub_matches.groupBy(PAIR_COLUMNS).agg(
        F.min(struct("distance", "legs", "out", "back")).alias("best")
    )
    to_hub = reverse("best.out.stops")
    from_hub = col("best.back.stops")
    # Rounding can favour a hub on a zero-distance detour, so splice the two paths at their first common city.
    common_city = array_intersect(to_hub, from_hub)[0]
    prefix = F.slice(to_hub, 1, array_position(to_hub, common_city).cast("int") - 1)
    stops = concat(
        prefix,
        F.slice(
            from_hub, array_position(from_hub, common_city).cast("int"), size(from_hub)
        ),
    )
    return best_routes.select(
        *PAIR_COLUMNS,
        "best.distance",
        (size(stops) - 1).alias("legs"),
        stops.alias("stops"),
    )


def _match_shared_hubs(
    graph: RouteGraph, labels: Measured, pairs: DataFrame
) -> DataFrame:
    """Return (origin, dest, out, back): both endpoints' labels for shared hubs, including all minimum-distance hubs.

    Labels are compared in-task when a network's labels fit in one, which avoids shuffling a pair once per hub.
    """

    def match_by_joins(
        label_edges: Measured, requests: DataFrame, _: IterationTables
    ) -> DataFrame:
        origin_join = SkewAwareJoin(
            label_edges.view(
                label_edges.frame.select(*PAIR_COLUMNS, "half").toDF(
                    "origin", "hub", "out"
                )
            ),
            "origin",
        )
        dest_labels = label_edges.lookup(*PAIR_COLUMNS, "half").toDF(
            "dest", "hub", "back"
        )
        requested_pairs = origin_join.spread(
            requests.select(ROUTE_KEY_COLUMNS).toDF(*PAIR_COLUMNS), *PAIR_COLUMNS
        )
        return (
            origin_join.join(requested_pairs)
            .join(dest_labels, ["hub", "dest"])
            .drop("hub")
        )

    label_struct = struct(labels.frame.drop(*ROUTE_KEY_COLUMNS).columns)
    hub_edges = labels.frame.select("city", "source", "distance", label_struct).toDF(
        *PAIR_COLUMNS, "distance", "half"
    )
    label_type = hub_edges.schema["half"].dataType.simpleString()
    schema = f"origin string, dest string, out {label_type}, back {label_type}"
    overlay = graph.overlay(labels.view(hub_edges))
    requests = checkpoint_and_measure(
        pairs.select(PAIR_COLUMNS).toDF(*ROUTE_KEY_COLUMNS)
    )
    return execute_requests(
        overlay, requests, best_meetings, match_by_joins, schema, in_slices=False
    )
