"""Graph sparsification: prune links that have a detour within a given stretch factor."""

from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    isnull,
    lit,
    substring_index,
    when,
    xxhash64,
)

from milepost.graph.route_graph import RouteGraph
from milepost.graph.search import search
from milepost.operators.edges import links_to_edges
from milepost.operators.ordering import get_top_n_per_group, add_global_rank
from milepost.schemas import ENDPOINT_COLUMNS, LINK_COLUMNS
from milepost.storage.scratch import IterationTables, Measured, checkpoint_and_measure

# Maximum number of ranks at which to search from each high-degree hub per iteration.
PROBES_PER_HUB = 16


def sparse_route_network(graph: RouteGraph, stretch: float = 1.5) -> DataFrame:
    """Flag links as `kept` so that no shortest distance grows by more than a factor of `stretch`.

    The result matches the greedy spanner, which visits links by ascending distance and keeps those with no detour
    over the links kept so far. Here all links are evaluated in parallel, alternating two phases until none is
    undecided: keep a link if lower-ranked kept or undecided links give no detour, and drop it if kept links give one.
    """
    if stretch < 1:
        raise ValueError(f"stretch must be at least 1, not {stretch}")
    tables = IterationTables(graph.spark, "thinning")
    is_kept = col("kept")
    is_replaced = col("replaced").isNotNull()
    links = add_global_rank(
        _with_lower_degree_endpoint(graph).withColumn(
            "kept", lit(None).cast("boolean")
        ),
        "distance",
        *ENDPOINT_COLUMNS,
    )
    phases = cycle(
        [
            (is_kept.isNull() | is_kept, when(~is_replaced, True)),
            (is_kept, when(is_replaced, False)),
        ]
    )
    while links.metrics.get("undecided", links.rows):
        is_eligible, decision = next(phases)
        replaceable_links = links.view(
            _find_replaceable_links(graph, links, is_eligible, stretch).withColumn(
                "replaced", lit(True)
            )
        )
        updated_links = links.frame.join(
            replaceable_links.peer(), "rank", "left"
        ).withColumn("kept", coalesce(is_kept, decision))
        links = tables.supersede(
            links, updated_links.drop("replaced"), undecided=count_if(is_kept.isNull())
        )
    return links.frame.select(*LINK_COLUMNS, "kept")


def _with_lower_degree_endpoint(graph: RouteGraph) -> DataFrame:
    """Add a `start` column with each link's lower-degree endpoint, which is cheaper to search from."""
    links = graph.links.frame
    for endpoint in ENDPOINT_COLUMNS:
        links = links.join(
            graph.degrees.peer().toDF(endpoint, f"{endpoint}_degree"), endpoint
        )
    lower_degree_endpoint = when(
        col("city_a_degree") <= col("city_b_degree"), col("city_a")
    ).otherwise(col("city_b"))
    return links.select(*LINK_COLUMNS, lower_degree_endpoint.alias("start"))


def _find_replaceable_links(
    graph: RouteGraph, links: Measured, is_eligible: Column, stretch: float
) -> DataFrame:
    """Return the `rank` of each undecided link with a detour within `stretch` over eligible lower-ranked links."""
    undecided = links.view(
        links.frame.filter(col("kept").isNull()).withColumn(
            "radius", col("distance") * stretch
        )
    )
    subgraph = graph.part(
        links_to_edges(links.frame.filter(is_eligible).select(*LINK_COLUMNS, "rank"))
    )
    if graph.hub_split:
        return _find_replaceable_links_via_hubs(
            subgraph, graph.hub_split.cities, undecided
        ).distinct()
    is_start = col("end") == col("start")
    requests = undecided.frame.withColumn(
        "end", explode(array(*ENDPOINT_COLUMNS))
    ).select(
        *_lower_rank_request_columns("start", "end", when(is_start, 0.0)),
        when(~is_start, 1.0).alias("trips"),
        "radius",
    )
    return search(subgraph, undecided.view(requests, growth=3)).select(
        _parse_source_rank()
    )


def _find_replaceable_links_via_hubs(
    subgraph: RouteGraph, hubs: Measured, undecided: Measured
) -> DataFrame:
    """Search from both endpoints, stopping at high-degree hubs. A detour avoids hubs or has an entry and an exit hub."""
    truncated_graph = subgraph.part(
        subgraph.edges.frame.join(hubs.lookup().toDF("origin"), "origin", "left_anti")
    )
    endpoints = undecided.frame.withColumn("end", explode(array(*ENDPOINT_COLUMNS)))
    requests = undecided.view(
        endpoints.select(
            *_lower_rank_request_columns("end", "end", lit(0.0)), "radius"
        ),
        growth=3,
    )

    def filter_hubs_and_targets(reached: DataFrame) -> DataFrame:
        reached = reached.select("*", _parse_source_rank()).join(
            undecided.lookup("rank", *ENDPOINT_COLUMNS, "radius"), "rank"
        )
        reached = reached.join(
            hubs.lookup("city", lit(True).alias("is_hub")), "city", "left"
        )
        is_from_a = col("source") == concat_ws(":", "rank", "city_a")
        reached = reached.withColumns(
            {"from_a": is_from_a, "arrived": is_from_a & (col("city") == col("city_b"))}
        )
        return reached.filter("is_hub OR arrived").drop("source", *ENDPOINT_COLUMNS)

    segments = checkpoint_and_measure(
        search(truncated_graph, requests, summary=filter_hubs_and_targets)
    ).frame
    entry_hubs = segments.filter("is_hub AND from_a").selectExpr(
        "rank", "radius", "city AS origin", "distance AS inward"
    )
    exit_hubs = segments.filter("is_hub AND NOT from_a").selectExpr(
        "rank", "city AS dest", "distance AS outward"
    )
    hub_pairs = entry_hubs.join(exit_hubs, "rank").filter(
        _is_detour_within_radius(lit(0.0))
    )
    resolved_ranks = (
        segments.filter("arrived")
        .select("rank")
        .union(hub_pairs.filter("origin = dest").select("rank"))
    )
    return resolved_ranks.union(
        _find_ranks_with_hub_detour(
            subgraph, hubs, hub_pairs.join(resolved_ranks, "rank", "left_anti")
        )
    )


def _find_ranks_with_hub_detour(
    subgraph: RouteGraph, hubs: Measured, hub_pairs: DataFrame
) -> DataFrame:
    """Return the ranks whose detour can be completed by a hub-to-hub path over lower-ranked links.

    The distance between two hubs is non-increasing in rank. A search at one rank therefore also resolves
    higher-ranked hub pairs whose detour fits the radius, and lower-ranked pairs whose detour does not.
    """
    tables = IterationTables(subgraph.spark, "gaps")
    pending_pairs = tables.save(hub_pairs)
    results = []
    while pending_pairs.rows:
        ranks = pending_pairs.frame.select("origin", "rank").distinct()
        probes = checkpoint_and_measure(
            get_top_n_per_group(ranks, ["origin"], [xxhash64("rank")], PROBES_PER_HUB)
        )
        requests = probes.view(
            probes.frame.select(
                _lower_rank_request_columns("origin", "origin", lit(0.0))
            ),
            growth=2,
        )
        hub_distances = checkpoint_and_measure(
            search(
                subgraph,
                requests,
                summary=lambda reached: reached.join(
                    hubs.lookup(), "city", "left_semi"
                ),
            )
        )
        probed_pairs = pending_pairs.frame.join(
            probes.lookup("origin", col("rank").alias("probe")), "origin"
        )
        probed_pairs = probed_pairs.withColumns(
            {"source": concat_ws(":", "probe", "origin"), "city": col("dest")}
        )
        has_detour = _is_detour_within_radius(col("distance")).eqNullSafe(True)
        is_conclusive = when(has_detour, col("probe") <= col("rank")).otherwise(
            col("probe") >= col("rank")
        )
        grouped = probed_pairs.join(
            hub_distances.lookup(), ["source", "city"], "left"
        ).groupBy(hub_pairs.columns)
        results.append(
            tables.supersede(
                pending_pairs,
                grouped.agg(F.max(when(is_conclusive, has_detour)).alias("closed")),
            )
        )
        pending_pairs = tables.save(
            results[-1].frame.filter(isnull("closed")).drop("closed")
        )
    return (
        tables.together(results).filter("closed") if results else pending_pairs.frame
    ).select("rank")


def _is_detour_within_radius(hub_distance: Column) -> Column:
    return col("inward") + hub_distance + col("outward") <= col("radius")


def _lower_rank_request_columns(
    start: str, city: str, distance: Column
) -> list[Column]:
    """Build the search request columns for the link at `rank`, restricting the search to lower-ranked links."""
    return [
        concat_ws(":", "rank", start).alias("source"),
        col(city).alias("city"),
        distance.alias("distance"),
        (col("rank") - 1).cast("double").alias("max_rank"),
    ]


def _parse_source_rank() -> Column:
    return substring_index("source", ":", 1).cast("bigint").alias("rank")
