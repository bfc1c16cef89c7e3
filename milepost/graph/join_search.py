"""Iterative join-based search for networks of any size. It runs until convergence, with no iteration cap.

Each iteration extends the routes that just improved and appends any new improvements to a log in the
shared directory. The log is append-only and is shuffled only when an iteration has too many candidates
to broadcast. Losing an executor costs one iteration.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    greatest,
    lead,
    least,
    lit,
    struct,
)

from milepost.operators.fanout import SkewAwareJoin
from milepost.schemas import ROUTE_KEY_COLUMNS
from milepost.storage.scratch import IterationTables, Measured

# Break distance ties by fewest legs, then in favour of shadowed routes (`clear` is false).
ROUTE_SORT_COLUMNS = ["distance", "legs", "clear"]

# Add shortcut edges along chains of cities if the search has not converged after this many iterations.
PASSES_WITHOUT_SHORTCUTS = 8


@dataclass(frozen=True)
class SearchConstraints:
    """Constraints that define a valid route.

    max_legs: maximum number of edges in a route.
    shadow: traverse edges ranked above a source's `max_rank`, but exclude a city from the
        result if its best route uses one of them.
    """

    max_legs: int | None = None
    shadow: bool = False


def search_by_joins(
    edges: Measured,
    requests: DataFrame,
    tables: IterationTables,
    details: Sequence[str] = (),
    rules: SearchConstraints = SearchConstraints(),
) -> DataFrame:
    """Compute the result of `milepost.graph.search.search` with joins and return it as a view over `tables`."""
    # With a leg limit or a per-leg history, longer routes with fewer legs must be kept too.
    by_legs = "before" in details or rules.max_legs is not None
    targets = (
        tables.save(requests.dropna(subset="trips").select(ROUTE_KEY_COLUMNS))
        if "trips" in requests.columns
        else None
    )
    steps = _single_steps(edges, details)
    step_join = SkewAwareJoin(steps, "city")
    log = [
        tables.save(_select_best_routes(_initial_routes(requests, details), by_legs))
    ]
    while log[-1].rows and len(log) - 1 != rules.max_legs:
        if len(log) == PASSES_WITHOUT_SHORTCUTS + 1:
            step_join = SkewAwareJoin(_add_shortcuts(steps, tables), "city")
        known_routes = Measured(
            tables.together(log),
            sum(entry.rows for entry in log),
            sum(entry.size for entry in log),
        )
        frontier = _with_bounds(
            log[-1].frame, known_routes.frame, targets, by_legs, rules
        )
        extended = _extend(step_join.join(frontier, rows_size=log[-1].size), rules)
        candidates = _select_best_routes(
            extended.select(known_routes.frame.columns), by_legs
        )
        if known_routes.fits_broadcast:
            log.append(
                tables.save(
                    _drop_dominated_routes(candidates, known_routes.lookup(), by_legs)
                )
            )
        else:
            saved_candidates = tables.save(candidates)
            matching_routes = known_routes.frame.join(
                saved_candidates.lookup(*ROUTE_KEY_COLUMNS),
                ROUTE_KEY_COLUMNS,
                "left_semi",
            )
            log.append(
                tables.supersede(
                    saved_candidates,
                    _drop_dominated_routes(
                        saved_candidates.frame, matching_routes, by_legs
                    ),
                )
            )
    routes = tables.together(log)
    return _build_search_output(
        (
            routes
            if targets is None
            else routes.join(targets.lookup(), ROUTE_KEY_COLUMNS, "left_semi")
        ),
        details,
    )


def _initial_routes(requests: DataFrame, details: Sequence[str]) -> DataFrame:
    path_columns = {"previous": lit(None).cast("string"), "stops": array("city")}
    starts = requests.filter(col("distance") < math.inf).drop("trips")
    starts = starts.withColumns({"legs": lit(0), "clear": lit(True)})
    return starts.withColumns(
        {name: value for name, value in path_columns.items() if name in details}
    )


def _single_steps(edges: Measured, details: Sequence[str]) -> Measured:
    """Return (city, dest, length, step_legs) per edge, plus `rank` if present and any requested path columns."""
    path_columns = {"previous": col("city"), "stops": array("dest")}
    steps = edges.frame.withColumnsRenamed(
        {"origin": "city", "distance": "length"}
    ).withColumn("step_legs", lit(1))
    return edges.view(
        steps.withColumns(
            {
                f"step_{name}": path_columns[name]
                for name in details
                if name in path_columns
            }
        ),
        growth=2,
    )


def _add_shortcuts(steps: Measured, tables: IterationTables) -> Measured:
    """Add shortcuts of 2, 4, 8, ... legs along unbranched chains, so a chain of n legs takes log2(n) iterations."""
    chain_columns = {
        "second": col("dest"),
        "last_but_one": col("city"),
        "least_city": col("city"),
    }
    low_degree_cities = tables.save(
        steps.frame.groupBy("city").count().filter("count <= 2").select("city")
    ).lookup()
    level, levels = (
        steps.frame.filter(col("length") > 0)
        .withColumns(chain_columns)
        .join(low_degree_cities, "city", "left_semi"),
        [],
    )
    merged_columns = {
        **{name: col(f"a.{name}") for name in ("city", "second")},
        **{
            name: col(f"b.{name}") for name in ("dest", "last_but_one", "step_previous")
        },
        **{
            name: col(f"a.{name}") + col(f"b.{name}")
            for name in ("length", "step_legs")
        },
        "rank": greatest("a.rank", "b.rank"),
        "least_city": least("a.least_city", "b.least_city"),
        "step_stops": concat("a.step_stops", "b.step_stops"),
    }
    is_continuation = (col("a.dest") == col("b.city")) & (
        col("a.last_but_one") != col("b.second")
    )
    while not levels or levels[-1].rows:
        left, right = (level.select(struct("*").alias(name)) for name in "ab")
        continuations = (
            left.join(right, is_continuation)
            .groupBy("a")
            .agg(F.min("b").alias("b"), count("*").alias("ways"))
        )
        # Exclude segments that share a city, since they have wrapped around a cycle.
        doubled = continuations.filter(
            (col("ways") == 1) & (col("a.least_city") != col("b.least_city"))
        )
        levels.append(
            tables.save(
                doubled.select(
                    [merged_columns[name].alias(name) for name in level.columns]
                )
            )
        )
        level = levels[-1].frame
    return tables.save(
        steps.frame.unionByName(tables.together(levels).drop(*chain_columns))
    )


def _with_bounds(
    frontier: DataFrame,
    known_routes: DataFrame,
    targets: Measured | None,
    by_legs: bool,
    rules: SearchConstraints,
) -> DataFrame:
    """Add `bound` and `bound_legs`, and prune routes beyond both, which cannot affect their source's result."""
    distance, legs = col("distance"), lit(0)
    if targets is not None:
        reached = _select_best_routes(
            known_routes.join(targets.lookup(), ROUTE_KEY_COLUMNS, "left_semi").select(
                *ROUTE_KEY_COLUMNS, *ROUTE_SORT_COLUMNS
            ),
            by_legs=False,
        )
        bounding_routes = targets.frame.join(reached, ROUTE_KEY_COLUMNS, "left").fillna(
            {"distance": math.inf}
        )
        legs = F.max("legs") if by_legs else legs
    elif rules.shadow:
        bounding_routes = known_routes.unionByName(
            frontier.withColumn("distance", lit(math.inf))
        ).filter("clear")
    else:
        return frontier.withColumns({"bound": lit(math.inf), "bound_legs": legs})
    bounds = bounding_routes.groupBy("source").agg(
        F.max(distance).alias("bound"), legs.alias("bound_legs")
    )
    return _filter_within_bounds(frontier.join(bounds, "source"))


def _filter_within_bounds(routes: DataFrame) -> DataFrame:
    return routes.filter(
        (col("distance") <= col("bound")) | (col("legs") < col("bound_legs"))
    )


def _extend(routes: DataFrame, rules: SearchConstraints) -> DataFrame:
    """Extend each route by its joined step, keeping those that satisfy the constraints and bounds."""
    updates = {
        "city": col("dest"),
        "distance": col("distance") + col("length"),
        "legs": col("legs") + col("step_legs"),
        "previous": col("step_previous"),
        "stops": concat("stops", "step_stops"),
    }
    is_allowed = (col("distance") < math.inf) & (col("clear") | lit(rules.shadow))
    if "max_rank" in routes.columns:
        updates["clear"] = col("clear") & (col("rank") <= col("max_rank"))
    if "radius" in routes.columns:
        is_allowed &= col("distance") <= col("radius")
    if rules.max_legs is not None:
        is_allowed &= col("legs") <= rules.max_legs
    extended = routes.withColumns(
        {name: value for name, value in updates.items() if name in routes.columns}
    )
    return _filter_within_bounds(extended.filter(is_allowed))


def _select_best_routes(routes: DataFrame, by_legs: bool) -> DataFrame:
    """Return the best route per (source, city), or per (source, city, legs) if `by_legs` is set."""
    other_columns = [
        name
        for name in routes.columns
        if name not in ROUTE_KEY_COLUMNS + ROUTE_SORT_COLUMNS
    ]
    grouped = routes.groupBy(*ROUTE_KEY_COLUMNS, *["legs"] * by_legs)
    return grouped.agg(
        F.min(struct(*ROUTE_SORT_COLUMNS, *other_columns)).alias("best")
    ).select(*ROUTE_KEY_COLUMNS, "best.*")


def _drop_dominated_routes(
    candidates: DataFrame, known_routes: DataFrame, by_legs: bool
) -> DataFrame:
    known_route = col("rival")
    known_structs = known_routes.select(
        struct(*ROUTE_KEY_COLUMNS, *ROUTE_SORT_COLUMNS).alias("rival")
    )
    same_key = (known_route["source"] == col("source")) & (
        known_route["city"] == col("city")
    )
    is_dominated = (known_route <= struct(*ROUTE_KEY_COLUMNS, *ROUTE_SORT_COLUMNS)) & (
        (known_route["legs"] <= col("legs")) | lit(not by_legs)
    )
    return candidates.join(known_structs, same_key & is_dominated, "left_anti")


def _build_search_output(log: DataFrame, details: Sequence[str]) -> DataFrame:
    routes = _select_best_routes(log, by_legs="before" in details)
    if "before" in details:
        history_window = Window.partitionBy(ROUTE_KEY_COLUMNS).orderBy("legs")
        previous_min = F.min("distance").over(
            history_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        routes = routes.withColumn(
            "before", coalesce(previous_min, lit(math.inf))
        ).filter("distance < before")
        shortest = F.min("distance").over(Window.partitionBy(ROUTE_KEY_COLUMNS))
        routes = routes.withColumns(
            {"until": lead("legs").over(history_window), "shortest": shortest}
        )
    return routes.filter("clear").select(*ROUTE_KEY_COLUMNS, "distance", *details)
