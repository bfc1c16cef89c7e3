"""Operators to filter, symmetrize and aggregate edge lists.

The operators take any DataFrame with origin, dest and distance, and compose with `df.transform`.
Rows with a null city or without a finite distance are ignored. Each reduction is one partial
aggregation followed by one shuffle on the pair, so even a heavily duplicated pair shuffles only
one row per input partition.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    map_entries,
    map_from_entries,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import MapType

from milepost.functions.distances import is_finite, is_valid_length
from milepost.schemas import EDGE_COLUMNS, ENDPOINT_COLUMNS, PAIR_COLUMNS

EDGE_TO_LINK_COLUMNS = dict(zip(PAIR_COLUMNS, ENDPOINT_COLUMNS))
LINK_TO_EDGE_COLUMNS = dict(zip(ENDPOINT_COLUMNS, PAIR_COLUMNS))


def has_endpoints() -> Column:
    """Return whether origin and dest are both non-null."""
    return col("origin").isNotNull() & col("dest").isNotNull()


def has_distinct_endpoints() -> Column:
    """Return whether origin and dest differ, or null if either is null."""
    return col("origin") != col("dest")


def sorted_endpoints() -> list[Column]:
    """Return the endpoints in sort order as city_a and city_b. Both must be non-null."""
    return [
        least(*PAIR_COLUMNS).alias("city_a"),
        greatest(*PAIR_COLUMNS).alias("city_b"),
    ]


def min_distance_expr() -> Column:
    """Return the aggregate for a group's minimum distance. Adding zero normalizes -0.0, which ties with 0.0."""
    return (F.min("distance") + 0.0).alias("distance")


def filter_valid_edges(edges: DataFrame) -> DataFrame:
    """Keep rows with non-null endpoints and a finite distance, including negative distances and self-loops."""
    return edges.filter(has_endpoints() & is_finite(col("distance")))


def filter_searchable_edges(edges: DataFrame) -> DataFrame:
    """Keep rows with distinct endpoints and a finite, non-negative distance."""
    return edges.filter(has_distinct_endpoints() & is_valid_length(col("distance")))


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every valid edge and its reverse in a single scan. Preserves other columns and duplicates."""
    return _explode_directions(filter_valid_edges(edges)).select(edges.columns)


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Add the reverse of every edge that is not a self-loop. Preserves other columns."""
    return (
        _explode_directions(edges)
        .filter(~col("reversed") | has_distinct_endpoints())
        .select(edges.columns)
    )


def links_to_edges(links: DataFrame) -> DataFrame:
    """Convert undirected links to directed edges: two per link, or one for a self-loop."""
    return add_reverse_edges(links.withColumnsRenamed(LINK_TO_EDGE_COLUMNS))


def get_min_direct_edges(edges: DataFrame) -> DataFrame:
    """Return the minimum distance per ordered pair, aggregating A to B and B to A separately."""
    return filter_valid_edges(edges).groupBy(PAIR_COLUMNS).agg(min_distance_expr())


def get_min_links(edges: DataFrame) -> DataFrame:
    """Return one (city_a, city_b, distance) per unordered pair, taking the minimum over both directions."""
    return (
        filter_valid_edges(edges).groupBy(sorted_endpoints()).agg(min_distance_expr())
    )


def get_min_undirected_edges(edges: DataFrame) -> DataFrame:
    """Return each unordered pair's minimum distance in both directions. Only one direction is shuffled."""
    return links_to_edges(get_min_links(edges))


def get_distinct_neighbors(edges: DataFrame) -> DataFrame:
    """Return each distinct edge in both directions. Preserves parallel edges with different distances."""
    return links_to_edges(
        filter_valid_edges(edges).select(*sorted_endpoints(), "distance").distinct()
    )


def merge_min_distances(*tables: DataFrame) -> DataFrame:
    """Return the minimum distance per ordered pair across all tables."""
    if not tables:
        raise ValueError("give at least one table of distances")
    return get_min_direct_edges(
        reduce(DataFrame.unionByName, [table.select(EDGE_COLUMNS) for table in tables])
    )


def build_direct_distance_stages(edges: DataFrame) -> dict[str, DataFrame]:
    """Build the four tables of the direct-distance job, keyed by stage name. No stage sums distances.

    hop2 and hop3 both list the distinct neighbors across the input edges and all earlier stages, and
    final takes the overall minimum. Earlier stages only duplicate input edges, so each stage is
    computed directly from the input.
    """
    neighbors = get_distinct_neighbors(edges)
    return {
        "hop1": get_min_direct_edges(edges),
        "hop2": neighbors,
        "hop3": neighbors,
        "final": get_min_undirected_edges(edges),
    }


def build_adjacency_map(edges: DataFrame) -> DataFrame:
    """Return one row per origin, with `neighbors` as a sorted map from destination to minimum distance.

    Row size grows with the city's number of distinct neighbors. The library does not use this format
    internally; it is for consumers that do point lookups by city.
    """
    entries = sort_array(collect_list(struct("dest", "distance")))
    return (
        get_min_direct_edges(edges)
        .groupBy("origin")
        .agg(map_from_entries(entries).alias("neighbors"))
    )


def flatten_adjacency(adjacency: DataFrame) -> DataFrame:
    """Explode each row into one minimum-distance edge per distinct destination, without a shuffle.

    `neighbors` is a map from dest to distance, or an array of (dest, distance) structs.
    """
    entries = col("neighbors")
    if isinstance(adjacency.schema["neighbors"].dataType, MapType):
        entries = map_entries(entries).cast(
            "array<struct<dest: string, distance: double>>"
        )
    valid_entries = F.filter(
        entries, lambda entry: entry["dest"].isNotNull() & is_finite(entry["distance"])
    )
    sorted_adjacency = adjacency.filter(col("origin").isNotNull()).withColumn(
        "neighbors", sort_array(valid_entries)
    )
    deduplicated_entries = F.filter(
        "neighbors",
        lambda entry, index: ~entry["dest"].eqNullSafe(
            get("neighbors", index - 1)["dest"]
        ),
    )
    return sorted_adjacency.select("*", inline(deduplicated_entries)).drop("neighbors")


def _explode_directions(edges: DataFrame) -> DataFrame:
    is_reversed = col("reversed")
    return edges.withColumn(
        "reversed", explode(array(lit(False), lit(True)))
    ).withColumns(
        {
            "origin": when(is_reversed, col("dest")).otherwise(col("origin")),
            "dest": when(is_reversed, col("origin")).otherwise(col("dest")),
        }
    )
