"""Connected components over numeric node IDs, computed by alternating star contractions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, when

from milepost.storage.scratch import IterationTables, Measured


def component_roots(edges: DataFrame) -> Measured:
    """Return (node, root) for each non-root node, given (node, lower) edges. A root is its component's minimum ID.

    Each iteration connects a node and its smaller neighbours to their minimum, then redirects every edge
    to its target's smallest neighbour (pointer jumping). The edge count never grows, and long paths halve.
    Adjacency lists are never collected into a single row, so a high-degree node is just a skewed join key.
    """
    tables = IterationTables(edges.sparkSession, "components")
    node = col("node")
    lower = col("lower")
    root = col("root")
    current_edges = tables.save(edges.distinct())
    while True:
        parents = tables.save(
            current_edges.frame.groupBy("node").agg(F.min(lower).alias("root"))
        )
        grandparents = parents.lookup(node.alias("root"), root.alias("next"))
        joined_edges = current_edges.frame.join(parents.lookup(), "node").join(
            grandparents, "root", "left"
        )
        contracted_edges = joined_edges.groupBy(
            when(lower == root, node).otherwise(lower).alias("node"),
            coalesce("next", root).alias("lower"),
        ).agg(bool_or((lower != root) | col("next").isNotNull()).alias("moved"))
        current_edges = tables.supersede(
            current_edges, contracted_edges, moved=count_if("moved")
        )
        if not current_edges.metrics["moved"]:
            tables.drop(current_edges)
            return parents
        tables.drop(parents)
