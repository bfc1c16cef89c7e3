"""Connected components (networks) by graph contraction."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from milepost import limits
from milepost.graph.in_task.arrays import OUTPUT_ROWS
from milepost.graph.in_task.merges import network_labels
from milepost.graph.tasks import apply_to_shards
from milepost.schemas import ENDPOINT_COLUMNS
from milepost.storage.scratch import IterationTables, Measured, checkpoint_and_measure


def label_networks(links: Measured) -> Measured:
    """Return (city, label) for each city in the (city_a, city_b) links. Connected cities share a label.

    Each iteration merges neighbouring cities into groups and keeps only the links between groups, which
    shrinks every component by a constant factor, even long chains. Once the measured size of the links
    fits in a task, they are contracted one last time and the remainder is labelled in a single task.
    The labels are then propagated back to the original cities.
    """
    spark = links.frame.sparkSession
    tables = IterationTables(spark, "networks")
    levels: list[Measured] = []
    while links.size > limits.task_bytes(spark):
        initial_groups = tables.save(_choose_groups(links.frame, seed=len(levels)))
        levels.append(
            tables.supersede(
                initial_groups,
                apply_labels(
                    initial_groups.frame, "label", initial_groups, Measured.peer
                ),
            )
        )
        links = tables.supersede(links, _contract_links(links.frame, levels[-1]))
    levels.append(checkpoint_and_measure(_choose_groups(links.frame, seed=len(levels))))
    labels = levels[-1].view(_finish(_contract_links(links.frame, levels[-1])))
    for groups in reversed(levels):
        labels = checkpoint_and_measure(
            apply_labels(groups.frame, "label", labels, Measured.peer)
        )
        tables.drop(groups)
    tables.drop(links)
    return labels


def apply_labels(
    df: DataFrame,
    column: str,
    labels: Measured,
    join_side: Callable[..., DataFrame] = Measured.lookup,
) -> DataFrame:
    """Map `column` through the (city, label) table, joined via `join_side`. Unmatched values are unchanged."""
    mapping_df = join_side(
        labels, col("city").alias(column), col("label").alias("new_label")
    )
    relabelled_df = df.join(mapping_df, column, "left").withColumn(
        column, coalesce("new_label", column)
    )
    return relabelled_df.select(df.columns)


def _choose_groups(links: DataFrame, seed: int) -> DataFrame:
    """Label each city with whichever of itself and its neighbours has the lowest seeded hash."""
    min_endpoint = least(
        *[
            struct(xxhash64(lit(seed), c).alias("draw"), col(c).alias("name"))
            for c in ENDPOINT_COLUMNS
        ]
    )
    endpoints = links.select(
        explode(array(*ENDPOINT_COLUMNS)).alias("city"), min_endpoint.alias("first")
    )
    return endpoints.groupBy("city").agg(F.min("first")["name"].alias("label"))


def _contract_links(links: DataFrame, groups: Measured) -> DataFrame:
    relabelled = links.select(ENDPOINT_COLUMNS)
    for endpoint in ENDPOINT_COLUMNS:
        relabelled = apply_labels(relabelled, endpoint, groups, Measured.peer)
    cross_group = relabelled.filter(col("city_a") != col("city_b"))
    return cross_group.select(
        least(*ENDPOINT_COLUMNS).alias("city_a"),
        greatest(*ENDPOINT_COLUMNS).alias("city_b"),
    ).distinct()


def _finish(links: DataFrame) -> DataFrame:
    def label_shard(table: pa.Table) -> list[pa.RecordBatch]:
        return network_labels(table).to_batches(OUTPUT_ROWS)

    return apply_to_shards(
        links.withColumn("shard", lit(0)), 1, label_shard, "city string, label string"
    )
