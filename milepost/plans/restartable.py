"""Long-running jobs that checkpoint each stage, so that a new run resumes where the last one stopped.

A checkpoint folder is valid for a single input: use a new one when the edges change. `max_stages` makes
a run raise JobPaused after that many new stages, so a job can be split across time windows. The output
is a Parquet table that is published to its final path only when it is complete.
"""

from collections.abc import Callable
from functools import cache, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from milepost.graph.route_graph import RouteGraph
from milepost.operators.distances import compute_walk_distances
from milepost.operators.edges import (
    LINK_TO_EDGE_COLUMNS,
    EDGE_TO_LINK_COLUMNS,
    add_reverse_edges,
)
from milepost.operators.hops import compute_staged_within_hops
from milepost.schemas import EDGE_SCHEMA, PAIR_COLUMNS
from milepost.storage import folders
from milepost.storage.scratch import measure_stored
from milepost.storage.stored_table import VersionedTable


class JobPaused(Exception):
    """Raised when a run reaches its `max_stages` limit. Rerun the job to resume."""


class JobProgress:
    """Tracks the completed stages of a job. A partially written stage does not count as completed."""

    def __init__(self, spark: SparkSession, path: str, max_stages: int | None = None):
        self._spark = spark
        self._path = path
        self._max_stages = max_stages
        self._built = 0

    def stage(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Return a stage's checkpointed edges, building them first unless an earlier run completed the stage."""
        table = VersionedTable(
            self._spark, f"{self._path}/{name}", EDGE_SCHEMA, PAIR_COLUMNS
        )
        if not table.version:
            if self._built == self._max_stages:
                raise JobPaused(f"stopped before {name}")
            table.replace(build_fn())
            self._built += 1
        return table.read()


def run_within_hops(
    edges: DataFrame,
    checkpoint_path: str,
    output: str,
    max_hops: int = 3,
    max_stages: int | None = None,
) -> None:
    """Write the shortest distances within `max_hops` legs, with one stage per hop count."""
    spark = edges.sparkSession
    folders.require_paths_absent(spark, output)
    distances = compute_staged_within_hops(
        edges, max_hops, JobProgress(spark, checkpoint_path, max_stages).stage
    )
    folders.publish(spark, output, distances.write.parquet)


def run_all_pairs(
    edges: DataFrame,
    checkpoint_path: str,
    output: str,
    slices: int = 16,
    max_stages: int | None = None,
) -> None:
    """Write all-pairs shortest distances, including round trips.

    The first stage checkpoints the links. Each later stage searches from one of `slices` hash partitions of
    the cities, so checkpointed distances are final and are not read again until the output is written.
    """
    if slices < 1:
        raise ValueError(f"slices must be at least 1, not {slices}")
    spark = edges.sparkSession
    folders.require_paths_absent(spark, output)
    run_stage = JobProgress(spark, checkpoint_path, max_stages).stage
    links = run_stage(
        "links",
        lambda: RouteGraph.two_way(edges).links.frame.withColumnsRenamed(
            LINK_TO_EDGE_COLUMNS
        ),
    )
    get_graph = cache(
        lambda: RouteGraph.of_links(
            measure_stored(links.withColumnsRenamed(EDGE_TO_LINK_COLUMNS))
        )
    )

    def search_slice(slice_index: int) -> DataFrame:
        all_edges = get_graph().edges
        first_legs = all_edges.frame.filter(
            pmod(xxhash64("origin"), lit(slices)) == slice_index
        )
        return compute_walk_distances(get_graph(), all_edges.view(first_legs)).filter(
            col("origin") <= col("dest")
        )

    slice_results = [
        run_stage(
            f"slice-{slice_index + 1}-of-{slices}", partial(search_slice, slice_index)
        )
        for slice_index in range(slices)
    ]
    folders.publish(
        spark,
        output,
        add_reverse_edges(reduce(DataFrame.unionByName, slice_results)).write.parquet,
    )
