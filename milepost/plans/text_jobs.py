"""Four jobs that read route text files and write distance text files.

Each takes an input, an intermediate and an output folder, and these options:

quarantine: the path for rejected lines; defaults to `<output>_rejected`, next to the output.
fail_on_rejected: raise RejectedRowsError instead of quarantining, before anything is written.
mode: Spark's save mode for every folder that the job writes: "errorifexists", the default, or
    "overwrite" to replace an earlier run's output. All paths are validated before any work starts.

Stages run sequentially, so an error in one stops the rest and propagates to the caller.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from milepost.functions.cities import check_bucket_count
from milepost.functions.lines import LENIENT, STRICT
from milepost.graph.route_graph import RouteGraph
from milepost.operators.buckets import DEFAULT_BUCKETS, bucketed_distances
from milepost.operators.distances import compute_unordered_pair_distances
from milepost.operators.edges import build_direct_distance_stages, add_reverse_edges
from milepost.operators.hops import get_hop_stage_names, compute_staged_within_hops
from milepost.schemas import EDGE_SCHEMA
from milepost.sources.readers import (
    load_routes,
    parse_lines,
    read_lines,
    reject_negative_distances,
)
from milepost.sources.writers import ADJACENCY_TEXT, PAIRS_CSV, PAIRS_TSV
from milepost.storage import folders
from milepost.storage.scratch import checkpoint_and_measure

# Keep the neighbour stages partitioned by pair to avoid skew: grouping by origin would send all of a hub's rows to one task.
NEIGHBOR_LINES_LAYOUT = replace(ADJACENCY_TEXT, grouped_by_origin=False)
STAGE_LAYOUTS = {
    "hop1": PAIRS_TSV,
    "hop2": NEIGHBOR_LINES_LAYOUT,
    "hop3": NEIGHBOR_LINES_LAYOUT,
    "final": PAIRS_TSV,
}


@dataclass(frozen=True)
class JobOptions:
    """Options for handling rejected lines and existing output folders."""

    quarantine: str | None = None
    fail_on_rejected: bool = False
    mode: str = "errorifexists"


def get_direct_stage_folders(intermediate: str, output: str) -> dict[str, str]:
    """Return the output folder for each stage of `run_direct_distance_stages`."""
    return {
        stage: output if stage == "final" else f"{intermediate}/{stage}"
        for stage in STAGE_LAYOUTS
    }


def run_direct_distance_stages(
    spark: SparkSession,
    source: str,
    intermediate: str,
    output: str,
    options: JobOptions = JobOptions(),
) -> None:
    """Write the minimum direct distances over undirected links, along with the three intermediate tables."""
    stage_paths = get_direct_stage_folders(intermediate, output)
    quarantine = _validate_output_folders(
        spark, source, [*stage_paths.values()], options
    )
    routes = load_routes(
        parse_lines(read_lines(spark, source), LENIENT),
        quarantine,
        options.mode,
        keep_parallel=True,
    )
    stages = build_direct_distance_stages(routes)
    stages["hop2"] = stages["hop3"] = checkpoint_and_measure(stages["hop2"]).frame
    for stage, layout in STAGE_LAYOUTS.items():
        layout.write(
            stages[stage], stage_paths[stage], options.mode, sort=layout is PAIRS_TSV
        )


def run_shortest_within_hops(
    spark: SparkSession,
    source: str,
    intermediate: str,
    output: str,
    max_hops: int = 3,
    options: JobOptions = JobOptions(),
) -> None:
    """Write the shortest distances between distinct cities over at most `max_hops` legs.

    The minimum distances over exactly 1, 2, ... legs are saved as Parquet in `intermediate`/hop1, hop2, ...
    """

    def materialize_stage(stage: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        build_fn().write.mode(options.mode).parquet(f"{intermediate}/{stage}")
        return spark.read.schema(EDGE_SCHEMA).parquet(f"{intermediate}/{stage}")

    stage_paths = [f"{intermediate}/{stage}" for stage in get_hop_stage_names(max_hops)]
    quarantine = _validate_output_folders(
        spark, source, [*stage_paths, output], options
    )
    routes = load_routes(
        parse_lines(read_lines(spark, source), LENIENT), quarantine, options.mode
    )
    PAIRS_TSV.write(
        compute_staged_within_hops(routes, max_hops, materialize_stage),
        output,
        options.mode,
    )


def run_bucketed_shortest_distances(
    spark: SparkSession,
    source: str,
    intermediate: str,
    output: str,
    num_buckets: int = DEFAULT_BUCKETS,
    options: JobOptions = JobOptions(),
) -> None:
    """Write the shortest distances within each hash bucket, and the direct routes between buckets."""
    check_bucket_count(num_buckets)
    graph = _write_links(spark, source, intermediate, output, options)
    PAIRS_CSV.write(
        bucketed_distances(graph, num_buckets), output, options.mode, sort=False
    )


def run_all_pairs_distances(
    spark: SparkSession,
    source: str,
    intermediate: str,
    output: str,
    options: JobOptions = JobOptions(),
) -> None:
    """Write the exact shortest distance for every pair of connected cities.

    The search has no iteration limit, so the output is committed with converged distances or not at all.
    """
    graph = _write_links(spark, source, intermediate, output, options)
    PAIRS_CSV.write(
        add_reverse_edges(compute_unordered_pair_distances(graph)),
        output,
        options.mode,
        sort=False,
    )


def _write_links(
    spark: SparkSession,
    source: str,
    intermediate: str,
    output: str,
    options: JobOptions,
) -> RouteGraph:
    """Build the graph and write its edges for the two jobs with no hop limit, rejecting lines with negative distances."""
    quarantine = _validate_output_folders(
        spark, source, [intermediate, output], options
    )
    parsed = reject_negative_distances(parse_lines(read_lines(spark, source), STRICT))
    graph = RouteGraph.two_way(load_routes(parsed, quarantine, options.mode))
    PAIRS_CSV.write(graph.edges.frame, intermediate, options.mode)
    return graph


def _validate_output_folders(
    spark: SparkSession, source: str, output_paths: list[str], options: JobOptions
) -> str | None:
    """Validate a job's output paths and return the quarantine path, if any. The final output must be listed last."""
    quarantine = (
        None
        if options.fail_on_rejected
        else options.quarantine or f"{output_paths[-1].rstrip('/')}_rejected"
    )
    folders.validate_output_paths(
        spark,
        [*output_paths, quarantine] if quarantine else output_paths,
        options.mode,
        inputs=[source],
    )
    return quarantine
