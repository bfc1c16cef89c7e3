"""Co-locate each search request with the edges it needs.

A search never leaves its network, and searches from different sources are independent. A network whose
measured size fits in a task is therefore replicated to as many tasks as its sources can use, and searched
there with no further shuffle, regardless of route length. A larger network is never collected in one
place: it is searched with iterative joins, one slice of its sources at a time.
"""

import math
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    ceil,
    coalesce,
    col,
    explode,
    get,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from milepost import limits
from milepost.graph.in_task.shard import Shard
from milepost.graph.route_graph import RouteGraph
from milepost.graph.tasks import apply_to_networks, apply_to_shards, pack_shards
from milepost.schemas import PAIR_COLUMNS
from milepost.storage.scratch import (
    IterationTables,
    Measured,
    checkpoint_and_measure,
    estimate_row_bytes,
)

# Number of edge visits, across a network's sources, that justifies an additional replica.
VISITS_PER_COPY = 500_000

# Above this many replicas, repartition a network's edges first so that no single task writes them all.
MANY_COPIES = 32

# Assigning every edge to its network costs about as much as this many maximum-size broadcasts.
BROADCASTS_PER_PLACEMENT = 2

# A network gets one replica per max(task bytes / REQUEST_PARTS, network bytes) of request data.
REQUEST_PARTS = 16

InTaskSolver = Callable[[Shard], Iterable[pa.RecordBatch]]
JoinSolver = Callable[[Measured, DataFrame, IterationTables], DataFrame]
ResultReducer = Callable[[DataFrame], DataFrame]


def unchanged(answers: DataFrame) -> DataFrame:
    """Return all rows unchanged (the identity reducer)."""
    return answers


def execute_requests(
    graph: RouteGraph,
    requests: Measured,
    task_solver: InTaskSolver,
    join_solver: JoinSolver,
    schema: str,
    summary: ResultReducer = unchanged,
    in_slices: bool = True,
) -> DataFrame:
    """Run (source, city, ...) requests: `task_solver` on networks that fit in a task, `join_solver` on the rest.

    `summary` reduces the results for each subset of sources before they are persisted. A join solver
    that stores no intermediate routes can disable `in_slices` to process all sources at once.
    """
    spark = graph.spark
    slots = limits.task_slots(spark)
    task_bytes = limits.task_bytes(spark)
    num_replicas = max(1, min(slots, requests.rows))
    shuffle_bytes = max(graph.edges.size * num_replicas, requests.size)
    if (
        graph.edges.size <= task_bytes
        and shuffle_bytes <= BROADCASTS_PER_PLACEMENT * limits.broadcast_bytes(spark)
    ):
        # For a small graph, replicating all edges to every task is cheaper than computing which ones each needs.
        all_shards = sequence(lit(0), lit(num_replicas - 1))
        edges, requests_df = (
            table.frame.withColumn("shards", all_shards)
            for table in (graph.edges, requests)
        )
        return summary(
            _execute_in_tasks(edges, requests_df, num_replicas, task_solver, schema)
        )

    edges = graph.whole.with_network(graph.edges.frame, "origin")
    requests_df = graph.whole.with_network(
        requests.frame, size=0 if requests.is_view else requests.size
    )
    plan = _plan_replicas(graph.whole, requests_df, slots, task_bytes)
    assignments, num_shards = pack_shards(
        plan.view(plan.frame.filter("fits")), plan.metrics["copied_bytes"]
    )
    # When most networks are tiny, the assignment table is nearly as large as the data it is joined to.
    shard_lookup = assignments.beside(max(graph.edges.size, requests.size))
    small_edges = (
        edges.join(shard_lookup, "network")
        .withColumn("network_key", F.hash("network"))
        .drop("network")
    )
    if plan.metrics["most_copies"] > MANY_COPIES:
        small_edges = small_edges.repartition(num_shards, *PAIR_COLUMNS)
    # An isolated city needs no edges, so any task can handle its requests.
    fallback_shards = when(
        isnull("network"), array(F.hash("source", "city").cast("bigint"))
    )
    assigned_requests = requests_df.join(shard_lookup, "network", "left").withColumn(
        "shards", coalesce("shards", fallback_shards)
    )
    assigned_requests = assigned_requests.withColumn(
        "network_key", F.hash(coalesce("network", "source"))
    )
    num_shards = max(num_shards, math.ceil(requests.size / task_bytes))
    results = _execute_in_tasks(
        small_edges,
        assigned_requests.dropna(subset="shards").drop("network"),
        num_shards,
        task_solver,
        schema,
    )
    if not plan.metrics["large_sources"]:
        return summary(results)

    large_networks = plan.view(plan.frame.filter(~col("fits"))).lookup("network")
    edges, requests_df = (
        df.join(large_networks, "network", "left_semi").drop("network")
        for df in (edges, requests_df)
    )
    large_edges = checkpoint_and_measure(edges.repartition(*PAIR_COLUMNS))
    if not in_slices:
        return summary(results).unionByName(
            summary(
                join_solver(large_edges, requests_df, IterationTables(spark, "answers"))
            )
        )
    slices = min(
        plan.metrics["large_sources"],
        math.ceil(plan.metrics["large_routes"] / limits.state_rows(spark)),
    )
    return summary(results).unionByName(
        _execute_in_slices(
            large_edges,
            checkpoint_and_measure(requests_df).frame,
            slices,
            join_solver,
            summary,
        )
    )


def _execute_in_tasks(
    edges: DataFrame,
    requests_df: DataFrame,
    num_shards: int,
    task_solver: InTaskSolver,
    schema: str,
) -> DataFrame:
    """Run `task_solver` per shard, replicating edges to all their `shards` and hashing each request to one by source."""
    request_shard = get("shards", pmod(F.hash("source"), size("shards")))
    sharded_df = edges.withColumn("shard", explode("shards")).drop("shards")
    sharded_df = sharded_df.unionByName(
        requests_df.withColumn("shard", request_shard).drop("shards"),
        allowMissingColumns=True,
    )
    apply_fn = (
        apply_to_networks if "network_key" in sharded_df.columns else apply_to_shards
    )
    return apply_fn(
        sharded_df, num_shards, lambda table: task_solver(Shard(table)), schema
    )


def _execute_in_slices(
    edges: Measured,
    requests_df: DataFrame,
    slices: int,
    join_solver: JoinSolver,
    summary: ResultReducer,
) -> DataFrame:
    result_tables, scratch_tables = (
        IterationTables(requests_df.sparkSession, purpose)
        for purpose in ("answers", "search")
    )
    results = []
    for slice_id in range(slices):
        slice_requests = requests_df.filter(
            pmod(xxhash64("source"), lit(slices)) == slice_id
        )
        results.append(
            result_tables.save(
                summary(join_solver(edges, slice_requests, scratch_tables))
            )
        )
        scratch_tables.drop_all()
    return result_tables.together(results)


def _plan_replicas(
    graph: RouteGraph, requests_df: DataFrame, slots: int, task_bytes: int
) -> Measured:
    """Compute, per requested network, whether it `fits` in a task, its replica count (`copies`) and `bytes` per replica."""
    request_stats = requests_df.groupBy("network").agg(
        approx_count_distinct("source", rsd=0.2).alias("sources"),
        F.sum(estimate_row_bytes(requests_df)).alias("request_bytes"),
    )
    sources, fits = col("sources"), col("fits")
    edge_visits = sources.cast("double") * col("edges")
    replicas_for_compute = least(sources, edge_visits / VISITS_PER_COPY, lit(slots))
    target_request_bytes = greatest("edge_bytes", lit(task_bytes / REQUEST_PARTS))
    replicas_for_memory = greatest(
        col("request_bytes") / task_bytes,
        least(sources, col("request_bytes") / target_request_bytes),
    )
    num_replicas = ceil(greatest(replicas_for_compute, replicas_for_memory)).cast("int")
    replica_bytes = col("edge_bytes") + ceil(col("request_bytes") / num_replicas)
    plan = request_stats.join(graph.network_loads.frame.hint("merge"), "network")
    return checkpoint_and_measure(
        plan.withColumns(
            {
                "fits": col("edge_bytes") <= task_bytes,
                "copies": num_replicas,
                "bytes": replica_bytes,
            }
        ),
        copied_bytes=coalesce(F.sum(when(fits, col("copies") * col("bytes"))), lit(0)),
        most_copies=coalesce(F.max(when(fits, col("copies"))), lit(0)),
        large_sources=F.sum(when(~fits, sources)),
        large_routes=F.sum(when(~fits, edge_visits)),
    )
