"""Partition a coarsened graph's groups into buckets by simulated annealing, with a different seed per task."""

import math
import random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, max_by, posexplode, struct

from milepost.graph.tasks import apply_to_shards
from milepost.storage.scratch import Measured, checkpoint_and_measure

NUM_SEEDS = 8
MOVES_PER_GROUP = 1000
MAX_MOVES = 10_000_000


def assign_buckets_by_annealing(
    links: Measured, num_groups: int, num_buckets: int, capacity: int, attempt: int
) -> DataFrame:
    """Return (group, bucket) from the run with the most intra-bucket links, with at most `capacity` groups per bucket.

    `links` holds (group_a, group_b, count) for groups 0 to `num_groups` - 1 and must fit in a single task.
    """
    num_moves = min(MOVES_PER_GROUP * num_groups, MAX_MOVES) << attempt

    def anneal(table: pa.Table) -> list[pa.RecordBatch]:
        seed = table["seed"][0].as_py()
        rng = random.Random(seed)
        adjacency = [{} for _ in range(num_groups)]
        for a, b, count in zip(
            *[table[name].to_pylist() for name in ("group_a", "group_b", "count")]
        ):
            adjacency[a][b] = adjacency[b][a] = count
        assignments = rng.sample(
            [group % num_buckets for group in range(num_groups)], num_groups
        )
        links_to_bucket = [[0] * num_buckets for _ in range(num_groups)]
        bucket_sizes = [0] * num_buckets

        def update_counts(group: int, sign: int) -> None:
            bucket_sizes[assignments[group]] += sign
            for neighbour, count in adjacency[group].items():
                links_to_bucket[neighbour][assignments[group]] += sign * count

        for group in range(num_groups):
            update_counts(group, 1)
        # Start near the critical temperature: roughly the random variation in a group's link counts across buckets.
        initial_temperature = math.sqrt(
            sum(count**2 for neighbours in adjacency for count in neighbours.values())
            / num_groups
            / num_buckets
        )
        for step in range(num_moves):
            group, other = int(rng.random() * num_groups), int(
                rng.random() * num_groups
            )
            source = assignments[group]
            target = assignments[other] if step % 4 else step // 4 % num_buckets
            gain = links_to_bucket[group][target] - links_to_bucket[group][source]
            moves = [(group, target)]
            if bucket_sizes[target] == capacity:
                gain += (
                    links_to_bucket[other][source]
                    - links_to_bucket[other][target]
                    - 2 * adjacency[group].get(other, 0)
                )
                moves = (
                    [*moves, (other, source)] if assignments[other] == target else []
                )
            if source != target and gain >= initial_temperature * (
                1 - 0.9 * step / num_moves
            ) * math.log(1 - rng.random()):
                for moved_group, bucket in moves:
                    update_counts(moved_group, -1)
                    assignments[moved_group] = bucket
                    update_counts(moved_group, 1)
        internal_links = sum(
            links_to_bucket[group][bucket] for group, bucket in enumerate(assignments)
        )
        return [
            pa.record_batch(
                {"inside": [internal_links], "seed": [seed], "buckets": [assignments]}
            )
        ]

    seeded_links = links.frame.withColumn(
        "seed",
        explode(lit(list(range(attempt * NUM_SEEDS, (attempt + 1) * NUM_SEEDS)))),
    )
    schema = "inside bigint, seed bigint, buckets array<bigint>"
    runs = apply_to_shards(
        seeded_links.withColumn("shard", col("seed")), NUM_SEEDS, anneal, schema
    )
    best_run = checkpoint_and_measure(
        runs.agg(
            max_by("buckets", struct("inside", "seed"))
            .cast("array<int>")
            .alias("buckets")
        )
    )
    return best_run.frame.select(posexplode("buckets").alias("group", "bucket"))
