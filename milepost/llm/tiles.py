"""Partition MinHash LSH buckets into tiles of bounded size and generate candidate pairs per tile.

Each bucket is hash-partitioned into blocks, and each pair of blocks is a tile that any task can process.
Nodes with the same core are already clustered together, so their blocks are never compared.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    signum,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from milepost.llm.batches import as_bytes, find_run_bounds, slice_batches
from milepost.llm.minhash import HASH_BYTES, NUM_HASHES, SimilarityConfig
from milepost.storage.scratch import Measured

# Approximate maximum number of nodes and shingles per block.
BLOCK_NODES = 512
BLOCK_SHINGLES = 1 << 20


def bucket_entries(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Explode each (node, size, signature) into one (node, size, band, bucket) row per band."""
    band_bytes = config.band_width * HASH_BYTES
    bands = [
        xxhash64(lit(i), substring("signature", i * band_bytes + 1, band_bytes))
        for i in range(config.bands)
    ]
    return nodes.select(
        "node", "size", posexplode(array(*bands)).alias("band", "bucket")
    )


def count_blocks(condition: Column) -> Column:
    """Return an aggregate expression for the number of blocks needed by a bucket's entries matching `condition`."""
    num_nodes = count_if(condition)
    num_shingles = F.sum(when(condition, col("size")))
    return least(
        num_nodes,
        ceil(greatest(num_nodes / BLOCK_NODES, num_shingles / BLOCK_SHINGLES)),
    ).cast("int")


def deal_tiles(entries: DataFrame, buckets: Measured, nodes: DataFrame) -> DataFrame:
    """Assign bucket entries to tiles and return (tile, band, side, node, core, signature).

    `buckets` has columns (bucket, outer, inner, inner_core) and `nodes` has (node, core, signature).
    A bucket has `inner` blocks for nodes in its `inner_core` and `outer` blocks for the rest. Within a
    tile, side -1 is compared with side 1, and side 0 is compared with itself.
    """
    members = entries.join(buckets.lookup(), "bucket").join(nodes, "node")
    is_inner = col("core") == col("inner_core")
    node_hash = F.hash("node")
    outer = col("outer")
    block = when(is_inner, -1 - pmod(node_hash, col("inner"))).otherwise(
        pmod(node_hash, outer)
    )
    paired_blocks = sequence(when(is_inner, 0).otherwise(-col("inner")), outer - 1)
    replicated = members.withColumn("block", block).withColumn(
        "facing", explode(paired_blocks)
    )
    return replicated.select(
        xxhash64("bucket", least("block", "facing"), greatest("block", "facing")).alias(
            "tile"
        ),
        "band",
        signum(col("block") - col("facing")).cast("int").alias("side"),
        *nodes.columns,
    )


def map_tiles(
    rows: DataFrame,
    widest_col: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to small batches of complete tiles, with each tile's rows sorted by node."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in slice_batches(batches, widest_col):
            tiles = batch["tile"].to_numpy()
            last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
            if last_tile_start or (
                buffer and buffer[-1]["tile"][0].as_py() != tiles[0]
            ):
                yield func(
                    pa.concat_batches([*buffer, batch.slice(0, last_tile_start)])
                )
                buffer = []
            buffer.append(batch.slice(last_tile_start))
        if buffer:
            yield func(pa.concat_batches(buffer))

    return (
        rows.repartition("tile")
        .sortWithinPartitions("tile", "node")
        .mapInArrow(process_partition, schema)
    )


def prune_candidate_pairs(
    rows: pa.RecordBatch, config: SimilarityConfig
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield each tile's row range and the pairs left after pruning. Pairs appear only in their first matching band."""
    signatures = np.frombuffer(
        b"".join(as_bytes(rows["signature"])), np.uint16
    ).reshape(-1, NUM_HASHES)
    band_values = config.band_values(signatures)
    bands, sides, cores = (rows[name].to_numpy() for name in ("band", "side", "core"))
    for start, end in find_run_bounds(rows["tile"].to_numpy()):
        side = sides[start:end]
        core = cores[start:end]
        band = bands[start]
        left_rows = np.flatnonzero(side <= 0)
        right_rows = np.flatnonzero(side >= 0)
        band_prefix = band_values[start:end, : band + 1]
        band_matches = band_prefix[left_rows, None] == band_prefix[right_rows]
        left, right = np.nonzero(
            band_matches[:, :, band] & ~band_matches[:, :, :band].any(axis=2)
        )
        left, right = left_rows[left], right_rows[right]
        is_candidate = ((left < right) | (side[0] != 0)) & (core[left] != core[right])
        left, right = config.prune(
            signatures[start:end], left[is_candidate], right[is_candidate]
        )
        if len(left):
            yield start, end, left, right
