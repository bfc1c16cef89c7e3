"""Hash sharding with a fixed number of virtual slots.

A record's key always hashes to the same one of several thousand slots. A small persisted map assigns
slots to shards by byte size. Rebalancing updates that map, so only records in reassigned slots move.
"""

import heapq
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

from milepost.llm.frames import unique_column_name, text_or_empty
from milepost.storage import folders

RECORD_OVERHEAD = 16
MAX_SLOTS = 1 << 20


def record_size() -> Column:
    """Return the UTF-8 byte length of `text` (0 for null) plus a fixed per-record overhead."""
    return octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD


class SlotMap:
    """A versioned slot-to-shard map stored under `path`. Earlier versions remain readable.

    Records are hashed by the `key` columns. The default key combines ID and text, so neither duplicate
    texts nor null IDs cause skew. Nulls hash like any other value, and a very long text only increases
    its slot's size. Exact duplicate rows share a slot but get distinct positions. Ties go to the
    lowest slot and shard number. Empty input produces a valid map and no rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        slots: int = 8192,
        key: Sequence[str] = ("doc_id", "text"),
    ):
        if not 1 <= slots <= MAX_SLOTS:
            raise ValueError(f"slots must be between 1 and {MAX_SLOTS}, not {slots}")
        self.spark = spark
        self.path = path
        self.slots = slots
        self.key = key

    @property
    def version(self) -> int:
        """The latest version number, starting at 1, or 0 if no version exists."""
        return max(
            (
                int(name.removeprefix("v"))
                for name in folders.list_names(self.spark, self.path)
            ),
            default=0,
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read (virtual_slot, shard, bytes) for `version`, defaulting to the latest."""
        reader = self.spark.read.schema("virtual_slot long, shard long, bytes long")
        return reader.parquet(f"{self.path}/v{version or self.version}")

    def rebalance(
        self, docs: DataFrame, num_shards: int, tolerance: float = 0.01
    ) -> int:
        """Write a new version that balances `docs` by size across `num_shards` shards, and return its number.

        Slots keep their assignment unless their shard was removed or shard sizes differ by more than
        `tolerance` times the mean.
        """
        if not 1 <= num_shards <= self.slots:
            raise ValueError(
                f"shards must be between 1 and {self.slots}, not {num_shards}"
            )
        latest = self.version
        sizes = self._per_slot(docs, F.sum(record_size()))
        assignments = rebalance_slots(
            sizes,
            self._owners(latest) if latest else [None] * self.slots,
            num_shards,
            tolerance,
        )
        table = self._slot_table(shard=assignments, bytes=sizes)
        folders.publish(
            self.spark, f"{self.path}/v{latest + 1}", table.coalesce(1).write.parquet
        )
        return latest + 1

    def moves(self, since: int) -> DataFrame:
        """Return (virtual_slot, old_shard, shard, bytes) for slots reassigned after version `since`."""
        old_map = self.read(since).select(
            "virtual_slot", col("shard").alias("old_shard")
        )
        return old_map.join(self.read(), "virtual_slot").filter(
            col("old_shard") != col("shard")
        )

    def assign(self, docs: DataFrame, version: int | None = None) -> DataFrame:
        """Add or overwrite the `virtual_slot` and `shard` columns without a shuffle."""
        assignments = self._slot_table(
            shard=pa.array(self._owners(version), pa.int32())
        )
        return (
            docs.withColumn("virtual_slot", self._slot())
            .drop("shard")
            .join(broadcast(assignments), "virtual_slot")
        )

    def lay_out(self, docs: DataFrame, version: int | None = None) -> DataFrame:
        """Apply `assign`, then add or overwrite `position`, a contiguous zero-based row index within each shard.

        Slots are laid out consecutively within a shard, so rows are sorted per slot rather than per shard.
        """
        shard_counts, slot_offsets = Counter(), []
        for shard, row_count in zip(
            self._owners(version), self._per_slot(docs, count("*"))
        ):
            slot_offsets.append(shard_counts[shard])
            shard_counts[shard] += row_count
        offset_col = unique_column_name(docs, "first")
        hash_col = unique_column_name(docs, "draw")
        assigned = self.assign(docs, version).withColumn(hash_col, xxhash64(*self.key))
        assigned = assigned.join(
            broadcast(self._slot_table(**{offset_col: slot_offsets})), "virtual_slot"
        )
        rank = row_number().over(Window.partitionBy("virtual_slot").orderBy(hash_col))
        return assigned.withColumn("position", col(offset_col) + rank - 1).drop(
            offset_col, hash_col
        )

    def write(self, docs: DataFrame, path: str, since: int | None = None) -> None:
        """Write a new Parquet table partitioned by shard. With `since`, write only rows moved after that version."""
        assigned = self.assign(docs)
        if since is not None:
            assigned = assigned.join(
                broadcast(self.moves(since)), "virtual_slot", "left_semi"
            )
        assigned.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)

    def _slot(self) -> Column:
        return pmod(xxhash64(*self.key), lit(self.slots))

    def _per_slot(self, docs: DataFrame, agg_expr: Column) -> list[int]:
        totals = dict(docs.groupBy(self._slot()).agg(agg_expr).collect())
        return [totals.get(slot, 0) for slot in range(self.slots)]

    def _owners(self, version: int | None) -> list[int]:
        rows = sorted(self.read(version).collect())
        if len(rows) != self.slots:
            raise ValueError(
                f"the map at {self.path} has {len(rows)} slots, not {self.slots}"
            )
        return [row.shard for row in rows]

    def _slot_table(self, **columns: Sequence[int]) -> DataFrame:
        return self.spark.createDataFrame(
            pa.table({"virtual_slot": range(self.slots), **columns})
        )


def rebalance_slots(
    sizes: Sequence[int],
    assignments: Sequence[int | None],
    num_shards: int,
    tolerance: float,
) -> list[int]:
    """Return the shard for each slot, starting from `assignments` and keeping data movement low."""
    shard_slots: list[list[tuple[int, int]]] = [[] for _ in range(num_shards)]
    assignments = [
        shard if shard is not None and shard < num_shards else None
        for shard in assignments
    ]
    slots_by_size = sorted((size, slot) for slot, size in enumerate(sizes) if size)
    for size, slot in slots_by_size:
        if assignments[slot] is not None:
            shard_slots[assignments[slot]].append((size, slot))

    # Place unassigned slots on the least-loaded shard, largest slot first.
    load_heap = sorted(
        (sum(size for size, _ in slots), shard)
        for shard, slots in enumerate(shard_slots)
    )
    for size, slot in sorted(slots_by_size, key=lambda entry: -entry[0]):
        if assignments[slot] is None:
            load, assignments[slot] = load_heap[0]
            heapq.heapreplace(load_heap, (load + size, assignments[slot]))
            insort(shard_slots[assignments[slot]], (size, slot))

    # Move slots from the most- to the least-loaded shard, aiming for half their load difference each time.
    loads = sorted(load_heap)
    max_gap = tolerance * sum(sizes) / num_shards
    while (gap := loads[-1][0] - loads[0][0]) > max_gap:
        load, source = loads.pop()
        if shard_slots[source][0][0] < gap:
            size, slot = shard_slots[source].pop(
                max(bisect_left(shard_slots[source], (gap // 2 + 1,)) - 1, 0)
            )
            min_load, assignments[slot] = loads.pop(0)
            insort(shard_slots[assignments[slot]], (size, slot))
            insort(loads, (min_load + size, assignments[slot]))
            insort(loads, (load - size, source))
    return [
        slot % num_shards if shard is None else shard
        for slot, shard in enumerate(assignments)
    ]
