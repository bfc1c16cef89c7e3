"""Materialize DataFrames in the shared checkpoint directory to truncate lineage and collect size statistics.

Data stored here survives executor loss. Statistics are collected during the write, with no extra
pass, and later determine whether the table can be broadcast.
"""

import tempfile
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from milepost import limits
from milepost.storage import folders

WORD_BYTES = 8

# A broadcast goes through the driver to every executor, so it must avoid a shuffle this many times its size to pay off.
BROADCAST_GAIN = 16


@dataclass(frozen=True)
class Measured:
    """A DataFrame with its row count and in-memory size in bytes. For a view, both are upper bounds."""

    frame: DataFrame
    rows: int
    size: int
    metrics: Mapping[str, Any] = field(default_factory=dict)
    is_view: bool = False

    @property
    def fits_broadcast(self) -> bool:
        """Whether the size is within the broadcast threshold."""
        return self.size <= limits.broadcast_bytes(self.frame.sparkSession)

    def view(self, frame: DataFrame, growth: int = 1) -> "Measured":
        """Propagate the size bounds to a derived DataFrame that is at most `growth` times as large."""
        return Measured(frame, self.rows * growth, self.size * growth, is_view=True)

    def renamed(self, column_mapping: dict[str, str]) -> "Measured":
        """Return a copy with renamed columns and the same statistics."""
        return replace(self, frame=self.frame.withColumnsRenamed(column_mapping))

    @cached_property
    def for_joining(self) -> "Measured":
        """The same data, checkpointed if it is a view whose size bound exceeds the broadcast threshold.

        The measured size may still be small enough to broadcast. If not, the join now reads directly
        from a shuffle, which lets AQE split skewed partitions.
        """
        return (
            checkpoint_and_measure(self.frame)
            if self.is_view and not self.fits_broadcast
            else self
        )

    def lookup(self, *columns: Column | str) -> DataFrame:
        """Return the right side of a join, hinted for broadcast if small enough and for sort-merge otherwise.

        The hint is explicit because Spark can severely underestimate the other side, for example
        when a search expands n links into n * n distances.
        """
        table = self.for_joining
        frame = table.frame.select(*columns) if columns else table.frame
        return frame.hint("broadcast" if table.fits_broadcast else "merge")

    def peer(self, *columns: Column | str, other_size: int = 0) -> DataFrame:
        """Like `lookup`, for a join whose other side is similar in size or measures `other_size` bytes.

        That side is cheap to shuffle, so broadcast only if this side is small relative to it or to the
        broadcast threshold. This keeps iterative joins from sending large tables through the driver.
        """
        return self.beside(
            max(other_size, limits.broadcast_bytes(self.frame.sparkSession)), *columns
        )

    def beside(self, other_size: int, *columns: Column | str) -> DataFrame:
        """Like `lookup`, but broadcast only if this side is small relative to the other side's `other_size` bytes."""
        table = self.for_joining
        frame = table.frame.select(*columns) if columns else table.frame
        worth_broadcasting = table.size * BROADCAST_GAIN <= other_size
        return frame.hint(
            "broadcast" if worth_broadcasting and table.fits_broadcast else "merge"
        )


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder under spark.checkpoint.dir.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="milepost-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def estimate_row_bytes(frame: DataFrame) -> Column:
    """Return an expression that estimates the in-memory size in bytes of each row of `frame`."""
    return F.expr(_struct_bytes_sql("", frame.schema, depth=0))


def checkpoint_and_measure(frame: DataFrame, **metrics: Column) -> Measured:
    """Materialize `frame` as a reliable checkpoint, computing its size and aggregate `metrics` in the same pass."""
    get_scratch_root(frame.sparkSession)
    observed_df, observation = _observe_metrics(frame, metrics)
    # toDF assigns new expression IDs, so the result can be joined to its source DataFrames without ambiguity.
    return _measured_from_observation(
        observed_df.toDF(*frame.columns).checkpoint(), observation
    )


def write_and_measure(
    frame: DataFrame, path: str, *partition_by: str, **metrics: Column
) -> Measured:
    """Write `frame` to a new Parquet table and read it back. Size and `metrics` are computed during the write."""
    observed_df, observation = _observe_metrics(frame, metrics)
    observed_df.write.parquet(path, partitionBy=list(partition_by) or None)
    return _measured_from_observation(
        frame.sparkSession.read.schema(frame.schema).parquet(path), observation
    )


def measure_stored(stored_df: DataFrame) -> Measured:
    """Measure a DataFrame that is already durable and cheap to read, without copying it."""
    row_count, size_bytes = stored_df.agg(
        count("*"), F.sum(estimate_row_bytes(stored_df))
    ).first()
    return Measured(stored_df, row_count, size_bytes or 0)


def ensure_measured(data: DataFrame | Measured) -> Measured:
    """Checkpoint and measure `data` unless it is already measured."""
    return data if isinstance(data, Measured) else checkpoint_and_measure(data)


class IterationTables:
    """Manages the intermediate Parquet tables of an iterative algorithm.

    Unlike checkpoints, they can be dropped as soon as they are superseded. They also reset Spark's
    size estimates, which otherwise multiply with every self-join until planning stalls.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, prefix)
        self._written: dict[int, tuple[Measured, str]] = {}

    def save(self, frame: DataFrame, **metrics: Column) -> Measured:
        """Write `frame` to a new table, computing its size and aggregate `metrics` in the same pass."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        table = write_and_measure(frame, path, **metrics)
        self._written[id(table)] = table, path
        return table

    def supersede(
        self, old_table: Measured, frame: DataFrame, **metrics: Column
    ) -> Measured:
        """Save `frame` as a new table, then drop `old_table`."""
        new_table = self.save(frame, **metrics)
        self.drop(old_table)
        return new_table

    def together(self, tables: Sequence[Measured]) -> DataFrame:
        """Read the union of saved tables with the same schema in a single scan."""
        paths = [self._written[id(table)][1] for table in tables]
        return self._spark.read.schema(tables[0].frame.schema).parquet(*paths)

    def drop(self, table: Measured) -> None:
        """Delete `table` if this instance wrote it; otherwise do nothing."""
        if id(table) in self._written:
            fs, hadoop_path = folders.get_filesystem_and_path(
                self._spark, self._written.pop(id(table))[1]
            )
            fs.delete(hadoop_path, True)

    def drop_all(self) -> None:
        """Delete every table that this instance wrote."""
        for table, _ in list(self._written.values()):
            self.drop(table)


def _observe_metrics(
    frame: DataFrame, metrics: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    aggregates = {
        "rows": count("*"),
        "size": F.sum(estimate_row_bytes(frame)),
        **metrics,
    }
    return (
        frame.observe(
            observation, *[expr.alias(name) for name, expr in aggregates.items()]
        ),
        observation,
    )


def _measured_from_observation(frame: DataFrame, observation: Observation) -> Measured:
    metrics = dict(observation.get)
    return Measured(frame, metrics.pop("rows"), metrics.pop("size") or 0, metrics)


def _struct_bytes_sql(prefix: str, schema: StructType, depth: int) -> str:
    """Build SQL for a struct's size: one word per field, one for the null bitmap, plus variable-length data."""
    variable_sizes = [
        _variable_bytes_sql(f"{prefix}`{column.name}`", column.dataType, depth)
        for column in schema
    ]
    return " + ".join(
        [f"{WORD_BYTES * (len(schema) + 1)}L", *filter(None, variable_sizes)]
    )


def _variable_bytes_sql(expr: str, data_type: DataType, depth: int) -> str | None:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return _struct_bytes_sql(f"{expr}.", data_type, depth)
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _variable_bytes_sql(f"map_entries({expr})", ArrayType(entry_type), depth)
    if isinstance(data_type, ArrayType):
        acc, item = f"total{depth}", f"item{depth}"
        item_size = _variable_bytes_sql(item, data_type.elementType, depth + 1) or "0"
        return f"coalesce(aggregate({expr}, 0L, ({acc}, {item}) -> {acc} + {WORD_BYTES} + {item_size}), 0)"
    return None
