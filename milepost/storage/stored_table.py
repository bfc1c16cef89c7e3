"""A versioned, partitioned Parquet table with atomic commits."""

import json
import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from milepost.schemas import create_empty_df
from milepost.storage import folders
from milepost.storage.scratch import (
    Measured,
    checkpoint_and_measure,
    estimate_row_bytes,
    write_and_measure,
)

# A merge writes only changed rows. When a partition exceeds this many layers, its newest layers are compacted into one.
MAX_LAYERS = 8


class Layer(NamedTuple):
    """One write's data in one partition, with the count and size of the keys it overwrites across all partitions."""

    folder: str
    file_bytes: int
    overwritten_rows: int
    overwritten_bytes: int


PartitionLayers = Mapping[str, list[Layer]]


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot that lists the layers of each partition, oldest first."""

    number: int = 0
    batch: int | None = None
    partitions: PartitionLayers = field(default_factory=dict)


class VersionedTable:
    """A single-writer, merge-on-read table with one row per `key`.

    Each write goes to a new folder and becomes visible only once a small version file references it.
    A failed write therefore leaves the table unchanged, and earlier versions stay readable.
    Pass an increasing `batch_id` to make writes idempotent: batches already applied are skipped.

    `partition` is an integer expression over the key. It should have at most a few thousand values and must
    not change during the table's lifetime. A merge reads and rewrites only the partitions containing its keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: list[str],
        partition: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self._schema = schema
        self._key = key
        self._is_partitioned = partition is not None
        self._partition = (partition if self._is_partitioned else lit(0)).cast("bigint")
        self._empty = create_empty_df(spark, schema)
        version_files = folders.list_names(spark, f"{path}/versions")
        self._head = self._load(
            int(version_files[-1].removesuffix(".json")) if version_files else 0
        )

    @property
    def version(self) -> int:
        """The number of commits so far; 0 if the table has never been written."""
        return self._head.number

    def has_applied(self, batch_id: int | None) -> bool:
        """Return whether `batch_id` or a later batch has already been committed."""
        return (
            batch_id is not None
            and self._head.batch is not None
            and batch_id <= self._head.batch
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of `version`, which defaults to the current version."""
        return self._rows(
            (self._head if version is None else self._load(version)).partitions
        )

    def beside(self, rows: DataFrame) -> DataFrame:
        """Left join `rows` to the table by key, adding the matching row as a `stored` struct (null if unmatched)."""
        stored_df = self._empty
        if self._head.partitions:
            incoming = checkpoint_and_measure(rows, parts=collect_set(self._partition))
            names = {
                f"part={part}" for part in incoming.metrics["parts"]
            } & self._head.partitions.keys()
            rows = incoming.frame
            stored_df = self._rows(
                {name: self._head.partitions[name] for name in names}
            )
            if incoming.fits_broadcast:
                stored_df = stored_df.join(
                    incoming.lookup(*self._key), self._key, "left_semi"
                )
        return rows.join(
            stored_df.select(*self._key, struct(self._empty.columns).alias("stored")),
            self._key,
            "left",
        )

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the entire table with `rows`."""
        if not self.has_applied(batch_id):
            self._commit(
                self._write(
                    rows.withColumns({"deleted": lit(False), "inserted": lit(True)})
                ),
                batch_id,
            )

    def merge(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Upsert `changes`, which must have one row per key.

        Two boolean columns are optional. `deleted` marks the key for deletion. `inserted` is the caller's
        guarantee that the key is not in the table, so later reads can skip looking for an older row.
        """
        if self.has_applied(batch_id):
            return
        default_flags = {
            name: lit(False)
            for name in ("deleted", "inserted")
            if name not in changes.columns
        }
        changes = changes.withColumns(default_flags)
        if not self._head.partitions:
            return self.replace(changes.filter(~col("deleted")), batch_id)
        self._commit(
            self._folded(
                _merge_partition_layers(self._head.partitions, self._write(changes))
            ),
            batch_id,
        )

    def unused_folders(self) -> list[str]:
        """List the data folders left by earlier versions or failed writes, for a retention job to delete."""
        referenced = set(self._folders(self._head.partitions))
        data_dirs = [
            f"{self.path}/data/{name}"
            for name in folders.list_names(self.spark, f"{self.path}/data")
        ]
        unused = []
        for data_dir in data_dirs:
            paths = [
                f"{data_dir}/{name}"
                for name in folders.list_names(self.spark, data_dir)
            ]
            unused += (
                [data_dir]
                if referenced.isdisjoint(paths)
                else [path for path in paths if path not in referenced]
            )
        return unused

    def _folded(self, partitions: PartitionLayers) -> PartitionLayers:
        """Compact the newest layers of partitions that exceed MAX_LAYERS, stopping at the first much larger layer.

        A large layer is therefore rewritten only once the newer layers add up to half its size.
        """
        retained, to_compact = dict(partitions), {}
        for name, layers in partitions.items():
            if len(layers) > MAX_LAYERS:
                start = len(layers) - 2
                while start and layers[start - 1].file_bytes <= 2 * sum(
                    layer.file_bytes for layer in layers[start:]
                ):
                    start -= 1
                retained[name], to_compact[name] = layers[:start], layers[start:]
        if not to_compact:
            return partitions
        latest = max_by(struct(*self._empty.columns, "deleted"), "layer").alias(
            "latest"
        )
        df = (
            self._layers(to_compact)
            .groupBy(self._key)
            .agg(latest, min_by("inserted", "layer").alias("inserted"))
        )
        is_base_layer = concat(lit("part="), self._partition).isin(
            [name for name in to_compact if not retained[name]]
        )
        df = df.select("latest.*", (col("inserted") | is_base_layer).alias("inserted"))
        return _merge_partition_layers(
            retained, self._write(df.filter("NOT (deleted AND inserted)"))
        )

    def _write(self, changes: DataFrame) -> PartitionLayers:
        df = changes.select(*self._empty.columns, "deleted", "inserted")
        df = df.withColumns(
            {"layer": lit(self.version + 1).cast("bigint"), "part": self._partition}
        )
        folder = f"{self.version + 1:010d}-{uuid.uuid4().hex}"
        is_overwrite = ~col("inserted")
        metrics = write_and_measure(
            df.hint("rebalance", "part") if self._is_partitioned else df,
            f"{self.path}/data/{folder}",
            "part",
            keys=count_if(is_overwrite),
            key_bytes=coalesce(
                F.sum(when(is_overwrite, estimate_row_bytes(df.select(self._key)))),
                lit(0),
            ),
        ).metrics
        sizes = folders.get_folder_sizes(self.spark, f"{self.path}/data/{folder}")
        return {
            name: [Layer(folder, size, metrics["keys"], metrics["key_bytes"])]
            for name, size in sizes.items()
        }

    def _rows(self, partitions: PartitionLayers) -> DataFrame:
        """Read all layers, excluding tombstones and rows that a later layer updates or deletes."""
        if not partitions:
            return self._empty
        df = self._layers(partitions).filter(~col("deleted"))
        deltas = {
            name: [layer for layer in layers[1:] if layer.overwritten_rows]
            for name, layers in partitions.items()
        }
        if writes := {
            layer.folder: layer for layers in deltas.values() for layer in layers
        }.values():
            latest_df = (
                self._layers(deltas)
                .filter(~col("inserted"))
                .groupBy(self._key)
                .agg(F.max("layer").alias("last"))
            )
            bounds = sum(layer.overwritten_rows for layer in writes), sum(
                layer.overwritten_bytes for layer in writes
            )
            df = df.join(
                Measured(latest_df, *bounds, is_view=True).lookup(), self._key, "left"
            )
            df = df.filter(col("layer") >= coalesce("last", "layer"))
        return df.select(self._empty.columns)

    def _layers(self, partitions: PartitionLayers) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self._schema}, deleted boolean, inserted boolean, layer bigint"
        )
        return reader.parquet(*self._folders(partitions))

    def _folders(self, partitions: PartitionLayers) -> list[str]:
        return [
            f"{self.path}/data/{layer.folder}/{name}"
            for name, layers in partitions.items()
            for layer in layers
        ]

    def _commit(self, partitions: PartitionLayers, batch_id: int | None) -> None:
        version = TableVersion(
            self.version + 1,
            self._head.batch if batch_id is None else batch_id,
            partitions,
        )
        text = json.dumps(asdict(version))
        path = self._version_file(version.number)
        folders.publish(
            self.spark,
            path,
            lambda staging_path: folders.write_text_file(
                self.spark, staging_path, text
            ),
        )
        self._head = version

    def _load(self, version: int) -> TableVersion:
        if version == 0:
            return TableVersion()
        manifest = json.loads(
            folders.read_text_file(self.spark, self._version_file(version))
        )
        partitions = {
            name: [Layer(*layer) for layer in layers]
            for name, layers in manifest["partitions"].items()
        }
        return TableVersion(version, manifest["batch"], partitions)

    def _version_file(self, version: int) -> str:
        return f"{self.path}/versions/{version:010d}.json"


def _merge_partition_layers(
    lower: PartitionLayers, upper: PartitionLayers
) -> PartitionLayers:
    merged = {
        name: [*lower.get(name, []), *upper.get(name, [])]
        for name in sorted({*lower, *upper})
    }
    return {name: layers for name, layers in merged.items() if layers}
