"""Write WARC records to files, with one gzip member per record to support random access.

Spark's text writer passes bytes through and commits safely on any file system, but it appends a line
separator to each row. Each row therefore holds a whole file except its last byte, which is used as the separator.
"""

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from milepost.storage import folders

# File extension and last byte for each compression codec.
SUFFIXES = {"gzip": ".warc.gz", "none": ".warc"}
LAST_BYTES = {"gzip": b"\x00", "none": b"\n"}
GZIP_FORMAT = 16 + zlib.MAX_WBITS


@dataclass(frozen=True)
class WarcFileConfig:
    """Compression codec and maximum file size. A file with a single record may exceed the limit."""

    compression: str
    max_bytes: int

    def __post_init__(self):
        if self.compression not in SUFFIXES:
            raise ValueError(
                f'compression must be "gzip" or "none", not {self.compression!r}'
            )

    def rows(self, records: Iterable[bytes]) -> Iterator[dict]:
        """Pack `records` into (body) rows for `write`, preserving order and never splitting a record."""
        content = bytearray()
        for encoded in map(self._packed, records):
            if content and len(content) + len(encoded) > self.max_bytes:
                yield self._row(content)
                content = bytearray()
            content += encoded
        if content:
            yield self._row(content)

    def write(self, rows: DataFrame, output: str) -> None:
        """Write each row as a file in the new folder `output`."""
        spark = rows.sparkSession
        writer = rows.select(col("body").cast("string")).write
        writer.option("maxRecordsPerFile", 1).text(
            output, "none", lineSep=LAST_BYTES[self.compression].decode()
        )
        for name in folders.list_names(spark, output):
            part_path = f"{output}/{name}"
            folders.move(
                spark,
                part_path,
                part_path.removesuffix(".txt") + SUFFIXES[self.compression],
            )

    def _packed(self, record: bytes) -> bytes:
        return (
            zlib.compress(record, zlib.Z_BEST_SPEED, GZIP_FORMAT)
            if self.compression == "gzip"
            else record
        )

    def _row(self, content: bytearray) -> dict:
        # A gzip member ends with the most significant byte of its uncompressed size, which is nonzero
        # from 16 MiB. In that case, append an empty member so the file still ends with the separator.
        if not content.endswith(LAST_BYTES[self.compression]):
            content += self._packed(b"")
        return {"body": bytes(memoryview(content)[:-1])}
