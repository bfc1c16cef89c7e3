"""Convert legacy ARC archives to WARC 1.1, deduplicating payloads as revisit records, and read WARC files.

The first pass indexes the records. Duplicates are identified on this narrow index and joined to each
archive as a list, so the second pass converts whole archives without shuffling payloads by digest.
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from milepost.llm.arc import (
    ArcRecord,
    CorruptRecord,
    open_archive,
    parse_arc,
    read_up_to,
)
from milepost.llm.batches import SLICE_BYTES
from milepost.llm.frames import store
from milepost.llm.warc_files import WarcFileConfig

RECORD_END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE = "application/http;msgtype=response"
HTTP_HEADERS_END = re.compile(rb"\r?\n\r?\n")
URL_PUNCTUATION = "%/:=&?~#+!$,;'@()*[]"

INDEX_SCHEMA = """path string, offset long, record_id string, url string, date string, http_headers string,
    payload_bytes long, payload_digest string, is_capture boolean, problem string"""
RECORD_SCHEMA = """path string, offset long, record_id string, record_type string, url string, date string,
    refers_to string, payload_digest string, http_headers string, payload binary, intact boolean"""


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under `path` as (path, content). A task holds one file at a time, still compressed."""
    return spark.read.format("binaryFile").load(path).select("path", "content")


def convert_to_warc(
    archives: DataFrame,
    output: str,
    precedence: Column | None = None,
    min_revisit_bytes: int = 0,
    compression: str = "gzip",
    file_bytes: int = 64 << 20,
) -> DataFrame:
    """Write the (path, content) ARC `archives` as WARC files in the new folder `output` and return their index.

    A version block becomes a warcinfo record, an HTTP or DNS capture a response, and anything else a
    resource. Record ids derive from path and offset, so task retries write identical bytes. Captures with
    payloads of at least `min_revisit_bytes` are deduplicated by digest: the first keeps the payload and the
    rest become revisit records. They are ordered by `precedence`, an expression over the index that
    defaults to the date, with ties broken by path and offset. Each archive becomes one .warc.gz file with
    a gzip member per record, or one .warc file if `compression` is "none". Output larger than about
    `file_bytes` is split at record boundaries.

    Corrupt byte ranges appear in the index with a `problem`, and incomplete records are marked as
    truncated. Null or empty content yields no records, a null path is treated as empty, and payloads may
    have any length, including zero. Duplicate input rows produce duplicate output. Other columns are
    ignored. Empty input produces a folder with no records.
    """
    file_config = WarcFileConfig(compression, file_bytes)
    archives = archives.select(
        coalesce("path", lit("")).alias("path"), "content"
    ).dropna()
    index = store(
        _flat_map_files(archives, _index_rows, INDEX_SCHEMA), "arc-index"
    ).frame

    captures = index.where(
        col("is_capture") & (col("payload_bytes") >= min_revisit_bytes)
    )
    rank = (col("date") if precedence is None else precedence).alias("rank")
    first_capture = F.min(
        struct(rank, "path", "offset", "record_id", "url", "date")
    ).dropFields("rank", "path", "offset")
    digest_groups = captures.groupBy("payload_digest").agg(
        first_capture.alias("original"), count("*").alias("copies")
    )
    duplicates = captures.join(
        store(digest_groups.where("copies > 1"), "repeated-payloads").lookup(),
        "payload_digest",
    )
    duplicates = duplicates.where(
        col("record_id") != col("original.record_id")
    ).groupBy("path")
    revisits = store(
        duplicates.agg(collect_set(struct("record_id", "original")).alias("revisits")),
        "revisits",
    )

    archives_with_revisits = archives.join(revisits.lookup(), "path", "left")
    file_config.write(
        _flat_map_files(
            archives_with_revisits,
            lambda **archive: file_config.rows(_warc_records(**archive)),
            "body binary",
        ),
        output,
    )
    return index


def read_warc(files: DataFrame) -> DataFrame:
    """Parse the (path, content) WARC `files` into one row per record.

    `intact` is true if the record's SHA-1 digests match its content. `payload_digest` is base32 without
    the algorithm prefix. A revisit record has the digest of the original payload and an empty `payload`.
    Raises if a file is not a sequence of WARC records.
    """
    return _flat_map_files(
        files.select("path", "content").dropna(subset="content"),
        _record_rows,
        RECORD_SCHEMA,
    )


def _flat_map_files(
    files: DataFrame, map_fn: Callable[..., Iterable[dict]], schema: str
) -> DataFrame:
    """Call `map_fn` with each file's columns as keyword arguments and emit its rows in size-bounded batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_size = [], 0
        for batch in batches:
            for row_index in range(batch.num_rows):
                for row in map_fn(**batch.slice(row_index, 1).to_pylist()[0]):
                    rows.append(row)
                    buffered_size += sum(
                        len(value)
                        for value in row.values()
                        if isinstance(value, (str, bytes))
                    )
                    if buffered_size >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_size = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return files.mapInArrow(map_batches, schema)


def _index_rows(path: str, content: bytes) -> Iterator[dict]:
    for record in parse_arc(content):
        if isinstance(record, CorruptRecord):
            yield {"path": path, "is_capture": False, **record._asdict()}
            continue
        http_headers, payload = _split_http(record.content)
        yield {
            "path": path,
            "offset": record.offset,
            "record_id": _record_id(path, record),
            "url": quote(record.url, URL_PUNCTUATION),
            "date": record.date,
            "http_headers": http_headers.decode("latin-1"),
            "payload_bytes": len(payload),
            "payload_digest": _digest(payload),
            "is_capture": not record.is_version_block and not record.truncated,
            "problem": "cut short" if record.truncated else None,
        }


def _warc_records(
    path: str, content: bytes, revisits: list[dict] | None
) -> Iterator[bytes]:
    originals = {
        revisit["record_id"]: revisit["original"] for revisit in revisits or []
    }
    warcinfo_id = None
    for record in parse_arc(content):
        if isinstance(record, CorruptRecord):
            continue
        record_id = _record_id(path, record)
        if record.is_version_block:
            fields, block, warcinfo_id = *_build_warcinfo(record), record_id
        else:
            fields, block = _build_capture(record, originals.get(record_id))
            fields["WARC-Warcinfo-ID"] = warcinfo_id
        fields |= {
            "WARC-Record-ID": record_id,
            "WARC-Date": record.date,
            "WARC-Block-Digest": f"sha1:{_digest(block)}",
            "Content-Length": len(block),
        }
        header_lines = "".join(
            f"{name}: {value}\r\n"
            for name, value in fields.items()
            if value is not None
        )
        yield f"WARC/1.1\r\n{header_lines}\r\n".encode() + block + RECORD_END


def _build_warcinfo(record: ArcRecord) -> tuple[dict, bytes]:
    version, _, origin = (
        record.content.splitlines()[0].decode(errors="replace").split(" ", 2)
    )
    source = quote(record.url.removeprefix("filedesc://"), URL_PUNCTUATION)
    metadata = f"format: WARC File Format 1.1\r\ndescription: converted from ARC {version} file {source}\r\n"
    fields = {"WARC-Type": "warcinfo", "Content-Type": "application/warc-fields"}
    return fields, f"{metadata}operator: {origin}\r\n".encode()


def _build_capture(record: ArcRecord, original: dict | None) -> tuple[dict, bytes]:
    http_headers, payload = _split_http(record.content)
    media_type = (
        record.media_type if "/" in record.media_type else "application/octet-stream"
    )
    fields = {
        "WARC-Type": (
            "response" if http_headers or record.url.startswith("dns:") else "resource"
        ),
        "WARC-Target-URI": quote(record.url, URL_PUNCTUATION),
        "WARC-IP-Address": (
            None if record.address in ("", "-", "0", "0.0.0.0") else record.address
        ),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "WARC-Truncated": "unspecified" if record.truncated else None,
        "Content-Type": HTTP_RESPONSE if http_headers else media_type,
    }
    if original is None:
        return fields, record.content
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
    }
    return fields | revisit_fields, http_headers


def _record_rows(path: str, content: bytes) -> Iterator[dict]:
    stream, offset = open_archive(content), 0
    while version_line := stream.readline():
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
        block = read_up_to(stream, int(fields.get("content-length", 0)))
        if (
            not version_line.startswith(b"WARC/")
            or stream.read(len(RECORD_END)) != RECORD_END
        ):
            raise ValueError(f"{path} has no whole WARC record at offset {offset}")

        is_http = fields.get("content-type", "").startswith("application/http")
        http_headers, payload = _split_http(block) if is_http else (b"", block)
        to_verify = (
            {"block": block}
            if fields.get("warc-type") == "revisit"
            else {"block": block, "payload": payload}
        )
        digest_checks = [
            (fields.get(f"warc-{name}-digest", ""), data)
            for name, data in to_verify.items()
        ]
        yield {
            "path": path,
            "offset": offset,
            "record_id": fields.get("warc-record-id"),
            "record_type": fields.get("warc-type"),
            "url": fields.get("warc-target-uri"),
            "date": fields.get("warc-date"),
            "refers_to": fields.get("warc-refers-to"),
            "payload_digest": fields.get("warc-payload-digest", "").partition(":")[2]
            or None,
            "http_headers": http_headers.decode("latin-1"),
            "payload": payload,
            "intact": all(
                expected == f"sha1:{_digest(data)}"
                for expected, data in digest_checks
                if expected.startswith("sha1:")
            ),
        }
        offset = stream.tell()


def _split_http(content: bytes) -> tuple[bytes, bytes]:
    """Split content into HTTP headers (including the blank line) and payload. Non-HTTP content has empty headers."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    separator = HTTP_HEADERS_END.search(content)
    return (
        (content[: separator.end()], content[separator.end() :])
        if separator
        else (content, b"")
    )


def _record_id(path: str, record: ArcRecord) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{path} {record.offset} {record.date} {record.url}').urn}>"


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()
