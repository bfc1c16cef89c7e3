"""Parser for legacy ARC web archives, versions 1 and 2."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO, NamedTuple

# The fields of a record's header line, by format version.
HEADER_FIELDS = {
    1: ("url", "address", "date", "media_type", "length"),
    2: (
        "url",
        "address",
        "date",
        "media_type",
        "status",
        "checksum",
        "location",
        "offset",
        "file_name",
        "length",
    ),
}
VERSION_LINE = re.compile(rb"([12]) \d+ ")
READ_BYTES = 8 << 20


class ArcRecord(NamedTuple):
    """A record at `offset` in the uncompressed archive. `date` is in ISO 8601, UTC."""

    offset: int
    url: str
    address: str
    date: str
    media_type: str
    content: bytes
    truncated: bool

    @property
    def is_version_block(self) -> bool:
        """Whether this record contains archive metadata rather than a capture."""
        return (
            self.url.startswith("filedesc:")
            and VERSION_LINE.match(self.content) is not None
        )


class CorruptRecord(NamedTuple):
    """An unreadable section of the archive, starting at `offset`."""

    offset: int
    problem: str


def open_archive(content: bytes) -> BinaryIO:
    """Open `content` as a binary stream, decompressing on read if it is gzipped."""
    return (
        gzip.GzipFile(fileobj=io.BytesIO(content))
        if content.startswith(b"\x1f\x8b")
        else io.BytesIO(content)
    )


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, so an incorrect declared length cannot cause a huge allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def parse_arc(content: bytes) -> Iterator[ArcRecord | CorruptRecord]:
    """Yield the records of an ARC file. Each version block sets the header layout for subsequent records.

    Record bodies are read by their declared length and never scanned for delimiters. After an invalid
    header line, parsing resumes at the next valid one.
    """
    stream = open_archive(content)
    version = None
    resyncing = False
    offset = 0
    try:
        while line := stream.readline():
            if header := _parse_header(line, version):
                body = read_up_to(stream, header["length"])
                fields = [
                    header[name] for name in ("url", "address", "date", "media_type")
                ]
                record = ArcRecord(offset, *fields, body, len(body) < header["length"])
                version, resyncing = (
                    int(body[:1]) if record.is_version_block else version
                ), False
                yield record
            elif line.strip() and not resyncing:
                resyncing = True
                yield CorruptRecord(offset, "not a record header")
            offset = stream.tell()
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield CorruptRecord(offset, "broken compression")


def _parse_header(line: bytes, version: int | None) -> dict | None:
    """Parse a header line, or return None. Splits from the right because old crawlers left spaces in URLs."""
    text = line.decode(errors="replace").rstrip("\r\n")
    for candidate_version in (
        (2, 1) if version is None or text.startswith("filedesc:") else (version,)
    ):
        field_names = HEADER_FIELDS[candidate_version]
        header = dict(zip(field_names, text.rsplit(" ", len(field_names) - 1)))
        if re.fullmatch("[0-9]{1,18}", header.get("length", "")) and (
            date := _to_iso_date(header["date"])
        ):
            return header | {"date": date, "length": int(header["length"])}
    return None


def _to_iso_date(digits: str) -> str | None:
    """Convert YYYYMMDDhhmmss to ISO 8601, or return None. Some archives omit seconds or add fractional seconds."""
    if not re.fullmatch("[0-9]{12}([0-9]{2,5})?", digits):
        return None
    try:
        return f"{datetime.fromisoformat(f'{digits[:8]}T{digits[8:14]}').isoformat()}Z"
    except ValueError:
        return None
