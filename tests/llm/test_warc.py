"""The archives here, the damaged ones too, are made up for the tests."""

import base64
import gzip
import hashlib
import zlib

import pytest
from pyspark.sql.functions import lit

from milepost.llm.arc import CorruptRecord, parse_arc
from milepost.llm.warc import read_archive_files, convert_to_warc, read_warc
from tests.samples import frame

FILES_SCHEMA = "path string, content binary"
HTTP_RESPONSE_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
FAKE_HEADER_PAYLOAD = (
    b"\nhttp://fake.example/ 192.0.2.9 19990101000000 text/html 3\r\n\r\nWARC/1.1\r\n"
    + bytes(range(256))
)


def build_arc_record(
    version, url, content, date="19961104142103", media_type="text/html"
):
    v2_fields = " 200 - - 0 test.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.7 {date} {media_type}{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
    )


def build_arc_archive(version, *captures):
    version_block = build_arc_record(
        version,
        "filedesc://test.arc",
        f"{version} 0 Test Crawler\nURL IP-address and so on\n".encode(),
    )
    return [
        version_block,
        *[build_arc_record(version, *capture) for capture in captures],
    ]


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def iter_gzip_members(content):
    while content:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        yield decompressor.decompress(content)
        assert decompressor.eof
        content = decompressor.unused_data


def test_parse_arc_uses_version_blocks_and_content_lengths():
    captures = [
        (
            "http://a.example/two words 1 2 3 4 5",
            HTTP_RESPONSE_HEADER + FAKE_HEADER_PAYLOAD,
        ),
        ("dns:a.example", b"", "199611041421"),
    ]
    raw_records = build_arc_archive(2, *captures) + build_arc_archive(1, *captures)
    for content in (b"".join(raw_records), b"".join(map(gzip.compress, raw_records))):
        records = list(parse_arc(content))
        assert [
            (record.url, record.content) for record in records[1:3] + records[4:]
        ] == [c[:2] for c in captures] * 2
        assert [record.date for record in records[1:3]] == [
            "1996-11-04T14:21:03Z",
            "1996-11-04T14:21:00Z",
        ]
        assert [record.offset for record in records] == [
            len(b"".join(raw_records[:n])) for n in range(6)
        ]


def test_parse_arc_recovers_from_corrupt_records():
    version_block, first, second = build_arc_archive(
        1, ("http://a/", b"x"), ("http://b/", b"y")
    )
    bad_date_record = build_arc_record(1, "http://c/", b"z", "19961399000000")
    bad_length_header = b"http://d/ - 19961104142103 a/b " + b"9" * 15
    records = list(
        parse_arc(
            version_block
            + first
            + b"noise\nmore noise\n"
            + bad_date_record
            + second
            + bad_length_header
            + b"\nrest"
        )
    )
    assert records[2] == CorruptRecord(
        len(version_block + first), "not a record header"
    )
    assert [(record.content, record.truncated) for record in records[3:]] == [
        (b"y", False),
        (b"rest", True),
    ]
    assert (
        list(parse_arc(gzip.compress(version_block) + gzip.compress(first)[:-12]))[
            -1
        ].problem
        == "broken compression"
    )


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_round_trip_preserves_and_deduplicates_payloads(
    spark, tmp_path, either_join, compression
):
    large_payload = bytes(range(256)) * 20_000
    v1_archive = build_arc_archive(
        1,
        ("http://a/1", HTTP_RESPONSE_HEADER + FAKE_HEADER_PAYLOAD, "20010101000000"),
        ("http://a/é 2", HTTP_RESPONSE_HEADER),
        ("ftp://a/3", large_payload),
    )
    v2_archive = build_arc_archive(
        2,
        ("http://b/1", HTTP_RESPONSE_HEADER + FAKE_HEADER_PAYLOAD),
        ("http://b/2", HTTP_RESPONSE_HEADER),
        ("http://b/2", HTTP_RESPONSE_HEADER),
    )
    files = [
        ("a", b"".join(v1_archive)),
        ("b", gzip.compress(b"".join(v2_archive))),
        ("c", None),
        ("d", b""),
        (None, b"noise"),
    ]
    files_df = frame(spark, files, FILES_SCHEMA).withColumn("revisits", lit(7))
    output_path = str(tmp_path / "warc")
    index_df = convert_to_warc(files_df, output_path, compression=compression)
    assert [
        (row.path, row.offset) for row in index_df.dropna(subset="problem").collect()
    ] == [("", 0)]

    records = {
        row.record_id: row
        for row in read_warc(read_archive_files(spark, output_path)).collect()
    }
    assert records.keys() == {row.record_id for row in index_df.collect()} - {None}
    assert all(row.intact for row in records.values())
    actual = [
        (
            row.url,
            row.record_type,
            row.payload,
            row.payload_digest,
            row.refers_to and records[row.refers_to].url,
        )
        for row in records.values()
        if row.record_type != "warcinfo"
    ]
    assert sorted(actual) == [
        ("ftp://a/3", "resource", large_payload, digest(large_payload), None),
        ("http://a/%C3%A9%202", "response", b"", digest(b""), None),
        ("http://a/1", "revisit", b"", digest(FAKE_HEADER_PAYLOAD), "http://b/1"),
        (
            "http://b/1",
            "response",
            FAKE_HEADER_PAYLOAD,
            digest(FAKE_HEADER_PAYLOAD),
            None,
        ),
        *[("http://b/2", "revisit", b"", digest(b""), "http://a/%C3%A9%202")] * 2,
    ]


def test_writes_small_duplicate_payloads_in_full_and_detects_corruption(
    spark, tmp_path
):
    files_df = frame(
        spark,
        [
            (
                "a",
                b"".join(
                    build_arc_archive(
                        1, *[("http://a/", HTTP_RESPONSE_HEADER + b"hi")] * 2
                    )
                ),
            )
        ],
        FILES_SCHEMA,
    ).coalesce(1)
    convert_to_warc(
        files_df, str(tmp_path / "warc"), min_revisit_bytes=3, compression="none"
    )
    warc_bytes = b"".join(
        path.read_bytes() for path in (tmp_path / "warc").glob("part-*")
    )
    assert (
        warc_bytes.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        and warc_bytes.count(b"WARC-Type: response") == 2
    )
    assert warc_bytes.endswith(
        f"Content-Length: {len(HTTP_RESPONSE_HEADER) + 2}\r\n\r\n".encode()
        + HTTP_RESPONSE_HEADER
        + b"hi\r\n\r\n"
    )

    corrupted_df = read_warc(
        frame(spark, [("x", warc_bytes.replace(b"\r\nhi", b"\r\nho", 1))], FILES_SCHEMA)
    )
    assert [row.intact for row in corrupted_df.collect()] == [True, False, True]
    with pytest.raises(Exception, match="no whole WARC record"):
        read_warc(frame(spark, [("x", warc_bytes[:-5])], FILES_SCHEMA)).collect()


def test_handles_empty_input(spark, tmp_path):
    assert convert_to_warc(
        frame(spark, [], FILES_SCHEMA), str(tmp_path / "warc")
    ).isEmpty()
    assert read_warc(read_archive_files(spark, str(tmp_path / "warc"))).isEmpty()


def test_writes_one_file_per_archive_and_one_gzip_member_per_record(spark, tmp_path):
    payloads = {"a": [b"first", b"second"], "b": [b"third", bytes(1 << 24)]}
    files = [
        (name, b"".join(build_arc_archive(1, *[("ftp://a/", part) for part in parts])))
        for name, parts in payloads.items()
    ]
    convert_to_warc(
        frame(spark, files, FILES_SCHEMA).coalesce(1), str(tmp_path / "warc")
    )
    members_per_file = [
        list(filter(None, iter_gzip_members(path.read_bytes())))
        for path in tmp_path.glob("warc/*.warc.gz")
    ]
    assert all(
        members[0].startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        for members in members_per_file
    )
    blocks = sorted(
        [member.split(b"\r\n\r\n")[1:] for member in members[1:]]
        for members in members_per_file
    )
    assert blocks == [[[part, b""] for part in parts] for parts in payloads.values()]


def test_splits_large_archive_at_record_boundaries(spark, tmp_path):
    payloads = [bytes([n]) * size for n, size in enumerate([900, 900, 900, 9000, 900])]
    files_df = frame(
        spark,
        [
            (
                "a",
                b"".join(
                    build_arc_archive(
                        2, *[("ftp://a/", payload) for payload in payloads]
                    )
                ),
            )
        ],
        FILES_SCHEMA,
    )
    convert_to_warc(
        files_df, str(tmp_path / "warc"), compression="none", file_bytes=4000
    )
    assert [
        path.stat().st_size > 4000 for path in sorted(tmp_path.glob("warc/*.warc"))
    ] == [False, False, True, False]
    records = (
        read_warc(read_archive_files(spark, str(tmp_path / "warc")))
        .orderBy("path", "offset")
        .collect()
    )
    assert [row.payload for row in records[1:]] == payloads
    with pytest.raises(ValueError, match="compression"):
        convert_to_warc(files_df, str(tmp_path / "other"), compression="zip")
