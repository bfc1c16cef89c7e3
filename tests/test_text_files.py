"""The readers and writers. The broken lines here are made up for the tests."""

import math
from itertools import groupby

import pytest
from pyspark.errors import AnalysisException

from milepost.operators.edges import get_distinct_neighbors, get_min_direct_edges
from milepost.sources import readers, writers
from milepost.storage.quarantine import RejectedRowsError
from tests.conftest import settings
from tests.samples import (
    frame,
    read_part_files,
    random_edges,
    collect_sorted_rows,
    rows_equal,
    write_text_folder,
)

SKIP, REJECT = "skip", "reject"
AB5_EDGE = ("A", "B", 5.0)

# Expected outcome of each line for the lenient, strict and header CSV readers, in that order.
EXPECTED_BY_LINE = {
    "A,B,5": (AB5_EDGE, AB5_EDGE, AB5_EDGE),
    "A,B,1e3": [("A", "B", 1000.0)] * 3,
    "A,B,5,,": (AB5_EDGE, AB5_EDGE, REJECT),
    "A, B, 5": [("A", " B", 5.0)] * 3,
    ",B,-5": [("", "B", -5.0)] * 3,
    '"A","B",5': (('"A"', '"B"', 5.0), ('"A"', '"B"', 5.0), AB5_EDGE),
    "A\tB\t5": (AB5_EDGE, REJECT, REJECT),
    "A,B\t5.0": (AB5_EDGE, REJECT, REJECT),
    "A\tB,5": (AB5_EDGE, REJECT, REJECT),
    "A\tx,B,5": (SKIP, ("A\tx", "B", 5.0), ("A\tx", "B", 5.0)),
    "A,B,5,x": (SKIP, AB5_EDGE, REJECT),
    "A,B,5, ": (SKIP, AB5_EDGE, REJECT),
    "A,B": (SKIP, REJECT, REJECT),
    "A,B,": (SKIP, REJECT, REJECT),
    "": (SKIP, REJECT, REJECT),
    '"X, Y",B,5': (SKIP, REJECT, ("X, Y", "B", 5.0)),
    '"""",\x00 ,"5"': (REJECT, REJECT, ('"', "\x00 ", 5.0)),
    'A"x,B,5': (('A"x', "B", 5.0), ('A"x', "B", 5.0), REJECT),
    '"' + '""x' * 5000 + '",B': (SKIP, REJECT, REJECT),
    "A,B,abc": (REJECT, REJECT, REJECT),
    "A,B,NaN": (REJECT, REJECT, REJECT),
    "ORIGIN,DEST,DISTANCE IN MILES": (REJECT, REJECT, SKIP),
}
READERS = [
    readers.read_routes_lenient,
    readers.read_routes_strict,
    readers.read_routes_header_csv,
]
WRITER_TEMPLATES = {
    writers.write_pairs_tsv: "{},{}\t{}",
    writers.write_adjacency_text: "{}\t{},{}",
    writers.write_pairs_csv: "{},{},{}",
}


@pytest.mark.parametrize("read", READERS)
def test_each_line_is_accepted_skipped_or_quarantined(spark, tmp_path, read):
    outcomes = {
        line: outcome[READERS.index(read)] for line, outcome in EXPECTED_BY_LINE.items()
    }
    routes_df = read(
        spark,
        write_text_folder(tmp_path / "in", EXPECTED_BY_LINE),
        str(tmp_path / "bad"),
    )
    assert rows_equal(
        routes_df,
        [outcome for outcome in outcomes.values() if outcome not in (SKIP, REJECT)],
    )
    rejected_df = spark.read.parquet(str(tmp_path / "bad"))
    assert rows_equal(
        rejected_df.select("line"),
        [(line,) for line, outcome in outcomes.items() if outcome == REJECT],
    )


@pytest.mark.parametrize("read", READERS)
def test_rejected_line_raises_without_quarantine_path(spark, tmp_path, read):
    assert rows_equal(
        read(spark, write_text_folder(tmp_path / "good", ["A,B,5", "A,B,5"])),
        [AB5_EDGE, AB5_EDGE],
    )
    with pytest.raises(RejectedRowsError, match="A,B,abc"):
        read(spark, write_text_folder(tmp_path / "bad", ["A,B,5", "A,B,abc"]))


def test_filter_drops_only_lines_skipped_by_lenient_reader(spark):
    filtered_df = readers.filter_route_lines(
        frame(spark, [(line,) for line in EXPECTED_BY_LINE], "line string")
    )
    assert rows_equal(
        filtered_df,
        [(line,) for line, outcome in EXPECTED_BY_LINE.items() if outcome[0] != SKIP],
    )


def test_reads_multiple_folders_into_one_dataframe(spark, tmp_path):
    paths = [
        write_text_folder(tmp_path / "pairs", ["A,B\t5"]),
        write_text_folder(tmp_path / "neighbors", ["A\tB,5", "x"]),
    ]
    routes = collect_sorted_rows(readers.read_routes_multi(spark, paths))
    assert [(folder.rsplit("/", 1)[1], *route) for folder, *route in routes] == [
        ("neighbors", *AB5_EDGE),
        ("pairs", *AB5_EDGE),
    ]
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        readers.read_routes_multi(spark, [*paths, str(tmp_path / "missing")])


@pytest.mark.parametrize("write", WRITER_TEMPLATES)
def test_valid_rows_round_trip_and_invalid_rows_are_quarantined(spark, tmp_path, write):
    valid_edges = {
        ("", ' "q" ', 12.25): "12.25",
        ("Zürich", "\U0001f600", 1e7): "1.0E7",
        ("A", "", -3.0): "-3.0",
    }
    invalid_edges = [
        ("a,b", "A", 1.0),
        ("A", "a\tb", 1.0),
        ("a\n", "A", 1.0),
        ("A", "\r", 1.0),
    ]
    invalid_edges += [(None, "A", 1.0), ("A", "B", math.inf)]
    write(
        frame(spark, [*valid_edges, *invalid_edges]),
        str(tmp_path / "out"),
        str(tmp_path / "bad"),
    )
    lines = [line for part in read_part_files(tmp_path / "out") for line in part]
    assert sorted(lines) == sorted(
        WRITER_TEMPLATES[write].format(*edge[:2], distance_text)
        for edge, distance_text in valid_edges.items()
    )
    assert rows_equal(
        readers.read_routes_lenient(spark, str(tmp_path / "out")), valid_edges
    )
    assert rows_equal(spark.read.parquet(str(tmp_path / "bad")), invalid_edges)
    with pytest.raises(RejectedRowsError):
        write(frame(spark, invalid_edges), str(tmp_path / "other"))
    assert not (tmp_path / "other").exists()


@pytest.mark.parametrize("write", WRITER_TEMPLATES)
def test_existing_output_is_replaced_only_in_overwrite_mode(spark, tmp_path, write):
    path = str(tmp_path / "out")
    write(frame(spark, [AB5_EDGE]), path)
    with pytest.raises(FileExistsError):
        write(frame(spark, [("C", "D", 1.0)]), path)
    assert rows_equal(readers.read_routes_lenient(spark, path), [AB5_EDGE])
    write(frame(spark, [("C", "D", 1.0)]), path, mode="overwrite")
    assert rows_equal(readers.read_routes_lenient(spark, path), [("C", "D", 1.0)])


def test_pair_files_are_sorted_bytewise_by_concatenated_key(spark, tmp_path):
    edges = [
        *random_edges(1, 12, 80),
        ("A", "X", 1.0),
        ("A B", "X", 1.0),
        ("～", "X", 1.0),
        ("\U0001f600", "X", 1.0),
    ]
    writers.write_pairs_tsv(
        get_min_direct_edges(frame(spark, edges)).repartition(2, "dest"),
        str(tmp_path / "out"),
    )
    for part in read_part_files(tmp_path / "out"):
        assert part == sorted(part, key=lambda line: line.split("\t")[0].encode())


def test_neighbors_of_each_origin_are_contiguous_in_one_file(spark, tmp_path):
    multi_file_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.files.maxRecordsPerFile": 3,
    }
    with settings(spark, multi_file_conf):
        writers.write_adjacency_text(
            get_distinct_neighbors(frame(spark, random_edges(2, 12, 80))),
            str(tmp_path / "out"),
        )
    parts = read_part_files(tmp_path / "out")
    origin_runs = [
        origin
        for part in parts
        for origin, _ in groupby(line.split("\t")[0] for line in part)
    ]
    assert len(parts) > 1 and len(origin_runs) == len(set(origin_runs)) == 12
