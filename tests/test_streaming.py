"""Test streaming jobs with out-of-order rows and a crash between a batch's write and its checkpoint commit."""

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from milepost.operators.edges import links_to_edges
from milepost.schemas import EDGE_SCHEMA
from milepost.sources.tables import TABLE_SCHEMAS
from milepost.storage import folders
from milepost.storage.appends import read_append_table
from milepost.streaming import distances, files, legs, links
from milepost.streaming.sinks import StreamRunConfig, await_all
from tests import brute_force
from tests.samples import (
    CHAIN_EDGES,
    IRREGULAR_EDGES,
    make_arrow_table,
    timestamp_at_day,
    build_graph,
    collect_by_key,
    rows_equal,
    write_text_folder,
)


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a function that writes rows to the source directory and runs a streaming job.

    If `crash_after` is set, the first attempt fails after that many writes and the job is restarted.
    """
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()

    def write_and_run(job, table_name, rows, crash_after=None):
        def run_job():
            stream_df = spark.readStream.schema(TABLE_SCHEMAS[table_name]).parquet(
                str(source_dir)
            )
            await_all(job(stream_df, StreamRunConfig(str(tmp_path / "checkpoint"))))

        def publish_and_maybe_fail(*args, original_publish=folders.publish):
            original_publish(*args)
            publish_calls.append(args)
            if len(publish_calls) == crash_after:
                raise RuntimeError("made to fail")

        publish_calls = []
        pq.write_table(
            make_arrow_table(rows, TABLE_SCHEMAS[table_name]),
            source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
        )
        if crash_after:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="made to fail"
            ):
                patch.setattr(folders, "publish", publish_and_maybe_fail)
                run_job()
        run_job()

    return write_and_run


def make_leg(leg_id, origin, dest, distance, travelled=1, received=1):
    return (
        leg_id,
        origin,
        dest,
        distance,
        travelled and timestamp_at_day(travelled),
        timestamp_at_day(received),
    )


def test_files_are_ingested_exactly_once(spark, tmp_path):
    table_path = str(tmp_path / "routes")
    quarantine_path = str(tmp_path / "bad")
    run_config = StreamRunConfig(str(tmp_path / "checkpoint"))
    # The malformed line is synthetic test data.
    for lines in (["A,B,5", "A,B,far", "remark"], ["A\tB,5"], []):
        await_all(
            files.stream_route_files(
                spark,
                write_text_folder(tmp_path / "in", lines),
                run_config,
                table_path,
                quarantine_path,
            )
        )
    assert rows_equal(
        read_append_table(spark, table_path, EDGE_SCHEMA), [("A", "B", 5.0)] * 2
    )
    assert rows_equal(
        read_append_table(spark, quarantine_path, "line string"), [("A,B,far",)]
    )


def test_reports_are_counted_exactly_once(spark, tmp_path, deliver):
    job = partial(links.stream_min_links, path=str(tmp_path / "links"))
    deliver(
        job,
        "route_legs",
        [
            make_leg(1, "B", "A", 5.0),
            make_leg(2, "C", "C", 1.0),
            make_leg(3, "A", None, 1.0),
        ],
    )
    deliver(
        job,
        "route_legs",
        [make_leg(4, "A", "B", -1.0), make_leg(4, "A", "B", -1.0)],
        crash_after=1,
    )
    deliver(job, "route_legs", [make_leg(5, "A", "B", 9.0)])
    table = links.open_min_link_table(spark, str(tmp_path / "links"))
    assert collect_by_key(table.read()) == {("A", "B"): (-1, 4), ("C", "C"): (1, 1)}


def test_out_of_order_set_event_does_not_reopen_link(spark, tmp_path, deliver):
    table_path = str(tmp_path / "states")
    quarantine_path = str(tmp_path / "bad")
    job = partial(
        links.stream_link_changes, path=table_path, quarantine=quarantine_path
    )
    deliver(
        job,
        "link_changes",
        [
            (1, "A", "B", "close", 4.0, timestamp_at_day(5)),
            (3, "C", "B", "set", 2.0, timestamp_at_day(5)),
        ],
    )
    late_changes = [
        (4, "B", "A", "set", 1.0, timestamp_at_day(4)),
        (2, "B", "C", "close", None, timestamp_at_day(5)),
    ]
    deliver(
        job,
        "link_changes",
        [*late_changes, (5, "B", "C", "inspect", None, timestamp_at_day(9))],
        crash_after=1,
    )
    states_df = links.open_link_state_table(spark, table_path).read().drop("changed_at")
    assert rows_equal(states_df, [("A", "B", 1, False, None), ("B", "C", 3, True, 2.0)])
    assert rows_equal(
        read_append_table(spark, quarantine_path, "change_id bigint"), [(5,)]
    )


def test_older_leg_version_does_not_overwrite_newer(spark, tmp_path, deliver):
    job = partial(legs.stream_latest_legs, path=str(tmp_path / "legs"))
    deliver(
        job,
        "route_legs",
        [
            make_leg(1, "new", "B", 9.0, received=5),
            make_leg(2, "null", "B", None),
            make_leg(3, None, "B", 1.0),
        ],
    )
    second_batch = [
        make_leg(1, "old", "B", 1.0, received=4),
        make_leg(2, "nan", "B", float("nan")),
        make_leg(3, "named", "B", 1.0),
    ]
    deliver(job, "route_legs", second_batch * 2, crash_after=1)
    latest_df = legs.open_latest_leg_table(spark, str(tmp_path / "legs")).read()
    assert collect_by_key(latest_df.select("leg_id", "origin"), 1) == {
        1: "new",
        2: "nan",
        3: "named",
    }


@pytest.mark.parametrize("crash_after", [2, 3])
def test_daily_counts_handle_duplicate_and_future_dated_reports(
    spark, tmp_path, deliver, crash_after
):
    table_path = str(tmp_path / "daily")
    late_path = str(tmp_path / "late")
    job = partial(legs.stream_daily_min_links, path=table_path, late_path=late_path)
    future_dated_leg = make_leg(2, "A", "B", 7.0, travelled=40)
    undated_leg = make_leg(9, "A", "B", 0.0, travelled=None)
    deliver(
        job, "route_legs", [make_leg(1, "A", "B", 5.0), future_dated_leg, undated_leg]
    )
    leg_at_cutoff = make_leg(3, "A", "B", 6.0, received=3)
    late_leg = make_leg(4, "A", "B", 1.0, received=3.01)
    deliver(
        job,
        "route_legs",
        [make_leg(1, "A", "B", 4.0, received=2), leg_at_cutoff, late_leg],
        crash_after,
    )
    daily_stats = collect_by_key(
        legs.open_daily_link_table(spark, table_path).read().drop("origin", "dest"), 1
    )
    assert daily_stats == {
        timestamp_at_day(1).date(): (4.0, 2),
        timestamp_at_day(40).date(): (7.0, 1),
    }
    assert rows_equal(read_append_table(spark, late_path, "leg_id bigint"), [(4,)])


def test_each_request_is_quoted_exactly_once(spark, tmp_path, deliver):
    job = partial(
        distances.stream_trip_quotes,
        graph=build_graph(spark, CHAIN_EDGES),
        path=str(tmp_path / "quotes"),
    )
    deliver(
        job,
        "trip_requests",
        [(1, "A", "E", None, None), (2, "A", "E", 2, None), (3, "Q", "Q", 0, None)],
    )
    second_batch = [
        (4, "A", "D", 1, None),
        (5, "A", "A", -1, None),
        (6, "E", "A", 9, None),
    ]
    deliver(job, "trip_requests", second_batch, crash_after=1)
    quotes = collect_by_key(
        read_append_table(spark, str(tmp_path / "quotes"), distances.QUOTE_SCHEMA), 1
    )
    assert quotes == {
        1: (3, 21),
        2: (2, 29),
        3: (0, 0),
        4: (1, None),
        5: (-1, None),
        6: (3, 21),
    }


def test_three_hop_distances_match_brute_force_after_each_batch(
    spark, tmp_path, deliver
):
    job = partial(distances.stream_three_hop_distances, path=str(tmp_path / "hops"))
    accumulated_edges = []
    single_link_batches = ([("hub", "Zürich", 1.0)], 1), ([("m3", "x", 1.0)], 2)
    for edges, crash_after in (
        (IRREGULAR_EDGES[::2], None),
        (IRREGULAR_EDGES[1::2], 1),
        *single_link_batches,
    ):
        deliver(job, "route_legs", [make_leg(0, *edge) for edge in edges], crash_after)
        accumulated_edges += edges
        expected = brute_force.without_self_pairs(
            brute_force.within(brute_force.links(accumulated_edges), 3)
        )
        assert (
            collect_by_key(
                links_to_edges(
                    distances.open_three_hop_table(spark, str(tmp_path / "hops")).read()
                )
            )
            == expected
        )
