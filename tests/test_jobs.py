"""The jobs over folders. The broken lines and half-written files here are made up for the tests."""

import pytest

from milepost import cli
from milepost.plans import restartable, text_jobs
from milepost.plans.text_jobs import JobOptions
from milepost.plans.validation import validate_route_legs
from milepost.sources.writers import LineLayout
from milepost.storage.quarantine import RejectedRowsError
from tests import brute_force
from tests.samples import (
    CHAIN_EDGES,
    IRREGULAR_EDGES,
    fail_on_evaluation,
    frame,
    collect_by_key,
    make_irregular_tables,
    read_part_files,
    rows_equal,
    write_text_folder,
)

JOBS = list(cli.JOBS.values())
ROUTE_LINES = [
    f"{origin},{dest},{distance:g}" for origin, dest, distance in CHAIN_EDGES
]
LINKS = brute_force.min_edge_distances(CHAIN_EDGES)


@pytest.fixture
def paths(tmp_path):
    source = write_text_folder(tmp_path / "in", [*ROUTE_LINES, "A,B,far", "A,B,far"])
    return source, str(tmp_path / "stages"), str(tmp_path / "out")


def lines(folder):
    return sorted(line for part in read_part_files(folder) for line in part)


def format_distances(template, distances):
    return sorted(
        template.format(*pair, distance) for pair, distance in distances.items()
    )


def get_part_file_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in folder.rglob("part-*")}


def test_direct_job_writes_each_stage_in_expected_format(spark, tmp_path, paths):
    text_jobs.run_direct_distance_stages(spark, *paths)
    assert lines(tmp_path / "stages/hop1") == format_distances(
        "{},{}\t{}", brute_force.min_edge_distances(CHAIN_EDGES, directed=True)
    )
    neighbors = sorted(
        {
            f"{a}\t{b},{distance}"
            for origin, dest, distance in CHAIN_EDGES
            for a, b in ((origin, dest), (dest, origin))
        }
    )
    assert (
        lines(tmp_path / "stages/hop2") == lines(tmp_path / "stages/hop3") == neighbors
    )
    assert read_part_files(tmp_path / "out") == [format_distances("{},{}\t{}", LINKS)]
    assert rows_equal(
        spark.read.parquet(str(tmp_path / "out_rejected")).drop("file"),
        [("A,B,far", 2)],
    )


def test_hop_job_writes_distances_for_each_hop_count(spark, tmp_path, paths):
    text_jobs.run_shortest_within_hops(spark, *paths)
    for num_hops in (1, 2, 3):
        assert collect_by_key(
            spark.read.parquet(str(tmp_path / f"stages/hop{num_hops}"))
        ) == brute_force.exact_hop_distances(LINKS, num_hops)
    expected = brute_force.without_self_pairs(brute_force.within(LINKS, 3))
    assert lines(tmp_path / "out") == format_distances("{},{}\t{}", expected)
    assert all(part == sorted(part) for part in read_part_files(tmp_path / "out"))


def test_all_pairs_job_quarantines_negative_distances(spark, tmp_path, paths):
    write_text_folder(tmp_path / "in", ["A,E,-1"])
    text_jobs.run_all_pairs_distances(
        spark, *paths, JobOptions(quarantine=str(tmp_path / "bad"))
    )
    assert lines(tmp_path / "stages") == format_distances("{},{},{}", LINKS)
    assert lines(tmp_path / "out") == format_distances(
        "{},{},{}", brute_force.shortest(LINKS)
    )
    assert rows_equal(
        spark.read.parquet(str(tmp_path / "bad")).select("line"),
        [("A,B,far",), ("A,E,-1",)],
    )


def test_rerun_overwrites_all_outputs_or_none(spark, tmp_path, paths):
    text_jobs.run_bucketed_shortest_distances(spark, *paths, 8)
    original_mtimes = get_part_file_mtimes(tmp_path)
    with pytest.raises(FileExistsError):
        text_jobs.run_bucketed_shortest_distances(spark, *paths, 2)
    assert get_part_file_mtimes(tmp_path) == original_mtimes
    text_jobs.run_bucketed_shortest_distances(
        spark, *paths, 2, JobOptions(mode="overwrite")
    )
    assert not get_part_file_mtimes(tmp_path).keys() & original_mtimes.keys()
    assert "A,E,29.0" in lines(tmp_path / "out")


@pytest.mark.parametrize("job", JOBS)
def test_job_writes_nothing_when_validation_fails(spark, tmp_path, paths, job):
    source, intermediate, output = paths
    with pytest.raises(RejectedRowsError, match="A,B,far"):
        job(spark, *paths, options=JobOptions(fail_on_rejected=True))
    for overlapping_path in (source, str(tmp_path), f"{source}/out"):
        with pytest.raises(ValueError, match="overlap"):
            job(
                spark,
                source,
                intermediate,
                overlapping_path,
                options=JobOptions(mode="overwrite"),
            )
    with pytest.raises(ValueError, match="mode"):
        job(spark, *paths, options=JobOptions(mode="append"))
    (tmp_path / "out").mkdir()
    with pytest.raises(FileExistsError):
        job(spark, *paths)
    (tmp_path / "out/notes.txt").write_text("not written by a job")
    with pytest.raises(FileExistsError, match="not an earlier output"):
        job(spark, *paths, options=JobOptions(mode="overwrite"))
    assert sorted(path.name for path in tmp_path.iterdir()) == ["in", "out"]


def test_stage_failure_skips_downstream_stages(spark, tmp_path, paths, monkeypatch):
    original_write = LineLayout.write

    def fail_in_second_stage(layout, edges, path, mode, **options):
        original_write(
            layout,
            fail_on_evaluation(edges) if path.endswith("hop2") else edges,
            path,
            mode,
            **options,
        )

    monkeypatch.setattr(LineLayout, "write", fail_in_second_stage)
    with pytest.raises(Exception, match="made to fail"):
        text_jobs.run_direct_distance_stages(spark, *paths)
    assert lines(tmp_path / "stages/hop1") and not (tmp_path / "stages/hop3").exists()
    assert not (tmp_path / "out").exists()


def test_cli_runs_jobs_and_reports_errors(spark, tmp_path, paths, capsys):
    cli.main(["within-hops", *paths, "--max-hops", "2"])
    assert "A,E\t29.0" in lines(tmp_path / "out")
    for args, message in (
        (["all-pairs"], "already exists"),
        (["bucketed", "--num-buckets", "0"], "at least 1"),
    ):
        with pytest.raises(SystemExit) as exc_info:
            cli.main([*args, *paths])
        assert exc_info.value.code == 1 and message in capsys.readouterr().err
    cli.main(["all-pairs", *paths, "--replace"])
    assert "A,E,19.0" in lines(tmp_path / "out")


def test_resumed_hop_job_reuses_completed_stages_and_ignores_partial_writes(
    spark, tmp_path
):
    checkpoint_dir = tmp_path / "progress"
    output_dir = tmp_path / "out"
    with pytest.raises(restartable.JobPaused):
        restartable.run_within_hops(
            frame(spark, IRREGULAR_EDGES),
            str(checkpoint_dir),
            str(output_dir),
            max_stages=2,
        )
    assert not output_dir.exists()
    frame(spark, [("hub", "x", -99.0)]).write.parquet(
        str(checkpoint_dir / "hop3/data/0000000001-unfinished")
    )
    original_mtimes = get_part_file_mtimes(checkpoint_dir)
    restartable.run_within_hops(
        fail_on_evaluation(frame(spark, IRREGULAR_EDGES)),
        str(checkpoint_dir),
        str(output_dir),
        max_stages=1,
    )
    assert original_mtimes.items() <= get_part_file_mtimes(checkpoint_dir).items()
    expected = brute_force.without_self_pairs(
        brute_force.within(brute_force.min_edge_distances(IRREGULAR_EDGES), 3)
    )
    assert collect_by_key(spark.read.parquet(str(output_dir))) == expected


def test_all_pairs_job_resumes_after_each_stage(spark, tmp_path):
    def run_next_stage():
        restartable.run_all_pairs(
            frame(spark, CHAIN_EDGES),
            f"{tmp_path}/progress",
            f"{tmp_path}/out",
            3,
            max_stages=1,
        )

    for _ in range(3):
        with pytest.raises(restartable.JobPaused):
            run_next_stage()
        assert not (tmp_path / "out").exists()
    run_next_stage()
    assert collect_by_key(
        spark.read.parquet(str(tmp_path / "out"))
    ) == brute_force.within(LINKS, 5)
    with pytest.raises(FileExistsError):
        run_next_stage()


def test_validation_writes_each_leg_to_exactly_one_table(spark, tmp_path):
    rows = make_irregular_tables()["route_legs"]
    valid_path = str(tmp_path / "clean")
    quarantine_path = str(tmp_path / "bad")
    legs_df = frame(spark, rows, "route_legs")
    with pytest.raises(
        ValueError,
        match="distance must be double but is string; received_at must be timestamp",
    ):
        validate_route_legs(
            legs_df.withColumn("distance", legs_df.distance.cast("string")).drop(
                "received_at"
            ),
            valid_path,
            quarantine_path,
        )
    with pytest.raises(RejectedRowsError):
        validate_route_legs(legs_df, valid_path)
    assert not list(tmp_path.iterdir())
    validate_route_legs(legs_df, valid_path, quarantine_path)
    written_df = spark.read.parquet(valid_path).union(
        spark.read.parquet(quarantine_path).drop("verdict")
    )
    assert written_df.count() == len(rows) and legs_df.exceptAll(written_df).isEmpty()
