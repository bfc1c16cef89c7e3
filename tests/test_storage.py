from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, count, expr

from milepost import limits
from milepost.storage import scratch, stored_table
from milepost.storage.stored_table import VersionedTable
from tests.conftest import settings
from tests.samples import (
    CHAIN_EDGES,
    fail_on_evaluation,
    frame,
    collect_by_key,
    rows_equal,
)

SCHEMA = "name string, value int"


def make_stored_table(spark, path):
    return VersionedTable(spark, str(path), SCHEMA, ["name"])


def make_changes_df(spark, **values):
    """Build one change row per keyword argument. A value of None marks that key as deleted."""
    return frame(
        spark,
        [(name, value, value is None) for name, value in values.items()],
        f"{SCHEMA}, deleted boolean",
    )


def test_merges_insert_update_and_delete_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "MAX_LAYERS", 3)
    change_batches = [
        {"a": 1, "b": 1, "z": None},
        {"a": 2, "c": 2},
        {"a": None, "b": 3},
        {"c": None},
        {"a": 5},
        {},
    ]
    expected_states = [{}]
    for changes in change_batches:
        make_stored_table(spark, tmp_path).merge(make_changes_df(spark, **changes))
        expected_states.append(
            {
                name: value
                for name, value in (expected_states[-1] | changes).items()
                if value is not None
            }
        )
    table = make_stored_table(spark, tmp_path)
    assert [
        collect_by_key(table.read(version), 1) for version in range(table.version + 1)
    ] == expected_states
    compacted_or_empty_versions = [
        int(Path(folder).name.partition("-")[0]) for folder in table.unused_folders()
    ]
    assert compacted_or_empty_versions == [1, 2, 3, 4, 6]
    assert not any(
        folder in file
        for folder in table.unused_folders()
        for file in table.read().inputFiles()
    )


def test_merge_prunes_partitions_and_does_not_rewrite_large_layers(spark, tmp_path):
    def make_range_df(start, end, value):
        return spark.range(start, end).selectExpr(
            "id", f"xxhash64(id, {value}) AS noise", f"{value} AS v"
        )

    table = VersionedTable(
        spark,
        str(tmp_path),
        "id bigint, noise bigint, v int",
        ["id"],
        expr("id div 20000"),
    )
    table.replace(make_range_df(0, 60_000, 0))
    base_files = set(table.read().inputFiles())
    for value in range(1, stored_table.MAX_LAYERS + 3):
        joined_df = table.beside(make_range_df(20_000 + value, 20_002 + value, value))
        assert all("part=1/" in file for file in joined_df.inputFiles())
        table.merge(
            joined_df.withColumn("deleted", (col("stored.v") == 2) & (col("v") == 3))
        )
    assert (
        base_files < set(table.read().inputFiles())
        and len(table.read().inputFiles()) < len(base_files) + 4
    )
    assert len(list(tmp_path.glob("data/*/part=[02]"))) == 2
    updated_values = collect_by_key(
        table.read().filter("v > 0").select(col("id") - 20_000, "v"), 1
    )
    assert (
        updated_values == {1: 1, 2: 2, **{n: n for n in range(4, 11)}, 11: 10}
        and table.read().count() == 59_999
    )


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    table = make_stored_table(spark, tmp_path)
    table.replace(make_changes_df(spark, a=1))
    with pytest.raises(Exception, match="made to fail"):
        table.merge(fail_on_evaluation(make_changes_df(spark, a=2, b=2)))
    assert (
        collect_by_key(make_stored_table(spark, tmp_path).read(), 1)
        == collect_by_key(table.read(), 1)
        == {"a": 1}
    )
    table.merge(make_changes_df(spark, b=3))
    assert collect_by_key(table.read(), 1) == {"a": 1, "b": 3}


def test_merge_is_idempotent_per_batch_id(spark, tmp_path):
    for batch_id, value in [(0, 1), (0, 2), (1, 3), (0, 4)]:
        make_stored_table(spark, tmp_path).merge(
            make_changes_df(spark, a=value), batch_id
        )
    assert collect_by_key(make_stored_table(spark, tmp_path).read(), 1) == {"a": 3}


def test_stale_writer_cannot_overwrite_concurrent_commit(spark, tmp_path):
    first_writer = make_stored_table(spark, tmp_path)
    stale_writer = make_stored_table(spark, tmp_path)
    first_writer.merge(make_changes_df(spark, a=1))
    with pytest.raises(FileExistsError):
        stale_writer.merge(make_changes_df(spark, a=2))
    assert collect_by_key(make_stored_table(spark, tmp_path).read(), 1) == {"a": 1}


def test_measured_size_includes_nested_strings(spark):
    rows = [
        ("x" * 1000, [{"stops": ["y" * 2000, None]}], [("z" * 4000, 1.0)]),
        (None, None, None),
    ]
    schema = "name string, routes array<struct<stops: array<string>>>, neighbors map<string, double>"
    checkpointed = scratch.checkpoint_and_measure(
        frame(spark, rows, schema), named=count("name")
    )
    assert (checkpointed.rows, checkpointed.metrics) == (2, {"named": 1})
    assert 7000 < checkpointed.size < 7500
    assert scratch.measure_stored(checkpointed.frame).size == checkpointed.size


def test_lookup_is_broadcast_only_within_size_threshold(spark):
    checkpointed = scratch.checkpoint_and_measure(frame(spark, CHAIN_EDGES))
    for threshold, expect_broadcast in (
        (checkpointed.size, True),
        (checkpointed.size - 1, False),
    ):
        with settings(spark, {limits.BROADCAST_BYTES: threshold}):
            plan = (
                frame(spark, CHAIN_EDGES)
                .join(checkpointed.lookup(), "origin")
                ._jdf.queryExecution()
                .executedPlan()
                .toString()
            )
            assert ("BroadcastHashJoin" in plan) == expect_broadcast


def test_iteration_drops_only_its_own_superseded_tables(spark):
    own_tables = scratch.IterationTables(spark, "ours")
    other_tables = scratch.IterationTables(spark, "theirs")
    old_table = own_tables.save(frame(spark, CHAIN_EDGES))
    other_table = other_tables.save(frame(spark, CHAIN_EDGES))
    old_files = [Path(urlparse(file).path) for file in old_table.frame.inputFiles()]
    assert all(
        path.is_relative_to(urlparse(scratch.get_scratch_root(spark)).path)
        for path in old_files
    )
    new_table = own_tables.supersede(old_table, old_table.frame)
    own_tables.drop(other_table)
    assert not any(path.exists() for path in old_files)
    assert rows_equal(new_table.frame, CHAIN_EDGES) and rows_equal(
        other_table.frame, CHAIN_EDGES
    )


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(cluster_session)
