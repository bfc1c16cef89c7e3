import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, repeat

from milepost.llm import queries
from milepost.llm.sharding import SlotMap, rebalance_slots
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_docs_df,
    read_input_rows,
    write_corpus,
)
from tests.samples import collect_by_key, rows_equal


def check_positions(rows, column):
    positions_by_shard = defaultdict(list)
    for row in rows:
        positions_by_shard[row.shard].append(row[column])
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_shard_sizes_are_balanced_with_many_duplicates(spark, tables, tmp_path):
    duplicates = [(-n, "copy é " * 300) for n in range(1, 500)]
    docs = [
        *read_input_rows(tables, "documents", "doc_id", "text"),
        *duplicates,
        (None, None),
    ]
    rows = queries.slot_shards(spark, write_corpus(tmp_path, documents=docs)).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    assert Counter(row[:3] for row in rows) == Counter(
        (n, len(raw) + 16, zlib.crc32(raw)) for n, raw in encoded
    )
    shard_sizes = [
        sum(row.size for row in rows if row.shard == shard) for shard in range(40)
    ]
    assert max(shard_sizes) < 1.01 * min(shard_sizes)
    check_positions(rows, "slot")


def test_adding_shard_moves_proportional_data_and_preserves_old_versions(
    spark, tmp_path
):
    docs_df = spark.range(20_000).select(
        col("id").alias("doc_id"), repeat(lit("x"), 84).alias("text")
    )
    slot_map = SlotMap(spark, str(tmp_path / "map"), slots=1024)
    assert slot_map.rebalance(docs_df, 9) == 1
    before = collect_by_key(slot_map.assign(docs_df).select("doc_id", "shard"), 1)
    assert slot_map.rebalance(docs_df, 9) == 2 and slot_map.moves(since=1).isEmpty()

    SlotMap(spark, slot_map.path, slots=1024).rebalance(docs_df, 10)
    after = collect_by_key(slot_map.assign(docs_df).select("doc_id", "shard"), 1)
    num_moved = sum(before[doc_id] != shard for doc_id, shard in after.items())
    assert (
        1950 < num_moved < 2150
        and slot_map.moves(since=1).agg(F.sum("bytes")).first()[0] == 100 * num_moved
    )
    assert max(Counter(after.values()).values()) < 2030
    assert (
        collect_by_key(slot_map.assign(docs_df, version=1).select("doc_id", "shard"), 1)
        == before
    )
    slot_map.write(docs_df, str(tmp_path / "moved"), since=1)
    written = collect_by_key(
        spark.read.parquet(str(tmp_path / "moved")).select("doc_id", "shard"), 1
    )
    assert len(written) == num_moved and before | written == after
    with pytest.raises(ValueError, match="1024 slots"):
        SlotMap(spark, slot_map.path).assign(docs_df)


@pytest.mark.parametrize("seed", range(20))
def test_rebalance_limits_shard_skew_to_one_slot(seed):
    rng = random.Random(seed)
    slot_sizes = [rng.choice([0, 1, 5, 5, rng.randrange(100)]) for _ in range(200)] + [
        5000 * (seed % 2)
    ]
    owners = rebalance_slots(
        slot_sizes, [rng.choice([None, 0, 0, 1, 9]) for _ in slot_sizes], 6, 0
    )
    shard_sizes = sorted(
        sum(size for size, owner in zip(slot_sizes, owners) if owner == shard)
        for shard in range(6)
    )
    assert (
        sum(shard_sizes) == sum(slot_sizes)
        and shard_sizes[-1 - seed % 2] - shard_sizes[0] < 100
    )


def test_handles_edge_cases_column_name_collisions_and_empty_input(spark, tmp_path):
    colliding_columns = {
        name: lit("mine") for name in ("Shard", "position", "first", "draw")
    }
    docs_df = create_docs_df(spark, EDGE_CASE_DOCS).withColumns(colliding_columns)
    slot_map = SlotMap(spark, str(tmp_path / "map"))
    slot_map.rebalance(docs_df.limit(0), 3)
    assert slot_map.lay_out(docs_df.limit(0)).isEmpty()
    sharded_df = slot_map.lay_out(docs_df)
    assert rows_equal(
        sharded_df.select("doc_id", "text", "first", "draw"),
        [(*row, "mine", "mine") for row in EDGE_CASE_DOCS],
    )
    check_positions(sharded_df.collect(), "position")
