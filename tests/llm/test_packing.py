import math
import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, spark_partition_id
from tokenizers import Tokenizer

from milepost.llm import queries
from milepost.llm.packing import assemble_sequences, minimum_slack_bins, pack_pieces
from milepost.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from tests.conftest import settings
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_docs_df,
    read_input_rows,
    generate_text,
    write_corpus,
)
from tests.samples import frame

PIECES_SCHEMA = "doc_id long, piece int, length long"


def pieces_by_brute_force(docs, tokenizer_name=queries.TOKENIZER, capacity=2048):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    for doc_id, text in docs:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, piece_index, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def check_packing(rows, docs):
    """Assert that each piece is packed once, contiguously and within capacity, and return the number of sequences."""
    assert Counter(row[:5] for row in rows) == Counter(
        (*p[:4], zlib.crc32(p[4])) for p in pieces_by_brute_force(docs)
    )
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 2048
    return len(sequence_lengths)


@pytest.mark.parametrize("seed", range(30))
def test_each_bin_contains_longest_remaining_piece_and_minimizes_slack(seed):
    rng = random.Random(seed)
    remaining = Counter(rng.choices(rng.sample(range(1, 51), 7), k=40))
    for lengths, repeats in minimum_slack_bins(dict(remaining), 50):
        for _ in range(repeats):
            longest, *other_lengths = sorted(remaining.elements(), reverse=True)
            subset_sums = {longest}
            for length in other_lengths:
                subset_sums |= {
                    total + length for total in subset_sums if total + length <= 50
                }
            assert (
                lengths <= remaining
                and longest in lengths
                and sum(lengths.elements()) == max(subset_sums)
            )
            remaining -= lengths
    assert not remaining


def test_packing_plan_is_compact_and_near_optimal_for_trillions_of_pieces():
    histogram = {
        length: int(1e10 * math.exp(-length / 700)) + length
        for length in range(1, 2049)
    }
    bins = list(minimum_slack_bins(histogram, 2048))
    assert len(bins) < 4 * 2048
    assert (
        sum(repeats for _, repeats in bins)
        < 1.001 * sum(k * n for k, n in histogram.items()) / 2048
    )


def test_packs_sample_and_edge_case_documents(spark, tables, tmp_path):
    boundary_docs = [(-size, "a " * size) for size in (2046, 2047, 2048, 4095)]
    rng, fragments = random.Random(0), [
        *"aZs'.,!)#1é\u0301İ \n",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "'ll",
        "word",
    ]
    fuzz_docs = [(None, "".join(rng.choices(fragments, k=200))) for _ in range(100)]
    docs = [
        *read_input_rows(tables, "documents", "doc_id", "text"),
        *EDGE_CASE_DOCS,
        *boundary_docs,
        *fuzz_docs,
    ]
    rows = queries.packed_sequences(
        spark, write_corpus(tmp_path, documents=docs)
    ).collect()
    assert (
        check_packing(rows, docs)
        <= math.ceil(sum(row.length for row in rows) / 2048) + 1
    )


def test_sequences_contain_token_ids_from_whitespace_preserving_tokenizer(
    spark, either_join
):
    docs = [(n, f" {generate_text(n, n)}\n\n") for n in range(30)]
    tokenizer_name = "byte_bpe_50k.json"
    pieces_df = tokenize_into_pieces(
        create_docs_df(spark, docs).withColumn("piece", lit("mine")),
        resolve_tokenizer_path(tokenizer_name),
        capacity=64,
    )
    actual = [
        (doc_id, sequence.ids[4 * start : 4 * end])
        for sequence in assemble_sequences(pack_pieces(pieces_df, 64)).collect()
        for doc_id, start, end in zip(
            sequence.doc_ids, sequence.offsets, [*sequence.offsets[1:], 64]
        )
    ]
    assert Counter(actual) == Counter(
        (piece[0], piece[4])
        for piece in pieces_by_brute_force(docs, tokenizer_name, 64)
    )
    with pytest.raises(ValueError, match="word by word"):
        tokenize_into_pieces(
            create_docs_df(spark, docs),
            resolve_tokenizer_path(tokenizer_name),
            by_word=True,
        )


def test_skewed_piece_length_is_distributed_across_partitions(spark):
    pieces_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "0 AS piece", "100L AS length", "7 AS rank", "7 AS offset"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        rows = pack_pieces(pieces_df).withColumn("task", spark_partition_id()).collect()
    assert max(Counter(row.task for row in rows).values()) < 30_000 / 4
    placements = {(row.sequence_id, row.offset, row.rank) for row in rows}
    assert placements == {(n // 20, n % 20 * 100, 7) for n in range(30_000)}


def test_rejects_invalid_lengths_and_handles_empty_input(spark, tmp_path):
    for length in (None, 2049):
        with pytest.raises(ValueError, match="between 1 and 2048"):
            pack_pieces(frame(spark, [(1, 0, length)], PIECES_SCHEMA))
    assert queries.packed_sequences(spark, write_corpus(tmp_path)).isEmpty()
