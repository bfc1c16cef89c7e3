"""Line-level deduplication: remove blocks of lines that also appear in an earlier document.

Candidate document pairs come from shared anchors. An anchor is the hash of a line; a short line, which
would match by chance, is hashed with enough neighbouring lines to reach the minimum block size. A rare
anchor pairs each document containing it with all earlier ones. A frequent anchor pairs them with its
first document only, which loses no matches because that document contains the same lines. Each pair is
then aligned by patience diff on its shared lines only, so cost scales with overlap, not document length.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    udf,
    when,
    xxhash64,
)

from milepost.llm.batches import expand_ranges
from milepost.llm.frames import (
    add_lookup_columns,
    index_range,
    let,
    store,
    text_or_empty,
)
from milepost.llm.patience import patience_diff

# Blank lines attach to the preceding line, so they never split a block and are removed along with it.
LINE_BREAK = r"\n(?=[\x20\x09\x0B-\x0D]*+[^\n])"
MIN_BLOCK_WORDS = 8
RARE_OCCURRENCES = 4
DOCUMENTS_PER_STEP = 512

Block = tuple[int, int, int]


def remove_common_blocks(
    docs: DataFrame, min_words: int = MIN_BLOCK_WORDS, removed_column: str | None = None
) -> DataFrame:
    """Remove the blocks found by `common_blocks` from `text`, counting removed lines in `removed_column` if given.

    Every row is returned; a later exact duplicate of a document becomes empty. Null and empty texts are
    unchanged, and long texts are aligned without truncation. Repetition within a document is kept.
    Rows with a null id sort last, and different texts with the same id are ordered by hash. Fully
    duplicate rows tie in this ordering, so all get the same result. No other column is modified,
    regardless of its name, and empty input produces empty output.
    """
    line_numbers = sequence("first_line", col("first_line") + col("n_lines") - 1)
    duplicates = common_blocks(docs, min_words).select(
        col("later").alias("key"), explode(line_numbers).alias("line")
    )
    deletions = store(
        duplicates.groupBy("key").agg(collect_set("line").alias("lines")),
        "deleted-lines",
    )

    def build_columns(deletion: Column) -> dict[str, Column]:
        def join_remaining_lines(lines: Column) -> Column:
            remaining_indices = array_except(
                index_range(size(lines)), deletion["lines"]
            )
            return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

        text = when(deletion.isNull(), col("text")).otherwise(
            let(_split_lines(), join_remaining_lines)
        )
        removed_count = coalesce(array_size(deletion["lines"]), lit(0)).cast("long")
        return {"text": text} | (
            {removed_column: removed_count} if removed_column else {}
        )

    return add_lookup_columns(docs, _document_key(), deletions, build_columns)


def common_blocks(docs: DataFrame, min_words: int = MIN_BLOCK_WORDS) -> DataFrame:
    """Return (later, earlier, first_line, earlier_line, n_lines) for aligned blocks of at least `min_words` words.

    `later` and `earlier` are structs containing the `doc_id`. Lines are numbered from 0 and match if their
    words match. The blocks cover every line that is part of such a block in any earlier document.
    """
    if min_words < 1:
        raise ValueError(f"min_words must be at least 1, not {min_words}")
    anchors = store(_build_anchors(docs, min_words), "line-anchors").frame
    location = struct("doc", "start")
    anchor_stats = anchors.groupBy("anchor").agg(
        count("*").alias("occurrences"), F.min(location).alias("source")
    )
    repeated_anchors = store(anchor_stats.filter("occurrences > 1"), "repeated-anchors")
    # Materialize this join: Spark only splits a skewed key if no downstream operator needs its rows co-located.
    shared_anchors = store(
        anchors.join(repeated_anchors.lookup(), "anchor"), "shared-anchors"
    ).frame

    rare_anchors = shared_anchors.filter(
        col("occurrences").between(3, RARE_OCCURRENCES)
    ).drop("source")
    pairs = shared_anchors.unionByName(
        rare_anchors.join(
            rare_anchors.select("anchor", location.alias("source")), "anchor"
        )
    )
    run = struct("start", col("source.start").alias("earlier_start"), "lines", "words")
    overlaps = (
        pairs.filter(col("source.doc") < col("doc"))
        .groupBy(col("doc").alias("later"), col("source.doc").alias("earlier"))
        .agg(sort_array(collect_set(run)).alias("runs"))
    )
    blocks_schema = "array<struct<first_line: int, earlier_line: int, n_lines: int>>"
    align_udf = udf(
        lambda runs: _align_blocks(runs, min_words), blocks_schema, useArrow=True
    )
    return overlaps.select("later", "earlier", inline(align_udf("runs")))


def _document_key() -> Column:
    """Return a key that identifies documents and sorts them from earliest to latest."""
    doc_id = col("doc_id").cast("long")
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        xxhash64("text").alias("digest"),
    )


def _split_lines() -> Column:
    return split(text_or_empty(), LINE_BREAK)


def _build_anchors(docs: DataFrame, min_words: int) -> DataFrame:
    """Return (doc, start, lines, words, anchor) for the shortest `min_words`-word runs from and up to each line."""

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, DOCUMENTS_PER_STEP):
                yield _extract_line_runs(
                    batch.slice(offset, DOCUMENTS_PER_STEP), min_words
                )

    lines_df = docs.select(
        _document_key().alias("doc"),
        _split_lines().cast("array<binary>").alias("lines"),
    )
    schema = f"doc {lines_df.schema['doc'].dataType.simpleString()}, start long, lines array<long>, words array<long>"
    return lines_df.mapInArrow(extract_runs, schema).withColumn(
        "anchor", xxhash64("lines")
    )


def _extract_line_runs(batch: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    lines = batch["lines"].flatten().to_pylist()
    hashes = np.empty(len(lines), np.uint64)
    word_counts = np.empty(len(lines), np.int64)
    for i, words in enumerate(map(bytes.split, lines)):
        hashes[i], word_counts[i] = xxhash.xxh3_64_intdigest(b" ".join(words)), len(
            words
        )
    doc_bounds = np.concatenate(
        [[0], np.cumsum(batch["lines"].value_lengths().to_numpy())]
    )
    word_offsets = np.concatenate([[0], np.cumsum(word_counts)])

    nonblank = np.flatnonzero(word_counts)
    forward = np.stack(
        [nonblank, np.searchsorted(word_offsets, word_offsets[nonblank] + min_words)]
    )
    backward = np.stack(
        [
            np.searchsorted(
                word_offsets, word_offsets[nonblank + 1] - min_words, "right"
            )
            - 1,
            nonblank + 1,
        ]
    )
    rows = np.tile(np.searchsorted(doc_bounds, nonblank, "right") - 1, 2)
    starts, ends = np.concatenate([forward, backward], axis=1)
    in_bounds = np.flatnonzero(
        (starts >= doc_bounds[rows]) & (ends <= doc_bounds[rows + 1])
    )
    unique_runs = in_bounds[
        np.unique(
            starts[in_bounds] * len(word_offsets) + ends[in_bounds], return_index=True
        )[1]
    ]
    rows, starts, counts = (
        rows[unique_runs],
        starts[unique_runs],
        ends[unique_runs] - starts[unique_runs],
    )

    line_indices = expand_ranges(starts, counts)
    offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
    return pa.record_batch(
        {
            "doc": batch["doc"].take(rows),
            "start": starts - doc_bounds[rows],
            "lines": pa.ListArray.from_arrays(
                offsets, hashes.view(np.int64)[line_indices]
            ),
            "words": pa.ListArray.from_arrays(offsets, word_counts[line_indices]),
        }
    )


def _align_blocks(runs: list[Row], min_words: int) -> list[Block]:
    """Return the blocks shared by one document pair.

    A diff preserves order, so moved and repeated runs are split in half and realigned recursively.
    """
    later = {
        run.start + i: line
        for run in runs
        for i, line in enumerate(zip(run.lines, run.words))
    }
    earlier = {
        run.earlier_start + i: line
        for run in runs
        for i, line in enumerate(zip(run.lines, run.words))
    }
    later_idx = sorted(later)
    earlier_idx = sorted(earlier)
    matches = patience_diff(
        [later[i] for i in later_idx], [earlier[i] for i in earlier_idx]
    )

    blocks, covered = [], set()
    keyed_matches = [
        (later_idx[i] - k, earlier_idx[j] - k, later_idx[i], earlier_idx[j])
        for k, (i, j) in enumerate(matches)
    ]
    for _, consecutive in groupby(keyed_matches, key=lambda match: match[:2]):
        _, _, later_lines, earlier_lines = zip(*consecutive)
        if sum(later[i][1] for i in later_lines) >= min_words:
            blocks.append((later_lines[0], earlier_lines[0], len(later_lines)))
            covered.update(later_lines)

    unmatched = [
        run
        for run in runs
        if not covered.issuperset(range(run.start, run.start + len(run.lines)))
    ]
    for half in filter(
        None, (unmatched[: len(unmatched) // 2], unmatched[len(unmatched) // 2 :])
    ):
        blocks += _align_blocks(half, min_words)
    return blocks
