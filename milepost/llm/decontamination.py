"""Detect and remove benchmark contamination by streaming documents through a suffix automaton.

Texts are compared word by word: A-Z is lowercased, and every non-alphanumeric ASCII character is a separator.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    lit,
    octet_length,
    pmod,
    regexp_count,
    size,
    sort_array,
    substring,
    transform,
    try_divide,
    udf,
    when,
    xxhash64,
)

from milepost import limits
from milepost.llm.batches import slice_batches, split_words
from milepost.llm.frames import (
    add_lookup_columns,
    fingerprint,
    index_range,
    let,
    unique_column_name,
    store,
    text_or_empty,
)
from milepost.llm.suffix_automaton import ROOT, SuffixAutomaton
from milepost.llm.window_filter import WindowFilter
from milepost.storage.scratch import Measured

WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Spans are zero-based, half-open ranges of word and UTF-8 byte offsets.
SPAN_FIELDS = ("first_word", "end_word", "first_byte", "end_byte")
SPANS = f"array<struct<{', '.join(f'{name}: long' for name in SPAN_FIELDS)}>>"
Span = tuple[int, int, int, int]


@dataclass(frozen=True)
class LeakRule:
    """A match counts as a leak if it has at least `min_words` words or covers `min_coverage` of the item's words."""

    min_words: int = 10
    min_coverage: float = 1.0
    block_bytes: int = (
        2 << 20
    )  # bytes of item text per automaton, which needs about 100x this in task memory

    def __post_init__(self):
        if self.min_words < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "min_words must be at least 1, and min_coverage above 0 and at most 1"
            )

    def window(self, item_words: int) -> int:
        """Return the minimum match length that counts as a leak for an item with `item_words` words."""
        return min(self.min_words, math.ceil(self.min_coverage * item_words))


def _segments_between_spans(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Add `n_words`, `leak_spans`, `leaked_items` and `longest_leak` to `docs`, given (item_id, text) `items`.

    Spans are disjoint and sorted. `leaked_items` contains the distinct item IDs as sorted strings, and
    `longest_leak` is the word count of the longest single match. Benchmarks of any size are processed in
    blocks. The full corpus is searched only once: with multiple blocks, texts are first prefiltered by a
    Bloom filter over all item windows, which has no false negatives.

    Null and empty texts have no words, and long texts are never truncated. Items without words are ignored;
    items with a null ID are matched but not listed. A passage that matches several items lists them all.
    Duplicate rows get identical results. Empty `items` produces no leaks, and empty `docs` produces no rows.
    Other columns are preserved, except that any with the same name as an output column are overwritten.
    """

    def build_columns(match: Column) -> dict[str, Column]:
        return {
            "leak_spans": coalesce(match["spans"], array().cast(SPANS)),
            "leaked_items": coalesce(match["items"], array().cast("array<string>")),
            "longest_leak": coalesce(match["longest"], lit(0)),
        }

    docs_with_counts = docs.withColumn(
        "n_words", regexp_count(text_or_empty(), lit(WORD)).cast("long")
    )
    return add_lookup_columns(
        docs_with_counts,
        fingerprint(text_or_empty()),
        _leaks(docs, items, rule),
        build_columns,
    )


def _match_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    marker: str = "…",
    max_leak_ratio: float = 0.5,
) -> DataFrame:
    """Replace each span reported by `_segments_between_spans` with `marker`, modifying only the `text` column.

    The default marker is tokenized as a word, so the text on either side cannot combine into a new match.
    A document is dropped if the spans cover more than `max_leak_ratio` of its bytes. Uncontaminated rows,
    including those with null text, are returned unchanged.
    """
    ratio_col = unique_column_name(docs, "share")

    def build_columns(match: Column) -> dict[str, Column]:
        spans = match["spans"]
        leaked_bytes = aggregate(
            spans,
            lit(0.0),
            lambda acc, span: acc + span["end_byte"] - span["first_byte"],
        )
        redacted_text = let(
            col("text").cast("binary"),
            lambda raw: array_join(_between(raw, spans), marker),
        )
        return {
            "text": when(spans.isNotNull(), redacted_text).otherwise(col("text")),
            ratio_col: coalesce(
                try_divide(leaked_bytes, octet_length("text")), lit(0.0)
            ),
        }

    cleaned_docs = add_lookup_columns(
        docs, fingerprint(text_or_empty()), _leaks(docs, items, rule), build_columns
    )
    return cleaned_docs.filter(col(ratio_col) <= max_leak_ratio).drop(ratio_col)


def _between(text_bytes: Column, spans: Column) -> Column:
    def extract_segment(index: Column) -> Column:
        start = coalesce(get(spans, index - 1)["end_byte"], lit(0))
        end = coalesce(get(spans, index)["first_byte"], F.length(text_bytes))
        return substring(
            text_bytes, (start + 1).cast("int"), (end - start).cast("int")
        ).cast("string")

    return transform(index_range(size(spans) + 1), extract_segment)


def _leaks(docs: DataFrame, items: DataFrame, rule: LeakRule) -> Measured:
    """Return (key, spans, items, longest) for each distinct contaminated text."""
    texts = docs.select(text_or_empty().alias("text"))
    benchmark = store(
        items.select(
            col("item_id").cast("string"), text_or_empty().alias("text")
        ).distinct(),
        "items",
    )
    if benchmark.size > rule.block_bytes:
        texts = _prefilter_texts(texts, benchmark, rule)
    matches = reduce(
        DataFrame.union,
        [
            _scan_for_leaks(texts, block, rule)
            for block in _partition_items(benchmark, rule.block_bytes)
        ],
    )
    merge_spans_udf = udf(_merge_spans, SPANS, useArrow=True)
    matches_by_text = matches.distinct().groupBy("key")
    leaks = matches_by_text.agg(
        merge_spans_udf(flatten(collect_list("spans"))).alias("spans"),
        sort_array(array_distinct(flatten(collect_list("items")))).alias("items"),
        F.max("longest").alias("longest"),
    )
    return store(leaks, "leaks")


def _partition_items(items: Measured, block_bytes: int) -> Iterator[pa.Table]:
    """Hash-partition `items` into blocks of about `block_bytes`, based on their measured size."""
    num_blocks = max(1, math.ceil(items.size / block_bytes))
    for block_id in range(num_blocks):
        yield items.frame.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        ).toArrow()


def _prefilter_texts(texts: DataFrame, items: Measured, rule: LeakRule) -> DataFrame:
    """Return the texts that may contain an item window, using a Bloom filter capped at the broadcast size limit."""
    spark = texts.sparkSession
    bloom_filter = WindowFilter.empty(min(items.size, limits.broadcast_bytes(spark)))
    for block in _partition_items(items, rule.block_bytes):
        words = split_words(block["text"].combine_chunks(), SEPARATORS)
        bloom_filter.add(
            words,
            [rule.window(word_count) for word_count in np.diff(words.bounds).tolist()],
        )
    broadcast_filter = spark.sparkContext.broadcast(tuple(bloom_filter))

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_filter = WindowFilter(*broadcast_filter.value)
        for batch in slice_batches(batches):
            yield batch.filter(
                local_filter.may_hold(split_words(batch["text"], SEPARATORS))
            )

    candidates = store(texts.mapInArrow(filter_batches, texts.schema), "suspect-texts")
    broadcast_filter.destroy()
    return candidates.frame


def _scan_for_leaks(texts: DataFrame, block: pa.Table, rule: LeakRule) -> DataFrame:
    broadcast_block = texts.sparkSession.sparkContext.broadcast(block)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _ItemIndex(broadcast_block.value, rule)
        spans_type = pa.list_(pa.struct([(name, pa.int64()) for name in SPAN_FIELDS]))
        for batch in slice_batches(batches):
            if leaks := list(index.search(batch["text"])):
                row_indices, spans, item_ids, longest = zip(*leaks)
                columns = {
                    "spans": pa.array(spans, spans_type),
                    "items": pa.array(item_ids, pa.list_(pa.string())),
                }
                yield pa.record_batch(
                    {
                        "text": batch["text"].take(list(row_indices)),
                        **columns,
                        "longest": longest,
                    }
                )

    matches = texts.mapInArrow(
        scan_batches, f"text string, spans {SPANS}, items array<string>, longest long"
    )
    stored_matches = store(
        matches.withColumn("key", fingerprint(col("text"))).drop("text"), "block-leaks"
    )
    broadcast_block.destroy()
    return stored_matches.frame


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans."""
    merged: list[Span] = []
    for first_word, end_word, first_byte, end_byte in sorted(spans):
        if not merged or first_word > merged[-1][1]:
            merged.append((first_word, end_word, first_byte, end_byte))
        elif end_word > merged[-1][1]:
            merged[-1] = (merged[-1][0], end_word, merged[-1][2], end_byte)
    return merged


class _ItemIndex:
    """Suffix automaton over a block of items, with a marked state for each window that counts as a leak."""

    def __init__(self, block: pa.Table, rule: LeakRule):
        words = split_words(block["text"].combine_chunks(), SEPARATORS)
        sequences = [
            codes.tolist() for codes in np.split(words.codes, words.bounds[1:-1])
        ]
        self.vocabulary = words.distinct
        self.automaton = SuffixAutomaton(sequences)
        self.shortest = min(
            (rule.window(len(codes)) for codes in sequences if codes), default=1
        )

        # Marked state -> window width -> IDs of the items that contain that window.
        self.marks: dict[int, dict[int, list[str | None]]] = defaultdict(dict)
        for item_id, codes in zip(block["item_id"].to_pylist(), sequences):
            width = rule.window(len(codes))
            for state in set(self.automaton.windows(codes, width)):
                self.marks[state].setdefault(width, []).append(item_id)

        # Nearest marked state on each state's suffix link path, or the root if there is none.
        self.nearest_mark = [ROOT] * len(self.automaton.depth)
        for state in np.argsort(self.automaton.depth)[1:].tolist():
            self.nearest_mark[state] = (
                state
                if state in self.marks
                else self.nearest_mark[self.automaton.link[state]]
            )

    def search(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, list[Span], list[str], int]]:
        """Yield (row index, spans, item IDs, longest match length) for each contaminated text."""
        words = split_words(texts, SEPARATORS)
        tokens = (
            pc.index_in(words.distinct, self.vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        for row, runs in self._stretches(tokens, words.bounds).items():
            spans, matched_windows, longest, row_offset = (
                [],
                set(),
                0,
                words.bounds[row],
            )
            for last, length, state, width in self._hits(tokens, runs):
                first = last + 1 - width
                end_byte = words.starts[last] + words.lengths[last]
                spans.append(
                    (
                        first - row_offset,
                        last + 1 - row_offset,
                        words.starts[first],
                        end_byte,
                    )
                )
                matched_windows.add((state, width))
                longest = max(longest, length)
            if spans:
                item_ids = {
                    item_id
                    for state, width in matched_windows
                    for item_id in self.marks[state][width]
                }
                yield row, _merge_spans(spans), sorted(item_ids - {None}), longest

    def _stretches(
        self, tokens: np.ndarray, bounds: np.ndarray
    ) -> dict[int, list[tuple[int, int]]]:
        """Return each text's in-vocabulary runs long enough for a window. Unknown tokens reset the automaton."""
        oov_positions = np.flatnonzero(tokens < 0)
        is_boundary = np.zeros(len(tokens) + 1, bool)
        is_boundary[bounds] = is_boundary[oov_positions] = is_boundary[
            oov_positions + 1
        ] = True
        run_bounds = np.flatnonzero(is_boundary)
        valid_runs = np.flatnonzero(
            (np.diff(run_bounds) >= self.shortest) & (tokens[run_bounds[:-1]] >= 0)
        )
        rows = np.searchsorted(bounds, run_bounds[valid_runs], "right") - 1
        runs_by_row = defaultdict(list)
        for row, start, end in zip(
            rows.tolist(),
            run_bounds[valid_runs].tolist(),
            run_bounds[valid_runs + 1].tolist(),
        ):
            runs_by_row[row].append((start, end))
        return runs_by_row

    def _hits(
        self, tokens: np.ndarray, runs: list[tuple[int, int]]
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (last token position, match length, marked state, window width) for each matching window."""
        for start, end in runs:
            for position, (state, length) in enumerate(
                self.automaton.walk(tokens[start:end].tolist()), start
            ):
                while (state := self.nearest_mark[state]) != ROOT:
                    yield from (
                        (position, length, state, width)
                        for width in self.marks[state]
                        if width <= length
                    )
                    state = self.automaton.link[state]
