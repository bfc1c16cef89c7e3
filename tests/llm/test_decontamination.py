import hashlib
import random
import re
from collections import defaultdict

from pyspark.sql.functions import expr, lit

from milepost.llm import queries
from milepost.llm.decontamination import LeakRule, _segments_between_spans, _match_leaks
from milepost.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    SCHEMAS,
    create_docs_df,
    read_input_rows,
    lower,
    generate_text,
    write_corpus,
)
from tests.samples import frame, rows_equal


def tokenize_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))


def contamination_by_brute_force(docs, items, rule=LeakRule()):
    """Yield (doc_id, word count, contaminated word count, matched item ids) for each document."""
    ngram_index = defaultdict(set)
    for item_id, tokens in [
        (item_id, tokenize_words(text))
        for item_id, text in items
        if tokenize_words(text)
    ]:
        width = rule.window(len(tokens))
        for start in range(len(tokens) - width + 1):
            ngram_index[tokens[start : start + width]].add(item_id)
    widths = set(map(len, ngram_index))
    for doc_id, text in docs:
        tokens, matched_positions, matched_ids = tokenize_words(text), set(), set()
        for start, width in [
            (start, width)
            for width in widths
            for start in range(len(tokens) - width + 1)
        ]:
            if item_ids := ngram_index.get(tokens[start : start + width]):
                matched_positions.update(range(start, start + width))
                matched_ids |= item_ids
        yield doc_id, len(tokens), len(matched_positions), sorted(
            map(str, matched_ids - {None})
        )


def create_benchmark_df(spark, rows):
    return frame(spark, rows, SCHEMAS["benchmark"])


def test_suffix_automaton_tracks_longest_match():
    rng = random.Random(0)
    for _ in range(300):
        items = [bytes(rng.choices(range(3), k=rng.randrange(10))) for _ in range(4)]
        text, automaton = bytes(rng.choices(range(4), k=30)), SuffixAutomaton(items)
        joined_items = b"|".join(items)
        expected_lengths = [
            max(n for n in range(end + 1) if text[end - n : end] in joined_items)
            for end in range(1, 31)
        ]
        assert [length for _, length in automaton.walk(text)] == expected_lengths
        assert len(automaton.depth) <= 2 * sum(map(len, items)) + 1


def test_matches_brute_force_on_sample_data_and_edge_cases(spark, tables, tmp_path):
    docs = [*read_input_rows(tables, "documents", "doc_id", "text"), *EDGE_CASE_DOCS]
    edge_case_items = [
        (None, "WORD"),
        (900, None),
        (901, "?!"),
        (1000, generate_text("twice", 12)),
        (1000, generate_text("long 799", 9)),
    ]
    items = [
        *read_input_rows(tables, "benchmark", "item_id", "text"),
        *edge_case_items,
        *[(99, generate_text("twice", 30))] * 2,
    ]
    expected = [
        (
            doc_id,
            num_words,
            num_leaked,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            num_leaked > 0,
        )
        for doc_id, num_words, num_leaked, item_ids in contamination_by_brute_force(
            docs, items
        )
    ]
    result_df = queries.benchmark_leaks(
        spark, write_corpus(tmp_path, documents=docs, benchmark=items)
    )
    assert rows_equal(result_df.drop("longest_leak"), expected)


def test_detects_overlapping_items_across_blocks(spark, either_join):
    rng = random.Random(1)
    rule = LeakRule(min_words=6, min_coverage=0.8, block_bytes=400)
    items = [(n, " ".join(rng.choices("abé", k=rng.randint(4, 14)))) for n in range(20)]
    docs = [
        (n % 150, ", ".join(rng.choices("abéABx", k=rng.randrange(60))))
        for n in range(200)
    ]
    result_df = _segments_between_spans(
        create_docs_df(spark, docs), create_benchmark_df(spark, items), rule
    )
    leaked_word_count = expr(
        "aggregate(leak_spans, 0L, (n, span) -> n + span.end_word - span.first_word)"
    )
    assert rows_equal(
        result_df.select("doc_id", "n_words", leaked_word_count, "leaked_items"),
        contamination_by_brute_force(docs, items, rule),
    )


def test_multi_block_benchmark_scans_documents_once(spark, tables):
    docs = read_input_rows(tables, "documents", "doc_id", "text") + EDGE_CASE_DOCS
    items = read_input_rows(tables, "benchmark", "item_id", "text")
    rule = LeakRule(block_bytes=sum(len(text) for _, text in items) // 2)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    result_df = _segments_between_spans(
        create_docs_df(spark, docs).mapInArrow(count_rows, DOCS_SCHEMA),
        create_benchmark_df(spark, items),
        rule,
    )
    assert rows_read.value == len(docs)
    leaked_word_count = expr(
        "aggregate(leak_spans, 0L, (n, span) -> n + span.end_word - span.first_word)"
    )
    assert rows_equal(
        result_df.select("doc_id", "n_words", leaked_word_count, "leaked_items"),
        contamination_by_brute_force(docs, items),
    )


def test_removes_leaked_spans_without_creating_new_matches(spark):
    filler = f"É {generate_text(0, 20)}"
    cases = [
        (1, f"red RED, fox fox! {filler} red fox", f"red … fox! {filler} …"),
        (2, "a red fox", None),
    ]
    docs_df = create_docs_df(
        spark, [case[:2] for case in cases] + EDGE_CASE_DOCS
    ).withColumns({"share": lit(7), "key": lit(7)})
    cleaned_df = _match_leaks(docs_df, create_benchmark_df(spark, [(1, "Red fox")]))
    assert rows_equal(
        cleaned_df, [(*row, 7, 7) for row in [(1, cases[0][2]), *EDGE_CASE_DOCS]]
    )


def test_handles_empty_tables(spark):
    docs_df = create_docs_df(spark, EDGE_CASE_DOCS)
    benchmark_df = create_benchmark_df(spark, [(1, "word")])
    assert rows_equal(_match_leaks(docs_df, benchmark_df.limit(0)), EDGE_CASE_DOCS)
    assert _segments_between_spans(docs_df.limit(0), benchmark_df).isEmpty()
