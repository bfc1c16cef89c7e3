import random
from itertools import pairwise

from pyspark.sql.functions import lit

from milepost.llm import queries
from milepost.llm.line_dedup import MIN_BLOCK_WORDS, common_blocks, remove_common_blocks
from milepost.llm.patience import patience_diff
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_docs_df,
    read_input_rows,
    generate_text,
    words,
)
from tests.samples import rows_equal


def dedup_by_brute_force(docs, min_words=MIN_BLOCK_WORDS):
    """Yield (doc_id, text, removed line count) after removing blocks seen in earlier documents. Ids must be unique."""
    seen_hashes = set()
    for doc_id, text in sorted(docs):
        lines = []
        for line in text.split("\n"):
            lines.append(line if words(line) or not lines else f"{lines.pop()}\n{line}")
        line_hashes, word_counts = [hash(tuple(words(line))) for line in lines], [
            len(words(line)) for line in lines
        ]
        spans = [
            (start, end)
            for start in range(len(lines))
            for end in range(start + 1, len(lines) + 1)
            if word_counts[start]
        ]
        blocks = [
            (start, end, hash(tuple(line_hashes[start:end])))
            for start, end in spans
            if sum(word_counts[start:end]) >= min_words
        ]
        removed_indices = {
            i
            for start, end, block_hash in blocks
            if block_hash in seen_hashes
            for i in range(start, end)
        }
        seen_hashes |= {block_hash for _, _, block_hash in blocks}
        yield doc_id, "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        ), len(removed_indices)


def test_patience_diff_prefers_unique_items_to_a_longer_common_subsequence():
    assert patience_diff("aaaaX", "Xaaaa") == [(4, 0)]
    assert patience_diff("pAxBxq", "rAxBxs") == [(1, 1), (2, 2), (3, 3), (4, 4)]
    rng = random.Random(0)
    for _ in range(300):
        left, right = (rng.choices(range(12), k=rng.randrange(20)) for _ in range(2))
        matches = patience_diff(left, right)
        assert all(left[i] == right[j] for i, j in matches)
        assert all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(matches))


def test_matches_brute_force_on_sample_data(spark, tables):
    expected = dedup_by_brute_force(
        read_input_rows(tables, "documents", "doc_id", "text")
    )
    assert rows_equal(queries.aligned_line_dedup(spark, tables), expected)


def test_handles_short_frequent_reordered_and_repeated_lines(spark, either_join):
    rng = random.Random(1)
    frequent_lines = [
        generate_text(n, num_words) for n, num_words in enumerate([1, 1, 2, 3, 3, 5, 9])
    ] + ["", " \r", f"  {generate_text(5, 5)}\r"]
    rare_lines = [generate_text(f"rare {n}", 12) for n in range(150)]
    docs = [
        (
            n,
            "\n".join(
                rng.choices(
                    frequent_lines + rng.sample(rare_lines, 3), k=rng.randrange(25)
                )
            ),
        )
        for n in range(150)
    ]
    assert rows_equal(
        remove_common_blocks(create_docs_df(spark, docs), removed_column="n"),
        dedup_by_brute_force(docs),
    )


def test_common_blocks_reference_only_the_earliest_source_document(spark):
    a, b, c, footer = (generate_text(n, 10) for n in range(4))
    docs = [
        (1, f"{a}\n{b}\n{c}"),
        (2, f"{c}\nnew\n{a}\n{b}"),
        *[(n, f"page {n}\n{footer}") for n in range(10, 60)],
    ]
    result_df = common_blocks(create_docs_df(spark, docs))
    result_df = result_df.selectExpr(
        "later.doc_id", "earlier.doc_id", "* EXCEPT (later, earlier)"
    )
    assert rows_equal(
        result_df,
        [(2, 1, 2, 0, 2), (2, 1, 0, 2, 1), *[(n, 10, 1, 1, 1) for n in range(11, 60)]],
    )


def test_handles_edge_cases_conflicting_columns_and_empty_tables(spark):
    line = generate_text("one", 55)
    reversed_text = "\n".join(reversed(EDGE_CASE_DOCS[9][1].split("\n")))
    duplicate_docs = [
        (None, line),
        (9100, f"{line}\n" * 5000),
        (9101, reversed_text),
        (9102, line),
        (9102, line),
    ]
    docs_df = create_docs_df(spark, EDGE_CASE_DOCS + duplicate_docs).withColumns(
        {name: lit(7) for name in ("lines", "key", "found")}
    )
    expected = EDGE_CASE_DOCS + [(doc_id, "") for doc_id, _ in duplicate_docs]
    assert rows_equal(
        remove_common_blocks(docs_df), [(*row, 7, 7, 7) for row in expected]
    )
    assert remove_common_blocks(docs_df.limit(0)).isEmpty()
