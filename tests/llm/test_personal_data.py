"""All addresses, cards, phone numbers, passwords and keys here are made up for the tests."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import inline, lit, size

from milepost.llm import queries
from milepost.llm.personal_data import BootstrapConfig, find_personal_data
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_docs_df,
    read_input_rows,
    generate_text,
    runs_without_python_stages,
    write_corpus,
)
from tests.samples import frame, rows_equal


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_digits = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits(value)))
    ]
    return 16 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(digits(value)) <= 15,
    ),
}


def expected_row(doc_id, text):
    spans = [
        [
            f"{kind}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        for kind, (pattern, is_valid) in REFERENCE_PII_PATTERNS.items()
    ]
    return (
        doc_id,
        *map(len, spans),
        hashlib.sha256(",".join(sum(spans, [])).encode()).hexdigest(),
    )


def learned_values(result_df):
    rows = result_df.collect()
    return {
        (span.kind, row.text[span.start : span.end])
        for row in rows
        for span in row.spans
        if span.learned
    }


def test_validated_spans_match_reference_regexes(spark, tables, tmp_path):
    rng = random.Random(0)
    fragments = [
        "4111 1111 1111 1111",
        "a@b.c",
        "1.2.3.4",
        "+1 (555) 010-9999",
        "256",
        "0007",
        *"\U0001f600é@.-+() _x9\n",
    ]
    fuzz_docs = [
        (-n, "".join(rng.choices(fragments, k=rng.randrange(25))))
        for n in range(1, 1500)
    ]
    rows = [
        *read_input_rows(tables, "documents", "doc_id", "text"),
        *EDGE_CASE_DOCS,
        *fuzz_docs,
        (-2000, "é 10.0.0.1, " * 700),
    ]
    result_df = queries.personal_data(spark, write_corpus(tmp_path, documents=rows))
    assert rows_equal(
        result_df.select(result_df.columns[:6]), [expected_row(*row) for row in rows]
    )
    assert result_df.filter(
        "n_learned = 0 AND sha2(spans, 256) != base_sha256"
    ).isEmpty()


def test_random_contexts_produce_no_learned_spans(spark, tables):
    result_df = find_personal_data(
        queries.read_corpus_table(spark, tables, "documents"),
        settings=BootstrapConfig(labels={}),
    )
    assert {
        span.learned
        for row in result_df.select("spans").collect()
        for span in row.spans
    } == {False}


def test_learns_only_token_assignments_in_sample_data_without_python_stages(
    spark, tables
):
    rows = []
    assert runs_without_python_stages(
        spark, lambda: rows.extend(queries.personal_data(spark, tables).collect())
    )
    expected = {
        (doc_id, f"identifier:{match.start(1)}:{match.end(1)}")
        for doc_id, text in read_input_rows(tables, "documents", "doc_id", "text")
        for match in re.finditer(r'(?i)token = "(\w+)"', text or "")
    }
    assert {
        (row.doc_id, span)
        for row in rows
        for span in row.spans.split(",")
        if "identifier" in span
    } == expected
    assert expected and sum(row.n_learned for row in rows) == len(expected)


def test_labels_detect_free_form_pii_and_bootstrap_new_patterns(spark):
    keys = [f"k{n:03}x9Tq" for n in range(20)]
    texts = [
        f'{generate_text(key, 2)} API_KEY = "{key}" {generate_text(n, 2)}'
        for n, key in enumerate(keys)
    ]
    texts += [
        f"{generate_text(key * 2, 2)} bearer {key} {generate_text(key * 3, 2)}"
        for key in [*keys, "unseen42"]
    ]
    texts += ["Passport no.: X1234567", '{"password": "hunter22"}']
    texts += ["token 7654321", "tokens: 1234567", "token:\n765432"]
    expected = {("secret", key) for key in [*keys, "unseen42", "hunter22"]} | {
        ("national_id", "X1234567")
    }
    assert (
        learned_values(find_personal_data(create_docs_df(spark, enumerate(texts))))
        == expected
    )
    with pytest.raises(ValueError, match="one or two words"):
        BootstrapConfig(labels={"secret": ["api_key"]})


def test_long_repetitive_inputs_do_not_overflow_or_hang(spark):
    texts = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + "@",
        "a@" + "b." * 100_000 + "c",
        "x@y.z, " * 20_000,
    ]
    result_df = find_personal_data(create_docs_df(spark, enumerate(texts)))
    assert rows_equal(
        result_df.select("doc_id", size("spans")), enumerate([0, 0, 0, 1, 20_000])
    )


def test_bootstrapping_finds_unseen_identifiers_over_multiple_rounds(
    spark, either_join
):
    def build_sentence(cue, value):
        return f"{generate_text(value + cue, 3)} {cue} {value}. {generate_text(cue + value, 3)}"

    texts = [build_sentence("ring", f"+44 20 7946 {n:04}") for n in range(200)]
    texts += [
        build_sentence(cue, f"0207946{n:04}")
        for n in range(30)
        for cue in ("ring", "dial")
    ]
    texts += [
        build_sentence("dial", "555-0100"),
        build_sentence("invoice", "555-0100"),
        build_sentence("ring", "2024"),
    ]
    texts += [build_sentence("invoice", f"INV-{n:05}") for n in range(30)]
    docs_df = create_docs_df(spark, enumerate(texts))

    first_round_values = {("phone", f"0207946{n:04}") for n in range(30)}
    assert (
        learned_values(find_personal_data(docs_df, settings=BootstrapConfig(rounds=1)))
        == first_round_values
    )
    result_df = find_personal_data(docs_df)
    assert learned_values(result_df) == first_round_values | {("phone", "555-0100")}
    assert result_df.filter(size("spans") == 1).count() == 262


def test_custom_seeds_define_new_kind_and_duplicates_add_no_evidence(spark):
    badges = [f"badge B-{n:05} {generate_text(n, 2)}" for n in range(13)]
    duplicates = ["write to someone@example.org today"] * 50 + [
        "write to X-12345678 today"
    ]
    seeds_df = frame(
        spark,
        [*[("staff", f"B-{n:05}") for n in range(12)], (None, None)],
        "kind string, value string",
    )
    result_df = find_personal_data(
        create_docs_df(spark, enumerate(badges + duplicates)), seeds_df
    )
    assert learned_values(result_df) == {("staff", f"B-{n:05}") for n in range(13)}


def test_handles_column_name_collisions_and_empty_input(spark):
    docs_df = create_docs_df(spark, [(None, "a@b.org")] * 2).withColumns(
        {name: lit(7) for name in ("spans", "key", "mention")}
    )
    result_df = find_personal_data(docs_df).select("key", "mention", inline("spans"))
    assert rows_equal(result_df, [(7, 7, 0, 7, "email", 1.0, False)] * 2)
    assert find_personal_data(docs_df.limit(0)).isEmpty()
