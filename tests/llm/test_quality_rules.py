import random
from collections import Counter

from pyspark.sql.functions import lit
from pytest import approx

from milepost.llm import queries
from milepost.llm.quality_rules import drop_rejected, evaluate_hosts, evaluate_documents
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    read_input_rows,
    generate_text,
    runs_without_python_stages,
    words,
    write_corpus,
)
from tests.samples import frame, collect_by_key, rows_equal

DOCS_WITH_SOURCE_SCHEMA = "doc_id long, text string, source string"


def base_signals(text):
    tokens = words(text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    num_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    lines = [line for line in (text or "").split("\n") if words(line)]
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 50 or 100 * num_repeated > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_signals_match_reference_on_sample_and_edge_case_documents(
    spark, tables, tmp_path
):
    rng = random.Random(0)
    fuzz_docs = [
        (-n, "".join(rng.choices("ab  \n\n\t#\U0001f600", k=rng.randrange(200))))
        for n in range(1, 200)
    ]
    rows = [
        *read_input_rows(tables, "documents", "doc_id", "text"),
        *EDGE_CASE_DOCS,
        *fuzz_docs,
        (-500, "again and " * 60_000),
    ]
    result_df = queries.host_quality(spark, write_corpus(tmp_path, documents=rows))
    assert rows_equal(
        result_df.select(result_df.columns[:7]),
        [(doc_id, *base_signals(text)) for doc_id, text in rows],
    )
    assert result_df.filter("base_failed AND kept OR kept IS NULL").isEmpty()


def test_verdicts_match_labels_without_python_stages(spark, tables):
    rows = []
    assert runs_without_python_stages(
        spark, lambda: rows.extend(queries.host_quality(spark, tables).collect())
    )
    labels = dict(read_input_rows(tables, "labels", "doc_id", "quality"))
    assert all(
        row.kept == labels[row.doc_id]
        for row in rows
        if row.doc_id in labels and row.n_words >= 50
    )


def test_values_at_threshold_pass(spark):
    half_repeated = (
        f"{generate_text(1, 25)} {generate_text(2, 50)} {generate_text(1, 25)}"
    )
    texts = [
        generate_text(0, 50),
        generate_text(0, 49),
        half_repeated,
        half_repeated.replace(generate_text(2, 50), generate_text(2, 49)),
    ]
    result_df = evaluate_documents(
        frame(
            spark,
            [(n, text, None) for n, text in enumerate(texts)],
            DOCS_WITH_SOURCE_SCHEMA,
        )
    )
    assert collect_by_key(result_df.select("doc_id", "failed_rules"), 1) == {
        0: [],
        1: ["too_short"],
        2: [],
        3: ["repetitive"],
    }


def test_drops_host_with_high_failure_rate_unless_sample_is_small(spark, either_join):
    host_counts = {f"host{n}": (20, n % 4) for n in range(12)} | {
        "farm": (40, 34),
        "unlucky": (3, 2),
        None: (40, 39),
    }
    rows = [
        (n, f"short {n}" if n < failures else generate_text(f"{host} {n}", 60), host)
        for host, (total, failures) in host_counts.items()
        for n in range(total)
    ]
    duplicates = [(n, "page not found", "host0") for n in range(200)]
    retained_counts = Counter(
        row.source
        for row in drop_rejected(
            frame(spark, rows + duplicates, DOCS_WITH_SOURCE_SCHEMA)
        ).collect()
    )
    assert retained_counts == {
        host: total - failures
        for host, (total, failures) in host_counts.items()
        if host != "farm"
    }


def test_host_failure_rates_match_posterior_under_true_beta_prior(spark):
    rng = random.Random(1)
    rates = {host: rng.betavariate(2, 6) for host in range(3000)}
    outcomes = [
        (host, rng.random() < rate)
        for host, rate in rates.items()
        for _ in range(1 + host % 30)
    ]
    for host in evaluate_hosts(
        frame(spark, outcomes, "host long, failed boolean"), 0.5
    ).collect():
        assert host.failure_rate == approx(
            (host.failures + 2) / (host.documents + 8), abs=0.02
        )


def test_handles_column_name_collisions_and_empty_input(spark):
    rows = [(*row, "one") for row in EDGE_CASE_DOCS] + [
        (n, generate_text(n, 60), "one") for n in range(20)
    ]
    colliding_columns = {
        name: lit("mine")
        for name in ("kept", "Signals", "host", "others", "key", "found", "wanted")
    }
    docs_df = frame(spark, rows, DOCS_WITH_SOURCE_SCHEMA).withColumns(colliding_columns)
    valid_df = drop_rejected(docs_df)
    assert valid_df.columns == docs_df.columns
    assert rows_equal(
        valid_df,
        [
            (*row, *["mine"] * len(colliding_columns))
            for row in rows
            if len(words(row[1])) >= 50
        ],
    )
    assert (
        evaluate_documents(docs_df).filter("kept AND found = 'mine'").count()
        == valid_df.count()
    )
    assert drop_rejected(docs_df.limit(0)).isEmpty()
