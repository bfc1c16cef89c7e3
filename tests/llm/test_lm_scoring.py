import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np
from pyspark.sql.functions import col, expr, lit
from pytest import approx, raises

from milepost.llm import gru, queries
from milepost.llm.gru import UnitLayout, Network
from milepost.llm.lm_scoring import LanguageModel, TrainingConfig, score_documents
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_docs_df,
    read_input_rows,
    lower,
    generate_text,
    words,
)

LAYOUT = UnitLayout(np.array([0, 1, 3, 6]), end=2, hidden=4)


def random_network():
    num_weights = len(Network.untrained(LAYOUT, np.ones(6)).weights)
    return Network(LAYOUT, np.random.default_rng(0).normal(0, 0.7, num_weights))


def check_counts(rows, docs, is_held_out):
    tokenized_docs = [[*words(lower(text)), None] for _, text in docs]
    counts = Counter(
        token
        for (doc_id, _), tokens in zip(docs, tokenized_docs)
        if not is_held_out(doc_id)
        for token in tokens
    )
    total, expected = counts.total(), []
    for (doc_id, _), tokens in zip(docs, tokenized_docs):
        base_score = math.fsum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        expected.append(
            (
                doc_id,
                is_held_out(doc_id),
                len(tokens),
                sum(token in counts for token in tokens),
                total,
                base_score,
            )
        )
    assert len(rows) == len(expected)
    for actual_row, expected_row in zip(
        *[
            sorted(side, key=lambda row: (repr(row[:5]), row[5]))
            for side in (rows, expected)
        ]
    ):
        assert actual_row[:5] == expected_row[:5] and actual_row.base_score == approx(
            expected_row[5], rel=1e-10, abs=1e-10
        )
        assert -math.inf < actual_row.score < 0


def test_gradient_matches_finite_differences():
    network = random_network()
    stream = np.array([1, 4, 4, 2, 0, 5, 3, 2, 2, 1, 0, 5, 5, 3, 1, 2])
    inputs, targets = (units.reshape(2, 8).T for units in (np.roll(stream, 1), stream))
    gradient, _ = network.gradient(inputs, targets, np.zeros((2, 4)))

    def loss(delta):
        return (
            -Network(LAYOUT, network.weights + delta)
            .log_likelihoods(stream, np.array([4, 4, 1, 7]))
            .sum()
            / 16
        )

    assert gradient == approx(
        [(loss(step) - loss(-step)) / 2e-6 for step in 1e-6 * np.eye(len(gradient))],
        abs=1e-7,
    )


def test_sequence_probabilities_sum_to_one():
    sequences = np.array(list(itertools.product(range(6), repeat=3)))
    assert np.exp(
        random_network().log_likelihoods(sequences.ravel(), np.full(216, 3))
    ).sum() == approx(1)


def test_scores_are_numerically_stable_with_extreme_float32_logits():
    stream = np.random.default_rng(2).integers(6, size=50)
    lengths = np.array([20, 30])
    for offset in (-200, -55, 55, 200):
        shifted = Network(LAYOUT, random_network().weights.astype(np.float32))
        shifted.class_bias += offset
        shifted.unit_bias += offset
        assert shifted.log_likelihoods(stream, lengths) == approx(
            random_network().log_likelihoods(stream, lengths), 1e-4
        )


def test_scores_are_independent_of_window_size_and_batching(monkeypatch):
    network = random_network()
    lengths = np.array([3, 700, 1, 40])
    stream = np.random.default_rng(1).integers(6, size=lengths.sum())
    batched_scores = network.log_likelihoods(stream, lengths)
    monkeypatch.setattr(gru, "SCORED_AT_ONCE", 5)
    texts = np.split(stream, lengths.cumsum()[:-1])
    individual_scores = [
        network.log_likelihoods(text, np.array([len(text)]))[0] for text in texts
    ]
    assert batched_scores == approx(individual_scores)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, tables):
    rows = queries.recurrent_lm_scores(spark, tables).collect()
    check_counts(
        rows,
        read_input_rows(tables, "documents", "doc_id", "text"),
        lambda n: zlib.crc32(str(n).encode()) % 7 == 2,
    )
    held_out = [row for row in rows if row.held_out]
    assert sum(row.score for row in held_out) > 0.95 * sum(
        row.base_score for row in held_out
    )


def test_model_learns_word_order(spark):
    rng = random.Random(0)
    phrases = [generate_text(n, 6) for n in range(8)]
    texts = [" ".join(rng.choices(phrases, k=20)) for _ in range(600)]
    shuffled_text = " ".join(rng.sample(texts[0].split(), 120))
    scores_df = score_documents(
        create_docs_df(spark, enumerate([shuffled_text, *texts])), col("doc_id") < 2
    )
    shuffled, original = scores_df.filter("held_out").orderBy("doc_id").collect()
    assert (
        shuffled.base_score == approx(original.base_score)
        and original.score > 0.4 * shuffled.score
    )


def test_counts_are_exact_for_out_of_vocabulary_words_and_edge_cases(
    spark, either_join
):
    rows = [
        *EDGE_CASE_DOCS,
        *[(n, f"The {generate_text(n % 7, n)} the") for n in range(40)],
    ]
    docs_df = create_docs_df(spark, rows).withColumns(
        {name: lit("mine") for name in ("row", "score", "word")}
    )
    scores_df = score_documents(
        docs_df,
        col("doc_id") % 3 == 1,
        TrainingConfig(word_units=8, lexicon_words=60, rounds=1),
    )
    check_counts(
        scores_df.collect(),
        rows,
        lambda doc_id: doc_id is not None and doc_id > 0 and doc_id % 3 == 1,
    )


def test_handles_empty_training_set_and_empty_input(spark):
    docs_df = create_docs_df(spark, EDGE_CASE_DOCS[:4])
    config = TrainingConfig(rounds=1)
    check_counts(
        score_documents(docs_df, lit(True), config).collect(),
        EDGE_CASE_DOCS[:4],
        lambda doc_id: True,
    )
    assert score_documents(docs_df.limit(0), lit(False), config).isEmpty()


def test_reloaded_model_gives_same_scores_regardless_of_partitioning(spark, tmp_path):
    train_rows = [(n, generate_text(n % 7, n)) for n in range(40)]
    unseen_rows = [*EDGE_CASE_DOCS[:4], (9100, generate_text(3, 50))]
    path = str(tmp_path / "model")
    docs_df = create_docs_df(spark, train_rows + unseen_rows)
    model = LanguageModel.train(
        create_docs_df(spark, train_rows),
        TrainingConfig(word_units=8, lexicon_words=60, rounds=1),
    )
    model.save(path)
    with raises(FileExistsError):
        model.save(path)

    rows = LanguageModel.load(spark, path).score(docs_df.coalesce(1)).collect()
    assert {row.doc_id: row.score for row in rows} == approx(
        dict(model.score(docs_df)["doc_id", "score"].collect())
    )
    expected = score_documents(
        docs_df, expr("doc_id IS NULL OR doc_id >= 40"), model.settings
    ).collect()
    for column in ("n_tokens", "n_known", "train_tokens", "base_score"):
        assert {row.doc_id: row[column] for row in rows} == approx(
            {row.doc_id: row[column] for row in expected}
        )
