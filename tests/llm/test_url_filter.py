import itertools
import random

import pytest
from pyspark.sql.functions import col, lit

from milepost.llm import queries
from milepost.llm.segmentation import UNKNOWN_LETTER_COST, segment_names, viterbi
from milepost.llm.url_filter import classify_urls
from milepost.llm.url_rules import check_rules, apply_url_rules
from tests.llm.corpus import write_corpus
from tests.samples import frame, collect_by_key, rows_equal

RULES_SCHEMA = "rule string, verdict string"
BENIGN_WORDS = (
    "garden river school library museum music bread travel middle essex".split()
)
SPAM_WORDS = "lucky spin bonus cheap winner cash".split()


@pytest.fixture
def corpus(spark):
    return frame(
        spark,
        [(" ".join(BENIGN_WORDS + SPAM_WORDS + ["the", "The,", "sex", "es"]),)] * 20
        + [(None,)],
        "text string",
    )


def test_viterbi_finds_minimum_cost_segmentation():
    def compute_cost(segments):
        return sum(
            min(word_costs.get(segment, 99), 4 + UNKNOWN_LETTER_COST * len(segment))
            for segment in segments
        )

    rng = random.Random(0)
    for _ in range(200):
        name = "".join(rng.choices("abc", k=rng.randint(1, 9)))
        word_costs = {
            "".join(rng.choices("ab", k=rng.randint(1, 3))): rng.uniform(1, 9)
            for _ in range(6)
        }
        edges = [
            (i, len(word), word_costs[word])
            for word in word_costs
            for i in range(len(name))
            if name.startswith(word, i)
        ]
        boundary_sets = [
            boundaries
            for n in range(len(name))
            for boundaries in itertools.combinations(range(1, len(name)), n)
        ]
        segmentations = [
            [name[a:b] for a, b in itertools.pairwise((0, *boundaries, len(name)))]
            for boundaries in boundary_sets
        ]
        actual = viterbi(name, edges, 4)
        assert actual in segmentations and compute_cost(actual) == pytest.approx(
            min(map(compute_cost, segmentations))
        )


def test_segments_names_into_corpus_words(spark, corpus):
    names = ["therivergarden", "essexmuseum", "cheapqzxvcasino", "qqq", "qqq", "", None]
    assert collect_by_key(
        segment_names(frame(spark, zip(names), "name string"), corpus, ["casino"]), 1
    ) == {
        "therivergarden": ["the", "river", "garden"],
        "essexmuseum": ["essex", "museum"],
        "cheapqzxvcasino": ["cheap", "qzxv", "casino"],
        "qqq": ["qqq"],
    }


def test_classifies_unseen_word_combinations(spark, corpus, either_join):
    urls = [
        (f"http://{a}{b}.org/{b}", vocab is SPAM_WORDS)
        for vocab in (BENIGN_WORDS, SPAM_WORDS)
        for a, b in itertools.permutations(vocab, 2)
    ]
    random.Random(0).shuffle(urls)
    train_df, held_out_df = (
        frame(spark, split, "url string, blocked boolean")
        for split in (urls[:70], urls[70:])
    )
    classified_df = classify_urls(held_out_df, corpus, examples=train_df)
    assert rows_equal(classified_df.select("url", col("verdict") == "block"), urls[70:])


def test_applies_rules_and_handles_edge_case_urls(spark, tmp_path):
    cases = [
        ("http://a.com/x?y/#z", "a.com", "/x", "com/", "allow"),
        ("http://casino.com/", "casino.com", "/", "com/", "allow"),
        (
            "HTTP://M.Example.COM/en/1",
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "http://x.www.example.com/en/",
            "x.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("x://net/es/a://b", "net", "/es/a://b", "net/es/", "block"),
        ("http://a.net/ES/", "a.net", "/ES/", None, "allow"),
        ("http://a.com", "a.com", "", None, "allow"),
        ("http://a.com:80/%zz\n", "a.com:80", "/%zz\n", None, "allow"),
        ("http://Éa.org?q=/", "Éa.org", "", None, "allow"),
        ("http://a.org/" + "long" * 3000, "a.org", "/" + "long" * 3000, None, "allow"),
        *[(url, "", "", None, "allow") for url in (None, None, "", "a.com/en/", "://")],
    ]
    result_df = queries.url_verdicts(
        spark, write_corpus(tmp_path, pages=[(None, case[0], None) for case in cases])
    )
    assert rows_equal(
        result_df.drop("block_odds"), [(None, *case[1:]) for case in cases]
    )


def test_rule_lookup_matches_brute_force(spark, either_join):
    def generate_host_and_path():
        return ".".join(
            rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, 4))
        ), "/" + "".join(rng.sample("xy/", 2))

    def get_expected_row(host, path):
        parsed_rules = {rule: rule.split("/", 1) for rule in rules}
        matches = [
            rule
            for rule, (domain, prefix) in parsed_rules.items()
            if f".{host}".endswith(f".{domain}") and path[1:].startswith(prefix)
        ]
        rule = (
            min(matches, key=lambda rule: (-len(rule), rule))
            if path and matches
            else None
        )
        return host, path, rules.get(rule, "open"), rule

    rng = random.Random(0)
    url_prefixes = [
        host + path[: rng.randint(2, 3)]
        for host, path in (generate_host_and_path() for _ in range(60))
    ]
    rules = {rule: rng.choice(["allow", "block"]) for rule in url_prefixes} | {
        "b/": "block"
    }
    urls = [*[generate_host_and_path() for _ in range(400)], ("", ""), ("b", "")]
    urls_df = frame(
        spark,
        [(*url, "open") for url in urls],
        "host string, path string, verdict string",
    )
    rules_df = frame(
        spark,
        [*rules.items(), ("b/", "allow"), ("a/", None), (None, "block")],
        RULES_SCHEMA,
    )
    check_rules(rules_df)
    for rule_source in (rules_df, rules):
        assert rows_equal(
            apply_url_rules(urls_df, rule_source),
            [get_expected_row(*url) for url in urls],
        )
    assert (
        apply_url_rules(urls_df, rules_df.limit(0))
        .filter("rule IS NOT NULL OR verdict != 'open'")
        .isEmpty()
    )


def test_handles_large_blocklist_for_skewed_host(spark, corpus):
    ids_df = spark.range(200_000)
    rules_df = ids_df.selectExpr(
        "concat('river.org/', 2 * id, '/') AS rule", "'block' AS verdict"
    )
    pages_df = ids_df.filter("id < 2000").selectExpr(
        "id", "concat('http://www.river.org/', id, '/x') AS url"
    )
    verdict_counts_df = (
        classify_urls(pages_df, corpus, rules_df)
        .groupBy(col("id") % 2, "verdict")
        .count()
    )
    assert rows_equal(verdict_counts_df, [(0, "block", 1000), (1, "allow", 1000)])
    with pytest.raises(ValueError, match="host/path"):
        classify_urls(
            pages_df, corpus, frame(spark, [("river.org/", "maybe")], RULES_SCHEMA)
        )


def test_blocks_only_spam_hosts_in_sample_data_when_no_rule_matches(spark, tables):
    unmatched_rows = (
        queries.url_verdicts(spark, tables).filter("rule IS NULL").collect()
    )
    assert {row.verdict for row in unmatched_rows} == {"allow", "block"}
    assert all((row.verdict == "block") == ("-" in row.host) for row in unmatched_rows)


def test_handles_column_name_collisions_and_empty_input(spark, corpus):
    pages_df = frame(spark, [("http://river.org/a",)], "url string")
    pages_df = pages_df.withColumns(
        {name: lit(7) for name in ("host", "verdict", "key", "word", "blocked")}
    )
    assert rows_equal(
        classify_urls(pages_df, corpus).select("host", "verdict", "key"),
        [("river.org", "allow", 7)],
    )
    assert classify_urls(pages_df.limit(0), corpus.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="host/path"):
        classify_urls(pages_df, corpus, {"com": "allow"})
