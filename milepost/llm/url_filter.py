"""Classify URLs using explicit rules, falling back to naive Bayes over host and path tokens."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    create_map,
    explode,
    lit,
    log,
    regexp_extract,
    translate,
    try_url_decode,
    when,
)

from milepost.llm.frames import add_lookup_columns, store
from milepost.llm.segmentation import letter_runs, segment_names
from milepost.llm.url_rules import Rules, check_rules, apply_url_rules, url_key
from milepost.storage.scratch import Measured

HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SMOOTHING = 1.0

# Words that mark a host as unwanted: gambling, adult content, pills, spam and trackers.
BLOCK_WORDS = (
    *("casino", "poker", "bets", "betting", "jackpot"),
    *("adult", "porn", "xxx", "escort"),
    *("pills", "viagra"),
    *("spam", "warez", "ads", "adserver"),
)


def classify_urls(
    pages: DataFrame,
    corpus: DataFrame,
    rules: Rules | None = None,
    examples: DataFrame | None = None,
    block_words: Sequence[str] = BLOCK_WORDS,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `block_odds` and `verdict` (allow or block) for the `url` of every row.

    `rules` maps "host/path" to a verdict, or is a (rule, verdict) table such as a published blocklist;
    see `apply_url_rules`. If no rule matches, a URL is blocked when its log-odds, `block_odds`, exceed 0.
    Hosts and paths are segmented using the vocabulary of the `text` column of `corpus`. The classifier
    is trained on the (url, blocked) `examples`. Without examples it is trained on all pages, labelling
    a page as blocked if its host contains a block word.

    A null URL, or one without "://", has an empty host and path. A URL without letters has log-odds of 0,
    and ties are allowed. URLs are never truncated. Duplicate URLs count once and get the same verdict.
    Examples containing nulls are ignored. Empty input produces empty output. Other columns are
    preserved unless they share a name with an added column, which overwrites them.
    """
    rules = {} if rules is None else rules
    check_rules(rules)
    labelled = (
        None
        if examples is None
        else _add_host_and_path(examples.select("url", "blocked").dropna())
    )
    urls = _add_host_and_path(
        pages.select("url")
        if labelled is None
        else pages.select("url").union(labelled.select("url"))
    )
    tokens = _tokenize_urls(urls, corpus, block_words)
    if labelled is None:
        is_host_block_word = (col("field") == "host") & col("word").isin(
            list(block_words)
        )
        labels = tokens.groupBy("key").agg(bool_or(is_host_block_word).alias("blocked"))
    else:
        labels = labelled.select(url_key().alias("key"), "blocked").distinct()

    def build_prediction_columns(prediction: Column) -> dict[str, Column]:
        log_odds = coalesce(prediction["odds"], lit(0.0))
        return {
            "block_odds": log_odds,
            "verdict": when(log_odds > 0, "block").otherwise("allow"),
        }

    return apply_url_rules(
        add_lookup_columns(
            _add_host_and_path(pages),
            url_key(),
            _predict_block_odds(tokens, labels),
            build_prediction_columns,
        ),
        rules,
    )


def _add_host_and_path(df: DataFrame) -> DataFrame:
    host, path = (
        coalesce(regexp_extract("url", HOST_AND_PATH, group), lit(""))
        for group in (1, 2)
    )
    return df.withColumns(
        {
            "host": translate(host, ASCII_UPPERCASE, ASCII_UPPERCASE.lower()),
            "path": path,
        }
    )


def _tokenize_urls(
    urls: DataFrame, corpus: DataFrame, known_words: Sequence[str]
) -> DataFrame:
    """Return (key, field, word) for every word in the host and path of each distinct URL."""
    decoded_path = coalesce(try_url_decode("path"), col("path"))
    fields = create_map(lit("host"), col("host"), lit("path"), decoded_path)
    distinct_urls = urls.select("host", "path").distinct()
    parts = distinct_urls.select(
        url_key().alias("key"), explode(fields).alias("field", "part")
    )
    names = store(
        parts.select("key", "field", explode(letter_runs(col("part"))).alias("name")),
        "url-names",
    ).frame
    segments = store(segment_names(names, corpus, known_words), "segments")
    words = names.join(segments.lookup(), "name").select(
        "key", "field", explode("words").alias("word")
    )
    return store(words, "url-words").frame


def _predict_block_odds(tokens: DataFrame, labels: DataFrame) -> Measured:
    """Fit multinomial naive Bayes to the (key, blocked) `labels` and return the log-odds as (key, odds).

    Each class is smoothed in proportion to its size. Uniform smoothing would bias every rare word
    toward the minority class.
    """
    blocked = col("blocked")
    stored_labels = store(labels, "url-labels", blocked=count_if(blocked))
    by_word = tokens.join(stored_labels.frame, "key").groupBy("field", "word")
    word_counts = store(
        by_word.agg(count_if(blocked).alias("bad"), count_if(~blocked).alias("good")),
        "url-word-counts",
        bad=F.sum("bad"),
        good=F.sum("good"),
    )
    blocked_total, allowed_total = (
        word_counts.metrics[name] or 1 for name in ("bad", "good")
    )
    smoothing_term = SMOOTHING / (blocked_total + allowed_total)
    weight = log(
        (col("bad") / blocked_total + smoothing_term)
        / (col("good") / allowed_total + smoothing_term)
    ).alias("weight")
    prior = math.log(
        (stored_labels.metrics["blocked"] + 1)
        / (stored_labels.rows - stored_labels.metrics["blocked"] + 1)
    )

    weighted_tokens = tokens.join(
        word_counts.lookup("field", "word", weight), ["field", "word"], "left"
    )
    log_odds = F.round(coalesce(F.sum("weight"), lit(0.0)) + prior, 9)
    return store(weighted_tokens.groupBy("key").agg(log_odds.alias("odds")), "url-odds")
