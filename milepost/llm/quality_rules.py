"""Document quality rules, and host filtering based on failure rates smoothed with an empirical beta prior.

Uses only built-in Spark functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    col,
    concat_ws,
    count,
    count_if,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from milepost.llm.frames import (
    add_lookup_columns,
    index_range,
    let,
    store,
    text_or_empty,
)

SPACES = r"[\x20\x09-\x0D]+"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
SYMBOL = "[#*$%&|<>]"
REPEAT_WINDOW = 3

# Bounds on the prior strength, in documents. The estimate would be infinite if hosts differed only by chance.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1000.0


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds that documents and hosts must meet to pass the quality filter."""

    min_words: int = 50
    max_repeated_share: float = 0.5
    max_duplicate_line_share: float = 0.5
    max_symbols_per_word: float = 0.25
    max_capital_share: float = 0.4
    max_host_failure_rate: float = 0.5


def evaluate_documents(
    docs: DataFrame,
    host_col: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
    keep_text: bool = True,
) -> DataFrame:
    """Add `signals`, `failed_rules`, `host_rejected` and `kept` to every row of `docs`.

    A document is kept if it passes every rule and its host is not rejected (see `evaluate_hosts`). Rows
    are materialized once with their signals; if `keep_text` is false, `text` is dropped first.

    Null text is treated as empty and fails as too short. Long texts are never truncated. Rows with a
    null host are evaluated on their text alone. Duplicate texts get the same result and count once
    per host. Values equal to a threshold pass, and empty input returns no rows. Other columns are
    preserved, except that any with the same name as an output column are overwritten.
    """
    scored = docs.withColumn("signals", text_signals(text_or_empty()))
    scored = store(scored if keep_text else scored.drop("text"), "signals").frame
    scored = scored.withColumn("failed_rules", failed_rules(col("signals"), thresholds))

    outcomes = scored.select(
        col(host_col).alias("host"),
        "signals.digest",
        (size("failed_rules") > 0).alias("failed"),
    )
    hosts = evaluate_hosts(outcomes.distinct(), thresholds.max_host_failure_rate)
    rejected_hosts = store(
        hosts.filter("rejected").select(col("host").alias("key")), "rejected-hosts"
    )
    evaluated = add_lookup_columns(
        scored,
        col(host_col),
        rejected_hosts,
        lambda match: {"host_rejected": match.isNotNull()},
    )
    return evaluated.withColumn(
        "kept", (size("failed_rules") == 0) & ~col("host_rejected")
    )


def drop_rejected(
    docs: DataFrame,
    host_col: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass `evaluate_documents`, with their original columns and values."""
    packed = docs.select(
        "text",
        col(host_col).alias("host"),
        struct("*").dropFields("text").alias("others"),
    )
    accepted_docs = (
        evaluate_documents(packed, "host", thresholds)
        .filter("kept")
        .select("text", "others.*")
    )
    return docs.limit(0).unionByName(accepted_docs)


def evaluate_hosts(outcomes: DataFrame, max_failure_rate: float) -> DataFrame:
    """Aggregate one (host, failed) row per document into (host, documents, failures, failure_rate, rejected).

    `failure_rate` is the posterior mean under a beta prior fitted to all hosts. Hosts with few
    documents are shrunk toward the corpus rate, so sampling noise alone does not get them rejected.
    """
    by_host = outcomes.filter(col("host").isNotNull()).groupBy("host")
    documents = col("documents")
    failures = col("failures")
    counts = store(
        by_host.agg(
            count("*").alias("documents"), count_if("failed").alias("failures")
        ),
        "hosts",
        documents=F.sum(documents),
        failures=F.sum(failures),
        squared_sizes=F.sum(F.pow(documents, 2)),
        squared_rates=F.sum(F.pow(failures, 2) / documents),
    )
    alpha, beta = _fit_beta_prior(counts.rows, **counts.metrics)
    rate = (failures + alpha) / (documents + alpha + beta)
    return counts.frame.withColumns(
        {"failure_rate": rate, "rejected": rate > max_failure_rate}
    )


def _fit_beta_prior(
    num_hosts: int,
    documents: int,
    failures: int,
    squared_sizes: float,
    squared_rates: float,
) -> tuple[float, float]:
    """Fit beta-binomial (alpha, beta) by the method of moments, using a uniform prior for degenerate counts."""
    if num_hosts < 2 or documents == num_hosts or failures in (0, documents):
        return 1.0, 1.0
    mean = failures / documents
    dispersion = (squared_rates - documents * mean**2) / (mean * (1 - mean))
    correlation = (dispersion - (num_hosts - 1)) / (
        documents - squared_sizes / documents - (num_hosts - 1)
    )
    prior_strength = max(
        1 / max(correlation, 1 / (STRONGEST_PRIOR + 1)) - 1, WEAKEST_PRIOR
    )
    return mean * prior_strength, (1 - mean) * prior_strength


def failed_rules(signals: Column, thresholds: QualityThresholds) -> Column:
    """Return the names of the rules that a document with these signals fails."""
    rules = {
        "too_short": signals["n_words"] < thresholds.min_words,
        "repetitive": signals["n_repeat_words"]
        > signals["n_words"] * thresholds.max_repeated_share,
        "duplicate_lines": signals["n_dup_lines"]
        > signals["n_lines"] * thresholds.max_duplicate_line_share,
        "symbols": signals["n_symbols"]
        > signals["n_words"] * thresholds.max_symbols_per_word,
        "capitals": signals["n_capitals"]
        > signals["word_chars"] * thresholds.max_capital_share,
    }
    return array_compact(
        array(*[when(failed, lit(name)) for name, failed in rules.items()])
    )


def text_signals(text: Column) -> Column:
    """Return a struct of counts and a `digest`. Words are split on ASCII whitespace, and blank lines are ignored."""

    def compute_signals(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_capitals": regexp_count(text, lit("[A-Z]")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in counts.items()], digest
        )

    digest = xxhash64(text).alias("digest")
    words = array_remove(split(text, SPACES), "")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER))
    return let(struct(words.alias("words"), lines.alias("lines")), compute_signals)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Sorting makes equal n-grams adjacent. Integers sort much faster than strings, so a first pass sorts
    (hash, start) packed into one long, and only the few candidate duplicates are then sorted by text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    starts = index_range(size(words) - (REPEAT_WINDOW - 1))
    packed = transform(
        starts, lambda start: shiftleft(xxhash64(*get_ngram(start)), 32) + start
    )
    candidate_starts = transform(
        _filter_duplicate_keys(packed, lambda entry: shiftright(entry, 32)),
        lambda entry: entry.bitwiseAND(0xFFFFFFFF).cast("int"),
    )
    candidate_ngrams = transform(
        candidate_starts,
        lambda start: struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        ),
    )
    covered_positions = transform(
        _filter_duplicate_keys(candidate_ngrams, lambda entry: entry["words"]),
        lambda entry: sequence(entry["start"], entry["start"] + (REPEAT_WINDOW - 1)),
    )
    return size(array_distinct(flatten(covered_positions)))


def _filter_duplicate_keys(entries: Column, key) -> Column:
    """Return the entries whose `key` occurs more than once. `key` must be the entries' leading sort key."""

    def keep_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda entry, i: (key(entry) == key(get(ordered, i - 1)))
            | (key(entry) == key(get(ordered, i + 1))),
        )

    return let(sort_array(entries), keep_duplicates)
