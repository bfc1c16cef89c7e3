"""URL allow and block rules. A "host/path" rule matches that host and its subdomains by path prefix."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    left,
    lit,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from milepost.llm.frames import add_lookup_columns, fingerprint, index_range, store

VERDICTS = ("allow", "block")

Rules = Mapping[str, str] | DataFrame


def url_key() -> Column:
    """Return the join key for a URL: a fingerprint of its `host` and `path`."""
    return fingerprint(concat("host", "path"))


def check_rules(rules: Rules) -> None:
    """Raise ValueError for a rule without a slash or with an unknown verdict."""
    if isinstance(rules, DataFrame):
        is_valid = col("rule").contains("/") & col("verdict").isin(*VERDICTS)
        all_valid = _non_null_rules(rules).filter(~is_valid).isEmpty()
    else:
        all_valid = all(
            "/" in rule and verdict in VERDICTS for rule, verdict in rules.items()
        )
    if not all_valid:
        raise ValueError('a rule maps "host/path" to "allow" or "block"')


def apply_url_rules(classified_urls: DataFrame, rules: Rules) -> DataFrame:
    """Add the longest matching `rule` to (host, path, verdict, ...) rows and override their verdict with the rule's.

    Ties are broken lexicographically. A mapping is compiled to one expression, which suits small rule sets.
    A (rule, verdict) table is joined and can be any size. Its rows containing nulls are ignored, and "block"
    takes precedence if a rule has conflicting verdicts.
    """

    def build_rule_columns(matched_rule: Column) -> dict[str, Column]:
        return {
            "rule": matched_rule["rule"],
            "verdict": coalesce(matched_rule["verdict"], "verdict"),
        }

    if isinstance(rules, DataFrame):
        return add_lookup_columns(
            classified_urls,
            url_key(),
            store(_match_longest_rule(classified_urls, rules), "ruled-urls"),
            build_rule_columns,
        )
    match_exprs = [
        when(
            _matches_rule(rule),
            struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: (-len(rule), rule))
    ]
    return classified_urls.withColumns(
        build_rule_columns(
            coalesce(
                *match_exprs, lit(None).cast("struct<rule: string, verdict: string>")
            )
        )
    )


def _matches_rule(rule: str) -> Column:
    host, slash, path = rule.partition("/")
    return ((col("host") == host) | col("host").endswith(f".{host}")) & col(
        "path"
    ).startswith(slash + path)


def _non_null_rules(rules: DataFrame) -> DataFrame:
    return rules.select("rule", "verdict").dropna()


def _match_longest_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest match as (key, rule, verdict) for each distinct URL that matches a rule.

    Each URL is expanded to one prefix per rule length in its domains, and the prefixes are equi-joined
    to the rules. This avoids a Cartesian product for hosts with many URLs and many rules.
    """
    deduped_rules = store(
        _non_null_rules(rules).groupBy("rule").agg(F.max("verdict").alias("verdict")),
        "url-rules",
    )
    by_domain = deduped_rules.frame.groupBy(
        substring_index("rule", "/", 1).alias("domain")
    )
    rule_lengths = by_domain.agg(collect_set(F.length("rule")).alias("lengths"))
    domains = store(
        rule_lengths, "ruled-domains", labels=F.max(size(split("domain", r"\.")))
    )

    def get_host_suffix(index: Column) -> Column:
        return call_function("substring_index", col("host"), lit("."), -1 - index)

    host_suffixes = array_distinct(
        transform(index_range(lit(domains.metrics["labels"] or 0)), get_host_suffix)
    )
    candidates = urls.select(
        url_key().alias("key"), "path", explode(host_suffixes).alias("domain")
    ).join(domains.lookup(), "domain")
    prefixes = transform(
        "lengths", lambda length: left(concat("domain", "path"), length)
    )
    matches = candidates.select("key", explode(prefixes).alias("rule")).join(
        deduped_rules.lookup(), "rule"
    )
    longest = F.min(struct((-F.length("rule")).alias("rank"), "rule", "verdict")).alias(
        "longest"
    )
    return (
        matches.groupBy("key")
        .agg(longest)
        .select("key", "longest.rule", "longest.verdict")
    )
