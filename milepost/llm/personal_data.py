"""PII detection using regexes and bootstrapped context patterns.

Addresses and numbers that match a regex and pass validation are the seeds. Their surrounding words
become context patterns, and patterns and identifiers then score each other iteratively over the
whole corpus. Kinds with no fixed format, such as passwords, are seeded from label patterns instead.
Uses only built-in Spark functions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    flatten,
    forall,
    get,
    inline,
    least,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    try_element_at,
    when,
)

from milepost.llm.frames import (
    add_lookup_columns,
    fingerprint,
    index_range,
    let,
    store,
    text_or_empty,
)
from milepost.storage.scratch import Measured

# Seed regexes. The possessive quantifiers and lookbehinds don't affect what matches; they keep
# matching linear in time and constant in stack depth on very long runs of letters or digits.
PII_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Labels that indicate the kind of value that follows, as in `api_key = "..."` or `Passport no.: ...`.
CONTEXT_LABELS = {
    "secret": (
        "password",
        "passwd",
        "passphrase",
        "secret",
        "token",
        "api key",
        "access key",
        "secret key",
    ),
    "bank_account": ("iban", "account no", "account number"),
    "national_id": ("ssn", "passport", "passport no", "passport number", "tax id"),
}

# A mention is a sequence of tokens that each contain a digit or an @. Every seed regex match lies within one.
TOKEN = r"[A-Za-z._%+-]*+[0-9@][A-Za-z0-9._%+@-]*+"
MENTION = rf"(?<![A-Za-z0-9._%+@-]){TOKEN}(?:[\x20().-]++{TOKEN})*+"
ASSIGNMENT = r"""\p{L}["'.]?[\x20\t]*[:=][\x20\t]*["']?\z"""

SPANS = "array<struct<start: long, end: long, kind: string, confidence: double, learned: boolean>>"
CONTEXT_CHARS = 48
TOTALS_BLOCK = 256


@dataclass(frozen=True)
class BootstrapConfig:
    """Iteration limit, thresholds and seed labels for pattern bootstrapping."""

    rounds: int = 3
    min_confidence: float = 0.6
    doubt: float = (
        5.0  # smoothing: pseudo-count of unclassified instances added to each pattern's matches
    )
    min_length: int = (
        6  # shorter mentions, such as years and prices, are not identifiers
    )
    labels: Mapping[str, Sequence[str]] = field(
        default_factory=CONTEXT_LABELS.copy
    )  # by kind; one or two words each
    label_confidence: float = 0.9

    def __post_init__(self):
        label_words = [
            label.split(" ") for labels in self.labels.values() for label in labels
        ]
        if not all(
            len(words) <= 2 and all(map(str.isalpha, words)) for words in label_words
        ):
            raise ValueError("a label is one or two words of letters")


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add a `spans` array of (start, end, kind, confidence, learned) to `docs`, sorted by start.

    Offsets are zero-based code point positions, with an exclusive end. Validated regex matches are
    always reported. Spans marked `learned` are additional mentions: identifiers matched by a trusted
    pattern anywhere in the corpus, or listed in `seeds`, a DataFrame of (kind, value).

    Null and empty texts have no spans, and long texts are never truncated. Only `text` is read, so
    duplicate rows get identical spans and add no evidence. Ties between kinds go to the name that sorts
    last. Empty input returns no rows. Other columns are preserved; an existing `spans` is overwritten.
    """
    mentions = store(_extract_mention_rows(docs, settings.min_length), "mentions").frame
    seed_instances = mentions.filter(col("kind").isNotNull()).select("instance", "kind")
    if seeds is not None:
        user_seeds = seeds.select("kind", "value").dropna()
        seed_instances = seed_instances.unionByName(
            user_seeds.select(fingerprint(col("value")).alias("instance"), "kind")
        )
    links = mentions.select("instance", explode("patterns").alias("pattern"))
    instances = score_instances(links, seed_instances, settings)

    learned_mentions = (
        mentions.filter(col("kind").isNull())
        .drop("kind")
        .join(instances.lookup(), "instance")
    )
    span = struct("start", "end", "kind", "confidence", lit(True).alias("learned"))
    learned_spans = store(
        learned_mentions.groupBy("key").agg(collect_list(span).alias("spans")),
        "learned-spans",
    )

    def merge_spans(match: Column) -> dict[str, Column]:
        return {
            "spans": sort_array(
                concat("spans", coalesce(match["spans"], array().cast(SPANS)))
            )
        }

    return add_lookup_columns(
        docs.withColumn("spans", find_regex_spans(text_or_empty())),
        fingerprint(text_or_empty()),
        learned_spans,
        merge_spans,
    )


def score_instances(
    links: DataFrame, seeds: DataFrame, settings: BootstrapConfig
) -> Measured:
    """Propagate (instance, kind) `seeds` over (instance, pattern) `links` and return (instance, kind, confidence).

    A pattern's confidence for a kind is the confidence-weighted fraction of its distinct instances
    that have that kind. An instance inherits the confidence of its best trusted pattern, so
    confidence decays with distance from the seeds. Label patterns are trusted from the start.
    Iteration stops early on convergence.
    """
    links = store(links.distinct(), "pattern-links").frame
    seed_scores = seeds.select("instance", "kind", lit(1.0).alias("confidence"))
    instances = _select_best_kinds(seed_scores)
    label_patterns = _label_patterns(links.sparkSession, settings)
    for _ in range(settings.rounds):
        patterns = store(
            _trusted_patterns(links, instances, settings).unionByName(label_patterns),
            "patterns",
        )
        if not patterns.rows:
            break
        prev_total_confidence = instances.metrics["belief"]
        instances = _select_best_kinds(
            seed_scores.unionByName(
                links.join(patterns.lookup(), "pattern").drop("pattern")
            )
        )
        if instances.metrics["belief"] == prev_total_confidence:
            break
    return instances


def _label_patterns(spark: SparkSession, settings: BootstrapConfig) -> DataFrame:
    rows = [
        struct(lit(f"{label.lower()}: _"), lit(kind), lit(settings.label_confidence))
        for kind, labels in settings.labels.items()
        for label in labels
    ]
    patterns = array(*rows).cast(
        "array<struct<pattern: string, kind: string, confidence: double>>"
    )
    return spark.range(1, numPartitions=1).select(inline(patterns))


def _trusted_patterns(
    links: DataFrame, instances: Measured, settings: BootstrapConfig
) -> DataFrame:
    by_kind = links.join(instances.lookup(), "instance", "left").groupBy(
        "pattern", "kind"
    )
    kind_stats = by_kind.agg(
        count("*").alias("matched"), F.sum(_to_decimal("confidence")).alias("support")
    )
    patterns = kind_stats.groupBy("pattern").agg(
        F.sum("matched").alias("matched"),
        F.max(struct("support", "kind")).alias("best"),
    )
    confidence = col("best.support").cast("double") / (col("matched") + settings.doubt)
    scored = patterns.select("pattern", "best.kind", confidence.alias("confidence"))
    return scored.filter(col("confidence") >= settings.min_confidence)


def _select_best_kinds(candidates: DataFrame) -> Measured:
    best = candidates.groupBy("instance").agg(
        F.max(struct("confidence", "kind")).alias("best")
    )
    return store(
        best.select("instance", "best.*"),
        "instances",
        belief=F.sum(_to_decimal("confidence")),
    )


def _to_decimal(col_name: str) -> Column:
    """Cast a column to decimal so that its sum does not depend on row order."""
    return col(col_name).cast("decimal(20, 9)")


def find_regex_spans(text: Column) -> Column:
    """Return the spans of valid email addresses, IPv4 addresses, card numbers and phone numbers in `text`.

    Matches are leftmost and do not overlap within a kind. A match that fails validation is dropped entirely.
    """
    return flatten(transform(_find_mentions(text), _regex_spans_in_mention))


def _extract_mention_rows(docs: DataFrame, min_length: int) -> DataFrame:
    """Return (key, start, end, instance, kind, patterns) per mention in each distinct text. Only seeds have a kind."""
    text, mention = text_or_empty(), col("mention")
    df = docs.select(text.alias("text")).withColumn("key", fingerprint(text))
    df = df.select("key", explode(_find_mentions(text)).alias("mention"))
    value = rtrim(mention["value"], lit(".-"))
    return (
        df.filter(length(value) >= min_length)
        .select(
            "key",
            mention["start"].alias("start"),
            (mention["start"] + length(value)).alias("end"),
            fingerprint(value).alias("instance"),
            get(_regex_spans_in_mention(mention), 0)["kind"].alias("kind"),
            _context_patterns(mention).alias("patterns"),
        )
        .distinct()
    )


def _context_patterns(mention: Column) -> Column:
    """The one or two words before a mention, the two after it, the word on either side, and its label, if any."""
    before, after = (
        regexp_extract_all(lower(mention[side]), lit(r"\p{L}+"), 0)
        for side in ("before", "after")
    )

    def build_patterns(words: Column) -> Column:
        prev1, prev2, next1, next2 = (
            get(words[side], i) for side in (0, 1) for i in (0, 1)
        )
        space, slot = lit(" "), lit(" _ ")
        templates = [
            (prev1, slot),
            (prev2, space, prev1, slot),
            (prev1, slot, next1),
            (slot, next1, space, next2),
        ]
        assignment_slot = when(mention["before"].rlike(ASSIGNMENT), ": _")
        templates += [(prev1, assignment_slot), (prev2, space, prev1, assignment_slot)]
        return array_compact(
            array(*[trim(concat(*template)) for template in templates])
        )

    return let(array(reverse(before), after), build_patterns)


def _find_mentions(text: Column) -> Column:
    return _find_matches(when(text.rlike("[0-9@]"), text).otherwise(""), MENTION)


def _regex_spans_in_mention(mention: Column) -> Column:
    def find_spans(kind: str) -> Column:
        def to_span(match: Column) -> Column:
            start = mention["start"] + match["start"]
            return struct(
                start, start + length(match["value"]), lit(kind), lit(1.0), lit(False)
            )

        matches = _find_matches(mention["value"], PII_PATTERNS[kind])
        return transform(
            F.filter(matches, lambda match: _is_valid(kind, match["value"])), to_span
        ).cast(SPANS)

    return concat(*map(find_spans, PII_PATTERNS))


def _is_valid(kind: str, value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return forall(
            split(value, r"\."),
            lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
        )
    if kind == "card":
        return length(digits).between(16, 19) & _passes_luhn(digits)
    if kind == "phone":
        return length(digits).between(8, 15)
    return lit(True)


def _passes_luhn(digits: Column) -> Column:
    reversed_digits = regexp_extract_all(reverse(digits), lit("."), 0)
    weighted = transform(
        reversed_digits, lambda digit, i: digit.cast("int") * (i % 2 + 1)
    )
    return (
        aggregate(
            weighted, lit(0), lambda acc, n: acc + when(n > 9, n - 9).otherwise(n)
        )
        % 10
        == 0
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return (value, start, before, after) per match. Offsets are derived from the match and gap lengths."""

    def locate_matches(parts: Column) -> Column:
        values, gaps = parts[0], parts[1]

        def build_match(end: Column, i: Column) -> Column:
            return struct(
                values[i].alias("value"),
                (end - length(values[i])).alias("start"),
                right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
            )

        steps = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return transform(let(steps, _running_totals), build_match)

    return let(
        text,
        lambda s: let(
            array(regexp_extract_all(s, lit(pattern), 0), split(s, pattern)),
            locate_matches,
        ),
    )


def _running_totals(steps: Column) -> Column:
    """Return the cumulative sums of `steps`, computed in blocks because appending to an array copies it."""

    def add_block(totals: Column, block: Column) -> Column:
        sums = aggregate(
            transform(
                index_range(
                    least(size(steps) - block * TOTALS_BLOCK, lit(TOTALS_BLOCK))
                ),
                lambda i: steps[block * TOTALS_BLOCK + i],
            ),
            array(coalesce(try_element_at(totals, lit(-1)), lit(0))),
            lambda acc, step: array_append(acc, element_at(acc, -1) + step),
        )
        return concat(totals, F.slice(sums, 2, TOTALS_BLOCK))

    blocks = index_range(ceil(size(steps) / TOTALS_BLOCK).cast("int"))
    return aggregate(blocks, array().cast("array<long>"), add_block)
