"""Word segmentation of names such as "cheappills", using Viterbi search with a unigram model of a corpus.

The vocabulary stays distributed. Each distinct name is joined to the counts of its own substrings,
and the search runs over the resulting small lattice.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    greatest,
    left,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    udf,
    when,
)

from milepost.llm.frames import fingerprint, store

MAX_WORD_LENGTH = 24
SEED_WORD_PROBABILITY = 1e-3
UNKNOWN_LETTER_COST = math.log(10)


def letter_runs(text: Column) -> Column:
    """Extract the lowercased runs of letters from `text`."""
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def segment_names(
    names: DataFrame, corpus: DataFrame, seed_words: Sequence[str] = ()
) -> DataFrame:
    """Return (name, words) for each distinct non-empty `name`, using word counts from the `text` of `corpus`.

    `seed_words` are treated as frequent even if they are missing from the corpus. Out-of-vocabulary
    substrings are left unsplit.
    """
    word_counts = (
        corpus.select(explode(letter_runs(col("text"))).alias("word"))
        .groupBy("word")
        .count()
    )
    vocab = store(word_counts, "word-counts", total=F.sum("count"))
    total = (vocab.metrics["total"] or 0) + round(1 / SEED_WORD_PROBABILITY)

    names = (
        names.select("name")
        .filter(col("name") != "")
        .distinct()
        .withColumn("key", fingerprint(col("name")))
    )
    windows = regexp_extract_all(
        "name", lit(rf"(?s)(?=(.{{1,{MAX_WORD_LENGTH}}}))."), 1
    )
    name_windows = names.select("key", posexplode(windows).alias("start", "tail"))
    prefixes = transform(
        sequence(lit(1), F.length("tail")), lambda length: left("tail", length)
    )
    substrings = name_windows.select("key", "start", explode(prefixes).alias("word"))

    # Short substrings are very common, so deduplicate them before the shuffle join with the vocabulary.
    seed_prob = when(col("word").isin(list(seed_words)), SEED_WORD_PROBABILITY)
    costs = substrings.select("word").distinct().join(vocab.frame, "word", "left")
    costs = costs.select(
        "word", (-log(greatest(col("count") / total, seed_prob))).alias("cost")
    ).dropna()
    edge = struct("start", F.length("word").alias("length"), "cost")
    lattices = substrings.join(store(costs, "word-costs").lookup(), "word").groupBy(
        "key"
    )
    lattices = lattices.agg(collect_list(edge).alias("edges"))

    segment_udf = udf(
        lambda name, edges: viterbi(name, edges or [], math.log(total)),
        "array<string>",
        useArrow=True,
    )
    return names.join(lattices, "key", "left").select(
        "name", segment_udf("name", "edges").alias("words")
    )


def viterbi(
    name: str, edges: Iterable[tuple[int, int, float]], unknown_cost: float
) -> list[str]:
    """Return the minimum-cost segmentation of `name`, given the (start, length, cost) of its known words.

    An unknown word costs `unknown_cost` plus a per-letter penalty. Ties go to the longer last word.
    """
    edges_by_end = defaultdict(list)
    for start, length, cost in edges:
        edges_by_end[start + length].append((start, cost))

    best, best_unknown = [(0.0, 0)], (math.inf, 0)
    for end in range(1, len(name) + 1):
        cost, start = min(best_unknown, (best[-1][0] + unknown_cost, end - 1))
        best_unknown = (cost + UNKNOWN_LETTER_COST, start)
        best.append(
            min(
                [
                    best_unknown,
                    *(
                        (best[start][0] + cost, start)
                        for start, cost in edges_by_end[end]
                    ),
                ]
            )
        )

    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]
