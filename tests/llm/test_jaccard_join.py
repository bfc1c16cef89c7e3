import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import concat_ws, lit

from milepost.llm import jaccard_join, minhash, queries, tiles
from milepost.llm.components import component_roots
from milepost.llm.jaccard_join import deduplicate_by_class, assign_similarity_classes
from milepost.llm.minhash import SimilarityConfig
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_docs_df,
    read_input_rows,
    lower,
    generate_text,
    words,
)
from tests.samples import frame, collect_by_key, rows_equal


def clusters_by_brute_force(rows, threshold=0.8, shingle_size=5):
    """Yield (doc_id, class_id, n_links) for each row, using exact Jaccard similarity."""
    tokenized = [words(lower(text)) for _, text in rows]
    shingle_sets = [
        {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
        for tokens in tokenized
    ]
    inverted_index = defaultdict(list)
    for row_index, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(row_index)
    overlap_counts = [
        Counter(other for shingle in shingles for other in inverted_index[shingle])
        for shingles in shingle_sets
    ]
    adjacency = [
        [
            b
            for b, overlap in counts.items()
            if b != a
            and overlap / (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            >= threshold
        ]
        for a, counts in enumerate(overlap_counts)
    ]
    for row_index, (doc_id, _) in enumerate(rows):
        visited, stack = {row_index}, [row_index]
        while stack:
            stack += (unvisited := set(adjacency[stack.pop()]) - visited)
            visited |= unvisited
        yield doc_id, min(
            {rows[other][0] for other in visited} - {None}, default=None
        ), len(adjacency[row_index])


def apply_random_edits(text, seed, num_edits):
    rng, tokens = random.Random(seed), text.split()
    for position in rng.sample(range(len(tokens)), num_edits):
        tokens[position] = generate_text(f"{seed} {position}", 1)
    return " ".join(tokens)


def test_matches_brute_force_on_sample_data(spark, tables):
    expected = clusters_by_brute_force(
        read_input_rows(tables, "documents", "doc_id", "text")
    )
    assert rows_equal(queries.near_duplicate_classes(spark, tables), expected)


def test_handles_skewed_buckets_chains_threshold_ties_and_edge_cases(
    spark, either_join, monkeypatch
):
    monkeypatch.setattr(tiles, "BLOCK_NODES", 9)
    chain_tokens = generate_text("story", 400).split()
    tie_tokens = generate_text("tie", 104).split()
    texts = [
        apply_random_edits(generate_text("crowd", 150), n % 50, n % 4)
        for n in range(70)
    ]
    texts += [" ".join(chain_tokens[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        " ".join(tie_tokens),
        " ".join(tie_tokens[:84]),
        " ".join(tie_tokens[21:]),
        "Two words",
        "two\nWORDS",
        "words two",
        "",
        "",
    ]
    rows = [
        *zip(random.Random(0).sample(range(1000), len(texts)), texts),
        *EDGE_CASE_DOCS,
        (None, texts[0]),
    ]
    result_df = assign_similarity_classes(create_docs_df(spark, rows))
    assert rows_equal(
        result_df.select("doc_id", "class_id", "n_links"), clusters_by_brute_force(rows)
    )


def test_large_near_duplicate_cluster_has_linear_cost(spark, monkeypatch):
    def count_tile_rows(*args):
        tile_row_counts.append(tiles.deal_tiles(*args).count())
        return tiles.deal_tiles(*args)

    tile_row_counts, num_docs = [], 6000
    monkeypatch.setattr(jaccard_join, "deal_tiles", count_tile_rows)
    docs_df = (
        spark.range(num_docs)
        .select("id", concat_ws(" ", lit(generate_text(0, 99)), "id"))
        .toDF("doc_id", "text")
    )
    assert rows_equal(
        assign_similarity_classes(docs_df).groupBy("class_id", "n_links").count(),
        [(0, num_docs - 1, num_docs)],
    )
    assert sum(tile_row_counts) < num_docs


def test_deduplicates_loosely_connected_clusters(spark, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_NODES", 9)
    rows = [
        (n, apply_random_edits(generate_text(n % 2, 150), n, 1 + n % 5))
        for n in range(120)
    ]
    expected = {class_id for _, class_id, _ in clusters_by_brute_force(rows)}
    assert 2 < len(expected) < 100
    assert rows_equal(
        deduplicate_by_class(create_docs_df(spark, rows)).select("doc_id"),
        zip(expected),
    )


def test_supports_custom_threshold_and_shingle_size(spark):
    rows = [
        (n, apply_random_edits(generate_text(n % 5, 40), n, n % 11)) for n in range(60)
    ]
    result_df = assign_similarity_classes(
        create_docs_df(spark, rows), SimilarityConfig(threshold=0.5, shingle_words=2)
    )
    assert rows_equal(
        result_df.select("doc_id", "class_id", "n_links"),
        clusters_by_brute_force(rows, 0.5, 2),
    )


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    def count_retained_pairs(num_shared_words):
        pairs = [
            (
                generate_text(n, 104),
                " ".join(generate_text(n, 104).split()[:num_shared_words]),
            )
            for n in range(500)
        ]
        signatures = minhash.minhash_signatures(
            *minhash.hash_shingles(pa.array(sum(pairs, ())), 5)
        )
        return len(
            SimilarityConfig().prune(
                signatures, np.arange(0, 1000, 2), np.arange(1, 1000, 2)
            )[0]
        )

    assert (count_retained_pairs(84), count_retained_pairs(44)) == (500, 0)


def test_pruning_thresholds_match_beta_posterior():
    grid = np.linspace(0, 1, 200_001)
    for num_hashes, min_matches in SimilarityConfig().least_matches.items():
        densities = [
            grid**matches * (1 - grid) ** (num_hashes - matches)
            for matches in (min_matches - 1, min_matches)
        ]
        prob_below_min, prob_at_min = (
            density[grid >= 0.8].sum() / density.sum() for density in densities
        )
        assert prob_below_min < SimilarityConfig().tolerance <= prob_at_min


def test_finds_connected_components_of_long_chain_and_star(spark):
    chain_nodes = random.Random(0).sample(range(300), 300)
    edges = [(max(pair), min(pair)) for pair in zip(chain_nodes, chain_nodes[1:])] + [
        (2000, n) for n in range(1000, 1200)
    ]
    roots = collect_by_key(
        component_roots(frame(spark, edges, "node long, lower long")).frame, 1
    )
    assert roots == dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(1001, 1200), 2000], 1000
    )


def test_keeps_one_row_per_class_and_preserves_conflicting_columns(spark):
    expected_rows = [*dict.fromkeys(EDGE_CASE_DOCS), (1, generate_text(1, 200))]
    rows = [
        *EDGE_CASE_DOCS,
        expected_rows[-1],
        (2, apply_random_edits(generate_text(1, 200), 0, 1)),
        (None, generate_text(1, 200)),
        EDGE_CASE_DOCS[3],
    ]
    docs_df = create_docs_df(spark, rows).withColumns(
        {name: lit(7) for name in ("class", "key", "class_id")}
    )
    assert rows_equal(
        deduplicate_by_class(docs_df), [(*row, 7, 7, 7) for row in expected_rows]
    )
    assert assign_similarity_classes(docs_df.limit(0)).isEmpty()


def test_deduplication_uses_single_join_when_ids_are_unique(spark):
    rows = [
        (n, apply_random_edits(generate_text(n % 3, 200), n, n // 6)) for n in range(9)
    ] + [(9, generate_text(9, 200)), (None, None)]
    deduplicated_df = deduplicate_by_class(create_docs_df(spark, rows))
    assert (
        deduplicated_df._jdf.queryExecution().optimizedPlan().toString().count("Join ")
        == 1
    )
    assert rows_equal(deduplicated_df, [*rows[:3], *rows[9:]])
