"""Near-duplicate detection using a Jaccard similarity self-join on word shingles.

Exact duplicates are collapsed into one node. Nodes whose MinHash signatures share an LSH band are candidates.
Their signatures are compared incrementally, and a pair is pruned as soon as it is unlikely to reach
the threshold. Texts are fetched only for the remaining pairs, which are then verified exactly.

Pairs are never emitted from a tile: each tile outputs, per node, a link count and one edge that preserves
connectivity. Nodes in a skewed bucket are first compared with a pivot node. Those similar enough to the pivot
form a core, whose internal pairs can be skipped because Jaccard distance satisfies the triangle inequality.
Only non-core nodes are compared with the whole bucket, and that work is distributed across tiles.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
)

from milepost.llm.batches import slice_batches
from milepost.llm.components import component_roots
from milepost.llm.frames import (
    add_lookup_columns,
    fingerprint,
    unique_column_name,
    store,
    text_or_empty,
)
from milepost.llm.minhash import (
    SimilarityConfig,
    intersection_matrix,
    hash_shingles,
    minhash_signatures,
)
from milepost.llm.tiles import (
    count_blocks,
    bucket_entries,
    deal_tiles,
    map_tiles,
    prune_candidate_pairs,
)
from milepost.schemas import create_empty_df
from milepost.storage.scratch import Measured


def assign_similarity_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add `class_id`, `class_size` and `n_links` to every row of `docs`.

    `n_links` counts the other rows that are similar to this one, including exact duplicates. A class is
    a connected component of the similarity graph, identified by its minimum `doc_id`.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size becomes
    one shingle. Null, empty and blank texts match nothing, and long texts are never truncated. The threshold
    is inclusive. Repeated rows count as duplicates; rows with a null ID are linked normally but never supply
    the class ID. Empty input produces empty output. Other columns are preserved, except that any with the
    same name as an output column are overwritten.
    """

    def build_columns(match: Column) -> dict[str, Column]:
        return {
            "class_id": coalesce(match["class_id"], col("doc_id")),
            "class_size": coalesce(match["class_size"], lit(1)),
            "n_links": coalesce(match["n_links"], lit(0)),
        }

    return add_lookup_columns(
        docs,
        fingerprint(text_or_empty()),
        _compute_classes(docs, config, count_links=True),
        build_columns,
    )


def deduplicate_by_class(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row with the minimum ID (nulls last), unchanged, for each class from `assign_similarity_classes`.

    Texts are joined to their classes once. A second join is needed only when there are duplicate IDs,
    to deduplicate rows with the same ID and text.
    """
    class_col = unique_column_name(docs, "class")
    match = col(class_col)
    classes = _compute_classes(docs, config, count_links=False)
    joined = add_lookup_columns(
        docs, fingerprint(text_or_empty()), classes, lambda row: {class_col: row}
    )
    is_canonical = (match["key"] == match["kept_key"]) & col("doc_id").eqNullSafe(
        match["class_id"]
    )
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return joined.filter(match.isNull() | is_canonical).drop(class_col)
    return (
        joined.filter(match.isNull())
        .union(joined.filter(is_canonical).dropDuplicates([class_col]))
        .drop(class_col)
    )


def _compute_classes(
    docs: DataFrame, config: SimilarityConfig, count_links: bool
) -> Measured:
    """Return (key, class_id, class_size, kept_key) for each distinct linked text, plus `n_links` if `count_links`."""
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    texts = texts.withColumn("key", fingerprint(col("text")))
    nodes = _build_nodes(texts, config)
    # Nodes within half the maximum distance of a pivot are pairwise linked; within the full distance, they share a class.
    core_threshold = (1 + config.threshold) / 2 if count_links else config.threshold
    links = store(_links(nodes, texts, config, core_threshold), "links")

    edges = links.frame.filter(col("lower") < col("node")).select("node", "lower")
    degrees = links.frame.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = (
        nodes.drop("signature")
        .join(degrees, "node", "left")
        .withColumn("n_links", coalesce("links", lit(0)) + col("copies") - 1)
        .filter("n_links > 0")
        .join(component_roots(edges).lookup(), "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    members = store(linked_nodes, "class-members")
    canonical = F.min(struct(isnull("first_id"), "first_id", "key"))
    classes = members.frame.groupBy("root").agg(
        canonical["first_id"].alias("class_id"),
        canonical["key"].alias("kept_key"),
        F.sum("copies").alias("class_size"),
    )
    labelled = members.frame.join(members.view(classes).lookup(), "root")
    return store(
        labelled.select(
            "key", "class_id", "class_size", "kept_key", *["n_links"] * count_links
        ),
        "classes",
    )


def _build_nodes(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return (node, key, size, signature, copies, first_id) for each distinct text with at least one word."""

    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            hashes, counts = hash_shingles(batch["text"], config.shingle_words)
            if len(hashes):
                rows, sizes = (
                    batch.drop_columns("text").filter(counts > 0),
                    counts[counts > 0],
                )
                signature_bytes = pa.array(
                    [row.tobytes() for row in minhash_signatures(hashes, sizes)]
                )
                yield rows.append_column("size", pa.array(sizes)).append_column(
                    "signature", signature_bytes
                )

    signatures = texts.mapInArrow(
        add_signatures, "doc_id long, key binary, size long, signature binary"
    )
    deduplicated = signatures.groupBy("key", "size", "signature").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("first_id")
    )
    return store(
        deduplicated.withColumn("node", monotonically_increasing_id()), "signatures"
    ).frame


def _links(
    nodes: DataFrame, texts: DataFrame, config: SimilarityConfig, core_threshold: float
) -> DataFrame:
    """Return (node, links, lower), where `links` is a partial count of linked rows and `lower` is in the same class."""
    entries = bucket_entries(nodes, config)
    bucket_sizes = entries.groupBy("bucket").agg(
        F.count("*").alias("count"), count_blocks(lit(True)).alias("outer")
    )
    core_defaults = {"inner": lit(0), "inner_core": lit(None).cast("long")}
    candidate_buckets = (
        bucket_sizes.filter("count > 1").drop("count").withColumns(core_defaults)
    )
    buckets = store(candidate_buckets, "buckets", crowded=count_if(col("outer") > 1))
    cores = Measured(
        create_empty_df(nodes.sparkSession, "node long, core long, copies long"), 0, 0
    )
    if buckets.metrics["crowded"]:
        skewed_buckets = buckets.view(buckets.frame.filter("outer > 1")).lookup()
        skewed_entries = store(
            entries.join(skewed_buckets, "bucket", "left_semi"), "crowds"
        ).frame
        cores = _find_dense_cores(
            skewed_entries, nodes, texts, config.shingle_words, core_threshold
        )
        buckets = store(
            buckets.frame.filter("outer = 1").unionByName(
                _buckets_with_non_core_nodes(skewed_entries, cores)
            ),
            "buckets",
        )

    # Give each non-core node a singleton core, with a negative ID that cannot collide with a node ID.
    core = coalesce("core", bitwise_not("node")).alias("core")
    tiles = deal_tiles(
        entries,
        buckets,
        nodes.join(cores.lookup(), "node", "left").select("node", core, "signature"),
    )
    totals = cores.frame.groupBy("core").agg(
        F.sum("copies").alias("rows"), F.min("node").alias("lower")
    )
    core_links = cores.frame.join(cores.view(totals).lookup(), "core").selectExpr(
        "node", "rows - copies AS links", "lower"
    )
    return _verify_candidates(
        _filter_candidate_rows(tiles, config), nodes, texts, config
    ).unionByName(core_links)


def _find_dense_cores(
    entries: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    threshold: float,
) -> Measured:
    """Return (node, core, copies) for nodes in skewed buckets whose similarity to their pivot is at least `threshold`.

    A node's pivot is the most representative node it shares a bucket with: the one in the most skewed buckets.
    """
    scores = entries.groupBy("node").agg(struct(F.count("*"), "node").alias("claim"))
    pivots = store(
        entries.join(scores, "node")
        .groupBy("bucket")
        .agg(F.max("claim").alias("claim")),
        "centres",
    )
    assignments = (
        entries.join(pivots.lookup(), "bucket")
        .groupBy("node")
        .agg(F.max("claim")["node"].alias("core"))
    )
    node_texts = store(
        assignments.join(_lookup_node_texts(entries, nodes, texts), "node"),
        "crowd-texts",
    ).frame
    pivot_texts = store(
        node_texts.join(pivots.lookup("claim.node"), "node", "left_semi").select(
            "node", "text"
        ),
        "centre-texts",
    )
    pairs = node_texts.join(pivot_texts.lookup().toDF("core", "centre"), "core")

    def filter_core_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(slice_batches(batches), "centre"):
            set_pairs = zip(
                _shingle_sets(batch["text"], shingle_words),
                _shingle_sets(batch["centre"], shingle_words),
            )
            is_similar = [
                _jaccard(intersection_matrix(list(pair)), 0, 1) >= threshold
                for pair in set_pairs
            ]
            yield batch.select(["node", "core", "copies"]).filter(is_similar)

    return store(
        pairs.mapInArrow(filter_core_members, "node long, core long, copies long"),
        "cores",
    )


def _buckets_with_non_core_nodes(entries: DataFrame, cores: Measured) -> DataFrame:
    """Return skewed buckets that have nodes outside their largest core, with block counts inside and outside it."""
    members = entries.join(cores.lookup(), "node", "left")
    core_sizes = members.dropna(subset="core").groupBy("bucket", "core").count()
    largest = core_sizes.groupBy("bucket").agg(
        F.max(struct("count", "core"))["core"].alias("inner_core")
    )
    is_inner = coalesce(col("core") == col("inner_core"), lit(False))
    buckets = members.join(
        store(largest, "largest-cores").lookup(), "bucket", "left"
    ).groupBy("bucket", "inner_core")
    return buckets.agg(
        count_blocks(~is_inner).alias("outer"), count_blocks(is_inner).alias("inner")
    ).filter("outer > 0")


def _lookup_node_texts(
    node_ids: DataFrame, nodes: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return one (node, copies, text) row for each distinct node in `node_ids`."""
    node_keys = store(
        nodes.drop("signature", "size").join(
            node_ids.select("node").distinct(), "node"
        ),
        "needed-texts",
    )
    canonical_texts = texts.join(node_keys.lookup(), "key").filter(
        col("doc_id").eqNullSafe(col("first_id"))
    )
    return canonical_texts.select("node", "copies", "text").dropDuplicates(["node"])


def _filter_candidate_rows(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the rows of `tiles` that still belong to a candidate pair after pruning."""

    def filter_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        is_candidate = np.zeros(batch.num_rows, bool)
        for start, _, left, right in prune_candidate_pairs(batch, config):
            is_candidate[start + left] = is_candidate[start + right] = True
        return batch.filter(is_candidate)

    return map_tiles(tiles, "signature", filter_batch, tiles.schema)


def _verify_candidates(
    tiles: DataFrame, nodes: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return (node, links, lower) per tile and linked node: its verified link count and minimum reachable node ID."""
    tiles = store(tiles, "promising").frame

    def verify_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = _shingle_sets(batch["text"], config.shingle_words)
        copies = batch["copies"].to_numpy()
        link_counts = np.zeros(batch.num_rows, np.int64)
        root_indices = np.arange(batch.num_rows)
        for start, end, left, right in prune_candidate_pairs(batch, config):
            is_similar = (
                _jaccard(intersection_matrix(shingle_sets[start:end]), left, right)
                >= config.threshold
            )
            left, right = left[is_similar], right[is_similar]
            np.add.at(link_counts, start + left, copies[start + right])
            np.add.at(link_counts, start + right, copies[start + left])
            root_indices[start:end] = start + _min_component_labels(
                end - start, left, right
            )
        links = pa.record_batch(
            {
                "node": batch["node"],
                "links": link_counts,
                "lower": batch["node"].take(root_indices),
            }
        )
        return links.filter(link_counts > 0)

    tiles_with_text = tiles.join(_lookup_node_texts(tiles, nodes, texts), "node")
    return map_tiles(
        tiles_with_text, "text", verify_batch, "node long, links long, lower long"
    )


def _shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    hashes, counts = hash_shingles(texts, shingle_words)
    return np.split(hashes, np.cumsum(counts)[:-1])


def _jaccard(
    overlaps: np.ndarray, left: np.ndarray | int, right: np.ndarray | int
) -> np.ndarray:
    return overlaps[left, right] / (
        overlaps[left, left] + overlaps[right, right] - overlaps[left, right]
    )


def _min_component_labels(
    count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    labels = np.arange(count)
    while (labels_differ := labels[left] != labels[right]).any():
        left = labels[left[labels_differ]]
        right = labels[right[labels_differ]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels
