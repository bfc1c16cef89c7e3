"""Predefined jobs that run the corpus operators on a directory of `documents`, `pages` and `benchmark` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
)

from milepost.llm.decontamination import _segments_between_spans
from milepost.llm.frames import text_or_empty
from milepost.llm.jaccard_join import assign_similarity_classes
from milepost.llm.line_dedup import remove_common_blocks
from milepost.llm.lm_scoring import score_documents
from milepost.llm.packing import pack_pieces
from milepost.llm.personal_data import PII_PATTERNS, find_personal_data
from milepost.llm.quality_rules import evaluate_documents
from milepost.llm.sharding import SlotMap, record_size
from milepost.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from milepost.llm.url_filter import classify_urls
from milepost.sources.tables import read_table
from milepost.storage.scratch import new_scratch_path

SHARDS = 40
TOKENIZER = "word_bpe_49k.json"
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def read_corpus_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a table from `sf_dir` with its stored schema."""
    return read_table(spark, sf_dir, name, as_stored=True)


def _read_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's regex PII counts by kind, a digest of those spans, and all spans as a string.

    Spans learned from context come last, with the kind `identifier`.
    """

    def format_spans(kind: str, predicate) -> Column:
        spans = F.filter("spans", predicate)
        return transform(
            spans, lambda span: concat_ws(":", lit(kind), span["start"], span["end"])
        )

    def format_regex_spans(kind: str) -> Column:
        return format_spans(
            kind, lambda span: (span["kind"] == kind) & ~span["learned"]
        )

    regex_spans = {kind: format_regex_spans(kind) for kind in PII_PATTERNS}
    learned_spans = format_spans("identifier", lambda span: span["learned"])
    return find_personal_data(_read_texts(spark, sf_dir)).select(
        "doc_id",
        *[
            size(spans).cast("long").alias(f"n_{kind}")
            for kind, spans in regex_spans.items()
        ],
        sha2(concat_ws(",", *regex_spans.values()), 256).alias("base_sha256"),
        concat_ws(",", *regex_spans.values(), learned_spans).alias("spans"),
        size(learned_spans).cast("long").alias("n_learned"),
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, using the page text as the word segmentation corpus."""
    pages = read_corpus_table(spark, sf_dir, "pages")
    corpus = pages.select(regexp_replace("html", "<[^<>]*>", " ").alias("text"))
    classified = classify_urls(pages.select("page_id", "url"), corpus, URL_RULES)
    return classified.select("page_id", "host", "path", "rule", "verdict", "block_odds")


def slot_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to one of 40 shards of similar byte size. `slot` is its position within the shard."""
    docs = _read_texts(spark, sf_dir)
    slot_map = SlotMap(spark, new_scratch_path(spark, "slot-map"))
    slot_map.rebalance(docs, SHARDS)
    docs_with_metadata = docs.withColumns(
        {"size": record_size(), "text_crc32": crc32(text_or_empty())}
    )
    return slot_map.lay_out(docs_with_metadata).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and match count, at 0.8 Jaccard similarity of five-word shingles."""
    return assign_similarity_classes(_read_texts(spark, sf_dir)).select(
        "doc_id", "class_id", "n_links"
    )


def recurrent_lm_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a language model trained on 6/7 of the documents."""
    return score_documents(
        _read_texts(spark, sf_dir),
        held_out=crc32(col("doc_id").cast("string")) % 7 == 2,
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report contamination per document: words covered by a benchmark 10-gram or by an entire shorter item."""
    leaks = _segments_between_spans(
        _read_texts(spark, sf_dir), read_corpus_table(spark, sf_dir, "benchmark")
    )
    num_leaked_words = aggregate(
        "leak_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    return leaks.select(
        "doc_id",
        "n_words",
        num_leaked_words.alias("n_hit"),
        size("leaked_items").cast("long").alias("n_items"),
        sha2(array_join("leaked_items", ","), 256).alias("items_sha256"),
        (size("leak_spans") > 0).alias("contaminated"),
        "longest_leak",
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack the documents into 2048-token sequences and return the position of each piece."""
    return sequence_layout(_read_texts(spark, sf_dir))


def sequence_layout(docs: DataFrame) -> DataFrame:
    """Pack `docs` into (doc_id, piece, start, length, ids_crc32, sequence_id, offset), checksumming the token IDs."""
    pieces = tokenize_into_pieces(docs, resolve_tokenizer_path(TOKENIZER), by_word=True)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def host_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality signals, whether it is too short or repetitive, and whether it is kept."""
    docs = read_corpus_table(spark, sf_dir, "documents").select(
        "doc_id", "text", "source"
    )
    signals = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluate_documents(docs, keep_text=False).select(
        "doc_id",
        *[f"signals.{name}" for name in signals],
        arrays_overlap("failed_rules", lit(["too_short", "repetitive"])).alias(
            "base_failed"
        ),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        "host_rejected",
    )


def aligned_line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove blocks of lines that also appear in an earlier document, and count the lines removed per document."""
    return remove_common_blocks(
        _read_texts(spark, sf_dir), removed_column="n_removed_lines"
    )
