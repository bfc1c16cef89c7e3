"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir). All but the last preserve the columns of `docs`, including
extra ones, and recompute `n_chars` when the text changes. Handling of nulls, duplicate rows, long
texts and empty tables is defined by each stage's operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from milepost.llm.decontamination import _match_leaks
from milepost.llm.frames import unique_column_name, store
from milepost.llm.jaccard_join import deduplicate_by_class
from milepost.llm.line_dedup import remove_common_blocks
from milepost.llm.quality_rules import WORD_CHARACTER, drop_rejected
from milepost.llm.queries import read_corpus_table, sequence_layout


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null and empty ones) or come from a mostly failing source."""
    return drop_rejected(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove blocks of lines that also occur in an earlier document. Drop documents that lose all their words."""
    removed_col = unique_column_name(docs, "removed")
    deduplicated = remove_common_blocks(docs, removed_column=removed_col)
    return _refresh_char_count(
        deduplicated.filter(
            (col(removed_col) == 0) | col("text").rlike(WORD_CHARACTER)
        ).drop(removed_col)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates."""
    return deduplicate_by_class(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match the `benchmark` table in `sf_dir`. Drop documents that are mostly contaminated."""
    return _refresh_char_count(
        _match_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a 2048-token sequence."""
    return sequence_layout(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`. Each result is written as Parquet and read by the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name).frame
    return docs


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )
