"""Results must not change when a task fails after emitting all of its rows and is retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from milepost.llm.jaccard_join import assign_similarity_classes
from milepost.llm.line_dedup import remove_common_blocks
from milepost.llm.lm_scoring import TrainingConfig, score_documents
from milepost.llm.queries import sequence_layout
from milepost.llm.warc import read_archive_files, convert_to_warc, read_warc
from tests.llm.corpus import DOCS_SCHEMA, generate_text
from tests.llm.test_jaccard_join import clusters_by_brute_force
from tests.llm.test_line_dedup import dedup_by_brute_force
from tests.llm.test_lm_scoring import check_counts
from tests.llm.test_packing import check_packing
from tests.llm.test_warc import FILES_SCHEMA, build_arc_archive
from tests.samples import frame, rows_equal

ROWS = [
    (n, f"{generate_text(n % 5, 90)}\n{generate_text(f'own {n % 20}', 3)}")
    for n in range(30)
]


def create_fail_once_df(spark, rows, schema=DOCS_SCHEMA):
    def emit_then_fail_once(batches):
        yield from batches
        if not TaskContext.get().attemptNumber():
            raise ConnectionError("a failure made up for the test")

    return (
        frame(spark, rows, schema)
        .repartition(2)
        .mapInArrow(emit_then_fail_once, schema)
    )


def test_retry_does_not_double_count_similarity_links(spark):
    result_df = assign_similarity_classes(create_fail_once_df(spark, ROWS))
    assert rows_equal(
        result_df.select("doc_id", "class_id", "n_links"), clusters_by_brute_force(ROWS)
    )


def test_retry_preserves_first_occurrence_of_duplicate_lines(spark):
    assert rows_equal(
        remove_common_blocks(create_fail_once_df(spark, ROWS), removed_column="n"),
        dedup_by_brute_force(ROWS),
    )


def test_retry_does_not_double_count_tokens(spark):
    scores_df = score_documents(
        create_fail_once_df(spark, ROWS), col("doc_id") < 5, TrainingConfig(rounds=1)
    )
    check_counts(scores_df.collect(), ROWS, lambda doc_id: doc_id < 5)


def test_retry_does_not_duplicate_packed_pieces(spark):
    check_packing(sequence_layout(create_fail_once_df(spark, ROWS)).collect(), ROWS)


def test_retry_does_not_duplicate_warc_records(spark, tmp_path):
    files = [
        (str(n), b"".join(build_arc_archive(1, (f"ftp://a/{n}", text.encode()))))
        for n, text in ROWS
    ]
    index_df = convert_to_warc(
        create_fail_once_df(spark, files, FILES_SCHEMA), str(tmp_path / "warc")
    )
    records_df = read_warc(read_archive_files(spark, str(tmp_path / "warc")))
    assert index_df.count() == 2 * len(ROWS)
    assert rows_equal(
        records_df.select("record_id", "intact"),
        [(row.record_id, True) for row in index_df.collect()],
    )
