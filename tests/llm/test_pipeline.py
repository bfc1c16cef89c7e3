import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from milepost.llm.frames import store
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    SCHEMAS,
    read_input_rows,
    generate_text,
    words,
    write_corpus,
)
from tests.llm.test_decontamination import contamination_by_brute_force
from tests.llm.test_jaccard_join import clusters_by_brute_force, apply_random_edits
from tests.llm.test_line_dedup import dedup_by_brute_force
from tests.llm.test_packing import check_packing
from tests.samples import frame, rows_equal


def test_pipeline_applies_every_stage(spark, tmp_path):
    first, second, third, shared_passage, benchmark_text = (
        generate_text(n, 120) for n in range(5)
    )
    texts = {
        1: f"{first}\n{shared_passage}",
        2: "too short",
        3: f"{shared_passage}\n{second}",
        4: f"{first}\n{shared_passage}",
        5: apply_random_edits(second, 0, 1),
        6: f"{third} {generate_text(4, 15)} end",
        7: benchmark_text,
    }
    documents = [
        (doc_id, text, "en", "one", len(text)) for doc_id, text in texts.items()
    ]
    packed_df = corpus_pipeline.run(
        spark,
        write_corpus(tmp_path, documents=documents, benchmark=[(1, benchmark_text)]),
    )
    check_packing(
        packed_df.collect(), [(1, texts[1]), (3, second), (6, f"{third} … end")]
    )


def test_chained_stages_match_brute_force(spark, tables):
    docs_df = spark.read.parquet(f"{tables}/documents.parquet")
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = store(stage(spark, docs_df, tables), name).frame
        assert (
            result_df.dtypes == docs_df.dtypes
            and result_df.filter("n_chars != length(text)").isEmpty()
        )
        docs_df = result_df
        stage_outputs.append(
            sorted(map(tuple, docs_df.select("doc_id", "text").collect()))
        )
    filtered, line_deduped, near_deduped, decontaminated = stage_outputs
    assert line_deduped == [
        (doc_id, text)
        for doc_id, text, _ in dedup_by_brute_force(filtered)
        if words(text)
    ]
    assert {doc_id for doc_id, _ in near_deduped} == {
        class_id for _, class_id, _ in clusters_by_brute_force(line_deduped)
    }

    benchmark_items = read_input_rows(tables, "benchmark", "item_id", "text")
    contaminated_ids = {
        doc_id
        for doc_id, _, hit, _ in contamination_by_brute_force(
            near_deduped, benchmark_items
        )
        if hit
    }
    assert (
        contaminated_ids
        and {doc_id for doc_id, _ in set(near_deduped) - set(decontaminated)}
        == contaminated_ids
    )
    assert not any(
        hit
        for _, _, hit, _ in contamination_by_brute_force(
            decontaminated, benchmark_items
        )
    )


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (
            corpus_pipeline.apply_quality_rules,
            [row for row in EDGE_CASE_DOCS if len(words(row[1])) >= 50],
        ),
        (corpus_pipeline.remove_repeated_lines, EDGE_CASE_DOCS),
        (corpus_pipeline.drop_near_duplicates, set(EDGE_CASE_DOCS)),
        (corpus_pipeline.remove_benchmark_passages, EDGE_CASE_DOCS),
    ],
    ids=[name for name, _ in corpus_pipeline.STAGES[:-1]],
)
def test_stage_handles_edge_cases_and_column_name_collisions(
    spark, tables, stage, kept
):
    docs_df = frame(spark, EDGE_CASE_DOCS, SCHEMAS["documents"]).withColumns(
        {"removed": lit(7), "kept": lit(7)}
    )
    result_df = stage(spark, docs_df, tables)
    assert result_df.dtypes == docs_df.dtypes
    assert rows_equal(
        result_df.select("doc_id", "text", "removed", "kept"),
        [(*row, 7, 7) for row in kept],
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
