"""Tests for the corpus pipeline, using a synthetic corpus with one case per stage."""

import os

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    collect_sorted,
    prose,
    with_conflicting_columns,
)
from wickwork.llm.tables import DOCUMENT_COLUMNS, DOCUMENT_SCHEMA, read_documents
from wickwork.sinks.folders import exists

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="no TOKENIZER_DIR"
)

BENCHMARK_ITEM = prose(100, 30)
TEXTS = {
    0: prose(0, 200),
    1: "Home | Shop | Cart\n" + prose(1, 200),
    2: "win### big$$$ " * 40,
    3: prose(0, 200),
    4: apply_random_edits(prose(1, 200), 0, 2),
    5: f"{prose(5, 80)} {apply_random_edits(BENCHMARK_ITEM, 0, 3)} {prose(6, 80)}",
    6: f"{prose(7, 80)} Write to jo@example.com today.",
    7: prose(8, 3000),
    8: None,
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, None, "web", text and len(text))
        for doc_id, text in TEXTS.items()
    ]
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    benchmark_df = spark.createDataFrame(
        [(0, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_produces_expected_output(spark, corpus, tmp_path):
    docs, ids_by_stage = read_documents(spark, corpus), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, corpus).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.dtypes == read_documents(spark, corpus).dtypes
        ids_by_stage.append([row.doc_id for row in collect_sorted(docs)])
    assert ids_by_stage == [
        [0, 1, 3, 4, 5, 6, 7],
        [0, 1, 5, 6, 7],
        [0, 1, 6, 7],
        [0, 1, 6, 7],
    ]
    texts = [
        TEXTS[0],
        prose(1, 200),
        TEXTS[6].replace("jo@example.com", "[EMAIL]"),
        TEXTS[7],
    ]
    assert [(row.text, row.n_chars) for row in collect_sorted(docs)] == [
        (t, len(t)) for t in texts
    ]

    packed_df = corpus_pipeline.pack_sequences(spark, docs, corpus)
    assert sorted(corpus_pipeline.run(spark, corpus).collect()) == sorted(
        packed_df.collect()
    )


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.keep_good_text, [None, 100, 100]),
        (
            corpus_pipeline.drop_near_duplicates,
            [None, *range(len(EDGE_CASE_TEXTS)), 100],
        ),
        (
            corpus_pipeline.drop_benchmark_leaks,
            [None, *range(len(EDGE_CASE_TEXTS)), 100, 100],
        ),
        (
            corpus_pipeline.redact_personal_data,
            [None, *range(len(EDGE_CASE_TEXTS)), 100, 100],
        ),
        (
            corpus_pipeline.pack_sequences,
            [None, *range(len(EDGE_CASE_TEXTS)), 100, 100],
        ),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, corpus, stage, kept):
    texts = [
        *enumerate(EDGE_CASE_TEXTS),
        (100, TEXTS[0]),
        (100, TEXTS[0]),
        (None, TEXTS[0]),
    ]
    docs = spark.createDataFrame(
        [(*row, None, None, None) for row in texts], DOCUMENT_SCHEMA
    )
    conflicting_cols = [
        "kept",
        "clean_text",
        "component_id",
        "copy",
        "leaks",
        "redacted_text",
        "length",
    ]
    result_df = stage(spark, with_conflicting_columns(docs, conflicting_cols), corpus)
    if stage is corpus_pipeline.pack_sequences:
        result_df = result_df.filter("piece = 0")
    else:
        assert tuple(result_df.columns) == DOCUMENT_COLUMNS
    assert [row.doc_id for row in collect_sorted(result_df)] == kept
    assert stage(spark, docs.limit(0), corpus).collect() == []


def test_run_retains_only_latest_intermediate_output(spark, corpus, monkeypatch):
    input_files = []

    def record_input_file(spark, docs, sf_dir):
        input_files.append(docs.inputFiles()[0])
        return docs

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("note_input", record_input_file)] * 4
    )
    assert corpus_pipeline.run(spark, corpus).count() == len(TEXTS)
    assert [exists(spark, file) for file in input_files] == [True, False, False, True]
