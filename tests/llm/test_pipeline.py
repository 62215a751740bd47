"""Test the corpus pipeline end to end with injected cases. The email address and low-quality text are synthetic."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    edge_case_rows,
    generate_text,
    write_tables,
)
from tests.support import rows


def generate_low_quality_text(seed: int) -> str:
    return generate_text(seed, 100).replace(" ", "### ")


def test_each_stage_processes_previous_stage_output(spark, tmp_path, monkeypatch):
    clean_docs = [(doc_id, generate_text(doc_id, 30 + doc_id)) for doc_id in range(150)]
    low_quality_docs = [
        (doc_id, generate_low_quality_text(doc_id)) for doc_id in range(200, 260)
    ]
    injected_docs = [
        (300, generate_low_quality_text(300)),
        (301, clean_docs[140][1]),
        (302, f"{clean_docs[141][1]} and so on"),
        (
            303,
            f"{generate_text(303, 80)} {generate_text(999, 12)} {generate_text(304, 20)}",
        ),
        (304, f"{generate_text(305, 80)} jo@example.org {generate_text(306, 20)}"),
        clean_docs[5],
    ]
    labels = [(doc_id, 1, 0) for doc_id, _ in clean_docs] + [
        (doc_id, 0, 0) for doc_id, _ in low_quality_docs
    ]
    documents = clean_docs + low_quality_docs + injected_docs + edge_case_rows()
    data_dir = write_tables(
        tmp_path,
        documents=documents,
        labels=labels,
        benchmark=[(1, generate_text(999, 12))],
    )

    stage_outputs = []
    materialize = corpus_pipeline.materialize_as_table
    monkeypatch.setattr(
        corpus_pipeline,
        "materialize_as_table",
        lambda df: stage_outputs.append(materialize(df)) or stage_outputs[-1],
    )
    packed_df = corpus_pipeline.run(spark, data_dir)

    ids_by_stage = [
        [doc_id for (doc_id,) in rows(stage_df.filter("doc_id < 1000"), "doc_id")]
        for stage_df in stage_outputs
    ]
    assert ids_by_stage[0] == sorted([*range(150), 5, 301, 302, 303, 304])
    assert ids_by_stage[1] == [*range(150), 303, 304]
    assert ids_by_stage[2] == ids_by_stage[3] == ids_by_stage[4] == [*range(150), 304]
    assert rows(stage_outputs[3].filter("doc_id = 304"), "text") == [
        (injected_docs[4][1].replace("jo@example.org", "<EMAIL>"),)
    ]
    assert rows(stage_outputs[3].filter("doc_id < 150"), "doc_id", "text") == clean_docs
    assert all(
        stage_df.dtypes == corpus_pipeline.table(spark, data_dir, "documents").dtypes
        for stage_df in stage_outputs[:4]
    )
    assert rows(packed_df.filter("piece = 0"), "doc_id") == rows(
        stage_outputs[3], "doc_id"
    )
    assert packed_df.filter(
        "length(ids) <> 4 * length OR offset + length > 4096"
    ).isEmpty()


def test_redaction_keeps_edge_case_rows_and_updates_n_chars_only_when_changed(spark):
    input_df = create_documents_df(
        spark, [*edge_case_rows(), (1, "é jo@example.org")]
    ).selectExpr("*", "-1L AS n_chars")
    result_df = corpus_pipeline.redact_personal_data(spark, input_df, "")
    expected = sort_rows(
        [*((*row, -1) for row in edge_case_rows()), (1, "é <EMAIL>", 9)]
    )
    assert (
        result_df.dtypes == input_df.dtypes
        and rows(result_df, "doc_id", "text", "n_chars") == expected
    )


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(tmp_path, documents=[], labels=[], benchmark=[])
    ).isEmpty()
