"""End-to-end pipeline test and empty-input tests for every query. The password is a dummy test value."""

import pytest

import corpus_pipeline
from tallyloom.llm import queries
from tests.llm.support import make_document_rows, generate_text, write_corpus


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_text = generate_text(1, 200)
    question = generate_text(2, 15)
    long_text = generate_text(5, 20_000)
    low_quality_texts = [None, "", "too short", "again and again and " * 9]
    texts = [
        clean_text,
        f"{clean_text} more",
        f"{generate_text(3, 50)} {question}",
        f"{generate_text(4, 50)} password=made-up-password",
        long_text,
    ]
    rows = make_document_rows(texts + low_quality_texts, ("web", None))
    data_dir = write_corpus(
        tmp_path, documents=[*rows, rows[0]], benchmark=[(1, question)]
    )
    blocks = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out")).collect()

    stage_outputs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        for df in stage_outputs
    )
    stage_outputs = [df.sort("doc_id").collect() for df in stage_outputs]
    assert [[row.doc_id for row in stage_rows] for stage_rows in stage_outputs] == [
        [0, 0, 1, 2, 3, 4],
        [0, 2, 3, 4],
        [0, 3, 4],
        [0, 3, 4],
    ]
    redacted_text = f"{generate_text(4, 50)} password=[SECRET]"
    assert [(row.text, row.n_chars) for row in stage_outputs[-1]] == [
        (text, len(text)) for text in (clean_text, redacted_text, long_text)
    ]
    assert sum(len(block.text.split()) for block in blocks) == 20_251
    assert [block.text for block in blocks if block.source is None] == [
        redacted_text
    ] * 3


@pytest.mark.parametrize(
    "query",
    [
        queries.license_report,
        queries.archived_pages,
        queries.secret_report,
        queries.benchmark_leaks,
        queries.quality_verdicts,
        queries.page_texts,
        queries.close_copies,
        queries.source_mix,
        queries.toxicity_scores,
        queries.language_model_scores,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_empty_result(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
