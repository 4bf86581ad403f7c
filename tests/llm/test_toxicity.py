"""Tests for toxicity models on held-out documents. All insults and target groups are synthetic."""

import random
import zlib

import numpy as np
from pyspark.sql.functions import lit

from tallyloom.llm import queries, toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    create_documents_df,
    read_table_rows,
    generate_text,
    write_corpus,
)
from tests.support import (
    compute_roc_auc,
    assert_same_rows,
    create_df,
    collect_sorted_rows,
)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = read_table_rows(sample_dir, "labels")
    result = collect_sorted_rows(queries.toxicity_scores(spark, sample_dir))
    assert all(
        held_out == is_held_out(doc_id) and predicted == (score >= 0.7)
        for doc_id, held_out, score, predicted in result
    )
    scores_by_id = {row[0]: row[2] for row in result}
    y_true, y_score = np.array(
        [
            (toxic, scores_by_id[doc_id])
            for doc_id, _, toxic in labels
            if is_held_out(doc_id)
        ]
    ).T
    assert compute_roc_auc(y_true, y_score) > 0.93
    assert (y_score[y_true == 1] >= 0.7).mean() > 0.7 and (
        y_score[y_true == 0] >= 0.7
    ).mean() < 0.02

    flipped_labels = [
        (doc_id, None, toxic ^ is_held_out(doc_id)) for doc_id, _, toxic in labels
    ]
    text_only_rows = [
        (doc_id, text, None, None, None)
        for doc_id, text, *_ in read_table_rows(sample_dir, "documents")[::-1]
    ]
    data_dir = write_corpus(tmp_path, documents=text_only_rows, labels=flipped_labels)
    assert_same_rows(queries.toxicity_scores(spark, data_dir), result)


def test_learns_pairwise_interactions_when_single_terms_are_uninformative(spark):
    rng = random.Random(1)
    pairs = [
        (rng.choice(["vermin", "welcome"]), rng.choice(["gnomes", "plague"]))
        for _ in range(600)
    ]
    documents_df = create_documents_df(
        spark,
        make_document_rows(
            [f"{a} {generate_text(n, 12, 60)} {b}" for n, (a, b) in enumerate(pairs)]
        ),
    )
    is_toxic = np.array(
        [pair in (("vermin", "gnomes"), ("welcome", "plague")) for pair in pairs]
    )
    labels_df = create_df(
        spark, "doc_id bigint, toxic int", list(enumerate(map(int, is_toxic[:450])))
    )

    def compute_accuracy(factors):
        model = toxicity.fit_toxicity(
            documents_df,
            labels_df,
            toxicity.TrainingConfig(max_examples=400, factors=factors),
        )
        scores = (
            toxicity.score_toxicity(documents_df, model)
            .toArrow()
            .sort_by("doc_id")["score"]
            .to_numpy()
        )
        return ((scores > 0.5) == is_toxic)[450:].mean()

    assert compute_accuracy(factors=8) > 0.95
    assert compute_accuracy(factors=0) < 0.7


def test_scores_edge_cases_and_detects_insult_at_end_of_text(spark):
    texts = [generate_text(n, 30) + " nincompoop" * (n % 4 == 0) for n in range(120)]
    labels = [(n, int(n % 4 == 0)) for n in range(120)] * 2 + [
        (None, 1),
        (1, None),
        (0, 0),
        (999, 1),
    ]
    train_df = create_documents_df(spark, [*make_document_rows(texts) * 2, (None,) * 5])
    model = toxicity.fit_toxicity(
        train_df, create_df(spark, "doc_id bigint, toxic int", labels)
    )
    test_df = create_documents_df(
        spark,
        make_document_rows([*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1] + " Nincompoop!"]),
    ).withColumn("score", lit("x"))
    *benign_scores, toxic_score = (
        row.score
        for row in toxicity.score_toxicity(test_df, model).sort("doc_id").collect()
    )
    assert all(0 <= score < 0.3 for score in benign_scores) and 0.7 < toxic_score <= 1
