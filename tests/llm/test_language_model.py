"""Tests for the Pitman-Yor language model and its sampler."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallyloom.llm import queries, seating
from tallyloom.llm.language_model import SamplerConfig, fit_language_model, score_texts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    split_on_whitespace,
    create_documents_df,
    read_table_rows,
    generate_text,
    write_corpus,
)
from tests.support import assert_same_rows, collect_sorted_rows


def test_counts_match_brute_force_and_model_beats_unigram_on_held_out_texts(
    spark, sample_dir, tmp_path
):
    edge_case_rows = [
        (-1 - i, text, None, None, None)
        for i, text in enumerate([*EDGE_CASE_TEXTS, "spam " * 70_000])
    ]
    rows = [*read_table_rows(sample_dir, "documents"), *edge_case_rows * 2, (None,) * 5]
    docs = [
        (row[0], row[0] is not None and zlib.crc32(b"%d" % row[0]) % 10 == 0, row[1])
        for row in rows
    ]
    docs = [
        (doc_id, held_out, [*split_on_whitespace(text, lower=True), None])
        for doc_id, held_out, text in docs
    ]
    counts = Counter(
        token for _, held_out, tokens in docs if not held_out for token in tokens
    )
    total = counts.total()

    def unigram_stats(tokens):
        log_probabilities = (
            math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for t in tokens
        )
        return (
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(log_probabilities),
        )

    result = collect_sorted_rows(
        queries.language_model_scores(spark, write_corpus(tmp_path, documents=rows))
    )
    assert_same_rows(
        [row[:6] for row in result],
        [(*doc[:2], *unigram_stats(doc[2])) for doc in docs],
    )
    assert all(
        row[6] < 0 and row[7] == pytest.approx(10 ** (-row[6] / row[2]))
        for row in result
    )
    assert np.mean([row[6] > row[5] for row in result if row[1]]) > 0.9


def test_probabilities_sum_to_one_on_grid_with_shared_blocks(spark):
    # With a one-word vocabulary, P(w | start) P(end | w) and P(w | w) follow from the scores of three short texts.
    train_df = create_documents_df(
        spark, make_document_rows(["w " * (i % 7) for i in range(300)])
    )
    model = fit_language_model(
        train_df, sampling=SamplerConfig(burn_in=1, samples=2, block_tokens=150)
    )
    assert model.grid.side == 3
    docs_df = create_documents_df(
        spark, make_document_rows([None, "w", "w w", "new", "w new", "new new"])
    ).withColumn("score", lit("x"))
    scored = score_texts(docs_df, model).sort("doc_id").collect()
    p_empty, p_w, p_w_w, p_oov, p_w_oov, p_oov_oov = (10**row.score for row in scored)
    assert (p_empty, p_w_w / p_w) == pytest.approx((43 / 300, 640 / 897), abs=0.05)
    assert 0 < p_oov_oov < p_w_oov < p_oov < 0.01
    assert 0.97 < p_empty + p_w / (1 - p_w_w / p_w) < 1


def test_counts_match_and_scores_are_close_across_grid_shapes(spark):
    docs_df = create_documents_df(
        spark,
        make_document_rows(
            [generate_text(seed % 30, 50, vocabulary=300) for seed in range(45)]
        ),
    )
    scores = []
    for bucket_words in (1000, 100):
        model = fit_language_model(
            docs_df.filter("doc_id % 9 > 0"),
            sampling=SamplerConfig(0, 1, bucket_words=bucket_words),
        )
        scores.append(
            np.array(
                sorted(
                    collect_sorted_rows(score_texts(docs_df, model, keep=["doc_id"]))
                )
            )
        )
    assert scores[0][:, :4] == pytest.approx(scores[1][:, :4])
    assert scores[0][:, 4] == pytest.approx(scores[1][:, 4], rel=0.15)


def test_model_fit_on_empty_table_assigns_probability_one(spark):
    model = fit_language_model(
        create_documents_df(spark, []), sampling=SamplerConfig(burn_in=0, samples=1)
    )
    scores = score_texts(
        create_documents_df(spark, make_document_rows([None, "two words"])),
        model,
        keep=["doc_id"],
    )
    assert_same_rows(scores, [(0, 1, 0, 0.0, 0.0, 1.0), (1, 3, 0, 0.0, 0.0, 1.0)])


def crp_table_count_distribution(customers, rate, discount):
    """Compute the Chinese restaurant process (CRP) table count distribution, adding one customer at a time."""
    log_weights = np.array([0.0])
    for n_seated in range(1, customers):
        existing_table_log_weights = log_weights + np.log(
            n_seated - discount * np.arange(1, n_seated + 1)
        )
        log_weights = np.logaddexp(
            [*existing_table_log_weights, -np.inf],
            [-np.inf, *log_weights + math.log(rate)],
        )
    weights = np.exp(log_weights - log_weights.max())
    return weights / weights.sum()


@pytest.mark.parametrize(
    ("customers", "rate"),
    [(1, 3), (2, 0.5), (9, 2), (256, 20), (900, 0.5), (900, 40), (900, 5000)],
)
def test_sampled_table_counts_match_conditional_distribution(customers, rate):
    pmf = crp_table_count_distribution(customers, rate, 0.75)
    table_counts = np.arange(1, customers + 1)
    samples = seating.sample_table_counts(
        np.random.default_rng(1),
        np.full(20_000, customers),
        np.full(20_000, rate),
        0.75,
    )
    assert samples.mean() == pytest.approx(pmf @ table_counts, rel=0.03)
    assert samples.var() == pytest.approx(
        pmf @ table_counts**2 - (pmf @ table_counts) ** 2, rel=0.15, abs=1e-9
    )


def test_recovers_strength_parameter_from_simulated_crp():
    rng = np.random.default_rng(1)
    table_counts = np.zeros(500, np.int64)
    for n_seated in range(200):
        table_counts += rng.random(500) < (10 + 0.5 * table_counts) / (10 + n_seated)
    log_likelihood = seating.strength_log_likelihood(
        np.full(500, 200), table_counts, 0.5
    )
    assert seating.sample_strength(rng, log_likelihood) == pytest.approx(10)
