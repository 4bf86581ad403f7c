"""Tests for quality signals (against a brute-force reference) and host-level filtering."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tallyloom.llm import quality, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    split_on_whitespace,
    create_documents_df,
    read_table_rows,
    generate_text,
    write_corpus,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows


def reference_quality_signals(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * repeated_word_count > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        failed,
    )


def test_signals_match_reference_without_python_udfs(
    spark, sample_dir, tmp_path, capsys
):
    text_at_threshold = "a b c d e " + generate_text(1, 40) + " a b c d e"
    texts = [
        *EDGE_CASE_TEXTS,
        text_at_threshold,
        "a " * 6,
        *(generate_text(seed, 60, vocabulary=3) for seed in range(20)),
    ]
    rows = [
        *make_document_rows(texts, ("web", None)) * 2,
        (None,) * 5,
        *read_table_rows(sample_dir, "documents")[:200],
    ]
    result_df = queries.quality_verdicts(spark, write_corpus(tmp_path, documents=rows))
    assert_same_rows(
        result_df.select(result_df.columns[:7]),
        [(row[0], *reference_quality_signals(row[1])) for row in rows],
    )
    assert result_df.where("base_failed AND kept").isEmpty()
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_verdicts_match_quality_labels(spark, sample_dir):
    verdicts = {
        row.doc_id: row for row in queries.quality_verdicts(spark, sample_dir).collect()
    }
    labeled_verdicts = [
        (is_good, verdicts[doc_id])
        for doc_id, is_good, _ in read_table_rows(sample_dir, "labels")
    ]
    assert all(
        verdict.kept == bool(is_good)
        for is_good, verdict in labeled_verdicts
        if not verdict.base_failed
    )


def test_low_quality_host_is_blocked_only_with_enough_documents(spark):
    host_stats = {f"fine{n}": (40, 4) for n in range(12)} | {
        "spam": (40, 36),
        "tiny": (3, 2),
        None: (40, 39),
    }
    rows = [
        (i, "junk" if i < failures else generate_text(i, 20), None, host, 0)
        for host, (size, failures) in host_stats.items()
        for i in range(size)
    ]
    retained_counts = Counter(
        row.source
        for row in quality.drop_low_quality(create_documents_df(spark, rows)).collect()
    )
    assert retained_counts == {
        host: size - failures
        for host, (size, failures) in host_stats.items()
        if host != "spam"
    }


def test_fit_beta_prior_recovers_distribution_parameters(spark):
    rng = random.Random(1)
    sizes_and_rates = [(rng.randint(1, 60), rng.betavariate(2, 8)) for _ in range(4000)]
    host_stats = [
        (size, sum(rng.random() < rate for _ in range(size)))
        for size, rate in sizes_and_rates
    ]
    assert quality.fit_beta_prior(
        create_df(spark, "size int, failures int", host_stats)
    ) == pytest.approx((0.2, 10), rel=0.1)


def test_conflicting_columns_are_overwritten_by_evaluation_and_preserved_by_filter(
    spark,
):
    documents_df = create_documents_df(
        spark, make_document_rows([generate_text(1, 20), None])
    )
    documents_df = documents_df.withColumns(
        {name: lit("mine") for name in ("kept", "N_Words", "host", "a.b")}
    )
    assert collect_sorted_rows(
        quality.evaluate_quality(documents_df).select("n_words", "kept", "host")
    ) == [(0, False, "mine"), (20, True, "mine")]
    assert_same_rows(
        quality.drop_low_quality(documents_df), documents_df.where("doc_id = 0")
    )
