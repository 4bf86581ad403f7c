"""Tests for secret detection and redaction. All credentials in this file are fake."""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql.functions import lit

from tallyloom.llm import queries, secret_scan
from tallyloom.llm.tables import read_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    create_documents_df,
    read_table_rows,
    write_corpus,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows

SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
TRICKY = [
    "😀 PassWord = '0123456789abcdef' and APIKEY:short",
    "token=secret: made-up-value-here",
    'toKen=made-up-value-here api_key"="made.up/value=',
    "AKIA" + "X" * 13 + " AKIAAKIA" + "1" * 16,
    "f" * 15 + " " + "f" * 16 + "g" + "0" * 100_000,
]
RANDOM_KEY = "q7Zr2LxV9mKd4TgB8wYh3NcP"


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return secret_scan.fit_randomness_model(
        secret_scan.generate_training_samples(
            read_documents(spark, sample_dir), sample_size=300
        )
    )


def reference_secret_scan(text):
    spans = [
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
            SECRET_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    serialized_spans = ",".join(span for _, _, span in sorted(spans))
    return (
        *(serialized_spans.count(kind) for kind in SECRET_PATTERNS),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def test_known_patterns_match_reference_with_no_false_positives_in_prose(
    spark, sample_dir, tmp_path
):
    edge_case_rows = [
        (-1 - i, text, None, None, None)
        for i, text in enumerate(EDGE_CASE_TEXTS + TRICKY)
    ]
    rows = [*edge_case_rows * 2, (None,) * 5, *read_table_rows(sample_dir, "documents")]
    result = collect_sorted_rows(
        queries.secret_report(spark, write_corpus(tmp_path, documents=rows))
    )
    pattern_matches = [
        (*row[:5], ",".join(span for span in row[5].split(",") if "random" not in span))
        for row in result
    ]
    assert_same_rows(
        pattern_matches, [(row[0], *reference_secret_scan(row[1])) for row in rows]
    )
    assert not any(row[-1] for row in result if (row[0] or 0) >= 0)


def test_assignment_span_starts_at_name_and_min_length_applies_to_value(
    spark, tmp_path
):
    texts = [
        "😀 Token = '0123456789abcdef'",
        "password=eleven-long",
        "my_apikey:twelve-chars AKIA" + "X" * 14,
    ]
    expected = [
        (1, 0, 1, "assign:2:27,hex:11:27"),
        (0, 0, 0, ""),
        (1, 1, 0, "assign:3:22,access:23:41"),
    ]
    result_df = queries.secret_report(
        spark, write_corpus(tmp_path, documents=make_document_rows(texts))
    ).sort("doc_id")
    assert [row[1:6] for row in result_df.collect()] == [
        (*counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for *counts, spans in expected
    ]


@pytest.mark.parametrize(
    "alphabet",
    [string.ascii_letters, string.ascii_lowercase, string.ascii_uppercase, "ABCDEF"],
)
def test_detects_unseen_random_keys(model, alphabet):
    rng = random.Random(1)
    keys = ["".join(rng.choices(alphabet + string.digits, k=32)) for _ in range(200)]
    assert (
        sum(
            model.bits_per_character(key) >= secret_scan.MIN_BITS_PER_CHARACTER
            for key in keys
        )
        >= 190
    )


def test_ordinary_identifiers_are_not_flagged_as_random(model):
    identifiers = "getUserAccountById internationalization MAX_CONNECTION_RETRY_COUNT usr/local/share/python3"
    identifiers += " AbstractSingletonProxyFactoryBean quarterly_report_2024_final XMLHttpRequestUpload"
    assert (
        max(map(model.bits_per_character, identifiers.split()))
        < secret_scan.MIN_BITS_PER_CHARACTER
    )


def test_finds_and_redacts_random_keys_and_known_patterns(spark, model):
    text = f"é {RANDOM_KEY}, token=0123456789abcdef0, id 123e4567-e89b-12d3-a456-426614174000"
    documents_df = create_documents_df(
        spark, make_document_rows([text, None, ""])
    ).withColumns({"secrets": lit(1), "redacted": lit(2)})
    scanned_rows = (
        secret_scan.find_secrets(documents_df, model).sort("doc_id").collect()
    )
    assert [row.secrets for row in scanned_rows] == [
        [("random", 2, 26), ("assign", 28, 51), ("hex", 34, 51)],
        [],
        [],
    ]
    assert collect_sorted_rows(
        secret_scan.redact_secrets(documents_df, model).select(
            "doc_id", "text", "secrets", "redacted"
        )
    ) == [
        (
            0,
            "é [SECRET], token=[SECRET], id 123e4567-e89b-12d3-a456-426614174000",
            1,
            2,
        ),
        (1, None, 1, 2),
        (2, "", 1, 2),
    ]


def test_model_without_valid_samples_scores_zero(spark):
    samples_df = create_df(
        spark, "value string, is_random boolean", [(None, True), ("name", None)]
    )
    assert (
        secret_scan.fit_randomness_model(samples_df).bits_per_character(RANDOM_KEY) == 0
    )
