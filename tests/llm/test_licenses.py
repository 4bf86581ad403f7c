"""Tests for license detection."""

import random
import re
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyloom.llm import queries
from tallyloom.llm.license_templates import standard_templates
from tallyloom.llm.licenses import find_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    create_documents_df,
    read_table_rows,
    generate_text,
)
from tests.support import assert_same_rows

LICENSE_NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def scan(spark, texts, **options):
    return (
        find_licenses(create_documents_df(spark, make_document_rows(texts)), **options)
        .sort("doc_id")
        .collect()
    )


def dice(left, right):
    left, right = (
        set(pairwise(re.findall("[a-z0-9]+", text.lower()))) for text in (left, right)
    )
    return 2 * len(left & right) / (len(left) + len(right))


def test_distinguishes_similar_templates_embedded_in_long_text(spark):
    templates = standard_templates()
    result = scan(
        spark,
        [
            f"{generate_text(1, 500)}\n{template_text.upper()}\n{generate_text(2, 500)}"
            for _, template_text in templates
        ],
    )
    assert [(row.license, row.dice, len(row.matches)) for row in result] == [
        (name, 1, 1) for name, _ in templates
    ]


def test_pruning_retains_all_fuzzy_matches_found_by_brute_force(spark):
    rng = random.Random(1)
    templates = [(f"L{size}", generate_text(size, size)) for size in (12, 30, 80, 200)]
    texts = [
        " ".join(
            w if rng.random() > edit_rate else rng.choice(["", f"x{i}"])
            for i, w in enumerate(words)
        )
        for words in (template_text.split() for _, template_text in templates)
        for edit_rate in (0.02, 0.05, 0.1, 0.15, 0.5) * 5
    ]
    for text, row in zip(texts, scan(spark, texts, templates=templates)):
        best_score, name = max(
            (dice(text, template_text), name) for name, template_text in templates
        )
        assert best_score < 0.8 or (
            row.license == name and row.dice >= best_score - 0.02
        )
        for match in row.matches:
            expected_score = dice(
                text[match.start : match.end], dict(templates)[match.license]
            )
            assert 0.8 <= match.dice == pytest.approx(expected_score)


def test_locates_multiple_notices_with_spelling_and_unicode_variants(spark):
    text = "😀 © Zoë. All rights reserved. Under the “MIT Licence”, or under CC BY–SA 4.0; under the MIT license."
    assert [
        (match.license, text[match.start : match.end])
        for match in scan(spark, [text])[0].matches
    ] == [
        ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
        ("MIT", "Under the “MIT Licence"),
        ("CC-BY-SA-4.0", "under CC BY–SA 4.0"),
        ("MIT", "under the MIT license"),
    ]


def test_detects_notices_in_sample_documents_without_false_positives(spark, sample_dir):
    spans_by_doc_id = {
        row.doc_id: row.spans
        for row in queries.license_report(spark, sample_dir).collect()
    }
    for doc_id, text, *_ in read_table_rows(sample_dir, "documents"):
        assert all(
            f"{name}:" in spans_by_doc_id[doc_id]
            for notice, name in LICENSE_NOTICES.items()
            if notice in text
        )
        assert re.search("(?i)under|rights", text) or not spans_by_doc_id[doc_id]


def test_handles_edge_case_rows_conflicting_columns_and_empty_template_list(spark):
    docs_df = create_documents_df(
        spark, [*make_document_rows(EDGE_CASE_TEXTS) * 2, (None,) * 5]
    ).withColumn("License", lit(1))
    result = find_licenses(docs_df).select("license", "dice", F.size("matches"))
    assert_same_rows(result, [(None, None, 0)] * (2 * len(EDGE_CASE_TEXTS) + 1))
    assert scan(spark, ["All rights reserved."], templates=[])[0].matches == []
