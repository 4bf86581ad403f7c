"""Tests for benchmark decontamination against a brute-force reference implementation."""

import hashlib
import re
from collections import defaultdict

from pyspark.sql.functions import lit

from tallyloom.llm import queries
from tallyloom.llm.decontamination import (
    build_benchmark_ngrams,
    drop_contaminated,
    find_contamination,
)
from tallyloom.llm.tables import BENCHMARK
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    create_documents_df,
    read_table_rows,
    generate_text,
    write_corpus,
)
from tests.support import assert_same_rows, create_df


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + 10])].add(item_id)
    for doc_id, text, *_ in rows:
        words = tokenize_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids.update(item_ids_by_ngram[ngram] - {None})
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_item_ids))).encode()
        ).hexdigest()
        yield doc_id, len(words), len(matched_positions), len(
            matched_item_ids
        ), digest, bool(matched_positions)


def test_contamination_matches_brute_force(spark, sample_dir, tmp_path):
    items = [(100, "ONE"), (99, "one!"), (98, None), (97, "?!"), (None, "line line")]
    items += [(96, "école Ünï"), (96, "w0 w0 w1")]
    items += [
        (200 + seed, generate_text(seed, 14, vocabulary=2)) for seed in range(5)
    ] + read_table_rows(sample_dir, "benchmark")
    texts = [
        *EDGE_CASE_TEXTS,
        "someone_one-ones",
        *(generate_text(seed, 200, vocabulary=2) for seed in range(50, 60)),
    ]
    rows = [
        *make_document_rows(texts) * 2,
        (None,) * 5,
        *read_table_rows(sample_dir, "documents"),
    ]
    result = queries.benchmark_leaks(
        spark, write_corpus(tmp_path, documents=rows, benchmark=items)
    )
    assert_same_rows(result.drop("spans"), list(reference_contamination(rows, items)))


def test_spans_index_original_text_regardless_of_pass_count(spark):
    schema = "item_id bigint, question string, answer string"
    items = [
        (1, "what is the capital of Perú", "it is Lima"),
        (2, "the capital of Perú then", None),
    ]
    ngrams = build_benchmark_ngrams(
        create_df(spark, schema, items), ["question", "answer"], length=4
    )
    text = "😀 é: WHAT is...the\ncapital of Perú, then? Well, it is (Lima)."
    docs_df = create_documents_df(spark, make_document_rows([text, None]))
    result = (
        find_contamination(docs_df, ngrams, keep=["doc_id"]).sort("doc_id").collect()
    )
    passages = [text[span.start : span.end] for span in result[0].spans]
    assert (passages, result[0].item_ids) == (
        ["WHAT is...the\ncapital of Perú, then", "it is (Lima"],
        ["1", "2"],
    )
    assert (
        find_contamination(docs_df, ngrams, keep=["doc_id"], max_pattern_bytes=50)
        .sort("doc_id")
        .collect()
        == result
    )


def test_drop_contaminated_preserves_clean_documents_and_conflicting_columns(spark):
    docs_df = create_documents_df(
        spark, make_document_rows(["a known question", "something else", None])
    )
    docs_df = docs_df.withColumns(
        {name: lit(7) for name in ("n_hit", "spans", "column_0")}
    )
    for items, expected_df in (
        [(1, "Known question?")],
        docs_df.filter("doc_id > 0"),
    ), ([], docs_df):
        assert_same_rows(
            drop_contaminated(
                docs_df, build_benchmark_ngrams(create_df(spark, BENCHMARK, items))
            ),
            expected_df,
        )
