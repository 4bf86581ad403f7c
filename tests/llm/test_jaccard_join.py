"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from tallyloom.llm import jaccard_join, queries, shingles
from tallyloom.llm.shingles import SimilarityConfig
from tallyloom.operators import joins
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


def generate_near_duplicates(seed, n_words, n_texts, vocabulary=5000):
    """Generate texts that each differ from a random earlier text by at most one word."""
    rng = random.Random(seed)
    texts = [generate_text(seed, n_words, vocabulary).split()]
    while len(texts) < n_texts:
        words = list(rng.choice(texts))
        position = rng.choice([0, len(words) - 1, rng.randrange(len(words))])
        words[position : position + rng.randint(0, 1)] = [
            f"w{rng.randrange(vocabulary)}"
        ] * rng.randint(0, 1)
        texts.append(words)
    return [" ".join(words) for words in texts]


NEAR_DUPLICATE_TEXTS = [
    *generate_near_duplicates(1, 120, 50),
    *generate_near_duplicates(2, 22, 25),
    *generate_near_duplicates(3, 60, 25, vocabulary=3),
    *generate_near_duplicates(4, 13, 12),
]


def shingle_set(text, shingle_size):
    words = split_on_whitespace(text, lower=True)
    return frozenset(
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    )


def links(shingle_sets, min_percent):
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            intersection_size := len(left & right)
        ) and 100 * intersection_size >= min_percent * (
            union_size := len(left) + len(right) - intersection_size
        ):
            yield i, j, intersection_size / union_size


def groups(rows, config):
    shingle_sets = [shingle_set(row[1], config.shingle_words) for row in rows]
    component_ids, degrees = list(range(len(rows))), [0] * len(rows)
    for i, j, _ in links(shingle_sets, config.min_percent):
        component_ids = [
            component_ids[i] if label == component_ids[j] else label
            for label in component_ids
        ]
        degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
    for index, row in enumerate(rows):
        member_ids = [
            other[0]
            for other, label in zip(rows, component_ids)
            if label == component_ids[index] and other[0] is not None
        ]
        yield row[0], len(shingle_sets[index]), min(member_ids, default=None), degrees[
            index
        ]


def test_connected_components_and_degrees_match_brute_force(
    spark, sample_dir, tmp_path
):
    boundary_texts = [
        "a b c d e f g h i j k l",
        "a b c d e f g h i j k",
        "a b c d e f g h i j",
    ]
    rows = make_document_rows(
        [
            *EDGE_CASE_TEXTS * 2,
            "one",
            "one two",
            "two one",
            EDGE_CASE_TEXTS[-1] + " more",
            *boundary_texts,
            *NEAR_DUPLICATE_TEXTS,
        ]
    )
    rows += [
        rows[0],
        rows[-1],
        (None, NEAR_DUPLICATE_TEXTS[0], None, None, None),
        (None, "alone", None, None, None),
    ]
    rows += [
        (row[0] + 1000, *row[1:])
        for row in read_table_rows(sample_dir, "documents")[:300]
    ]
    result = queries.close_copies(spark, write_corpus(tmp_path, documents=rows))
    assert_same_rows(result, list(groups(rows, queries.NEAR_DUPLICATE_SIMILARITY)))


def test_results_unchanged_with_small_blocks_and_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CLASSES_PER_BLOCK", 4)
    monkeypatch.setattr(shingles, "SHINGLES_PER_BUCKET", 200)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    rows = make_document_rows(
        [
            *NEAR_DUPLICATE_TEXTS,
            *(f"{NEAR_DUPLICATE_TEXTS[0]} tail{i}" for i in range(20)),
        ]
    )
    assert_same_rows(
        jaccard_join.find_near_duplicate_groups(create_documents_df(spark, rows)),
        list(groups(rows, SimilarityConfig())),
    )


def test_returns_each_similar_pair_of_distinct_sets_once(spark):
    texts = list({shingle_set(text, 2): text for text in NEAR_DUPLICATE_TEXTS}.values())
    result = jaccard_join.find_similar_pairs(
        create_documents_df(spark, make_document_rows(texts)), SimilarityConfig(2, 60)
    )
    assert_same_rows(result, list(links([shingle_set(text, 2) for text in texts], 60)))


def test_deduplication_keeps_one_row_per_group_and_preserves_conflicting_columns(spark):
    text = generate_text(1, 100)
    docs = make_document_rows(
        [None, "", text, text.upper(), f"{text} more", generate_text(2, 100)]
    )
    docs = create_documents_df(
        spark, [*docs, docs[0], docs[2], docs[5], (None, text, None, None, None)]
    )
    deduplicated_df = jaccard_join.drop_near_duplicates(
        docs.withColumns({name: lit(7) for name in ("key", "leads", "a.b")})
    )
    assert collect_sorted_rows(deduplicated_df.drop(*docs.columns[1:])) == [
        (doc_id, 7, 7, 7) for doc_id in (0, 0, 1, 2, 5)
    ]


def test_rejects_zero_similarity_threshold():
    with pytest.raises(ValueError, match="similarity"):
        SimilarityConfig(min_percent=0)
