"""Tests for source mixing: token targets, exact source proportions and block packing."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallyloom.llm import mixing, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    split_on_whitespace,
    create_documents_df,
    generate_text,
    write_corpus,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows


def reference_mixture_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights, capped = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}, {}
    while True:
        tokens_per_weight = (sum(source_sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in sources if s not in capped
        )
        newly_capped = {
            s: 3 * source_sizes[s]
            for s in sources
            if s not in capped and weights[s] * tokens_per_weight > 3 * source_sizes[s]
        }
        if not newly_capped:
            return {
                source: capped.get(source, weights[source] * tokens_per_weight)
                for source in sources
            }
        capped |= newly_capped


def test_each_source_meets_token_target_and_mix_is_deterministic(spark, tmp_path):
    rows = make_document_rows(
        [*EDGE_CASE_TEXTS, *(generate_text(n, 7 * n) for n in range(90))],
        ("b", "a", "Z", None, "é", "", "b"),
    )
    rows += [
        rows[20],
        rows[20],
        (None, "no id", None, "tiny", None),
        (900, None, None, "void", None),
    ]
    source_sizes = Counter()
    sampled_by_source = Counter()
    for row in rows:
        source_sizes[row[3]] += len(split_on_whitespace(row[1]))
    targets = reference_mixture_targets(source_sizes)
    result = collect_sorted_rows(
        queries.source_mix(spark, write_corpus(tmp_path, documents=rows))
    )
    expected = [
        (
            row[0],
            len(split_on_whitespace(row[1])),
            source_sizes[row[3]],
            float(targets[row[3]]),
        )
        for row in rows
    ]
    assert_same_rows([row[:4] for row in result], expected)
    for _, n_tokens, _, _, n_sampled, source in result:
        assert n_sampled <= 3 * n_tokens
        sampled_by_source[source] += n_sampled
    assert all(
        abs(sampled_by_source[source] - target) <= 0.5
        for source, target in targets.items()
    )
    assert_same_rows(
        queries.source_mix(spark, write_corpus(tmp_path, documents=rows[::-1])), result
    )


def test_packs_consecutive_tokens_into_full_blocks_and_shards(spark):
    texts = [
        " ".join(f"{doc_id}.{i}" for i in range(doc_id * 3)) for doc_id in range(40)
    ]
    docs_df = create_documents_df(
        spark, make_document_rows(texts, ("books", "web", "web", "unweighted"))
    )
    docs_df = docs_df.withColumns(
        {name: lit("mine") for name in ("size", "block", "offset")}
    )
    weights_df = create_df(
        spark,
        "source string, weight double",
        [("books", 3.0), ("web", 2.0), ("absent", 1.0)],
    )
    mix = mixing.plan_mix(
        docs_df,
        weights_df,
        mixing.MixConfig(block_tokens=8, shard_blocks=6, total_tokens=2005),
    )
    blocks = mix.blocks(docs_df).collect()
    tokens_by_source_epoch = defaultdict(list)
    for block in blocks:
        segments = [
            [tuple(map(int, token.split("."))) for token in line.split()]
            for line in block.text.split("\n")
        ]
        for doc_id, segment in zip(block.doc_ids, segments):
            assert segment == [(doc_id, segment[0][1] + i) for i in range(len(segment))]
        assert sum(map(len, segments)) == block.n_tokens and len(segments) == len(
            block.doc_ids
        )
        tokens_by_source_epoch[block.source, block.epoch] += sum(segments, [])
    assert all(
        len(set(tokens)) == len(tokens) for tokens in tokens_by_source_epoch.values()
    )
    assert {key: len(tokens) for key, tokens in tokens_by_source_epoch.items()} == {
        ("books", 0): 540,
        ("books", 1): 540,
        ("books", 2): 123,
        ("web", 0): 802,
    }
    assert sum(block.n_tokens < 8 for block in blocks) == 4
    assert len({(block.shard, block.position) for block in blocks}) == len(blocks)
    assert (
        sum(
            shard_size != 6
            for shard_size in Counter(block.shard for block in blocks).values()
        )
        <= 3
    )
    sampled_by_doc_id = Counter(
        doc_id for tokens in tokens_by_source_epoch.values() for doc_id, _ in tokens
    )
    assert_same_rows(
        mix.usage().select("doc_id", "taken"),
        [(doc_id, sampled_by_doc_id[doc_id]) for doc_id in range(40)],
    )


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_permute_returns_key_dependent_permutation(size):
    permutations = [
        list(
            mixing.permute(
                np.arange(size), np.full(size, size), np.full(size, k, np.uint64)
            )
        )
        for k in (7, 99)
    ]
    assert sorted(permutations[0]) == sorted(permutations[1]) == list(range(size))
    assert size < 64 or sorted(permutations[0]) != permutations[0] != permutations[1]


def test_shard_counts_are_multinomial_and_respect_quotas():
    rng = np.random.default_rng(1)
    counts = np.array(
        [
            mixing.sample_capped_multinomial(rng, np.array([7000, 3000, 1, 0]), 100)
            for _ in range(2000)
        ]
    )
    assert (counts.sum(axis=1) == 100).all() and (counts[:, 2:] <= [1, 0]).all()
    assert (counts[:, 0].mean(), counts[:, 0].var()) == pytest.approx((70, 21), rel=0.1)
