"""Hierarchical Pitman-Yor bigram model (Teh, ACL 2006) with fully distributed counting, sampling and scoring.

The model uses the Chinese restaurant process representation: each context word is a restaurant whose customers are
the tokens that follow it. Every table adds one customer to a parent restaurant shared by all contexts, whose base
distribution is uniform over the vocabulary plus one unknown word. Each Gibbs sweep resamples the table counts of all
restaurants, and a token's probability is its predictive probability averaged over the last few samples.

Text is tokenized on ASCII whitespace, A-Z are lowercased, and one end token is appended to each text.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64

from tallyloom.llm import seating
from tallyloom.llm.batches import Batches, materialize, map_sorted_groups
from tallyloom.llm.bigram_grid import (
    ARRAYS_SCHEMA,
    BOUNDARY_TOKEN,
    COUNTS_SCHEMA,
    PackedArrays,
    Bigrams,
    Grid,
    ArrayRecords,
    Tally,
    to_array_batches,
    count_words,
    map_parts,
    delta_encode,
    select_arrays,
    sum_figures,
)
from tallyloom.llm.columns import passthrough_columns, named
from tallyloom.llm.tokens import positions_in
from tallyloom.operators.joins import find_hot_keys_from_counts, lookup_join
from tallyloom.sources.reuse import get_shuffle_parallelism

SCORE_COLUMNS = ("n_tokens", "n_known", "base_score", "score", "perplexity")

_BASE_PSEUDOCOUNT = 0.1
_PARENT_STRENGTH = 1.0
_TEXTS_PER_SHARD = 2**16
_SUM_COLUMNS = ("count", "n_tokens", "n_known", "base_score", "score")


@dataclass(frozen=True)
class SamplerConfig:
    """Gibbs sampler settings and per-task size limits."""

    burn_in: int = 2
    samples: int = 3
    seed: int = 0
    block_tokens: int = 8_000_000
    bucket_words: int = 2_000_000


@dataclass(frozen=True)
class SweepState:
    """Global sampler state shared by all restaurants after a Gibbs sweep."""

    number: int
    seed: int
    n_words: int
    discount: float
    strength: float
    parent_discount: float
    parent_customers: float
    parent_tables: float

    def generator(self, *stream_key: int) -> np.random.Generator:
        """Return an RNG seeded by this sweep and `stream_key`, so tasks using the same key get the same draws."""
        return np.random.default_rng(
            [self.seed, self.number, len(stream_key), *stream_key]
        )

    def parent_weights(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Return the parent's predictive probabilities, scaled by `parent_total`, for words with the given counts."""
        new_table_weight = (
            _PARENT_STRENGTH + self.parent_discount * self.parent_tables
        ) / (self.n_words + 1)
        return customers - self.parent_discount * tables + new_table_weight

    @property
    def parent_total(self) -> float:
        """Normalizing constant: the sum of `parent_weights` over the vocabulary and the unknown word."""
        return _PARENT_STRENGTH + self.parent_customers


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: the `arrays` each grid block needs for scoring, and the sweeps that produced them."""

    grid: Grid
    arrays: DataFrame
    sweeps: Sequence[SweepState]
    n_tokens: int


def fit_language_model(
    documents: DataFrame, text: str = "text", sampling: SamplerConfig = SamplerConfig()
) -> LanguageModel:
    """Fit the model by counting all tokens and bigrams and sampling their table counts. The vocabulary is not pruned.

    Discounts are estimated from the counts, and the context strength parameter is sampled with the table counts.
    Null or empty text contributes only its end token, and duplicate rows are each counted. A model fitted on empty
    input assigns probability 1 to the unknown word.
    """
    texts = documents.select(named(text).alias("text"))
    vocabulary, side, (n_words, n_tokens, *rare_word_counts) = _build_vocabulary(
        texts, sampling
    )
    grid = Grid(side, 2 * sampling.block_tokens)
    word_keys = select_arrays(vocabulary, "words")
    loads = grid.expected_loads(
        documents.sparkSession, sum_figures(vocabulary, side).tolist()
    )
    partial_counts = grid.visit(
        texts,
        loads,
        grid.to_rows(word_keys).union(grid.to_columns(word_keys)),
        _count_bigrams,
        ARRAYS_SCHEMA,
    )
    bigrams = materialize(
        map_sorted_groups(
            partial_counts, ["part"], [], _merge_counts, ARRAYS_SCHEMA, side**2
        )
    )

    discount, parent_discount = (
        seating.estimate_discount(*counts)
        for counts in (sum_figures(bigrams, 2), rare_word_counts)
    )
    initial_state = SweepState(
        0, sampling.seed, n_words, discount, 1.0, parent_discount, n_tokens, n_words
    )
    sweeps, sample_arrays = _run_sampler(
        grid, select_arrays(vocabulary, "counts"), bigrams, initial_state, sampling
    )
    arrays = [
        grid.to_rows(vocabulary),
        grid.to_columns(vocabulary),
        select_arrays(bigrams, "bigrams", "counts"),
        *sample_arrays,
    ]
    return LanguageModel(grid, reduce(DataFrame.union, arrays), sweeps, n_tokens)


def score_texts(
    documents: DataFrame,
    model: LanguageModel,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Score each document, returning the columns in `keep` (all by default) plus `SCORE_COLUMNS`.

    `score` is the text's log10 probability under the model, and `perplexity` is its per-token perplexity. `n_known`
    counts the tokens seen in training. `base_score` is the log10 probability under a unigram model with add-0.1
    smoothing.

    Null or empty text is scored as a single end token. Identical texts get identical scores, and each input row
    produces one output row. Empty input gives an empty result.
    """
    text_hash = xxhash64(named(text)).alias("tag")
    texts = documents.select(named(text).alias("text"), text_hash)
    score_block = partial(
        _score_bigrams,
        model.sweeps,
        model.n_tokens,
        get_shuffle_parallelism(documents.sparkSession),
    )
    partial_sums = model.grid.visit(
        texts, model.grid.loads(texts), model.arrays, score_block, COUNTS_SCHEMA
    )
    schema = "tag bigint" + "".join(f", {name} double" for name in _SUM_COLUMNS)
    sums = materialize(
        map_sorted_groups(partial_sums, ["part"], [], _aggregate_text_scores, schema)
    )
    passthrough = struct(
        *map(named, passthrough_columns(documents, keep, SCORE_COLUMNS))
    ).alias("document")
    scored = lookup_join(
        documents.select(passthrough, text_hash),
        sums,
        ["tag"],
        "inner",
        lambda: find_hot_keys_from_counts(sums, ["tag"]),
    )
    count_columns = (
        F.round(name).cast("bigint").alias(name) for name in ("n_tokens", "n_known")
    )
    perplexity = F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity")
    return scored.select(
        "document.*", *count_columns, "base_score", "score", perplexity
    )


def _build_vocabulary(
    texts: DataFrame, sampling: SamplerConfig
) -> tuple[DataFrame, int, list[int]]:
    """Count words and partition the vocabulary into buckets.

    Returns the per-bucket arrays, the number of buckets, and corpus statistics: the numbers of distinct words,
    tokens, words seen once and words seen twice.
    """
    n_shards = get_shuffle_parallelism(texts.sparkSession)

    def count_by_shard(batches: Batches) -> Batches:
        return (counter.dealt(n_shards) for counter in count_words(batches))

    def merge_shard(count_batches: Batches, shard: int) -> Batches:
        words = Tally.gathered(count_batches)
        stats = [
            len(words.keys),
            words.counts.sum(),
            np.sum(words.counts == 1),
            np.sum(words.counts == 2),
        ]
        yield words.dealt(1).append_column(
            "figures", pa.array([stats], pa.list_(pa.float64()))
        )

    def split_by_bucket(batches: Batches) -> Batches:
        return (Tally.gathered([batch]).dealt(side) for batch in batches)

    def merge_bucket(count_batches: Batches, bucket: int) -> Batches:
        words = Tally.gathered(count_batches)
        tokens_per_bucket = (np.arange(side) == bucket) * words.counts.sum()
        arrays = {
            "words": delta_encode(words.keys),
            "counts": words.counts,
            "figures": tokens_per_bucket,
        }
        return to_array_batches((bucket, *item) for item in arrays.items())

    partial_counts = texts.mapInArrow(count_by_shard, COUNTS_SCHEMA)
    shards = materialize(
        map_sorted_groups(
            partial_counts,
            ["part"],
            [],
            merge_shard,
            f"{COUNTS_SCHEMA}, figures array<double>",
        )
    )
    stats = [int(value) for value in sum_figures(shards, 4)]
    side = math.ceil(
        max(
            stats[0] / sampling.bucket_words,
            math.sqrt(stats[1] / sampling.block_tokens),
            1,
        )
    )
    buckets = map_sorted_groups(
        shards.mapInArrow(split_by_bucket, COUNTS_SCHEMA),
        ["part"],
        [],
        merge_bucket,
        ARRAYS_SCHEMA,
        side,
    )
    return materialize(buckets), side, stats


def _count_bigrams(block: int, arrays: PackedArrays, bigrams: Bigrams) -> Batches:
    """Count a block's bigrams, keyed by row-major cell index. Each output chunk packs keys and counts in one array."""
    known_contexts = arrays.pop_keys("context.words")
    known_words = arrays.pop_keys("word.words")
    counter = Tally()
    for contexts, words, counts in bigrams:
        keys = contexts.positions_in(known_contexts) * len(
            known_words
        ) + words.positions_in(known_words)
        counter.add(keys, counts.values[counts.codes])
    for start in range(0, len(counter.keys), 2**20):
        chunk = slice(start, start + 2**20)
        yield from to_array_batches(
            [
                (
                    block,
                    "tally",
                    np.append(delta_encode(counter.keys[chunk]), counter.counts[chunk]),
                )
            ]
        )


def _merge_counts(batches: Batches, block: int) -> Batches:
    """Merge a block's partial bigram counts.

    A bigram seen once always has exactly one table, so only the `repeated` bigrams are passed to the sampler.
    """
    counter = Tally()
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        packed = PackedArrays()
        packed.add(row)
        key_deltas, counts = packed.pop("tally").reshape(2, -1)
        counter.merge(np.cumsum(key_deltas), counts)
    keys, counts = counter.keys, counter.counts
    yield from to_array_batches(
        [(block, "bigrams", delta_encode(keys)), (block, "counts", counts)]
    )
    yield from to_array_batches(
        [
            (block, "repeated", delta_encode(keys[counts > 1])),
            (block, "repeats", counts[counts > 1]),
        ]
    )
    yield from to_array_batches(
        [(block, "figures", np.array([np.sum(counts == 1), np.sum(counts == 2)]))]
    )


def _run_sampler(
    grid: Grid,
    word_counts: DataFrame,
    bigrams: DataFrame,
    sweep: SweepState,
    sampling: SamplerConfig,
) -> tuple[list[SweepState], list[DataFrame]]:
    """Run the Gibbs sampler, starting from one table per customer. Return the post-burn-in sweeps and their arrays."""
    retained_sweeps = []
    sample_arrays = []
    state = None
    for iteration in range(1 + sampling.burn_in + sampling.samples):
        parent_inputs = word_counts
        if state is not None:
            block_state = grid.to_rows(select_arrays(state, "tables")), grid.to_columns(
                select_arrays(state, "guests", "parent_tables")
            )
            context_inputs = reduce(
                DataFrame.union,
                block_state,
                select_arrays(bigrams, "repeated", "repeats"),
            )
            context_sample = map_parts(
                context_inputs,
                grid.side**2,
                partial(_sample_context_tables, grid.side, sweep),
            )
            parent_inputs = word_counts.union(
                select_arrays(context_sample, "context.joiners", "word.joiners")
            )
        state = map_parts(
            parent_inputs, grid.side, partial(_sample_parent_tables, sweep)
        )
        customers, tables, *log_likelihoods = sum_figures(
            state, 2 + len(seating.STRENGTH_GRID)
        )
        strength = (
            seating.sample_strength(sweep.generator(0), np.array(log_likelihoods))
            if iteration
            else sweep.strength
        )
        sweep = replace(
            sweep,
            number=iteration + 1,
            strength=strength,
            parent_customers=customers,
            parent_tables=tables,
        )
        if iteration > sampling.burn_in:
            suffix = f".{sweep.number}"
            retained_sweeps.append(sweep)
            sample_arrays.append(select_arrays(context_sample, "bigram_tables"))
            sample_arrays.append(
                grid.to_rows(select_arrays(state, "tables", suffix=suffix))
            )
            sample_arrays.append(
                grid.to_columns(
                    select_arrays(state, "guests", "parent_tables", suffix=suffix)
                )
            )
    return retained_sweeps, sample_arrays


def _sample_context_tables(
    side: int, sweep: SweepState, block: int, arrays: PackedArrays
) -> ArrayRecords:
    """Resample the table counts of a block's bigrams.

    Also emits the number of customers who joined an existing table (`joiners`), summed by context and by word.
    The restaurants' auxiliary variables and the parent distribution are seeded per bucket, so all blocks that share
    a context or a word see the same draw.
    """
    row, column = divmod(block, side)
    tables = arrays.pop("context.tables")
    rates = seating.sample_table_rates(
        sweep.generator(1, row), tables, sweep.discount, sweep.strength
    )
    weights = sweep.parent_weights(
        arrays.pop("word.guests"), arrays.pop("word.parent_tables")
    )
    parent_probs = sweep.generator(2, column).gamma(weights) / sweep.parent_total
    customers, (contexts, words) = arrays.pop("repeats"), np.divmod(
        arrays.pop_keys("repeated"), max(len(parent_probs), 1)
    )
    bigram_tables = seating.sample_table_counts(
        sweep.generator(3, block),
        customers,
        rates[contexts] * parent_probs[words],
        sweep.discount,
    )
    yield block, "bigram_tables", bigram_tables
    yield row, "context.joiners", np.bincount(
        contexts, customers - bigram_tables, len(rates)
    )
    yield column, "word.joiners", np.bincount(
        words, customers - bigram_tables, len(parent_probs)
    )


def _sample_parent_tables(
    sweep: SweepState, bucket: int, arrays: PackedArrays
) -> ArrayRecords:
    """Resample the parent restaurant's table counts for one vocabulary bucket.

    Also emits each word's table count as a context (`tables`) and its customer count in the parent (`guests`).
    Every token has exactly one successor, so a word's count is also the number of customers in its restaurant.
    """
    counts = arrays.pop("counts")
    tables, parent_customers = (
        counts - arrays.pop(name, len(counts))
        for name in ("context.joiners", "word.joiners")
    )
    rate = seating.sample_table_rates(
        sweep.generator(4), sweep.parent_tables, sweep.parent_discount, _PARENT_STRENGTH
    )
    rates = np.full(len(counts), rate / (sweep.n_words + 1))
    parent_tables = seating.sample_table_counts(
        sweep.generator(5, bucket), parent_customers, rates, sweep.parent_discount
    )
    log_likelihoods = seating.strength_log_likelihood(counts, tables, sweep.discount)
    yield bucket, "tables", tables
    yield bucket, "guests", parent_customers
    yield bucket, "parent_tables", parent_tables
    yield bucket, "figures", np.array(
        [parent_customers.sum(), parent_tables.sum(), *log_likelihoods]
    )


def _score_bigrams(
    sweeps: Sequence[SweepState],
    n_tokens: int,
    n_shards: int,
    block: int,
    arrays: PackedArrays,
    bigrams: Bigrams,
) -> Batches:
    """Compute one block's partial sums of `_SUM_COLUMNS` for each text hash (`tag`).

    Lookup arrays are padded with a trailing entry, at index -1, for unknown words and bigrams.
    """

    def pop_padded(name: str, dtype: type = np.int64) -> np.ndarray:
        return np.append(arrays.pop(name, dtype=dtype), dtype(0))

    discount = sweeps[0].discount
    counts = pop_padded("counts", np.float32)
    counts[counts > 1] -= discount * (arrays.pop("bigram_tables") / len(sweeps) - 1)
    counts[:-1] -= discount
    customers = pop_padded("context.counts")
    word_counts = pop_padded("word.counts")
    context_scale = sum(1 / (sweep.strength + customers) for sweep in sweeps) / len(
        sweeps
    )
    backoff_weights = np.empty((len(customers), len(sweeps)), np.float32)
    parent_probs = np.empty((len(word_counts), len(sweeps)), np.float32)
    for i, sweep in enumerate(sweeps):
        new_table_weight = sweep.strength + discount * pop_padded(
            f"context.tables.{sweep.number}"
        )
        backoff_weights[:, i] = (
            new_table_weight / (sweep.strength + customers) / len(sweeps)
        )
        parent_counts = pop_padded(f"word.guests.{sweep.number}"), pop_padded(
            f"word.parent_tables.{sweep.number}"
        )
        parent_probs[:, i] = sweep.parent_weights(*parent_counts) / sweep.parent_total
    base_total = n_tokens + _BASE_PSEUDOCOUNT * (sweeps[0].n_words + 1)
    known_contexts, known_words, known_bigrams = map(
        arrays.pop_keys, ("context.words", "word.words", "bigrams")
    )

    sums = Tally()
    for contexts, words, text_hashes in bigrams:
        context_idx = contexts.positions_in(known_contexts)
        word_idx = words.positions_in(known_words)
        bigram_idx = positions_in(
            known_bigrams,
            np.where(
                (context_idx < 0) | (word_idx < 0),
                -1,
                context_idx * len(known_words) + word_idx,
            ),
        )
        backoff_probs = np.einsum(
            "ij,ij->i",
            backoff_weights.take(context_idx, axis=0),
            parent_probs.take(word_idx, axis=0),
        )
        unigram_counts = word_counts[word_idx]
        terms = (
            (words.values == BOUNDARY_TOKEN)[words.codes],
            np.ones(len(word_idx)),
            unigram_counts > 0,
            np.log10((unigram_counts + _BASE_PSEUDOCOUNT) / base_total),
            np.log10(counts[bigram_idx] * context_scale[context_idx] + backoff_probs),
        )
        sums.add(
            text_hashes.values,
            np.column_stack([np.bincount(text_hashes.codes, term) for term in terms]),
        )
        if len(sums.keys) >= _TEXTS_PER_SHARD:
            yield sums.dealt(n_shards)
            sums = Tally()
    yield sums.dealt(n_shards)


def _aggregate_text_scores(partial_sums: Batches, shard: int) -> Batches:
    """Merge partial sums into per-text scores.

    Duplicate texts share a `tag`, so each sum is divided by the number of copies, counted from the end tokens.
    """
    totals = Tally.gathered(partial_sums, (np.float64, len(_SUM_COLUMNS)))
    copies, *sums = totals.counts.T
    yield pa.record_batch(
        [totals.keys, copies, *(total / copies for total in sums)],
        names=["tag", *_SUM_COLUMNS],
    )
