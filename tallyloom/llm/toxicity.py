"""Toxicity scoring with a factorization machine over hashed terms (Rendle, ICDM 2010).

Each term has a linear weight and a latent vector, and each pair of terms in a text adds the dot product of their
vectors. This captures interactions, such as an insult and a group mention that raise the score only in combination.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    lit,
    log,
    min_by,
    xxhash64,
)

from tallyloom.llm.batches import (
    Batches,
    add_text_columns,
    iter_chunks,
    materialize,
    to_utf8_bytes,
)
from tallyloom.llm.columns import document_key
from tallyloom.llm.tokens import PUNCTUATION_TABLE, distinct, split_words

_TERM_BITS = 44
_STEM_BYTES = (3, 5, 7)
_MIN_G_STATISTIC = 12.0
_BATCH_ROWS = 128


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The collected examples use at most `max_examples * max_terms / 8` bytes."""

    max_examples: int = 40_000
    max_terms: int = 2048
    common_terms: int = 128
    factors: int = 8
    steps: int = 1200
    step_size: float = 0.05
    weight_penalty: float = 0.002
    factor_penalty: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """Model parameters: a `bias`, plus one entry in `weights` and one row in `factors` per hashed term in `terms`."""

    terms: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of a binary term-presence matrix."""
        pairwise = (
            np.square(features @ self.factors).sum(axis=1)
            - features @ np.square(self.factors).sum(axis=1)
        ) / 2
        return (1 + np.tanh((self.bias + features @ self.weights + pairwise) / 2)) / 2


def score_toxicity(
    documents: DataFrame,
    model: FactorizationMachine,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 based only on the text, retaining the `keep` columns (all by default).

    Null or empty text scores the same as text with no known terms. Rows are scored independently, including
    duplicates, without a shuffle. Empty input returns an empty result.
    """

    def score_texts(texts: list[bytes]) -> Iterator[tuple]:
        features = _build_presence_matrix(texts, model.terms)
        for start in range(0, len(texts), _BATCH_ROWS):
            scores = model.probabilities(
                features[start : start + _BATCH_ROWS].astype(np.float64)
            )
            yield from zip(scores.round(12).tolist())

    return add_text_columns(documents, text_col, "score double", score_texts, keep)


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> FactorizationMachine:
    """Train a model on documents (`doc_id`, `text`) using the binary `toxic` column of `labels`.

    Up to `max_examples` documents are sampled by a hash of their ID. Terms are lowercased words and their 3-, 5-
    and 7-byte prefixes, so the model generalizes to unseen word forms. Spark counts terms by label and selects the
    most discriminative, plus the most frequent, which may matter only in interactions. Examples are collected to
    the driver as one bit per selected term.

    Null labels and IDs are skipped, conflicting labels resolve to toxic, and duplicate rows count once. With no
    training examples, every text scores 0.5.
    """
    labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("toxic"))
    )
    labels = labels.join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
    sampled_labels = labels.orderBy(xxhash64("doc_id", lit(config.seed))).limit(
        config.max_examples
    )
    examples = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = materialize(
        examples.groupBy("doc_id", "toxic").agg(
            min_by("text", document_key()).alias("text")
        )
    )
    terms = _select_terms(examples, config)

    def pack_features(texts: list[bytes]) -> Iterator[tuple]:
        return (
            (row.tobytes(),)
            for row in np.packbits(_build_presence_matrix(texts, terms), axis=1)
        )

    table = (
        add_text_columns(
            examples, "text", "bits binary", pack_features, ["doc_id", "toxic"]
        )
        .toArrow()
        .sort_by("doc_id")
    )
    packed_features = np.frombuffer(
        b"".join(table["bits"].to_pylist()), np.uint8
    ).reshape(len(table), (len(terms) + 7) // 8)
    return _train_with_adam(
        terms, packed_features, table["toxic"].to_numpy().astype(bool), config
    )


def _extract_terms(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text indices, term hashes) for whole words, then for each stem length."""
    for term_type, stem_bytes in enumerate((None, *_STEM_BYTES)):
        words = split_words(texts, PUNCTUATION_TABLE, stem_bytes)
        yield words.owners(), (words.hashes.view(np.int64) + term_type) & (
            2**_TERM_BITS - 1
        )


def _build_presence_matrix(texts: list[bytes], terms: np.ndarray) -> np.ndarray:
    presence = np.zeros((len(texts), len(terms) + 1), bool)
    vocabulary = pd.Index(terms)
    for text_indices, hashes in _extract_terms(texts):
        presence[text_indices, vocabulary.get_indexer(hashes)] = True
    return presence[:, :-1]


def _count_terms(batches: Batches) -> Batches:
    for chunk in iter_chunks(batches, "text"):
        entries = [
            text_indices << _TERM_BITS | hashes
            for text_indices, hashes in _extract_terms(to_utf8_bytes(chunk["text"]))
        ]
        entries = distinct(np.concatenate(entries))
        codes, terms = pd.factorize(entries & (2**_TERM_BITS - 1))
        is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[entries >> _TERM_BITS]
        toxic_counts, clean_counts = (
            np.bincount(codes[mask], minlength=len(terms))
            for mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch(
            {"term": terms, "toxic": toxic_counts, "clean": clean_counts}
        )


def _select_terms(examples: DataFrame, config: TrainingConfig) -> np.ndarray:
    """Select the terms most strongly associated with the label by a G-test, plus the most frequent terms."""

    def log_likelihood(successes: Column, trials: int) -> Column:
        return sum(
            coalesce(count * log(count / max(trials, 1)), lit(0.0))
            for count in (successes, trials - successes)
        )

    n_toxic, n_clean = examples.agg(count_if("toxic"), count_if(~col("toxic"))).first()
    counts = examples.select("text", "toxic").mapInArrow(
        _count_terms, "term bigint, toxic bigint, clean bigint"
    )
    counts = counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic_count = col("toxic")
    clean_count = col("clean")
    per_class_log_likelihood = log_likelihood(toxic_count, n_toxic) + log_likelihood(
        clean_count, n_clean
    )
    g_statistic = 2 * (
        per_class_log_likelihood
        - log_likelihood(toxic_count + clean_count, n_toxic + n_clean)
    )
    counts = materialize(
        counts.where(toxic_count + clean_count > 1).withColumn("evidence", g_statistic)
    )
    significant_terms = counts.where(col("evidence") >= _MIN_G_STATISTIC).orderBy(
        desc("evidence"), "term"
    )
    common_terms = counts.orderBy((toxic_count + clean_count).desc(), "term").limit(
        config.common_terms
    )
    selected_terms = significant_terms.limit(
        config.max_terms - config.common_terms
    ).union(common_terms)
    return distinct(selected_terms.select("term").toArrow()["term"].to_numpy())


def _log_count_ratios(
    packed_features: np.ndarray, labels: np.ndarray, n_terms: int
) -> np.ndarray:
    """Return the smoothed log ratio of each term's document frequency in toxic versus clean examples."""
    rates = []
    for rows in (packed_features[labels], packed_features[~labels]):
        counts = np.stack(
            [(rows >> bit & 1).sum(axis=0) for bit in range(7, -1, -1)], axis=1
        ).ravel()[:n_terms]
        rates.append((counts + 0.5) / (len(rows) + 1))
    return np.log(rates[0] / rates[1]).astype(np.float32)


def _train_with_adam(
    terms: np.ndarray,
    packed_features: np.ndarray,
    labels: np.ndarray,
    config: TrainingConfig,
) -> FactorizationMachine:
    """Minimize the L2-regularized log loss with Adam.

    Terms with more extreme log-count ratios get a smaller weight penalty (Wang and Manning, 2012). A rare insult can
    then determine the prediction on its own, while the many neutral words in a long text cannot add up to do so.
    """
    rng = np.random.default_rng(config.seed)
    factors = rng.normal(0, 0.01, (len(terms), config.factors)).astype(np.float32)
    model = FactorizationMachine(
        terms, np.zeros(1, np.float32), np.zeros(len(terms), np.float32), factors
    )
    parameters = model.bias, model.weights, model.factors
    first_moments, second_moments = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )
    penalties = config.weight_penalty / (
        0.01 + _log_count_ratios(packed_features, labels, len(terms)) ** 4
    )
    for step in range(1, config.steps + 1 if len(labels) else 0):
        batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
        features = np.unpackbits(
            packed_features[batch_indices], axis=1, count=len(terms)
        ).astype(np.float32)
        errors = (model.probabilities(features) - labels[batch_indices]) / _BATCH_ROWS
        weight_grad = errors @ features
        factor_grad = (
            features.T @ (errors[:, None] * (features @ factors))
            - weight_grad[:, None] * factors
        )
        gradients = (
            errors.sum(),
            weight_grad + penalties * model.weights,
            factor_grad + config.factor_penalty * factors,
        )
        learning_rate = (
            config.step_size
            * (1 - step / config.steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for parameter, m, v, gradient, lr_scale in zip(
            parameters, first_moments, second_moments, gradients, (1, 1, 0.2)
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient * gradient - v)
            parameter -= lr_scale * learning_rate * m / (np.sqrt(v) + 1e-8)
    return model
