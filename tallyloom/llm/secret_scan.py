"""Detect credentials in text using regex patterns and a character-level randomness model."""

import base64
import hashlib
import math
import re
import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from tallyloom.llm.batches import Batches, add_text_columns, iter_chunks, to_utf8_bytes
from tallyloom.llm.columns import hash_fraction, named

SAMPLE_DOCUMENTS = 1000
MIN_BITS_PER_CHARACTER = 1.0

# Known secret formats as (kind, regex that captures the secret value, minimum value length).
_SECRET_PATTERNS = (
    (
        "assign",
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 18),
    ("hex", r"([0-9a-f]{16,})", 16),
)
_CANDIDATE_PATTERN = re.compile(r"([A-Za-z0-9+/_-]{16,})={0,2}")
_UUID_PATTERN = re.compile(r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")
_PLAIN_WORD_PATTERN = re.compile(rb"\b[A-Za-z]+\b")
_DOCUMENTS_PER_TASK = 250

_CHAR_CLASSES = (
    " ",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+",
    "/",
    "_",
    "-",
)
_ALPHABET = "".join(_CHAR_CLASSES)
_BYTE_TO_SYMBOL = bytes(max(_ALPHABET.find(chr(code)), 0) for code in range(256))
_TRANSITION_SHAPE = (len(_ALPHABET),) * 3


@dataclass(frozen=True)
class RandomnessModel:
    """Log2 likelihood ratios (random string vs. identifier) for each character given the previous two."""

    log_ratios: np.ndarray

    def bits_per_character(self, value: str) -> float:
        """Return the mean per-character log-likelihood ratio of `value` under the two Markov models."""
        return float(self.log_ratios[_transition_indices([value.encode()])].mean())


def find_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
    min_bits: float = MIN_BITS_PER_CHARACTER,
) -> DataFrame:
    """Return each document's `secrets` (kind, start, end), with the `keep` columns (default: all).

    Secrets are sorted by start, then kind. Three kinds are matched by regex: `assign` (a value assigned to a name
    such as password), `access` (a cloud access key) and `hex` (a long hexadecimal string). Any other run of 16 or
    more key characters, except a UUID, is reported as `random` if it scores at least `min_bits` per character.

    Null or empty text has no secrets. Rows, including duplicates, are scanned independently without a shuffle.
    Empty input produces an empty result.
    """
    broadcast_ratios = documents.sparkSession.sparkContext.broadcast(model.log_ratios)

    def scan_batch(texts: list[bytes]) -> Iterable[tuple]:
        local_model = RandomnessModel(broadcast_ratios.value)
        return (
            (
                _find_secrets_in_text(
                    raw.decode(errors="replace"), local_model, min_bits
                ),
            )
            for raw in texts
        )

    return add_text_columns(
        documents,
        text_col,
        "secrets array<struct<kind: string, start: bigint, end: bigint>>",
        scan_batch,
        keep,
    )


def redact_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    text_col: str = "text",
    marker: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret with `marker`, merging overlapping spans.

    For assignments, only the value is redacted and the name is preserved. Null text stays null.
    """
    broadcast_ratios = documents.sparkSession.sparkContext.broadcast(model.log_ratios)

    def redact_text(text: str) -> str | None:
        parts = []
        position = 0
        local_model = RandomnessModel(broadcast_ratios.value)
        for _, start, end in _find_secrets_in_text(
            text, local_model, MIN_BITS_PER_CHARACTER, values_only=True
        ):
            if start >= position:
                parts += [text[position:start], marker]
            position = max(position, end)
        return "".join(parts) + text[position:] if parts else None

    def redact_batch(texts: list[bytes]) -> Iterable[tuple]:
        return ((redact_text(raw.decode(errors="replace")),) for raw in texts)

    aliases = {name: f"column_{i}" for i, name in enumerate(documents.columns)}
    redacted_df = add_text_columns(
        documents.toDF(*aliases.values()),
        aliases[text_col],
        "redacted string",
        redact_batch,
    )
    return (
        redacted_df.withColumn(
            aliases[text_col], coalesce("redacted", aliases[text_col])
        )
        .drop("redacted")
        .toDF(*aliases)
    )


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Train two second-order character Markov models on `value`, one for each `is_random` label.

    Transitions are counted on the executors, so only a fixed-size table is collected to the driver. Rows with
    nulls are skipped. With no samples, the two models are identical and detect nothing.
    """

    def count_transitions(batches: Batches) -> Batches:
        totals = np.zeros((2, np.prod(_TRANSITION_SHAPE)), np.int64)
        for chunk in iter_chunks(batches, "value"):
            labels = chunk["is_random"].to_numpy(zero_copy_only=False)
            for label in (0, 1):
                np.add.at(
                    totals[label],
                    _transition_indices(
                        to_utf8_bytes(chunk["value"].filter(labels == label))
                    ),
                    1,
                )
        nonzero_idx = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": nonzero_idx, "count": totals.ravel()[nonzero_idx]}
        )

    partial_counts = (
        samples.select("value", "is_random")
        .dropna()
        .mapInArrow(count_transitions, "cell bigint, count bigint")
    )
    sparse_counts = (
        partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros((2, *_TRANSITION_SHAPE))
    counts.ravel()[sparse_counts["cell"].to_numpy()] = sparse_counts["count"].to_numpy()
    return RandomnessModel(
        np.log2(_smooth_transitions(counts[1]) / _smooth_transitions(counts[0]))
        .astype(np.float32)
        .ravel()
    )


def generate_training_samples(
    documents: DataFrame, text_col: str = "text", sample_size: int = SAMPLE_DOCUMENTS
) -> DataFrame:
    """Generate synthetic training data for `fit_randomness_model` from an unlabeled corpus.

    About `sample_size` documents are sampled by text hash. Negative examples are identifiers built from their
    words in common naming conventions. Positive examples are digests of those words in common key encodings.
    """

    def generate_samples(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches, "text"):
            pairs = [
                pair
                for raw in to_utf8_bytes(chunk["text"])
                for pair in _generate_sample_pairs(raw)
            ]
            values = pa.array([value for pair in pairs for value in pair], pa.string())
            yield pa.record_batch(
                {
                    "value": values,
                    "is_random": pa.array([False, True] * len(pairs), pa.bool_()),
                }
            )

    texts = documents.select(named(text_col).alias("text"))
    sampled_df = texts.filter(
        hash_fraction("text") < sample_size / max(documents.count(), 1)
    ).distinct()
    sampled_df = sampled_df.repartition(math.ceil(sample_size / _DOCUMENTS_PER_TASK))
    return sampled_df.mapInArrow(generate_samples, "value string, is_random boolean")


def _find_secrets_in_text(
    text: str, model: RandomnessModel, min_bits: float, values_only: bool = False
) -> list[tuple[str, int, int]]:
    secrets, matched_mask = [], bytearray(len(text))
    for kind, pattern, min_length in _SECRET_PATTERNS:
        for match in (
            match for match in re.finditer(pattern, text) if len(match[1]) >= min_length
        ):
            start, end = match.span(1) if values_only else match.span()
            secrets.append((kind, start, end))
            matched_mask[start:end] = b"\1" * (end - start)
    for match in _CANDIDATE_PATTERN.finditer(text):
        should_score = matched_mask.find(
            0, *match.span(1)
        ) >= 0 and not _UUID_PATTERN.fullmatch(match[1])
        if should_score and model.bits_per_character(match[1]) >= min_bits:
            secrets.append(("random", *match.span()))
    return sorted(secrets, key=lambda secret: secret[1])


def _transition_indices(values: list[bytes]) -> np.ndarray:
    """Return the flat transition table index of each character trigram. Out-of-alphabet characters act as separators."""
    symbols = np.frombuffer(
        b"  ".join([b"", *values, b""]).translate(_BYTE_TO_SYMBOL), np.uint8
    )
    return np.ravel_multi_index(
        (symbols[:-2], symbols[1:-1], symbols[2:]), _TRANSITION_SHAPE
    )[symbols[2:] > 0]


def _smooth_transitions(counts: np.ndarray) -> np.ndarray:
    """Return transition probabilities interpolated with character-class ones, so unseen spellings are not flagged."""

    def smooth(observed: np.ndarray, prior: np.ndarray | float) -> np.ndarray:
        return (observed + len(_ALPHABET) * prior) / (
            observed.sum(axis=-1, keepdims=True) + len(_ALPHABET)
        )

    membership = np.repeat(
        np.eye(len(_CHAR_CLASSES)), [len(members) for members in _CHAR_CLASSES], axis=0
    )
    bigram_counts = counts.sum(axis=0)
    class_transitions = smooth(
        membership.T @ bigram_counts @ membership, 1 / len(_CHAR_CLASSES)
    )
    class_prior = (
        membership @ class_transitions @ (membership / membership.sum(axis=0)).T
    )
    return (smooth(counts, smooth(bigram_counts, class_prior)) + class_prior) / 2


def _generate_sample_pairs(text: bytes) -> Iterator[tuple[str, str]]:
    """Yield an (identifier, random string) pair for every three words."""
    words = [word.decode().lower() for word in _PLAIN_WORD_PATTERN.findall(text)]
    for start in range(0, len(words), 3):
        parts = words[start : start + 3]
        digest = hashlib.sha256(f"{start} {parts}".encode()).digest()
        digits = str(int.from_bytes(digest[:8]))
        title_parts = [part.title() for part in parts]
        identifiers = (
            *(separator.join(parts) for separator in ("", "_", "-", "/")),
            "".join(parts).title(),
            "".join(title_parts),
            "".join([parts[0], *title_parts[1:]]),
            "".join(parts).upper(),
            "_".join(parts).upper(),
            "_".join([*title_parts, digits[:4]]),
            "-".join([digits[:4], digits[4:6], *parts]),
            "".join(parts) + digits[-2:],
            digits,
        )
        key = digest[:30]
        encoded_keys = (
            base64.b16encode(key).lower(),
            base64.b16encode(key),
            base64.b32encode(key).lower(),
            base64.b32encode(key),
            base64.b64encode(key),
            base64.urlsafe_b64encode(key),
            base64.b64encode(key).translate(None, b"+/"),
        )
        yield identifiers[digest[30] % len(identifiers)], encoded_keys[
            digest[31] % len(encoded_keys)
        ].decode()
