"""Vectorized tokenization of text batches into 64-bit word and n-gram hashes."""

import string
from collections.abc import Sequence
from hashlib import blake2b
from typing import NamedTuple

import numpy as np

from tallyloom.llm.batches import sizes_to_offsets

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


def make_translation_table(separators: bytes) -> bytes:
    """Build a `bytes.translate` table that maps separators to spaces and lowercases ASCII letters."""
    upper = string.ascii_uppercase.encode()
    lower = string.ascii_lowercase.encode()
    return bytes.maketrans(separators + upper, b" " * len(separators) + lower)


WHITESPACE_TABLE = make_translation_table(string.whitespace.encode())
PUNCTUATION_TABLE = make_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


class TokenizedTexts(NamedTuple):
    """Token hashes for a batch of texts. The tokens of text i are `hashes[bounds[i]:bounds[i + 1]]`."""

    hashes: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each token."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix64(first * _HASH_MULTIPLIER + second)


def hash_bytes(data: bytes) -> np.uint64:
    """Return a 64-bit hash of a byte string."""
    return np.uint64(int.from_bytes(blake2b(data, digest_size=8).digest()))


def split_words(
    texts: Sequence[bytes],
    translation_table: bytes = WHITESPACE_TABLE,
    stem_bytes: int | None = None,
) -> TokenizedTexts:
    """Tokenize UTF-8 texts using `translation_table` and hash each word, or only its first `stem_bytes` bytes."""
    data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
    is_word_byte = np.frombuffer(data, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = boundaries[0::2]
    lengths = boundaries[1::2] - boundaries[0::2]
    if stem_bytes:
        lengths = np.minimum(lengths, stem_bytes)
    bounds = np.searchsorted(
        starts, sizes_to_offsets([len(text) + 1 for text in texts])
    )
    return TokenizedTexts(_hash_slices(data, starts, lengths), bounds)


def ngrams(words: TokenizedTexts, n: int) -> TokenizedTexts:
    """Hash the word n-grams of each text. A text with fewer than `n` words has no n-grams."""
    n_windows = max(len(words.hashes) - n + 1, 0)
    hashes = words.hashes[:n_windows]
    text_indices = words.owners()
    for offset in range(1, n):
        hashes = combine_hashes(hashes, words.hashes[offset : offset + n_windows])
    is_same_text = text_indices[:n_windows] == text_indices[n - 1 :]
    return TokenizedTexts(
        hashes[is_same_text],
        sizes_to_offsets(np.maximum(np.diff(words.bounds) - n + 1, 0)),
    )


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_start[1:])
    return is_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes, sorting is several times faster than `np.unique`."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def positions_in(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each value's index in `sorted_keys`, or -1 if absent. Lookups run in sorted order for cache locality."""
    positions = np.full(len(values), -1)
    if len(sorted_keys):
        order = np.argsort(values)
        sorted_values = values[order]
        insertion_points = np.searchsorted(sorted_keys, sorted_values)
        positions[order] = np.where(
            sorted_keys.take(insertion_points, mode="clip") == sorted_values,
            insertion_points,
            -1,
        )
    return positions


def _hash_slices(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash all slices in vectorized steps of eight bytes. Long slices are rare and are hashed individually."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = combine_hashes(
        lengths.astype(np.uint64),
        uint64_view[starts] & _BYTE_MASKS[np.minimum(lengths, 8)],
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        block = (
            uint64_view[starts[pending] + offset]
            & _BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = combine_hashes(hashes[pending], block)
        pending = pending[remaining_bytes > 8]
    for i in pending:
        hashes[i] = hash_bytes(data[starts[i] : starts[i] + lengths[i]])
    return hashes
