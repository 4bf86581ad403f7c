"""Detect license texts and notices using the Dice coefficient over word bigrams."""

import re
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tallyloom.llm.batches import add_text_columns
from tallyloom.llm.license_templates import standard_templates
from tallyloom.llm.tokens import (
    PUNCTUATION_TABLE,
    TokenizedTexts,
    distinct,
    ngrams,
    split_words,
)

MIN_DICE = 0.8

# UTF-8 encoded Latin-1 symbols and general punctuation, such as the copyright sign, curly quotes and dashes.
_TYPOGRAPHY_PATTERN = re.compile(rb"\xc2[\x80-\xbf]|\xe2[\x80\x81][\x80-\xbf]")
# British spellings and the American spellings they are normalized to.
_SPELLING_VARIANTS = (
    b"licence licenced licences sublicence",
    b"license licensed licenses sublicense",
)
_MAX_GAP = 24
_TOLERANCE = 1e-9
_MATCH_TYPE = "struct<license: string, dice: double, start: bigint, end: bigint>"
_RESULT_SCHEMA = f"license string, dice double, matches array<{_MATCH_TYPE}>"


def find_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_dice: float = MIN_DICE,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add each document's license `matches`, in text order, and the `license` and `dice` of the top-scoring match.

    `templates` holds (license, template text) pairs. Case, punctuation and spelling are normalized. A notice may be
    a single line in a long document, so the text is split wherever more than 24 consecutive bigrams appear in no
    template, and each segment is searched for spans with a Dice coefficient of at least `min_dice`. Templates too
    large to match the available bigrams are skipped. A match's score is its Dice margin over `min_dice`, weighted by
    the combined size of the span and template. When matches overlap, the highest score wins, with ties going to the
    earlier template.

    Null or empty text has no matches and a null `license`. Rows, including duplicates, are scanned independently
    without a shuffle. Empty input gives an empty result. The columns in `keep` (all by default) are passed through.
    """
    template_index = _TemplateIndex(
        standard_templates() if templates is None else templates, min_dice
    )
    return add_text_columns(documents, text, _RESULT_SCHEMA, template_index.scan, keep)


def _extract_bigrams(texts: Sequence[bytes]) -> TokenizedTexts:
    words = split_words(
        [_TYPOGRAPHY_PATTERN.sub(b" ", text) for text in texts], PUNCTUATION_TABLE
    )
    for variant, canonical in split_words(_SPELLING_VARIANTS).hashes.reshape(2, -1).T:
        words.hashes[words.hashes == variant] = canonical
    return ngrams(words, 2)


class _TemplateIndex:
    """Template lookup backed by a bigram-by-template membership matrix, `holds`. Its last row is for unknown bigrams."""

    def __init__(self, templates: Sequence[tuple[str, str]], min_dice: float):
        bigrams = _extract_bigrams(
            [template_text.encode() for _, template_text in templates]
        )
        self.licenses = [name for name, _ in templates]
        self.min_dice = min_dice
        self.known = pd.Index(distinct(bigrams.hashes))
        self.holds = np.zeros((len(self.known) + 1, len(templates)), bool)
        self.holds[self.known.get_indexer(bigrams.hashes), bigrams.owners()] = True
        self.sizes = self.holds.sum(axis=0)
        # A span sharing n bigrams has a Dice coefficient of at most 2n / (n + size), which gives this lower bound on n.
        self.least_shared = np.maximum(
            np.ceil(self.sizes * min_dice / (2 - min_dice) - _TOLERANCE), 1
        )

    def scan(self, texts: list[bytes]) -> Iterator[tuple]:
        """Return a (license, dice, matches) tuple for each text."""
        bigrams = _extract_bigrams(texts)
        matches_by_text = [[] for _ in texts]
        codes = self.known.get_indexer(bigrams.hashes)
        for text_idx, start, end in self._stretches(codes, bigrams.bounds):
            offset = start - bigrams.bounds[text_idx]
            for *match, match_start, match_end in self._matches(
                bigrams.hashes[start:end], codes[start:end]
            ):
                matches_by_text[text_idx].append(
                    (offset + match_start, offset + match_end, *match)
                )
        return map(self._findings, texts, matches_by_text)

    def _stretches(
        self, codes: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, start, end) for each segment with enough known bigrams to match some template."""
        positions = np.flatnonzero(codes >= 0)
        text_indices = np.searchsorted(bounds, positions, "right") - 1
        starts = np.flatnonzero(
            (np.diff(positions, prepend=0) > _MAX_GAP + 1)
            | (np.diff(text_indices, prepend=-1) > 0)
        )
        overlaps = np.add.reduceat(self.holds[codes[positions]], starts, dtype=np.int32)
        for (start, end), is_candidate in zip(
            pairwise([*starts, len(positions)]),
            (overlaps >= self.least_shared).any(axis=1),
        ):
            if is_candidate:
                yield text_indices[start], positions[start], positions[end - 1] + 1

    def _matches(
        self, hashes: np.ndarray, codes: np.ndarray
    ) -> Iterator[tuple[float, float, int, int, int]]:
        """Yield (score, dice, template index, start, end) for the best non-overlapping matches, in bigram offsets."""
        membership, matches = self.holds[codes], []
        for template_idx in np.flatnonzero(membership.sum(axis=0) >= self.least_shared):
            for start, end in self._passages(codes, template_idx):
                total_size = len(distinct(hashes[start:end])) + self.sizes[template_idx]
                dice = (
                    2
                    * len(
                        distinct(hashes[start:end][membership[start:end, template_idx]])
                    )
                    / total_size
                )
                if dice >= self.min_dice - _TOLERANCE:
                    matches.append(
                        (
                            (dice - self.min_dice) * total_size,
                            dice,
                            template_idx,
                            start,
                            end,
                        )
                    )
        covered = np.zeros(len(codes), bool)
        for *match, start, end in sorted(matches, key=lambda match: -match[0]):
            if not covered[start:end].any():
                covered[start:end] = True
                yield *match, start, end

    def _passages(
        self, codes: np.ndarray, template_idx: int
    ) -> Iterator[tuple[int, int]]:
        """Yield spans within the template's size bounds that locally maximize `2 * shared - min_dice * size`, in order."""
        positions = np.flatnonzero(self.holds[codes, template_idx]).tolist()
        max_size = self.sizes[template_idx] * (2 - self.min_dice) / self.min_dice
        start = 0
        while len(positions) - start >= self.least_shared[template_idx]:
            seen, best_gain, best_idx = set(), 0.0, start
            for i in range(start, len(positions)):
                seen.add(codes[positions[i]])
                size = len(seen) + (positions[i] - positions[start]) - (i - start)
                gain = 2 * len(seen) - self.min_dice * size
                if size > max_size or (i > start and gain < 2 - self.min_dice):
                    break
                best_gain, best_idx = (
                    (gain, i) if gain > best_gain else (best_gain, best_idx)
                )
            if best_idx - start + 1 >= self.least_shared[template_idx]:
                yield positions[start], positions[best_idx] + 1
            start = best_idx + 1

    def _findings(self, text: bytes, raw_matches: list[tuple]) -> tuple:
        if not raw_matches:
            return None, None, []
        # Normalization replaces characters one for one, so these offsets also apply to the original text.
        normalized = (
            _TYPOGRAPHY_PATTERN.sub(b" ", text)
            .translate(PUNCTUATION_TABLE)
            .decode(errors="replace")
        )
        word_spans = [word.span() for word in re.finditer("[^ ]+", normalized)]
        _, _, _, dice, template_idx = max(
            sorted(raw_matches), key=lambda match: match[2]
        )
        matches = [
            (self.licenses[t], d, word_spans[start][0], word_spans[end][1])
            for start, end, _, d, t in sorted(raw_matches)
        ]
        return self.licenses[template_idx], dice, matches
