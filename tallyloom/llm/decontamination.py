"""Detect benchmark contamination in a corpus by matching question and answer n-grams with Aho-Corasick."""

import math
import re
from collections.abc import Iterable, Sequence
from functools import partial

import ahocorasick
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    explode,
    get,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    transform,
    xxhash64,
)

from tallyloom.llm.batches import add_text_columns
from tallyloom.llm.columns import ascii_lower, let, named, tokenize
from tallyloom.llm.tokens import PUNCTUATION_TABLE
from tallyloom.sources.reuse import checkpoint

NGRAM_SIZE = 10
# The automaton uses about 50 bytes of Python worker memory per pattern byte.
MAX_PATTERN_BYTES = 4 * 2**20

_SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
_MATCHES_SCHEMA = (
    "n_words bigint, n_hit bigint, item_ids array<string>, "
    "spans array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>"
)


def find_contamination(
    documents: DataFrame,
    ngrams: DataFrame,
    text: str = "text",
    keep: Sequence[str] | None = None,
    max_pattern_bytes: int = MAX_PATTERN_BYTES,
) -> DataFrame:
    """Annotate documents with matches of `build_benchmark_ngrams` output, keeping the `keep` columns (all if None).

    `spans` holds the merged ranges of matched words, as word indices and as character offsets in the original text.
    `n_hit` counts the matched words out of `n_words`, and `item_ids` lists the matched items as sorted strings.

    All n-grams are broadcast in one automaton and each text is scanned once, without a shuffle. Their total size is
    computed first; above `max_pattern_bytes`, they are sharded into several automata and passes, with the same result.

    Null or empty text has no words, and an empty benchmark matches nothing. Items with a null ID produce matches but
    are omitted from `item_ids`. Rows are scanned independently, including duplicates; empty input gives empty output.
    """
    ngrams = checkpoint(ngrams)
    pattern_bytes = (
        ngrams.agg(F.sum(octet_length(concat_ws(" ", "window", "item_id")))).first()[0]
        or 1
    )
    n_passes = math.ceil(pattern_bytes / max_pattern_bytes)
    scanned = documents.withColumns(
        dict.fromkeys(["item_ids", "spans"], array().cast("array<string>"))
    )
    for pass_index in range(n_passes):
        shard = ngrams.filter(
            pmod(xxhash64("window", "item_id"), n_passes) == pass_index
        )
        scan = partial(
            _scan_texts,
            documents.sparkSession.sparkContext.broadcast(_build_automaton(shard)),
        )
        is_last = pass_index == n_passes - 1
        keep_columns = (
            keep if is_last or keep is None else list(dict.fromkeys([*keep, text]))
        )
        scanned = add_text_columns(
            scanned,
            text,
            _MATCHES_SCHEMA,
            scan,
            keep_columns,
            reads=["item_ids", "spans"],
        )
        scanned = scanned if is_last else checkpoint(scanned)
    return scanned


def drop_contaminated(
    documents: DataFrame, ngrams: DataFrame, text: str = "text"
) -> DataFrame:
    """Drop documents that contain any benchmark n-gram, preserving the input columns."""
    aliases = {name: f"column_{i}" for i, name in enumerate(documents.columns)}
    scanned = find_contamination(
        documents.toDF(*aliases.values()), ngrams, aliases[text]
    )
    return scanned.filter(col("n_hit") == 0).select(*aliases.values()).toDF(*aliases)


def build_benchmark_ngrams(
    items: DataFrame,
    fields: Sequence[str] = ("text",),
    item_id: str = "item_id",
    length: int = NGRAM_SIZE,
) -> DataFrame:
    """Return each item's distinct n-grams (`window`) of `length` words from fields such as question and answer.

    Text is split on non-alphanumeric ASCII characters, and ASCII letters are lowercased. A field with fewer than
    `length` words produces one shorter n-gram, and a field with no words produces none.
    """

    def to_ngrams(words: Column) -> Column:
        starts = sequence(lit(0), greatest(size(words) - length, lit(0)))
        return transform(
            starts,
            lambda start: concat_ws(
                " ", *(get(words, start + i) for i in range(length))
            ),
        )

    texts = items.select(
        named(item_id).cast("string"), explode(array(*map(named, fields)))
    ).toDF("item_id", "text")
    ngram = explode(let(tokenize(ascii_lower("text"), _SEPARATORS), to_ngrams)).alias(
        "window"
    )
    return texts.select(ngram, "item_id").filter(col("window") != "").distinct()


def _build_automaton(ngrams: DataFrame) -> ahocorasick.Automaton:
    """Build an automaton from the n-grams, padding each with spaces so that only whole words match."""
    automaton = ahocorasick.Automaton()
    grouped = ngrams.groupBy("window").agg(collect_list("item_id")).collect()
    for pattern_id, (ngram, item_ids) in enumerate(grouped):
        automaton.add_word(
            f" {ngram} ".encode().decode("latin-1"),
            (pattern_id, ngram.count(" ") + 1, item_ids),
        )
    automaton.make_automaton()
    return automaton


def _scan_texts(
    automaton: Broadcast, texts: list[bytes], item_ids: list, spans: list
) -> Iterable[tuple]:
    return map(partial(_scan_text, automaton.value), texts, item_ids, spans)


def _scan_text(
    automaton: ahocorasick.Automaton,
    text: bytes,
    earlier_ids: list[str],
    earlier_spans: list[dict],
) -> tuple:
    translated = text.translate(PUNCTUATION_TABLE)
    words = translated.split()
    normalized = b" ".join([b"", *words, b""]).decode("latin-1")
    matches = [(span["first_word"], span["end_word"]) for span in earlier_spans]
    ids_by_pattern, position, end_word = {}, 0, 0
    for end, (pattern_id, n_words, item_ids) in (
        automaton.iter(normalized) if len(automaton) else ()
    ):
        position, end_word = end, end_word + normalized.count(" ", position, end)
        matches.append((end_word - n_words, end_word))
        ids_by_pattern[pattern_id] = item_ids
    merged_ranges = _merged(matches)
    # The translation maps characters one-to-one, so offsets in the translated text match the original.
    word_offsets = (
        [
            word.span()
            for word in re.finditer("[^ ]+", translated.decode(errors="replace"))
        ]
        if matches
        else []
    )
    spans = [
        (start, end, word_offsets[start][0], word_offsets[end - 1][1])
        for start, end in merged_ranges
    ]
    n_hit = sum(end - start for start, end in merged_ranges)
    return (
        len(words),
        n_hit,
        sorted(set(earlier_ids).union(*ids_by_pattern.values())),
        spans,
    )


def _merged(ranges: list[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
