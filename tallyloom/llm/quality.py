"""Document-level and host-level quality filters, implemented with built-in DataFrame functions only."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    count_if,
    get,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyloom.llm.columns import (
    WHITESPACE_CHARS,
    passthrough_columns,
    let,
    named,
    or_empty,
    tokenize,
)
from tallyloom.operators.joins import lookup_join
from tallyloom.sources.reuse import checkpoint

SIGNAL_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RESULT_COLUMNS = ("failed_rules", "host_failure_rate", "host_blocked", "kept")

_SYMBOL_PATTERN = "[#*$%&|<>]"
_REPEAT_WINDOW = 5
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for failing a document or blocking a host."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_100_words: int = 10
    max_dup_line_percent: int = 50
    mean_word_length: tuple[float, float] = (2, 20)
    max_host_failure_rate: float = 0.5

    def failures(self, signals: Column) -> Column:
        """Return the names of the rules that these signals fail. A value equal to a threshold passes."""
        n_words, (min_length, max_length) = signals.n_words, self.mean_word_length
        failure_conditions = {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * signals.n_repeat_words
            > self.max_repeat_percent * n_words,
            "symbols": 100 * signals.n_symbols
            > self.max_symbols_per_100_words * n_words,
            "duplicate_lines": 100 * signals.n_dup_lines
            > self.max_dup_line_percent * signals.n_lines,
            "word_length": ~signals.word_chars.between(
                min_length * n_words, max_length * n_words
            ),
        }
        return array_compact(
            array(
                *(
                    when(condition, name)
                    for name, condition in failure_conditions.items()
                )
            )
        )


def evaluate_quality(
    documents: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    text_col: str = "text",
    host_col: str = "source",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return `SIGNAL_COLUMNS` and `RESULT_COLUMNS` for each document, with the `keep` columns (default: all).

    Each host's failure rate is shrunk towards the corpus rate using a beta prior fitted to all hosts, so a few
    bad pages do not block a small host. A host is blocked if its smoothed rate exceeds both the threshold and
    the corpus rate. A document is `kept` if it passes every rule and its host is not blocked.

    Null or empty text has no words and fails. Documents with a null host are checked against the document rules
    only. Duplicate rows are counted and evaluated separately. Empty input produces an empty result.
    """
    passthrough = passthrough_columns(documents, keep, SIGNAL_COLUMNS + RESULT_COLUMNS)
    signals_df = checkpoint(
        documents.select(
            struct(*map(named, passthrough)).alias("document"),
            named(host_col).alias("host"),
            compute_text_signals(named(text_col)).alias("signals"),
        )
    ).withColumn("failed_rules", thresholds.failures(col("signals")))
    result_df = lookup_join(
        signals_df,
        evaluate_hosts(signals_df, thresholds.max_host_failure_rate),
        ["host"],
    )
    result_df = result_df.fillna({"host_blocked": False})
    result_df = result_df.withColumn(
        "kept", (F.size("failed_rules") == 0) & ~col("host_blocked")
    )
    return result_df.select(
        "document.*", *(f"signals.{name}" for name in SIGNAL_COLUMNS), *RESULT_COLUMNS
    )


def drop_low_quality(
    documents: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """Return the documents that pass `evaluate_quality`, with their original columns."""
    aliases = {name: f"column_{i}" for i, name in enumerate(documents.columns)}
    result_df = evaluate_quality(
        documents.toDF(*aliases.values()),
        thresholds,
        aliases[text_col],
        aliases[host_col],
    )
    return result_df.filter("kept").select(*aliases.values()).toDF(*aliases)


def evaluate_hosts(documents: DataFrame, max_failure_rate: float) -> DataFrame:
    """Aggregate `failed_rules` by `host` into a smoothed `host_failure_rate` and a `host_blocked` flag."""
    hosts = documents.filter(col("host").isNotNull()).groupBy("host")
    hosts = checkpoint(
        hosts.agg(
            F.count("*").alias("size"),
            count_if(F.size("failed_rules") > 0).alias("failures"),
        )
    )
    mean, strength = fit_beta_prior(hosts)
    smoothed_rate = mean + (col("failures") / col("size") - mean) * col("size") / (
        col("size") + strength
    )
    is_blocked = smoothed_rate > max(max_failure_rate, mean)
    return hosts.select(
        "host",
        smoothed_rate.alias("host_failure_rate"),
        is_blocked.alias("host_blocked"),
    )


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to per-host `failures` out of `size`, and return its mean and strength (alpha + beta).

    Uses the method of moments for unequal group sizes (Kleinman, 1973): the more overdispersed the rates, the
    weaker the prior. Without evidence of overdispersion, the maximum strength is returned.
    """
    size = col("size").cast("double")
    failures = col("failures").cast("double")
    moments = (
        F.count("*"),
        F.sum(size),
        F.sum(failures),
        F.sum(size * size),
        F.sum(failures * failures / size),
    )
    n_hosts, n_docs, n_failed, size_squares, failure_squares = hosts.agg(
        *moments
    ).first()
    if not n_hosts:
        return 0.0, _STRONGEST_PRIOR
    mean = n_failed / n_docs
    dispersion_scale = n_docs - size_squares / n_docs - (n_hosts - 1)
    excess_variation = (
        failure_squares - n_failed * mean - mean * (1 - mean) * (n_hosts - 1)
    )
    if excess_variation <= 0 or dispersion_scale <= 0:
        return mean, _STRONGEST_PRIOR
    return mean, min(
        max(
            mean * (1 - mean) * dispersion_scale / excess_variation - 1, _WEAKEST_PRIOR
        ),
        _STRONGEST_PRIOR,
    )


def compute_text_signals(text: Column) -> Column:
    """Return a struct of the counts used by the quality rules.

    `word_chars` counts the code points in words. `n_lines` counts non-blank lines, and `n_dup_lines` those that
    duplicate an earlier line. `n_repeat_words` counts the words covered by any 5-gram that occurs more than once.
    """
    text = or_empty(text)

    def build_signals(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(array_distinct(lines)),
            "n_repeat_words": when(
                F.size(words) > _REPEAT_WINDOW, _count_repeated_words(words)
            ).otherwise(0),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )
    return let(
        tokenize(text),
        lambda words: let(non_blank_lines, lambda lines: build_signals(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicate n-grams adjacent. Many texts have no duplicates and skip the sort.
    """

    def count_from_hashes(hashes: Column) -> Column:
        indexed = transform(
            hashes,
            lambda ngram_hash, start: struct(
                ngram_hash.alias("window"), start.alias("start")
            ),
        )
        n_repeated = let(
            let(sort_array(indexed), _find_repeated_starts), _count_covered_words
        )
        return when(
            F.size(array_distinct(hashes)) < F.size(hashes), n_repeated
        ).otherwise(0)

    def hash_ngram(start: Column) -> Column:
        return xxhash64(
            *(get(words, start + offset) for offset in range(_REPEAT_WINDOW))
        )

    return let(
        transform(sequence(lit(0), F.size(words) - _REPEAT_WINDOW), hash_ngram),
        count_from_hashes,
    )


def _find_repeated_starts(ordered: Column) -> Column:
    def is_duplicate(entry: Column, i: Column) -> Column:
        return (entry.window == get(ordered, i - 1).window) | (
            entry.window == get(ordered, i + 1).window
        )

    return sort_array(F.filter(ordered, is_duplicate).start)


def _count_covered_words(starts: Column) -> Column:
    non_overlapping_lengths = transform(
        starts, lambda start, i: least(get(starts, i + 1) - start, lit(_REPEAT_WINDOW))
    )
    return aggregate(non_overlapping_lengths, lit(0), lambda acc, x: acc + x)
