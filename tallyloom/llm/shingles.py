"""Word shingling and prefix filtering to prune documents that cannot have a near-duplicate."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyloom.llm.batches import (
    Batches,
    to_blobs,
    iter_chunks,
    from_blobs,
    map_sorted_groups,
    to_utf8_bytes,
)
from tallyloom.llm.tokens import (
    distinct,
    hash_bytes,
    ngrams,
    run_start_mask,
    split_words,
)

SHINGLES_PER_BUCKET = 4_000_000

# These two columns uniquely identify a shingle set, barring a 64-bit hash collision.
SET_KEY = ["fingerprint", "n_shingles"]

_PARCEL = "bucket bigint, keys binary, owners binary, fingerprints binary, sizes binary"
_COUNTS = "shard bigint, fingerprints binary, sizes binary, own binary"
# Process each bucket's entries in key ranges small enough to fit in the CPU cache.
_RANGE_STARTS = np.arange(-15, 16) << 59
_KEY_BYTES_AT_ONCE = 2**19


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: shingle length in words and minimum Jaccard similarity as a percentage."""

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingles need a word, and the similarity must lie in (0, 100]"
            )


def iter_shingle_sets(texts: Sequence[bytes], length: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct shingle hashes. A text with 1 to `length - 1` words is a single shingle."""
    words = split_words(texts)
    shingles = ngrams(words, length)
    for i in range(len(texts)):
        word_hashes = words.hashes[words.bounds[i] : words.bounds[i + 1]]
        if 0 < len(word_hashes) < length:
            yield np.array([hash_bytes(word_hashes.tobytes())]).view(np.int64)
        else:
            yield distinct(
                shingles.hashes[shingles.bounds[i] : shingles.bounds[i + 1]].view(
                    np.int64
                )
            )


def fingerprint(shingles: np.ndarray) -> int:
    """Return a signed 64-bit hash of a sorted shingle set."""
    return int(hash_bytes(shingles.tobytes()).view(np.int64))


def find_isolated_sets(
    texts: DataFrame, similarity: SimilarityConfig, total_shingles: int
) -> DataFrame:
    """Return the `SET_KEY` of each set whose rarest-first prefix contains only shingles exclusive to that set.

    This prunes most of a corpus at a shuffle cost of six bytes per shingle. Shingles are shuffled as truncated
    hashes. A collision makes a shingle look shared, so at worst a set is retained as a candidate.
    """
    n_buckets = max(
        math.ceil(total_shingles / SHINGLES_PER_BUCKET),
        texts.sparkSession.sparkContext.defaultParallelism,
    )

    def bucket_shingles(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches, "text"):
            shingle_sets = iter_shingle_sets(
                to_utf8_bytes(chunk["text"]), similarity.shingle_words
            )
            yield _parcels(
                {fingerprint(shingles): shingles for shingles in shingle_sets},
                n_buckets,
            )

    bucketed = texts.select("text").mapInArrow(bucket_shingles, _PARCEL)
    counts = map_sorted_groups(
        bucketed, ["bucket"], [], partial(_count_exclusive_shingles, n_buckets), _COUNTS
    )
    filter_isolated = partial(_filter_isolated_sets, similarity.min_percent)
    return map_sorted_groups(
        counts, ["shard"], [], filter_isolated, "fingerprint bigint, n_shingles bigint"
    )


def _parcels(shingle_sets: dict[int, np.ndarray], n_buckets: int) -> pa.RecordBatch:
    """Pack a chunk's shingles into one row per bucket. Keep at most two sets per shingle, enough to show it is shared."""
    fingerprints = np.fromiter(shingle_sets, np.int64)
    sizes = np.array([len(shingles) for shingles in shingle_sets.values()], np.int32)
    entries = np.sort(
        np.concatenate(list(shingle_sets.values())) >> 16 << 16
        | np.repeat(np.arange(len(shingle_sets)), sizes)
    )
    is_needed = np.ones(len(entries), bool)
    is_needed[2:] = entries[2:] >> 16 != entries[:-2] >> 16
    keys = (entries[is_needed] >> 16) + 2**47
    set_ids = entries[is_needed] & 0xFFFF
    buckets = keys // math.ceil(2**48 / n_buckets)
    is_first = run_start_mask(buckets)
    row_ids = np.cumsum(is_first) - 1
    starts = np.flatnonzero(is_first)
    codes, row_set_pairs = pd.factorize(row_ids << 16 | set_ids)
    key_offsets = np.append(starts, len(keys))
    set_offsets = np.append(codes[starts], len(row_set_pairs))
    return pa.record_batch(
        {
            "bucket": buckets[starts],
            "keys": to_blobs(keys.astype(np.int32), key_offsets),
            "owners": to_blobs(
                (codes - set_offsets[row_ids]).astype(np.int16), key_offsets
            ),
            "fingerprints": to_blobs(fingerprints[row_set_pairs & 0xFFFF], set_offsets),
            "sizes": to_blobs(sizes[row_set_pairs & 0xFFFF], set_offsets),
        }
    )


def _count_exclusive_shingles(n_shards: int, parcels: Batches, bucket: int) -> Batches:
    """Count the bucket's shingles that are exclusive to each set, packed into one row per fingerprint shard."""
    parcels = list(parcels)
    codes, fingerprints = pd.factorize(_concat_blobs(parcels, "fingerprints", np.int64))
    sizes, exclusive_counts = np.zeros((2, len(fingerprints)), np.int32)
    sizes[codes] = _concat_blobs(parcels, "sizes", np.int32)
    range_splits, base_offset = [], 0
    for batch in iter_chunks(parcels, "keys", _KEY_BYTES_AT_ONCE):
        (keys, key_offsets), (_, set_offsets) = from_blobs(
            batch["keys"], np.int32
        ), from_blobs(batch["sizes"], np.int32)
        set_ids = codes[
            base_offset
            + np.repeat(set_offsets[:-1], np.diff(key_offsets))
            + from_blobs(batch["owners"], np.int16)[0]
        ]
        entries = np.sort(keys.astype(np.int64) << 32 | set_ids)
        range_splits.append(np.split(entries, np.searchsorted(entries, _RANGE_STARTS)))
        base_offset += set_offsets[-1]
    for range_slices in zip(*range_splits):
        entries = distinct(np.concatenate(range_slices))
        is_first = run_start_mask(entries >> 32)
        is_exclusive = is_first & np.roll(is_first, -1)
        np.add.at(exclusive_counts, entries[is_exclusive] & 0xFFFFFFFF, np.int32(1))
    nonzero_ids = np.flatnonzero(exclusive_counts)
    nonzero_ids = nonzero_ids[np.argsort(fingerprints[nonzero_ids] % n_shards)]
    shards, starts = np.unique(fingerprints[nonzero_ids] % n_shards, return_index=True)
    blobs = (
        to_blobs(values[nonzero_ids], np.append(starts, len(nonzero_ids)))
        for values in (fingerprints, sizes, exclusive_counts)
    )
    yield pa.record_batch(
        [shards, *blobs], names=["shard", "fingerprints", "sizes", "own"]
    )


def _filter_isolated_sets(min_percent: int, counts: Batches, shard: int) -> Batches:
    """Yield the shard's sets that have too many exclusive shingles to meet the similarity threshold with any other."""
    counts = list(counts)
    sizes, exclusive_counts = (
        _concat_blobs(counts, name, np.int32).astype(np.int64)
        for name in ("sizes", "own")
    )
    set_counts = pa.table(
        [_concat_blobs(counts, "fingerprints", np.int64), sizes, exclusive_counts],
        names=[*SET_KEY, "own"],
    )
    set_counts = set_counts.group_by(SET_KEY, use_threads=False).aggregate(
        [("own", "sum")]
    )
    is_isolated = (
        100 * set_counts["own_sum"].to_numpy()
        > (100 - min_percent) * set_counts["n_shingles"].to_numpy()
    )
    yield from set_counts.filter(is_isolated).select(SET_KEY).to_batches()


def _concat_blobs(
    batches: Sequence[pa.RecordBatch], column: str, dtype: type
) -> np.ndarray:
    return np.concatenate([from_blobs(batch[column], dtype)[0] for batch in batches])
