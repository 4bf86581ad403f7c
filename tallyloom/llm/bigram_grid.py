"""2D block partitioning of a corpus's bigrams, as used for distributed matrix factorization.

The vocabulary is hash-partitioned into `side` buckets. Each bigram (context, word) is assigned to the block whose
row is the context's bucket and whose column is the word's, so a block needs only two buckets of the vocabulary.
Bucket and block state is stored as `ARRAYS_SCHEMA` rows: a partition ID (`part`), a `name`, and either packed
`data` or a few metrics (`figures`) to be summed across all partitions.
"""

import struct
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    lit,
    posexplode,
    sequence,
    spark_partition_id,
)

from tallyloom.llm.batches import (
    Batches,
    to_blobs,
    sizes_to_offsets,
    iter_chunks,
    from_blobs,
    materialize,
    configure_allocator,
    map_sorted_groups,
    to_utf8_bytes,
)
from tallyloom.llm.tokens import positions_in, run_start_mask, split_words
from tallyloom.operators.joins import lookup_join

# Terminates each text and serves as the context of its first word.
BOUNDARY_TOKEN = 0

ARRAYS_SCHEMA = "part bigint, name string, data binary, figures array<double>"
COUNTS_SCHEMA = "part bigint, keys binary, counts binary"

ArrayRecords = Iterable[tuple[int, str, np.ndarray]]

_ARRAYS_ARROW_SCHEMA = pa.schema(
    {
        "part": pa.int64(),
        "name": pa.string(),
        "data": pa.binary(),
        "figures": pa.list_(pa.float64()),
    }
)
_BIGRAM_FIELDS = ("context", "word", "tag")
_PACKET_SCHEMA = ", ".join(
    [
        "part bigint",
        *(f"{name}s binary, {name}_codes binary" for name in _BIGRAM_FIELDS),
    ]
)
_MAX_PACKET_ENTRIES = 2**16 - 1
_ENTRIES_PER_CHUNK = 2**18
# Larger chunks have a lower share of distinct words. This size fits a full Arrow batch from `materialize`.
_CHUNK_BYTES = 9 * 2**20
_CACHE_BYTES = 2**19
_HEADER_FORMAT = "<QB"


class PackedArrays:
    """The packed arrays received by one partition, keyed by name. A missing name is treated as an empty array."""

    def __init__(self):
        configure_allocator()
        self._packed = defaultdict(list)

    def add(self, batch: pa.RecordBatch) -> None:
        """Add a batch of `ARRAYS_SCHEMA` rows."""
        for name, data in zip(batch["name"].to_pylist(), batch["data"].to_pylist()):
            self._packed[name].append(data)

    def pop(self, name: str, size: int = 0, dtype: type = np.int64) -> np.ndarray:
        """Remove the arrays with this name and return their element-wise sum, or `size` zeros if there are none."""
        arrays = (
            _unpack(data).astype(dtype, copy=False)
            for data in self._packed.pop(name, [])
        )
        return reduce(np.add, arrays, next(arrays, np.zeros(size, dtype)))

    def pop_keys(self, name: str) -> np.ndarray:
        """Remove and decode a sorted array that was encoded with `delta_encode`."""
        keys = self.pop(name)
        return np.cumsum(keys, out=keys)


class Tally:
    """An incremental aggregator that holds a count, or a row of sums, for each key in a sorted integer array."""

    def __init__(self):
        self.keys = np.zeros(0, np.int64)
        self.counts = np.zeros(0, np.int64)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add counts whose keys may be unsorted and contain duplicates."""
        order = np.argsort(keys)
        starts = np.flatnonzero(run_start_mask(keys[order]))
        self.merge(keys[order[starts]], np.add.reduceat(counts[order], starts))

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add counts whose keys are sorted and distinct."""
        if not len(self.keys):
            self.keys, self.counts = keys, counts
            return
        indices = np.searchsorted(self.keys, keys)
        is_new = self.keys.take(indices, mode="clip") != keys
        self.counts[indices[~is_new]] += counts[~is_new]
        self.keys = np.insert(self.keys, indices[is_new], keys[is_new])
        self.counts = np.insert(self.counts, indices[is_new], counts[is_new], axis=0)

    def dealt(self, n_parts: int) -> pa.RecordBatch:
        """Partition the counts by key modulo `n_parts` and return one `COUNTS_SCHEMA` row per non-empty partition."""
        order = np.argsort(
            (self.keys % n_parts).astype(np.min_scalar_type(n_parts)), kind="stable"
        )
        keys = self.keys[order]
        starts = np.flatnonzero(run_start_mask(keys % n_parts))
        blobs = (
            to_blobs(values, np.append(starts, len(keys)))
            for values in (keys, self.counts[order])
        )
        return pa.record_batch(
            [keys[starts] % n_parts, *blobs], names=["part", "keys", "counts"]
        )

    @classmethod
    def gathered(cls, batches: Batches, dtype: DTypeLike = np.int64) -> "Tally":
        """Sum `COUNTS_SCHEMA` rows by key, decoding their counts as `dtype`."""
        total = cls()
        for chunk in iter_chunks(batches, "keys", 8 * _ENTRIES_PER_CHUNK):
            total.add(
                from_blobs(chunk["keys"], np.int64)[0],
                from_blobs(chunk["counts"], dtype)[0],
            )
        return total


@dataclass(frozen=True)
class DictEncodedArray:
    """A dictionary-encoded, low-cardinality array that decodes to `values[codes]`."""

    values: np.ndarray
    codes: np.ndarray

    def positions_in(self, sorted_keys: np.ndarray) -> np.ndarray:
        """Return the index of each element in `sorted_keys`, or -1 if it is missing."""
        return positions_in(sorted_keys, self.values)[self.codes]


Bigrams = Iterator[tuple[DictEncodedArray, DictEncodedArray, DictEncodedArray]]
BlockVisitor = Callable[[int, PackedArrays, Bigrams], Batches]


@dataclass(frozen=True)
class Grid:
    """A grid of `side` by `side` blocks. Each task processes at most roughly `task_tokens` bigrams."""

    side: int
    task_tokens: int

    def to_rows(self, buckets: DataFrame) -> DataFrame:
        """Replicate each bucket's arrays to every block in its grid row, renamed to `context.<name>`."""
        first_block = col("part") * self.side
        replicated = buckets.withColumn(
            "part", explode(sequence(first_block, first_block + self.side - 1))
        )
        return replicated.withColumn("name", concat(lit("context."), "name"))

    def to_columns(self, buckets: DataFrame) -> DataFrame:
        """Replicate each bucket's arrays to every block in its grid column, renamed to `word.<name>`."""
        last_block, step = (
            lit(value).cast("bigint") for value in (self.side**2 - 1, self.side)
        )
        replicated = buckets.withColumn(
            "part", explode(sequence("part", last_block, step))
        )
        return replicated.withColumn("name", concat(lit("word."), "name"))

    def loads(self, texts: DataFrame) -> DataFrame:
        """Count the bigrams in each block and return the counts in the `tokens` column."""
        counts = texts.select("text").mapInArrow(
            self._loads, "part bigint, tokens bigint"
        )
        return materialize(counts.groupBy("part").agg(F.sum("tokens").alias("tokens")))

    def expected_loads(
        self, spark: SparkSession, bucket_tokens: Sequence[float]
    ) -> DataFrame:
        """Estimate `loads` from per-bucket token counts, without scanning the texts."""
        row_tokens, col_tokens = (
            get(lit(list(bucket_tokens)), expr(f"int(id {op} {self.side})"))
            for op in ("div", "%")
        )
        tokens = 1 + row_tokens * col_tokens / max(sum(bucket_tokens), 1)
        return spark.range(self.side**2).select(
            col("id").alias("part"), tokens.alias("tokens")
        )

    def visit(
        self,
        texts: DataFrame,
        loads: DataFrame,
        arrays: DataFrame,
        visitor: BlockVisitor,
        schema: str,
    ) -> DataFrame:
        """Call `visitor` with each block's ID, its arrays, and an iterator of its bigrams as (contexts, words, tags).

        If `texts` has a `tag` column, each bigram inherits the tag of its text. Otherwise, duplicate bigrams within
        a chunk are aggregated before the shuffle, with their count as the tag. A block skewed by a very frequent
        word or bigram is salted across as many tasks as its load requires.
        """
        salt_counts = loads.select(
            "part", ceil(col("tokens") / self.task_tokens).alias("ways")
        )
        packets = lookup_join(
            texts.mapInArrow(self._parcels, _PACKET_SCHEMA),
            salt_counts.where("ways > 1"),
            ["part"],
        )
        # Salt by Spark partition ID so that each bigram keeps its salt even if a retry chunks the input differently.
        packets = packets.withColumn(
            "salt", coalesce(spark_partition_id() % col("ways"), lit(0))
        )
        arrays = lookup_join(arrays, salt_counts, ["part"], "inner", salts=lambda: {})
        arrays = arrays.withColumn(
            "salt", explode(sequence(lit(0).cast("bigint"), col("ways") - 1))
        )

        def process_block(batches: Batches, part: int, salt: int) -> Batches:
            block_arrays, first_packets = PackedArrays(), []
            for batch in batches:
                n_arrays = len(batch) - batch["name"].null_count
                block_arrays.add(batch.slice(0, n_arrays))
                if n_arrays < len(batch):
                    first_packets.append(batch.slice(n_arrays))
                    break
            return visitor(
                part, block_arrays, _decode_packets(chain(first_packets, batches))
            )

        combined = arrays.unionByName(packets, allowMissingColumns=True).drop(
            "ways", "figures"
        )
        return map_sorted_groups(
            combined, ["part", "salt"], [col("name").isNull()], process_block, schema
        )

    def _blocks(
        self, contexts: DictEncodedArray, words: DictEncodedArray
    ) -> np.ndarray:
        buckets = (words.values % self.side).astype(np.min_scalar_type(self.side**2))
        return buckets[contexts.codes] * self.side + buckets[words.codes]

    def _loads(self, batches: Batches) -> Batches:
        for tokens, _ in iter_token_chunks(batches):
            buckets = (tokens % self.side).astype(np.int32)
            block_ids, counts = np.unique(
                np.roll(buckets, 1) * self.side + buckets, return_counts=True
            )
            yield pa.record_batch(
                {"part": block_ids.astype(np.int64), "tokens": counts}
            )

    def _parcels(self, batches: Batches) -> Batches:
        return map(self._chunk_parcels, iter_chunks(batches, "text", _CHUNK_BYTES))

    def _chunk_parcels(self, chunk: pa.RecordBatch) -> pa.RecordBatch:
        """Encode a chunk's bigrams as one or more packet rows per block, dictionary-encoded with 16-bit codes."""
        fields = _extract_bigrams(chunk)
        block_ids = self._blocks(*fields[:2])
        order = np.argsort(block_ids, kind="stable")
        block_offsets = np.append(
            np.flatnonzero(run_start_mask(block_ids[order])), len(order)
        )
        packet_counts = -(-np.diff(block_offsets) // _MAX_PACKET_ENTRIES)
        offsets = np.interp(
            np.arange(packet_counts.sum() + 1),
            sizes_to_offsets(packet_counts),
            block_offsets,
        ).astype(np.int64)
        packet_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        columns = {"part": block_ids[order[offsets[:-1]]].astype(np.int64)}
        for name, field in zip(_BIGRAM_FIELDS, fields):
            codes, uniques = pd.factorize(
                packet_ids * len(field.values) + field.codes[order],
                size_hint=len(field.values),
            )
            dict_starts = codes[offsets[:-1]]
            columns[f"{name}s"] = to_blobs(
                field.values[uniques % len(field.values)],
                np.append(dict_starts, len(uniques)),
            )
            columns[f"{name}_codes"] = to_blobs(
                (codes - np.repeat(dict_starts, np.diff(offsets))).astype(np.uint16),
                offsets,
            )
        return pa.record_batch(columns)


def map_parts(
    arrays: DataFrame, n_parts: int, func: Callable[[int, PackedArrays], ArrayRecords]
) -> DataFrame:
    """Apply `func` to each partition's arrays in at most `n_parts` tasks and materialize the `ARRAYS_SCHEMA` output."""

    def process_partition(batches: Batches, part: int) -> Batches:
        part_arrays = PackedArrays()
        for batch in batches:
            part_arrays.add(batch)
        return to_array_batches(func(part, part_arrays))

    return materialize(
        map_sorted_groups(
            arrays, ["part"], [], process_partition, ARRAYS_SCHEMA, n_parts
        )
    )


def to_array_batches(records: ArrayRecords) -> Batches:
    """Yield `ARRAYS_SCHEMA` rows. Arrays named `figures` go in that column; all others are packed into `data`."""
    for part, name, values in records:
        payload = (
            {"figures": values.tolist()}
            if name == "figures"
            else {"data": _pack(values)}
        )
        yield pa.RecordBatch.from_pylist(
            [{"part": part, "name": name, **payload}], _ARRAYS_ARROW_SCHEMA
        )


def select_arrays(arrays: DataFrame, *names: str, suffix: str = "") -> DataFrame:
    """Select the arrays with the given names and append `suffix` to each name."""
    return arrays.where(col("name").isin(*names)).withColumn(
        "name", concat("name", lit(suffix))
    )


def sum_figures(arrays: DataFrame, size: int) -> np.ndarray:
    """Sum `figures` element-wise across all partitions into an array of length `size`."""
    totals = np.zeros(size)
    for position, total in (
        arrays.select(posexplode("figures")).groupBy("pos").sum("col").collect()
    ):
        totals[position] = total
    return totals


def delta_encode(keys: np.ndarray) -> np.ndarray:
    """Return the differences between consecutive sorted keys, which compress much better than the keys."""
    return np.diff(keys, prepend=0)


def iter_token_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word hashes, with `BOUNDARY_TOKEN` after each text, and per-text token counts for each small chunk."""
    configure_allocator()
    for chunk in iter_chunks(batches, "text", _CACHE_BYTES):
        words = split_words(to_utf8_bytes(chunk["text"]))
        yield np.insert(
            words.hashes.view(np.int64), words.bounds[1:], BOUNDARY_TOKEN
        ), np.diff(words.bounds) + 1


def count_words(batches: Batches) -> Iterator[Tally]:
    """Yield partial token counts, flushing after about a million distinct words."""
    word_counts = Tally()
    for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
        word_counts.merge(
            *np.unique(
                np.concatenate([tokens for tokens, _ in iter_token_chunks([chunk])]),
                return_counts=True,
            )
        )
        if len(word_counts.keys) > 2**20:
            yield word_counts
            word_counts = Tally()
    yield word_counts


def _extract_bigrams(
    chunk: pa.RecordBatch,
) -> tuple[DictEncodedArray, DictEncodedArray, DictEncodedArray]:
    tokens, lengths = map(np.concatenate, zip(*iter_token_chunks([chunk])))
    words, vocabulary = pd.factorize(tokens, size_hint=len(tokens) // 8)
    contexts = np.roll(words, 1)
    if "tag" in chunk.schema.names:
        tag_values = chunk["tag"].to_numpy()
        tags = np.repeat(np.arange(len(chunk)), lengths)
    else:
        pairs, tags = np.unique(contexts << 32 | words, return_counts=True)
        contexts = pairs >> 32
        words = pairs & 0xFFFFFFFF
        tag_values = np.arange(tags.max() + 1)
    fields = (vocabulary, contexts), (vocabulary, words), (tag_values, tags)
    return tuple(
        DictEncodedArray(values, codes.astype(np.int32)) for values, codes in fields
    )


def _decode_packets(packets: Batches) -> Bigrams:
    for chunk in iter_chunks(packets, "tag_codes", 2 * _ENTRIES_PER_CHUNK):
        yield tuple(
            _decode_field(chunk[f"{name}s"], chunk[f"{name}_codes"])
            for name in _BIGRAM_FIELDS
        )


def _decode_field(dict_blobs: pa.Array, code_blobs: pa.Array) -> DictEncodedArray:
    (values, dict_offsets), (codes, code_offsets) = from_blobs(
        dict_blobs, np.int64
    ), from_blobs(code_blobs, np.uint16)
    return DictEncodedArray(
        values,
        np.repeat(dict_offsets[:-1].astype(np.int64), np.diff(code_offsets)) + codes,
    )


def _pack(values: np.ndarray) -> bytes:
    """Downcast integers to the narrowest width that fits, split them into byte planes and compress with zstd."""
    unsigned = values.astype(np.int64, copy=False).view(np.uint64)
    width = np.min_scalar_type(unsigned.max(initial=0)).itemsize
    planes = (
        unsigned.astype(f"<u{width}", copy=False).view(np.uint8).reshape(-1, width).T
    )
    return struct.pack(_HEADER_FORMAT, len(values), width) + pa.compress(
        planes.tobytes(), "zstd", asbytes=True
    )


def _unpack(data: bytes) -> np.ndarray:
    size, width = struct.unpack_from(_HEADER_FORMAT, data)
    planes = pa.decompress(
        memoryview(data)[struct.calcsize(_HEADER_FORMAT) :],
        size * width,
        "zstd",
        asbytes=True,
    )
    value_bytes = np.empty((size, width), np.uint8)
    for position, plane in enumerate(
        np.frombuffer(planes, np.uint8).reshape(width, size)
    ):
        value_bytes[:, position] = plane
    return value_bytes.view("<i8" if width == 8 else f"<u{width}").ravel()
