"""Helpers for applying Python functions to Arrow batches in chunks of bounded size."""

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyloom.llm.columns import passthrough_columns, named
from tallyloom.session import changed_settings
from tallyloom.sources.reuse import checkpoint, repartition_by_keys

CHUNK_BYTES = 2 * 2**20

_ROW_OVERHEAD_BYTES = 128
_LOW_MEMORY_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

Batches = Iterator[pa.RecordBatch]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], text_col: str, chunk_bytes: int = CHUNK_BYTES
) -> Batches:
    """Split batches into chunks of `chunk_bytes`, to within one row. Each row counts as its text plus 128 bytes."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[text_col]).fill_null(0).to_numpy()
            + _ROW_OVERHEAD_BYTES
        )
        yield from _split_batch(batch, np.diff(cumulative_bytes // chunk_bytes))


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, with empty bytes for nulls."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def add_text_columns(
    df: DataFrame,
    text_col: str,
    added_schema: str,
    compute_fn: Callable[..., Iterable[tuple]],
    keep_cols: Sequence[str] | None = None,
    reads: Sequence[str] = (),
) -> DataFrame:
    """Append the columns declared in `added_schema` to `keep_cols` (all columns by default), without a shuffle.

    `compute_fn` receives a chunk's texts as UTF-8 bytes, followed by the values of each column in `reads`,
    and returns one tuple per row.
    """
    added_fields = StructType.fromDDL(added_schema)
    retained_cols = passthrough_columns(df, keep_cols, added_fields.names)
    result_type = to_arrow_type(added_fields)
    output_cols = [*retained_cols, *added_fields.names]

    def process_partition(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches, text_col):
            results = compute_fn(
                to_utf8_bytes(chunk[text_col]),
                *(chunk[name].to_pylist() for name in reads)
            )
            added_arrays = pa.array(list(results), result_type).flatten()
            yield pa.record_batch(
                [*(chunk[name] for name in retained_cols), *added_arrays],
                names=output_cols,
            )

    input_df = df.select(*map(named, dict.fromkeys([*retained_cols, text_col, *reads])))
    return input_df.mapInArrow(
        process_partition,
        StructType([*(input_df.schema[name] for name in retained_cols), *added_fields]),
    )


def map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    process_group: Callable[..., Batches],
    schema: str,
    n_groups: int | None = None,
) -> DataFrame:
    """Group by the integer `keys` and call `process_group(batches, *key)` on each group, sorted by `order_by`.

    Batches are streamed, so a group never has to fit in memory. Pass `n_groups`, if known, to avoid empty tasks.
    """

    def split_by_key(batches: Batches) -> Batches:
        for batch in batches:
            yield from _split_batch(
                batch, np.any([np.diff(batch[key].to_numpy()) for key in keys], axis=0)
            )

    def process_partition(batches: Batches) -> Batches:
        for key, group in groupby(
            split_by_key(batches), lambda chunk: [chunk[key][0].as_py() for key in keys]
        ):
            yield from process_group(group, *key)

    partitioned_df = (
        repartition_by_keys(df, *keys).coalesce(n_groups)
        if n_groups
        else repartition_by_keys(df, *keys)
    )
    return partitioned_df.sortWithinPartitions(*keys, *order_by).mapInArrow(
        process_partition, schema
    )


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint the result of an expensive step, using small Arrow batches and with shuffle file cleanup enabled."""
    with changed_settings(df.sparkSession, _LOW_MEMORY_CONF):
        return checkpoint(df.select("*"))


def configure_allocator() -> None:
    """Configure this worker's allocator to retain up to 128 MB of freed memory (glibc only).

    By default each large temporary array gets a new mmap, and on virtual machines the resulting page faults cost
    far more than the computation itself.
    """
    if platform.libc_ver()[0] == "glibc":
        m_trim_threshold, m_mmap_max = -1, -4
        ctypes.CDLL(None).mallopt(m_trim_threshold, 128 * 2**20)
        ctypes.CDLL(None).mallopt(m_mmap_max, 0)


def to_blobs(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack `values` into a binary column whose row i holds `values[bounds[i]:bounds[i + 1]]`.

    The JVM copies binary values in bulk, unlike lists.
    """
    offsets = (np.asarray(bounds) * values[:1].nbytes).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_blobs(blobs: pa.Array, dtype: DTypeLike) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into its values and row bounds. Inverse of `to_blobs`."""
    blobs = blobs.cast(pa.binary())
    _, offsets, data = blobs.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(blobs) + 1, 4 * blobs.offset)
    bounds = (offsets - offsets[0]) // np.dtype(dtype).itemsize
    return np.frombuffer(data, dtype, bounds[-1], offsets[0]), bounds


def flatten_lists(lists: pa.Array) -> np.ndarray:
    """Flatten a list column into a single array, in row order."""
    return pc.list_flatten(lists).to_numpy()


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return each row's start offset in the flattened list column, followed by the final end offset."""
    return sizes_to_offsets(pc.list_value_length(lists).to_numpy())


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def _split_batch(batch: pa.RecordBatch, split_mask: np.ndarray) -> Batches:
    for start, end in pairwise([0, *np.flatnonzero(split_mask) + 1, len(batch)]):
        if end > start:
            yield batch.slice(start, end - start)
