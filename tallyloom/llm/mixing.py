"""Mix sources by target weight into shuffled shards of fixed-length token blocks. Each word is one token."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    call_function,
    col,
    collect_list,
    count_if,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyloom.llm.batches import Batches
from tallyloom.llm.columns import document_key, tokenize
from tallyloom.llm.tokens import combine_hashes
from tallyloom.operators.joins import join_group_summary, lookup_join
from tallyloom.sources.reuse import (
    checkpoint,
    repartition_by_keys,
    get_shuffle_parallelism,
)

_SHARDS_PER_SERIES = 16
_SLOTS_SCHEMA = "shard bigint, position bigint, source_id bigint, epoch bigint, block bigint, n_tokens bigint"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix. `total_tokens` defaults to the size of the corpus."""

    block_tokens: int = 1024
    shard_blocks: int = 4096
    max_epochs: int = 3
    total_tokens: int | None = None
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """The plan for a data mix. Holds only metadata, not document text.

    `sources` has each source's `source_id`, `source_size` and `target`. `layout` has each document's `size` and
    its `offset` in the source's token stream. `slots` maps each `position` of each `shard` to a source and one
    of its blocks.
    """

    recipe: MixConfig
    sources: DataFrame
    layout: DataFrame
    slots: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's `size` and tokens `taken`, with its source's `source_size` and `target`."""
        segments = self._pieces(self.layout).join(
            self.slots, ["source_id", "block"], "left"
        )
        used_tokens = least("length", greatest(col("n_tokens") - col("at"), lit(0)))
        doc_totals = segments.groupBy("row_id", "doc_id", "source_id", "size").agg(
            F.sum(used_tokens).alias("taken")
        )
        usage = lookup_join(checkpoint(doc_totals), self.sources, ["source_id"])
        return usage.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def blocks(self, documents: DataFrame) -> DataFrame:
        """Materialize the plan as one row per slot, with the block's `text` and its ordered `doc_ids`.

        Words are separated by a space and documents by a newline.
        """
        texts = documents.select(
            document_key().alias("text_key"), "text"
        ).dropDuplicates(["text_key"])
        layout_df = self.layout.filter(col("size") > 0).join(texts, "text_key")
        segments = self._pieces(
            layout_df.withColumn("words", tokenize("text")).drop("text"), with_text=True
        )
        parts = array_sort(collect_list(struct("at", "doc_id", "text"))).alias("parts")
        packed_blocks = (
            repartition_by_keys(segments, "source_id", "block")
            .groupBy("source_id", "block")
            .agg(parts)
        )
        filled_slots = lookup_join(self.slots, self.sources, ["source_id"]).join(
            packed_blocks, ["source_id", "block"]
        )
        used_parts = F.filter("parts", lambda part: part.at < col("n_tokens"))
        texts = transform(
            used_parts,
            lambda part: _take_first_words(part.text, col("n_tokens") - part.at),
        )
        content_cols = used_parts.doc_id.alias("doc_ids"), array_join(
            texts, "\n"
        ).alias("text")
        return filled_slots.select(
            "shard", "position", "source", "epoch", "block", "n_tokens", *content_cols
        )

    def _pieces(self, layout_df: DataFrame, with_text: bool = False) -> DataFrame:
        """Split documents at block boundaries into segments of `length` tokens at offset `at` within a `block`."""
        block_size = self.recipe.block_tokens
        start = col("offset")
        end = col("offset") + col("size")

        def build_segment(block: Column) -> Column:
            lower = greatest(start, block * block_size)
            upper = least(end, (block + 1) * block_size)
            fields = [
                block.alias("block"),
                (lower - block * block_size).alias("at"),
                (upper - lower).alias("length"),
            ]
            if with_text:
                word_indices = sequence(
                    (lower - start).cast("int"), (upper - start - 1).cast("int")
                )
                fields.append(
                    array_join(
                        transform(word_indices, lambda i: get("words", i)), " "
                    ).alias("text")
                )
            return struct(*fields)

        blocks = sequence(
            _integer_divide(start, block_size),
            _integer_divide(greatest(end - 1, start), block_size),
        )
        return layout_df.select(
            "row_id",
            "doc_id",
            "source_id",
            "size",
            inline(transform(blocks, build_segment)),
        )


def plan_mix(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix of documents (`doc_id`, `source`, `text`) from a table of weights (`source`, `weight`).

    The token budget is split across sources by weight. Each source is capped at `max_epochs` epochs, and any
    shortfall is redistributed to the others. Each source's documents are shuffled and packed into blocks. Each
    shard samples a block count per source, and a source's n-th slot gets the n-th block of a per-epoch
    pseudorandom permutation. Every source meets its token target exactly, so only the last block of an epoch or
    of a source can be partial.

    A null source is treated as a regular source. Sources without a positive weight are excluded, and null or empty
    text has size 0. Duplicate rows and ids count as separate documents. Empty input produces an empty mix.
    """
    doc_sizes = documents.select(
        "doc_id",
        struct("source").alias("origin"),
        document_key().alias("text_key"),
        F.size(tokenize("text")).cast("bigint").alias("size"),
    )
    doc_sizes = checkpoint(doc_sizes)
    sources = _compute_source_targets(doc_sizes, weights, config)
    with_source_ids = lookup_join(
        doc_sizes, sources.select("origin", "source_id"), ["origin"]
    ).drop("origin")
    layout = checkpoint(_assign_offsets(with_source_ids, config.seed))
    sources = sources.select("source_id", "origin.source", "source_size", "target")
    return MixPlan(
        config, sources, layout, checkpoint(_allocate_slots(sources, config))
    )


def assign_cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign the weights in `pattern` round-robin to sources sorted by code point, nulls last."""
    order = col("source").asc_nulls_last()
    sources = documents.select("source").distinct().repartitionByRange(order)
    sources = checkpoint(sources.withColumn("range", spark_partition_id()))
    partition_sizes = sources.groupBy("range").count()
    offset = (F.sum("count").over(Window.orderBy("range")) - col("count")).alias(
        "earlier"
    )
    rank = (
        col("earlier")
        + row_number().over(Window.partitionBy("range").orderBy(order))
        - 1
    )
    weight = get(
        lit([float(weight) for weight in pattern]), (rank % len(pattern)).cast("int")
    )
    return join_group_summary(
        sources, partition_sizes.select("range", offset), ["range"]
    ).select("source", weight.alias("weight"))


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of [0, size).

    Uses a Feistel network over the next power of four, with cycle walking until the result is in range
    (Black and Rogaway, 2002). The permutation is never materialized.
    """
    half_bits = np.maximum(np.ceil(np.log2(sizes) / 2), 1).astype(np.uint64)
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_index in range(6):
            left, right = right, left ^ (
                combine_hashes(keys[pending] + np.uint64(round_index), right) & mask
            )
        values[pending] = (left << bits) | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def sample_capped_multinomial(
    rng: np.random.Generator, quotas: np.ndarray, size: int
) -> np.ndarray:
    """Sample `size` slots from a multinomial proportional to `quotas`, resampling any that exceed a quota."""
    counts = np.zeros_like(quotas)
    while shortfall := size - counts.sum():
        remaining = quotas - counts
        counts += np.minimum(
            rng.multinomial(shortfall, remaining / remaining.sum()), remaining
        )
    return counts


def _take_first_words(text: Column, count: Column) -> Column:
    return call_function("substring_index", text, lit(" "), count.cast("int"))


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute token targets by water-filling: raise the tokens per unit weight until uncapped sources fill the budget."""
    weights = weights.groupBy(struct("source").alias("origin")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = (
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "origin", "left")
    )
    source_id = xxhash64("origin.source", col("origin.source").isNull())
    sources = checkpoint(
        sources.withColumns(
            {"source_id": source_id, "weight": greatest("weight", lit(0.0))}
        )
    )
    budget = (
        sources.agg(F.sum("source_size")).first()[0]
        if config.total_tokens is None
        else config.total_tokens
    )
    capacity = col("source_size") * config.max_epochs
    tokens_per_weight = 0.0
    prev_n_uncapped = None
    while True:
        is_uncapped = col("weight") * tokens_per_weight < capacity
        agg_exprs = count_if(is_uncapped), F.sum(when(is_uncapped, col("weight")))
        n_uncapped, uncapped_weight, capped_tokens = (
            sources.filter("weight > 0")
            .agg(*agg_exprs, F.sum(when(~is_uncapped, capacity)))
            .first()
        )
        if n_uncapped in (0, prev_n_uncapped):
            return sources.withColumn(
                "target", least(col("weight") * tokens_per_weight, capacity)
            )
        tokens_per_weight = max(
            tokens_per_weight, (budget - (capped_tokens or 0)) / uncapped_weight
        )
        prev_n_uncapped = n_uncapped


def _assign_offsets(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Assign token offsets per source: a running sum within each hash bucket plus the total of preceding buckets."""
    shuffle_key = xxhash64(lit(seed), "text_key")
    bucketed = doc_sizes.withColumn(
        "bucket", pmod(shuffle_key, get_shuffle_parallelism(doc_sizes.sparkSession))
    )
    bucket_sizes = bucketed.groupBy("source_id", "bucket").agg(
        F.sum("size").alias("tokens")
    )
    bucket_offset = F.sum("tokens").over(
        Window.partitionBy("source_id").orderBy("bucket")
    ) - col("tokens")
    layout_df = join_group_summary(
        bucketed,
        bucket_sizes.select("source_id", "bucket", bucket_offset.alias("earlier")),
        ["source_id", "bucket"],
    )
    bucket_window = Window.partitionBy("source_id", "bucket").orderBy(
        shuffle_key, "text_key"
    )
    running_sum = F.sum("size").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    row_id = struct("bucket", row_number().over(bucket_window).alias("number"))
    layout_df = layout_df.withColumns(
        {"offset": col("earlier") + running_sum - col("size"), "row_id": row_id}
    )
    return layout_df.drop("bucket", "earlier")


def _allocate_slots(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Split each source's slots evenly across series of shards, then sample each series independently."""
    block_size = config.block_tokens
    source_size = col("source_size")
    target_tokens = F.round("target").cast("bigint")
    blocks_per_epoch = _integer_divide(source_size + block_size - 1, block_size)
    full_epochs = call_function("div", target_tokens, source_size)
    quota = full_epochs * blocks_per_epoch + _integer_divide(
        target_tokens % source_size + block_size - 1, block_size
    )
    quotas = sources.filter(target_tokens > 0).select(
        "source_id", "source_size", target_tokens.alias("tokens"), quota.alias("quota")
    )
    n_slots = quotas.agg(F.sum("quota")).first()[0] or 1
    n_series = math.ceil(n_slots / (config.shard_blocks * _SHARDS_PER_SERIES))

    def get_slot_offset(series: Column) -> Column:
        return _integer_divide(
            col("quota") * series + pmod("source_id", n_series), n_series
        )

    slot_ranges = quotas.withColumn(
        "series", explode(sequence(lit(0), lit(n_series - 1)))
    )
    slot_ranges = slot_ranges.withColumns(
        {
            "first": get_slot_offset(col("series")),
            "end": get_slot_offset(col("series") + 1),
        }
    )

    def sample_series(batches: Batches) -> Batches:
        return _sample_shard_series(
            pa.Table.from_batches(batches).sort_by("source_id"), n_series, config
        )

    return (
        repartition_by_keys(slot_ranges.filter("first < end"), "series")
        .groupBy("series")
        .applyInArrow(sample_series, _SLOTS_SCHEMA)
    )


def _sample_shard_series(
    slot_ranges: pa.Table, n_series: int, config: MixConfig
) -> Batches:
    """Yield the slot assignments for each shard of one series. Shard numbers are interleaved across series."""
    series = slot_ranges["series"][0].as_py()
    block_size = config.block_tokens
    source_ids, source_sizes, target_tokens, next_slots, end_slots = (
        slot_ranges[name].to_numpy()
        for name in ("source_id", "source_size", "tokens", "first", "end")
    )
    shard = series
    while remaining := (end_slots - next_slots).sum():
        rng = np.random.default_rng([config.seed, shard])
        counts = sample_capped_multinomial(
            rng, end_slots - next_slots, min(config.shard_blocks, remaining)
        )
        source_idx = np.repeat(np.arange(len(source_ids)), counts)
        slot = (
            np.arange(len(source_idx))
            + (next_slots + counts - np.cumsum(counts))[source_idx]
        )
        size = source_sizes[source_idx]
        epoch, index = np.divmod(slot, -(-size // block_size))
        keys = combine_hashes(
            combine_hashes(
                source_ids[source_idx].astype(np.uint64), np.uint64(config.seed)
            ),
            epoch.astype(np.uint64),
        )
        block = index.copy()
        is_full = index < size // block_size
        block[is_full] = permute(
            index[is_full], size[is_full] // block_size, keys[is_full]
        )
        yield pa.record_batch(
            {
                "shard": np.full(len(source_idx), shard),
                "position": rng.permutation(len(source_idx)),
                "source_id": source_ids[source_idx],
                "epoch": epoch,
                "block": block,
                "n_tokens": np.minimum(
                    np.minimum(target_tokens[source_idx] - epoch * size, size)
                    - index * block_size,
                    block_size,
                ),
            }
        )
        next_slots = next_slots + counts
        shard = shard + n_series
